"""What customers hold, what it gained, what it could lose, and trades out of their habit.

Prices are money here: decimals with four places. The price sheet is small at
every scale (days x tickers), so each trade finds its price by an equality
join with one row per calendar day and ticker, not by a range join.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens.operators.integrate import BROADCAST_MAX_ROWS
from tradelens.operators.prices import forward_fill, unpivot_prices

PRICE = "decimal(18,4)"
MONEY = "decimal(38,4)"
MIN_EARLIER_TRADES = 10
UNUSUAL_Z = 3.0
RISK_QUANTILE = 0.05
#: Simulated results, customers times days, that a task holds at once.
SIMULATED_AT_ONCE = 2_000_000


def sheet_prices(sheet: DataFrame) -> DataFrame:
    """``(date, stock_ticker, price)`` for each sheet date: the latest price above zero so far, or null."""
    price = F.when(F.col("stock_price") > 0, F.col("stock_price").try_cast(PRICE))
    return forward_fill(unpivot_prices(sheet).select("date", "stock_ticker", price.alias("price")), "price")


def calendar_prices(sheet: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Each ticker's price on every calendar day from its first price on, and its price at the sheet's end.

    A price holds until the day before the next sheet date, the last one until
    the calendar ends.
    """
    by_date = Window.partitionBy("stock_ticker").orderBy("date")
    last_day = dim_date.select(F.max("date")).scalar()
    until = F.coalesce(F.date_sub(F.lead("date").over(by_date), 1), F.greatest(last_day, "date"))
    latest = F.last("price").over(by_date.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    held = (sheet_prices(sheet).withColumns({"until": until, "last_price": latest})
            .where(F.col("price").isNotNull()))
    return held.select(F.explode(F.sequence("date", "until")).alias("timestamp"), "stock_ticker", "price",
                       "last_price")


def customer_holdings(trades: DataFrame, prices: DataFrame) -> DataFrame:
    """Per customer and ticker: shares, money and gain of the priced trades.

    ``trades`` are clean trades, ``prices`` comes from ``calendar_prices``.
    Trades without a price count in ``unpriced_trades`` only.
    """
    if prices.count() <= BROADCAST_MAX_ROWS:
        prices = F.broadcast(prices)
    priced = F.col("price").isNotNull()
    bought = F.col("transaction_type") == "BUY"
    amount = F.col("quantity").cast("decimal(19,0)") * F.col("price")
    none = F.lit(0).cast(MONEY)
    held = (trades.join(prices, ["timestamp", "stock_ticker"], "left")
            .groupBy("customer_id", "stock_ticker")
            .agg(F.count_if(priced).alias("trade_count"),
                 F.sum(F.when(priced, F.when(bought, F.col("quantity")).otherwise(-F.col("quantity"))))
                 .alias("net_quantity"),
                 F.coalesce(F.sum(F.when(bought, amount)).cast(MONEY), none).alias("bought_amount"),
                 F.coalesce(F.sum(F.when(~bought, amount)).cast(MONEY), none).alias("sold_amount"),
                 F.max("last_price").alias("last_price"),
                 F.count_if(~priced).alias("unpriced_trades")))
    value = (F.col("net_quantity").cast("decimal(19,0)") * F.col("last_price")).cast(MONEY)
    gain = (F.col("market_value") + F.col("sold_amount") - F.col("bought_amount")).cast(MONEY)
    return held.withColumn("market_value", value).withColumn("gain", gain).drop("last_price")


def customer_positions(holdings: DataFrame) -> DataFrame:
    """The holdings with at least one priced trade; closed positions stay."""
    return holdings.where(F.col("trade_count") > 0).drop("unpriced_trades")


def daily_returns(sheet: DataFrame) -> DataFrame:
    """Per ticker, the array of its returns on all sheet dates but the first; 0 where a price is missing."""
    by_date = Window.partitionBy("stock_ticker").orderBy("date")
    price = F.col("price").cast("double")
    moves = sheet_prices(sheet).select(
        "date", "stock_ticker",
        F.coalesce(F.try_divide(price, F.lag(price).over(by_date)) - 1, F.lit(0.0)).alias("move"),
        F.row_number().over(by_date).alias("day"))
    ordered = F.sort_array(F.collect_list(F.when(F.col("day") > 1, F.struct("day", "move"))))
    return moves.groupBy("stock_ticker").agg(F.transform(ordered, lambda d: d["move"]).alias("moves"))


def _daily_loss(moves: dict[str, list[float]]) -> Callable[..., Column]:
    """Function of a customer's tickers and their values: the loss that one day in twenty exceeded.

    ``moves`` holds each ticker's past daily returns. Null if there are none.
    """
    tickers, days = pd.Index(list(moves), dtype=object), max(map(len, moves.values()), default=0)
    # The last row stands for tickers without returns.
    table = np.array([*moves.values(), [np.nan] * days], dtype=float)
    place = RISK_QUANTILE * (days - 1)
    low = math.floor(place)
    high = min(low + 1, days - 1)

    @F.pandas_udf("double")
    def loss(held: pd.Series, values: pd.Series) -> pd.Series:
        losses = np.full(len(held), np.nan)
        step = max(1, SIMULATED_AT_ONCE // max(1, days))
        for start in range(0, len(held) if days else 0, step):
            part = held.iloc[start:start + step]
            sizes = part.map(len).to_numpy()
            first = np.cumsum(sizes) - sizes
            row = tickers.get_indexer(np.concatenate(part.to_list()))
            value = np.concatenate(values.iloc[start:start + step].to_list())
            results = np.zeros((len(part), days))
            for k in range(sizes.max()):
                customers = np.flatnonzero(sizes > k)
                position = first[customers] + k
                results[customers] += value[position, None] * table[row[position]]
            results.partition([low, high], axis=1)
            below = results[:, low]
            losses[start:start + step] = -(below + (place - low) * (results[:, high] - below))
        return pd.Series(losses)
    return loss


def portfolio_risk(positions: DataFrame, returns: DataFrame) -> DataFrame:
    """Per customer: exposure, net value and the loss that one day in twenty exceeded.

    The past daily returns of all tickers are one small table, as the price
    sheet is. Each task has it and simulates the days of many customers at
    once, without a row per customer and day.
    """
    loss = _daily_loss({r["stock_ticker"]: r["moves"] for r in returns.select("stock_ticker", "moves").collect()})
    value = F.col("market_value")
    held = (positions.where(value != 0).groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("position_count"),
                 F.sum(F.abs(value)).cast(MONEY).alias("exposure"),
                 F.sum(value).cast(MONEY).alias("net_value"),
                 F.sort_array(F.collect_list(F.struct("stock_ticker", value.cast("double").alias("value"))))
                 .alias("held")))
    return held.select("customer_id", "position_count", "exposure", "net_value",
                       loss("held.stock_ticker", "held.value").alias("value_at_risk"))


def unusual_trades(trades: DataFrame) -> DataFrame:
    """Clean trades whose quantity lies over three deviations from the customer's earlier days.

    Quantities are summed per customer and day first, so the running window
    holds one row per day even for a customer with a tenth of all trades. The
    sums are exact decimals; the deviation doesn't lose digits.
    """
    q = F.col("quantity").cast("decimal(19,0)")
    daily = trades.groupBy("customer_id", "timestamp").agg(
        F.count(F.lit(1)).alias("n"), F.sum(q).alias("total"), F.sum((q * q).cast("decimal(38,0)")).alias("squares"))
    before = (Window.partitionBy("customer_id").orderBy("timestamp")
              .rowsBetween(Window.unboundedPreceding, -1))
    past = daily.select("customer_id", "timestamp",
                        *[F.sum(c).over(before).cast("bigint" if c == "n" else "decimal(38,0)").alias(c)
                          for c in ("n", "total", "squares")])
    n = F.col("n")
    spread = n.cast("decimal(19,0)") * F.col("squares") - F.col("total") * F.col("total")
    habits = past.where(n > MIN_EARLIER_TRADES).select(
        "customer_id", "timestamp", n.alias("earlier_trades"),
        (F.col("total").cast("double") / n).alias("usual_quantity"),
        F.sqrt(spread.cast("double") / n / (n - 1)).alias("deviation")).where(F.col("deviation") > 0)
    z = (F.col("quantity") - F.col("usual_quantity")) / F.col("deviation")
    return (trades.join(habits, ["customer_id", "timestamp"])
            .withColumn("z_score", z).where(F.abs("z_score") > UNUSUAL_Z)
            .select("transaction_id", "timestamp", "customer_id", "stock_ticker", "transaction_type", "quantity",
                    "earlier_trades", "usual_quantity", "z_score"))
