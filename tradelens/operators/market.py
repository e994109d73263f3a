"""Stock prices over time: gaps in the sheet, swings and falls, and a forecast for the next day.

The price sheet holds a row per trading day and a column per ticker, whatever
the number of trades, so plain windows per ticker suffice here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tradelens.operators.prices import forward_fill, unpivot_prices

WINDOW_DAYS = 20
#: A price this far (in logarithms) from the median of the last days counts as a jump.
JUMP = 0.3
MEDIAN_DAYS = 5


def by_date() -> WindowSpec:
    return Window.partitionBy("stock_ticker").orderBy("date")


def price_gaps(sheet: DataFrame) -> DataFrame:
    """Unbroken runs of sheet dates without a price: ticker, first and last date, and the last price before."""
    known = F.when(F.col("stock_price").isNotNull(), F.struct(F.col("date").alias("last_price_date"),
                                                              F.col("stock_price").alias("last_price")))
    return (unpivot_prices(sheet).withColumn("known", F.last(known, ignorenulls=True).over(by_date()))
            .where(F.col("stock_price").isNull())
            .groupBy("stock_ticker", "known").agg(F.min("date").alias("gap_start"), F.max("date").alias("gap_end"))
            .select("stock_ticker", "gap_start", "gap_end", "known.last_price_date", "known.last_price"))


def held_prices(sheet: DataFrame) -> DataFrame:
    """``(date, stock_ticker, price)`` for each sheet date: the latest price above zero so far, or null."""
    price = F.when(F.col("stock_price") > 0, F.col("stock_price"))
    return forward_fill(unpivot_prices(sheet).select("date", "stock_ticker", price.alias("price")), "price")


def ticker_volatility(sheet: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Per sheet date and ticker: price, deviation of the last ``days`` returns, and the largest fall among them.

    The fall compares each price with the highest one before it. Either figure
    is null until all its ``days`` values exist.
    """
    moves = held_prices(sheet).withColumn("move", F.log(F.col("price") / F.lag("price").over(by_date())))
    recent = by_date().rowsBetween(1 - days, 0)
    fall = F.aggregate(
        F.collect_list("price").over(recent),
        F.struct(F.lit(0.0).alias("peak"), F.lit(0.0).alias("fall")),
        lambda seen, price: F.struct(
            F.greatest(seen["peak"], price).alias("peak"),
            F.least(seen["fall"], price / F.greatest(seen["peak"], price) - 1).alias("fall")),
        lambda seen: seen["fall"])
    return moves.select(
        "date", "stock_ticker", "price",
        F.when(F.count("move").over(recent) == days, F.stddev_samp("move").over(recent)).alias("volatility"),
        F.when(F.count("price").over(recent) == days, fall).alias("largest_fall"))


def price_forecast(sheet: DataFrame) -> DataFrame:
    """For each ticker and date with a price, the price expected on the next trading day.

    Prices wander, so the last one is the best guess, except after a jump:
    most jumps are errors or short scares and go back. Which share of a jump
    is gone a day later is learnt from the earlier jumps of all tickers.
    ``beats_last_price`` tells for each ticker whether this was better on
    average than keeping the last price, judged on every day with a next one.
    """
    prices = held_prices(sheet).where(F.col("price").isNotNull())
    log_price = F.log("price")
    lately = F.array_sort(F.collect_list(log_price).over(by_date().rowsBetween(1 - MEDIAN_DAYS, 0)))
    away = log_price - F.get(lately, F.floor(F.size(lately) / 2).cast("int"))
    moves = prices.withColumns({
        "jump": F.when(F.abs(away) > JUMP, away).otherwise(0.0),
        "move": log_price - F.lag(log_price).over(by_date()),
        "next_price": F.lead("price").over(by_date())}).withColumn("last_jump", F.lag("jump").over(by_date()))
    # one row a sheet date, so the window over all dates stays small
    so_far = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    learnt = (moves.groupBy("date")
              .agg(F.sum(-F.col("last_jump") * F.col("move")).alias("back"),
                   F.sum(F.col("last_jump") * F.col("last_jump")).alias("size"))
              .select("date", F.try_divide(F.sum("back").over(so_far), F.sum("size").over(so_far)).alias("share")))
    share = F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.coalesce("share", F.lit(0.0))))
    forecast = F.when(F.col("jump") == 0, F.col("price")).otherwise(F.col("price") * F.exp(-share * F.col("jump")))
    ticker = Window.partitionBy("stock_ticker")
    error = F.avg(F.abs(F.log(F.col("forecast") / F.col("next_price")))).over(ticker)
    kept = F.avg(F.abs(F.log(F.col("price") / F.col("next_price")))).over(ticker)
    return (moves.join(learnt, "date").withColumn("forecast", forecast)
            .select("date", "stock_ticker", "price", "forecast", "next_price",
                    F.coalesce(error < kept, F.lit(False)).alias("beats_last_price")))
