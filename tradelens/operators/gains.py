"""Realized gains: each sale matched with the purchases whose shares it used up, oldest first.

No queue is kept. Shares bought lie end to end on a line, in the order of
purchase. Shares sold lie on the same line, in the order of sale, without
those sold beyond what was held. A sale and a purchase match where they
overlap, so the matches are the pieces between neighbouring ends on the line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.operators.integrate import broadcast_if_small
from tradelens.operators.portfolio import MONEY
from tradelens.operators.timeline import running

HOLDING = ["customer_id", "stock_ticker"]
#: Trades of one customer in one ticker that one task works through; larger holdings are cut into blocks.
HOLDING_TRADES = 1_000_000
#: Shares on the line that are put in order by one task.
BLOCK_SHARES = 1_000_000


def realized_gains(trades: DataFrame, prices: DataFrame) -> DataFrame:
    """One row per sale and purchase with matched shares: their number, gain and holding time.

    ``trades`` are clean trades, ``prices`` comes from ``calendar_prices``;
    trades without a price are left out. Sales of shares not held match
    nothing and don't use up later purchases.

    The trades are shuffled once, by holding. Only holdings too large for one
    task, of which there are few, take the longer way over blocks.
    """
    priced = (trades.join(broadcast_if_small(prices.select("timestamp", "stock_ticker", "price")),
                          ["timestamp", "stock_ticker"]).where("quantity > 0")
              .select(*HOLDING, "timestamp", "transaction_id", (F.col("transaction_type") == "BUY").alias("buys"),
                      "quantity", "price"))
    large = (priced.groupBy(*HOLDING).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > HOLDING_TRADES)
             .select(*HOLDING))
    found = large.collect()
    if not found:
        return _matches(priced.repartition(*HOLDING), in_blocks=False)
    large = F.broadcast(trades.sparkSession.createDataFrame(found, large.schema))
    return (_matches(priced.join(large, HOLDING, "left_anti").repartition(*HOLDING), in_blocks=False)
            .unionByName(_matches(priced.join(large, HOLDING, "left_semi"), in_blocks=True)))


def _matches(priced: DataFrame, in_blocks: bool) -> DataFrame:
    """The matched sales and purchases of priced trades."""
    buys = F.col("buys")
    priced = priced.withColumns({"bought": F.when(buys, F.col("quantity")).otherwise(0),
                                 "sold": F.when(buys, 0).otherwise(F.col("quantity"))})
    order, month = ["timestamp", "transaction_id"], F.trunc("timestamp", "month") if in_blocks else None
    stretch = F.floor(F.col("start") / BLOCK_SHARES) if in_blocks else None
    sums = running(priced, HOLDING, order, month, {"bought_before": ("sum", F.col("bought")),
                                                   "sold_before": ("sum", F.col("sold"))})
    sums = sums.withColumns({c: F.coalesce(c, F.lit(0)) for c in ("bought_before", "sold_before")})
    excess = F.col("sold_before") + F.col("sold") - F.col("bought_before") - F.col("bought")
    line = running(sums.withColumn("excess", excess), HOLDING, order, month,
                   {"unheld": ("max", F.col("excess"))})
    # shares sold so far that nobody held, before this trade and after it
    unheld, unheld_after = F.greatest("unheld", F.lit(0)), F.greatest("unheld", "excess", F.lit(0))
    start = F.when(buys, F.col("bought_before")).otherwise(F.col("sold_before") - unheld)
    stop = F.when(buys, F.col("bought_before") + F.col("bought")).otherwise(
        F.col("sold_before") + F.col("sold") - unheld_after)
    side = F.struct("start", "stop", "transaction_id", "timestamp", "price")
    ends = (line.withColumns({"start": start, "stop": stop}).where("start < stop")
            .groupBy(*HOLDING, "start").agg(F.max(F.when(buys, side)).alias("buy"), F.max(F.when(~buys, side)).alias("sell")))
    pieces = running(ends, HOLDING, ["start"], stretch,
                     {"last_buy": ("max", F.col("buy")), "last_sell": ("max", F.col("sell"))})
    buy, sell = F.coalesce("buy", "last_buy"), F.coalesce("sell", "last_sell")
    matched = pieces.select(*HOLDING, "start", buy.alias("buy"), sell.alias("sell")).withColumn(
        "quantity", F.least("buy.stop", "sell.stop") - F.col("start"))
    gain = F.col("quantity").cast("decimal(19,0)") * (F.col("sell.price") - F.col("buy.price"))
    return (matched.where(F.col("buy").isNotNull() & F.col("sell").isNotNull() & (F.col("quantity") > 0))
            .select(F.col("sell.transaction_id").alias("sell_id"), F.col("buy.transaction_id").alias("buy_id"), *HOLDING,
                    F.col("sell.timestamp").alias("sell_date"),
                    F.date_diff("sell.timestamp", "buy.timestamp").alias("holding_days"), "quantity",
                    gain.cast(MONEY).alias("gain")))
