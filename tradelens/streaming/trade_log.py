"""Trades of the topic as they were delivered, and views of them that don't depend on when they arrived.

A stream appends one small row per message to a file sink, under a checkpoint:
a restart neither loses nor repeats a message. Late and redelivered messages
can change what earlier ones mean, at any later time, so the views below are
computed from the sink when they are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.operators.cleaning import SIDES, regular_text
from tradelens.operators.timeline import running
from tradelens.streaming.consume import drain_to_files, file_topic, read_sink
from tradelens.streaming.messages import MESSAGE_KEYS, RECORD_JSON, payload_kind

SESSION_GAP_SECONDS = 30 * 60


def utc_instant(time: Column) -> Column:
    """A zoneless UTC time as an instant, whatever the session's time zone is."""
    micros = F.timestamp_diff("MICROSECOND", F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"), time)
    return F.timestamp_micros(micros)


def deliveries(messages: DataFrame, fields: list[str]) -> DataFrame:
    """Every message of a topic (batch or stream) with its place and time, and ``fields`` of its trade.

    ``trade`` digests the payload, so it is equal for all deliveries of one
    trade. It is null, like the fields, for end markers and bad payloads.
    """
    is_trade = payload_kind(F.col("payload")) == "record"
    record = F.from_json(F.when(is_trade, F.col("payload")), RECORD_JSON)
    return messages.select(*MESSAGE_KEYS, utc_instant(F.col("published_at")).alias("published_at"),
                           F.when(is_trade, F.sha2("payload", 256)).alias("trade"),
                           *[record[name].alias(name) for name in fields])


def take_in(spark: SparkSession, topic_path: str, folder: str, fields: list[str]) -> DataFrame:
    """All deliveries so far, after adding what the topic holds beyond the last run in ``folder``."""
    stream = deliveries(file_topic(spark, topic_path), fields)
    drain_to_files(stream, f"{folder}/deliveries", f"{folder}/checkpoint")
    return read_sink(spark, f"{folder}/deliveries", stream)


def first_deliveries(delivered: DataFrame) -> DataFrame:
    """Each trade once, as it was first published."""
    rest = [c for c in delivered.columns if c not in ("published_at", "trade", *MESSAGE_KEYS)]
    first = F.min(F.struct("published_at", *MESSAGE_KEYS, *rest))
    return delivered.where(F.col("trade").isNotNull()).groupBy("trade").agg(first.alias("first")).select("first.*")


def signed_quantity() -> Column:
    """Shares that a trade adds to a holding."""
    return F.when(F.col("transaction_type") == "BUY", F.col("quantity")).otherwise(-F.col("quantity"))


def live_positions(delivered: DataFrame, clean_trades: DataFrame) -> DataFrame:
    """What each streamed trade leaves of its customer's holding, on top of all earlier clean trades.

    Trades apply in the order in which they were published. Those without
    customer, ticker, quantity or a known side are left out.
    """
    trades = first_deliveries(delivered).withColumns({
        "stock_ticker": regular_text(F.col("stock_ticker")), "transaction_type": regular_text(F.col("transaction_type"))})
    trades = trades.where(F.col("customer_id").isNotNull() & F.col("stock_ticker").isNotNull()
                          & (F.col("quantity") >= 0) & F.col("transaction_type").isin(SIDES))
    holding = ["customer_id", "stock_ticker"]
    held = clean_trades.groupBy(*holding).agg(F.sum(signed_quantity()).alias("held"))
    before = F.coalesce("held", F.lit(0)) + F.coalesce("streamed", F.lit(0))
    return (running(trades, holding, ["published_at", *MESSAGE_KEYS], F.date_trunc("hour", "published_at"),
                    {"streamed": ("sum", signed_quantity())})
            .join(held, holding, "left").withColumn("position_before", before)
            .withColumn("position_after", F.col("position_before") + signed_quantity())
            .select(*MESSAGE_KEYS, "transaction_id", *holding, "transaction_type", "quantity", "position_before",
                    "position_after",
                    ((F.col("transaction_type") == "SELL") & (F.col("position_after") < 0)).alias("oversold")))


def trading_sessions(delivered: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Bursts of trades per customer: a trade starts a new one if the last trade is longer ago than the gap."""
    trades = first_deliveries(delivered).where(F.col("customer_id").isNotNull())
    order, hour = ["published_at", *MESSAGE_KEYS], F.date_trunc("hour", "published_at")
    spaced = running(trades, ["customer_id"], order, hour, {"last_at": ("max", F.col("published_at"))})
    apart = F.timestamp_diff("MICROSECOND", F.col("last_at"), F.col("published_at")) > gap_seconds * 1_000_000
    opens = F.coalesce(apart, F.lit(True)).cast("long")
    numbered = running(spaced, ["customer_id"], order, hour, {"earlier": ("sum", opens)})
    return (numbered.groupBy("customer_id", (F.coalesce("earlier", F.lit(0)) + opens).alias("session"))
            .agg(F.min("published_at").alias("session_start"), F.max("published_at").alias("session_end"),
                 F.count(F.lit(1)).alias("trade_count"), F.sum("total_trade_amount").alias("total_trade_amount"))
            .drop("session"))
