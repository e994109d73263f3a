"""Trades, shares and money per ticker and hour, kept right while the topic grows.

The stream appends one small row per delivered message to a file sink, under
a checkpoint: a restart neither loses nor repeats a delivery. The hourly view
is computed from the sink when it is read. A message may be redelivered at any
later time, so no watermark could bound the state of a streaming aggregate
without losing trades; the sink needs none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.session import lasting_folder
from tradelens.sources.tables import table_path
from tradelens.streaming.consume import drain_to_files, file_topic, read_sink
from tradelens.streaming.messages import RECORD_JSON, payload_kind

HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS


def hour_start(published_at: Column) -> Column:
    """Start of the hour of a zoneless UTC time, as an instant, whatever the session's time zone is."""
    seconds = F.unix_date(F.to_date(published_at)).cast("long") * DAY_SECONDS + F.hour(published_at) * HOUR_SECONDS
    return F.timestamp_seconds(seconds)


def deliveries(messages: DataFrame) -> DataFrame:
    """One row per delivered trade record; ``payload_hash`` is equal for deliveries of one trade."""
    record = F.from_json(F.col("payload"), RECORD_JSON)
    return (messages.where(payload_kind(F.col("payload")) == "record")
            .select(F.sha2("payload", 256).alias("payload_hash"), "published_at",
                    *[record[c].alias(c) for c in ("stock_ticker", "quantity", "total_trade_amount")]))


def hourly_volume(delivered: DataFrame) -> DataFrame:
    """Per hour and ticker: trades, shares and money; each trade counts at its first delivery."""
    measures = ["stock_ticker", "quantity", "total_trade_amount"]
    once = delivered.groupBy("payload_hash").agg(
        F.min("published_at").alias("published_at"), *[F.max(c).alias(c) for c in measures])
    return (once.groupBy(hour_start(F.col("published_at")).alias("window_start"), "stock_ticker")
            .agg(F.count(F.lit(1)).alias("trade_count"), F.sum("quantity").alias("total_volume"),
                 F.sum("total_trade_amount").alias("total_trade_amount")))


def live_trade_volume(spark: SparkSession, topic_path: str, folder: str) -> DataFrame:
    """Take in what the topic holds beyond the last run in ``folder``, then return the hourly view."""
    stream = deliveries(file_topic(spark, topic_path))
    drain_to_files(stream, f"{folder}/deliveries", f"{folder}/checkpoint")
    return hourly_volume(read_sink(spark, f"{folder}/deliveries", stream))


def live_trade_volume_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly view of the whole trade topic."""
    return live_trade_volume(spark, table_path(data_dir, "trade_messages"), lasting_folder(spark, "live_trade_volume"))


# Reference SQL (DuckDB) over the raw topic.
LIVE_TRADE_VOLUME_SQL = """
    WITH objects AS (
        SELECT payload, published_at,
               CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN payload::JSON END AS j
        FROM trade_messages),
    trades AS (SELECT payload, any_value(j) AS j, MIN(published_at) AS first_at FROM objects
               WHERE j IS NOT NULL AND NOT list_contains(json_keys(j), 'EOS') GROUP BY payload)
    SELECT date_trunc('hour', first_at) AS window_start, j->>'stock_ticker' AS stock_ticker,
           COUNT(*) AS trade_count, CAST(SUM(CAST(j->>'quantity' AS BIGINT)) AS BIGINT) AS total_volume,
           SUM(CAST(j->>'total_trade_amount' AS DOUBLE)) AS total_trade_amount
    FROM trades GROUP BY 1, 2"""
