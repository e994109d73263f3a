"""Hourly figures that are final: an hour is closed once, and what comes too late is counted apart.

A message is late if its partition had already reached a time more than the
allowed lateness after it. An hour closes when every partition is past its end
by that much; from then on no message on time can belong to it. The rule looks
at offsets only, so it doesn't matter how the stream is cut into batches.

Each run reads the messages that the topic holds beyond the last run. Between
runs it keeps the trades of hours still open, the place reached in each
partition, and the digests of trades counted before, by which later
redeliveries are known. All of it is published at once with the newly closed
hours, so a run that fails is simply done again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.operators.timeline import running
from tradelens.session import lasting_folder
from tradelens.sources.published import PublishedTables
from tradelens.sources.tables import read_table, table_path
from tradelens.streaming.live_volume import HOUR_SECONDS
from tradelens.streaming.messages import MESSAGE_KEYS
from tradelens.streaming.trade_log import take_in

MEASURES = ["stock_ticker", "quantity", "total_trade_amount"]
#: Messages of a partition that are put in order by one task.
BLOCK_OFFSETS = 100_000

OPEN = "trade string, published_at timestamp, stock_ticker string, quantity bigint, total_trade_amount double"
TABLES = {
    "progress": "msg_partition int, msg_offset bigint, published_at timestamp",
    "open_trades": OPEN,
    "late_deliveries": OPEN,
    "counted_trades": "trade string",
    "closed_hours": "window_start timestamp, stock_ticker string, trade_count bigint, total_volume bigint, "
                    "total_trade_amount double",
}


def _hour(time: Column) -> Column:
    return F.timestamp_seconds(F.floor(F.unix_seconds(time) / HOUR_SECONDS) * HOUR_SECONDS)


def _once(trades: DataFrame) -> DataFrame:
    """One row per trade, at its earliest delivery among the given ones."""
    return trades.groupBy("trade").agg(F.min("published_at").alias("published_at"),
                                       *[F.max(c).alias(c) for c in MEASURES])


def _totals(trades: DataFrame) -> DataFrame:
    return (trades.groupBy(_hour(F.col("published_at")).alias("window_start"), "stock_ticker")
            .agg(F.count(F.lit(1)).alias("trade_count"), F.sum("quantity").alias("total_volume"),
                 F.sum("total_trade_amount").alias("total_trade_amount")))


class HourBook:
    """The closed hours of a topic and what is needed to go on, in one folder.

    ``partitions`` is the number of the topic's partitions: no hour closes
    before all of them have been heard from.
    """

    def __init__(self, spark: SparkSession, folder: str, partitions: int, lateness_seconds: int = HOUR_SECONDS):
        self.spark, self.folder, self.partitions = spark, folder, partitions
        self.lateness = F.expr(f"INTERVAL '{lateness_seconds}' SECOND")

    def _read(self) -> dict[str, DataFrame]:
        paths = PublishedTables(self.spark, self.folder).paths()
        return {name: self.spark.read.schema(schema).parquet(*paths[name]) if name in paths
                else self.spark.createDataFrame([], schema) for name, schema in TABLES.items()}

    def advance(self, topic_path: str) -> None:
        """Take in the topic's new messages and close the hours that are over."""
        delivered, last = take_in(self.spark, topic_path, self.folder, MEASURES), self._read()
        reached = {r.msg_partition: r for r in last["progress"].collect()}
        old = reduce(Column.__or__, [(F.col("msg_partition") == p) & (F.col("msg_offset") <= r.msg_offset)
                                     for p, r in reached.items()], F.lit(False))
        before = last["progress"].select("msg_partition", F.col("published_at").alias("reached"))
        news = running(delivered.where(~old), ["msg_partition"], ["msg_offset"],
                       F.floor(F.col("msg_offset") / BLOCK_OFFSETS), {"latest": ("max", F.col("published_at"))})
        late = F.greatest("latest", "reached") > F.col("published_at") + self.lateness

        book = PublishedTables(self.spark, self.folder)
        judged = book.write("judged", news.join(before, "msg_partition", "left")
                            .withColumn("late", F.coalesce(late, F.lit(False))))
        progress = book.write("progress", judged.select(*MESSAGE_KEYS, "published_at").unionByName(last["progress"])
                              .groupBy("msg_partition").agg(F.max("msg_offset").alias("msg_offset"),
                                                            F.max("published_at").alias("published_at")))
        trades = judged.where(F.col("trade").isNotNull())
        book.append("late_deliveries", trades.where("late").select("trade", "published_at", *MEASURES))
        waiting = _once(trades.where("NOT late").select("trade", "published_at", *MEASURES)
                        .unionByName(last["open_trades"]))
        waiting = book.write("waiting", waiting.join(last["counted_trades"], "trade", "left_anti"))

        over = F.lit(False)
        if progress.count() >= self.partitions:
            over = F.col("published_at") < progress.select(_hour(F.min("published_at") - self.lateness)).scalar()
        book.append("closed_hours", _totals(waiting.where(over)))
        book.append("counted_trades", waiting.where(over).select("trade"))
        book.write("open_trades", waiting.where(~over))
        book.publish()

    def hours(self) -> DataFrame:
        """All hours so far, the open ones as they stand, with the trades that came too late beside them."""
        book = self._read()
        on_time = book["counted_trades"].unionByName(book["open_trades"].select("trade"))
        late = _totals(_once(book["late_deliveries"]).join(on_time, "trade", "left_anti"))
        counted = book["closed_hours"].unionByName(_totals(book["open_trades"]))
        none = F.lit(None)
        return (counted.withColumn("late_trades", F.lit(0).cast("long"))
                .unionByName(late.select("window_start", "stock_ticker", F.lit(0).cast("long").alias("trade_count"),
                                         none.cast("long").alias("total_volume"),
                                         none.cast("double").alias("total_trade_amount"),
                                         F.col("trade_count").alias("late_trades")))
                .groupBy("window_start", "stock_ticker")
                .agg(*[F.sum(c).alias(c) for c in ("trade_count", "total_volume", "total_trade_amount", "late_trades")]))


def closed_hour_volume_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly figures of the whole trade topic, and how many trades came too late for their hour."""
    partitions = read_table(spark, data_dir, "trade_messages").select("msg_partition").distinct().count()
    book = HourBook(spark, lasting_folder(spark, "closed_hours"), partitions)
    book.advance(table_path(data_dir, "trade_messages"))
    return book.hours()


# Reference SQL (DuckDB) over the raw topic.
CLOSED_HOUR_VOLUME_SQL = """
    WITH judged AS (
        SELECT *, coalesce(MAX(published_at) OVER (PARTITION BY msg_partition ORDER BY msg_offset
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) > published_at + INTERVAL 1 HOUR, false) AS late,
               CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN payload::JSON END AS j
        FROM trade_messages),
    trades AS (
        SELECT payload, any_value(j) AS j, MIN(published_at) FILTER (WHERE NOT late) AS on_time,
               MIN(published_at) AS first_at
        FROM judged WHERE j IS NOT NULL AND NOT list_contains(json_keys(j), 'EOS') GROUP BY payload)
    SELECT date_trunc('hour', coalesce(on_time, first_at)) AS window_start, j->>'stock_ticker' AS stock_ticker,
           COUNT(on_time) AS trade_count,
           CAST(SUM(CAST(j->>'quantity' AS BIGINT)) FILTER (WHERE on_time IS NOT NULL) AS BIGINT) AS total_volume,
           SUM(CAST(j->>'total_trade_amount' AS DOUBLE)) FILTER (WHERE on_time IS NOT NULL) AS total_trade_amount,
           COUNT(*) - COUNT(on_time) AS late_trades
    FROM trades GROUP BY 1, 2"""
