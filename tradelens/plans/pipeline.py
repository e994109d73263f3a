"""The trade pipeline end to end, with each stage written as a table.

    raw tables -> integrated table -> 5% stream holdout / 95% batch part
    batch part -> code book -> encoded batch rows
    trade topic -> parsed records -> encoded with the frozen book -> stream sink
    encoded batch + stream sink -> final table -> decoded -> reporting marts

Every stage but the encoded batch, and the final table where only reports need
it, is written to the run's folder under the shared root and read back before
the next stage uses it. That cuts the lineage (a lost executor recomputes from
the last written stage, not from the raw files) and keeps later stages from
recomputing earlier ones. What a later run goes on from, the frozen code book
and the stream sink with its checkpoint, can lie in a folder that outlasts the
run.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property, partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelens.operators.encoding import (build_codebook, decode_table, encode_passthrough,
                                          encode_table, encoded_columns, first_seen_codebook,
                                          load_codebook, save_codebook)
from tradelens.operators.reshape import conform_schema
from tradelens.operators.sampling import HOLDOUT_RANK_SQL, hash_bucket, label_holdout, overlap_ids
from tradelens.plans import analytics as A
from tradelens.plans import marts as M
from tradelens.plans.sql import over_base
from tradelens.plans.workload import Workload
from tradelens.schemas import DIM_CUSTOMER, DIM_DATE, DIM_STOCK, INTEGRATED_COLUMNS, TRADES, WIDE_COLUMNS
from tradelens.session import lasting_folder, output_place, run_folder
from tradelens.sources.codebooks import save_and_read_back
from tradelens.sources.database import Database, embedded_url, load_and_verify, session_database
from tradelens.sources.published import PublishedTables, read_in_order
from tradelens.sources.tables import table_path
from tradelens.streaming.consume import drain_to_files, file_topic, read_sink
from tradelens.streaming.messages import (parse_trade_messages, publish_messages, quarantine,
                                          records_as_trades)

HOLDOUT_FRACTION = 0.05
SPLIT_SEED = 42
STAGE_THREADS = 4


class TradePipeline:
    """One run of the pipeline over a data folder, writing under its own run folder.

    With a ``lasting_dir`` the run takes over the code book found there and
    reads the topic on from where the last run stopped.
    """

    def __init__(self, spark: SparkSession, data_dir: str, run_dir: str | None = None,
                 database: Database | None = None, lasting_dir: str | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.tables = Workload(spark, data_dir)
        self.run_dir = run_dir or run_folder(spark, "pipeline")
        self.lasting_dir = lasting_dir or self.run_dir
        self._database = database

    @cached_property
    def database(self) -> Database:
        return self._database or Database(self.spark, embedded_url(self.run_dir))

    def stage(self, name: str, df: DataFrame, order: list[str] | None = None) -> DataFrame:
        """Write ``df`` as the run's table ``name`` and read it back.

        The frame is written as its plan partitions it. With ``order`` the
        table is written sorted (range partitioned, so its files are in
        order) and read back sorted.
        """
        path = f"{self.run_dir}/{name}"
        if order:
            df.orderBy(*order).write.mode("overwrite").parquet(path)
            return self.spark.read.parquet(path).orderBy(*order)
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Write a report in its own row order and read it back in that order."""
        path = f"{self.run_dir}/{name}"
        df.write.mode("overwrite").parquet(path)
        return self.published(name)

    def published(self, name: str) -> DataFrame:
        """A report of this run, in its own row order."""
        return read_in_order(self.spark, f"{self.run_dir}/{name}")

    def stage_many(self, frames: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Stage independent frames, submitting their jobs from a few threads.

        Small aggregates each leave most of the cluster idle; submitted side
        by side, the scheduler runs their tasks together. Returns the tables
        read back, by name.
        """
        with ThreadPoolExecutor(max_workers=STAGE_THREADS) as pool:
            staged = pool.map(lambda item: self.publish(*item), frames.items())
            return dict(zip(frames, staged))

    @cached_property
    def bucketed(self) -> DataFrame:
        """The integrated table with each row's ``bucket`` for the split, so that rows are hashed once."""
        return self.stage("integrated", with_buckets(self.tables.integrated))

    @cached_property
    def integrated(self) -> DataFrame:
        return self.bucketed.drop("bucket")

    def build_on(self, integrated: DataFrame) -> None:
        """Go on from an integrated table that is already written."""
        self.integrated, self.bucketed = integrated, self.stage("integrated", with_buckets(integrated))

    @cached_property
    def labeled(self) -> DataFrame:
        """The integrated table with each row's ``part``: 'stream' for the holdout, else 'batch'.

        A row's bucket tells its part, so the table isn't written again. Only the few rows in the
        bucket of the cut are ranked, and written with their part.
        """
        return label_holdout(self.bucketed, HOLDOUT_FRACTION, SPLIT_SEED, "part", bucket="bucket",
                             keep=partial(self.stage, "near_cut"))

    @property
    def stream_part(self) -> DataFrame:
        return rows_of_part(self.labeled, "stream")

    @property
    def batch_part(self) -> DataFrame:
        return rows_of_part(self.labeled, "batch")

    @cached_property
    def parts(self) -> tuple[DataFrame, DataFrame]:
        """The stream holdout and the batch part, written at once with a column that tells them apart.

        A folder for each part would have every task sort its rows by part first.
        """
        written = self.stage("split", self.labeled)
        return rows_of_part(written, "stream"), rows_of_part(written, "batch")

    @cached_property
    def codebook(self) -> DataFrame:
        path = f"{self.lasting_dir}/codebook"
        try:
            return load_codebook(self.spark, path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
        save_codebook(build_codebook(self.batch_part), path)
        return load_codebook(self.spark, path)

    @cached_property
    def encoded_batch(self) -> DataFrame:
        return self.stage("encoded_batch", encode_table(self.batch_part, self.codebook))

    def encoded_stream(self, topic: DataFrame) -> DataFrame:
        """Records of a (streaming) topic encoded with the frozen book, in the encoded layout."""
        records = records_as_trades(parse_trade_messages(topic))
        return encode_table(records, self.codebook).select(*encoded_columns(self.codebook))

    def consume(self, topic_path: str | None = None) -> DataFrame:
        """Add what the topic holds beyond the last run to the stream sink; return all rows of the sink."""
        topic = file_topic(self.spark, topic_path or table_path(self.data_dir, "trade_messages"))
        encoded = self.encoded_stream(topic)
        sink = f"{self.lasting_dir}/stream_sink"
        drain_to_files(encoded, sink, f"{self.lasting_dir}/checkpoints/stream_sink")
        return read_sink(self.spark, sink, encoded)

    @cached_property
    def final_rows(self) -> DataFrame:
        """Encoded batch rows plus the stream sink's rows, in no order.

        The batch is encoded on its way into the final table, without a table of its own.
        """
        streamed = self.consume()
        cols = encoded_columns(self.codebook)
        return encode_table(self.batch_part, self.codebook).select(*cols).unionByName(streamed.select(*cols))

    @cached_property
    def final(self) -> DataFrame:
        """The final rows sorted by transaction_id."""
        return self.stage("final_table", self.final_rows, order=["transaction_id"])

    def publish_final(self) -> DataFrame:
        """The final table, also replacing ``final_stocks`` in the database."""
        self.database.replace(self.final_rows, "final_stocks")
        return self.final

    @cached_property
    def decoded(self) -> DataFrame:
        return decode_table(self.final, self.codebook)

    @cached_property
    def report_rows(self) -> DataFrame:
        """The final rows decoded and written in no order, as reports sort their own results."""
        return self.stage("decoded_final", decode_table(self.final_rows, self.codebook))

    def publish_marts(self, run_time: dt.datetime | None = None, reports: PublishedTables | None = None) -> DataFrame:
        """Write every dashboard mart from the decoded final table, then the catalog.

        They replace their earlier versions among the published ``reports``,
        or stay in the run's folder.
        """
        run_time = run_time or dt.datetime.now(dt.timezone.utc)
        marts = {name: build(self.report_rows) for name, (build, _) in M.DASHBOARD_MARTS.items()}
        if reports is None:
            tables = self.stage_many({f"marts/{name}": mart for name, mart in marts.items()})
            written = {name: tables[f"marts/{name}"] for name in marts}
            return self.stage("marts/mart_catalog", mart_catalog(self.spark, written, run_time))
        with ThreadPoolExecutor(max_workers=STAGE_THREADS) as pool:
            written = dict(zip(marts, pool.map(lambda item: reports.write(*item), marts.items())))
        catalog = reports.write("mart_catalog", mart_catalog(self.spark, written, run_time))
        reports.publish()
        return catalog


def with_buckets(integrated: DataFrame) -> DataFrame:
    """The integrated table with the column ``bucket`` that its split goes by."""
    return integrated.withColumn("bucket", hash_bucket(integrated, SPLIT_SEED))


def rows_of_part(labeled: DataFrame, part: str) -> DataFrame:
    return labeled.where(F.col("part") == part).drop("part")


def mart_catalog(spark: SparkSession, marts: dict[str, DataFrame], run_time: dt.datetime) -> DataFrame:
    """Name, rows, description and run time of each written dashboard mart."""
    rows = [(name, marts[name].count(), description, run_time)
            for name, (_, description) in M.DASHBOARD_MARTS.items()]
    return spark.createDataFrame(
        rows, "table_name string, row_count bigint, description string, created_at timestamp")


def split_stream_holdout(pipeline: TradePipeline) -> DataFrame:
    """Row counts of the two parts and the ids they share."""
    stream, batch = pipeline.parts
    shared = overlap_ids(stream, batch)
    rows = [("stream", stream.count(), shared), ("batch", batch.count(), shared)]
    return pipeline.spark.createDataFrame(rows, "part string, row_count bigint, overlap_ids bigint")


def split_stream_holdout_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the integrated table 5/95, write both parts and report their sizes and overlap."""
    return split_stream_holdout(TradePipeline(spark, data_dir))


def build_codebook_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and read back the code book of the batch part."""
    return TradePipeline(spark, data_dir).codebook


def save_codebook_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The code book saved as CSV, database tables and JSON, as each gives it back."""
    pipeline = TradePipeline(spark, data_dir)
    return save_and_read_back(pipeline.codebook, f"{pipeline.run_dir}/codebook_export", pipeline.database)


def encode_batch_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch part encoded with its code book, written and read back."""
    return TradePipeline(spark, data_dir).encoded_batch


def consume_trade_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch rows plus every streamed record, encoded, sorted by transaction_id; published to the database.

    A further run reads the topic on from the last one's checkpoint.
    """
    return TradePipeline(spark, data_dir, database=session_database(spark),
                         lasting_dir=lasting_folder(spark, "trade_stream")).publish_final()


def decode_final_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The final table decoded back to labels."""
    return TradePipeline(spark, data_dir).decoded


def publish_reporting_marts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace every dashboard mart where readers find them, and return the mart catalog."""
    return TradePipeline(spark, data_dir).publish_marts(reports=PublishedTables(spark, output_place(spark)))


def run_trade_analytics(pipeline: TradePipeline) -> DataFrame:
    """Run the ten analytics queries on the decoded final table and write each result.

    Returns one row per result table with its row count.
    """
    tables = pipeline.stage_many({f"analytics/{name}": query(pipeline.report_rows)
                                  for name, query in A.ANALYTICS.items()})
    rows = [(name, query.__name__, tables[f"analytics/{name}"].count()) for name, query in A.ANALYTICS.items()]
    return pipeline.spark.createDataFrame(rows, "table_name string, query_name string, row_count bigint")


def run_trade_analytics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten analytics results written as tables, with their row counts."""
    return run_trade_analytics(TradePipeline(spark, data_dir))


# Analytics results republished with labels: result name, query and the
# columns that hold the labels.
DECODED_RESULTS = {
    "volume_by_ticker": (A.volume_by_ticker, ["stock_ticker"]),
    "avg_log_price_by_sector": (A.avg_log_price_by_sector, ["stock_sector"]),
    "weekend_buy_sell": (A.weekend_buy_sell, ["transaction_type"]),
    "active_customers": (A.active_customers, ["customer_id"]),
    "amount_by_weekday": (A.amount_by_weekday, ["day"]),
    "holiday_counts": (A.holiday_counts, ["period_type"]),
    "tier_buy_sell_amount": (A.tier_buy_sell_amount, ["stock_liquidity_tier", "transaction_type"]),
}


def mart_decoded_results(pipeline: TradePipeline) -> DataFrame:
    """Seven analytics results on the decoded final table, each written as a table.

    Returns the results in one long table: result name, up to two labels,
    measure name and value.
    """
    results = pipeline.stage_many({f"decoded_results/{name}": query(pipeline.report_rows)
                                   for name, (query, _) in DECODED_RESULTS.items()})
    out = None
    for name, (_, keys) in DECODED_RESULTS.items():
        result = results[f"decoded_results/{name}"]
        measure = [c for c in result.columns if c not in keys][0]
        long = result.select(
            F.lit(name).alias("result_name"),
            F.col(keys[0]).cast("string").alias("label"),
            (F.col(keys[1]).cast("string") if len(keys) > 1 else F.lit(None).cast("string")).alias("label_2"),
            F.lit(measure).alias("measure"), F.col(measure).cast("double").alias("value"))
        out = long if out is None else out.unionByName(long)
    return out


def mart_decoded_results_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven analytics results with readable labels."""
    return mart_decoded_results(TradePipeline(spark, data_dir))


def publish_trade_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stream holdout as JSON messages plus an end marker, also written to a text sink."""
    pipeline = TradePipeline(spark, data_dir)
    messages = publish_messages(pipeline.stream_part)
    table = pipeline.stage("published_messages", messages)
    table.orderBy("seq").select("value").write.mode("overwrite").text(f"{pipeline.run_dir}/published_text")
    return table.orderBy("seq")


def parse_trade_messages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic from the start: records to one sink, bad payloads to a quarantine sink."""
    run = run_folder(spark, "parse_trade_messages")
    topic_path = table_path(data_dir, "trade_messages")
    records = parse_trade_messages(file_topic(spark, topic_path))
    drain_to_files(records, f"{run}/records", f"{run}/checkpoints/records")
    bad = quarantine(file_topic(spark, topic_path))
    drain_to_files(bad, f"{run}/quarantine", f"{run}/checkpoints/quarantine")
    return read_sink(spark, f"{run}/records", records)


def label_encode_first_seen_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-appearance codes of every text and boolean column of the integrated table."""
    return first_seen_codebook(Workload(spark, data_dir).integrated)


def encode_passthrough_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic records encoded with first-seen codes; values the book lacks pass through as text.

    The book is checkpointed once, so the lookups cut from it do not rerun the star join.
    """
    w = Workload(spark, data_dir)
    book = first_seen_codebook(w.integrated).checkpoint(eager=True)
    return encode_passthrough(w.records, book)


def stream_only_table(pipeline: TradePipeline) -> DataFrame:
    """Streamed records only, first-seen codes passed through, in the 28-column wide layout.

    Fails when the topic holds no record.
    """
    spark = pipeline.spark
    book = pipeline.stage("first_seen_codebook", first_seen_codebook(pipeline.integrated))
    topic = file_topic(spark, table_path(pipeline.data_dir, "trade_messages"))
    records = parse_trade_messages(topic)
    encoded = encode_passthrough(records, book)
    sink = f"{pipeline.run_dir}/stream_only_sink"
    drain_to_files(encoded, sink, f"{pipeline.run_dir}/checkpoints/stream_only_sink")
    streamed = read_sink(spark, sink, encoded)
    if streamed.limit(1).count() == 0:
        raise RuntimeError("the topic holds no trade records")
    wide = streamed.withColumnsRenamed({"customer_account_type": "account_type",
                                        "stock_liquidity_tier": "liquidity_tier",
                                        "stock_sector": "sector", "stock_industry": "industry"})
    wide = wide.withColumn("date", F.col("timestamp"))
    types = {f.name: f.dataType for s in (TRADES, DIM_CUSTOMER, DIM_STOCK, DIM_DATE) for f in s.fields}
    types["stock_price"] = T.DoubleType()
    text = {"stock_ticker", "transaction_type", "account_type", "day_name", "liquidity_tier", "sector",
            "industry", "is_weekend", "is_holiday"}
    for name in text:
        types[name] = T.StringType()
    conformed, _ = conform_schema(wide, T.StructType([T.StructField(c, types[c]) for c in WIDE_COLUMNS]))
    return pipeline.stage("stream_only_table", conformed)


def stream_only_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide table of streamed trades only, with first-seen codes."""
    return stream_only_table(TradePipeline(spark, data_dir))


def integrate_trades_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the integrated table, replace ``cleaned_trades`` and check the count read back."""
    pipeline = TradePipeline(spark, data_dir)
    table = pipeline.integrated
    pipeline.database.replace(table, "cleaned_trades")
    written, loaded = table.count(), pipeline.database.count("cleaned_trades")
    if written != loaded:
        raise RuntimeError(f"cleaned_trades holds {loaded} rows, expected {written}")
    return table.select(*INTEGRATED_COLUMNS)


def load_raw_to_database_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each raw input table in the database and count the rows read back."""
    w = Workload(spark, data_dir)
    db = Database(spark, embedded_url(run_folder(spark, "raw_load")))
    tables = {name: w.raw(name) for name in
              ["trades", "dim_customer", "dim_stock", "dim_date", "daily_trade_prices"]}
    return load_and_verify(db, tables)


# ---- Reference SQL (DuckDB) over the raw tables ----

def _label_union(table: str, columns: list[str]) -> str:
    return " UNION ".join(f"SELECT '{c}' AS column_name, {c} AS original_value FROM {table} "
                          f"WHERE {c} IS NOT NULL" for c in columns)


_LABELS = ["stock_ticker", "transaction_type", "customer_account_type", "stock_sector", "stock_industry"]
_DAYS = ["Friday", "Monday", "Saturday", "Sunday", "Thursday", "Tuesday", "Wednesday"]
_COLS = ", ".join(INTEGRATED_COLUMNS)

_SPLIT_CTES = [
    ("ranked", HOLDOUT_RANK_SQL),
    ("stream_part", f"SELECT {_COLS} FROM ranked WHERE rk <= floor(0.05 * n_all)"),
    ("batch_part", f"SELECT {_COLS} FROM ranked WHERE rk > floor(0.05 * n_all)"),
]
_CODEBOOK = f"""
    SELECT column_name, original_value,
           CAST(row_number() OVER (PARTITION BY column_name ORDER BY original_value) - 1 AS INTEGER)
               AS encoded_value, CAST(NULL AS VARCHAR) AS encoded_column
    FROM ({_label_union("batch_part", _LABELS)})
    UNION ALL
    SELECT DISTINCT 'day_name', day_name, CAST(NULL AS INTEGER), 'day_' || day_name
    FROM batch_part WHERE day_name IS NOT NULL
    UNION ALL
    SELECT * FROM (VALUES ('is_weekend', 'False', 0, CAST(NULL AS VARCHAR)),
                          ('is_weekend', 'True', 1, NULL), ('is_holiday', 'False', 0, NULL),
                          ('is_holiday', 'True', 1, NULL)) v(column_name, original_value, encoded_value,
                                                           encoded_column)"""


def _encode_sql(source: str) -> str:
    joins = " ".join(f"LEFT JOIN codebook k_{c} ON k_{c}.column_name = '{c}' AND k_{c}.original_value = s.{c}"
                     for c in _LABELS)
    code = {c: f"CASE WHEN s.{c} IS NULL THEN NULL ELSE coalesce(k_{c}.encoded_value, -1) END AS {c}"
            for c in _LABELS}
    cols = []
    for c in INTEGRATED_COLUMNS:
        if c == "day_name":
            continue
        if c in code:
            cols.append(code[c])
        elif c in ("is_weekend", "is_holiday"):
            cols.append(f"CAST(coalesce(CAST(s.{c} AS INTEGER), 0) AS INTEGER) AS {c}")
        else:
            cols.append(f"s.{c}")
    cols += [f"CAST(coalesce(s.day_name = '{d}', false) AS INTEGER) AS day_{d}" for d in _DAYS]
    return f"SELECT {', '.join(cols)} FROM {source} s {joins}"


_ENCODED_CTES = _SPLIT_CTES + [("codebook", _CODEBOOK), ("encoded_batch", _encode_sql("batch_part"))]
_FINAL_CTES = _ENCODED_CTES + [
    ("final_table", "SELECT * FROM encoded_batch UNION ALL SELECT * FROM (" + _encode_sql("records") + ")")]

SPLIT_STREAM_HOLDOUT_SQL = over_base("""
    SELECT 'stream' AS part, (SELECT COUNT(*) FROM stream_part) AS row_count, o.n AS overlap_ids
    FROM (SELECT COUNT(DISTINCT transaction_id) AS n FROM stream_part
          WHERE transaction_id IN (SELECT transaction_id FROM batch_part)) o
    UNION ALL
    SELECT 'batch', (SELECT COUNT(*) FROM batch_part), o.n
    FROM (SELECT COUNT(DISTINCT transaction_id) AS n FROM stream_part
          WHERE transaction_id IN (SELECT transaction_id FROM batch_part)) o""", _SPLIT_CTES)
BUILD_CODEBOOK_SQL = over_base("SELECT * FROM codebook", _SPLIT_CTES + [("codebook", _CODEBOOK)])
SAVE_CODEBOOK_SQL = over_base("""
    SELECT f.format, c.* FROM codebook c CROSS JOIN (VALUES ('csv'), ('database'), ('json')) f(format)""",
    _SPLIT_CTES + [("codebook", _CODEBOOK)])
ENCODE_BATCH_TABLE_SQL = over_base("SELECT * FROM encoded_batch", _ENCODED_CTES)
CONSUME_TRADE_STREAM_SQL = over_base("SELECT * FROM final_table ORDER BY transaction_id", _FINAL_CTES)

_DECODE_JOINS = " ".join(
    f"LEFT JOIN codebook d_{c} ON d_{c}.column_name = '{c}' AND d_{c}.encoded_value = f.{c}" for c in _LABELS)
_DECODE_COLS = []
for _c in INTEGRATED_COLUMNS:
    if _c in _LABELS:
        _DECODE_COLS.append(f"d_{_c}.original_value AS {_c}")
    elif _c == "day_name":
        _DECODE_COLS.append("CASE " + " ".join(
            f"WHEN f.day_{d} = 1 THEN '{d}'" for d in
            ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]) + " END AS day_name")
    elif _c in ("is_weekend", "is_holiday"):
        _DECODE_COLS.append(f"CASE WHEN f.{_c} = 1 THEN true WHEN f.{_c} = 0 THEN false END AS {_c}")
    else:
        _DECODE_COLS.append(f"f.{_c}")
DECODE_FINAL_TABLE_SQL = over_base(
    f"SELECT {', '.join(_DECODE_COLS)} FROM final_table f {_DECODE_JOINS}", _FINAL_CTES)

_FS_COLUMNS = ["stock_ticker", "transaction_type", "customer_account_type", "day_name", "stock_liquidity_tier",
               "stock_sector", "stock_industry", "is_weekend", "is_holiday"]


def _as_text(c: str, alias: str = "") -> str:
    p = f"{alias}." if alias else ""
    if c in ("is_weekend", "is_holiday"):
        return f"CASE WHEN {p}{c} THEN 'True' WHEN NOT {p}{c} THEN 'False' END"
    return f"{p}{c}"


_FIRST_SEEN = """
    SELECT column_name, original_value,
           CAST(row_number() OVER (PARTITION BY column_name ORDER BY first_id, original_value) - 1 AS INTEGER)
               AS encoded_value
    FROM (SELECT column_name, original_value, MIN(transaction_id) AS first_id
          FROM (""" + " UNION ALL ".join(
    f"SELECT transaction_id, '{c}' AS column_name, {_as_text(c)} AS original_value FROM integrated"
    for c in _FS_COLUMNS) + """)
          WHERE original_value IS NOT NULL GROUP BY 1, 2)"""
LABEL_ENCODE_FIRST_SEEN_SQL = over_base(_FIRST_SEEN)
ENCODE_PASSTHROUGH_SQL = over_base(
    "SELECT " + ", ".join(
        (f"coalesce(CAST(b_{c}.encoded_value AS VARCHAR), {_as_text(c, 'r')}) AS {c}" if c in _FS_COLUMNS
         else f"r.{c}") for c in ["msg_partition", "msg_offset"] + INTEGRATED_COLUMNS)
    + " FROM records r " + " ".join(
        f"LEFT JOIN fs b_{c} ON b_{c}.column_name = '{c}' AND b_{c}.original_value = {_as_text(c, 'r')}"
        for c in _FS_COLUMNS),
    [("fs", _FIRST_SEEN)])
PARSE_TRADE_MESSAGES_SQL = over_base("SELECT * FROM records")
