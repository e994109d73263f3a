"""Question-answering runs: answer the named questions, log the run, read logs back.

A run's log is one document (run id, start time, questions planned and an
array of answer records). Logs are read with ``inline`` to one row per
answer, or summarised per run straight from the arrays, without exploding
them, in one aggregate.
"""

from __future__ import annotations

import datetime as dt
import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.plans.questions import QUESTION_PLANS
from tradelens.plans.workload import Workload
from tradelens.session import run_folder
from tradelens.sources.database import Database, session_database

log = logging.getLogger(__name__)
ANSWER_THREADS = 4
OFFSET = r"([+-][0-9]{2}:?[0-9]{2}|Z)$"


def answer_time(text: Column) -> Column:
    """ISO-8601 text as a timestamp; text without an offset is UTC; null if it does not parse."""
    with_zone = F.when(text.rlike(OFFSET), text).otherwise(F.concat(text, F.lit("+00:00")))
    return F.try_to_timestamp(with_zone)


def query_log_flatten(log: DataFrame) -> DataFrame:
    """One row per logged answer, with its run id, run start and answer time."""
    rows = log.select("dag_run_id", "execution_date", F.inline("queries"))
    return rows.select("dag_run_id", "execution_date", "query_number", "user_query", "sql_generated",
                       "row_count", "agent_response", "status",
                       answer_time(F.col("timestamp")).alias("answered_at"))


def query_log_summary(log: DataFrame) -> DataFrame:
    """Per run id: copies logged, questions planned, answered, succeeded and failed, last answer."""
    q = F.col("queries")
    per_row = log.select(
        "dag_run_id", "total_queries",
        F.size(q).alias("answered"),
        F.size(F.filter(q, lambda e: e["status"] == "success")).alias("succeeded"),
        F.size(F.filter(q, lambda e: e["status"] == "failed")).alias("failed"),
        F.array_max(F.transform(q, lambda e: answer_time(e["timestamp"]))).alias("last_at"))
    return (per_row.groupBy("dag_run_id")
            .agg(F.count(F.lit(1)).alias("logged_copies"),
                 F.sum("total_queries").alias("planned"),
                 F.sum("answered").cast("long").alias("answered"),
                 F.sum("succeeded").cast("long").alias("succeeded"),
                 F.sum("failed").cast("long").alias("failed"),
                 F.max("last_at").alias("last_answer_at"))
            .orderBy(F.desc_nulls_last("last_answer_at"), "dag_run_id"))


def query_log_flatten_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged answer of the run log."""
    return query_log_flatten(Workload(spark, data_dir).agent_run_log)


def query_log_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-run answer counts, newest run first."""
    return query_log_summary(Workload(spark, data_dir).agent_run_log)


RECORD_SCHEMA = ("dag_run_id string, query_number bigint, query_name string, row_count bigint, "
                 "status string, timestamp string")


def answer_questions(tables: Workload, run_id: str) -> DataFrame:
    """Answer every named question, a few at a time; one record per question with its row count and status."""
    def answer(item: tuple[int, str]) -> tuple:
        number, name = item
        try:
            rows, status = QUESTION_PLANS[name](tables).count(), "success"
        except Exception:
            log.exception("question %s failed", name)
            rows, status = 0, "failed"
        return run_id, number, name, rows, status, dt.datetime.now(dt.timezone.utc).isoformat()

    with ThreadPoolExecutor(max_workers=ANSWER_THREADS) as pool:
        records = list(pool.map(answer, enumerate(QUESTION_PLANS, start=1)))
    return tables.spark.createDataFrame(records, RECORD_SCHEMA)


def log_question_answers(tables: Workload, run_id: str, run_time: dt.datetime, folder: str,
                         database: Database | None = None) -> DataFrame:
    """Answer every named question, write the run document as JSON and append the records.

    The questions share one written copy of the integrated table.
    """
    tables.integrated.write.parquet(f"{folder}/integrated")
    table = answer_questions(tables.over(tables.spark.read.parquet(f"{folder}/integrated")), run_id)
    document = table.agg(
        F.lit(run_id).alias("dag_run_id"),
        F.lit(run_time.isoformat()).alias("execution_date"),
        F.count(F.lit(1)).alias("total_queries"),
        F.sort_array(F.collect_list(F.struct("query_number", "query_name", "row_count", "status",
                                             "timestamp"))).alias("queries"))
    document.coalesce(1).write.mode("overwrite").json(f"{folder}/run_log")
    if database is not None:
        database.append(table, "agent_query_results")
    return table.drop("timestamp").orderBy("query_number")


def log_question_answers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer the fifteen questions under a new run id and add the run to the log of earlier ones."""
    folder = run_folder(spark, "question_answers")
    now = dt.datetime.now(dt.timezone.utc)
    run_id = f"manual__{now.isoformat()}"
    return log_question_answers(Workload(spark, data_dir), run_id, now, folder, session_database(spark))


# Reference SQL (DuckDB) for the flattened log and the per-run summary.
_TS = ("TRY_CAST(regexp_replace(regexp_replace(q.timestamp, '(\\+00:?00|Z)$', ''), 'T', ' ') AS TIMESTAMP)")
QUERY_LOG_FLATTEN_SQL = f"""
    SELECT dag_run_id, execution_date, q.query_number, q.user_query, q.sql_generated, q.row_count,
           q.agent_response, q.status, {_TS} AS answered_at
    FROM (SELECT dag_run_id, execution_date, unnest(queries) AS q FROM agent_run_log)"""
QUERY_LOG_SUMMARY_SQL = f"""
    SELECT r.dag_run_id, r.logged_copies, r.planned,
           coalesce(a.answered, 0) AS answered, coalesce(a.succeeded, 0) AS succeeded,
           coalesce(a.failed, 0) AS failed, a.last_answer_at
    FROM (SELECT dag_run_id, COUNT(*) AS logged_copies, CAST(SUM(total_queries) AS BIGINT) AS planned
          FROM agent_run_log GROUP BY 1) r
    LEFT JOIN (SELECT dag_run_id, COUNT(*) AS answered, COUNT(*) FILTER (WHERE q.status = 'success') AS succeeded,
                      COUNT(*) FILTER (WHERE q.status = 'failed') AS failed, MAX({_TS}) AS last_answer_at
               FROM (SELECT dag_run_id, unnest(queries) AS q FROM agent_run_log) GROUP BY 1) a
    USING (dag_run_id)
    ORDER BY last_answer_at DESC NULLS LAST, dag_run_id"""
