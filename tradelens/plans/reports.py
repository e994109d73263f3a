"""Everything from the raw tables to the published reports, in one run.

The tables get fixed names in one place (``sources/published.py``), where
dashboards and later sessions find the latest ones.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from tradelens.plans.analytics import ANALYTICS
from tradelens.plans.marts import DASHBOARD_MARTS
from tradelens.plans.pipeline import STAGE_THREADS, TradePipeline, mart_catalog
from tradelens.plans.querylog import answer_questions
from tradelens.session import output_place
from tradelens.sources.published import PublishedTables

SUMMARY_SCHEMA = "table_name string, written_by string, write_mode string, row_count bigint"


def refresh_reports(spark: SparkSession, data_dir: str, place: str, run_time: dt.datetime | None = None) -> DataFrame:
    """Rebuild and publish all tables under ``place``; return each table's name, job, mode and rows.

    Tables replace their earlier versions, only ``agent_query_results`` keeps
    the answers of all runs.
    """
    run_time = run_time or dt.datetime.now(dt.timezone.utc)
    reports = PublishedTables(spark, place)
    pipeline = TradePipeline(spark, data_dir)
    pipeline.build_on(reports.write("cleaned_trades", pipeline.tables.integrated))
    pipeline.final = reports.write("final_stocks", pipeline.final_rows.orderBy("transaction_id"))
    decoded = pipeline.stage("decoded_final", pipeline.decoded)

    frames = {name: query(decoded) for name, query in ANALYTICS.items()}
    frames |= {name: build(decoded) for name, (build, _) in DASHBOARD_MARTS.items()}
    with ThreadPoolExecutor(max_workers=STAGE_THREADS) as pool:
        written = dict(zip(frames, pool.map(lambda item: reports.write(*item), frames.items())))
    reports.write("mart_catalog", mart_catalog(spark, written, run_time))

    answered = pipeline.tables.over(pipeline.integrated)
    reports.append("agent_query_results", answer_questions(answered, f"refresh__{run_time.isoformat()}"))
    reports.publish()

    jobs = {"cleaned_trades": "integrate_trades", "final_stocks": "consume_trade_stream",
            **dict.fromkeys(ANALYTICS, "run_trade_analytics"),
            **dict.fromkeys([*DASHBOARD_MARTS, "mart_catalog"], "publish_reporting_marts"),
            "agent_query_results": "log_question_answers"}
    latest = PublishedTables(spark, place)
    rows = [(name, job, "append" if name == "agent_query_results" else "replace", latest.read(name).count())
            for name, job in jobs.items()]
    return spark.createDataFrame(rows, SUMMARY_SCHEMA)


def refresh_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all reports to the place that the session names."""
    return refresh_reports(spark, data_dir, output_place(spark))
