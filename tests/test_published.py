"""Published tables keep their order, and inputs that don't fit are reported."""

from __future__ import annotations

import datetime as dt
import logging
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelens.operators.profile import skew_profile
from tradelens.operators.reshape import conform_schema
from tradelens.plans import marts as M
from tradelens.plans.adhoc import run_readonly_sql
from tradelens.plans.pipeline import TradePipeline, stream_only_table
from tradelens.sources.tables import read_csv


@pytest.fixture(scope="module")
def pipeline(spark, data_root):
    return TradePipeline(spark, os.path.join(data_root, "sf0.001"))


def test_published_marts_keep_their_order(spark, pipeline):
    now = dt.datetime(2025, 3, 1, 12, tzinfo=dt.timezone.utc)
    catalog = pipeline.publish_marts(now)
    assert {r.created for r in catalog.select(F.unix_seconds("created_at").alias("created")).collect()} == {
        int(now.timestamp())}
    for name, (build, _) in M.DASHBOARD_MARTS.items():
        published = pipeline.publish(f"again/{name}", build(pipeline.decoded))
        keys = published.columns[0]
        assert [r[keys] for r in published.collect()] == [r[keys] for r in build(pipeline.decoded).collect()], name


def test_order_survives_many_files(spark, pipeline):
    numbers = spark.range(5000).select(F.xxhash64("id").alias("n")).orderBy(F.desc("n"))
    rows = [r.n for r in pipeline.publish("numbers", numbers).collect()]
    assert rows == sorted(rows, reverse=True)


def test_stream_only_table_leaves_absent_columns_empty(pipeline):
    assert stream_only_table(pipeline).where("cumulative_portfolio_value IS NOT NULL").count() == 0


def test_query_may_end_in_a_comment(spark):
    assert run_readonly_sql(spark, "SELECT 1 AS one -- a comment").collect()[0].one == 1


def test_csv_with_another_header_is_refused(spark, scratch):
    path = f"{scratch}/swapped.csv"
    with open(path, "w") as file:
        file.write("b,a\n1,2\n")
    schema = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.LongType())])
    with pytest.raises(Exception, match="header|CSV"):
        read_csv(spark, path, schema).collect()


def test_missing_columns_are_reported(spark, caplog):
    target = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.LongType())])
    with caplog.at_level(logging.WARNING):
        _, missing = conform_schema(spark.createDataFrame([(1,)], "a long"), target)
    assert missing == ["b"] and "b" in caplog.text


def test_skewness_plan_has_no_integer_product(spark):
    plan = skew_profile(spark.createDataFrame([(1.0,)], "v double"), ["v"])._jdf.queryExecution().analyzed().toString()
    assert "as double) * " in plan
