"""Published reports: found by name, replaced by the next run, and open to SQL."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tradelens.plans.adhoc import run_readonly_sql
from tradelens.plans.reports import refresh_reports
from tradelens.sources.published import PublishedTables


def test_a_second_run_replaces_tables_and_appends_answers(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    first = {r.table_name: r.row_count for r in refresh_reports(spark, folder, scratch).collect()}
    second = {r.table_name: r.row_count for r in refresh_reports(spark, folder, scratch).collect()}
    assert len(first) == 22 and first["agent_query_results"] == 15
    assert second == first | {"agent_query_results": 30}

    reports = PublishedTables(spark, scratch)
    assert reports.read("agent_query_results").where("status <> 'success'").count() == 0
    assert set(reports.register_views()) == set(first)
    sides = run_readonly_sql(spark, "SELECT transaction_type, SUM(total_amount) AS amount FROM spark_sql_5 GROUP BY 1")
    assert sides.count() >= 2
    volumes = [r.total_volume for r in reports.read("mart_ticker_volume").collect()]
    assert volumes == sorted(volumes, reverse=True)


def test_an_unpublished_run_changes_nothing(spark, scratch):
    done = PublishedTables(spark, scratch)
    done.write("numbers", spark.range(3))
    done.publish()
    PublishedTables(spark, scratch).write("numbers", spark.range(9))
    assert PublishedTables(spark, scratch).read("numbers").agg(F.count("id")).first()[0] == 3
    with pytest.raises(KeyError):
        done.read("letters")
