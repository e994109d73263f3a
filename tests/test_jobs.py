"""Jobs that go on from their last run, and jobs whose settings change their result."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tradelens.operators.outliers import apply_outlier_policy, outlier_decisions
from tradelens.operators.reshape import filter_trades
from tradelens.plans.kpis import kpi_bounds_job
from tradelens.plans.pipeline import (TradePipeline, consume_trade_stream_job, mart_decoded_results,
                                      publish_reporting_marts_job)
from tradelens.plans.querylog import log_question_answers_job
from tradelens.plans.workload import Workload
from tradelens.sources.database import session_database
from tradelens.sources.published import PublishedTables


@pytest.fixture
def place(spark, scratch):
    """A folder for results that outlast a run."""
    spark.conf.set("spark.tradelens.output.dir", f"{scratch}/out")
    yield f"{scratch}/out"
    spark.conf.unset("spark.tradelens.output.dir")


def test_the_stream_is_read_on_from_the_last_run(spark, data_root, scratch, place):
    small, data = os.path.join(data_root, "sf0.001"), f"{scratch}/data"
    os.makedirs(data)
    for name in os.listdir(small):
        if name != "trade_messages.parquet":
            os.symlink(os.path.join(small, name), os.path.join(data, name))
    messages = spark.read.parquet(f"{small}/trade_messages.parquet")
    streamed = []
    for part in ("msg_offset < 20", "msg_offset >= 20"):
        messages.where(part).coalesce(1).write.mode("append").parquet(f"{data}/trade_messages.parquet")
        final = consume_trade_stream_job(spark, data)
        sink = spark.read.parquet(f"{place}/jobs/trade_stream/stream_sink")
        streamed.append(sink.count())
        assert final.count() == session_database(spark).count("final_stocks")
    assert 0 < streamed[0] < streamed[1] == Workload(spark, small).records.count()
    batches = [n for n in os.listdir(f"{place}/jobs/trade_stream/checkpoints/stream_sink/commits") if n.isdigit()]
    assert len(batches) == 2
    assert final.count() == TradePipeline(spark, small).batch_part.count() + streamed[1]


def test_marts_replace_their_earlier_version(spark, data_root, place):
    folder = os.path.join(data_root, "sf0.001")
    for _ in range(2):
        catalog = {r.table_name: r.row_count for r in publish_reporting_marts_job(spark, folder).collect()}
    marts = PublishedTables(spark, place)
    assert {name: marts.read(name).count() for name in catalog} == catalog

    bounds = kpi_bounds_job(spark, folder).first()
    dates = Workload(spark, folder).final_trades.where("stock_sector IS NOT NULL").agg(F.min("timestamp"), F.max("timestamp"))
    assert (bounds.first_date, bounds.last_date) == tuple(dates.first())
    assert bounds.last_refresh == marts.read("mart_catalog").first().created_at
    assert len(os.listdir(f"{place}/mart_catalog")) == 2  # reading the header published nothing


def test_answers_are_added_to_those_of_earlier_runs(spark, data_root, place):
    for _ in range(2):
        log_question_answers_job(spark, os.path.join(data_root, "sf0.001"))
    answers = session_database(spark).read("agent_query_results")
    assert answers.count() == 30 and answers.select("dag_run_id").distinct().count() == 2


def test_filters_select_what_they_name(spark, data_root):
    trades = Workload(spark, os.path.join(data_root, "sf0.001")).integrated.cache()
    rows = trades.collect()
    first, last = dt.date(2023, 6, 1), dt.date(2024, 2, 29)
    cases = [
        ({"ticker": "STK001"}, lambda r: r.stock_ticker == "STK001"),
        ({"ticker": ["STK001", "STK003"], "side": "SELL"}, lambda r: r.stock_ticker in ("STK001", "STK003")
         and r.transaction_type == "SELL"),
        ({"account_type": "Retail", "sector": "All", "start_date": first}, lambda r: r.customer_account_type == "Retail"
         and r.timestamp >= first),
        ({"end_date": str(last)}, lambda r: r.timestamp <= last),
        ({"start_date": rows[0].timestamp, "end_date": rows[0].timestamp}, lambda r: r.timestamp == rows[0].timestamp),
    ]
    for filters, fits in cases:
        want = sorted(r.transaction_id for r in rows if fits(r))
        assert sorted(r.transaction_id for r in filter_trades(trades, **filters).collect()) == want and want
    assert filter_trades(trades, sector="no such sector").isEmpty()
    trades.unpersist()


@pytest.mark.parametrize("outliers,method", [(10, "none"), (11, "log")])
def test_outliers_are_treated_above_a_tenth(spark, outliers, method):
    values = [1000 + n for n in range(outliers)] + [10 + n % 3 for n in range(100 - outliers)]
    trades = spark.createDataFrame([(v, 5.0 + v % 2, 5.0) for v in values],
                                   "quantity long, average_trade_size double, cumulative_portfolio_value double")
    prices = spark.createDataFrame([(dt.date(2024, 1, 1) + dt.timedelta(days=v % 50), "A", 3.0) for v in range(50)],
                                   "date date, stock_ticker string, stock_price double")
    customers = spark.createDataFrame([(1, 2.0), (2, 3.0)], "customer_id long, avg_trade_size_baseline double")
    decisions = outlier_decisions(trades, prices, customers)
    chosen = {r.column_name: (r.outlier_pct, r.method) for r in decisions.collect()}
    assert chosen["quantity"] == (float(outliers), method)
    assert {chosen[c][1] for c in chosen if c != "quantity"} == {"none"}
    treated, same_prices, same_customers = apply_outlier_policy(decisions, trades, prices, customers)
    assert ("quantity_log" in treated.columns) == (method == "log")
    assert (same_prices.columns, same_customers.columns) == (prices.columns, customers.columns)


def test_decoded_results_have_labels_and_values(spark, data_root):
    pipeline = TradePipeline(spark, os.path.join(data_root, "sf0.001"))
    found = {(r.result_name, r.label, r.label_2): r.value for r in mart_decoded_results(pipeline).collect()}
    rows = pipeline.decoded.collect()
    volume, amount = {}, {}
    for r in rows:
        volume[r.stock_ticker] = volume.get(r.stock_ticker, 0) + (r.quantity or 0)
        key = r.stock_liquidity_tier, r.transaction_type
        amount[key] = amount.get(key, 0.0) + (r.total_trade_amount or 0.0)
    known = {t: v for t, v in volume.items() if t is not None}
    assert {k[1]: v for k, v in found.items() if k[0] == "volume_by_ticker" and k[1] is not None} == known
    for (tier, side), value in amount.items():
        if tier is not None and side is not None:
            assert found["tier_buy_sell_amount", tier, side] == pytest.approx(value)
