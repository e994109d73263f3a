"""Physical plans: lookups are broadcast, no Python UDF runs, no fact rows go to one partition."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from tradelens.plans import analytics as A
from tradelens.plans import marts as M
from tradelens.plans import questions as Q
from tradelens.plans.workload import Workload
from tradelens.operators.encoding import build_codebook, encode_table
from tradelens.operators.integrate import SmallSides, integrate_trades, integrate_wide
from tradelens.operators.reshape import filter_options


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def assert_no_rows_to_one_partition(text: str) -> None:
    """A single-partition exchange may only move partial aggregates, never raw rows."""
    tree = text.split("\n\n")[0].splitlines()
    details = text.split("\n\n")
    for i, line in enumerate(tree):
        if "Exchange (" not in line:
            continue
        node = line.split("Exchange (")[1].split(")")[0]
        block = [b for b in details if b.startswith(f"({node}) Exchange")]
        if block and "SinglePartition" in block[0]:
            assert "HashAggregate" in tree[i + 1], f"rows sent to one partition below line: {line}"


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return Workload(spark, os.path.join(data_root, "sf0.001"))


def test_star_join_broadcasts_every_lookup(tables):
    tree = plan_text(tables.integrated).split("\n\n")[0]
    assert tree.count("BroadcastHashJoin") == 4
    assert "SortMergeJoin" not in tree


def test_trades_are_not_sorted_to_look_up_many_customers(tables):
    sides = SmallSides(customers=False, stocks=True, days=True, prices=True)
    lookups = [tables.dim_customer, tables.dim_stock, tables.dim_date, tables.clean_prices, sides]
    for joined in (integrate_wide(tables.raw("trades"), *lookups), integrate_trades(tables.trades, *lookups)):
        tree = plan_text(joined).split("\n\n")[0]
        assert tree.count("ShuffledHashJoin") == 1 and "SortMergeJoin" not in tree


@pytest.mark.parametrize("build", [
    lambda t: A.volume_by_ticker(t.final_trades),
    lambda t: A.top5_tickers(t.final_trades),
    lambda t: M.mart_sector_comparison(t.final_trades),
    lambda t: M.mart_top_customers(t.final_trades),
    lambda t: M.mart_peak_portfolio(t.wide),
    lambda t: Q.q_unique_customers(t.integrated),
    lambda t: encode_table(t.integrated, build_codebook(t.integrated)),
])
def test_reports_stay_in_the_jvm_and_spread(tables, build):
    text = plan_text(build(tables))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert python_node not in text
    assert_no_rows_to_one_partition(text)


def test_reports_without_trade_sizes_fit_nothing_on_trades(spark, data_root, monkeypatch):
    def refuse(*_):
        raise AssertionError("the caps of trade sizes were fitted")

    monkeypatch.setattr("tradelens.operators.integrate.winsor_caps", refuse)
    fresh = Workload(spark, os.path.join(data_root, "sf0.001"))
    assert A.volume_by_ticker(fresh.final_trades).columns and M.mart_side_summary(fresh.wide).columns
    with pytest.raises(AssertionError, match="caps"):
        fresh.integrated


def test_filter_options_read_trades_once(tables):
    text = plan_text(filter_options(tables.trade_facts)).split("\n\n")
    assert sum("trades.parquet" in block and "Scan parquet" in block for block in text) == 1


def test_filters_and_columns_reach_the_scan(tables):
    text = plan_text(M.mart_sector_comparison(tables.final_trades))
    trades_scan = [block for block in text.split("\n\n") if "trades.parquet" in block and "Scan parquet" in block]
    assert trades_scan
    assert "PushedFilters: [IsNotNull(stock_ticker)]" in trades_scan[0]
    assert "average_trade_size" not in trades_scan[0].split("ReadSchema:")[1]
