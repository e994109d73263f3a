"""Prices, customers, subtotals and changed reports on small made-up tables."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
import statistics

import pytest
from pyspark.sql import functions as F

from tradelens.operators.changes import apply_changes, table_changes
from tradelens.operators.customers import customer_segments, customers_within, daily_customers
from tradelens.operators.market import price_forecast, price_gaps, ticker_volatility
from tradelens.plans.market import trade_subtotals
from tradelens.sources.tables import read_table

DAY = dt.date(2024, 1, 1)


def _dates(count):
    return [DAY + dt.timedelta(days=i) for i in range(count)]


@pytest.fixture(scope="module")
def sheet(spark, data_root):
    return read_table(spark, os.path.join(data_root, "sf0.001"), "daily_trade_prices")


def test_gaps_are_runs_without_a_price(spark):
    nan = float("nan")
    prices = [None, 5.0, None, nan, 0.0, 7.0, nan]
    rows = [(d, p, 1.0) for d, p in zip(_dates(7), prices)]
    got = {tuple(r) for r in price_gaps(spark.createDataFrame(rows, "date date, A double, B double")).collect()}
    d = _dates(7)
    assert got == {("A", d[0], d[0], None, None), ("A", d[2], d[3], d[1], 5.0), ("A", d[6], d[6], d[5], 7.0)}


def test_volatility_and_falls_equal_a_loop_over_each_window(spark):
    rng = random.Random(5)
    prices = [rng.choice([None, *(rng.uniform(1, 9) for _ in range(5))]) for _ in range(40)]
    df = spark.createDataFrame(list(zip(_dates(40), prices)), "date date, A double")
    held, last = [], None
    for p in prices:
        last = p or last
        held.append(last)
    for i, row in enumerate(ticker_volatility(df, days=6).orderBy("date").collect()):
        window = held[max(0, i - 5):i + 1]
        moves = [math.log(b / a) if a and b else None for a, b in zip(held[max(0, i - 6):i], held[max(1, i - 5):i + 1])]
        whole = len(moves) == 6 and None not in moves
        assert row.volatility == (pytest.approx(statistics.stdev(moves)) if whole else None)
        falls = [b / a - 1 for n, a in enumerate(window) for b in window[n:]] if None not in window else []
        assert row.largest_fall == (pytest.approx(min(falls)) if len(window) == 6 and falls else None)


def test_forecasts_beat_the_last_price_and_never_look_ahead(sheet):
    whole = price_forecast(sheet)
    rows = whole.collect()
    error = lambda r, guess: abs(math.log(guess / r.next_price))
    judged = [r for r in rows if r.next_price]
    assert sum(error(r, r.forecast) for r in judged) < sum(error(r, r.price) for r in judged)
    tickers = {r.stock_ticker: [] for r in rows}
    for r in judged:
        tickers[r.stock_ticker].append((error(r, r.forecast), error(r, r.price), r.beats_last_price))
    for found in tickers.values():
        better = sum(e for e, _, _ in found) < sum(k for _, k, _ in found) - 1e-12
        assert {b for _, _, b in found} == {better}
    cut = dt.date(2024, 3, 1)
    early = {(r.date, r.stock_ticker): r.forecast for r in price_forecast(sheet.where(F.col("date") <= cut)).collect()}
    assert early == {(r.date, r.stock_ticker): r.forecast for r in rows if r.date <= cut}


def test_active_customers_of_any_range_come_from_daily_summaries(spark):
    rng = random.Random(6)
    rows = [(d, rng.choice([None, rng.randrange(3000)])) for d in _dates(20) if d.day % 7 for _ in range(600)]
    trades = spark.createDataFrame(rows + rows[:500], "timestamp date, customer_id long")
    ranges = [(d, d + dt.timedelta(days=n)) for d in _dates(20) for n in (0, 1, 13)]
    daily = daily_customers(trades)
    got = customers_within(daily, spark.createDataFrame(ranges, "first date, last date")).collect()
    assert len(got) == len(ranges)
    for r in got:
        true = len({c for d, c in rows if c is not None and r["first"] <= d <= r["last"]})
        assert abs(r.customer_count - true) <= math.ceil(0.05 * true)


def test_subtotals_stay_apart_from_missing_labels(spark):
    rows = [("Tech", "High", "BUY", 1, 2.0), ("Tech", None, "BUY", 2, None), (None, None, None, None, None)]
    df = spark.createDataFrame(rows, "stock_sector string, stock_liquidity_tier string, transaction_type string, "
                                     "quantity long, total_trade_amount double")
    got = {tuple(r)[:6]: tuple(r)[6:] for r in trade_subtotals(df).collect()}
    assert got[None, None, None, True, True, True] == (3, 3, 2.0)
    assert got[None, None, None, False, False, False] == (1, None, None)
    assert got["Tech", None, None, False, True, True] == (2, 3, 2.0)
    assert got["Tech", None, "BUY", False, False, False] == (1, 2, None)
    for level in {k[3:] for k in got}:
        assert sum(v[0] for k, v in got.items() if k[3:] == level) == 3
    assert trade_subtotals(df.limit(0)).isEmpty()


def test_changes_turn_the_old_version_into_the_new_one(spark):
    schema = "k long, n long, x double"
    old = spark.createDataFrame([(1, 1, 1.0), (2, 2, None), (3, 3, 0.1 + 0.2), (None, 4, 1.0), (5, None, 2.0)], schema)
    new = spark.createDataFrame([(1, 1, 1.5), (2, 2, None), (3, 3, 0.3), (None, 5, 1.0), (6, 6, None)], schema)
    changes = table_changes(old, new, ["k"])
    assert {(r.k, r.change) for r in changes.collect()} == {(1, "changed"), (None, "changed"), (5, "removed"), (6, "added")}
    got = apply_changes(old, changes, ["k"])
    assert table_changes(got, new, ["k"]).isEmpty() and got.count() == new.count()
    swapped = {(r.k, r.change, r.old_n, r.new_n) for r in table_changes(new, old, ["k"]).collect()}
    names = {"added": "removed", "removed": "added", "changed": "changed"}
    assert swapped == {(r.k, names[r.change], r.new_n, r.old_n) for r in changes.collect()}


def test_segments_gather_customers_that_trade_alike(spark):
    habits = [(1, 10, "BUY"), (1, 10, "SELL"), (40, 10, "BUY"), (40, 5000, "SELL"), (1, 5000, "BUY")]
    rows = [(kind * 100 + n, quantity + n % 3, side) for kind, (trades, quantity, side) in enumerate(habits)
            for n in range(20 - kind) for _ in range(trades)]
    trades = spark.createDataFrame(rows, "customer_id long, quantity long, transaction_type string")
    got = customer_segments(trades).collect()
    kinds = {}
    for r in got:
        kinds.setdefault(r.customer_id // 100, set()).add(r.segment)
    assert [kinds[k] for k in range(5)] == [{1}, {2}, {3}, {4}, {5}]
    assert {r.customer_id: r.segment for r in customer_segments(trades.repartition(3)).collect()} == {
        r.customer_id: r.segment for r in got}
    assert {r.segment for r in customer_segments(trades.where("customer_id = 1")).collect()} == {1}
