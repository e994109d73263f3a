"""Questions about order in time, against plain loops over the same rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict, deque
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tradelens.operators.gains import realized_gains
from tradelens.operators.timeline import last_before, running, within_intervals

DAY = dt.date(2024, 1, 1)


def _day(rng, days=90):
    return DAY + dt.timedelta(days=rng.randrange(days))


def test_running_measures_equal_a_loop_whatever_the_blocks(spark):
    rng = random.Random(1)
    rows = [(rng.choice("abc"), i, rng.choice([None, *range(-5, 9)])) for i in range(300)]
    df = spark.createDataFrame(rows, "k string, at long, v long")
    want, past = {}, defaultdict(list)
    for key, at, value in rows:
        known = [v for v in past[key] if v is not None]
        want[at] = (sum(known), max(known)) if known else (None, None)
        past[key].append(value)
    for size in (1, 7, 1000):
        got = running(df, ["k"], ["at"], F.floor(F.col("at") / size),
                      {"total": ("sum", F.col("v")), "highest": ("max", F.col("v"))})
        assert {r.at: (r.total, r.highest) for r in got.collect()} == want


def test_each_row_finds_the_last_event_before_it(spark):
    rng = random.Random(2)
    events = [(rng.choice(["A", "B", None]), rng.choice([None, _day(rng)]), i, i / 2) for i in range(120)]
    rows = [(i, rng.choice(["A", "B", "C", None]), rng.choice([None, _day(rng), _day(rng)])) for i in range(200)]
    rows.append(rows[0])
    found = last_before(spark.createDataFrame(rows, "n long, k string, at date"),
                        spark.createDataFrame(events, "k string, at date, id long, price double"),
                        "k", "at", F.trunc("at", "month"), ["id"]).collect()

    def brute(key, at):
        earlier = [(t, i, p) for k, t, i, p in events if key and at and k == key and t and t < at]
        return max(earlier, default=None)
    assert len(found) == len(rows)
    for r in found:
        assert (r.previous and (r.previous["at"], r.previous["id"], r.previous["price"])) == brute(r["k"], r["at"])
    assert sum(r.previous is not None for r in found) > 50


def test_events_meet_their_intervals_once(spark):
    rng = random.Random(3)
    events = [(i, rng.choice(["A", "B", None]), rng.choice([None, _day(rng, 300)])) for i in range(300)]
    intervals = []
    for i in range(20):
        start = _day(rng, 300)
        intervals.append((rng.choice(["A", "B", "C"]), i, start, start + dt.timedelta(days=rng.choice([0, 3, 31, 200]))))
    got = within_intervals(spark.createDataFrame(events, "n long, k string, at date"),
                           spark.createDataFrame(intervals, "k string, i long, start date, stop date"),
                           "k", "at", "start", "stop")
    want = sorted((n, i) for n, k, at in events for key, i, start, stop in intervals
                  if k == key and at and start <= at <= stop)
    assert sorted((r.n, r.i) for r in got.collect()) == want and want
    assert "NestedLoop" not in got._jdf.queryExecution().executedPlan().toString()


def _queued_gains(trades):
    """Matches of a queue per holding, worked through trade by trade."""
    stock, out = defaultdict(deque), {}
    for number, day, customer, ticker, side, quantity, price in sorted(trades, key=lambda t: (t[1], t[0])):
        held = stock[customer, ticker]
        if side == "BUY":
            held.append([number, quantity, price, day])
            continue
        while quantity and held:
            used = min(quantity, held[0][1])
            if used:
                out[number, held[0][0]] = (used, used * (price - held[0][2]), (day - held[0][3]).days)
            quantity -= used
            held[0][1] -= used
            if not held[0][1]:
                held.popleft()
    return out


@pytest.mark.parametrize("block", [5, 1_000_000])
def test_sales_use_up_the_oldest_purchases(spark, monkeypatch, block):
    monkeypatch.setattr("tradelens.operators.gains.BLOCK_SHARES", block)
    rng = random.Random(4)
    price = {(DAY + dt.timedelta(days=d), t): Decimal(rng.randrange(1, 900)) / 100 for d in range(90) for t in "XY"}
    trades = []
    for number in range(400):
        day, ticker = _day(rng), rng.choice("XY")
        trades.append((number, day, rng.randrange(3), ticker, rng.choice(["BUY", "SELL"]), rng.randrange(8),
                       price[day, ticker]))
    want = _queued_gains(trades)
    # all holdings in blocks, some of them, none
    for whole in (0, 66, 1_000_000):
        monkeypatch.setattr("tradelens.operators.gains.HOLDING_TRADES", whole)
        got = realized_gains(
            spark.createDataFrame([t[:6] for t in trades], "transaction_id long, timestamp date, customer_id long, "
                                  "stock_ticker string, transaction_type string, quantity long"),
            spark.createDataFrame([(*key, value) for key, value in price.items()],
                                  "timestamp date, stock_ticker string, price decimal(18,4)")).collect()
        assert len(got) == len(want)
        assert {(r.sell_id, r.buy_id): (r.quantity, r.gain, r.holding_days) for r in got} == want


def test_trades_are_shuffled_once_for_their_gains(spark):
    trades = spark.createDataFrame([(1, DAY, 7, "X", "BUY", 5), (2, DAY, 7, "X", "SELL", 3)],
                                   "transaction_id long, timestamp date, customer_id long, stock_ticker string, "
                                   "transaction_type string, quantity long")
    prices = spark.createDataFrame([(DAY, "X", Decimal(2))], "timestamp date, stock_ticker string, price decimal(18,4)")
    plan = realized_gains(trades, prices)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
