"""Views of the trade topic: the same however messages arrive, are cut into batches, or the job restarts.

The messages below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import random

import pytest
from pyspark.sql import functions as F

from tradelens.schemas import TRADE_MESSAGES
from tradelens.sources.published import PublishedTables
from tradelens.streaming import trade_log as L
from tradelens.streaming.closed_hours import HourBook

START = dt.datetime(2025, 2, 1, 8)


def _message(partition, offset, minutes, number, **fields):
    record = {"transaction_id": number, "customer_id": 1, "stock_ticker": "STK001", "transaction_type": "BUY",
              "quantity": 5, "total_trade_amount": 2.0} | fields
    return offset, partition, "trades", START + dt.timedelta(minutes=minutes), json.dumps(record)


@pytest.fixture(scope="module")
def topic():
    """Two partitions of trades over a day, some late, some delivered again, and an end marker."""
    rng, rows = random.Random(8), []
    for partition in (0, 1):
        clock = 0
        for offset in range(150):
            clock += rng.randrange(15)
            back = rng.choice([0, 0, 0, 30, 55, 70, 200])
            number = rng.choice([partition * 1000 + offset, max(0, offset - 3)])
            rows.append(_message(partition, offset, max(0, clock - back), number, customer_id=rng.choice([1, 2, None]),
                                 stock_ticker=rng.choice(["STK001", " stk002", None]) if number % 2 else "STK003",
                                 transaction_type=rng.choice(["BUY", "SELL", "Sell "]), quantity=number % 7))
        rows.append((150, partition, "trades", START + dt.timedelta(minutes=clock), '"EOS"'))
    return rows


def _write(spark, rows, folder):
    spark.createDataFrame(rows, TRADE_MESSAGES).coalesce(1).write.mode("append").parquet(folder)


def _late(rows):
    reached, late = {}, {}
    for row in sorted(rows):
        offset, partition, _, at, _ = row
        late[partition, offset] = reached.get(partition, at) > at + dt.timedelta(hours=1)
        reached[partition] = max(at, reached.get(partition, at))
    return late


def _hours(rows):
    """Trades and late trades of each hour and ticker, counted one by one."""
    late, trades, out = _late(rows), {}, {}
    for offset, partition, _, at, payload in rows:
        if payload != '"EOS"':
            trades.setdefault(payload, []).append((late[partition, offset], at))
    for payload, found in trades.items():
        is_late, at = min(found)
        key = at.replace(minute=0), json.loads(payload)["stock_ticker"]
        counts = out.setdefault(key, [0, 0])
        counts[is_late] += 1
    return {key: tuple(counts) for key, counts in out.items()}


@pytest.mark.parametrize("cuts", [[302], [40, 41, 200, 302]])
def test_hours_close_once_however_the_topic_is_cut(spark, topic, scratch, cuts):
    rows, folder, before, closed = sorted(topic), f"{scratch}/topic", 0, {}
    for cut in cuts:
        _write(spark, rows[before:cut], folder)
        HourBook(spark, f"{scratch}/book", partitions=2).advance(folder)
        before = cut
        now = {(r.window_start, r.stock_ticker): tuple(r)
               for r in PublishedTables(spark, f"{scratch}/book").read("closed_hours").collect()}
        assert closed.items() <= now.items()
        closed = now
    book = HourBook(spark, f"{scratch}/book", partitions=2)
    book.advance(folder)  # nothing new
    # times are compared as text, which doesn't depend on the machine's time zone
    got = {(dt.datetime.fromisoformat(r.at), r.stock_ticker): (r.trade_count, r.late_trades)
           for r in book.hours().withColumn("at", F.date_format("window_start", "yyyy-MM-dd HH:mm:ss")).collect()}
    assert got == _hours(topic)
    assert 0 < len(closed) < len(got) and sum(late for _, late in got.values()) > 5


def test_no_hour_closes_before_every_partition_was_heard(spark, topic, scratch):
    _write(spark, [r for r in topic if r[1] == 0], f"{scratch}/topic")
    HourBook(spark, f"{scratch}/book", partitions=2).advance(f"{scratch}/topic")
    assert PublishedTables(spark, f"{scratch}/book").read("closed_hours").isEmpty()


def _views(spark, scratch, batches):
    """Positions and sessions after the batches were taken in one by one."""
    fields = ["transaction_id", "customer_id", "stock_ticker", "transaction_type", "quantity", "total_trade_amount"]
    for batch in batches:
        _write(spark, batch, f"{scratch}/topic")
        delivered = L.take_in(spark, f"{scratch}/topic", f"{scratch}/log", fields)
    clean = spark.createDataFrame([(1, "STK001", "BUY", 9), (1, "STK001", "SELL", 2), (2, "STK003", "SELL", 4)],
                                  "customer_id long, stock_ticker string, transaction_type string, quantity long")
    return (sorted(map(tuple, L.live_positions(delivered, clean).collect())),
            sorted(map(tuple, L.trading_sessions(delivered).collect())))


def test_positions_and_sessions_do_not_depend_on_arrival(spark, topic, tmp_path):
    mixed = random.Random(9).sample(topic, len(topic))
    positions, sessions = _views(spark, tmp_path / "one", [topic])
    assert (positions, sessions) == _views(spark, tmp_path / "two", [mixed[:90], mixed[90:]])

    firsts = {}
    for offset, partition, _, at, payload in topic:
        if payload != '"EOS"':
            firsts[payload] = min(firsts.get(payload, (at, partition, offset)), (at, partition, offset))
    held, want, times = {(1, "STK001"): 7, (2, "STK003"): -4}, [], {}
    for payload, (at, partition, offset) in sorted(firsts.items(), key=lambda item: item[1]):
        r = json.loads(payload)
        if r["customer_id"] is not None:
            times.setdefault(r["customer_id"], []).append(at)
        if r["customer_id"] is None or r["stock_ticker"] is None:
            continue
        key, side = (r["customer_id"], r["stock_ticker"].strip().upper()), r["transaction_type"].strip().upper()
        before = held.get(key, 0)
        held[key] = before + (r["quantity"] if side == "BUY" else -r["quantity"])
        want.append((partition, offset, r["transaction_id"], *key, side, r["quantity"], before, held[key],
                     side == "SELL" and held[key] < 0))
    assert positions == sorted(want)
    counts = []
    for customer, line in times.items():
        for earlier, at in zip([None, *line], line):
            if earlier is None or at - earlier > dt.timedelta(minutes=30):
                counts.append([customer, 0])
            counts[-1][1] += 1
    assert sorted((s[0], s[3]) for s in sessions) == sorted(map(tuple, counts))


def test_a_late_trade_joins_two_sessions(spark, scratch):
    fields = ["customer_id", "total_trade_amount"]
    spans = []
    for offset, minutes in enumerate([0, 60, 30]):
        _write(spark, [_message(0, offset, minutes, offset)], f"{scratch}/topic")
        found = L.trading_sessions(L.take_in(spark, f"{scratch}/topic", f"{scratch}/log", fields)).collect()
        spans.append(sorted((s.trade_count, s.session_end - s.session_start) for s in found))
    none = dt.timedelta()
    assert spans == [[(1, none)], [(1, none), (1, none)], [(3, dt.timedelta(hours=1))]]
