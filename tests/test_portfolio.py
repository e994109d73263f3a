"""Clean trades, positions, account types and the hourly view on small made-up rows."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from tradelens.operators.account_type import predict_account_type
from tradelens.operators.cleaning import clean_trades, judge_trades, quarantined_trades
from tradelens.operators.portfolio import unusual_trades
from tradelens.schemas import DIM_CUSTOMER, TRADE_MESSAGES, TRADES
from tradelens.sources.tables import ingest_trades_csv, read_csv, read_table, write_csv
from tradelens.streaming.live_volume import live_trade_volume

DAY = dt.date(2024, 3, 5)


def _trade(number, ticker="STK001", side="BUY", quantity=10, size=5.0, customer=1, day=DAY):
    return (number, day, customer, ticker, side, quantity, size, 1.0)


def _judge(spark, rows):
    return judge_trades(spark.createDataFrame(rows, TRADES), spark.createDataFrame([(1,)], "customer_id long"),
                        spark.createDataFrame([("STK001",)], "stock_ticker string"),
                        spark.createDataFrame([(DAY,)], "date date"))


def test_every_trade_is_clean_or_has_its_broken_rules(spark):
    judged = _judge(spark, [
        _trade(1), _trade(1, " stk001\t", "buy\n"),  # one trade, sent twice with another spelling
        _trade(2), _trade(2, quantity=11),
        _trade(3, "STK099", None, None, -1.0, None, dt.date(1999, 1, 1)),
        _trade(4, size=float("nan")),
    ])
    clean = clean_trades(judged)
    assert sorted((r.transaction_id, r.average_trade_size) for r in clean.collect()) == [(1, 5.0), (4, None)]
    broken = {(r.transaction_id, r.quantity): set(r.broken_rules) for r in quarantined_trades(judged).collect()}
    assert broken == {
        (2, 10): {"id_of_several_trades"}, (2, 11): {"id_of_several_trades"},
        (3, None): {"unknown_customer", "unknown_ticker", "unknown_date", "unknown_side", "no_quantity",
                    "negative_trade_size"}}
    again = clean_trades(_judge(spark, clean.collect()))
    assert sorted(again.collect()) == sorted(clean.collect())


def test_a_customer_who_always_trades_the_same_has_no_unusual_trade(spark):
    days = [DAY + dt.timedelta(days=i) for i in range(12)]
    steady = [_trade(i, day=d) for i, d in enumerate(days)] + [_trade(50, quantity=9999, day=DAY + dt.timedelta(40))]
    varied = [_trade(100 + i, quantity=10 + i % 2, customer=2, day=d) for i, d in enumerate(days)]
    odd = _trade(200, quantity=9999, customer=2, day=DAY + dt.timedelta(days=40))
    found = unusual_trades(spark.createDataFrame([*steady, *varied, odd], TRADES)).collect()
    assert [(r.transaction_id, r.earlier_trades, r.usual_quantity) for r in found] == [(200, 12, 10.5)]


def test_account_types_of_held_out_customers_are_found(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    trades, customers = read_table(spark, folder, "trades"), read_table(spark, folder, "dim_customer")
    predicted = predict_account_type(trades, customers)
    shares = (predicted.where("held_out AND known_type IS NOT NULL").groupBy("known_type")
              .agg(F.avg((F.col("known_type") == F.col("predicted_type")).cast("int")).alias("right")).collect())
    assert len(shares) == 2 and sum(r.right for r in shares) / 2 >= 0.85


def test_account_types_without_customers_to_learn_from(spark):
    trades = spark.createDataFrame([_trade(1), _trade(2, size=None, customer=2)], TRADES)
    rows = predict_account_type(trades, spark.createDataFrame([], DIM_CUSTOMER)).collect()
    assert {(r.customer_id, r.predicted_type, r.institutional_probability) for r in rows} == {
        (1, "Retail", 0.5), (2, "Retail", 0.5)}


def _message(offset, minute, **fields):
    payload = fields.pop("payload", None) or json.dumps({"transaction_id": 1, "stock_ticker": "A", **fields})
    return (offset, 0, "trades", dt.datetime(2025, 2, 1, 9, 0) + dt.timedelta(minutes=minute), payload)


def test_hourly_view_survives_restarts_and_redelivery(spark, scratch):
    topic, folder = f"{scratch}/topic", f"{scratch}/state"

    def send(*messages):
        spark.createDataFrame(messages, TRADE_MESSAGES).write.mode("append").parquet(topic)
        rows = live_trade_volume(spark, topic, folder)
        return {(r.hour, r.stock_ticker): (r.trade_count, r.total_volume) for r in
                rows.withColumn("hour", F.hour("window_start")).collect()}

    assert send(_message(1, 70, quantity=5), _message(2, 61, quantity=7), _message(3, 5, payload='"EOS"')) == {
        (10, "A"): (2, 12)}
    # The first trade turns out to have been sent an hour earlier; a new one has no quantity.
    assert send(_message(4, 10, quantity=5), _message(5, 62, quantity=None)) == {(9, "A"): (1, 5), (10, "A"): (2, 7)}


def test_csv_keeps_every_value(spark, scratch):
    texts = ["", None, " a ", 'say "x"', "a,b", "line\nbreak", "cr\r\nlf", "back\\slash\\", '\\"', "Größe", "#x", "null"]
    rows = [_trade(i, text, "", 2**62 + i, 0.1 + 0.2) for i, text in enumerate(texts)]
    trades = spark.createDataFrame(rows, TRADES)
    write_csv(trades, f"{scratch}/trades")
    assert sorted(read_csv(spark, f"{scratch}/trades", TRADES).collect()) == sorted(trades.collect())
    write_csv(spark.createDataFrame([_trade(1, size=float("nan"))], TRADES), f"{scratch}/nan")
    assert ingest_trades_csv(spark, f"{scratch}/nan").first().average_trade_size is None
