"""Edge cases of the operators on small frames built here.

All rows below are made up for the tests: tickers, customers, prices and
messages are invented values chosen to hit one rule each.
"""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from tradelens.functions.numbering import sequence_numbers
from tradelens.functions.quantiles import exact_quantiles, order_statistics, winsor_ranks
from tradelens.operators import encoding as E
from tradelens.operators import outliers as O
from tradelens.operators import prices as P
from tradelens.operators import profile as PR
from tradelens.operators import quality as QU
from tradelens.operators.integrate import integrate_trades
from tradelens.plans import analytics as A
from tradelens.plans import questions as Q
from tradelens.plans.adhoc import WriteRefused, clean_sql, run_readonly_sql
from tradelens.plans.querylog import answer_time
from tradelens.schemas import DIM_CUSTOMER, DIM_DATE, DIM_STOCK, INTEGRATED, TRADES
from tradelens.sources.tables import SchemaMismatch, check_schema

D = dt.date


def trades_frame(spark, rows):
    return spark.createDataFrame(rows, TRADES)


def test_forward_fill_stays_inside_each_ticker(spark):
    rows = [(D(2024, 1, d), "A", v) for d, v in zip(range(1, 6), [None, 10.0, None, None, 12.0])]
    rows += [(D(2024, 1, 1), "B", None), (D(2024, 1, 2), "B", 5.0)]
    df = spark.createDataFrame(rows, "date date, stock_ticker string, stock_price double")
    got = {(r.stock_ticker, r.date.day): r.stock_price for r in P.forward_fill(df, "stock_price").collect()}
    assert [got[("A", d)] for d in range(1, 6)] == [None, 10.0, 10.0, 10.0, 12.0]
    assert got[("B", 1)] is None and got[("B", 2)] == 5.0
    again = P.forward_fill(P.forward_fill(df, "stock_price"), "stock_price")
    assert {(r.stock_ticker, r.date.day): r.stock_price for r in again.collect()} == got


def test_unpivot_keeps_null_and_nan_cells_as_null(spark):
    wide = spark.createDataFrame([(D(2024, 1, 1), 1.0, None), (D(2024, 1, 2), float("nan"), 3.0)],
                                 "date date, STK001 double, STK002 double")
    got = sorted((r.date.day, r.stock_ticker, r.stock_price) for r in P.unpivot_prices(wide).collect())
    assert got == [(1, "STK001", 1.0), (1, "STK002", None), (2, "STK001", None), (2, "STK002", 3.0)]


def test_estimate_skips_zero_quantity_in_the_numerator(spark):
    t = trades_frame(spark, [(1, D(2024, 1, 2), 1, "X", "BUY", 0, 1.0, 10.0),
                             (2, D(2024, 1, 2), 1, "X", "BUY", 2, 1.0, 20.0),
                             (3, D(2024, 1, 3), 1, "X", "BUY", 0, 1.0, 5.0)])
    got = {r.timestamp.day: r.estimated_price for r in P.estimate_price(t).collect()}
    assert got == {2: 10.0, 3: None}


def test_exact_quartiles_and_fences(spark):
    values = [1, 2, 3, 4, 7, 11, 20, 100]
    t = trades_frame(spark, [(i, D(2024, 1, 2), 1, "X", "BUY", v, float(v), float(v))
                             for i, v in enumerate(values)])
    row = [r for r in O.iqr_fences(t).collect() if r.column_name == "quantity"][0]
    assert (row.q1, row.q3) == (2.75, 13.25)
    assert (row.lower_fence, row.upper_fence) == (-13.0, 29.0)
    assert row.outlier_count == 1 and row.outlier_pct == 12.5 and row.is_clean is False


def test_skewness_is_bias_corrected(spark):
    values = [1, 2, 3, 4, 7, 11, 20, 100]
    t = trades_frame(spark, [(i, D(2024, 1, 2), 1, "X", "BUY", v, float(v), float(v))
                             for i, v in enumerate(values)])
    row = [r for r in PR.skew_profile(t).collect() if r.column_name == "quantity"][0]
    assert row.skewness == pytest.approx(2.645496, abs=1e-6)
    assert row.label == "highly skewed"


def test_winsor_caps_on_one_to_twenty(spark):
    t = trades_frame(spark, [(i, D(2024, 1, 2), 1, "X", "BUY", 1, float(i), 1.0) for i in range(1, 21)]
                     + [(99, D(2024, 1, 2), 1, "X", "BUY", 1, None, 1.0)])
    rows = O.winsorize(t, "average_trade_size").collect()
    assert {(r.low_cap, r.high_cap) for r in rows} == {(4.0, 17.0)}
    got = {r.transaction_id: r.value_winsorized for r in rows}
    assert got[1] == 4.0 and got[20] == 17.0 and got[10] == 10.0 and got[99] is None


def test_log_transform_switches_to_log1p_when_a_value_is_not_positive(spark):
    with_zero = trades_frame(spark, [(1, D(2024, 1, 2), 1, "X", "BUY", 1, 1.0, 0.0),
                                     (2, D(2024, 1, 2), 1, "X", "BUY", 1, 1.0, math.e - 1)])
    rows = {r.transaction_id: r for r in O.log_transform(with_zero).collect()}
    assert rows[1].method == "log1p" and rows[1].value_log == 0.0
    assert rows[2].value_log == pytest.approx(1.0)
    positive = trades_frame(spark, [(1, D(2024, 1, 2), 1, "X", "BUY", 1, 1.0, 1.0),
                                    (2, D(2024, 1, 2), 1, "X", "BUY", 1, 1.0, math.e)])
    rows = {r.transaction_id: r for r in O.log_transform(positive).collect()}
    assert rows[1].method == "ln" and rows[1].value_log == 0.0 and rows[2].value_log == pytest.approx(1.0)


def test_constant_column_has_no_zscore_outliers(spark):
    t = trades_frame(spark, [(i, D(2024, 1, 2), 1, "X", "BUY", 5, 5.0, 5.0) for i in range(10)])
    c = spark.createDataFrame([(1, 1, "Retail", 3.0), (2, 2, "Retail", 3.0)], DIM_CUSTOMER)
    rows = O.zscore_outliers(c, t).collect()
    assert all(r.outlier_count == 0 for r in rows)
    assert all(r.std == 0.0 for r in rows)


def test_exactly_ten_percent_outliers_is_not_treated(spark):
    values = [10.0] * 18 + [11.0] * 0 + [1000.0, 2000.0]
    t = trades_frame(spark, [(i, D(2024, 1, 2), 1, "X", "BUY", 1, v, 1.0) for i, v in enumerate(values)])
    row = [r for r in O.iqr_fences(t).collect() if r.column_name == "average_trade_size"][0]
    assert row.outlier_pct == 10.0 and row.is_clean is True


def test_histogram_edges(spark):
    t = trades_frame(spark, [(i, D(2024, 1, 2), 1, "X", "BUY", q, 1.0, 1.0)
                             for i, q in enumerate([0, 5, 10, None])])
    rows = PR.histogram(t, "quantity", 2).collect()
    assert [(r.bin, r.bin_count) for r in rows] == [(1, 1), (2, 2)]
    const = trades_frame(spark, [(i, D(2024, 1, 2), 1, "X", "BUY", 7, 1.0, 1.0) for i in range(3)])
    rows = PR.histogram(const, "quantity", 50).collect()
    assert [(r.bin, r.bin_count) for r in rows] == [(1, 3)]


def test_label_codes_sorted_and_first_seen(spark):
    base = [(1, "Retail"), (2, "Institutional"), (3, "Retail")]
    rows = [(tid, D(2024, 1, 2), tid, "STK001", "BUY", 1, 1.0, 0.0, 0.0, acct, "Tuesday", False, False,
             "High", "Energy", "Banking") for tid, acct in base]
    df = spark.createDataFrame(rows, INTEGRATED)
    book = E.build_codebook(df)
    codes = {r.original_value: r.encoded_value for r in book.where("column_name = 'customer_account_type'").collect()}
    assert codes == {"Institutional": 0, "Retail": 1}
    first = {r.original_value: r.encoded_value
             for r in E.first_seen_codebook(df).where("column_name = 'customer_account_type'").collect()}
    assert first == {"Retail": 0, "Institutional": 1}


def test_encode_unseen_null_and_day_rules_then_decode(spark):
    fit_rows = [(1, D(2024, 1, 2), 1, "STK001", "BUY", 1, 1.0, 0.0, 0.0, "Retail", "Tuesday", False, True,
                 "High", "Energy", "Banking")]
    book = E.build_codebook(spark.createDataFrame(fit_rows, INTEGRATED))
    new_rows = [(2, D(2024, 1, 3), 1, "STK999", None, 1, 1.0, 0.0, 0.0, "Retail", "Someday", None, None,
                 "High", "Energy", "Banking")]
    enc = E.encode_table(spark.createDataFrame(new_rows, INTEGRATED), book).first()
    assert enc.stock_ticker == -1 and enc.transaction_type is None
    assert enc.day_Tuesday == 0 and enc.is_weekend == 0 and enc.is_holiday == 0
    back = E.decode_table(E.encode_table(spark.createDataFrame(fit_rows, INTEGRATED), book), book).first()
    assert tuple(back) == fit_rows[0]
    unknown = E.decode_table(E.encode_table(spark.createDataFrame(new_rows, INTEGRATED), book), book).first()
    assert unknown.stock_ticker is None and unknown.day_name is None


def test_estimate_then_ffill_same_with_and_without_broadcast(spark):
    wide = spark.createDataFrame([(D(2024, 1, 2), None, 4.0), (D(2024, 1, 3), None, None),
                                  (D(2024, 1, 4), 7.0, float("nan"))],
                                 "date date, X double, Y double")
    t = trades_frame(spark, [(1, D(2024, 1, 2), 1, "X", "BUY", 2, 1.0, 20.0),
                             (2, D(2024, 1, 3), 1, "Y", "BUY", 0, 1.0, 9.0),
                             (3, D(2024, 1, 9), 1, "X", "SELL", 1, 1.0, 3.0),
                             (4, D(2024, 1, 2), 1, None, "BUY", 1, 1.0, 3.0)])

    def rows(max_rows):
        out = P.estimate_then_ffill(wide, t, max_rows=max_rows).collect()
        return sorted((r.date.day, r.stock_ticker, r.stock_price, r.source) for r in out)

    expected = [(2, "X", 10.0, "estimate"), (2, "Y", 4.0, "sheet"), (3, "X", 10.0, "forward_fill"),
                (3, "Y", 4.0, "forward_fill"), (4, "X", 7.0, "sheet"), (4, "Y", 4.0, "forward_fill")]
    assert rows(1_000) == expected
    assert rows(0) == expected


def _dims(spark):
    customers = spark.createDataFrame([(1, 1, "Retail", 10.0)], DIM_CUSTOMER)
    stocks = spark.createDataFrame([(1, "STK001", "Co", "High", "Energy", "Oil")], DIM_STOCK)
    days = spark.createDataFrame([(20240102, D(2024, 1, 2), 2, 1, "January", 1, 2024, 2, "Tuesday", False, False),
                                  (20240103, D(2024, 1, 3), 3, 1, "January", 1, 2024, 3, "Wednesday", False,
                                   False)], DIM_DATE)
    prices = spark.createDataFrame([(D(2024, 1, 2), "STK001", math.e)], "date date, stock_ticker string, stock_price double")
    return customers, stocks, days, prices


def test_integration_keeps_unmatched_rows(spark):
    customers, stocks, days, prices = _dims(spark)
    t = trades_frame(spark, [(1, D(2024, 1, 2), 1, "STK001", "BUY", 2, 5.0, 1.0),
                             (2, D(2024, 1, 3), 77, "STK001", "SELL", 3, 6.0, 1.0),
                             (3, D(2024, 1, 2), None, " STK001", "BUY", 1, None, 1.0)])
    got = {r.transaction_id: r for r in integrate_trades(t, customers, stocks, days, prices).collect()}
    assert len(got) == 3
    assert got[1].stock_price == pytest.approx(1.0) and got[1].total_trade_amount == pytest.approx(2 * math.e)
    assert got[2].customer_account_type is None and got[2].stock_price is None
    assert got[3].stock_sector is None and got[3].average_trade_size is None


def test_duplicate_and_orphan_counts(spark):
    customers, stocks, days, _ = _dims(spark)
    t = trades_frame(spark, [(7, D(2024, 1, 2), 1, "STK001", "BUY", 1, 1.0, 1.0)] * 3
                     + [(10 + i, D(2024, 1, 2), 55, "STK001", "BUY", 1, 1.0, 1.0) for i in range(5)])
    dups = {r.table_name: r.duplicate_rows for r in QU.duplicate_keys(
        {"trades": t, "dim_customer": customers, "dim_stock": stocks, "dim_date": days}).collect()}
    assert dups["trades"] == 2
    orphan = {r.check_name: (r.orphan_keys, r.orphan_rows)
              for r in QU.orphan_keys(t, customers, stocks, days).collect()}
    assert orphan["customer_id"] == (1, 5) and orphan["stock_ticker"] == (0, 0)


def test_more_than_ten_trades_only(spark):
    rows = [(i, D(2024, 1, 2), 1, "X", "BUY", 1, 1.0, 1.0, 1.0, "Retail", "Tuesday", False, False, "High",
             "Energy", "Oil") for i in range(10)]
    rows += [(100 + i, D(2024, 1, 2), 2, "X", "BUY", 1, 1.0, 1.0, 1.0, "Retail", "Tuesday", False, False,
              "High", "Energy", "Oil") for i in range(11)]
    got = A.active_customers(spark.createDataFrame(rows, INTEGRATED)).collect()
    assert [(r.customer_id, r.transaction_count) for r in got] == [(2, 11)]


def test_last_month_of_a_january_latest_date_is_december(spark):
    trend = spark.createDataFrame([(D(2024, 12, 5), "Tech", 1.0, 7), (D(2024, 11, 30), "Tech", 1.0, 100),
                                   (D(2025, 1, 3), "Tech", 1.0, 1), (D(2024, 12, 9), "Other", 1.0, 50)],
                                  "date date, sector string, avg_stock_price double, total_volume bigint")
    assert Q.q_sector_last_month(trend, "Tech").first().total_volume == 7


def test_only_rows_near_a_wanted_rank_are_taken_apart(spark, monkeypatch):
    df = spark.range(5000).select(F.col("id").cast("double").alias("v"))
    plans, collect = [], type(df).collect

    def noted(frame):
        plans.append(frame._jdf.queryExecution().optimizedPlan().toString())
        return collect(frame)

    monkeypatch.setattr(type(df), "collect", noted)
    got = order_statistics(df, {"v": lambda n: [2500, 2501]}, max_collect=5, buckets=8)["v"]
    assert got["values"] == {2500: 2500.0, 2501: 2501.0}
    narrowed = [p.split("Generate explode")[1] for p in plans if "Generate explode" in p]
    assert narrowed and all("Filter" in below for below in narrowed)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_order_statistics_equal_sorting(spark, seed):
    rng = random.Random(seed)
    values = [rng.choice([rng.lognormvariate(0, 3), float(rng.randint(0, 5))]) for _ in range(3000)]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "v double")
    ranks = [0, 17, 1499, 2998, 2999]
    got = order_statistics(df, {"v": lambda n: ranks}, max_collect=50, buckets=8)["v"]
    ordered = sorted(values)
    assert got["n"] == 3000
    assert [got["values"][r] for r in ranks] == [ordered[r] for r in ranks]
    q = exact_quantiles(df, ["v"], [0.25, 0.75])["v"]["q"]
    pos = 0.25 * 2999
    assert q[0.25] == pytest.approx(ordered[int(pos)] + (pos - int(pos)) * (ordered[int(pos) + 1] - ordered[int(pos)]))
    caps = order_statistics(df, {"v": winsor_ranks(0.15)})["v"]["values"]
    assert caps[450] == ordered[450] and caps[2549] == ordered[2549]


def test_sequence_numbers_are_dense_in_order(spark):
    df = spark.range(500).select((F.col("id") * 7 % 500).alias("k")).repartition(5)
    rows = sequence_numbers(df, ["k"], "seq").collect()
    assert sorted((r.seq, r.k) for r in rows) == [(i, i) for i in range(500)]


def test_published_messages_parse_back(spark):
    from tradelens.streaming.messages import publish_messages, parse_trade_messages
    rows = [(5, D(2024, 1, 2), 3, "STK001", "BUY", 2, float("nan"), 1.5, 3.0, None, "Tuesday", True, None,
             "High", "Energy", None)]
    part = spark.createDataFrame(rows, INTEGRATED)
    msgs = publish_messages(part).orderBy("seq").collect()
    assert [m.seq for m in msgs] == [0, 1] and '"EOS":true' in msgs[-1].value.replace(" ", "")
    topic = spark.createDataFrame([(m.seq, 0, "t", None, m.value) for m in msgs],
                                  "msg_offset bigint, msg_partition int, topic string, "
                                  "published_at timestamp_ntz, payload string")
    back = parse_trade_messages(topic).drop("msg_partition", "msg_offset").collect()
    assert len(back) == 1
    assert back[0].average_trade_size is None and back[0].customer_account_type is None
    assert back[0].timestamp == D(2024, 1, 2) and back[0].is_weekend is True


def test_end_markers_and_bad_payloads(spark):
    from tradelens.streaming.messages import parse_trade_messages, quarantine
    payloads = ['"EOS"', '{"EOS": true, "message": "End of Stream"}', '{"transaction_id": 1, "quant',
                '{"transaction_id": 9, "timestamp": "2024-01-02"}']
    topic = spark.createDataFrame([(i, 0, "t", None, p) for i, p in enumerate(payloads)],
                                  "msg_offset bigint, msg_partition int, topic string, "
                                  "published_at timestamp_ntz, payload string")
    assert [r.transaction_id for r in parse_trade_messages(topic).collect()] == [9]
    assert [r.msg_offset for r in quarantine(topic).collect()] == [2]


def test_readonly_sql_refuses_writes(spark):
    assert clean_sql("```sql\nSELECT 1;\n```") == "SELECT 1"
    assert run_readonly_sql(spark, "WITH a AS (SELECT 1 AS x) SELECT x FROM a").first().x == 1
    with pytest.raises(WriteRefused):
        run_readonly_sql(spark, "DROP TABLE trades")
    with pytest.raises(Exception):
        run_readonly_sql(spark, "SELECT 1; DROP TABLE trades")


def test_answer_times_with_and_without_offset(spark):
    df = spark.createDataFrame([("2025-01-22T09:24:46.649071",), ("2025-01-22T09:24:46.649071+00:00",),
                                ("not a time",)], "t string")
    got = [r.a for r in df.select(answer_time(F.col("t")).alias("a")).collect()]
    assert got[0] == got[1] and got[2] is None


def test_schema_mismatch_is_rejected():
    from pyspark.sql import types as T
    retyped = T.StructType([f if f.name != "quantity" else T.StructField("quantity", T.DoubleType())
                            for f in TRADES.fields])
    with pytest.raises(SchemaMismatch):
        check_schema(retyped, TRADES, "trades")
    check_schema(TRADES, TRADES, "trades")
