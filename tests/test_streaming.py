"""Stream consumption: exactly once across restarts, empty topics, and one encoder for both paths;
the tables published from the final table equal their queries.

The topic rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from tradelens.operators.encoding import build_codebook, decode_table, encode_table, encoded_columns
from tradelens.plans import analytics as A
from tradelens.plans import marts as M
from tradelens.plans.pipeline import (DECODED_RESULTS, TradePipeline, mart_decoded_results,
                                      run_trade_analytics)
from tradelens.schemas import INTEGRATED, INTEGRATED_COLUMNS, TRADE_MESSAGES
from tradelens.streaming.consume import drain_to_files, file_topic, read_sink
from tradelens.streaming.messages import parse_trade_messages, records_as_trades


def _record(tid, ticker="STK001", day="Monday"):
    return json.dumps({"transaction_id": tid, "timestamp": "2024-01-01", "customer_id": 1,
                       "stock_ticker": ticker, "transaction_type": "BUY", "quantity": 3,
                       "average_trade_size": 2.5, "stock_price": 1.0, "total_trade_amount": 8.1,
                       "customer_account_type": "Retail", "day_name": day, "is_weekend": False,
                       "is_holiday": None, "stock_liquidity_tier": "High", "stock_sector": "Energy",
                       "stock_industry": "Oil"})


def _write_topic(spark, folder, payloads, start=0):
    rows = [(start + i, 0, "trades", dt.datetime(2025, 2, 1), p) for i, p in enumerate(payloads)]
    spark.createDataFrame(rows, TRADE_MESSAGES).coalesce(1).write.mode("append").parquet(folder)


def _book(spark):
    rows = [(1, dt.date(2024, 1, 1), 1, "STK001", "BUY", 3, 2.5, 1.0, 8.1, "Retail", "Monday", False, False,
             "High", "Energy", "Oil")]
    return build_codebook(spark.createDataFrame(rows, INTEGRATED))


def _encoded_stream(spark, topic_dir, book):
    records = records_as_trades(parse_trade_messages(file_topic(spark, topic_dir)))
    return encode_table(records, book).select(*encoded_columns(book))


def test_restart_from_checkpoint_neither_loses_nor_repeats(spark, scratch):
    topic = os.path.join(scratch, "topic")
    _write_topic(spark, topic, [_record(10), '"EOS"', _record(11)])
    book = _book(spark)
    sink, ckpt = os.path.join(scratch, "sink"), os.path.join(scratch, "ckpt")
    drain_to_files(_encoded_stream(spark, topic, book), sink, ckpt)
    drain_to_files(_encoded_stream(spark, topic, book), sink, ckpt)
    first = sorted(r.transaction_id for r in spark.read.parquet(sink).collect())
    assert first == [10, 11]
    _write_topic(spark, topic, [_record(12), '{"EOS": true, "message": "End of Stream"}'], start=3)
    drain_to_files(_encoded_stream(spark, topic, book), sink, ckpt)
    assert sorted(r.transaction_id for r in spark.read.parquet(sink).collect()) == [10, 11, 12]


def test_empty_topic_gives_no_stream_rows(spark, scratch):
    topic = os.path.join(scratch, "topic")
    _write_topic(spark, topic, ['"EOS"'])
    book = _book(spark)
    encoded = _encoded_stream(spark, topic, book)
    sink = os.path.join(scratch, "sink")
    drain_to_files(encoded, sink, os.path.join(scratch, "ckpt"))
    assert read_sink(spark, sink, encoded).count() == 0
    assert read_sink(spark, os.path.join(scratch, "never"), encoded).count() == 0


def test_stream_and_batch_encoding_agree(spark, scratch):
    topic = os.path.join(scratch, "topic")
    _write_topic(spark, topic, [_record(20), _record(21, "STK777", "Someday")])
    book = _book(spark)
    sink = os.path.join(scratch, "sink")
    encoded = _encoded_stream(spark, topic, book)
    drain_to_files(encoded, sink, os.path.join(scratch, "ckpt"))
    streamed = sorted(tuple(r) for r in read_sink(spark, sink, encoded).collect())
    batch_topic = spark.read.parquet(topic)
    batch = encode_table(records_as_trades(parse_trade_messages(batch_topic)), book) \
        .select(*encoded_columns(book))
    assert streamed == sorted(tuple(r) for r in batch.collect())
    unseen = [r for r in streamed if r[0] == 21][0]
    assert unseen[encoded_columns(book).index("stock_ticker")] == -1
    assert unseen[encoded_columns(book).index("day_Monday")] == 0


def test_pipeline_final_holds_batch_plus_every_record(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    pipeline = TradePipeline(spark, folder, run_dir=os.path.join(scratch, "run"))
    final = pipeline.final
    assert not os.path.exists(os.path.join(scratch, "run", "encoded_batch"))
    records = parse_trade_messages(spark.read.parquet(os.path.join(folder, "trade_messages.parquet")))
    assert final.count() == pipeline.batch_part.count() + records.count()
    again = pipeline.consume()
    assert again.count() == records.count()
    ids = [r.transaction_id for r in final.select("transaction_id").collect()]
    assert ids == sorted(ids)
    assert pipeline.decoded.columns == INTEGRATED_COLUMNS
    decoded_batch = decode_table(pipeline.encoded_batch, pipeline.codebook)
    expected = pipeline.batch_part.withColumns(
        {c: F.coalesce(F.col(c), F.lit(False)) for c in ["is_weekend", "is_holiday"]})
    assert decoded_batch.exceptAll(expected).count() == 0
    assert expected.exceptAll(decoded_batch).count() == 0


def test_parts_are_written_without_sorting(spark, data_root, scratch):
    run = os.path.join(scratch, "run")
    pipeline = TradePipeline(spark, os.path.join(data_root, "sf0.001"), run_dir=run)
    stream, batch = pipeline.parts
    labels = [r.part for r in spark.read.parquet(f"{run}/split").select("part").coalesce(1).collect()]
    assert sum(a != b for a, b in zip(labels, labels[1:])) > labels.count("stream")
    assert stream.count() == labels.count("stream") == len(labels) // 20
    assert batch.count() == len(labels) - labels.count("stream")


def test_a_split_table_is_not_written_again_for_later_stages(spark, data_root, scratch):
    run = os.path.join(scratch, "run")
    pipeline = TradePipeline(spark, os.path.join(data_root, "sf0.001"), run_dir=run)
    stream, batch = pipeline.stream_part, pipeline.batch_part
    rows = pipeline.integrated.count()
    assert stream.count() == rows // 20 and batch.unionAll(stream).exceptAll(pipeline.integrated).count() == 0
    assert stream.count() + batch.count() == rows
    assert sorted(os.listdir(run)) == ["integrated", "near_cut"]
    assert spark.read.parquet(f"{run}/near_cut").count() < rows / 100
    written = pipeline.parts
    assert written[0].exceptAll(stream).count() == 0 and stream.exceptAll(written[0]).count() == 0


def test_reports_need_no_sorted_final_table(spark, data_root, scratch):
    run = os.path.join(scratch, "run")
    pipeline = TradePipeline(spark, os.path.join(data_root, "sf0.001"), run_dir=run)
    assert pipeline.publish_marts().count() == len(M.DASHBOARD_MARTS)
    assert not os.path.exists(f"{run}/final_table")
    assert pipeline.report_rows.exceptAll(pipeline.decoded).isEmpty()
    assert pipeline.decoded.exceptAll(pipeline.report_rows).isEmpty()


def _rounded(df):
    return df.select(*[F.round(F.col(f"`{f.name}`"), 6).alias(f.name) if f.dataType.typeName() == "double"
                       else F.col(f"`{f.name}`") for f in df.schema.fields])


def _same_rows(got, expected):
    got, expected = _rounded(got), _rounded(expected)
    return got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_published_tables_equal_their_queries_on_the_decoded_table(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    pipeline = TradePipeline(spark, folder, run_dir=os.path.join(scratch, "run"))
    decoded = pipeline.decoded

    catalog = {r.table_name: r.row_count for r in pipeline.publish_marts().collect()}
    assert set(catalog) == set(M.DASHBOARD_MARTS)
    for name, (build, _) in M.DASHBOARD_MARTS.items():
        expected = build(decoded)
        assert catalog[name] == expected.count()
        assert _same_rows(spark.read.parquet(f"{pipeline.run_dir}/marts/{name}"), expected), name

    analytics = {r.table_name: (r.query_name, r.row_count) for r in run_trade_analytics(pipeline).collect()}
    assert set(analytics) == set(A.ANALYTICS)
    for name, query in A.ANALYTICS.items():
        expected = query(decoded)
        assert analytics[name] == (query.__name__, expected.count())
        assert _same_rows(spark.read.parquet(f"{pipeline.run_dir}/analytics/{name}"), expected), name

    long = mart_decoded_results(pipeline)
    per_result = {r.result_name: r["count"] for r in long.groupBy("result_name").count().collect()}
    expected = {name: query(decoded).count() for name, (query, _) in DECODED_RESULTS.items()}
    assert per_result == {name: n for name, n in expected.items() if n}


def test_each_payload_is_parsed_once(spark):
    # a payload made up for the test
    sent = spark.createDataFrame([(0, 1, '{"transaction_id": 5, "timestamp": "2024-03-01", "quantity": 7}')],
                                 "msg_partition int, msg_offset long, payload string")
    records = parse_trade_messages(sent)
    (row,) = records.collect()
    assert (row.msg_offset, row.transaction_id, row.quantity, row.stock_ticker) == (1, 5, 7, None)
    assert records._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1
