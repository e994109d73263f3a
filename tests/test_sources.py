"""Sources and sinks: CSV under a declared schema, the JDBC store, schema checks, code-book files.

Rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelens.operators.encoding import load_codebook, load_lookup, save_codebook
from tradelens.schemas import CODEBOOK, DIM_STOCK
from tradelens.sources.database import Database, embedded_url, load_and_verify
from tradelens.sources.tables import SchemaMismatch, read_csv, read_parquet, write_csv

SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("day", T.DateType()),
    T.StructField("value", T.DoubleType()),
])

ROWS = [
    (1, "plain", dt.date(2024, 1, 2), 1.5),
    (2, "with, comma", dt.date(2024, 2, 29), -0.25),
    (3, 'with "quotes"', None, None),
    (4, None, dt.date(2023, 12, 31), 0.0),
    (4, None, dt.date(2023, 12, 31), 0.0),
]


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_csv_round_trip_keeps_rows_nulls_and_repeats(spark, scratch):
    df = spark.createDataFrame(ROWS, SCHEMA)
    path = os.path.join(scratch, "out_csv")
    write_csv(df.repartition(3), path)
    back = read_csv(spark, path, SCHEMA)
    assert back.schema == SCHEMA
    assert _rows(back) == _rows(df)


def test_csv_read_rejects_a_malformed_value(spark, scratch):
    path = os.path.join(scratch, "bad.csv")
    with open(path, "w") as f:
        f.write("id,name,day,value\n1,a,2024-01-02,1.0\nnot-a-number,b,2024-01-03,2.0\n")
    with pytest.raises(Exception):
        read_csv(spark, path, SCHEMA).collect()


def test_parquet_with_a_retyped_column_is_rejected(spark, scratch):
    path = os.path.join(scratch, "dim_stock.parquet")
    fields = [T.StructField(f.name, T.StringType() if f.name == "stock_key" else f.dataType)
              for f in DIM_STOCK.fields]
    spark.createDataFrame([], T.StructType(fields)).write.parquet(path)
    with pytest.raises(SchemaMismatch, match="retyped"):
        read_parquet(spark, path, DIM_STOCK, "dim_stock")


def test_parquet_with_a_missing_column_is_rejected(spark, scratch):
    path = os.path.join(scratch, "dim_stock.parquet")
    keep = DIM_STOCK.fields[:-1]
    spark.createDataFrame([], T.StructType(keep)).write.parquet(path)
    with pytest.raises(SchemaMismatch):
        read_parquet(spark, path, DIM_STOCK, "dim_stock")


def test_database_replace_append_read_and_query(spark, scratch):
    db = Database(spark, embedded_url(scratch))
    df = spark.createDataFrame(ROWS, SCHEMA)
    db.replace(df, "items")
    assert db.count("items") == len(ROWS)
    db.replace(df.where("id <= 2"), "items")
    assert db.count("items") == 2
    db.append(df.where("id > 2"), "items")
    assert db.count("items") == len(ROWS)
    whole = db.read("items")
    assert _rows(whole.select(*SCHEMA.fieldNames())) == _rows(df)
    ranged = db.read("items", partition_column="id", lower=1, upper=4, partitions=3)
    assert ranged.rdd.getNumPartitions() == 3 and ranged.count() == len(ROWS)
    assert db.query("SELECT COUNT(*) AS n FROM items WHERE \"name\" IS NULL").first()[0] == 2


def test_database_write_turns_nan_into_null_where_the_store_lacks_nan(spark, scratch):
    db = Database(spark, embedded_url(scratch))
    df = spark.createDataFrame([(1, float("nan")), (2, 3.0)], "id bigint, value double")
    db.replace(df, "nan_rows")
    got = sorted((r[0], r[1]) for r in db.read("nan_rows").collect())
    assert got == [(1, None), (2, 3.0)]


def test_load_and_verify_counts_source_and_loaded_rows(spark, scratch):
    db = Database(spark, embedded_url(scratch))
    tables = {"a": spark.createDataFrame(ROWS, SCHEMA), "b": spark.range(7).toDF("id")}
    report = {r.table_name: (r.source_rows, r.loaded_rows) for r in load_and_verify(db, tables).collect()}
    assert report == {"a": (5, 5), "b": (7, 7)}


def test_codebook_save_load_and_per_column_lookups(spark, scratch):
    rows = [("stock_ticker", "STK001", 0, "stock_ticker"), ("stock_ticker", "STK002", 1, "stock_ticker"),
            ("transaction_type", "BUY", 0, "transaction_type"), ("day_name", "Friday", 1, "day_Friday")]
    book = spark.createDataFrame(rows, CODEBOOK)
    path = os.path.join(scratch, "book")
    save_codebook(book, path)
    assert _rows(load_codebook(spark, path)) == _rows(book)
    ticker = load_lookup(spark, path, "stock_ticker")
    assert _rows(ticker) == [("STK001", 0, "stock_ticker"), ("STK002", 1, "stock_ticker")]
    assert load_lookup(spark, path, "unknown").count() == 0
    folders = sorted(n for n in os.listdir(os.path.join(path, "lookups")) if n.startswith("column_name="))
    assert folders == ["column_name=day_name", "column_name=stock_ticker", "column_name=transaction_type"]


def test_declared_schema_read_keeps_column_order(spark, scratch):
    path = os.path.join(scratch, "t.parquet")
    df = spark.createDataFrame(ROWS, SCHEMA)
    df.select("value", "day", "name", "id").write.parquet(path)
    back = read_parquet(spark, path, SCHEMA, "t")
    assert back.columns == SCHEMA.fieldNames()
    assert _rows(back.where(F.col("id") == 4)) == [(4, None, dt.date(2023, 12, 31), 0.0)] * 2


@pytest.mark.parametrize("second", ["CAST(1 AS BIGINT) AS a, 'x' AS b", "CAST(1 AS BIGINT) AS a, 2 AS c, true AS b"])
def test_one_file_with_another_schema_rejects_the_folder(spark, scratch, second):
    declared = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.BooleanType())])
    path = f"{scratch}/table"
    spark.sql("SELECT CAST(1 AS BIGINT) AS a, true AS b").coalesce(1).write.parquet(path)
    assert read_parquet(spark, path, declared, "table").count() == 1
    spark.sql(f"SELECT {second}").coalesce(1).write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch):
        read_parquet(spark, path, declared, "table")
