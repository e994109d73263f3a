"""Reading the workload's tables under declared schemas.

A table is one Parquet file (or folder) per name inside a data folder. The
files' own schema is compared with the declared one before any data is read,
so input with renamed or retyped columns is rejected as a whole instead of
being read with guessed types. In a folder one file with other columns or types
is enough; one that merely lacks a column which others have is read with nulls.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelens import schemas
from tradelens.functions.exprs import nan_to_null


class SchemaMismatch(ValueError):
    """Raised when a table's stored schema differs from its declared schema."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def check_schema(found: T.StructType, declared: T.StructType, name: str) -> None:
    """Fail unless ``found`` has exactly the declared column names and types."""
    got = [(f.name, f.dataType) for f in found.fields]
    want = [(f.name, f.dataType) for f in declared.fields]
    if sorted(got, key=lambda x: x[0]) != sorted(want, key=lambda x: x[0]):
        extra = sorted({n for n, _ in got} - {n for n, _ in want})
        missing = sorted({n for n, _ in want} - {n for n, _ in got})
        retyped = sorted(n for n, t in got if (n, t) not in want and n in {m for m, _ in want})
        raise SchemaMismatch(
            f"{name}: stored schema differs from the declared one "
            f"(missing {missing}, unexpected {extra}, retyped {retyped})")


_CHECKED: set[tuple] = set()


def _stamp(path: str) -> tuple | None:
    local = path.removeprefix("file:")
    if "://" in local or not os.path.exists(local):
        return None
    st = os.stat(local)
    return (os.path.abspath(local), st.st_size, st.st_mtime_ns)


def stored_schema(spark: SparkSession, path: str, name: str) -> T.StructType:
    """The schema of a table's files taken together, from all their footers."""
    try:
        return spark.read.option("mergeSchema", True).parquet(path).schema
    except Exception as error:  # a plain Java error without a class of its own
        if "CANNOT_MERGE_SCHEMAS" not in str(error):
            raise
        raise SchemaMismatch(f"{name}: its files have columns of different types") from error


def read_parquet(spark: SparkSession, path: str, schema: T.StructType, name: str) -> DataFrame:
    """Read Parquet under ``schema`` after checking the file footer agrees.

    A local file whose size and modification time were already checked in
    this process is not checked again.
    """
    stamp = _stamp(path)
    key = (stamp, schema.json())
    if stamp is None or key not in _CHECKED:
        check_schema(stored_schema(spark, path, name), schema, name)
        if stamp is not None:
            _CHECKED.add(key)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One raw table of the workload, read under its declared schema."""
    return read_parquet(spark, table_path(data_dir, name), schemas.RAW_TABLES[name], name)


def _without_nan(trades: DataFrame) -> DataFrame:
    return trades.withColumns({
        "average_trade_size": nan_to_null(F.col("average_trade_size")),
        "cumulative_portfolio_value": nan_to_null(F.col("cumulative_portfolio_value")),
    })


def ingest_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed trade rows with NaN turned into null; nothing dropped or merged."""
    return _without_nan(read_table(spark, data_dir, "trades"))


# Text is kept to the letter: outer blanks, quotes (doubled), line breaks.
CSV_TEXT = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}

# What the parser gives for a field with nothing in it, not even quotes. It can't be the
# default, empty text, because a quoted empty text would then be null as well.
CSV_NOTHING = "\x00"


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """CSV read under a declared schema (no inference).

    A file whose header has other names or another order is refused, and so is
    one with a value that doesn't fit its column. All columns are parsed even
    if a query needs few, so the check doesn't depend on the query. Values may
    hold line breaks; so each file is read by one task and large inputs should
    come in many files.
    """
    return (spark.read.options(**CSV_TEXT).option("multiLine", True).option("enforceSchema", False)
            .option("columnPruning", False).option("nullValue", CSV_NOTHING)
            .option("mode", "FAILFAST").schema(schema).csv(path))


def write_csv(df: DataFrame, path: str) -> None:
    """Replace ``path`` with ``df`` as CSV with a header row and no index column."""
    df.write.mode("overwrite").options(**CSV_TEXT).csv(path)


def ingest_trades_csv(spark: SparkSession, path: str) -> DataFrame:
    """``ingest_trades`` for trades delivered as CSV files."""
    return _without_nan(read_csv(spark, path, schemas.TRADES))
