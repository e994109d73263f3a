"""Category code books: fit, save, apply to batch or stream, and decode.

A code book is a small table ``(column_name, original_value, encoded_value,
encoded_column)``. It is fitted once on the batch part and then frozen: the
same expressions encode the batch table and each streamed record, so the two
paths cannot disagree. Codes are applied with broadcast joins against the
book (whose size is checked), which keep the fact scan in one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelens.functions.exprs import bool_text, flag_to_int
from tradelens.operators.integrate import BROADCAST_MAX_ROWS
from tradelens.schemas import (CODEBOOK, DAY_COLUMN, FIRST_SEEN_COLUMNS, FLAG_COLUMNS, INTEGRATED,
                               INTEGRATED_COLUMNS, LABEL_COLUMNS, WEEKDAYS)

UNSEEN_CODE = -1
DAY_PREFIX = "day_"


def _long_values(df: DataFrame, columns: list[str], extra: list | None = None) -> DataFrame:
    """One row per (row, column): ``column_name`` and the value as text."""
    entries = []
    for c in columns:
        value = bool_text(F.col(c)) if c in FLAG_COLUMNS else F.col(c).cast("string")
        entries.append(F.struct(F.lit(c).alias("column_name"), value.alias("original_value")))
    return df.select(*(extra or []), F.explode(F.array(*entries)).alias("e")).select(*(extra or []), "e.*")


def build_codebook(batch: DataFrame) -> DataFrame:
    """Sorted label codes, one-hot day columns and the fixed boolean codes, fitted on ``batch``."""
    spark = batch.sparkSession
    values = (_long_values(batch, LABEL_COLUMNS).where(F.col("original_value").isNotNull()).distinct())
    labels = values.withColumn(
        "encoded_value",
        (F.row_number().over(Window.partitionBy("column_name").orderBy("original_value")) - 1).cast("int")
    ).withColumn("encoded_column", F.lit(None).cast("string"))
    days = (batch.where(F.col(DAY_COLUMN).isNotNull()).select(F.col(DAY_COLUMN).alias("original_value"))
            .distinct()
            .select(F.lit(DAY_COLUMN).alias("column_name"), "original_value",
                    F.lit(None).cast("int").alias("encoded_value"),
                    F.concat(F.lit(DAY_PREFIX), "original_value").alias("encoded_column")))
    flags = spark.createDataFrame(
        [(c, v, code, None) for c in FLAG_COLUMNS for v, code in (("False", 0), ("True", 1))], CODEBOOK)
    return labels.select(*CODEBOOK.fieldNames()).unionByName(days).unionByName(flags)


def day_columns(book: DataFrame) -> list[tuple[str, str]]:
    """(day name, flag column) pairs of the book, flag columns in sorted order."""
    rows = (book.where(F.col("column_name") == DAY_COLUMN)
            .select("original_value", "encoded_column").collect())
    return sorted(((r["original_value"], r["encoded_column"]) for r in rows), key=lambda x: x[1])


def _book_is_small(book: DataFrame) -> bool:
    """One size check for every lookup cut from the book."""
    return book.count() <= BROADCAST_MAX_ROWS


def _lookup(book: DataFrame, column: str, small: bool) -> DataFrame:
    lookup = (book.where(F.col("column_name") == column)
              .select(F.col("original_value").alias(f"_v_{column}"), F.col("encoded_value").alias(f"_c_{column}")))
    return F.broadcast(lookup) if small else lookup


def encode_table(df: DataFrame, book: DataFrame, unseen_code: int = UNSEEN_CODE) -> DataFrame:
    """Integrated rows to codes: labels to ints (unseen -1, null stays null), flags to 0/1,
    day name to one 0/1 column per weekday in the book."""
    out = df
    small = _book_is_small(book)
    for c in LABEL_COLUMNS:
        out = out.join(_lookup(book, c, small), F.col(c) == F.col(f"_v_{c}"), "left")
    days = day_columns(book)
    encoded = {}
    for c in LABEL_COLUMNS:
        encoded[c] = F.when(F.col(c).isNotNull(), F.coalesce(F.col(f"_c_{c}"), F.lit(unseen_code))) \
            .cast("int").alias(c)
    for c in FLAG_COLUMNS:
        encoded[c] = flag_to_int(F.col(c)).alias(c)
    cols = []
    for name in INTEGRATED_COLUMNS:
        if name == DAY_COLUMN:
            continue
        cols.append(encoded.get(name, F.col(name)))
    cols += [F.coalesce((F.col(DAY_COLUMN) == F.lit(day)).cast("int"), F.lit(0)).alias(flag)
             for day, flag in days]
    return out.select(*cols)


def encoded_columns(book: DataFrame) -> list[str]:
    """Column order of an encoded table for this book."""
    return [c for c in INTEGRATED_COLUMNS if c != DAY_COLUMN] + [flag for _, flag in day_columns(book)]


def decode_table(encoded: DataFrame, book: DataFrame) -> DataFrame:
    """Codes back to labels (unknown codes give null), day flags to a day name, 0/1 to booleans."""
    out = encoded
    small = _book_is_small(book)
    for c in LABEL_COLUMNS:
        lookup = (book.where(F.col("column_name") == c)
                  .select(F.col("encoded_value").alias(f"_k_{c}"), F.col("original_value").alias(f"_l_{c}")))
        out = out.join(F.broadcast(lookup) if small else lookup, F.col(c) == F.col(f"_k_{c}"), "left")
    flags = {flag: day for day, flag in day_columns(book)}
    ordered = [(day, f"{DAY_PREFIX}{day}") for day in WEEKDAYS if f"{DAY_PREFIX}{day}" in flags]
    ordered += sorted((day, flag) for flag, day in flags.items() if day not in WEEKDAYS)
    day_name = F.coalesce(*[F.when(F.col(flag) == 1, F.lit(day)) for day, flag in ordered]) \
        if ordered else F.lit(None).cast("string")
    cols = []
    for f in INTEGRATED.fields:
        if f.name in LABEL_COLUMNS:
            cols.append(F.col(f"_l_{f.name}").alias(f.name))
        elif f.name in FLAG_COLUMNS:
            cols.append(F.when(F.col(f.name) == 1, F.lit(True))
                        .when(F.col(f.name) == 0, F.lit(False)).alias(f.name))
        elif f.name == DAY_COLUMN:
            cols.append(day_name.alias(f.name))
        else:
            cols.append(F.col(f.name))
    return out.select(*cols)


def first_seen_codebook(integrated: DataFrame, columns: list[str] = FIRST_SEEN_COLUMNS) -> DataFrame:
    """Codes 0, 1, 2 ... per column in order of first appearance (smallest transaction_id)."""
    values = _long_values(integrated, columns, [F.col("transaction_id")]) \
        .where(F.col("original_value").isNotNull())
    first = values.groupBy("column_name", "original_value").agg(F.min("transaction_id").alias("_first"))
    order = Window.partitionBy("column_name").orderBy("_first", "original_value")
    return first.select("column_name", "original_value",
                        (F.row_number().over(order) - 1).cast("int").alias("encoded_value"))


def encode_passthrough(records: DataFrame, book: DataFrame, columns: list[str] = FIRST_SEEN_COLUMNS) -> DataFrame:
    """Book values replaced by their code as text; values the book lacks kept as text; null stays null."""
    out = records
    small = _book_is_small(book)
    for c in columns:
        lookup = _lookup(book, c, small)
        text = bool_text(F.col(c)) if c in FLAG_COLUMNS else F.col(c)
        out = out.withColumn(f"_t_{c}", text).join(lookup, F.col(f"_t_{c}") == F.col(f"_v_{c}"), "left")
    cols = []
    for name in records.columns:
        if name in columns:
            cols.append(F.coalesce(F.col(f"_c_{name}").cast("string"), F.col(f"_t_{name}")).alias(name))
        else:
            cols.append(F.col(name))
    return out.select(*cols)


def save_codebook(book: DataFrame, path: str) -> None:
    """Write the master book, then one lookup folder per encoded column cut from it."""
    book.write.mode("overwrite").parquet(f"{path}/master")
    master = book.sparkSession.read.schema(CODEBOOK).parquet(f"{path}/master")
    master.write.mode("overwrite").partitionBy("column_name").parquet(f"{path}/lookups")


def load_codebook(spark, path: str) -> DataFrame:
    """Read a saved master book back under its declared schema."""
    return spark.read.schema(CODEBOOK).parquet(f"{path}/master")


def load_lookup(spark, path: str, column: str) -> DataFrame:
    """One column's lookup table, read from its own folder."""
    return (spark.read.parquet(f"{path}/lookups")
            .where(F.col("column_name") == column)
            .select("original_value", "encoded_value", "encoded_column"))
