"""Row filters and schema conformance for trade tables."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelens.schemas import INTEGRATED

log = logging.getLogger(__name__)

ALL = "All"
FILTER_COLUMNS = {"ticker": "stock_ticker", "sector": "stock_sector", "side": "transaction_type",
                  "account_type": "customer_account_type"}


def _equals(column: str, value) -> Column:
    if value == ALL or value is None:
        return F.lit(True)
    if isinstance(value, (list, tuple, set)):
        return F.coalesce(F.col(column).isin(*value), F.lit(False))
    return F.coalesce(F.col(column) == F.lit(value), F.lit(False))


def filter_trades(integrated: DataFrame, ticker=ALL, sector=ALL, side=ALL, account_type=ALL,
                  start_date=None, end_date=None) -> DataFrame:
    """Rows matching every filter; 'All' disables a filter, dates are inclusive and may be open."""
    cond = (_equals("stock_ticker", ticker) & _equals("stock_sector", sector)
            & _equals("transaction_type", side) & _equals("customer_account_type", account_type))
    if start_date is not None:
        cond = cond & (F.col("timestamp") >= F.to_date(F.lit(str(start_date))))
    if end_date is not None:
        cond = cond & (F.col("timestamp") <= F.to_date(F.lit(str(end_date))))
    return integrated.where(cond)


def filter_options(integrated: DataFrame) -> DataFrame:
    """Sorted distinct non-null values of each filter column, numbered from 1."""
    columns = list(FILTER_COLUMNS.values())
    combinations = integrated.select(*columns).distinct()  # few, so the table is read once
    named = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])
    parts = combinations.select(F.inline(named)).where("value IS NOT NULL").distinct()
    position = F.row_number().over(Window.partitionBy("column_name").orderBy("value"))
    return parts.withColumn("position", position.cast("int"))


def drop_incomplete_rows(df: DataFrame) -> DataFrame:
    """Rows with a value in every column: no null anywhere and no NaN in a double column."""
    cond = F.lit(True)
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        cond = cond & c.isNotNull()
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cond = cond & ~F.isnan(c)
    return df.where(cond)


def conform_schema(df: DataFrame, target: T.StructType = INTEGRATED) -> tuple[DataFrame, list[str]]:
    """``df`` in the target layout: absent columns as typed nulls, extra columns dropped.

    Returns the conformed frame and the names of the target columns that were missing.
    """
    present = set(df.columns)
    missing = [f.name for f in target.fields if f.name not in present]
    if missing:
        log.warning("columns missing from the input, added as nulls: %s", ", ".join(missing))
    cols = [F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) if f.name in present
            else F.lit(None).cast(f.dataType).alias(f.name) for f in target.fields]
    return df.select(*cols), missing
