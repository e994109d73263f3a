"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradelens.schemas import WEEKDAYS


def nan_to_null(c: Column) -> Column:
    """NaN becomes null; every other value passes unchanged."""
    return F.nanvl(c, F.lit(None).cast("double"))


def log_scale(c: Column, use_log1p: bool) -> Column:
    """ln(1+x) when the column holds a value <= 0, else ln(x); undefined logs are null."""
    if use_log1p:
        return F.when(c > -1, F.log1p(c))
    return F.when(c > 0, F.log(c))


def flag_to_int(c: Column) -> Column:
    """1 for true; 0 for false or null."""
    return F.coalesce(c.cast("int"), F.lit(0))


def bool_text(c: Column) -> Column:
    """A boolean as the text 'True' or 'False' (null stays null)."""
    return F.when(c, F.lit("True")).when(~c, F.lit("False"))


def weekday_rank(c: Column) -> Column:
    """1 for Monday .. 7 for Sunday; null for any other text."""
    days = F.array(*[F.lit(d) for d in WEEKDAYS])
    return F.nullif(F.array_position(days, c), F.lit(0))


def sum_or_zero(c: Column, zero=0) -> Column:
    """Sum with nulls skipped, 0 when a group has no value."""
    return F.coalesce(F.sum(c), F.lit(zero))


def safe_pct(part: Column, whole: Column) -> Column:
    """100 * part / whole as a double; null when whole is 0 or null."""
    return F.try_divide(F.lit(100.0) * part, whole.cast("double"))
