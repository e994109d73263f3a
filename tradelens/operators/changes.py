"""What changed between two versions of a table, and a version rebuilt from the changes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TOLERANCE = 1e-9


def _same(old: Column, new: Column, data_type: T.DataType) -> Column:
    if not isinstance(data_type, (T.DoubleType, T.FloatType)):
        return old.eqNullSafe(new)
    close = F.abs(old - new) <= TOLERANCE * F.greatest(F.abs(old), F.abs(new))
    return old.eqNullSafe(new) | F.coalesce(close, F.lit(False))


def table_changes(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key that only one version has or whose other columns differ.

    Returns the keys, ``change`` (``added``, ``removed`` or ``changed``), and
    each other column of both versions under ``old_`` and ``new_``. Both
    versions have the same columns and each key once. Nulls equal each other,
    also in keys; floating-point numbers may differ by one part in a billion.
    """
    values = [f for f in old.schema.fields if f.name not in keys]

    def side(df: DataFrame, name: str) -> DataFrame:
        return df.select(F.struct(*keys).alias(f"{name}_key"), *[F.col(k).alias(f"{name}_{k}") for k in keys],
                         *[F.col(f.name).alias(f"{name}_{f.name}") for f in values])
    match = reduce(Column.__and__, [F.col(f"old_{k}").eqNullSafe(F.col(f"new_{k}")) for k in keys])
    both = side(old, "old").join(side(new, "new"), match, "full")
    equal = reduce(Column.__and__, [_same(F.col(f"old_{f.name}"), F.col(f"new_{f.name}"), f.dataType) for f in values],
                   F.lit(True))
    change = (F.when(F.col("old_key").isNull(), "added").when(F.col("new_key").isNull(), "removed")
              .when(~equal, "changed"))
    key = F.coalesce("old_key", "new_key")
    return (both.withColumn("change", change).where(F.col("change").isNotNull())
            .select(*[key[k].alias(k) for k in keys], "change",
                    *[f"{version}_{f.name}" for f in values for version in ("old", "new")]))


def apply_changes(old: DataFrame, changes: DataFrame, keys: list[str]) -> DataFrame:
    """The new version of a table, from the old one and its changes."""
    gone = changes.select(*[F.col(k).alias(f"_{k}") for k in keys])
    match = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
    news = changes.where("change <> 'removed'").select(
        *[c if c in keys else F.col(f"new_{c}").alias(c) for c in old.columns])
    return old.join(gone, match, "left_anti").unionByName(news)
