"""Data-quality checks: duplicate keys, orphan keys, negative measures, calendar.

Each check is an aggregate (or an anti join followed by one) that returns a
handful of rows; the checks are combined with ``unionByName``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.functions.exprs import nan_to_null
from tradelens.operators.integrate import broadcast_if_small

NATURAL_KEYS = [("trades", "transaction_id"), ("dim_customer", "customer_id"),
                ("dim_stock", "stock_ticker"), ("dim_date", "date")]


def duplicate_rows(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Rows beyond the first per non-null key value."""
    per_key = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("duplicate_rows")) \
        .select(F.lit(table_name).alias("table_name"), F.lit(key).alias("key_column"), "duplicate_rows")


def duplicate_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Duplicate rows per natural key of the fact and the three dimensions."""
    parts = [duplicate_rows(tables[name], key, name) for name, key in NATURAL_KEYS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphans(fact: DataFrame, fact_key: str, dim: DataFrame, dim_key: str, check_name: str) -> DataFrame:
    """Distinct non-null fact keys missing from the dimension, and the fact rows carrying them."""
    keys = dim.select(F.col(dim_key).alias(fact_key)).where(F.col(fact_key).isNotNull()).distinct()
    missing = fact.select(fact_key).where(F.col(fact_key).isNotNull()).join(
        broadcast_if_small(keys), fact_key, "left_anti")
    return missing.agg(F.count_distinct(fact_key).alias("orphan_keys"),
                       F.count(F.lit(1)).alias("orphan_rows")) \
        .select(F.lit(check_name).alias("check_name"), "orphan_keys", "orphan_rows")


def orphan_keys(trades: DataFrame, dim_customer: DataFrame, dim_stock: DataFrame,
                dim_date: DataFrame) -> DataFrame:
    """Trade customers, tickers and dates with no row in their dimension."""
    return (orphans(trades, "customer_id", dim_customer, "customer_id", "customer_id")
            .unionByName(orphans(trades, "stock_ticker", dim_stock, "stock_ticker", "stock_ticker"))
            .unionByName(orphans(trades, "timestamp", dim_date, "date", "date")))


def negative_values(trades: DataFrame,
                    columns=("quantity", "average_trade_size", "cumulative_portfolio_value")) -> DataFrame:
    """Rows strictly below zero per measure (null, NaN and zero are not negative)."""
    entries = [F.struct(F.lit(c).alias("column_name"),
                        F.count_if(nan_to_null(F.col(c).cast("double")) < 0).alias("negative_rows"))
               for c in columns]
    return trades.agg(F.array(*entries).alias("e")).select(F.inline("e"))


def calendar_check(dim_date: DataFrame, samples: int = 5) -> DataFrame:
    """Stored day names and weekend flags against the dates, with the earliest mismatches."""
    d = F.col("date")
    true_name = F.date_format(d, "EEEE")
    true_weekend = F.dayofweek(d).isin(1, 7)
    day_bad = ~F.coalesce(F.col("day_name") == true_name, F.lit(False))
    weekend_bad = ~F.coalesce(F.col("is_weekend") == true_weekend, F.lit(False))

    def check(name, bad):
        rows = dim_date.where(bad)
        return rows.agg(F.count(F.lit(1)).alias("mismatch_count"),
                        F.slice(F.sort_array(F.collect_list("date")), 1, samples).alias("sample_dates")) \
            .select(F.lit(name).alias("check_name"), "mismatch_count", "sample_dates")

    return check("day_name", day_bad).unionByName(check("is_weekend", weekend_bad))


def quality_report(trades: DataFrame, dim_customer: DataFrame, dim_stock: DataFrame,
                   dim_date: DataFrame) -> DataFrame:
    """The ten duplicate, orphan and negative counts and their total."""
    dups = duplicate_keys({"trades": trades, "dim_customer": dim_customer,
                           "dim_stock": dim_stock, "dim_date": dim_date})
    dups = dups.select(F.concat(F.lit("dup_"), "table_name").alias("check_name"),
                       F.col("duplicate_rows").alias("violations"))
    orph = orphan_keys(trades, dim_customer, dim_stock, dim_date).select(
        F.concat(F.lit("orphan_"), "check_name").alias("check_name"), F.col("orphan_keys").alias("violations"))
    neg = negative_values(trades).select(
        F.concat(F.lit("negative_"), "column_name").alias("check_name"),
        F.col("negative_rows").alias("violations"))
    checks = dups.unionByName(orph).unionByName(neg)
    order = ["dup_trades", "dup_dim_customer", "dup_dim_stock", "dup_dim_date",
             "orphan_customer_id", "orphan_stock_ticker", "orphan_date", "negative_quantity",
             "negative_average_trade_size", "negative_cumulative_portfolio_value", "total"]
    counted = (checks.rollup("check_name").agg(F.sum("violations").alias("violations"))
               .withColumn("check_name", F.coalesce("check_name", F.lit("total"))))
    position = F.array_position(F.array(*[F.lit(o) for o in order]), F.col("check_name"))
    return counted.orderBy(position)

