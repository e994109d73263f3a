"""Column profiles: missing values, frequencies, summaries, skewness, histograms.

Each profile is one or two aggregates over the table; one row per column is
produced from the aggregate's single row with ``inline``, so the result stays
a lazy Spark plan wherever no fitted value is needed on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelens.functions.exprs import nan_to_null
from tradelens.functions.quantiles import exact_quantiles

TRADE_MEASURES = ["quantity", "average_trade_size", "cumulative_portfolio_value"]
NUMERIC_TRADE_COLUMNS = ["transaction_id", "customer_id", "quantity", "average_trade_size",
                         "cumulative_portfolio_value"]


def _missing(field: T.StructField):
    c = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        return F.count_if(c.isNull() | F.isnan(c))
    return F.count_if(c.isNull())


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: SQL type, table rows, missing values (NaN counts) and the total."""
    entries = [F.struct(F.lit(table_name).alias("table_name"), F.lit(f.name).alias("column_name"),
                        F.lit(f.dataType.simpleString()).alias("data_type"),
                        F.count(F.lit(1)).alias("row_count"), _missing(f).alias("null_count"))
               for f in df.schema.fields]
    rows = df.agg(F.array(*entries).alias("e")).select(F.inline("e"))
    return rows.withColumn("total_nulls", F.sum("null_count").over(Window.partitionBy()))


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Occurrences of each non-null value as text, most frequent first."""
    value = F.col(column).cast("string")
    return (df.where(F.col(column).isNotNull()).groupBy(value.alias("value"))
            .agg(F.count(F.lit(1)).alias("value_count"))
            .orderBy(F.desc("value_count"), "value"))


DESCRIBE_SCHEMA = T.StructType([
    T.StructField("column_name", T.StringType()), T.StructField("count", T.LongType()),
    T.StructField("mean", T.DoubleType()), T.StructField("std", T.DoubleType()),
    T.StructField("min", T.DoubleType()), T.StructField("q25", T.DoubleType()),
    T.StructField("q50", T.DoubleType()), T.StructField("q75", T.DoubleType()),
    T.StructField("max", T.DoubleType()),
])


def describe_columns(df: DataFrame, columns: list[str] = NUMERIC_TRADE_COLUMNS) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max per numeric column."""
    values = df.select(*[nan_to_null(F.col(c).cast("double")).alias(c) for c in columns])
    aggs = []
    for i, c in enumerate(columns):
        aggs += [F.avg(c).alias(f"m{i}"), F.stddev_samp(c).alias(f"s{i}")]
    moments = values.agg(*aggs).first()
    stats = exact_quantiles(values, columns, [0.25, 0.5, 0.75])
    rows = []
    for i, c in enumerate(columns):
        s = stats[c]
        std = moments[f"s{i}"] if s["n"] >= 2 else None
        rows.append((c, s["n"], moments[f"m{i}"], std,
                     None if s["min"] is None else float(s["min"]),
                     s["q"][0.25], s["q"][0.5], s["q"][0.75],
                     None if s["max"] is None else float(s["max"])))
    return df.sparkSession.createDataFrame(rows, DESCRIBE_SCHEMA)


def skew_label(s):
    a = F.abs(s)
    return (F.when(s.isNull(), F.lit("no data"))
            .when(a > 1, F.lit("highly skewed"))
            .when(a > 0.5, F.lit("moderately skewed"))
            .otherwise(F.lit("approximately symmetric")))


def sample_skewness(v: Column) -> Column:
    """Bias-corrected skewness; null for fewer than three values or equal ones."""
    n = F.count(v)
    corrected = F.skewness(v) * F.sqrt(n.cast("double") * (n - 1)) / (n - 2)
    return F.when((n >= 3) & (F.min(v) < F.max(v)), corrected)


def skew_profile(df: DataFrame, columns: list[str] = TRADE_MEASURES) -> DataFrame:
    """Sample skewness (bias corrected) per measure, with a label for the treatment choice."""
    entries = []
    for c in columns:
        v = nan_to_null(F.col(c).cast("double"))
        entries.append(F.struct(F.lit(c).alias("column_name"), F.count(v).alias("n"),
                                sample_skewness(v).alias("skewness")))
    rows = df.agg(F.array(*entries).alias("e")).select(F.inline("e"))
    return rows.withColumn("label", skew_label(F.col("skewness")))


def skew_by_group(df: DataFrame, by: str, column: str) -> DataFrame:
    """Sample skewness of one measure within each group, with its label."""
    v = nan_to_null(F.col(column).cast("double"))
    rows = df.groupBy(by).agg(F.count(v).alias("n"), sample_skewness(v).alias("skewness"))
    return rows.withColumn("label", skew_label(F.col("skewness")))


def histogram(df: DataFrame, column: str = "quantity", bins: int = 50) -> DataFrame:
    """Equal-width bins between the minimum and maximum, with a count per bin (0 when empty)."""
    if not 1 <= bins <= 50:
        raise ValueError("bins must be between 1 and 50")
    spark = df.sparkSession
    v = nan_to_null(F.col(column).cast("double"))
    values = df.select(v.alias("x")).where(F.col("x").isNotNull())
    lo, hi = values.agg(F.min("x"), F.max("x")).first()
    schema = "bin int, bin_low double, bin_high double, bin_count bigint"
    if lo is None:
        return spark.createDataFrame([], schema)
    if hi == lo:
        n = values.count()
        return spark.createDataFrame([(1, float(lo), float(hi), n)], schema)
    width = (F.col("x") - F.lit(lo)) / F.lit(hi - lo) * F.lit(bins)
    counts = (values.groupBy(F.least(F.floor(width) + 1, F.lit(bins)).cast("int").alias("bin"))
              .agg(F.count(F.lit(1)).alias("bin_count")))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (grid.join(F.broadcast(counts), "bin", "left")
            .select("bin",
                    (F.lit(lo) + (F.col("bin") - 1) * F.lit(hi - lo) / F.lit(bins)).alias("bin_low"),
                    (F.lit(lo) + F.col("bin") * F.lit(hi - lo) / F.lit(bins)).alias("bin_high"),
                    F.coalesce("bin_count", F.lit(0)).cast("long").alias("bin_count"))
            .orderBy("bin"))


def ticker_price_stats(prices: DataFrame) -> DataFrame:
    """Per ticker: count, mean, exact median and sample std of the log price."""
    from tradelens.operators.outliers import log_prices
    logged = log_prices(prices).where(F.col("stock_price").isNotNull())
    return (logged.groupBy("stock_ticker")
            .agg(F.count("stock_price").alias("n"),
                 F.avg("stock_price").alias("mean_log_price"),
                 F.percentile("stock_price", 0.5).alias("median_log_price"),
                 F.stddev_samp("stock_price").alias("std_log_price"))
            .orderBy("stock_ticker"))


def account_baselines(integrated: DataFrame) -> DataFrame:
    """Per stored account type: trades, and mean and std of trade size and quantity."""
    return (integrated.where(F.col("customer_account_type").isNotNull())
            .groupBy("customer_account_type")
            .agg(F.count(F.lit(1)).alias("trade_count"),
                 F.avg("average_trade_size").alias("mean_trade_size"),
                 F.stddev_samp("average_trade_size").alias("std_trade_size"),
                 F.avg("quantity").alias("mean_quantity"),
                 F.stddev_samp("quantity").alias("std_quantity")))
