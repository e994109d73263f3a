"""Outlier detection and treatment for trade measures, prices and customers.

Global statistics (quartiles, caps, means) are fitted with a few bounded
aggregates (see ``tradelens.functions.quantiles``); the per-ticker fences of
the price table use Spark's exact ``percentile`` per group, which is safe
because the price table is days x tickers at every scale. Counting values
outside the fences is one more aggregate. Results are small tables of one
row per measure.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelens.functions.exprs import log_scale, nan_to_null, safe_pct
from tradelens.functions.quantiles import exact_quantiles
from tradelens.operators.integrate import clamp, winsor_caps

GATE_PCT = 10.0
TRADE_MEASURES = ["quantity", "average_trade_size", "cumulative_portfolio_value"]

IQR_SCHEMA = T.StructType([
    T.StructField("column_name", T.StringType()),
    T.StructField("n", T.LongType()),
    T.StructField("q1", T.DoubleType()),
    T.StructField("q3", T.DoubleType()),
    T.StructField("lower_fence", T.DoubleType()),
    T.StructField("upper_fence", T.DoubleType()),
    T.StructField("outlier_count", T.LongType()),
    T.StructField("outlier_pct", T.DoubleType()),
    T.StructField("is_clean", T.BooleanType()),
])


def _values(df: DataFrame, columns: list[str]) -> DataFrame:
    """The measures as doubles with NaN read as null."""
    return df.select(*[nan_to_null(F.col(c).cast("double")).alias(c) for c in columns])


def _fences(q1, q3):
    if q1 is None:
        return None, None
    iqr = q3 - q1
    return q1 - 1.5 * iqr, q3 + 1.5 * iqr


def _outside_counts(values: DataFrame, fences: dict[str, tuple]) -> dict[str, int]:
    """Values strictly outside each column's fences, in one aggregate."""
    aggs = []
    for i, (c, (lo, hi)) in enumerate(fences.items()):
        if lo is None:
            aggs.append(F.lit(0).alias(f"o{i}"))
        else:
            v = F.col(c)
            aggs.append(F.count_if((v < F.lit(lo)) | (v > F.lit(hi))).alias(f"o{i}"))
    row = values.agg(*aggs).first()
    return {c: row[f"o{i}"] for i, c in enumerate(fences)}


def iqr_fences(trades: DataFrame, columns: list[str] = TRADE_MEASURES, gate_pct: float = GATE_PCT) -> DataFrame:
    """Exact quartiles, 1.5 IQR fences and the share of values outside them, per measure."""
    spark = trades.sparkSession
    values = _values(trades, columns)
    stats = exact_quantiles(values, columns, [0.25, 0.75])
    fences = {c: _fences(stats[c]["q"][0.25], stats[c]["q"][0.75]) for c in columns}
    outside = _outside_counts(values, fences)
    rows = []
    for c in columns:
        n = stats[c]["n"]
        q1, q3 = stats[c]["q"][0.25], stats[c]["q"][0.75]
        lo, hi = fences[c]
        count = outside[c] if n else None
        pct = 100.0 * count / n if n else None
        rows.append((c, n, q1, q3, lo, hi, count, pct, None if pct is None else pct <= gate_pct))
    return spark.createDataFrame(rows, IQR_SCHEMA)


def iqr_outliers_approx(trades: DataFrame, column: str = "average_trade_size",
                        accuracy: int = 10_000) -> DataFrame:
    """Quartiles from a sketch (rank error at most n/accuracy), with exact counts.

    One aggregate gives n and the sketch quartiles; a second counts values
    strictly outside the reported fences.
    """
    spark = trades.sparkSession
    values = _values(trades, [column])
    row = values.agg(F.count(column).alias("n"),
                     F.percentile_approx(column, [0.25, 0.75], accuracy).alias("q")).first()
    n = row["n"]
    q1, q3 = (float(row["q"][0]), float(row["q"][1])) if n else (None, None)
    lo, hi = _fences(q1, q3)
    count = _outside_counts(values, {column: (lo, hi)})[column] if n else 0
    pct = 100.0 * count / n if n else None
    schema = T.StructType(IQR_SCHEMA.fields[:-1])
    return spark.createDataFrame([(column, n, q1, q3, lo, hi, count, pct)], schema)


def log_prices(prices: DataFrame, value: str = "stock_price") -> DataFrame:
    """Prices on the log scale: ln(1+p) throughout if any price is <= 0, else ln(p)."""
    low = prices.agg(F.min(value)).first()[0]
    return prices.withColumn(value, log_scale(F.col(value), low is not None and low <= 0))


def iqr_by_ticker(prices: DataFrame, scale: str = "raw", gate_pct: float = GATE_PCT) -> DataFrame:
    """Per ticker: quartiles of its prices, outliers outside its own fences, and the gate."""
    if scale == "log":
        prices = log_prices(prices)
    elif scale != "raw":
        raise ValueError("scale must be 'raw' or 'log'")
    p = F.col("stock_price")
    q = (prices.where(p.isNotNull()).groupBy("stock_ticker")
         .agg(F.count("stock_price").alias("n"), F.percentile(p, [0.25, 0.75]).alias("q"))
         .select("stock_ticker", "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("q3")))
    q = q.withColumns({"lf": F.col("q1") - 1.5 * (F.col("q3") - F.col("q1")),
                       "uf": F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))})
    # One fence row per ticker; adaptive execution broadcasts it when its
    # measured size is under the session's broadcast threshold.
    counts = (prices.join(q.select("stock_ticker", "lf", "uf"), "stock_ticker")
              .groupBy("stock_ticker")
              .agg(F.count_if((p < F.col("lf")) | (p > F.col("uf"))).alias("outlier_count")))
    out = (q.join(counts, "stock_ticker", "left")
           .withColumn("outlier_count", F.coalesce("outlier_count", F.lit(0)).cast("long"))
           .withColumn("outlier_pct", safe_pct(F.col("outlier_count"), F.col("n")))
           .withColumn("over_limit", F.col("outlier_pct") > gate_pct))
    over = F.count_if(F.col("over_limit")).over(Window.partitionBy())
    return out.select("stock_ticker", "n", "q1", "q3", "outlier_count", "outlier_pct", "over_limit",
                      over.cast("long").alias("tickers_over_limit")).orderBy("stock_ticker")


def zscore_stats(df: DataFrame, table: str, columns: list[str], gate_pct: float = GATE_PCT) -> list[tuple]:
    """Per column: n, mean, sample std and values more than three std from the mean."""
    values = _values(df, columns)
    aggs = []
    for i, c in enumerate(columns):
        aggs += [F.count(c).alias(f"n{i}"), F.avg(c).alias(f"m{i}"), F.stddev_samp(c).alias(f"s{i}")]
    row = values.agg(*aggs).first()
    counts = []
    for i, c in enumerate(columns):
        m, s = row[f"m{i}"], row[f"s{i}"]
        if s is None or s == 0 or (isinstance(s, float) and math.isnan(s)):
            counts.append(F.lit(0).alias(f"z{i}"))
        else:
            counts.append(F.count_if(F.abs(F.col(c) - F.lit(m)) / F.lit(s) > 3).alias(f"z{i}"))
    zrow = values.agg(*counts).first()
    out = []
    for i, c in enumerate(columns):
        n, m, s = row[f"n{i}"], row[f"m{i}"], row[f"s{i}"]
        if s is not None and isinstance(s, float) and math.isnan(s):
            s = None
        k = zrow[f"z{i}"]
        pct = 100.0 * k / n if n else None
        out.append((table, c, n, m, s, k, pct, None if pct is None else pct <= gate_pct))
    return out


ZSCORE_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("n", T.LongType()),
    T.StructField("mean", T.DoubleType()),
    T.StructField("std", T.DoubleType()),
    T.StructField("outlier_count", T.LongType()),
    T.StructField("outlier_pct", T.DoubleType()),
    T.StructField("is_clean", T.BooleanType()),
])


def zscore_outliers(dim_customer: DataFrame, trades: DataFrame) -> DataFrame:
    """Share of values beyond three sample standard deviations, per measure."""
    rows = (zscore_stats(dim_customer, "dim_customer", ["avg_trade_size_baseline"])
            + zscore_stats(trades, "trades", TRADE_MEASURES))
    return trades.sparkSession.createDataFrame(rows, ZSCORE_SCHEMA)


def log_transform(trades: DataFrame, column: str = "cumulative_portfolio_value") -> DataFrame:
    """The measure and its log: ln(1+x) on every row if the column holds a value <= 0, else ln(x)."""
    value = nan_to_null(F.col(column).cast("double"))
    low = trades.agg(F.min(value)).first()[0]
    use_log1p = low is not None and low <= 0
    return trades.select("transaction_id", value.alias("value"),
                         log_scale(value, use_log1p).alias("value_log"),
                         F.lit("log1p" if use_log1p else "ln").alias("method"))


def winsorize(trades: DataFrame, column: str = "average_trade_size", fraction: float = 0.15) -> DataFrame:
    """The measure clamped to its k-th and (n-k-1)-th order statistics, k = floor(fraction n)."""
    value = nan_to_null(F.col(column).cast("double"))
    low, high, _ = winsor_caps(trades, column, fraction)
    return trades.select("transaction_id", value.alias("value"),
                         clamp(value, low, high).alias("value_winsorized"),
                         F.lit(low).cast("double").alias("low_cap"),
                         F.lit(high).cast("double").alias("high_cap"))


POLICY_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("outlier_count", T.LongType()),
    T.StructField("outlier_pct", T.DoubleType()),
    T.StructField("treated", T.BooleanType()),
    T.StructField("method", T.StringType()),
])

TRADE_TREATMENT = {"quantity": "log", "cumulative_portfolio_value": "log", "average_trade_size": "winsorize"}


def outlier_decisions(trades: DataFrame, prices: DataFrame, dim_customer: DataFrame,
                      gate_pct: float = GATE_PCT) -> DataFrame:
    """Per measure: outliers in the whole column, the share, and the treatment chosen."""
    spark = trades.sparkSession
    rows = []
    fences = iqr_fences(trades, list(TRADE_TREATMENT), gate_pct).collect()
    for r in fences:
        treated = r["outlier_pct"] is not None and r["outlier_pct"] > gate_pct
        rows.append(("trades", r["column_name"], r["outlier_count"], r["outlier_pct"], treated,
                     TRADE_TREATMENT[r["column_name"]] if treated else "none"))
    per_ticker = iqr_by_ticker(prices, "raw", gate_pct)
    agg = per_ticker.agg(F.sum("outlier_count").alias("k"), F.sum("n").alias("n"),
                         F.max(F.col("over_limit").cast("int")).alias("any")).first()
    k, n = agg["k"] or 0, agg["n"] or 0
    treated = bool(agg["any"])
    rows.append(("prices", "stock_price", k, 100.0 * k / n if n else None, treated,
                 "log" if treated else "none"))
    z = zscore_stats(dim_customer, "dim_customer", ["avg_trade_size_baseline"], gate_pct)[0]
    treated = z[6] is not None and z[6] > gate_pct
    rows.append(("dim_customer", "avg_trade_size_baseline", z[5], z[6], treated,
                 "winsorize" if treated else "none"))
    return spark.createDataFrame(rows, POLICY_SCHEMA)


def apply_outlier_policy(decisions: DataFrame, trades: DataFrame, prices: DataFrame,
                         dim_customer: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Treated copies of the three tables: extra ``_log`` or ``_winsorized`` columns where treated."""
    chosen = {(r["table_name"], r["column_name"]): r["method"] for r in decisions.collect()}
    t_out = trades
    for c in TRADE_TREATMENT:
        method = chosen.get(("trades", c), "none")
        if method == "log":
            t_out = _with_log(t_out, c)
        elif method == "winsorize":
            low, high, _ = winsor_caps(trades, c)
            t_out = t_out.withColumn(f"{c}_winsorized", clamp(nan_to_null(F.col(c).cast("double")), low, high))
    p_out = prices
    if chosen.get(("prices", "stock_price")) == "log":
        p_out = _with_log(prices, "stock_price")
    c_out = dim_customer
    if chosen.get(("dim_customer", "avg_trade_size_baseline")) == "winsorize":
        low, high, _ = winsor_caps(dim_customer, "avg_trade_size_baseline")
        c_out = dim_customer.withColumn(
            "avg_trade_size_baseline_winsorized",
            clamp(nan_to_null(F.col("avg_trade_size_baseline")), low, high))
    return t_out, p_out, c_out


def _with_log(df: DataFrame, column: str) -> DataFrame:
    value = nan_to_null(F.col(column).cast("double"))
    low = df.agg(F.min(value)).first()[0]
    return df.withColumn(f"{column}_log", log_scale(value, low is not None and low <= 0))


def outlier_policy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide treatments, write the treated trades, prices and customers, return the decisions."""
    from tradelens.plans.workload import Workload
    from tradelens.session import run_folder
    w = Workload(spark, data_dir)
    decisions = outlier_decisions(w.trades, w.clean_prices, w.dim_customer)
    decisions = spark.createDataFrame(decisions.collect(), POLICY_SCHEMA)
    trades, prices, customers = apply_outlier_policy(decisions, w.trades, w.clean_prices, w.dim_customer)
    out = run_folder(spark, "outlier_policy")
    trades.write.mode("overwrite").parquet(f"{out}/trades_treated")
    prices.write.mode("overwrite").parquet(f"{out}/prices_treated")
    customers.write.mode("overwrite").parquet(f"{out}/dim_customer_treated")
    return decisions
