"""Data preparation, profiling and quality jobs over a data folder.

Each ``*_job(spark, data_dir)`` reads the workload's tables and runs one
operator with its standard parameters. The reference SQL next to each job
states the same result in DuckDB over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradelens.operators import outliers as O
from tradelens.operators import prices as P
from tradelens.operators import profile as PR
from tradelens.operators import quality as QU
from tradelens.operators import reshape as R
from tradelens.operators.sampling import sample_rows
from tradelens.plans.sql import over_base
from tradelens.plans.workload import Workload
from tradelens.schemas import INTEGRATED, TRADES
from tradelens.session import run_folder


def ingest_trades_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed trades under the declared schema, NaN as null."""
    return Workload(spark, data_dir).trades


def unpivot_prices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide price sheet as long rows, gaps kept as nulls."""
    return P.unpivot_prices(Workload(spark, data_dir).daily_trade_prices)


def clean_daily_prices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long prices with gaps filled forward per ticker, written as a table and read back."""
    path = f"{run_folder(spark, 'clean_daily_prices')}/prices"
    Workload(spark, data_dir).clean_prices.write.parquet(path)
    return spark.read.parquet(path)


def estimate_price_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade-based price estimate per date and ticker."""
    return P.estimate_price(Workload(spark, data_dir).trades)


def estimate_then_ffill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sheet price, else the trade estimate, else carried forward, with its source."""
    w = Workload(spark, data_dir)
    return P.estimate_then_ffill(w.daily_trade_prices, w.trades)


def imputation_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker with gaps: null count, method and first null dates."""
    return P.imputation_audit(Workload(spark, data_dir).daily_trade_prices)


def iqr_fences_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact IQR fences and outlier shares of the trade measures."""
    return O.iqr_fences(Workload(spark, data_dir).trades)


def iqr_outliers_by_ticker_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-ticker IQR outliers of the cleaned raw prices."""
    return O.iqr_by_ticker(Workload(spark, data_dir).clean_prices, "raw")


def iqr_outliers_approx_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch quartiles and exact outlier count of the trade size."""
    return O.iqr_outliers_approx(Workload(spark, data_dir).trades, "average_trade_size")


def zscore_outliers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-sigma outlier shares of the customer baseline and the trade measures."""
    w = Workload(spark, data_dir)
    return O.zscore_outliers(w.dim_customer, w.trades)


def log_transform_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Portfolio value and its log."""
    return O.log_transform(Workload(spark, data_dir).trades, "cumulative_portfolio_value")


def winsorize_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade size clamped to its 15% order statistics."""
    return O.winsorize(Workload(spark, data_dir).trades, "average_trade_size")


def outlier_policy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Treatment decisions; the treated tables are written to the run's folder."""
    return O.outlier_policy_job(spark, data_dir)


def integrate_wide_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 28-column wide trade table."""
    return Workload(spark, data_dir).wide


def conform_schema_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trades in the integrated 16-column layout."""
    conformed, _ = R.conform_schema(Workload(spark, data_dir).raw("trades"), INTEGRATED)
    return conformed


def drop_incomplete_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades with a value in every column."""
    return R.drop_incomplete_rows(Workload(spark, data_dir).raw("trades"))


def filter_trades_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integrated trades with every dashboard filter at 'All'."""
    return R.filter_trades(Workload(spark, data_dir).integrated)


def filter_options_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values offered by the dashboard filters."""
    return R.filter_options(Workload(spark, data_dir).trade_facts)


def sample_trades_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten reproducibly chosen raw trade rows."""
    return sample_rows(Workload(spark, data_dir).raw("trades"), 10, 42)


def null_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of the raw trades."""
    return PR.null_profile(Workload(spark, data_dir).raw("trades"), "trades")


def value_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequencies of the stored tickers."""
    return PR.value_counts(Workload(spark, data_dir).raw("trades"), "stock_ticker")


def describe_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of the numeric trade columns."""
    return PR.describe_columns(Workload(spark, data_dir).raw("trades"))


def skew_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample skewness of the trade measures."""
    return PR.skew_profile(Workload(spark, data_dir).raw("trades"))


def skew_by_ticker_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skewness of each ticker's cleaned daily prices."""
    return PR.skew_by_group(Workload(spark, data_dir).clean_prices, "stock_ticker", "stock_price")


def histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifty equal-width bins of the traded quantity."""
    return PR.histogram(Workload(spark, data_dir).raw("trades"), "quantity", 50)


def _dims(w: Workload) -> dict[str, DataFrame]:
    return {"trades": w.raw("trades"), "dim_customer": w.dim_customer,
            "dim_stock": w.dim_stock, "dim_date": w.dim_date}


def duplicate_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicate rows per natural key of the fact and the dimensions."""
    return QU.duplicate_keys(_dims(Workload(spark, data_dir)))


def orphan_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade keys missing from their dimension."""
    t = _dims(Workload(spark, data_dir))
    return QU.orphan_keys(t["trades"], t["dim_customer"], t["dim_stock"], t["dim_date"])


def negative_values_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negative trade measures."""
    return QU.negative_values(Workload(spark, data_dir).raw("trades"))


def calendar_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar day names and weekend flags against the dates."""
    return QU.calendar_check(Workload(spark, data_dir).dim_date)


def quality_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten quality counts and their total."""
    t = _dims(Workload(spark, data_dir))
    return QU.quality_report(t["trades"], t["dim_customer"], t["dim_stock"], t["dim_date"])


def ticker_price_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, median and std of the log price per ticker."""
    return PR.ticker_price_stats(Workload(spark, data_dir).clean_prices)


def account_baselines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade size and quantity statistics per account type."""
    return PR.account_baselines(Workload(spark, data_dir).integrated)


# ---- Reference SQL (DuckDB) ----

_MEASURES = ["quantity", "average_trade_size", "cumulative_portfolio_value"]


def _long_measures(columns, table="clean_trades"):
    return " UNION ALL ".join(f"SELECT '{c}' AS column_name, CAST({c} AS DOUBLE) AS x FROM {table}"
                              for c in columns)


INGEST_TRADES_SQL = over_base("SELECT * FROM clean_trades")
UNPIVOT_PRICES_SQL = P.UNPIVOT_PRICES_SQL
CLEAN_DAILY_PRICES_SQL = P.CLEAN_PRICES_SQL

_ESTIMATE = """
    SELECT timestamp, stock_ticker,
           CASE WHEN SUM(quantity) = 0 THEN NULL
                ELSE SUM(CASE WHEN quantity IS NOT NULL AND quantity <> 0 THEN cumulative_portfolio_value END)
                     / CAST(SUM(quantity) AS DOUBLE) END AS estimated_price,
           COUNT(*) AS trade_count
    FROM clean_trades GROUP BY 1, 2"""
ESTIMATE_PRICE_SQL = over_base(_ESTIMATE)
ESTIMATE_THEN_FFILL_SQL = over_base("""
    SELECT date, stock_ticker, stock_price,
           coalesce(src, CASE WHEN stock_price IS NOT NULL THEN 'forward_fill' END) AS source
    FROM (SELECT date, stock_ticker, src,
                 last_value(p IGNORE NULLS) OVER (PARTITION BY stock_ticker ORDER BY date
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stock_price
          FROM (SELECT s.date, s.stock_ticker, coalesce(s.stock_price, e.estimated_price) AS p,
                       CASE WHEN s.stock_price IS NOT NULL THEN 'sheet'
                            WHEN e.estimated_price IS NOT NULL THEN 'estimate' END AS src
                FROM sheet s LEFT JOIN est e ON s.date = e.timestamp AND s.stock_ticker = e.stock_ticker))""",
    [("sheet", P.UNPIVOT_PRICES_SQL),
     ("est", f"SELECT * FROM ({_ESTIMATE}) WHERE stock_ticker IS NOT NULL AND estimated_price IS NOT NULL")])
IMPUTATION_AUDIT_SQL = over_base("""
    SELECT 'stock_price (' || stock_ticker || ')' AS column_name, stock_ticker, COUNT(*) AS null_count,
           'Forward fill' AS imputation_method, list_slice(list_sort(list(date)), 1, 5) AS sample_dates
    FROM sheet WHERE stock_price IS NULL GROUP BY stock_ticker""", [("sheet", P.UNPIVOT_PRICES_SQL)])

IQR_FENCES_SQL = over_base(f"""
    SELECT f.column_name, f.n, f.q1, f.q3, f.lower_fence, f.upper_fence,
           CASE WHEN f.n > 0 THEN COUNT(*) FILTER (WHERE v.x < f.lower_fence OR v.x > f.upper_fence) END
               AS outlier_count,
           CASE WHEN f.n > 0 THEN 100.0 * COUNT(*) FILTER (WHERE v.x < f.lower_fence OR v.x > f.upper_fence)
               / f.n END AS outlier_pct,
           CASE WHEN f.n > 0 THEN 100.0 * COUNT(*) FILTER (WHERE v.x < f.lower_fence OR v.x > f.upper_fence)
               / f.n <= 10 END AS is_clean
    FROM (SELECT *, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
          FROM (SELECT column_name, COUNT(x) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3
                FROM vals GROUP BY 1)) f
    JOIN vals v USING (column_name)
    GROUP BY f.column_name, f.n, f.q1, f.q3, f.lower_fence, f.upper_fence""",
    [("vals", _long_measures(_MEASURES))])

IQR_OUTLIERS_BY_TICKER_SQL = over_base("""
    SELECT f.stock_ticker, f.n, f.q1, f.q3,
           COUNT(*) FILTER (WHERE p.stock_price < f.lf OR p.stock_price > f.uf) AS outlier_count,
           100.0 * COUNT(*) FILTER (WHERE p.stock_price < f.lf OR p.stock_price > f.uf) / f.n AS outlier_pct,
           100.0 * COUNT(*) FILTER (WHERE p.stock_price < f.lf OR p.stock_price > f.uf) / f.n > 10 AS over_limit,
           COUNT(*) FILTER (WHERE 100.0 * COUNT(*) FILTER (WHERE p.stock_price < f.lf OR p.stock_price > f.uf)
                                  / f.n > 10) OVER () AS tickers_over_limit
    FROM (SELECT *, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS uf
          FROM (SELECT stock_ticker, COUNT(stock_price) AS n, quantile_cont(stock_price, 0.25) AS q1,
                       quantile_cont(stock_price, 0.75) AS q3
                FROM clean_prices WHERE stock_price IS NOT NULL GROUP BY 1)) f
    JOIN clean_prices p USING (stock_ticker)
    GROUP BY f.stock_ticker, f.n, f.q1, f.q3 ORDER BY f.stock_ticker""")

ZSCORE_OUTLIERS_SQL = over_base("""
    SELECT s.table_name, s.column_name, s.n, s.mean, s.std,
           COUNT(*) FILTER (WHERE s.std > 0 AND abs(v.x - s.mean) / s.std > 3) AS outlier_count,
           CASE WHEN s.n > 0 THEN 100.0 * COUNT(*) FILTER (WHERE s.std > 0 AND abs(v.x - s.mean) / s.std > 3)
                / s.n END AS outlier_pct,
           CASE WHEN s.n > 0 THEN 100.0 * COUNT(*) FILTER (WHERE s.std > 0 AND abs(v.x - s.mean) / s.std > 3)
                / s.n <= 10 END AS is_clean
    FROM (SELECT table_name, column_name, COUNT(x) AS n, AVG(x) AS mean, stddev_samp(x) AS std
          FROM zvals GROUP BY 1, 2) s
    JOIN zvals v USING (table_name, column_name)
    GROUP BY s.table_name, s.column_name, s.n, s.mean, s.std""",
    [("zvals", "SELECT 'dim_customer' AS table_name, 'avg_trade_size_baseline' AS column_name, "
               "CASE WHEN isnan(avg_trade_size_baseline) THEN NULL ELSE avg_trade_size_baseline END AS x "
               "FROM dim_customer UNION ALL "
               + " UNION ALL ".join(f"SELECT 'trades', '{c}', CAST({c} AS DOUBLE) FROM clean_trades"
                                    for c in _MEASURES))])

LOG_TRANSFORM_SQL = over_base("""
    SELECT transaction_id, cumulative_portfolio_value AS value,
           CASE WHEN m.low <= 0 THEN (CASE WHEN cumulative_portfolio_value > -1
                                           THEN ln(1 + cumulative_portfolio_value) END)
                ELSE (CASE WHEN cumulative_portfolio_value > 0 THEN ln(cumulative_portfolio_value) END) END
               AS value_log,
           CASE WHEN m.low <= 0 THEN 'log1p' ELSE 'ln' END AS method
    FROM clean_trades CROSS JOIN (SELECT min(cumulative_portfolio_value) AS low FROM clean_trades) m""")

WINSORIZE_SQL = over_base("""
    SELECT transaction_id, average_trade_size AS value,
           CASE WHEN average_trade_size IS NULL THEN NULL
                ELSE least(greatest(average_trade_size, caps.lo), caps.hi) END AS value_winsorized,
           caps.lo AS low_cap, caps.hi AS high_cap
    FROM clean_trades CROSS JOIN (
        SELECT max(CASE WHEN r = k THEN v END) AS lo, max(CASE WHEN r = n - k - 1 THEN v END) AS hi
        FROM (SELECT average_trade_size AS v, row_number() OVER (ORDER BY average_trade_size) - 1 AS r,
                     count(*) OVER () AS n, CAST(floor(0.15 * count(*) OVER ()) AS BIGINT) AS k
              FROM clean_trades WHERE average_trade_size IS NOT NULL)) caps""")

INTEGRATE_WIDE_SQL = over_base("SELECT * FROM wide")
INTEGRATE_TRADES_SQL = over_base("SELECT * FROM integrated")
FILTER_TRADES_SQL = over_base("SELECT * FROM integrated")
CONFORM_SCHEMA_SQL = over_base("""
    SELECT transaction_id, timestamp, customer_id, stock_ticker, transaction_type, quantity, average_trade_size,
           CAST(NULL AS DOUBLE) AS stock_price, CAST(NULL AS DOUBLE) AS total_trade_amount,
           CAST(NULL AS VARCHAR) AS customer_account_type, CAST(NULL AS VARCHAR) AS day_name,
           CAST(NULL AS BOOLEAN) AS is_weekend, CAST(NULL AS BOOLEAN) AS is_holiday,
           CAST(NULL AS VARCHAR) AS stock_liquidity_tier, CAST(NULL AS VARCHAR) AS stock_sector,
           CAST(NULL AS VARCHAR) AS stock_industry
    FROM trades""")
DROP_INCOMPLETE_ROWS_SQL = "SELECT * FROM trades WHERE " + " AND ".join(
    f"{f.name} IS NOT NULL" + (f" AND NOT isnan({f.name})" if f.dataType.simpleString() == "double" else "")
    for f in TRADES.fields)
FILTER_OPTIONS_SQL = over_base(" UNION ALL ".join(
    f"SELECT '{c}' AS column_name, v AS value, CAST(row_number() OVER (ORDER BY v) AS INTEGER) AS position "
    f"FROM (SELECT DISTINCT {c} AS v FROM integrated WHERE {c} IS NOT NULL)"
    for c in ["stock_ticker", "stock_sector", "transaction_type", "customer_account_type"]))


NULL_PROFILE_SQL = "SELECT *, SUM(null_count) OVER () AS total_nulls FROM (" + " UNION ALL ".join(
    f"SELECT 'trades' AS table_name, '{f.name}' AS column_name, '{f.dataType.simpleString()}' AS data_type, "
    f"COUNT(*) AS row_count, COUNT(*) FILTER (WHERE {f.name} IS NULL"
    + (f" OR isnan({f.name})" if f.dataType.simpleString() == "double" else "") + ") AS null_count FROM trades"
    for f in TRADES.fields) + ")"
VALUE_COUNTS_SQL = """
    SELECT stock_ticker AS value, COUNT(*) AS value_count FROM trades WHERE stock_ticker IS NOT NULL
    GROUP BY 1 ORDER BY 2 DESC, 1"""
DESCRIBE_COLUMNS_SQL = over_base("""
    SELECT column_name, COUNT(x) AS count, AVG(x) AS mean, stddev_samp(x) AS std, MIN(x) AS min,
           quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75,
           MAX(x) AS max
    FROM dvals GROUP BY 1""", [("dvals", _long_measures(
        ["transaction_id", "customer_id", "quantity", "average_trade_size", "cumulative_portfolio_value"]))])
SKEW_PROFILE_SQL = over_base("""
    SELECT column_name, n, skewness,
           CASE WHEN skewness IS NULL THEN 'no data' WHEN abs(skewness) > 1 THEN 'highly skewed'
                WHEN abs(skewness) > 0.5 THEN 'moderately skewed' ELSE 'approximately symmetric' END AS label
    FROM (SELECT column_name, COUNT(x) AS n,
                 CASE WHEN COUNT(x) >= 3 AND var_pop(x) > 0 THEN skewness(x) END AS skewness
          FROM svals GROUP BY 1)""", [("svals", _long_measures(_MEASURES))])
HISTOGRAM_SQL = over_base("""
    SELECT CAST(g.bin AS INTEGER) AS bin, b.lo + (g.bin - 1) * (b.hi - b.lo) / 50 AS bin_low,
           b.lo + g.bin * (b.hi - b.lo) / 50 AS bin_high, coalesce(c.n, 0) AS bin_count
    FROM range(1, 51) g(bin)
    CROSS JOIN (SELECT MIN(CAST(quantity AS DOUBLE)) AS lo, MAX(CAST(quantity AS DOUBLE)) AS hi FROM trades) b
    LEFT JOIN (SELECT least(CAST(floor((CAST(quantity AS DOUBLE) - lo) / (hi - lo) * 50) AS BIGINT) + 1, 50) AS bin,
                      COUNT(*) AS n
               FROM trades, (SELECT MIN(CAST(quantity AS DOUBLE)) AS lo, MAX(CAST(quantity AS DOUBLE)) AS hi
                             FROM trades)
               WHERE quantity IS NOT NULL GROUP BY 1) c ON c.bin = g.bin
    ORDER BY g.bin""")
DUPLICATE_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{k}' AS key_column, CAST(coalesce(SUM(n - 1), 0) AS BIGINT) AS duplicate_rows "
    f"FROM (SELECT {k}, COUNT(*) AS n FROM {t} WHERE {k} IS NOT NULL GROUP BY 1)"
    for t, k in QU.NATURAL_KEYS)
_ORPHANS = [("customer_id", "customer_id", "dim_customer", "customer_id"),
            ("stock_ticker", "stock_ticker", "dim_stock", "stock_ticker"),
            ("date", "timestamp", "dim_date", "date")]
ORPHAN_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS check_name, COUNT(DISTINCT t.{fk}) AS orphan_keys, COUNT(*) AS orphan_rows "
    f"FROM trades t WHERE t.{fk} IS NOT NULL AND t.{fk} NOT IN (SELECT {dk} FROM {dim} WHERE {dk} IS NOT NULL)"
    for name, fk, dim, dk in _ORPHANS)
NEGATIVE_VALUES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, COUNT(*) FILTER (WHERE {c} < 0 AND NOT isnan(CAST({c} AS DOUBLE))) "
    f"AS negative_rows FROM trades" for c in _MEASURES)
CALENDAR_CHECK_SQL = """
    SELECT 'day_name' AS check_name, COUNT(*) AS mismatch_count,
           coalesce(list_slice(list_sort(list(date)), 1, 5), []) AS sample_dates
    FROM dim_date WHERE day_name IS NULL OR day_name <> dayname(date)
    UNION ALL
    SELECT 'is_weekend', COUNT(*), coalesce(list_slice(list_sort(list(date)), 1, 5), [])
    FROM dim_date WHERE is_weekend IS NULL OR is_weekend <> (dayofweek(date) IN (0, 6))"""
QUALITY_REPORT_SQL = f"""
    WITH c AS (
        SELECT 'dup_' || table_name AS check_name, duplicate_rows AS violations FROM ({DUPLICATE_KEYS_SQL})
        UNION ALL SELECT 'orphan_' || check_name, orphan_keys FROM ({ORPHAN_KEYS_SQL})
        UNION ALL SELECT 'negative_' || column_name, negative_rows FROM ({NEGATIVE_VALUES_SQL}))
    SELECT check_name, CAST(violations AS BIGINT) AS violations FROM c
    UNION ALL SELECT 'total', CAST(SUM(violations) AS BIGINT) FROM c"""
TICKER_PRICE_STATS_SQL = over_base("""
    SELECT stock_ticker, COUNT(lp) AS n, AVG(lp) AS mean_log_price, quantile_cont(lp, 0.5) AS median_log_price,
           stddev_samp(lp) AS std_log_price
    FROM (SELECT stock_ticker,
                 CASE WHEN m.low <= 0 THEN (CASE WHEN stock_price > -1 THEN ln(1 + stock_price) END)
                      ELSE (CASE WHEN stock_price > 0 THEN ln(stock_price) END) END AS lp
          FROM clean_prices CROSS JOIN (SELECT min(stock_price) AS low FROM clean_prices) m)
    WHERE lp IS NOT NULL GROUP BY 1 ORDER BY 1""")
ACCOUNT_BASELINES_SQL = over_base("""
    SELECT customer_account_type, COUNT(*) AS trade_count, AVG(average_trade_size) AS mean_trade_size,
           stddev_samp(average_trade_size) AS std_trade_size, AVG(quantity) AS mean_quantity,
           stddev_samp(quantity) AS std_quantity
    FROM integrated WHERE customer_account_type IS NOT NULL GROUP BY 1""")

SKEW_BY_TICKER_SQL = over_base("""
    SELECT stock_ticker, n, s AS skewness,
           CASE WHEN s IS NULL THEN 'no data' WHEN abs(s) > 1 THEN 'highly skewed'
                WHEN abs(s) > 0.5 THEN 'moderately skewed' ELSE 'approximately symmetric' END AS label
    FROM (SELECT stock_ticker, COUNT(stock_price) AS n,
                 CASE WHEN COUNT(stock_price) >= 3 AND MIN(stock_price) < MAX(stock_price)
                      THEN skewness(stock_price) END AS s
          FROM clean_prices GROUP BY 1)""")
