"""Dashboard measures computed from the reporting marts.

Marts are already aggregated (one row per ticker, side, customer, day or
sector), so totals over a whole mart use an unpartitioned window over those
few rows; the fact table is never windowed without a partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelens.plans import marts as M
from tradelens.plans.sql import over_base
from tradelens.plans.workload import Workload
from tradelens.session import output_place
from tradelens.sources.published import PublishedTables

ALL = "All"


def _matches(col: str, value) -> "F.Column":
    """True where ``col`` equals the value, or one of a list; 'All' keeps every row."""
    if value == ALL or value is None:
        return F.lit(True)
    if isinstance(value, (list, tuple, set)):
        return F.col(col).isin(*value)
    return F.col(col) == F.lit(value)


def kpi_tickers(ticker_volume: DataFrame, ticker=ALL, k: int = 20) -> DataFrame:
    """Top ``k`` tickers after the ticker filter, with count, sum and mean over the whole mart."""
    whole = Window.partitionBy()
    with_totals = ticker_volume.select(
        "stock_ticker", "total_volume",
        F.count("*").over(whole).alias("ticker_count"),
        F.sum("total_volume").over(whole).alias("volume_sum"),
        F.avg("total_volume").over(whole).alias("volume_mean"))
    return (with_totals.where(_matches("stock_ticker", ticker))
            .orderBy(F.desc("total_volume"), "stock_ticker").limit(k))


def kpi_sector_prices(sector_trend: DataFrame, start_date=None, end_date=None, sector=ALL) -> DataFrame:
    """Per sector: mean, minimum and maximum of the daily mean log price inside the date range."""
    cond = _matches("sector", sector)
    if start_date is not None:
        cond = cond & (F.col("date") >= F.to_date(F.lit(str(start_date))))
    if end_date is not None:
        cond = cond & (F.col("date") <= F.to_date(F.lit(str(end_date))))
    return (sector_trend.where(cond).groupBy("sector")
            .agg(F.avg("avg_stock_price").alias("mean_daily_price"),
                 F.min("avg_stock_price").alias("min_daily_price"),
                 F.max("avg_stock_price").alias("max_daily_price")))


def kpi_side_share(buy_sell: DataFrame) -> DataFrame:
    """Each side's percentage of all trades."""
    total = F.sum("transaction_count").over(Window.partitionBy())
    return buy_sell.select(
        "transaction_type", "transaction_count",
        F.try_divide(F.col("transaction_count") * 100.0, total.cast("double")).alias("share_pct"))


def kpi_customers(distribution: DataFrame) -> DataFrame:
    """Customers who traded, mean and maximum trades each, and total portfolio value."""
    return distribution.agg(
        F.count("*").alias("customer_count"),
        F.avg("transaction_count").alias("mean_trades"),
        F.max("transaction_count").alias("max_trades"),
        F.sum("portfolio_value").alias("total_value"))


def kpi_most_active(distribution: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` customers with the most trades."""
    return distribution.orderBy(F.desc("transaction_count"), "customer_id").limit(k)


def kpi_top_by_account(top_customers: DataFrame, account_type=ALL) -> DataFrame:
    """The overall top customers, filtered by account type after the cut."""
    return (top_customers.where(_matches("account_type", account_type))
            .orderBy(F.desc("total_trade_amount"), "customer_id", "account_type"))


def kpi_holiday(holiday: DataFrame) -> DataFrame:
    """Per holiday group: count and share to one decimal, with totals and the mean of group means."""
    whole = Window.partitionBy()
    total = F.sum("transaction_count").over(whole)
    return holiday.select(
        "is_holiday", "transaction_count",
        F.bround(F.try_divide(F.col("transaction_count") * 100.0, total.cast("double")), 1).alias("pct_of_total"),
        F.count("*").over(whole).alias("group_count"),
        total.alias("total_transactions"),
        F.sum("total_volume").over(whole).alias("total_volume"),
        F.avg("avg_stock_price").over(whole).alias("mean_group_price"))


def kpi_bounds(sector_trend: DataFrame, catalog: DataFrame) -> DataFrame:
    """First and last date of the sector trend and the latest mart refresh."""
    both = (sector_trend.select("date", F.lit(None).cast("timestamp").alias("created_at"))
            .unionByName(catalog.select(F.lit(None).cast("date").alias("date"), "created_at")))
    return both.agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"),
                    F.max("created_at").alias("last_refresh"))


def kpi_tickers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticker volume view with no filter. Reads the tables in ``data_dir``."""
    return kpi_tickers(M.mart_ticker_volume(Workload(spark, data_dir).final_trades))


def kpi_sector_prices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sector price view over all dates. Reads the tables in ``data_dir``."""
    return kpi_sector_prices(M.mart_sector_trend(Workload(spark, data_dir).final_trades))


def kpi_side_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of trades per side. Reads the tables in ``data_dir``."""
    return kpi_side_share(M.mart_buy_sell(Workload(spark, data_dir).final_trades))


def kpi_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer headline numbers. Reads the tables in ``data_dir``."""
    return kpi_customers(M.mart_customer_distribution(Workload(spark, data_dir).final_trades))


def kpi_most_active_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most active customers. Reads the tables in ``data_dir``."""
    return kpi_most_active(M.mart_customer_distribution(Workload(spark, data_dir).final_trades))


def kpi_top_by_account_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top customers for every account type. Reads the tables in ``data_dir``."""
    return kpi_top_by_account(M.mart_top_customers(Workload(spark, data_dir).final_trades))


def kpi_holiday_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holiday view. Reads the tables in ``data_dir``."""
    return kpi_holiday(M.mart_holiday(Workload(spark, data_dir).final_trades))


def kpi_bounds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard header of the published marts; publishes those of ``data_dir`` first where there are none."""
    from tradelens.plans.pipeline import TradePipeline
    marts = PublishedTables(spark, output_place(spark))
    if "mart_catalog" not in marts.paths():
        TradePipeline(spark, data_dir).publish_marts(reports=marts)
    return kpi_bounds(marts.read("mart_sector_trend"), marts.read("mart_catalog"))


# Reference SQL (DuckDB) for the default views.
KPI_TICKERS_SQL = over_base("""
    SELECT stock_ticker, total_volume, COUNT(*) OVER () AS ticker_count,
           CAST(SUM(total_volume) OVER () AS BIGINT) AS volume_sum, AVG(total_volume) OVER () AS volume_mean
    FROM mart_ticker_volume ORDER BY total_volume DESC, stock_ticker LIMIT 20""",
    [M.mart_cte("mart_ticker_volume")])
KPI_SECTOR_PRICES_SQL = over_base("""
    SELECT sector, AVG(avg_stock_price) AS mean_daily_price, MIN(avg_stock_price) AS min_daily_price,
           MAX(avg_stock_price) AS max_daily_price
    FROM mart_sector_trend GROUP BY 1""", [M.mart_cte("mart_sector_trend")])
KPI_SIDE_SHARE_SQL = over_base("""
    SELECT transaction_type, transaction_count,
           100.0 * transaction_count / SUM(transaction_count) OVER () AS share_pct
    FROM mart_buy_sell""", [M.mart_cte("mart_buy_sell")])
KPI_CUSTOMERS_SQL = over_base("""
    SELECT COUNT(*) AS customer_count, AVG(transaction_count) AS mean_trades,
           MAX(transaction_count) AS max_trades, SUM(portfolio_value) AS total_value
    FROM mart_customer_distribution""", [M.mart_cte("mart_customer_distribution")])
KPI_MOST_ACTIVE_SQL = over_base("""
    SELECT * FROM mart_customer_distribution ORDER BY transaction_count DESC, customer_id LIMIT 20""",
    [M.mart_cte("mart_customer_distribution")])
KPI_TOP_BY_ACCOUNT_SQL = over_base("""
    SELECT * FROM mart_top_customers ORDER BY total_trade_amount DESC, customer_id, account_type""",
    [M.mart_cte("mart_top_customers")])
KPI_HOLIDAY_SQL = over_base("""
    SELECT is_holiday, transaction_count,
           round_even(100.0 * transaction_count / SUM(transaction_count) OVER (), 1) AS pct_of_total,
           COUNT(*) OVER () AS group_count,
           CAST(SUM(transaction_count) OVER () AS BIGINT) AS total_transactions,
           CAST(SUM(total_volume) OVER () AS BIGINT) AS total_volume,
           AVG(avg_stock_price) OVER () AS mean_group_price
    FROM mart_holiday""", [M.mart_cte("mart_holiday")])
