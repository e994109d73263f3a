"""The ten analytics queries on the final trade table, and two variants.

Each function takes the final trades (integrated rows plus streamed
records, in label form) and returns one small aggregate. All of them are a
single partial/final hash aggregate, so a hot group key (one account with a
tenth of all trades) is combined map-side before the shuffle. Some are
written in Spark SQL, as the workload's analysts write them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.plans.sql import over_base
from tradelens.plans.workload import Workload
from tradelens.schemas import WORKDAYS


def volume_by_ticker(final: DataFrame) -> DataFrame:
    """Total traded quantity per ticker, tickers as stored, nulls in one group."""
    return final.groupBy("stock_ticker").agg(F.sum("quantity").alias("total_volume"))


def avg_log_price_by_sector(final: DataFrame) -> DataFrame:
    """Mean stored (log-scale) price per sector."""
    return final.groupBy("stock_sector").agg(F.avg("stock_price").alias("avg_stock_price"))


def weekend_buy_sell(final: DataFrame) -> DataFrame:
    """Weekend trades per side; a null weekend flag is not a weekend."""
    return (final.where(F.col("is_weekend"))
            .groupBy("transaction_type")
            .agg(F.count("transaction_id").alias("transaction_count")))


def active_customers(final: DataFrame, min_trades: int = 10) -> DataFrame:
    """Customers with more than ``min_trades`` trades, and their counts."""
    return (final.groupBy("customer_id")
            .agg(F.count("transaction_id").alias("transaction_count"))
            .where(F.col("transaction_count") > min_trades))


def amount_by_weekday(final: DataFrame) -> DataFrame:
    """Amount per Monday-to-Friday day name; every other row in one null group."""
    day = F.when(F.col("day_name").isin(*WORKDAYS), F.col("day_name"))
    return (final.groupBy(day.alias("day"))
            .agg(F.sum("total_trade_amount").alias("total_trade_amount"))
            .orderBy(F.desc_nulls_last("total_trade_amount")))


def top5_tickers(final: DataFrame) -> DataFrame:
    """The five tickers with the largest total quantity."""
    return final.sparkSession.sql("""
        SELECT stock_ticker, SUM(quantity) AS total_quantity
        FROM {final}
        GROUP BY stock_ticker
        ORDER BY total_quantity DESC NULLS LAST, stock_ticker ASC NULLS LAST
        LIMIT 5""", final=final)


def avg_amount_by_account(final: DataFrame) -> DataFrame:
    """Mean trade amount per account type, labels taken from the data."""
    return final.sparkSession.sql("""
        SELECT customer_account_type AS account_type, AVG(total_trade_amount) AS avg_trade_amount
        FROM {final}
        GROUP BY customer_account_type""", final=final)


def holiday_counts(final: DataFrame) -> DataFrame:
    """Trades on holidays and on other days (a null flag counts as other)."""
    return final.sparkSession.sql("""
        SELECT CASE WHEN is_holiday THEN 'Holiday' ELSE 'Non-Holiday' END AS period_type,
               COUNT(transaction_id) AS transaction_count
        FROM {final}
        GROUP BY 1""", final=final)


def weekend_sector_volume(final: DataFrame) -> DataFrame:
    """Weekend quantity per sector, largest first."""
    return final.sparkSession.sql("""
        SELECT stock_sector, SUM(quantity) AS total_volume
        FROM {final}
        WHERE is_weekend
        GROUP BY stock_sector
        ORDER BY total_volume DESC NULLS LAST""", final=final)


def tier_buy_sell_amount(final: DataFrame) -> DataFrame:
    """Amount per liquidity tier and side, both as stored."""
    return final.sparkSession.sql("""
        SELECT stock_liquidity_tier, transaction_type, SUM(total_trade_amount) AS total_amount
        FROM {final}
        GROUP BY stock_liquidity_tier, transaction_type
        ORDER BY stock_liquidity_tier ASC NULLS LAST, transaction_type ASC NULLS LAST""", final=final)


def avg_price_by_sector(final: DataFrame) -> DataFrame:
    """Mean price per sector after undoing the logarithm."""
    return final.groupBy("stock_sector").agg(F.avg(F.exp("stock_price")).alias("avg_stock_price"))


def amount_by_weekday_filled(final: DataFrame) -> DataFrame:
    """Exactly five rows, Monday to Friday, 0.0 for a day without trades.

    The five conditional sums run in one pass, then the single result row is
    turned into five rows.
    """
    sums = final.agg(*[
        F.coalesce(F.sum(F.when(F.col("day_name") == d, F.col("total_trade_amount"))),
                   F.lit(0.0)).alias(d) for d in WORKDAYS])
    long = sums.unpivot([], WORKDAYS, "day", "total_trade_amount")
    order = F.array_position(F.array(*[F.lit(d) for d in WORKDAYS]), F.col("day"))
    return long.orderBy(order).select("day", "total_trade_amount")


ANALYTICS = {
    "spark_analytics_1": volume_by_ticker,
    "spark_analytics_2": avg_log_price_by_sector,
    "spark_analytics_3": weekend_buy_sell,
    "spark_analytics_4": active_customers,
    "spark_analytics_5": amount_by_weekday,
    "spark_sql_1": top5_tickers,
    "spark_sql_2": avg_amount_by_account,
    "spark_sql_3": holiday_counts,
    "spark_sql_4": weekend_sector_volume,
    "spark_sql_5": tier_buy_sell_amount,
}


def _job(op):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return op(Workload(spark, data_dir).final_trades)
    job.__name__ = f"{op.__name__}_job"
    job.__doc__ = f"{op.__doc__.splitlines()[0]} Reads the tables in ``data_dir``."
    return job


volume_by_ticker_job = _job(volume_by_ticker)
avg_log_price_by_sector_job = _job(avg_log_price_by_sector)
weekend_buy_sell_job = _job(weekend_buy_sell)
active_customers_job = _job(active_customers)
amount_by_weekday_job = _job(amount_by_weekday)
top5_tickers_job = _job(top5_tickers)
avg_amount_by_account_job = _job(avg_amount_by_account)
holiday_counts_job = _job(holiday_counts)
weekend_sector_volume_job = _job(weekend_sector_volume)
tier_buy_sell_amount_job = _job(tier_buy_sell_amount)
avg_price_by_sector_job = _job(avg_price_by_sector)
amount_by_weekday_filled_job = _job(amount_by_weekday_filled)


# Reference SQL (DuckDB) for each query, over the raw tables.
VOLUME_BY_TICKER_SQL = over_base(
    "SELECT stock_ticker, CAST(SUM(quantity) AS BIGINT) AS total_volume FROM final_trades GROUP BY 1")
AVG_LOG_PRICE_BY_SECTOR_SQL = over_base(
    "SELECT stock_sector, AVG(stock_price) AS avg_stock_price FROM final_trades GROUP BY 1")
WEEKEND_BUY_SELL_SQL = over_base(
    "SELECT transaction_type, COUNT(transaction_id) AS transaction_count FROM final_trades "
    "WHERE is_weekend GROUP BY 1")
ACTIVE_CUSTOMERS_SQL = over_base(
    "SELECT customer_id, COUNT(transaction_id) AS transaction_count FROM final_trades "
    "GROUP BY 1 HAVING COUNT(transaction_id) > 10")
AMOUNT_BY_WEEKDAY_SQL = over_base(
    "SELECT CASE WHEN day_name IN ('Monday','Tuesday','Wednesday','Thursday','Friday') THEN day_name END AS day, "
    "SUM(total_trade_amount) AS total_trade_amount FROM final_trades GROUP BY 1 "
    "ORDER BY total_trade_amount DESC NULLS LAST")
TOP5_TICKERS_SQL = over_base(
    "SELECT stock_ticker, CAST(SUM(quantity) AS BIGINT) AS total_quantity FROM final_trades GROUP BY 1 "
    "ORDER BY total_quantity DESC NULLS LAST, stock_ticker ASC NULLS LAST LIMIT 5")
AVG_AMOUNT_BY_ACCOUNT_SQL = over_base(
    "SELECT customer_account_type AS account_type, AVG(total_trade_amount) AS avg_trade_amount "
    "FROM final_trades GROUP BY 1")
HOLIDAY_COUNTS_SQL = over_base(
    "SELECT CASE WHEN is_holiday THEN 'Holiday' ELSE 'Non-Holiday' END AS period_type, "
    "COUNT(transaction_id) AS transaction_count FROM final_trades GROUP BY 1")
WEEKEND_SECTOR_VOLUME_SQL = over_base(
    "SELECT stock_sector, CAST(SUM(quantity) AS BIGINT) AS total_volume FROM final_trades "
    "WHERE is_weekend GROUP BY 1 ORDER BY total_volume DESC NULLS LAST")
TIER_BUY_SELL_AMOUNT_SQL = over_base(
    "SELECT stock_liquidity_tier, transaction_type, SUM(total_trade_amount) AS total_amount "
    "FROM final_trades GROUP BY 1, 2 ORDER BY 1 ASC NULLS LAST, 2 ASC NULLS LAST")
AVG_PRICE_BY_SECTOR_SQL = over_base(
    "SELECT stock_sector, AVG(exp(stock_price)) AS avg_stock_price FROM final_trades GROUP BY 1")
AMOUNT_BY_WEEKDAY_FILLED_SQL = over_base(
    "SELECT d.day, coalesce(SUM(f.total_trade_amount), 0.0) AS total_trade_amount "
    "FROM (VALUES (1,'Monday'),(2,'Tuesday'),(3,'Wednesday'),(4,'Thursday'),(5,'Friday')) d(i, day) "
    "LEFT JOIN final_trades f ON f.day_name = d.day GROUP BY d.i, d.day ORDER BY d.i")
