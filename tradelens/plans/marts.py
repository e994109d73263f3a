"""Reporting marts: small aggregates of the final and the wide trade tables.

Marts drop rows whose group key is null, and sums over a group with no
value are 0 rather than null, as reporting tables show them. Each mart is
one hash aggregate (partial aggregation before the shuffle), so skewed keys
cost no more than even ones. Shares of a total use an unpartitioned window
over the already aggregated rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelens.functions.exprs import nan_to_null, sum_or_zero, weekday_rank
from tradelens.plans.sql import over_base
from tradelens.plans.workload import Workload


def _count():
    return F.count("transaction_id").alias("transaction_count")


def _volume():
    return sum_or_zero(F.col("quantity")).alias("total_volume")


def mart_ticker_volume(final: DataFrame) -> DataFrame:
    """Quantity and trade count per ticker, largest volume first."""
    return (final.where(F.col("stock_ticker").isNotNull())
            .groupBy("stock_ticker").agg(_volume(), _count())
            .orderBy(F.desc("total_volume"), "stock_ticker"))


def mart_sector_trend(final: DataFrame) -> DataFrame:
    """Daily mean log price and quantity per sector."""
    return (final.where(F.col("stock_sector").isNotNull())
            .groupBy(F.col("timestamp").alias("date"), F.col("stock_sector").alias("sector"))
            .agg(F.avg("stock_price").alias("avg_stock_price"), _volume())
            .orderBy("sector", "date"))


def mart_buy_sell(final: DataFrame) -> DataFrame:
    """Trade count, quantity and mean log price per side as stored."""
    return (final.where(F.col("transaction_type").isNotNull())
            .groupBy("transaction_type")
            .agg(_count(), _volume(), F.avg("stock_price").alias("avg_price")))


def mart_weekday(final: DataFrame) -> DataFrame:
    """Amount, count, quantity and mean log price per day name, in calendar order."""
    return (final.where(F.col("day_name").isNotNull())
            .groupBy("day_name")
            .agg(sum_or_zero(F.col("total_trade_amount"), 0.0).alias("total_trade_amount"),
                 _count(), _volume(), F.avg("stock_price").alias("avg_price"))
            .orderBy(F.asc_nulls_last(weekday_rank(F.col("day_name"))), "day_name"))


def mart_customer_distribution(final: DataFrame) -> DataFrame:
    """Per customer: trade count, quantity and summed trade amount."""
    return (final.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(_count(), _volume(),
                 sum_or_zero(F.col("total_trade_amount"), 0.0).alias("portfolio_value")))


def mart_top_customers(final: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customer and account-type pairs with the largest trade amount."""
    return (final.where(F.col("customer_id").isNotNull() & F.col("customer_account_type").isNotNull())
            .groupBy("customer_id", F.col("customer_account_type").alias("account_type"))
            .agg(sum_or_zero(F.col("total_trade_amount"), 0.0).alias("total_trade_amount"),
                 _count(), _volume())
            .orderBy(F.desc("total_trade_amount"), "customer_id", "account_type")
            .limit(k))


def mart_sector_comparison(final: DataFrame) -> DataFrame:
    """Per sector: trades, quantity, mean log price and summed amount, largest amount first."""
    return (final.where(F.col("stock_sector").isNotNull())
            .groupBy(F.col("stock_sector").alias("sector"))
            .agg(_count(), _volume(), F.avg("stock_price").alias("avg_stock_price"),
                 sum_or_zero(F.col("total_trade_amount"), 0.0).alias("total_portfolio_value"))
            .orderBy(F.desc("total_portfolio_value"), "sector"))


def mart_holiday(final: DataFrame) -> DataFrame:
    """Holiday against other days (null counts as not a holiday), with each share of trades."""
    grouped = (final.groupBy(F.coalesce(F.col("is_holiday"), F.lit(False)).alias("is_holiday"))
               .agg(_count(), _volume(), F.avg("stock_price").alias("avg_stock_price"),
                    sum_or_zero(F.col("total_trade_amount"), 0.0).alias("total_portfolio_value")))
    total = F.sum("transaction_count").over(Window.partitionBy())
    return grouped.withColumn(
        "transaction_percentage",
        F.bround(F.try_divide(F.col("transaction_count") * 100.0, total.cast("double")), 2))


def mart_sector_time_raw(wide: DataFrame) -> DataFrame:
    """Daily mean untransformed price and quantity per sector, from the wide table."""
    return (wide.where(F.col("sector").isNotNull())
            .groupBy(F.col("timestamp").alias("date"), "sector")
            .agg(F.avg("stock_price").alias("avg_stock_price"), _volume())
            .orderBy("sector", "date"))


def mart_liquidity_time(wide: DataFrame) -> DataFrame:
    """Daily quantity per liquidity tier, from the wide table."""
    return (wide.where(F.col("liquidity_tier").isNotNull())
            .groupBy(F.col("timestamp").alias("date"), "liquidity_tier")
            .agg(_volume())
            .orderBy("date", "liquidity_tier"))


def mart_peak_portfolio(wide: DataFrame) -> DataFrame:
    """Per customer and account type: trade count and peak portfolio value, highest first."""
    return (wide.where(F.col("customer_id").isNotNull() & F.col("account_type").isNotNull())
            .groupBy("customer_id", "account_type")
            .agg(_count(), F.max(nan_to_null(F.col("cumulative_portfolio_value"))).alias("portfolio_value"))
            .orderBy(F.desc_nulls_last("portfolio_value"), "customer_id", "account_type"))


def mart_customer_counts(wide: DataFrame) -> DataFrame:
    """Trades per customer on the wide table (a re-registered account counts twice)."""
    return wide.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(_count())


def mart_side_summary(wide: DataFrame) -> DataFrame:
    """Trade count and quantity per side, from the wide table."""
    return (wide.where(F.col("transaction_type").isNotNull())
            .groupBy("transaction_type").agg(_count(), _volume()))


def mart_sector_portfolio(wide: DataFrame) -> DataFrame:
    """Per sector: trades, quantity, mean raw price and summed portfolio value."""
    return (wide.where(F.col("sector").isNotNull())
            .groupBy("sector")
            .agg(_count(), _volume(), F.avg("stock_price").alias("avg_stock_price"),
                 sum_or_zero(nan_to_null(F.col("cumulative_portfolio_value")), 0.0)
                 .alias("total_portfolio_value"))
            .orderBy(F.desc("total_portfolio_value"), "sector"))


# The marts the dashboard reads, in publishing order, with a description.
DASHBOARD_MARTS = {
    "mart_ticker_volume": (mart_ticker_volume, "Traded quantity and trade count per ticker"),
    "mart_sector_trend": (mart_sector_trend, "Daily average log price and quantity per sector"),
    "mart_buy_sell": (mart_buy_sell, "Trade count, quantity and average log price per side"),
    "mart_weekday": (mart_weekday, "Amount, count, quantity and average log price per weekday"),
    "mart_customer_distribution": (mart_customer_distribution,
                                   "Trade count, quantity and summed amount per customer"),
    "mart_top_customers": (mart_top_customers, "Top ten customer and account pairs by trade amount"),
    "mart_sector_comparison": (mart_sector_comparison,
                               "Trades, quantity, average log price and amount per sector"),
    "mart_holiday": (mart_holiday, "Holiday against other days, with each share of trades"),
}


def _final_job(op):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return op(Workload(spark, data_dir).final_trades)
    job.__name__ = f"{op.__name__}_job"
    job.__doc__ = f"{op.__doc__.splitlines()[0]} Reads the tables in ``data_dir``."
    return job


def _wide_job(op):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return op(Workload(spark, data_dir).wide)
    job.__name__ = f"{op.__name__}_job"
    job.__doc__ = f"{op.__doc__.splitlines()[0]} Reads the tables in ``data_dir``."
    return job


mart_ticker_volume_job = _final_job(mart_ticker_volume)
mart_sector_trend_job = _final_job(mart_sector_trend)
mart_buy_sell_job = _final_job(mart_buy_sell)
mart_weekday_job = _final_job(mart_weekday)
mart_customer_distribution_job = _final_job(mart_customer_distribution)
mart_top_customers_job = _final_job(mart_top_customers)
mart_sector_comparison_job = _final_job(mart_sector_comparison)
mart_holiday_job = _final_job(mart_holiday)
mart_sector_time_raw_job = _wide_job(mart_sector_time_raw)
mart_liquidity_time_job = _wide_job(mart_liquidity_time)
mart_peak_portfolio_job = _wide_job(mart_peak_portfolio)
mart_customer_counts_job = _wide_job(mart_customer_counts)
mart_side_summary_job = _wide_job(mart_side_summary)
mart_sector_portfolio_job = _wide_job(mart_sector_portfolio)


# Reference SQL (DuckDB) bodies of the marts; each names its input CTE.
MART_BODIES = {
    "mart_ticker_volume": """
        SELECT stock_ticker, CAST(coalesce(SUM(quantity), 0) AS BIGINT) AS total_volume,
               COUNT(transaction_id) AS transaction_count
        FROM final_trades WHERE stock_ticker IS NOT NULL GROUP BY 1
        ORDER BY total_volume DESC, stock_ticker""",
    "mart_sector_trend": """
        SELECT timestamp AS date, stock_sector AS sector, AVG(stock_price) AS avg_stock_price,
               CAST(coalesce(SUM(quantity), 0) AS BIGINT) AS total_volume
        FROM final_trades WHERE stock_sector IS NOT NULL GROUP BY 1, 2 ORDER BY sector, date""",
    "mart_buy_sell": """
        SELECT transaction_type, COUNT(transaction_id) AS transaction_count,
               CAST(coalesce(SUM(quantity), 0) AS BIGINT) AS total_volume, AVG(stock_price) AS avg_price
        FROM final_trades WHERE transaction_type IS NOT NULL GROUP BY 1""",
    "mart_weekday": """
        SELECT day_name, coalesce(SUM(total_trade_amount), 0.0) AS total_trade_amount,
               COUNT(transaction_id) AS transaction_count,
               CAST(coalesce(SUM(quantity), 0) AS BIGINT) AS total_volume, AVG(stock_price) AS avg_price
        FROM final_trades WHERE day_name IS NOT NULL GROUP BY 1
        ORDER BY list_position(['Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday'],
                               day_name) NULLS LAST, day_name""",
    "mart_customer_distribution": """
        SELECT customer_id, COUNT(transaction_id) AS transaction_count,
               CAST(coalesce(SUM(quantity), 0) AS BIGINT) AS total_volume,
               coalesce(SUM(total_trade_amount), 0.0) AS portfolio_value
        FROM final_trades WHERE customer_id IS NOT NULL GROUP BY 1""",
    "mart_top_customers": """
        SELECT customer_id, customer_account_type AS account_type,
               coalesce(SUM(total_trade_amount), 0.0) AS total_trade_amount,
               COUNT(transaction_id) AS transaction_count,
               CAST(coalesce(SUM(quantity), 0) AS BIGINT) AS total_volume
        FROM final_trades WHERE customer_id IS NOT NULL AND customer_account_type IS NOT NULL
        GROUP BY 1, 2 ORDER BY total_trade_amount DESC, customer_id, account_type LIMIT 10""",
    "mart_sector_comparison": """
        SELECT stock_sector AS sector, COUNT(transaction_id) AS transaction_count,
               CAST(coalesce(SUM(quantity), 0) AS BIGINT) AS total_volume,
               AVG(stock_price) AS avg_stock_price,
               coalesce(SUM(total_trade_amount), 0.0) AS total_portfolio_value
        FROM final_trades WHERE stock_sector IS NOT NULL GROUP BY 1
        ORDER BY total_portfolio_value DESC, sector""",
    "mart_holiday": """
        SELECT *, round_even(100.0 * transaction_count / SUM(transaction_count) OVER (), 2)
                  AS transaction_percentage
        FROM (SELECT coalesce(is_holiday, false) AS is_holiday, COUNT(transaction_id) AS transaction_count,
                     CAST(coalesce(SUM(quantity), 0) AS BIGINT) AS total_volume,
                     AVG(stock_price) AS avg_stock_price,
                     coalesce(SUM(total_trade_amount), 0.0) AS total_portfolio_value
              FROM final_trades GROUP BY 1)""",
    "mart_sector_time_raw": """
        SELECT timestamp AS date, sector, AVG(stock_price) AS avg_stock_price,
               CAST(coalesce(SUM(quantity), 0) AS BIGINT) AS total_volume
        FROM wide WHERE sector IS NOT NULL GROUP BY 1, 2 ORDER BY sector, date""",
    "mart_liquidity_time": """
        SELECT timestamp AS date, liquidity_tier, CAST(coalesce(SUM(quantity), 0) AS BIGINT) AS total_volume
        FROM wide WHERE liquidity_tier IS NOT NULL GROUP BY 1, 2 ORDER BY date, liquidity_tier""",
    "mart_peak_portfolio": """
        SELECT customer_id, account_type, COUNT(transaction_id) AS transaction_count,
               MAX(CASE WHEN isnan(cumulative_portfolio_value) THEN NULL ELSE cumulative_portfolio_value END)
                   AS portfolio_value
        FROM wide WHERE customer_id IS NOT NULL AND account_type IS NOT NULL GROUP BY 1, 2
        ORDER BY portfolio_value DESC NULLS LAST, customer_id, account_type""",
    "mart_customer_counts": """
        SELECT customer_id, COUNT(transaction_id) AS transaction_count
        FROM wide WHERE customer_id IS NOT NULL GROUP BY 1""",
    "mart_side_summary": """
        SELECT transaction_type, COUNT(transaction_id) AS transaction_count,
               CAST(coalesce(SUM(quantity), 0) AS BIGINT) AS total_volume
        FROM wide WHERE transaction_type IS NOT NULL GROUP BY 1""",
    "mart_sector_portfolio": """
        SELECT sector, COUNT(transaction_id) AS transaction_count,
               CAST(coalesce(SUM(quantity), 0) AS BIGINT) AS total_volume,
               AVG(stock_price) AS avg_stock_price,
               coalesce(SUM(CASE WHEN isnan(cumulative_portfolio_value) THEN NULL
                                 ELSE cumulative_portfolio_value END), 0.0) AS total_portfolio_value
        FROM wide WHERE sector IS NOT NULL GROUP BY 1 ORDER BY total_portfolio_value DESC, sector""",
}

MART_TICKER_VOLUME_SQL = over_base(MART_BODIES["mart_ticker_volume"])
MART_SECTOR_TREND_SQL = over_base(MART_BODIES["mart_sector_trend"])
MART_BUY_SELL_SQL = over_base(MART_BODIES["mart_buy_sell"])
MART_WEEKDAY_SQL = over_base(MART_BODIES["mart_weekday"])
MART_CUSTOMER_DISTRIBUTION_SQL = over_base(MART_BODIES["mart_customer_distribution"])
MART_TOP_CUSTOMERS_SQL = over_base(MART_BODIES["mart_top_customers"])
MART_SECTOR_COMPARISON_SQL = over_base(MART_BODIES["mart_sector_comparison"])
MART_HOLIDAY_SQL = over_base(MART_BODIES["mart_holiday"])
MART_SECTOR_TIME_RAW_SQL = over_base(MART_BODIES["mart_sector_time_raw"])
MART_LIQUIDITY_TIME_SQL = over_base(MART_BODIES["mart_liquidity_time"])
MART_PEAK_PORTFOLIO_SQL = over_base(MART_BODIES["mart_peak_portfolio"])
MART_CUSTOMER_COUNTS_SQL = over_base(MART_BODIES["mart_customer_counts"])
MART_SIDE_SUMMARY_SQL = over_base(MART_BODIES["mart_side_summary"])
MART_SECTOR_PORTFOLIO_SQL = over_base(MART_BODIES["mart_sector_portfolio"])


def mart_cte(name: str) -> tuple[str, str]:
    """A mart's reference SQL as a named CTE, for queries built on the mart."""
    return (name, MART_BODIES[name])
