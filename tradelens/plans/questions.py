"""Named business questions over the integrated table and the marts.

Each question is a function of its input tables and parameters; the
defaults give the standard reading, and other readings are parameters
(for example the top customers by amount or by peak portfolio value).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.functions.exprs import weekday_rank
from tradelens.plans import analytics as A
from tradelens.plans import marts as M
from tradelens.plans.sql import over_base
from tradelens.plans.workload import Workload

ALL = "All"


def q_sector_last_month(sector_trend: DataFrame, sector: str = "Technology") -> DataFrame:
    """A sector's quantity in the calendar month before the month of the latest date."""
    latest = sector_trend.select(F.max("date")).scalar()
    start = F.trunc(F.add_months(latest, -1), "month")
    end = F.trunc(latest, "month")
    rows = (sector_trend.select("date", "sector", "total_volume", start.alias("p0"), end.alias("p1"))
            .where((F.col("sector") == F.lit(sector)) & (F.col("date") >= F.col("p0"))
                   & (F.col("date") < F.col("p1"))))
    return rows.agg(F.sum("total_volume").alias("total_volume"))


def q_top_customers(top_customers: DataFrame, peak_portfolio: DataFrame, by: str = "amount",
                    k: int = 10) -> DataFrame:
    """The ``k`` customers with the largest trade amount (``by='amount'``) or peak value (``'peak'``)."""
    if by == "amount":
        rows = top_customers.select("customer_id", F.col("total_trade_amount").cast("double").alias("value"))
    elif by == "peak":
        rows = (peak_portfolio.where(F.col("portfolio_value").isNotNull())
                .select("customer_id", F.col("portfolio_value").alias("value")))
    else:
        raise ValueError("by must be 'amount' or 'peak'")
    return rows.orderBy(F.desc("value"), "customer_id").limit(k)


def q_retail_trade_size(integrated: DataFrame, account_type: str = "Retail") -> DataFrame:
    """Mean (capped) trade size of one account type, compared exactly."""
    return (integrated.where(F.col("customer_account_type") == F.lit(account_type))
            .agg(F.avg("average_trade_size").alias("avg_trade_size")))


def q_weekend_count(integrated: DataFrame) -> DataFrame:
    """Trades on a weekend by the calendar's stored flag."""
    return integrated.where(F.col("is_weekend")).agg(F.count("transaction_id").alias("weekend_trades"))


def q_most_liquid_sector(integrated: DataFrame, measure: str = "amount", tier: str = "High") -> DataFrame:
    """Within one liquidity tier, the sector with the largest amount or volume."""
    value = {"amount": "total_trade_amount", "volume": "quantity"}[measure]
    return (integrated.where(F.col("stock_liquidity_tier") == F.lit(tier))
            .groupBy("stock_sector").agg(F.sum(value).cast("double").alias("total"))
            .orderBy(F.desc_nulls_last("total"), F.asc_nulls_last("stock_sector")).limit(1))


def q_customer_trades(integrated: DataFrame, customer_id: int = 10312) -> DataFrame:
    """Every integrated row of one customer."""
    return integrated.where(F.col("customer_id") == F.lit(customer_id))


def q_buy_sell_amount(tier_side: DataFrame) -> DataFrame:
    """Amount per side, summed again over the tiers of the tier-by-side result."""
    return tier_side.groupBy("transaction_type").agg(F.sum("total_amount").alias("total_transaction_amount"))


def q_busiest_day(weekday: DataFrame, measure: str = "amount") -> DataFrame:
    """The day name with the largest amount (or trade count); ties go to the earlier day."""
    value = {"amount": "total_trade_amount", "count": "transaction_count"}[measure]
    return (weekday.orderBy(F.desc_nulls_last(value), F.asc_nulls_last(weekday_rank(F.col("day_name"))),
                            "day_name")
            .limit(1).select("day_name"))


def q_high_tier_tickers(integrated: DataFrame, tier: str = "High") -> DataFrame:
    """Distinct tickers traded in one liquidity tier."""
    return integrated.where(F.col("stock_liquidity_tier") == F.lit(tier)).select("stock_ticker").distinct()


def q_count_by_account(integrated: DataFrame) -> DataFrame:
    """Trades per account type as stored; unknown customers form the null group."""
    return (integrated.groupBy("customer_account_type")
            .agg(F.count("transaction_id").alias("transaction_count")))


def q_top_ticker(ticker_volume: DataFrame) -> DataFrame:
    """The ticker with the largest quantity; ties go to the smallest ticker text."""
    return ticker_volume.orderBy(F.desc("total_volume"), "stock_ticker").limit(1).select("stock_ticker")


def q_holiday_share(holiday: DataFrame) -> DataFrame:
    """Percentage of trades on holidays, as the holiday mart rounds it."""
    return holiday.where(F.col("is_holiday")).select("transaction_percentage")


def q_sector_price(sector_price: DataFrame, sector: str = ALL) -> DataFrame:
    """Mean stored (log) price of one sector, or of all sectors."""
    if sector == ALL:
        return sector_price
    return sector_price.where(F.col("stock_sector") == F.lit(sector))


def q_unique_customers(integrated: DataFrame) -> DataFrame:
    """Exact number of distinct non-null customers who traded."""
    return integrated.agg(F.count_distinct("customer_id").alias("customer_count"))


def q_amount_by_side(tier_side: DataFrame) -> DataFrame:
    """Amount per side; the same figures as ``q_buy_sell_amount``."""
    return tier_side.groupBy("transaction_type").agg(F.sum("total_amount").alias("total_trade_amount"))


# Each question's default reading as a plan over one workload, in numbered order.
QUESTION_PLANS = {
    "q_sector_last_month": lambda w: q_sector_last_month(M.mart_sector_trend(w.final_trades)),
    "q_top_customers": lambda w: q_top_customers(M.mart_top_customers(w.final_trades),
                                                 M.mart_peak_portfolio(w.wide)),
    "q_retail_trade_size": lambda w: q_retail_trade_size(w.integrated),
    "q_weekend_count": lambda w: q_weekend_count(w.trade_facts),
    "q_most_liquid_sector": lambda w: q_most_liquid_sector(w.trade_facts),
    "q_customer_trades": lambda w: q_customer_trades(w.integrated),
    "q_buy_sell_amount": lambda w: q_buy_sell_amount(A.tier_buy_sell_amount(w.final_trades)),
    "q_busiest_day": lambda w: q_busiest_day(M.mart_weekday(w.final_trades)),
    "q_high_tier_tickers": lambda w: q_high_tier_tickers(w.trade_facts),
    "q_count_by_account": lambda w: q_count_by_account(w.trade_facts),
    "q_top_ticker": lambda w: q_top_ticker(M.mart_ticker_volume(w.final_trades)),
    "q_holiday_share": lambda w: q_holiday_share(M.mart_holiday(w.final_trades)),
    "q_sector_price": lambda w: q_sector_price(A.avg_log_price_by_sector(w.final_trades)),
    "q_unique_customers": lambda w: q_unique_customers(w.trade_facts),
    "q_amount_by_side": lambda w: q_amount_by_side(A.tier_buy_sell_amount(w.final_trades)),
}


def _job(name: str, doc: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return QUESTION_PLANS[name](Workload(spark, data_dir))
    job.__name__ = f"{name}_job"
    job.__doc__ = f"{doc} Reads the tables in ``data_dir``."
    return job


q_sector_last_month_job = _job("q_sector_last_month", "Technology's quantity last month.")
q_top_customers_job = _job("q_top_customers", "Top ten customers by amount.")
q_retail_trade_size_job = _job("q_retail_trade_size", "Mean retail trade size.")
q_weekend_count_job = _job("q_weekend_count", "Weekend trade count.")
q_most_liquid_sector_job = _job("q_most_liquid_sector", "Largest High-tier sector by amount.")
q_customer_trades_job = _job("q_customer_trades", "Trades of the busiest account.")
q_buy_sell_amount_job = _job("q_buy_sell_amount", "Amount per side from the tier-by-side result.")
q_busiest_day_job = _job("q_busiest_day", "Weekday with the most money traded.")
q_high_tier_tickers_job = _job("q_high_tier_tickers", "Tickers traded in the High tier.")
q_count_by_account_job = _job("q_count_by_account", "Trades per account type.")
q_top_ticker_job = _job("q_top_ticker", "Ticker with the largest quantity.")
q_holiday_share_job = _job("q_holiday_share", "Share of trades on holidays.")
q_sector_price_job = _job("q_sector_price", "Mean log price of every sector.")
q_unique_customers_job = _job("q_unique_customers", "Distinct customers who traded.")
q_amount_by_side_job = _job("q_amount_by_side", "Amount per side.")

_TIER_SIDE = ("tier_side", """
    SELECT stock_liquidity_tier, transaction_type, SUM(total_trade_amount) AS total_amount
    FROM final_trades GROUP BY 1, 2""")

# Reference SQL (DuckDB) for the default readings.
Q_SECTOR_LAST_MONTH_SQL = over_base("""
    SELECT CAST(SUM(total_volume) AS BIGINT) AS total_volume FROM mart_sector_trend
    WHERE sector = 'Technology'
      AND date >= date_trunc('month', (SELECT max(date) FROM mart_sector_trend) - INTERVAL 1 MONTH)
      AND date < date_trunc('month', (SELECT max(date) FROM mart_sector_trend))""",
    [M.mart_cte("mart_sector_trend")])
Q_TOP_CUSTOMERS_SQL = over_base("""
    SELECT customer_id, total_trade_amount AS value FROM mart_top_customers
    ORDER BY value DESC, customer_id LIMIT 10""", [M.mart_cte("mart_top_customers")])
Q_RETAIL_TRADE_SIZE_SQL = over_base(
    "SELECT AVG(average_trade_size) AS avg_trade_size FROM integrated WHERE customer_account_type = 'Retail'")
Q_WEEKEND_COUNT_SQL = over_base(
    "SELECT COUNT(transaction_id) AS weekend_trades FROM integrated WHERE is_weekend")
Q_MOST_LIQUID_SECTOR_SQL = over_base("""
    SELECT stock_sector, CAST(SUM(total_trade_amount) AS DOUBLE) AS total FROM integrated
    WHERE stock_liquidity_tier = 'High' GROUP BY 1 ORDER BY total DESC NULLS LAST, stock_sector NULLS LAST
    LIMIT 1""")
Q_CUSTOMER_TRADES_SQL = over_base("SELECT * FROM integrated WHERE customer_id = 10312")
Q_BUY_SELL_AMOUNT_SQL = over_base(
    "SELECT transaction_type, SUM(total_amount) AS total_transaction_amount FROM tier_side GROUP BY 1",
    [_TIER_SIDE])
Q_BUSIEST_DAY_SQL = over_base(
    "SELECT day_name FROM mart_weekday ORDER BY total_trade_amount DESC NULLS LAST LIMIT 1",
    [M.mart_cte("mart_weekday")])
Q_HIGH_TIER_TICKERS_SQL = over_base(
    "SELECT DISTINCT stock_ticker FROM integrated WHERE stock_liquidity_tier = 'High'")
Q_COUNT_BY_ACCOUNT_SQL = over_base(
    "SELECT customer_account_type, COUNT(transaction_id) AS transaction_count FROM integrated GROUP BY 1")
Q_TOP_TICKER_SQL = over_base(
    "SELECT stock_ticker FROM mart_ticker_volume ORDER BY total_volume DESC, stock_ticker LIMIT 1",
    [M.mart_cte("mart_ticker_volume")])
Q_HOLIDAY_SHARE_SQL = over_base(
    "SELECT transaction_percentage FROM mart_holiday WHERE is_holiday", [M.mart_cte("mart_holiday")])
Q_SECTOR_PRICE_SQL = over_base(
    "SELECT stock_sector, AVG(stock_price) AS avg_stock_price FROM final_trades GROUP BY 1")
Q_UNIQUE_CUSTOMERS_SQL = over_base(
    "SELECT COUNT(DISTINCT customer_id) AS customer_count FROM integrated")
Q_AMOUNT_BY_SIDE_SQL = over_base(
    "SELECT transaction_type, SUM(total_amount) AS total_trade_amount FROM tier_side GROUP BY 1",
    [_TIER_SIDE])
