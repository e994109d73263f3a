"""Customer-level jobs: clean trades, positions, risk, unusual trades, account types.

All but the last start from clean trades (``operators/cleaning.py``). Jobs
that set rows aside write them beside the result and log how many there are.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.operators import portfolio as P
from tradelens.operators.account_type import predict_account_type
from tradelens.operators.cleaning import clean_trades, judge_trades, quarantined_trades
from tradelens.plans.workload import Workload
from tradelens.session import run_folder

log = logging.getLogger(__name__)


def _judged(w: Workload) -> DataFrame:
    return judge_trades(w.raw("trades"), w.dim_customer, w.dim_stock, w.dim_date)


def written_clean_trades(w: Workload) -> DataFrame:
    """The clean trades, written once for jobs that read them more than once."""
    path = f"{run_folder(w.spark, 'clean_trades')}/clean"
    clean_trades(_judged(w)).write.parquet(path)
    return w.spark.read.parquet(path)


def clean_trades_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean trades and the quarantine with the broken rules; return the clean ones."""
    folder = run_folder(spark, "clean_trades")
    # Judged once: both tables are cut from the written result.
    _judged(Workload(spark, data_dir)).write.parquet(f"{folder}/judged")
    judged = spark.read.parquet(f"{folder}/judged")
    quarantined_trades(judged).write.parquet(f"{folder}/quarantine")
    clean_trades(judged).write.parquet(f"{folder}/clean")
    log.info("clean trades and quarantine written to %s", folder)
    return spark.read.parquet(f"{folder}/clean")


def _positions(w: Workload) -> DataFrame:
    """Customer positions, written once; logs how many trades had no price."""
    path = f"{run_folder(w.spark, 'customer_positions')}/holdings"
    prices = P.calendar_prices(w.daily_trade_prices, w.dim_date)
    P.customer_holdings(clean_trades(_judged(w)), prices).write.parquet(path)
    holdings = w.spark.read.parquet(path)
    unpriced = holdings.agg(F.sum("unpriced_trades")).first()[0] or 0
    log.warning("%d clean trades had no price and are left out of the positions", unpriced)
    return P.customer_positions(holdings)


def customer_positions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each customer holds of each stock, and its gain."""
    return _positions(Workload(spark, data_dir)).select(
        "customer_id", "stock_ticker", "trade_count", "net_quantity", "bought_amount", "sold_amount",
        "market_value", "gain")


def portfolio_risk_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each customer's holdings could lose in a day, by all past daily price moves."""
    w = Workload(spark, data_dir)
    return P.portfolio_risk(_positions(w), P.daily_returns(w.daily_trade_prices))


def unusual_trades_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades far outside what the same customer traded on earlier days."""
    return P.unusual_trades(written_clean_trades(Workload(spark, data_dir)))


def predict_account_type_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trading customer's account type, predicted from trade sizes."""
    w = Workload(spark, data_dir)
    return predict_account_type(w.raw("trades"), w.dim_customer)


# Reference SQL (DuckDB) over the raw tables, each query from its definition.
_REGULAR = r"""
    SELECT DISTINCT transaction_id, timestamp, customer_id,
           upper(trim(stock_ticker, E' \t\r\n')) AS stock_ticker,
           upper(trim(transaction_type, E' \t\r\n')) AS transaction_type, quantity,
           CASE WHEN NOT isnan(average_trade_size) THEN average_trade_size END AS average_trade_size,
           CASE WHEN NOT isnan(cumulative_portfolio_value) THEN cumulative_portfolio_value END
               AS cumulative_portfolio_value
    FROM trades"""
CLEAN_CTES = f"""WITH regular AS ({_REGULAR}), clean AS (
    SELECT * FROM regular
    WHERE transaction_id IN (SELECT transaction_id FROM regular GROUP BY 1 HAVING COUNT(*) = 1)
      AND customer_id IN (SELECT customer_id FROM dim_customer)
      AND stock_ticker IN (SELECT stock_ticker FROM dim_stock) AND timestamp IN (SELECT date FROM dim_date)
      AND transaction_type IN ('BUY', 'SELL') AND quantity >= 0
      AND coalesce(average_trade_size, 0) >= 0 AND coalesce(cumulative_portfolio_value, 0) >= 0)"""
CLEAN_TRADES_SQL = f"{CLEAN_CTES} SELECT * FROM clean"

UNUSUAL_TRADES_SQL = f"""{CLEAN_CTES}, compared AS (
    SELECT *, COUNT(*) OVER past AS earlier_trades, AVG(quantity) OVER past AS usual_quantity,
           CASE WHEN MIN(quantity) OVER past < MAX(quantity) OVER past
                THEN stddev_samp(quantity) OVER past END AS s
    FROM clean WINDOW past AS (PARTITION BY customer_id ORDER BY timestamp
                               RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING))
    SELECT transaction_id, timestamp, customer_id, stock_ticker, transaction_type, quantity, earlier_trades,
           usual_quantity, (quantity - usual_quantity) / s AS z_score
    FROM compared WHERE earlier_trades > 10 AND abs((quantity - usual_quantity) / s) > 3"""

_POSITIONS = f"""{CLEAN_CTES}, sheet AS (
    SELECT date, stock_ticker, CAST(price AS DECIMAL(18, 4)) AS price
    FROM (UNPIVOT daily_trade_prices ON COLUMNS(* EXCLUDE (date)) INTO NAME stock_ticker VALUE price)
    WHERE price > 0 AND NOT isnan(price)),
    priced AS (SELECT c.*, s.price FROM clean c ASOF JOIN sheet s
               ON c.stock_ticker = s.stock_ticker AND c.timestamp >= s.date),
    last_prices AS (SELECT stock_ticker, arg_max(price, date) AS last_price FROM sheet GROUP BY 1),
    sums AS (
    SELECT customer_id, stock_ticker, COUNT(*) AS trade_count,
           CAST(SUM(CASE transaction_type WHEN 'BUY' THEN quantity ELSE -quantity END) AS BIGINT) AS net_quantity,
           coalesce(SUM(quantity * price) FILTER (WHERE transaction_type = 'BUY'), 0) AS bought_amount,
           coalesce(SUM(quantity * price) FILTER (WHERE transaction_type = 'SELL'), 0) AS sold_amount
    FROM priced GROUP BY 1, 2),
    positions AS (
    SELECT sums.*, net_quantity * last_price AS market_value,
           net_quantity * last_price + sold_amount - bought_amount AS gain
    FROM sums JOIN last_prices USING (stock_ticker))"""
CUSTOMER_POSITIONS_SQL = f"{_POSITIONS} SELECT * FROM positions"

PORTFOLIO_RISK_SQL = f"""{_POSITIONS}, grid AS (
    SELECT d.date, t.stock_ticker, s.price
    FROM daily_trade_prices d CROSS JOIN (SELECT DISTINCT stock_ticker FROM sheet) t
    ASOF LEFT JOIN sheet s ON t.stock_ticker = s.stock_ticker AND d.date >= s.date),
    moves AS (
    SELECT date, stock_ticker, coalesce(CAST(price AS DOUBLE) / lag(price) OVER by_date - 1, 0) AS move,
           row_number() OVER by_date AS day
    FROM grid WINDOW by_date AS (PARTITION BY stock_ticker ORDER BY date)),
    results AS (
    SELECT customer_id, date, SUM(CAST(market_value AS DOUBLE) * move) AS result
    FROM positions JOIN moves USING (stock_ticker) WHERE market_value <> 0 AND day > 1 GROUP BY 1, 2),
    risk AS (SELECT customer_id, -quantile_cont(result, 0.05) AS value_at_risk FROM results GROUP BY 1)
    SELECT customer_id, COUNT(*) AS position_count, SUM(abs(market_value)) AS exposure,
           SUM(market_value) AS net_value, any_value(value_at_risk) AS value_at_risk
    FROM positions LEFT JOIN risk USING (customer_id) WHERE market_value <> 0 GROUP BY 1"""
