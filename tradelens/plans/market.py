"""Jobs on prices, customers and streamed trades that look across time or across versions.

Jobs on clean trades judge all raw trades first (``plans/portfolio.py``) and
write the clean ones once, as their questions read them more than once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.operators import customers as C
from tradelens.operators import market as M
from tradelens.operators.changes import table_changes
from tradelens.operators.cleaning import regular_text
from tradelens.operators.gains import realized_gains
from tradelens.operators.portfolio import calendar_prices
from tradelens.operators.timeline import last_before, within_intervals
from tradelens.plans.marts import mart_customer_distribution
from tradelens.plans.portfolio import CLEAN_CTES, written_clean_trades
from tradelens.plans.sql import over_base
from tradelens.plans.workload import Workload
from tradelens.session import lasting_folder, run_folder
from tradelens.sources.tables import table_path
from tradelens.streaming import trade_log as L

ROLLING_DAYS = 30
SUBTOTALS = ["stock_sector", "stock_liquidity_tier", "transaction_type"]


def price_check(records: DataFrame, trades: DataFrame) -> DataFrame:
    """Each streamed record beside the last clean trade of its ticker from an earlier day."""
    paid = trades.where("quantity > 0 AND cumulative_portfolio_value > 0").select(
        "stock_ticker", "timestamp", "transaction_id",
        (F.col("cumulative_portfolio_value") / F.col("quantity")).alias("price"))
    sent = records.select("msg_partition", "msg_offset", F.col("stock_ticker").alias("sent_ticker"),
                          regular_text(F.col("stock_ticker")).alias("stock_ticker"), "timestamp",
                          F.exp("stock_price").alias("price"))
    compared = last_before(sent, paid, "stock_ticker", "timestamp", F.trunc("timestamp", "month"), ["transaction_id"])
    return compared.select(
        "msg_partition", "msg_offset", F.col("sent_ticker").alias("stock_ticker"), "timestamp", "price",
        F.col("previous.transaction_id").alias("previous_id"), F.col("previous.timestamp").alias("previous_date"),
        F.col("previous.price").alias("previous_price"),
        (F.col("price") / F.col("previous.price") - 1).alias("price_change"))


def stream_price_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each streamed trade's price moved from the stock's last earlier trade."""
    w = Workload(spark, data_dir)
    return price_check(w.records, written_clean_trades(w))


def stale_priced_trades_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trades made while the price sheet had a gap for their stock."""
    w = Workload(spark, data_dir)
    found = within_intervals(written_clean_trades(w).select("transaction_id", "timestamp", "stock_ticker"),
                             M.price_gaps(w.daily_trade_prices), "stock_ticker", "timestamp", "gap_start", "gap_end")
    return found.select("transaction_id", "timestamp", "stock_ticker", "gap_start", "gap_end", "last_price_date",
                        "last_price")


def live_positions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The position that each trade of the topic leaves behind."""
    fields = ["transaction_id", "customer_id", "stock_ticker", "transaction_type", "quantity"]
    delivered = L.take_in(spark, table_path(data_dir, "trade_messages"), lasting_folder(spark, "live_positions"), fields)
    return L.live_positions(delivered, written_clean_trades(Workload(spark, data_dir)))


def trading_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bursts in which each customer of the topic trades."""
    return L.trading_sessions(L.take_in(spark, table_path(data_dir, "trade_messages"),
                                        lasting_folder(spark, "trading_sessions"), ["customer_id", "total_trade_amount"]))


def trade_subtotals(final: DataFrame) -> DataFrame:
    """Trades, shares and money by sector, tier and side, with the total over each choice of them.

    ``all_...`` tells a total over all values of a column from the trades that
    lack the label. The trades are read once and summed before any total.
    """
    finest = final.groupBy(*SUBTOTALS).agg(
        F.count(F.lit(1)).alias("trade_count"), F.sum("quantity").alias("total_volume"),
        F.sum("total_trade_amount").alias("total_trade_amount"))
    over_all = [F.grouping(c).cast("boolean").alias(name)
                for c, name in zip(SUBTOTALS, ("all_sectors", "all_tiers", "all_sides"))]
    measures = ["trade_count", "total_volume", "total_trade_amount"]
    totals = finest.cube(*SUBTOTALS).agg(*over_all, *[F.sum(c).alias(c) for c in measures])
    return totals.select(*SUBTOTALS, "all_sectors", "all_tiers", "all_sides", *measures)


def trade_subtotals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All final trades by sector, tier and side, with every subtotal."""
    return trade_subtotals(Workload(spark, data_dir).final_trades)


def ticker_volatility_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each stock's price swung lately, and its largest fall, for every day of the sheet."""
    return M.ticker_volatility(Workload(spark, data_dir).daily_trade_prices)


def price_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stock's price expected on the next trading day, and whether that beats the last price."""
    return M.price_forecast(Workload(spark, data_dir).daily_trade_prices)


def rolling_active_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers active in the last 30 days, for every day, from one written summary a day."""
    folder = run_folder(spark, "daily_customers")
    C.daily_customers(Workload(spark, data_dir).raw("trades")).write.parquet(f"{folder}/daily")
    daily = spark.read.parquet(f"{folder}/daily")
    trades = Workload(spark, data_dir).raw("trades")
    dates = (trades.agg(F.min("timestamp").alias("a"), F.max("timestamp").alias("b")).where("a IS NOT NULL")
             .select(F.explode(F.sequence("a", "b")).alias("last")))
    ranges = dates.select(F.date_sub("last", ROLLING_DAYS - 1).alias("first"), "last")
    return C.customers_within(daily, ranges).select(F.col("last").alias("date"), "customer_count")


def report_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the trade topic changed in the customer report."""
    w = Workload(spark, data_dir)
    return table_changes(mart_customer_distribution(w.trade_facts), mart_customer_distribution(w.final_trades),
                         ["customer_id"])


def realized_gains_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sale with the purchases it came from."""
    w = Workload(spark, data_dir)
    return realized_gains(written_clean_trades(w), calendar_prices(w.daily_trade_prices, w.dim_date))


def customer_segments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers in groups that trade alike."""
    return C.customer_segments(written_clean_trades(Workload(spark, data_dir)))


# Reference SQL (DuckDB) over the raw tables, each query from its definition.
_RECORDS = r"""parsed AS (
    SELECT msg_partition, msg_offset, published_at, payload, payload::JSON AS j FROM trade_messages
    WHERE json_valid(payload) AND json_type(payload) = 'OBJECT' AND NOT list_contains(json_keys(payload), 'EOS')),
    records AS (
    SELECT msg_partition, msg_offset, published_at, payload, CAST(j->>'transaction_id' AS BIGINT) AS transaction_id,
           TRY_CAST(j->>'timestamp' AS DATE) AS timestamp, CAST(j->>'customer_id' AS BIGINT) AS customer_id,
           j->>'stock_ticker' AS sent_ticker, upper(trim(j->>'stock_ticker', E' \t\r\n')) AS stock_ticker,
           upper(trim(j->>'transaction_type', E' \t\r\n')) AS transaction_type,
           CAST(j->>'quantity' AS BIGINT) AS quantity, CAST(j->>'stock_price' AS DOUBLE) AS stock_price,
           CAST(j->>'total_trade_amount' AS DOUBLE) AS total_trade_amount
    FROM parsed),
    firsts AS (SELECT * FROM records QUALIFY row_number() OVER (
        PARTITION BY payload ORDER BY published_at, msg_partition, msg_offset) = 1)"""

STREAM_PRICE_CHECK_SQL = f"""{CLEAN_CTES}, {_RECORDS}, daily AS (
    SELECT stock_ticker, timestamp AS day, max(transaction_id) AS previous_id,
           arg_max(cumulative_portfolio_value / quantity, transaction_id) AS previous_price
    FROM clean WHERE quantity > 0 AND cumulative_portfolio_value > 0 GROUP BY 1, 2)
    SELECT msg_partition, msg_offset, r.sent_ticker AS stock_ticker, r.timestamp, exp(stock_price) AS price, previous_id,
           d.day AS previous_date, previous_price, exp(stock_price) / previous_price - 1 AS price_change
    FROM records r ASOF LEFT JOIN daily d ON r.stock_ticker = d.stock_ticker AND r.timestamp > d.day"""

_SHEET = """sheet AS (
    SELECT date, stock_ticker, CASE WHEN NOT isnan(price) THEN price END AS price
    FROM daily_trade_prices UNPIVOT INCLUDE NULLS (price FOR stock_ticker IN (COLUMNS(* EXCLUDE (date)))))"""

STALE_PRICED_TRADES_SQL = f"""{CLEAN_CTES}, {_SHEET}, numbered AS (
    SELECT *, row_number() OVER (PARTITION BY stock_ticker ORDER BY date)
              - row_number() OVER (PARTITION BY stock_ticker, price IS NULL ORDER BY date) AS run FROM sheet),
    gaps AS (SELECT stock_ticker, min(date) AS gap_start, max(date) AS gap_end FROM numbered WHERE price IS NULL
             GROUP BY stock_ticker, run)
    SELECT transaction_id, timestamp, stock_ticker, gap_start, gap_end,
           (SELECT max(date) FROM daily_trade_prices WHERE date < gap_start) AS last_price_date, s.price AS last_price
    FROM clean JOIN gaps USING (stock_ticker)
    LEFT JOIN sheet s ON s.stock_ticker = gaps.stock_ticker
         AND s.date = (SELECT max(date) FROM daily_trade_prices WHERE date < gap_start)
    WHERE timestamp BETWEEN gap_start AND gap_end"""

LIVE_POSITIONS_SQL = f"""{CLEAN_CTES}, {_RECORDS}, applied AS (
    SELECT *, CASE transaction_type WHEN 'BUY' THEN quantity ELSE -quantity END AS change FROM firsts
    WHERE customer_id IS NOT NULL AND stock_ticker IS NOT NULL AND quantity >= 0 AND transaction_type IN ('BUY', 'SELL')),
    held AS (SELECT customer_id, stock_ticker,
                    SUM(CASE transaction_type WHEN 'BUY' THEN quantity ELSE -quantity END) AS held FROM clean GROUP BY 1, 2),
    after AS (SELECT a.*, CAST(coalesce(held, 0) + SUM(change) OVER (
                  PARTITION BY customer_id, stock_ticker ORDER BY published_at, msg_partition, msg_offset
                  ROWS UNBOUNDED PRECEDING) AS BIGINT) AS position_after
              FROM applied a LEFT JOIN held USING (customer_id, stock_ticker))
    SELECT msg_partition, msg_offset, transaction_id, customer_id, stock_ticker, transaction_type, quantity,
           position_after - change AS position_before, position_after,
           transaction_type = 'SELL' AND position_after < 0 AS oversold FROM after"""

TRADING_SESSIONS_SQL = f"""WITH {_RECORDS}, marked AS (
    SELECT *, coalesce(published_at - lag(published_at) OVER spaced > INTERVAL 30 MINUTE, true) AS opens
    FROM firsts WHERE customer_id IS NOT NULL WINDOW spaced AS (PARTITION BY customer_id ORDER BY published_at)),
    numbered AS (SELECT *, SUM(opens::INT) OVER (PARTITION BY customer_id ORDER BY published_at) AS session FROM marked)
    SELECT customer_id, min(published_at) AS session_start, max(published_at) AS session_end, COUNT(*) AS trade_count,
           SUM(total_trade_amount) AS total_trade_amount FROM numbered GROUP BY customer_id, session"""

TRADE_SUBTOTALS_SQL = over_base("""
    SELECT stock_sector, stock_liquidity_tier, transaction_type, GROUPING(stock_sector) = 1 AS all_sectors,
           GROUPING(stock_liquidity_tier) = 1 AS all_tiers, GROUPING(transaction_type) = 1 AS all_sides,
           COUNT(*) AS trade_count, CAST(SUM(quantity) AS BIGINT) AS total_volume,
           SUM(total_trade_amount) AS total_trade_amount
    FROM final_trades GROUP BY CUBE (stock_sector, stock_liquidity_tier, transaction_type)""")

TICKER_VOLATILITY_SQL = f"""WITH {_SHEET}, held AS (
    SELECT date, stock_ticker, row_number() OVER by_date AS n,
           last_value(CASE WHEN price > 0 THEN price END IGNORE NULLS) OVER by_date AS price
    FROM sheet WINDOW by_date AS (PARTITION BY stock_ticker ORDER BY date)),
    moves AS (SELECT *, ln(price / lag(price) OVER (PARTITION BY stock_ticker ORDER BY date)) AS move FROM held),
    swings AS (SELECT *, CASE WHEN count(move) OVER recent = 20 THEN stddev_samp(move) OVER recent END AS volatility
               FROM moves WINDOW recent AS (PARTITION BY stock_ticker ORDER BY date ROWS 19 PRECEDING)),
    falls AS (SELECT now.stock_ticker, now.n, least(0, min(later.price / earlier.price - 1)) AS largest_fall
              FROM held now JOIN held earlier ON earlier.stock_ticker = now.stock_ticker AND earlier.n BETWEEN now.n - 19 AND now.n
              JOIN held later ON later.stock_ticker = now.stock_ticker AND later.n BETWEEN earlier.n AND now.n
              WHERE now.n >= 20 GROUP BY 1, 2 HAVING count(later.price / earlier.price) = 210)
    SELECT date, stock_ticker, price, volatility, largest_fall FROM swings LEFT JOIN falls USING (stock_ticker, n)"""

REPORT_CHANGES_SQL = over_base("""
    , old AS (SELECT customer_id, COUNT(*) AS n, CAST(coalesce(SUM(quantity), 0) AS BIGINT) AS v,
                     coalesce(SUM(total_trade_amount), 0) AS p FROM integrated WHERE customer_id IS NOT NULL GROUP BY 1),
    new AS (SELECT customer_id, COUNT(*) AS n, CAST(coalesce(SUM(quantity), 0) AS BIGINT) AS v,
                   coalesce(SUM(total_trade_amount), 0) AS p FROM final_trades WHERE customer_id IS NOT NULL GROUP BY 1)
    SELECT customer_id, CASE WHEN old.n IS NULL THEN 'added' ELSE 'changed' END AS change,
           old.n AS old_transaction_count, new.n AS new_transaction_count, old.v AS old_total_volume,
           new.v AS new_total_volume, old.p AS old_portfolio_value, new.p AS new_portfolio_value
    FROM new LEFT JOIN old USING (customer_id)
    WHERE old.n IS NULL OR old.n <> new.n OR old.v <> new.v
       OR abs(old.p - new.p) > 1e-9 * greatest(abs(old.p), abs(new.p))""")

REALIZED_GAINS_SQL = f"""{CLEAN_CTES}, {_SHEET},
    prices AS (SELECT date, stock_ticker, CAST(price AS DECIMAL(18, 4)) AS price FROM sheet WHERE price > 0),
    line AS (
    SELECT c.*, p.price, SUM(CASE transaction_type WHEN 'BUY' THEN quantity ELSE 0 END) OVER so_far AS bought,
           SUM(CASE transaction_type WHEN 'SELL' THEN quantity ELSE 0 END) OVER so_far AS sold
    FROM clean c ASOF JOIN prices p ON c.stock_ticker = p.stock_ticker AND c.timestamp >= p.date
    WINDOW so_far AS (PARTITION BY c.customer_id, c.stock_ticker ORDER BY c.timestamp, c.transaction_id
                      ROWS UNBOUNDED PRECEDING)),
    held AS (SELECT *, sold - greatest(0, MAX(sold - bought) OVER (
                 PARTITION BY customer_id, stock_ticker ORDER BY timestamp, transaction_id ROWS UNBOUNDED PRECEDING)) AS used
             FROM line),
    sells AS (SELECT *, coalesce(lag(used) OVER (PARTITION BY customer_id, stock_ticker ORDER BY timestamp, transaction_id), 0)
                        AS used_before FROM held)
    SELECT s.transaction_id AS sell_id, b.transaction_id AS buy_id, s.customer_id, s.stock_ticker, s.timestamp AS sell_date,
           CAST(s.timestamp - b.timestamp AS INT) AS holding_days,
           CAST(least(s.used, b.bought) - greatest(s.used_before, b.bought - b.quantity) AS BIGINT) AS quantity,
           (least(s.used, b.bought) - greatest(s.used_before, b.bought - b.quantity)) * (s.price - b.price) AS gain
    FROM sells s JOIN held b ON s.customer_id = b.customer_id AND s.stock_ticker = b.stock_ticker
    WHERE s.transaction_type = 'SELL' AND b.transaction_type = 'BUY'
      AND least(s.used, b.bought) > greatest(s.used_before, b.bought - b.quantity)"""
