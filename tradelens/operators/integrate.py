"""Star join of trades to their dimensions and daily prices.

The fact side can be huge and skewed (one account holds a tenth of all
trades), so no join is allowed to route a hot key's rows through one task:

* ``dim_stock``, ``dim_date`` and the long price table are fixed in size
  (tickers, calendar days, days x tickers) and are broadcast after a row
  check, so their joins run inside the fact scan's stage with no shuffle;
* ``dim_customer`` grows with the data. It is broadcast while its row count
  is under ``BROADCAST_MAX_ROWS``; beyond that the join shuffles, and each task
  looks its trades up in a hash table of its customers. The trades aren't
  sorted, so a hot customer's rows pass through a task without filling its
  memory.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.functions.exprs import log_scale, nan_to_null
from tradelens.functions.quantiles import order_statistics, winsor_ranks
from tradelens.schemas import INTEGRATED_COLUMNS, WIDE_COLUMNS

BROADCAST_MAX_ROWS = 2_000_000
WINSOR_FRACTION = 0.15


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when its row count is proven small."""
    return F.broadcast(df) if df.count() <= max_rows else df


def price_uses_log1p(prices: DataFrame, column: str = "stock_price") -> bool:
    """True when the price column holds a value <= 0, so ln(1+p) is used throughout."""
    low = prices.agg(F.min(column)).first()[0]
    return low is not None and low <= 0


def winsor_caps(df: DataFrame, column: str, fraction: float = WINSOR_FRACTION) -> tuple:
    """Sorted values x[k] and x[n-k-1], k = floor(fraction * n), over non-null values."""
    stats = order_statistics(df.select(nan_to_null(F.col(column).cast("double")).alias("v")),
                             {"v": winsor_ranks(fraction)}, probs={"v": [fraction, 1 - fraction]})["v"]
    n = stats["n"]
    if n == 0:
        return None, None, 0
    k = int(fraction * n)
    return stats["values"][k], stats["values"][n - k - 1], n


def clamp(c, low, high):
    """Clamp to [low, high]; null stays null."""
    if low is None:
        return c
    return F.when(c.isNotNull(), F.least(F.greatest(c, F.lit(low)), F.lit(high)))


@dataclass(frozen=True)
class SmallSides:
    """Which sides of the star join are small enough to broadcast."""

    customers: bool
    stocks: bool
    days: bool
    prices: bool


def small_sides(dim_customer: DataFrame, dim_stock: DataFrame, dim_date: DataFrame, clean_prices: DataFrame,
                max_rows: int = BROADCAST_MAX_ROWS) -> SmallSides:
    return SmallSides(*[df.count() <= max_rows for df in (dim_customer, dim_stock, dim_date, clean_prices)])


def lookup_side(df: DataFrame, small: bool) -> DataFrame:
    """``df`` as the side of a join that rows are looked up in: whole if ``small``, else each task's part of it."""
    return F.broadcast(df) if small else df.hint("shuffle_hash")


def integrate_trades(trades: DataFrame, dim_customer: DataFrame, dim_stock: DataFrame,
                     dim_date: DataFrame, clean_prices: DataFrame,
                     small: SmallSides | None = None, trade_sizes: bool = True) -> DataFrame:
    """The 16-column integrated trade table.

    ``trades`` are typed trade rows (NaN already null). The price's log scale
    is fitted over all prices. Trade sizes are capped at limits that take
    several passes over all trades to find; ``trade_sizes=False`` saves those
    and leaves out ``average_trade_size``.
    """
    small = small or small_sides(dim_customer, dim_stock, dim_date, clean_prices)
    use_log1p = price_uses_log1p(clean_prices)
    if trade_sizes:
        low, high, _ = winsor_caps(trades, "average_trade_size")
        trades = trades.withColumn("average_trade_size", clamp(F.col("average_trade_size"), low, high))

    customers = dim_customer.select("customer_id", F.col("account_type").alias("customer_account_type"))
    stocks = dim_stock.select("stock_ticker",
                              F.col("liquidity_tier").alias("stock_liquidity_tier"),
                              F.col("sector").alias("stock_sector"),
                              F.col("industry").alias("stock_industry"))
    days = dim_date.select(F.col("date").alias("timestamp"), "day_name", "is_weekend", "is_holiday")
    prices = clean_prices.select(F.col("date").alias("timestamp"), "stock_ticker",
                                 F.col("stock_price").alias("clean_price"))

    joined = (trades
              .join(lookup_side(customers, small.customers), "customer_id", "left")
              .join(lookup_side(stocks, small.stocks), "stock_ticker", "left")
              .join(lookup_side(days, small.days), "timestamp", "left")
              .join(lookup_side(prices, small.prices), ["timestamp", "stock_ticker"], "left"))
    p = F.col("clean_price")
    return joined.select(
        "transaction_id", "timestamp", "customer_id", "stock_ticker", "transaction_type", "quantity",
        *(["average_trade_size"] if trade_sizes else []),
        log_scale(p, use_log1p).alias("stock_price"),
        (p * F.col("quantity")).alias("total_trade_amount"),
        "customer_account_type", "day_name", "is_weekend", "is_holiday",
        "stock_liquidity_tier", "stock_sector", "stock_industry",
    ).select(*[c for c in INTEGRATED_COLUMNS if trade_sizes or c != "average_trade_size"])


def integrate_wide(raw_trades: DataFrame, dim_customer: DataFrame, dim_stock: DataFrame,
                   dim_date: DataFrame, clean_prices: DataFrame,
                   small: SmallSides | None = None) -> DataFrame:
    """The 28-column wide table: every dimension column and the cleaned raw price.

    Values are kept as stored: no log, no caps and no NaN change.
    """
    small = small or small_sides(dim_customer, dim_stock, dim_date, clean_prices)
    days = dim_date.withColumn("timestamp", F.col("date"))
    prices = clean_prices.select(F.col("date").alias("timestamp"), "stock_ticker", "stock_price")
    joined = (raw_trades
              .join(lookup_side(dim_customer, small.customers), "customer_id", "left")
              .join(lookup_side(dim_stock, small.stocks), "stock_ticker", "left")
              .join(lookup_side(days, small.days), "timestamp", "left")
              .join(lookup_side(prices, small.prices), ["timestamp", "stock_ticker"], "left"))
    return joined.select(*WIDE_COLUMNS)


# Reference SQL (DuckDB) for the integrated table. It expects a CTE named
# ``clean_prices`` (see CLEAN_PRICES_SQL) and the raw tables as views.
INTEGRATED_TRADES_SQL = """
SELECT t.transaction_id, t.timestamp, t.customer_id, t.stock_ticker, t.transaction_type, t.quantity,
       CASE WHEN t.average_trade_size IS NULL THEN NULL
            ELSE least(greatest(t.average_trade_size, caps.lo), caps.hi) END AS average_trade_size,
       CASE WHEN flag.use_log1p THEN (CASE WHEN p.stock_price > -1 THEN ln(1 + p.stock_price) END)
            ELSE (CASE WHEN p.stock_price > 0 THEN ln(p.stock_price) END) END AS stock_price,
       p.stock_price * t.quantity AS total_trade_amount,
       c.account_type AS customer_account_type, d.day_name, d.is_weekend, d.is_holiday,
       s.liquidity_tier AS stock_liquidity_tier, s.sector AS stock_sector, s.industry AS stock_industry
FROM clean_trades t
LEFT JOIN dim_customer c ON t.customer_id = c.customer_id
LEFT JOIN dim_stock s ON t.stock_ticker = s.stock_ticker
LEFT JOIN dim_date d ON t.timestamp = d.date
LEFT JOIN clean_prices p ON p.date = t.timestamp AND p.stock_ticker = t.stock_ticker
CROSS JOIN (
    SELECT max(CASE WHEN r = k THEN v END) AS lo, max(CASE WHEN r = n - k - 1 THEN v END) AS hi
    FROM (SELECT average_trade_size AS v,
                 row_number() OVER (ORDER BY average_trade_size) - 1 AS r,
                 count(*) OVER () AS n,
                 CAST(floor(0.15 * count(*) OVER ()) AS BIGINT) AS k
          FROM clean_trades WHERE average_trade_size IS NOT NULL)
) caps
CROSS JOIN (SELECT coalesce(min(stock_price) <= 0, false) AS use_log1p FROM clean_prices) flag
"""

# Reference SQL (DuckDB) for trades with NaN read as null.
CLEAN_TRADES_SQL = """
SELECT transaction_id, timestamp, customer_id, stock_ticker, transaction_type, quantity,
       CASE WHEN isnan(average_trade_size) THEN NULL ELSE average_trade_size END AS average_trade_size,
       CASE WHEN isnan(cumulative_portfolio_value) THEN NULL ELSE cumulative_portfolio_value END
           AS cumulative_portfolio_value
FROM trades
"""

# Reference SQL (DuckDB) for the wide table; expects the ``clean_prices`` CTE.
INTEGRATED_WIDE_SQL = """
SELECT t.transaction_id, t.timestamp, t.customer_id, t.stock_ticker, t.transaction_type, t.quantity,
       t.average_trade_size, t.cumulative_portfolio_value,
       c.customer_key, c.account_type, c.avg_trade_size_baseline,
       s.stock_key, s.company_name, s.liquidity_tier, s.sector, s.industry,
       d.date_key, d.date, d.day, d.month, d.month_name, d.quarter, d.year, d.day_of_week,
       d.day_name, d.is_weekend, d.is_holiday, p.stock_price
FROM trades t
LEFT JOIN dim_customer c ON t.customer_id = c.customer_id
LEFT JOIN dim_stock s ON t.stock_ticker = s.stock_ticker
LEFT JOIN dim_date d ON t.timestamp = d.date
LEFT JOIN clean_prices p ON p.date = t.timestamp AND p.stock_ticker = t.stock_ticker
"""
