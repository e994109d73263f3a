"""Daily price sheet: reshape to long form, fill gaps, estimate from trades.

The sheet has one row per trading day and one column per ticker, so it stays
small at every scale (days x tickers). Filling runs as a window partitioned
by ticker and ordered by date; nothing carries across tickers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelens.functions.exprs import nan_to_null
from tradelens.operators.integrate import BROADCAST_MAX_ROWS


def unpivot_prices(wide: DataFrame, date_col: str = "date") -> DataFrame:
    """Long ``(date, stock_ticker, stock_price)``: one row per date and ticker column.

    Null cells stay as rows with a null price; NaN cells become null.
    """
    tickers = [c for c in wide.columns if c != date_col]
    long = wide.unpivot(date_col, tickers, "stock_ticker", "stock_price")
    return long.select(
        F.col(date_col).alias("date"), "stock_ticker",
        nan_to_null(F.col("stock_price").cast("double")).alias("stock_price"))


def forward_fill(df: DataFrame, value: str, partition: str = "stock_ticker",
                 order: str = "date") -> DataFrame:
    """Replace a null ``value`` by the latest earlier non-null value of its partition."""
    w = (Window.partitionBy(partition).orderBy(order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return df.withColumn(value, F.last(value, ignorenulls=True).over(w))


def clean_prices(wide: DataFrame) -> DataFrame:
    """The long price table with gaps filled by carrying the last price forward."""
    return forward_fill(unpivot_prices(wide), "stock_price")


def estimate_price(trades: DataFrame) -> DataFrame:
    """Per trade date and ticker, portfolio value over quantity.

    The numerator sums portfolio value over rows with a non-zero quantity,
    the denominator sums every non-null quantity; null when either is empty
    or the denominator is 0. Tickers are grouped exactly as stored.
    """
    qty = F.col("quantity")
    value = nan_to_null(F.col("cumulative_portfolio_value"))
    return (trades.groupBy("timestamp", "stock_ticker")
            .agg(F.sum(F.when(qty.isNotNull() & (qty != 0), value)).alias("num"),
                 F.sum(qty).alias("den"),
                 F.count(F.lit(1)).alias("trade_count"))
            .select("timestamp", "stock_ticker",
                    F.try_divide(F.col("num"), F.col("den").cast("double")).alias("estimated_price"),
                    "trade_count"))


def estimate_then_ffill(wide: DataFrame, trades: DataFrame,
                        max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Sheet price, else the trade estimate of that day, else the last earlier price.

    ``source`` tells which step set the price. The estimates are cut to the
    sheet's (day, ticker) cells, so one row count of the sheet bounds both
    joins: under ``max_rows`` they broadcast, above it they shuffle on
    (date, ticker).
    """
    sheet = unpivot_prices(wide)
    est = (estimate_price(trades)
           .where(F.col("stock_ticker").isNotNull() & F.col("estimated_price").isNotNull())
           .select(F.col("timestamp").alias("date"), "stock_ticker", "estimated_price"))
    small = sheet.count() <= max_rows
    cells = sheet.select("date", "stock_ticker")
    est = est.join(F.broadcast(cells) if small else cells, ["date", "stock_ticker"], "left_semi")
    first = (sheet.join(F.broadcast(est) if small else est, ["date", "stock_ticker"], "left")
             .select("date", "stock_ticker",
                     F.coalesce("stock_price", "estimated_price").alias("stock_price"),
                     F.when(F.col("stock_price").isNotNull(), F.lit("sheet"))
                     .when(F.col("estimated_price").isNotNull(), F.lit("estimate")).alias("source")))
    filled = forward_fill(first, "stock_price")
    return filled.select(
        "date", "stock_ticker", "stock_price",
        F.coalesce("source", F.when(F.col("stock_price").isNotNull(), F.lit("forward_fill"))).alias("source"))


def imputation_audit(wide: DataFrame, method: str = "Forward fill") -> DataFrame:
    """Per ticker with gaps: null count, fill method and the first five null dates."""
    long = unpivot_prices(wide)
    return (long.where(F.col("stock_price").isNull())
            .groupBy("stock_ticker")
            .agg(F.count(F.lit(1)).alias("null_count"),
                 F.slice(F.sort_array(F.collect_list("date")), 1, 5).alias("sample_dates"))
            .select(F.concat(F.lit("stock_price ("), "stock_ticker", F.lit(")")).alias("column_name"),
                    "stock_ticker", "null_count", F.lit(method).alias("imputation_method"),
                    "sample_dates"))


# Reference SQL (DuckDB) for the long cleaned price table, over the raw
# ``daily_trade_prices`` table. Used to check ``clean_prices``.
CLEAN_PRICES_SQL = """
SELECT date, stock_ticker,
       last_value(stock_price IGNORE NULLS) OVER (
           PARTITION BY stock_ticker ORDER BY date
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stock_price
FROM (
    SELECT date, stock_ticker,
           CASE WHEN isnan(stock_price) THEN NULL ELSE stock_price END AS stock_price
    FROM daily_trade_prices
    UNPIVOT INCLUDE NULLS (stock_price FOR stock_ticker IN (COLUMNS(* EXCLUDE (date))))
)
"""

# Reference SQL (DuckDB) for the long table before filling.
UNPIVOT_PRICES_SQL = """
SELECT date, stock_ticker,
       CASE WHEN isnan(stock_price) THEN NULL ELSE stock_price END AS stock_price
FROM daily_trade_prices
UNPIVOT INCLUDE NULLS (stock_price FOR stock_ticker IN (COLUMNS(* EXCLUDE (date))))
"""
