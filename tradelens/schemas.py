"""Declared schemas of the trade workload's tables.

Every table is read under one of these schemas; nothing is inferred. Column
lists of the derived tables (integrated, encoded, wide) live here too, so the
operators, the stream and the checks agree on names, types and order.
"""

from __future__ import annotations

from pyspark.sql import types as T

TICKERS = [f"STK{k:03d}" for k in range(1, 21)]

TRADES = T.StructType([
    T.StructField("transaction_id", T.LongType()),
    T.StructField("timestamp", T.DateType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("stock_ticker", T.StringType()),
    T.StructField("transaction_type", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("average_trade_size", T.DoubleType()),
    T.StructField("cumulative_portfolio_value", T.DoubleType()),
])

DIM_CUSTOMER = T.StructType([
    T.StructField("customer_key", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("account_type", T.StringType()),
    T.StructField("avg_trade_size_baseline", T.DoubleType()),
])

DIM_STOCK = T.StructType([
    T.StructField("stock_key", T.LongType()),
    T.StructField("stock_ticker", T.StringType()),
    T.StructField("company_name", T.StringType()),
    T.StructField("liquidity_tier", T.StringType()),
    T.StructField("sector", T.StringType()),
    T.StructField("industry", T.StringType()),
])

DIM_DATE = T.StructType([
    T.StructField("date_key", T.IntegerType()),
    T.StructField("date", T.DateType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("month_name", T.StringType()),
    T.StructField("quarter", T.IntegerType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("day_of_week", T.IntegerType()),
    T.StructField("day_name", T.StringType()),
    T.StructField("is_weekend", T.BooleanType()),
    T.StructField("is_holiday", T.BooleanType()),
])

DAILY_TRADE_PRICES = T.StructType(
    [T.StructField("date", T.DateType())]
    + [T.StructField(t, T.DoubleType()) for t in TICKERS]
)

TRADE_MESSAGES = T.StructType([
    T.StructField("msg_offset", T.LongType()),
    T.StructField("msg_partition", T.IntegerType()),
    T.StructField("topic", T.StringType()),
    T.StructField("published_at", T.TimestampNTZType()),
    T.StructField("payload", T.StringType()),
])

QUERY_RECORD = T.StructType([
    T.StructField("query_number", T.LongType()),
    T.StructField("user_query", T.StringType()),
    T.StructField("sql_generated", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("agent_response", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("timestamp", T.StringType()),
])

AGENT_RUN_LOG = T.StructType([
    T.StructField("dag_run_id", T.StringType()),
    T.StructField("execution_date", T.StringType()),
    T.StructField("total_queries", T.LongType()),
    T.StructField("queries", T.ArrayType(QUERY_RECORD)),
])

RAW_TABLES = {
    "trades": TRADES,
    "dim_customer": DIM_CUSTOMER,
    "dim_stock": DIM_STOCK,
    "dim_date": DIM_DATE,
    "daily_trade_prices": DAILY_TRADE_PRICES,
    "trade_messages": TRADE_MESSAGES,
    "agent_run_log": AGENT_RUN_LOG,
}

# The 16-column integrated trade table, in its fixed order.
INTEGRATED = T.StructType([
    T.StructField("transaction_id", T.LongType()),
    T.StructField("timestamp", T.DateType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("stock_ticker", T.StringType()),
    T.StructField("transaction_type", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("average_trade_size", T.DoubleType()),
    T.StructField("stock_price", T.DoubleType()),
    T.StructField("total_trade_amount", T.DoubleType()),
    T.StructField("customer_account_type", T.StringType()),
    T.StructField("day_name", T.StringType()),
    T.StructField("is_weekend", T.BooleanType()),
    T.StructField("is_holiday", T.BooleanType()),
    T.StructField("stock_liquidity_tier", T.StringType()),
    T.StructField("stock_sector", T.StringType()),
    T.StructField("stock_industry", T.StringType()),
])
INTEGRATED_COLUMNS = [f.name for f in INTEGRATED.fields]

# Label-encoded columns of the integrated table (sorted codes from the batch part).
LABEL_COLUMNS = [
    "stock_ticker", "transaction_type", "customer_account_type", "stock_sector", "stock_industry",
]
FLAG_COLUMNS = ["is_weekend", "is_holiday"]
DAY_COLUMN = "day_name"

# Weekday names in calendar order, Monday first.
WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
WORKDAYS = WEEKDAYS[:5]

# Text and boolean columns coded in order of first appearance.
FIRST_SEEN_COLUMNS = [
    "stock_ticker", "transaction_type", "customer_account_type", "day_name",
    "stock_liquidity_tier", "stock_sector", "stock_industry", "is_weekend", "is_holiday",
]

# The 28-column wide trade table.
WIDE_COLUMNS = (
    [f.name for f in TRADES.fields]
    + ["customer_key", "account_type", "avg_trade_size_baseline"]
    + ["stock_key", "company_name", "liquidity_tier", "sector", "industry"]
    + [f.name for f in DIM_DATE.fields]
    + ["stock_price"]
)

CODEBOOK = T.StructType([
    T.StructField("column_name", T.StringType()),
    T.StructField("original_value", T.StringType()),
    T.StructField("encoded_value", T.IntegerType()),
    T.StructField("encoded_column", T.StringType()),
])
