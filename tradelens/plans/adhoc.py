"""Caller-written, read-only SQL over the workload's tables.

The text is cleaned of code fences and trailing semicolons and run as a
subquery, ``SELECT * FROM (<text>)``: Spark accepts ``SELECT`` and ``WITH``
there and rejects statements that write or change the catalog. This is a
guard against accidents, not a security sandbox.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from tradelens.plans.workload import Workload

FENCE = re.compile(r"^\s*```[a-zA-Z]*\s*|\s*```\s*$")
WRITES = re.compile(r"^\s*(insert|update|delete|merge|drop|create|alter|truncate|replace|grant|set|"
                    r"cache|uncache|refresh|msck|load|add|use)\b", re.IGNORECASE)


class WriteRefused(ValueError):
    """Raised for SQL text that is not a read-only query."""


def clean_sql(text: str) -> str:
    """SQL text without code fences, surrounding blanks or trailing semicolons."""
    return FENCE.sub("", text).strip().rstrip(";").strip()


def register_tables(tables: Workload) -> list[str]:
    """Register the raw tables and the integrated table as temporary views."""
    views = {name: tables.raw(name) for name in
             ["trades", "dim_customer", "dim_stock", "dim_date", "daily_trade_prices"]}
    views["cleaned_trades"] = tables.integrated
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)


def run_readonly_sql(spark: SparkSession, text: str) -> DataFrame:
    """Rows of a read-only query; statements that write are refused."""
    sql = clean_sql(text)
    if not sql or WRITES.match(sql):
        raise WriteRefused("only SELECT or WITH queries are run")
    return spark.sql(f"SELECT * FROM ({sql}\n) AS caller_query")


EXAMPLE_SQL = """```sql
SELECT t.stock_ticker, s.sector, SUM(t.quantity) AS total_volume, COUNT(*) AS trades
FROM cleaned_trades t JOIN dim_stock s ON t.stock_ticker = s.stock_ticker
GROUP BY t.stock_ticker, s.sector
ORDER BY total_volume DESC;
```"""


def run_readonly_sql_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the tables of ``data_dir`` and run the example per-ticker volume query."""
    register_tables(Workload(spark, data_dir))
    return run_readonly_sql(spark, EXAMPLE_SQL)
