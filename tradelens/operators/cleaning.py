"""One trustworthy row per trade, and the reasons why other rows are set aside.

Rows are brought to a regular form first, so that spelling variants and
re-sent copies of a trade become equal and merge. Each remaining trade then
carries the list of rules that it breaks; an empty list makes it clean.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens.functions.exprs import nan_to_null
from tradelens.operators.integrate import BROADCAST_MAX_ROWS, lookup_side
from tradelens.schemas import TRADES

TRADE_COLUMNS = TRADES.fieldNames()
OUTER_BLANKS = " \t\r\n"
SIDES = ["BUY", "SELL"]


def regular_text(c: Column) -> Column:
    """Text without outer blanks, in upper case."""
    return F.upper(F.btrim(c, F.lit(OUTER_BLANKS)))


def regular_trades(trades: DataFrame) -> DataFrame:
    """Distinct trades after repairing spelling; NaN becomes null.

    Copies of a trade share its id. So they are brought together by id, where
    trades can then be compared with others of their id without a new shuffle.
    """
    return trades.select(*TRADE_COLUMNS).withColumns({
        "stock_ticker": regular_text(F.col("stock_ticker")),
        "transaction_type": regular_text(F.col("transaction_type")),
        "average_trade_size": nan_to_null(F.col("average_trade_size")),
        "cumulative_portfolio_value": nan_to_null(F.col("cumulative_portfolio_value")),
    }).repartition("transaction_id").distinct()


def _mark_known(trades: DataFrame, dimension: DataFrame, key: str, column: str, mark: str) -> DataFrame:
    """Add ``mark``: true where ``column`` occurs as ``key`` in the dimension, else null."""
    keys = dimension.select(F.col(key).alias(column)).distinct().withColumn(mark, F.lit(True))
    return trades.join(lookup_side(keys, dimension.count() <= BROADCAST_MAX_ROWS), column, "left")


def judge_trades(trades: DataFrame, dim_customer: DataFrame, dim_stock: DataFrame,
                 dim_date: DataFrame) -> DataFrame:
    """Distinct regular trades with ``broken_rules``, the names of all rules that each one breaks."""
    same_id = F.count(F.lit(1)).over(Window.partitionBy("transaction_id"))
    judged = regular_trades(trades).withColumn("_same_id", same_id)
    judged = _mark_known(judged, dim_customer, "customer_id", "customer_id", "_customer")
    judged = _mark_known(judged, dim_stock, "stock_ticker", "stock_ticker", "_stock")
    judged = _mark_known(judged, dim_date, "date", "timestamp", "_day")
    rules = {
        "id_of_several_trades": F.col("_same_id") > 1,
        "unknown_customer": F.col("_customer").isNull(),
        "unknown_ticker": F.col("_stock").isNull(),
        "unknown_date": F.col("_day").isNull(),
        "unknown_side": ~F.coalesce(F.col("transaction_type").isin(SIDES), F.lit(False)),
        "no_quantity": F.col("quantity").isNull(),
        "negative_quantity": F.col("quantity") < 0,
        "negative_trade_size": F.col("average_trade_size") < 0,
        "negative_portfolio_value": F.col("cumulative_portfolio_value") < 0,
    }
    broken = F.array_compact(F.array(*[F.when(test, F.lit(name)) for name, test in rules.items()]))
    return judged.select(*TRADE_COLUMNS, broken.alias("broken_rules"))


def clean_trades(judged: DataFrame) -> DataFrame:
    """The trades that break no rule."""
    return judged.where(F.size("broken_rules") == 0).select(*TRADE_COLUMNS)


def quarantined_trades(judged: DataFrame) -> DataFrame:
    """The trades that break a rule, with the rules."""
    return judged.where(F.size("broken_rules") > 0)
