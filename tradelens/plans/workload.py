"""The workload's tables and the derived tables every report builds on.

``Workload(spark, data_dir)`` reads each raw table under its declared schema
and derives, on first use, the cleaned prices, the integrated table, the
parsed stream records, the final trades and the wide table. Derived tables
are lazy plans; the only eager work is each fit's small aggregate.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tradelens.operators.integrate import SmallSides, integrate_trades, integrate_wide, small_sides
from tradelens.operators.prices import clean_prices
from tradelens.sources.tables import ingest_trades, read_table
from tradelens.streaming.messages import parse_trade_messages, records_as_trades


class Workload:
    """Raw and derived tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def trades(self) -> DataFrame:
        """Typed trades with NaN as null."""
        return ingest_trades(self.spark, self.data_dir)

    @cached_property
    def dim_customer(self) -> DataFrame:
        return self.raw("dim_customer")

    @cached_property
    def dim_stock(self) -> DataFrame:
        return self.raw("dim_stock")

    @cached_property
    def dim_date(self) -> DataFrame:
        return self.raw("dim_date")

    @cached_property
    def daily_trade_prices(self) -> DataFrame:
        return self.raw("daily_trade_prices")

    @cached_property
    def trade_messages(self) -> DataFrame:
        return self.raw("trade_messages")

    @cached_property
    def agent_run_log(self) -> DataFrame:
        return self.raw("agent_run_log")

    @cached_property
    def clean_prices(self) -> DataFrame:
        return clean_prices(self.daily_trade_prices)

    @cached_property
    def small_sides(self) -> SmallSides:
        return small_sides(self.dim_customer, self.dim_stock, self.dim_date, self.clean_prices)

    def _integrate(self, trade_sizes: bool) -> DataFrame:
        return integrate_trades(self.trades, self.dim_customer, self.dim_stock, self.dim_date,
                                self.clean_prices, self.small_sides, trade_sizes)

    @cached_property
    def integrated(self) -> DataFrame:
        return self._integrate(trade_sizes=True)

    @cached_property
    def trade_facts(self) -> DataFrame:
        """``integrated`` without the trade size, which few reports read and all trades must be scanned for."""
        return self._integrate(trade_sizes=False)

    def over(self, integrated: DataFrame) -> Workload:
        """The same tables, with reports built on an integrated table that is already written."""
        tables = Workload(self.spark, self.data_dir)
        tables.integrated = integrated
        tables.trade_facts = integrated.drop("average_trade_size")
        return tables

    @cached_property
    def records(self) -> DataFrame:
        """Parsed records of the trade topic, keyed by partition and offset."""
        return parse_trade_messages(self.trade_messages)

    @cached_property
    def final_trades(self) -> DataFrame:
        """Trade facts plus every streamed record, redelivered copies included."""
        return self.trade_facts.unionByName(records_as_trades(self.records).drop("average_trade_size"))

    @cached_property
    def wide(self) -> DataFrame:
        return integrate_wide(self.raw("trades"), self.dim_customer, self.dim_stock,
                              self.dim_date, self.clean_prices, self.small_sides)
