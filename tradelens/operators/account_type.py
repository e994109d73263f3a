"""Tell retail from institutional customers by the sizes they trade.

The account types differ in their typical trade size, on the log scale close
to one bell curve each. Two curves are fitted by one aggregate over customers
whose type is known, and each customer gets the odds between them. Both types
weigh the same, though retail customers are far more common.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.functions.exprs import nan_to_null

RETAIL, INSTITUTIONAL = "Retail", "Institutional"
HELD_OUT_EVERY = 5
# The fitted spread of a type never falls below this, so that a few equal customers don't rule out all others.
MIN_SPREAD = 0.1


def known_types(dim_customer: DataFrame) -> DataFrame:
    """``(customer_id, known_type)`` of customers whose account types all agree."""
    kind = F.lower(F.btrim("account_type", F.lit(" \t\r\n")))
    return (dim_customer.where(F.col("account_type").isNotNull()).groupBy("customer_id")
            .agg(F.min(kind).alias("low"), F.max(kind).alias("high"))
            .where((F.col("low") == F.col("high")) & F.col("low").isin(RETAIL.lower(), INSTITUTIONAL.lower()))
            .select("customer_id", F.initcap("low").alias("known_type")))


def typical_sizes(trades: DataFrame) -> DataFrame:
    """Per customer, the mean log trade size; null if none is above zero."""
    size = nan_to_null(F.col("average_trade_size"))
    return (trades.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
            .agg(F.round(F.avg(F.when(size > 0, F.log(size))), 6).alias("size")))


def _log_density(size: Column, mean: Column, spread: Column) -> Column:
    return -F.log(spread) - F.pow((size - mean) / spread, F.lit(2)) / 2


def predict_account_type(trades: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Per customer who traded: known type, predicted type and the probability of 'Institutional'.

    One customer in five is held out: their known type is not learned from.
    Customers without a usable trade size get even odds and count as retail,
    and so does everyone when a type has no customer to learn from.
    """
    customers = (typical_sizes(trades).join(known_types(dim_customer), "customer_id", "left")
                 .withColumn("held_out", F.pmod("customer_id", F.lit(HELD_OUT_EVERY)) == 0))

    def fit(kind: str) -> list[Column]:
        size = F.when(F.col("known_type") == kind, F.col("size"))
        spread = F.greatest(F.coalesce(F.stddev_samp(size), F.lit(MIN_SPREAD)), F.lit(MIN_SPREAD))
        return [F.round(F.avg(size), 6).alias(f"{kind}_mean"), F.round(spread, 6).alias(f"{kind}_spread")]

    curves = customers.where(~F.col("held_out")).agg(*fit(RETAIL), *fit(INSTITUTIONAL)).first()
    density = {kind: _log_density(F.col("size"), F.lit(curves[f"{kind}_mean"]).cast("double"),
                                  F.lit(curves[f"{kind}_spread"])) for kind in (RETAIL, INSTITUTIONAL)}
    odds = F.coalesce(density[INSTITUTIONAL] - density[RETAIL], F.lit(0.0))
    # Beyond these odds exp() would leave the range of doubles.
    chance = 1 / (1 + F.exp(-F.greatest(F.least(odds, F.lit(500.0)), F.lit(-500.0))))
    return customers.withColumn("institutional_probability", chance).select(
        "customer_id", "known_type", "held_out",
        F.when(F.col("institutional_probability") > 0.5, INSTITUTIONAL).otherwise(RETAIL).alias("predicted_type"),
        "institutional_probability")
