"""Customers as a whole: how many are active in any range of dates, and which of them trade alike."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Binary logarithm of a sketch's size; the standard error is about 0.8%.
SKETCH_BITS = 14
SEGMENTS = 5
SEED = 42


def daily_customers(trades: DataFrame) -> DataFrame:
    """``(date, customers)``: for each date with trades, a sketch of who traded, of bounded size."""
    return (trades.where(F.col("customer_id").isNotNull()).groupBy(F.col("timestamp").alias("date"))
            .agg(F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("customers")))


def customers_within(daily: DataFrame, ranges: DataFrame) -> DataFrame:
    """``ranges (first, last)`` with ``customer_count``, the customers active in them, from the sketches alone.

    The count is an estimate within a few percent, and exact for small numbers.
    """
    days = ranges.distinct().select("first", "last", F.explode(F.sequence("first", "last")).alias("date"))
    return (days.join(daily, "date", "left").groupBy("first", "last")
            .agg(F.hll_union_agg("customers").alias("customers"), F.count("customers").alias("days"))
            .select("first", "last", F.when(F.col("days") > 0, F.hll_sketch_estimate("customers"))
                    .otherwise(F.lit(0)).cast("long").alias("customer_count")))


def customer_segments(trades: DataFrame, segments: int = SEGMENTS) -> DataFrame:
    """Customers sorted into groups that trade alike: by number of trades, their size, and the share of purchases.

    Each feature is scaled to deviations from its mean, and groups are found
    by k-means. Segment 1 has the most customers. Fewer groups come back if
    there are fewer different customers.
    """
    customers = trades.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("trade_count"), F.avg("quantity").alias("mean_quantity"),
        F.avg((F.col("transaction_type") == "BUY").cast("double")).alias("buy_share"))
    features = [F.log("trade_count"), F.log1p("mean_quantity"), F.col("buy_share")]
    spread = customers.agg(*[f(c).alias(f"{name}{i}") for i, c in enumerate(features)
                             for name, f in (("mean", F.avg), ("dev", F.stddev_pop))]).first()
    scaled = F.array(*[(c - F.lit(spread[f"mean{i}"])) / F.lit(spread[f"dev{i}"]) if spread[f"dev{i}"] else F.lit(0.0)
                       for i, c in enumerate(features)])
    # rows in a fixed order, so that equal input starts from equal centres
    points = (customers.withColumn("scaled", scaled).repartition("customer_id").sortWithinPartitions("customer_id")
              .withColumn("features", array_to_vector("scaled")))
    distinct = points.select("scaled").distinct().limit(segments).count()
    if distinct < 2:
        return customers.withColumn("segment", F.lit(1))
    model = KMeans(k=distinct, seed=SEED, maxIter=200, tol=1e-6, predictionCol="cluster").fit(points)
    placed = model.transform(points)
    sizes = placed.groupBy("cluster").count().orderBy(F.desc("count"), "cluster").collect()
    number = F.create_map(*[F.lit(n) for i, row in enumerate(sizes, start=1) for n in (row.cluster, i)])
    return placed.select("customer_id", "trade_count", "mean_quantity", "buy_share",
                         number[F.col("cluster")].alias("segment"))
