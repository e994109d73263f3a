"""Dense 0-based sequence numbers in a global order, without one-task windows.

A window with ``orderBy`` and no partition moves every row into one task.
Instead the rows are range-partitioned and sorted, the sorted result is
checkpointed (so its partitions stay fixed), each partition's row count is
gathered (one small row per partition) and turned into offsets, and every
row gets its partition's offset plus its position inside the partition.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.session import shared_root


def sequence_numbers(df: DataFrame, order: list, name: str = "seq") -> DataFrame:
    """``df`` with a column ``name`` numbering rows 0..n-1 in ``order``."""
    spark = df.sparkSession
    shared_root(spark)
    ordered = (df.orderBy(*order)
               .withColumn("_pid", F.spark_partition_id())
               .withColumn("_pos", F.monotonically_increasing_id())
               .checkpoint(eager=True))
    counts = {r["_pid"]: r["n"] for r in ordered.groupBy("_pid").agg(F.count("*").alias("n")).collect()}
    pids = sorted(counts)
    offsets = [0] + list(accumulate(counts[p] for p in pids))[:-1]
    starts = spark.createDataFrame(list(zip(pids, offsets)), "_pid int, _start bigint")
    position = F.col("_pos") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (ordered.join(F.broadcast(starts), "_pid")
            .withColumn(name, F.col("_start") + position)
            .drop("_pid", "_pos", "_start"))
