"""Structured Streaming over the trade topic.

The topic is read from its earliest offset. Each micro-batch is parsed and
encoded with the frozen code book (a stream-static broadcast join) and
appended to a file sink; the checkpoint and the sink's commit log make a
stopped and restarted query neither lose nor repeat a message. The runs
here use ``availableNow``: drain what the topic holds, then stop.

Sources: a topic landed as Parquet files (columns ``msg_partition``,
``msg_offset``, ``topic``, ``published_at``, ``payload``), or Kafka, whose
records are mapped to the same columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from tradelens.schemas import TRADE_MESSAGES

DEFAULT_FILES_PER_TRIGGER = 100


def file_topic(spark: SparkSession, path: str, files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER) -> DataFrame:
    """A landed topic as a stream: a Parquet folder, or one Parquet file."""
    reader = (spark.readStream.schema(TRADE_MESSAGES)
              .option("maxFilesPerTrigger", files_per_trigger))
    plain = path.removeprefix("file:")
    if os.path.isfile(plain):
        folder, name = os.path.split(path)
        reader = reader.option("pathGlobFilter", name)
        return reader.parquet(folder)
    return reader.parquet(path)


def kafka_topic(spark: SparkSession, servers: str, topic: str, max_offsets: int | None = None) -> DataFrame:
    """A Kafka topic as a stream in the landed-topic layout (needs the Kafka connector)."""
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic).option("startingOffsets", "earliest"))
    if max_offsets:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets)
    raw = reader.load()
    return raw.select(F.col("offset").alias("msg_offset"), F.col("partition").alias("msg_partition"),
                      "topic", F.col("timestamp").cast("timestamp_ntz").alias("published_at"),
                      F.col("value").cast("string").alias("payload"))


def drain_to_files(stream: DataFrame, sink: str, checkpoint: str) -> None:
    """Append everything the source holds now to a Parquet sink, then stop."""
    query = (stream.writeStream.format("parquet").outputMode("append")
             .option("path", sink).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream to {sink} failed: {error}")


def read_sink(spark: SparkSession, sink: str, like: DataFrame) -> DataFrame:
    """Rows committed to a file sink, or none (with the stream's columns) if nothing was written."""
    try:
        return spark.read.schema(like.schema).parquet(sink)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], like.schema)
