"""Tables that later sessions find by name in one folder.

Each run writes its tables to new folders and then records all of them at
once. Readers follow the latest record, so they see the tables of one run,
never a half-written one, and a failed run changes nothing. Earlier versions
stay until whoever owns the folder removes them.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECORDS = "published_versions"
RECORD_SCHEMA = "table_name string, version string, published_at timestamp, appended boolean"


def read_in_order(spark: SparkSession, *paths: str) -> DataFrame:
    """A table in the row order in which it was written.

    Sorted frames are written to numbered files, each in order, so a row's
    file and place in it say where it belongs.
    """
    return (spark.read.parquet(*paths)
            .select("*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row"))
            .orderBy("_file", "_row").drop("_file", "_row"))


class PublishedTables:
    """One run's access to the tables of a folder."""

    def __init__(self, spark: SparkSession, place: str):
        self.spark = spark
        self.place = place.rstrip("/")
        self._run = uuid.uuid4().hex
        self._written: dict[str, bool] = {}

    def _path(self, name: str, version: str) -> str:
        return f"{self.place}/{name}/{version}"

    def _write(self, name: str, df: DataFrame, appended: bool) -> DataFrame:
        df.write.parquet(self._path(name, self._run))
        self._written[name] = appended
        return self.spark.read.parquet(self._path(name, self._run))

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a new version of a table, seen by others after ``publish``, and read it back."""
        return self._write(name, df, appended=False)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Write rows to add to those of earlier runs, seen by others after ``publish``, and read them back."""
        return self._write(name, df, appended=True)

    def publish(self) -> None:
        """Make this run's tables the latest ones."""
        now = dt.datetime.now(dt.timezone.utc)
        rows = [(name, self._run, now, appended) for name, appended in sorted(self._written.items())]
        (self.spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1)
         .write.mode("append").parquet(f"{self.place}/{RECORDS}"))

    def paths(self) -> dict[str, list[str]]:
        """The folders that hold each published table: its latest version, or the rows of all runs."""
        try:
            records = self.spark.read.schema(RECORD_SCHEMA).parquet(f"{self.place}/{RECORDS}")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return {}
        latest = records.groupBy("table_name").agg(
            F.max_by("version", "published_at").alias("version"),
            F.sort_array(F.collect_set(F.when(F.col("appended"), F.col("version")))).alias("all_versions"))
        return {r.table_name: [self._path(r.table_name, v) for v in r.all_versions or [r.version]]
                for r in latest.collect()}

    def read(self, name: str) -> DataFrame:
        """The latest version of a table, in the order in which it was written."""
        return read_in_order(self.spark, *self.paths()[name])

    def register_views(self) -> list[str]:
        """Register every published table as a temporary view of its name, for SQL."""
        paths = self.paths()
        for name, folders in paths.items():
            self.spark.read.parquet(*folders).createOrReplaceTempView(name)
        return sorted(paths)
