"""Relational store over JDBC: replace, append, read and verify tables.

Any JDBC URL works (PostgreSQL in production). Without one, a session can
use an embedded Derby database in a folder; embedded Derby is only visible
inside the process that opened it, so it suits a local session and tests,
not a cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tradelens.functions.exprs import nan_to_null
from tradelens.session import lasting_folder, local_path


def embedded_url(folder: str, name: str = "tradelens") -> str:
    """URL of an embedded Derby database kept in ``folder``."""
    return f"jdbc:derby:{local_path(folder)}/{name};create=true"


class Database:
    """A JDBC database: tables are replaced or appended by Spark's JDBC writer."""

    def __init__(self, spark: SparkSession, url: str, properties: dict | None = None,
                 batch_size: int = 10_000, write_partitions: int | None = None):
        self.spark = spark
        self.url = url
        self.properties = dict(properties or {})
        self.batch_size = batch_size
        self.write_partitions = write_partitions

    @property
    def stores_nan(self) -> bool:
        """Derby's DOUBLE has no NaN; such stores get NaN written as null."""
        return not self.url.startswith("jdbc:derby:")

    def _writer(self, df: DataFrame):
        if not self.stores_nan:
            df = df.select(*[nan_to_null(df[f"`{f.name}`"]).alias(f.name)
                             if isinstance(f.dataType, (T.DoubleType, T.FloatType)) else df[f"`{f.name}`"]
                             for f in df.schema.fields])
        if self.write_partitions:
            df = df.coalesce(self.write_partitions)
        return df.write.option("batchsize", self.batch_size)

    def replace(self, df: DataFrame, table: str) -> None:
        """Replace ``table`` with ``df`` (no index column); any error propagates."""
        self._writer(df).jdbc(self.url, table, mode="overwrite", properties=self.properties)

    def append(self, df: DataFrame, table: str) -> None:
        """Append ``df`` to ``table``, creating it if absent."""
        self._writer(df).jdbc(self.url, table, mode="append", properties=self.properties)

    def read(self, table: str, partition_column: str | None = None, lower: int | None = None,
             upper: int | None = None, partitions: int = 8) -> DataFrame:
        """Read a table, split into ranges of ``partition_column`` when given."""
        if partition_column:
            return self.spark.read.jdbc(self.url, table, column=partition_column, lowerBound=lower,
                                        upperBound=upper, numPartitions=partitions,
                                        properties=self.properties)
        return self.spark.read.jdbc(self.url, table, properties=self.properties)

    def query(self, sql: str) -> DataFrame:
        """Rows of a query run by the database itself."""
        return (self.spark.read.format("jdbc").option("url", self.url).option("query", sql)
                .options(**self.properties).load())

    def count(self, table: str) -> int:
        return self.query(f"SELECT COUNT(*) AS n FROM {table}").first()[0]


def session_database(spark: SparkSession) -> Database:
    """The database that the setting ``spark.tradelens.database.url`` names, else an embedded one that lasts."""
    url = spark.conf.get("spark.tradelens.database.url", None)
    return Database(spark, url or embedded_url(lasting_folder(spark, "database")))


def load_and_verify(db: Database, tables: dict[str, DataFrame]) -> DataFrame:
    """Replace each table in the database and count rows in the source and read back."""
    spark = db.spark
    rows = []
    for name, df in tables.items():
        source = df.count()
        db.replace(df, name)
        rows.append((name, source, db.count(name)))
    return spark.createDataFrame(rows, "table_name string, source_rows bigint, loaded_rows bigint")

