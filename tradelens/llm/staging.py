"""Stage boundaries: a frame written to the shared folder and read back.

A staged table cuts the lineage, so a lost executor repeats the work since
the last stage only, and several readers don't compute it again.
"""

from __future__ import annotations

import os
import tempfile
import zipfile
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

import tradelens
from tradelens.session import run_folder

#: Vocabularies of public tokenizers; the folder is a parameter of every job.
TOKENIZER_DIR = os.environ.get("TOKENIZER_DIR", "")

#: Rows in a batch for Python, at most; the session's own setting counts where it is smaller.
BATCH_ROWS = 500


class StagedTables:
    """The tables that this thread stages inside a ``with`` block, so that old ones can go."""

    def __init__(self, spark: SparkSession):
        self.spark, self._folders = spark, []

    def __enter__(self) -> StagedTables:
        self._outer = _STAGED.set(self)
        return self

    def __exit__(self, *error) -> None:
        _STAGED.reset(self._outer)

    def add(self, name: str) -> str:
        """A new folder for one table."""
        self._folders.append(run_folder(self.spark, name))
        return self._folders[-1]

    def keep_newest(self) -> None:
        """Remove all tables staged in the block but the last one; frames that read them can't be used any more."""
        while len(self._folders) > 1:
            folder = self.spark._jvm.org.apache.hadoop.fs.Path(self._folders.pop(0))
            folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)


_STAGED: ContextVar[StagedTables | None] = ContextVar("staged", default=None)


def stage(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a Parquet table in a new folder of the shared storage."""
    tables = _STAGED.get() or StagedTables(df.sparkSession)
    path = f"{tables.add(name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of a data folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def prepare_workers() -> None:
    """Make the session ready for Python functions over texts; to be called before one is made.

    The functions refer to the library's modules, which are sent to the
    executors once per application, as they need not have it installed. Texts
    go to Python in small batches, because a batch of Spark's usual size can
    hold gigabytes.
    """
    spark = SparkSession.active()
    if int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")) > BATCH_ROWS:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    context = spark.sparkContext
    if context.applicationId in _SHIPPED:
        return
    root = Path(tradelens.__file__).parent
    path = os.path.join(tempfile.mkdtemp(prefix="tradelens-code-"), "tradelens.zip")
    with zipfile.ZipFile(path, "w") as archive:
        for source in sorted(root.rglob("*.py")):
            archive.write(source, source.relative_to(root.parent))
    context.addPyFile(path)
    _SHIPPED.add(context.applicationId)


_SHIPPED: set[str] = set()
