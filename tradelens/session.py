"""Session settings and the shared working folder.

Jobs write stream sinks, checkpoints, staged tables and the embedded database
under the folder the cluster names in ``spark.checkpoint.dir``. On a cluster
that folder must be shared storage; only a local session may fall back to a
fresh temporary folder when the setting is absent.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that suit the workload at any scale: adaptive execution with skew
# splitting (one account holds a tenth of all trades), UTC dates, no web UI.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", app_name: str = "tradelens",
                  shuffle_partitions: int | None = None, conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the workload's recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local session without the setting gets a fresh temporary folder, which
    is also registered as the checkpoint folder. A cluster session without it
    is an error: a machine-local folder would not survive a lost executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running these jobs")
    root = tempfile.mkdtemp(prefix="tradelens-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def _made(path: str) -> str:
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared root."""
    return _made(f"{shared_root(spark)}/tradelens/{job}/{uuid.uuid4().hex}")


def output_place(spark: SparkSession) -> str:
    """Folder for published tables: the setting ``spark.tradelens.output.dir``, else a new folder."""
    return spark.conf.get("spark.tradelens.output.dir", None) or run_folder(spark, "reports")


def lasting_folder(spark: SparkSession, job: str) -> str:
    """Where ``job`` keeps what its next run goes on from, such as a stream's checkpoint.

    It lies beside the published tables. Without ``spark.tradelens.output.dir``
    each run gets a new folder and starts afresh.
    """
    place = spark.conf.get("spark.tradelens.output.dir", None)
    return _made(f"{place.rstrip('/')}/jobs/{job}") if place else run_folder(spark, job)


def local_path(path: str) -> str:
    """Path without a ``file:`` scheme, for libraries that need a plain path."""
    return path.removeprefix("file:")
