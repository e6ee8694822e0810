"""Shared scratch space for jobs that write intermediate tables.

Jobs keep their intermediate tables, streaming checkpoints and sinks under the
cluster's ``spark.checkpoint.dir``, a location every executor can reach.  Only
a local session without that setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory; set one only for a local session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("Set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="lifecycle-marts-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the checkpoint directory for one job run."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def find_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Files and folders matching a glob ``pattern``, on any file system that Spark reads."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(status.getPath().toString() for status in found or [])


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table has been written, as a whole, at ``path``."""
    return bool(find_paths(spark, f"{path}/_SUCCESS"))


# Versioned tables: each write makes a folder ``version=<n>`` of its own, so that
# readers keep the last complete version until the next one is complete.

def _versions(spark: SparkSession, pattern: str) -> list[int]:
    return [int(path.split("version=")[-1].split("/")[0]) for path in find_paths(spark, pattern)]


def latest_version(spark: SparkSession, table_dir: str, before: float = float("inf")) -> int | None:
    """Highest complete version below ``before`` stored under ``table_dir``, or None when there is none."""
    return max((n for n in _versions(spark, f"{table_dir}/version=*/_SUCCESS") if n < before), default=None)


def read_latest(spark: SparkSession, table_dir: str) -> DataFrame:
    """The latest complete version of the table at ``table_dir``."""
    return spark.read.parquet(f"{table_dir}/version={latest_version(spark, table_dir)}")


def new_version(spark: SparkSession, table_dir: str) -> int:
    """The next version's number, past half-written ones too."""
    return max(_versions(spark, f"{table_dir}/version=*"), default=-1) + 1


def write_version(df: DataFrame, table_dir: str) -> int:
    """Write ``df`` as the next version and return its number."""
    version = new_version(df.sparkSession, table_dir)
    df.write.parquet(f"{table_dir}/version={version}")
    return version


TRIES = 1000
"""Version numbers for each batch of a stream, which may be repeated after a stop."""


def write_batch(df: DataFrame, table_dir: str, batch: int) -> int:
    """Write ``df`` as the version that a stream's ``batch`` makes; a repeated batch leaves what it wrote before and takes the next number."""
    own = range(batch * TRIES, (batch + 1) * TRIES)
    version = max((n for n in _versions(df.sparkSession, f"{table_dir}/version=*") if n in own), default=own.start - 1) + 1
    df.write.parquet(f"{table_dir}/version={version}")
    return version
