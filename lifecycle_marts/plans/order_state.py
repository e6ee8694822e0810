"""Current-state order table kept by merging batches of delivered order rows.

Each merge reads the latest complete version, merges the batch with
``merge_order_state`` and writes the next version, so a failed merge never
damages the stored state.  Earlier versions stay until their owner removes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lifecycle_marts.operators.models import latest_order_versions, merge_order_state
from lifecycle_marts.workspace import latest_version, read_latest, write_version


def read_order_state(spark: SparkSession, table_dir: str) -> DataFrame:
    """The latest complete version of the current-state table."""
    return read_latest(spark, table_dir)


def upsert_orders(spark: SparkSession, table_dir: str, updates: DataFrame) -> int:
    """Merge staged order rows into the table at ``table_dir``; returns the new version."""
    if latest_version(spark, table_dir) is None:
        return write_version(latest_order_versions(updates), table_dir)
    return write_version(merge_order_state(read_order_state(spark, table_dir), updates), table_dir)
