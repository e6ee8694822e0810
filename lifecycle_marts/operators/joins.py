"""Joins whose small side is broadcast only after its size is checked.

The small side is checkpointed (a reliable copy under the checkpoint
directory, which also stops it from being recomputed) and its bytes are added
up.  Within the limit it is broadcast, so the large side is filtered where it
lies and a key holding a large share of its rows is never shuffled to one task;
beyond the limit the join falls back to a shuffle join, in which adaptive
execution splits skewed partitions.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifecycle_marts.workspace import checkpoint_root

# Largest small side broadcast, in bytes of its values.
BROADCAST_BYTE_LIMIT = 32 * 1024 * 1024
_BYTES_PER_VALUE = 8


def materialise(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint ``df`` reliably and return it with its size: the values as text, and a little for each."""
    checkpoint_root(df.sparkSession)
    stored = df.checkpoint(eager=True)
    texts = [F.coalesce(F.octet_length(stored[c].cast("string")), F.lit(0)) + _BYTES_PER_VALUE for c in stored.columns]
    return stored, stored.agg(F.sum(reduce(add, texts).cast("long"))).first()[0] or 0


def checked_join(
    large: DataFrame, small: DataFrame, on, how: str = "inner", limit: int = BROADCAST_BYTE_LIMIT
) -> DataFrame:
    """``large.join(small, on, how)``, broadcasting ``small`` when its values take at most ``limit`` bytes."""
    stored, size = materialise(small)
    return large.join(F.broadcast(stored) if size <= limit else stored, on, how)


def rows_with_unknown_keys(rows: DataFrame, known: DataFrame, key: str, limit: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """Rows of ``rows`` whose ``key`` is null or absent from ``known[key]``.

    Equivalent to a left anti join, but only the distinct keys of ``rows`` are
    shuffled against ``known``; the (usually few) unknown keys, null among them,
    are then broadcast back to filter the rows in place.
    """
    unknown = rows.select(key).distinct().join(known.select(key), key, "left_anti")
    same = F.col(key).eqNullSafe(F.col("_unknown"))
    return checked_join(rows, unknown.withColumnRenamed(key, "_unknown"), same, "left_semi", limit)
