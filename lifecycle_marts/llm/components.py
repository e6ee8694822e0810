"""Connected components of a graph whose links lie in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifecycle_marts.workspace import checkpoint_root


def _towards_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest node among them and itself.

    ``links`` has each link once, from the larger node ``a`` to the smaller ``b``.
    ``larger_only``: move the larger neighbours; else the smaller ones and the node.
    """
    if larger_only:
        seen = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = seen.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        moved = links.join(least.withColumnRenamed("a", "b"), "b").select("a", F.col("least").alias("b"))
    else:
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b"))
        )
    return moved.where("a != b").distinct()


def component_roots(links: DataFrame) -> DataFrame:
    """node and root, the smallest node of its component, for every node in ``links`` (a, b: long) but the roots.

    Alternately moves larger and smaller neighbours to the smallest one until
    each component is a star; the number of rounds grows with the logarithm of
    its size.  Smallest neighbours are found by aggregation, so no node's links
    are gathered in one place.  Links with a null end count for nothing.
    """
    checkpoint_root(links.sparkSession)
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
        links = _towards_smallest(_towards_smallest(links, True), False).checkpoint()
