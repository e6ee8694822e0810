"""Facts stored by customer, so that joining them with their customers moves no facts.

The customers and the facts are dealt out by customer id to the same number of
buckets.  A join reads matching buckets side by side, however large both tables
are.  A customer with more rows than an average bucket would make one bucket, and so
one task of every later join, too large.  Rows of such customers lie in ordinary files
instead.  There are fewer of these customers than buckets, so that what is known about
them can be sent to every task.

The tables of a store are published together.  Each is also entered in the session's
catalog when first used, since Spark knows of buckets only there; the entry points to
the files and owns none of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifecycle_marts.publication import publish, published, table_folder
from lifecycle_marts.sources.sinks import write_table
from lifecycle_marts.workspace import checkpoint_root

KEY = "customer_id"
CUSTOMERS = "customers"


def _catalog_name(folder: str) -> str:
    return f"by_customer_{hashlib.sha256(folder.encode()).hexdigest()[:16]}"


def _write_buckets(df: DataFrame, folder: str, buckets: int) -> None:
    """Write one file for each bucket."""
    dealt = df.repartition(buckets, KEY)
    dealt.write.format("parquet").bucketBy(buckets, KEY).sortBy(KEY).option("path", folder).saveAsTable(_catalog_name(folder))


def _read_buckets(spark: SparkSession, folder: str, buckets: int) -> DataFrame:
    name = _catalog_name(folder)
    if not spark.catalog.tableExists(name):
        columns = spark.read.parquet(folder)._jdf.schema().toDDL()
        place = folder.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY ({KEY}) SORTED BY ({KEY}) INTO {buckets} BUCKETS LOCATION '{place}'"
        )
    return spark.table(name)


def heavy_customers(facts: DataFrame, buckets: int) -> DataFrame:
    """Ids, null among them, with more rows than an average bucket: fewer than ``buckets``."""
    rows = facts.groupBy(KEY).agg(F.count(F.lit(1)).alias("rows"))
    return rows.where(F.col("rows") * buckets > facts.agg(F.count(F.lit(1))).scalar()).select(F.col(KEY).alias("heavy_id"))


def store_by_customer(
    spark: SparkSession, root: str, customers: DataFrame, facts: Mapping[str, DataFrame], buckets: int | None = None
) -> CustomerStore:
    """Store ``customers`` (one row for each id) and tables of ``facts`` under ``root`` and publish them together.

    ``buckets`` is the session's number of shuffle partitions unless given.  Facts are
    read several times, so pass written tables rather than long computations.
    """
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    checkpoint_root(spark)
    folders = {CUSTOMERS: table_folder(spark, root, CUSTOMERS)}
    _write_buckets(customers, folders[CUSTOMERS], buckets)
    for name, rows in facts.items():
        heavy = heavy_customers(rows, buckets).checkpoint()
        is_heavy = F.col(KEY).eqNullSafe(F.col("heavy_id"))
        own = {part: table_folder(spark, root, part) for part in (name, f"{name}_heavy", f"{name}_heavy_ids")}
        _write_buckets(rows.join(F.broadcast(heavy), is_heavy, "left_anti"), own[name], buckets)
        write_table(rows.join(F.broadcast(heavy), is_heavy, "left_semi"), own[f"{name}_heavy"])
        write_table(heavy.coalesce(1), own[f"{name}_heavy_ids"])
        folders |= own
    publish(spark, root, folders, mark=buckets)
    return CustomerStore(spark, root)


class CustomerStore:
    """The tables last published by ``store_by_customer`` under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        current = published(spark, root)
        if current is None:
            raise LookupError(f"No tables have been published under {root}")
        self.spark, self.folders, self.buckets = spark, current.folders, current.mark

    @property
    def customers(self) -> DataFrame:
        return _read_buckets(self.spark, self.folders[CUSTOMERS], self.buckets)

    def _heavy(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.folders[f"{name}_heavy"])

    def facts(self, name: str) -> DataFrame:
        """All rows of one table of facts."""
        return _read_buckets(self.spark, self.folders[name], self.buckets).unionByName(self._heavy(name))

    def with_customers(self, name: str, customers: DataFrame) -> DataFrame:
        """Facts with the columns of their customers; those of other customers, or of none, are left out.

        ``customers`` are rows and columns of this store's ``customers``.  No fact is shuffled.
        """
        heavy_ids = self.spark.read.parquet(self.folders[f"{name}_heavy_ids"])
        few = customers.join(F.broadcast(heavy_ids), F.col(KEY) == F.col("heavy_id"), "left_semi")
        spread = _read_buckets(self.spark, self.folders[name], self.buckets).join(customers, KEY)
        return spread.unionByName(self._heavy(name).join(F.broadcast(few), KEY))
