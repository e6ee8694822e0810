"""Stored summaries of all loads, so that a new load can be compared without reading old ones."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifecycle_marts.functions.measures import utc_date
from lifecycle_marts.operators.monitoring import load_summaries
from lifecycle_marts.workspace import checkpoint_root, latest_version, write_version


def summarise_new_loads(spark: SparkSession, staged: dict[str, DataFrame], folder: str) -> DataFrame:
    """Summaries of all loads, those in ``folder`` and those of later months, which are added there.

    A month's load should be complete when it is first summarised: rows that land in
    it afterwards are not seen.
    """
    checkpoint_root(spark)
    if latest_version(spark, folder) is not None:
        last = spark.read.parquet(folder).agg(F.last_day(F.to_date(F.max("load_month"), "yyyy-MM"))).first()[0]
        after = F.lit(last.isoformat()).cast("date")
        staged = {table: rows.where(utc_date(F.col("ingested_at")) > after) for table, rows in staged.items()}
    new = load_summaries(staged).checkpoint()
    if latest_version(spark, folder) is None or not new.isEmpty():
        write_version(new, folder)
    return spark.read.parquet(folder).drop("version")
