"""Incremental load: append rows dated after each dataset's last successful boundary.

Each dataset's selected rows are written to their own partition of the staged
target table, named after the boundary they were selected from
(``load_after=<date>`` or ``load_after=full``), of which only the latest
complete version counts.  A run stopped after its append but before its log
entry leaves the old boundary in the log, and the restart selects the same rows
into a new version of the same partition: nothing is appended twice.  The run log gets a ``succeeded`` row
only after the append committed.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lifecycle_marts.functions.vocabulary import DATE_COLUMNS
from lifecycle_marts.operators.incremental import incremental_filter, last_successful_runs
from lifecycle_marts.workspace import find_paths, latest_version, table_exists, write_version

RUN_LOG_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType(), False),
        T.StructField("dataset", T.StringType(), False),
        T.StructField("boundary_date", T.StringType(), False),
        T.StructField("status", T.StringType(), False),
        T.StructField("started_at", T.TimestampType(), False),
        T.StructField("finished_at", T.TimestampType(), True),
    ]
)

SUMMARY_SCHEMA = "dataset string, previous_boundary date, rows_loaded bigint, new_boundary date"


def read_run_log(spark: SparkSession, target_dir: str, seed_log: DataFrame | None = None) -> DataFrame:
    """The run log: ``seed_log`` (earlier runs) plus the runs this job recorded under ``target_dir``."""
    log = seed_log.select(*RUN_LOG_SCHEMA.fieldNames()) if seed_log is not None else spark.createDataFrame([], RUN_LOG_SCHEMA)
    own = f"{target_dir}/_load_runs"
    if table_exists(spark, own):
        log = log.unionByName(spark.read.parquet(own).select(*RUN_LOG_SCHEMA.fieldNames()))
    return log


def run_incremental_load(
    spark: SparkSession,
    staged: dict[str, DataFrame],
    target_dir: str,
    seed_log: DataFrame | None = None,
) -> DataFrame:
    """Append each dataset's new rows to ``<target_dir>/<dataset>`` and record the new boundaries.

    ``staged`` maps dataset name (customers, orders, marketing_events) to its
    staged rows.  Returns one row per dataset: ``dataset, previous_boundary,
    rows_loaded, new_boundary``.
    """
    log = read_run_log(spark, target_dir, seed_log)
    boundaries = {r["dataset"]: r["boundary_date"] for r in last_successful_runs(log).collect()}
    summary = []
    new_runs = []
    for dataset, df in staged.items():
        previous: dt.date | None = boundaries.get(dataset)
        started = dt.datetime.now(dt.timezone.utc)
        rows, new_boundary = append_increment(spark, df, dataset, previous, target_dir)
        summary.append((dataset, previous, rows, new_boundary))
        if new_boundary is not None:
            run_id = time.time_ns() // 1000
            new_runs.append(
                (run_id, dataset, new_boundary.isoformat(), "succeeded", started, dt.datetime.now(dt.timezone.utc))
            )
    if new_runs:
        spark.createDataFrame(new_runs, RUN_LOG_SCHEMA).write.mode("append").parquet(f"{target_dir}/_load_runs")
    return spark.createDataFrame(summary, SUMMARY_SCHEMA)


def append_increment(
    spark: SparkSession, df: DataFrame, dataset: str, previous: dt.date | None, target_dir: str
) -> tuple[int, dt.date | None]:
    """Write the rows past ``previous`` to the dataset's partition for that boundary.

    The partition gets a new version, so repeating the step from the same
    boundary leaves one copy of each row.  Returns the rows written and
    the new boundary (the greatest date written, else ``previous``), both
    observed while writing rather than by reading the partition again.
    """
    date_col = DATE_COLUMNS[dataset]
    selected = incremental_filter(df, date_col, previous)
    batch = f"after_{previous.isoformat()}" if previous else "full"
    path = f"{target_dir}/{dataset}/load_after={batch}"
    observation = Observation()
    write_version(selected.observe(observation, F.count(F.lit(1)).alias("n"), F.max(date_col).alias("hi")), path)
    stats = observation.get
    return int(stats["n"]), stats["hi"] if stats["hi"] is not None else previous


def read_loaded(spark: SparkSession, target_dir: str, dataset: str) -> DataFrame:
    """Every row appended so far to a dataset's staged target table."""
    versions = {load: latest_version(spark, load) for load in find_paths(spark, f"{target_dir}/{dataset}/load_after=*")}
    return spark.read.parquet(*[f"{load}/version={version}" for load, version in versions.items() if version is not None])
