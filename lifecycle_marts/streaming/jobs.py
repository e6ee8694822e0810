"""Streaming ingestion and streaming aggregates over arriving raw files.

Sources are file streams of Parquet or CSV exports.  Progress lives in a checkpoint
directory, so a stopped job restarts from its last committed batch:

* ingestion appends staged rows through the file sink, whose commit log makes
  each batch visible exactly once;
* aggregates add each batch to the totals stored before and publish the result, one
  row for each group, as a new version, so readers always find a whole one.

Late rows still update their own day, however late they are.  To count keys such as
customers only once in their group, the pairs of group and key seen so far are kept
in files, sorted by group.  A batch adds its new pairs and reads only those of the
groups that it may touch.  Nothing is kept in the memory of the executors.
"""

from __future__ import annotations

import os
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lifecycle_marts.functions.vocabulary import ACTIVATION, COMPLETED, MONEY_SUM, REQUIRED_COLUMNS
from lifecycle_marts.operators.models import MODEL_TABLES_SQL
from lifecycle_marts.operators.staging import stage_marketing_events, stage_orders
from lifecycle_marts.sources.tables import CSV_READ_OPTIONS, SourceSchemaError, read_csv_source
from lifecycle_marts.workspace import TRIES, find_paths, latest_version, write_batch

RAW_CUSTOMERS_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in REQUIRED_COLUMNS["customers"]])
RAW_ORDERS_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("order_date", T.StringType()),
        T.StructField("order_status", T.StringType()),
        T.StructField("amount", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)
RAW_EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("event_date", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)


# Files per micro-batch unless the caller says otherwise: bounds the size of a
# batch (and of a replay after a restart) when a large backlog lands at once.
DEFAULT_FILES_PER_TRIGGER = 1000


def read_raw_stream(
    spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A file stream of Parquet or, where ``path`` ends in ``.csv``, headed CSV files at ``path`` (a directory, or one file of a directory)."""
    reader = spark.readStream.option("maxFilesPerTrigger", max_files_per_trigger or DEFAULT_FILES_PER_TRIGGER)
    is_csv = path.endswith(".csv")
    if is_csv:
        # Columns go by the header of the files, all of which must have the same one.
        header = read_csv_source(spark, path, multi_line=True).columns
        reader = reader.schema(T.StructType([T.StructField(c, T.StringType()) for c in header]))
        reader = reader.options(**CSV_READ_OPTIONS, multiLine=True, enforceSchema=False)
    else:
        reader = reader.schema(schema)
    if path.endswith((".parquet", ".csv")) and not find_paths(spark, f"{path}/*"):
        # A single file: watch it through an exact-match glob in its folder.
        folder, name = os.path.split(path)
        reader = reader.option("basePath", folder)
        path = os.path.join(folder, "{" + name + "}")
    if not is_csv:
        return reader.parquet(path)
    stream = reader.csv(path)
    missing = sorted({field.name for field in schema} - set(stream.columns))
    if missing:
        raise SourceSchemaError(f"{path} is missing required columns: {', '.join(missing)}")
    return stream.select(*[F.col(field.name).cast(field.dataType) for field in schema])


def run_stream(query_writer, available_now: bool = True, timeout_s: float | None = None):
    """Start a streaming query; with ``available_now``, wait until it has taken in all files that are there."""
    writer = query_writer.trigger(availableNow=True) if available_now else query_writer
    query = writer.start()
    if available_now:
        query.awaitTermination(timeout_s)
    return query


def ingest_stream(
    stream: DataFrame, stage, target_path: str, checkpoint: str, available_now: bool = True, timeout_s=None
):
    """Stage each batch of ``stream`` and append it to the Parquet table at ``target_path``."""
    writer = stage(stream).writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    return run_stream(writer.option("path", target_path), available_now, timeout_s)


def ingest_orders_stream(spark, source_path, target_path, checkpoint, max_files_per_trigger=None, **kw):
    """Stream raw order files at ``source_path`` into a staged orders table at ``target_path``."""
    stream = read_raw_stream(spark, source_path, RAW_ORDERS_SCHEMA, max_files_per_trigger)
    return ingest_stream(stream, stage_orders, target_path, checkpoint, **kw)


def ingest_events_stream(spark, source_path, target_path, checkpoint, max_files_per_trigger=None, **kw):
    """Stream raw event files at ``source_path`` into a staged events table at ``target_path``."""
    stream = read_raw_stream(spark, source_path, RAW_EVENTS_SCHEMA, max_files_per_trigger)
    return ingest_stream(stream, stage_marketing_events, target_path, checkpoint, **kw)


class Totals(NamedTuple):
    """What a stream adds up for each ``group``."""

    rows: DataFrame
    group: str
    key: str
    measures: dict[str, tuple[Column, str] | None]
    """Names of the results: a column to add up and the sum's type, or None for the number of different keys."""


def daily_revenue_stream(staged_orders: DataFrame) -> Totals:
    """Per order day: distinct completed orders and their amount total."""
    rows = staged_orders.where((F.col("order_status") == F.lit(COMPLETED)) & F.col("order_date").isNotNull())
    return Totals(rows, "order_date", "order_id", {"completed_orders": None, "gross_revenue": (F.col("amount"), MONEY_SUM)})


def daily_activations_stream(staged_events: DataFrame) -> Totals:
    """Per event day: distinct activated customers and activation rows."""
    rows = staged_events.where((F.col("event_type") == F.lit(ACTIVATION)) & F.col("event_date").isNotNull())
    return Totals(rows, "event_date", "customer_id", {"activated_customers": None, "activation_events": (F.lit(1), "bigint")})


def events_by_type_stream(staged_events: DataFrame) -> Totals:
    """Per event type: event rows and distinct customers."""
    return Totals(staged_events, "event_type", "customer_id", {"events": (F.lit(1), "bigint"), "customers": None})


def _add_batch(totals: Totals, batch: DataFrame, batch_id: int, result_path: str, pairs_path: str) -> None:
    """Write the totals after the batch as a new version; doing so again gives the same totals."""
    spark, group = batch.sparkSession, F.col(totals.group)
    types = {name: sum_of[1] if sum_of else "bigint" for name, sum_of in totals.measures.items()}
    # Once for every pair of group and key, from the only time that the batch is read.
    sums = [F.sum(sum_of[0]).cast(sum_of[1]).alias(name) for name, sum_of in totals.measures.items() if sum_of]
    pairs = batch.groupBy(totals.group, totals.key).agg(*sums).persist()
    new = pairs.where(F.col(totals.key).isNotNull()).select(totals.group, totals.key)
    known = latest_version(spark, pairs_path, batch_id * TRIES)
    if known is not None:
        # Files are sorted by group, so that only the groups between the batch's first and last one are read.
        first, last = pairs.agg(F.min(totals.group), F.max(totals.group)).first()
        seen = spark.read.parquet(pairs_path).where((F.col("version") <= known) & (group.isNull() | group.between(F.lit(first), F.lit(last))))
        seen = seen.select(group.alias("seen_group"), F.col(totals.key).alias("seen_key"))
        same = F.col("seen_group").eqNullSafe(group) & (F.col("seen_key") == F.col(totals.key))
        new = new.join(seen, same, "left_anti")
    added = write_batch(new.sortWithinPartitions(totals.group), pairs_path, batch_id)

    new = spark.read.schema(new.schema).parquet(f"{pairs_path}/version={added}")
    count = next(name for name, sum_of in totals.measures.items() if not sum_of)
    parts = [pairs.drop(totals.key), new.select(totals.group, F.lit(1).alias(count))]
    earlier = latest_version(spark, result_path, batch_id * TRIES)
    if earlier is not None:
        parts.append(spark.read.parquet(f"{result_path}/version={earlier}"))
    whole = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).groupBy(totals.group)
    whole = whole.agg(*[F.coalesce(F.sum(name).cast(kind), F.lit(0).cast(kind)).alias(name) for name, kind in types.items()])
    write_batch(whole, result_path, batch_id)
    pairs.unpersist()


def publish_aggregate(totals: Totals, result_path: str, checkpoint: str, available_now: bool = True, timeout_s=None):
    """Keep the totals of a stream as the latest version of the table at ``result_path``.

    Next to it, under ``<result_path>-seen``, lie the keys already counted in each group.
    """
    writer = totals.rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, batch_id: _add_batch(totals, batch, batch_id, result_path, f"{result_path}-seen")
    )
    return run_stream(writer, available_now, timeout_s)


# Reference SQL (DuckDB): the batch aggregates a finished stream must equal.

STREAM_DAILY_REVENUE_SQL = f"""WITH {MODEL_TABLES_SQL}
SELECT order_date, count(DISTINCT order_id) AS completed_orders, coalesce(sum(amount), 0) AS gross_revenue
FROM stg_orders WHERE order_status = 'completed' AND order_date IS NOT NULL GROUP BY 1"""

STREAM_DAILY_ACTIVATIONS_SQL = f"""WITH {MODEL_TABLES_SQL}
SELECT event_date, count(DISTINCT customer_id) AS activated_customers, count(*) AS activation_events
FROM stg_events WHERE event_type = 'activation' AND event_date IS NOT NULL GROUP BY 1"""
