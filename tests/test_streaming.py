"""Streams stopped and restarted end with the same tables as one batch run."""

from __future__ import annotations

import os

import pytest
from lifecycle_marts.operators import marts
from lifecycle_marts.operators.staging import stage_marketing_events, stage_orders
from lifecycle_marts.streaming import jobs as streams
from lifecycle_marts.workspace import read_latest
from tests.conftest import data_dir
from tests.helpers import assert_same_rows


def _split_into_files(spark, table: str, folder: str, parts: int = 4) -> list[str]:
    """Write the raw table as ``parts`` separate files in landing order, one folder each."""
    raw = spark.read.parquet(os.path.join(data_dir("odd"), f"{table}.parquet"))
    chunks = raw.randomSplit([1.0] * parts, seed=3)
    paths = []
    for i, chunk in enumerate(chunks):
        path = os.path.join(folder, f"part{i}")
        chunk.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _land(paths: list[str], inbox: str) -> None:
    """Move prepared files into the watched folder, as an upstream job would."""
    for path in paths:
        for name in os.listdir(path):
            if name.endswith(".parquet"):
                os.replace(os.path.join(path, name), os.path.join(inbox, f"{os.path.basename(path)}-{name}"))


def test_ingest_survives_a_restart(spark, scratch):
    parts = _split_into_files(spark, "raw_orders", f"{scratch}/prepared")
    inbox = f"{scratch}/inbox"
    os.makedirs(inbox)
    target, checkpoint = f"{scratch}/staged", f"{scratch}/checkpoint"
    _land(parts[:2], inbox)
    streams.ingest_orders_stream(spark, inbox, target, checkpoint, max_files_per_trigger=1)
    _land(parts[2:], inbox)
    streams.ingest_orders_stream(spark, inbox, target, checkpoint, max_files_per_trigger=1)
    streams.ingest_orders_stream(spark, inbox, target, checkpoint)
    raw = spark.read.parquet(os.path.join(data_dir("odd"), "raw_orders.parquet"))
    assert_same_rows(spark.read.parquet(target), [tuple(r) for r in stage_orders(raw).collect()], "ingest")


def test_daily_revenue_and_event_types_survive_a_restart(spark, scratch):
    for table, stage, aggregate, batch in (
        ("raw_orders", stage_orders, streams.daily_revenue_stream, None),
        ("raw_marketing_events", stage_marketing_events, streams.events_by_type_stream, marts.events_by_type),
    ):
        base = f"{scratch}/{table}"
        parts = _split_into_files(spark, table, f"{base}/prepared")
        inbox = f"{base}/inbox"
        os.makedirs(inbox)
        result, checkpoint = f"{base}/result", f"{base}/checkpoint"
        schema = streams.RAW_ORDERS_SCHEMA if table == "raw_orders" else streams.RAW_EVENTS_SCHEMA
        _land(parts[:1], inbox)
        streams.publish_aggregate(aggregate(stage(streams.read_raw_stream(spark, inbox, schema, 1))), result, checkpoint)
        _land(parts[1:], inbox)
        streams.publish_aggregate(aggregate(stage(streams.read_raw_stream(spark, inbox, schema, 1))), result, checkpoint)
        staged = stage(spark.read.parquet(os.path.join(data_dir("odd"), f"{table}.parquet")))
        if batch is None:
            from pyspark.sql import functions as F

            done = staged.where((F.col("order_status") == "completed") & F.col("order_date").isNotNull())
            expected = done.groupBy("order_date").agg(
                F.count_distinct("order_id"), F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(28,2)")
            )
        else:
            expected = batch(staged)
        assert_same_rows(read_latest(spark, result), [tuple(r) for r in expected.collect()], table)


def test_daily_activations_survive_a_restart(spark, scratch):
    from pyspark.sql import functions as F

    table = "raw_marketing_events"
    parts = _split_into_files(spark, table, f"{scratch}/prepared", parts=3)
    inbox = f"{scratch}/inbox"
    os.makedirs(inbox)
    result, checkpoint = f"{scratch}/result", f"{scratch}/checkpoint"
    for batch in (parts[:1], parts[1:2], parts[2:]):
        _land(batch, inbox)
        stream = streams.read_raw_stream(spark, inbox, streams.RAW_EVENTS_SCHEMA, 1)
        streams.publish_aggregate(streams.daily_activations_stream(stage_marketing_events(stream)), result, checkpoint)
    staged = stage_marketing_events(spark.read.parquet(os.path.join(data_dir("odd"), f"{table}.parquet")))
    acts = staged.where((F.col("event_type") == "activation") & F.col("event_date").isNotNull())
    expected = acts.groupBy("event_date").agg(F.count_distinct("customer_id"), F.count(F.lit(1)))
    assert_same_rows(read_latest(spark, result), [tuple(r) for r in expected.collect()], "activations")
