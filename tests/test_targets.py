"""Jobs that keep tables: a caller's folder, a second call that resumes, nothing left by a failed gate."""

from __future__ import annotations

import os

import pytest
from lifecycle_marts import jobs
from lifecycle_marts.workspace import TRIES, latest_version, read_latest, write_batch, write_version
from tests.conftest import data_dir
from tests.helpers import assert_same_rows


def test_second_incremental_load_starts_at_the_first_ones_boundary(spark, scratch):
    first = {r["dataset"]: r for r in jobs.incremental_load(spark, data_dir("odd"), scratch).collect()}
    second = {r["dataset"]: r for r in jobs.incremental_load(spark, data_dir("odd"), scratch).collect()}
    assert any(r["rows_loaded"] for r in first.values())
    for dataset, row in second.items():
        assert row["rows_loaded"] == 0 and row["previous_boundary"] == first[dataset]["new_boundary"]


def test_streams_and_merges_resume(spark, scratch):
    for job in (jobs.stream_ingest_orders, jobs.stream_daily_revenue, jobs.current_order_state):
        target = f"{scratch}/{job.__name__}"
        once = [tuple(r) for r in job(spark, data_dir("odd"), target).collect()]
        assert once
        assert_same_rows(job(spark, data_dir("odd"), target), once, job.__name__)


def test_half_written_version_is_passed_over(spark, scratch):
    table = f"{scratch}/table"
    assert latest_version(spark, table) is None
    assert write_version(spark.range(5), table) == 0
    spark.range(2).write.parquet(f"{table}/version=1")
    os.remove(f"{table}/version=1/_SUCCESS")
    assert read_latest(spark, table).count() == 5
    assert write_version(spark.range(7), table) == 2
    assert read_latest(spark, table).count() == 7


def test_repeated_batch_replaces_no_files(spark, scratch):
    for batch, rows in ((0, 3), (1, 4), (1, 5)):
        write_batch(spark.range(rows), scratch, batch)
    assert read_latest(spark, scratch).count() == 5 and len(os.listdir(scratch)) == 3
    assert latest_version(spark, scratch, before=TRIES) == 0
