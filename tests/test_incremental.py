"""Incremental filter, replayed monthly loads, the incremental load job and order state."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lifecycle_marts import jobs
from lifecycle_marts.operators.incremental import incremental_filter, replayed_increments
from lifecycle_marts.operators.models import latest_order_versions
from lifecycle_marts.plans import incremental_load, order_state
from tests.conftest import data_dir


def test_boundary_is_exclusive_and_none_loads_everything(spark):
    df = spark.createDataFrame(
        [("2025-01-01", 1), ("2025-01-02", 2), ("2025-01-03", 3)], "order_date string, order_id long"
    ).withColumn("order_date", F.to_date("order_date"))
    assert [r["order_id"] for r in incremental_filter(df, "order_date", "2025-01-02").collect()] == [3]
    full = spark.createDataFrame([("2025-01-01",), (None,)], "event_date string")
    assert incremental_filter(full, "event_date", None).count() == 2


def _month(ts: dt.datetime) -> tuple[int, int]:
    return ts.year, ts.month


def test_replayed_increments_match_a_step_by_step_replay(spark):
    staged = jobs.stage_orders(spark, data_dir("odd"))
    rows = [(r["ingested_at"], r["order_date"]) for r in staged.select("ingested_at", "order_date").collect()]
    last = max(ts for ts, _ in rows)
    months = []
    y, m = 2023, 1
    while (y, m) <= _month(last):
        months.append((y, m))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    loaded = [False] * len(rows)
    boundary = None
    expected = []
    for k, (y, m) in enumerate(months):
        end = dt.datetime(y + (m == 12), 1 if m == 12 else m + 1, 1)
        previous = boundary
        count = 0
        for i, (ts, d) in enumerate(rows):
            if loaded[i] or ts.replace(tzinfo=None) >= end:
                continue
            if k == 0 or (d is not None and (previous is None or d > previous)):
                loaded[i] = True
                count += 1
                if d is not None and (boundary is None or d > boundary):
                    boundary = d
        expected.append((f"{y:04d}-{m:02d}", previous if k else None, count, boundary))
    got = [tuple(r) for r in replayed_increments(staged).collect()]
    assert got == expected


def test_incremental_load_records_boundary_and_reruns_add_nothing(spark, scratch):
    m = jobs.load_model(spark, data_dir("odd"))
    staged = {"customers": m.customers, "orders": m.orders, "marketing_events": m.events}
    seed = spark.read.parquet(f"{data_dir('odd')}/load_runs.parquet")
    first = {r["dataset"]: r for r in incremental_load.run_incremental_load(spark, staged, scratch, seed).collect()}
    orders = first["orders"]
    expected = m.orders.where(F.col("order_date") > F.lit(orders["previous_boundary"])).count()
    assert orders["rows_loaded"] == expected
    again = {r["dataset"]: r for r in incremental_load.run_incremental_load(spark, staged, scratch, seed).collect()}
    for ds, row in again.items():
        assert row["rows_loaded"] == 0
        assert row["previous_boundary"] == first[ds]["new_boundary"] == row["new_boundary"]
    assert incremental_load.read_loaded(spark, scratch, "orders").count() == expected


def test_restart_from_old_boundary_appends_nothing_twice(spark, scratch):
    """An append that never reached the run log is repeated from the old boundary without duplicates."""
    orders = jobs.stage_orders(spark, data_dir("odd"))
    boundary = dt.date(2025, 9, 30)
    first = incremental_load.append_increment(spark, orders, "orders", boundary, scratch)
    again = incremental_load.append_increment(spark, orders, "orders", boundary, scratch)
    assert first == again
    assert incremental_load.read_loaded(spark, scratch, "orders").count() == first[0]
    assert first[0] == orders.where(F.col("order_date") > F.lit(boundary)).count()


def test_filter_reaches_the_parquet_scan(spark, scratch):
    staged = jobs.stage_orders(spark, data_dir("odd"))
    staged.write.parquet(f"{scratch}/orders")
    plan = incremental_filter(spark.read.parquet(f"{scratch}/orders"), "order_date")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(order_date), GreaterThan(order_date,2025-06-30)]" in plan


def test_order_state_merges_in_any_order(spark, scratch):
    staged = jobs.stage_orders(spark, data_dir("odd"))
    expected = sorted(map(tuple, latest_order_versions(staged).collect()))
    parts = staged.randomSplit([0.3, 0.3, 0.4], seed=7)
    for part in reversed(parts):
        order_state.upsert_orders(spark, scratch, part)
    order_state.upsert_orders(spark, scratch, parts[0])
    assert sorted(map(tuple, order_state.read_order_state(spark, scratch).collect())) == expected


def test_two_increments_equal_one_full_load(spark, scratch):
    """A full load of the early rows followed by an increment over everything loads each row once."""
    orders = jobs.stage_orders(spark, data_dir("odd"))
    early = orders.where(F.col("order_date").isNull() | (F.col("order_date") <= F.lit(dt.date(2024, 12, 31))))
    first = incremental_load.run_incremental_load(spark, {"orders": early}, scratch).first()
    assert first["previous_boundary"] is None and first["rows_loaded"] == early.count()
    second = incremental_load.run_incremental_load(spark, {"orders": orders}, scratch).first()
    assert second["previous_boundary"] == first["new_boundary"]
    loaded = incremental_load.read_loaded(spark, scratch, "orders")
    assert sorted(map(repr, loaded.collect())) == sorted(map(repr, orders.collect()))
