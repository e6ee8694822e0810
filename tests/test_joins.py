"""Size-checked joins give the same rows on the broadcast and the shuffle path."""

from __future__ import annotations

from pyspark.sql import functions as F

from lifecycle_marts import jobs
from lifecycle_marts.operators.joins import checked_join, rows_with_unknown_keys
from tests.conftest import data_dir


def test_unknown_key_rows_match_anti_join_on_both_paths(spark):
    m = jobs.load_model(spark, data_dir("odd"))
    cols = m.events.columns
    expected = sorted(map(repr, m.events.join(m.dim.select("customer_id"), "customer_id", "left_anti").select(*cols).collect()))
    assert expected
    for limit in (0, 1_000_000):
        got = rows_with_unknown_keys(m.events, m.dim, "customer_id", limit=limit).select(*cols)
        assert sorted(map(repr, got.collect())) == expected


def test_checked_join_paths_agree(spark):
    m = jobs.load_model(spark, data_dir("odd"))
    small = m.dim.select("customer_id", "acquisition_channel")
    plans = []
    results = []
    for limit in (0, 1_000_000):
        joined = checked_join(m.orders, small, "customer_id", "left", limit=limit)
        plans.append(joined._jdf.queryExecution().executedPlan().toString())
        results.append(sorted(map(repr, joined.collect())))
    assert results[0] == results[1]
    assert "BroadcastExchange" in plans[1]
    assert joined.where(F.col("customer_id").isNull()).count() == m.orders.where(F.col("customer_id").isNull()).count()
