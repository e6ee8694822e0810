"""Approximate reports stay within their stated error of the exact answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lifecycle_marts import jobs
from lifecycle_marts.operators.activity import ROLLING_ACTIVE_CUSTOMERS_SQL
from tests.conftest import data_dir
from tests.helpers import sql_rows


@pytest.mark.parametrize("sample", ["odd", "sf0.01"])
def test_daily_active_within_five_percent(spark, sample):
    source = data_dir(sample)
    events = jobs.stage_marketing_events(spark, source).where("event_date IS NOT NULL AND customer_id IS NOT NULL")
    exact = {r[0]: r[1] for r in events.groupBy("event_date").agg(F.count_distinct("customer_id")).collect()}
    approx = {r[0]: r[1] for r in jobs.approx_daily_active_customers(spark, source).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


@pytest.mark.parametrize("sample", ["odd", "sf0.01"])
def test_rolling_active_within_five_percent(spark, sample):
    source = data_dir(sample)
    exact = dict(sql_rows(source, ROLLING_ACTIVE_CUSTOMERS_SQL))
    approx = {r[0]: r[1] for r in jobs.approx_rolling_active_customers(spark, source).collect()}
    assert set(approx) == set(exact)
    for day, n in exact.items():
        assert (approx[day] == 0) if n == 0 else abs(approx[day] - n) <= 0.05 * n


def test_order_value_quantiles_within_rank_error(spark):
    source = data_dir("sf0.01")
    m = jobs.load_model(spark, source)
    values = (
        m.orders.where("order_status = 'completed' AND amount IS NOT NULL")
        .join(m.dim.where("acquisition_channel IS NOT NULL"), "customer_id")
        .groupBy("acquisition_channel")
        .agg(F.sort_array(F.collect_list("amount")).alias("v"))
        .collect()
    )
    result = {r["acquisition_channel"]: r for r in jobs.approx_order_value_quantiles(spark, source).collect()}
    for row in values:
        vals = row["v"]
        got = result[row["acquisition_channel"]]
        assert got["orders"] == len(vals)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[col]
            assert v in vals
            assert sum(x <= v for x in vals) >= (q - 0.01) * len(vals)
            assert sum(x < v for x in vals) <= (q + 0.01) * len(vals)


def test_heavy_event_customers(spark):
    source = data_dir("odd")
    events = jobs.stage_marketing_events(spark, source).where("customer_id IS NOT NULL")
    total = events.count()
    counts = {r[0]: r[1] for r in events.groupBy("customer_id").count().collect()}
    got = {r["customer_id"]: r for r in jobs.approx_heavy_event_customers(spark, source).collect()}
    for customer, n in counts.items():
        if n >= 0.01 * total:
            assert customer in got
        if n < 0.009 * total:
            assert customer not in got
    for customer, row in got.items():
        assert abs(row["events"] - counts[customer]) <= 0.001 * total
        assert row["share"] == pytest.approx(row["events"] / total)
