"""Behaviour users rely on: single requests, raising checks, CSV loading, flags."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lifecycle_marts.model import LifecycleModel
from lifecycle_marts.operators import marts, quality
from tests.fixtures import dirty_sources


@pytest.fixture(scope="module")
def model(spark):
    return LifecycleModel(dirty_sources(spark))


def test_refunds_and_cancellations_recognise_nothing(model):
    rows = model.fct_order.where(F.col("order_status").isin("refunded", "cancelled")).collect()
    assert rows and all(r["recognized_revenue"] == 0 for r in rows)


def test_every_channel_is_kept_and_revenue_is_not_negative(model):
    perf = marts.channel_performance(model.dim, model.orders).collect()
    channels = {r["acquisition_channel"] for r in model.dim.collect() if r["acquisition_channel"] is not None}
    assert {r["acquisition_channel"] for r in perf} == channels
    assert all(r["revenue"] >= 0 for r in perf)


def test_raising_checks(spark, model):
    quality.assert_unique(model.dim, "customer_id")
    quality.assert_non_negative(model.fct_order, "amount")
    with pytest.raises(AssertionError, match="acquisition_channel"):
        quality.assert_not_null(model.dim, ("customer_id", "signup_date", "acquisition_channel"))
    with pytest.raises(AssertionError):
        quality.assert_unique(model.orders.unionByName(model.orders), "order_id")
    with pytest.raises(AssertionError):
        quality.assert_many_to_one(model.customers.unionByName(model.customers))
