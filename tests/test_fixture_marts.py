"""Exact outputs on the small dirty sample, worked out by hand."""

from __future__ import annotations

from decimal import Decimal

import pytest

from lifecycle_marts.model import LifecycleModel
from lifecycle_marts.operators import activity, marts, quality
from tests.fixtures import d, dirty_sources


@pytest.fixture(scope="module")
def model(spark):
    return LifecycleModel(dirty_sources(spark))


def test_daily_growth_fills_every_day(model):
    rows = [tuple(r) for r in marts.daily_growth(model.dim, model.orders, model.events).collect()]
    assert rows == [
        (d("2025-01-30"), 2, 0, 1, Decimal("10.00"), 0.0, 10.0),
        (d("2025-01-31"), 0, 0, 0, Decimal("0.00"), None, None),
        (d("2025-02-01"), 2, 1, 1, Decimal("30.00"), 0.5, 30.0),
        (d("2025-02-02"), 0, 0, 0, Decimal("0.00"), None, None),
        (d("2025-02-03"), 1, 2, 0, Decimal("0.00"), 2.0, None),
        (d("2025-02-04"), 0, 1, 2, Decimal("12.00"), None, 6.0),
        (d("2025-02-05"), 0, 0, 1, Decimal("0.00"), None, 0.0),
    ]


def test_daily_growth_observed_uses_sql_null_rules(model):
    rows = {r["date"]: r for r in marts.daily_growth_observed(model.dim, model.orders, model.events).collect()}
    assert sorted(rows) == [d("2025-01-30"), d("2025-02-01"), d("2025-02-03"), d("2025-02-04"), d("2025-02-05")]
    assert rows[d("2025-01-30")]["activation_rate"] is None
    assert rows[d("2025-02-05")]["average_order_value"] is None
    assert rows[d("2025-02-03")]["activation_rate"] == 2.0


def test_rolling_active_customers_three_days(model):
    rows = [r["active_customers"] for r in activity.rolling_active_customers(model.orders, n=3).collect()]
    assert rows == [1, 1, 1, 1, 1, 2, 3]


def test_dimension_flags_and_fact_revenue(model):
    pro = {r["customer_id"]: r["is_pro"] for r in model.dim.collect()}
    assert pro == {"A": True, "B": False, "C": False, "D": True, "E": False}
    revenue = {r["order_id"]: r["recognized_revenue"] for r in model.fct_order.collect()}
    assert [revenue[str(i)] for i in range(1, 8)] == [
        Decimal("10.00"), Decimal("30.00"), Decimal("0.00"), Decimal("7.00"), Decimal("5.00"), None, Decimal("0.00")
    ]


def test_channel_performance(model):
    rows = [tuple(r) for r in marts.channel_performance(model.dim, model.orders).collect()]
    assert rows[0] == ("organic", 2, 3, Decimal("40.00"), 2, 1.0, 20.0)
    assert [r[0] for r in rows[1:]] == ["paid_social", "referral"]
    assert all(r[1] == 1 and r[2] == 0 and r[3] == 0 for r in rows[1:])


def test_repeat_purchase(model):
    behavior = marts.customer_purchase_behavior(model.dim, model.orders)
    rows = [tuple(r) for r in marts.repeat_purchase(behavior).collect()]
    assert rows[0] == ("2025-01", 2, 1, 1, 0.5, 1.0)
    assert rows[1][:4] == ("2025-02", 3, 2, 0) and rows[1][4] == pytest.approx(2 / 3) and rows[1][5] == 0.0


def test_unknown_customers_are_orphans(model):
    rows = {(r["table_name"], r["row_id"]) for r in quality.check_references(model.dim, model.orders, model.events).collect()}
    assert rows == {("stage_orders", "5"), ("stage_marketing_events", "5")}


def test_gate_passes_on_clean_sample(model):
    gate = quality.quality_gate(model.raw, model.customers, model.dim, model.fct_order, model.fct_event).collect()
    assert len(gate) == 10 and all(r["passed"] for r in gate)


def test_dimension_is_stable_under_repartitioning(spark):
    # made-up repeated customer ids for the test
    customers = [
        ("X", "2025-03-02", "organic", "US", "pro"),
        ("X", "2025-03-01", "referral", "US", "starter"),
        ("X", "2025-03-01", "organic", "US", "team"),
        ("X", None, "affiliate", "US", "pro"),
        ("Y", None, None, None, None),
        ("Y", None, "organic", None, None),
    ]
    model = LifecycleModel(dirty_sources(spark, customers=customers))
    expected = {r["customer_id"]: tuple(r) for r in model.dim.collect()}
    assert expected["X"][1:5] == (d("2025-03-01"), "organic", "US", "team")
    assert expected["Y"][2] == "organic"
    for n in (1, 3, 7):
        shuffled = LifecycleModel(dirty_sources(spark, customers=customers))
        staged = shuffled.customers.repartition(n)
        from lifecycle_marts.operators.models import dim_customer

        assert {r["customer_id"]: tuple(r) for r in dim_customer(staged).collect()} == expected


def test_survivor_can_follow_a_caller_order(spark):
    from pyspark.sql import functions as F

    from lifecycle_marts.operators.models import dim_customer

    # made-up repeated customer with a captured landing position
    customers = [("X", "2025-03-02", "organic", "US", "pro"), ("X", "2025-03-01", "referral", "US", "starter")]
    staged = LifecycleModel(dirty_sources(spark, customers=customers)).customers
    landed = staged.withColumn("position", F.when(F.col("plan") == "pro", 1).otherwise(2))
    assert dim_customer(landed, order_by=("position",)).first()["plan"] == "pro"
    assert dim_customer(landed).first()["plan"] == "starter"


def _rows(table):
    return [tuple(r) for r in table.collect()]


def test_months_and_weeks(model):
    assert _rows(marts.monthly_growth(model.dim, model.orders, model.events)) == [
        ("2025-01", 2, 0, 1, Decimal("10.00"), 10.0),
        ("2025-02", 3, 4, 4, Decimal("42.00"), 10.5),
    ]
    assert _rows(marts.weekly_growth(model.dim, model.orders, model.events)) == [
        (d("2025-01-27"), 4, 1, 2, Decimal("40.00"), 20.0),
        (d("2025-02-03"), 1, 3, 3, Decimal("12.00"), 4.0),
    ]


def test_silent_months_and_weeks_are_filled_with_zeros(spark):
    customers = [("A", "2024-12-31", "organic", "us", None), ("B", "2025-03-01", "organic", "us", None)]
    m = LifecycleModel(dirty_sources(spark, customers, orders=[], events=[]))
    months = _rows(marts.monthly_growth(m.dim, m.orders, m.events))
    assert [r[:2] for r in months] == [("2024-12", 1), ("2025-01", 0), ("2025-02", 0), ("2025-03", 1)]
    weeks = _rows(marts.weekly_growth(m.dim, m.orders, m.events))
    assert (weeks[0][0], weeks[-1][0], len(weeks)) == (d("2024-12-30"), d("2025-02-24"), 9)


def test_days_by_channel(model):
    assert _rows(marts.daily_growth_by_channel(model.dim, model.orders, model.events)) == [
        (d("2025-01-30"), "organic", 1, 0, 1, Decimal("10.00")),
        (d("2025-01-30"), "referral", 1, 0, 0, Decimal("0.00")),
        (d("2025-02-01"), "organic", 1, 0, 1, Decimal("30.00")),
        (d("2025-02-03"), "organic", 0, 1, 0, Decimal("0.00")),
        (d("2025-02-03"), "paid_social", 1, 0, 0, Decimal("0.00")),
        (d("2025-02-03"), "referral", 0, 1, 0, Decimal("0.00")),
        (d("2025-02-05"), "organic", 0, 0, 1, Decimal("0.00")),
    ]


def test_cohorts(model):
    retention = _rows(marts.cohort_retention_curve(model.dim, model.orders))
    assert [r[:4] for r in retention] == [("2025-01", 0, 2, 1), ("2025-01", 1, 2, 1), ("2025-02", 0, 3, 2)]
    assert [r[4] for r in retention] == pytest.approx([0.5, 0.5, 2 / 3])
    assert _rows(marts.channel_month_cohorts(model.dim, model.orders)) == [
        ("organic", "2025-01", 1, 1, 1, 1.0, 1.0),
        ("organic", "2025-02", 1, 1, 0, 1.0, 0.0),
        ("paid_social", "2025-02", 1, 0, 0, 0.0, None),
        ("referral", "2025-01", 1, 0, 0, 0.0, None),
    ]


def test_channel_and_status_reports(model):
    assert _rows(marts.pro_share_by_channel(model.dim)) == [
        ("organic", 2, 1, 0.5), ("paid_social", 1, 0, 0.0), ("referral", 1, 0, 0.0)
    ]
    assert set(_rows(marts.orders_by_status(model.orders))) == {
        ("completed", 5, 5, Decimal("52.00"), 1), ("refunded", 1, 1, Decimal("50.00"), 0), (None, 1, 1, Decimal("9.00"), 0)
    }
    assert _rows(marts.activation_latency(model.dim, model.events)) == [("organic", 1, 1, 1, 4), ("referral", 1, 1, 1, 4)]
    assert set(_rows(marts.event_channel_mismatch(model.dim, model.events))) == {
        ("organic", "organic", 2, True), ("organic", "referral", 1, False), ("referral", "referral", 1, True), (None, None, 1, False)
    }


def test_customer_reports(model):
    profiles = {r[0]: r[1:] for r in _rows(marts.customer_summary(model.dim, model.orders, model.events))}
    assert profiles["A"] == (
        "organic", "pro", d("2025-01-30"), 2, 2, Decimal("40.00"), d("2025-01-30"), d("2025-02-01"), True, 3, d("2025-02-03")
    )
    assert profiles["B"][3:] == (2, 0, Decimal("0.00"), None, None, True, 1, d("2025-02-03"))
    assert profiles["E"][3:] == (0, 0, Decimal("0.00"), None, None, False, 0, None)
    assert _rows(marts.top_customers_by_revenue(model.dim, model.orders)) == [
        (1, "A", "organic", Decimal("40.00"), 2), (2, "D", None, Decimal("7.00"), 1)
    ]
    unexplained = _rows(marts.signup_event_reconciliation(model.dim, model.events))
    assert sorted(r[0] for r in unexplained) == ["B", "C", "D", "E"] and all(r[2:] == (None, 0) for r in unexplained)
