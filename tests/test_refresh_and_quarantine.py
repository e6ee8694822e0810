"""Mart refresh, build with a quarantine, and repurchase scores on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest

from lifecycle_marts import jobs
from lifecycle_marts.model import LifecycleModel
from lifecycle_marts.operators import marts, repurchase
from lifecycle_marts.plans import growth_refresh
from lifecycle_marts.plans.quarantine_build import SettledModel, quarantine_build, settle_deliveries
from lifecycle_marts.sources.tables import SourceSet
from lifecycle_marts.workspace import latest_version, read_latest
from tests.conftest import data_dir
from tests.fixtures import CUSTOMER_SCHEMA, EVENT_SCHEMA, ORDER_SCHEMA
from tests.helpers import assert_same_rows


def _at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def _model(spark, customers, orders, events=()) -> LifecycleModel:
    return LifecycleModel(SourceSet(
        spark.createDataFrame(customers, CUSTOMER_SCHEMA),
        spark.createDataFrame(orders, ORDER_SCHEMA),
        spark.createDataFrame(list(events), EVENT_SCHEMA),
    ))


CUSTOMERS = [("A", "2025-01-01", "organic", "us", "pro"), ("B", "2025-01-02", "referral", "us", "pro")]
ORDERS = [
    ("1", "A", "2025-01-02", "completed", "10", _at("2025-01-02")),
    ("1", "A", "2025-01-02", "completed", "10", _at("2025-01-09")),  # delivered again after the cutoff
    ("2", "B", "2025-01-03", "pending", "5", _at("2025-01-03")),
    ("3", "B", "2025-01-06", "completed", "7", _at("2025-01-08")),
    ("4", "B", None, "completed", "99", _at("2025-01-08")),
]


def test_refresh_returns_changed_days_and_leaves_a_full_mart(spark, scratch):
    m, cutoff = _model(spark, CUSTOMERS, ORDERS), _at("2025-01-05")
    growth_refresh.store_daily_growth(scratch, m.dim, m.orders, m.events, cutoff)
    assert read_latest(spark, scratch).count() == 3
    refresh = lambda: growth_refresh.refresh_daily_growth(spark, scratch, m.dim, m.orders, m.events, cutoff).collect()
    rows = {r["date"].day: (r["completed_orders"], r["gross_revenue"], r["revenue_change"]) for r in refresh()}
    money = lambda value: Decimal(value).quantize(Decimal("0.01"))
    # The 4th and 5th join the mart as days without activity.
    assert rows == {2: (1, money(20), money(10)), 4: (0, money(0), money(0)), 5: (0, money(0), money(0)), 6: (1, money(7), money(7))}
    assert_same_rows(read_latest(spark, scratch), [tuple(r) for r in marts.daily_growth(m.dim, m.orders, m.events).collect()])
    version = latest_version(spark, scratch)
    assert refresh() == [] and latest_version(spark, scratch) == version


def test_several_refreshes_give_the_same_mart(spark, scratch):
    m = jobs.load_model(spark, data_dir("odd"))
    first, second = _at("2025-06-01"), _at("2025-10-01")
    growth_refresh.store_daily_growth(scratch, m.dim, m.orders, m.events, first)
    early = [t.where(f"ingested_at < timestamp_seconds({second.timestamp()})") for t in (m.orders, m.events)]
    growth_refresh.refresh_daily_growth(spark, scratch, m.dim.where("signup_date < '2025-10-01'"), *early, first)
    growth_refresh.refresh_daily_growth(spark, scratch, m.dim, m.orders, m.events, second)
    assert_same_rows(read_latest(spark, scratch), [tuple(r) for r in marts.daily_growth(m.dim, m.orders, m.events).collect()])


def test_settled_customers_are_not_grouped_again(spark):
    settled = SettledModel(settle_deliveries(_model(spark, [*CUSTOMERS, CUSTOMERS[0]], ORDERS).raw))
    expected = LifecycleModel(settled.raw).dim
    assert_same_rows(settled.dim, [tuple(r) for r in expected.collect()])
    groupings = [m.dim._jdf.queryExecution().optimizedPlan().toString().count("Aggregate") for m in (settled, LifecycleModel(settled.raw))]
    assert groupings == [1, 2]


def test_scores_use_only_what_was_known(spark):
    day = dt.date(2025, 9, 30)
    orders = []
    for n in range(60):
        who = f"c{n}"
        orders.append((f"{n}a", who, "2025-06-20" if n % 3 else "2024-01-05", "completed", "1", _at("2025-06-21")))
        if n % 3 == 1:
            orders.append((f"{n}b", who, "2025-08-01", "completed", "1", _at("2025-08-01")))
    known = [*orders, ("x", "c1", "2025-08-02", "completed", "1", _at("2025-09-30T23:59:59"))]
    later = [*known, ("y", "c0", "2025-09-30", "completed", "1", _at("2025-10-01")), ("z", "c0", "2025-12-29", "completed", "1", _at("2026-02-01")),
             ("w", "c3", "2025-12-30", "completed", "1", _at("2026-02-01")), ("v", "new", "2025-10-01", "completed", "1", _at("2025-10-01"))]
    customers = [(f"c{n}", "2024-01-01", "organic", "us", "pro") for n in range(59)] + [("new", "2024-01-01", None, None, None)]
    scored = [
        {r["customer_id"]: r for r in repurchase.repurchase_scores(m.dim, m.orders, day).collect()}
        for m in (_model(spark, customers, rows) for rows in (known, later))
    ]
    assert len(scored[1]) == 59 and {c for c, r in scored[1].items() if r["bought"]} == {"c0"}
    assert (scored[1]["c1"]["prior_orders"], scored[1]["c1"]["last_order_date"]) == (3, dt.date(2025, 8, 2))
    for customer, row in scored[0].items():
        assert 0 <= row["score"] <= 1 and row["score"] == pytest.approx(scored[1][customer]["score"])
    assert scored[0]["c1"]["score"] > scored[0]["c0"]["score"]


def test_scores_without_earlier_outcomes_are_equal(spark):
    m = _model(spark, CUSTOMERS, [("1", "A", "2025-09-01", "completed", "1", _at("2025-09-01"))])
    assert [tuple(r)[1:] for r in repurchase.repurchase_scores(m.dim, m.orders).collect()] == [(1, dt.date(2025, 9, 1), False, 0.5)]
    assert repurchase.repurchase_scores(m.dim, m.orders.limit(0)).count() == 0
