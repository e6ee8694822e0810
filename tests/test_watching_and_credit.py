"""Unusual days, drifting loads, credit along paths, estimates and erasure, against brute force and cases worked by hand."""

from __future__ import annotations

import datetime as dt
import json
import os
from decimal import Decimal
from statistics import median

import numpy as np
import pytest

from lifecycle_marts import jobs
from lifecycle_marts.operators import attribution, monitoring
from lifecycle_marts.operators.staging import stage_marketing_events, stage_orders
from lifecycle_marts.plans import drift
from tests.conftest import data_dir
from tests.fixtures import EVENT_SCHEMA, ORDER_SCHEMA


def _at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def test_unusual_days_equal_brute_force(spark):
    mart = jobs.daily_growth(spark, data_dir("odd"))
    days = {r["date"]: r for r in mart.collect()}
    expected = set()
    for day, row in days.items():
        before = [days.get(day - dt.timedelta(weeks=n)) for n in range(1, 14)]
        for name in monitoring.WATCHED_MEASURES if None not in before else ():
            typical = median(r[name] for r in before)
            spread = median(abs(r[name] - typical) for r in before)
            if abs(row[name] - typical) > 6 * max(spread, 1):
                expected.add((day, name, Decimal(row[name]), Decimal(typical), Decimal(spread)))
    assert expected and {tuple(r) for r in monitoring.unusual_days(mart).collect()} == expected


def test_a_spike_is_unusual_and_a_weekend_is_not(spark):
    first = dt.date(2025, 1, 6)
    rows = [(first + dt.timedelta(n), 0 if n % 7 > 4 else 100, 1, 1, Decimal(5)) for n in range(20 * 7)]
    rows[100] = (rows[100][0], 107, 1, 1, Decimal(5))
    table = spark.createDataFrame(rows, "date date, new_customers long, activated_customers long, completed_orders long, gross_revenue decimal(28,2)")
    assert [tuple(r)[:3] for r in monitoring.unusual_days(table).collect()] == [(rows[100][0], "new_customers", 107)]


def test_drift_is_close_to_the_exact_distance(spark, scratch):
    random, rows = np.random.default_rng(5), []
    # Made-up orders: the amounts of March are drawn like those of February, those of April are higher.
    for month, low in ((2, 0), (3, 0), (4, 300)):
        for n in range(4000):
            amount = None if n % 50 == 0 else f"{low + random.integers(0, 1000)}.00"
            rows.append((f"{month}-{n}", "A", f"2025-{month:02}-01", "completed", amount, _at(f"2025-{month:02}-{1 + n % 28:02}")))
    orders = stage_orders(spark.createDataFrame(rows, ORDER_SCHEMA))
    events = stage_marketing_events(spark.createDataFrame([], EVENT_SCHEMA))
    march = {"raw_orders": orders.where("ingested_at < '2025-04-01'"), "raw_marketing_events": events}
    drift.summarise_new_loads(spark, march, scratch)
    # The rows of earlier loads are gone; their summaries are enough.
    april = {"raw_orders": orders.where("ingested_at >= '2025-04-01'"), "raw_marketing_events": events}
    found = monitoring.load_drift(drift.summarise_new_loads(spark, april, scratch))
    found = {(r["column_name"], r["load_month"]): r for r in found.collect()}
    amounts = {m: np.array([-1.0 if r[4] is None else float(r[4]) for r in rows if r[0].startswith(f"{m}-")]) for m in (2, 3, 4)}
    for month in (3, 4):
        at = np.union1d(amounts[month - 1], amounts[month])
        exact = max(abs((amounts[month] <= x).mean() - (amounts[month - 1] <= x).mean()) for x in at)
        row = found["amount", f"2025-{month:02}"]
        assert row["shift"] == pytest.approx(exact, abs=0.01) and row["drifted"] == (month == 4) and row["rows"] == row["previous_rows"] == 4000
    assert not found["order_status", "2025-04"]["drifted"] and len(found) == 6


def test_credit_along_a_chain_solved_by_hand(spark):
    landed = _at("2025-03-01")
    click = lambda n, who, day, channel: (str(n), who, day, "click", channel, landed)
    events = [
        click(1, "A", "2025-01-01", "x?utm=1"), click(2, "A", "2025-01-02", "y"), click(2, "A", "2025-01-02", "y"),  # x, y, purchase
        click(3, "B", "2025-01-01", "x"),  # x, end
        click(4, "C", "2025-01-05", "y"),  # y, purchase on the same day
        click(5, "A", "2025-01-09", "x"),  # after the order: x, end
        click(6, None, "2025-01-09", "x"), click(7, "D", "2025-01-09", None),
    ]
    orders = [
        ("1", "A", "2025-01-03", "completed", "60", landed), ("2", "A", "2025-01-03", "completed", None, landed),
        ("3", "C", "2025-01-05", "completed", "40", landed), ("4", "D", "2025-01-10", "completed", "5", landed),
        ("5", None, "2025-01-10", "completed", "6", landed), ("6", "A", None, "completed", "7", landed), ("7", "A", "2025-01-10", "refunded", "9", landed),
    ]
    found = attribution.path_attribution(stage_orders(spark.createDataFrame(orders, ORDER_SCHEMA)), stage_marketing_events(spark.createDataFrame(events, EVENT_SCHEMA)))
    found = {r["click_channel"]: (r["effect"], r["revenue"]) for r in found.collect()}
    # From the start 3/4 go to x and 1/4 to y; x leads to y in 1/3, y always to a purchase: p = 1/4 + 3/4 * 1/3 = 1/2.
    assert found[None] == (None, pytest.approx(18)) and len(found) == 3
    assert found["x"] == (pytest.approx(0.5), pytest.approx(100 / 3)) and found["y"] == (pytest.approx(1), pytest.approx(200 / 3))
    nothing = attribution.path_attribution(stage_orders(spark.createDataFrame([], ORDER_SCHEMA)), stage_marketing_events(spark.createDataFrame(events, EVENT_SCHEMA)))
    assert {tuple(r) for r in nothing.collect()} == {("x", None, 0.0), ("y", None, 0.0), (None, None, 0.0)}


def test_a_question_is_answered_or_refused(spark):
    request, rows = jobs.ask(spark, data_dir("odd"), "Which channel generated the most revenue?")
    assert (request.metric, request.group_by) == ("revenue_by_channel", "acquisition_channel") and rows.count() > 3
    with pytest.raises(ValueError, match="No approved metric"):
        jobs.ask(spark, data_dir("odd"), "What is the weather like?")
