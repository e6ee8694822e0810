"""Row order where the reports promise one."""

from __future__ import annotations

from lifecycle_marts import jobs
from tests.conftest import data_dir


def test_channel_mart_orders_by_revenue_then_channel(spark):
    rows = jobs.channel_performance(spark, data_dir("odd")).collect()
    keys = [(-float(r["revenue"]), r["acquisition_channel"]) for r in rows]
    assert keys == sorted(keys)


def test_customer_counts_order_by_size_then_channel(spark):
    rows = jobs.customers_by_channel(spark, data_dir("odd")).collect()
    keys = [(-r["customers"], r["acquisition_channel"]) for r in rows]
    assert keys == sorted(keys)


def test_cohorts_ascend_with_null_month_last(spark):
    months = [r["signup_month"] for r in jobs.repeat_purchase(spark, data_dir("odd")).collect()]
    assert months[-1] is None and months[:-1] == sorted(months[:-1])


def test_daily_mart_ascends_without_gaps(spark):
    import datetime as dt

    days = [r["date"] for r in jobs.daily_growth(spark, data_dir("odd")).collect()]
    assert all(b - a == dt.timedelta(days=1) for a, b in zip(days, days[1:]))


def test_top_customers_rank_in_order(spark):
    rows = jobs.top_customers_by_revenue(spark, data_dir("odd")).collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    keys = [(-float(r["revenue"]), r["customer_id"]) for r in rows]
    assert keys == sorted(keys)
