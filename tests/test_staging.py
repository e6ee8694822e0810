"""Staging: trimming, strict parsing, idempotence and the source column check."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from lifecycle_marts.operators.staging import stage_customers, stage_orders, staging_audit
from lifecycle_marts.sources.tables import SourceSchemaError, assert_source_columns, missing_columns, source_schema_check
from tests.fixtures import ORDER_SCHEMA, dirty_sources


def test_trims_unicode_white_space(spark):
    # made-up untidy values
    rows = [("1", " 2024-02-29\t", " Paid_Search　", " na ", " PRO\n")]
    df = spark.createDataFrame(rows, "customer_id string, signup_date string, acquisition_channel string, country string, plan string")
    r = stage_customers(df).first()
    assert (r["signup_date"], r["acquisition_channel"], r["country"], r["plan"]) == (
        dt.date(2024, 2, 29), "paid_search", "NA", "pro"
    )


def test_dates_and_amounts_parse_strictly(spark):
    landed = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    cases = [
        ("2024-02-30", "79.00", None, Decimal("79.00")),
        ("31/12/2024", " 79 ", None, Decimal("79.00")),
        ("2024-12-31 23:59:59", "-49.005", dt.date(2024, 12, 31), Decimal("-49.01")),
        ("2024-12-31 24:00:00", "1.005", None, Decimal("1.01")),
        ("2024-1-5", "49,00", None, None),
        ("n/a", "USD 79.00", None, None),
        ("", "abc", None, None),
        (None, "1.2.3", None, None),
        (" 2023-07-04 ", "+12", dt.date(2023, 7, 4), Decimal("12.00")),
        ("2023-07-04T10:00:00", "1e3", None, None),
    ]
    rows = [(str(i), "c", t, "completed", a, landed) for i, (t, a, _, _) in enumerate(cases)]
    staged = {r["order_id"]: r for r in stage_orders(spark.createDataFrame(rows, ORDER_SCHEMA)).collect()}
    for i, (_, _, date, amount) in enumerate(cases):
        assert staged[str(i)]["order_date"] == date, i
        assert staged[str(i)]["amount"] == amount, i


def test_staging_is_idempotent_and_keeps_rows(spark):
    raw = dirty_sources(spark)
    once = stage_orders(raw.orders)
    twice = stage_orders(once)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert once.count() == raw.orders.count()
    customers = stage_customers(raw.customers)
    assert sorted(map(tuple, stage_customers(customers).collect())) == sorted(map(tuple, customers.collect()))


def test_audit_lists_unparseable_values(spark):
    bad = [("9", "A", "2025-02-30", "completed", "abc"), ("10", "A", " ", "completed", "")]
    raw = dirty_sources(spark, orders=bad)
    rows = {(r["column_name"], r["row_id"], r["raw_value"]) for r in staging_audit(raw).collect()}
    assert rows == {("order_date", "9", "2025-02-30"), ("amount", "9", "abc")}


def test_source_columns_are_checked_without_scanning(spark):
    raw = dirty_sources(spark)
    no_plan = raw.customers.drop("plan").withColumnRenamed("country", "Country")
    assert missing_columns(no_plan, "customers") == ["country", "plan"]
    broken = type(raw)(customers=no_plan, orders=raw.orders, marketing_events=raw.marketing_events)
    rows = {r["dataset"]: (r["missing_columns"], r["ok"]) for r in source_schema_check(spark, broken).collect()}
    assert rows == {"customers": (["country", "plan"], False), "orders": ([], True), "marketing_events": ([], True)}
    try:
        assert_source_columns(broken)
    except SourceSchemaError as exc:
        assert "customers is missing country, plan" in str(exc)
    else:
        raise AssertionError("missing columns were not reported")
