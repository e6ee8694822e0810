"""Comparing Spark results with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import duckdb

RAW_VIEWS = ("raw_customers", "raw_orders", "raw_marketing_events", "questions", "metric_requests", "load_runs")


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_VIEWS:
        path = os.path.join(source_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(value):
    if isinstance(value, float):
        return float(f"{value:.9g}")
    if isinstance(value, Decimal):
        return Decimal(value).normalize() + 0
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, list):
        return tuple(norm(v) for v in value)
    return value


def normalise(rows) -> Counter:
    return Counter(tuple(norm(v) for v in row) for row in rows)


def sql_rows(source_dir: str, sql: str):
    con = duck(source_dir)
    try:
        return con.execute(sql).fetchall()
    finally:
        con.close()


def assert_same_rows(spark_df, expected_rows, label: str = ""):
    got = normalise(tuple(r) for r in spark_df.collect())
    want = normalise(expected_rows)
    if got != want:
        missing = list((want - got).elements())[:5]
        extra = list((got - want).elements())[:5]
        raise AssertionError(
            f"{label}: {sum(got.values())} rows vs {sum(want.values())} expected\n"
            f"expected but missing: {missing}\nunexpected: {extra}"
        )
