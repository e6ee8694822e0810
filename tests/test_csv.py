"""CSV source and sink keep every value, including blanks, nulls and padding."""

from __future__ import annotations

from lifecycle_marts import jobs
from tests.conftest import data_dir


def test_raw_tables_round_trip_exactly(spark):
    rows = jobs.csv_round_trip(spark, data_dir("odd")).collect()
    assert len(rows) == 3
    for r in rows:
        assert r["identical"] and r["rows_written"] == r["rows_read"], r


def test_multiset_difference_counts_lost_and_added_rows(spark):
    from lifecycle_marts.plans.csv_exchange import multiset_difference

    a = spark.createDataFrame([("x", None), ("x", None), ("y", "1")], "k string, v string")
    b = spark.createDataFrame([("x", None), ("z", "2"), ("y", "1")], "k string, v string")
    assert tuple(multiset_difference(a, b).first()) == (3, 3, 1, 1)
