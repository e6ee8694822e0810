"""Results do not depend on the session time zone.

Landing times are instants; days and months of landing are taken in UTC and
business dates are plain dates, so a session in another zone gets the same rows.
"""

from __future__ import annotations

import pytest

from lifecycle_marts import jobs
from tests.conftest import data_dir

TIME_SENSITIVE = ["replayed_increments", "late_rows_behind_boundary", "stage_orders", "daily_growth", "monthly_growth"]


def _rows(spark, name):
    return sorted(map(repr, (tuple(r) for r in getattr(jobs, name)(spark, data_dir("odd")).collect())))


@pytest.mark.parametrize("name", TIME_SENSITIVE)
def test_same_rows_in_another_time_zone(spark, name):
    utc = _rows(spark, name)
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        other = _rows(spark, name)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert other == utc
