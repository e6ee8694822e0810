"""Request validation and batch answers."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from lifecycle_marts import jobs
from tests.conftest import data_dir

# Made-up request payloads covering each validation outcome.
PAYLOADS = [
    (1, '{"metric": "revenue_by_channel", "group_by": "overall", "channel": "all"}', None),
    (2, '{ "channel":"organic","metric":"activation_rate" ,"group_by":"acquisition_channel"}', None),
    (3, None, "invalid_json"),
    (4, "not json", "invalid_json"),
    (5, "[1, 2]", "invalid_json"),
    (6, '"text"', "invalid_json"),
    (7, '{"metric": "revenue_by_channel", "group_by": "overall"}', "invalid_fields"),
    (8, '{"metric": "revenue_by_channel", "group_by": "overall", "channel": "all", "x": 1}', "invalid_fields"),
    (9, '{"metric": "revenue_by_channel", "group_by": "overall", "channel": 5}', "invalid_fields"),
    (10, '{"metric": "churn", "group_by": "overall", "channel": "all"}', "unsupported_metric"),
    (11, '{"metric": "Revenue_by_channel", "group_by": "overall", "channel": "all"}', "unsupported_metric"),
    (12, '{"metric": "revenue_by_channel", "group_by": "signup_month", "channel": "all"}', "unsupported_group_by"),
    (13, '{"metric": "repeat_purchase_rate", "group_by": "acquisition_channel", "channel": "all"}', "unsupported_group_by"),
    (14, '{"metric": "repeat_purchase_rate", "group_by": "signup_month", "channel": " organic"}', "unsupported_channel"),
    (15, '{"metric": "customers_by_channel", "group_by": "overall", "channel": "tiktok"}', "unsupported_channel"),
    (16, '{"metric": null, "group_by": "overall", "channel": "all"}', "invalid_fields"),
    (17, "", "invalid_json"),
]


def test_request_grid_has_forty_answered_and_twenty_rejected(spark):
    grid = jobs.request_grid_answers(spark, data_dir("odd"))
    combos = grid.select("metric", "group_by", "channel", "error").distinct().collect()
    assert len(combos) == 60
    assert sum(1 for r in combos if r["error"] == "unsupported_group_by") == 20
    assert all(r["error"] is None for r in combos if r["error"] != "unsupported_group_by")
    rejected = grid.where(F.col("error").isNotNull())
    assert rejected.count() == 20 and rejected.where(F.col("measure").isNotNull()).count() == 0


def test_requests_with_equal_content_get_equal_answers(spark):
    source = data_dir("odd")
    answers = jobs.answer_requests(spark, source)
    valid = jobs.validate_requests(spark, source).where(F.col("error").isNull())
    joined = answers.join(valid, "request_id").groupBy("metric", "group_by", "channel", "group_value", "measure")
    assert joined.agg(F.count_distinct(F.coalesce(F.col("value"), F.lit(-1.0))).alias("n")).where("n > 1").count() == 0
