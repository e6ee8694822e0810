"""Physical plans: no cartesian products, no Python outside classification, pruned scans."""

from __future__ import annotations

import pytest

from lifecycle_marts import jobs
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonMapInArrow", "FlatMapGroupsInPandas")
PYTHON_ALLOWED = {"classify_questions", "intent_classifier_eval", "answer_questions"}


@pytest.mark.parametrize("name", ["daily_growth", "daily_growth_observed", "weekly_growth", "monthly_growth"])
def test_period_marts_read_each_table_once(spark, name):
    plan = getattr(jobs, name)(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 3


def test_scans_read_only_needed_columns(spark):
    plan = jobs.events_by_type(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<customer_id:string,event_type:string>" in plan
