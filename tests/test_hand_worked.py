"""Hand-worked cases: single JSON objects, real status changes, empty ids in sketches, parallel classification."""

from __future__ import annotations

import datetime as dt

from lifecycle_marts.operators import activity, intents, models
from lifecycle_marts.sources.tables import read_csv_source


def test_redelivery_with_the_same_status_is_no_transition(spark):
    day = lambda n: dt.datetime(2024, 1, n)
    orders = [("a", "pending", day(1)), ("a", "pending", day(2)), ("a", "completed", day(3)), ("b", None, day(1)), ("b", None, day(2)), ("b", "refunded", day(3))]
    found = models.order_status_transitions(spark.createDataFrame(orders, "order_id string, order_status string, ingested_at timestamp"))
    assert {tuple(r) for r in found.collect()} == {("pending", "completed", 1, 1), (None, "refunded", 1, 1)}


def test_sketches_count_an_empty_customer_id(spark):
    day = dt.date(2024, 1, 1)
    events = spark.createDataFrame([("", day), (None, day)], "customer_id string, event_date date")
    assert [r["active_customers"] for r in activity.approx_daily_active_customers(events).collect()] == [1]
    orders = spark.createDataFrame([("o", "", day, "completed", 1.0)], "order_id string, customer_id string, order_date date, order_status string, amount double")
    assert [r["active_customers"] for r in activity.approx_rolling_active_customers(orders).collect()] == [1]


def test_classifier_runs_in_as_many_tasks_as_asked(spark):
    from pyspark import TaskContext

    questions = spark.createDataFrame([(n, f"question {n}") for n in range(400)], "question_id long, question string")
    found = intents.classify_questions(questions, lambda text: str(TaskContext.get().partitionId()), partitions=5)
    assert len({r["reply"] for r in found.collect()}) == 5


def test_single_csv_file_is_split_between_tasks(spark, scratch):
    path = f"{scratch}/one.csv"
    with open(path, "w") as file:
        file.write("a,b\n" + "1,2\n" * 300_000)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200k")
    try:
        rows = read_csv_source(spark, path)
        assert rows.rdd.getNumPartitions() > 1 and rows.count() == 300_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
