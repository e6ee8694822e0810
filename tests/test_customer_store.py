"""Facts stored by customer: joins without a shuffle, whatever a single customer's share.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from lifecycle_marts.plans import customer_store
from lifecycle_marts.plans.customer_store import CustomerStore, store_by_customer

BUCKETS = 4


def _tables(spark):
    """200 customers; one has a third of all orders, and another third has no customer."""
    customers = spark.range(200).select(F.concat(F.lit("c"), "id").alias("customer_id"), (F.col("id") % 3).alias("grade"))
    who = F.when(F.col("id") % 3 == 0, "c7").when(F.col("id") % 3 == 1, F.concat(F.lit("c"), F.col("id") % 250))
    return customers, spark.range(3000).select("id", who.alias("customer_id"))


def _rows(df):
    return sorted(map(str, df.select(*sorted(df.columns)).collect()))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def no_small_joins(spark):
    """Sizes as on large tables, which Spark does not broadcast by itself."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_facts_meet_their_customers_without_a_shuffle(spark, scratch, no_small_joins):
    customers, orders = _tables(spark)
    store = store_by_customer(spark, scratch, customers, {"orders": orders}, BUCKETS)
    joined = store.with_customers("orders", store.customers)
    assert "hashpartitioning" in _plan(orders.join(customers, "customer_id"))
    assert "hashpartitioning" not in _plan(joined) and "SortMergeJoin" in _plan(joined)
    assert _rows(joined) == _rows(orders.join(customers, "customer_id"))
    assert _rows(store.facts("orders")) == _rows(orders)


def test_heavy_customers_are_few_and_lie_apart(spark, scratch):
    customers, orders = _tables(spark)
    assert {r[0] for r in customer_store.heavy_customers(orders, BUCKETS).collect()} == {"c7", None}
    store = store_by_customer(spark, scratch, customers, {"orders": orders}, BUCKETS)
    spread = customer_store._read_buckets(spark, store.folders["orders"], BUCKETS)
    assert spread.where("customer_id IS NULL OR customer_id = 'c7'").isEmpty() and not spread.isEmpty()


def test_another_session_finds_the_buckets(spark, scratch, no_small_joins):
    customers, orders = _tables(spark)
    first = store_by_customer(spark, f"{scratch}/it's", customers, {"orders": orders}, BUCKETS)
    expected = _rows(first.with_customers("orders", first.customers))
    for folder in first.folders.values():
        spark.sql(f"DROP TABLE IF EXISTS {customer_store._catalog_name(folder)}")
    again = CustomerStore(spark, f"{scratch}/it's")
    joined = again.with_customers("orders", again.customers)
    assert "hashpartitioning" not in _plan(joined) and _rows(joined) == expected


def test_stores_are_published_whole(spark, scratch):
    customers, orders = _tables(spark)
    with pytest.raises(LookupError):
        CustomerStore(spark, scratch)
    store_by_customer(spark, scratch, customers, {"orders": orders}, BUCKETS)
    store_by_customer(spark, scratch, customers, {"orders": orders.where("id < 10")}, 2)
    store = CustomerStore(spark, scratch)
    assert store.buckets == 2 and store.facts("orders").count() == 10
    store_by_customer(spark, scratch, customers.limit(0), {"orders": orders.limit(0)}, BUCKETS)
    store = CustomerStore(spark, scratch)
    assert store.with_customers("orders", store.customers).count() == 0
