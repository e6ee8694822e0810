"""Star schema: the customer dimension, the order and marketing-event facts, and
the current state of each order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lifecycle_marts.functions.measures import flag
from lifecycle_marts.functions.vocabulary import ACTIVATION, COMPLETED, MONEY, PRO_PLAN, REVENUE_STATUSES, SIGNUP
from lifecycle_marts.operators.staging import STAGED_TABLES_SQL

DIM_COLUMNS = ("customer_id", "signup_date", "acquisition_channel", "country", "plan")


def survivor_key(order_by: tuple[str, ...] = ()) -> Column:
    """A customer record as a struct; of repeated records, the one with the smallest struct survives."""
    order_key = []
    for name in (*order_by, *DIM_COLUMNS[1:]):
        order_key += [F.col(name).isNull().alias(f"{name}_missing"), F.col(name).alias(name)]
    return F.struct(*order_key)


def dim_customer(staged_customers: DataFrame, order_by: tuple[str, ...] = ()) -> DataFrame:
    """One row per ``customer_id``, plus ``signup_month`` and ``is_pro``.

    Survivor of repeated ids: the smallest ``order_by`` values if given (for
    instance a captured landing order), then the earliest ``signup_date``,
    then the smallest channel, country and plan, each by code point with nulls
    last.  Picking it is a ``min`` over an ordering struct, an aggregate Spark
    combines map-side, so an id repeated on many rows never gathers its rows in
    one place and the result does not depend on partitioning or file order.
    """
    survivor = (
        staged_customers.groupBy("customer_id")
        .agg(F.min(survivor_key(order_by)).alias("survivor"))
        .select("customer_id", *[F.col(f"survivor.{c}").alias(c) for c in DIM_COLUMNS[1:]])
    )
    return with_signup_columns(survivor)


def with_signup_columns(customers: DataFrame) -> DataFrame:
    """Staged customers with ``signup_month`` and ``is_pro``."""
    return customers.withColumns(
        {
            "signup_month": F.date_format("signup_date", "yyyy-MM"),
            "is_pro": flag(F.col("plan"), PRO_PLAN),
        }
    )


def fct_order(staged_orders: DataFrame, revenue_statuses: tuple[str, ...] = REVENUE_STATUSES) -> DataFrame:
    """Every staged order row with ``recognized_revenue`` and ``is_completed``.

    Revenue is the amount for a revenue status, else 0; a null status gives 0
    and a completed row with a null amount keeps null.
    """
    zero = F.lit(0).cast(MONEY)
    return staged_orders.withColumns(
        {
            "recognized_revenue": F.when(F.col("order_status").isin(*revenue_statuses), F.col("amount"))
            .otherwise(zero)
            .cast(MONEY),
            "is_completed": flag(F.col("order_status"), COMPLETED),
        }
    )


def fct_marketing_event(staged_events: DataFrame) -> DataFrame:
    """Every staged event row with ``is_signup`` and ``is_activation`` (never null)."""
    return staged_events.withColumns(
        {
            "is_signup": flag(F.col("event_type"), SIGNUP),
            "is_activation": flag(F.col("event_type"), ACTIVATION),
        }
    )


def latest_order_versions(staged_orders: DataFrame) -> DataFrame:
    """Current state of each order: the row with the greatest ``ingested_at`` per ``order_id``.

    A ``max`` over ``(ingested_at, row)`` is associative and commutative, so
    merging rows in any order or batches, or merging the same rows twice,
    gives the same table.  Rows that share an id and landing time are copies.
    """
    rest = [c for c in staged_orders.columns if c not in ("order_id", "ingested_at")]
    latest = staged_orders.groupBy("order_id").agg(
        F.max(F.struct(F.col("ingested_at"), *[F.col(c) for c in rest])).alias("latest")
    )
    return latest.select(
        *[
            F.col("order_id") if c == "order_id" else F.col(f"latest.{c}").alias(c)
            for c in staged_orders.columns
        ]
    )


def merge_order_state(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into ``current``: a stored row is replaced only by a later ``ingested_at``."""
    return latest_order_versions(current.unionByName(updates.select(*current.columns)))



def order_status_transitions(staged_orders: DataFrame) -> DataFrame:
    """Status changes between consecutive delivered versions of each order.

    Versions are the distinct (order, landing time) rows - exact re-deliveries
    collapse map-side first, so an order delivered many times costs one row
    per landing time - ordered by landing time within the order.  One row per
    (from_status, to_status) pair of consecutive versions: ``transitions``, the
    number of such pairs, and ``orders``, the distinct orders having one.  A
    re-delivery with the same status is no change.
    """
    versions = staged_orders.groupBy("order_id", "ingested_at").agg(F.max("order_status").alias("status"))
    w = Window.partitionBy("order_id").orderBy("ingested_at")
    pairs = versions.select(
        "order_id", F.lag("status").over(w).alias("from_status"), F.col("status").alias("to_status"),
        (F.row_number().over(w) > 1).alias("has_previous"),
    ).where(F.col("has_previous") & ~F.col("from_status").eqNullSafe(F.col("to_status")))
    per_order = pairs.groupBy("from_status", "to_status", "order_id").agg(F.count(F.lit(1)).alias("n"))
    return per_order.groupBy("from_status", "to_status").agg(
        F.sum("n").cast("bigint").alias("transitions"), F.count("order_id").alias("orders")
    ).orderBy(F.col("transitions").desc(), "from_status", "to_status")

# Reference SQL (DuckDB): the dimension and facts over the staged tables.
MODEL_TABLES_SQL = STAGED_TABLES_SQL + """,
dim AS (
  SELECT customer_id, signup_date, acquisition_channel, country, plan,
         strftime(signup_date, '%Y-%m') AS signup_month, coalesce(plan = 'pro', false) AS is_pro
  FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY signup_date NULLS LAST,
               acquisition_channel NULLS LAST, country NULLS LAST, plan NULLS LAST) AS rn
        FROM stg_customers) WHERE rn = 1),
fct_o AS (
  SELECT *, CAST(CASE WHEN order_status = 'completed' THEN amount ELSE 0 END AS DECIMAL(18,2)) AS recognized_revenue,
         coalesce(order_status = 'completed', false) AS is_completed
  FROM stg_orders),
fct_e AS (
  SELECT *, coalesce(event_type = 'signup', false) AS is_signup,
         coalesce(event_type = 'activation', false) AS is_activation
  FROM stg_events)"""

DIM_CUSTOMER_SQL = f"WITH {MODEL_TABLES_SQL} SELECT * FROM dim"
FCT_ORDER_SQL = f"WITH {MODEL_TABLES_SQL} SELECT * FROM fct_o"
FCT_MARKETING_EVENT_SQL = f"WITH {MODEL_TABLES_SQL} SELECT * FROM fct_e"
CURRENT_ORDER_STATE_SQL = f"""WITH {STAGED_TABLES_SQL}
SELECT order_id, customer_id, order_date, order_status, amount, ingested_at FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) AS rn FROM stg_orders) WHERE rn = 1"""

ORDER_STATUS_TRANSITIONS_SQL = f"""WITH {STAGED_TABLES_SQL},
v AS (SELECT order_id, ingested_at, max(order_status) AS status FROM stg_orders GROUP BY 1, 2),
p AS (SELECT order_id, lag(status) OVER (PARTITION BY order_id ORDER BY ingested_at) AS from_status,
             status AS to_status, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at) AS rn FROM v)
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT order_id) AS orders
FROM p WHERE rn > 1 AND from_status IS DISTINCT FROM to_status GROUP BY 1, 2"""
