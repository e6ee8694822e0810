"""Active-customer measures: exact rolling windows and approximate sketches.

Rolling distinct counts cannot use ``count_distinct`` over a window.  The
exact method turns each customer's activity days into coverage spans, emits
+1 where a span starts and -1 where it ends, and takes a running sum over the
calendar.  Only one row per (customer, active day) is shuffled, the per-customer
window spans at most the number of calendar days, and the final running sum
runs over one row per day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lifecycle_marts.operators.marts import channel_customers, completed_orders_of, day_spine
from lifecycle_marts.operators.models import MODEL_TABLES_SQL
from lifecycle_marts.workspace import checkpoint_root

DEFAULT_WINDOW_DAYS = 30


def dated_completed_orders(staged_orders: DataFrame) -> DataFrame:
    """``(customer_id, date)`` of every completed order with a customer and a date."""
    return (
        completed_orders_of(staged_orders)
        .where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .select("customer_id", F.col("order_date").alias("date"))
    )


def completed_activity(staged_orders: DataFrame) -> DataFrame:
    """Distinct ``(customer_id, date)`` of completed orders with a customer and a date."""
    return dated_completed_orders(staged_orders).distinct()


def _coverage_deltas(activity: DataFrame, n: int, keys: list[str]) -> DataFrame:
    """Per (keys..., day): coverage spans starting (``starts``) and the net change (``delta``).

    The union of ``[d, d + n)`` spans per customer is cut at the customer's
    next active day, so spans never overlap.  The result has at most two rows
    per day and key and is stored once (checkpointed), so the activity is read
    once for the bounds, the spine and the running sum.
    """
    w = Window.partitionBy(*keys, "customer_id").orderBy("date")
    spans = activity.withColumn("next_date", F.lead("date").over(w)).withColumn(
        "end", F.least(F.date_add("date", n), F.coalesce("next_date", F.date_add("date", n)))
    )
    starts = spans.select(*keys, "date", F.lit(1).alias("starts"), F.lit(1).alias("delta"))
    ends = spans.select(*keys, F.col("end").alias("date"), F.lit(0).alias("starts"), F.lit(-1).alias("delta"))
    deltas = starts.unionByName(ends).groupBy(*keys, "date").agg(
        F.sum("starts").alias("starts"), F.sum("delta").alias("delta")
    )
    checkpoint_root(deltas.sparkSession)
    return deltas.checkpoint(eager=True)


def _activity_days(deltas: DataFrame) -> DataFrame:
    """Every day from the first to the last activity day recorded in ``deltas``."""
    active = deltas.where(F.col("starts") > 0)
    bounds = active.agg(F.min("date").alias("lo"), F.max("date").alias("hi")).where(F.col("lo").isNotNull())
    return bounds.select(day_spine(F.col("lo"), F.col("hi")))


def rolling_active_customers(staged_orders: DataFrame, n: int = DEFAULT_WINDOW_DAYS) -> DataFrame:
    """For each day of the activity range, distinct customers with a completed order in the last ``n`` days."""
    deltas = _coverage_deltas(completed_activity(staged_orders), n, [])
    days = _activity_days(deltas)
    w = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        days.join(deltas, "date", "left")
        .select("date", F.sum(F.coalesce("delta", F.lit(0))).over(w).cast("bigint").alias("active_customers"))
        .orderBy("date")
    )


def rolling_active_by_channel(dim: DataFrame, staged_orders: DataFrame, n: int = DEFAULT_WINDOW_DAYS) -> DataFrame:
    """Rolling ``n``-day active customers per acquisition channel, every (channel, day) present."""
    chan = channel_customers(dim)
    deltas = _coverage_deltas(completed_activity(staged_orders).join(chan, "customer_id"), n, ["acquisition_channel"])
    days = _activity_days(deltas)
    lo, hi = days.select(F.min("date")).scalar(), days.select(F.max("date")).scalar()
    grid = (
        chan.select("acquisition_channel").distinct().select("acquisition_channel", day_spine(lo, hi))
        .where(F.col("date").isNotNull())
    )
    w = (
        Window.partitionBy("acquisition_channel")
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        grid.join(deltas.select("acquisition_channel", "date", "delta"), ["acquisition_channel", "date"], "left")
        .select(
            "acquisition_channel",
            "date",
            F.sum(F.coalesce("delta", F.lit(0))).over(w).cast("bigint").alias("active_customers"),
        )
        .orderBy("acquisition_channel", "date")
    )


# HyperLogLog sketch size: 2^14 registers, relative standard error about 0.8%,
# so the 5% bound sits more than six standard errors away.
SKETCH_LG_K = 14


def _customer_sketch(lg_k: int) -> Column:
    """Sketch of the customer ids; sketches skip empty text, so each id gets a prefix."""
    return F.hll_sketch_agg(F.concat(F.lit("="), "customer_id"), lg_k)


def approx_daily_active_customers(staged_events: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Approximate distinct customers with any event per day, from mergeable HLL sketches."""
    return (
        staged_events.where(F.col("event_date").isNotNull() & F.col("customer_id").isNotNull())
        .groupBy("event_date")
        .agg(F.hll_sketch_estimate(_customer_sketch(lg_k)).alias("active_customers"))
        .select("event_date", F.col("active_customers").cast("bigint"))
        .orderBy("event_date")
    )


def approx_rolling_active_customers(
    staged_orders: DataFrame, n: int = DEFAULT_WINDOW_DAYS, lg_k: int = SKETCH_LG_K
) -> DataFrame:
    """Approximate rolling ``n``-day active customers: one sketch per day, unions of ``n`` sketches.

    Each day's sketch is fanned out to the ``n`` days whose window contains it,
    then merged per target day.  Orders are reduced to sketches where they are
    read; the daily sketches are stored once and also give the range of dates.
    """
    checkpoint_root(staged_orders.sparkSession)
    orders = dated_completed_orders(staged_orders)
    daily = orders.groupBy("date").agg(_customer_sketch(lg_k).alias("sketch")).checkpoint()
    fanned = daily.select(
        F.explode(F.sequence(F.col("date"), F.date_add("date", n - 1))).alias("date"), "sketch"
    )
    merged = fanned.groupBy("date").agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("estimate"))
    bounds = daily.agg(F.min("date").alias("lo"), F.max("date").alias("hi")).where(F.col("lo").isNotNull())
    days = bounds.select(day_spine(F.col("lo"), F.col("hi")))
    return (
        days.join(merged, "date", "left")
        .select("date", F.coalesce("estimate", F.lit(0)).cast("bigint").alias("active_customers"))
        .orderBy("date")
    )


# Relative rank error of the quantile summaries is 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_order_value_quantiles(
    dim: DataFrame, staged_orders: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Approximate p50, p90 and p99 of completed order amounts per acquisition channel.

    ``percentile_approx`` keeps a mergeable quantile summary per partition, so a
    channel's values never gather in one task; the returned values are data
    values within ``1 / accuracy`` of the requested rank.
    """
    values = (
        completed_orders_of(staged_orders)
        .where(F.col("amount").isNotNull() & F.col("customer_id").isNotNull())
        .select("customer_id", "amount")
        .join(channel_customers(dim), "customer_id")
    )
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return (
        values.groupBy("acquisition_channel")
        .agg(F.count(F.lit(1)).alias("orders"), q.alias("q"))
        .select(
            "acquisition_channel",
            "orders",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
        .orderBy("acquisition_channel")
    )


def heavy_event_customers(staged_events: DataFrame, share: float = 0.01) -> DataFrame:
    """Customers producing at least ``share`` of all event rows with a customer.

    Counts per customer are combined map-side before the shuffle, so even a
    customer holding a third of all rows costs one partial row per task; the
    counts are exact, which meets any error bound on them.  With ``N = 0`` no
    customer qualifies and the result is empty.
    """
    rows = staged_events.where(F.col("customer_id").isNotNull())
    counts = rows.groupBy("customer_id").agg(F.count(F.lit(1)).alias("events"))
    # The total is one number, counted once and bound as a literal.
    total = rows.count()
    return (
        counts.where(F.col("events") >= F.lit(share * total))
        .select("customer_id", "events", (F.col("events") / F.lit(total)).cast("double").alias("share"))
        .orderBy(F.col("events").desc(), "customer_id")
    )


# Reference SQL (DuckDB): the brute-force definition, each day joined to every
# completed order of the trailing 30 days.
_ACTIVITY_SQL = f"""WITH {MODEL_TABLES_SQL},
act AS (SELECT DISTINCT customer_id, order_date AS d FROM stg_orders
        WHERE order_status = 'completed' AND customer_id IS NOT NULL AND order_date IS NOT NULL)"""

ROLLING_ACTIVE_CUSTOMERS_SQL = f"""{_ACTIVITY_SQL},
days AS (SELECT CAST(unnest(generate_series(CAST(min(d) AS TIMESTAMP), CAST(max(d) AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE)
         AS date FROM act HAVING min(d) IS NOT NULL)
SELECT days.date, count(DISTINCT act.customer_id) AS active_customers
FROM days LEFT JOIN act ON act.d BETWEEN days.date - 29 AND days.date GROUP BY 1"""

ROLLING_ACTIVE_BY_CHANNEL_SQL = f"""{_ACTIVITY_SQL},
cact AS (SELECT act.*, dim.acquisition_channel FROM act JOIN dim USING (customer_id)
         WHERE dim.acquisition_channel IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(CAST(min(d) AS TIMESTAMP), CAST(max(d) AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE)
         AS date FROM cact HAVING min(d) IS NOT NULL),
chans AS (SELECT DISTINCT acquisition_channel FROM dim WHERE acquisition_channel IS NOT NULL),
grid AS (SELECT chans.acquisition_channel, days.date FROM chans, days)
SELECT grid.acquisition_channel, grid.date, count(DISTINCT cact.customer_id) AS active_customers
FROM grid LEFT JOIN cact ON cact.acquisition_channel = grid.acquisition_channel
  AND cact.d BETWEEN grid.date - 29 AND grid.date GROUP BY 1, 2"""
