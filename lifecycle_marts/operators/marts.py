"""Marts over the staged tables and the customer dimension.

Pattern used throughout: aggregate each fact to the grain of the answer (or to
one row per customer) *before* joining, so that joins see pre-combined rows
and a customer holding a large share of the events costs one row, not
millions.  Distinct counts are written as two explicit aggregates (first to the
distinct key, then to the group) instead of a multi-distinct ``agg``, which
Spark would answer by copying every row once per distinct column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lifecycle_marts.functions.measures import month_index, ratio
from lifecycle_marts.functions.vocabulary import ACTIVATION, COMPLETED, MONEY_SUM, SIGNUP
from lifecycle_marts.operators.models import MODEL_TABLES_SQL


def zero_money() -> Column:
    """Zero as a money total."""
    return F.lit(0).cast(MONEY_SUM)


def _money_total(col: Column) -> Column:
    return F.coalesce(F.sum(col).cast(MONEY_SUM), zero_money())


def completed_orders_of(staged_orders: DataFrame) -> DataFrame:
    """Staged order rows whose status is completed."""
    return staged_orders.where(F.col("order_status") == F.lit(COMPLETED))


def activations_of(staged_events: DataFrame) -> DataFrame:
    """Staged event rows whose type is activation."""
    return staged_events.where(F.col("event_type") == F.lit(ACTIVATION))


def day_spine(lo: Column, hi: Column, name: str = "date") -> Column:
    """Every day from ``lo`` to ``hi``, both included, as a generator column."""
    return F.explode(F.sequence(lo, hi, F.expr("INTERVAL 1 DAY"))).alias(name)


def activity_calendar(dim: DataFrame, staged_orders: DataFrame, staged_events: DataFrame) -> DataFrame:
    """One ``date`` row per day from the first to the last customer, order or event date.

    The bounds come from three partial ``min``/``max`` aggregates; only the
    calendar itself (one row per day) is generated, so its size follows the
    span of time, not the number of rows.
    """
    dates = (
        dim.select(F.col("signup_date").alias("d"))
        .unionByName(staged_orders.select(F.col("order_date").alias("d")))
        .unionByName(staged_events.select(F.col("event_date").alias("d")))
    )
    bounds = dates.agg(F.min("d").alias("lo"), F.max("d").alias("hi")).where(F.col("lo").isNotNull())
    return bounds.select(day_spine(F.col("lo"), F.col("hi")))


def activity_by_period(dim: DataFrame, staged_orders: DataFrame, staged_events: DataFrame, period) -> DataFrame:
    """New and activated customers, completed orders and revenue for each ``period`` in which any row is dated.

    ``period`` turns a date column into the start of its period.  Each table is
    read once: orders that are not completed and events that are no activations
    still show that a period saw activity, but carry no id, so they are combined
    to one row per period before the shuffle.  Rows without a date share a null
    period with zero counts.
    """
    customers = dim.groupBy(period(F.col("signup_date")).alias("period")).agg(F.count(F.lit(1)).alias("new_customers"))
    activation = F.col("event_type") == F.lit(ACTIVATION)
    events = (
        staged_events.select(
            period(F.col("event_date")).alias("period"), F.when(activation, F.col("customer_id")).alias("id")
        )
        .distinct()
        .groupBy("period")
        .agg(F.count("id").alias("activated_customers"))
    )
    completed = F.col("order_status") == F.lit(COMPLETED)
    orders = (
        staged_orders.groupBy(
            period(F.col("order_date")).alias("period"), F.when(completed, F.col("order_id")).alias("id")
        )
        .agg(F.sum(F.when(completed, F.col("amount"))).alias("amount"))
        .groupBy("period")
        .agg(F.count("id").alias("completed_orders"), F.sum("amount").cast(MONEY_SUM).alias("amount_sum"))
    )
    parts = customers.unionByName(events, allowMissingColumns=True).unionByName(orders, allowMissingColumns=True)
    dated = F.col("period").isNotNull()
    counts = ["new_customers", "activated_customers", "completed_orders"]
    return parts.groupBy("period").agg(
        *[F.coalesce(F.sum(F.when(dated, F.col(c))), F.lit(0)).cast("bigint").alias(c) for c in counts],
        F.sum(F.when(dated, F.col("amount_sum"))).cast(MONEY_SUM).alias("amount_sum"),
    )


def _every_period(observed: DataFrame, step: str) -> DataFrame:
    """``observed`` with a row of zeros for each period between two observed ones.

    The window runs over one row per period, so its size follows the span of time.
    """
    observed = observed.where(F.col("period").isNotNull())
    following = F.lead("period").over(Window.orderBy("period"))
    until = F.coalesce((following - F.expr(step)).cast("date"), F.col("period"))
    spread = observed.withColumn("until", until).withColumn(
        "each", F.explode(F.sequence("period", "until", F.expr(step)))
    )
    seen = F.col("each") == F.col("period")
    return spread.select(
        F.col("each").alias("period"),
        *[
            F.when(seen, F.col(c)).otherwise(F.lit(0)).cast("bigint").alias(c)
            for c in ("new_customers", "activated_customers", "completed_orders")
        ],
        F.when(seen & F.col("amount_sum").isNotNull(), F.col("amount_sum")).otherwise(zero_money()).alias("gross_revenue"),
    )


def daily_growth(dim: DataFrame, staged_orders: DataFrame, staged_events: DataFrame) -> DataFrame:
    """Daily mart for every calendar day in the data's range, gaps filled with zeros.

    ``activation_rate`` divides the day's activated customers by the day's new
    customers (unrelated populations, so it may exceed 1); both rates are null
    when their divisor is 0.
    """
    return growth_of_days(activity_by_period(dim, staged_orders, staged_events, lambda day: day)).orderBy("date")


def growth_of_days(observed: DataFrame) -> DataFrame:
    """The daily mart's rows from the counts of each observed day, as ``activity_by_period`` gives them."""
    days = _every_period(observed, "INTERVAL 1 DAY").withColumnRenamed("period", "date")
    return days.withColumns(
        {
            "activation_rate": ratio(F.col("activated_customers"), F.col("new_customers")),
            "average_order_value": ratio(F.col("gross_revenue"), F.col("completed_orders")),
        }
    )


def daily_growth_observed(dim: DataFrame, staged_orders: DataFrame, staged_events: DataFrame) -> DataFrame:
    """Daily mart over observed dates only, plus a null-date row when any date is null.

    The activation rate is null when either count is 0; the order value divides
    the raw amount sum (null when every amount is null) by the completed orders.
    """
    observed = activity_by_period(dim, staged_orders, staged_events, lambda day: day)
    new, activated = F.col("new_customers"), F.col("activated_customers")
    return observed.select(
        F.col("period").alias("date"),
        "new_customers",
        "activated_customers",
        "completed_orders",
        F.coalesce("amount_sum", zero_money()).alias("gross_revenue"),
        F.when((activated > 0) & (new > 0), ratio(activated, new)).alias("activation_rate"),
        ratio(F.col("amount_sum"), F.col("completed_orders")).alias("average_order_value"),
    ).orderBy(F.col("date").asc_nulls_last())


def channel_customers(dim: DataFrame) -> DataFrame:
    """``customer_id, acquisition_channel`` of dimension rows with a channel."""
    return dim.where(F.col("acquisition_channel").isNotNull()).select("customer_id", "acquisition_channel")


def channel_performance(dim: DataFrame, staged_orders: DataFrame) -> DataFrame:
    """Per acquisition channel: customers, completed orders, revenue, purchasers, two rates.

    Completed orders are reduced to one row per (customer, order) before the
    join to the dimension, then - in one grouping-sets aggregate - to one row
    per (channel, customer) and per (channel, order) for the distinct counts.
    Channels without sales keep zeros.  Revenue descending, ties by channel.
    """
    chan = channel_customers(dim)
    per_order = (
        completed_orders_of(staged_orders)
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "order_id")
        .agg(F.sum("amount").alias("amount"))
    )
    sales = per_order.join(chan, "customer_id")
    # One pass over the sales: grouping sets give one row per (channel, order)
    # and one per (channel, customer); grouping_id tells them apart.
    keys = ["acquisition_channel", "order_id", "customer_id"]
    by_order_or_buyer = sales.groupingSets(
        [["acquisition_channel", "order_id"], ["acquisition_channel", "customer_id"]], *keys
    ).agg(F.sum("amount").alias("amount"), F.grouping_id(*keys).alias("level"))
    is_order = F.col("level") == 1
    totals = by_order_or_buyer.groupBy("acquisition_channel").agg(
        F.count_if(is_order).alias("completed_orders"),
        F.sum(F.when(is_order, F.col("amount"))).alias("revenue"),
        F.count_if(F.col("level") == 2).alias("purchasing_customers"),
    )
    counts = chan.groupBy("acquisition_channel").agg(F.count(F.lit(1)).alias("customers"))
    out = counts.join(totals, "acquisition_channel", "left")
    out = out.select(
        "acquisition_channel",
        F.col("customers").cast("bigint").alias("customers"),
        F.coalesce("completed_orders", F.lit(0)).cast("bigint").alias("completed_orders"),
        F.coalesce(F.col("revenue").cast(MONEY_SUM), zero_money()).alias("revenue"),
        F.coalesce("purchasing_customers", F.lit(0)).cast("bigint").alias("purchasing_customers"),
    )
    return channel_rates(out).orderBy(F.col("revenue").desc(), F.col("acquisition_channel").asc())


def channel_rates(totals: DataFrame) -> DataFrame:
    """The channel mart's totals with its two rates."""
    return totals.withColumns(
        {
            "customer_conversion_rate": ratio(F.col("purchasing_customers"), F.col("customers")),
            "revenue_per_customer": ratio(F.col("revenue"), F.col("customers")),
        }
    )


def completed_per_customer(staged_orders: DataFrame) -> DataFrame:
    """One row per customer with completed orders: first date, row count, revenue."""
    return (
        completed_orders_of(staged_orders)
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
            F.count(F.lit(1)).alias("completed_order_count"),
            F.sum("amount").alias("completed_amount"),
        )
    )


def customer_purchase_behavior(dim: DataFrame, staged_orders: DataFrame, keep_channel: bool = False) -> DataFrame:
    """Per dimension customer: first completed order date, completed row count and purchase flags."""
    per_customer = completed_per_customer(staged_orders)
    cols = ["customer_id", "signup_date", "signup_month"] + (["acquisition_channel"] if keep_channel else [])
    joined = dim.select(*cols).join(per_customer, "customer_id", "left")
    count = F.coalesce("completed_order_count", F.lit(0)).cast("bigint")
    return joined.select(
        *cols,
        "first_order_date",
        count.alias("completed_order_count"),
        (count > 0).alias("is_purchaser"),
        (count > 1).alias("is_repeat_purchaser"),
    )


def _cohort_measures(grouped) -> DataFrame:
    return grouped.agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("is_purchaser")).alias("purchasers"),
        F.count_if(F.col("is_repeat_purchaser")).alias("repeat_purchasers"),
    )


def cohort_rates(df: DataFrame) -> DataFrame:
    """The cohort marts' counts with their two rates."""
    return df.withColumns(
        {
            "purchase_rate": ratio(F.col("purchasers"), F.col("customers")),
            "repeat_purchase_rate": ratio(F.col("repeat_purchasers"), F.col("purchasers")),
        }
    )


def repeat_purchase(behavior: DataFrame) -> DataFrame:
    """Per signup month (null month last): customers, purchasers, repeat purchasers, two rates."""
    out = _cohort_measures(behavior.groupBy("signup_month"))
    return cohort_rates(out).orderBy(F.col("signup_month").asc_nulls_last())


def channel_month_cohorts(dim: DataFrame, staged_orders: DataFrame) -> DataFrame:
    """Repeat-purchase cohorts per (acquisition channel, signup month)."""
    behavior = customer_purchase_behavior(dim, staged_orders, keep_channel=True)
    out = _cohort_measures(
        behavior.where(F.col("acquisition_channel").isNotNull()).groupBy("acquisition_channel", "signup_month")
    )
    return cohort_rates(out).orderBy("acquisition_channel", F.col("signup_month").asc_nulls_last())


def events_by_type(staged_events: DataFrame) -> DataFrame:
    """Per event type (null its own row): event rows and distinct customers.

    Rows are first combined per (type, customer), so a customer with millions
    of events contributes one row to the shuffle.
    """
    per_customer = staged_events.groupBy("event_type", "customer_id").agg(F.count(F.lit(1)).alias("n"))
    return per_customer.groupBy("event_type").agg(
        F.sum("n").cast("bigint").alias("events"), F.count("customer_id").alias("customers")
    )


def orders_by_status(staged_orders: DataFrame) -> DataFrame:
    """Per order status (null its own row): rows, distinct orders, amount total, null amounts."""
    per_order = staged_orders.groupBy("order_status", "order_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("amount").alias("amount"),
        F.count_if(F.col("amount").isNull()).alias("nulls"),
    )
    return per_order.groupBy("order_status").agg(
        F.sum("n").cast("bigint").alias("order_rows"),
        F.count("order_id").alias("orders"),
        _money_total(F.col("amount")).alias("amount_total"),
        F.sum("nulls").cast("bigint").alias("null_amounts"),
    )


def monthly_growth(dim: DataFrame, staged_orders: DataFrame, staged_events: DataFrame) -> DataFrame:
    """Per calendar month of the activity range: new and activated customers, orders, revenue, order value.

    A customer activating on several days of a month counts once in it.
    """
    observed = activity_by_period(dim, staged_orders, staged_events, lambda day: F.trunc(day, "month"))
    months = _every_period(observed, "INTERVAL 1 MONTH")
    order_value = ratio(F.col("gross_revenue"), F.col("completed_orders"))
    return (
        months.select(F.date_format("period", "yyyy-MM").alias("month"), *months.columns[1:])
        .withColumn("average_order_value", order_value)
        .orderBy("month")
    )


def daily_growth_by_channel(dim: DataFrame, staged_orders: DataFrame, staged_events: DataFrame) -> DataFrame:
    """Daily acquisition, activation and revenue per customer channel; all-zero rows left out.

    Orders and events are reduced to distinct (day, customer[, order]) rows
    and meet the customer's channel in a single join; one aggregate per
    (day, channel, order) then separates activations from orders.
    """
    chan = channel_customers(dim)
    new = (
        dim.where(F.col("signup_date").isNotNull() & F.col("acquisition_channel").isNotNull())
        .groupBy(F.col("signup_date").alias("date"), "acquisition_channel")
        .agg(F.count(F.lit(1)).alias("new_customers"))
    )
    act_pairs = (
        activations_of(staged_events)
        .where(F.col("event_date").isNotNull() & F.col("customer_id").isNotNull())
        .select(F.col("event_date").alias("date"), "customer_id")
        .distinct()
        .select(
            "date",
            "customer_id",
            F.lit(False).alias("is_order"),
            F.lit(None).cast("string").alias("order_id"),
            F.lit(None).cast(MONEY_SUM).alias("amount"),
        )
    )
    per_order = (
        completed_orders_of(staged_orders)
        .where(F.col("order_date").isNotNull() & F.col("customer_id").isNotNull())
        .groupBy(F.col("order_date").alias("date"), "customer_id", "order_id")
        .agg(F.sum("amount").cast(MONEY_SUM).alias("amount"))
    )
    # Activation pairs (no order id) and completed orders meet the channel table
    # in one join; one aggregate per (day, channel, order) then separates them.
    orders = per_order.select(
        "date", "customer_id", F.lit(True).alias("is_order"), F.col("order_id").cast("string"), "amount"
    )
    by_order = (
        act_pairs.unionByName(orders)
        .join(chan, "customer_id")
        .groupBy("date", "acquisition_channel", "is_order", "order_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount"))
    )
    activity = by_order.groupBy("date", "acquisition_channel").agg(
        F.coalesce(F.sum(F.when(~F.col("is_order"), F.col("n"))), F.lit(0)).alias("activated_customers"),
        F.count_if(F.col("is_order")).alias("completed_orders"),
        F.sum(F.when(F.col("is_order"), F.col("amount"))).alias("amount_sum"),
    )
    keys = ["date", "acquisition_channel"]
    out = new.join(activity, keys, "full")
    out = out.select(
        "date",
        "acquisition_channel",
        F.coalesce("new_customers", F.lit(0)).cast("bigint").alias("new_customers"),
        F.coalesce("activated_customers", F.lit(0)).cast("bigint").alias("activated_customers"),
        F.coalesce("completed_orders", F.lit(0)).cast("bigint").alias("completed_orders"),
        F.coalesce(F.col("amount_sum").cast(MONEY_SUM), zero_money()).alias("gross_revenue"),
    )
    nonzero = (
        (F.col("new_customers") > 0)
        | (F.col("activated_customers") > 0)
        | (F.col("completed_orders") > 0)
        | (F.col("gross_revenue") != 0)
    )
    return out.where(nonzero).orderBy("date", "acquisition_channel")


def cohort_retention_curve(dim: DataFrame, staged_orders: DataFrame) -> DataFrame:
    """Share of each signup cohort buying in each month relative to its signup month."""
    cohorts = dim.where(F.col("signup_month").isNotNull()).select(
        "customer_id", "signup_month", month_index(F.col("signup_date")).alias("signup_index")
    )
    sizes = cohorts.groupBy("signup_month").agg(F.count(F.lit(1)).alias("cohort_customers"))
    active_months = (
        completed_orders_of(staged_orders)
        .where(F.col("order_date").isNotNull() & F.col("customer_id").isNotNull())
        .select("customer_id", month_index(F.col("order_date")).alias("order_index"))
        .distinct()
    )
    active = (
        active_months.join(cohorts, "customer_id")
        .select("signup_month", (F.col("order_index") - F.col("signup_index")).cast("int").alias("month_offset"))
        .groupBy("signup_month", "month_offset")
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    out = active.join(sizes, "signup_month")
    return out.select(
        "signup_month",
        "month_offset",
        F.col("cohort_customers").cast("bigint").alias("cohort_customers"),
        F.col("active_customers").cast("bigint").alias("active_customers"),
        ratio(F.col("active_customers"), F.col("cohort_customers")).alias("retention_rate"),
    ).orderBy("signup_month", "month_offset")


def customer_summary(dim: DataFrame, staged_orders: DataFrame, staged_events: DataFrame) -> DataFrame:
    """One profile row per dimension customer: orders, revenue, purchase dates, activation, events."""
    per_order = (
        staged_orders.where(F.col("customer_id").isNotNull())
        .withColumn("is_completed", F.col("order_status") == F.lit(COMPLETED))
        .groupBy("customer_id", "order_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if("is_completed").alias("completed_rows"),
            F.sum(F.when(F.col("is_completed"), F.col("amount"))).alias("revenue"),
            F.min(F.when(F.col("is_completed"), F.col("order_date"))).alias("first_order_date"),
            F.max(F.when(F.col("is_completed"), F.col("order_date"))).alias("last_order_date"),
        )
    )
    orders_agg = per_order.groupBy("customer_id").agg(
        F.sum("n").alias("order_rows"),
        F.count_if(F.col("completed_rows") > 0).alias("completed_orders"),
        F.sum("revenue").alias("revenue"),
        F.min("first_order_date").alias("first_order_date"),
        F.max("last_order_date").alias("last_order_date"),
    )
    events_agg = (
        staged_events.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.max(F.col("event_type") == F.lit(ACTIVATION)).alias("activated"),
            F.max("event_date").alias("last_event_date"),
        )
    )
    out = (
        dim.select("customer_id", "acquisition_channel", "plan", "signup_date")
        .join(orders_agg, "customer_id", "left")
        .join(events_agg, "customer_id", "left")
    )
    return out.select(
        "customer_id",
        "acquisition_channel",
        "plan",
        "signup_date",
        F.coalesce("order_rows", F.lit(0)).cast("bigint").alias("order_rows"),
        F.coalesce("completed_orders", F.lit(0)).cast("bigint").alias("completed_orders"),
        F.coalesce(F.col("revenue").cast(MONEY_SUM), zero_money()).alias("revenue"),
        "first_order_date",
        "last_order_date",
        F.coalesce("activated", F.lit(False)).alias("activated"),
        F.coalesce("events", F.lit(0)).cast("bigint").alias("events"),
        "last_event_date",
    )


def top_customers_by_revenue(dim: DataFrame, staged_orders: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` customers with the highest completed revenue, ranked (ties by id).

    ``orderBy(...).limit(k)`` plans as a per-partition top-k followed by a
    merge of ``k`` rows per partition, never a global sort or one-task window.
    """
    per_order = (
        completed_orders_of(staged_orders)
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "order_id")
        .agg(F.sum("amount").alias("amount"))
    )
    per_customer = per_order.groupBy("customer_id").agg(
        F.coalesce(F.sum("amount").cast(MONEY_SUM), zero_money()).alias("revenue"),
        F.count("order_id").alias("completed_orders"),
    )
    ranked = (
        per_customer.where(F.col("revenue") > 0)
        .join(dim.select("customer_id", "acquisition_channel"), "customer_id")
        .orderBy(F.col("revenue").desc(), F.col("customer_id").asc())
        .limit(k)
    )
    w = Window.orderBy(F.col("revenue").desc(), F.col("customer_id").asc())
    return ranked.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "customer_id",
        "acquisition_channel",
        "revenue",
        F.col("completed_orders").cast("bigint").alias("completed_orders"),
    )


def activation_latency(dim: DataFrame, staged_events: DataFrame) -> DataFrame:
    """Days from signup to first activation per channel: count, within 7 and 30 days, median.

    The median is exact: latencies are counted per (channel, latency) - a
    table bounded by the span of days, not by customers - and a running sum
    per channel finds the smallest latency reaching half the customers.
    """
    first_act = (
        activations_of(staged_events)
        .where(F.col("event_date").isNotNull() & F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.min("event_date").alias("first_activation"))
    )
    lat = (
        dim.where(F.col("acquisition_channel").isNotNull() & F.col("signup_date").isNotNull())
        .select("customer_id", "acquisition_channel", "signup_date")
        .join(first_act, "customer_id")
        .select("acquisition_channel", F.datediff("first_activation", "signup_date").alias("latency"))
    )
    hist = lat.groupBy("acquisition_channel", "latency").agg(F.count(F.lit(1)).alias("n"))
    w_total = Window.partitionBy("acquisition_channel")
    w_run = w_total.orderBy("latency").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = hist.withColumns({"total": F.sum("n").over(w_total), "running": F.sum("n").over(w_run)})
    return (
        hist.groupBy("acquisition_channel")
        .agg(
            F.first("total").cast("bigint").alias("activated_customers"),
            F.sum(F.when(F.col("latency") <= 7, F.col("n")).otherwise(0)).cast("bigint").alias("within_7_days"),
            F.sum(F.when(F.col("latency") <= 30, F.col("n")).otherwise(0)).cast("bigint").alias("within_30_days"),
            F.min(F.when(F.col("running") * 2 >= F.col("total"), F.col("latency"))).cast("int").alias("median_days"),
        )
        .orderBy("acquisition_channel")
    )


def signup_event_reconciliation(dim: DataFrame, staged_events: DataFrame) -> DataFrame:
    """Customers whose signup events are missing or disagree with their signup date."""
    signups = (
        staged_events.where((F.col("event_type") == F.lit(SIGNUP)) & F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.min("event_date").alias("first_signup_event_date"), F.count(F.lit(1)).alias("signup_events"))
    )
    out = dim.select("customer_id", "signup_date").join(signups, "customer_id", "left")
    out = out.select(
        "customer_id",
        "signup_date",
        "first_signup_event_date",
        F.coalesce("signup_events", F.lit(0)).cast("bigint").alias("signup_events"),
    )
    return out.where(
        (F.col("signup_events") == 0)
        | F.col("signup_date").isNull()
        | ~F.col("first_signup_event_date").eqNullSafe(F.col("signup_date"))
    )


def event_channel_mismatch(dim: DataFrame, staged_events: DataFrame) -> DataFrame:
    """Event rows per (customer's acquisition channel, event's own channel), known customers only."""
    per_customer = (
        staged_events.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", F.col("channel").alias("event_channel"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    joined = per_customer.join(dim.select("customer_id", "acquisition_channel"), "customer_id")
    out = joined.groupBy("acquisition_channel", "event_channel").agg(F.sum("n").cast("bigint").alias("events"))
    return out.withColumn(
        "matches",
        F.coalesce(F.col("acquisition_channel") == F.col("event_channel"), F.lit(False)),
    )


def weekly_growth(dim: DataFrame, staged_orders: DataFrame, staged_events: DataFrame) -> DataFrame:
    """Per ISO week (Monday start) of the activity range: new and activated customers, orders, revenue.

    Every week from the first to the last activity date is present; a
    customer activating on several days of a week counts once in it.
    """
    observed = activity_by_period(
        dim, staged_orders, staged_events, lambda day: F.date_trunc("week", day).cast("date")
    )
    weeks = _every_period(observed, "INTERVAL 7 DAY").withColumnRenamed("period", "week_start")
    return weeks.withColumn(
        "average_order_value", ratio(F.col("gross_revenue"), F.col("completed_orders"))
    ).orderBy("week_start")


def pro_share_by_channel(dim: DataFrame) -> DataFrame:
    """Per acquisition channel (non-null): customers, customers on the pro plan, and their share."""
    out = (
        dim.where(F.col("acquisition_channel").isNotNull())
        .groupBy("acquisition_channel")
        .agg(F.count(F.lit(1)).alias("customers"), F.count_if("is_pro").alias("pro_customers"))
    )
    return out.withColumn("pro_share", ratio(F.col("pro_customers"), F.col("customers"))).orderBy(
        "acquisition_channel"
    )

# Reference SQL (DuckDB) for the marts, over the raw tables.
_W = f"WITH {MODEL_TABLES_SQL}"

_CALENDAR = """
bounds AS (SELECT min(d) AS lo, max(d) AS hi FROM (
  SELECT signup_date AS d FROM dim UNION ALL SELECT order_date FROM stg_orders UNION ALL SELECT event_date FROM stg_events)),
cal AS (SELECT CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS date
        FROM bounds WHERE lo IS NOT NULL)"""

ACTIVITY_CALENDAR_SQL = f"{_W}, {_CALENDAR} SELECT date FROM cal"

CHANNEL_PERFORMANCE_SQL = f"""{_W},
cust AS (SELECT acquisition_channel, count(*) AS customers FROM dim WHERE acquisition_channel IS NOT NULL GROUP BY 1),
sales AS (SELECT d.acquisition_channel, count(DISTINCT o.order_id) AS completed_orders, sum(o.amount) AS revenue,
                 count(DISTINCT o.customer_id) AS purchasing_customers
          FROM stg_orders o JOIN dim d ON o.customer_id = d.customer_id
          WHERE o.order_status = 'completed' AND d.acquisition_channel IS NOT NULL GROUP BY 1)
SELECT c.acquisition_channel, c.customers, coalesce(s.completed_orders, 0) AS completed_orders,
       coalesce(s.revenue, 0) AS revenue, coalesce(s.purchasing_customers, 0) AS purchasing_customers,
       CAST(coalesce(s.purchasing_customers, 0) AS DOUBLE) / NULLIF(c.customers, 0) AS customer_conversion_rate,
       CAST(coalesce(s.revenue, 0) AS DOUBLE) / NULLIF(c.customers, 0) AS revenue_per_customer
FROM cust c LEFT JOIN sales s USING (acquisition_channel)
ORDER BY revenue DESC, acquisition_channel"""

_BEHAVIOR = """
behavior AS (
  SELECT d.customer_id, d.signup_date, d.signup_month, d.acquisition_channel, o.first_order_date,
         coalesce(o.n, 0) AS completed_order_count, coalesce(o.n, 0) > 0 AS is_purchaser,
         coalesce(o.n, 0) > 1 AS is_repeat_purchaser
  FROM dim d LEFT JOIN (SELECT customer_id, min(order_date) AS first_order_date, count(*) AS n FROM stg_orders
                        WHERE order_status = 'completed' GROUP BY 1) o ON d.customer_id = o.customer_id)"""

CUSTOMER_PURCHASE_BEHAVIOR_SQL = f"""{_W}, {_BEHAVIOR}
SELECT customer_id, signup_date, signup_month, first_order_date, completed_order_count, is_purchaser,
       is_repeat_purchaser FROM behavior"""

_COHORT_MEASURES = """count(*) AS customers, CAST(sum(CAST(is_purchaser AS INT)) AS BIGINT) AS purchasers,
       CAST(sum(CAST(is_repeat_purchaser AS INT)) AS BIGINT) AS repeat_purchasers,
       CAST(sum(CAST(is_purchaser AS INT)) AS DOUBLE) / NULLIF(count(*), 0) AS purchase_rate,
       CAST(sum(CAST(is_repeat_purchaser AS INT)) AS DOUBLE) / NULLIF(sum(CAST(is_purchaser AS INT)), 0)
         AS repeat_purchase_rate"""

REPEAT_PURCHASE_SQL = f"""{_W}, {_BEHAVIOR}
SELECT signup_month, {_COHORT_MEASURES} FROM behavior GROUP BY 1 ORDER BY 1 NULLS LAST"""

CHANNEL_MONTH_COHORTS_SQL = f"""{_W}, {_BEHAVIOR}
SELECT acquisition_channel, signup_month, {_COHORT_MEASURES} FROM behavior
WHERE acquisition_channel IS NOT NULL GROUP BY 1, 2"""

EVENTS_BY_TYPE_SQL = f"""{_W}
SELECT event_type, count(*) AS events, count(DISTINCT customer_id) AS customers FROM stg_events GROUP BY 1"""

ORDERS_BY_STATUS_SQL = f"""{_W}
SELECT order_status, count(*) AS order_rows, count(DISTINCT order_id) AS orders,
       coalesce(sum(amount), 0) AS amount_total, CAST(sum(CASE WHEN amount IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_amounts
FROM stg_orders GROUP BY 1"""

MONTHLY_GROWTH_SQL = f"""{_W}, {_CALENDAR},
months AS (SELECT strftime(CAST(unnest(generate_series(CAST(date_trunc('month', lo) AS TIMESTAMP),
                  CAST(date_trunc('month', hi) AS TIMESTAMP), INTERVAL 1 MONTH)) AS DATE), '%Y-%m') AS month
           FROM bounds WHERE lo IS NOT NULL),
n AS (SELECT strftime(signup_date, '%Y-%m') AS month, count(*) AS v FROM dim WHERE signup_date IS NOT NULL GROUP BY 1),
a AS (SELECT strftime(event_date, '%Y-%m') AS month, count(DISTINCT customer_id) AS v FROM stg_events
      WHERE event_type = 'activation' AND event_date IS NOT NULL GROUP BY 1),
r AS (SELECT strftime(order_date, '%Y-%m') AS month, count(DISTINCT order_id) AS v, sum(amount) AS s FROM stg_orders
      WHERE order_status = 'completed' AND order_date IS NOT NULL GROUP BY 1)
SELECT m.month, coalesce(n.v, 0) AS new_customers, coalesce(a.v, 0) AS activated_customers,
       coalesce(r.v, 0) AS completed_orders, coalesce(r.s, 0) AS gross_revenue,
       CAST(coalesce(r.s, 0) AS DOUBLE) / NULLIF(coalesce(r.v, 0), 0) AS average_order_value
FROM months m LEFT JOIN n USING (month) LEFT JOIN a USING (month) LEFT JOIN r USING (month)"""

DAILY_GROWTH_BY_CHANNEL_SQL = f"""{_W},
ch AS (SELECT customer_id, acquisition_channel FROM dim WHERE acquisition_channel IS NOT NULL),
n AS (SELECT signup_date AS date, acquisition_channel, count(*) AS v FROM dim
      WHERE signup_date IS NOT NULL AND acquisition_channel IS NOT NULL GROUP BY 1, 2),
a AS (SELECT e.event_date AS date, ch.acquisition_channel, count(DISTINCT e.customer_id) AS v
      FROM stg_events e JOIN ch USING (customer_id) WHERE e.event_type = 'activation' AND e.event_date IS NOT NULL GROUP BY 1, 2),
r AS (SELECT o.order_date AS date, ch.acquisition_channel, count(DISTINCT o.order_id) AS v, sum(o.amount) AS s
      FROM stg_orders o JOIN ch USING (customer_id) WHERE o.order_status = 'completed' AND o.order_date IS NOT NULL
      GROUP BY 1, 2),
k AS (SELECT date, acquisition_channel FROM n UNION SELECT date, acquisition_channel FROM a
      UNION SELECT date, acquisition_channel FROM r)
SELECT * FROM (
  SELECT k.date, k.acquisition_channel, coalesce(n.v, 0) AS new_customers, coalesce(a.v, 0) AS activated_customers,
         coalesce(r.v, 0) AS completed_orders, coalesce(r.s, 0) AS gross_revenue
  FROM k LEFT JOIN n USING (date, acquisition_channel) LEFT JOIN a USING (date, acquisition_channel)
  LEFT JOIN r USING (date, acquisition_channel))
WHERE new_customers > 0 OR activated_customers > 0 OR completed_orders > 0 OR gross_revenue <> 0"""

COHORT_RETENTION_CURVE_SQL = f"""{_W},
cohorts AS (SELECT customer_id, signup_month, year(signup_date) * 12 + month(signup_date) AS si FROM dim
            WHERE signup_month IS NOT NULL),
sizes AS (SELECT signup_month, count(*) AS cohort_customers FROM cohorts GROUP BY 1),
act AS (SELECT c.signup_month, CAST(year(o.order_date) * 12 + month(o.order_date) - c.si AS INTEGER) AS month_offset,
               count(DISTINCT o.customer_id) AS active_customers
        FROM stg_orders o JOIN cohorts c USING (customer_id)
        WHERE o.order_status = 'completed' AND o.order_date IS NOT NULL GROUP BY 1, 2)
SELECT a.signup_month, a.month_offset, s.cohort_customers, a.active_customers,
       CAST(a.active_customers AS DOUBLE) / s.cohort_customers AS retention_rate
FROM act a JOIN sizes s USING (signup_month)"""

CUSTOMER_SUMMARY_SQL = f"""{_W},
o AS (SELECT customer_id, count(*) AS order_rows,
             count(DISTINCT CASE WHEN order_status = 'completed' THEN order_id END) AS completed_orders,
             sum(CASE WHEN order_status = 'completed' THEN amount END) AS revenue,
             min(CASE WHEN order_status = 'completed' THEN order_date END) AS first_order_date,
             max(CASE WHEN order_status = 'completed' THEN order_date END) AS last_order_date
      FROM stg_orders GROUP BY 1),
e AS (SELECT customer_id, count(*) AS events, bool_or(coalesce(event_type = 'activation', false)) AS activated,
             max(event_date) AS last_event_date FROM stg_events GROUP BY 1)
SELECT d.customer_id, d.acquisition_channel, d.plan, d.signup_date, coalesce(o.order_rows, 0) AS order_rows,
       coalesce(o.completed_orders, 0) AS completed_orders, coalesce(o.revenue, 0) AS revenue,
       o.first_order_date, o.last_order_date, coalesce(e.activated, false) AS activated,
       coalesce(e.events, 0) AS events, e.last_event_date
FROM dim d LEFT JOIN o ON d.customer_id = o.customer_id LEFT JOIN e ON d.customer_id = e.customer_id"""

TOP_CUSTOMERS_BY_REVENUE_SQL = f"""{_W},
r AS (SELECT d.customer_id, d.acquisition_channel, sum(o.amount) AS revenue, count(DISTINCT o.order_id) AS completed_orders
      FROM dim d JOIN stg_orders o ON d.customer_id = o.customer_id WHERE o.order_status = 'completed' GROUP BY 1, 2)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY revenue DESC, customer_id) AS INTEGER) AS rank, customer_id,
         acquisition_channel, revenue, completed_orders FROM r WHERE revenue > 0)
WHERE rank <= 100"""

ACTIVATION_LATENCY_SQL = f"""{_W},
fa AS (SELECT customer_id, min(event_date) AS first_act FROM stg_events
       WHERE event_type = 'activation' AND event_date IS NOT NULL GROUP BY 1),
lat AS (SELECT d.acquisition_channel, datediff('day', d.signup_date, fa.first_act) AS latency
        FROM dim d JOIN fa USING (customer_id) WHERE d.acquisition_channel IS NOT NULL AND d.signup_date IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY acquisition_channel ORDER BY latency) AS pos,
                  count(*) OVER (PARTITION BY acquisition_channel) AS total FROM lat)
SELECT acquisition_channel, count(*) AS activated_customers,
       CAST(sum(CASE WHEN latency <= 7 THEN 1 ELSE 0 END) AS BIGINT) AS within_7_days,
       CAST(sum(CASE WHEN latency <= 30 THEN 1 ELSE 0 END) AS BIGINT) AS within_30_days,
       CAST(min(CASE WHEN pos * 2 >= total THEN latency END) AS INTEGER) AS median_days
FROM ranked GROUP BY 1"""

SIGNUP_EVENT_RECONCILIATION_SQL = f"""{_W},
s AS (SELECT customer_id, min(event_date) AS first_signup_event_date, count(*) AS signup_events
      FROM stg_events WHERE event_type = 'signup' GROUP BY 1)
SELECT d.customer_id, d.signup_date, s.first_signup_event_date, coalesce(s.signup_events, 0) AS signup_events
FROM dim d LEFT JOIN s ON d.customer_id = s.customer_id
WHERE s.signup_events IS NULL OR d.signup_date IS NULL
   OR s.first_signup_event_date IS DISTINCT FROM d.signup_date"""

EVENT_CHANNEL_MISMATCH_SQL = f"""{_W}
SELECT d.acquisition_channel, e.channel AS event_channel, count(*) AS events,
       coalesce(d.acquisition_channel = e.channel, false) AS matches
FROM stg_events e JOIN dim d ON e.customer_id = d.customer_id GROUP BY 1, 2"""


WEEKLY_GROWTH_SQL = f"""{_W}, {_CALENDAR},
weeks AS (SELECT DISTINCT CAST(date_trunc('week', date) AS DATE) AS week_start FROM cal),
n AS (SELECT CAST(date_trunc('week', signup_date) AS DATE) AS week_start, count(*) AS v FROM dim
      WHERE signup_date IS NOT NULL GROUP BY 1),
a AS (SELECT CAST(date_trunc('week', event_date) AS DATE) AS week_start, count(DISTINCT customer_id) AS v
      FROM stg_events WHERE event_type = 'activation' AND event_date IS NOT NULL GROUP BY 1),
r AS (SELECT CAST(date_trunc('week', order_date) AS DATE) AS week_start, count(DISTINCT order_id) AS v,
             sum(amount) AS s FROM stg_orders WHERE order_status = 'completed' AND order_date IS NOT NULL GROUP BY 1)
SELECT w.week_start, coalesce(n.v, 0) AS new_customers, coalesce(a.v, 0) AS activated_customers,
       coalesce(r.v, 0) AS completed_orders, coalesce(r.s, 0) AS gross_revenue,
       CAST(coalesce(r.s, 0) AS DOUBLE) / NULLIF(coalesce(r.v, 0), 0) AS average_order_value
FROM weeks w LEFT JOIN n USING (week_start) LEFT JOIN a USING (week_start) LEFT JOIN r USING (week_start)"""

PRO_SHARE_BY_CHANNEL_SQL = f"""{_W}
SELECT acquisition_channel, count(*) AS customers, count(*) FILTER (WHERE is_pro) AS pro_customers,
       CAST(count(*) FILTER (WHERE is_pro) AS DOUBLE) / count(*) AS pro_share
FROM dim WHERE acquisition_channel IS NOT NULL GROUP BY 1"""
