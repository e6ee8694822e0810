"""Credit for purchases to every channel on the way to them, by a Markov chain over channels."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lifecycle_marts.functions.vocabulary import CLICK, MONEY_SUM
from lifecycle_marts.operators.marts import completed_orders_of
from lifecycle_marts.operators.models import latest_order_versions

START, PURCHASE, END = "start", "purchase", "end"


def click_days(staged_orders: DataFrame, staged_events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clicks, and one row for each customer and day with clicks or completed orders.

    Days have the first and the last click, the day's revenue and ``leads_to``, the
    first day with orders from then on.  Clicks with the same ``leads_to`` make a journey.
    """
    clicks = staged_events.where(
        (F.col("event_type") == F.lit(CLICK)) & F.col("customer_id").isNotNull() & F.col("event_date").isNotNull() & F.col("channel").isNotNull()
    )
    channel = F.substring_index("channel", "?", 1).alias("channel")
    clicks = clicks.select("customer_id", F.col("event_date").alias("day"), "ingested_at", "event_id", channel).distinct()
    click = F.struct("ingested_at", "event_id", "channel")
    per_day = clicks.groupBy("customer_id", "day").agg(F.min(click).alias("first"), F.max(click).alias("last"))
    orders = completed_orders_of(latest_order_versions(staged_orders)).groupBy("customer_id", F.col("order_date").alias("day"))
    orders = orders.agg(F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY_SUM).alias("revenue"))
    days = per_day.unionByName(orders, allowMissingColumns=True).groupBy("customer_id", "day").agg(
        F.max("first.channel").alias("first"), F.max("last.channel").alias("last"), F.max("revenue").alias("revenue")
    )
    following = Window.partitionBy("customer_id").orderBy("day").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    ordered = F.when(F.col("revenue").isNotNull(), F.col("day"))
    return clicks, days.withColumn("leads_to", F.when(F.col("day").isNotNull(), F.min(ordered).over(following)))


def channel_steps(clicks: DataFrame, days: DataFrame) -> DataFrame:
    """How often each step occurs over all journeys: source, target and steps.

    Steps within a day and from one day to the next are counted apart, so that no
    window holds more than one day's clicks or one customer's days.
    """
    order = Window.partitionBy("customer_id", "day").orderBy("ingested_at", "event_id")
    within = clicks.select(F.col("channel").alias("source"), F.lead("channel").over(order).alias("target")).where("target IS NOT NULL")
    journey = Window.partitionBy("customer_id", "leads_to").orderBy("day")
    clicked = days.where("first IS NOT NULL").select(
        F.lag("last").over(journey).alias("previous"), "first", "last", F.lead("first").over(journey).alias("next"), "leads_to"
    )
    arrives = clicked.where("previous IS NULL").select(F.lit(START).alias("kind"), F.lit(None).cast("string").alias("source"), F.col("first").alias("target"))
    leaves = clicked.select(
        F.when(F.col("next").isNotNull(), "channel").when(F.col("leads_to").isNotNull(), PURCHASE).otherwise(END).alias("kind"),
        F.col("last").alias("source"), F.col("next").alias("target"),
    )
    steps = within.withColumn("kind", F.lit("channel")).unionByName(arrives).unionByName(leaves)
    return steps.groupBy("kind", "source", "target").agg(F.count(F.lit(1)).alias("steps"))


def removal_effects(steps: list[tuple[str, str | None, str | None, int]]) -> dict[str, float | None]:
    """By which share purchases would be rarer without each channel; null if there are none.

    ``steps`` are rows of ``channel_steps``.  A purchase is lost with a channel if its
    journey passes there, which has the chance of ever getting there from the start
    times that of a purchase from there.
    """
    channels = sorted({source for _, source, _, _ in steps if source is not None})
    number = {channel: n for n, channel in enumerate(channels)}
    begins, buys, moves = np.zeros(len(channels)), np.zeros(len(channels)), np.zeros((len(channels), len(channels)))
    totals = np.zeros(len(channels))
    for kind, source, target, count in steps:
        if kind == START:
            begins[number[target]] += count
            continue
        totals[number[source]] += count
        if kind == PURCHASE:
            buys[number[source]] += count
        elif kind != END:
            moves[number[source], number[target]] += count
    if not buys.sum():
        return dict.fromkeys(channels)
    visits = np.linalg.inv(np.eye(len(channels)) - moves / totals[:, None])
    bought = visits @ (buys / totals)
    begins /= begins.sum()
    reached = begins @ visits / np.diag(visits)
    return dict(zip(channels, (reached * bought / (begins @ bought)).tolist(), strict=True))


def path_attribution(staged_orders: DataFrame, staged_events: DataFrame) -> DataFrame:
    """Revenue of completed orders shared among the channels of the clicks that led to them.

    A click leads to its customer's next day with orders.  Clicks that lead to the same
    day are one journey, those that lead to none are one that ends without purchase.
    ``effect`` tells by which share purchases would be rarer if every journey ended
    where it comes to the channel, and revenue is shared in proportion.  Orders without
    a click before them share the null channel.

    Only the number of steps between each two channels comes to the driver.
    """
    clicks, days = click_days(staged_orders, staged_events)
    days = days.persist()
    effects = removal_effects([tuple(row) for row in channel_steps(clicks, days).collect()])
    # A day's orders were led to if any click leads there.
    led = days.groupBy("customer_id", "leads_to").agg(F.max(F.col("first").isNotNull()).alias("led"), F.sum("revenue").alias("revenue"))
    led = led.withColumn("led", F.coalesce("led", F.lit(False)) & F.col("leads_to").isNotNull() & F.col("customer_id").isNotNull())
    revenue = {row["led"]: float(row["revenue"] or 0) for row in led.groupBy("led").agg(F.sum("revenue").alias("revenue")).collect()}
    days.unpersist()
    whole = sum(effect or 0 for effect in effects.values())
    rows = [(channel, effect, revenue.get(True, 0.0) * effect / whole if effect else 0.0) for channel, effect in effects.items()]
    rows.append((None, None, revenue.get(False, 0.0)))
    return staged_orders.sparkSession.createDataFrame(rows, "click_channel string, effect double, revenue double")
