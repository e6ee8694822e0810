"""A stored daily growth mart that takes in newly landed and late records.

The mart is small, one row per day, but a day's distinct customers and orders
can only be counted over all of its rows.  A refresh therefore counts those days
anew on which a new row is dated, and leaves all others as they are stored.
Each refresh that changes anything publishes a new version of the mart.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lifecycle_marts.functions.vocabulary import MONEY_SUM
from lifecycle_marts.operators.marts import activity_by_period, daily_growth, growth_of_days, zero_money
from lifecycle_marts.workspace import read_latest, write_version

DEFAULT_CUTOFF = dt.datetime(2025, 12, 1, tzinfo=dt.timezone.utc)

MEASURES = ("new_customers", "activated_customers", "completed_orders", "gross_revenue")


def _known(column: str, cutoff: dt.datetime) -> Column:
    """Whether a row counts as landed before ``cutoff``; customers have no landing time but their signup date."""
    limit = F.lit(cutoff.astimezone(dt.timezone.utc).date()) if column == "signup_date" else F.timestamp_micros(
        F.lit(round(cutoff.timestamp() * 1_000_000))
    )
    return F.coalesce(F.col(column) < limit, F.lit(False))


def store_daily_growth(table_dir: str, dim: DataFrame, staged_orders: DataFrame, staged_events: DataFrame, cutoff: dt.datetime) -> None:
    """Store the mart over the rows known before ``cutoff``."""
    known = dim.where(_known("signup_date", cutoff)), *(t.where(_known("ingested_at", cutoff)) for t in (staged_orders, staged_events))
    write_version(daily_growth(*known), table_dir)


def refresh_daily_growth(
    spark: SparkSession, table_dir: str, dim: DataFrame, staged_orders: DataFrame, staged_events: DataFrame, since: dt.datetime
) -> DataFrame:
    """Bring the mart at ``table_dir`` up to date with the rows that landed at or after ``since``.

    The tables hold all rows, the earlier ones too.  Returns the days that were
    added or changed, with ``revenue_change``.  Rows that the mart has already
    taken in change nothing, so ``since`` may lie too early but not too late.
    """
    stored = read_latest(spark, table_dir)
    tables = (dim, "signup_date", "signup_date"), (staged_orders, "order_date", "ingested_at"), (staged_events, "event_date", "ingested_at")
    days = None
    for table, date, landed in tables:
        new = table.where(~_known(landed, since) & F.col(date).isNotNull()).select(F.col(date).alias("day"))
        days = new if days is None else days.unionByName(new)
    days = days.distinct().checkpoint()

    # One row per calendar day, so the days are small however many rows landed.
    affected = [t.join(F.broadcast(days), F.col(date) == F.col("day"), "left_semi") for t, date, _ in tables]
    counted = activity_by_period(*affected, lambda day: day)
    kept = stored.join(days, F.col("date") == F.col("day"), "left_anti").select(
        F.col("date").alias("period"), *MEASURES[:3], F.col("gross_revenue").alias("amount_sum")
    )
    before = stored.select(F.col("date").alias("stored_date"), F.struct(*MEASURES).alias("stored"))
    refreshed = growth_of_days(kept.unionByName(counted)).join(before, F.col("date") == F.col("stored_date"), "left")
    change = F.col("gross_revenue") - F.coalesce("stored.gross_revenue", zero_money())
    changed = (
        refreshed.where(~F.struct(*MEASURES).eqNullSafe(F.col("stored")))
        .select(*stored.columns, change.cast(MONEY_SUM).alias("revenue_change"))
        .checkpoint()
    )
    if not changed.isEmpty():
        same = stored.join(changed.select("date"), "date", "left_anti")
        write_version(same.unionByName(changed.drop("revenue_change")).orderBy("date"), table_dir)
    return changed.orderBy("date")
