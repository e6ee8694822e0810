"""Reports that watch the data itself: unusual days, and loads whose values have drifted."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lifecycle_marts.functions.measures import utc_date
from lifecycle_marts.functions.vocabulary import MONEY_SUM

WATCHED_MEASURES = ("new_customers", "activated_customers", "completed_orders", "gross_revenue")
BASELINE_WEEKS = 13


def _median(values: Column) -> Column:
    """The middle one of an odd number of values."""
    return F.element_at(F.array_sort(values), F.lit(BASELINE_WEEKS // 2 + 1))


def unusual_days(daily_growth: DataFrame, times: int = 6) -> DataFrame:
    """Days of the daily mart that differ from the same weekday of the 13 weeks before.

    ``typical`` is the median of those 13 values and ``spread`` the median of their
    distances from it.  A value is unusual if it is more than ``times`` the spread, or
    ``times`` 1 if that is less, away from typical.  Each day is judged by earlier ones
    only; the first 13 weeks are not judged.
    """
    values = [F.struct(F.lit(name).alias("measure"), F.col(name).cast(MONEY_SUM).alias("value")) for name in WATCHED_MEASURES]
    rows = daily_growth.select("date", F.explode(F.array(*values)).alias("row")).select("date", "row.*")
    # One row for each day of the calendar and measure.
    weeks = Window.partitionBy("measure", F.dayofweek("date")).orderBy("date").rowsBetween(-BASELINE_WEEKS, -1)
    judged = rows.withColumn("baseline", F.collect_list("value").over(weeks)).where(F.size("baseline") == BASELINE_WEEKS)
    judged = judged.withColumn("typical", _median(F.col("baseline")))
    judged = judged.withColumn("spread", _median(F.transform("baseline", lambda x: F.abs(x - F.col("typical")))))
    far = F.abs(F.col("value") - F.col("typical")) > F.greatest("spread", F.lit(1).cast(MONEY_SUM)) * times
    return judged.where(far).select("date", "measure", "value", "typical", F.col("spread").cast(MONEY_SUM).alias("spread")).orderBy("date", "measure")


# Columns compared between loads, with their business date.
DRIFT_COLUMNS = {
    "raw_orders": (("order_status", "amount"), "order_date"),
    "raw_marketing_events": (("event_type", "channel"), "event_date"),
}
# A summary has a point at least wherever this share of the rows is passed.
SUMMARY_STEPS = 256
_LOAD = ["table_name", "column_name", "load_month"]
_VALUE = ["number", "text"]


def _values(staged: DataFrame, table: str) -> DataFrame:
    """Every checked value, as a number or a text, with its load; null has neither."""
    columns, date = DRIFT_COLUMNS[table]
    landed = utc_date(F.col("ingested_at"))
    checked = {name: F.col(name) for name in columns} | {"delay_days": F.datediff(landed, F.col(date))}
    texts = {name for name in columns if staged.schema[name].dataType.simpleString() == "string"}
    values = [
        F.struct(
            F.lit(name).alias("column_name"), (F.lit(None) if name in texts else value).cast("decimal(18,2)").alias("number"),
            (value if name in texts else F.lit(None)).cast("string").alias("text"),
        )
        for name, value in checked.items()
    ]
    rows = staged.select(F.date_format(landed, "yyyy-MM").alias("load_month"), F.explode(F.array(*values)).alias("value"))
    return rows.select(F.lit(table).alias("table_name"), "value.column_name", "load_month", "value.number", "value.text")


def load_summaries(staged: dict[str, DataFrame]) -> DataFrame:
    """How the checked values of each load are distributed, in a few hundred points.

    A load is what landed in one calendar month (UTC).  ``up_to`` is the number of its
    ``rows`` with at most the point's value; null comes first, text is in the order of
    its code points.  Between two points lies less than 1/256 of the rows.

    Values are counted first, and the counts sorted over all tasks.  Each task adds up
    its own range, and starts from the totals of the ranges before it.
    """
    rows = reduce(DataFrame.unionByName, [_values(table, name) for name, table in staged.items()])
    counts = rows.groupBy(*_LOAD, *_VALUE).agg(F.count(F.lit(1)).alias("count")).checkpoint()
    ranges = counts.repartitionByRange(*_LOAD, *_VALUE).withColumn("range", F.spark_partition_id()).checkpoint()
    earlier = Window.partitionBy(*_LOAD).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranges.groupBy(*_LOAD, "range").agg(F.sum("count").alias("total"))
    totals = totals.select(
        *_LOAD, "range", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before"), F.sum("total").over(Window.partitionBy(*_LOAD)).alias("rows")
    )
    running = F.sum("count").over(Window.partitionBy(*_LOAD, "range").orderBy(*_VALUE))
    points = ranges.withColumn("running", running).join(F.broadcast(totals), [*_LOAD, "range"]).withColumn("up_to", F.col("before") + F.col("running"))
    step = lambda passed: F.floor(passed * SUMMARY_STEPS / F.col("rows"))
    return points.where(step(F.col("up_to")) > step(F.col("up_to") - F.col("count"))).select(*_LOAD, *_VALUE, "up_to", "rows")


def load_drift(summaries: DataFrame) -> DataFrame:
    """Each load compared with the latest one before, from ``load_summaries`` alone.

    ``shift`` is the greatest difference between the shares of rows up to any value, at
    most 2/256 off.  Small loads differ by chance; ``drifted`` allows for that.
    """
    order = Window.partitionBy("table_name", "column_name").orderBy("load_month")
    loads = summaries.select(*_LOAD, "rows").distinct()
    loads = loads.withColumns({"next_month": F.lead("load_month").over(order), "previous_rows": F.lag("rows").over(order)})
    share = F.col("up_to") / F.col("rows")
    own = summaries.select(*_LOAD, *_VALUE, share.alias("share"))
    # The points of the load before, under the name of the load that it is compared with.
    before = own.join(loads.select(*_LOAD, "next_month"), _LOAD).where("next_month IS NOT NULL")
    before = before.select("table_name", "column_name", F.col("next_month").alias("load_month"), *_VALUE, F.col("share").alias("previous_share"))
    up_to = Window.partitionBy(*_LOAD).orderBy(*_VALUE)
    both = own.unionByName(before, allowMissingColumns=True).select(
        *_LOAD, *[F.coalesce(F.last(name, ignorenulls=True).over(up_to), F.lit(0.0)).alias(name) for name in ("share", "previous_share")]
    )
    shifts = both.groupBy(*_LOAD).agg(F.max(F.abs(F.col("share") - F.col("previous_share"))).alias("shift"))
    chance = 0.05 + 1.7 * F.sqrt(1 / F.col("rows") + 1 / F.col("previous_rows"))
    return (
        loads.where("previous_rows IS NOT NULL").join(shifts, _LOAD)
        .select(*_LOAD, "rows", "previous_rows", "shift", (F.col("shift") > chance).alias("drifted")).orderBy(*_LOAD)
    )
