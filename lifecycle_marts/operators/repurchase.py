"""The chance that a past buyer buys again soon.

The model learns from an earlier day, whose outcomes are known by now: who had
bought by then, how recently and how often, and who bought again within the
horizon.  Buyers with about the same history share a cell, and the regression is
fitted to the counts of the cells, so its cost does not grow with the customers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lifecycle_marts.operators.marts import completed_orders_of
from lifecycle_marts.workspace import checkpoint_root

DEFAULT_DAY = dt.date(2025, 9, 30)
HORIZON_DAYS = 90

_STEPS = 4
"""Cells for each doubling of a history's days and orders."""

_HISTORY = ("recency", "age", "orders")


def _histories(staged_orders: DataFrame, days: dict[str, dt.date], horizon: int, day: dt.date) -> DataFrame:
    """One row per customer: for each of ``days`` what was known at its end, and whether the customer bought after it.

    Outcomes of days before ``day`` are those known at the end of ``day``.
    """
    date = F.col("order_date")

    def landed_by(last: dt.date) -> Column:
        end = dt.datetime.combine(last + dt.timedelta(days=1), dt.time(), dt.timezone.utc)
        return F.col("ingested_at") < F.timestamp_micros(F.lit(int(end.timestamp()) * 1_000_000))

    per_order, per_customer = [], []
    for name, last in days.items():
        known = (date <= F.lit(last)) & landed_by(last)
        after = (date > F.lit(last)) & (date <= F.lit(last + dt.timedelta(days=horizon)))
        if last < day:
            after = after & landed_by(day)
        per_order += [
            F.min(F.when(known, date)).alias(f"{name}_first"), F.max(F.when(known, date)).alias(f"{name}_last"),
            F.coalesce(F.bool_or(after), F.lit(False)).alias(f"{name}_bought"),
        ]
        per_customer.append(F.struct(
            F.min(f"{name}_first").alias("first"), F.max(f"{name}_last").alias("last"),
            F.count(f"{name}_last").alias("orders"), F.bool_or(f"{name}_bought").alias("bought"),
        ).alias(name))
    orders = completed_orders_of(staged_orders).where(F.col("customer_id").isNotNull() & date.isNotNull())
    return orders.groupBy("customer_id", "order_id").agg(*per_order).groupBy("customer_id").agg(*per_customer)


def _cell(history: str, last: dt.date) -> list[Column]:
    """Logarithms of days since the last order, days since the first one and orders, in steps."""
    recency, age = (F.datediff(F.lit(last), F.col(f"{history}.{x}")) + 1 for x in ("last", "first"))
    values = zip(_HISTORY, (recency, age, F.col(f"{history}.orders")), strict=True)
    return [(F.round(F.log2(value) * _STEPS) / _STEPS).alias(name) for name, value in values]


def _fitted_chance(cells: DataFrame) -> Column:
    """The chance to buy as a function of a cell, from ``cells`` with their ``buyers`` and ``others``."""
    buyers, others = cells.agg(F.coalesce(F.sum("buyers"), F.lit(0)), F.coalesce(F.sum("others"), F.lit(0))).first()
    if not buyers or not others:
        return F.lit((buyers + 1) / (buyers + others + 2))
    outcomes = cells.select(*_HISTORY, F.explode(F.create_map(F.lit(1.0), "buyers", F.lit(0.0), "others")).alias("label", "weight"))
    rows = VectorAssembler(inputCols=list(_HISTORY), outputCol="features").transform(outcomes.where("weight > 0"))
    model = LogisticRegression(weightCol="weight", regParam=1e-4).fit(rows)
    total = F.lit(float(model.intercept))
    for name, weight in zip(_HISTORY, model.coefficients, strict=True):
        total = total + F.col(name) * float(weight)
    return 1 / (1 + F.exp(-total))


def repurchase_scores(dim: DataFrame, staged_orders: DataFrame, day: dt.date = DEFAULT_DAY, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Every customer who had bought by the end of ``day`` (UTC), with the chance of another order within ``horizon`` days.

    Returns customer_id, prior_orders, last_order_date, bought (what happened, as
    far as it has landed by now) and score.  Nothing that landed after ``day``
    affects a score.  If no earlier outcomes are known, or all are alike, every
    customer has the same score.
    """
    checkpoint_root(dim.sparkSession)
    earlier = day - dt.timedelta(days=horizon)
    histories = _histories(staged_orders, {"past": earlier, "now": day}, horizon, day)
    histories = histories.join(dim.select("customer_id"), "customer_id", "left_semi").checkpoint()
    cells = histories.where("past.orders > 0").groupBy(*_cell("past", earlier)).agg(
        F.count_if("past.bought").cast("double").alias("buyers"), F.count_if(~F.col("past.bought")).cast("double").alias("others")
    )
    chance = _fitted_chance(cells.checkpoint())
    return histories.where("now.orders > 0").select("customer_id", "now", *_cell("now", day)).select(
        "customer_id", F.col("now.orders").alias("prior_orders"), F.col("now.last").alias("last_order_date"), "now.bought", chance.alias("score")
    )
