"""The three growth marts kept current while exports of customers, orders and events arrive.

Each batch compares the records that it changes with their state before, takes back
what they had added to the marts and adds what they are worth now.  A refund, an order
that moves to another day or a customer who turns out to have signed up earlier thus
corrects every mart, and no batch reads earlier exports again.

What is kept for this lies in tables of their own: the latest version of each order,
each customer's record with what they bought, and each customer's activation days.  A
batch adds the rows that it changed.  Every ``REWRITE_EVERY`` batches, the tables are
written anew with one row for each key, which bounds what a batch has to read.

Marts and the number of the last batch are published together.  A batch that is
repeated after a stop is left out if it was published, and done again from the same
state if not.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lifecycle_marts.functions.vocabulary import COMPLETED, MONEY, MONEY_SUM
from lifecycle_marts.operators.marts import activations_of, channel_rates, cohort_rates, growth_of_days
from lifecycle_marts.operators.models import latest_order_versions, survivor_key
from lifecycle_marts.operators.staging import stage_customers, stage_marketing_events, stage_orders
from lifecycle_marts.publication import publish, published, read_published, table_folder
from lifecycle_marts.sources.sinks import write_table
from lifecycle_marts.streaming import jobs as streams
from lifecycle_marts.workspace import write_version

REWRITE_EVERY = 50
MARTS = ("daily_growth", "channel_performance", "repeat_purchase")

_RECORD = (
    "struct<signup_date_missing: boolean, signup_date: date, acquisition_channel_missing: boolean, acquisition_channel: string, "
    "country_missing: boolean, country: string, plan_missing: boolean, plan: string>"
)
_ORDER = f"customer_id string, order_date date, order_status string, amount {MONEY}, ingested_at timestamp"
# Totals from which the marts follow; a day is observed while any record is dated on it.
_DAY_TOTALS = {"new_customers": "bigint", "activated_customers": "bigint", "completed_orders": "bigint", "records": "bigint", "amount_sum": MONEY_SUM}
_CHANNEL_TOTALS = {"customers": "bigint", "completed_orders": "bigint", "revenue": MONEY_SUM, "purchasing_customers": "bigint"}
_MONTH_TOTALS = {"customers": "bigint", "purchasers": "bigint", "repeat_purchasers": "bigint"}


class _State:
    """The latest values of each key, in a table to which every batch adds the rows that it changed.

    A batch that is repeated after a stop adds the same rows again, which changes no values.
    """

    def __init__(self, root: str, name: str, keys: str, values: str):
        self.folder, self.schema = f"{root}/state/{name}", f"{keys}, {values}"
        self.keys = [key.split()[0] for key in keys.split(", ")]

    def _rows(self, spark: SparkSession, last: int | None) -> DataFrame:
        if last is None:
            return spark.createDataFrame([], f"{self.schema}, batch int")
        rows = spark.read.schema(f"{self.schema}, batch int").parquet(self.folder).drop("version")
        return rows.where(F.col("batch").between(last - last % REWRITE_EVERY, last))

    def _same_key(self, left: DataFrame, right: DataFrame) -> Column:
        return reduce(Column.__and__, [left[key].eqNullSafe(right[f"_{key}"]) for key in self.keys])

    def with_before(self, changes: DataFrame, last: int | None) -> DataFrame:
        """``changes``, one row for each key, with the values after batch ``last`` as the struct ``before``, null for new keys."""
        rows = self._rows(changes.sparkSession, last)
        touched = changes.select(*[F.col(key).alias(f"_{key}") for key in self.keys])
        values = F.struct(*[c for c in rows.columns if c not in self.keys])
        before = rows.join(touched, self._same_key(rows, touched), "left_semi").groupBy(*[F.col(key).alias(f"_{key}") for key in self.keys])
        before = before.agg(F.max_by(values, "batch").alias("before"))
        return changes.join(before, self._same_key(changes, before), "left").drop(*[f"_{key}" for key in self.keys])

    def save(self, changes: DataFrame, batch: int, last: int | None) -> None:
        """Store the new values of changed keys; now and then those of all other keys too."""
        columns = [c for c in self._rows(changes.sparkSession, None).columns if c != "batch"]
        changes = changes.select(*columns)
        if batch % REWRITE_EVERY == 0 and last is not None:
            rows = self._rows(changes.sparkSession, last)
            changed = changes.select(*[F.col(key).alias(f"_{key}") for key in self.keys])
            values = F.max_by(F.struct(*[c for c in columns if c not in self.keys]), "batch").alias("now")
            others = rows.join(changed, self._same_key(rows, changed), "left_anti").groupBy(*self.keys).agg(values)
            changes = changes.unionByName(others.select(*self.keys, "now.*"))
        write_version(changes, f"{self.folder}/batch={batch}")


def _then_and_now(changed: DataFrame, now: Column) -> DataFrame:
    """What each change takes back, the struct ``before`` with ``sign`` -1, and what it adds, ``now`` with 1."""
    before = F.struct(F.lit(-1).alias("sign"), F.col("before").alias("value"))
    both = changed.select(F.explode(F.array(F.struct(F.lit(1).alias("sign"), now.alias("value")), before)).alias("part"))
    return both.select("part.*").where("value IS NOT NULL")


def _added(totals: DataFrame | None, changes: list[DataFrame], group: str, measures: dict[str, str]) -> DataFrame:
    """Totals after adding the ``changes`` of their measures."""
    parts = [*([totals.select(group, *measures)] if totals is not None else []), *changes]
    whole = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).groupBy(group)
    return whole.agg(*[F.coalesce(F.sum(name), F.lit(0)).cast(kind).alias(name) for name, kind in measures.items()])


class GrowthMarts:
    """Marts and their state under ``root``."""

    def __init__(self, root: str):
        self.root = root
        self.orders = _State(root, "orders", "order_id string", _ORDER)
        self.customers = _State(root, "customers", "customer_id string", f"record {_RECORD}, orders bigint, revenue {MONEY_SUM}")
        self.activations = _State(root, "activations", "customer_id string, event_date date", "seen boolean")

    def _changed_orders(self, orders: DataFrame, last: int | None) -> DataFrame:
        newest = latest_order_versions(stage_orders(orders))
        return self.orders.with_before(newest, last).where("before IS NULL OR before.ingested_at < ingested_at")

    def _changed_customers(self, customers: DataFrame, effects: DataFrame, last: int | None) -> DataFrame:
        """Customers with new records or orders: their surviving record, if there is one, and what they bought."""
        records = stage_customers(customers).groupBy("customer_id").agg(F.min(survivor_key()).alias("new_record"))
        bought = effects.where((F.col("value.order_status") == F.lit(COMPLETED)) & F.col("value.customer_id").isNotNull())
        bought = bought.groupBy(F.col("value.customer_id").alias("customer_id")).agg(
            F.sum("sign").alias("more_orders"), F.sum(F.col("sign") * F.col("value.amount")).alias("more_revenue")
        )
        changed = self.customers.with_before(records.join(bought, "customer_id", "full"), last)
        zero = F.lit(0)
        return changed.select(
            "customer_id",
            F.least("new_record", "before.record").alias("record"),
            (F.coalesce("before.orders", zero) + F.coalesce("more_orders", zero)).alias("orders"),
            (F.coalesce("before.revenue", zero) + F.coalesce("more_revenue", zero)).cast(MONEY_SUM).alias("revenue"),
            "before",
        )

    def take_in(self, batch: DataFrame, number: int) -> None:
        """Bring the marts up to date with a batch of raw records; ``dataset`` says what each row is."""
        spark, current = batch.sparkSession, published(batch.sparkSession, self.root)
        last = current.mark if current else None
        if last is not None and last >= number:
            return
        batch = batch.persist()
        customers, orders, events = (batch.where(F.col("dataset") == name) for name in ("customers", "orders", "marketing_events"))

        changed_orders = self._changed_orders(orders.select(*streams.RAW_ORDERS_SCHEMA.names), last).persist()
        order_values = ("customer_id", "order_date", "order_status", "amount", "ingested_at", F.lit(number).alias("batch"))
        effects = _then_and_now(changed_orders, F.struct(*order_values))
        changed_customers = self._changed_customers(customers.select(*streams.RAW_CUSTOMERS_SCHEMA.names), effects, last).persist()
        worth = _then_and_now(changed_customers, F.struct("record", "orders", "revenue", F.lit(number).alias("batch")))
        worth = worth.where("value.record IS NOT NULL").select("sign", "value.record.*", "value.orders", "value.revenue")
        events = stage_marketing_events(events.select(*streams.RAW_EVENTS_SCHEMA.names)).where("event_date IS NOT NULL")
        active = activations_of(events).where("customer_id IS NOT NULL").select("customer_id", "event_date", F.lit(True).alias("seen")).distinct()
        activated = self.activations.with_before(active, last).where("before IS NULL").persist()
        for state, changes in ((self.orders, changed_orders), (self.customers, changed_customers), (self.activations, activated)):
            state.save(changes, number, last)

        completed = F.when(F.col("value.order_status") == F.lit(COMPLETED), F.col("sign"))
        days = [
            worth.groupBy(F.col("signup_date").alias("date")).agg(F.sum("sign").alias("new_customers"), F.sum("sign").alias("records")),
            effects.groupBy(F.col("value.order_date").alias("date")).agg(
                F.sum(completed).alias("completed_orders"), F.sum(completed * F.col("value.amount")).alias("amount_sum"), F.sum("sign").alias("records")
            ),
            events.groupBy(F.col("event_date").alias("date")).agg(F.count(F.lit(1)).alias("records")),
            activated.groupBy(F.col("event_date").alias("date")).agg(F.count(F.lit(1)).alias("activated_customers")),
        ]
        days = [part.where("date IS NOT NULL") for part in days]
        buyers, again = (F.when(F.col("orders") > least, F.col("sign")) for least in (0, 1))
        channels = worth.where("acquisition_channel IS NOT NULL").groupBy("acquisition_channel").agg(
            F.sum("sign").alias("customers"), F.sum(F.col("sign") * F.col("orders")).alias("completed_orders"),
            F.sum(F.col("sign") * F.col("revenue")).alias("revenue"), F.sum(buyers).alias("purchasing_customers"),
        )
        months = worth.groupBy(F.date_format("signup_date", "yyyy-MM").alias("signup_month")).agg(
            F.sum("sign").alias("customers"), F.sum(buyers).alias("purchasers"), F.sum(again).alias("repeat_purchasers")
        )
        self._publish(spark, days, channels, months, number, first=last is None)
        for kept in (activated, changed_customers, changed_orders, batch):
            kept.unpersist()

    def _publish(self, spark: SparkSession, days: list[DataFrame], channels: DataFrame, months: DataFrame, number: int, first: bool) -> None:
        def totals(name: str) -> DataFrame | None:
            return None if first else read_published(spark, self.root, name)

        folders = {name: table_folder(spark, self.root, name) for name in ("day_totals", *MARTS)}
        day_totals = _added(totals("day_totals"), days, "date", _DAY_TOTALS).where("records > 0")
        write_table(day_totals.repartition(1), folders["day_totals"])
        observed = spark.read.parquet(folders["day_totals"]).drop("records").withColumnRenamed("date", "period")
        marts = {
            "daily_growth": growth_of_days(observed),
            "channel_performance": channel_rates(
                _added(totals("channel_performance"), [channels], "acquisition_channel", _CHANNEL_TOTALS).where("customers > 0")
            ),
            "repeat_purchase": cohort_rates(_added(totals("repeat_purchase"), [months], "signup_month", _MONTH_TOTALS).where("customers > 0")),
        }
        for name, mart in marts.items():
            # Moved together after they are added up, which several tasks do.
            write_table(mart.repartition(1).sortWithinPartitions(mart.columns[0]), folders[name])
        publish(spark, self.root, folders, mark=number)


def keep_growth_marts(spark: SparkSession, exports: dict[str, str], root: str, max_files_per_trigger: int | None = None, available_now: bool = True):
    """Keep the marts under ``root`` current with the files that arrive in the folders of ``exports``.

    ``exports`` has a folder for each of customers, orders and marketing_events.  Raises
    ``SourceSchemaError`` before reading records if files lack a required column.
    """
    schemas = {"customers": streams.RAW_CUSTOMERS_SCHEMA, "orders": streams.RAW_ORDERS_SCHEMA, "marketing_events": streams.RAW_EVENTS_SCHEMA}
    parts = [
        streams.read_raw_stream(spark, exports[name], schema, max_files_per_trigger).withColumn("dataset", F.lit(name)) for name, schema in schemas.items()
    ]
    stream = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    writer = stream.writeStream.option("checkpointLocation", f"{root}/checkpoint").foreachBatch(GrowthMarts(root).take_in)
    return streams.run_stream(writer, available_now)


def mart_cells(spark: SparkSession, root: str) -> DataFrame:
    """The current marts in long form: mart, group_value (its first column), measure and value."""
    cells = []
    for name in MARTS:
        mart = read_published(spark, root, name)
        group, *measures = mart.columns
        each = F.explode(F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in measures]))
        cells.append(mart.select(F.lit(name).alias("mart"), F.col(group).cast("string").alias("group_value"), each.alias("cell")).select("mart", "group_value", "cell.*"))
    return reduce(DataFrame.unionByName, cells)
