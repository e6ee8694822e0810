"""A build that publishes despite bad records, which it sets aside with their reasons.

Repeated deliveries are settled first: one row for each customer, the latest
version of each order, one row for each event.  Records that would fail the
quality gate then go to the table ``quarantine``; the others pass the gate and
give the six tables of the batch build.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lifecycle_marts.functions.text import parse_amount_text
from lifecycle_marts.functions.vocabulary import MONEY_SUM
from lifecycle_marts.model import LifecycleModel
from lifecycle_marts.operators.models import DIM_COLUMNS, dim_customer, latest_order_versions, with_signup_columns
from lifecycle_marts.operators.quality import QualityCheckError, quality_gate
from lifecycle_marts.operators.staging import fails_staging, stage_customers
from lifecycle_marts.plans.batch_build import write_model
from lifecycle_marts.sources.tables import SourceSet, assert_source_columns
from lifecycle_marts.workspace import checkpoint_root

REPORT_SCHEMA = f"table_name string, rows bigint, revenue {MONEY_SUM}"

_REASON = "_set_aside_because"


class SettledModel(LifecycleModel):
    """The model of sources whose customers are already one row for each id."""

    @cached_property
    def dim(self) -> DataFrame:
        return with_signup_columns(self.customers)


def settle_deliveries(raw: SourceSet) -> SourceSet:
    """One record for each id; orders and events keep their raw text.

    Records are picked by an aggregate over whole rows, so that the result does
    not depend on the order of the rows and repeated ones are combined early.
    """
    events = raw.marketing_events
    rest = [c for c in events.columns if c != "event_id"]
    return SourceSet(
        customers=dim_customer(stage_customers(raw.customers)).select(*DIM_COLUMNS),
        orders=latest_order_versions(raw.orders),
        marketing_events=events.groupBy("event_id").agg(F.min(F.struct(*rest)).alias("row")).select("event_id", "row.*"),
    )


def _reasons() -> dict[str, tuple[str, Column]]:
    """For each dataset: its id column and why a record is set aside, null if it is not."""
    no_date = F.when(F.col("signup_date").isNull(), "signup_date is missing")
    bad_order = (
        F.when(fails_staging(F.col("order_date"), "date"), "order_date is not a date")
        .when(fails_staging(F.col("amount"), "money"), "amount is not a number")
        .when(parse_amount_text(F.col("amount").cast("string")) < 0, "amount is negative")
    )
    bad_event = F.when(fails_staging(F.col("event_date"), "date"), "event_date is not a date")
    return {"customers": ("customer_id", no_date), "orders": ("order_id", bad_order), "marketing_events": ("event_id", bad_event)}


def quarantine_build(spark: SparkSession, raw: SourceSet, output_dir: str, fmt: str = "csv") -> DataFrame:
    """Write the six tables and ``quarantine`` under ``output_dir``; returns table_name, rows and revenue of each.

    ``quarantine`` has dataset, record_id, reason and record, the record as JSON.
    Raises ``SourceSchemaError`` if a required column is missing and
    ``QualityCheckError`` if the other records still fail a check, before any
    table is written.  ``read_published`` reads the tables.
    """
    assert_source_columns(raw)
    checkpoint_root(spark)
    good, bad = {}, []
    for dataset, records in settle_deliveries(raw).as_dict().items():
        key, reason = _reasons()[dataset]
        # Stored, since the gate and all tables read the records again.
        judged = records.withColumn(_REASON, reason).checkpoint()
        good[dataset] = judged.where(F.col(_REASON).isNull()).drop(_REASON)
        bad.append(judged.where(F.col(_REASON).isNotNull()).select(
            F.lit(dataset).alias("dataset"), F.col(key).alias("record_id"), F.col(_REASON).alias("reason"),
            F.to_json(F.struct(*records.columns), {"ignoreNullFields": "false"}).alias("record"),
        ))
    model = SettledModel(SourceSet(**good))
    failed = quality_gate(model.raw, model.customers, model.dim, model.fct_order, model.fct_event).where("NOT passed").collect()
    if failed:
        raise QualityCheckError("Quality gate failed: " + "; ".join(f"{r.table_name}.{r.column_name} {r.check_name}" for r in failed))
    written = write_model(model, output_dir, fmt, {"quarantine": reduce(DataFrame.unionByName, bad)})
    return spark.createDataFrame([(name, *totals) for name, totals in sorted(written.items())], REPORT_SCHEMA)
