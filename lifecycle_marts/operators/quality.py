"""Data-quality checks.

Each check returns its violations as a DataFrame; ``assert_*`` forms raise
instead.  The gate evaluates every check as one aggregate per table and
returns one row per check, so a build can refuse to write before any output
exists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lifecycle_marts.operators.joins import rows_with_unknown_keys
from lifecycle_marts.operators.models import MODEL_TABLES_SQL
from lifecycle_marts.operators.staging import STAGING_AUDIT_SQL, fails_staging
from lifecycle_marts.sources.tables import SourceSet


class QualityCheckError(AssertionError):
    """A data-quality check found violations."""


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """``key_value, occurrences`` for every key on more than one row; two nulls repeat."""
    return (
        df.groupBy(F.col(key).alias("key_value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def check_unique(staged_customers: DataFrame, fct_order: DataFrame, fct_event: DataFrame) -> DataFrame:
    """Repeated ``customer_id``, ``order_id`` and ``event_id`` values, per table."""
    parts = [
        ("stage_customers", staged_customers, "customer_id"),
        ("fct_order", fct_order, "order_id"),
        ("fct_marketing_event", fct_event, "event_id"),
    ]
    out = None
    for name, df, key in parts:
        rep = repeated_keys(df, key).select(
            F.lit(name).alias("table_name"), F.col("key_value").cast("string"), "occurrences"
        )
        out = rep if out is None else out.unionByName(rep)
    return out


NOT_NULL_COLUMNS = ("customer_id", "signup_date", "acquisition_channel")


def check_not_null(dim: DataFrame, columns: tuple[str, ...] = NOT_NULL_COLUMNS) -> DataFrame:
    """Null rows of each checked column, in argument order; one pass over ``dim``.

    An empty string is not null; a floating NaN counts as missing.
    """
    counts = []
    for name in columns:
        missing = F.col(name).isNull()
        if isinstance(dim.schema[name].dataType, (T.FloatType, T.DoubleType)):
            missing = missing | F.isnan(name)
        counts.append(F.count_if(missing).alias(name))
    wide = dim.agg(*counts)
    stack = ", ".join(f"{i + 1}, '{name}', `{name}`" for i, name in enumerate(columns))
    return wide.selectExpr(f"stack({len(columns)}, {stack}) as (position, column_name, null_rows)").select(
        F.col("position").cast("int"), "column_name", F.col("null_rows").cast("bigint")
    )


def check_non_negative(fct_order: DataFrame, column: str = "amount") -> DataFrame:
    """Order rows with a negative amount; zero and null pass."""
    return fct_order.where(F.col(column) < 0).select(
        "order_id", "customer_id", "order_date", "order_status", column
    )


def check_references(dim: DataFrame, staged_orders: DataFrame, staged_events: DataFrame) -> DataFrame:
    """Orders and events whose customer is not in the dimension (null ids included).

    Only distinct customer ids meet the dimension; the unknown ids found there
    are broadcast back (after a size check) to pick the orphan rows, so a
    customer holding a large share of the events is never shuffled.
    """
    orphans_o = rows_with_unknown_keys(staged_orders, dim, "customer_id").select(
        F.lit("stage_orders").alias("table_name"), F.col("order_id").alias("row_id"), "customer_id"
    )
    orphans_e = rows_with_unknown_keys(staged_events, dim, "customer_id").select(
        F.lit("stage_marketing_events").alias("table_name"), F.col("event_id").alias("row_id"), "customer_id"
    )
    return orphans_o.unionByName(orphans_e)


def check_many_to_one(staged_customers: DataFrame) -> DataFrame:
    """Customer ids on more than one staged row, with their distinct non-null channels."""
    per_channel = (
        staged_customers.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "acquisition_channel")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_channel.groupBy("customer_id")
        .agg(F.sum("n").cast("bigint").alias("rows"), F.count("acquisition_channel").alias("channels"))
        .where(F.col("rows") > 1)
    )


def duplicate_deliveries(raw: SourceSet) -> DataFrame:
    """Source ids delivered more than once, with the number of distinct whole-row versions.

    Rows are first grouped by every column (nulls equal), then by id.
    """
    parts = []
    for table_name, df, key in (
        ("raw_customers", raw.customers, "customer_id"),
        ("raw_orders", raw.orders, "order_id"),
        ("raw_marketing_events", raw.marketing_events, "event_id"),
    ):
        versions = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
        per_id = (
            versions.groupBy(key)
            .agg(F.sum("n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_versions"))
            .where(F.col("rows") > 1)
        )
        parts.append(
            per_id.select(
                F.lit(table_name).alias("table_name"),
                F.col(key).cast("string").alias("id"),
                "rows",
                F.col("distinct_versions").cast("bigint"),
            )
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _gate_rows(totals: DataFrame, checks: list[tuple[str, str, str, str]]) -> DataFrame:
    """Unpivot one row of totals into ``(table_name, check_name, column_name, violations)`` rows."""
    args = ", ".join(f"'{table}', '{check}', '{column}', CAST(`{measure}` AS BIGINT)" for measure, table, check, column in checks)
    return totals.selectExpr(f"stack({len(checks)}, {args}) AS (table_name, check_name, column_name, violations)")


def _unparseable(text_column: str, kind: str):
    return F.count_if(fails_staging(F.col(text_column), kind))


def quality_gate(
    raw: SourceSet,
    staged_customers: DataFrame,
    dim: DataFrame,
    fct_order: DataFrame,
    fct_event: DataFrame,
) -> DataFrame:
    """Ten checks that must all pass before a build writes: ``table_name, check_name,
    column_name, violations, passed``.

    Each table is read once for all its checks: the dimension and facts are
    grouped once by their key (carrying the row-level counts they need) and
    reduced to one row, each raw table is scanned once for its unparseable
    values, and the single rows are unpivoted into check rows.
    """
    dim_totals = (
        dim.groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("signup_date").isNull()).alias("null_signup"))
        .agg(
            F.count_if(F.col("n") > 1).alias("dim_unique"),
            F.coalesce(F.sum(F.when(F.col("customer_id").isNull(), F.col("n"))), F.lit(0)).alias("dim_null_id"),
            F.coalesce(F.sum("null_signup"), F.lit(0)).alias("dim_null_signup"),
        )
    )
    order_totals = (
        fct_order.groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("amount") < 0).alias("negative"))
        .agg(
            F.count_if(F.col("n") > 1).alias("order_unique"),
            F.coalesce(F.sum("negative"), F.lit(0)).alias("order_negative"),
        )
    )
    event_totals = (
        fct_event.groupBy("event_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.count_if(F.col("n") > 1).alias("event_unique"))
    )
    parts = [
        _gate_rows(dim_totals, [
            ("dim_unique", "dim_customer", "unique", "customer_id"),
            ("dim_null_id", "dim_customer", "not_null", "customer_id"),
            ("dim_null_signup", "dim_customer", "not_null", "signup_date"),
        ]),
        _gate_rows(order_totals, [
            ("order_unique", "fct_order", "unique", "order_id"),
            ("order_negative", "fct_order", "non_negative", "amount"),
        ]),
        _gate_rows(event_totals, [("event_unique", "fct_marketing_event", "unique", "event_id")]),
        _gate_rows(raw.customers.agg(_unparseable("signup_date", "date").alias("signup_date")), [
            ("signup_date", "raw_customers", "parseable", "signup_date"),
        ]),
        _gate_rows(
            raw.orders.agg(_unparseable("order_date", "date").alias("order_date"), _unparseable("amount", "money").alias("amount")),
            [("order_date", "raw_orders", "parseable", "order_date"), ("amount", "raw_orders", "parseable", "amount")],
        ),
        _gate_rows(raw.marketing_events.agg(_unparseable("event_date", "date").alias("event_date")), [
            ("event_date", "raw_marketing_events", "parseable", "event_date"),
        ]),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.withColumn("passed", F.col("violations") == 0)


def assert_unique(df: DataFrame, key: str) -> None:
    """Raise ``QualityCheckError`` if a value of ``key`` occurs on more than one row."""
    if not repeated_keys(df, key).isEmpty():
        raise QualityCheckError(f"Duplicate values found in {key}")


def assert_not_null(df: DataFrame, columns: tuple[str, ...]) -> None:
    """Raise ``QualityCheckError`` listing, in order, every column holding a null."""
    bad = [r["column_name"] for r in check_not_null(df, columns).where("null_rows > 0").orderBy("position").collect()]
    if bad:
        raise QualityCheckError(f"Null values found in {', '.join(bad)}")


def assert_non_negative(df: DataFrame, column: str) -> None:
    """Raise ``QualityCheckError`` if any value of ``column`` is below zero."""
    if not df.where(F.col(column) < 0).isEmpty():
        raise QualityCheckError(f"Negative values found in {column}")


def assert_many_to_one(staged_customers: DataFrame) -> None:
    """Raise when the customer side of an order join repeats a key."""
    if not check_many_to_one(staged_customers).isEmpty():
        raise QualityCheckError("customer_id is not unique on the customer side of the join")


__all__ = [
    "QualityCheckError",
    "check_unique",
    "check_not_null",
    "check_non_negative",
    "check_references",
    "check_many_to_one",
    "duplicate_deliveries",
    "quality_gate",
]


# Reference SQL (DuckDB) for the checks, over the raw tables.
_W = f"WITH {MODEL_TABLES_SQL}"

CHECK_UNIQUE_SQL = f"""{_W}
SELECT 'stage_customers' AS table_name, customer_id AS key_value, count(*) AS occurrences FROM stg_customers
GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'fct_order', order_id, count(*) FROM fct_o GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'fct_marketing_event', event_id, count(*) FROM fct_e GROUP BY 2 HAVING count(*) > 1"""

CHECK_NOT_NULL_SQL = f"""{_W}
SELECT 1 AS position, 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NULL) AS null_rows FROM dim
UNION ALL SELECT 2, 'signup_date', count(*) FILTER (WHERE signup_date IS NULL) FROM dim
UNION ALL SELECT 3, 'acquisition_channel', count(*) FILTER (WHERE acquisition_channel IS NULL) FROM dim"""

CHECK_NON_NEGATIVE_SQL = f"""{_W}
SELECT order_id, customer_id, order_date, order_status, amount FROM fct_o WHERE amount < 0"""

CHECK_REFERENCES_SQL = f"""{_W}
SELECT 'stage_orders' AS table_name, order_id AS row_id, customer_id FROM stg_orders o
WHERE NOT EXISTS (SELECT 1 FROM dim d WHERE d.customer_id = o.customer_id)
UNION ALL
SELECT 'stage_marketing_events', event_id, customer_id FROM stg_events e
WHERE NOT EXISTS (SELECT 1 FROM dim d WHERE d.customer_id = e.customer_id)"""

CHECK_MANY_TO_ONE_SQL = f"""{_W}
SELECT customer_id, count(*) AS rows, count(DISTINCT acquisition_channel) AS channels FROM stg_customers
WHERE customer_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1"""

QUALITY_GATE_SQL = f"""{_W},
audit AS ({STAGING_AUDIT_SQL}),
v AS (
  SELECT 'dim_customer' AS table_name, 'unique' AS check_name, 'customer_id' AS column_name,
         (SELECT count(*) FROM (SELECT customer_id FROM dim GROUP BY 1 HAVING count(*) > 1)) AS violations
  UNION ALL SELECT 'fct_order', 'unique', 'order_id',
         (SELECT count(*) FROM (SELECT order_id FROM fct_o GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'fct_marketing_event', 'unique', 'event_id',
         (SELECT count(*) FROM (SELECT event_id FROM fct_e GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'dim_customer', 'not_null', 'customer_id', (SELECT count(*) FROM dim WHERE customer_id IS NULL)
  UNION ALL SELECT 'dim_customer', 'not_null', 'signup_date', (SELECT count(*) FROM dim WHERE signup_date IS NULL)
  UNION ALL SELECT 'fct_order', 'non_negative', 'amount', (SELECT count(*) FROM fct_o WHERE amount < 0)
  UNION ALL SELECT 'raw_customers', 'parseable', 'signup_date',
         (SELECT count(*) FROM audit WHERE table_name = 'raw_customers' AND column_name = 'signup_date')
  UNION ALL SELECT 'raw_orders', 'parseable', 'order_date',
         (SELECT count(*) FROM audit WHERE table_name = 'raw_orders' AND column_name = 'order_date')
  UNION ALL SELECT 'raw_orders', 'parseable', 'amount',
         (SELECT count(*) FROM audit WHERE table_name = 'raw_orders' AND column_name = 'amount')
  UNION ALL SELECT 'raw_marketing_events', 'parseable', 'event_date',
         (SELECT count(*) FROM audit WHERE table_name = 'raw_marketing_events' AND column_name = 'event_date'))
SELECT table_name, check_name, column_name, violations, violations = 0 AS passed FROM v"""

DUPLICATE_DELIVERIES_SQL = """
SELECT 'raw_customers' AS table_name, customer_id AS id, count(*) AS rows,
       count(DISTINCT (customer_id, signup_date, acquisition_channel, country, plan)) AS distinct_versions
FROM raw_customers GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'raw_orders', order_id, count(*),
       count(DISTINCT (order_id, customer_id, order_date, order_status, amount, ingested_at))
FROM raw_orders GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'raw_marketing_events', event_id, count(*),
       count(DISTINCT (event_id, customer_id, event_date, event_type, channel, ingested_at))
FROM raw_marketing_events GROUP BY 2 HAVING count(*) > 1"""
