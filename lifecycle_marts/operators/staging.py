"""Staging: type and normalise the raw exports, keeping every row and column.

Each function replaces its columns in place, so extra columns pass through and
the row count never changes.  Values that do not parse become null; the staging
audit lists them so a build can fail on them instead of silently losing them.
Staging already staged values changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lifecycle_marts.functions.text import AMOUNT_TEXT, DATE_TEXT, WHITE_SPACE, parse_amount_text, parse_date_text, tidy
from lifecycle_marts.functions.vocabulary import MONEY
from lifecycle_marts.sources.tables import SourceSet


def _as_date(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    if isinstance(dtype, T.DateType):
        return F.col(name)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.to_date(F.col(name))
    return parse_date_text(F.col(name).cast("string"))


def _as_money(df: DataFrame, name: str, money: str = MONEY) -> Column:
    dtype = df.schema[name].dataType
    if isinstance(dtype, (T.DecimalType, T.IntegralType)):
        return F.col(name).cast(money)
    return parse_amount_text(F.col(name).cast("string"), money)


def stage_customers(df: DataFrame) -> DataFrame:
    """Parse ``signup_date``; trim and lower-case channel and plan; trim and upper-case country."""
    return df.withColumns(
        {
            "signup_date": _as_date(df, "signup_date"),
            "acquisition_channel": F.lower(tidy(F.col("acquisition_channel"))),
            "country": F.upper(tidy(F.col("country"))),
            "plan": F.lower(tidy(F.col("plan"))),
        }
    )


def stage_orders(df: DataFrame, money: str = MONEY) -> DataFrame:
    """Parse ``order_date`` and ``amount``; trim and lower-case ``order_status``. Ids stay as delivered."""
    return df.withColumns(
        {
            "order_date": _as_date(df, "order_date"),
            "order_status": F.lower(tidy(F.col("order_status"))),
            "amount": _as_money(df, "amount", money),
        }
    )


def stage_marketing_events(df: DataFrame) -> DataFrame:
    """Parse ``event_date``; trim and lower-case ``event_type`` and ``channel``."""
    return df.withColumns(
        {
            "event_date": _as_date(df, "event_date"),
            "event_type": F.lower(tidy(F.col("event_type"))),
            "channel": F.lower(tidy(F.col("channel"))),
        }
    )


def stage_sources(sources: SourceSet) -> SourceSet:
    """Stage all three sources."""
    return SourceSet(
        customers=stage_customers(sources.customers),
        orders=stage_orders(sources.orders),
        marketing_events=stage_marketing_events(sources.marketing_events),
    )


# (raw table, dataset, checked column, row id column, kind of value) for the staging audit.
AUDITED_COLUMNS = (
    ("raw_customers", "customers", "signup_date", "customer_id", "date"),
    ("raw_orders", "orders", "order_date", "order_id", "date"),
    ("raw_orders", "orders", "amount", "order_id", "money"),
    ("raw_marketing_events", "marketing_events", "event_date", "event_id", "date"),
)


def fails_staging(value: Column, kind: str) -> Column:
    """Whether staging turns a raw ``value`` (``kind``: date or money) into null although it is not blank; never null."""
    text = value.cast("string")
    staged = parse_date_text(text) if kind == "date" else parse_amount_text(text)
    return F.coalesce((tidy(text) != F.lit("")) & staged.isNull(), F.lit(False))


def staging_audit(sources: SourceSet) -> DataFrame:
    """Every raw value that staging turns into null although it was not blank.

    One row per failing raw row and column: ``table_name, column_name, row_id,
    raw_value``.  Each part is a narrow filter over one scan; nothing shuffles.
    """
    parts = []
    tables = sources.as_dict()
    for table_name, dataset, column, id_column, kind in AUDITED_COLUMNS:
        raw = tables[dataset]
        parts.append(
            raw.where(fails_staging(F.col(column), kind)).select(
                F.lit(table_name).alias("table_name"),
                F.lit(column).alias("column_name"),
                F.col(id_column).cast("string").alias("row_id"),
                F.col(column).cast("string").alias("raw_value"),
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out



# Reference SQL (DuckDB) over the raw tables, used by the tests to check the
# staging functions; the SQL of later reports builds on these expressions.
_WS_SQL = "(" + " || ".join(f"chr({ord(c)})" for c in WHITE_SPACE) + ")"
_DATE_SQL = DATE_TEXT.strip("^$")
_AMOUNT_SQL = AMOUNT_TEXT.strip("^$")


def _sql_date(col: str) -> str:
    t = f"trim({col}, {_WS_SQL})"
    return f"CASE WHEN regexp_full_match({t}, '{_DATE_SQL}') THEN CAST(try_strptime(substr({t}, 1, 10), '%Y-%m-%d') AS DATE) END"


def _sql_tidy(col: str, case: str = "lower") -> str:
    return f"{case}(trim({col}, {_WS_SQL}))"


STAGED_TABLES_SQL = f"""
stg_customers AS (
  SELECT customer_id, {_sql_date("signup_date")} AS signup_date,
         {_sql_tidy("acquisition_channel")} AS acquisition_channel,
         {_sql_tidy("country", "upper")} AS country, {_sql_tidy("plan")} AS plan
  FROM raw_customers),
stg_orders AS (
  SELECT order_id, customer_id, {_sql_date("order_date")} AS order_date,
         {_sql_tidy("order_status")} AS order_status,
         CASE WHEN regexp_full_match(trim(amount, {_WS_SQL}), '{_AMOUNT_SQL}')
              THEN TRY_CAST(trim(amount, {_WS_SQL}) AS DECIMAL(18,2)) END AS amount,
         ingested_at
  FROM raw_orders),
stg_events AS (
  SELECT event_id, customer_id, {_sql_date("event_date")} AS event_date,
         {_sql_tidy("event_type")} AS event_type, {_sql_tidy("channel")} AS channel, ingested_at
  FROM raw_marketing_events)"""

STAGE_CUSTOMERS_SQL = f"WITH {STAGED_TABLES_SQL} SELECT * FROM stg_customers"
STAGE_ORDERS_SQL = f"WITH {STAGED_TABLES_SQL} SELECT * FROM stg_orders"
STAGE_MARKETING_EVENTS_SQL = f"WITH {STAGED_TABLES_SQL} SELECT * FROM stg_events"

STAGING_AUDIT_SQL = f"""
SELECT 'raw_customers' AS table_name, 'signup_date' AS column_name, customer_id AS row_id, signup_date AS raw_value
FROM raw_customers WHERE trim(signup_date, {_WS_SQL}) <> '' AND ({_sql_date("signup_date")}) IS NULL
UNION ALL
SELECT 'raw_orders', 'order_date', order_id, order_date
FROM raw_orders WHERE trim(order_date, {_WS_SQL}) <> '' AND ({_sql_date("order_date")}) IS NULL
UNION ALL
SELECT 'raw_orders', 'amount', order_id, amount
FROM raw_orders WHERE trim(amount, {_WS_SQL}) <> ''
  AND NOT coalesce(regexp_full_match(trim(amount, {_WS_SQL}), '{_AMOUNT_SQL}')
                   AND TRY_CAST(trim(amount, {_WS_SQL}) AS DECIMAL(18,2)) IS NOT NULL, false)
UNION ALL
SELECT 'raw_marketing_events', 'event_date', event_id, event_date
FROM raw_marketing_events WHERE trim(event_date, {_WS_SQL}) <> '' AND ({_sql_date("event_date")}) IS NULL
"""
