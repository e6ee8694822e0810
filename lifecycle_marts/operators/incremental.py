"""Incremental selection: exclusive date boundaries, the run log, late rows, replays.

A boundary is a date; an incremental load keeps rows dated strictly after it.
The filter compares the staged date column with a literal, so on a table
stored with a typed date column it reaches the Parquet scan as a pushed filter.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lifecycle_marts.functions.measures import month_index, utc_date
from lifecycle_marts.functions.vocabulary import DATE_COLUMNS
from lifecycle_marts.operators.models import MODEL_TABLES_SQL
from lifecycle_marts.workspace import checkpoint_root

DEFAULT_WATERMARK = dt.date(2025, 6, 30)
FIRST_REPLAY_MONTH = dt.date(2023, 1, 1)


def incremental_filter(df: DataFrame, date_column: str, watermark: dt.date | str | None = DEFAULT_WATERMARK) -> DataFrame:
    """Rows dated strictly after ``watermark``; every row (null dates too) when it is None."""
    if watermark is None:
        return df
    if isinstance(watermark, str):
        watermark = dt.date.fromisoformat(watermark)
    return df.where(F.col(date_column) > F.lit(watermark))


def last_successful_runs(load_runs: DataFrame) -> DataFrame:
    """Per dataset, the succeeded run with the latest ``started_at``: boundary and finish time."""
    ok = load_runs.where(F.col("status") == F.lit("succeeded"))
    latest = ok.groupBy("dataset").agg(
        F.max(F.struct("started_at", "run_id", "boundary_date", "finished_at")).alias("run")
    )
    return latest.select(
        "dataset",
        F.col("run.run_id").alias("run_id"),
        F.to_date(F.col("run.boundary_date").cast("string")).alias("boundary_date"),
        F.col("run.finished_at").alias("loaded_at"),
    )


def late_rows_behind_boundary(staged: dict[str, DataFrame], load_runs: DataFrame) -> DataFrame:
    """Rows landed after the last successful load yet dated on or before its boundary.

    ``staged`` maps dataset name to its staged table.  The run table holds at
    most one row per dataset, so it is broadcast; the staged rows are only
    filtered and counted, never shuffled.
    """
    runs = last_successful_runs(load_runs)
    parts = []
    for dataset, df in staged.items():
        date_col = DATE_COLUMNS[dataset]
        rows = df.select(F.lit(dataset).alias("dataset"), F.col(date_col).alias("d"), "ingested_at")
        parts.append(rows)
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    # One row per dataset named in ``staged``: a bounded table, safe to broadcast.
    run_cols = runs.where(F.col("dataset").isin(*staged)).select("dataset", "boundary_date", "loaded_at")
    late = (
        rows.join(F.broadcast(run_cols), "dataset")
        .where(F.col("d").isNotNull() & (F.col("d") <= F.col("boundary_date")) & (F.col("ingested_at") > F.col("loaded_at")))
        .groupBy("dataset")
        .agg(F.count(F.lit(1)).alias("late_rows"))
    )
    return (
        run_cols.join(late, "dataset", "left")
        .select("dataset", "boundary_date", "loaded_at", F.coalesce("late_rows", F.lit(0)).cast("bigint").alias("late_rows"))
        .orderBy("dataset")
    )


def replayed_increments(
    staged_orders: DataFrame, first_month: dt.date = FIRST_REPLAY_MONTH, date_column: str = "order_date"
) -> DataFrame:
    """Replay monthly loads with an exclusive boundary; one row per run month.

    A run at the end of month k sees rows landed by then; it loads seen rows
    dated after the previous boundary (the first run loads everything seen).
    Rows seen by earlier runs are never dated after a later boundary, so run
    k loads exactly the rows landing in its month dated after the previous
    boundary, and the boundary is the running maximum of dates seen.  The
    rows are therefore reduced once to counts per (run month, date); every
    later step works on that small table.
    """
    first = month_index(F.lit(first_month))
    landed = staged_orders.select(
        F.greatest(month_index(utc_date(F.col("ingested_at"))), first).alias("run_index"),
        F.col(date_column).alias("d"),
    )
    counts = landed.groupBy("run_index", "d").agg(F.count(F.lit(1)).alias("n"))
    # One row per (run month, date): small, stored once so the orders are read once.
    checkpoint_root(counts.sparkSession)
    counts = counts.checkpoint(eager=True)
    per_run = counts.groupBy("run_index").agg(F.max("d").alias("max_seen"))
    runs = per_run.agg(F.max("run_index").alias("last")).select(
        F.explode(F.sequence(first, F.col("last"))).alias("run_index")
    )
    w = Window.orderBy("run_index")
    bounds = (
        runs.join(per_run, "run_index", "left")
        .withColumn("new_boundary", F.max("max_seen").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .withColumn("previous_boundary", F.lag("new_boundary").over(w))
        .select("run_index", "previous_boundary", "new_boundary")
    )
    is_first = F.col("run_index") == first
    loaded = F.when(is_first, F.lit(True)).when(
        F.col("previous_boundary").isNull(), F.col("d").isNotNull()
    ).otherwise(F.col("d") > F.col("previous_boundary"))
    rows_loaded = (
        counts.join(bounds.select("run_index", "previous_boundary"), "run_index")
        .where(loaded)
        .groupBy("run_index")
        .agg(F.sum("n").alias("rows_loaded"))
    )
    out = bounds.join(rows_loaded, "run_index", "left")
    year = F.floor((F.col("run_index") - 1) / 12).cast("int")
    month = (F.col("run_index") - year * 12).cast("int")
    return out.select(
        F.format_string("%04d-%02d", year, month).alias("run_month"),
        F.when(~is_first, F.col("previous_boundary")).alias("previous_boundary"),
        F.coalesce("rows_loaded", F.lit(0)).cast("bigint").alias("rows_loaded"),
        "new_boundary",
    ).orderBy("run_month")


# Reference SQL (DuckDB), over the raw tables and the run log.
INCREMENTAL_FILTER_SQL = f"WITH {MODEL_TABLES_SQL} SELECT * FROM stg_orders WHERE order_date > DATE '2025-06-30'"

LATE_ROWS_BEHIND_BOUNDARY_SQL = f"""WITH {MODEL_TABLES_SQL},
runs AS (SELECT dataset, CAST(arg_max(boundary_date, started_at) AS DATE) AS boundary_date,
                arg_max(finished_at, started_at) AS loaded_at
         FROM load_runs WHERE status = 'succeeded' AND dataset IN ('orders', 'marketing_events') GROUP BY 1),
rows AS (SELECT 'orders' AS dataset, order_date AS d, ingested_at FROM stg_orders
         UNION ALL SELECT 'marketing_events', event_date, ingested_at FROM stg_events)
SELECT r.dataset, r.boundary_date, r.loaded_at,
       (SELECT count(*) FROM rows x WHERE x.dataset = r.dataset AND x.d IS NOT NULL AND x.d <= r.boundary_date
        AND x.ingested_at > r.loaded_at) AS late_rows
FROM runs r"""

INCREMENTAL_LOAD_SQL = f"""WITH {MODEL_TABLES_SQL},
runs AS (SELECT dataset, CAST(arg_max(boundary_date, started_at) AS DATE) AS b
         FROM load_runs WHERE status = 'succeeded' GROUP BY 1),
x AS (SELECT 'customers' AS dataset, signup_date AS d FROM stg_customers
      UNION ALL SELECT 'orders', order_date FROM stg_orders
      UNION ALL SELECT 'marketing_events', event_date FROM stg_events),
ds AS (SELECT * FROM (VALUES ('customers'), ('orders'), ('marketing_events')) t(dataset)),
sel AS (SELECT x.dataset, x.d FROM x LEFT JOIN runs USING (dataset) WHERE runs.b IS NULL OR x.d > runs.b)
SELECT ds.dataset, runs.b AS previous_boundary,
       (SELECT count(*) FROM sel WHERE sel.dataset = ds.dataset) AS rows_loaded,
       coalesce((SELECT max(d) FROM sel WHERE sel.dataset = ds.dataset), runs.b) AS new_boundary
FROM ds LEFT JOIN runs USING (dataset)"""
