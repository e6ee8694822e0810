"""CSV exchange: write tables as headed CSV and read them back unchanged.

Source systems deliver, and downstream consumers often expect, headed CSV.
The round trip writes each raw table with the CSV sink, reads it back with
the CSV source (columns bound by header name, all text), restores the
declared column types, and compares both as multisets in one aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifecycle_marts.sources.sinks import write_table
from lifecycle_marts.sources.tables import SourceSet, read_csv_source


def restore_types(text_table: DataFrame, like: DataFrame) -> DataFrame:
    """Cast the text columns read from CSV back to the types of ``like``, by name."""
    return text_table.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in like.schema.fields]
    )


def multiset_difference(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """One row: ``rows_written, rows_read, rows_lost, rows_added`` comparing two tables as multisets.

    Both tables are tagged and grouped together by every column (nulls
    equal), one shuffle in all; identical rows repeated on both sides cancel.
    """
    cols = expected.columns
    tagged = expected.select(*cols, F.lit(1).alias("_w"), F.lit(0).alias("_r")).unionByName(
        actual.select(*cols, F.lit(0).alias("_w"), F.lit(1).alias("_r"))
    )
    per_row = tagged.groupBy(*cols).agg(F.sum("_w").alias("w"), F.sum("_r").alias("r"))
    return per_row.agg(
        F.coalesce(F.sum("w"), F.lit(0)).cast("bigint").alias("rows_written"),
        F.coalesce(F.sum("r"), F.lit(0)).cast("bigint").alias("rows_read"),
        F.coalesce(F.sum(F.greatest(F.col("w") - F.col("r"), F.lit(0))), F.lit(0)).cast("bigint").alias("rows_lost"),
        F.coalesce(F.sum(F.greatest(F.col("r") - F.col("w"), F.lit(0))), F.lit(0)).cast("bigint").alias("rows_added"),
    )


def csv_round_trip(spark: SparkSession, raw: SourceSet, folder: str) -> DataFrame:
    """Per raw table: rows written as CSV, rows read back, and rows lost or added."""
    results = []
    for name, df in (
        ("raw_customers", raw.customers),
        ("raw_orders", raw.orders),
        ("raw_marketing_events", raw.marketing_events),
    ):
        path = f"{folder}/{name}"
        write_table(df, path, "csv")
        back = restore_types(read_csv_source(spark, path, multi_line=True), df)
        results.append(multiset_difference(df, back).select(F.lit(name).alias("table_name"), "*"))
    out = results[0].unionByName(results[1]).unionByName(results[2])
    return out.withColumn("identical", (F.col("rows_lost") == 0) & (F.col("rows_added") == 0))
