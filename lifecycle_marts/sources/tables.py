"""Source tables: lazy scans, the required columns of each dataset, CSV input.

Reading never triggers a scan; the column check looks only at the schema the
reader resolved, so a missing column is reported before any data is read.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lifecycle_marts.functions.vocabulary import RAW_TABLES, REQUIRED_COLUMNS
from lifecycle_marts.workspace import find_paths


MULTI_LINE_SETTING = "spark.lifecycleMarts.csv.multiLine"


class SourceSchemaError(ValueError):
    """A source table lacks required columns."""


@dataclass(frozen=True)
class SourceSet:
    """The three raw source tables of one load."""

    customers: DataFrame
    orders: DataFrame
    marketing_events: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {"customers": self.customers, "orders": self.orders, "marketing_events": self.marketing_events}


def table_path(directory: str, name: str, fmt: str = "parquet") -> str:
    """Location of table ``name`` under ``directory``: ``<dir>/<name>.<fmt>``."""
    return os.path.join(directory, f"{name}.{fmt}")


def stored_format(spark: SparkSession, directory: str, name: str) -> str:
    """``csv`` if only a CSV export of the table lies in ``directory``, else ``parquet``."""
    only_csv = not find_paths(spark, table_path(directory, name)) and find_paths(spark, table_path(directory, name, "csv"))
    return "csv" if only_csv else "parquet"


def read_table(spark: SparkSession, directory: str, name: str, fmt: str | None = None, multi_line: bool | None = None) -> DataFrame:
    """Lazy scan of one table stored as ``<directory>/<name>.<fmt>``.

    Without ``fmt`` it is CSV if only a CSV export lies there, else Parquet.
    The landing time of a CSV export is read as a timestamp, the rest as text.
    Quoted values may hold line breaks, so one task reads each file of an export.  Where
    none does, ``multi_line=False`` lets several tasks share a large file; the setting
    ``spark.lifecycleMarts.csv.multiLine`` says so for all tables that a session reads.
    """
    fmt = fmt or stored_format(spark, directory, name)
    path = table_path(directory, name, fmt)
    if fmt != "csv":
        return spark.read.format(fmt).load(path)
    if multi_line is None:
        multi_line = spark.conf.get(MULTI_LINE_SETTING, "true").lower() != "false"
    table = read_csv_source(spark, path, multi_line=multi_line)
    return table.withColumns({c: F.col(c).cast("timestamp") for c in table.columns if c == "ingested_at"})


def read_sources(spark: SparkSession, directory: str, fmt: str | None = None, multi_line: bool | None = None) -> SourceSet:
    """Lazy scans of the three raw tables in ``directory``."""
    return SourceSet(**{ds: read_table(spark, directory, RAW_TABLES[ds], fmt, multi_line) for ds in RAW_TABLES})


# An unquoted empty field is null and a quoted one ("") the empty string; a NUL
# character is the only text treated as a null marker.
CSV_READ_OPTIONS = {"header": True, "escape": '"', "inferSchema": False, "nullValue": "\u0000"}


def read_csv_source(
    spark: SparkSession, path: str, null_tokens: tuple[str, ...] = (), multi_line: bool = False
) -> DataFrame:
    """Headed CSV with every column read as text.

    Columns are bound by header name, never by position.  Only empty unquoted
    fields are null unless ``null_tokens`` names more (``NA`` is a real country
    code); white space around values is kept for staging to handle.  ``multi_line``
    allows line breaks inside quoted values, but then one task reads a whole file.
    """
    df = spark.read.options(**CSV_READ_OPTIONS, multiLine=multi_line).csv(path)
    if null_tokens:
        df = df.select(
            *[F.when(F.col(c).isin(*null_tokens), None).otherwise(F.col(c)).alias(c) for c in df.columns]
        )
    return df


def load_csv_source(spark: SparkSession, path: str, dataset: str, null_tokens: tuple[str, ...] = ()) -> DataFrame:
    """Read one dataset's headed CSV export and check its required columns.

    Raises ``SourceSchemaError`` (a ``ValueError``) naming the dataset and its
    sorted missing columns; an unknown dataset is a ``KeyError``.
    """
    df = read_csv_source(spark, path, null_tokens, multi_line=True)
    missing = missing_columns(df, dataset)
    if missing:
        raise SourceSchemaError(f"{dataset} is missing required columns: {', '.join(missing)}")
    return df


def missing_columns(df: DataFrame, dataset: str) -> list[str]:
    """Required columns of ``dataset`` absent from ``df``, sorted; case-sensitive.

    Raises ``KeyError`` for an unknown dataset.  Reads the schema only.
    """
    present = set(df.columns)
    return sorted(c for c in REQUIRED_COLUMNS[dataset] if c not in present)


def assert_source_columns(sources: SourceSet) -> None:
    """Raise ``SourceSchemaError`` naming every dataset with missing columns."""
    problems = {ds: missing_columns(df, ds) for ds, df in sources.as_dict().items()}
    problems = {ds: cols for ds, cols in problems.items() if cols}
    if problems:
        detail = "; ".join(f"{ds} is missing {', '.join(cols)}" for ds, cols in sorted(problems.items()))
        raise SourceSchemaError(f"Source tables lack required columns: {detail}")


SCHEMA_CHECK_SCHEMA = T.StructType(
    [
        T.StructField("dataset", T.StringType(), False),
        T.StructField("missing_columns", T.ArrayType(T.StringType(), False), False),
        T.StructField("ok", T.BooleanType(), False),
    ]
)


def source_schema_check(spark: SparkSession, sources: SourceSet) -> DataFrame:
    """One row per dataset: its missing required columns and whether none is missing.

    Built from the resolved schemas alone; no source data is scanned.
    """
    rows = []
    for ds, df in sources.as_dict().items():
        missing = missing_columns(df, ds)
        rows.append((ds, missing, not missing))
    return spark.createDataFrame(rows, SCHEMA_CHECK_SCHEMA)
