"""Reading the source tables, checking their columns, and writing outputs."""

from lifecycle_marts.sources.tables import (
    SourceSet,
    SourceSchemaError,
    load_csv_source,
    missing_columns,
    read_csv_source,
    read_sources,
    read_table,
    source_schema_check,
)

__all__ = [
    "SourceSet",
    "SourceSchemaError",
    "load_csv_source",
    "missing_columns",
    "read_csv_source",
    "read_sources",
    "read_table",
    "source_schema_check",
]
