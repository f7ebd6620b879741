"""Sources and sinks: named Parquet tables and the versioned lookup table."""
from lexitag.sources.schemas import LOOKUP, SCHEMAS, SOURCE_TABLES
from lexitag.sources.tables import (
    path_exists,
    read_table,
    read_table_or_empty,
    source_names,
    table_path,
)

__all__ = [
    "LOOKUP",
    "SCHEMAS",
    "SOURCE_TABLES",
    "path_exists",
    "read_table",
    "read_table_or_empty",
    "source_names",
    "table_path",
]
