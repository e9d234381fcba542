"""Sources and sinks: source tables, JDBC extraction and warehouse layers."""

from starhouse.sources.files import (
    SchemaMismatchError,
    SourceTables,
    conform,
    load_sources,
    read_source,
)

__all__ = [
    "SchemaMismatchError",
    "SourceTables",
    "conform",
    "load_sources",
    "read_source",
]
