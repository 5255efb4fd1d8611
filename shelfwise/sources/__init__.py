"""Sources and sinks: feed readers, CSV landing-file parsing and the published-table lake."""

from shelfwise.sources.feed import (
    enforce_schema,
    ingest_csv,
    normalize_columns,
    read_feed,
    read_table,
)
from shelfwise.sources.tables import Lake, checkpoint_root

__all__ = [
    "Lake",
    "checkpoint_root",
    "enforce_schema",
    "ingest_csv",
    "normalize_columns",
    "read_feed",
    "read_table",
]
