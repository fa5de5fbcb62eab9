"""Readers for source tables and target snapshots, with schema validation."""

from tidemark.sources.pages import read_landed_pages
from tidemark.sources.tables import (
    SchemaMismatch,
    SyncTables,
    load_sync_tables,
    read_jdbc,
    read_table,
    validate_schema,
)
from tidemark.sources.views import read_target, read_views

__all__ = [
    "SchemaMismatch",
    "SyncTables",
    "load_sync_tables",
    "read_jdbc",
    "read_landed_pages",
    "read_table",
    "read_target",
    "read_views",
    "validate_schema",
]
