"""Readers and writers: declared schemas, delimited text, Parquet and the catalog."""

from examlake.sources.catalog import catalog_register, read_registered
from examlake.sources.parquet import parquet_overwrite, parquet_scan
from examlake.sources.tables import (
    EXAM_ITEMS_SCHEMA,
    FRAGMENT_SCHEMAS,
    read_fragment,
    read_items,
    read_table,
    table_path,
)
from examlake.sources.workspace import fresh_folder, work_root

__all__ = [
    "EXAM_ITEMS_SCHEMA",
    "FRAGMENT_SCHEMAS",
    "catalog_register",
    "fresh_folder",
    "parquet_overwrite",
    "parquet_scan",
    "read_fragment",
    "read_items",
    "read_registered",
    "read_table",
    "table_path",
    "work_root",
]
