"""Table sources and sinks: typed Parquet scans, conformance, writes, SQL views."""

from registrar.sources.schema import REQUEST_SCHEMAS, SNAPSHOT, SPECS, TableSpec
from registrar.sources.tables import (
    Tables,
    checkpoint_dir,
    conform,
    dedupe_requests,
    load_tables,
    output_dir,
    read_raw,
    read_requests,
    register_views,
    table_path,
    too_long_values,
    within_length,
    write_tables,
)

__all__ = [
    "REQUEST_SCHEMAS", "SNAPSHOT", "SPECS", "TableSpec", "Tables", "checkpoint_dir", "conform",
    "dedupe_requests", "load_tables", "output_dir", "read_raw", "read_requests",
    "register_views", "table_path", "too_long_values", "within_length", "write_tables",
]
