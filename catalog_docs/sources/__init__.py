"""Where the catalog snapshots and the partition registry come from."""

from catalog_docs.sources.snapshots import (
    COLUMN,
    DB,
    REGISTRY,
    REQUIRED_FIELDS,
    SNAPSHOT_NAMES,
    TABLE,
    MissingFieldError,
    Snapshots,
    field_presence,
    latest_day,
    open_snapshots,
    require_fields,
    scan_column_snapshot,
    scan_db_snapshot,
    scan_table_snapshot,
)

__all__ = [
    "COLUMN",
    "DB",
    "REGISTRY",
    "REQUIRED_FIELDS",
    "SNAPSHOT_NAMES",
    "TABLE",
    "MissingFieldError",
    "Snapshots",
    "field_presence",
    "latest_day",
    "open_snapshots",
    "require_fields",
    "scan_column_snapshot",
    "scan_db_snapshot",
    "scan_table_snapshot",
]
