"""Reading and writing the store's tables."""

from shelfwise.sources.tables import (
    RAW_SCHEMAS,
    read_csv,
    read_table,
    read_tables,
    write_table,
)

__all__ = ["RAW_SCHEMAS", "read_csv", "read_table", "read_tables", "write_table"]
