"""Reading and writing tables: Parquet, headered CSV, partitioned and multi-table sinks."""

from cohortkit.sources.io import (
    read_csv,
    read_table,
    table_path,
    write_csv,
    write_table,
    write_tables,
)

__all__ = ["read_csv", "read_table", "table_path", "write_csv", "write_table", "write_tables"]
