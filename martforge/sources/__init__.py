"""Reading and writing tables: typed Parquet sources, CSV and JSON lake files, JDBC, lake layers."""

from martforge.sources.tables import SCHEMAS, SourceTables, read_table

__all__ = ["SCHEMAS", "SourceTables", "read_table"]
