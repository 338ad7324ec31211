"""Where tables come from and where they go: scans, the registry, versioned tables, models."""

from martlens.sources.tables import read_optional, read_table, table_path

__all__ = ["read_optional", "read_table", "table_path"]
