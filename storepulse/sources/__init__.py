"""Declared schemas, table readers and table writers."""

from storepulse.sources.tables import SCHEMAS, read_table, read_tables

__all__ = ["SCHEMAS", "read_table", "read_tables"]
