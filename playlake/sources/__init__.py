"""Readers: named tables, the landing stage, the feature CSV, JSON records
and remote APIs fetched from executors."""

from playlake.sources.tables import read_table, table_path

__all__ = ["read_table", "table_path"]
