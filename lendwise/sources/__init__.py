"""Readers and writers: raw Parquet tables, layer tables and CSV exports."""

from lendwise.sources.tables import POSITION, RawTables, read_table

__all__ = ["POSITION", "RawTables", "read_table"]
