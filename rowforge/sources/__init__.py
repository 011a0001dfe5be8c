"""Readers for the raw tables and CSV exports, and the writer for job results."""

from rowforge.sources.tables import RAW_SCHEMAS, read_table
from rowforge.sources.store import write_table

__all__ = ["RAW_SCHEMAS", "read_table", "write_table"]
