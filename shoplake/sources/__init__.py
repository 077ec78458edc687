"""Readers for the raw inputs, always with declared schemas (no inference)."""

from shoplake.sources.files import read_binary_files
from shoplake.sources.tables import read_table, stream_table, table_path
from shoplake.sources import schemas

__all__ = ["read_table", "stream_table", "table_path", "read_binary_files", "schemas"]
