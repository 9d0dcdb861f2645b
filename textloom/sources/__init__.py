"""Schemas, readers and writers."""

from textloom.sources.tables import SCHEMAS, read_table, table_path
from textloom.sources.text_files import read_text_lines, write_text_lines

__all__ = ["SCHEMAS", "read_table", "table_path", "read_text_lines", "write_text_lines"]
