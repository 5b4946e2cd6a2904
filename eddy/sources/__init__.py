"""Readers and writers: declared-schema table scans, delimited text and line files."""

from eddy.sources.generate import number_sequence
from eddy.sources.tables import SCHEMAS, read_table, table_path

__all__ = [
    "SCHEMAS", "number_sequence", "read_table",
    "table_path",
]
