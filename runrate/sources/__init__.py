"""Source tables, their declared schemas and underlying files, and readers for manually maintained CSV files."""

from runrate.sources.intake import HistoryError
from runrate.sources.schemas import SchemaError
from runrate.sources.tables import Sources, named_tables, scan_snapshot, scan_table

__all__ = [
    "HistoryError",
    "SchemaError",
    "Sources",
    "named_tables",
    "scan_snapshot",
    "scan_table",
]
