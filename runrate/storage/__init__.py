"""Output storage: checkpoints, result tables and CSV reports on any Spark-supported file system, plus the catalog."""

from runrate.storage.catalog import Namespace
from runrate.storage.reports import ReportSet
from runrate.storage.tables import ResultTable, write_table
from runrate.storage.workspace import materialise, output_folder

__all__ = [
    "Namespace",
    "ReportSet",
    "ResultTable",
    "materialise",
    "output_folder",
    "write_table",
]
