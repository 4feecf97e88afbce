"""CSV reports for people and spreadsheets, published atomically as a set to keep them consistent."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from runrate.functions.numbers import finite_or_null
from runrate.parallel import run_concurrently
from runrate.storage.publication import Publication

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "dateFormat": "yyyy-MM-dd",
}
_KEEP_WHITESPACE_OPTIONS = {
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class ReportSet(Publication):
    """Named reports, each a directory of CSV files with a header row."""

    def replace(self, reports: Mapping[str, DataFrame]) -> None:
        """Atomically replace the given reports, or none of them if any write fails. Other reports are unchanged."""
        write_dir = self._new_write()
        new_folders = {name: f"{write_dir}/{name}" for name in reports}
        write_tasks = (
            partial(write_report, df, f"{self.root}/{new_folders[name]}")
            for name, df in reports.items()
        )
        run_concurrently(self.spark, *write_tasks)
        folders, schemas = (
            (self._folders(), self._current()["schema"]) if self.exists else ({}, {})
        )
        schemas = schemas | {
            name: df.schema.jsonValue() for name, df in reports.items()
        }
        self._publish(list((folders | new_folders).values()), schemas, notes={})

    def path(self, name: str) -> str:
        """Return the directory containing a report's current files."""
        return f"{self.root}/{self._folders()[name]}"

    def read(self, name: str) -> DataFrame:
        """Read a report using the schema it was written with. Empty cells are read as null."""
        schema = StructType.fromJson(self._current()["schema"][name])
        return self.spark.read.csv(
            self.path(name), schema, multiLine=True, mode="FAILFAST", **_CSV_OPTIONS
        )

    def _folders(self) -> dict[str, str]:
        return {
            folder.partition("/")[2]: folder for folder in self._current()["folders"]
        }


def write_report(rows: DataFrame, path: str) -> None:
    """Write CSV to a new directory. Nulls, NaN, infinities and empty strings all become empty cells."""
    cleaned_columns = {
        name: finite_or_null(name) for name, dtype in rows.dtypes if dtype == "double"
    }
    cleaned_columns |= {
        name: expr(f"nullif(`{name}`, '')")
        for name, dtype in rows.dtypes
        if dtype == "string"
    }
    rows.withColumns(cleaned_columns).write.csv(
        path, **_CSV_OPTIONS, **_KEEP_WHITESPACE_OPTIONS
    )
