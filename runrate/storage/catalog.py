"""Publishes results in the session's catalog, so that any tool can read them by name.

A result is registered as an external Parquet table pointing at the folder of its current write. Replacing it writes
a new folder and then updates the table location, so readers see either the old or the new rows and no file is
deleted. As with any Spark table, another session that has already read it sees the new rows after `REFRESH TABLE`.

An incremental table spans the folders of many writes. It is published as a view that is redefined after each load.
"""

from pyspark.sql import DataFrame, SparkSession

from runrate.storage.files import Folder, escape_glob
from runrate.storage.tables import ResultTable

_PUBLISHED_MARKER = "Published by runrate"


class Namespace:
    """A catalog namespace, created if missing. Data is written to `folder`, by default the namespace's location."""

    def __init__(
        self, spark: SparkSession, name: str, folder: str | None = None
    ) -> None:
        spark.sql("CREATE NAMESPACE IF NOT EXISTS IDENTIFIER(:name)", {"name": name})
        self.spark = spark
        self.name = name
        self.folder = str(folder or spark.catalog.getDatabase(name).locationUri).rstrip(
            "/"
        )

    def table(self, name: str) -> ResultTable:
        """Return the `ResultTable` backing `name`. Tables and views not published by runrate are never replaced."""
        self._require_own(name, "EXTERNAL")
        return ResultTable(self.spark, f"{self.folder}/{name}")

    def register(self, name: str) -> None:
        """Point the catalog table at the latest committed write of its `ResultTable`. This is idempotent.

        The table is only dropped and recreated if its schema has changed, which makes it briefly unavailable.
        """
        table = self.table(name)
        qualified_name = self._qualified(name)
        (path,), df = table.paths(), table.read()
        if self._exists(name):
            if [
                (column.name, column.dataType)
                for column in self.spark.catalog.listColumns(qualified_name)
            ] == df.dtypes:
                self.spark.sql(
                    "ALTER TABLE IDENTIFIER(:name) SET LOCATION :path",
                    {"name": qualified_name, "path": path},
                )
                return
            self.spark.sql("DROP TABLE IDENTIFIER(:name)", {"name": qualified_name})
        self.spark.catalog.createTable(
            qualified_name, path, "parquet", df.schema, _PUBLISHED_MARKER
        )

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Fully overwrite a table and return it as read from the catalog."""
        self.table(name).replace(rows)
        self.register(name)
        return self.read(name)

    def expose(self, name: str, table: ResultTable) -> DataFrame:
        """Publish and return a view over an incremental table's latest committed data, wherever it is stored.

        No data is copied, and filters on the partition column still prune partitions. The view is updated
        atomically, even if the schema has changed.
        """
        self._require_own(name, "VIEW")
        qualified_name = self._qualified(name)
        command = (
            f"ALTER VIEW {qualified_name}"
            if self._exists(name)
            else f"CREATE VIEW {qualified_name} COMMENT '{_PUBLISHED_MARKER}'"
        )
        self.spark.sql(f"{command} AS {_build_current_rows_query(table)}")
        return self.read(name)

    def read(self, name: str) -> DataFrame:
        """Read a table through the catalog, as any other consumer would."""
        return self.spark.table(self._qualified(name))

    def _qualified(self, name: str) -> str:
        return f"{self.name}.`{name}`"

    def _exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self._qualified(name))

    def _require_own(self, name: str, table_type: str) -> None:
        if self._exists(name):
            existing = self.spark.catalog.getTable(self._qualified(name))
            if (existing.description, existing.tableType) != (
                _PUBLISHED_MARKER,
                table_type,
            ):
                raise ValueError(
                    f"{self.name}.{name} exists and is not a published result of this kind"
                )


def _build_current_rows_query(table: ResultTable) -> str:
    """Build a query with one scan per active write, each filtered to the partitions that are still current."""
    metadata = table.stored()
    root = Folder(table.spark, table.root).qualified()
    column_types = {
        _quote_identifier(column.name): column.dataType.simpleString()
        for column in metadata.schema
    }
    null_columns = ", ".join(
        f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in column_types.items()
    )
    columns = ", ".join(
        f"CAST({name} AS {dtype}) AS {name}" for name, dtype in column_types.items()
    )
    scans = []
    for write_dir, partition_values in metadata.by_write().items():
        scan = f"SELECT {columns} FROM parquet.{_quote_identifier(escape_glob(f'{root}/{write_dir}'))}"
        if partition_values:
            in_list = ", ".join(f"'{value or ''}'" for value in partition_values)
            scan += f" WHERE coalesce(string({_quote_identifier(table.partition_by)}), '') IN ({in_list})"
        scans.append(scan)
    return " UNION ALL ".join(scans) or f"SELECT {null_columns} WHERE false"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
