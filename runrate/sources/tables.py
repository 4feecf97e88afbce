"""Reads the input tables and validates them against their declared schemas."""

import uuid
from collections.abc import Mapping
from copy import copy
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from runrate.parallel import run_concurrently
from runrate.sources.files import TableFiles
from runrate.sources.named import resolve_table_files
from runrate.sources.schemas import TABLES, Schema, enforce_schema
from runrate.sources.splits import read_with_split_limit

# The input location: a folder of `<table>.parquet`, or a mapping from input name to catalog table name.
TableSource = str | Mapping[str, str]


def scan_table(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read the declared columns from a Parquet file or folder.

    The stored schema is validated first, because Spark would read a missing column as nulls and the forecast
    would produce plausible but wrong numbers.
    """
    return enforce_schema(
        read_with_split_limit(spark, lambda session: session.read.parquet(path)),
        schema,
        path,
    )


def read_catalog_table(spark: SparkSession, name: str, schema: Schema) -> DataFrame:
    """Read the declared columns from a catalog table or view, refreshing the session's cached metadata first."""
    spark.catalog.refreshTable(name)
    table = spark.catalog.getTable(name)
    # Temporary views are session-scoped, so a cloned session cannot read them.
    if table.isTemporary:
        return enforce_schema(spark.table(name), schema, name)
    qualified_name = ".".join(
        f"`{part.replace('`', '``')}`"
        for part in (table.catalog, *table.namespace, table.name)
    )
    return enforce_schema(
        read_with_split_limit(spark, lambda session: session.table(qualified_name)),
        schema,
        name,
    )


def scan_snapshot(snapshots: DataFrame, run_date: date) -> DataFrame:
    """Return the snapshot for `run_date`. If the table is partitioned by run date, only that partition is read."""
    return snapshots.where(col("run_date") == run_date)


def named_tables(namespace: str, **overrides: str) -> dict[str, str]:
    """Map each input to its catalog name, which is `<namespace>.<table>` unless set in `overrides`."""
    if unknown := sorted(overrides.keys() - TABLES.keys()):
        raise ValueError(f"unknown input tables: {', '.join(unknown)}")
    return {table: f"{namespace}.{table}" for table in TABLES} | overrides


class Sources:
    """Lazily opens the input tables of a `TableSource`. Keyword arguments supply tables directly as DataFrames."""

    def __init__(
        self, spark: SparkSession, source: TableSource, **tables: DataFrame
    ) -> None:
        self.spark = spark
        self._names = dict(source) if isinstance(source, Mapping) else None
        self._folder = str(source).rstrip("/") if self._names is None else None
        self._tables = {
            name: enforce_schema(df, TABLES[name], name) for name, df in tables.items()
        }
        self._supplied = set(tables)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = self._open(name)
        return self._tables[name]

    def has_files(self, name: str) -> bool:
        """Return whether a folder or catalog input maps exactly to Parquet files that can be tracked incrementally."""
        return self._find_files(name) is not None

    def files(self, name: str) -> TableFiles:
        """Return a table's Parquet files, or raise `ValueError` if they cannot be tracked."""
        if files := self._find_files(name):
            return files
        raise ValueError(
            f"this job follows the files of {name}, which must be all the Parquet files of one folder"
        )

    def check(self, *names: str) -> None:
        """Open and validate the tables eagerly, so that an invalid input fails the job before it writes anything."""
        run_concurrently(
            self.spark, *(partial(self.__getitem__, name) for name in names)
        )

    def version(self, *names: str) -> str:
        """Return a version string that changes whenever any of the tables may have changed. No rows are read.

        Change detection relies on file metadata, so a table without trackable files gets a new version on every call.
        """

        def get_table_version(name: str) -> str:
            files = self._find_files(name)
            return files.version() if files else uuid.uuid4().hex

        return " ".join(
            run_concurrently(
                self.spark, *(partial(get_table_version, name) for name in names)
            )
        )

    def snapshot(self, run_date: date) -> DataFrame:
        """Return the subscription snapshot for a run date."""
        return scan_snapshot(self["subscription_snapshots"], run_date)

    def replacing(self, **tables: DataFrame) -> "Sources":
        """Return a copy with the given tables replaced by derived DataFrames, skipping schema validation."""
        updated = copy(self)
        updated._tables, updated._supplied = (
            self._tables | tables,
            self._supplied | tables.keys(),
        )
        return updated

    def _path(self, name: str) -> str:
        return f"{self._folder}/{name}.parquet"

    def _catalog_name(self, name: str) -> str:
        if name not in self._names:
            raise ValueError(f"no catalog table was named for the input {name}")
        return self._names[name]

    def _find_files(self, name: str) -> TableFiles | None:
        if name in self._supplied:
            return None
        if self._names is None:
            return TableFiles(self.spark, self._path(name), TABLES[name])
        return resolve_table_files(self.spark, self._catalog_name(name), TABLES[name])

    def _open(self, name: str) -> DataFrame:
        if self._names is None:
            return scan_table(self.spark, self._path(name), TABLES[name])
        return read_catalog_table(self.spark, self._catalog_name(name), TABLES[name])
