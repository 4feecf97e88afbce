"""Archives that retain all delivered rows as the source files are corrected, compacted or expired."""

from collections.abc import Iterable
from datetime import date
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, lit

from runrate.functions.calendar import trunc_month
from runrate.operators.joins import Lookup
from runrate.sources.files import SOURCE_FILE, TableFiles
from runrate.sources.intake import (
    IS_WITHDRAWN,
    Intake,
    get_dates_by_file,
    top_level_entry,
)
from runrate.sources.schemas import SUBSCRIPTION_SNAPSHOTS, TRANSACTION_LOG, Schema
from runrate.storage.tables import Draft, ResultTable


class Archive:
    """Stores the raw rows of a source table, optionally filtered by the `only` predicate.

    A new delivery is appended, a changed one replaces its previous rows, and an expired one keeps its rows. Rows
    that moved to another file are stored under the new file only. The data and file manifest are committed
    atomically, so an interrupted run neither loses nor duplicates a delivery.
    """

    schema: ClassVar[Schema]
    partition_by: ClassVar[str]
    whole_folders: ClassVar[bool] = False

    def __init__(
        self, spark: SparkSession, root: str, only: Column | None = None
    ) -> None:
        self.table = ResultTable(spark, root, self.partition_by)
        self._only = lit(True) if only is None else only

    def take_in(self, source_files: TableFiles) -> DataFrame:
        """Ingest new and changed deliveries and return the detected `file_state` of each `delivery`."""
        load = Intake(
            source_files, self.table.attachment(), self.whole_folders
        ).follow_rows(carry_over=False)
        delivery_states = load.states.selectExpr(
            "entry AS delivery", "entry_state AS file_state"
        ).distinct()
        if load.count("new", "changed"):
            for entries in load.loads():
                self._load(load, entries)
        elif not self.table.exists:
            self._load(load, [])
        elif load.has_news:
            self.table.annotate(attachment=self.table.attach(load.register()))
        return delivery_states

    def read(self, partitions: Iterable[date] | None = None) -> DataFrame:
        """Read the given partitions (all by default) as a drop-in replacement for the source table."""
        return self.table.read(partitions).select(*self.schema)

    def rows_of(self, files: DataFrame) -> DataFrame | None:
        """Return the rows of `files`, or None unless all match the manifest on `file`, `length` and `modified_at`."""
        if not files.join(
            self.table.attachment(), ["file", "length", "modified_at"], "anti"
        ).isEmpty():
            return None
        return (
            _flag_rows_from_files(self.table.read(), files, "is_wanted")
            .where("is_wanted")
            .select(*self.schema, SOURCE_FILE)
        )

    def with_expiry(self) -> DataFrame:
        """Return the stored rows, with `has_expired` set where the source file expired and only the archive remains."""
        return _flag_rows_from_files(
            self.table.read(),
            self.table.attachment().where("has_expired"),
            "has_expired",
        )

    def _with_partition(self, df: DataFrame) -> DataFrame:
        return df

    def _load(self, load: Intake, entries: list[str]) -> None:
        """Load `entries`, reading and rewriting only the partitions that hold rows from their previous versions."""
        table = self.table
        new_draft = table.draft(
            self._with_partition(load.source.read(entries).where(self._only))
        )
        folders = new_draft.folders
        if table.exists:
            is_outdated = col("entry").isin(entries) | expr(IS_WITHDRAWN)
            affected, unaffected = table.stored().split(load.days_held(is_outdated))
            if affected.folders:
                df = _flag_rows_from_files(
                    table.read_draft(affected),
                    load.states.where(is_outdated),
                    "is_outdated",
                )
                folders = (
                    table.draft(
                        df.where("NOT is_outdated").select(*new_draft.schema.names)
                    ).folders
                    + folders
                )
            folders = unaffected.folders + folders
        manifest = load.register(
            entries, get_dates_by_file(table.read_draft(new_draft), self.partition_by)
        )
        table.publish(
            Draft(folders, new_draft.schema), attachment=table.attach(manifest)
        )


class SnapshotArchive(Archive):
    """Snapshot archive partitioned by `run_date`. A delivery is a top-level Parquet file or folder of part files."""

    schema = SUBSCRIPTION_SNAPSHOTS
    partition_by = "run_date"
    whole_folders = True

    def run_dates(self) -> DataFrame:
        """Return the distinct (`delivery`, `run_date`) pairs."""
        dates = self.table.attachment().select(
            top_level_entry("file").alias("delivery"), explode("days").alias("run_date")
        )
        return dates.distinct()


class LedgerArchive(Archive):
    """Ledger archive partitioned by `load_month`, so correcting a load rewrites one month even with late-arriving rows.

    Each file is a separate delivery, regardless of its folder.
    """

    schema = TRANSACTION_LOG
    partition_by = "load_month"

    def _with_partition(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.partition_by, trunc_month("loaded_at"))


def open_archive(
    spark: SparkSession, table_name: str, root: str | None
) -> Archive | None:
    """Open the ledger or snapshot archive at `root`, or return None if no root is given."""
    archive_cls = {
        "transaction_log": LedgerArchive,
        "subscription_snapshots": SnapshotArchive,
    }[table_name]
    return archive_cls(spark, root) if root else None


def _flag_rows_from_files(df: DataFrame, files: DataFrame, flag_col: str) -> DataFrame:
    """Add a boolean `flag_col` marking rows that came from `files`, without large files skewing the join."""
    file_flags = files.select(col("file").alias(SOURCE_FILE), lit(True).alias(flag_col))
    return (
        Lookup(file_flags, file_flags.count())
        .attach_to(df, [SOURCE_FILE])
        .fillna(False, [flag_col])
    )
