"""Incremental tables that upsert new data without reprocessing their history.

Each table commits its source file manifest atomically with its rows. As a result, interrupted or repeated jobs never
lose or double-count a load, late-arriving files are ingested regardless of the age of their rows, and expired or
compacted files leave the data unchanged. Only a rewritten file or an explicit `rebuild` triggers a full rebuild.
Readers see the old rows until the rebuild completes, and an interrupted rebuild resumes from its last step. An
automatic rebuild that would lose data from expired files raises `HistoryError`, unless their rows are archived in
`archive_dir`. If `namespace` is set, the table is exposed to other tools as `<namespace>.<job>`.
"""

import logging
from abc import ABC, abstractmethod
from datetime import date, datetime
from itertools import pairwise
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from runrate.functions.calendar import timestamp_ntz_literal
from runrate.functions.numbers import sum_money, total
from runrate.operators.history import merge_states, snapshot_to_state
from runrate.operators.ledger import IS_SETTLED
from runrate.operators.selection import compute_batch_boundaries, collect_distinct_dates
from runrate.sources import Sources
from runrate.sources.archive import Archive, open_archive
from runrate.sources.files import TableFiles
from runrate.sources.intake import Intake, RebuildSource
from runrate.storage import Namespace, ResultTable, output_folder

logger = logging.getLogger(__name__)

_BILLING_KEY = ("user_id", "term_id", "currency", "tax_type", "year_month")


def upsert_user_billing(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = 3,
    rebuild: bool = False,
    archive_dir: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Upsert monthly billing per user in `batches` steps ordered by load time, and return the table.

    The table has one row per user, term, currency, transaction type and booking month. Only unprocessed ledger files
    are read, and each step overwrites only the affected month partitions.
    """
    table = ResultTable(
        spark, output_folder(spark, output_dir, "upsert_user_billing"), "year_month"
    )
    archive = open_archive(spark, "transaction_log", archive_dir)
    rows = UserBilling(table, batches).take_in(
        Sources(spark, data_dir).files("transaction_log"), rebuild, archive
    )
    return (
        Namespace(spark, namespace).expose("upsert_user_billing", table)
        if namespace
        else rows
    )


def upsert_subscription_state(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rebuild: bool = False,
    archive_dir: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Upsert snapshots from new files, oldest first, into a table of each subscription's latest known state.

    A run date is merged again whenever more data arrives for it. Subscriptions absent from the latest snapshot keep
    their last state and are flagged `is_missing`.
    """
    table = ResultTable(
        spark, output_folder(spark, output_dir, "upsert_subscription_state")
    )
    archive = open_archive(spark, "subscription_snapshots", archive_dir)
    rows = SubscriptionState(table).take_in(
        Sources(spark, data_dir).files("subscription_snapshots"), rebuild, archive
    )
    return (
        Namespace(spark, namespace).expose("upsert_subscription_state", table)
        if namespace
        else rows
    )


class IncrementalTable(ABC):
    """Base class for tables that merge new source files incrementally, committing after each step."""

    def __init__(self, table: ResultTable) -> None:
        self.table = table

    @abstractmethod
    def plan(self, rows: DataFrame) -> list:
        """Split the input into JSON-serialisable merge steps. Returns at least one step, even for empty input."""

    @abstractmethod
    def merge(
        self, table: ResultTable, rows: DataFrame, step: Any, **progress: Any
    ) -> None:
        """Merge the rows for one step into `table` and commit them with the `progress` metadata."""

    def take_in(
        self, source: TableFiles, rebuild: bool = False, archive: Archive | None = None
    ) -> DataFrame:
        """Merge unprocessed source files and return the updated table.

        An interrupted load is completed first using its original plan, so files that have arrived since cannot
        shift the batch boundaries.
        """
        if archive:
            archive.take_in(source)
        table = self.table
        manifest = self.table.attachment()
        load = Intake(source, manifest).follow_rows(
            carry_over=not table.notes.get("steps_left")
        )
        if (
            rebuild
            or load.count("changed")
            or (manifest is None and not table.is_blank)
        ):
            table = self._open_rebuild(
                load, load.start_over(archive, accept_loss=rebuild)
            )
        else:
            self._finish_load(table, load)

        if load.count("new"):
            for files in load.loads():
                self._load(table, source.read(files), load.register(files))
        elif not table.exists:
            self._load(table, source.read([]), load.register())
        elif load.has_news:
            table.annotate(attachment=table.attach(load.register()))
        if table is not self.table:
            self.table.adopt(table)
        return self.table.read()

    def _open_rebuild(self, load: Intake, rebuild: RebuildSource) -> ResultTable:
        """Return the rebuild's staging table, with restored rows loaded and any interrupted load completed."""
        table = self.table.successor(f"{self.table.version}-{rebuild.basis}")
        if load.resume(table.attachment()):
            logger.warning("going on with the rebuild of %s", table.root)
            self._finish_load(table, load, rebuild.restored)
            return table
        logger.warning("rebuilding %s", table.root)
        table.clear()
        if rebuild.restored is not None:
            self._load(table, rebuild.restored, load.register([]))
        return table

    def _finish_load(
        self, table: ResultTable, load: Intake, restored_rows: DataFrame | None = None
    ) -> None:
        """Run the pending steps of an interrupted load. In a rebuild, a load with no files uses `restored_rows`."""
        if steps := table.notes.get("steps_left"):
            files = load.last_load()
            rows = (
                load.source.read(files)
                if files or restored_rows is None
                else restored_rows
            )
            self._merge_steps(table, rows, steps, table.notes["attachment"])

    def _load(self, table: ResultTable, rows: DataFrame, manifest: DataFrame) -> None:
        self._merge_steps(table, rows, self.plan(rows), table.attach(manifest))

    def _merge_steps(
        self, table: ResultTable, rows: DataFrame, steps: list, attachment: str
    ) -> None:
        for step_number, step in enumerate(steps, 1):
            self.merge(
                table, rows, step, attachment=attachment, steps_left=steps[step_number:]
            )


class UserBilling(IncrementalTable):
    """Monthly billing per user. Each step is a `loaded_at` range, where None means unbounded."""

    def __init__(self, table: ResultTable, batches: int) -> None:
        super().__init__(table)
        self.batches = batches

    def plan(self, rows: DataFrame) -> list[tuple[str | None, str | None]]:
        boundaries = compute_batch_boundaries(rows, "loaded_at", self.batches)[:-1]
        return list(
            pairwise([None, *(boundary.isoformat() for boundary in boundaries), None])
        )

    def merge(
        self, table: ResultTable, rows: DataFrame, step: Any, **progress: Any
    ) -> None:
        lower_bound, upper_bound = step
        if lower_bound:
            rows = rows.where(
                col("loaded_at")
                > timestamp_ntz_literal(datetime.fromisoformat(lower_bound))
            )
        if upper_bound:
            rows = rows.where(
                col("loaded_at")
                <= timestamp_ntz_literal(datetime.fromisoformat(upper_bound))
            )
        billing_df = rows.where(IS_SETTLED).selectExpr(
            *_BILLING_KEY,
            "local_price AS summed_local_price",
            "1L AS ledger_rows",
            "loaded_at AS last_loaded_at",
        )
        if table.exists:
            billing_df = billing_df.unionByName(
                table.read(collect_distinct_dates(billing_df, "year_month"))
            )
        totals = billing_df.groupBy(*_BILLING_KEY).agg(
            sum_money("summed_local_price"),
            total("ledger_rows"),
            expr("max(last_loaded_at) AS last_loaded_at"),
        )
        table.replace_partitions(totals, **progress)


class SubscriptionState(IncrementalTable):
    """Latest known state per subscription. Each step is one run date."""

    def plan(self, rows: DataFrame) -> list[str]:
        return sorted(
            day.isoformat()
            for day in collect_distinct_dates(rows, "run_date") or [date.min]
        )

    def merge(
        self, table: ResultTable, rows: DataFrame, step: Any, **progress: Any
    ) -> None:
        states = snapshot_to_state(
            rows.where(
                col("run_date") == timestamp_ntz_literal(date.fromisoformat(step))
            )
        )
        if table.exists:
            states = states.unionByName(table.read().drop("is_missing"))
        latest_run_date = max(step, table.notes.get("newest_run_date", step))
        is_missing = col("last_seen") < timestamp_ntz_literal(
            date.fromisoformat(latest_run_date)
        )
        table.replace(
            merge_states(states).withColumn("is_missing", is_missing),
            newest_run_date=latest_run_date,
            **progress,
        )
