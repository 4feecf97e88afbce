"""Streams that track individual subscriptions."""

from datetime import date, timedelta
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from runrate.functions.calendar import start_of_day, add_months_clamped
from runrate.operators.customers import add_days_late, get_payment_dates
from runrate.operators.history import (
    repartition_by_subscription,
    get_latest_states,
    derive_observed_states,
    detect_state_changes,
)
from runrate.operators.joins import Lookup
from runrate.operators.renewals import filter_expiring_between
from runrate.operators.selection import collect_distinct_dates
from runrate.sources.archive import Archive, SnapshotArchive
from runrate.storage import ResultTable
from runrate.streaming.base import MAX_BATCH_BYTES, TableStream


class StatusChanges(TableStream):
    """Emits each subscription's first appearance and every subsequent state change.

    Observations are partitioned by run date, and a summary table covers all but the latest date. Each micro-batch
    derives changes from the summary and later partitions: only for its own subscriptions if it is small enough to
    broadcast, otherwise for all of them. The summary advances only when a new run date arrives. Rows may arrive
    out of order, but a late row for an already summarised date requires a full scan of the observations.
    """

    source = "subscription_snapshots"
    columns = (
        "subscription_id",
        "run_date",
        "status",
        "subscription_grace_period_start_date",
    )
    partition_by = "run_date"

    @property
    def observed(self) -> ResultTable:
        """All observations processed so far. A replayed batch adds duplicates, which do not affect the result."""
        return self.table("observed", self.partition_by)

    @property
    def summary(self) -> ResultTable:
        """The latest observation per subscription as of the run date in the `through` metadata key."""
        return self.table("summary")

    def prepare(self, df: DataFrame) -> DataFrame:
        return derive_observed_states(df)

    def relevant(self, df: DataFrame) -> DataFrame:
        return df.dropna(subset=["subscription_id", "run_date"])

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        min_batch_date = min(
            collect_distinct_dates(batch_df, "run_date"), default=date.max
        )
        self.observed.append(batch_df.distinct())
        run_dates = self.observed.partitions()
        summary_date = date.fromisoformat(
            self.summary.notes.get("through", date.min.isoformat())
        )
        if self.summary.is_blank or min_batch_date <= summary_date:
            history_df = self.observed.read()
        else:
            history_df = self.summary.read().unionByName(
                self.observed.read(day for day in run_dates if day > summary_date)
            )
        history_df = repartition_by_subscription(history_df)

        batch_keys = Lookup(
            batch_df.select("subscription_id").distinct(), batch_df.count()
        )
        affected_dates = [day for day in run_dates if day >= min_batch_date]
        if self.result.exists and batch_keys.is_broadcast:
            unaffected_df = batch_keys.attach_to(
                self.result.read(affected_dates), ["subscription_id"], "anti"
            )
            changes_df = detect_state_changes(
                batch_keys.attach_to(history_df, ["subscription_id"], "semi")
            ).unionByName(unaffected_df)
        else:
            changes_df = detect_state_changes(history_df)
        self.result.replace_partitions(
            changes_df.where(col("run_date") >= min_batch_date), emptied=affected_dates
        )

        if len(run_dates) > 1 and (
            min_batch_date <= summary_date or run_dates[-2] > summary_date
        ):
            prior_history_df = history_df.where(col("run_date") <= run_dates[-2])
            self.summary.replace(
                get_latest_states(prior_history_df), through=run_dates[-2].isoformat()
            )


class RenewalTracker(TableStream):
    """Counts due and paid renewals per day and geo for the month leading up to the run date.

    It stores the snapshot rows that may be due and all payment dates within the period, so the counts reflect
    late or corrected snapshot data and are preserved when files in either source expire.
    """

    columns = ("subscription_id", "paid_at", "transaction_status", "local_price")

    @property
    def payments(self) -> ResultTable:
        """Payment dates per subscription. A replayed batch adds duplicates, which do not affect the result."""
        return self.table("payments")

    @property
    def opened_on(self) -> date:
        """The run date of the snapshot used to identify subscriptions due for renewal."""
        return add_months_clamped(self.config.run_date, -1)

    @cached_property
    def due(self) -> DataFrame:
        """The subscriptions due for renewal in the period, with their `due_date`."""
        start_date = self.opened_on
        end_date = self.config.run_date
        if not self.sources.has_files("subscription_snapshots"):
            return filter_expiring_between(
                self.sources.snapshot(start_date), start_date, end_date
            )
        is_candidate = (col("run_date") == start_date) & col(
            "user_access_expiration_date"
        ).between(start_date, end_date)
        due_archive = SnapshotArchive(
            self.spark, f"{self.output_dir}/due", only=is_candidate
        )
        due_archive.take_in(self.sources.files("subscription_snapshots"))
        return filter_expiring_between(due_archive.read(), start_date, end_date)

    def relevant(self, df: DataFrame) -> DataFrame:
        cutoff_date = self.config.run_date + timedelta(days=self.config.grace_days + 1)
        return df.where(
            (col("paid_at") > start_of_day(self.opened_on))
            & (col("paid_at") < start_of_day(cutoff_date))
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if not (self.result.exists and batch_df.isEmpty()):
            self.payments.append(get_payment_dates(batch_df))
            self._count()

    def refresh(
        self,
        max_batch_bytes: int = MAX_BATCH_BYTES,
        rebuild: bool = False,
        archive: Archive | None = None,
    ) -> DataFrame:
        """Refresh the stream and reload the snapshots, since the renewals due can change without any new payments."""
        vars(self).pop("due", None)
        super().refresh(max_batch_bytes, rebuild, archive)
        if "due" not in vars(self):
            self._count()
        return self.result.read()

    def _count(self) -> None:
        self.result.replace(
            add_days_late(
                self.due, self.payments.read(), "due_date", self.config.grace_days
            )
            .groupBy("due_date", "geo")
            .agg(
                expr("count(*) AS due_count"),
                expr("count(days_late) AS renewed_count"),
                expr("count_if(days_late = 0) AS on_time_count"),
            )
        )
