"""Incremental revenue-to-cash reconciliation, stored per booking month so that a run only checks what changed."""

import json
import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from runrate.config import DEFAULT_CONFIG, ForecastConfig
from runrate.functions.calendar import is_in_dates, trunc_month, add_months_start
from runrate.operators import billing
from runrate.operators.quality import reconcile_bills
from runrate.operators.selection import collect_distinct_dates
from runrate.sources import Sources
from runrate.sources.intake import Intake
from runrate.storage import ResultTable, output_folder

logger = logging.getLogger(__name__)

_LEDGER_TABLE = "transaction_log"


def monthly_reconciliation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: ForecastConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Reconcile billed cash with amortised revenue per booking month and store the results.

    A rerun on the same `output_dir` only checks months where ledger files added or removed rows, and months that
    previously failed to reconcile. `check_no` is the sequence number of the run that last checked the month.
    """
    store = MonthlyReconciliationStore(
        Sources(spark, data_dir),
        config,
        output_folder(spark, output_dir, "reconciliation"),
    )
    totals = store.check()
    store.publish()
    return totals


class MonthlyReconciliationStore:
    """Stores totals per booking month, along with a manifest of the ledger files they cover.

    Create the store before reading the ledger, so that a file arriving in between is rechecked rather than missed.
    All months are checked on the first run, when the settings change, or when the ledger has no files to track.
    """

    def __init__(self, sources: Sources, config: ForecastConfig, root: str) -> None:
        self.sources = sources
        self.config = config
        self.table = ResultTable(sources.spark, root)
        since = (
            None
            if config.lookback_months is None
            else str(add_months_start(config.as_of, -config.lookback_months))
        )
        self._settings = json.dumps(
            [dict(config.flash_cadences), since], sort_keys=True
        )
        manifest = (
            self.table.attachment()
            if self.table.notes.get("settings") == self._settings
            else None
        )
        self._intake = (
            Intake(sources.files(_LEDGER_TABLE), manifest)
            if sources.has_files(_LEDGER_TABLE)
            else None
        )
        self._is_resumable = manifest is not None and self._intake is not None
        self._checked = self.table.successor()

    def check(self, user_billing: DataFrame | None = None) -> DataFrame:
        """Return totals for all months, recomputing changed or unreconciled ones (from `user_billing`, if given)."""
        changed_months, manifest = (
            self._intake.touched_days(trunc_month("year_month"))
            if self._intake
            else (set(), None)
        )
        months = None
        if self._is_resumable:
            unreconciled_months = collect_distinct_dates(
                self.table.read().where("NOT is_reconciled"), "booking_month"
            )
            months = sorted(filter(None, {*changed_months, *unreconciled_months}))
            logger.info("checking %d booking month(s) again", len(months))
            if not (months or self._intake.has_news):
                return self.table.read()

        check_no = self.table.notes.get("check_no", 0) + 1
        totals = self._totals(months, user_billing).withColumn(
            "check_no", lit(check_no)
        )
        if months is not None:
            totals = totals.unionByName(
                self.table.read().where(~is_in_dates("booking_month", months))
            )
        attachment_kwargs = (
            {} if manifest is None else {"attachment": self._checked.attach(manifest)}
        )
        self._checked.replace(
            totals, check_no=check_no, settings=self._settings, **attachment_kwargs
        )
        return self._checked.read()

    def publish(self) -> None:
        """Commit the results of `check`. Until they are committed, the next run rechecks the same months."""
        if self._checked.exists:
            self.table.adopt(self._checked)

    def _totals(
        self, months: list[date] | None, user_billing: DataFrame | None
    ) -> DataFrame:
        config = self.config
        month_filter = (
            lit(True) if months is None else is_in_dates("year_month", months)
        )
        if user_billing is None:
            ledger = self.sources[_LEDGER_TABLE]
            if months:
                ledger = ledger.where(col("year_month") >= months[0])
            transactions = billing.get_completed_transactions(
                ledger, config.as_of, config.lookback_months
            )
            user_billing = billing.aggregate_net_by_user(
                transactions.where(month_filter)
            )
        bills = user_billing.where(month_filter).selectExpr(
            "*", "1L AS user_count", "year_month AS booking_month"
        )
        return reconcile_bills(
            billing.with_relevant_cadence(bills, config.flash_cadences),
            ["booking_month"],
        )
