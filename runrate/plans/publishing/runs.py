"""Scheduled runs for the budget, daily flash and month outlook. All can be resumed after an interruption."""

import hashlib
import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import replace
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from runrate.config import DEFAULT_CONFIG, ForecastConfig
from runrate.operators.billing import convert_to_gbp
from runrate.operators.kpis import compute_churn_rates
from runrate.operators.quality import (
    assert_totals_reconciled,
    assert_revenue_reconciled,
    assert_revenue_matches_totals,
)
from runrate.operators.revenue import month_outlook, price_upcoming_transactions
from runrate.parallel import run_concurrently
from runrate.plans.budget.model import BudgetModel
from runrate.plans.flash.model import FlashModel
from runrate.plans.offers.model import OfferModel
from runrate.plans.quality.reconciliation import MonthlyReconciliationStore
from runrate.sources import Sources
from runrate.storage import Namespace, ResultTable, output_folder
from runrate.storage.tables import Draft

logger = logging.getLogger(__name__)

# Output tables of each run, mapped to the column summed for the control total.
BUDGET_TABLES = {
    "retention_curves": "retention_curve_rate",
    "cohort_panel": "active_users",
    "acquisition_plan": "active_users",
    "budget_forecast": "converted_predicted_amortised_revenue",
    "churn_rate": "predicted_active_users",
    "offer_forecast": "gbp_amortised_revenue",
    "refund_forecast": "gbp_amortised_revenue",
}
FLASH_TABLES = {
    "net_user_billing": "summed_local_price",
    "flash_actuals": "gbp_amortised_revenue",
    "flash_upcoming": "due_users",
    "flash_month_end": "forecast_gbp",
}
OUTLOOK_TABLES = (
    "net_user_billing",
    "flash_actuals",
    "budget_forecast",
    "month_outlook",
)

TableBuilder = Callable[[], DataFrame]


class Run:
    """Manages the result tables of one run, in a directory or a catalog namespace.

    A table counts as finished only if it was published from the same configuration and the same input files.
    """

    def __init__(
        self,
        sources: Sources,
        input_tables: Sequence[str],
        config: ForecastConfig,
        target: str | Namespace,
        names: Iterable[str],
    ) -> None:
        sources.check(*input_tables)
        run_key = f"{config.to_json()} {sources.version(*input_tables)}"
        self._spark = sources.spark
        self._fingerprint = hashlib.sha256(run_key.encode()).hexdigest()
        self._namespace = target if isinstance(target, Namespace) else None
        self._tables = {
            name: (
                self._namespace.table(name)
                if self._namespace
                else ResultTable(sources.spark, f"{target}/{name}")
            )
            for name in names
        }
        self._drafts: dict[str, Draft] = {}
        if finished_tables := [name for name in self._tables if self.is_finished(name)]:
            logger.info("keeping the finished tables %s", ", ".join(finished_tables))

    def is_finished(self, name: str) -> bool:
        """Return whether the table was already published with this run's fingerprint."""
        return self._tables[name].notes.get("fingerprint") == self._fingerprint

    def draft(self, name: str, builder: TableBuilder) -> DataFrame:
        """Read a table from storage, first staging it as an unpublished draft if it is unfinished."""
        table = self._tables[name]
        if self.is_finished(name):
            return table.read()
        self._drafts[name] = table.draft(builder())
        return table.read_draft(self._drafts[name])

    def finish(self, builders: Mapping[str, TableBuilder]) -> None:
        """Publish the staged drafts, then write and publish any unfinished tables in `builders`.

        Catalog entries are updated only after every table has been written.
        """
        for name in list(self._drafts):
            self._tables[name].publish(
                self._drafts.pop(name), fingerprint=self._fingerprint
            )
        pending_tables = [name for name in builders if not self.is_finished(name)]
        run_concurrently(
            self._spark,
            *(partial(self._write, name, builders[name]) for name in pending_tables),
        )
        if self._namespace:
            for name in self._tables:
                self._namespace.register(name)

    def control_totals(self, control_columns: Mapping[str, str]) -> DataFrame:
        """Read back each table in `control_columns` and return its row count and the sum of its control column."""
        totals = (
            self._tables[name]
            .read()
            .selectExpr(
                f"'{name}' AS table_name",
                "count(*) AS row_count",
                f"double(coalesce(sum({column}), 0)) AS control_total",
            )
            for name, column in control_columns.items()
        )
        return reduce(DataFrame.union, totals)

    def _write(self, name: str, builder: TableBuilder) -> None:
        self._tables[name].replace(builder(), fingerprint=self._fingerprint)


def budget_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: ForecastConfig = DEFAULT_CONFIG,
    namespace: str | None = None,
) -> DataFrame:
    """Write the seven budget result tables, skipping finished ones, and return their control totals.

    Each table is stored in `<output_dir>/<name>` and holds the output of the job of the same name. With a `namespace`
    it can also be read as `<namespace>.<name>`. Sources are validated before anything is written.
    """
    sources = Sources(spark, data_dir)
    target = (
        Namespace(spark, namespace, output_dir)
        if namespace
        else output_folder(spark, output_dir, "budget_run")
    )
    run = Run(sources, _get_budget_inputs(config), config, target, BUDGET_TABLES)
    budget = BudgetModel(sources, config)
    offer_model = OfferModel(sources, config)
    run.finish(
        {
            "retention_curves": lambda: budget.curves,
            "cohort_panel": lambda: budget.panel,
            "acquisition_plan": lambda: budget.acquisition.plan,
            "budget_forecast": lambda: budget.forecast,
            "churn_rate": lambda: compute_churn_rates(budget.cohort_kpis),
            "offer_forecast": lambda: offer_model.offer_forecast,
            "refund_forecast": lambda: offer_model.refund_forecast,
        }
    )
    return run.control_totals(BUDGET_TABLES)


def flash_daily_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: ForecastConfig = DEFAULT_CONFIG,
    as_of: date | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Refresh the four flash result tables for one day and return their control totals.

    Billing and revenue are staged first, and nothing is published unless they reconcile: booking months with ledger
    changes are rechecked, all other months must have passed their last check, and the staged revenue must match the
    total cash across all months. The monthly totals are stored in `reconciliation`.
    """
    config = replace(config, as_of=as_of or config.as_of)
    sources = Sources(spark, data_dir)
    target = (
        Namespace(spark, namespace, output_dir)
        if namespace
        else output_folder(spark, output_dir, "flash_run")
    )
    store = MonthlyReconciliationStore(
        sources, config, f"{target.folder if namespace else target}/reconciliation"
    )
    input_tables = (
        *_get_budget_inputs(config),
        "subscriptions_current",
        "external_curves",
    )
    run = Run(sources, input_tables, config, target, FLASH_TABLES)
    flash = FlashModel(sources, config)

    user_billing = run.draft("net_user_billing", lambda: flash.user_billing)
    actuals, totals = run_concurrently(
        spark,
        lambda: run.draft(
            "flash_actuals",
            lambda: convert_to_gbp(flash.amortise(user_billing), flash.rates),
        ),
        lambda: store.check(user_billing),
    )
    assert_totals_reconciled(totals)
    assert_revenue_matches_totals(totals, actuals)
    run.finish(
        {
            "flash_month_end": lambda: flash.summary,
            "flash_upcoming": lambda: flash.upcoming,
        }
    )
    store.publish()
    return run.control_totals(FLASH_TABLES).withColumn(
        "ledger_through", lit(flash.last_paid).cast("date")
    )


def warehouse_month_outlook(
    spark: SparkSession,
    tables: Mapping[str, str],
    namespace: str,
    config: ForecastConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Run the budget and flash on catalog tables, publish to `namespace` and return the month outlook per geo.

    `tables` maps each input to its catalog name. `<namespace>.net_user_billing`, `flash_actuals` and
    `budget_forecast` hold the output of the jobs of the same names. `month_outlook` adds upcoming renewals and
    signups to the current month's booked revenue, alongside the budget. Each table is fully overwritten, and nothing
    is published unless revenue reconciles with cash. The ledger and snapshot are each read once.
    """
    sources = Sources(spark, tables)
    target = Namespace(spark, namespace)
    run = Run(
        sources,
        (*_get_budget_inputs(config), "subscriptions_current"),
        config,
        target,
        OUTLOOK_TABLES,
    )
    flash = FlashModel(sources, config)

    def stage_actuals() -> DataFrame:
        user_billing = run.draft("net_user_billing", lambda: flash.user_billing)
        return run.draft(
            "flash_actuals",
            lambda: convert_to_gbp(flash.amortise(user_billing), flash.rates),
        )

    actuals, budget = run_concurrently(
        spark,
        stage_actuals,
        lambda: run.draft("budget_forecast", lambda: flash.budget.forecast),
    )
    assert_revenue_reconciled(actuals)
    upcoming = price_upcoming_transactions(flash.upcoming, flash.rates, config)
    run.finish(
        {
            "month_outlook": lambda: month_outlook(
                budget, actuals, upcoming, config.current_month
            )
        }
    )
    return target.read("month_outlook")


def _get_budget_inputs(config: ForecastConfig) -> tuple[str, ...]:
    facts = ("subscription_snapshots", "transaction_log", "fx_rates")
    assumptions = ("traffic_plan", "channel_cvr", "channel_share")
    return (
        (*facts, *assumptions, "signup_uplift")
        if config.use_uplift
        else (*facts, *assumptions)
    )
