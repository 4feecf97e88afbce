"""Lazily computed, cached stages of the flash (month-end revenue estimate)."""

import logging
from datetime import date

from pyspark.sql import DataFrame

from runrate.config import ForecastConfig
from runrate.functions.calendar import MonthRange, trunc_month, add_months_start
from runrate.keys import BILLING_KEYS, MONTH_END_KEYS, RENEWAL_KEYS
from runrate.operators import billing, month_end, renewals
from runrate.operators.joins import Lookup
from runrate.operators.quality import reconcile_bills, assert_totals_reconciled
from runrate.parallel import locked_cached_property, run_concurrently
from runrate.plans.budget.model import BudgetModel
from runrate.plans.inputs import load_monthly_rates
from runrate.sources import Sources
from runrate.sources.splits import fits_one_split
from runrate.storage import materialise

logger = logging.getLogger(__name__)


class FlashModel:
    """Amortises billing to date and forecasts the rest of the month containing `config.as_of`.

    Models with the same ledger and as-of date can share `bills` to avoid rescanning the ledger.
    """

    def __init__(
        self, sources: Sources, config: ForecastConfig, bills: DataFrame | None = None
    ) -> None:
        self.sources = sources
        self.config = config
        if bills is not None:
            self.bills = bills

    @locked_cached_property
    def rates(self) -> Lookup:
        """Monthly exchange rates, as used by the budget."""
        return load_monthly_rates(self.sources, self.config)

    @locked_cached_property
    def transactions(self) -> DataFrame:
        """Completed transactions, including duplicates and test transactions."""
        ledger = self.sources["transaction_log"]
        return billing.get_completed_transactions(
            ledger, self.config.as_of, self.config.lookback_months
        )

    @locked_cached_property
    def user_billing(self) -> DataFrame:
        """Net billed amount per user, segment and month."""
        return billing.aggregate_net_by_user(self.transactions)

    @locked_cached_property
    def most_bills(self) -> int | None:
        """Upper bound on the row count of `user_billing`, or None if the ledger fits in a single input split."""
        ledger = self.sources["transaction_log"]
        return None if fits_one_split(ledger) else ledger.count()

    @locked_cached_property
    def amortised(self) -> DataFrame:
        """Paying user base and amortised revenue in local currency."""
        return self.amortise(self.user_billing)

    @locked_cached_property
    def actuals(self) -> DataFrame:
        """Paying user base and amortised revenue in GBP."""
        return billing.convert_to_gbp(
            *run_concurrently(
                self.sources.spark, lambda: self.amortised, lambda: self.rates
            )
        )

    @locked_cached_property
    def due(self) -> DataFrame:
        """Subscriptions due for renewal in the current month."""
        return renewals.get_renewals_due(
            self.sources["subscriptions_current"], self.config.as_of
        )

    @locked_cached_property
    def ratio_renewals(self) -> DataFrame:
        """Current-month renewals forecast from the external retention curves."""
        return renewals.forecast_product_renewals(
            self.due, self.sources["external_curves"]
        )

    @locked_cached_property
    def budget(self) -> BudgetModel:
        """Budget model with the same sources and config."""
        return BudgetModel(self.sources, self.config)

    @locked_cached_property
    def upcoming(self) -> DataFrame:
        """Daily renewals and signups for the current month, forecast from the budget's curves and acquisition plan."""
        budget = self.budget
        tasks = (
            lambda: self.expected_renewals(budget.curves),
            lambda: budget.acquisition.daily_signups,
        )
        renewal_forecast, signups = run_concurrently(self.sources.spark, *tasks)
        current_month_signups = signups.where(
            trunc_month("acquisition_date") == self.config.current_month
        )
        return renewals.build_upcoming_transactions(
            renewal_forecast, current_month_signups
        )

    @locked_cached_property
    def bills(self) -> DataFrame:
        """Billing summary of the full ledger. Revenue lines, reconciliation and `last_paid` share this single scan."""
        return materialise(
            billing.summarise_ledger(
                self.transactions, self.config.flash_cadences, MONTH_END_KEYS
            )
        )

    @locked_cached_property
    def last_paid(self) -> date | None:
        """Date of the latest completed transaction."""
        return self.bills.selectExpr("max(last_paid)").first()[0]

    @locked_cached_property
    def booked_lines(self) -> DataFrame:
        """Current-month revenue lines already booked in the ledger."""
        bills, rates = run_concurrently(
            self.sources.spark, lambda: self.bills, lambda: self.rates
        )
        user_base = billing.build_paying_user_base_for_month(
            billing.filter_billable(bills, MONTH_END_KEYS),
            self.config.current_month,
            MONTH_END_KEYS,
        )
        return billing.convert_to_gbp(billing.amortise_billing(user_base), rates)

    @locked_cached_property
    def month_end_lines(self) -> DataFrame:
        """Current-month revenue lines with forecast users and revenue for the rest of the month."""
        config = self.config
        month = self.config.current_month
        tasks = (
            lambda: self.last_paid or config.as_of,
            lambda: self.booked_lines,
            lambda: self.ratio_renewals,
        )
        last_paid, booked, renewal_forecast = run_concurrently(
            self.sources.spark, *tasks
        )
        lines = month_end.attach_renewals(booked, renewal_forecast)
        if add_months_start(last_paid, 0) != month:
            logger.warning(
                "the ledger runs to %s, so its run rate is not that of the month of %s",
                last_paid,
                month,
            )
        lines = month_end.add_run_rate_remainder(
            lines, month, last_paid.day, config.one_off_term_types
        )
        return month_end.project_month_end_revenue(lines)

    @locked_cached_property
    def summary(self) -> DataFrame:
        """Summary metrics for the month. The caller is responsible for reconciling revenue."""
        config = self.config
        return month_end.build_flash_summary(
            self.month_end_lines,
            config.donation_term_types,
            config.subscriber_term_types,
        )

    @locked_cached_property
    def month_end(self) -> DataFrame:
        """Summary metrics for the month, returned only if amortised revenue reconciles with cash over all history.

        The small summary is materialised concurrently with the reconciliation check.
        """
        return run_concurrently(
            self.sources.spark, lambda: materialise(self.summary), self._reconcile
        )[0]

    def amortise(
        self, user_billing: DataFrame, months: MonthRange | None = None
    ) -> DataFrame:
        """Compute the paying user base and amortised local-currency revenue, optionally limited to `months`."""
        billed_users = billing.count_billed_users(
            user_billing, self.config.flash_cadences
        )
        return billing.amortise_billing(
            billing.build_paying_user_base(
                billed_users, months=months, most_bills=self.most_bills
            )
        )

    def expected_renewals(self, curves: DataFrame) -> DataFrame:
        """Forecast current-month renewals from the given retention curves."""
        due_counts = renewals.count_renewals_due(self.due, RENEWAL_KEYS)
        return renewals.forecast_renewals_by_curve(
            due_counts, curves, self.config.budget_cadences
        )

    def _reconcile(self) -> None:
        assert_totals_reconciled(
            reconcile_bills(billing.filter_billable(self.bills, BILLING_KEYS))
        )
