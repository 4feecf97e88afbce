"""Lazily computed, cached stages of the offer and refund forecasts."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from runrate.config import ForecastConfig
from runrate.functions.calendar import MonthRange, month_diff
from runrate.functions.labels import map_label
from runrate.keys import OFFER_KEYS
from runrate.operators import ledger, offers, refunds
from runrate.operators.fx import convert_currency
from runrate.operators.joins import Lookup
from runrate.operators.series import (
    append_forecast,
    compute_forecast_errors,
    expand_by_cutoff,
)
from runrate.parallel import locked_cached_property, run_concurrently
from runrate.plans.inputs import load_monthly_rates
from runrate.sources import Sources
from runrate.storage import materialise


class OfferModel:
    """Extracts offers and refunds from the ledger and forecasts their monthly time series."""

    def __init__(self, sources: Sources, config: ForecastConfig) -> None:
        self.sources = sources
        self.config = config

    @locked_cached_property
    def rates(self) -> Lookup:
        """Monthly exchange rates."""
        return load_monthly_rates(self.sources, self.config)

    @locked_cached_property
    def transactions(self) -> DataFrame:
        """Deduplicated ledger, excluding test transactions and rows after the run date."""
        return ledger.dedupe_transactions(
            self.sources["transaction_log"], self.config.run_date
        )

    @locked_cached_property
    def subscriptions(self) -> DataFrame:
        """Subscription dates used to enrich payments."""
        return ledger.get_subscription_dates(
            ledger.exclude_app_terms(self.sources.snapshot(self.config.run_date))
        )

    @locked_cached_property
    def payments(self) -> DataFrame:
        """Net payments per subscription and day, enriched with subscription dates."""

        def build_payments(ledger_df: DataFrame) -> DataFrame:
            subset_model = OfferModel(
                self.sources.replacing(transaction_log=ledger_df), self.config
            )
            return ledger.enrich_payments(
                ledger.compute_net_payments(subset_model.transactions),
                self.subscriptions,
            )

        return ledger.apply_per_subscription(
            self.sources["transaction_log"], build_payments
        )

    @locked_cached_property
    def offer_counts(self) -> DataFrame:
        """Number of offers redeemed per month."""
        payments = ledger.add_copy_counts(
            ledger.compute_net_payments(self.transactions), self.subscriptions
        )
        return offers.count_offers(
            payments, self.config.offer_prices, self.config.offer_history_start
        )

    @locked_cached_property
    def offer_forecast(self) -> DataFrame:
        """Actual and forecast annual offers with their GBP revenue."""
        return self._in_gbp(
            self._amortised_offers, "transaction_month", "amortised_revenue"
        )

    @locked_cached_property
    def refund_totals(self) -> DataFrame:
        """Actual refund totals per geo and month."""
        config = self.config
        return refunds.aggregate_refunds(
            self.sources["transaction_log"], config.history_start, config.forecast_start
        )

    @locked_cached_property
    def refund_forecast(self) -> DataFrame:
        """Actual and forecast refunds in local currency and GBP."""
        return self._in_gbp(self._continued_refunds, "yearmonth", "refund_amount")

    def offer_errors(self, cutoffs: MonthRange) -> DataFrame:
        """Compare each offer's revenue forecast as of each cutoff month with its actual revenue."""
        config = self.config
        cutoff_keys = ["cutoff_month"]
        cutoff_col = col("cutoff_month")
        counts = materialise(offers.filter_annual_offers(self.offer_counts))
        history = expand_by_cutoff(
            counts, "transaction_month", (cutoffs[0], config.last_actual)
        )
        horizon = month_diff(cutoffs[0], config.last_actual)
        series = offers.forecast_offers(
            history,
            config.offer_history_start,
            cutoff_col,
            config.offer_window,
            horizon,
            cutoff_keys,
        )
        monthly_revenue = offers.amortise_offers(
            offers.add_offer_user_base(series, cutoff_keys)
        ).selectExpr(
            *cutoff_keys,
            *OFFER_KEYS,
            "transaction_month AS calendar_month",
            "amortised_revenue AS amount"
        )
        return compute_forecast_errors(
            monthly_revenue,
            monthly_revenue.where(cutoff_col == config.last_actual),
            OFFER_KEYS,
            cutoffs,
        )

    def refund_errors(self, cutoffs: MonthRange) -> DataFrame:
        """Compare each geo's refund forecast as of each cutoff month with its actual refunds."""
        config = self.config
        cutoff_keys = ["cutoff_month"]
        actuals = materialise(self.refund_totals)
        history = expand_by_cutoff(actuals, "yearmonth", cutoffs)
        forecasts = refunds.forecast_refunds(
            history, config.refund_window, config.horizon, cutoff_keys
        )
        select_exprs = (
            "geo",
            "yearmonth AS calendar_month",
            "double(refund_amount) AS amount",
        )
        return compute_forecast_errors(
            forecasts.selectExpr(*cutoff_keys, *select_exprs),
            actuals.selectExpr(*select_exprs),
            ["geo"],
            cutoffs,
        )

    def _amortised_offers(self) -> DataFrame:
        config = self.config
        series = offers.forecast_offers(
            offers.filter_annual_offers(self.offer_counts),
            config.offer_history_start,
            config.last_actual,
            config.offer_window,
            config.horizon,
        )
        # Filter after amortising: offers from before the report start still count towards the user base.
        amortised = offers.amortise_offers(offers.add_offer_user_base(series))
        return amortised.where(amortised.transaction_month >= config.report_start)

    def _continued_refunds(self) -> DataFrame:
        actuals = materialise(self.refund_totals)
        forecast = refunds.forecast_refunds(
            actuals, self.config.refund_window, self.config.horizon
        )
        return append_forecast(actuals, forecast).select(
            "geo", "yearmonth", "row_kind", "refund_amount"
        )

    def _in_gbp(
        self, build_df: Callable[[], DataFrame], month_col: str, amount_col: str
    ) -> DataFrame:
        df, rates = run_concurrently(self.sources.spark, build_df, lambda: self.rates)
        return convert_currency(
            df,
            rates,
            month_col,
            map_label("geo", self.config.geo_currencies),
            amount_col,
        )
