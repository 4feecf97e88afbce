"""Acquisition plan stages, each built lazily and memoised."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from runrate.config import ForecastConfig
from runrate.keys import TERM_KEYS
from runrate.operators import acquisition, terms, traffic
from runrate.operators.acquisition import NEW_COHORT_KEYS
from runrate.parallel import locked_cached_property, run_concurrently
from runrate.plans.inputs import load_past_signups
from runrate.sources import Sources
from runrate.storage import materialise


class AcquisitionModel:
    """Forecasts new cohorts from past signups and the traffic assumptions.

    Callers that already count past signups can supply them through `past_signups_fn` to avoid recomputation.
    """

    def __init__(
        self,
        sources: Sources,
        config: ForecastConfig,
        past_signups_fn: Callable[[], DataFrame] | None = None,
    ) -> None:
        self.sources = sources
        self.config = config
        self._count_seeds = past_signups_fn

    @locked_cached_property
    def seeds(self) -> DataFrame:
        """Past signups per cohort, checkpointed because the trend and the term mix both read them."""
        return (
            self._count_seeds()
            if self._count_seeds
            else materialise(load_past_signups(self.sources, self.config))
        )

    @locked_cached_property
    def trend(self) -> DataFrame:
        """Signups per term and month, extrapolated from recent history."""
        config = self.config
        forecast = acquisition.forecast_cohorts(
            self.seeds, config.cohort_weights, config.horizon, config.last_actual
        )
        return forecast.drop("cutoff_month")

    @locked_cached_property
    def channel_signups(self) -> DataFrame:
        """Signups per month and channel, derived from the traffic plan."""
        config, sources = self.config, self.sources
        return traffic.derive_channels(
            traffic.compute_traffic_signups(
                sources["traffic_plan"], sources["channel_cvr"], config.traffic_after
            ),
            sources["channel_share"],
            config.anchor_channel,
            config.derived_channels,
            config.derived_start,
            config.derived_end,
        )

    @locked_cached_property
    def term_mix(self) -> DataFrame:
        """Each on-sale term's share of recent signups."""
        config = self.config
        recent_signups = acquisition.filter_current_terms(
            self.seeds, config.terms_on_sale, config.run_date, config.mix_months
        )
        return acquisition.compute_term_shares(recent_signups)

    @locked_cached_property
    def monthly_signups(self) -> DataFrame:
        """Monthly signups from the traffic plan, plus the marketing uplift if enabled."""
        signups = self.channel_signups
        if self.config.use_uplift:
            signups = traffic.add_uplift(signups, self.sources["signup_uplift"])
        return materialise(traffic.total_signups(signups))

    @locked_cached_property
    def planned(self) -> DataFrame:
        """Monthly signups per term. The monthly totals are computed concurrently with the snapshot aggregation."""
        totals, term_mix = run_concurrently(
            self.sources.spark, lambda: self.monthly_signups, lambda: self.term_mix
        )
        return terms.zero_out_terms(
            acquisition.allocate_by_mix(totals, term_mix),
            self.config.unplanned_terms,
            "planned_users",
        )

    @locked_cached_property
    def new_cohorts(self) -> DataFrame:
        """One row per new cohort with its size, prices and trial length."""
        cohort_sizes = self._merge(keep_unmatched=False).selectExpr(
            *NEW_COHORT_KEYS, "total_cohort_users"
        )
        return self.with_term_values(acquisition.require_unique_cohorts(cohort_sizes))

    @locked_cached_property
    def plan(self) -> DataFrame:
        """New cohorts expanded to one row per calendar month."""
        return acquisition.extend_cohorts(
            self.new_cohorts, self.config.forecast_end
        ).selectExpr(
            *NEW_COHORT_KEYS,
            "calendar_month",
            "month_index",
            "active_users",
            "total_cohort_users",
            "term_price_value",
            "trial_price_value",
            "trial_duration_months",
        )

    @locked_cached_property
    def daily_signups(self) -> DataFrame:
        """New cohorts expanded to one row per day of their signup month."""
        daily_df = terms.with_customer_type(
            acquisition.allocate_daily(self.new_cohorts)
        )
        return daily_df.selectExpr(
            *TERM_KEYS, "acquisition_date", "customer_type", "daily_acquisition"
        )

    @locked_cached_property
    def merge_audit(self) -> DataFrame:
        """Audit summary of the merge between the trend forecast and the traffic plan."""
        return acquisition.audit_merge(self._merge(keep_unmatched=True))

    def with_term_values(self, cohorts: DataFrame) -> DataFrame:
        """Add numeric prices and trial length, since cohorts with no subscribers yet only have them as labels."""
        return terms.add_trial_months(
            terms.with_price_values(cohorts), self.config.budget_cadences
        )

    def _merge(self, keep_unmatched: bool) -> DataFrame:
        trend, planned = run_concurrently(
            self.sources.spark, lambda: self.trend, lambda: self.planned
        )
        merged = acquisition.override_forecast(
            trend, planned, keep_unmatched=keep_unmatched
        )
        return terms.zero_out_terms(
            merged, self.config.withdrawn_terms, "total_cohort_users"
        )
