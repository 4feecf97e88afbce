"""Budget stages, each built lazily and memoised."""

from pyspark.sql import DataFrame

from runrate.config import ForecastConfig
from runrate.keys import KPI_KEYS
from runrate.operators import cohorts, kpis
from runrate.operators.joins import Lookup
from runrate.operators.revenue import add_cohort_revenue
from runrate.operators.survival import fit_curves
from runrate.parallel import locked_cached_property, run_concurrently
from runrate.plans.acquisition.model import AcquisitionModel
from runrate.plans.inputs import load_lifetimes, load_monthly_rates
from runrate.sources import Sources
from runrate.storage import materialise


class BudgetModel:
    """Projects actual and planned cohorts using fitted retention curves and computes their revenue.

    The snapshot is scanned once into an aggregate whose size depends on the product catalogue and date range, not
    on the number of subscribers. Models that differ only in their assumptions can share it via `cohort_counts`.
    """

    def __init__(
        self,
        sources: Sources,
        config: ForecastConfig,
        cohort_counts: DataFrame | None = None,
    ) -> None:
        self.sources = sources
        self.config = config
        if cohort_counts is not None:
            self.census = cohort_counts

    @locked_cached_property
    def census(self) -> DataFrame:
        """Subscription counts by cohort and lifetime; the input to the curves, panel and acquisition plan."""
        return materialise(
            cohorts.count_cohort_subscriptions(
                load_lifetimes(self.sources, self.config), self.config
            )
        )

    @locked_cached_property
    def rates(self) -> Lookup:
        """Monthly exchange rates."""
        return load_monthly_rates(self.sources, self.config)

    @locked_cached_property
    def curves(self) -> DataFrame:
        """Fitted retention curves."""
        return fit_curves(self.census, self.config.tail_months, weight="subscriptions")

    @locked_cached_property
    def curve_lookup(self) -> Lookup:
        """Retention curves as a lookup table for joining to cohorts."""
        return cohorts.curve_lookup(self.census, self.config.tail_months)

    @locked_cached_property
    def panel(self) -> DataFrame:
        """Actuals per cohort and month."""
        return cohorts.build_actuals_panel(self.census, self.config)

    @locked_cached_property
    def acquisition(self) -> AcquisitionModel:
        """Acquisition model for new cohorts."""
        return AcquisitionModel(
            self.sources,
            self.config,
            lambda: cohorts.get_seeds_from_counts(self.census),
        )

    @locked_cached_property
    def projection(self) -> DataFrame:
        """Predicted subscribers per cohort and month."""
        actions = (lambda: self.acquisition.new_cohorts, lambda: self.curve_lookup)
        new_cohorts, curves = run_concurrently(self.sources.spark, *actions)
        members = [
            cohorts.filter_panel_members(self.census),
            cohorts.build_planned_members(new_cohorts),
        ]
        return cohorts.project_cohorts(members, curves, self.config)

    @locked_cached_property
    def revenue(self) -> DataFrame:
        """The projection with revenue columns added."""
        projection, rates = run_concurrently(
            self.sources.spark, lambda: self.projection, lambda: self.rates
        )
        return add_cohort_revenue(projection, rates, self.config.budget_cadences)

    @locked_cached_property
    def cohort_kpis(self) -> DataFrame:
        """The measures of `forecast` at cohort grain, which is the cheaper input for coarser aggregations."""
        return kpis.add_subscriber_flows(self.revenue, self.config.forecast_start)

    @locked_cached_property
    def forecast(self) -> DataFrame:
        """Subscribers, revenue and subscriber flows per KPI key and month."""
        return kpis.add_subscriber_flows(
            kpis.aggregate_cohort_metrics(self.revenue), self.config.forecast_start
        ).selectExpr(
            *KPI_KEYS,
            "calendar_month",
            "month_index",
            "is_trialist",
            *kpis.MEASURES,
            "churn",
            "acquisition",
            "trialist_conversions",
            "churn_is_trialist",
        )
