"""Input loaders shared by jobs across subject areas."""

from datetime import date

from pyspark.sql import DataFrame

from runrate.config import ForecastConfig
from runrate.operators.cohorts import build_cohort_seeds
from runrate.operators.fx import get_month_start_rates
from runrate.operators.joins import Lookup
from runrate.operators.selection import collect_distinct_dates
from runrate.operators.subscriptions import (
    adjust_expiry,
    filter_eligible_subscriptions,
    compute_lifetimes,
)
from runrate.sources import Sources


def load_lifetimes(sources: Sources, config: ForecastConfig) -> DataFrame:
    """Return eligible subscriptions as of the run date, with their adjusted expiry, duration and outcome."""
    subscriptions = filter_eligible_subscriptions(sources.snapshot(config.run_date))
    adjusted = adjust_expiry(
        subscriptions, config.loss_rate, config.grace_days, config.loss_seed
    )
    return compute_lifetimes(adjusted, config.run_date)


def load_past_signups(sources: Sources, config: ForecastConfig) -> DataFrame:
    """Return the signup count of each historical cohort."""
    return build_cohort_seeds(load_lifetimes(sources, config), config)


def load_monthly_rates(sources: Sources, config: ForecastConfig) -> Lookup:
    """Return the GBP exchange rate per currency and month, held constant after the run date."""
    return get_month_start_rates(
        sources["fx_rates"], config.run_date, config.history_start, config.forecast_end
    )


def run_dates(sources: Sources) -> list[date]:
    """Return the distinct snapshot dates in ascending order."""
    return sorted(
        filter(
            None, collect_distinct_dates(sources["subscription_snapshots"], "run_date")
        )
    )
