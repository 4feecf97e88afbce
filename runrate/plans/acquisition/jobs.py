"""Jobs that forecast new signups and validate those forecasts."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from runrate.config import DEFAULT_CONFIG, SCENARIOS, ForecastConfig
from runrate.models.seasonality import forecast_seasonal
from runrate.operators.acquisition import NEW_COHORT_KEYS, backtest_trend
from runrate.operators.quality import find_duplicate_keys
from runrate.operators.terms import flag_trial_terms
from runrate.operators.traffic import compute_channel_metrics
from runrate.plans.acquisition.model import AcquisitionModel
from runrate.plans.inputs import load_past_signups
from runrate.sources import Sources

UPLIFT_CONFIG = replace(DEFAULT_CONFIG, **SCENARIOS["v2"])


def channel_signups(
    spark: SparkSession, data_dir: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute signups per month and channel from planned page views and conversion rates.

    Only the article gate and promotions have page views. The other channels are scaled from the gate by their share
    of all signups. A missing input yields null rather than 0, so that it is easy to detect.
    """
    return AcquisitionModel(Sources(spark, data_dir), config).channel_signups


def term_mix(
    spark: SparkSession, data_dir: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each on-sale term's share of recent signups.

    The traffic plan only provides totals; these shares allocate them across the terms in `config.terms_on_sale`.
    """
    return AcquisitionModel(Sources(spark, data_dir), config).term_mix


def planned_signups(
    spark: SparkSession, data_dir: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Allocate each month's traffic-driven signups to the terms on sale.

    Returns one row per month and term, with unrounded user counts. Terms in `config.unplanned_terms` are set to 0,
    and their share is not redistributed.
    """
    return AcquisitionModel(Sources(spark, data_dir), config).planned


def uplifted_signups(
    spark: SparkSession, data_dir: str, config: ForecastConfig = UPLIFT_CONFIG
) -> DataFrame:
    """Return `planned_signups` with the marketing uplift added before the allocation."""
    return planned_signups(spark, data_dir, replace(config, use_uplift=True))


def signup_trend_forecast(
    spark: SparkSession, data_dir: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Forecast monthly signups for every term, including retired ones, using a weighted moving average.

    The forecast is recursive: each month is rounded to whole signups and used as input for the next month.
    """
    return flag_trial_terms(
        AcquisitionModel(Sources(spark, data_dir), config).trend, config.trial_terms
    )


def acquisition_plan(
    spark: SparkSession, data_dir: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return all new cohorts in the forecast horizon, sized by the traffic plan with the trend as a fallback.

    There is one row per term, signup month and calendar month, in the schema of `cohort_panel`. Retention is not
    applied here: `active_users` is the cohort size in the signup month and 0 afterwards.
    """
    return AcquisitionModel(Sources(spark, data_dir), config).plan


def daily_signups(
    spark: SparkSession, data_dir: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Allocate each new cohort evenly across the days of its signup month and add its customer type."""
    return AcquisitionModel(Sources(spark, data_dir), config).daily_signups


def plan_merge_audit(
    spark: SparkSession, data_dir: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Report monthly signups overridden by the traffic plan, kept from the trend, or dropped with no matching term."""
    return AcquisitionModel(Sources(spark, data_dir), config).merge_audit


def duplicate_cohort_seeds(
    spark: SparkSession, data_dir: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Find terms with multiple cohorts in the same signup month, which the trend forecast has to merge."""
    past_signups = load_past_signups(Sources(spark, data_dir), config)
    return find_duplicate_keys(
        past_signups, NEW_COHORT_KEYS, "seed_rows", "total_cohort_users"
    )


def signup_backtest(
    spark: SparkSession,
    data_dir: str,
    config: ForecastConfig = DEFAULT_CONFIG,
    cutoffs: int = 12,
) -> DataFrame:
    """Backtest the trend forecast and report its error by cutoff month and horizon.

    `absolute_error` sums the per-term absolute errors, so it also captures errors that cancel out in the total.
    """
    past_signups = load_past_signups(Sources(spark, data_dir), config)
    return backtest_trend(
        past_signups, config.cohort_weights, config.last_actual, cutoffs
    )


def seasonal_signup_forecast(
    spark: SparkSession, data_dir: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Forecast signups per geo and package with growth and yearly seasonality, which the trend forecast ignores."""
    past_signups = load_past_signups(Sources(spark, data_dir), config)
    return forecast_seasonal(
        past_signups, ("geo", "package_type"), config.last_actual, config.horizon
    )


def channel_rates_from_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute conversion rates and signup shares from site events, to replace the manually maintained values."""
    return compute_channel_metrics(Sources(spark, data_dir)["events"])
