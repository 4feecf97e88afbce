"""Jobs that measure retention from subscription snapshots."""

from collections.abc import Mapping, Sequence
from datetime import timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct

from runrate.config import DEFAULT_CONFIG, ForecastConfig
from runrate.functions.numbers import total
from runrate.keys import CURVE_KEYS
from runrate.models.decay import fit_tails
from runrate.models.hazards import fit_hazard_ratios
from runrate.operators.cohorts import build_actuals_panel, count_cohort_subscriptions
from runrate.operators.selection import sample_segments, filter_segment
from runrate.operators.subscriptions import (
    IS_IN_GRACE,
    compute_daily_subscriber_base,
    compute_grace_outcomes,
    is_sampled_as_lost,
)
from runrate.operators.survival import (
    add_confidence_bands,
    fit_curves,
    fit_kaplan_meier,
    build_life_table,
)
from runrate.plans.inputs import load_lifetimes
from runrate.sources import Sources
from runrate.storage import materialise

# Default curve for `curve_drilldown`.
HEADLINE_CURVE = {
    "package_type": "DIGITAL Subscriber",
    "trial_duration_months": 6,
    "term_cadence": "year",
}


def survival_observations(
    spark: SparkSession, data_dir: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the lifetime of every eligible snapshot row, with unpaid grace days subtracted from its expiry.

    Test accounts, members and app-store packages are excluded. `duration` is the number of months to the expiry or
    the run date, whichever is earlier, and can be negative after the unpaid days are subtracted.
    """
    lifetimes = load_lifetimes(Sources(spark, data_dir), config)
    return lifetimes.select(
        "subscription_id",
        *CURVE_KEYS,
        "geo",
        "start_date",
        "adjusted_expiry",
        "duration",
        "churned",
    )


def retention_curves(
    spark: SparkSession, data_dir: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Fit a monthly retention curve with a flat tail for each package, trial length and cadence.

    Active subscriptions are right-censored. `piecewise_retention_rate` is the month-over-month retention rate used
    to project a cohort forward.
    """
    return fit_curves(
        load_lifetimes(Sources(spark, data_dir), config), config.tail_months
    )


def curve_drilldown(
    spark: SparkSession,
    data_dir: str,
    config: ForecastConfig = DEFAULT_CONFIG,
    curve: Mapping[str, Any] = HEADLINE_CURVE,
) -> DataFrame:
    """Return the retention curve for one package, trial length and cadence, without fitting any other curve."""
    return filter_segment(
        retention_curves(spark, data_dir, config), CURVE_KEYS, curve
    ).drop(*CURVE_KEYS)


def curve_confidence_bands(
    spark: SparkSession, data_dir: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each curve's life table and 95% confidence band, which show where the sample size is too small."""
    return add_confidence_bands(
        build_life_table(load_lifetimes(Sources(spark, data_dir), config))
    )


def sample_curves(
    spark: SparkSession,
    data_dir: str,
    config: ForecastConfig = DEFAULT_CONFIG,
    size: int = 15,
    seed: int = 0,
) -> DataFrame:
    """Randomly sample complete curves for charting. The sample is deterministic for a given seed."""
    return sample_segments(
        materialise(retention_curves(spark, data_dir, config)), CURVE_KEYS, size, seed
    )


def fitted_curve_tails(
    spark: SparkSession, data_dir: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Extrapolate each curve's decay and compare the final rate with the flat tail that the budget assumes.

    Returns one row per curve with at least six months of history. A large gap between `flat_rate` and `tail_rate`
    suggests that the budget overstates that curve's oldest cohorts.
    """
    return fit_tails(
        fit_kaplan_meier(load_lifetimes(Sources(spark, data_dir), config)),
        config.tail_months,
    )


def churn_hazard_ratios(
    spark: SparkSession, data_dir: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Estimate churn hazard ratios for geo, trial and annual billing, each controlling for the others.

    Returns one row per feature. A ratio of 1.2 means a 20% higher churn risk in any month of a subscription.
    """
    return fit_hazard_ratios(load_lifetimes(Sources(spark, data_dir), config))


def cohort_panel(
    spark: SparkSession, data_dir: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the cohort size and actual active subscribers per signup cohort and calendar month.

    Blacklisted subscriptions and cohorts after `config.last_actual` are excluded. A subscriber is active from the
    signup month through the month before expiry. No subscribers count as active from `config.mask_from` onwards.
    """
    return build_actuals_panel(
        count_cohort_subscriptions(
            load_lifetimes(Sources(spark, data_dir), config), config
        ),
        config,
    )


def monthly_subscriber_base(
    spark: SparkSession, data_dir: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return actual subscribers and signups per package and month, to cross-check before relying on a forecast.

    The output ends at `config.last_actual` because later signups are not assigned to a cohort.
    """
    return (
        cohort_panel(spark, data_dir, config)
        .where(col("calendar_month") <= config.last_actual)
        .groupBy("package_type", "calendar_month")
        .agg(
            total("active_users"),
            total("if(month_index = 0, total_cohort_users, 0)", "signups"),
        )
    )


def daily_subscriber_base(
    spark: SparkSession, data_dir: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return daily subscription starts, ends and active subscribers per package and geo, up to the run date."""
    return compute_daily_subscriber_base(
        load_lifetimes(Sources(spark, data_dir), config),
        config.history_start,
        config.run_date,
    )


def grace_loss_rate(
    spark: SparkSession, data_dir: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Measure the share of past grace periods that ended in a loss, for comparison with `config.loss_rate`.

    Returns one row per cadence and earlier snapshot, for snapshots whose grace periods have ended by the run date.
    """
    sources = Sources(spark, data_dir)
    grace_ended = col("run_date") < config.run_date - timedelta(days=config.grace_days)
    return compute_grace_outcomes(
        sources["subscription_snapshots"].where(grace_ended),
        sources.snapshot(config.run_date),
    )


def seeded_loss_draw(
    spark: SparkSession,
    data_dir: str,
    config: ForecastConfig = DEFAULT_CONFIG,
    seeds: Sequence[int] = (1, 2, 3),
) -> DataFrame:
    """For each seed, flag subscriptions in a grace period as lost with probability `config.loss_rate`.

    Sampling hashes the seed and subscription ID, so it is stable across run dates and unbiased by patterns in the
    IDs. Set `loss_seed` to one of the seeds to use that sample in the budget's curves and panel.
    """
    expiry_col = "user_access_expiration_date"
    in_grace_df = Sources(spark, data_dir)["subscription_snapshots"].where(IS_IN_GRACE)
    deduped_df = in_grace_df.select(
        "run_date", "subscription_id", expiry_col
    ).distinct()
    draws = [
        struct(
            lit(seed).alias("seed"),
            is_sampled_as_lost(config.loss_rate, seed).alias("is_lost"),
        )
        for seed in seeds
    ]
    expiry_expr = f"date_sub({expiry_col}, if(is_lost, {config.grace_days}, 0)) AS adjusted_expiry"
    return deduped_df.select("*", inline(array(*draws))).selectExpr(
        "seed", *deduped_df.columns, "is_lost", expiry_expr
    )
