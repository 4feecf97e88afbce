"""Count actual subscribers per signup cohort and project them using retention curves.

Subscriptions are never joined to the calendar. They are aggregated by start and end month, the counts are
reduced to a few intervals per cohort, and only the last operator expands those intervals into months.
Where an operator takes `by`, those extra grouping columns distinguish variants of a forecast.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    first,
    greatest,
    lead,
    least,
    lit,
    when,
)

from runrate.config import ForecastConfig
from runrate.functions.calendar import MonthRange, trunc_month, months_apart
from runrate.functions.numbers import parse_decimal, total
from runrate.keys import COHORT_KEYS, CURVE_KEYS
from runrate.operators.grouping import aggregate_by_wide_keys
from runrate.operators.joins import Lookup
from runrate.operators.series import explode_months
from runrate.operators.survival import collect_curve_arrays, fit_curves
from runrate.operators.terms import with_currency

# Settings that affect the cohort counts and their underlying subscription lifetimes.
COHORT_COUNT_SETTINGS = (
    "run_date",
    "history_start",
    "last_actual",
    "forecast_end",
    "mask_from",
    "grace_days",
    "loss_rate",
    "loss_seed",
)

# Keys shared by every cohort roll-up, so they can all reuse the same partitioning.
_REQUIRED_COHORT_KEYS = (
    "package_type",
    "geo",
    "signup_cohort",
    "trial_duration_months",
)
_MEMBERSHIP_COLUMNS = ("first_month", "active_from", "active_until", "subscriptions")


def count_cohort_subscriptions(
    lifetimes: DataFrame, config: ForecastConfig, by: Sequence[str] = ()
) -> DataFrame:
    """Count `subscriptions` per cohort and lifetime, which is all the budget needs from a snapshot.

    `in_panel` rows are active from `active_from` to `active_until` (exclusive), or never if `active_until` is null.
    Their cohort appears in the panel from `first_month`. Other rows are used only to fit retention curves.
    """
    expiry_month = trunc_month("adjusted_expiry")
    lifetime_cols = {
        "in_panel": _is_in_panel(config),
        "start_month": _start_month(config),
        "active_until": when(
            expiry_month > config.mask_from, config.mask_from
        ).otherwise(expiry_month),
    }
    monthly = lifetimes.withColumns(
        lifetime_cols | {"signup_cohort": trunc_month("signup_cohort")}
    )
    counts = aggregate_by_wide_keys(
        monthly,
        (*by, *COHORT_KEYS, *lifetime_cols, "duration", "churned"),
        expr("count(*) AS subscriptions"),
    )
    first_month = expr("min(if(in_panel, start_month, NULL))").over(
        Window.partitionBy(*by, *COHORT_KEYS)
    )
    return _parse_price_columns(counts).withColumns(
        {
            "first_month": first_month,
            "active_from": expr("greatest(start_month, signup_cohort)"),
        }
    )


def filter_panel_members(cohort_counts: DataFrame) -> DataFrame:
    """Filter cohort counts to panel members: not blacklisted, and signed up by the last actual month."""
    return cohort_counts.where("in_panel")


def get_seeds_from_counts(cohort_counts: DataFrame) -> DataFrame:
    """Derive the same signups as `build_cohort_seeds` from cohort counts; a cohort may span several rows."""
    members = filter_panel_members(cohort_counts).where("first_month <= signup_cohort")
    return members.withColumnRenamed("subscriptions", "total_cohort_users")


def build_cohort_seeds(subscriptions: DataFrame, config: ForecastConfig) -> DataFrame:
    """Compute the size of each cohort that is in the panel in its signup month, without computing lifetimes."""
    members = subscriptions.where(_is_in_panel(config)).withColumn(
        "signup_cohort", trunc_month("signup_cohort")
    )
    min_start_month = F.min(_start_month(config)).alias("start_month")
    counts = aggregate_by_wide_keys(
        members, COHORT_KEYS, expr("count(*) AS subscriptions"), min_start_month
    )
    return (
        _parse_price_columns(counts)
        .groupBy(*COHORT_KEYS)
        .agg(
            total("subscriptions", "total_cohort_users"),
            expr("min(start_month) AS first_month"),
        )
        .where("first_month <= signup_cohort")
        .drop("first_month")
    )


def build_planned_members(new_cohorts: DataFrame) -> DataFrame:
    """Add the cohort counts' membership columns to new cohorts, with all members active in the signup month."""
    return new_cohorts.selectExpr(
        "*",
        "signup_cohort AS first_month",
        "signup_cohort AS active_from",
        "add_months(signup_cohort, 1) AS active_until",
        "total_cohort_users AS subscriptions",
    )


def combine_cohorts(
    members: Sequence[DataFrame],
    geo_currencies: Mapping[str, str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Union actual and planned members, assigning each row the budget currency of its geo."""
    aligned_dfs = (
        with_currency(df, geo_currencies).selectExpr(
            *by, *COHORT_KEYS, *_MEMBERSHIP_COLUMNS
        )
        for df in members
    )
    return reduce(DataFrame.union, aligned_dfs)


def build_cohort_intervals(
    members: DataFrame, config: ForecastConfig, by: Sequence[str] = ()
) -> DataFrame:
    """Build the month intervals, `from_index` through `to_index`, over which a cohort's counts are constant.

    `seed_index` and `seed_users` are the month and count from which the cohort is projected: the last actual
    month, or the cohort's first month if that is later.
    """
    # Fix the partition count: these few rows fan out later, which AQE partition coalescing cannot account for.
    num_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    deltas_sql = """
        stack(3, first_month, subscriptions, 0L, active_from, 0L, joiners, active_until, 0L, -joiners)
        AS (month, size_change, active_change)"""
    net_changes = (
        members.repartition(num_partitions, *by, *_REQUIRED_COHORT_KEYS)
        .selectExpr(
            "*", "if(active_from < active_until, subscriptions, NULL) AS joiners"
        )
        .selectExpr("*", deltas_sql)
        .where("active_change IS NOT NULL")
        .groupBy(
            *by,
            *COHORT_KEYS,
            months_apart("signup_cohort", "month").alias("from_index"),
        )
        .agg(total("size_change"), total("active_change"))
    )
    window = Window.partitionBy(*by, *COHORT_KEYS).orderBy("from_index")
    last_actual_index = months_apart("signup_cohort", config.last_actual)
    forecast_end_index = months_apart("signup_cohort", config.forecast_end)
    first_index = F.min("from_index").over(window)
    last_actual_users = F.sum(
        when(col("from_index") <= last_actual_index, col("active_change"))
    ).over(window)
    return net_changes.withColumns(
        {
            "first_index": first_index,
            "to_index": least(lead("from_index").over(window) - 1, forecast_end_index),
            "active_users": F.sum("active_change").over(window),
            "total_cohort_users": F.sum("size_change").over(window),
            "seed_index": greatest(first_index, last_actual_index),
            "seed_users": coalesce(
                last_actual_users, first("active_change").over(window)
            ),
        }
    )


def expand_calendar(
    intervals: DataFrame, months: MonthRange | None = None
) -> DataFrame:
    """Expand intervals to one row per cohort and calendar month, optionally limited to `months`.

    `previous_active_users` is the previous month's count, or null in the cohort's first month.
    """
    month_index = explode_months("signup_cohort", "from_index", "to_index", months)
    return intervals.withColumn("month_index", month_index).selectExpr(
        "*",
        "add_months(signup_cohort, month_index) AS calendar_month",
        """CASE WHEN month_index > from_index THEN active_users
                WHEN month_index > first_index THEN active_users - active_change
           END AS previous_active_users""",
    )


def build_actuals_panel(
    cohort_counts: DataFrame, config: ForecastConfig, months: MonthRange | None = None
) -> DataFrame:
    """Return each actual cohort's monthly size and active subscribers, through the forecast end or for `months`."""
    panel = expand_calendar(
        build_cohort_intervals(filter_panel_members(cohort_counts), config), months
    )
    return panel.selectExpr(
        *COHORT_KEYS,
        "calendar_month",
        "month_index",
        "active_users",
        "total_cohort_users",
    )


def curve_lookup(
    cohort_counts: DataFrame, tail_months: int, by: Sequence[str] = ()
) -> Lookup:
    """Build a lookup of retention curves as `curve` arrays; each point counts as one row in the size estimate."""
    keys = (*by, *CURVE_KEYS)
    curve_lengths = cohort_counts.groupBy(*keys).agg(
        expr(f"greatest(max(duration), 0) + {tail_months + 1} AS points")
    )
    max_points = curve_lengths.agg(F.sum("points")).first()[0]
    return Lookup(
        collect_curve_arrays(
            fit_curves(cohort_counts, tail_months, keys, "subscriptions"), keys
        ),
        max_points,
    )


def attach_retention_curves(
    intervals: DataFrame, curves: Lookup, by: Sequence[str] = ()
) -> DataFrame:
    """Join each cohort to its full retention curve from `curve_lookup`; null if there is no match."""
    return curves.attach_to(intervals, [*by, *CURVE_KEYS])


def project_active_users(panel: DataFrame) -> DataFrame:
    """Keep actual counts through a cohort's seed month, then project them using its retention curve.

    The product of the monthly retention rates equals the ratio of two curve points, so each row is computed
    independently. Missing rates default to 100% retention.
    """
    monthly_retention_sql = (
        "try_divide(get(curve, month_index), get(curve, month_index - 1))"
    )
    previous_prediction_sql = _prediction_sql(
        "month_index - 1", "coalesce(previous_active_users, 0)"
    )
    return panel.selectExpr(
        "*",
        "get(curve, month_index) AS retention_curve_rate",
        f"coalesce({monthly_retention_sql}, 1) AS piecewise_retention_rate",
        f"{_prediction_sql('month_index', 'active_users')} AS predicted_active_users",
        f"{previous_prediction_sql} AS previous_predicted_active_users",
    ).drop("curve")


def project_cohorts(
    members: Sequence[DataFrame],
    curves: Lookup,
    config: ForecastConfig,
    by: Sequence[str] = (),
    months: MonthRange | None = None,
) -> DataFrame:
    """Return actual and predicted subscribers per cohort and month, through the forecast end or for `months`."""
    intervals = build_cohort_intervals(
        combine_cohorts(members, config.geo_currencies, by), config, by
    )
    return project_active_users(
        expand_calendar(attach_retention_curves(intervals, curves, by), months)
    )


def _prediction_sql(index: str, actual: str) -> str:
    rate, seed_rate = (
        f"get(curve, least(greatest({position}, 0), size(curve) - 1))"
        for position in (index, "seed_index")
    )
    return f"if({index} <= seed_index, {actual}, seed_users * coalesce(try_divide({rate}, {seed_rate}), 1))"


def _is_in_panel(config: ForecastConfig) -> Column:
    has_signed_up = col("signup_cohort") < config.forecast_start
    return (
        expr("NOT is_blacklisted")
        & has_signed_up
        & (trunc_month("start_date") <= config.forecast_end)
    )


def _start_month(config: ForecastConfig) -> Column:
    return greatest(trunc_month("start_date"), lit(config.history_start))


def _parse_price_columns(counts: DataFrame) -> DataFrame:
    """Parse prices after aggregation, so parsing runs once per group instead of once per subscription."""
    return counts.withColumns(
        {
            "term_price_value": parse_decimal("term_price_value"),
            "trial_price_value": coalesce(parse_decimal("trial_price_value"), lit(0.0)),
        }
    )
