"""New cohort forecasts: a trend per term, overridden by the traffic plan where a planned value exists."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    assert_true,
    col,
    count,
    explode,
    expr,
    format_string,
    lit,
    posexplode,
    try_divide,
)

from runrate.config import TermRule
from runrate.functions.calendar import month_sequence, months_apart, add_months_start
from runrate.functions.labels import matches_any_rule, segment_label
from runrate.functions.numbers import total
from runrate.keys import TERM_KEYS
from runrate.operators.series import explode_range, recursive_mean, build_spine

NEW_COHORT_KEYS = (*TERM_KEYS, "signup_cohort")


def forecast_cohorts(
    seeds: DataFrame, weights: Sequence[int], horizon: int, cutoff: Column | date
) -> DataFrame:
    """Forecast integer `signups` per term for the months after `cutoff` using a recursive weighted mean.

    A term's series starts with its first cohort, and months without a cohort count as 0. If `cutoff` explodes
    into several months, each `cutoff_month` gets a separate forecast.
    """
    seeds_with_age = (
        seeds.withColumn("cutoff_month", lit(cutoff))
        .withColumn("age", months_apart("signup_cohort", "cutoff_month"))
        .where("age >= 0")
    )
    # Older cohorts contribute 0, so a month is null only if it precedes the start of the series.
    history_sql = ", ".join(
        f"sum(CASE WHEN age = {age} THEN total_cohort_users WHEN age > {age} THEN 0 END)"
        for age in reversed(range(len(weights)))
    )
    forecast = recursive_mean("history", weights, horizon, whole=True)
    return (
        seeds_with_age.groupBy(*TERM_KEYS, "cutoff_month")
        .agg(expr(f"array({history_sql}) AS history"))
        .select("*", posexplode(forecast).alias("step", "signups"))
        .selectExpr(
            *TERM_KEYS,
            "cutoff_month",
            "add_months(cutoff_month, step + 1) AS signup_cohort",
            "bigint(signups) AS signups",
        )
    )


def filter_current_terms(
    seeds: DataFrame, rules: Sequence[TermRule], today: date, mix_months: int
) -> DataFrame:
    """Return the recent cohorts of terms that are currently on sale."""
    is_recent = col("signup_cohort") >= add_months_start(today, -mix_months)
    return seeds.where(is_recent & matches_any_rule(rules)).dropna(
        subset=list(TERM_KEYS)
    )


def compute_term_shares(recent_cohorts: DataFrame) -> DataFrame:
    """Compute each term's `recent_signups` and its `signup_share` of the total."""
    term_signups = recent_cohorts.groupBy(*TERM_KEYS).agg(
        total("total_cohort_users", "recent_signups")
    )
    total_signups = recent_cohorts.agg(total("total_cohort_users")).scalar()
    return term_signups.withColumn(
        "signup_share", try_divide("recent_signups", total_signups)
    )


def allocate_by_mix(monthly_totals: DataFrame, term_shares: DataFrame) -> DataFrame:
    """Allocate each month's signups to terms in proportion to their shares.

    The plan has only one value per calendar month, so it is collected in a scalar subquery and exploded per term.
    """
    plan = monthly_totals.agg(
        expr("collect_list(struct(plan_month, total_signups))")
    ).scalar()
    return (
        term_shares.withColumn("plan", plan)
        .selectExpr("*", "inline(plan)")
        .selectExpr(
            "plan_month",
            *TERM_KEYS,
            "total_signups",
            "signup_share",
            "total_signups * signup_share AS planned_users",
        )
    )


def override_forecast(
    trend: DataFrame, planned: DataFrame, *, keep_unmatched: bool = False
) -> DataFrame:
    """Add `total_cohort_users`: the rounded planned value (even if 0), falling back to the trend.

    A plan row with no matching trend row creates no cohort; `keep_unmatched` keeps it with a null cohort size.
    """
    overrides = planned.selectExpr(
        *TERM_KEYS, "plan_month AS signup_cohort", "planned_users"
    )
    cohort_size_sql = (
        "if(signups IS NULL, NULL, coalesce(bigint(rint(planned_users)), signups))"
    )
    merged = trend.join(
        overrides, list(NEW_COHORT_KEYS), "full" if keep_unmatched else "left"
    )
    return merged.withColumn("total_cohort_users", expr(cohort_size_sql))


def require_unique_cohorts(cohorts: DataFrame) -> DataFrame:
    """Return the rows unchanged, with a lazy assertion that each term and signup month pair is unique."""
    key_count = count("*").over(Window.partitionBy(*NEW_COHORT_KEYS))
    message = format_string(
        "two new cohorts for %s in %s",
        segment_label(TERM_KEYS),
        expr("string(signup_cohort)"),
    )
    is_unique = assert_true(expr("_copies = 1"), message).isNull()
    return cohorts.withColumn("_copies", key_count).where(is_unique).drop("_copies")


def extend_cohorts(cohorts: DataFrame, forecast_end: date) -> DataFrame:
    """Expand each new cohort to one row per month; `active_users` is 0 after the signup month."""
    return (
        cohorts.withColumn("last_index", months_apart("signup_cohort", forecast_end))
        .withColumn("month_index", explode_range("0", "last_index"))
        .selectExpr(
            "* EXCEPT (last_index)",
            "add_months(signup_cohort, month_index) AS calendar_month",
            "if(month_index = 0, total_cohort_users, 0) AS active_users",
        )
    )


def allocate_daily(cohorts: DataFrame) -> DataFrame:
    """Allocate each new cohort evenly across the days of its signup month."""
    return (
        cohorts.selectExpr("*", "day(last_day(signup_cohort)) AS days")
        .withColumn("day", explode_range("0", "days - 1"))
        .selectExpr(
            *TERM_KEYS,
            "date_add(signup_cohort, day) AS acquisition_date",
            "total_cohort_users / days AS daily_acquisition",
        )
    )


def audit_merge(merged: DataFrame) -> DataFrame:
    """Summarise terms and signups by month and merge outcome: overridden, trend only, or plan only (dropped)."""
    outcome_sql = """
        CASE WHEN signups IS NULL THEN 'plan_only'
             WHEN planned_users IS NULL THEN 'trend_only'
             ELSE 'overridden' END AS outcome"""
    return merged.groupBy(expr("signup_cohort AS plan_month"), expr(outcome_sql)).agg(
        expr("count(*) AS term_count"),
        total("signups", "trend_users"),
        total("planned_users"),
        total("total_cohort_users", "budget_users"),
    )


def backtest_trend(
    seeds: DataFrame, weights: Sequence[int], last_actual: date, num_cutoffs: int
) -> DataFrame:
    """Compute the trend's rolling-origin forecast error from each of the `num_cutoffs` months before `last_actual`."""
    first_cutoff = add_months_start(last_actual, -num_cutoffs)
    last_cutoff = add_months_start(last_actual, -1)
    backtest_keys = ("cutoff_month", "signup_cohort")
    cutoff_col = explode(month_sequence(first_cutoff, last_cutoff))
    month_spine = build_spine(
        seeds.sparkSession, "signup_cohort", month_sequence(first_cutoff, last_actual)
    )
    actuals = (
        seeds.selectExpr(*NEW_COHORT_KEYS, "total_cohort_users AS actual")
        .unionByName(month_spine, allowMissingColumns=True)
        .where(col("signup_cohort") > first_cutoff)
        .withColumn("cutoff_month", cutoff_col)
        .where("signup_cohort > cutoff_month")
    )
    return (
        forecast_cohorts(seeds, weights, num_cutoffs, cutoff_col)
        .where(col("signup_cohort") <= last_actual)
        .unionByName(actuals, allowMissingColumns=True)
        .groupBy(*backtest_keys, *TERM_KEYS)
        .agg(total("signups"), total("actual"))
        .groupBy(*backtest_keys, months_apart(*backtest_keys).alias("months_ahead"))
        .agg(
            total("signups", "forecast_signups"),
            total("actual", "actual_signups"),
            total("abs(signups - actual)", "absolute_error"),
        )
        .withColumn("error_share", expr("try_divide(absolute_error, actual_signups)"))
    )
