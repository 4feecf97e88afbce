"""Fit retention curves with the product-limit estimator (Kaplan and Meier, 1958).

Lifetimes are pre-aggregated per curve and month, so the cost of fitting a curve is independent of its subscriber count.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    greatest,
    lag,
    least,
    lit,
    product,
    sqrt,
    try_divide,
    when,
)

from runrate.functions.numbers import total
from runrate.keys import CURVE_KEYS
from runrate.operators.series import INTEGERS, densify


def build_life_table(
    lifetimes: DataFrame, keys: Sequence[str] = CURVE_KEYS, weight: str = "1"
) -> DataFrame:
    """Compute at-risk, churned and censored counts and the survival rate per curve and `month_index`.

    `weight` names a count column for rows that represent multiple subscriptions. Rows with a null key are
    dropped. Subtracting unpaid days can make a lifetime negative; those months are kept.
    """
    counts = (
        lifetimes.dropna(subset=list(keys))
        .groupBy(*keys, col("duration").alias("month_index"))
        .agg(
            total(f"{weight} * churned", "churned"),
            total(f"{weight} * (1 - churned)", "censored"),
        )
    )
    start_index = expr("least(month_index, 0)")
    dense_counts = densify(
        counts,
        keys,
        "month_index",
        INTEGERS,
        start=start_index,
        zero=("churned", "censored"),
    )
    curve_window = Window.partitionBy(*keys)
    at_risk = expr("sum(churned + censored)").over(
        curve_window.orderBy(desc("month_index"))
    )
    survival_rate = product(expr("1 - churned / at_risk")).over(
        curve_window.orderBy("month_index")
    )
    return dense_counts.withColumn("at_risk", at_risk).withColumn(
        "retention_curve_rate", survival_rate
    )


def fit_kaplan_meier(
    lifetimes: DataFrame, keys: Sequence[str] = CURVE_KEYS, weight: str = "1"
) -> DataFrame:
    """Estimate each curve's survival rate from month 0 through its longest lifetime."""
    life_table = build_life_table(lifetimes, keys, weight)
    return life_table.where("month_index >= 0").select(
        *keys, "month_index", "retention_curve_rate"
    )


def extend_curve(curves: DataFrame, keys: Sequence[str], tail_months: int) -> DataFrame:
    """Extend each curve by `tail_months`, forward-filling its last value."""
    return densify(curves, keys, "month_index", INTEGERS, tail=tail_months)


def add_step_retention(
    curves: DataFrame, keys: Sequence[str] = CURVE_KEYS
) -> DataFrame:
    """Add the month-over-month retention rate, which is null in month 0 and after the curve reaches zero."""
    previous_rate = lag("retention_curve_rate").over(
        Window.partitionBy(*keys).orderBy("month_index")
    )
    return curves.withColumn(
        "piecewise_retention_rate", try_divide("retention_curve_rate", previous_rate)
    )


def fit_curves(
    lifetimes: DataFrame,
    tail_months: int,
    keys: Sequence[str] = CURVE_KEYS,
    weight: str = "1",
) -> DataFrame:
    """Fit retention curves with a flat tail and month-over-month rates."""
    return add_step_retention(
        extend_curve(fit_kaplan_meier(lifetimes, keys, weight), keys, tail_months), keys
    )


def collect_curve_arrays(
    curves: DataFrame, keys: Sequence[str] = CURVE_KEYS
) -> DataFrame:
    """Aggregate each curve into one row with a `curve` array of retention rates ordered by month index."""
    points = "sort_array(collect_list(struct(month_index, retention_curve_rate)))"
    return curves.groupBy(*keys).agg(expr(f"{points}.retention_curve_rate AS curve"))


def add_greenwood_variance(life_table: DataFrame) -> DataFrame:
    """Add Greenwood's variance of each month's log retention rate to a life table."""
    return life_table.withColumn(
        "step_variance", expr("try_divide(churned / at_risk, at_risk - churned)")
    )


def add_confidence_bands(
    life_table: DataFrame, keys: Sequence[str] = CURVE_KEYS, z: float = 1.96
) -> DataFrame:
    """Return the life table from month 0 with standard errors and confidence bounds, null once retention is zero."""
    rate = col("retention_curve_rate")
    std_error = col("std_error")
    variance = F.sum("step_variance").over(
        Window.partitionBy(*keys).orderBy("month_index")
    )
    return (
        add_greenwood_variance(life_table)
        .withColumn("std_error", when(rate > 0, rate * sqrt(variance)))
        .where("month_index >= 0")
        .select(
            *keys,
            "month_index",
            "at_risk",
            "churned",
            "censored",
            rate,
            std_error,
            when(rate > 0, greatest(rate - z * std_error, lit(0.0))).alias(
                "lower_bound"
            ),
            when(rate > 0, least(rate + z * std_error, lit(1.0))).alias("upper_bound"),
        )
    )
