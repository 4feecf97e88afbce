"""Project the current month's close from booked revenue, expected renewals and the run rate of everything else."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    day,
    expr,
    greatest,
    last_day,
    lit,
    row_number,
    when,
)

from runrate.functions.numbers import total
from runrate.keys import MONTH_END_KEYS, PRODUCT_KEYS
from runrate.operators.billing import earnings


def attach_renewals(
    lines: DataFrame, renewals: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Join `forecasted_renewals` to lines on month, product, month index and list price.

    If several lines match, only the first in key order gets the renewals, to avoid double counting.
    """
    join_keys = [*by, *PRODUCT_KEYS, "month_index", "summed_local_price", "year_month"]
    forecast = renewals.withColumnsRenamed(
        {"local_price": "summed_local_price", "renewal_month": "year_month"}
    )
    rank_window = Window.partitionBy(*join_keys).orderBy(
        *(key for key in MONTH_END_KEYS if key not in join_keys)
    )
    allocated = when(row_number().over(rank_window) == 1, col("forecasted_renewals"))
    return lines.join(forecast.drop("user_count"), join_keys, "left").withColumn(
        "forecasted_renewals", allocated
    )


def is_run_rate_line(one_off_types: Sequence[str]) -> Column:
    """Return a predicate matching signup, refund and one-off gift lines."""
    return expr("month_index = 0 OR summed_local_price <= 0") | col("term_type").isin(
        *one_off_types
    )


def add_run_rate_remainder(
    lines: DataFrame,
    month: date | Column,
    days_elapsed: int | Column,
    one_off_types: Sequence[str],
) -> DataFrame:
    """Add `added_users`, the users expected over the rest of the month.

    Signups, refunds and one-off gifts cannot be forecast individually, so they are extrapolated from their
    month-to-date daily rate. All other lines use their forecast renewals.
    """
    days_left = greatest(day(last_day(lit(month))) - days_elapsed, lit(0))
    run_rate_users = when(
        is_run_rate_line(one_off_types), col("user_count") / days_elapsed * days_left
    )
    return lines.withColumn(
        "added_users",
        run_rate_users.otherwise(expr("coalesce(double(forecasted_renewals), 0)")),
    )


def project_month_end_revenue(lines: DataFrame) -> DataFrame:
    """Add projected month-end users and revenue to each line."""
    return (
        lines.selectExpr(
            "*",
            "user_count + added_users AS forecasted_user_count",
            "user_base + added_users AS forecasted_user_base",
        )
        .withColumn(
            "forecasted_amortised_revenue",
            earnings("forecasted_user_count", "forecasted_user_base"),
        )
        .selectExpr(
            "*",
            "forecasted_amortised_revenue * gbp_conversion AS forecasted_gbp_amortised_revenue",
        )
        .selectExpr(
            "*",
            "forecasted_gbp_amortised_revenue - gbp_amortised_revenue AS added_gbp_revenue",
        )
    )


def build_flash_summary(
    lines: DataFrame,
    donation_types: Sequence[str],
    subscriber_types: Sequence[str],
    by: Sequence[str] = ("geo",),
) -> DataFrame:
    """Aggregate the month's headline figures, reporting donations separately. Refunds stay in local currency."""
    term_type = col("term_type")
    return (
        lines.withColumn(
            "subscribers",
            when(term_type.isin(*subscriber_types), col("forecasted_user_base")),
        )
        .groupBy(*by, term_type.isin(*donation_types).alias("is_donation"))
        .agg(
            total("forecasted_gbp_amortised_revenue", "forecast_gbp"),
            total("gbp_amortised_revenue", "booked_gbp"),
            total("if(summed_local_price >= 0, added_gbp_revenue, 0)", "added_gbp"),
            total(
                "if(summed_local_price <= 0, forecasted_amortised_revenue, 0)",
                "forecast_refunds",
            ),
            total("subscribers", "subscriber_base"),
            total("if(flash_tenure = 'trialist', subscribers, 0)", "trialist_base"),
        )
    )
