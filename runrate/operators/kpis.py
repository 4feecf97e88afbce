"""Churn, acquisition, conversion and revenue-per-user KPIs, and the reports derived from them.

All measures are additive across cohorts, so a report can aggregate either priced cohorts or their KPI roll-up.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from runrate.functions.numbers import total
from runrate.keys import KPI_KEYS, REPORT_KEYS
from runrate.operators.revenue import GBP_REVENUE

MEASURES = (
    "total_cohort_users",
    "active_users",
    "previous_active_users",
    "predicted_active_users",
    "predicted_amortised_revenue",
    GBP_REVENUE,
    "previous_predicted_active_users",
)
_FLOW_COLUMNS = ("acquisition", "churn", "trialist_conversions")

_STANDARD_LAYOUT = (
    "package_type",
    "term_cadence",
    "trial_price",
    "term_price",
    "geo",
    "string(signup_cohort) AS signup_cohort",
    "trial_duration",
    "string(calendar_month) AS calendar_month",
    "month_index",
    "predicted_active_users",
    "predicted_amortised_revenue",
    GBP_REVENUE,
)
_KPI_LAYOUT = (*REPORT_KEYS[:-1], "string(calendar_month) AS calendar_month")

# The columns of each published report. The first two are selected from priced cohorts, the others from KPIs.
LAYOUTS = {
    "standard": _STANDARD_LAYOUT,
    "base": (
        *_STANDARD_LAYOUT,
        "if(is_trialist, 'True', 'False') AS is_trialist",
        "if(month_index = 0, predicted_active_users, NULL) AS acquisition",
    ),
    "churn": (*_KPI_LAYOUT, "churn", "is_trialist", "churn_is_trialist"),
    "trial_conversions": (*_KPI_LAYOUT, "trialist_conversions"),
}


def aggregate_cohort_metrics(revenue: DataFrame) -> DataFrame:
    """Sum subscribers and revenue per KPI key and month, keeping null keys."""
    month_keys = ("calendar_month", "month_index", "is_trialist", "churn_is_trialist")
    return revenue.groupBy(*KPI_KEYS, *month_keys).agg(*map(total, MEASURES))


def add_subscriber_flows(metrics: DataFrame, forecast_start: date) -> DataFrame:
    """Add churn, acquisition (forecast months only) and trial conversion columns.

    A cohort without a trial converts in its signup month.
    """
    users = col("predicted_active_users")
    is_acquired = expr("month_index = 0") & (col("calendar_month") >= forecast_start)
    return metrics.withColumns(
        {
            "churn": expr(
                "if(month_index = 0, 0, previous_predicted_active_users - predicted_active_users)"
            ),
            "acquisition": when(is_acquired, users).otherwise(0),
            "trialist_conversions": expr(
                "if(month_index = trial_duration_months, predicted_active_users, 0)"
            ),
        }
    )


def compute_churn_rates(kpis: DataFrame) -> DataFrame:
    """Compute churn divided by the previous month's subscribers per report key, or 0 if both are zero.

    Rows with a null in any report key are dropped.
    """
    rate_expr = """
        if(churn = 0 AND previous_predicted_active_users = 0, 0,
           try_divide(churn, previous_predicted_active_users))"""
    return (
        kpis.dropna(subset=list(REPORT_KEYS))
        .groupBy(*REPORT_KEYS)
        .agg(
            total("churn"),
            total("predicted_active_users"),
            total("previous_predicted_active_users"),
        )
        .withColumn("churn_rate", expr(rate_expr))
    )


def aggregate_monthly_totals(
    kpis: DataFrame, start: date, by: Sequence[str] = ()
) -> DataFrame:
    """Sum subscribers, subscriber flows and GBP revenue per month from `start` onwards."""
    return (
        kpis.where(col("calendar_month") >= start)
        .groupBy(*by, "calendar_month")
        .agg(
            total("predicted_active_users"),
            *map(total, _FLOW_COLUMNS),
            total(GBP_REVENUE, "gbp_revenue"),
        )
    )


def rollup_by_period(
    df: DataFrame, month_column: str, by: str, measures: Mapping[str, str]
) -> DataFrame:
    """Compute monthly, yearly and overall totals for each value of `by`, plus grand totals with a null `by`.

    `measures` maps each output name to the column it sums. Input rows with a null `by` count only towards the
    grand totals.
    """
    periods = (
        f"array(left(string({month_column}), 7), string(year({month_column})), 'all')"
    )
    return (
        df.groupBy(by, month_column)
        .agg(*(total(column, name) for name, column in measures.items()))
        .selectExpr("*", f"explode({periods}) AS period_label")
        .withColumn(by, expr(f"explode(array_distinct(array({by}, NULL)))"))
        .groupBy("period_label", by)
        .agg(*map(total, measures))
    )


def compute_revenue_per_user(kpis: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute average GBP revenue per user (ARPU), counting subscribers with an unknown price at zero revenue."""
    totals = kpis.groupBy(*by).agg(
        total("predicted_active_users"), total(GBP_REVENUE, "gbp_revenue")
    )
    return totals.withColumn(
        "arpu", expr("try_divide(gbp_revenue, predicted_active_users)")
    )


def build_report_extract(df: DataFrame, layout: str, from_month: date) -> DataFrame:
    """Select the columns of one of the `LAYOUTS` for rows from `from_month` onwards."""
    return df.where(col("calendar_month") >= from_month).selectExpr(*LAYOUTS[layout])
