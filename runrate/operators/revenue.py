"""Compute revenue from projected subscribers at list price."""

from collections.abc import Mapping
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from runrate.config import ForecastConfig
from runrate.functions.labels import map_label
from runrate.functions.numbers import total
from runrate.keys import TERM_KEYS
from runrate.operators.fx import attach_rate
from runrate.operators.joins import Lookup
from runrate.operators.subscriptions import IS_CUSTOMER, IS_SOLD_DIRECT
from runrate.operators.terms import (
    with_cadence_months,
    with_price_values,
    add_trial_months,
)

GBP_REVENUE = "converted_predicted_amortised_revenue"

_PRICE = "if(is_trialist, trial_price_value, term_price_value)"
_MONTHS_PAID_FOR = "if(is_trialist, trial_duration_months, term_cadence_months)"
_BILLING_EVENTS = ("signup", "conversion", "renewal")


def flag_trial_phase(panel: DataFrame) -> DataFrame:
    """Flag whether each month is in the trial, and whether its churn is attributed to trialists.

    The churn flag lasts one month longer, because users who do not convert drop out in the first month after the trial.
    """
    return panel.selectExpr(
        "*",
        "trial_duration_months != 0 AND month_index < trial_duration_months AS is_trialist",
        "trial_duration_months != 0 AND month_index <= trial_duration_months AS churn_is_trialist",
    )


def add_cohort_revenue(
    projection: DataFrame, rates: Lookup, cadences: Mapping[str, int]
) -> DataFrame:
    """Add each cohort's monthly revenue in local currency and GBP. A missing FX rate defaults to 1."""
    cohorts = with_cadence_months(
        flag_trial_phase(projection), "term_cadence", cadences
    )
    return (
        attach_rate(cohorts, rates, "calendar_month", "payment_currency")
        .withColumn("gbp_conversion", expr("coalesce(gbp_conversion, 1)"))
        .selectExpr(
            "*", f"try_divide({_PRICE}, {_MONTHS_PAID_FOR}) AS amortised_paying_amount"
        )
        .selectExpr(
            "*",
            "amortised_paying_amount * predicted_active_users AS predicted_amortised_revenue",
        )
        .selectExpr(
            "*", f"predicted_amortised_revenue * gbp_conversion AS {GBP_REVENUE}"
        )
    )


def compute_cohort_billings(revenue: DataFrame, start: date) -> DataFrame:
    """Aggregate billed subscribers and GBP cash for priced cohorts per geo, package and month from `start`.

    All billing is in advance: trials are billed in the signup month, and terms at the end of the trial and after
    each full term. A cohort without a monthly price is never billed and is counted in `unpriced_users`.
    """
    is_due = "if(is_trialist, month_index = 0, try_mod(month_index - trial_duration_months, term_cadence_months) = 0)"
    billing_event_expr = """
        CASE WHEN month_index = 0 THEN 'signup'
             WHEN month_index = trial_duration_months THEN 'conversion'
             ELSE 'renewal' END AS occasion"""
    return (
        revenue.where((col("calendar_month") >= start) & (col("month_index") >= 0))
        .selectExpr(
            "*", "amortised_paying_amount IS NOT NULL AS is_priced", billing_event_expr
        )
        .selectExpr(
            "*",
            f"if(is_priced AND {is_due}, predicted_active_users, NULL) AS billed_users",
        )
        .selectExpr("*", f"billed_users * {_PRICE} * gbp_conversion AS gbp_cash")
        .groupBy("geo", "package_type", "calendar_month")
        .agg(
            total("billed_users"),
            total("if(is_priced, 0, predicted_active_users)", "unpriced_users"),
            *(
                total(f"if(occasion = '{event}', gbp_cash, 0)", f"{event}_cash")
                for event in _BILLING_EVENTS
            ),
            total("gbp_cash"),
        )
    )


def compute_value_per_subscriber(revenue: DataFrame) -> DataFrame:
    """Compute lifetime value per term from single-subscriber cohorts; the value is null if any month has no price."""
    return revenue.groupBy(*TERM_KEYS).agg(
        expr("sum(predicted_active_users) AS expected_months"),
        expr("max_by(predicted_active_users, month_index) AS retained_share"),
        expr(
            f"if(count({GBP_REVENUE}) = count(*), sum({GBP_REVENUE}), NULL) AS gbp_value"
        ),
    )


def price_upcoming_transactions(
    upcoming: DataFrame, rates: Lookup, config: ForecastConfig
) -> DataFrame:
    """Compute GBP cash and current-month revenue per day from upcoming renewals and signups."""
    due = with_price_values(upcoming.where(col("due_date") >= config.as_of))
    due = flag_trial_phase(add_trial_months(due, config.budget_cadences))
    due = with_cadence_months(due, "term_cadence", config.budget_cadences)
    return (
        attach_rate(
            due,
            rates,
            lit(config.current_month),
            map_label("geo", config.geo_currencies),
        )
        .selectExpr(
            "*",
            f"if({_MONTHS_PAID_FOR} != 0, due_users * {_PRICE} * gbp_conversion, NULL) AS cash",
        )
        .groupBy("due_date", "geo", "row_kind")
        .agg(
            total("due_users"),
            total("if(cash IS NULL, due_users, 0)", "unpriced_users"),
            total("cash", "gbp_cash"),
            total(f"try_divide(cash, {_MONTHS_PAID_FOR})", "gbp_amortised_revenue"),
        )
    )


def month_outlook(
    budget: DataFrame, actuals: DataFrame, upcoming: DataFrame, month: date
) -> DataFrame:
    """Summarise a month's budget alongside its booked and forecast revenue and user base, per geo.

    The forecast is the booked figures plus the full output of `price_upcoming_transactions`.
    """
    components = (
        budget.where(col("calendar_month") == month).selectExpr(
            "geo", f"{GBP_REVENUE} AS budget_gbp"
        ),
        actuals.where(col("year_month") == month).selectExpr(
            "geo", "gbp_amortised_revenue AS booked", "user_base"
        ),
        upcoming.selectExpr(
            "geo", "row_kind", "gbp_amortised_revenue AS coming", "due_users"
        ),
    )
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), components)
        .groupBy("geo")
        .agg(
            total("budget_gbp"),
            total("booked", "booked_gbp"),
            *(
                total(f"if(row_kind = '{kind}', coming, 0)", f"{kind}_gbp")
                for kind in ("renewal", "signup")
            ),
            total("coalesce(booked, coming)", "forecast_gbp"),
            total("user_base", "booked_base"),
            total("coalesce(user_base, due_users)", "forecast_base"),
        )
    )


def combine_revenue_streams(
    budget: DataFrame, offers: DataFrame, refunds: DataFrame, start: date, end: date
) -> DataFrame:
    """Aggregate subscription, offer and refund revenue in GBP per geo and month.

    A stream is 0 if it has no rows, and null if none of its rows has an FX rate. The streams are not summed, because
    cohorts already include users who redeemed an offer, at list price.
    """
    streams = (
        budget.selectExpr(
            "geo",
            "calendar_month",
            "'subscription' AS stream",
            f"coalesce({GBP_REVENUE}, 0) AS gbp",
        )
        .union(
            offers.selectExpr(
                "geo", "transaction_month", "'offer'", "gbp_amortised_revenue"
            )
        )
        .union(
            refunds.selectExpr("geo", "yearmonth", "'refund'", "gbp_amortised_revenue")
        )
    )
    totals = (
        expr(
            f"if(any(stream = '{name}'), sum(gbp) FILTER (WHERE stream = '{name}'), 0) AS {name}_gbp"
        )
        for name in ("subscription", "offer", "refund")
    )
    return (
        streams.where(col("calendar_month").between(start, end))
        .groupBy("geo", "calendar_month")
        .agg(*totals)
    )


def compare_with_billed(
    budget: DataFrame, actuals: DataFrame, start: date, end: date
) -> DataFrame:
    """Compare modelled and billed GBP revenue per geo, package and month, for the customers that both cover."""
    modelled = budget.selectExpr(
        "geo", "package_type", "calendar_month", f"{GBP_REVENUE} AS budget_gbp"
    )
    billed = actuals.where(f"{IS_CUSTOMER} AND {IS_SOLD_DIRECT}").selectExpr(
        "geo",
        "package_type",
        "year_month AS calendar_month",
        "gbp_amortised_revenue AS billed_gbp",
    )
    return (
        modelled.unionByName(billed, allowMissingColumns=True)
        .where(col("calendar_month").between(start, end))
        .groupBy("geo", "package_type", "calendar_month")
        .agg(total("budget_gbp"), total("billed_gbp"))
        .withColumn("billed_ratio", expr("try_divide(billed_gbp, budget_gbp)"))
    )
