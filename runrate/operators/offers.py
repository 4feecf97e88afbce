"""Identify discounted annual offers by the amount paid, forecast them, and amortise them over their term."""

from collections.abc import Sequence
from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    concat,
    count,
    expr,
    lit,
    posexplode,
    sum_distinct,
    transform,
    try_element_at,
    unix_date,
    when,
)

from runrate.functions.calendar import month_sequence
from runrate.functions.numbers import AMOUNT_TYPE, total
from runrate.keys import OFFER_KEYS
from runrate.operators.ledger import IS_SETTLED
from runrate.operators.series import recursive_mean

_IS_ANNUAL = "term_cadence = 'year'"
_IS_SUBSCRIPTION = "customer_type = 'Subscription'"
_TERM_MONTHS = 12
_TERM_DAYS = 365


def count_offers(
    payments: DataFrame, offer_prices: Sequence[Decimal], since: date
) -> DataFrame:
    """Count daily net subscription payments that exactly match an offer price, per offer and month."""
    is_offer = expr(_IS_SUBSCRIPTION) & col("monthly_amount_paid").isin(*offer_prices)
    return (
        payments.where(is_offer & (col("transaction_date") >= since))
        .groupBy(*OFFER_KEYS, "transaction_month")
        .agg(total("if(subscription_id IS NULL, 0, copies)", "number_of_offers"))
    )


def filter_annual_offers(counts: DataFrame) -> DataFrame:
    """Keep annual offers with no null keys, which are the ones the budget forecasts."""
    return counts.where(_IS_ANNUAL).dropna(subset=list(OFFER_KEYS))


def forecast_offers(
    counts: DataFrame,
    start: date,
    last_actual: date | Column,
    window: int,
    horizon: int,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return each offer's zero-filled monthly counts from `start`, followed by an integer recursive-mean forecast.

    Each `by` group is forecast independently, and `last_actual` may be derived from the `by` columns.
    """
    history = transform(
        month_sequence(start, last_actual),
        lambda month: coalesce(try_element_at("counts", month), lit(0.0)),
    )
    series = concat(
        "history", recursive_mean("history", [1] * window, horizon, whole=True)
    )
    return (
        counts.groupBy(*by, *OFFER_KEYS)
        .agg(
            expr(
                "map_from_entries(collect_list(struct(transaction_month, number_of_offers))) AS counts"
            )
        )
        .withColumn("history", history)
        .select("*", posexplode(series).alias("step", "offers"))
        .select(
            *by,
            *OFFER_KEYS,
            add_months(lit(start), "step").alias("transaction_month"),
            expr("if(step < size(history), 'actuals', 'forecast') AS row_kind"),
            expr("bigint(offers) AS number_of_offers"),
        )
    )


def add_offer_user_base(offers: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add `user_base`, the rolling 12-month sum of offers taken. The monthly series must have no gaps."""
    term_window = (
        Window.partitionBy(*by, *OFFER_KEYS)
        .orderBy("transaction_month")
        .rowsBetween(1 - _TERM_MONTHS, 0)
    )
    return offers.withColumn("user_base", F.sum("number_of_offers").over(term_window))


def amortise_offers(offers: DataFrame) -> DataFrame:
    """Add monthly `amortised_revenue`: one twelfth of the amount paid by the user base."""
    return offers.withColumn(
        "amortised_revenue",
        expr(f"user_base * double(monthly_amount_paid) / {_TERM_MONTHS}"),
    )


def compute_renewal_rates(
    ledger: DataFrame, offer_prices: Sequence[Decimal], run_date: date, grace_days: int
) -> DataFrame:
    """Compute the share of annual bills renewed a year later, per year and offer price (null for non-offer bills).

    A renewal may be up to `grace_days` early or late, so a bill is included only once that window has closed.
    """
    min_days = _TERM_DAYS - grace_days
    max_days = _TERM_DAYS + grace_days
    bills = (
        ledger.where(
            f"{IS_SETTLED} AND {_IS_SUBSCRIPTION} AND {_IS_ANNUAL} AND subscription_id IS NOT NULL"
        )
        .where(
            "subscription_trial_end_date IS NULL OR date(paid_at) >= subscription_trial_end_date"
        )
        .groupBy("subscription_id", expr("date(paid_at) AS bill_date"))
        .agg(sum_distinct("local_price").cast(AMOUNT_TYPE).alias("amount"))
        .where("amount > 0")
    )
    renewal_window = (
        Window.partitionBy("subscription_id")
        .orderBy(unix_date("bill_date"))
        .rangeBetween(min_days, max_days)
    )
    amount = col("amount")
    return (
        bills.withColumn("later_bills", count("*").over(renewal_window))
        .where(col("bill_date") < run_date - timedelta(days=max_days))
        .groupBy(
            expr("year(bill_date) AS bill_year"),
            when(amount.isin(*offer_prices), amount).alias("offer_price"),
        )
        .agg(expr("count(*) AS bills"), expr("count_if(later_bills > 0) AS renewed"))
        .withColumn("renewal_rate", expr("renewed / bills"))
    )
