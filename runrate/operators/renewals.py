"""Identify the subscriptions due for renewal this month and forecast how many will renew."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, regexp_extract, regexp_replace

from runrate.functions.calendar import trunc_month, months_apart, add_months_start
from runrate.functions.numbers import AMOUNT_TYPE, finite_or_null
from runrate.keys import CURVE_KEYS, PRODUCT_KEYS, TERM_KEYS
from runrate.operators.subscriptions import APP_PACKAGE
from runrate.operators.terms import add_trial_months


def get_renewals_due(subscriptions: DataFrame, as_of: date) -> DataFrame:
    """Return directly billed subscriptions next due in the month of `as_of`, with their `renewal_month`.

    Subscriptions billed on `as_of` are included: their next billing date has advanced, but the payment is not yet
    in the ledger.
    """
    next_billing_date = col("next_billing_date")
    in_month = (next_billing_date >= add_months_start(as_of, 0)) & (
        next_billing_date < add_months_start(as_of, 1)
    )
    is_due = (in_month | (col("last_billing_date") == as_of)) & (
        col("package_type") != APP_PACKAGE
    )
    return subscriptions.where(is_due).withColumn(
        "renewal_month", trunc_month(next_billing_date)
    )


def filter_expiring_between(
    snapshot: DataFrame, after: date, through: date
) -> DataFrame:
    """Return active, directly billed subscriptions not in a grace period with a `due_date` in (`after`, `through`]."""
    due_date = col("user_access_expiration_date")
    return (
        snapshot.where(
            "lower(status) = 'active' AND subscription_grace_period_start_date IS NULL"
        )
        .where(
            (col("package_type") != APP_PACKAGE)
            & (due_date > after)
            & (due_date <= through)
        )
        .select("subscription_id", due_date.alias("due_date"), "geo")
        .distinct()
    )


def get_renewals_due_in_snapshots(
    snapshots: DataFrame, current_snapshot: DataFrame
) -> DataFrame:
    """Return distinct active, directly billed subscriptions due in each run date's month, with their age on that date.

    The due date is the grace period start date, falling back to the access expiration date. Historical snapshots
    lack the term type and trial cadence, so these are joined from `current_snapshot`.
    """
    due_date = coalesce(
        "subscription_grace_period_start_date", "user_access_expiration_date"
    )
    return (
        snapshots.where(
            expr("lower(status) = 'active'") & (col("package_type") != APP_PACKAGE)
        )
        .withColumns(
            {
                "due_date": due_date,
                "month_index": months_apart("start_date", col("run_date")),
            }
        )
        .withColumn("renewal_month", trunc_month("due_date"))
        .where(col("renewal_month") == trunc_month("run_date"))
        .select(
            "run_date",
            "subscription_id",
            "user_id",
            *TERM_KEYS,
            "due_date",
            "renewal_month",
            "month_index",
        )
        .distinct()
        .join(
            current_snapshot.select("subscription_id", "term_type", "trial_cadence"),
            "subscription_id",
            "left",
        )
    )


def flag_renewed(
    renewals_due: DataFrame, ledger: DataFrame, months: Sequence[date]
) -> DataFrame:
    """Add `has_renewed`: whether a payment was made between the due date and month end. Only `months` are checked."""
    last_payments = (
        ledger.where("transaction_status = 'completed' AND local_price > 0")
        .withColumn("renewal_month", trunc_month(expr("date(paid_at)")))
        .where(col("renewal_month").isin(list(months)))
        .groupBy("subscription_id", "renewal_month")
        .agg(expr("max(date(paid_at)) AS last_paid"))
    )
    with_payments = renewals_due.join(
        last_payments, ["subscription_id", "renewal_month"], "left"
    )
    return with_payments.selectExpr(
        *renewals_due.columns, "coalesce(last_paid >= due_date, false) AS has_renewed"
    )


def count_renewals_due(renewals_due: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count due subscriptions per key, excluding rows with a null key or `user_id`."""
    return (
        renewals_due.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(expr("count(user_id) AS user_count"))
    )


def forecast_renewals_by_curve(
    counts: DataFrame,
    curves: DataFrame,
    cadences: Mapping[str, int],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the fitted month-over-month retention rate at each row's age and `renewed_subs`; a null rate counts as 1."""
    renewed_expr = "user_count * coalesce(piecewise_retention_rate, 1) AS renewed_subs"
    with_rates = add_trial_months(counts, cadences).join(
        curves, [*by, *CURVE_KEYS, "month_index"], "left"
    )
    return with_rates.selectExpr(
        *counts.columns, "piecewise_retention_rate", renewed_expr
    )


def attach_curve_points(counts: DataFrame, external_curves: DataFrame) -> DataFrame:
    """Join the external curve's rate at each row's age (`now`) and a month later (`next`).

    Duplicate curve points resolve to the highest rate.
    """
    join_keys = ["geo", "term_cadence", "term_type", "month_index"]
    # Emit each point for its own month and the previous one, so a single join returns both rates.
    stack_expr = "stack(2, bigint(month_index), rate, NULL, month_index - 1L, NULL, rate) AS (month_index, now, next)"
    adjacent_rates = (
        external_curves.withColumn(
            "rate", finite_or_null("average_retention_rates_smoothed")
        )
        .selectExpr("geo", "cadence AS term_cadence", "term_type", stack_expr)
        .groupBy(*join_keys)
        .agg(expr("max(now) AS now"), expr("max(next) AS next"))
    )
    return counts.join(adjacent_rates, join_keys, "left")


def forecast_renewals_by_ratio(
    counts: DataFrame, external_curves: DataFrame
) -> DataFrame:
    """Add the list price and `forecasted_renewals`: users times the ratio of next month's retention to this month's.

    The forecast is null if either curve point is missing.
    """
    cleaned_price = regexp_replace("term_price", r"[^0-9.,-]", "")
    price = regexp_extract(
        cleaned_price, r"\A-?([0-9]+(\.[0-9]{0,2})?|\.[0-9]{1,2})\z", 0
    )
    return attach_curve_points(counts, external_curves).select(
        *counts.columns,
        price.try_cast(AMOUNT_TYPE).alias("local_price"),
        expr("bround(try_divide(user_count * next, now), 2)")
        .try_cast(AMOUNT_TYPE)
        .alias("forecasted_renewals"),
    )


def forecast_product_renewals(
    renewals_due: DataFrame, external_curves: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Forecast renewals per product, renewal month and age using the retention ratio."""
    return forecast_renewals_by_ratio(
        count_renewals_due(
            renewals_due, (*by, *PRODUCT_KEYS, "renewal_month", "month_index")
        ),
        external_curves,
    )


def compare_curves(existing_curves: DataFrame, incoming_curves: DataFrame) -> DataFrame:
    """Return the existing (`standing`) and incoming (`delivered`) rate for each curve point with non-null keys.

    A rate is null if the point is missing from that side.
    """
    point_keys = ["geo", "term_cadence", "term_type", "month_index"]
    rate = finite_or_null("average_retention_rates_smoothed")
    return (
        existing_curves.withColumn("standing", rate)
        .unionByName(
            incoming_curves.withColumn("delivered", rate), allowMissingColumns=True
        )
        .withColumnRenamed("cadence", "term_cadence")
        .dropna(subset=point_keys)
        .where("coalesce(standing, delivered) IS NOT NULL")
        .groupBy(*point_keys)
        .agg(expr("max(standing) AS standing"), expr("max(delivered) AS delivered"))
    )


def build_upcoming_transactions(renewals: DataFrame, signups: DataFrame) -> DataFrame:
    """Union expected renewals and daily signups into one DataFrame of `due_users` per `due_date`."""
    label_columns = ("customer_type", *TERM_KEYS)
    return renewals.selectExpr(
        "'renewal' AS row_kind",
        "next_billing_date AS due_date",
        "month_index",
        *label_columns,
        "user_count",
        "renewed_subs AS due_users",
    ).union(
        signups.selectExpr(
            "'signup'",
            "acquisition_date",
            "0",
            *label_columns,
            "NULL",
            "daily_acquisition",
        )
    )
