"""Aggregate refunds per geo and month, forecast them, and match them to the payments they reverse."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit, pmod, posexplode, xxhash64

from runrate.functions.calendar import start_of_day
from runrate.operators.joins import asof_join
from runrate.operators.series import recursive_mean

# Refunds are deduplicated on these columns within each month.
_REFUND_COLUMNS = (
    "subscription_id",
    "term_cadence",
    "geo",
    "package_type",
    "customer_type",
    "local_price",
)

# Most payments belong to subscriptions without a refund. They are dropped before any shuffle by a broadcast
# semi-join on the hash buckets that contain a refund; this bucket count caps the broadcast size. Once every bucket
# is occupied the filter drops nothing, which is slower but does not change the matches.
_FILTER_BUCKETS = 1 << 20


def aggregate_refunds(ledger: DataFrame, start: date, end: date) -> DataFrame:
    """Sum non-test refunds in [`start`, `end`) per geo and month, as signed amounts in local currency."""
    paid_at = col("paid_at")
    return (
        ledger.where("tax_type = 'refund' AND lower(customer_type) != 'test'")
        .where((paid_at >= start_of_day(start)) & (paid_at < start_of_day(end)))
        .selectExpr("trunc(paid_at, 'month') AS yearmonth", *_REFUND_COLUMNS)
        .distinct()
        .groupBy("geo", "yearmonth")
        .agg(expr("sum(local_price) AS refund_amount"))
    )


def forecast_refunds(
    totals: DataFrame, window: int, horizon: int, by: Sequence[str] = ()
) -> DataFrame:
    """Forecast refunds per geo with a recursive mean of the latest months that had refunds.

    Each `by` group is forecast independently, starting after its latest month across all geos.
    """
    last_months = totals.groupBy(*by).agg(expr("max(yearmonth) AS last_month"))
    forecast = posexplode(recursive_mean("history", [1] * window, horizon)).alias(
        "step", "refund_amount"
    )
    steps = (
        totals.where("geo IS NOT NULL")
        .groupBy(*by, "geo")
        .agg(
            expr(
                "sort_array(collect_list(struct(yearmonth, refund_amount))).refund_amount AS history"
            )
        )
        .select(*by, "geo", forecast)
    )
    with_last_month = (
        steps.join(last_months, list(by))
        if by
        else steps.withColumn("last_month", last_months.scalar())
    )
    return with_last_month.select(
        *by,
        "geo",
        expr("add_months(last_month, step + 1) AS yearmonth"),
        "refund_amount"
    )


def match_refunds(
    refunds: DataFrame, payments: DataFrame, lookback: timedelta
) -> DataFrame:
    """Match each distinct refund to its subscription's latest payment within `lookback`.

    Ties are broken by the largest payment amount.
    """
    columns = ("subscription_id", "paid_at", "local_price")
    refunds = refunds.select(*columns).distinct()
    bucket = pmod(xxhash64("subscription_id"), lit(_FILTER_BUCKETS)).alias("bucket")
    refund_buckets = broadcast(refunds.select(bucket).distinct())
    candidates = (
        payments.select(*columns, bucket)
        .join(refund_buckets, "bucket", "left_semi")
        .drop("bucket")
        .distinct()
    )
    matched = asof_join(
        refunds,
        candidates,
        key="subscription_id",
        time="paid_at",
        within=lookback,
        slot_minutes=120,
    )
    return matched.selectExpr(
        "subscription_id",
        "paid_at AS refund_at",
        "local_price AS refund_amount",
        "match.paid_at AS payment_at",
        "match.local_price AS payment_amount",
    )
