"""Derive subscription lifetimes from snapshot rows."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, date_sub, expr, least, lit, when

from runrate.functions.calendar import months_apart
from runrate.functions.numbers import total
from runrate.operators.series import DAYS, densify

# Test and membership accounts generate no subscription revenue, and app stores handle their own billing.
IS_CUSTOMER = "customer_type NOT IN ('Test', 'Membership')"
IS_SOLD_DIRECT = "NOT contains(lower(package_type), 'app')"
APP_PACKAGE = "App Subscription"

IS_IN_GRACE = (
    "subscription_grace_period_start_date IS NOT NULL AND lower(status) = 'active'"
)
HAS_FAILED = "lower(status) = 'payment failure'"

# A deterministic value in [0, 1) per subscription, so sampling is reproducible across jobs and task retries.
_LOSS_DRAW = "pmod(pmod(subscription_id, 100) * 7919 + 13, 100) / 100"
_SEEDED_LOSS_DRAW = (
    "shiftrightunsigned(xxhash64({seed}L, subscription_id), 11) / pow(2, 53)"
)


def filter_eligible_subscriptions(snapshot: DataFrame) -> DataFrame:
    """Filter to subscriptions in scope for the forecast: started, held by real customers and billed directly."""
    return snapshot.where(
        f"start_date IS NOT NULL AND {IS_CUSTOMER} AND {IS_SOLD_DIRECT}"
    )


def is_sampled_as_lost(loss_rate: Column | float, seed: int | None = None) -> Column:
    """Return whether a subscription in its grace period is sampled as lost, based only on its ID and the seed."""
    return (
        expr(_LOSS_DRAW if seed is None else _SEEDED_LOSS_DRAW.format(seed=int(seed)))
        < loss_rate
    )


def adjust_expiry(
    subscriptions: DataFrame,
    loss_rate: Column | float,
    grace_days: int,
    seed: int | None = None,
) -> DataFrame:
    """Add `adjusted_expiry`, the access expiration date minus the unpaid grace days after a failed renewal.

    The days are subtracted for permanent payment failures, and for a fraction `loss_rate` of the subscriptions
    still in their grace period. A subscription sampled as lost at one rate is also lost at every higher rate.
    Sampling uses the last two digits of the ID, or a hash of the full ID if `seed` is given.
    """
    is_lost = expr(HAS_FAILED) | (
        expr(IS_IN_GRACE) & is_sampled_as_lost(loss_rate, seed)
    )
    unpaid_days = when(is_lost, grace_days).otherwise(0)
    return subscriptions.withColumn(
        "adjusted_expiry", date_sub("user_access_expiration_date", unpaid_days)
    )


def compute_lifetimes(subscriptions: DataFrame, run_date: date | Column) -> DataFrame:
    """Add each subscription's `duration` in months and whether it had `churned` before the run date.

    A subscription with a null expiry is treated as active. A missing trial duration defaults to 0.
    """
    expiry = col("adjusted_expiry")
    as_of = lit(run_date)
    return subscriptions.withColumns(
        {
            "trial_duration_months": expr("coalesce(trial_duration_months, 0)"),
            "duration": months_apart("start_date", least(expiry, as_of)),
            "churned": when(expiry < as_of, 1).otherwise(0),
        }
    )


def compute_daily_subscriber_base(
    lifetimes: DataFrame, start: date, end: date
) -> DataFrame:
    """Count started, ended and active subscriptions per package, geo and day. The expiry date is exclusive."""
    keys = ("package_type", "geo")
    changes = (
        lifetimes.where("adjusted_expiry IS NULL OR adjusted_expiry > start_date")
        .select("subscription_id", *keys, "start_date", "adjusted_expiry")
        .distinct()
        .selectExpr(
            *keys,
            "stack(2, start_date, 1, 0, adjusted_expiry, 0, 1) AS (base_date, started, ended)",
        )
        .where("base_date IS NOT NULL")
        .groupBy(*keys, "base_date")
        .agg(total("started"), total("ended"))
    )
    cumulative_window = Window.partitionBy(*keys).orderBy("base_date")
    base = changes.withColumn(
        "active_subscriptions", expr("sum(started - ended)").over(cumulative_window)
    )
    flow_columns = ("started", "ended")
    initial_values = {"active_subscriptions": 0}
    return densify(
        base,
        keys,
        "base_date",
        DAYS,
        start=start,
        end=end,
        zero=flow_columns,
        leading=initial_values,
    )


def compute_grace_outcomes(
    earlier_snapshots: DataFrame, latest_snapshot: DataFrame
) -> DataFrame:
    """Count the outcomes in `latest_snapshot` of subscriptions that were in a grace period in `earlier_snapshots`.

    A subscription is lost if that same grace period ended in a payment failure, and unresolved if it has no status.
    """
    grace_start = "subscription_grace_period_start_date"
    in_grace = (
        earlier_snapshots.where(f"{IS_IN_GRACE} AND {IS_CUSTOMER}")
        .select("subscription_id", "run_date", "term_cadence", grace_start)
        .distinct()
    )
    resolved = (
        latest_snapshot.where("status IS NOT NULL")
        .groupBy("subscription_id")
        .agg(
            expr(f"max(if({HAS_FAILED}, {grace_start}, NULL)) AS failed_from"),
            expr("true AS is_known"),
        )
    )
    return (
        in_grace.join(resolved, "subscription_id", "left")
        .groupBy("run_date", "term_cadence")
        .agg(
            expr("count(*) AS in_grace"),
            expr(f"count_if(failed_from = {grace_start}) AS lost"),
            expr(
                f"count_if(is_known AND failed_from IS DISTINCT FROM {grace_start}) AS recovered"
            ),
            expr("count_if(is_known IS NULL) AS unresolved"),
        )
        .withColumn("loss_rate", expr("try_divide(lost, lost + recovered)"))
    )
