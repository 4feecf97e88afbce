"""Customer metrics derived from the ledger: paying user counts, spend and trial conversion."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    datediff,
    expr,
    greatest,
    lit,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from runrate.functions.calendar import trunc_month, months_apart
from runrate.functions.numbers import MONEY_TOTAL_TYPE, sum_money, total
from runrate.keys import TERM_KEYS
from runrate.operators.ledger import IS_COMPLETED, IS_SETTLED
from runrate.operators.series import INTEGERS, densify, explode_range
from runrate.operators.subscriptions import IS_SOLD_DIRECT

IS_PAYMENT = f"{IS_SETTLED} AND local_price > 0"


def aggregate_cash_by_cohort(ledger: DataFrame) -> DataFrame:
    """Compute net, cumulative and per-subscription cash by currency, signup month and months since signup."""
    cohort_keys = ["currency", "signup_month"]
    transactions = (
        ledger.where(f"{IS_COMPLETED} AND lower(customer_type) != 'test'")
        .select("subscription_id", "paid_at", "start_date", "currency", "local_price")
        .dropna()
        .distinct()
        .withColumn("signup_month", trunc_month("start_date"))
    )
    # Also emit each transaction's subscription ID at month 0, so one aggregation yields both cash and cohort size.
    entries_sql = "stack(2, age, local_price, NULL, 0, NULL, subscription_id) AS (month_index, amount, member)"
    cash = (
        transactions.withColumn(
            "age", greatest(months_apart("start_date", "paid_at"), lit(0))
        )
        .selectExpr(*cohort_keys, entries_sql)
        .groupBy(*cohort_keys, "month_index")
        .agg(sum_money("amount", "net_cash"), count_distinct("member").alias("members"))
    )
    window = Window.partitionBy(*cohort_keys).orderBy("month_index")
    return (
        densify(cash, cohort_keys, "month_index", INTEGERS, zero=["net_cash"])
        .withColumn(
            "cumulative_cash", F.sum("net_cash").over(window).cast(MONEY_TOTAL_TYPE)
        )
        .withColumn("subscriptions", F.max("members").over(window))
        .withColumn(
            "cash_per_subscription", expr("double(cumulative_cash) / subscriptions")
        )
        .drop("members")
    )


def get_payment_dates(ledger: DataFrame) -> DataFrame:
    """Return each subscription's distinct payment dates as `paid_on`, capping it at one row per day."""
    payments = ledger.where(f"{IS_PAYMENT} AND subscription_id IS NOT NULL")
    return payments.selectExpr("subscription_id", "date(paid_at) AS paid_on").distinct()


def add_days_late(
    subscriptions: DataFrame,
    payment_dates: DataFrame,
    due_date_col: str,
    grace_days: int,
) -> DataFrame:
    """Add `days_late`: days from `due_date_col` to the first payment in the grace period, or null if there is none.

    `subscriptions` must have one row per subscription, and `payment_dates` is the output of `get_payment_dates`.
    """
    first_payments = (
        payment_dates.join(
            subscriptions.select("subscription_id", due_date_col), "subscription_id"
        )
        .withColumn("days_late", datediff("paid_on", due_date_col))
        .where(col("days_late").between(0, grace_days))
        .groupBy("subscription_id")
        .agg(F.min("days_late").alias("days_late"))
    )
    return subscriptions.join(first_payments, "subscription_id", "left")


def trial_outcomes(
    snapshot: DataFrame, ledger: DataFrame, run_date: date, grace_days: int
) -> DataFrame:
    """Return one row per trial with its signup attributes and a `converted` flag (1 or 0).

    A trial converts if a payment is made within `grace_days` after it ends. The flag is null until that period is over.
    """
    trials = (
        snapshot.where(f"customer_type = 'Subscription' AND {IS_SOLD_DIRECT}")
        .selectExpr(
            "subscription_id",
            "term_id",
            *TERM_KEYS,
            "start_date",
            "subscription_trial_end_date AS trial_end",
        )
        .where("trial_end IS NOT NULL")
        .distinct()
    )
    is_past_grace_period = col("trial_end") < run_date - timedelta(days=grace_days)
    converted = when(is_past_grace_period, expr("int(days_late IS NOT NULL)"))
    trials_with_days_late = add_days_late(
        trials, get_payment_dates(ledger), "trial_end", grace_days
    )
    return trials_with_days_late.withColumn("converted", converted).drop("days_late")


def compute_conversion_rates(outcomes: DataFrame) -> DataFrame:
    """Compute conversion rates for trials with a known outcome by end month, package, cadence, trial length and geo."""
    return (
        outcomes.where("converted IS NOT NULL")
        .withColumn("trial_end_month", trunc_month("trial_end"))
        .groupBy(
            "trial_end_month", "package_type", "term_cadence", "trial_duration", "geo"
        )
        .agg(expr("count(*) AS trials"), total("converted", "conversions"))
        .withColumn("conversion_rate", expr("conversions / trials"))
    )


def estimate_paying_users(
    ledger: DataFrame, trailing_months: int = 12, precision_bits: int = 14
) -> DataFrame:
    """Estimate monthly and trailing-window distinct paying users per geo using theta sketches.

    Only sketches are shuffled, never user IDs. A sketch is exact up to `2 ** precision_bits` users and depends
    only on the set of users; at the default precision, larger counts have a standard error of 0.8%.
    """
    monthly_sketches = (
        ledger.where(f"{IS_PAYMENT} AND user_id IS NOT NULL")
        .groupBy("geo", trunc_month("paid_at").alias("month"))
        .agg(
            expr("count(*) AS payment_rows"),
            theta_sketch_agg(xxhash64("user_id"), precision_bits).alias("users"),
        )
    )
    return (
        monthly_sketches.withColumn("monthly_users", theta_sketch_estimate("users"))
        .withColumn("age", explode_range("0", str(trailing_months - 1)))
        .groupBy("geo", expr("add_months(month, age) AS paid_month"))
        .agg(
            expr("max(if(age = 0, payment_rows, NULL)) AS payment_rows"),
            expr("max(if(age = 0, monthly_users, NULL)) AS monthly_users"),
            theta_sketch_estimate(theta_union_agg("users", precision_bits)).alias(
                "trailing_users"
            ),
        )
        .where("payment_rows IS NOT NULL")
    )


def estimate_spend_quantiles(ledger: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate quantiles of users' lifetime net spend by currency and first year, with rank error 1 / `accuracy`."""
    return (
        ledger.where(IS_SETTLED)
        .dropna(subset=["user_id", "currency", "local_price"])
        .groupBy("user_id", "currency")
        .agg(
            expr("sum(local_price) AS spend"), expr("year(min(paid_at)) AS first_year")
        )
        .groupBy("currency", "first_year")
        .agg(
            expr("count(*) AS user_count"),
            sum_money("spend", "total_spend"),
            percentile_approx("spend", [0.5, 0.9, 0.99], accuracy).alias("spends"),
        )
        .selectExpr(
            "* EXCEPT (spends)",
            "spends[0] AS p50",
            "spends[1] AS p90",
            "spends[2] AS p99",
        )
    )


def find_heavy_hitters(ledger: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find users with at least `min_share` of the completed rows, without shuffling by user.

    The first pass finds candidates using a fixed number of counters, with no false negatives (Karp, Shenker and
    Papadimitriou, 2003). The second counts the candidates exactly and puts all other users in a single group.
    """
    users = ledger.where(f"{IS_COMPLETED} AND user_id IS NOT NULL").select("user_id")
    candidates = users.freqItems(["user_id"], support=min_share / 2).first()[0]
    user_id = col("user_id")
    return (
        users.groupBy(when(user_id.isin(candidates), user_id).alias("user_id"))
        .agg(expr("count(*) AS estimated_rows"))
        .selectExpr(
            "sum(estimated_rows) AS total_rows", "collect_list(struct(*)) AS counts"
        )
        .selectExpr("total_rows", "inline(counts)")
        .where(user_id.isNotNull() & (expr("estimated_rows / total_rows") >= min_share))
        .select("user_id", "total_rows", "estimated_rows")
    )
