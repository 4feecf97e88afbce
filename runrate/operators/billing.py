"""Derive the paying user base and monthly amortised revenue from billed transactions."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lag,
    lead,
    lit,
    row_number,
    xxhash64,
)

from runrate.functions.calendar import (
    MonthRange,
    start_of_day,
    trunc_month,
    months_apart,
    add_months_start,
)
from runrate.functions.numbers import AMOUNT_TYPE, MONEY_TOTAL_TYPE, sum_money, total
from runrate.keys import BILLING_KEYS
from runrate.operators.fx import convert_currency
from runrate.operators.grouping import (
    aggregate_high_cardinality,
    aggregate_by_wide_keys,
    get_num_partitions,
)
from runrate.operators.joins import Lookup
from runrate.operators.ledger import IS_SETTLED
from runrate.operators.series import MONTHS, densify, explode_months, explode_range
from runrate.operators.terms import with_cadence_months

HAS_CADENCE = "relevant_cadence_months IS NOT NULL"
BILLED_CASH_EXPR = "user_count * summed_local_price"
_NET_AMOUNT_EXPR = (
    f"CAST(coalesce(sum(local_price), 0) AS {AMOUNT_TYPE}) AS summed_local_price"
)


def classify_tenure(ledger: DataFrame) -> DataFrame:
    """Add `flash_tenure`: 'trialist' for a row paid during a trial, else 'tenured'."""
    in_trial = "date(paid_at) < subscription_trial_end_date AND trial_cadence IS DISTINCT FROM 'No trial'"
    return ledger.withColumn(
        "flash_tenure", expr(f"if({in_trial}, 'trialist', 'tenured')")
    )


def get_completed_transactions(
    ledger: DataFrame, as_of: date, lookback_months: int | None = None
) -> DataFrame:
    """Return completed transactions with tenure, booking month and `month_index` (subscription age on `as_of`)."""
    completed = ledger.where(IS_SETTLED)
    if lookback_months is not None:
        completed = completed.where(
            col("paid_at") >= start_of_day(add_months_start(as_of, -lookback_months))
        )
    return classify_tenure(completed).withColumns(
        {
            "month_index": months_apart("start_date", as_of),
            "year_month": trunc_month("year_month"),
        }
    )


def drop_incomplete_transactions(
    transactions: DataFrame, keys: Sequence[str] = BILLING_KEYS
) -> DataFrame:
    """Drop transactions with a null user, segment key or month."""
    return transactions.dropna(subset=["user_id", *keys, "year_month"])


def aggregate_net_by_user(
    transactions: DataFrame, keys: Sequence[str] = BILLING_KEYS
) -> DataFrame:
    """Sum the amount billed per user, segment and month. Refunds form a separate segment."""
    return aggregate_high_cardinality(
        drop_incomplete_transactions(transactions, keys),
        ("user_id", *keys, "year_month"),
        expr(_NET_AMOUNT_EXPR),
    )


def with_relevant_cadence(rows: DataFrame, cadences: Mapping[str, int]) -> DataFrame:
    """Add the applicable billing cadence (trial or term) and its length in months (null if unknown)."""
    cadence = expr("if(flash_tenure = 'trialist', trial_cadence, term_cadence)")
    return with_cadence_months(
        rows.withColumn("relevant_cadence", cadence), "relevant_cadence", cadences
    )


def count_billed_users(
    billing: DataFrame, cadences: Mapping[str, int], keys: Sequence[str] = BILLING_KEYS
) -> DataFrame:
    """Count billed users per segment, amount and month, and add the monthly amortised amount per bill."""
    counts = aggregate_by_wide_keys(
        billing,
        (*keys, "summed_local_price", "year_month"),
        expr("count(*) AS user_count"),
    )
    return with_relevant_cadence(counts, cadences).withColumn(
        "amortised_summed_local_price", earnings("1", "1")
    )


def summarise_ledger(
    transactions: DataFrame, cadences: Mapping[str, int], keys: Sequence[str]
) -> DataFrame:
    """Count users as in `count_billed_users`, adding the `last_paid` date and keeping rows with a null key or user."""
    last_paid = expr("max(date(paid_at)) AS last_paid")
    user_totals = aggregate_high_cardinality(
        transactions,
        ("user_id", *keys, "year_month"),
        expr(_NET_AMOUNT_EXPR),
        last_paid,
    )
    measures = expr("count(user_id) AS user_count"), expr("max(last_paid) AS last_paid")
    return with_relevant_cadence(
        aggregate_by_wide_keys(
            user_totals, (*keys, "summed_local_price", "year_month"), *measures
        ),
        cadences,
    )


def filter_billable(summary: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Filter `summarise_ledger` output to rows with at least one user and no null month or key."""
    return summary.where("user_count > 0").dropna(subset=[*keys, "year_month"])


def earnings(billed_users: str, paying_users: str) -> Column:
    """Return monthly revenue, amortising payments over their billing period and recognising refunds immediately."""
    return expr(
        f"""if(summed_local_price < 0,
               {billed_users} * double(summed_local_price),
               {paying_users} * double(summed_local_price) / relevant_cadence_months)"""
    )


def build_paying_user_base(
    billed: DataFrame,
    keys: Sequence[str] = BILLING_KEYS,
    months: MonthRange | None = None,
    most_bills: int | None = None,
) -> DataFrame:
    """Build a monthly series per segment and amount, from the first bill until the last billing period ends.

    `user_count` counts users billed in the month and `user_base` counts users whose bill covers it. Each bill adds
    a positive delta in its billing month and a negative one after its period ends, so one running sum handles all
    cadences. If `months` is given, only those months are generated.

    `most_bills` is an upper bound on the row count of `billed`. It sets the partition count and affects only
    performance. Skew is bounded because each series has at most one row per month.
    """
    series_keys = (*keys, "summed_local_price")
    deltas_sql = """
        stack(2, year_month, user_count, add_months(year_month, relevant_cadence_months), -user_count)
        AS (month, change)"""
    deltas = billed.where(HAS_CADENCE).selectExpr(
        *series_keys, "relevant_cadence_months", deltas_sql
    )
    if most_bills is not None:
        deltas = deltas.repartition(
            get_num_partitions(billed.sparkSession, 2 * most_bills), *series_keys
        )
    # Put a hash first so the sort can distinguish series without comparing long string keys.
    window = Window.partitionBy(xxhash64(*series_keys), *series_keys).orderBy(
        "month", "change"
    )
    return (
        deltas.withColumns(
            {
                "user_base": F.sum("change").over(window),
                "next_month": lead("month").over(window),
            }
        )
        .withColumn("months", months_apart("month", "next_month"))
        .withColumn("age", explode_months("month", "0", "months - 1", months))
        .selectExpr(
            *series_keys,
            "add_months(month, age) AS year_month",
            "relevant_cadence_months",
            "if(age = 0, greatest(change, 0), 0) AS user_count",
            "user_base",
        )
    )


def build_paying_user_base_for_month(
    billed: DataFrame, month: date | Column, keys: Sequence[str] = BILLING_KEYS
) -> DataFrame:
    """Compute `build_paying_user_base` for one month only, given as a date or a column derived from the keys."""
    return (
        billed.where(HAS_CADENCE)
        .withColumn("age", months_apart("year_month", month))
        .groupBy(
            *keys,
            "summed_local_price",
            lit(month).alias("year_month"),
            "relevant_cadence_months",
        )
        .agg(
            total("if(age = 0, user_count, 0)", "user_count"),
            total(
                "if(age >= 0 AND age < relevant_cadence_months, user_count, 0)",
                "user_base",
            ),
            expr("max(age) >= 0 AND min(age) < relevant_cadence_months AS is_running"),
        )
        .where("is_running")
        .drop("is_running")
    )


def amortise_billing(base: DataFrame) -> DataFrame:
    """Add `amortised_revenue` to a paying user base; over a full series it sums to the cash billed."""
    return base.withColumn("amortised_revenue", earnings("user_count", "user_base"))


def convert_to_gbp(amortised: DataFrame, rates: Lookup) -> DataFrame:
    """Convert amortised revenue to GBP at the rate for the month in which it is recognised."""
    return convert_currency(
        amortised, rates, "year_month", "currency", "amortised_revenue"
    )


def build_revenue_schedule(cash: DataFrame) -> DataFrame:
    """Expand `payments` and `refunds` totals to one row per `revenue_month` in the billing period.

    `age` is the number of months since billing, `earned` is the month's share of the payments, and `refunded`
    holds the refunds in the billing month only.
    """
    return cash.withColumn(
        "age", explode_range("0", "relevant_cadence_months - 1")
    ).selectExpr(
        "*",
        "add_months(year_month, age) AS revenue_month",
        "double(payments) / relevant_cadence_months AS earned",
        "if(age = 0, refunds, 0) AS refunded",
    )


def compute_deferred_revenue(
    billing: DataFrame, cadences: Mapping[str, int]
) -> DataFrame:
    """Compute deferred revenue (billed but not yet earned) per currency and month.

    The balance is summed from each bill's remaining months rather than carried forward, so floating-point
    error does not accumulate and the final balance is exactly 0.
    """
    cash = (
        with_relevant_cadence(billing, cadences)
        .where(HAS_CADENCE)
        .groupBy("currency", "year_month", "relevant_cadence_months")
        .agg(
            total("greatest(summed_local_price, 0)", "payments"),
            total("least(summed_local_price, 0)", "refunds"),
        )
    )
    monthly_totals = (
        build_revenue_schedule(cash)
        .groupBy("currency", expr("revenue_month AS year_month"))
        .agg(
            sum_money("if(age = 0, payments + refunds, 0)", "billed_cash"),
            total("earned + refunded", "earned_revenue"),
            total("earned * (relevant_cadence_months - 1 - age)", "closing_deferred"),
        )
    )
    measures = ("billed_cash", "earned_revenue", "closing_deferred")
    opening_balance = lag("closing_deferred", 1, 0.0).over(
        Window.partitionBy("currency").orderBy("year_month")
    )
    dense_totals = densify(
        monthly_totals, ["currency"], "year_month", MONTHS, zero=measures
    )
    return dense_totals.select(
        "currency", "year_month", opening_balance.alias("opening_deferred"), *measures
    )


def compute_revenue_movements(
    billing: DataFrame,
    cadences: Mapping[str, int],
    last_month: date,
    most_bills: int | None = None,
) -> DataFrame:
    """Break down month-over-month revenue change by movement type, computed in integer cents.

    `most_bills` is an upper bound on the row count of `billing`. It sets the partition count and affects only
    performance. Skew is bounded because each user, even a reseller, has at most one bill per segment and month.
    """
    user_keys = ("user_id", "currency")
    # Round half up using integer arithmetic.
    cents_per_month = "(bigint(summed_local_price * 200) + relevant_cadence_months) DIV (2 * relevant_cadence_months)"
    deltas = (
        with_relevant_cadence(billing, cadences)
        .where(f"summed_local_price > 0 AND {HAS_CADENCE}")
        .selectExpr("*", f"{cents_per_month} AS part")
        .selectExpr(
            *user_keys,
            "stack(2, year_month, part, add_months(year_month, relevant_cadence_months), -part) AS (month, change)",
        )
        .where(col("month") <= last_month)
    )
    if most_bills is not None:
        deltas = deltas.repartition(
            get_num_partitions(billing.sparkSession, most_bills), *user_keys
        )
    net_changes = (
        deltas.groupBy(*user_keys, "month").agg(total("change")).where("change != 0")
    )
    window = Window.partitionBy(*user_keys).orderBy("month")
    next_change_month = coalesce(
        lead("month").over(window), lit(add_months_start(last_month, 1))
    )
    movement_sql = """
        CASE WHEN age > 0 THEN 'flat'
             WHEN change_no = 1 THEN 'new'
             WHEN level = 0 THEN 'lapsed'
             WHEN level = change THEN 'returned'
             WHEN change > 0 THEN 'up'
             ELSE 'down' END AS movement"""
    return (
        net_changes.withColumns(
            {
                "level": F.sum("change").over(window),
                "change_no": row_number().over(window),
                "months": months_apart("month", next_change_month),
            }
        )
        .withColumn("age", explode_range("0", "if(level = 0, 0, months - 1)"))
        .groupBy(
            "currency", expr("add_months(month, age) AS year_month"), expr(movement_sql)
        )
        .agg(
            expr("count(*) AS user_count"),
            total("if(age = 0, change, 0)", "revenue_change"),
        )
        .withColumn(
            "revenue_change", expr("revenue_change * 0.01").cast(MONEY_TOTAL_TYPE)
        )
    )
