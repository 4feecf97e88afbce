"""Data quality checks for sources and forecasts. Each check returns its findings as a DataFrame."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from runrate.functions.calendar import trunc_month
from runrate.functions.numbers import is_close, sum_money, total
from runrate.keys import BILLING_KEYS, CURVE_KEYS
from runrate.operators.billing import (
    BILLED_CASH_EXPR,
    HAS_CADENCE,
    amortise_billing,
    classify_tenure,
    build_paying_user_base,
    with_relevant_cadence,
)
from runrate.operators.grouping import (
    aggregate_high_cardinality,
    aggregate_by_wide_keys,
)
from runrate.operators.ledger import IS_COMPLETED, IS_SETTLED
from runrate.operators.revenue import GBP_REVENUE
from runrate.operators.subscriptions import APP_PACKAGE


class ReconciliationError(RuntimeError):
    """Raised when amortised revenue does not reconcile with billed cash."""


def reconcile_revenue(amortised: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Reconcile billed cash with amortised revenue per `by` group, adding a grand total row with null keys.

    Payments are also checked against the revenue expected from their paying user base.
    """
    totals = combine_totals(_add_reconciliation_columns(amortised), by)
    return (
        totals.unionByName(combine_totals(totals), allowMissingColumns=True)
        if by
        else totals
    )


def reconcile_bills(bills: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute reconciliation totals per `by` group from bill counts, amortised over every month they cover.

    A bill's revenue depends only on its amount, cadence and month, so bills are pre-aggregated on those columns
    before being exploded into months.
    """
    series_keys = (*by, "relevant_cadence")
    grouped_bills = bills.groupBy(
        *series_keys, "relevant_cadence_months", "summed_local_price", "year_month"
    )
    user_base = build_paying_user_base(
        grouped_bills.agg(total("user_count")), series_keys
    )
    return combine_totals(_add_reconciliation_columns(amortise_billing(user_base)), by)


def combine_totals(totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum cash and revenue totals per `by` group and add an `is_reconciled` flag."""
    sums = totals.groupBy(*by).agg(
        sum_money("billed_cash"),
        total("amortised_revenue"),
        sum_money("payment_cash"),
        total("base_revenue"),
    )
    cash_matches = is_close(col("billed_cash"), col("amortised_revenue"))
    return sums.withColumn(
        "is_reconciled",
        cash_matches & is_close(col("payment_cash"), col("base_revenue")),
    )


def assert_totals_reconciled(totals: DataFrame) -> None:
    """Raise a `ReconciliationError` unless every row of `totals` is reconciled."""
    if mismatch := totals.where("NOT is_reconciled").first():
        raise ReconciliationError(
            f"billed cash and amortised revenue differ: {mismatch.asDict()}"
        )


def assert_revenue_reconciled(amortised: DataFrame) -> None:
    """Raise a `ReconciliationError` unless total revenue matches total cash."""
    assert_totals_reconciled(reconcile_revenue(amortised))


def assert_revenue_matches_totals(totals: DataFrame, amortised: DataFrame) -> None:
    """Raise a `ReconciliationError` unless the revenue in `amortised` matches the cash in `totals`."""
    cash = totals.select("billed_cash", "payment_cash")
    revenue = _add_reconciliation_columns(amortised).select(
        "amortised_revenue", "base_revenue"
    )
    assert_totals_reconciled(
        combine_totals(cash.unionByName(revenue, allowMissingColumns=True))
    )


def _add_reconciliation_columns(amortised: DataFrame) -> DataFrame:
    base_revenue = "user_base * double(summed_local_price) / relevant_cadence_months"
    return amortised.selectExpr(
        "*",
        f"{BILLED_CASH_EXPR} AS billed_cash",
        f"if(summed_local_price >= 0, {BILLED_CASH_EXPR}, 0) AS payment_cash",
        f"if(summed_local_price >= 0, {base_revenue}, 0) AS base_revenue",
    )


def audit_by_month(amortised: DataFrame, by: Sequence[str]) -> DataFrame:
    """Sum users, cash and revenue per `by` group and month, flagging whether each group reconciles overall."""
    monthly_totals = amortised.groupBy(*by, "year_month").agg(
        total("user_count"),
        total("user_base"),
        sum_money(BILLED_CASH_EXPR, "billed_cash"),
        total("amortised_revenue"),
    )
    cash, revenue = (
        F.sum(name).over(Window.partitionBy(*by))
        for name in ("billed_cash", "amortised_revenue")
    )
    return monthly_totals.withColumn("is_reconciled", is_close(cash, revenue))


def find_unmapped_cadences(
    billing: DataFrame, cadences: Mapping[str, int]
) -> DataFrame:
    """Find cadence labels with no mapped month count, and sum the billing left unamortised as a result."""
    return (
        with_relevant_cadence(billing, cadences)
        .where(f"NOT {HAS_CADENCE}")
        .groupBy("relevant_cadence", "currency")
        .agg(
            expr("count(*) AS user_months"),
            sum_money("summed_local_price", "billed_cash"),
            expr("min(year_month) AS first_month"),
            expr("max(year_month) AS last_month"),
        )
    )


def find_cohorts_beyond_curve(
    revenue: DataFrame, lifetimes: DataFrame, forecast_start: date, tail_months: int
) -> DataFrame:
    """Summarise the forecast beyond each retention curve's last observed point, where no churn is modelled.

    `reason` is 'no_curve', 'flat_tail' (within `tail_months` of that point) or 'past_tail'.
    """
    max_durations = (
        lifetimes.where("duration >= 0")
        .groupBy(*CURVE_KEYS)
        .agg(F.max("duration").alias("last_observed"))
    )
    reason_expr = f"""
        CASE WHEN last_observed IS NULL THEN 'no_curve'
             WHEN month_index > last_observed + {tail_months} THEN 'past_tail'
             WHEN month_index > last_observed THEN 'flat_tail' END"""
    return (
        revenue.where(col("calendar_month") >= forecast_start)
        .where("month_index > 0 AND predicted_active_users > 0")
        .groupBy(*CURVE_KEYS, "month_index")
        .agg(
            expr("min(calendar_month) AS first_month"),
            total("predicted_active_users", "user_months"),
            total(GBP_REVENUE, "gbp_revenue"),
        )
        .join(max_durations, list(CURVE_KEYS), "left")
        .withColumn("reason", expr(reason_expr))
        .where("reason IS NOT NULL")
        .groupBy(*CURVE_KEYS, "reason")
        .agg(
            expr("min(month_index) AS first_month_index"),
            expr("min(first_month) AS first_month"),
            total("user_months"),
            total("gbp_revenue"),
        )
    )


def count_nulls(df: DataFrame) -> DataFrame:
    """Count null or NaN values per column in a single pass."""
    null_count_exprs = (
        f"'{name}', count_if(`{name}` IS NULL{f' OR isnan(`{name}`)' if dtype == 'double' else ''})"
        for name, dtype in df.dtypes
    )
    return (
        df.selectExpr(
            "count(*) AS row_count", f"map({', '.join(null_count_exprs)}) AS nulls"
        )
        .selectExpr("row_count", "explode(nulls) AS (column_name, null_count)")
        .selectExpr(
            "column_name",
            "row_count",
            "null_count",
            "try_divide(null_count, row_count) AS null_share",
        )
    )


def profile_labels(
    df: DataFrame, time_column: str, label_columns: Sequence[str]
) -> DataFrame:
    """Return the row count and latest `time_column` value for each distinct value of the label columns."""
    latest_column = f"latest_{time_column}"
    return (
        aggregate_by_wide_keys(
            df,
            label_columns,
            expr("count(*) AS row_count"),
            F.max(time_column).alias(latest_column),
        )
        .unpivot(
            ["row_count", latest_column],
            list(label_columns),
            "column_name",
            "label_value",
        )
        .groupBy("column_name", "label_value")
        .agg(total("row_count"), F.max(latest_column).alias(latest_column))
    )


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], count_column: str, measure: str
) -> DataFrame:
    """Return duplicate keys with their row count as `count_column` and the sum of `measure`."""
    return (
        df.groupBy(*keys)
        .agg(count("*").alias(count_column), total(measure))
        .where(col(count_column) > 1)
    )


def measure_duplicates(ledger: DataFrame) -> DataFrame:
    """Summarise duplicate completed rows per month and currency, ignoring load time and payment time of day."""
    postings = (
        ledger.where(IS_SETTLED)
        .drop("loaded_at")
        .withColumn("paid_at", expr("date(paid_at)"))
    )
    return (
        aggregate_high_cardinality(
            postings, postings.columns, expr("count(*) AS copies")
        )
        .groupBy(trunc_month("paid_at").alias("paid_month"), "currency")
        .agg(
            total("copies", "ledger_rows"),
            total("copies - 1", "surplus_rows"),
            sum_money("(copies - 1) * local_price", "surplus_amount"),
            expr("max(copies) AS most_copies"),
        )
    )


def bridge_to_flash(ledger: DataFrame, cadences: Mapping[str, int]) -> DataFrame:
    """Total ledger rows and amounts per currency and outcome: amortised in the flash report, or why excluded."""
    required_keys = [
        key
        for key in ("user_id", *BILLING_KEYS, "start_date", "year_month")
        if key in ledger.columns
    ]
    outcome_expr = f"""
        CASE WHEN ({IS_COMPLETED}) IS NOT TRUE THEN 'not_completed'
             WHEN paid_at IS NULL THEN 'no_date'
             WHEN {" OR ".join(f"{key} IS NULL" for key in required_keys)} THEN 'null_key'
             WHEN {HAS_CADENCE} THEN 'amortised'
             ELSE 'unmapped_cadence' END AS outcome"""
    return (
        with_relevant_cadence(classify_tenure(ledger), cadences)
        .groupBy("currency", expr(outcome_expr))
        .agg(expr("count(*) AS ledger_rows"), sum_money("local_price", "local_amount"))
    )


def audit_subscriptions(ledger: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Find subscriptions that are inconsistent between the ledger and a snapshot, with one row per finding.

    The inputs are unioned and aggregated rather than joined, so a subscription with very many rows is
    partially aggregated before the shuffle.
    """
    subscription_keys = ("subscription_id", "user_id", "term_id")
    ledger_rows = ledger.where(
        f"{IS_COMPLETED} AND subscription_id IS NOT NULL"
    ).selectExpr(
        *subscription_keys, "1 AS ledger_rows", "0 AS snapshot_rows", "false AS is_app"
    )
    snapshot_rows = snapshot.selectExpr(
        *subscription_keys, "0", "1", f"package_type <=> '{APP_PACKAGE}'"
    )
    aggregations = (
        total("ledger_rows"),
        total("snapshot_rows"),
        expr("any(is_app) AS is_app"),
    )
    is_unmatched = (
        "ledger_rows > 0 AND (snapshot_rows = 0 OR user_id IS NULL OR term_id IS NULL)"
    )
    findings_expr = """
        stack(4,
              'no_subscription', snapshot_rows = 0,
              'no_payment', ledger_rows = 0 AND NOT is_app,
              'key_mismatch', snapshot_rows > 0 AND has_unmatched,
              'repeated_snapshot_row', snapshot_rows > 1) AS (finding, applies)"""
    return (
        ledger_rows.union(snapshot_rows)
        .groupBy(*subscription_keys)
        .agg(*aggregations)
        .groupBy("subscription_id")
        .agg(*aggregations, expr(f"any({is_unmatched}) AS has_unmatched"))
        .selectExpr("*", findings_expr)
        .where("applies")
        .select("subscription_id", "finding", "ledger_rows", "snapshot_rows")
    )


def measure_restatements(ledger: DataFrame) -> DataFrame:
    """Split each month's cash into the amount loaded by month close and the late-arriving amount.

    A month closes at the end of the first day of the following month.
    """
    return (
        ledger.where(f"{IS_COMPLETED} AND year_month IS NOT NULL")
        .withColumn("year_month", trunc_month("year_month"))
        .withColumn("is_late", expr("date(loaded_at) > add_months(year_month, 1)"))
        .groupBy("year_month", "currency")
        .agg(
            sum_money("if(is_late, 0, local_price)", "closed_amount"),
            sum_money("if(is_late, local_price, 0)", "late_amount"),
            sum_money("local_price", "final_amount"),
            expr("count_if(is_late) AS late_rows"),
            expr("max(loaded_at) AS last_loaded_at"),
        )
    )
