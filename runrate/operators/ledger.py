"""Validate, clean and net the payment ledger."""

from collections.abc import Callable, Collection
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lower, when

from runrate.functions.calendar import start_of_day, trunc_month
from runrate.functions.numbers import AMOUNT_TYPE
from runrate.operators.grouping import aggregate_by_wide_keys, in_small_tasks
from runrate.operators.series import explode_range

IS_COMPLETED = "transaction_status = 'completed'"
IS_SETTLED = f"{IS_COMPLETED} AND paid_at IS NOT NULL"

# Together with the transaction date, these columns form the deduplication key.
TRANSACTION_COLUMNS = (
    "user_id",
    "tax_type",
    "transaction_status",
    "term_name",
    "term_id",
    "subscription_id",
    "local_price",
    "term_price_value",
    "trial_price_value",
    "expires",
    "tax",
    "tax_base",
    "tax_rate",
    "tax_country",
    "term_cadence",
    "geo",
    "package_type",
    "customer_type",
    "term_price",
    "trial_duration",
)

# Matches app-store terms in a lower-cased term name. The spaces are significant.
APP_TERM_PATTERN = "app | google | apple"

_SUBSCRIPTION_KEYS = ("user_id", "term_id", "subscription_id")
_SUBSCRIPTION_DATES = (
    "start_date",
    "subscription_trial_end_date",
    "user_access_expiration_date",
)
_PAYMENT_LABELS = (
    "trial_price_value",
    "term_price_value",
    "term_cadence",
    "geo",
    "package_type",
    "customer_type",
)
_PAYMENT_KEYS = (
    "transaction_date",
    *_SUBSCRIPTION_KEYS,
    *_PAYMENT_LABELS,
    "transaction_month",
)


def with_verdict(
    ledger: DataFrame, run_date: date, currencies: Collection[str]
) -> DataFrame:
    """Add `verdict`: the first validation check a row fails (date, amount, currency, sign), or 'accepted'."""
    verdict = (
        when(isnull("paid_at"), "no_date")
        .when(
            col("paid_at") >= start_of_day(run_date + timedelta(days=1)), "future_date"
        )
        .when(isnull("local_price"), "no_amount")
        .when(isnull("currency") | ~col("currency").isin(*currencies), "bad_currency")
        .when(
            expr("if(tax_type = 'refund', local_price > 0, local_price < 0)"),
            "bad_sign",
        )
        .otherwise("accepted")
    )
    return ledger.withColumn("verdict", verdict)


def get_transactions_as_of(ledger: DataFrame, run_date: date) -> DataFrame:
    """Return non-test transactions up to the start of the run date, at date granularity and keeping duplicates."""
    filtered = ledger.where(
        expr("customer_type != 'Test'") & (col("paid_at") <= start_of_day(run_date))
    )
    return filtered.selectExpr(
        "date(paid_at) AS transaction_date",
        "trunc(paid_at, 'month') AS yearmonth",
        *TRANSACTION_COLUMNS,
    )


def dedupe_transactions(ledger: DataFrame, run_date: date) -> DataFrame:
    """Deduplicate transactions as of the run date, ignoring the time of day they were posted."""
    transactions = get_transactions_as_of(ledger, run_date)
    return aggregate_by_wide_keys(
        transactions, transactions.columns, dealt_by=_SUBSCRIPTION_KEYS
    )


def compute_net_payments(transactions: DataFrame) -> DataFrame:
    """Sum payments net of refunds per subscription and day, as `monthly_amount_paid`."""
    with_month = transactions.withColumn(
        "transaction_month", trunc_month("transaction_date")
    )
    net_amount = F.sum("local_price").cast(AMOUNT_TYPE).alias("monthly_amount_paid")
    return aggregate_by_wide_keys(
        with_month, _PAYMENT_KEYS, net_amount, dealt_by=_SUBSCRIPTION_KEYS
    )


def apply_per_subscription(
    ledger: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a `transform` that processes each subscription independently, shuffling a large ledger only once.

    Deduplication, netting and the join to subscription dates all run in the same task, so partitions are sized to
    hold each row as a transaction, as a payment and in the join's sort. Subscriptions with very many rows are
    aggregated in separate steps instead.
    """
    # Spark shuffles the side of a join that has fewer partitions, which must not be the ledger.
    min_partitions = int(ledger.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return in_small_tasks(
        ledger,
        _SUBSCRIPTION_KEYS,
        transform,
        deal=lambda df, num_partitions: df.repartition(
            max(num_partitions, min_partitions), *_SUBSCRIPTION_KEYS
        ),
        extra_fields=len(TRANSACTION_COLUMNS) + 2 * len(_PAYMENT_KEYS),
    )


def exclude_app_terms(
    subscriptions: DataFrame, pattern: str = APP_TERM_PATTERN
) -> DataFrame:
    """Drop subscriptions whose term name is null or matches the app-store pattern."""
    return subscriptions.where(~lower("term_name").rlike(pattern))


def get_subscription_dates(subscriptions: DataFrame) -> DataFrame:
    """Return one row of dates per subscription, with its snapshot row count as `copies`."""
    return subscriptions.groupBy(*_SUBSCRIPTION_KEYS).agg(
        *(F.max(name).alias(name) for name in _SUBSCRIPTION_DATES),
        expr("count(*) AS copies"),
    )


def enrich_payments(payments: DataFrame, subscription_dates: DataFrame) -> DataFrame:
    """Join the output of `get_subscription_dates` and add the `tenure` at the time of each payment.

    A payment counts once per snapshot row of its subscription, or once if there are none. The result keeps one
    row per payment and stores that count in `copies`.
    """
    return payments.join(
        subscription_dates, list(_SUBSCRIPTION_KEYS), "left"
    ).selectExpr(
        *payments.columns,
        *_SUBSCRIPTION_DATES,
        "if(transaction_date < subscription_trial_end_date, 'trialist', 'non_trialist') AS tenure",
        "coalesce(copies, 1) AS copies",
    )


def add_copy_counts(payments: DataFrame, subscription_dates: DataFrame) -> DataFrame:
    """Add just the `copies` column of `enrich_payments`, joining only subscriptions with duplicate rows."""
    duplicates = subscription_dates.where("copies > 1").select(
        *_SUBSCRIPTION_KEYS, "copies"
    )
    return payments.join(duplicates, list(_SUBSCRIPTION_KEYS), "left").fillna(
        {"copies": 1}
    )


def explode_copies(df: DataFrame, most_copies: int, block: int = 1000) -> DataFrame:
    """Replicate each row `copies` times in blocks, repartitioning to avoid skew if `most_copies` exceeds `block`."""
    blocks = df.selectExpr("*", f"explode(sequence(0, copies - 1, {block})) AS _done")
    if most_copies > block:
        blocks = blocks.repartition(
            int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        )
    exploded = blocks.withColumn(
        "_copy", explode_range("1", f"least(copies - _done, {block})")
    )
    return exploded.drop("copies", "_done", "_copy")
