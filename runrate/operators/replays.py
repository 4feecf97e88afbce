"""Reconstruct point-in-time bills for multiple past run dates in a single pass over the ledger.

The run dates split time into periods: period k holds the data known on run date k, and a final period holds the full
ledger. Each user's bill is netted for every period in which its rows were loaded, so a late-arriving row closes one
version of the bill and opens the next. The bills as of a run date are the versions whose validity range includes it.
"""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    expr,
    get,
    greatest,
    lead,
    lit,
    xxhash64,
)

from runrate.functions.calendar import (
    date_array,
    count_dates_before,
    trunc_month,
    months_apart,
    add_months_start,
)
from runrate.functions.numbers import AMOUNT_TYPE, total
from runrate.keys import BILLING_KEYS, MONTH_END_KEYS
from runrate.operators import billing
from runrate.operators.grouping import aggregate_by_wide_keys, in_small_tasks
from runrate.operators.quality import combine_totals, reconcile_bills
from runrate.operators.series import explode_range

_BILL_KEYS = ("user_id", *MONTH_END_KEYS, "year_month")
_VALIDITY_COLUMNS = ("known_from", "known_until")
_LABEL_COLUMNS = tuple(key for key in MONTH_END_KEYS if key != "month_index")
# This sort order co-locates bills that are aggregated together and lets a skewed segment be split by user.
_BILL_SORT_KEYS = ("labels_hash", "month_index", "year_month", "user_id")
# Fields that netting needs in addition to the bill keys: two hashes, the period and three measures.
_NETTING_FIELDS = 6


def build_bill_versions(
    ledger: DataFrame,
    days: Sequence[date],
    cadences: Mapping[str, int],
    lookback_months: int | None = None,
) -> DataFrame:
    """Build versioned `summarise_ledger` rows, each valid for the periods [`known_from`, `known_until`).

    `days` must be sorted, and `month_index` is the age on the first day. With `lookback_months`, each day also
    excludes rows paid before its lookback window; the final period always includes every row.
    """
    final_period = len(days)
    transactions = billing.get_completed_transactions(ledger, days[0]).withColumn(
        "loaded", count_dates_before("date(loaded_at)", days)
    )
    deltas = transactions.selectExpr("*", "loaded AS known_from", "1 AS sign")
    if lookback_months is not None:
        lookback_cutoffs = [
            add_months_start(day, -lookback_months) - timedelta(days=1) for day in days
        ]
        deltas = transactions.withColumn(
            "dropped",
            greatest("loaded", count_dates_before("date(paid_at)", lookback_cutoffs)),
        ).selectExpr(
            "*",
            f"stack(3, loaded, 1, dropped, -1, {final_period}, 1) AS (known_from, sign)",
        )
    # Range partitioning gives each task a few complete segments, so it outputs their counts instead of nearly every
    # bill. The rows shuffled to a task also share the same labels, so they compress well.
    versions = in_small_tasks(
        deltas.withColumns(
            {"labels_hash": xxhash64(*_LABEL_COLUMNS), "paid": expr("date(paid_at)")}
        ),
        _BILL_KEYS,
        lambda df: _compute_net_versions(df, final_period),
        deal=lambda df, num_partitions: df.repartitionByRange(
            num_partitions, *_BILL_SORT_KEYS
        ),
        extra_fields=_NETTING_FIELDS,
    )
    measures = expr("count(user_id) AS user_count"), expr("max(paid) AS last_paid")
    counts = aggregate_by_wide_keys(
        versions,
        (*MONTH_END_KEYS, "summed_local_price", "year_month", *_VALIDITY_COLUMNS),
        *measures,
    )
    return billing.with_relevant_cadence(counts, cadences)


def get_days_elapsed(versions: DataFrame, days: Sequence[date]) -> Column:
    """Return the day of month of the latest payment known on each `replay_paying_base` row's run date."""
    last_paid_by_period = dict(
        versions.groupBy("known_from").agg(F.max("last_paid")).collect()
    )
    running_max_dates = accumulate(
        (last_paid_by_period.get(period, date.min) for period in range(len(days))), max
    )
    return F.day(date_array(running_max_dates)[col("period")])


def replay_paying_base(versions: DataFrame, days: Sequence[date]) -> DataFrame:
    """Compute the paying base in each `run_date`'s month, both as of that date and from the full ledger (`is_outcome`).

    Bills that expired before the first run date only mark their series as started, so they are merged before bills
    are replicated per run date. This keeps the number of copies independent of the length of a series' history.
    """
    num_days = len(days)
    cadence_column = "relevant_cadence_months"
    last_expired_month = add_months(
        lit(add_months_start(days[0], 0)), -col(cadence_column)
    )
    bills = billing.filter_billable(versions, MONTH_END_KEYS).where(billing.HAS_CADENCE)
    merged = aggregate_by_wide_keys(
        bills.withColumn("year_month", greatest("year_month", last_expired_month)),
        (
            *MONTH_END_KEYS,
            "summed_local_price",
            cadence_column,
            "year_month",
            *_VALIDITY_COLUMNS,
        ),
        total("user_count"),
    )
    # Emit a bill's final version once more per run date, as the actual outcome for that date.
    view_indices = explode_range(
        "known_from", f"if(known_until > {num_days}, {2 * num_days}, known_until) - 1"
    )
    # Repartition by series before exploding to run dates, so the copies are aggregated without a shuffle.
    # Each task then holds both the partial and final aggregates, so use twice the usual number of partitions.
    num_partitions = 2 * int(
        versions.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    replayed = (
        merged.withColumnRenamed("month_index", "first_index")
        .repartition(
            num_partitions, *_LABEL_COLUMNS, "first_index", "summed_local_price"
        )
        .withColumn("view", view_indices)
        .selectExpr(
            "*", f"view % {num_days} AS period", f"view >= {num_days} AS is_outcome"
        )
        .withColumn("run_date", date_array(days)[col("period")])
        .withColumn(
            "month_index", col("first_index") + months_apart(days[0], "run_date")
        )
    )
    keys = ("period", "run_date", "is_outcome", "first_index", *MONTH_END_KEYS)
    return billing.build_paying_user_base_for_month(
        replayed, trunc_month("run_date"), keys
    ).drop("first_index")


def reconcile_replays(versions: DataFrame, days: Sequence[date]) -> DataFrame:
    """Reconcile all-time billed cash with amortised revenue as of each `run_date` (null for the full ledger)."""
    totals = reconcile_bills(
        billing.filter_billable(versions, BILLING_KEYS), _VALIDITY_COLUMNS
    )
    period_totals = totals.withColumn(
        "period", explode_range("known_from", "known_until - 1")
    )
    return combine_totals(
        period_totals.withColumn("run_date", get(date_array(days), "period")),
        ["run_date"],
    )


def _compute_net_versions(deltas: DataFrame, final_period: int) -> DataFrame:
    """Compute the running net amount of each user's bill after every period that added or removed rows."""
    measures = (
        total("sign * local_price", "cash"),
        total("sign"),
        expr("max(paid) AS paid"),
    )
    bill_keys = ("labels_hash", *_BILL_KEYS)
    period_deltas = aggregate_by_wide_keys(
        deltas, (*bill_keys, "known_from"), *measures, dealt_by=_BILL_SORT_KEYS
    )
    # Put a hash first so the sort can distinguish bills without comparing their long labels.
    bill_window = Window.partitionBy(xxhash64(*_BILL_SORT_KEYS), *bill_keys).orderBy(
        "known_from"
    )
    return period_deltas.withColumns(
        {
            "summed_local_price": F.sum("cash").over(bill_window).cast(AMOUNT_TYPE),
            "ledger_rows": F.sum("sign").over(bill_window),
            "known_until": lead("known_from", 1, final_period + 1).over(bill_window),
        }
    ).where("ledger_rows > 0")
