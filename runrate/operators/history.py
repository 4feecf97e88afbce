"""Track subscription changes across snapshots.

Duplicates are removed map-side before the shuffle, so each subscription has at most one row per run date.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, expr, lag, max_by, struct

_GRACE_START = "subscription_grace_period_start_date"
_TRACKED_COLUMNS = (
    "status",
    "geo",
    "term_id",
    "user_access_expiration_date",
    _GRACE_START,
)
_STATE_COLUMNS = (
    "user_id",
    "term_id",
    "status",
    "geo",
    "user_access_expiration_date",
    _GRACE_START,
    "is_blacklisted",
)

OBSERVATIONS_PER_TASK = 500_000


def build_scd2_history(snapshots: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each subscription.

    Each version covers consecutive run dates on which the subscription was present and unchanged.
    `valid_to` is exclusive, and null for the current version.
    """
    run_dates = (
        snapshots.select("run_date")
        .distinct()
        .selectExpr("sort_array(collect_list(run_date)) AS days")
        .selectExpr("days", "posexplode(days) AS (position, run_date)")
        .selectExpr("run_date", "get(days, position + 1) AS next_run_date")
    )
    subscription_window = Window.partitionBy("subscription_id").orderBy("run_date")
    expected_row = lag(
        struct(expr("next_run_date AS run_date"), *_TRACKED_COLUMNS)
    ).over(subscription_window)
    return (
        snapshots.withColumn("status", expr("lower(trim(status))"))
        .select("subscription_id", "run_date", *_TRACKED_COLUMNS)
        .distinct()
        # Safe to broadcast: there is at most one run date per calendar day.
        .join(broadcast(run_dates), "run_date")
        .withColumn(
            "is_new", ~expected_row.eqNullSafe(struct("run_date", *_TRACKED_COLUMNS))
        )
        .withColumn(
            "version_no", count_if("is_new").over(subscription_window).cast("int")
        )
        .groupBy("subscription_id", "version_no", *_TRACKED_COLUMNS)
        .agg(
            expr("min(run_date) AS valid_from"),
            expr("max_by(next_run_date, run_date) AS valid_to"),
        )
        .select(
            "subscription_id", "version_no", "valid_from", "valid_to", *_TRACKED_COLUMNS
        )
    )


def count_first_seen(snapshots: DataFrame) -> DataFrame:
    """Count distinct `subscriptions` per run date, and those appearing for the first time as `first_seen_count`."""
    return (
        snapshots.dropna(subset=["subscription_id"])
        .select("subscription_id", "run_date")
        .distinct()
        .withColumn(
            "first_seen", F.min("run_date").over(Window.partitionBy("subscription_id"))
        )
        .groupBy("run_date")
        .agg(
            expr("count(*) AS subscriptions"),
            expr("count_if(run_date = first_seen) AS first_seen_count"),
        )
    )


def snapshot_to_state(snapshot: DataFrame) -> DataFrame:
    """Convert a snapshot to the state table schema, using the run date as both `first_seen` and `last_seen`."""
    return snapshot.selectExpr(
        "subscription_id",
        *_STATE_COLUMNS,
        "run_date AS first_seen",
        "run_date AS last_seen",
    )


def merge_states(states: DataFrame) -> DataFrame:
    """Return one row per subscription with its latest values, regardless of input order or duplicates."""
    return (
        states.groupBy("subscription_id")
        .agg(
            max_by(struct(*_STATE_COLUMNS), "last_seen").alias("latest"),
            expr("min(first_seen) AS first_seen"),
            expr("max(last_seen) AS last_seen"),
        )
        .select("subscription_id", "latest.*", "first_seen", "last_seen")
    )


def derive_observed_states(snapshots: DataFrame) -> DataFrame:
    """Derive each row's `state`: its normalised status, 'grace' while a failed renewal is retried, or 'unknown'."""
    state_expr = f"""
        CASE WHEN {_GRACE_START} IS NOT NULL AND lower(trim(status)) = 'active' THEN 'grace'
             ELSE coalesce(lower(trim(status)), 'unknown') END AS state"""
    return snapshots.selectExpr("subscription_id", "run_date", state_expr)


def repartition_by_subscription(observations: DataFrame) -> DataFrame:
    """Repartition by subscription, scaling the number of partitions with the row count.

    Observations compress to a few bytes each, so Spark's size-based partitioning would leave each task sorting many
    millions of rows.
    """
    num_partitions = max(
        observations.sparkSession.sparkContext.defaultParallelism,
        -(-observations.count() // OBSERVATIONS_PER_TASK),
    )
    return observations.repartition(num_partitions, "subscription_id")


def detect_state_changes(observations: DataFrame) -> DataFrame:
    """Return each subscription's first observation and every subsequent state change."""
    subscription_window = Window.partitionBy("subscription_id").orderBy(
        "run_date", "state"
    )
    transitions = observations.distinct().select(
        "subscription_id",
        "run_date",
        lag("state").over(subscription_window).alias("old_state"),
        col("state").alias("new_state"),
        lag("run_date").over(subscription_window).alias("previous_run_date"),
    )
    return transitions.where("new_state IS DISTINCT FROM old_state")


def get_latest_states(observations: DataFrame) -> DataFrame:
    """Return the latest observation for each subscription."""
    latest = observations.groupBy("subscription_id").agg(
        expr("max(struct(run_date, state)) AS latest")
    )
    return latest.select("subscription_id", "latest.*")
