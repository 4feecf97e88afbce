"""Test that large ledger aggregations bound the rows per task, even with few shuffle partitions."""

import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, spark_partition_id

from runrate.cli import discover_jobs
from runrate.operators.grouping import (
    KEY_HASH,
    aggregate_high_cardinality,
    in_small_tasks,
)
from tests.building import make_payment, make_subscription, write_tables
from tests.comparing import assert_tables_equal

ROWS_PER_TASK = 8
SPREAD_ROWS, HOT_ROWS = 160, 40
LEDGER_JOBS = [
    "month_end_backtest",
    "net_user_billing",
    "top_refund_amounts",
    "deferred_revenue",
    "monthly_reconciliation",
    "ledger_duplicates",
    "billed_users",
    "flash_actuals",
    "revenue_reconciliation",
    "revenue_movements",
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    """Write a ledger of payments and refunds posted twice, plus one heavily duplicated payment as a hot key."""
    rows = [
        make_payment(f"2025-0{1 + n % 9}-05", n - 10, user_id=f"U{n % 10}")
        for n in range(SPREAD_ROWS // 2)
    ] * 2
    rows += [make_payment("2025-07-05", 3, user_id="reseller")] * HOT_ROWS
    snapshots = [make_subscription(1, run_date="2025-07-17")]
    return write_tables(
        tmp_path_factory.mktemp("grouping"),
        transaction_log=rows,
        subscription_snapshots=snapshots,
    )


@pytest.fixture
def session(spark):
    """Return a session with one shuffle partition and thresholds low enough to treat the test ledger as large."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 1)
    session.conf.set("spark.runrate.maxSplitBytes", "4k")
    session.conf.set("spark.runrate.rowsPerTask", ROWS_PER_TASK)
    return session


def run_with_task_counts(session, job_name, data_dir):
    job_group_id = uuid.uuid4().hex
    sc = session.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        result = discover_jobs()[job_name](session, data_dir).toArrow()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stage_ids = [
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    return result, {
        stage.numTasks for stage in map(tracker.getStageInfo, stage_ids) if stage
    }


def expected_task_count(session, n_rows):
    return max(session.sparkContext.defaultParallelism, n_rows // ROWS_PER_TASK)


@pytest.mark.parametrize("name", LEDGER_JOBS)
def test_large_ledger_aggregation_task_count_scales_with_row_count(
    spark, session, data_dir, name
):
    result, task_counts = run_with_task_counts(session, name, data_dir)
    # The extra task is the session's single shuffle partition, which holds only the hot key.
    assert expected_task_count(session, SPREAD_ROWS) + 1 in task_counts
    assert result.num_rows
    assert_tables_equal(result, discover_jobs()[name](spark, data_dir))


def test_hot_key_is_not_shuffled_and_other_keys_are_colocated(session):
    df = session.range(0, 1000, 1, 4).selectExpr(
        "if(id % 10 = 0, id % 500, NULL) AS key"
    )
    partitioned_df = in_small_tasks(
        df,
        ["key"],
        lambda subset_df: subset_df.withColumn("task", spark_partition_id()),
    )
    key_stats = (
        partitioned_df.groupBy("key").agg(count("*"), count_distinct("task")).collect()
    )
    assert KEY_HASH not in partitioned_df.columns
    assert set(map(tuple, key_stats)) == {
        (None, 900, 4),
        *((key, 2, 1) for key in range(0, 500, 10)),
    }


@pytest.mark.parametrize("rows_per_task", [200, 1000])
def test_high_cardinality_aggregation_matches_group_by_for_nulls_nans_signed_zeros_and_hot_keys(
    session, rows_per_task
):
    session.conf.set("spark.runrate.rowsPerTask", rows_per_task)
    df = session.range(0, 3000, 1, 3).selectExpr(
        "if(id < 1500, NULL, string(id % 101)) AS label",
        "array(0D, -0D, double('NaN'), NULL)[id % 4] AS rate",
        "id",
    )
    keys = ["label", "rate"]
    agg_expr = F.sum("id").alias("total")
    assert sorted(
        map(repr, aggregate_high_cardinality(df, keys, agg_expr).collect())
    ) == sorted(map(repr, df.groupBy(*keys).agg(agg_expr).collect()))


def test_revenue_movements_user_partition_count_scales_with_ledger_size(
    session, data_dir
):
    _, task_counts = run_with_task_counts(session, "revenue_movements", data_dir)
    assert expected_task_count(session, SPREAD_ROWS + HOT_ROWS) in task_counts


@pytest.mark.parametrize(
    "name", ["top_refund_amounts", "deferred_revenue", "billed_users"]
)
def test_netting_task_count_scales_with_key_bytes_for_long_labels(
    spark, session, tmp_path, name
):
    label, n_rows = "x" * 4000, 60
    ledger = [
        make_payment("2025-01-05", n - 10, user_id=f"U{n}", term_name=label)
        for n in range(n_rows)
    ]
    data_dir = write_tables(tmp_path, transaction_log=ledger)
    session.conf.set("spark.runrate.maxSplitBytes", "1k")
    session.conf.set("spark.runrate.rowsPerTask", n_rows)
    session.conf.set("spark.runrate.keyBytesPerTask", 3 * len(label))
    result, task_counts = run_with_task_counts(session, name, data_dir)
    assert max(task_counts) >= n_rows / 3
    assert result.num_rows
    assert_tables_equal(result, discover_jobs()[name](spark, data_dir))


@pytest.mark.parametrize("name", ["flash_actuals", "revenue_reconciliation"])
def test_paying_user_base_partition_count_scales_with_ledger_size(
    session, data_dir, name
):
    _, task_counts = run_with_task_counts(session, name, data_dir)
    # Each bill produces two rows: one entering the paying user base and one leaving it.
    assert expected_task_count(session, 2 * (SPREAD_ROWS + HOT_ROWS)) in task_counts
