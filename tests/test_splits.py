"""Tests that a large ledger is read in input splits small enough for each task to aggregate or sort in memory."""

import uuid

import pytest

from runrate.cli import discover_jobs
from runrate.sources import Sources
from tests.building import make_payment, make_subscription, write_tables
from tests.comparing import assert_tables_equal, explain_plan

NUM_FILES = 20
LEDGER_JOBS = [
    "clean_transactions",
    "archive_ledger",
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
def data_dir(spark, tmp_path_factory):
    """Write a ledger spread across many files, with every payment and refund duplicated."""
    rows = [
        make_payment(f"2025-0{1 + n % 9}-05", n - 10, user_id=f"U{n % 4}")
        for n in range(60)
    ] * 2
    snapshots = [make_subscription(1, run_date="2025-07-17")]
    input_dir = tmp_path_factory.mktemp("splits")
    write_tables(input_dir, transaction_log=rows, subscription_snapshots=snapshots)
    unsplit_path = (input_dir / "transaction_log.parquet").rename(
        input_dir / "whole.parquet"
    )
    spark.read.parquet(str(unsplit_path)).repartition(NUM_FILES).write.parquet(
        str(input_dir / "transaction_log.parquet")
    )
    return str(input_dir)


@pytest.fixture
def session(spark):
    """Return a session where a plain scan reads all ledger files in one task, but any two exceed the split limit."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", 1)
    session.conf.set("spark.runrate.maxSplitBytes", "16k")
    return session


@pytest.mark.parametrize("name", LEDGER_JOBS)
def test_large_ledger_is_read_in_small_splits_with_same_result(
    spark, session, data_dir, name
):
    job = discover_jobs()[name]
    job_group = uuid.uuid4().hex
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        result = job(session, data_dir).toArrow()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stage_ids = [
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    assert NUM_FILES in [
        stage.numTasks for stage in map(tracker.getStageInfo, stage_ids) if stage
    ]
    assert result.num_rows
    assert_tables_equal(result, job(spark, data_dir))


def test_small_splits_preserve_session_config_and_predicate_pushdown(session, data_dir):
    original_conf = session.conf.getAll
    ledger_df = Sources(session, data_dir)["transaction_log"]
    assert ledger_df.sparkSession is session and session.conf.getAll == original_conf
    assert ledger_df.rdd.getNumPartitions() == NUM_FILES
    assert (
        session.read.parquet(
            f"{data_dir}/transaction_log.parquet"
        ).rdd.getNumPartitions()
        == 1
    )
    plan = explain_plan(ledger_df.where("geo = 'UK'").select("user_id"))
    assert (
        "EqualTo(geo,UK)" in plan and "tax_country" not in plan and "Union" not in plan
    )


def test_catalog_table_is_read_in_small_splits(session, data_dir):
    table_name = f"ledger_{uuid.uuid4().hex}"
    session.catalog.createTable(table_name, f"{data_dir}/transaction_log.parquet")
    assert (
        Sources(session, {"transaction_log": table_name})[
            "transaction_log"
        ].rdd.getNumPartitions()
        == NUM_FILES
    )
