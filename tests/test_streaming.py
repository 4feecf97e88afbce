import os
import shutil
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from runrate import DEFAULT_CONFIG
from runrate.crosscheck import render_reference_sql
from runrate.operators import history
from runrate.operators.joins import MAX_BROADCAST_ROWS_CONF
from runrate.plans.loading import upserts
from runrate.sources import Sources
from runrate.sources.schemas import SUBSCRIPTION_SNAPSHOTS, TRANSACTION_LOG
from runrate.streaming import jobs
from runrate.streaming.ledger import (
    AmortisedRevenue,
    CleanLedger,
    DailyCash,
    RefundMatching,
)
from runrate.streaming.subscriptions import RenewalTracker, StatusChanges
from tests.building import (
    make_arrow_table,
    append_file,
    make_payment,
    make_subscription,
    values,
    write_tables,
)
from tests.comparing import assert_tables_equal, query
from tests.stopping import Stopped, stop_before_publishing

STREAMS = {
    "stream_clean_ledger": CleanLedger,
    "stream_daily_cash": DailyCash,
    "stream_amortised_revenue": AmortisedRevenue,
    "stream_refund_matching": RefundMatching,
    "stream_renewal_tracker": RenewalTracker,
    "stream_status_changes": StatusChanges,
}
FACT_FILES = {
    "transaction_log.parquet": "loaded_at",
    "subscription_snapshots.parquet": "run_date",
}


@pytest.mark.parametrize("name", STREAMS)
def test_result_is_unaffected_by_arrival_order_or_batch_replay(
    spark, awkward, tmp_path, name
):
    class CrashingStream(STREAMS[name]):
        """Stream that fails after applying a batch but before Spark commits it, forcing a replay on restart."""

        def apply(self, batch_df, batch_id):
            super().apply(batch_df, batch_id)
            raise Stopped("stopped by the test")

    # Ledger rows are stored in random order. Snapshots arrive oldest first, but one run date is split across batches.
    sources = Sources(spark, awkward)
    rows = pq.read_table(f"{awkward}/{CrashingStream.source}.parquet")
    rows = rows.sort_by("run_date") if "run_date" in rows.column_names else rows
    landing_dir = tmp_path / "landing"
    midpoint = len(rows) // 2

    STREAMS[name](sources, tmp_path).catch_up(append_file(landing_dir, rows[:midpoint]))
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        CrashingStream(sources, tmp_path).catch_up(
            append_file(landing_dir, rows[midpoint:])
        )
    restarted_stream = STREAMS[name](sources, tmp_path)
    restarted_stream.catch_up(str(landing_dir))
    assert_tables_equal(
        restarted_stream.result.read().drop("month"),
        query(awkward, render_reference_sql(name)),
    )


@pytest.mark.parametrize(
    "job",
    [
        jobs.stream_status_changes,
        jobs.stream_renewal_tracker,
        jobs.stream_refund_matching,
    ],
)
def test_job_resumes_after_crash_between_table_commits_in_one_batch(
    spark, awkward, tmp_path, job
):
    with stop_before_publishing(after=3), pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        job(spark, awkward, tmp_path)
    assert_tables_equal(
        job(spark, awkward, tmp_path),
        query(awkward, render_reference_sql(job.__name__)),
    )
    started_batches, committed_batches = (
        {path.name for path in (tmp_path / "checkpoint" / log).glob("[0-9]")}
        for log in ("offsets", "commits")
    )
    assert started_batches == committed_batches
    assert (
        len(committed_batches)
        == len(list((tmp_path / "parts-0").glob("*.parquet")))
        >= 3
    )


@pytest.mark.parametrize(
    "job",
    [
        *(getattr(jobs, name) for name in STREAMS),
        upserts.upsert_user_billing,
        upserts.upsert_subscription_state,
    ],
)
def test_late_file_is_ingested_regardless_of_row_age_without_copying_input(
    spark, awkward, tmp_path, job
):
    data_dir = shutil.copytree(awkward, tmp_path / "in", ignore=lambda *_: FACT_FILES)
    output_dir = tmp_path / "out"
    late_rows = {}
    for name, sort_col in FACT_FILES.items():
        # Every third row arrives late, covering older loads, the latest load time, and part of every run date.
        rows = pq.read_table(f"{awkward}/{name}").sort_by([(sort_col, "descending")])
        append_file(
            data_dir / name, rows.filter([n % 3 != 1 for n in range(len(rows))])
        )
        late_rows[name] = rows.filter([n % 3 == 1 for n in range(len(rows))])
    job(spark, data_dir, output_dir)
    for name, rows in late_rows.items():
        os.utime(f"{append_file(data_dir / name, rows)}/1.parquet", (1e9, 1e9))
    assert_tables_equal(
        job(spark, data_dir, output_dir),
        query(awkward, render_reference_sql(job.__name__)),
    )
    assert not [*output_dir.glob("parts-*"), *output_dir.glob("checkpoint-*")]


def test_files_with_same_load_time_are_each_processed_exactly_once(spark, tmp_path):
    ledger_dir = tmp_path / "in" / "transaction_log.parquet"
    for amounts, expected_revenue in (([12], 1), ([24], 3), ([], 3)):
        for amount in amounts:
            append_file(
                ledger_dir,
                make_arrow_table(TRANSACTION_LOG, [make_payment("2025-01-05", amount)]),
            )
        revenue_df = jobs.stream_amortised_revenue(
            spark, tmp_path / "in", tmp_path / "out"
        )
        assert (
            values(revenue_df, "earned_revenue", "revenue_month")
            == [expected_revenue] * 12
        )
    assert len(list((tmp_path / "out" / "checkpoint" / "commits").glob("[0-9]"))) == 2


def test_late_snapshot_corrects_later_changes_and_same_day_rows_do_not_rewrite_summary(
    spark, empty, tmp_path
):
    def ingest_snapshot(subscription_id, day, status):
        rows = make_arrow_table(
            SUBSCRIPTION_SNAPSHOTS,
            [
                make_subscription(
                    subscription_id, run_date=f"2025-10-0{day}", status=status
                )
            ],
        )
        stream.catch_up(append_file(tmp_path / "landing", rows))

    stream = StatusChanges(Sources(spark, empty), tmp_path)
    for day, status in ((1, "active"), (3, "expired"), (2, "expired")):
        ingest_snapshot(1, day, status)
    summary_paths = stream.summary.paths()
    ingest_snapshot(2, 3, "active")
    assert stream.summary.paths() == summary_paths
    assert sorted(stream.result.read().collect()) == [
        (1, date(2025, 10, 1), None, "active", None),
        (1, date(2025, 10, 2), "active", "expired", date(2025, 10, 1)),
        (2, date(2025, 10, 3), None, "active", None),
    ]


@pytest.mark.parametrize("broadcast_rows", [0, 10_000])
def test_task_count_scales_with_history_size(
    spark, empty, tmp_path, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(history, "OBSERVATIONS_PER_TASK", 40, raising=False)
    session = spark.newSession()
    landing_dir = tmp_path / "subscription_snapshots.parquet"
    session.conf.set(MAX_BROADCAST_ROWS_CONF, broadcast_rows)
    stream = StatusChanges(Sources(session, empty), tmp_path / "out")
    statuses = ("active", "expired", None)
    for day, subscription_ids in (
        (1, range(600)),
        (3, range(300)),
        (3, [*range(200, 500), *[7] * 50]),
        (2, range(0, 600, 7)),
    ):
        rows = [
            make_subscription(
                n, run_date=f"2025-10-0{day}", status=statuses[n // day % 3]
            )
            for n in subscription_ids
        ]
        is_new_day = date(2025, 10, day) not in stream.result.partitions()
        stream.catch_up(
            append_file(landing_dir, make_arrow_table(SUBSCRIPTION_SNAPSHOTS, rows))
        )
        # A new date partition has no existing changes to copy, so each file holds the rows computed by one task.
        if is_new_day:
            files = stream.result.read([date(2025, 10, day)]).inputFiles()
            assert max(pq.read_metadata(file).num_rows for file in files) <= 60
    assert_tables_equal(
        stream.result.read(),
        query(tmp_path, render_reference_sql("stream_status_changes")),
    )


def test_rewritten_source_file_triggers_rebuild(spark, tmp_path):
    first_payment = make_payment("2025-01-05", 10)
    late_payment = make_payment("2025-01-05", 5, loaded_at="2025-01-05 00:00:00.000001")
    for ledger, expected_amounts in (
        ([], []),
        ([first_payment], [10]),
        ([first_payment, late_payment], [15]),
        ([first_payment, late_payment], [15]),
    ):
        daily_cash_df = jobs.stream_daily_cash(
            spark,
            write_tables(tmp_path / "in", transaction_log=ledger),
            tmp_path / "out",
        )
        assert values(daily_cash_df, "payment_amount", "paid_date") == expected_amounts
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_stream_rejects_restart_with_different_config(spark, empty, tmp_path):
    sources = Sources(spark, empty)
    landing_dir = append_file(
        tmp_path / "landing", make_arrow_table(TRANSACTION_LOG, [])
    )
    CleanLedger(sources, tmp_path).catch_up(landing_dir)
    with pytest.raises(ValueError, match="other settings"):
        CleanLedger(
            sources, tmp_path, DEFAULT_CONFIG.rolled_to(date(2026, 1, 5))
        ).catch_up(landing_dir)


def test_stream_reads_snapshots_partitioned_by_run_date(spark, empty, tmp_path):
    stream = StatusChanges(Sources(spark, empty), tmp_path / "out")
    snapshots_dir = tmp_path / "snapshots"
    for run_date, status in (("2025-10-16", "Active"), ("2025-10-17", "cancelled ")):
        rows = make_arrow_table(
            SUBSCRIPTION_SNAPSHOTS, [make_subscription(1, status=status)]
        ).drop_columns("run_date")
        append_file(snapshots_dir / f"run_date={run_date}", rows)
        stream.catch_up(snapshots_dir)
    assert sorted(stream.result.read().collect()) == [
        (1, date(2025, 10, 16), None, "active", None),
        (1, date(2025, 10, 17), "active", "cancelled", date(2025, 10, 16)),
    ]


def test_late_arriving_payment_updates_refund_match(spark, empty, tmp_path):
    stream = RefundMatching(Sources(spark, empty), tmp_path)
    arrivals = [
        (make_payment("2025-03-01 12:00", -99), None),
        (make_payment("2025-02-01 12:00"), datetime(2025, 2, 1, 12)),
        (make_payment("2025-03-01 12:01"), datetime(2025, 2, 1, 12)),
    ]
    for row, expected_payment_at in arrivals:
        stream.catch_up(
            append_file(tmp_path / "landing", make_arrow_table(TRANSACTION_LOG, [row]))
        )
        assert [pair.payment_at for pair in stream.result.read().collect()] == [
            expected_payment_at
        ]


def test_running_stream_recomputes_month_to_date_after_late_row(spark, empty, tmp_path):
    stream = DailyCash(Sources(spark, empty), tmp_path)
    for row in (
        make_payment("2020-01-20", 10),
        make_payment("2025-10-01", 7),
        make_payment("2020-01-05", -1),
    ):
        landing_dir = append_file(
            tmp_path / "landing", make_arrow_table(TRANSACTION_LOG, [row])
        )
    streaming_query = stream.start(
        landing_dir, every="100 milliseconds", max_batch_bytes=1
    )
    try:
        streaming_query.processAllAvailable()
    finally:
        streaming_query.stop()
    assert [
        progress.numInputRows
        for progress in streaming_query.recentProgress
        if progress.numInputRows
    ] == [1, 1, 1]
    assert values(stream.result.read(), "month_to_date", "paid_date") == [-1, 9, 7]
