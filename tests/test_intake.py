"""Test that incremental results retain their history as source files are added, corrected and expired."""

import os
import shutil
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from runrate.crosscheck import render_reference_sql
from runrate.plans.loading import upserts
from runrate.plans.loading.archives import snapshot_file_intake
from runrate.sources import HistoryError, SchemaError, Sources, intake
from runrate.sources.archive import SnapshotArchive
from runrate.sources.files import TableFiles
from runrate.sources.intake import Intake
from runrate.sources.schemas import SUBSCRIPTION_SNAPSHOTS, TRANSACTION_LOG
from runrate.storage import ResultTable
from runrate.streaming import jobs as streams
from runrate.streaming.ledger import DailyCash
from tests.building import (
    make_arrow_table,
    collect_sorted,
    make_df,
    make_payment,
    make_subscription,
    values,
)
from tests.comparing import assert_tables_equal, query
from tests.stopping import Stopped, stop_before_publishing

INCREMENTAL_JOBS = [
    upserts.upsert_user_billing,
    upserts.upsert_subscription_state,
    streams.stream_clean_ledger,
    streams.stream_daily_cash,
    streams.stream_amortised_revenue,
    streams.stream_refund_matching,
    streams.stream_status_changes,
    streams.stream_renewal_tracker,
]
FACT_FILES = {
    "transaction_log.parquet": "loaded_at",
    "subscription_snapshots.parquet": "run_date",
}
APRIL = date(2025, 4, 17)
JULY = date(2025, 7, 17)
OCTOBER = date(2025, 10, 17)


def write_parquet(path, schema, rows):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(schema, rows), path)


def write_daily_batch(snapshots_dir, run_date, *subscription_ids, **overrides):
    rows = [
        make_subscription(subscription_id, run_date=run_date, **overrides)
        for subscription_id in subscription_ids
    ]
    write_parquet(snapshots_dir / f"{run_date}.parquet", SUBSCRIPTION_SNAPSHOTS, rows)
    return rows


def write_payments(data_dir, file_name, *amounts):
    write_parquet(
        data_dir / "transaction_log.parquet" / file_name,
        TRANSACTION_LOG,
        [make_payment("2025-01-05", amount) for amount in amounts],
    )


@pytest.fixture(scope="module")
def after_expiry(spark, awkward, tmp_path_factory):
    """Map each job to a future of (initial result files, result files after the oldest inputs expire, final result)."""

    def run_expiry_scenario(job, work_dir):
        data_dir = shutil.copytree(
            awkward, work_dir / "in", ignore=lambda *_: FACT_FILES
        )
        tables = {
            name: pq.read_table(f"{awkward}/{name}").sort_by(sort_col)
            for name, sort_col in FACT_FILES.items()
        }

        def write_slice(file_name, start_decile, end_decile):
            for name, table in tables.items():
                (data_dir / name).mkdir(exist_ok=True)
                pq.write_table(
                    table[
                        len(table) * start_decile // 10 : len(table) * end_decile // 10
                    ],
                    data_dir / name / file_name,
                )

        write_slice("oldest.parquet", 0, 6)
        write_slice("older.parquet", 6, 8)
        initial_files = sorted(job(spark, data_dir, work_dir / "out").inputFiles())
        for name in tables:
            (data_dir / name / "oldest.parquet").unlink()
        files_after_expiry = sorted(job(spark, data_dir, work_dir / "out").inputFiles())
        write_slice("new.parquet", 8, 10)
        return (
            initial_files,
            files_after_expiry,
            job(spark, data_dir, work_dir / "out").toArrow(),
        )

    with ThreadPoolExecutor(4) as pool:
        yield {
            job: pool.submit(
                run_expiry_scenario, job, tmp_path_factory.mktemp("expiry")
            )
            for job in INCREMENTAL_JOBS
        }


@pytest.mark.parametrize("job", INCREMENTAL_JOBS)
def test_result_matches_full_history_after_file_expiry_and_arrival(
    awkward, after_expiry, job
):
    initial_files, files_after_expiry, final_result = after_expiry[job].result()
    assert_tables_equal(
        final_result, query(awkward, render_reference_sql(job.__name__))
    )
    # The renewal tracker recomputes its counts on every run in case the list of due renewals has changed.
    assert initial_files == files_after_expiry or job is streams.stream_renewal_tracker


def test_detects_file_changes_by_name_size_and_mtime(spark, tmp_path):
    data_dir = tmp_path / "a b+%41é"
    for name in (
        "kept [1].parquet",
        "gone.parquet",
        "longer.parquet",
        "touched.parquet",
    ):
        write_payments(data_dir, name, 1)
    ledger_dir = data_dir / "transaction_log.parquet"
    source = TableFiles(spark, ledger_dir, TRANSACTION_LOG)
    first_load = Intake(source, None)
    assert source.read(next(first_load.loads())).count() == 4

    (ledger_dir / "gone.parquet").unlink()
    write_payments(data_dir, "longer.parquet", 1, 2)
    write_payments(data_dir, "added.parquet", 3)
    os.utime(ledger_dir / "touched.parquet", (1e9, 1e9))
    second_load = Intake(source, first_load.register())
    assert collect_sorted(second_load.states, "file", "file_state") == [
        ("added.parquet", "new"),
        ("gone.parquet", "expired"),
        ("kept [1].parquet", "unchanged"),
        ("longer.parquet", "changed"),
        ("touched.parquet", "changed"),
    ]
    third_load = Intake(source, second_load.register())
    assert (
        second_load.has_news
        and not third_load.has_news
        and third_load.count("expired") == 1
    )


def test_files_are_ingested_in_bounded_batches_and_not_listed_in_commit_records(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(intake, "MAX_ENTRIES_PER_LOAD", 2)
    original_read, batch_sizes = TableFiles.read, []
    monkeypatch.setattr(
        TableFiles,
        "read",
        lambda source, names: batch_sizes.append(len(names))
        or original_read(source, names),
    )
    for i in range(5):
        write_payments(tmp_path, f"load-{i}.parquet", 2**i)
    with stop_before_publishing(after=1), pytest.raises(Stopped):
        upserts.upsert_user_billing(spark, tmp_path, tmp_path / "out")
    assert collect_sorted(
        upserts.upsert_user_billing(spark, tmp_path, tmp_path / "out"),
        "summed_local_price",
    ) == [(31,)]
    assert batch_sizes == [2, 2, 2, 1]
    assert not any(
        "load-" in commit_file.read_text()
        for commit_file in (tmp_path / "out" / "_published").glob("*.json")
    )
    table = ResultTable(spark, tmp_path / "out")
    assert (
        table.attachment().count() == 5
        and f"{table.root}/{table.notes['attachment']}" not in table.superseded()
    )


@pytest.mark.parametrize(
    ("job", "cash"),
    [
        (upserts.upsert_user_billing, "summed_local_price"),
        (streams.stream_daily_cash, "payment_amount"),
    ],
)
def test_correction_after_expiry_requires_explicit_rebuild(
    spark, empty, tmp_path, job, cash
):
    shutil.copy(f"{empty}/fx_rates.parquet", tmp_path)
    write_payments(tmp_path, "old.parquet", 1)
    write_payments(tmp_path, "recent.parquet", 10)
    initial_files = job(spark, tmp_path, tmp_path / "out").inputFiles()
    (tmp_path / "transaction_log.parquet" / "old.parquet").unlink()
    write_payments(tmp_path, "recent.parquet", 20, 20)
    with pytest.raises(HistoryError, match="old.parquet"):
        job(spark, tmp_path, tmp_path / "out")
    result_dir = (
        tmp_path / "out" / ("result" if job is streams.stream_daily_cash else "")
    )
    assert ResultTable(spark, result_dir).read().inputFiles() == initial_files
    assert collect_sorted(
        job(spark, tmp_path, tmp_path / "out", rebuild=True), cash
    ) == [(40,)]

    (tmp_path / "transaction_log.parquet" / "recent.parquet").unlink()
    assert collect_sorted(job(spark, tmp_path, tmp_path / "out"), cash) == [(40,)]


@pytest.mark.parametrize(
    "job", [upserts.upsert_subscription_state, streams.stream_status_changes]
)
def test_archive_prevents_data_loss_on_correction_after_expiry(spark, tmp_path, job):
    snapshots_dir = tmp_path / "in" / "subscription_snapshots.parquet"
    full_history_path = tmp_path / "subscription_snapshots.parquet"
    april_rows = write_daily_batch(snapshots_dir, APRIL, 1, 2)
    write_daily_batch(snapshots_dir, JULY, 1, 9)
    job(spark, tmp_path / "in", tmp_path / "out", archive_dir=tmp_path / "archive")
    (snapshots_dir / f"{APRIL}.parquet").unlink()
    for corrected_ids in ((1, 3), (2,)):
        write_parquet(
            full_history_path,
            SUBSCRIPTION_SNAPSHOTS,
            april_rows
            + write_daily_batch(
                snapshots_dir, JULY, *corrected_ids, status="cancelled"
            ),
        )
        result_df = job(
            spark, tmp_path / "in", tmp_path / "out", archive_dir=tmp_path / "archive"
        )
        assert_tables_equal(
            result_df, query(tmp_path, render_reference_sql(job.__name__))
        )


def test_partition_overwrite_is_treated_as_correction_not_append(spark, tmp_path):
    ledger_dir = str(tmp_path / "transaction_log.parquet")
    for day, amount, expected_totals in (
        ("01-05", 10, [10]),
        ("02-05", 5, [10, 5]),
        ("01-06", 7, [7, 5]),
    ):
        payments_df = make_df(
            spark, "transaction_log", [make_payment(f"2025-{day}", amount)]
        )
        payments_df.write.option("partitionOverwriteMode", "dynamic").parquet(
            ledger_dir, "overwrite", "year_month"
        )
        billing_df = upserts.upsert_user_billing(spark, tmp_path, tmp_path / "out")
        assert values(billing_df, "summed_local_price", "year_month") == expected_totals


def test_readers_see_previous_table_until_rebuild_completes(
    spark, tmp_path, monkeypatch
):
    snapshots_dir = tmp_path / "subscription_snapshots.parquet"
    write_daily_batch(snapshots_dir, APRIL, 1)
    write_daily_batch(snapshots_dir, JULY, 2)
    upserts.upsert_subscription_state(spark, tmp_path, tmp_path / "out")
    write_daily_batch(snapshots_dir, APRIL, 3, 4)
    original_merge = upserts.SubscriptionState.merge

    def merge_then_crash(*args, **kwargs):
        original_merge(*args, **kwargs)
        raise Stopped("stopped by the test")

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(upserts.SubscriptionState, "merge", merge_then_crash)
        upserts.upsert_subscription_state(spark, tmp_path, tmp_path / "out")
    assert collect_sorted(
        ResultTable(spark, tmp_path / "out").read(), "subscription_id"
    ) == [(1,), (2,)]
    rebuilt_df = upserts.upsert_subscription_state(spark, tmp_path, tmp_path / "out")
    assert collect_sorted(rebuilt_df, "subscription_id") == [(2,), (3,), (4,)]


def test_readers_see_previous_stream_result_until_rebuild_completes(
    spark, empty, tmp_path
):
    class CrashingDailyCash(DailyCash):
        def apply(self, batch_df, batch_id):
            super().apply(batch_df, batch_id)
            raise Stopped("stopped by the test")

    def open_stream(stream_cls=DailyCash):
        return stream_cls(Sources(spark, tmp_path), tmp_path / "out")

    shutil.copy(f"{empty}/fx_rates.parquet", tmp_path)
    write_payments(tmp_path, "a.parquet", 1)
    write_payments(tmp_path, "b.parquet", 10)
    open_stream().refresh()
    write_payments(tmp_path, "a.parquet", 2, 2)
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        open_stream(CrashingDailyCash).refresh()
    assert collect_sorted(open_stream().result.read(), "payment_amount") == [(11,)]
    with pytest.raises(RuntimeError, match="refresh the stream first"):
        open_stream().catch_up(tmp_path / "transaction_log.parquet")
    assert collect_sorted(open_stream().refresh(), "payment_amount") == [(14,)]


def test_archive_tracks_new_changed_and_expired_files(spark, tmp_path):
    def run_intake():
        return collect_sorted(
            snapshot_file_intake(spark, deliveries_dir, tmp_path / "archive").drop(
                "delivery"
            )
        )

    deliveries_dir = tmp_path / "deliveries"
    expected_rows = write_daily_batch(deliveries_dir, APRIL, 1, 1, 2, geo=None)
    write_daily_batch(deliveries_dir, JULY, 2, 8, 9)
    assert run_intake() == [(APRIL, "new", 2, 2), (JULY, "new", 3, 2)]
    april_files = (
        SnapshotArchive(spark, tmp_path / "archive").read([APRIL]).inputFiles()
    )

    (deliveries_dir / f"{APRIL}.parquet").unlink()
    write_daily_batch(deliveries_dir, JULY)
    expected_rows += write_daily_batch(deliveries_dir, OCTOBER, 2, 8)
    with stop_before_publishing(after=0), pytest.raises(Stopped):
        run_intake()
    assert run_intake() == [
        (APRIL, "expired", 2, 2),
        (JULY, "changed", 0, 0),
        (OCTOBER, "new", 2, 1),
    ]
    assert run_intake() == [
        (APRIL, "expired", 2, 2),
        (JULY, "unchanged", 0, 0),
        (OCTOBER, "unchanged", 2, 1),
    ]
    archive = SnapshotArchive(spark, tmp_path / "archive")
    assert_tables_equal(
        archive.read(), make_df(spark, "subscription_snapshots", expected_rows)
    )
    assert archive.read([APRIL]).inputFiles() == april_files


def test_changed_delivery_replaces_only_its_own_rows_when_run_dates_overlap(
    spark, tmp_path, monkeypatch
):
    def write_snapshots(file_name, *id_date_pairs):
        write_parquet(
            tmp_path / "in" / file_name,
            SUBSCRIPTION_SNAPSHOTS,
            [make_subscription(n, run_date=day) for n, day in id_date_pairs],
        )

    monkeypatch.setattr(intake, "MAX_ENTRIES_PER_LOAD", 1)
    write_snapshots("uk/0.parquet", (1, APRIL), (1, JULY))
    write_snapshots("uk/1.parquet", (2, JULY))
    write_snapshots("us/0.parquet", (3, APRIL))
    write_snapshots("us/1.parquet", (4, JULY))
    snapshot_file_intake(spark, tmp_path / "in", tmp_path / "archive")
    for name in ("uk/0.parquet", "uk/1.parquet", "us/0.parquet"):
        (tmp_path / "in" / name).unlink()
    write_snapshots("uk/again.parquet", (5, JULY))
    report_df = snapshot_file_intake(spark, tmp_path / "in", tmp_path / "archive")
    assert collect_sorted(report_df, "delivery", "run_date", "file_state") == [
        ("uk", JULY, "changed"),
        ("us", APRIL, "unchanged"),
        ("us", JULY, "unchanged"),
    ]
    archived_df = SnapshotArchive(spark, tmp_path / "archive").read()
    assert collect_sorted(archived_df, "subscription_id", "run_date") == [
        (3, APRIL),
        (4, JULY),
        (5, JULY),
    ]


def test_empty_directory_yields_empty_archive_and_invalid_schema_is_rejected(
    spark, tmp_path
):
    (tmp_path / "in").mkdir()
    assert snapshot_file_intake(spark, tmp_path / "in", tmp_path / "archive").isEmpty()
    write_parquet(
        tmp_path / "in" / f"{APRIL}.parquet", {"subscription_id": "bigint"}, [(1,)]
    )
    with pytest.raises(SchemaError, match="run_date is missing"):
        snapshot_file_intake(spark, tmp_path / "in", tmp_path / "archive")
    assert SnapshotArchive(spark, tmp_path / "archive").read().isEmpty()
