"""Tests that compacting or renaming files does not duplicate rows, and that archives retain the full ledger history."""

import shutil
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from runrate.crosscheck import render_reference_sql
from runrate.plans.loading.archives import archive_ledger
from runrate.plans.loading.upserts import upsert_subscription_state, upsert_user_billing
from runrate.sources import Sources
from runrate.sources.archive import SnapshotArchive
from runrate.sources.files import TableFiles
from runrate.sources.intake import Intake
from runrate.streaming.jobs import stream_daily_cash, stream_status_changes
from tests.building import collect_sorted, make_df, unique_namespace, make_subscription
from tests.comparing import assert_tables_equal, query
from tests.stopping import Stopped, stop_before_publishing
from tests.test_intake import FACT_FILES, INCREMENTAL_JOBS, write_payments

LEDGER_JOBS = [
    job
    for job in INCREMENTAL_JOBS
    if job not in (upsert_subscription_state, stream_status_changes)
]


def remove_ledger_files(data_dir, *names):
    for name in names:
        (data_dir / "transaction_log.parquet" / name).unlink()


def detect_ledger_changes(spark, data_dir, file_registry=None):
    return Intake(
        Sources(spark, data_dir).files("transaction_log"), file_registry
    ).follow_rows()


def run_on_layouts(spark, tables_dir, work_dir, job, layouts, **options):
    """Run a job once per layout. A layout maps each file to a row range in tenths; unchanged files are not rewritten."""
    data_dir = shutil.copytree(
        tables_dir, work_dir / "in", ignore=lambda *_: FACT_FILES
    )
    previous_layout = {}
    for layout in layouts:
        for name, sort_key in FACT_FILES.items():
            rows = pq.read_table(f"{tables_dir}/{name}").sort_by(sort_key)
            (data_dir / name).mkdir(exist_ok=True)
            for file in previous_layout.keys() - layout.keys():
                (data_dir / name / f"{file}.parquet").unlink()
            for file, (start, end) in layout.items() - previous_layout.items():
                part = rows[len(rows) * start // 10 : len(rows) * end // 10].sort_by(
                    "geo"
                )
                pq.write_table(part, data_dir / name / f"{file}.parquet")
        result = job(spark, data_dir, work_dir / "out", **options)
        previous_layout = layout
    return result.toArrow()


@pytest.fixture(scope="module")
def after_compaction(spark, awkward, tmp_path_factory):
    """Yield a future per job with its output directory and catalog result after compacting two files and adding one."""

    def run(job, work_dir):
        namespace = unique_namespace()
        layouts = [{"a": (0, 6), "b": (6, 8)}, {"merged": (0, 8), "new": (8, 10)}]
        run_on_layouts(spark, awkward, work_dir, job, layouts, namespace=namespace)
        return (
            work_dir / "out",
            spark.table(f"{namespace}.{job.__name__}").drop("month").toArrow(),
        )

    with ThreadPoolExecutor(len(INCREMENTAL_JOBS)) as pool:
        yield {
            job: pool.submit(run, job, tmp_path_factory.mktemp("compaction"))
            for job in INCREMENTAL_JOBS
        }


@pytest.fixture(scope="module")
def after_correction(spark, awkward, tmp_path_factory):
    """Yield a future per archive-backed job with its result after one file expires and two are merged with new rows."""

    def run(job, work_dir):
        layouts = [
            {"old": (0, 6), "recent": (6, 8), "small": (8, 9)},
            {"recent": (6, 10)},
        ]
        return run_on_layouts(
            spark, awkward, work_dir, job, layouts, archive_dir=work_dir / "archive"
        )

    with ThreadPoolExecutor(len(LEDGER_JOBS)) as pool:
        yield {
            job: pool.submit(run, job, tmp_path_factory.mktemp("correction"))
            for job in LEDGER_JOBS
        }


@pytest.mark.parametrize("job", INCREMENTAL_JOBS)
def test_incremental_load_after_compaction_counts_rows_exactly_once(
    awkward, after_compaction, job
):
    output_dir, result = after_compaction[job].result()
    assert_tables_equal(result, query(awkward, render_reference_sql(job.__name__)))
    written_tables = (
        pq.read_table(file) for file in output_dir.rglob("write=*/*.parquet")
    )
    assert any(
        "heir" in table["role"].to_pylist()
        for table in written_tables
        if "role" in table.column_names
    )


@pytest.mark.parametrize(
    ("amounts", "states"),
    [
        (range(59, -1, -1), ["compacted", "compacted", "unchanged"]),
        (range(61), ["changed", "changed", "new"]),
        ([*range(59), 99], ["changed", "changed", "new"]),
        (range(30), ["compacted", "expired", "unchanged"]),
        ([0, 30, *range(100, 200)], ["expired", "expired", "new"]),
    ],
    ids=[
        "same rows",
        "one more row",
        "one row corrected",
        "one renamed and one expired",
        "a load with repeats",
    ],
)
def test_distinguishes_compacted_changed_and_expired_files(
    spark, tmp_path, amounts, states
):
    write_payments(tmp_path, "a.parquet", *range(30))
    write_payments(tmp_path, "b.parquet", *range(30, 60))
    file_registry = detect_ledger_changes(spark, tmp_path).register()
    remove_ledger_files(tmp_path, "a.parquet", "b.parquet")
    write_payments(tmp_path, "c.parquet", *amounts)
    assert [
        state
        for _, state in collect_sorted(
            detect_ledger_changes(spark, tmp_path, file_registry).states,
            "file",
            "file_state",
        )
    ] == states


@pytest.mark.parametrize(
    ("early", "late", "state", "opened"),
    [
        (
            {"even": range(0, 60, 2), "odd": range(1, 60, 2)},
            {},
            "changed",
            ["even", "odd"],
        ),
        (
            {"even": range(0, 60, 2)},
            {"odd": range(1, 60, 2)},
            "changed",
            ["even", "odd"],
        ),
        ({"later": range(100, 160)}, {}, "expired", []),
    ],
    ids=["all new files seen beside the old", "half of them seen", "a plain expiry"],
)
def test_detects_duplicate_ingestion_when_old_files_are_deleted(
    spark, tmp_path, monkeypatch, early, late, state, opened
):
    for name, amounts in {"a": range(30), "b": range(30, 60), **early}.items():
        write_payments(tmp_path, name, *amounts)
    file_registry = detect_ledger_changes(spark, tmp_path).register()
    remove_ledger_files(tmp_path, "a", "b")
    for name, amounts in late.items():
        write_payments(tmp_path, name, *amounts)
    row_hashes = TableFiles.row_hashes
    hashed_files = []
    monkeypatch.setattr(
        TableFiles,
        "row_hashes",
        lambda files, names: hashed_files.extend(names) or row_hashes(files, names),
    )
    deleted_df = detect_ledger_changes(spark, tmp_path, file_registry).states.where(
        "found IS NULL"
    )
    assert (
        collect_sorted(deleted_df, "file", "file_state") == [("a", state), ("b", state)]
        and hashed_files == opened
    )


@pytest.mark.parametrize(
    ("job", "cash"),
    [
        (upsert_user_billing, "summed_local_price"),
        (stream_daily_cash, "payment_amount"),
    ],
)
def test_next_run_corrects_double_counting_during_compaction(
    spark, empty, tmp_path, job, cash
):
    def run():
        return job(
            spark, tmp_path, tmp_path / "out", archive_dir=tmp_path / "archive"
        ).first()[cash]

    shutil.copy(f"{empty}/fx_rates.parquet", tmp_path)
    for name, amounts in {
        "old": [1],
        "a": [10],
        "b": [100],
        "merged": [10, 100],
    }.items():
        write_payments(tmp_path, name, *amounts)
    assert run() == 221
    remove_ledger_files(tmp_path, "old", "a", "b")
    assert run() == 111
    assert collect_sorted(archive_ledger(spark, tmp_path, tmp_path / "archive")) == [
        (date(2025, 1, 1), "GBP", 3, 1, 111)
    ]


def test_crashed_stream_is_rebuilt_when_unprocessed_file_is_compacted(
    spark, empty, tmp_path
):
    shutil.copy(f"{empty}/fx_rates.parquet", tmp_path)
    write_payments(tmp_path, "a.parquet", 1)
    stream_daily_cash(spark, tmp_path, tmp_path / "out")
    write_payments(tmp_path, "b.parquet", 10)
    with stop_before_publishing(after=1), pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        stream_daily_cash(spark, tmp_path, tmp_path / "out")
    remove_ledger_files(tmp_path, "a.parquet", "b.parquet")
    write_payments(tmp_path, "merged.parquet", 1, 10)
    assert collect_sorted(
        stream_daily_cash(spark, tmp_path, tmp_path / "out"), "payment_amount"
    ) == [(11,)]


@pytest.mark.parametrize("job", LEDGER_JOBS)
def test_archive_allows_correcting_ledger_file_after_another_expires(
    awkward, after_correction, job
):
    assert_tables_equal(
        after_correction[job].result(),
        query(awkward, render_reference_sql(job.__name__)),
    )


def test_ledger_archive_recovers_from_crash_and_is_usable_as_source(spark, tmp_path):
    namespace = unique_namespace()
    write_payments(tmp_path, "old.parquet", 1, 1)
    write_payments(tmp_path, "a.parquet", 10)
    archive_ledger(spark, tmp_path, tmp_path / "archive")
    remove_ledger_files(tmp_path, "old.parquet", "a.parquet")
    write_payments(tmp_path, "merged.parquet", 10, 100)
    with stop_before_publishing(after=0), pytest.raises(Stopped):
        archive_ledger(spark, tmp_path, tmp_path / "archive")
    totals = archive_ledger(spark, tmp_path, tmp_path / "archive", namespace)
    assert collect_sorted(totals) == [(date(2025, 1, 1), "GBP", 4, 2, 112)]
    ledger = Sources(spark, {"transaction_log": f"{namespace}.transaction_log"})[
        "transaction_log"
    ]
    assert collect_sorted(ledger, "local_price") == [(1,), (1,), (10,), (100,)]


def test_archive_drops_stale_rows_when_spark_overwrites_source_directory(
    spark, tmp_path
):
    archive = SnapshotArchive(spark, tmp_path / "archive")
    for subscription_id in (1, 2):
        snapshot_df = make_df(
            spark, "subscription_snapshots", [make_subscription(subscription_id)]
        )
        snapshot_df.write.parquet(
            str(tmp_path / "subscription_snapshots.parquet"), "overwrite"
        )
        archive.take_in(Sources(spark, tmp_path).files("subscription_snapshots"))
    assert collect_sorted(archive.read(), "subscription_id") == [(2,)]
