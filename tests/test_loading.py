from datetime import date

import pandas as pd
import pyarrow.parquet as pq
import pytest

from runrate.crosscheck import render_reference_sql
from runrate.plans.budget.variants import budget_scenarios
from runrate.plans.loading import jobs, upserts
from runrate.sources.schemas import SUBSCRIPTION_SNAPSHOTS, TRANSACTION_LOG
from runrate.storage import ResultTable
from tests.building import (
    make_arrow_table,
    make_df,
    append_file,
    make_payment,
    make_subscription,
    values,
    write_tables,
)
from tests.comparing import assert_tables_equal, query
from tests.stopping import Stopped, stop_before_publishing


def write_lines(path, lines_pdf):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "\r\n".join(lines_pdf.sort_values("line_no").line_text), encoding="utf-8-sig"
    )


def test_load_ledger_stores_valid_and_quarantined_rows_intact_and_is_idempotent(
    spark, tmp_path
):
    valid_rows = [make_payment("2025-01-05"), make_payment("2025-02-05")]
    invalid_rows = [make_payment("2025-02-06", currency="NZD")]
    data_dir = write_tables(tmp_path / "in", transaction_log=valid_rows + invalid_rows)
    for _ in range(2):
        jobs.load_ledger(spark, data_dir, tmp_path / "out")
    february_df = ResultTable(spark, tmp_path / "out" / "ledger").read(
        [date(2025, 2, 1)]
    )
    quarantine_df = ResultTable(spark, tmp_path / "out" / "quarantine").read()
    assert_tables_equal(
        february_df.drop("paid_month"),
        make_df(spark, "transaction_log", valid_rows[1:]),
    )
    assert_tables_equal(
        quarantine_df.drop("verdict"), make_df(spark, "transaction_log", invalid_rows)
    )
    assert quarantine_df.first().verdict == "bad_currency"


def test_reloading_run_date_preserves_other_partitions(spark, tmp_path):
    initial_rows = [
        make_subscription(1, run_date="2025-10-16"),
        make_subscription(1),
        make_subscription(2),
    ]
    jobs.load_snapshots(
        spark,
        write_tables(tmp_path / "first", subscription_snapshots=initial_rows),
        tmp_path / "out",
    )
    reload_dir = write_tables(
        tmp_path / "again",
        subscription_snapshots=[make_subscription(3, term_price_value="9,49")] * 2,
    )
    assert sorted(
        jobs.load_snapshots(spark, reload_dir, tmp_path / "out").collect()
    ) == [
        (date(2025, 10, 16), 1, 1, 0, 99),
        (date(2025, 10, 17), 2, 1, 1, 0),
    ]


@pytest.mark.parametrize(
    ("load", "line"),
    [
        (jobs.load_assumption_sheets, "Direct,tbc"),
        (jobs.load_curve_file, "3,5,UK,year"),
    ],
)
def test_malformed_lines_are_quarantined_with_raw_text(
    spark, awkward, tmp_path, load, line
):
    load(spark, awkward, tmp_path)
    assert line in {
        row.line_text
        for row in ResultTable(spark, tmp_path / "quarantine").read().collect()
    }


def test_csv_files_and_line_tables_produce_same_results(spark, small, tmp_path):
    sheets_dir = tmp_path / "sheets"
    curve_file = tmp_path / "curves.csv"
    for (scenario, sheet), lines_pdf in pd.read_parquet(
        f"{small}/sheet_lines.parquet"
    ).groupby(["scenario", "sheet"]):
        write_lines(sheets_dir / scenario / f"{sheet}.csv", lines_pdf)
    write_lines(curve_file, pd.read_parquet(f"{small}/curve_file_lines.parquet"))
    for load, csv_path in (
        (jobs.load_assumption_sheets, sheets_dir),
        (jobs.load_curve_file, curve_file),
    ):
        assert_tables_equal(
            load(spark, "never-read", tmp_path / "a", csv_path),
            load(spark, small, tmp_path / "b"),
        )
        assert_tables_equal(
            *(
                ResultTable(spark, tmp_path / subdir / "quarantine").read()
                for subdir in "ab"
            )
        )
    assert_tables_equal(
        budget_scenarios(spark, small, sheets_dir=sheets_dir),
        query(small, render_reference_sql("budget_scenarios")),
    )


def test_late_row_rewrites_only_its_month_and_replay_is_idempotent(spark, tmp_path):
    def append_and_upsert(*rows):
        append_file(
            tmp_path / "in" / "transaction_log.parquet",
            make_arrow_table(TRANSACTION_LOG, rows),
        )
        upserts.upsert_user_billing(spark, tmp_path / "in", tmp_path / "out")
        return ResultTable(spark, tmp_path / "out")

    january_files = (
        append_and_upsert(
            make_payment("2025-01-05", 10), make_payment("2025-02-05", 20)
        )
        .read([date(2025, 1, 1)])
        .inputFiles()
    )
    append_and_upsert(make_payment("2025-02-06", 2, loaded_at="2025-06-01"))
    append_and_upsert(
        make_payment("2025-02-07", 2, loaded_at="2025-06-01"),
        make_payment("2025-02-01", 1),
    )
    table = append_and_upsert()
    assert values(table.read(), "summed_local_price", "year_month") == [10, 25]
    assert table.read([date(2025, 1, 1)]).inputFiles() == january_files


def test_file_added_after_crash_or_rewritten_is_counted_exactly_once(spark, tmp_path):
    def upsert_and_get_totals():
        billing_df = upserts.upsert_user_billing(
            spark, tmp_path / "in", tmp_path / "out"
        )
        return values(billing_df, "summed_local_price", "year_month")

    ledger_dir = tmp_path / "in" / "transaction_log.parquet"
    append_file(
        ledger_dir,
        make_arrow_table(
            TRANSACTION_LOG,
            [make_payment(f"2025-0{month}-05", 10) for month in (1, 2, 3)],
        ),
    )
    with stop_before_publishing(after=2), pytest.raises(Stopped):
        upsert_and_get_totals()
    append_file(
        ledger_dir, make_arrow_table(TRANSACTION_LOG, [make_payment("2025-01-01", 1)])
    )
    assert upsert_and_get_totals() == [11, 10, 10]
    pq.write_table(
        make_arrow_table(TRANSACTION_LOG, [make_payment("2025-02-05", 7)]),
        ledger_dir / "0.parquet",
    )
    assert upsert_and_get_totals() == [1, 7]


@pytest.mark.parametrize(
    "upsert", [upserts.upsert_user_billing, upserts.upsert_subscription_state]
)
def test_resumed_upsert_matches_uninterrupted_run(spark, awkward, tmp_path, upsert):
    with stop_before_publishing(after=1), pytest.raises(Stopped):
        upsert(spark, awkward, tmp_path)
    resumed_df = upsert(spark, awkward, tmp_path)
    assert_tables_equal(resumed_df, upsert(spark, awkward))
    assert sorted(upsert(spark, awkward, tmp_path).inputFiles()) == sorted(
        resumed_df.inputFiles()
    )


def test_late_arriving_snapshot_does_not_overwrite_newer_state(spark, tmp_path):
    old_date = date(2025, 4, 17)
    new_date = date(2025, 10, 17)
    batches = [
        [make_subscription(1, run_date=new_date, geo=None)],
        *[[make_subscription(n, run_date=old_date) for n in (1, 2)]] * 2,
    ]
    for rows in batches:
        append_file(
            tmp_path / "in" / "subscription_snapshots.parquet",
            make_arrow_table(SUBSCRIPTION_SNAPSHOTS, rows),
        )
        result_df = upserts.upsert_subscription_state(
            spark, tmp_path / "in", tmp_path / "out"
        )
    state_df = result_df.select(
        "subscription_id", "geo", "first_seen", "last_seen", "is_missing"
    )
    assert sorted(state_df.collect()) == [
        (1, None, old_date, new_date, False),
        (2, "UK", old_date, old_date, True),
    ]
