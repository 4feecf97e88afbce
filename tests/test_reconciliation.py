"""Test that incremental reconciliation rechecks only changed or failed months without missing mismatches."""

import shutil
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from runrate import DEFAULT_CONFIG
from runrate.operators import billing
from runrate.operators.quality import (
    ReconciliationError,
    reconcile_bills,
    reconcile_revenue,
)
from runrate.plans.flash.jobs import billed_users, flash_actuals
from runrate.plans.publishing.runs import flash_daily_run
from runrate.plans.quality.reconciliation import monthly_reconciliation
from runrate.sources.schemas import TRANSACTION_LOG
from runrate.storage import ResultTable
from tests.building import make_arrow_table, collect_sorted, append_file, make_payment
from tests.comparing import assert_tables_equal


@pytest.fixture
def ledger(empty, tmp_path):
    shutil.copytree(
        empty, tmp_path / "in", ignore=lambda *_: ["transaction_log.parquet"]
    )
    return tmp_path / "in" / "transaction_log.parquet"


def append_ledger_rows(ledger_dir, *rows):
    append_file(ledger_dir, make_arrow_table(TRANSACTION_LOG, rows))


def collect_by_month(totals, *columns):
    return [
        (f"{month:%Y-%m}", *rest)
        for month, *rest in collect_sorted(
            totals, "booking_month", *columns, "check_no"
        )
    ]


def patch_monthly_refunds(patch):
    original_earnings = billing.earnings
    patch.setattr(
        billing,
        "earnings",
        lambda billed_users, paying_users: original_earnings(
            paying_users, paying_users
        ),
    )


def test_bill_reconciliation_matches_line_level_reconciliation(spark, awkward):
    assert_tables_equal(
        reconcile_bills(billed_users(spark, awkward)),
        reconcile_revenue(flash_actuals(spark, awkward)),
    )


def test_rechecks_only_months_with_added_or_deleted_rows(spark, ledger, tmp_path):
    def reconcile(config=DEFAULT_CONFIG):
        return collect_by_month(
            monthly_reconciliation(spark, ledger.parent, tmp_path / "out", config),
            "billed_cash",
        )

    append_ledger_rows(ledger, make_payment("2019-03-05", 30))
    append_ledger_rows(
        ledger, make_payment("2025-08-05", 10), make_payment("2025-09-05", 20)
    )
    assert (
        reconcile()
        == reconcile()
        == [("2019-03", 30, 1), ("2025-08", 10, 1), ("2025-09", 20, 1)]
    )
    append_ledger_rows(
        ledger, make_payment("2025-09-30", 1), make_payment("2025-10-01", 2)
    )
    assert reconcile() == [
        ("2019-03", 30, 1),
        ("2025-08", 10, 1),
        ("2025-09", 21, 2),
        ("2025-10", 2, 2),
    ]
    pq.write_table(
        make_arrow_table(TRANSACTION_LOG, [make_payment("2025-07-05", 5)]),
        ledger / "1.parquet",
    )
    (ledger / "0.parquet").unlink()
    assert reconcile() == [("2025-07", 5, 3), ("2025-09", 1, 3), ("2025-10", 2, 2)]
    assert reconcile(replace(DEFAULT_CONFIG, lookback_months=1)) == [
        ("2025-09", 1, 4),
        ("2025-10", 2, 4),
    ]


def test_unreconciled_month_is_rechecked_until_fixed(
    spark, ledger, tmp_path, monkeypatch
):
    def reconcile():
        return collect_by_month(
            monthly_reconciliation(spark, ledger.parent, tmp_path / "out"),
            "is_reconciled",
        )

    append_ledger_rows(
        ledger, make_payment("2019-03-05", -50), make_payment("2025-09-05")
    )
    with monkeypatch.context() as patch:
        patch_monthly_refunds(patch)
        assert reconcile() == [("2019-03", False, 1), ("2025-09", True, 1)]
        assert reconcile() == [("2019-03", False, 2), ("2025-09", True, 1)]
    assert reconcile() == [("2019-03", True, 3), ("2025-09", True, 1)]


def test_daily_run_reconciles_incrementally_and_fails_on_historical_mismatch(
    spark, ledger, tmp_path, monkeypatch
):
    def read_reconciliation():
        return collect_by_month(
            ResultTable(spark, tmp_path / "out" / "reconciliation").read()
        )

    append_ledger_rows(ledger, make_payment("2019-03-05", -50))
    flash_daily_run(spark, ledger.parent, tmp_path / "out")
    append_ledger_rows(ledger, make_payment("2025-10-05"))
    with monkeypatch.context() as patch, pytest.raises(ReconciliationError):
        patch_monthly_refunds(patch)
        flash_daily_run(spark, ledger.parent, tmp_path / "out")
    assert read_reconciliation() == [("2019-03", 1)]
    flash_daily_run(spark, ledger.parent, tmp_path / "out")
    assert read_reconciliation() == [("2019-03", 1), ("2025-10", 2)]
