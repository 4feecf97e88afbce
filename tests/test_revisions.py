"""Tests that each budget change is attributed to the right driver. Subscriber and worksheet data is synthetic."""

import shutil
from datetime import date

import pytest

from runrate.plans.budget.revisions import budget_reforecast, budget_version_bridge
from runrate.sources.schemas import SUBSCRIPTION_SNAPSHOTS
from runrate.storage import ResultTable
from tests.building import (
    make_arrow_table,
    collect_sorted,
    append_file,
    make_subscription,
    write_tables,
)


def test_reforecast_separates_volume_and_fx_effects(spark, tmp_path):
    common_fields = {"start_date": "2023-01-01", "geo": "US", "term_price_value": "120"}
    data_dir = write_tables(
        tmp_path / "in",
        subscription_snapshots=[
            make_subscription(1, run_date="2025-09-17", **common_fields),
            make_subscription(1, **common_fields),
            make_subscription(2, **common_fields),
        ],
        fx_rates=[
            ("2025-09-01", "USD", 0.5),
            ("2025-09-30", "USD", 0.8),
            ("2025-10-18", "USD", 9.0),
        ],
    )
    first, second = collect_sorted(
        budget_reforecast(spark, data_dir, tmp_path / "out").where(
            "calendar_month = '2027-12-01'"
        )
    )
    assert first[2:] == (1, 5, None, None, None, None)
    assert second[2:] == pytest.approx((2, 16, 11, 5, 0, 6))
    assert ResultTable(spark, f"{tmp_path}/out", "run_date").partitions() == [
        date(2025, 9, 17),
        date(2025, 10, 17),
    ]


def test_reforecast_keeps_unchanged_and_expired_runs_and_recomputes_runs_with_new_rows(
    spark, empty, tmp_path
):
    def append_snapshot(subscription_id, run_date):
        append_file(
            snapshots_dir,
            make_arrow_table(
                SUBSCRIPTION_SNAPSHOTS,
                [make_subscription(subscription_id, run_date=run_date)],
            ),
        )

    def run_reforecast():
        forecast_df = budget_reforecast(spark, tmp_path / "in", tmp_path / "out").where(
            "calendar_month = '2027-12-01'"
        )
        table = ResultTable(spark, tmp_path / "out", "run_date")
        return collect_sorted(forecast_df, "run_date", "predicted_users"), [
            sorted(table.read([run_date]).inputFiles()) for run_date in run_dates
        ]

    dir_name = "subscription_snapshots.parquet"
    run_dates = [date(2025, month, 17) for month in (8, 9, 10)]
    snapshots_dir = (
        shutil.copytree(empty, tmp_path / "in", ignore=lambda *_: [dir_name]) / dir_name
    )
    for run_date in run_dates:
        append_snapshot(1, run_date)
    _, files_before = run_reforecast()
    append_snapshot(2, run_dates[2])
    (snapshots_dir / "0.parquet").unlink()
    predicted_users, files_after = run_reforecast()
    assert predicted_users == list(zip(run_dates, (1, 1, 2)))
    assert files_after[:2] == files_before[:2] and files_after[2] != files_before[2]


def test_version_bridge_attributes_change_only_to_modified_worksheet(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in",
        subscription_snapshots=[make_subscription(1, start_date="2025-08-01")],
    )
    for scenario, rate in (("a", "1"), ("b", "3\npromo,tbc")):
        (scenario_dir := tmp_path / "sheets" / scenario).mkdir(parents=True)
        (scenario_dir / "article_views.csv").write_text("month,views\n2027-03-01,1000")
        (scenario_dir / "cvr.csv").write_text(f"channel,cvr\narticle_gate,{rate}")
    bridge_df = budget_version_bridge(
        spark,
        data_dir,
        tmp_path / "sheets",
        tmp_path / "out",
        scenarios={"a": {}, "b": {}},
    )
    steps = collect_sorted(
        bridge_df.where("budget_year = 2027"),
        "step_no",
        "step_name",
        "acquisition",
        "gbp_change",
    )
    assert [name for _, name, _, change in steps if abs(change or 0) > 1e-6] == ["cvr"]
    assert steps[-1][2] - steps[0][2] == pytest.approx(20)
    quarantine_df = ResultTable(spark, f"{tmp_path}/out/quarantine").read()
    assert collect_sorted(quarantine_df, "file", "line_text") == [
        ("b/cvr.csv", "promo,tbc")
    ]
