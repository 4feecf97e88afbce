"""Test flash backtests, the curve delivery review and seeded loss sampling on synthetic subscribers."""

from dataclasses import replace
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, count_distinct, expr, spark_partition_id

from runrate import DEFAULT_CONFIG
from runrate.crosscheck import render_reference_sql
from runrate.keys import MONTH_END_KEYS
from runrate.operators import billing, replays
from runrate.operators.grouping import ROWS_PER_TASK_CONF, in_small_tasks
from runrate.operators.quality import ReconciliationError
from runrate.plans.flash import reviews
from runrate.plans.flash.model import FlashModel
from runrate.plans.flash.reviews import (
    curve_delivery_review,
    month_end_backtest,
    renewal_backtest,
)
from runrate.plans.retention.jobs import seeded_loss_draw
from runrate.session import clone_session
from runrate.sources import Sources
from runrate.sources.splits import MAX_SPLIT_BYTES_CONF
from runrate.storage import ResultTable, materialise
from tests.building import (
    ANNUAL_TERM,
    collect_sorted,
    make_payment,
    make_subscription,
    write_tables,
)
from tests.comparing import assert_tables_equal, query, shuffled_columns

SEPTEMBER = date(2025, 9, 17)
POINTS = [
    (8, "UK", "year", "Current Annual", 0.8),
    (9, "UK", "year", "Current Annual", 0.6),
]


def test_renewal_counts_only_if_paid_between_due_date_and_month_end(spark, tmp_path):
    due_subscriptions = [
        make_subscription(n, "2025-09-20", run_date="2025-09-17") for n in (1, 1, 2, 3)
    ]
    data_dir = write_tables(
        tmp_path,
        subscription_snapshots=[
            *due_subscriptions,
            make_subscription(4, run_date="2025-09-17"),
            make_subscription(5, "2025-10-20"),
        ],
        subscriptions_current=[ANNUAL_TERM | {"subscription_id": n} for n in (1, 2)],
        external_curves=POINTS,
        transaction_log=[
            make_payment("2025-09-30 23:59:59"),
            make_payment("2025-09-21"),
            make_payment("2025-09-19", subscription_id=2),
            make_payment("2025-10-01", subscription_id=3),
        ],
    )
    assert collect_sorted(renewal_backtest(spark, data_dir)) == [
        (SEPTEMBER, "UK", "year", 3, 3.0, pytest.approx(1.5), 1, 1)
    ]


def test_replay_excludes_late_arriving_rows(spark, tmp_path):
    signup = {
        "term_cadence": "month",
        "trial_cadence": "month",
        "start_date": "2025-09-10",
    }
    data_dir = write_tables(
        tmp_path,
        subscription_snapshots=[make_subscription(1, run_date="2025-09-17")],
        fx_rates=[("2025-08-01", "GBP", 1.0)],
        transaction_log=[
            make_payment("2025-09-17", 17, **signup),
            make_payment(
                "2025-09-12", 5, user_id="U2", loaded_at="2025-09-18", **signup
            ),
        ],
    )
    (row,) = collect_sorted(month_end_backtest(spark, data_dir))
    assert row[:3] == (SEPTEMBER, "UK", False)
    assert row[3:] == pytest.approx((17, 13, 0, 30, 22, 8))


def test_replay_adds_due_renewals_to_revenue_line_with_matching_price(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        subscription_snapshots=[
            make_subscription(n, "2025-09-20", run_date="2025-09-17") for n in range(4)
        ],
        subscriptions_current=[ANNUAL_TERM | {"subscription_id": n} for n in range(4)],
        external_curves=POINTS,
        fx_rates=[("2025-08-01", "GBP", 2.0), ("2025-09-02", "GBP", 9.0)],
        transaction_log=[
            make_payment("2025-07-15"),
            make_payment("2025-09-20", user_id="U2"),
        ],
    )
    # Monthly revenue per payer is 99 / 12 * 2. Four are due, with an expected renewal rate of 0.6 / 0.8; one renewed.
    assert collect_sorted(month_end_backtest(spark, data_dir))[0][3:] == pytest.approx(
        (16.5, 0, 49.5, 66, 33, 33)
    )


@pytest.mark.parametrize("lookback_months", [None, 3])
def test_replayed_paying_base_matches_flash_on_point_in_time_ledger(
    spark, awkward, lookback_months
):
    sources = Sources(spark, awkward)
    days = [date(2025, 4, 30), date(2025, 9, 1), date(2025, 9, 19)]
    ledger = sources["transaction_log"]
    config = replace(DEFAULT_CONFIG, lookback_months=lookback_months)
    versions = replays.build_bill_versions(
        ledger, days, config.flash_cadences, lookback_months
    )
    replayed = materialise(
        replays.replay_paying_base(versions, days).where("NOT is_outcome")
    )
    for day in days:
        as_of_sources = sources.replacing(
            transaction_log=ledger.where(expr("date(loaded_at)") <= day)
        )
        bills = billing.filter_billable(
            FlashModel(as_of_sources, replace(config, as_of=day)).bills, MONTH_END_KEYS
        )
        expected = billing.build_paying_user_base_for_month(
            bills, day.replace(day=1), MONTH_END_KEYS
        ).toArrow()
        assert expected.num_rows > 0
        assert_tables_equal(
            replayed.where(col("run_date") == day).select(*expected.column_names),
            expected,
        )


def test_year_of_daily_replays_reads_each_ledger_row_once(spark, tmp_path, monkeypatch):
    days = [SEPTEMBER - timedelta(days=offset) for offset in range(365)]
    data_dir = write_tables(
        tmp_path,
        subscription_snapshots=[make_subscription(1, run_date=day) for day in days],
        transaction_log=[
            make_payment(day.isoformat(), 12, trial_cadence="No trial") for day in days
        ],
        fx_rates=[("2020-01-01", "GBP", 1.0)],
    )
    rows_read = spark.sparkContext.accumulator(0)
    ledger = Sources(spark, data_dir)["transaction_log"]

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    instrumented_sources = Sources(
        spark, data_dir, transaction_log=ledger.mapInArrow(count_rows, ledger.schema)
    )
    monkeypatch.setattr(reviews, "Sources", lambda *_: instrumented_sources)
    booked_by_day = dict(
        collect_sorted(month_end_backtest(spark, data_dir), "run_date", "booked_gbp")
    )
    assert rows_read.value == len(booked_by_day) == 365
    assert [booked_by_day[day] for day in days[-30:]] == pytest.approx(
        list(range(30, 0, -1))
    )


def test_bill_netting_colocates_each_segment_unless_skewed(
    spark, tmp_path, monkeypatch
):
    rows = [
        make_payment(
            "2025-09-05",
            user_id=f"U{n}",
            term_id=f"T{n % 30}" if n < 300 else "popular",
        )
        for n in range(600)
    ]
    session = clone_session(spark, {MAX_SPLIT_BYTES_CONF: "1k", ROWS_PER_TASK_CONF: 50})
    ledger = Sources(session, write_tables(tmp_path, transaction_log=rows))[
        "transaction_log"
    ]
    captured_dfs = []

    def capture_netted_df(*args, **kwargs):
        captured_dfs.append(in_small_tasks(*args, **kwargs))
        return captured_dfs[0]

    monkeypatch.setattr(replays, "in_small_tasks", capture_netted_df)
    versions = replays.build_bill_versions(
        ledger, [SEPTEMBER], DEFAULT_CONFIG.flash_cadences
    )
    assert collect_sorted(versions, "user_count") == [(10,)] * 30 + [(300,)]
    with_partition_id = captured_dfs[0].withColumn("task", spark_partition_id())
    partitions_per_term = dict(
        with_partition_id.groupBy("term_id").agg(count_distinct("task")).collect()
    )
    assert partitions_per_term.pop("popular") >= 6
    assert (
        sum(partitions_per_term.values())
        < 30 + with_partition_id.rdd.getNumPartitions()
    )


def test_replay_does_not_shuffle_bills_after_exploding_by_day(spark, small):
    versions = replays.build_bill_versions(
        Sources(spark, small)["transaction_log"], [SEPTEMBER], {"month": 1}
    )
    shuffles = shuffled_columns(replays.replay_paying_base(versions, [SEPTEMBER]))
    assert shuffles and not any("run_date" in columns for columns in shuffles)


@pytest.mark.parametrize("lookback_months", [None, 3])
def test_large_ledger_replay_handles_nulls_and_duplicates(
    spark, awkward, lookback_months
):
    session = clone_session(
        spark, {MAX_SPLIT_BYTES_CONF: "16k", ROWS_PER_TASK_CONF: 400}
    )
    config = replace(DEFAULT_CONFIG, lookback_months=lookback_months)
    if lookback_months is None:
        expected = query(awkward, render_reference_sql("month_end_backtest"))
    else:
        expected = month_end_backtest(spark, awkward, config)
    assert_tables_equal(month_end_backtest(session, awkward, config), expected)


def test_large_ledger_replay_is_empty_without_completed_transactions(spark, tmp_path):
    ledger = [make_payment("2025-09-05", transaction_status="failed")]
    data_dir = write_tables(
        tmp_path,
        subscription_snapshots=[make_subscription(1, run_date=SEPTEMBER)],
        transaction_log=ledger,
    )
    assert month_end_backtest(
        clone_session(spark, {MAX_SPLIT_BYTES_CONF: "1k"}), data_dir
    ).isEmpty()


def test_backtest_raises_on_mismatch_visible_only_in_replay(
    spark, tmp_path, monkeypatch
):
    # A row loaded after the snapshot date reverses the refund, so it nets to zero in the full ledger.
    ledger = [
        make_payment("2019-03-05", -50),
        make_payment("2019-03-06", 50, tax_type="refund", loaded_at="2025-09-18"),
    ]
    data_dir = write_tables(
        tmp_path,
        subscription_snapshots=[make_subscription(1, run_date=SEPTEMBER)],
        transaction_log=ledger,
    )
    original_earnings = billing.earnings
    monkeypatch.setattr(
        billing,
        "earnings",
        lambda billed_users, paying_users: original_earnings(
            paying_users, paying_users
        ),
    )
    with pytest.raises(ReconciliationError, match="2025, 9, 17"):
        month_end_backtest(spark, data_dir)


@pytest.mark.parametrize("job", [renewal_backtest, month_end_backtest])
def test_backtest_is_empty_without_closed_months(spark, empty, job):
    assert job(spark, empty).isEmpty()


def test_curve_delivery_review_compares_points_and_quarantines_malformed_lines(
    spark, tmp_path
):
    due_subscription = ANNUAL_TERM | {
        "subscription_id": 1,
        "month_index": 8,
        "next_billing_date": "2025-10-20",
    }
    existing_points = [*POINTS, (7, "UK", "year", "Current Annual", 0.9)]
    data_dir = write_tables(
        tmp_path / "in",
        external_curves=existing_points,
        subscriptions_current=[due_subscription],
    )
    lines = [
        f"0,{index},UK,year,Current Annual,{rate}"
        for index, rate in ((8, 0.8), (9, 0.4), (10, 0.3), (11, 0.2))
    ]
    header = ",month_index,geo,cadence,term_type,average_retention_rates_smoothed"
    (tmp_path / "curves.csv").write_text("\n".join([header, *lines, "1,2"]))
    review = curve_delivery_review(
        spark, data_dir, tmp_path / "curves.csv", tmp_path / "out"
    )
    assert collect_sorted(review) == [
        ("UK", "year", "Current Annual", 2, 1, 1, 0.75, 0.5, 0, 0)
    ]
    assert collect_sorted(
        ResultTable(spark, f"{tmp_path}/out/quarantine").read(), "line_text"
    ) == [("1,2",)]


def test_seeded_loss_draw_is_unbiased_for_patterned_ids(spark, tmp_path):
    rows = [
        make_subscription(
            100 * n,
            "2025-10-29",
            run_date=day,
            subscription_grace_period_start_date="2025-10-01",
        )
        for n in range(900)
        for day in ("2025-10-16", "2025-10-17", "2025-10-17")
    ]
    draws = seeded_loss_draw(
        spark, write_tables(tmp_path, subscription_snapshots=rows)
    ).toPandas()
    loss_flags = draws.pivot(
        index="subscription_id", columns=["run_date", "seed"], values="is_lost"
    ).sort_index(axis=1)
    latest_flags = loss_flags[date(2025, 10, 17)]
    assert latest_flags.equals(loss_flags[date(2025, 10, 16)])
    assert latest_flags.mean().tolist() == pytest.approx([0.8] * 3, abs=0.05)
    assert (latest_flags[1] == latest_flags[2]).mean() == pytest.approx(0.68, abs=0.06)
    assert set(zip(draws.is_lost, draws.adjusted_expiry)) == {
        (True, date(2025, 10, 1)),
        (False, date(2025, 10, 29)),
    }
