from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import spark_partition_id

from runrate import DEFAULT_CONFIG
from runrate.crosscheck import render_reference_sql
from runrate.operators.grouping import KEY_BYTES_PER_TASK_CONF, ROWS_PER_TASK_CONF
from runrate.operators.ledger import explode_copies
from runrate.plans.offers import jobs
from runrate.session import clone_session
from runrate.sources.splits import MAX_SPLIT_BYTES_CONF
from tests.building import (
    collect_sorted,
    make_df,
    make_payment,
    make_subscription,
    values,
    write_tables,
)
from tests.comparing import assert_tables_equal, query, shuffled_columns

# Force the large-input code path for every table.
LARGE_INPUT_CONF = {
    MAX_SPLIT_BYTES_CONF: "4k",
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


def test_full_payment_with_same_day_partial_refund_counts_as_offer(spark, tmp_path):
    ledger = [
        make_payment("2025-03-02 09:00", 99),
        make_payment("2025-03-02 09:01", 99),
        make_payment("2025-03-02 17:00", -50),
    ]
    ledger += [
        make_payment("2025-03-02", 99, subscription_id=2),
        make_payment("2025-03-03", -50, subscription_id=2),
    ]
    counts = jobs.offer_counts(spark, write_tables(tmp_path, transaction_log=ledger))
    assert counts.select("monthly_amount_paid", "number_of_offers").collect() == [
        (49, 1)
    ]


def test_offer_forecast_uses_configured_prices_window_and_horizon(spark, tmp_path):
    offers_by_date = {
        "2024-11-05": 5,
        "2025-07-05": 9,
        "2025-09-05": 3,
        "2025-10-05": 50,
    }
    ledger = [
        make_payment(day, 12, subscription_id=n)
        for day, count in offers_by_date.items()
        for n in range(count)
    ]
    config = replace(
        DEFAULT_CONFIG,
        offer_prices=(Decimal(12),),
        offer_window=3,
        report_start=date(2025, 9, 1),
    )
    forecast = jobs.offer_forecast(
        spark, write_tables(tmp_path, transaction_log=ledger), config.with_horizon(2)
    )
    assert values(forecast, "number_of_offers", "transaction_month") == [3, 4, 2]
    assert values(forecast, "amortised_revenue", "transaction_month") == [17, 21, 18]


def test_snapshot_join_fans_out_on_duplicates_and_keeps_unmatched_payments(
    spark, tmp_path
):
    snapshot = [
        make_subscription(1),
        make_subscription(1),
        make_subscription(2, term_name="Via Apple"),
    ]
    ledger = [make_payment("2025-03-02", subscription_id=n) for n in (1, 2, 3)]
    data_dir = write_tables(
        tmp_path, transaction_log=ledger, subscription_snapshots=snapshot
    )
    start_dates = values(
        jobs.net_daily_payments(spark, data_dir), "start_date", "subscription_id"
    )
    assert start_dates == [date(2025, 1, 15), date(2025, 1, 15), None, None]


@pytest.mark.parametrize("shuffle_partitions", [1, 200])
def test_net_daily_payments_shuffles_large_ledger_once(
    spark, small, shuffle_partitions
):
    session = clone_session(
        spark, LARGE_INPUT_CONF | {"spark.sql.shuffle.partitions": shuffle_partitions}
    )
    shuffles = shuffled_columns(jobs.net_daily_payments(session, small))
    assert sum("term_price_value" in columns for columns in shuffles) == 1


@pytest.mark.parametrize("tables", ["awkward", "empty"])
def test_large_ledger_netting_handles_nulls_duplicates_and_empty_input(
    spark, request, tables
):
    session = clone_session(spark, LARGE_INPUT_CONF | {ROWS_PER_TASK_CONF: 400})
    data_dir = request.getfixturevalue(tables)
    assert_tables_equal(
        jobs.net_daily_payments(session, data_dir),
        query(data_dir, render_reference_sql("net_daily_payments")),
    )


@pytest.mark.parametrize(
    "crowded", [{"subscription_id": 1}, {"subscription_id": None, "user_id": None}]
)
def test_large_ledger_netting_balances_partitions_with_skewed_key(
    spark, tmp_path, crowded
):
    ledger = [make_payment("2025-03-02", subscription_id=n) for n in range(2, 202)]
    ledger += [
        make_payment("2025-03-02", term_price_value=float(n), **crowded)
        for n in range(200)
    ]
    data_dir = write_tables(
        tmp_path,
        transaction_log=ledger * 2,
        subscription_snapshots=[make_subscription(1)],
    )
    conf = {
        KEY_BYTES_PER_TASK_CONF: "16k",
        "spark.sql.adaptive.enabled": "false",
        MAX_SPLIT_BYTES_CONF: "4k",
    }
    payments = jobs.net_daily_payments(clone_session(spark, conf), data_dir)
    assert max(payments.rdd.glom().map(len).collect()) < 50
    assert_tables_equal(
        payments, query(data_dir, render_reference_sql("net_daily_payments"))
    )


def test_explode_copies_spreads_high_fanout_row_across_partitions(spark):
    exploded = explode_copies(
        make_df(spark, "id int, copies bigint", [(1, 1), (2, 805)]),
        most_copies=805,
        block=10,
    )
    assert sorted(exploded.groupBy("id").count().collect()) == [(1, 1), (2, 805)]
    assert (
        max(
            row["count"]
            for row in exploded.groupBy(spark_partition_id()).count().collect()
        )
        < 150
    )


def test_refund_forecast_average_excludes_months_without_refunds(spark, tmp_path):
    ledger = [
        make_payment("2025-06-03", -10),
        make_payment("2025-06-25", -10),
        make_payment("2025-09-30 23:59", -20),
    ]
    data_dir = write_tables(
        tmp_path, transaction_log=[*ledger, make_payment("2025-10-01", -500)]
    )
    forecast = jobs.refund_forecast(spark, data_dir, DEFAULT_CONFIG.with_horizon(2))
    assert values(forecast, "refund_amount", "yearmonth") == pytest.approx(
        [-10, -20, -15, -15]
    )


def test_backtest_forecasts_from_data_up_to_cutoff_and_sums_absolute_errors_across_offers(
    spark, tmp_path
):
    ledger = [make_payment("2025-08-05", 49, subscription_id=n) for n in range(10)]
    ledger += [
        make_payment("2025-09-05", 20, subscription_id=20),
        make_payment("2025-10-05", 25, geo="US"),
    ]
    ledger += [
        make_payment(f"2025-{month}-20", amount)
        for month, amount in (("06", -2), ("08", -4), ("09", -10))
    ]
    backtest = jobs.offer_refund_backtest(
        spark, write_tables(tmp_path, transaction_log=ledger), past_months=2
    )
    offers, refunds = collect_sorted(backtest.where("cutoff_month = '2025-08-01'"))
    # The five-month average overestimates offers priced at 49 by two and underestimates those priced at 20 by one.
    assert offers[:5] == ("offers", date(2025, 8, 1), "UK", date(2025, 9, 1), 1)
    assert offers[5:] == pytest.approx(
        (12 * 49 / 12, (10 * 49 + 20) / 12, (2 * 49 + 20) / 12)
    )
    assert refunds[4:] == (1, -3, -10, 7)
    july_backtest = backtest.where("cutoff_month = '2025-07-01'").select(
        "forecast_name", "months_ahead", "forecast_amount"
    )
    assert collect_sorted(july_backtest) == [
        ("offers", 1, 0),
        ("offers", 2, 0),
        ("refunds", 1, -2),
        ("refunds", 2, -2),
    ]
