from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql.functions import col, expr, lit

from runrate import DEFAULT_CONFIG
from runrate.keys import BILLING_KEYS
from runrate.operators import billing
from runrate.operators.quality import ReconciliationError
from runrate.plans.flash import jobs
from runrate.plans.quality.jobs import revenue_reconciliation, sample_term_audit
from tests.building import ANNUAL_TERM, make_payment, values, write_tables
from tests.comparing import assert_tables_equal


@pytest.fixture(scope="module")
def quarterly(tmp_path_factory):
    """Write a ledger with quarterly payments of 30: two in January, then one payment and one refund in February."""
    transactions = [
        ("2025-01-05", 30, "A"),
        ("2025-01-06", 30, "B"),
        ("2025-02-05", 30, "C"),
        ("2025-02-07", -30, "A"),
    ]
    ledger = [
        make_payment(day, amount, user_id=user, term_cadence="quarter")
        for day, amount, user in transactions
    ]
    return write_tables(tmp_path_factory.mktemp("quarterly"), transaction_log=ledger)


def test_payments_are_amortised_over_cadence_and_refunds_recognised_immediately(
    spark, quarterly
):
    actuals_df = jobs.flash_actuals(spark, quarterly)
    assert values(
        actuals_df.where("tax_type = 'payment'"), "amortised_revenue", "year_month"
    ) == [20, 30, 30, 10]
    assert values(
        actuals_df.where("tax_type = 'refund'"), "amortised_revenue", "year_month"
    ) == [-30, 0, 0]


def test_deferred_revenue_closes_at_exactly_zero(spark, quarterly):
    assert values(
        jobs.deferred_revenue(spark, quarterly), "closing_deferred", "year_month"
    ) == [40, 40, 10, 0]


def test_month_index_and_lookback_are_relative_to_as_of_date(spark, quarterly):
    config = replace(DEFAULT_CONFIG, as_of=date(2025, 4, 20), lookback_months=2)
    billed_df = jobs.billed_users(spark, quarterly, config)
    assert billed_df.select("month_index", "year_month").distinct().collect() == [
        (3, date(2025, 2, 1))
    ]


def test_amortisation_error_is_reported_and_fails_month_end(
    spark, tmp_path, monkeypatch
):
    data_dir = write_tables(tmp_path, transaction_log=[make_payment("2025-09-05")])
    monkeypatch.setattr(
        billing, "earnings", lambda billed_users, paying_users: lit(1.0)
    )
    assert [
        row.is_reconciled for row in revenue_reconciliation(spark, data_dir).collect()
    ] == [False, False]
    with pytest.raises(ReconciliationError):
        jobs.flash_month_end(spark, data_dir)


@pytest.mark.parametrize(("day", "added"), [("2025-10-17", 28), ("2026-02-17", 22)])
def test_new_users_are_extrapolated_at_daily_rate(spark, tmp_path, day, added):
    ledger = [make_payment(day, user_id=f"U{n}", start_date=day) for n in range(34)]
    config = replace(DEFAULT_CONFIG, as_of=date.fromisoformat(day))
    (line,) = jobs.month_end_lines(
        spark, write_tables(tmp_path, transaction_log=ledger), config
    ).collect()
    assert (line.added_users, line.forecasted_amortised_revenue) == pytest.approx(
        (added, (34 + added) * 99 / 12)
    )


def test_renewals_are_assigned_to_first_matching_line_only(spark, tmp_path):
    due_subscription = ANNUAL_TERM | {
        "month_index": 9,
        "next_billing_date": "2025-10-25",
    }
    data_dir = write_tables(
        tmp_path,
        transaction_log=[
            make_payment("2025-07-15", term_name=name) for name in ("a", "B")
        ],
        subscriptions_current=[
            due_subscription | {"subscription_id": n} for n in range(10)
        ],
        external_curves=[
            (9, "UK", "year", "Current Annual", 0.8),
            (10, "UK", "year", "Current Annual", 0.6),
        ],
    )
    assert values(
        jobs.month_end_lines(spark, data_dir), "added_users", "term_name"
    ) == [7.5, 0]


@pytest.mark.parametrize(
    ("later_bills", "bases"), [([], []), ([make_payment("2025-12-05")], [0])]
)
def test_lapsed_series_has_month_end_line_only_if_billing_resumes(
    spark, tmp_path, later_bills, bases
):
    data_dir = write_tables(
        tmp_path, transaction_log=[make_payment("2019-01-05"), *later_bills]
    )
    assert [
        line.user_base for line in jobs.month_end_lines(spark, data_dir).collect()
    ] == bases


def test_single_month_paying_user_base_matches_filtered_full_history(spark, awkward):
    billed_df = jobs.billed_users(spark, awkward)
    month = date(2025, 6, 1)
    all_months_df = billing.build_paying_user_base(billed_df, BILLING_KEYS)
    assert_tables_equal(
        billing.build_paying_user_base_for_month(billed_df, month, BILLING_KEYS),
        all_months_df.where(col("year_month") == month),
    )


def test_audit_covers_all_rows_of_sampled_term_and_amount(spark, awkward):
    audit_dfs = [sample_term_audit(spark, awkward, seed=seed) for seed in (0, 0, 1)]
    sampled_key, same_seed_key, other_seed_key = (df.first()[:2] for df in audit_dfs)
    assert sampled_key == same_seed_key != other_seed_key

    is_sampled = (col("term_id") == sampled_key[0]) & (
        col("summed_local_price") == sampled_key[1]
    )
    grouped_actuals = (
        jobs.flash_actuals(spark, awkward)
        .where(is_sampled)
        .groupBy("term_id", "summed_local_price", "year_month")
    )
    assert_tables_equal(
        audit_dfs[0],
        grouped_actuals.agg(
            expr("sum(user_count) AS user_count"),
            expr("sum(user_base) AS user_base"),
            expr(
                "CAST(sum(user_count) * summed_local_price AS decimal(28,2)) AS billed_cash"
            ),
            expr("sum(amortised_revenue) AS amortised_revenue"),
            expr("true AS is_reconciled"),
        ),
    )


@pytest.mark.parametrize("later_bills", [[], [make_payment("2025-11-05")]])
@pytest.mark.parametrize("term_type", ["Current Annual", None])
def test_amortisation_error_in_long_expired_bill_fails_month_end(
    spark, tmp_path, monkeypatch, later_bills, term_type
):
    ledger = [
        make_payment("2019-03-05", -50, term_type=term_type),
        make_payment("2025-10-05"),
        *later_bills,
    ]
    data_dir = write_tables(tmp_path, transaction_log=ledger)
    original_earnings = billing.earnings
    # Inject a bug that recognises a refund in every month of its billing period.
    monkeypatch.setattr(
        billing,
        "earnings",
        lambda billed_users, paying_users: original_earnings(
            paying_users, paying_users
        ),
    )
    with pytest.raises(ReconciliationError):
        jobs.flash_month_end(spark, data_dir)
