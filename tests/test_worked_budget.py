"""Tests that check each report against hand-calculated results for a small dataset.

Students pay 4 EUR a month. Eight signed up in June, of whom four churned after two months, and four signed up in
September. Every cohort therefore has 50% churn in month 2 and none in other months. Actual signups of 8, 0, 0, 4 give
a forecast of 2, 2, 3, 2, and the traffic plan overrides January's value with 10. The EUR to GBP rate is 0.50, rising
to 0.75 on 5 October.
"""

from dataclasses import replace
from datetime import date
from decimal import Decimal
from math import sqrt

import pytest

from runrate import DEFAULT_CONFIG
from runrate.cli import discover_jobs
from runrate.functions.calendar import add_months_start
from tests.building import (
    ANNUAL_TERM,
    collect_sorted,
    make_payment,
    make_subscription,
    values,
    write_tables,
)

JOBS = discover_jobs()
CONFIG = replace(
    DEFAULT_CONFIG, tail_months=2, derived_end=date(2026, 1, 1)
).with_horizon(4)
JUN, JUL, AUG, SEP, OCT, NOV, DEC, JAN = (
    add_months_start(date(2025, 6, 1), n) for n in range(8)
)
STUDENT_FIELDS = {
    "package_type": "Student Subscription",
    "term_type": "Student",
    "geo": "EUR",
    "currency": "EUR",
    "payment_currency": "EUR",
    "term_cadence": "month",
    "term_price": "EUR4.00",
    "trial_price": "No trial",
    "trial_duration": "No trial",
    "trial_cadence": "No trial",
    "trial_duration_months": None,
    "trial_price_value": None,
}


def student_subscription(subscription_id, start, expires, **overrides):
    return make_subscription(
        subscription_id,
        expires,
        start_date=start,
        term_price_value="4",
        **STUDENT_FIELDS | overrides
    )


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    due_subscription = (
        ANNUAL_TERM
        | STUDENT_FIELDS
        | {"month_index": 2, "next_billing_date": "2025-10-20"}
    )
    transactions = [
        ("2025-09-10", 4, "A"),
        ("2025-10-10", 4, "A"),
        ("2025-09-10", 4, "B"),
        ("2025-09-12", -4, "B"),
    ]
    data_dir = write_tables(
        tmp_path_factory.mktemp("students"),
        subscription_snapshots=[
            *(
                student_subscription(
                    n, "2025-06-10", "2025-08-10", run_date="2025-07-17"
                )
                for n in range(8)
            ),
            *(
                student_subscription(
                    n, "2025-06-10", "2025-08-10" if n < 4 else "2026-06-10"
                )
                for n in range(8)
            ),
            *(
                student_subscription(n, "2025-09-10", "2026-06-10")
                for n in range(8, 12)
            ),
        ],
        subscriptions_current=[
            due_subscription | {"subscription_id": n} for n in range(4)
        ],
        transaction_log=[
            make_payment(day, amount, user_id=user_id, **STUDENT_FIELDS)
            for day, amount, user_id in transactions
        ],
        fx_rates=[
            ("2025-01-01", "EUR", 0.5),
            ("2025-10-05", "EUR", 0.75),
            ("2025-10-18", "EUR", 9.0),
        ],
        traffic_plan=[("2026-01-01", 1000, 200)],
        channel_cvr=[("article_gate", 0.5), ("promo", 1.0)],
        channel_share=[("article_gate", 50.0), ("Navigation", 20.0), ("Direct", 10.0)],
        external_curves=[
            (2, "EUR", "month", "Student", 0.9),
            (3, "EUR", "month", "Student", 0.6),
        ],
    )
    return lambda job_name, **kwargs: JOBS[job_name](
        spark, data_dir, config=CONFIG, **kwargs
    )


def test_fx_rates_are_held_constant_after_run_date(run):
    rates_df = run("fx_daily_rates").where(
        "rate_date IN ('2024-12-31', '2025-10-04', '2025-10-05', '2026-01-01')"
    )
    assert values(rates_df, "gbp_conversion", "rate_date") == [None, 0.5, 0.75, 0.75]


def test_retention_curve_halves_in_month_two(run):
    curve_key = {
        "package_type": "Student Subscription",
        "trial_duration_months": 0,
        "term_cadence": "month",
    }
    assert (
        values(
            run("curve_drilldown", curve=curve_key),
            "retention_curve_rate",
            "month_index",
        )
        == [1, 1] + [0.5] * 5
    )
    std_error = 0.5 * sqrt(4 / (8 * 4))
    band = run("curve_confidence_bands").where("month_index = 2").first()
    assert band[4:] == pytest.approx(
        (8, 4, 0, 0.5, std_error, 0.5 - 1.96 * std_error, 0.5 + 1.96 * std_error)
    )


def test_subscriber_base_ends_at_last_month_of_actuals(run):
    monthly_base = collect_sorted(
        run("monthly_subscriber_base"), "calendar_month", "active_users", "signups"
    )
    assert monthly_base == [(JUN, 8, 8), (JUL, 8, 0), (AUG, 4, 0), (SEP, 8, 4)]
    daily_changes_df = run("daily_subscriber_base").where("started + ended > 0")
    assert collect_sorted(
        daily_changes_df, "base_date", "started", "ended", "active_subscriptions"
    ) == [
        (date(2025, 6, 10), 8, 0, 8),
        (date(2025, 8, 10), 0, 4, 4),
        (date(2025, 9, 10), 4, 0, 8),
    ]


def test_traffic_plan_overrides_trend_forecast_in_january(run):
    channels = collect_sorted(run("channel_signups"), "channel", "signups")
    assert channels == [
        ("Direct", 1),
        ("Navigation", 2),
        ("article_gate", 5),
        ("promo", 2),
    ]
    assert collect_sorted(run("term_mix"), "recent_signups", "signup_share") == [
        (12, 1)
    ]
    assert values(run("signup_trend_forecast"), "signups", "signup_cohort") == [
        2,
        2,
        3,
        2,
    ]
    assert collect_sorted(run("plan_merge_audit"))[2:] == [
        (DEC, "trend_only", 1, 3, 0, 3),
        (JAN, "overridden", 1, 2, 10, 10),
    ]


def test_backtests_do_not_leak_future_data(run):
    signups = collect_sorted(run("signup_backtest"))
    assert len(signups) == 78 and signups[-1] == (AUG, SEP, 1, 3, 4, 1, 0.25)
    assert (JUN, JUL, 1, 8, 0, 8, None) in signups
    retention_df = run("retention_backtest", since=date(2025, 7, 17))
    assert [row[2:] for row in collect_sorted(retention_df)] == [
        (JUL, 8, 8, 1),
        (AUG, 8, 4, 2),
        (SEP, 8, 4, 2),
    ]


def test_only_june_cohort_extends_beyond_observed_curve(run):
    gaps = [row[3:] for row in collect_sorted(run("curve_coverage_gaps"))]
    assert gaps == [("flat_tail", 5, NOV, 8, 24), ("past_tail", 7, JAN, 4, 12)]


def test_cohort_with_null_cadence_has_no_curve(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        subscription_snapshots=[
            student_subscription(1, "2024-01-10", "2026-06-10", term_cadence=None)
        ],
    )
    assert [
        row[2:]
        for row in collect_sorted(JOBS["curve_coverage_gaps"](spark, data_dir, CONFIG))
    ] == [(None, "no_curve", 21, OCT, 4, 0)]


def test_reports_include_every_cohort_and_month_from_october(run):
    standard_df = run("publish_standard_report")
    january_df = standard_df.where("calendar_month = '2026-01-01'")
    assert standard_df.count() == 18 and values(
        january_df, "predicted_active_users", "signup_cohort"
    ) == [4, 2, 1, 1, 3, 10]
    october_df = run("publish_base_report").where("calendar_month = '2025-10-01'")
    assert collect_sorted(october_df, "month_index", "is_trialist", "acquisition") == [
        (0, "False", 2),
        (1, "False", None),
        (4, "False", None),
    ]
    assert collect_sorted(run("publish_budget_workbook")) == [
        ("acquisition", 4, OCT, JAN, 17),
        ("offers", 0, None, None, 0),
        ("refunds", 5, SEP, JAN, -13),
        ("standard", 23, JUN, JAN, 205),
    ]


def test_due_renewals_are_forecast_from_observed_and_external_curves(run):
    assert [row[-3:] for row in collect_sorted(run("expected_renewals"))] == [
        (4, 0.5, 2)
    ]
    assert [row[-5:] for row in collect_sorted(run("ratio_renewals"))] == [
        (OCT, 2, 4, 4, Decimal("2.67"))
    ]
    assert [row[-3:] for row in collect_sorted(run("renewal_ranking"))] == [
        (4, Decimal("2.67"), 1)
    ]
    assert collect_sorted(
        run("month_end_base_ranking"), "geo", "forecasted_user_base", "row_no"
    ) == [("EUR", 1, 1)]


def test_october_forecast_has_two_renewals_and_two_signups_prorated_daily(run):
    upcoming = collect_sorted(
        run("flash_upcoming"), "row_kind", "due_date", "user_count", "due_users"
    )
    expected_signups = [
        ("signup", date(2025, 10, day), None, 2 / 31) for day in range(1, 32)
    ]
    assert upcoming == [("renewal", date(2025, 10, 20), 4, 2), *expected_signups]
    revenue = collect_sorted(
        run("upcoming_revenue"),
        "row_kind",
        "unpriced_users",
        "gbp_cash",
        "gbp_amortised_revenue",
    )
    assert revenue == [("renewal", 0, 4, 4), *[("signup", 0, 4 / 31, 4 / 31)] * 15]


def test_constant_signups_give_flat_forecast_and_duplicate_cohort_seeds_are_reported(
    spark, tmp_path
):
    rows = [
        student_subscription(n, add_months_start(SEP, -(n // 2)), "2026-06-10")
        for n in range(96)
    ]
    data_dir = write_tables(
        tmp_path,
        subscription_snapshots=[rows[0] | {"payment_currency": "GBP"}, *rows[1:]],
    )
    forecast_df = JOBS["seasonal_signup_forecast"](spark, data_dir, CONFIG)
    assert values(forecast_df, "signups", "signup_cohort") == pytest.approx([2] * 4)
    assert [
        row[-3:]
        for row in collect_sorted(JOBS["duplicate_cohort_seeds"](spark, data_dir))
    ] == [(SEP, 2, 2)]
