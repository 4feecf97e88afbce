from dataclasses import replace
from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException

from runrate import DEFAULT_CONFIG, TermRule
from runrate.operators.acquisition import NEW_COHORT_KEYS, require_unique_cohorts
from runrate.plans.acquisition import jobs
from tests.building import make_df, make_subscription, values, write_tables


@pytest.fixture(scope="module")
def planned(tmp_path_factory):
    """Write inputs with three UK signups and one US signup in the last actual month, and traffic for two later months."""
    signups = [
        make_subscription(n, start_date="2025-09-05", geo=geo)
        for n, geo in enumerate(["UK", "UK", "UK", "US"])
    ]
    return write_tables(
        tmp_path_factory.mktemp("planned"),
        subscription_snapshots=signups,
        traffic_plan=[("2026-02-01", 100_000, 20_000), ("2027-02-01", 100_000, 20_000)],
        channel_cvr=[("article_gate", 0.5), ("promo", 0.25)],
        channel_share=[
            ("article_gate", 50),
            ("promo", 20),
            ("Navigation", 20),
            ("Direct", 10),
        ],
        signup_uplift=[("2026-02-14", 150), ("2025-11-01", 40)],
    )


def cohort_sizes(plan, geo):
    return {
        row.signup_cohort: row.active_users
        for row in plan
        if row.geo == geo and row.month_index == 0
    }


def test_derived_channels_apply_only_in_configured_months(spark, planned):
    totals = {
        row.plan_month: row.total_signups
        for row in jobs.planned_signups(spark, planned).collect()
    }
    assert [
        totals[date(2026, 2, 1)],
        totals[date(2026, 3, 1)],
        totals[date(2027, 2, 1)],
    ] == [850, 0, 550]


def test_uplift_is_added_with_or_without_planned_traffic(spark, planned):
    totals = {
        row.plan_month: row.total_signups
        for row in jobs.uplifted_signups(spark, planned).collect()
    }
    assert [totals[date(2025, 11, 1)], totals[date(2026, 2, 1)]] == [40, 1000]


def test_plan_overrides_trend_even_when_zero_and_rounds_half_to_even(spark, planned):
    plan = jobs.acquisition_plan(spark, planned).collect()
    months = [date(2025, 12, 1), date(2026, 1, 1), date(2026, 2, 1), date(2027, 1, 1)]
    assert [cohort_sizes(plan, "UK")[month] for month in months] == [3, 0, 638, 3]
    assert [cohort_sizes(plan, "US")[month] for month in months] == [1, 0, 212, 1]


def test_withdrawn_term_signups_are_not_reallocated(spark, planned):
    config = replace(DEFAULT_CONFIG, withdrawn_terms=(TermRule(geo=("US",)),))
    plan = jobs.acquisition_plan(spark, planned, config).collect()
    assert set(cohort_sizes(plan, "US").values()) == {0}
    assert cohort_sizes(plan, "UK")[date(2026, 2, 1)] == 638


def test_monthly_signups_are_spread_evenly_across_days(spark, planned):
    daily_df = jobs.daily_signups(spark, planned).where(
        "geo = 'US' AND trunc(acquisition_date, 'month') = '2026-02-01'"
    )
    assert values(daily_df, "daily_acquisition", "acquisition_date") == [212 / 28] * 28


def test_duplicate_cohorts_for_same_term_and_month_raise(spark):
    cohorts = make_df(
        spark,
        "subscription_snapshots",
        [make_subscription(1, geo=None), make_subscription(2, geo=None)],
    )
    with pytest.raises(
        SparkRuntimeException,
        match="two new cohorts for DIGITAL Subscriber,year,,GBP99.00",
    ):
        require_unique_cohorts(cohorts.select(*NEW_COHORT_KEYS)).count()
