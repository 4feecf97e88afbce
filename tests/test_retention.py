from dataclasses import replace
from datetime import date

import pytest

from runrate import DEFAULT_CONFIG
from runrate.functions.numbers import total
from runrate.keys import COHORT_KEYS, CURVE_KEYS
from runrate.operators.cohorts import (
    get_seeds_from_counts,
    build_cohort_seeds,
    count_cohort_subscriptions,
)
from runrate.operators.survival import (
    add_confidence_bands,
    fit_curves,
    build_life_table,
)
from runrate.plans.inputs import load_lifetimes
from runrate.plans.retention import jobs
from runrate.sources import Sources
from tests.building import make_df, make_subscription, values, write_tables
from tests.comparing import assert_tables_equal


def make_observations(spark, pairs):
    return make_df(
        spark, "curve int, duration int, churned int", [(0, *pair) for pair in pairs]
    )


@pytest.mark.parametrize(
    ("pairs", "tail", "shares", "steps"),
    [
        (
            [(0, 1), (1, 1), (1, 0), (3, 1), (4, 0)],
            0,
            [0.8, 0.6, 0.6, 0.3, 0.3],
            [None, 0.75, 1, 0.5, 1],
        ),
        ([(1, 1), (1, 1)], 1, [1, 0, 0], [None, 0, None]),
        ([(-1, 1), (1, 0)], 0, [0.5, 0.5], [None, 1]),
        ([(-1, 1)], 24, [], []),
    ],
)
def test_kaplan_meier_curves(spark, pairs, tail, shares, steps):
    curve = fit_curves(make_observations(spark, pairs), tail, ["curve"])
    assert values(curve, "retention_curve_rate", "month_index") == pytest.approx(shares)
    assert values(curve, "piecewise_retention_rate", "month_index") == pytest.approx(
        steps
    )


def test_standard_error_is_binomial_without_censoring(spark):
    life_table = build_life_table(
        make_observations(spark, [(0, 1)] * 2 + [(1, 1)] * 3 + [(2, 1)] * 5), ["curve"]
    )
    std_errors = values(
        add_confidence_bands(life_table, ["curve"]), "std_error", "month_index"
    )
    assert std_errors == pytest.approx(
        [(0.8 * 0.2 / 10) ** 0.5, (0.5 * 0.5 / 10) ** 0.5, None]
    )


def test_lifetime_excludes_unpaid_days(spark, tmp_path):
    rows = [
        make_subscription(1, "2025-11-05", status="Payment Failure"),
        make_subscription(2, "2025-10-17"),
        make_subscription(3, None),
    ]
    observations = jobs.survival_observations(
        spark, write_tables(tmp_path, subscription_snapshots=rows)
    )
    assert sorted(
        observations.select(
            "subscription_id", "adjusted_expiry", "duration", "churned"
        ).collect()
    ) == [
        (1, date(2025, 10, 8), 9, 1),
        (2, date(2025, 10, 17), 9, 0),
        (3, None, 9, 0),
    ]


def test_higher_loss_rate_churns_superset_of_subscribers(spark, tmp_path):
    grace_period_rows = [
        make_subscription(
            n, "2025-10-30", subscription_grace_period_start_date="2025-10-02"
        )
        for n in range(100)
    ]
    data_dir = write_tables(tmp_path, subscription_snapshots=grace_period_rows)

    def get_churned_ids(rate):
        observations = jobs.survival_observations(
            spark, data_dir, replace(DEFAULT_CONFIG, loss_rate=rate)
        )
        return {
            row.subscription_id for row in observations.where("churned = 1").collect()
        }

    zero_rate_ids, low_rate_ids, high_rate_ids, full_rate_ids = map(
        get_churned_ids, (0, 0.07, 0.8, 1)
    )
    assert [
        len(zero_rate_ids),
        len(low_rate_ids),
        len(high_rate_ids),
        len(full_rate_ids),
    ] == [0, 7, 80, 100]
    assert low_rate_ids < high_rate_ids


def test_subscribers_are_active_until_expiry_month(spark, tmp_path):
    rows = [
        make_subscription(1, "2025-01-20"),
        make_subscription(2, "2025-03-10"),
        make_subscription(3, None),
    ]
    panel = jobs.cohort_panel(
        spark, write_tables(tmp_path, subscription_snapshots=rows)
    )
    assert values(panel, "active_users", "month_index") == [1, 1] + [0] * 34
    assert values(panel, "total_cohort_users", "month_index") == [3] * 36


def test_cohort_panel_uses_configured_run_date_and_horizon(spark, tmp_path):
    rows = [
        make_subscription(1, run_date="2025-04-17"),
        make_subscription(2, run_date="2025-04-17", start_date="2025-04-02"),
    ]
    config = DEFAULT_CONFIG.rolled_to(date(2025, 4, 17)).with_horizon(3)
    panel = jobs.cohort_panel(
        spark,
        write_tables(tmp_path, subscription_snapshots=[*rows, make_subscription(3)]),
        config,
    )
    assert values(panel, "active_users", "month_index") == [1, 1, 1, 1, 0, 0]


def test_cohort_seeds_match_seeds_derived_from_counts(spark, awkward):
    observations = load_lifetimes(Sources(spark, awkward), DEFAULT_CONFIG)
    seeds_from_counts = (
        get_seeds_from_counts(count_cohort_subscriptions(observations, DEFAULT_CONFIG))
        .groupBy(*COHORT_KEYS)
        .agg(total("total_cohort_users"))
    )
    assert_tables_equal(
        build_cohort_seeds(observations, DEFAULT_CONFIG), seeds_from_counts
    )


def test_sampled_curves_include_all_points(spark, medium):
    sample = jobs.sample_curves(spark, medium).collect()
    curves = jobs.retention_curves(spark, medium).collect()
    sampled_keys = {row[: len(CURVE_KEYS)] for row in sample}
    assert len(sampled_keys) == 15
    assert sorted(sample) == sorted(
        row for row in curves if row[: len(CURVE_KEYS)] in sampled_keys
    )


def test_seeded_loss_sampling_is_unbiased_for_ids_with_same_suffix(spark, tmp_path):
    rows = [
        make_subscription(
            100 * n, "2025-11-01", subscription_grace_period_start_date="2025-10-04"
        )
        for n in range(1000)
    ]
    data_dir = write_tables(tmp_path, subscription_snapshots=rows)

    def get_churned_ids(seed):
        observations = jobs.survival_observations(
            spark, data_dir, replace(DEFAULT_CONFIG, loss_seed=seed)
        )
        return {
            row.subscription_id for row in observations.where("churned = 1").collect()
        }

    assert len(get_churned_ids(None)) == 1000
    assert len(get_churned_ids(1)) == pytest.approx(800, abs=40) and get_churned_ids(
        1
    ) == get_churned_ids(1) != get_churned_ids(2)
