"""Tests that sketch-based estimates match exact results within their stated error bounds."""

import pytest

from runrate.crosscheck import render_reference_sql
from runrate.operators.customers import estimate_paying_users, find_heavy_hitters
from runrate.plans.customers import jobs
from tests.comparing import assert_tables_equal, query


def make_completed_payments(spark, num_rows, user_id_expr):
    """Build a synthetic ledger. `user_id_expr` is a SQL expression over the row number, `id`."""
    return spark.range(0, num_rows, 1, 8).selectExpr(
        f"string({user_id_expr}) AS user_id",
        "'UK' AS geo",
        "'completed' AS transaction_status",
        "make_timestamp_ntz(2025, int(id % 2 + 1), 1, 0, 0, 0) AS paid_at",
        "1 AS local_price",
    )


@pytest.mark.parametrize("data", ["medium", "awkward", "empty"])
def test_paying_user_estimates_are_exact_at_low_cardinality(request, spark, data):
    data_dir = request.getfixturevalue(data)
    assert_tables_equal(
        jobs.approx_paying_users(spark, data_dir),
        query(data_dir, render_reference_sql("exact_paying_users")),
    )


def test_high_cardinality_estimates_are_within_tolerance_and_ignore_duplicates(spark):
    ledger = make_completed_payments(spark, 400_000, "id")
    estimates = sorted(estimate_paying_users(ledger).drop("payment_rows").collect())
    assert [row.monthly_users for row in estimates] == pytest.approx(
        [200_000, 200_000], rel=0.03
    )
    assert [row.trailing_users for row in estimates] == pytest.approx(
        [200_000, 400_000], rel=0.03
    )
    estimates_with_duplicates = estimate_paying_users(
        ledger.union(ledger).repartition(3)
    )
    assert sorted(estimates_with_duplicates.drop("payment_rows").collect()) == estimates


@pytest.mark.parametrize("data", ["large", "awkward", "empty"])
def test_spend_quantiles_are_observed_values_within_rank_error(request, spark, data):
    data_dir = request.getfixturevalue(data)
    exact = query(data_dir, render_reference_sql("sorted_spends")).to_pylist()
    spends_by_group = {
        (row["currency"], row["first_year"]): row["spends"] for row in exact
    }
    estimates = jobs.approx_spend_quantiles(spark, data_dir).collect()
    assert len(estimates) == len(spends_by_group)
    for row in estimates:
        spends = spends_by_group[row.currency, row.first_year]
        assert (row.user_count, row.total_spend) == (len(spends), sum(spends))
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = (rank for rank, spend in enumerate(spends, 1) if spend == estimate)
            assert any(
                abs(rank - quantile * len(spends)) <= 1 + len(spends) / 1000
                for rank in ranks
            )


def test_finds_heavy_hitter_at_exact_threshold_in_long_tail_data(spark):
    ledger = make_completed_payments(
        spark,
        100_000,
        "CASE WHEN id % 200 = 0 THEN -1 WHEN id % 201 = 1 THEN -2 ELSE id END",
    )
    assert find_heavy_hitters(ledger).collect() == [("-1", 100_000, 500)]
