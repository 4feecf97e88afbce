from datetime import date
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql.functions import explode, expr, lit

from runrate import DEFAULT_CONFIG
from runrate.operators.grouping import aggregate_by_wide_keys
from runrate.operators.series import INTEGERS, MONTHS, densify, recursive_mean
from runrate.sources import Sources
from tests.building import make_df
from tests.comparing import assert_tables_equal

WEIGHTS = DEFAULT_CONFIG.cohort_weights


def forecast_series(spark, histories, weights, horizon, whole):
    history_df = spark.range(1).select(explode(lit(histories)).alias("history"))
    return [
        row[0]
        for row in history_df.select(
            recursive_mean("history", weights, horizon, whole=whole)
        ).collect()
    ]


@pytest.mark.parametrize(
    ("history", "weights", "whole", "expected"),
    [
        ([10, 20, 30, 40, 50, 60], WEIGHTS, True, [43, 46, 47]),
        ([2, 3], WEIGHTS, True, [2, 2, 2]),
        ([3, 4], WEIGHTS, True, [4, 4, 4]),
        ([99, 10, 20, 0, 5, 7], [1] * 5, True, [8, 8, 6, 7]),
        ([-10, None, -20], [1] * 6, False, [-15, -15]),
        ([5, None, None], [1] * 2, False, [None, None]),
    ],
)
def test_recursive_mean_uses_previous_forecasts_as_inputs(
    spark, history, weights, whole, expected
):
    assert forecast_series(spark, [history], weights, len(expected), whole) == [
        expected
    ]


def test_half_even_rounding_matches_exact_arithmetic(spark):
    rng = Random(1)
    histories = [
        [base + rng.randrange(4) for _ in range(rng.randint(1, 7))]
        for base in [0, 10**10] * 60
    ]
    expected = []
    for history in histories:
        series = list(history)
        for _ in range(27):
            pairs = list(zip(reversed(series), reversed(WEIGHTS), strict=False))
            series.append(
                round(
                    Fraction(
                        sum(value * weight for value, weight in pairs),
                        sum(w for _, w in pairs),
                    )
                )
            )
        expected.append(series[len(history) :])
    assert forecast_series(spark, histories, WEIGHTS, 27, whole=True) == expected


@pytest.mark.parametrize(
    ("bounds", "expected"),
    [
        ({}, [(2, 5, 5), (3, 0, 5), (4, 1, 6)]),
        ({"tail": 1}, [(2, 5, 5), (3, 0, 5), (4, 1, 6), (5, 0, 6)]),
        (
            {"start": 1, "end": 3, "leading": {"level": None}},
            [(1, 0, None), (2, 5, 5), (3, 0, 5)],
        ),
        ({"start": 5, "end": 6}, [(5, 0, 6), (6, 0, 6)]),
        ({"start": 5}, []),
    ],
)
def test_densify_forward_fills_levels_and_zero_fills_flows(spark, bounds, expected):
    series_df = make_df(
        spark,
        "key string, at int, flow int, level int",
        [(None, 2, 5, 5), (None, 4, 1, 6)],
    )
    assert (
        sorted(
            densify(series_df, ["key"], "at", INTEGERS, zero=["flow"], **bounds)
            .drop("key")
            .collect()
        )
        == expected
    )


def test_densify_uses_per_series_bounds(spark):
    series_df = make_df(
        spark,
        "key string, at date",
        [("a", "2024-12-01"), ("a", "2025-02-01"), ("b", "2020-01-01")],
    )
    months = [
        row.at for row in sorted(densify(series_df, ["key"], "at", MONTHS).collect())
    ]
    assert months == [
        date(2024, 12, 1),
        date(2025, 1, 1),
        date(2025, 2, 1),
        date(2020, 1, 1),
    ]


def test_aggregate_by_wide_keys_matches_group_by(spark, awkward):
    ledger_df = Sources(spark, awkward)["transaction_log"]
    keys = ["geo", "tax_rate", "package_type", "term_price_value"]
    count_expr = expr("count(*) AS rows")
    assert_tables_equal(
        aggregate_by_wide_keys(ledger_df, keys, count_expr),
        ledger_df.groupBy(*keys).agg(count_expr),
    )
    assert_tables_equal(
        aggregate_by_wide_keys(ledger_df, keys), ledger_df.select(*keys).distinct()
    )
