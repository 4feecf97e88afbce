from datetime import date, timedelta

from runrate import TermRule
from runrate.functions.calendar import (
    month_sequence,
    months_apart,
    months_within,
    add_months_clamped,
    add_months_start,
)
from runrate.functions.labels import (
    map_label,
    matches_any_rule,
    extract_price,
    segment_label,
)
from runrate.functions.numbers import finite_or_null, parse_decimal
from tests.building import make_df


def evaluate(spark, schema, rows, expression):
    return [row[0] for row in make_df(spark, schema, rows).select(expression).collect()]


def test_months_apart_counts_month_boundaries(spark):
    rows = [
        ("2025-01-31", "2025-02-01"),
        ("2025-01-01", "2025-01-31"),
        ("2025-01-01", "2024-12-31"),
        (None, None),
    ]
    assert evaluate(spark, "a date, b date", rows, months_apart("a", "b")) == [
        1,
        0,
        -1,
        None,
    ]


def test_month_sequence_is_empty_for_reversed_range(spark):
    assert (
        spark.range(1)
        .select(month_sequence(date(2025, 2, 1), date(2025, 1, 1)))
        .first()[0]
        == []
    )


def test_month_arithmetic_on_dates():
    assert add_months_start(date(2025, 1, 31), -1) == date(2024, 12, 1)
    assert add_months_clamped(date(2024, 5, 31), -3) == date(2024, 2, 29)
    assert months_within([date(2025, 3, 1)], timedelta(days=-29)) == {
        date(2025, month, 1) for month in (1, 2, 3)
    }


def test_parse_decimal_accepts_only_plain_decimals(spark):
    valid_cases = {"99": 99, " 99.00 ": 99, "-.5": -0.5, "+7.": 7}
    expected = valid_cases | dict.fromkeys(
        ["9,49", "n/a", "", "1e3", "NaN", "Infinity", "1d", "0x1p3", "1\n", None]
    )
    actual = evaluate(
        spark, "text string", [(text,) for text in expected], parse_decimal("text")
    )
    assert actual == list(expected.values())


def test_non_finite_values_become_null(spark):
    rows = [(float(text),) for text in ("1.5", "nan", "inf", "-inf")]
    assert evaluate(spark, "x double", rows, finite_or_null("x")) == [
        1.5,
        None,
        None,
        None,
    ]


def test_extract_price_returns_first_number_in_label(spark):
    rows = [("GBP99.00",), ("GBP1,200.00",), ("No trial",), (None,)]
    assert evaluate(spark, "label string", rows, extract_price("label")) == [
        99,
        1,
        0,
        0,
    ]


def test_map_label_requires_exact_match(spark):
    rows = [("UK",), ("uk",), (None,)]
    assert evaluate(spark, "geo string", rows, map_label("geo", {"UK": "GBP"})) == [
        "GBP",
        None,
        None,
    ]


def test_matches_any_rule_requires_all_conditions_of_one_rule(spark):
    rules = [TermRule(geo=("UK",), term_cadence=("year",)), TermRule(geo=("US",))]
    rows = [("UK", "year"), ("UK", "month"), ("US", None)]
    assert evaluate(
        spark, "geo string, term_cadence string", rows, matches_any_rule(rules)
    ) == [True, False, True]
    assert (
        evaluate(spark, "geo string, term_cadence string", rows, matches_any_rule([]))
        == [False] * 3
    )


def test_segment_label_renders_null_as_empty_field(spark):
    assert evaluate(
        spark, "a string, b string", [(None, "x,y")], segment_label(["a", "b"])
    ) == [",x,y"]
