from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest

from runrate import DEFAULT_CONFIG, SCENARIOS, TermRule


def test_default_calendar():
    assert (DEFAULT_CONFIG.forecast_start, DEFAULT_CONFIG.horizon) == (
        date(2025, 10, 1),
        27,
    )
    assert DEFAULT_CONFIG.with_horizon(4).forecast_end == date(2026, 1, 1)


def test_rolled_to_advances_calendar_and_preserves_horizon():
    rolled = DEFAULT_CONFIG.rolled_to(date(2026, 1, 31))
    assert (rolled.last_actual, rolled.current_month) == (
        date(2025, 12, 1),
        date(2026, 1, 1),
    )
    assert (rolled.mask_from, rolled.horizon) == (date(2026, 2, 1), 27)


@pytest.mark.parametrize("scenario", SCENARIOS)
def test_config_round_trips_through_json(scenario):
    config = replace(DEFAULT_CONFIG, **SCENARIOS[scenario])
    assert DEFAULT_CONFIG.with_json(config.to_json()) == config


def test_json_overrides_only_specified_keys():
    config = DEFAULT_CONFIG.with_json(
        '{"offer_prices": [9.99], "withdrawn_terms": [{"geo": "US"}]}'
    )
    assert config == replace(
        DEFAULT_CONFIG,
        offer_prices=(Decimal("9.99"),),
        withdrawn_terms=(TermRule(geo=("US",)),),
    )


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ('{"los_rate": 0.5}', "unknown settings: los_rate"),
        ('{"loss_rate": 80}', "loss_rate"),
        ('{"last_actual": "2025-09-30"}', "first day of a month"),
        ('{"forecast_end": "2025-09-01"}', "before forecast_end"),
        ('{"cohort_weights": []}', "must be positive"),
        ('{"tail_months": -1}', "negative"),
        ('{"flash_cadences": {"month": 0}}', "at least a month"),
    ],
)
def test_rejects_invalid_settings(text, complaint):
    with pytest.raises(ValueError, match=complaint):
        DEFAULT_CONFIG.with_json(text)
