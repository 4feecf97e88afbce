"""Forecast configuration: all dates, weights and business rules. The library never reads the system clock."""

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field, fields, replace
from datetime import date
from decimal import Decimal
from typing import Any, Self, get_args, get_origin

from runrate.functions.calendar import month_diff, add_months_start


@dataclass(frozen=True)
class TermRule:
    """Filter that matches terms on exact label values. An empty field matches any label."""

    package_type: tuple[str, ...] = ()
    term_cadence: tuple[str, ...] = ()
    geo: tuple[str, ...] = ()
    term_price: tuple[str, ...] = ()
    trial_price: tuple[str, ...] = ()
    trial_duration: tuple[str, ...] = ()


# Months covered by one payment, by cadence label. Sub-monthly cadences recognise revenue in the month of payment.
CADENCE_MONTHS = {
    "day": 1,
    "week": 1,
    "2 week": 1,
    "month": 1,
    "quarter": 3,
    "6 month": 6,
    "year": 12,
    "3 year": 36,
}
BUDGET_CADENCE_MONTHS = CADENCE_MONTHS | {"No trial": 0, "Staging test": 0}
FLASH_CADENCE_MONTHS = CADENCE_MONTHS | {
    "No trial": 1,
    "7 month": 7,
    "Unclassified: 7 months": 1,
}

# Budget currency for each sales region.
GEO_CURRENCIES = {"UK": "GBP", "EUR": "EUR", "US": "USD"}

# Discounted offer prices for annual terms, regardless of currency.
OFFER_PRICES = tuple(
    map(Decimal, ("20.00", "25.00", "34.99", "40.99", "49.00", "74.99", "86.99"))
)

# Products currently on sale. Planned signups are allocated across these.
TERMS_ON_SALE = (
    TermRule(
        package_type=("DIGITAL Subscriber",),
        term_cadence=("month", "year"),
        term_price=(
            "GBP4.00",
            "EUR4.00",
            "GBP11.00",
            "EUR11.00",
            "GBP99.00",
            "EUR99.00",
        ),
        trial_price=("GBP1.00", "EUR1.00"),
        trial_duration=("6 month",),
    ),
    TermRule(
        package_type=("Consent Or Pay Only Subscriber", "Student Subscription"),
        term_cadence=("month",),
        term_price=("GBP1.00", "EUR1.00", "GBP4.00", "EUR4.00"),
        trial_price=("No trial",),
    ),
)

# Products that start with the main trial offer.
TRIAL_TERMS = (
    replace(
        TERMS_ON_SALE[0], term_price=("GBP11.00", "EUR11.00", "GBP99.00", "EUR99.00")
    ),
)

# Monthly terms that were sold at the annual price by mistake.
MISPRICED_IN_GBP = TermRule(
    geo=("EUR",), term_cadence=("month",), term_price=("GBP99.00",)
)
MISPRICED_IN_EUR = TermRule(
    geo=("EUR",), term_cadence=("month",), term_price=("EUR99.00",)
)

# Term type groups used in the month-end summary.
ONE_OFF_TERM_TYPES = ("Single Donation",)
DONATION_TERM_TYPES = ("Recurring Donations", "Single Donation")
SUBSCRIBER_TERM_TYPES = (
    "Current Annual",
    "Current Monthly",
    "Legacy Annual",
    "Legacy Monthly",
    "Student",
    "COP",
    "No Category",
)


@dataclass(frozen=True)
class ForecastConfig:
    """Configuration for a forecast run. Months are represented by their first day."""

    # Snapshot date to read, and the budget's inclusive cutoff for ledger rows and quotes.
    run_date: date = date(2025, 10, 17)
    # As-of date for the flash estimate.
    as_of: date = date(2025, 10, 17)
    # Actuals run from history_start through last_actual, and the forecast through forecast_end.
    history_start: date = date(2015, 1, 1)
    last_actual: date = date(2025, 9, 1)
    forecast_end: date = date(2027, 12, 1)
    # Prepaid access is excluded from actuals from this month on.
    mask_from: date = date(2025, 11, 1)
    # First month shown in reports that combine actuals and forecast.
    report_start: date = date(2025, 1, 1)

    # Grace period after a failed renewal, and the share of subscribers in it who are assumed to churn.
    grace_days: int = 28
    loss_rate: float = 0.8
    # Seed for hash-based sampling of churned subscribers. Set it if the last two digits of the ids are not random.
    loss_seed: int | None = None
    # Number of months to extend a retention curve by forward-filling its last value.
    tail_months: int = 24

    # Signup trend weights, oldest month first. Integers keep ties free of floating-point error.
    cohort_weights: tuple[int, ...] = (83, 83, 84, 250, 250, 250)
    # Months of recent signups used to compute each term's share of the plan.
    mix_months: int = 6
    # The traffic plan applies to dates after this one.
    traffic_after: date = date(2025, 12, 1)
    # Channels without page views of their own are scaled from the anchor channel within this month range.
    anchor_channel: str = "article_gate"
    derived_channels: tuple[str, ...] = ("Navigation", "Direct")
    derived_start: date = date(2026, 1, 1)
    derived_end: date = date(2026, 12, 1)
    # Whether to add marketing uplift to traffic-driven signups.
    use_uplift: bool = False
    terms_on_sale: tuple[TermRule, ...] = TERMS_ON_SALE
    trial_terms: tuple[TermRule, ...] = TRIAL_TERMS
    # Unplanned terms get no signups from the traffic plan; withdrawn terms get none from the trend either.
    unplanned_terms: tuple[TermRule, ...] = (MISPRICED_IN_GBP,)
    withdrawn_terms: tuple[TermRule, ...] = ()

    offer_prices: tuple[Decimal, ...] = OFFER_PRICES
    offer_history_start: date = date(2024, 1, 1)
    # Moving-average window sizes for the offer and refund forecasts.
    offer_window: int = 5
    refund_window: int = 6

    # Months of ledger history read by the flash. None reads the full history, which three-year terms require.
    lookback_months: int | None = None
    one_off_term_types: tuple[str, ...] = ONE_OFF_TERM_TYPES
    donation_term_types: tuple[str, ...] = DONATION_TERM_TYPES
    subscriber_term_types: tuple[str, ...] = SUBSCRIBER_TERM_TYPES

    budget_cadences: Mapping[str, int] = field(
        default_factory=BUDGET_CADENCE_MONTHS.copy
    )
    flash_cadences: Mapping[str, int] = field(default_factory=FLASH_CADENCE_MONTHS.copy)
    geo_currencies: Mapping[str, str] = field(default_factory=GEO_CURRENCIES.copy)

    def __post_init__(self) -> None:
        day_fields = {"run_date", "as_of", "traffic_after"}
        for setting in fields(self):
            if (
                setting.type is date
                and setting.name not in day_fields
                and getattr(self, setting.name).day != 1
            ):
                raise ValueError(f"{setting.name} must be the first day of a month")
        if not self.history_start <= self.last_actual < self.forecast_end:
            raise ValueError(
                "last_actual must lie from history_start and before forecast_end"
            )
        if not 0 <= self.loss_rate <= 1:
            raise ValueError("loss_rate must lie between 0 and 1")
        if min(self.grace_days, self.tail_months) < 0:
            raise ValueError("grace_days and tail_months cannot be negative")
        if (
            min(
                self.offer_window,
                self.refund_window,
                min(self.cohort_weights, default=0),
            )
            < 1
        ):
            raise ValueError(
                "offer_window, refund_window and cohort_weights must be positive"
            )
        if min(self.flash_cadences.values(), default=0) < 1:
            raise ValueError("every one of flash_cadences must cover at least a month")

    @property
    def forecast_start(self) -> date:
        """The first forecast month."""
        return add_months_start(self.last_actual, 1)

    @property
    def horizon(self) -> int:
        """The number of forecast months."""
        return month_diff(self.last_actual, self.forecast_end)

    @property
    def current_month(self) -> date:
        """The month containing `as_of`, for which the flash estimates month-end results."""
        return add_months_start(self.as_of, 0)

    def with_horizon(self, months: int) -> Self:
        """Return a copy with the forecast horizon set to `months`."""
        return replace(self, forecast_end=add_months_start(self.last_actual, months))

    def rolled_to(self, run_date: date) -> Self:
        """Return a copy rolled to `run_date`, with the same horizon and actuals through the previous month."""
        return replace(
            self,
            run_date=run_date,
            as_of=run_date,
            last_actual=add_months_start(run_date, -1),
            mask_from=add_months_start(run_date, 1),
            forecast_end=add_months_start(run_date, self.horizon - 1),
        )

    def to_json(self) -> str:
        """Serialise all settings to deterministic JSON, so equal configs produce identical strings."""
        return json.dumps(asdict(self), default=str, sort_keys=True, indent=2)

    def with_json(self, json_text: str) -> Self:
        """Return a copy with the overrides from a JSON object applied."""
        field_types = {setting.name: setting.type for setting in fields(self)}
        overrides = json.loads(json_text)
        if unknown := sorted(set(overrides) - set(field_types)):
            raise ValueError(f"unknown settings: {', '.join(unknown)}")
        return replace(
            self,
            **{
                name: _parse_json_value(field_types[name], value)
                for name, value in overrides.items()
            },
        )


def _parse_json_value(field_type: Any, value: Any) -> Any:
    if get_origin(field_type) is tuple:
        items = value if isinstance(value, list) else [value]
        return tuple(_parse_json_value(get_args(field_type)[0], item) for item in items)
    if field_type is TermRule:
        return TermRule(
            **{
                label: _parse_json_value(tuple[str, ...], allowed)
                for label, allowed in value.items()
            }
        )
    if field_type is date:
        return date.fromisoformat(value)
    if field_type is Decimal:
        return Decimal(str(value))
    return value


DEFAULT_CONFIG = ForecastConfig()

# Budget scenarios, defined as overrides of a base configuration. Each has its own assumption worksheets.
_MARKETING_OVERRIDES = {
    "tail_months": 28,
    "use_uplift": True,
    "unplanned_terms": (MISPRICED_IN_EUR,),
    "withdrawn_terms": (MISPRICED_IN_EUR,),
}
SCENARIOS: Mapping[str, Mapping[str, Any]] = {
    "v1": {},
    "v2": _MARKETING_OVERRIDES,
    "v3": _MARKETING_OVERRIDES,
}
