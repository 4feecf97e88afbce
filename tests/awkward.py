"""Small synthetic input tables with deliberately dirty data, for edge-case tests.

Values are drawn from short lists to force key collisions, and cover the edge cases that affect the jobs: the run
date, month ends, the 28-day window, ties, nulls in every column, NaN, extreme ids and special characters.
"""

from datetime import date, datetime, time, timedelta
from pathlib import Path
from random import Random

from runrate.functions.calendar import add_months_start
from tests.building import ANNUAL_TERM, Row, write_tables

NON_FINITE_VALUES = [float("nan"), float("inf"), float("-inf")]
RUN_DATES = [
    date(2025, 4, 17),
    date(2025, 7, 17),
    date(2025, 9, 17),
    date(2025, 9, 19),
    date(2025, 10, 17),
]
IDS = [-(2**63), -7, 0, 2**63 - 1, *range(7_000_000_000, 7_000_000_240)]
START_DATES = [
    "2014-12-31",
    "2023-09-19",
    "2024-09-18",
    "2025-01-31",
    "2025-03-31",
    "2025-04-01",
    "2025-08-20",
]
START_DATES += [
    "2025-09-01",
    "2025-09-30",
    "2025-10-01",
    "2025-10-17",
    "2025-11-05",
    "2028-01-01",
]
EXPIRY_DATES = [
    "2025-09-17",
    "2025-09-18",
    "2025-10-16",
    "2025-10-17",
    "2025-11-01",
    "2025-11-14",
    "9999-12-01",
]
STATUSES = [
    "active",
    "active",
    "active",
    "ACTIVE",
    "active ",
    "Payment Failure",
    "cancelled",
    "",
]
GEOS = ["UK", "UK", "UK", "EUR", "EUR", "US", "ROW", "uk", ""]
AMOUNTS = [
    "99.00",
    "99.00",
    "49.00",
    "34.99",
    "11.00",
    "0.06",
    "0.01",
    "0.00",
    "-0.01",
    "-50.00",
    "-99.00",
]

_NO_TRIAL = {
    "trial_price": "No trial",
    "trial_duration": "No trial",
    "trial_cadence": "No trial",
}
TERMS = [
    {},
    {},
    {"term_id": "T2", "term_name": "Annual \U0001f600"},
    {"term_id": "T3", "term_name": "Annual Ａ"},
    {"term_id": "T4", "term_cadence": "month", "term_type": "Current Monthly"},
    {
        "term_id": "T5",
        "term_cadence": "month",
        "term_price": "EUR99.00",
        "term_name": "Via Apple",
    },
    {
        "term_id": "T6",
        "package_type": "Student Subscription",
        "term_cadence": "month",
        "term_price": "GBP1.00",
    }
    | _NO_TRIAL,
    {
        "term_id": "T7",
        "package_type": ' "Café",\\ gift\r\nDonation\r ',
        "term_type": "Single Donation",
    }
    | {
        "customer_type": "Donation",
        "term_cadence": "quarter",
        "term_price": "GBP1,200.00",
    }
    | _NO_TRIAL,
    {
        "term_id": "T8",
        "package_type": "#Other",
        "term_cadence": "3 year",
        "trial_cadence": "7 month",
    },
    {
        "term_id": "T9",
        "package_type": "",
        "term_cadence": "Staging test",
        "trial_duration": "7 month",
    },
    {"term_id": "T10", "package_type": "App Subscription", "term_name": "App monthly"},
]


def write_edge_case_tables(data_dir: Path, seed: int = 0) -> str:
    rng = Random(seed)
    subscribers = [_make_subscriber(rng, subscription_id) for subscription_id in IDS]
    months = [
        add_months_start(date(2025, 11, 1), offset) + timedelta(days=offset % 2 * 9)
        for offset in range(29)
    ]
    channels = ["article_gate", "promo", "Navigation", "Direct", "direct"] * 3

    def sample_float(low: float, high: float) -> float:
        return (
            rng.choice(NON_FINITE_VALUES)
            if rng.random() < 0.1
            else rng.uniform(low, high)
        )

    def corrupt_rows(rows: list[Row], *non_null_cols: str) -> list[Row]:
        return _inject_duplicates(
            rng, [_inject_nulls(rng, row, *non_null_cols) for row in rows]
        )

    return write_tables(
        data_dir,
        subscription_snapshots=corrupt_rows(
            [row for sub in subscribers for row in _make_snapshot_rows(rng, sub)],
            "subscription_id",
            "run_date",
        ),
        subscriptions_current=[
            _inject_nulls(rng, _current(rng, sub), "subscription_id")
            for sub in subscribers
        ],
        transaction_log=corrupt_rows(
            [row for sub in subscribers for row in _make_ledger_rows(rng, sub)],
            "loaded_at",
        ),
        fx_rates=corrupt_rows(
            [
                {
                    "quote_date": _jitter_date(rng, day),
                    "currency_code": code,
                    "gbp_conversion": sample_float(0.5, 1.5),
                }
                for code, days in {
                    "GBP": START_DATES[1:],
                    "EUR": START_DATES,
                    "USD": START_DATES[3:],
                    "usd": START_DATES[:1],
                }.items()
                for day in days * 2
            ]
        ),
        traffic_plan=corrupt_rows(
            [
                {
                    "plan_month": month,
                    "article_views": rng.randrange(9**5),
                    "promo_views": 500,
                }
                for month in months
            ]
        ),
        channel_cvr=corrupt_rows(
            [{"channel": channel, "cvr": sample_float(0.1, 2)} for channel in channels]
        ),
        channel_share=corrupt_rows(
            [
                {"channel": channel, "percentage": sample_float(5, 50)}
                for channel in channels
            ]
        ),
        signup_uplift=corrupt_rows(
            [
                {"plan_month": month, "new_subscribers": sample_float(0, 90)}
                for month in months[::2]
            ]
        ),
        external_curves=corrupt_rows(
            [
                {
                    "month_index": index,
                    "geo": geo,
                    "cadence": "year",
                    "term_type": "Current Annual",
                }
                | {
                    "average_retention_rates_smoothed": (
                        0.0 if index == 2 else sample_float(0.2, 1)
                    )
                }
                for geo in ("UK", "UK", "EUR")
                for index in range(14)
            ]
        ),
        events=corrupt_rows(
            [_make_event(rng, event_id) for event_id in range(400)], "event_id"
        ),
        sheet_lines=_make_sheet_lines(),
        curve_file_lines=list(enumerate(CURVE_LINES, 1)),
    )


def _jitter_date(rng: Random, day: date | str) -> date:
    return date.fromisoformat(str(day)) + timedelta(
        days=rng.choice([-1, 0, 0, 0, 1, 28, 29])
    )


def _inject_nulls(rng: Random, row: Row, *non_null_cols: str) -> Row:
    return {
        name: None if name not in non_null_cols and rng.random() < 0.02 else value
        for name, value in row.items()
    }


def _inject_duplicates(rng: Random, rows: list[Row]) -> list[Row]:
    rows = rows + rng.choices(rows, k=len(rows) // 8)
    return rng.sample(rows, len(rows))


def _make_subscriber(rng: Random, subscription_id: int) -> Row:
    start = date.fromisoformat(rng.choice(START_DATES))
    term = ANNUAL_TERM | rng.choice(TERMS)
    return term | {
        "subscription_id": subscription_id,
        "user_id": rng.choice(
            ["RESELLER", "", f"U{subscription_id}", f"U{subscription_id}"]
        ),
        "customer_type": rng.choice(
            [term["customer_type"]] * 12 + ["Test", "test", "Membership"]
        ),
        "geo": rng.choice(GEOS),
        "start_date": start,
        "subscription_trial_end_date": rng.choice(
            [None, start + timedelta(days=17), _jitter_date(rng, "2025-09-18")]
        ),
    }


def _make_snapshot_rows(rng: Random, subscriber: Row) -> list[Row]:
    start = subscriber["start_date"]
    row = subscriber | {
        "signup_cohort": rng.choice(
            [
                start,
                start,
                start,
                add_months_start(start, -2),
                add_months_start(start, 1),
            ]
        ),
        "payment_currency": rng.choice(["GBP", "GBP", "EUR"]),
        "trial_duration_months": None if subscriber["trial_price"] == "No trial" else 6,
        "term_price_value": rng.choice(
            ["99", "99", "99.00", " 99 ", "+99.", "9,49", "1e2", "NaN", "1d"]
        ),
        "trial_price_value": rng.choice(["1", "1", "1.00", ".5", "", "n/a"]),
        "is_blacklisted": rng.random() < 0.05,
    }
    rows = []
    for run_date in RUN_DATES:
        if run_date == RUN_DATES[0] or rng.random() < 0.4:
            row = row | {
                "status": rng.choice(STATUSES),
                "user_access_expiration_date": rng.choice(
                    [rng.choice(EXPIRY_DATES), _jitter_date(rng, start)]
                ),
                "subscription_grace_period_start_date": rng.choice(
                    [None, None, "2025-04-01", "2025-09-01"]
                ),
            }
        if rng.random() < 0.9:
            rows.append(row | {"run_date": run_date})
    return rows


def _current(rng: Random, subscriber: Row) -> Row:
    start = subscriber["start_date"]
    return subscriber | {
        "month_index": rng.choice(
            [(2025 - start.year) * 12 + 10 - start.month] * 9 + [2**31 - 1]
        ),
        "next_billing_date": rng.choice(
            ["2025-09-30", "2025-10-01", "2025-10-17", "2025-10-31", "2025-11-01"]
        ),
        "last_billing_date": rng.choice(["2025-10-16", "2025-10-17"]),
    }


def _make_ledger_rows(rng: Random, subscriber: Row) -> list[Row]:
    start = subscriber["start_date"]
    payment_dates = [
        start,
        start,
        subscriber["subscription_trial_end_date"] or start,
        "2025-09-18",
        "2025-10-17",
    ]
    payment_dates += [start + timedelta(days=offset) for offset in (337, 393)]
    rows = []
    for _ in range(rng.choice([0, 3, 6, 14])):
        paid_at = datetime.combine(
            _jitter_date(rng, rng.choice(payment_dates)),
            rng.choice([time(0), time(0), time.max]),
        )
        rows.append(
            subscriber
            | {
                "currency": rng.choice(["GBP"] * 6 + ["EUR", "usd", "NZD"]),
                "term_price_value": rng.choice([99.0] * 9 + [float("nan")]),
                "tax_rate": rng.choice([0.0, -0.0]),
                "tax_type": rng.choice(
                    ["payment", "payment", "payment", "refund", "refund", "Refund"]
                ),
                "transaction_status": rng.choice(
                    ["completed"] * 8 + ["Completed", "failed"]
                ),
                "paid_at": paid_at,
                "year_month": rng.choice(
                    [paid_at.date(), add_months_start(paid_at, 0)]
                ),
                "local_price": rng.choice(AMOUNTS),
                "loaded_at": paid_at + timedelta(days=rng.choice([0, 1, 2, 400])),
            }
        )
    return rows


def _make_event(rng: Random, event_id: int) -> Row:
    offset = timedelta(hours=12 * rng.randrange(12), microseconds=rng.randrange(2))
    return {
        "event_id": event_id // 2,
        "ts": datetime(2024, 3, 8, 2, 30) + offset,
        "user_id": rng.randrange(16),
        "event_type": rng.choice(["view", "click", "signup", "signup", "View"]),
    }


def _make_sheet_lines() -> list[tuple]:
    channel_lines = [
        "channel,figure,note",
        " article_gate , 2.5% ,",
        '"promo","1",a,b',
        "Direct,.5",
        "Direct,tbc",
        ",3",
    ]
    channel_lines += [
        "Navigation,7%%",
        "Navigation,+7.",
        "#hash,1e3",
        ",,note only",
        "",
        "lonely",
    ]
    monthly_lines = [
        "date,figure,note",
        '2026-01-01,"1,200","up, a ""lot"""',
        "2026-01-20,900.5",
        "2026-02-30,5",
    ]
    monthly_lines += [
        "2026-3-01,5",
        "2026-03-01 00:00,5",
        "2027-05-01,-0",
        "2025-11-01,40",
        "2026-04-01,",
    ]
    sheets = {
        "cvr": channel_lines,
        "share": channel_lines,
        "article_views": monthly_lines,
        "uplift": monthly_lines,
    }
    sheets["promo_views"] = ["date,figure,note", "2026-06-01,7000"]
    return [
        (scenario, sheet, line_no, line)
        for scenario in ("v1", "v2")
        for sheet, lines in sheets.items()
        for line_no, line in enumerate(lines, 1)
    ]


CURVE_LINES = [
    ",month_index,geo,cadence,term_type,average_retention_rates_smoothed",
    "0,0,UK,year,Current Annual,1.0",
    '1,3.0, UK ,"year","Légacy, ""old""",5e-1',
    '2,4,,"",,',
    "",
    " ",
    "3,5,UK,year",
    "4,5,UK,year,COP,0,5",
    "5,5,UK,year,COP,0.5,",
    "6,3.5,UK,year,COP,0.5",
    "7,-1,UK,year,COP,0.5",
    "8,1234567890,UK,year,COP,0.5",
    "9,,UK,year,COP,#DIV/0!",
    "10,7,UK,year,COP,NaN",
    "11,7,UK,year,COP,1e999",
    "12,7,UK,year,COP,1d",
    ",,,,,",
]
