from runrate.plans.quality.jobs import term_catalog
from tests.building import collect_sorted, make_subscription, write_tables

LABEL_COLUMNS = (
    "package_type",
    "term_cadence",
    "geo",
    "term_price",
    "trial_price",
    "trial_duration",
)
PARSED_COLUMNS = (
    "term_price_value",
    "trial_price_value",
    "term_cadence_months",
    "payment_currency",
    "customer_type",
)


def subscription_with_term(subscription_id, *labels):
    return make_subscription(
        subscription_id, **dict(zip(LABEL_COLUMNS, labels, strict=True))
    )


def test_term_catalog_parses_prices_cadence_currency_and_customer_type_from_labels(
    spark, tmp_path
):
    snapshot = [
        make_subscription(1),
        make_subscription(1),
        make_subscription(2),
        make_subscription(3, run_date="2025-09-17"),
        subscription_with_term(
            4, "Other DONATION", "2 week", "US", "USD5.50 for 2", "No trial", None
        ),
        subscription_with_term(
            5, "other", "Staging test", "EUR", "EUR7", "EUR0.5", "1 month"
        ),
        subscription_with_term(6, None, "decade", "ROW", None, None, None),
    ]
    catalog_df = term_catalog(
        spark, write_tables(tmp_path, subscription_snapshots=snapshot)
    )
    assert collect_sorted(
        catalog_df, "segment_label", "subscriptions", *PARSED_COLUMNS
    ) == [
        (",decade,ROW,,,", 1, 0, 0, None, None, "Other"),
        (
            "DIGITAL Subscriber,year,UK,GBP99.00,GBP1.00,6 month",
            2,
            99,
            1,
            12,
            "GBP",
            "Subscription",
        ),
        (
            "Other DONATION,2 week,US,USD5.50 for 2,No trial,",
            1,
            5.5,
            0,
            1,
            "USD",
            "Donation",
        ),
        ("other,Staging test,EUR,EUR7,EUR0.5,1 month", 1, 7, 0.5, 0, "EUR", "Test"),
    ]
