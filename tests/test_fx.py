from datetime import date

from runrate.operators.fx import convert_payments, get_daily_fx_rates, fill_fx_gaps
from runrate.sources import Sources
from tests.building import make_df, values
from tests.comparing import assert_tables_equal, explain_plan


def test_max_daily_quote_is_forward_filled_ignoring_quotes_before_calendar_start(spark):
    quotes = [
        ("2014-12-31", "EUR", 0.8),
        ("2015-01-02", "EUR", 0.84),
        ("2015-01-02", "EUR", 0.85),
    ]
    quotes += [
        ("2015-01-03", "EUR", float("nan")),
        ("2015-01-04", "EUR", 0.86),
        ("2015-01-05", "EUR", 0.9),
    ]
    daily_rates_df = get_daily_fx_rates(
        make_df(spark, "fx_rates", quotes), run_date=date(2015, 1, 4)
    )
    filled_rates_df = fill_fx_gaps(daily_rates_df, date(2015, 1, 1), date(2015, 1, 5))
    assert values(filled_rates_df, "gbp_conversion", "rate_date") == [
        None,
        0.85,
        0.85,
        0.86,
        0.86,
    ]


def test_rates_above_broadcast_limit_use_shuffle_join_with_same_result(spark, awkward):
    sources = Sources(spark, awkward)
    payments_df = (
        sources["transaction_log"]
        .where("paid_at IS NOT NULL")
        .select("paid_at", "currency", "local_price")
    )
    broadcast_df = convert_payments(
        payments_df, get_daily_fx_rates(sources["fx_rates"])
    )
    shuffled_df = convert_payments(
        payments_df, get_daily_fx_rates(sources["fx_rates"]), max_broadcast=10
    )
    assert "SortMergeJoin" not in explain_plan(broadcast_df)
    assert "Broadcast" not in explain_plan(shuffled_df)
    assert_tables_equal(shuffled_df, broadcast_df)


def test_outlier_dates_do_not_trigger_payment_shuffle(spark):
    quotes = [
        ("0001-01-01", "EUR", 0.5),
        ("2025-01-01", "USD", 0.75),
        ("9999-12-31", "EUR", 9.0),
    ]
    payment_rows = [("2025-03-05", "EUR", 4), ("9999-12-31", "USD", 4)]
    payments_df = make_df(
        spark,
        "paid_at timestamp_ntz, currency string, local_price decimal(18,2)",
        payment_rows,
    )
    converted_df = convert_payments(
        payments_df,
        get_daily_fx_rates(make_df(spark, "fx_rates", quotes)),
        max_broadcast=2,
    )
    assert "BroadcastHashJoin" in explain_plan(
        converted_df
    ) and " Exchange" not in explain_plan(converted_df)
    assert values(converted_df, "gbp_at_month_rate", "currency") == [2, 3]
