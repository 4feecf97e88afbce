"""Exchange rates into GBP.

Rates are first forward-filled to every day, which turns an as-of join into an equi-join.
"""

from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, last, lit, when

from runrate.functions.calendar import month_diff
from runrate.functions.numbers import finite_or_null
from runrate.operators.joins import Lookup
from runrate.operators.series import DAYS, densify
from runrate.storage import materialise


def get_daily_fx_rates(quotes: DataFrame, run_date: date | None = None) -> DataFrame:
    """Return the highest finite quote per currency and day (null if none is finite), up to `run_date` if given."""
    valid_quotes = quotes.dropna(subset=["currency_code", "quote_date"])
    if run_date is not None:
        valid_quotes = valid_quotes.where(col("quote_date") <= run_date)
    max_rate = F.max(finite_or_null("gbp_conversion")).alias("gbp_conversion")
    return valid_quotes.groupBy("currency_code", expr("quote_date AS rate_date")).agg(
        max_rate
    )


def fill_fx_gaps(daily_rates: DataFrame, start: date, end: date) -> DataFrame:
    """Forward-fill each currency's rate for every day from `start` through `end`, ignoring quotes before `start`."""
    rate_in_range = when(col("rate_date") >= start, col("gbp_conversion"))
    latest_rate = last(rate_in_range, ignorenulls=True).over(
        Window.partitionBy("currency_code").orderBy("rate_date")
    )
    filled_rates = daily_rates.withColumn("gbp_conversion", latest_rate)
    leading_defaults = {"gbp_conversion": None}
    return densify(
        filled_rates,
        ["currency_code"],
        "rate_date",
        DAYS,
        start=start,
        end=end,
        leading=leading_defaults,
    )


def get_month_start_rates(
    quotes: DataFrame, run_date: date, start: date, end: date
) -> Lookup:
    """Return a lookup of forward-filled rates for the first day of each month."""
    num_currencies = quotes.agg(count_distinct("currency_code")).first()[0]
    rates = fill_fx_gaps(get_daily_fx_rates(quotes, run_date), start, end).where(
        "day(rate_date) = 1"
    )
    return Lookup(rates, num_currencies * (month_diff(start, end) + 1))


def attach_rate(
    df: DataFrame, rates: Lookup, month: Column | str, currency: Column | str
) -> DataFrame:
    """Add `gbp_conversion` from `get_month_start_rates`; null where the currency has no rate for the month."""
    month, currency = (
        col(value) if isinstance(value, str) else value for value in (month, currency)
    )
    join_keys = {"currency_code": currency, "rate_date": month}
    return rates.attach_to(df.withColumns(join_keys), list(join_keys)).drop(*join_keys)


def convert_currency(
    df: DataFrame,
    rates: Lookup,
    month: Column | str,
    currency: Column | str,
    amount_col: str,
) -> DataFrame:
    """Add the month's rate and `gbp_amortised_revenue` (`amount_col` in GBP); null if the rate is missing."""
    gbp_amount = expr(f"`{amount_col}` * gbp_conversion")
    return attach_rate(df, rates, month, currency).withColumn(
        "gbp_amortised_revenue", gbp_amount
    )


def convert_payments(
    payments: DataFrame, daily_rates: DataFrame, max_broadcast: int | None = None
) -> DataFrame:
    """Convert each payment to GBP at two rates: as of the payment date and as of the start of its month.

    Rates are computed only for currency and date pairs with payments, so an outlier date adds just one row.
    The rates are broadcast if they have at most `max_broadcast` rows, which avoids shuffling the payments.
    """
    dated_payments = payments.withColumn("rate_date", expr("date(paid_at)"))
    payment_keys = (
        dated_payments.select("currency", "rate_date")
        .distinct()
        .withColumn("is_wanted", lit(True))
    )
    quotes = daily_rates.where("gbp_conversion IS NOT NULL").selectExpr(
        "currency_code AS currency",
        "rate_date",
        "struct(rate_date AS quote_date, gbp_conversion AS rate) AS quote",
    )
    # A quote applies to months that start on or after its date.
    monthly_quotes = quotes.selectExpr(
        "currency", "last_day(rate_date - 1) + 1 AS rate_date", "quote AS by_month"
    )
    union_inputs = (
        payment_keys,
        quotes.withColumnRenamed("quote", "by_day"),
        monthly_quotes,
    )
    window = Window.partitionBy("currency").orderBy("rate_date")
    rates = materialise(
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), union_inputs)
        .withColumns(
            {name: F.max(name).over(window) for name in ("by_day", "by_month")}
        )
        .where("is_wanted")
    )
    payments_with_rates = Lookup(rates, rates.count(), max_broadcast).attach_to(
        dated_payments, ["currency", "rate_date"]
    )
    return payments_with_rates.selectExpr(
        *payments.columns,
        "by_day.quote_date",
        "by_day.rate AS day_rate",
        "by_month.rate AS month_rate",
        "local_price * by_day.rate AS gbp_at_day_rate",
        "local_price * by_month.rate AS gbp_at_month_rate",
    )
