"""Jobs that compute revenue from billed transactions and forecast the current month-end close."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr

from runrate.config import DEFAULT_CONFIG, ForecastConfig
from runrate.functions.numbers import sum_money, total
from runrate.keys import MONTH_END_KEYS
from runrate.operators import billing
from runrate.operators.revenue import price_upcoming_transactions
from runrate.operators.selection import sort_with_row_numbers
from runrate.operators.survival import fit_curves
from runrate.plans.flash.model import FlashModel
from runrate.plans.inputs import load_lifetimes
from runrate.sources import Sources
from runrate.storage import output_folder, write_table


def net_user_billing(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: ForecastConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Fully refresh the table of net billing per user, segment and month, and return the written table.

    All completed transactions are included, even duplicates and test transactions. Rows with a missing label are
    dropped; `ledger_to_flash_bridge` reports how many.
    """
    user_billing = FlashModel(Sources(spark, data_dir), config).user_billing
    return write_table(
        user_billing, output_folder(spark, output_dir, "net_user_billing")
    )


def billed_users(
    spark: SparkSession,
    data_dir: str,
    config: ForecastConfig = DEFAULT_CONFIG,
    customer_type: str | None = None,
    by_age: bool = False,
) -> DataFrame:
    """Count billed users per segment, amount and month, along with the billing period in months.

    Pass `customer_type` to filter to one type, or set `by_age` to sort the newest subscriptions first.
    """
    flash = FlashModel(Sources(spark, data_dir), config)
    user_counts = billing.count_billed_users(flash.user_billing, config.flash_cadences)
    if customer_type is not None:
        user_counts = user_counts.where(col("customer_type") == customer_type)
    return user_counts.orderBy("month_index") if by_age else user_counts


def flash_actuals(
    spark: SparkSession, data_dir: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute the monthly paying base and amortised GBP revenue per billing segment and amount.

    Payments are amortised evenly over their billing period, so the output includes future months; refunds are
    recognised immediately. Three users who each pay 30 for a quarter in January yield 30 per month through March.
    """
    return FlashModel(Sources(spark, data_dir), config).actuals


def expected_renewals(
    spark: SparkSession, data_dir: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Forecast renewals for subscriptions due this month using the fitted retention curves.

    Returns one row per term, age and billing day. The renewal rate defaults to 100% for ages missing from the curves.
    """
    sources = Sources(spark, data_dir)
    curves = fit_curves(load_lifetimes(sources, config), config.tail_months)
    return FlashModel(sources, config).expected_renewals(curves)


def ratio_renewals(
    spark: SparkSession, data_dir: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Forecast renewals for subscriptions due this month using the externally supplied retention curves."""
    return FlashModel(Sources(spark, data_dir), config).ratio_renewals


def renewal_ranking(
    spark: SparkSession, data_dir: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Rank all products by forecast renewals in descending order."""
    product_keys = (
        "geo",
        "term_type",
        "trial_cadence",
        "term_cadence",
        "trial_price",
        "term_price",
    )
    renewals = ratio_renewals(spark, data_dir, config)
    product_totals = renewals.groupBy(*product_keys).agg(
        total("user_count"), sum_money("forecasted_renewals")
    )
    return sort_with_row_numbers(
        product_totals, [desc("forecasted_renewals"), *product_keys]
    )


def flash_upcoming(
    spark: SparkSession, data_dir: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Forecast renewals and signups for each day of the current month.

    `row_kind` distinguishes the two. A renewal billed on the as-of date itself appears under its next
    billing date, which may fall in a later month.
    """
    return FlashModel(Sources(spark, data_dir), config).upcoming


def upcoming_revenue(
    spark: SparkSession, data_dir: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Estimate GBP cash and current-month revenue from upcoming renewals and signups.

    Users with a missing exchange rate or unknown cadence contribute nothing and are counted in `unpriced_users`.
    """
    flash = FlashModel(Sources(spark, data_dir), config)
    return price_upcoming_transactions(flash.upcoming, flash.rates, config)


def month_end_lines(
    spark: SparkSession, data_dir: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Project each of this month's revenue lines to month end using expected renewals or its run rate.

    New subscribers, refunds and single donations are extrapolated at their month-to-date daily rate. All other lines
    add the `ratio_renewals` matching their product, age and price.
    """
    return FlashModel(Sources(spark, data_dir), config).month_end_lines.selectExpr(
        *MONTH_END_KEYS,
        "summed_local_price",
        "user_count",
        "user_base",
        "gbp_conversion",
        "gbp_amortised_revenue",
        "added_users",
        "forecasted_user_count",
        "forecasted_user_base",
        "forecasted_amortised_revenue",
        "forecasted_gbp_amortised_revenue",
        "added_gbp_revenue",
    )


def month_end_base_ranking(
    spark: SparkSession, data_dir: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Rank combinations of geo, price and trial phase by forecast month-end paying base."""
    group_keys = (
        "geo",
        "is_donation",
        "trial_price",
        "trial_cadence",
        "term_price",
        "term_cadence",
        "flash_tenure",
    )
    lines = FlashModel(Sources(spark, data_dir), config).month_end_lines
    flagged_lines = lines.withColumn(
        "is_donation", col("term_type").isin(*config.donation_term_types)
    )
    # Sum as decimals and round to two places so that floating-point error does not affect the sort order.
    user_base_sum = expr("sum(CAST(forecasted_user_base AS decimal(28,8)))").cast(
        "decimal(28,2)"
    )
    totals = flagged_lines.groupBy(*group_keys).agg(
        user_base_sum.alias("forecasted_user_base")
    )
    return sort_with_row_numbers(totals, [desc("forecasted_user_base"), *group_keys])


def flash_month_end(
    spark: SparkSession, data_dir: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Forecast the month-end close per geo. Raises `ReconciliationError` if all-time revenue and cash do not match."""
    return FlashModel(Sources(spark, data_dir), config).month_end


def deferred_revenue(
    spark: SparkSession, data_dir: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute the roll-forward of deferred revenue (billed but not yet recognised) per currency and month."""
    flash = FlashModel(Sources(spark, data_dir), config)
    return billing.compute_deferred_revenue(flash.user_billing, config.flash_cadences)


def revenue_movements(
    spark: SparkSession, data_dir: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Break down actual month-over-month revenue changes by new, returning, lapsed, upgraded and downgraded users."""
    flash = FlashModel(Sources(spark, data_dir), config)
    max_billing_rows = flash.sources["transaction_log"].count()
    return billing.compute_revenue_movements(
        flash.user_billing, config.flash_cadences, config.last_actual, max_billing_rows
    )
