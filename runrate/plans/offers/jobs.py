"""Jobs that count and forecast discounted offers and refunds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from runrate.config import DEFAULT_CONFIG, ForecastConfig
from runrate.functions.calendar import months_apart, add_months_start
from runrate.functions.numbers import total
from runrate.operators.kpis import rollup_by_period
from runrate.operators.ledger import explode_copies
from runrate.operators.offers import compute_renewal_rates
from runrate.parallel import run_concurrently
from runrate.plans.offers.model import OfferModel
from runrate.sources import Sources


def clean_transactions(
    spark: SparkSession, data_dir: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Deduplicate the ledger and drop test transactions and rows after the run date.

    Rows of any status are kept. Two rows are duplicates if they differ only in time of day, load batch or columns
    that the offer forecast does not use.
    """
    return OfferModel(Sources(spark, data_dir), config).transactions


def net_daily_payments(
    spark: SparkSession, data_dir: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return payments net of refunds per subscription and day, with one row per matching snapshot row.

    An offer is sometimes billed at full price and the discount refunded immediately, so daily netting gives the amount
    actually paid. Payments with no matching subscription in the snapshot are kept, with null subscription dates.
    """
    model = OfferModel(Sources(spark, data_dir), config)
    return explode_copies(
        model.payments,
        model.subscriptions.selectExpr("coalesce(max(copies), 1)").first()[0],
    )


def offer_counts(
    spark: SparkSession, data_dir: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Count net daily payments that match an offer price, per segment, price and month."""
    return OfferModel(Sources(spark, data_dir), config).offer_counts


def offer_forecast(
    spark: SparkSession, data_dir: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return actual and forecast annual offers, with revenue amortised over twelve months and converted to GBP.

    The result has one row per offer and month from `config.report_start`. The forecast is a moving average of recent
    months, and `user_base` counts the users who took the offer in the trailing twelve months.
    """
    return OfferModel(Sources(spark, data_dir), config).offer_forecast


def offer_renewal_rates(
    spark: SparkSession, data_dir: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute renewal rates of annual subscribers for each offer price and for non-offer prices."""
    ledger = Sources(spark, data_dir)["transaction_log"]
    return compute_renewal_rates(
        ledger, config.offer_prices, config.run_date, config.grace_days
    )


def refund_totals(
    spark: SparkSession, data_dir: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Sum refunds per geo and month, deduplicating equal refunds for the same subscription and month."""
    return OfferModel(Sources(spark, data_dir), config).refund_totals


def refund_forecast(
    spark: SparkSession, data_dir: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return actual and forecast refunds per geo and month, in local currency and GBP.

    The forecast is a moving average of the geo's most recent months with refunds, including earlier forecast months.
    Refunds are negative and are recognised in full in the month they occur.
    """
    return OfferModel(Sources(spark, data_dir), config).refund_forecast


def offer_refund_period_totals(
    spark: SparkSession, data_dir: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Roll up offers, their GBP revenue and GBP refunds from `config.report_start` by month, year, geo and overall."""
    model = OfferModel(Sources(spark, data_dir), config)
    offers = model.offer_forecast.selectExpr(
        "geo",
        "transaction_month AS month",
        "number_of_offers",
        "gbp_amortised_revenue AS earned",
    )
    refunds = model.refund_forecast.selectExpr(
        "geo", "yearmonth AS month", "gbp_amortised_revenue AS refunded"
    )
    monthly_df = offers.unionByName(refunds, allowMissingColumns=True).where(
        col("month") >= config.report_start
    )
    return rollup_by_period(
        monthly_df,
        "month",
        "geo",
        {"offers": "number_of_offers", "offer_gbp": "earned", "refund_gbp": "refunded"},
    )


def offer_refund_backtest(
    spark: SparkSession,
    data_dir: str,
    config: ForecastConfig = DEFAULT_CONFIG,
    past_months: int = 12,
) -> DataFrame:
    """Backtest offer and refund forecasts with a cutoff at each of the `past_months` before the last actual month.

    Returns one row per forecast, cutoff, geo and subsequent actual month, in local currency. `absolute_error` sums the
    absolute error of each series, so over- and under-forecasts do not cancel out. A series first seen after the
    cutoff has a forecast of 0. All cutoffs share the same ledger aggregation.
    """
    model = OfferModel(Sources(spark, data_dir), config)
    cutoffs = (
        add_months_start(config.last_actual, -past_months),
        add_months_start(config.last_actual, -1),
    )
    offer_errors, refund_errors = run_concurrently(
        spark, lambda: model.offer_errors(cutoffs), lambda: model.refund_errors(cutoffs)
    )
    months_ahead = months_apart("cutoff_month", "calendar_month").alias("months_ahead")
    return (
        offer_errors.withColumn("forecast_name", lit("offers"))
        .unionByName(
            refund_errors.withColumn("forecast_name", lit("refunds")),
            allowMissingColumns=True,
        )
        .where("geo IS NOT NULL")
        .groupBy("forecast_name", "cutoff_month", "geo", "calendar_month", months_ahead)
        .agg(total("forecast_amount"), total("actual_amount"), total("absolute_error"))
    )
