"""Data quality jobs that detect issues which would silently distort a forecast."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, desc, lit

from runrate.config import DEFAULT_CONFIG, ForecastConfig
from runrate.keys import TERM_KEYS
from runrate.operators import billing, quality, terms
from runrate.operators.selection import sample_segment_keys, sample_segments
from runrate.plans.budget.model import BudgetModel
from runrate.plans.flash.model import FlashModel
from runrate.sources import Sources
from runrate.storage import materialise

PROFILED_TABLES = (
    "transaction_log",
    "subscription_snapshots",
    "subscriptions_current",
    "fx_rates",
)
PROFILED_LABELS = (
    "currency",
    "geo",
    "term_cadence",
    "trial_cadence",
    "package_type",
    "customer_type",
    "tax_type",
    "transaction_status",
)

_TERM_AMOUNT_KEYS = ("term_id", "summed_local_price")


def revenue_reconciliation(
    spark: SparkSession, data_dir: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Reconcile amortised revenue with billed cash, per term and amount and overall.

    The overall row has a null term and amount. Figures are in local currency, so exchange rates have no effect.
    """
    return quality.reconcile_revenue(
        FlashModel(Sources(spark, data_dir), config).amortised, _TERM_AMOUNT_KEYS
    )


def sample_term_audit(
    spark: SparkSession,
    data_dir: str,
    config: ForecastConfig = DEFAULT_CONFIG,
    seed: int = 0,
) -> DataFrame:
    """Return monthly cash and revenue for one randomly sampled term and billing amount.

    The term is sampled first so that only its transactions need to be netted.
    """
    transactions = billing.drop_incomplete_transactions(
        FlashModel(Sources(spark, data_dir), config).transactions
    )
    amortisable = billing.with_relevant_cadence(
        transactions, config.flash_cadences
    ).where(billing.HAS_CADENCE)
    sampled_term = sample_segment_keys(amortisable, ["term_id"], 1, seed).first()
    term_df = amortisable.where(
        col("term_id") == (sampled_term.term_id if sampled_term else None)
    )
    billing_df = materialise(
        billing.count_billed_users(
            billing.aggregate_net_by_user(term_df), config.flash_cadences
        )
    )
    sample_df = sample_segments(billing_df, _TERM_AMOUNT_KEYS, 1, seed)
    return quality.audit_by_month(
        billing.amortise_billing(billing.build_paying_user_base(sample_df)),
        _TERM_AMOUNT_KEYS,
    )


def top_refund_amounts(
    spark: SparkSession,
    data_dir: str,
    config: ForecastConfig = DEFAULT_CONFIG,
    count: int = 5,
) -> DataFrame:
    """Return the non-positive billing amounts closest to zero, to help spot anomalous refunds."""
    return (
        FlashModel(Sources(spark, data_dir), config)
        .user_billing.select("summed_local_price")
        .where("summed_local_price <= 0")
        .distinct()
        .orderBy(desc("summed_local_price"))
        .limit(count)
        .selectExpr(
            "posexplode(sort_array(collect_list(summed_local_price), false)) AS (position, amount)"
        )
        .selectExpr("position + 1 AS row_no", "amount AS summed_local_price")
    )


def unmapped_cadences(
    spark: SparkSession, data_dir: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return cadence labels not mapped to a month count, with the billing excluded from the flash as a result."""
    flash = FlashModel(Sources(spark, data_dir), config)
    return quality.find_unmapped_cadences(flash.user_billing, config.flash_cadences)


def curve_coverage_gaps(
    spark: SparkSession, data_dir: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return forecast subscribers and revenue held constant because the cohort is older than any observed lifetime.

    There is one row per curve key and `reason`: the curve is missing, or the cohorts are in or beyond its flat tail.
    """
    budget = BudgetModel(Sources(spark, data_dir), config)
    return quality.find_cohorts_beyond_curve(
        budget.revenue, budget.census, config.forecast_start, config.tail_months
    )


def term_catalog(
    spark: SparkSession, data_dir: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """List every term in use, with the prices, months, currency and customer type parsed from its labels."""
    return (
        Sources(spark, data_dir)
        .snapshot(config.run_date)
        .groupBy(*TERM_KEYS)
        .agg(count_distinct("subscription_id").alias("subscriptions"))
        .transform(terms.with_segment_key, TERM_KEYS)
        .transform(terms.with_price_values)
        .transform(terms.with_cadence_months, "term_cadence", config.budget_cadences)
        .transform(terms.with_currency, config.geo_currencies)
        .transform(terms.with_customer_type)
    )


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in every column of the main source tables."""
    sources = Sources(spark, data_dir)
    profiles = (
        quality.count_nulls(sources[name]).select(lit(name).alias("table_name"), "*")
        for name in PROFILED_TABLES
    )
    return reduce(DataFrame.union, profiles)


def source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency and latest payment date of each label in the ledger."""
    return quality.profile_labels(
        Sources(spark, data_dir)["transaction_log"], "paid_at", PROFILED_LABELS
    )


def ledger_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate ledger rows overstate cash in the flash, which does not deduplicate them."""
    return quality.measure_duplicates(Sources(spark, data_dir)["transaction_log"])


def ledger_to_flash_bridge(
    spark: SparkSession, data_dir: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Account for every ledger row as either amortised by the flash or excluded, with the reason."""
    return quality.bridge_to_flash(
        Sources(spark, data_dir)["transaction_log"], config.flash_cadences
    )


def ledger_subscription_audit(
    spark: SparkSession, data_dir: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Report payments without a subscription, subscriptions without a payment, conflicting IDs and duplicate rows."""
    sources = Sources(spark, data_dir)
    return quality.audit_subscriptions(
        sources["transaction_log"], sources.snapshot(config.run_date)
    )


def late_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how late-arriving ledger rows restated the cash of closed months."""
    return quality.measure_restatements(Sources(spark, data_dir)["transaction_log"])
