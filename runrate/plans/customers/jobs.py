"""Jobs that analyse customer payments, trial conversion and churn."""

import uuid
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from runrate.config import DEFAULT_CONFIG, ForecastConfig
from runrate.functions.calendar import add_months_clamped
from runrate.models import propensity
from runrate.models.propensity import CHURN_FEATURES, TRIAL_FEATURES
from runrate.operators import customers
from runrate.operators.fx import convert_payments, get_daily_fx_rates
from runrate.operators.ledger import IS_SETTLED
from runrate.sources import Sources
from runrate.storage import materialise, output_folder


def payments_in_gbp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each completed transaction to GBP at both its daily rate and the month-start rate used in forecasts.

    The difference between the two is the error introduced by using monthly rates.
    """
    sources = Sources(spark, data_dir)
    settled_transactions = sources["transaction_log"].where(IS_SETTLED)
    payments = settled_transactions.select(
        "user_id", "subscription_id", "paid_at", "currency", "local_price"
    )
    return convert_payments(payments, get_daily_fx_rates(sources["fx_rates"]))


def cohort_cash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate net cash to date by signup cohort, in total and per subscription."""
    return customers.aggregate_cash_by_cohort(
        Sources(spark, data_dir)["transaction_log"]
    )


def approx_paying_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct paying users per geo, monthly and over the trailing year; summing segments would overcount."""
    return customers.estimate_paying_users(Sources(spark, data_dir)["transaction_log"])


def approx_spend_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of users' lifetime net spend, by currency and first year."""
    return customers.estimate_spend_quantiles(
        Sources(spark, data_dir)["transaction_log"]
    )


def heavy_accounts(
    spark: SparkSession, data_dir: str, share: float = 0.005
) -> DataFrame:
    """Find high-volume accounts, such as resellers and offices, that skew the paying base when counted as one user."""
    return customers.find_heavy_hitters(
        Sources(spark, data_dir)["transaction_log"], share
    )


def trial_conversion_actuals(
    spark: SparkSession, data_dir: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute actual trial-to-paid conversion rates, to validate the budget's modelled conversions.

    A trial is included once its grace period ends, and counts as converted if a payment was made within that period.
    """
    return customers.compute_conversion_rates(
        _load_trial_outcomes(Sources(spark, data_dir), config)
    )


def trial_conversion_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: ForecastConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Train on trials that ended before `config.report_start`, save the model, and score the remaining trials."""
    trials = materialise(_load_trial_outcomes(Sources(spark, data_dir), config))
    in_training_period = col("trial_end") < config.report_start
    model = propensity.train_propensity_model(
        trials.where(in_training_period & isnotnull("converted")),
        TRIAL_FEATURES,
        "converted",
    )
    path = _save_model(
        model, output_folder(spark, output_dir, "trial_conversion_scores")
    )
    scored = propensity.score(
        trials.where(~in_training_period),
        TRIAL_FEATURES,
        path,
        "conversion_probability",
    )
    return scored.select("subscription_id", "converted", "conversion_probability")


def churn_risk_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: ForecastConfig = DEFAULT_CONFIG,
    months: int = 3,
) -> DataFrame:
    """Return each active subscription's probability of churning within `months`, along with the actual outcome.

    The model is trained on the snapshot two such periods before the run date, saved, and used to score the snapshot
    one period before it. This out-of-time split keeps the evaluation labels out of the training data.
    """
    sources = Sources(spark, data_dir)

    def build_examples(run_date: date, outcome_date: date) -> DataFrame:
        snapshot = sources.snapshot(run_date)
        outcome_snapshot = sources.snapshot(outcome_date)
        return propensity.build_churn_examples(
            snapshot,
            outcome_snapshot,
            sources["transaction_log"],
            run_date,
            outcome_date,
        )

    training_date = add_months_clamped(config.run_date, -2 * months)
    scoring_date = add_months_clamped(config.run_date, -months)
    model = propensity.train_propensity_model(
        build_examples(training_date, scoring_date), CHURN_FEATURES, "has_left"
    )
    path = _save_model(model, output_folder(spark, output_dir, "churn_risk_scores"))
    scored = propensity.score(
        build_examples(scoring_date, config.run_date),
        CHURN_FEATURES,
        path,
        "churn_probability",
    )
    return scored.select("subscription_id", "has_left", "churn_probability")


def _load_trial_outcomes(sources: Sources, config: ForecastConfig) -> DataFrame:
    snapshot = sources.snapshot(config.run_date)
    ledger = sources["transaction_log"]
    return customers.trial_outcomes(
        snapshot, ledger, config.run_date, config.grace_days
    )


def _save_model(model: PipelineModel, folder: str) -> str:
    path = f"{folder}/model-{uuid.uuid4().hex}"
    model.save(path)
    return path
