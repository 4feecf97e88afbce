"""Logistic regression models for churn and trial conversion propensity.

All features are categorical and one-hot encoded, so null or unseen values do not contribute to the score.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from runrate.functions.calendar import start_of_day, months_apart
from runrate.operators.customers import IS_PAYMENT
from runrate.storage import materialise

_IS_ACTIVE = "lower(trim(status)) = 'active'"

# Features as SQL expressions over the output of `build_churn_examples`.
CHURN_FEATURES = {
    "region": "geo",
    "package": "package_type",
    "in_grace": "subscription_grace_period_start_date IS NOT NULL",
    "renewal": "struct(term_cadence, user_access_expiration_date <= outcome_date)",
    "trial_end": "struct(term_cadence, subscription_trial_end_date BETWEEN run_date AND outcome_date)",
    "access_left": "least(greatest(datediff(user_access_expiration_date, run_date), -1) DIV 21, 5)",
    "age": "floor(log2(greatest(age, 0) + 1))",
    "payments": "floor(log2(coalesce(payment_rows, 0) + 1))",
    "failures": "least(coalesce(failed_rows, 0), 2)",
    "refunds": "least(coalesce(refund_rows, 0), 1)",
}

# Features as SQL expressions over trials; all of them are known at signup.
TRIAL_FEATURES = {
    "region": "geo",
    "term": "term_id",
    "cadence": "term_cadence",
    "price": "term_price",
    "trial_fee": "trial_price",
    "trial_length": "trial_duration",
    "signup_year": "year(start_date)",
}

# Use the maximum vector size so that CountVectorizer's default vocabulary limit never applies.
_MAX_VOCAB_SIZE = 2**31 - 1


def build_churn_examples(
    snapshot: DataFrame,
    outcome_snapshot: DataFrame,
    ledger: DataFrame,
    run_date: date,
    outcome_date: date,
) -> DataFrame:
    """Return active subscribers and donors with their payment history and a `has_left` label from `outcome_snapshot`.

    Only ledger rows loaded by the start of `run_date` are counted.
    """
    payment_history = (
        ledger.where(col("loaded_at") <= start_of_day(run_date))
        .groupBy("subscription_id")
        .agg(
            F.expr(f"count_if({IS_PAYMENT}) AS payment_rows"),
            F.expr("count_if(transaction_status = 'failed') AS failed_rows"),
            F.expr("count_if(tax_type = 'refund') AS refund_rows"),
        )
    )
    retained = (
        outcome_snapshot.where(_IS_ACTIVE)
        .groupBy("subscription_id")
        .agg(F.expr("0 AS has_left"))
    )
    return (
        snapshot.where(
            f"{_IS_ACTIVE} AND customer_type IN ('Subscription', 'Donation')"
        )
        .dropDuplicates(["subscription_id"])
        .join(payment_history, "subscription_id", "left")
        .join(retained, "subscription_id", "left")
        .fillna({"has_left": 1})
        .withColumns(
            {
                "outcome_date": lit(outcome_date),
                "age": months_apart("start_date", run_date),
            }
        )
    )


def train_propensity_model(
    examples: DataFrame,
    features: Mapping[str, str],
    label: str,
    prior_examples: float = 50.0,
) -> PipelineModel:
    """Train an L2-regularised logistic regression on a binary label.

    Every observed feature value gets a coefficient, which is shrunk by about half if the value occurs
    `prior_examples` times. Feature vectors are sparse. Identical examples are aggregated into one weighted row, so
    iterations do not rescan the input. One pseudo-observation per class keeps the fit finite if only one class occurs.
    """
    prior_rows = examples.sparkSession.range(2, numPartitions=1).selectExpr(
        "array('prior')", "double(id)", "1L"
    )
    grouped = examples.groupBy(
        _feature_tokens(features), col(label).cast("double").alias("outcome")
    )
    weighted_examples = materialise(
        grouped.agg(F.expr("count(*) AS examples")).union(prior_rows)
    )
    penalty = prior_examples / weighted_examples.agg(F.sum("examples")).first()[0]
    vectoriser = CountVectorizer(
        inputCol="traits", outputCol="features", vocabSize=_MAX_VOCAB_SIZE
    )
    regression = LogisticRegression(
        labelCol="outcome",
        weightCol="examples",
        regParam=penalty,
        standardization=False,
        tol=1e-12,
        maxIter=500,
    )
    return Pipeline(stages=[vectoriser, regression]).fit(weighted_examples)


def score(
    df: DataFrame, features: Mapping[str, str], model_path: str, output_col: str
) -> DataFrame:
    """Load a saved model and add its positive-class probability as `output_col`."""
    scored = PipelineModel.load(model_path).transform(
        df.select("*", _feature_tokens(features))
    )
    return scored.select(
        *df.columns, vector_to_array("probability")[1].alias(output_col)
    )


def _feature_tokens(features: Mapping[str, str]) -> Column:
    tokens_sql = ", ".join(
        f"'{name}=' || string({expr})" for name, expr in features.items()
    )
    return F.expr(f"array_compact(array({tokens_sql})) AS traits")
