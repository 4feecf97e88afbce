"""The columns and Spark SQL types that each input table must have."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

Schema = Mapping[str, str]

TRANSACTION_LOG = {
    "user_id": "string",
    "subscription_id": "bigint",
    "term_id": "string",
    "term_name": "string",
    "term_type": "string",
    "customer_type": "string",
    "package_type": "string",
    "geo": "string",
    "currency": "string",
    "term_cadence": "string",
    "trial_cadence": "string",
    "trial_duration": "string",
    "term_price": "string",
    "trial_price": "string",
    "term_price_value": "double",
    "trial_price_value": "double",
    "is_trialist": "string",
    "tax_type": "string",
    "transaction_status": "string",
    "paid_at": "timestamp_ntz",
    "year_month": "date",
    "start_date": "date",
    "subscription_trial_end_date": "date",
    "expires": "date",
    "local_price": "decimal(18,2)",
    "price": "decimal(18,2)",
    "tax": "decimal(18,2)",
    "tax_base": "decimal(18,2)",
    "tax_rate": "double",
    "tax_country": "string",
    "loaded_at": "timestamp_ntz",
}

SUBSCRIPTION_SNAPSHOTS = {
    "subscription_id": "bigint",
    "run_date": "date",
    "user_id": "string",
    "term_id": "string",
    "term_name": "string",
    "status": "string",
    "customer_type": "string",
    "package_type": "string",
    "geo": "string",
    "payment_currency": "string",
    "term_cadence": "string",
    "trial_duration": "string",
    "trial_duration_months": "int",
    "term_price": "string",
    "trial_price": "string",
    "term_price_value": "string",
    "trial_price_value": "string",
    "signup_cohort": "date",
    "start_date": "date",
    "user_access_expiration_date": "date",
    "subscription_trial_end_date": "date",
    "subscription_grace_period_start_date": "date",
    "is_blacklisted": "boolean",
}

SUBSCRIPTIONS_CURRENT = {
    "subscription_id": "bigint",
    "user_id": "string",
    "term_id": "string",
    "term_name": "string",
    "term_type": "string",
    "status": "string",
    "customer_type": "string",
    "package_type": "string",
    "geo": "string",
    "term_cadence": "string",
    "trial_cadence": "string",
    "trial_duration": "string",
    "term_price": "string",
    "trial_price": "string",
    "term_price_value": "double",
    "trial_price_value": "double",
    "is_trialist": "string",
    "month_index": "int",
    "start_date": "date",
    "subscription_trial_end_date": "date",
    "subscription_grace_period_start_date": "date",
    "next_billing_date": "date",
    "last_billing_date": "date",
}

EXTERNAL_CURVES = {
    "month_index": "int",
    "geo": "string",
    "cadence": "string",
    "term_type": "string",
    "average_retention_rates_smoothed": "double",
}

EVENTS = {
    "event_id": "bigint",
    "ts": "timestamp_ntz",
    "user_id": "bigint",
    "event_type": "string",
    "value": "double",
    "props": "string",
}

TABLES: Mapping[str, Schema] = {
    "transaction_log": TRANSACTION_LOG,
    "subscription_snapshots": SUBSCRIPTION_SNAPSHOTS,
    "subscriptions_current": SUBSCRIPTIONS_CURRENT,
    "external_curves": EXTERNAL_CURVES,
    "events": EVENTS,
    "fx_rates": {
        "quote_date": "date",
        "currency_code": "string",
        "gbp_conversion": "double",
    },
    "traffic_plan": {
        "plan_month": "date",
        "article_views": "bigint",
        "promo_views": "bigint",
    },
    "channel_cvr": {"channel": "string", "cvr": "double"},
    "channel_share": {"channel": "string", "percentage": "double"},
    "signup_uplift": {"plan_month": "date", "new_subscribers": "double"},
    "curve_file_lines": {"line_no": "bigint", "line_text": "string"},
    "sheet_lines": {
        "scenario": "string",
        "sheet": "string",
        "line_no": "bigint",
        "line_text": "string",
    },
}


class SchemaError(ValueError):
    """Raised when a declared column is missing from an input or has the wrong type."""


def enforce_schema(df: DataFrame, schema: Schema, table_name: str) -> DataFrame:
    """Select the declared columns in schema order, or raise a `SchemaError` listing every mismatch."""
    actual_types = dict(df.dtypes)
    errors = [
        f"{column} is {actual_types.get(column, 'missing')}, expected {expected_type}"
        for column, expected_type in schema.items()
        if actual_types.get(column) != expected_type
    ]
    if errors:
        raise SchemaError(f"{table_name}: {'; '.join(errors)}")
    return df if list(actual_types) == list(schema) else df.select(*schema)


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create a DataFrame with the given schema that the optimiser recognises as empty."""
    return (
        spark.range(1)
        .limit(0)
        .selectExpr(
            *(f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in schema.items())
        )
    )


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())
