"""Derive columns from subscription term labels."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from runrate.config import TermRule
from runrate.functions.labels import (
    map_label,
    matches_any_rule,
    extract_price,
    segment_label,
    parse_trial_months,
)


def with_cadence_months(
    terms: DataFrame, column: str, cadences: Mapping[str, int]
) -> DataFrame:
    """Add `<column>_months`, the cadence length in months; null for an unknown label."""
    return terms.withColumn(f"{column}_months", map_label(column, cadences))


def add_trial_months(terms: DataFrame, cadences: Mapping[str, int]) -> DataFrame:
    """Add `trial_duration_months` from the trial's label."""
    return terms.withColumn("trial_duration_months", parse_trial_months(cadences))


def with_price_values(terms: DataFrame) -> DataFrame:
    """Add numeric term and trial prices, parsed from their labels."""
    return terms.withColumns(
        {
            f"{label}_value": extract_price(label)
            for label in ("term_price", "trial_price")
        }
    )


def with_currency(terms: DataFrame, geo_currencies: Mapping[str, str]) -> DataFrame:
    """Set `payment_currency` to the geo's currency, or null for an unmapped geo."""
    return terms.withColumn("payment_currency", map_label("geo", geo_currencies))


def with_customer_type(terms: DataFrame) -> DataFrame:
    """Derive `customer_type` from keywords in `package_type`."""
    customer_type = """
        CASE WHEN package_type RLIKE '(?i)subscriber|subscription' THEN 'Subscription'
             WHEN package_type RLIKE '(?i)donation' THEN 'Donation'
             WHEN package_type RLIKE '(?i)other' THEN 'Test'
             ELSE 'Other' END"""
    return terms.withColumn("customer_type", expr(customer_type))


def with_segment_key(terms: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add `segment_label`, a display label built from the key values."""
    return terms.withColumn("segment_label", segment_label(keys))


def flag_trial_terms(terms: DataFrame, rules: Sequence[TermRule]) -> DataFrame:
    """Add `trial_status`: 'trialist' for terms that match any rule, otherwise 'non-trialist'."""
    return terms.withColumn(
        "trial_status",
        when(matches_any_rule(rules), "trialist").otherwise("non-trialist"),
    )


def zero_out_terms(
    terms: DataFrame, rules: Sequence[TermRule], measure: str
) -> DataFrame:
    """Set `measure` to 0 for terms that match any rule, without redistributing it to other terms."""
    return terms.withColumn(
        measure, when(matches_any_rule(rules), 0).otherwise(col(measure))
    )
