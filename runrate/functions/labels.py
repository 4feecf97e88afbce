"""Column expressions for parsing and matching the free-text labels of subscription terms."""

from collections.abc import Iterable, Mapping
from dataclasses import asdict
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    create_map,
    lit,
    regexp_extract,
    try_element_at,
)

from runrate.config import TermRule


def map_label(label: Column | str, mapping: Mapping[str, int | str]) -> Column:
    """Look up a label in `mapping`, returning null for unmapped labels."""
    lookup_map = create_map(*(lit(item) for pair in mapping.items() for item in pair))
    return try_element_at(lookup_map, label)


def parse_trial_months(cadences: Mapping[str, int]) -> Column:
    """Convert the `trial_duration` label to months. Unknown labels map to 0 (no trial)."""
    return coalesce(map_label("trial_duration", cadences), lit(0))


def extract_price(label: str) -> Column:
    """Extract the first number from a label such as 'GBP99.00', defaulting to 0."""
    number = regexp_extract(label, r"[0-9]+(\.[0-9]+)?", 0)
    return coalesce(number.try_cast("double"), lit(0.0))


def matches_any_rule(rules: Iterable[TermRule]) -> Column:
    """Test whether a row's labels match any rule. The result is null if it depends on a null label."""
    return reduce(or_, map(_matches_rule, rules), lit(False))


def segment_label(keys: Iterable[str]) -> Column:
    """Concatenate key values with commas. For display only, since labels may themselves contain commas."""
    return array_join(array(*keys), ",", null_replacement="")


def _matches_rule(rule: TermRule) -> Column:
    conditions = (
        col(label).isin(*allowed) for label, allowed in asdict(rule).items() if allowed
    )
    return reduce(and_, conditions, lit(True))
