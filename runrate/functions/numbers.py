"""Strict numeric parsing and aggregation helpers for reports. Missing values are always null, never NaN."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, regexp_extract, when

AMOUNT_TYPE = "decimal(18,2)"
MONEY_TOTAL_TYPE = "decimal(28,2)"

_DECIMAL_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"
_EXPONENT_PATTERN = r"(?:[eE][+-]?[0-9]+)?"


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values in a double column with null."""
    value = col(value) if isinstance(value, str) else value
    return when(F.abs(value) < float("inf"), value)


def parse_decimal(
    text: Column | str, *, exponent: bool = False, percent: bool = False
) -> Column:
    """Parse a plain decimal string as a double, ignoring surrounding spaces; '9,49', 'n/a' and '1d' return null.

    `exponent` allows scientific notation. `percent` allows a trailing percent sign, which is ignored.
    """
    pattern = rf"\A *({_DECIMAL_PATTERN}{_EXPONENT_PATTERN if exponent else ''}){'%?' if percent else ''} *\z"
    return regexp_extract(text, pattern, 1).try_cast("double")


def total(expression: str, name: str | None = None) -> Column:
    """Sum a column or SQL expression, returning 0 if there are no non-null values."""
    return expr(f"coalesce(sum({expression}), 0) AS `{name or expression}`")


def sum_money(expression: str, name: str | None = None) -> Column:
    """Sum monetary amounts like `total`, casting the result to `MONEY_TOTAL_TYPE`."""
    return expr(
        f"CAST(coalesce(sum({expression}), 0) AS {MONEY_TOTAL_TYPE}) AS `{name or expression}`"
    )


def is_close(value: Column, expected: Column) -> Column:
    """Test whether two values are equal within floating-point tolerance."""
    return F.abs(value - expected) <= 1e-8 + 1e-5 * F.abs(expected)
