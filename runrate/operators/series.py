"""Fill gaps in regularly spaced series and forecast them with a recursive moving average."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    expr,
    greatest,
    lead,
    least,
    lit,
    when,
)

from runrate.functions.calendar import (
    MonthRange,
    month_sequence,
    months_apart,
    add_months_start,
)
from runrate.functions.numbers import total


@dataclass(frozen=True)
class Step:
    """The frequency of a series: how to count the steps between two positions and advance a position by n steps."""

    distance: Callable[[Column, Column], Column]
    advance: Callable[[Column, Column], Column]


MONTHS = Step(months_apart, add_months)
DAYS = Step(lambda start, end: datediff(end, start), date_add)
INTEGERS = Step(lambda start, end: end - start, lambda start, steps: start + steps)


def build_spine(spark: SparkSession, name: str, values: Column) -> DataFrame:
    """Build one row per element of a constant array. Union it with other rows to ensure every group is present."""
    return spark.range(1, numPartitions=1).select(explode(values).alias(name))


def explode_range(first: str, last: str) -> Column:
    """Generate a row per integer between two SQL expressions, inclusive; no rows if `last` is null or below `first`."""
    return expr(f"explode(if({first} <= {last}, sequence({first}, {last}), NULL))")


def explode_months(
    origin: str, first: str, last: str, months: MonthRange | None
) -> Column:
    """Apply `explode_range` to month offsets from `origin`, clipped to `months` if given."""
    if months is not None:
        min_offset, max_offset = (
            f"{12 * month.year + month.month} - 12 * year({origin}) - month({origin})"
            for month in months
        )
        first = f"greatest({first}, {min_offset})"
        last = f"if({last} > {max_offset}, {max_offset}, {last})"
    return explode_range(first, last)


def densify(
    series: DataFrame,
    keys: Sequence[str],
    position_column: str,
    step: Step,
    *,
    start: Column | date | int | None = None,
    end: Column | date | int | None = None,
    tail: int = 0,
    zero: Sequence[str] = (),
    leading: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Fill gaps so each series has a row at every step from `start` through `end`, which default to its own bounds.

    The input must have one row per key and position. Inserted rows are forward-filled, except that the `zero`
    columns are set to 0. Rows inserted before a series are back-filled from its first row, with `leading` as
    overrides. Without `end`, each series is extended by `tail` steps. Each row is exploded up to the next one,
    which avoids a calendar join and any special handling of null keys.
    """
    position = col(position_column)
    offset = col("_offset")
    series_window = Window.partitionBy(*keys).orderBy(position)
    first_offset = lit(0)
    last_offset = step.distance(position, lead(position).over(series_window)) - 1
    if start is not None:
        start_offset = step.distance(position, lit(start))
        first_offset = when(
            F.lag(position).over(series_window).isNull(), start_offset
        ).otherwise(greatest(first_offset, start_offset))
    last_offset = (
        coalesce(last_offset, lit(tail))
        if end is None
        else least(last_offset, step.distance(position, lit(end)))
    )

    fill_exprs = {position_column: step.advance(position, offset)}
    fill_exprs |= {name: expr(f"if(_offset = 0, `{name}`, 0)") for name in zero}
    for name, value in (leading or {}).items():
        fill_exprs[name] = when(offset < 0, value).otherwise(col(name))
    return (
        series.withColumns({"_first": first_offset, "_last": last_offset})
        .withColumn("_offset", explode_range("_first", "_last"))
        .withColumns(fill_exprs)
        .drop("_first", "_last", "_offset")
    )


def recursive_mean(
    history: str, weights: Sequence[int], horizon: int, *, whole: bool = False
) -> Column:
    """Forecast the next `horizon` values of the array column `history` with a recursive weighted moving average.

    `weights` are ordered oldest first. Each forecast is appended to the history before the next is computed;
    with `whole`, it is first rounded half to even. Weights are renormalised to exclude nulls and positions before
    the start of the history. The recursion is a fold within one row, so it needs no shuffle.
    """
    weighted_lags = [
        (f"try_element_at(known, {lag})", weight)
        for lag, weight in enumerate(weights, -len(weights))
    ]
    weighted_sum = " + ".join(
        f"{weight} * coalesce({value}, 0)" for value, weight in weighted_lags
    )
    total_weight = " + ".join(
        f"if({value} IS NULL, 0, {weight})" for value, weight in weighted_lags
    )
    mean = f"try_divide({weighted_sum}, {total_weight})"
    extended_history = f"""
        aggregate(
            array_repeat(0, {horizon}),
            CAST(`{history}` AS array<double>),
            (known, unused) -> array_append(known, {f"rint({mean})" if whole else mean}))"""
    return expr(f"slice({extended_history}, size(`{history}`) + 1, {horizon})")


def append_forecast(actuals: DataFrame, forecast: DataFrame) -> DataFrame:
    """Union actuals and forecast into one series, labelled by `row_kind`."""
    actuals = actuals.withColumn("row_kind", lit("actuals"))
    return actuals.unionByName(forecast.withColumn("row_kind", lit("forecast")))


def expand_by_cutoff(
    history: DataFrame, month_column: str, cutoffs: MonthRange
) -> DataFrame:
    """Replicate each row for every `cutoff_month` on or after its month, so one query plan forecasts all cutoffs."""
    expanded = history.withColumn("cutoff_month", explode(month_sequence(*cutoffs)))
    return expanded.where(col(month_column) <= col("cutoff_month"))


def compute_forecast_errors(
    forecasts: DataFrame,
    actuals: DataFrame,
    series_keys: Sequence[str],
    cutoffs: MonthRange,
) -> DataFrame:
    """Compute the forecast, actual and absolute error of `amount` per series, `cutoff_month` and `calendar_month`.

    Covers the months after each cutoff, through the month after the last cutoff. A missing amount counts as 0.
    """
    actuals_by_cutoff = actuals.withColumn(
        "cutoff_month", explode(month_sequence(*cutoffs))
    )
    month = col("calendar_month")
    return (
        forecasts.withColumnRenamed("amount", "forecast_amount")
        .unionByName(
            actuals_by_cutoff.withColumnRenamed("amount", "actual_amount"),
            allowMissingColumns=True,
        )
        .where(
            (month > col("cutoff_month")) & (month <= add_months_start(cutoffs[1], 1))
        )
        .groupBy(*series_keys, "cutoff_month", "calendar_month")
        .agg(total("forecast_amount"), total("actual_amount"))
        .withColumn("absolute_error", expr("abs(forecast_amount - actual_amount)"))
    )
