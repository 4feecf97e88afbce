"""Forecast signups as exponential growth with annual seasonality."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import add_months, col, expr, lit

from runrate.functions.calendar import months_apart, add_months_start
from runrate.functions.numbers import total
from runrate.operators.series import explode_range


def forecast_seasonal(
    cohorts: DataFrame,
    keys: Sequence[str],
    last_actual: date,
    horizon: int,
    years: int = 4,
) -> DataFrame:
    """Fit ln(1 + signups) by least squares with a level per calendar month and a linear trend, then extrapolate.

    With whole years of history the fit has a closed form: each level is the mean for its calendar month, and the
    slope is estimated across years. Months without signups add 0 to every sum, so no gap filling is needed.
    """
    if years < 2:
        raise ValueError("a trend and a season need at least two years of history")
    n_months, mean_year = 12 * years, (years - 1) / 2
    first_month = add_months_start(last_actual, 1 - n_months)
    sum_of_squares = 12 * sum((year - mean_year) ** 2 for year in range(years))
    levels = ", ".join(
        f"sum(if(step % 12 = {month}, size, 0)) / {years}" for month in range(12)
    )
    fitted = f"levels[step % 12] + yearly_slope * (step DIV 12 - {mean_year}D)"
    return (
        cohorts.where(col("signup_cohort").between(first_month, last_actual))
        .groupBy(*keys, months_apart(first_month, "signup_cohort").alias("step"))
        .agg(expr("log1p(sum(total_cohort_users)) AS size"))
        .groupBy(*keys)
        .agg(
            expr(f"array({levels}) AS levels"),
            total(
                f"size * (step DIV 12 - {mean_year}D) / {sum_of_squares}D",
                "yearly_slope",
            ),
        )
        .withColumn("step", explode_range(str(n_months), str(n_months + horizon - 1)))
        .select(
            *keys,
            add_months(lit(first_month), "step").alias("signup_cohort"),
            expr(f"greatest(expm1({fitted}), 0) AS signups"),
            expr("exp(yearly_slope / 12) AS monthly_growth_factor"),
        )
    )
