"""Prediction intervals for the budget, using first-order propagation of five independent error sources.

- curves: sampling error in each monthly retention rate, given by Greenwood's variance. The error is shared by
  every cohort projected through that month of the curve.
- chance: process variance. Even at the true rates, the number of retained subscribers is binomial.
- model: projection error that affects a whole month, for example because new cohorts start at full size. Recent
  one-month-ahead residuals give a bias, which accumulates each month, and a variance around it.
- signups: volume deviates from the plan as a random walk, with variance estimated from the trend backtest.
- fx: each rate follows a random walk with its historical volatility. Currencies are assumed perfectly correlated.

The intervals do not cover changes in behaviour or pricing that are absent from the historical data.
"""

from datetime import date
from statistics import NormalDist

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, greatest, lag, lit, ln

from runrate.functions.calendar import months_apart, add_months_start
from runrate.functions.numbers import total
from runrate.keys import CURVE_KEYS
from runrate.operators.revenue import GBP_REVENUE
from runrate.operators.series import explode_range
from runrate.operators.survival import add_greenwood_variance

# The output column and applicable error sources for each forecast metric.
_METRIC_COLUMNS = {"users": "predicted_active_users", "revenue": "gbp_revenue"}
_USER_ERROR_SOURCES = ("curves", "chance", "model", "signups")
_ERROR_SOURCES = {"users": _USER_ERROR_SOURCES, "revenue": (*_USER_ERROR_SOURCES, "fx")}


def aggregate_exposures(
    revenue: DataFrame, forecast_start: date, lookback_months: int
) -> DataFrame:
    """Sum `users` and `revenue` over rows that share the same errors, starting `lookback_months` before the forecast.

    `expected_users` is the one-month-ahead projection from the previous month's actual count.
    """
    expected_users = "if(month_index = 0, total_cohort_users, previous_active_users * piecewise_retention_rate)"
    churn_prob = "(1 - predicted_active_users / nullif(seed_users, 0))"
    revenue_per_user = f"{GBP_REVENUE} / nullif(predicted_active_users, 0)"
    new_cohort_no = greatest(months_apart(forecast_start, "signup_cohort") + 1, lit(0))
    return (
        revenue.where(
            col("calendar_month") >= add_months_start(forecast_start, -lookback_months)
        )
        .withColumn("new_cohort_no", new_cohort_no)
        .groupBy(
            *CURVE_KEYS,
            "payment_currency",
            "new_cohort_no",
            "seed_index",
            "month_index",
            "calendar_month",
        )
        .agg(
            total("predicted_active_users", "users"),
            total(GBP_REVENUE, "revenue"),
            total(expected_users, "expected_users"),
            total(f"predicted_active_users * {churn_prob}", "users_variance"),
            total(
                f"{GBP_REVENUE} * {revenue_per_user} * {churn_prob}", "revenue_variance"
            ),
        )
    )


def process_variance(exposures: DataFrame) -> DataFrame:
    """Return the binomial variance due to random subscriber churn."""
    return exposures.selectExpr(
        "calendar_month", "'chance' AS error", "users_variance", "revenue_variance"
    )


def curve_variance(exposures: DataFrame, life_table: DataFrame) -> DataFrame:
    """Compute the variance due to sampling error in the retention rates."""
    exploded = exposures.withColumn(
        "step", explode_range("greatest(seed_index, 0) + 1", "month_index")
    )
    rates = add_greenwood_variance(life_table).selectExpr(
        *CURVE_KEYS, "month_index AS step", "step_variance AS variance"
    )
    step_totals = exploded.groupBy(*CURVE_KEYS, "step", "calendar_month").agg(
        total("users"), total("revenue")
    )
    return _proportional_variance(
        step_totals.join(rates, [*CURVE_KEYS, "step"], "left"), "curves"
    )


def model_variance(
    exposures: DataFrame, history: DataFrame, last_actual: date
) -> DataFrame:
    """Compute the forecast's mean squared error from the bias and variance of the monthly residuals in `history`."""
    residuals = history.groupBy("calendar_month").agg(
        expr("log1p(sum(users)) - log1p(sum(expected_users)) AS miss")
    )
    residual_stats = residuals.selectExpr(
        "struct(avg(miss) AS bias, var_pop(miss) AS scatter)"
    ).scalar()
    return (
        exposures.groupBy("calendar_month")
        .agg(total("users"), total("revenue"))
        .withColumns(
            {
                "record": residual_stats,
                "ahead": months_apart(last_actual, "calendar_month"),
            }
        )
        .withColumn(
            "variance", expr("pow(ahead * record.bias, 2) + ahead * record.scatter")
        )
        .transform(_proportional_variance, "model")
    )


def signup_variance(exposures: DataFrame, backtest: DataFrame) -> DataFrame:
    """Compute the variance due to new cohort sizes. Each month's forecast error propagates to all later cohorts."""
    step_var = backtest.selectExpr(
        "sum(pow(log1p(actual_signups) - log1p(forecast_signups), 2)) / sum(months_ahead)"
    )
    exploded = exposures.withColumn("step", explode_range("1", "new_cohort_no"))
    step_totals = exploded.groupBy("step", "calendar_month").agg(
        total("users"), total("revenue")
    )
    return _proportional_variance(
        step_totals.withColumn("variance", step_var.scalar()), "signups"
    )


def fx_variance(exposures: DataFrame, rates: DataFrame, run_date: date) -> DataFrame:
    """Compute the variance due to exchange rates, which the budget holds constant at their latest quote."""
    log_fx = ln("gbp_conversion")
    volatility = (
        rates.where(col("rate_date") <= run_date)
        .withColumn(
            "move",
            log_fx
            - lag(log_fx).over(
                Window.partitionBy("currency_code").orderBy("rate_date")
            ),
        )
        .groupBy(expr("currency_code AS payment_currency"))
        .agg(expr("sqrt(avg(move * move)) AS volatility"))
    )
    return (
        exposures.groupBy("payment_currency", "calendar_month")
        .agg(total("revenue"))
        .join(volatility, "payment_currency", "left")
        .groupBy("calendar_month")
        .agg(expr("0D AS users"), total("revenue * volatility", "revenue"))
        .withColumn(
            "variance", greatest(months_apart(run_date, "calendar_month"), lit(0))
        )
        .transform(_proportional_variance, "fx")
    )


def compute_prediction_intervals(
    exposures: DataFrame, variances: DataFrame, coverage: float
) -> DataFrame:
    """Return each metric by month, with its interval bounds and its standard error, overall and per error source.

    The bounds are symmetric on a log scale, so they are never negative.
    """
    if not 0 < coverage < 1:
        raise ValueError("coverage must lie strictly between 0 and 1")
    z = NormalDist().inv_cdf((1 + coverage) / 2)
    agg_exprs, select_exprs = [], ["calendar_month"]
    for metric, column in _METRIC_COLUMNS.items():
        error_cols = [f"{metric}_error_{error}" for error in _ERROR_SOURCES[metric]]
        agg_exprs += [
            total(metric, column),
            expr(f"sqrt(sum({metric}_variance)) AS {metric}_std_error"),
        ]
        agg_exprs += [
            expr(
                f"sqrt(sum(if(error = '{error}', {metric}_variance, 0))) AS {error_col}"
            )
            for error, error_col in zip(_ERROR_SOURCES[metric], error_cols, strict=True)
        ]
        factor = f"exp({z}D * coalesce(try_divide({metric}_std_error, {column}), 0))"
        select_exprs += [
            column,
            f"{column} / {factor} AS {metric}_lower",
            f"{column} * {factor} AS {metric}_upper",
        ]
        select_exprs += [f"{metric}_std_error", *error_cols]
    combined = exposures.select("calendar_month", *_METRIC_COLUMNS).unionByName(
        variances, allowMissingColumns=True
    )
    return combined.groupBy("calendar_month").agg(*agg_exprs).selectExpr(*select_exprs)


def _proportional_variance(shared: DataFrame, error: str) -> DataFrame:
    """Convert the log-scale `variance` of a multiplicative error into a variance for each metric (delta method)."""
    return shared.selectExpr(
        "calendar_month",
        f"'{error}' AS error",
        *(
            f"coalesce(variance, 0) * {metric} * {metric} AS {metric}_variance"
            for metric in _METRIC_COLUMNS
        ),
    )
