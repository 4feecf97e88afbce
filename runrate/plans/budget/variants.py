"""Jobs that assess budget reliability through scenarios, sensitivity analysis, backtests and prediction intervals."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import date
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, try_divide, when

from runrate.config import DEFAULT_CONFIG, SCENARIOS, ForecastConfig
from runrate.functions.calendar import add_months_clamped, add_months_start
from runrate.functions.numbers import total
from runrate.models import uncertainty
from runrate.operators import cohorts, kpis
from runrate.operators.acquisition import backtest_trend
from runrate.operators.revenue import add_cohort_revenue
from runrate.operators.subscriptions import (
    adjust_expiry,
    filter_eligible_subscriptions,
    compute_lifetimes,
)
from runrate.operators.survival import build_life_table
from runrate.parallel import run_concurrently
from runrate.plans.budget.model import BudgetModel
from runrate.plans.inputs import load_lifetimes
from runrate.plans.loading.jobs import load_assumption_sheets
from runrate.sources import Sources
from runrate.sources.worksheets import build_assumption_tables
from runrate.storage import materialise, output_folder, write_table


def budget_scenarios(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: ForecastConfig = DEFAULT_CONFIG,
    scenarios: Mapping[str, Mapping[str, Any]] = SCENARIOS,
    sheets_dir: str | None = None,
) -> DataFrame:
    """Run each budget scenario from its own worksheets, write its forecast, and return monthly totals per scenario.

    Each forecast is written under its scenario's name; invalid worksheet lines are written to
    `worksheets/quarantine`. If `sheets_dir` is set, worksheets are read from `<sheets_dir>/<scenario>/<sheet>.csv`.
    """
    sources = Sources(spark, data_dir)
    folder = output_folder(spark, output_dir, "budget_scenarios")
    assumptions = load_assumption_sheets(
        spark, data_dir, f"{folder}/worksheets", sheets_dir
    )
    base_model = BudgetModel(sources, config)

    def build_model(scenario: str) -> BudgetModel:
        scenario_config = replace(config, **scenarios[scenario])
        can_reuse_counts = all(
            getattr(scenario_config, name) == getattr(config, name)
            for name in cohorts.COHORT_COUNT_SETTINGS
        )
        scenario_sources = sources.replacing(
            **build_assumption_tables(assumptions, scenario)
        )
        return BudgetModel(
            scenario_sources,
            scenario_config,
            base_model.census if can_reuse_counts else None,
        )

    def run_scenario(scenario: str, budget: BudgetModel) -> DataFrame:
        forecast = write_table(budget.forecast, f"{folder}/{scenario}").withColumn(
            "scenario", lit(scenario)
        )
        return kpis.aggregate_monthly_totals(
            forecast, budget.config.forecast_start, ["scenario"]
        )

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark,
            *(partial(run_scenario, name, build_model(name)) for name in scenarios),
        ),
    )


def loss_rate_sensitivity(
    spark: SparkSession,
    data_dir: str,
    config: ForecastConfig = DEFAULT_CONFIG,
    loss_percents: Sequence[int] = (0, 60, 100),
) -> DataFrame:
    """Compute monthly totals per grace-period loss rate, with revenue as a ratio to the configured baseline.

    All rates share one snapshot scan and one acquisition plan, which is independent of the loss rate.
    """
    sources = Sources(spark, data_dir)
    group_keys = ("loss_percent",)
    baseline = next(
        percent for percent in range(101) if percent / 100 >= config.loss_rate
    )
    percent = col("loss_percent")
    is_baseline = col("loss_percent") == baseline
    exploded_percents = explode(lit(sorted({baseline, *loss_percents})))
    subscriptions = filter_eligible_subscriptions(sources.snapshot(config.run_date))
    variants = subscriptions.withColumn("loss_percent", exploded_percents)
    adjusted = adjust_expiry(
        variants, percent / 100, config.grace_days, config.loss_seed
    )
    lifetimes = compute_lifetimes(adjusted, config.run_date)
    cohort_counts = materialise(
        cohorts.count_cohort_subscriptions(lifetimes, config, group_keys)
    )

    budget = BudgetModel(sources, config, cohort_counts.where(is_baseline))
    planned = cohorts.build_planned_members(budget.acquisition.new_cohorts)
    planned = planned.withColumn("loss_percent", exploded_percents)
    curves = cohorts.curve_lookup(cohort_counts, config.tail_months, group_keys)
    projection = cohorts.project_cohorts(
        [cohorts.filter_panel_members(cohort_counts), planned],
        curves,
        config,
        group_keys,
    )
    revenue = add_cohort_revenue(projection, budget.rates, config.budget_cadences)

    totals = kpis.aggregate_monthly_totals(
        kpis.add_subscriber_flows(revenue, config.forecast_start),
        config.forecast_start,
        group_keys,
    )
    baseline_revenue = F.max(when(is_baseline, col("gbp_revenue"))).over(
        Window.partitionBy("calendar_month")
    )
    ratio = try_divide("gbp_revenue", baseline_revenue).alias("revenue_ratio")
    return totals.select(
        *group_keys,
        "calendar_month",
        "predicted_active_users",
        "churn",
        "gbp_revenue",
        ratio,
    )


def retention_backtest(
    spark: SparkSession,
    data_dir: str,
    config: ForecastConfig = DEFAULT_CONFIG,
    since: date | None = None,
) -> DataFrame:
    """Project cohorts from an earlier snapshot (six months old by default) and compare them with actuals."""
    sources = Sources(spark, data_dir)
    since = since or add_months_clamped(config.run_date, -6)
    backtest_config = replace(
        config, run_date=since, last_actual=add_months_start(since, -1)
    )
    budget = BudgetModel(sources, backtest_config)
    month_range = (backtest_config.forecast_start, config.last_actual)
    predicted = cohorts.project_cohorts(
        [cohorts.filter_panel_members(budget.census)],
        budget.curve_lookup,
        backtest_config,
        months=month_range,
    )
    actual = cohorts.build_actuals_panel(
        cohorts.count_cohort_subscriptions(load_lifetimes(sources, config), config),
        config,
        month_range,
    )
    group_keys = ("package_type", "term_cadence", "calendar_month")
    return (
        predicted.select(*group_keys, "predicted_active_users")
        .unionByName(
            actual.where(col("signup_cohort") <= backtest_config.last_actual).select(
                *group_keys, "active_users"
            ),
            allowMissingColumns=True,
        )
        .groupBy(*group_keys)
        .agg(
            total("predicted_active_users", "predicted_users"),
            total("active_users", "actual_users"),
        )
        .withColumn("forecast_ratio", expr("try_divide(predicted_users, actual_users)"))
    )


def budget_uncertainty_bands(
    spark: SparkSession,
    data_dir: str,
    config: ForecastConfig = DEFAULT_CONFIG,
    coverage: float = 0.9,
    past_months: int = 12,
) -> DataFrame:
    """Compute prediction intervals for monthly subscribers and GBP revenue, with a breakdown by source of variance.

    Projection and signup trend errors are measured over the last `past_months` months.
    """
    budget = BudgetModel(Sources(spark, data_dir), config)
    exposures = materialise(
        uncertainty.aggregate_exposures(
            budget.revenue, config.forecast_start, past_months
        )
    )
    is_forecast = col("calendar_month") >= config.forecast_start
    forecast_exposures = exposures.where(is_forecast)
    backtest = backtest_trend(
        budget.acquisition.seeds, config.cohort_weights, config.last_actual, past_months
    )
    variances = (
        uncertainty.process_variance(forecast_exposures),
        uncertainty.curve_variance(
            forecast_exposures, build_life_table(budget.census, weight="subscriptions")
        ),
        uncertainty.model_variance(
            forecast_exposures, exposures.where(~is_forecast), config.last_actual
        ),
        uncertainty.signup_variance(forecast_exposures, backtest),
        uncertainty.fx_variance(
            forecast_exposures, budget.rates.table, config.run_date
        ),
    )
    return uncertainty.compute_prediction_intervals(
        forecast_exposures, reduce(DataFrame.union, variances), coverage
    )
