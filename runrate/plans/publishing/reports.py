"""Jobs that publish the budget as CSV reports. Each returns its output read back from storage."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from runrate.config import DEFAULT_CONFIG, ForecastConfig
from runrate.functions.numbers import total
from runrate.operators.kpis import build_report_extract
from runrate.parallel import run_concurrently
from runrate.plans.budget.model import BudgetModel
from runrate.plans.offers.model import OfferModel
from runrate.sources import Sources
from runrate.storage import ReportSet, materialise, output_folder

# Maps each workbook report to its month column and the column summed for its control total.
WORKBOOK_CONTROLS = {
    "offers": ("transaction_month", "gbp_amortised_revenue"),
    "refunds": ("yearmonth", "gbp_amortised_revenue"),
    "standard": ("calendar_month", "converted_predicted_amortised_revenue"),
    "acquisition": ("calendar_month", "active_users"),
}


def publish_standard_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: ForecastConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Publish the `standard` report: forecast subscribers and revenue per cohort and month."""
    budget = BudgetModel(Sources(spark, data_dir), config)
    reports = {
        "standard": build_report_extract(
            budget.revenue, "standard", config.forecast_start
        )
    }
    return _publish(spark, output_dir, reports).read("standard")


def publish_base_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: ForecastConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Publish the `base` report: the standard report plus each cohort's trial phase and acquisition."""
    budget = BudgetModel(Sources(spark, data_dir), config)
    reports = {
        "base": build_report_extract(budget.revenue, "base", config.forecast_start)
    }
    return _publish(spark, output_dir, reports).read("base")


def publish_churn_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: ForecastConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Publish the `churn` and `trial_conversions` reports for the forecast months and return `churn`."""
    forecast = BudgetModel(Sources(spark, data_dir), config).forecast
    kpis = materialise(forecast.where(col("calendar_month") >= config.forecast_start))
    reports = {
        name: build_report_extract(kpis, name, config.forecast_start)
        for name in ("churn", "trial_conversions")
    }
    return _publish(spark, output_dir, reports).read("churn")


def publish_budget_workbook(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: ForecastConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Publish the four budget reports together and return the row count, month range and control total of each."""
    sources = Sources(spark, data_dir)
    budget = BudgetModel(sources, config)
    offer_model = OfferModel(sources, config)
    forecast_tasks = (
        lambda: offer_model.offer_forecast,
        lambda: offer_model.refund_forecast,
        lambda: budget.revenue,
    )
    offers, refunds, revenue = run_concurrently(spark, *forecast_tasks)
    reports = {
        "offers": offers,
        "refunds": refunds,
        "standard": build_report_extract(revenue, "standard", config.report_start),
        "acquisition": budget.acquisition.plan.where("month_index = 0"),
    }
    workbook = _publish(spark, output_dir, reports)
    summaries = (
        workbook.read(name).select(
            lit(name).alias("report_name"),
            expr("count(*) AS row_count"),
            expr(f"min(date({month_col})) AS first_month"),
            expr(f"max(date({month_col})) AS last_month"),
            total(f"double({measure_col})", "control_total"),
        )
        for name, (month_col, measure_col) in WORKBOOK_CONTROLS.items()
    )
    return reduce(DataFrame.union, summaries)


def _publish(
    spark: SparkSession, output_dir: str | None, reports: Mapping[str, DataFrame]
) -> ReportSet:
    report_set = ReportSet(spark, output_folder(spark, output_dir, "reports"))
    report_set.replace(reports)
    return report_set
