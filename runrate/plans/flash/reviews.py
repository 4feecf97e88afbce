"""Jobs that backtest the flash against closed months and assess the impact of newly delivered retention curves."""

from dataclasses import replace
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from runrate.config import DEFAULT_CONFIG, ForecastConfig
from runrate.functions.calendar import is_in_dates, add_months_start
from runrate.functions.numbers import sum_money, total
from runrate.keys import CURVE_KEYS
from runrate.operators import month_end, renewals, replays
from runrate.operators.billing import amortise_billing, convert_to_gbp
from runrate.operators.quality import assert_totals_reconciled
from runrate.operators.subscriptions import (
    adjust_expiry,
    filter_eligible_subscriptions,
    compute_lifetimes,
)
from runrate.operators.survival import fit_curves
from runrate.parallel import run_concurrently
from runrate.plans.flash.model import FlashModel
from runrate.plans.inputs import load_monthly_rates, run_dates
from runrate.plans.loading.jobs import load_curve_file
from runrate.sources import Sources
from runrate.sources.schemas import EXTERNAL_CURVES
from runrate.sources.worksheets import IS_ACCEPTED
from runrate.storage import materialise

_union_by_name = partial(
    reduce, partial(DataFrame.unionByName, allowMissingColumns=True)
)


def renewal_backtest(
    spark: SparkSession, data_dir: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compare renewals due, fitted and external forecasts, and actual renewals for each snapshot in a closed month.

    The fitted forecast uses curves fitted on that snapshot and defaults missing rates to 1. The external forecast
    excludes subscriptions with no ratio in the external curves and reports them in `unrated_count`. Curves for all
    snapshot dates are fitted in a single pass.
    """
    sources = Sources(spark, data_dir)
    snapshot_dates, renewals_due = _load_past_renewals(sources, config)
    renewal_counts = materialise(
        renewals.flag_renewed(
            renewals_due,
            sources["transaction_log"],
            [add_months_start(day, 0) for day in snapshot_dates],
        )
        .groupBy(
            "run_date",
            "geo",
            "term_cadence",
            "term_type",
            "package_type",
            "trial_duration",
            "month_index",
        )
        .agg(
            expr("count(*) AS user_count"),
            expr("count_if(has_renewed) AS actual_renewals"),
        )
    )
    subscriptions = filter_eligible_subscriptions(
        sources["subscription_snapshots"].where(is_in_dates("run_date", snapshot_dates))
    )
    adjusted = adjust_expiry(
        subscriptions, config.loss_rate, config.grace_days, config.loss_seed
    )
    curves = fit_curves(
        compute_lifetimes(adjusted, col("run_date")),
        config.tail_months,
        ("run_date", *CURVE_KEYS),
    )
    fitted_forecast = renewals.forecast_renewals_by_curve(
        renewal_counts, curves, config.budget_cadences, by=["run_date"]
    )
    return (
        renewals.attach_curve_points(fitted_forecast, sources["external_curves"])
        .withColumn("ratio", expr("try_divide(next, now)"))
        .groupBy("run_date", "geo", "term_cadence")
        .agg(
            total("user_count", "due_count"),
            total("renewed_subs", "fitted_renewals"),
            total("user_count * ratio", "external_renewals"),
            total("if(ratio IS NULL, user_count, 0)", "unrated_count"),
            total("actual_renewals"),
        )
    )


def month_end_backtest(
    spark: SparkSession, data_dir: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Replay the month-end forecast as of each snapshot date in a closed month and compare it with actual revenue.

    Each replay uses only the ledger rows loaded by that date. Actual revenue comes from the full ledger at the same
    exchange rates, so `error_gbp` excludes FX effects. The ledger is scanned once for all dates.
    Raises `ReconciliationError` if revenue and cash over all history do not reconcile as of any replay date.
    """
    sources = Sources(spark, data_dir)
    snapshot_dates, renewals_due = _load_past_renewals(sources, config)
    replay_dates = snapshot_dates or [config.as_of]
    replay_keys = ("run_date", "is_outcome")
    bill_versions = replays.build_bill_versions(
        sources["transaction_log"],
        replay_dates,
        config.flash_cadences,
        config.lookback_months,
    )
    bill_versions = materialise(
        bill_versions if snapshot_dates else bill_versions.limit(0)
    )
    # Replays can share one FX lookup: each uses only its month-start rate, which later quotes do not change.
    days_elapsed, rates, _ = run_concurrently(
        spark,
        lambda: replays.get_days_elapsed(bill_versions, replay_dates),
        lambda: load_monthly_rates(sources, replace(config, run_date=replay_dates[-1])),
        lambda: assert_totals_reconciled(
            replays.reconcile_replays(bill_versions, replay_dates)
        ),
    )
    booked = convert_to_gbp(
        amortise_billing(replays.replay_paying_base(bill_versions, replay_dates)), rates
    )
    renewal_forecast = renewals.forecast_product_renewals(
        renewals_due.withColumn("is_outcome", lit(False)),
        sources["external_curves"],
        replay_keys,
    )
    lines = month_end.attach_renewals(booked, renewal_forecast, replay_keys)
    lines = month_end.add_run_rate_remainder(
        lines, col("year_month"), days_elapsed, config.one_off_term_types
    )
    return (
        month_end.project_month_end_revenue(lines)
        .withColumn(
            "at_run_rate", month_end.is_run_rate_line(config.one_off_term_types)
        )
        .groupBy(
            "run_date",
            "geo",
            col("term_type").isin(*config.donation_term_types).alias("is_donation"),
        )
        .agg(
            total("if(is_outcome, 0, gbp_amortised_revenue)", "booked_gbp"),
            total(
                "if(is_outcome OR NOT at_run_rate, 0, added_gbp_revenue)",
                "run_rate_gbp",
            ),
            total("if(is_outcome OR at_run_rate, 0, added_gbp_revenue)", "renewal_gbp"),
            total(
                "if(is_outcome, 0, forecasted_gbp_amortised_revenue)", "forecast_gbp"
            ),
            total("if(is_outcome, gbp_amortised_revenue, 0)", "actual_gbp"),
        )
        .selectExpr("*", "forecast_gbp - actual_gbp AS error_gbp")
    )


def curve_delivery_review(
    spark: SparkSession,
    data_dir: str,
    curve_file: str,
    output_dir: str | None = None,
    config: ForecastConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Compare the curves in a delivered CSV file with the current ones, and forecast month-end revenue with each.

    An invalid header fails the job, and malformed lines go to `quarantine`. Both forecasts share a single ledger scan.
    """
    sources = Sources(spark, data_dir)
    delivered_curves = (
        load_curve_file(spark, data_dir, output_dir, curve_file)
        .where(IS_ACCEPTED)
        .select(*EXTERNAL_CURVES)
    )
    baseline_model = FlashModel(sources, config)
    candidate_model = FlashModel(
        sources.replacing(external_curves=delivered_curves),
        config,
        bills=baseline_model.bills,
    )
    group_keys = ("geo", "term_cadence", "term_type")
    dfs = [renewals.compare_curves(sources["external_curves"], delivered_curves)]
    for prefix, model in (("standing", baseline_model), ("delivered", candidate_model)):
        renewal_forecast = model.ratio_renewals.where("forecasted_renewals IS NOT NULL")
        current_month_renewals = renewal_forecast.where(
            col("renewal_month") == config.current_month
        )
        dfs.append(
            current_month_renewals.selectExpr(
                *group_keys, f"forecasted_renewals AS {prefix}_renewals"
            )
        )
        dfs.append(
            model.month_end_lines.selectExpr(
                *group_keys, f"forecasted_gbp_amortised_revenue AS {prefix}_gbp"
            )
        )
    return (
        _union_by_name(dfs)
        .groupBy(*group_keys)
        .agg(
            expr(
                "count_if(standing IS NULL AND delivered IS NOT NULL) AS added_points"
            ),
            expr(
                "count_if(standing IS NOT NULL AND delivered IS NULL) AS removed_points"
            ),
            expr("count_if(abs(standing - delivered) > 1e-9) AS changed_points"),
            sum_money("standing_renewals"),
            sum_money("delivered_renewals"),
            total("standing_gbp"),
            total("delivered_gbp"),
        )
    )


def _load_past_renewals(
    sources: Sources, config: ForecastConfig
) -> tuple[list[date], DataFrame]:
    """Return the snapshot dates in closed months and the renewals due in each snapshot's month."""
    snapshot_dates = [day for day in run_dates(sources) if day < config.current_month]
    snapshots = sources["subscription_snapshots"].where(
        col("run_date") < config.current_month
    )
    return snapshot_dates, renewals.get_renewals_due_in_snapshots(
        snapshots, sources["subscriptions_current"]
    )
