"""Jobs that break down budget variance between consecutive snapshots and between budget versions."""

import hashlib
from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import date
from functools import partial, reduce
from itertools import pairwise
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    add_months,
    bit_xor,
    col,
    expr,
    lag,
    lit,
    when,
    xxhash64,
    year,
)

from runrate.config import DEFAULT_CONFIG, SCENARIOS, ForecastConfig
from runrate.functions.calendar import add_months_start
from runrate.functions.labels import map_label
from runrate.functions.numbers import total
from runrate.operators.cohorts import COHORT_COUNT_SETTINGS
from runrate.operators.fx import attach_rate, get_daily_fx_rates
from runrate.operators.revenue import GBP_REVENUE
from runrate.parallel import run_concurrently
from runrate.plans.budget.model import BudgetModel
from runrate.plans.inputs import run_dates
from runrate.plans.loading.jobs import write_with_quarantine
from runrate.sources import Sources
from runrate.sources.intake import Intake
from runrate.sources.worksheets import (
    build_assumption_tables,
    parse_sheets,
    read_assumptions,
)
from runrate.storage import ResultTable, materialise, output_folder
from runrate.storage.tables import Draft

# The worksheets of a budget version, in the order the version bridge applies them.
SHEETS = ("article_views", "promo_views", "cvr", "share", "uplift")


def budget_reforecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: ForecastConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Rerun the budget as of each snapshot, write the runs partitioned by `run_date`, and break down revenue changes.

    Each month's change from the previous run has three components. `fx_effect` comes from updated exchange rates. At
    the previous rates, `base_effect` comes from cohorts that were actuals in the previous run, and `signup_effect` from
    those it forecast. Snapshots outside the configured date range are skipped. All runs are published in one commit.

    A stored run is reused if its snapshot files, the FX rates up to its run date, the assumptions and the config are
    unchanged. Runs whose snapshot has expired are retained as is.
    """
    sources = Sources(spark, data_dir)
    source_name = "subscription_snapshots"
    table = ResultTable(
        spark, output_folder(spark, output_dir, "budget_reforecast"), "run_date"
    )
    retained_hashes, metadata = {}, {}
    if sources.has_files(source_name):
        changed_days, manifest = Intake(
            sources.files(source_name), table.attachment()
        ).touched_days("run_date", count_expiry=False)
        stored_hashes = {
            date.fromisoformat(day): input_hash
            for day, input_hash in table.notes.get("runs", {}).items()
        }
        retained_hashes = {
            day: input_hash
            for day, input_hash in stored_hashes.items()
            if day not in changed_days
        }
        metadata = {"attachment": table.attach(manifest)}

    def is_in_budget_range(day: date) -> bool:
        return config.history_start < add_months_start(day, 0) <= config.forecast_end

    def stage_run(run: BudgetModel) -> Draft:
        return table.draft(
            run.forecast.withColumn("run_date", lit(run.config.run_date))
        )

    input_hashes = retained_hashes | _hash_non_snapshot_inputs(
        sources, config, run_dates(sources)
    )
    days = sorted(filter(is_in_budget_range, input_hashes))
    run_configs = [
        replace(config.rolled_to(day), forecast_end=config.forecast_end) for day in days
    ]
    runs = [BudgetModel(sources, run_config) for run_config in run_configs or [config]]
    unchanged_days = [
        day for day in days if input_hashes[day] == retained_hashes.get(day)
    ]
    drafts = run_concurrently(
        spark,
        *(
            partial(stage_run, run)
            for run in runs
            if run.config.run_date not in unchanged_days
        ),
    )
    if unchanged_days:
        drafts.append(table.stored().split(unchanged_days)[0])
    folders = [folder for draft in drafts for folder in draft.folders]
    table.publish(
        Draft(folders, drafts[0].schema),
        runs={day.isoformat(): input_hashes[day] for day in days},
        **metadata,
    )
    deltas = (
        _compute_run_deltas(table, previous_run, run)
        for previous_run, run in pairwise([None, *runs])
    )
    return reduce(DataFrame.union, deltas).where(col("run_date").isin(days))


def budget_version_bridge(
    spark: SparkSession,
    data_dir: str,
    sheets_dir: str | None = None,
    output_dir: str | None = None,
    config: ForecastConfig = DEFAULT_CONFIG,
    scenarios: Mapping[str, Mapping[str, Any]] = SCENARIOS,
) -> DataFrame:
    """Bridge yearly totals between consecutive budget versions, applying config changes and then each worksheet.

    Worksheets are read from `<sheets_dir>/<scenario>/<sheet>.csv`, or from the `sheet_lines` table by default; a
    missing one is treated as empty. Invalid lines are written to `quarantine` with their file and raw text. The
    snapshot is aggregated once, and identical steps are computed once.
    """
    sources = Sources(spark, data_dir)
    folder = output_folder(spark, output_dir, "budget_version_bridge")
    lines = (
        read_assumptions(spark, sheets_dir)
        if sheets_dir
        else parse_sheets(sources["sheet_lines"])
    )
    lines = lines.withColumn("file", expr("concat(scenario, '/', sheet, '.csv')"))
    assumptions = write_with_quarantine(lines, folder, "assumptions")
    base_model = BudgetModel(sources, config)

    def compute_yearly_totals(
        step_config: ForecastConfig, sheet_versions: tuple[str, ...]
    ) -> DataFrame:
        step_assumptions = assumptions.where(
            col("scenario") == map_label("sheet", dict(zip(SHEETS, sheet_versions)))
        )
        tables = build_assumption_tables(
            step_assumptions.withColumn("scenario", lit("mixed")), "mixed"
        )
        can_reuse_counts = all(
            getattr(step_config, name) == getattr(config, name)
            for name in COHORT_COUNT_SETTINGS
        )
        budget = BudgetModel(
            sources.replacing(**tables),
            step_config,
            base_model.census if can_reuse_counts else None,
        )
        return materialise(
            _pad_forecast_months(budget.cohort_kpis, step_config)
            .groupBy(year("calendar_month").alias("budget_year"))
            .agg(
                total("acquisition"),
                total("predicted_active_users", "user_months"),
                total(GBP_REVENUE, "gbp_revenue"),
            )
        )

    step_keys, actions = {}, {}
    for previous_scenario, scenario in pairwise(scenarios):
        for step_no, step_name in enumerate(("opening", "rules", *SHEETS)):
            step_config = replace(
                config, **scenarios[scenario if step_no else previous_scenario]
            )
            sheet_versions = tuple(
                scenario if index < step_no - 1 else previous_scenario
                for index in range(len(SHEETS))
            )
            key = step_keys[scenario, step_no, step_name] = (
                step_config.to_json(),
                sheet_versions,
            )
            actions[key] = partial(compute_yearly_totals, step_config, sheet_versions)
    totals = dict(zip(actions, run_concurrently(spark, *actions.values())))
    step_columns = ("scenario", "step_no", "step_name")
    step_dfs = (
        totals[key].select(
            *(lit(value).alias(column) for column, value in zip(step_columns, step)),
            "*",
        )
        for step, key in step_keys.items()
    )
    previous_revenue = lag("gbp_revenue").over(
        Window.partitionBy("scenario", "budget_year").orderBy("step_no")
    )
    return reduce(DataFrame.union, step_dfs).withColumn(
        "gbp_change", col("gbp_revenue") - previous_revenue
    )


def _hash_non_snapshot_inputs(
    sources: Sources, config: ForecastConfig, days: Sequence[date]
) -> dict[date, str]:
    """Return a hash per run date of all budget inputs other than the snapshot."""
    assumption_tables = (
        "traffic_plan",
        "channel_cvr",
        "channel_share",
        *(["signup_uplift"] if config.use_uplift else []),
    )
    shared_inputs = f"{config.to_json()} {sources.version(*assumption_tables)}"
    fx_rates = get_daily_fx_rates(sources["fx_rates"])
    daily_hashes = (
        fx_rates.groupBy("rate_date")
        .agg(bit_xor(xxhash64(*fx_rates.columns)))
        .collect()
    )
    fx_checksums = {
        day: sum(digest for rate_date, digest in daily_hashes if rate_date <= day)
        for day in days
    }
    return {
        day: hashlib.sha256(f"{shared_inputs} {fx_checksums[day]}".encode()).hexdigest()
        for day in days
    }


def _pad_forecast_months(rows: DataFrame, config: ForecastConfig) -> DataFrame:
    """Filter to the forecast months and add a null-filled row for each, so every month appears in aggregations."""
    month = add_months(lit(config.forecast_start), col("id").cast("int")).alias(
        "calendar_month"
    )
    month_spine = rows.sparkSession.range(config.horizon, numPartitions=1).select(month)
    return rows.where(col("calendar_month") >= config.forecast_start).unionByName(
        month_spine, allowMissingColumns=True
    )


def _compute_run_deltas(
    table: ResultTable, previous_run: BudgetModel | None, run: BudgetModel
) -> DataFrame:
    """Compute a stored run's monthly totals and their deltas from the previous run (null if there is none)."""
    baseline_run = previous_run or run
    current_df = attach_rate(
        table.read([run.config.run_date]),
        baseline_run.rates,
        "calendar_month",
        "payment_currency",
    )
    current_revenue = current_df.selectExpr(
        "calendar_month",
        "signup_cohort",
        "predicted_active_users",
        GBP_REVENUE,
        "predicted_amortised_revenue * coalesce(gbp_conversion, 1) AS at_old_rates",
    ).selectExpr("*", f"{GBP_REVENUE} - at_old_rates AS fx_effect")
    negated_previous_revenue = table.read(
        [previous_run.config.run_date] if previous_run else []
    ).selectExpr("calendar_month", "signup_cohort", f"-{GBP_REVENUE} AS at_old_rates")
    delta_columns = ("gbp_change", "base_effect", "signup_effect", "fx_effect")
    return (
        _pad_forecast_months(
            current_revenue.unionByName(
                negated_previous_revenue, allowMissingColumns=True
            ),
            run.config,
        )
        .withColumn(
            "was_known", col("signup_cohort") < baseline_run.config.forecast_start
        )
        .groupBy("calendar_month")
        .agg(
            total("predicted_active_users", "predicted_users"),
            total(GBP_REVENUE, "predicted_gbp"),
            total("if(was_known, at_old_rates, 0)", "base_effect"),
            total("if(was_known, 0, at_old_rates)", "signup_effect"),
            total("fx_effect"),
        )
        .selectExpr("*", "base_effect + signup_effect + fx_effect AS gbp_change")
        .select(
            lit(run.config.run_date).alias("run_date"),
            "calendar_month",
            "predicted_users",
            "predicted_gbp",
            *(
                when(lit(previous_run is not None), col(name)).alias(name)
                for name in delta_columns
            ),
        )
    )
