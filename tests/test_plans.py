"""Check physical plans for the scan, shuffle and join properties that the jobs need to scale."""

import re

import pytest

from runrate import DEFAULT_CONFIG
from runrate.cli import discover_jobs
from runrate.operators.kpis import aggregate_cohort_metrics
from runrate.plans.budget.model import BudgetModel
from runrate.sources import Sources
from tests.comparing import explain_plan

JOBS = discover_jobs()


def count_nodes(plan, node_name):
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, flags=re.MULTILINE))


@pytest.mark.parametrize(
    ("name", "scans", "shuffles"),
    [
        ("survival_observations", 1, 0),
        ("retention_curves", 1, 2),
        ("cohort_panel", 1, 3),
        ("clean_transactions", 1, 1),
        ("billed_users", 1, 2),
        ("ledger_subscription_audit", 2, 2),
        ("source_profile", 1, 2),
        ("approx_paying_users", 1, 2),
        ("cohort_cash", 1, 4),
    ],
)
def test_plan_has_expected_scans_and_shuffles_and_no_joins(
    spark, small, name, scans, shuffles
):
    plan = explain_plan(JOBS[name](spark, small))
    assert (count_nodes(plan, "Scan parquet"), count_nodes(plan, "Exchange")) == (
        scans,
        shuffles,
    )
    assert "Join" not in plan


@pytest.mark.parametrize(
    ("name", "pushed", "unread"),
    [
        ("retention_curves", "EqualTo(run_date,2025-10-17)", "term_name"),
        ("flash_actuals", "EqualTo(transaction_status,completed)", "tax_country"),
        ("refund_totals", "EqualTo(tax_type,refund)", "user_id"),
        ("offer_forecast", "EqualTo(term_cadence,year)", "loaded_at"),
        (
            "offer_forecast",
            "GreaterThanOrEqual(paid_at,2024-01-01T00:00)",
            "start_date",
        ),
        ("curve_drilldown", "EqualNullSafe(package_type,DIGITAL Subscriber)", "geo"),
    ],
)
def test_scans_use_predicate_pushdown_and_column_pruning(
    spark, small, name, pushed, unread
):
    plan = explain_plan(JOBS[name](spark, small))
    assert any(
        pushed in filters for filters in re.findall(r"PushedFilters: (.*)", plan)
    )
    assert not any(
        unread in columns for columns in re.findall(r"ReadSchema: (.*)", plan)
    )


@pytest.mark.parametrize(
    "name",
    [
        "upcoming_revenue",
        "month_end_lines",
        "signup_backtest",
        "daily_subscriber_base",
        "revenue_movements",
        "channel_rates_from_events",
    ],
)
def test_plan_has_no_python_udfs_cross_joins_or_unpartitioned_windows(
    spark, small, name
):
    plan = explain_plan(JOBS[name](spark, small))
    assert not re.search("EvalPython|InPandas|CartesianProduct|NestedLoopJoin", plan)
    assert not re.search(
        r"windowspecdefinition\((specifiedwindowframe|\S+ (ASC|DESC))", plan
    )


def test_cohort_aggregation_adds_no_shuffle(spark, small):
    revenue = BudgetModel(Sources(spark, small), DEFAULT_CONFIG).revenue
    assert count_nodes(
        explain_plan(aggregate_cohort_metrics(revenue)), "Exchange"
    ) == count_nodes(explain_plan(revenue), "Exchange")


@pytest.mark.parametrize(("name", "lookups"), [("flash_actuals", 1)])
def test_small_lookups_are_broadcast_when_auto_broadcast_is_disabled(
    spark, small, name, lookups
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    assert (
        count_nodes(explain_plan(JOBS[name](session, small)), "BroadcastHashJoin")
        == lookups
    )
