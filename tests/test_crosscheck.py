"""Verify that every job with reference SQL returns the same result as that query."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from runrate.cli import discover_jobs
from runrate.crosscheck import has_reference_sql, render_reference_sql
from tests.building import register_tables, unique_namespace
from tests.comparing import assert_tables_equal, query

JOBS = discover_jobs()
JOBS_WITH_SQL = [name for name in JOBS if has_reference_sql(name)]
# Jobs that branch on empty input, or that return rows even when the input is empty.
EMPTY_TABLE_JOBS = [
    "budget_run",
    "flash_daily_run",
    "warehouse_month_outlook",
    "monthly_reconciliation",
    "offer_refund_backtest",
    "publish_budget_workbook",
    "channel_signups",
    "channel_rates_from_events",
    "signup_backtest",
    "renewal_ranking",
    "revenue_reconciliation",
    "payments_in_gbp",
    "null_profile",
    "heavy_accounts",
    *(
        name
        for name in JOBS_WITH_SQL
        if name.startswith(("load_", "upsert_", "stream_"))
    ),
]
CASES = [(name, data) for data in ("small", "awkward") for name in JOBS_WITH_SQL]
CASES += [(name, "empty") for name in EMPTY_TABLE_JOBS]


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected cases concurrently and yield their futures, as each job uses only one core on small data."""

    def run_job(name, data_dir):
        if name == "warehouse_month_outlook":
            return JOBS[name](
                spark, register_tables(spark, data_dir), unique_namespace()
            ).toArrow()
        return JOBS[name](spark, data_dir).toArrow()

    selected = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_job_matches_its_sql
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (case["name"], case["data"]): pool.submit(
            run_job, case["name"], request.getfixturevalue(case["data"])
        )
        for case in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "data"), CASES)
def test_job_matches_its_sql(request, results, name, data):
    expected = query(request.getfixturevalue(data), render_reference_sql(name))
    assert_tables_equal(results[name, data].result(), expected)
    if data == "awkward":
        assert (
            expected.num_rows > 0
        ), "the corrupted tables should give every job something to do"


@pytest.mark.parametrize(
    "change",
    [
        {"x": [1.0, 0.0]},
        {"x": [1.00001, None]},
        {"x": [1, None]},
        {"geo": ["US", "UK"]},
        {"n": [1, 2]},
    ],
)
def test_assert_tables_equal_detects_value_null_type_and_column_mismatches(change):
    columns = {"geo": ["UK", "US"], "x": [1.0, None]}
    with pytest.raises(AssertionError):
        assert_tables_equal(pa.table(columns | change), pa.table(columns))
