from dataclasses import asdict, replace
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from runrate import DEFAULT_CONFIG
from runrate.cli import main
from runrate.crosscheck import render_reference_sql
from runrate.operators import billing
from runrate.operators.quality import ReconciliationError
from runrate.plans.publishing.reports import publish_churn_report
from runrate.plans.publishing.runs import (
    BUDGET_TABLES,
    FLASH_TABLES,
    budget_run,
    flash_daily_run,
)
from runrate.sources import SchemaError
from runrate.sources.schemas import TABLES
from runrate.storage import ResultTable
from tests.building import (
    make_arrow_table,
    make_payment,
    make_subscription,
    write_tables,
)
from tests.comparing import assert_tables_equal, query
from tests.stopping import Stopped, stop_before_publishing


def write_input_tables(folder, *extra_payments):
    return write_tables(
        folder / "in",
        subscription_snapshots=[
            make_subscription(1),
            make_subscription(2, "2025-07-15"),
        ],
        transaction_log=[
            make_payment("2025-07-15", 49),
            make_payment("2025-08-02", -5),
            *extra_payments,
        ],
        fx_rates=[("2020-01-01", "GBP", 1.0)],
    )


def published_files(spark, folder, names):
    tables = {name: ResultTable(spark, folder / name) for name in names}
    return {
        name: sorted(table.read().inputFiles())
        for name, table in tables.items()
        if table.exists
    }


@pytest.mark.parametrize(
    ("run", "names", "finished"),
    [(budget_run, BUDGET_TABLES, 3), (flash_daily_run, FLASH_TABLES, 1)],
)
def test_a_restart_keeps_finished_tables_and_completes_the_rest(
    spark, tmp_path, run, names, finished
):
    data_dir = write_input_tables(tmp_path)
    output = tmp_path / "out"
    with stop_before_publishing(after=finished), pytest.raises(Stopped):
        run(spark, data_dir, output)
    before = published_files(spark, output, names)
    assert len(before) == finished

    assert_tables_equal(
        run(spark, data_dir, output),
        query(data_dir, render_reference_sql(run.__name__)),
    )
    complete = published_files(spark, output, names)
    assert before.items() <= complete.items()
    run(spark, data_dir, output)
    assert published_files(spark, output, names) == complete


@pytest.mark.parametrize("run", [budget_run, flash_daily_run])
def test_four_years_earlier_the_same_business_has_the_same_totals(
    spark, awkward, tmp_path, run
):
    def earlier(row):
        return {
            name: cell - timedelta(days=1461)
            for name, cell in row.items()
            if isinstance(cell, date)
        }

    tables = {
        name: pq.read_table(f"{awkward}/{name}.parquet").to_pylist() for name in TABLES
    }
    then = write_tables(
        tmp_path,
        **{name: [row | earlier(row) for row in rows] for name, rows in tables.items()},
    )
    totals = run(
        spark, then, config=replace(DEFAULT_CONFIG, **earlier(asdict(DEFAULT_CONFIG)))
    ).drop("ledger_through")
    assert_tables_equal(
        totals,
        query(awkward, render_reference_sql(run.__name__)).select(totals.columns),
    )


def test_tables_of_another_configuration_are_replaced(spark, tmp_path):
    data_dir = write_input_tables(tmp_path)
    output = tmp_path / "out"
    budget_run(
        spark, data_dir, output, replace(DEFAULT_CONFIG, tail_months=2).with_horizon(3)
    )
    assert_tables_equal(
        budget_run(spark, data_dir, output),
        query(data_dir, render_reference_sql("budget_run")),
    )


def test_a_refreshed_ledger_or_another_day_reloads_the_flash(spark, tmp_path):
    output = tmp_path / "out"
    flash_daily_run(spark, write_input_tables(tmp_path), output)
    data_dir = write_input_tables(tmp_path, make_payment("2025-10-16", user_id="U2"))
    assert_tables_equal(
        flash_daily_run(spark, data_dir, output),
        query(data_dir, render_reference_sql("flash_daily_run")),
    )
    flash_daily_run(spark, data_dir, output, as_of=date(2025, 11, 3))
    assert {
        row.month_index
        for row in ResultTable(spark, output / "net_user_billing").read().collect()
    } == {10}


@pytest.mark.parametrize("run", [budget_run, flash_daily_run])
def test_a_faulty_source_stops_a_run_before_it_writes(spark, tmp_path, run):
    data_dir = write_input_tables(tmp_path)
    pq.write_table(
        make_arrow_table({"channel": "string"}, []), f"{data_dir}/channel_share.parquet"
    )
    with pytest.raises(SchemaError, match="percentage is missing"):
        run(spark, data_dir, tmp_path / "out")
    assert not (tmp_path / "out").exists()


def test_a_flash_that_does_not_reconcile_publishes_nothing(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        billing, "earnings", lambda billed_users, paying_users: lit(1.0)
    )
    with pytest.raises(ReconciliationError):
        flash_daily_run(spark, write_input_tables(tmp_path), tmp_path / "out")
    assert published_files(spark, tmp_path / "out", FLASH_TABLES) == {}


def test_the_command_line_explains_unusable_settings(tmp_path, capsys):
    settings = tmp_path / "settings.json"
    settings.write_text('{"tail": 2}')
    with pytest.raises(SystemExit):
        main(["retention_curves", "never-read", "--config", str(settings)])
    assert "unknown settings: tail" in capsys.readouterr().err


def test_the_command_line_runs_a_configured_job_and_stores_its_result(
    spark, tmp_path, capsys
):
    settings = tmp_path / "settings.json"
    settings.write_text('{"tail_months": 2}')
    main(
        [
            "retention_curves",
            write_input_tables(tmp_path),
            "--config",
            str(settings),
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert "DIGITAL Subscriber" in capsys.readouterr().out
    assert ResultTable(spark, tmp_path / "out").read().count() == 12
