"""Test that jobs track a catalog table's underlying files only when they match the table exactly."""

import shutil

import pytest

from runrate.plans.loading.upserts import upsert_user_billing
from runrate.plans.publishing.runs import FLASH_TABLES, flash_daily_run
from runrate.plans.quality.reconciliation import monthly_reconciliation
from runrate.sources import Sources
from runrate.sources.schemas import TRANSACTION_LOG
from runrate.storage import Namespace
from runrate.streaming.jobs import stream_daily_cash
from tests.building import (
    collect_sorted,
    make_df,
    register_tables,
    unique_namespace,
    make_payment,
    values,
    write_tables,
)
from tests.stopping import Stopped, stop_before_publishing
from tests.test_intake import write_parquet


@pytest.fixture(scope="module")
def blank_tables(spark, empty):
    return register_tables(spark, empty)


@pytest.fixture
def location(tmp_path):
    return tmp_path / "the ledger"


@pytest.fixture
def tables(spark, blank_tables, location):
    """Return catalog input tables with a single-payment ledger partitioned by booking month."""
    table_name = f"{Namespace(spark, unique_namespace()).name}.ledger"
    ledger_df = make_df(spark, "transaction_log", [make_payment("2025-01-05", 1)])
    ledger_df.write.saveAsTable(
        table_name, "parquet", partitionBy="year_month", path=str(location)
    )
    return blank_tables | {"transaction_log": table_name}


def insert_payments(spark, tables, *payments):
    table_name = tables["transaction_log"]
    make_df(spark, "transaction_log", list(payments)).select(
        *spark.table(table_name).columns
    ).write.insertInto(table_name)


def test_catalog_insert_reprocesses_only_affected_month(spark, tables, tmp_path):
    january_files = upsert_user_billing(
        spark, tables, tmp_path / "billing"
    ).inputFiles()
    monthly_reconciliation(spark, tables, tmp_path / "months")
    insert_payments(spark, tables, make_payment("2025-02-05", 10))
    billing = upsert_user_billing(spark, tables, tmp_path / "billing")
    assert values(billing, "summed_local_price", "year_month") == [1, 10] and {
        *january_files
    } < {*billing.inputFiles()}
    assert values(
        monthly_reconciliation(spark, tables, tmp_path / "months"),
        "check_no",
        "booking_month",
    ) == [1, 2]


def test_stream_does_not_double_count_after_table_location_changes(
    spark, tables, location, tmp_path
):
    stream_daily_cash(spark, tables, tmp_path / "out")
    ledger = tables["transaction_log"]
    new_location = shutil.copytree(location, tmp_path / "moved")
    spark.sql(f"ALTER TABLE {ledger} SET LOCATION '{new_location}'")
    spark.sql(
        f"ALTER TABLE {ledger} PARTITION (year_month = '2025-01-01') SET LOCATION '{new_location}/year_month=2025-01-01'"
    )
    insert_payments(spark, tables, make_payment("2025-01-05", 10))
    assert collect_sorted(
        stream_daily_cash(spark, tables, tmp_path / "out"), "payment_amount"
    ) == [(11,)]


def test_files_are_not_tracked_when_catalog_partitions_differ_from_directory(
    spark, tables, location, tmp_path
):
    sources = Sources(spark, tables)
    ledger = tables["transaction_log"]
    write_parquet(
        location / "year_month=2025-02-01" / "0.parquet",
        TRANSACTION_LOG,
        [make_payment("2025-02-05")],
    )
    assert not sources.has_files("transaction_log")
    spark.catalog.recoverPartitions(ledger)
    assert sources.version("transaction_log") == sources.version("transaction_log")

    write_parquet(
        tmp_path / "elsewhere" / "0.parquet",
        TRANSACTION_LOG,
        [make_payment("2025-03-05")],
    )
    spark.sql(
        f"ALTER TABLE {ledger} ADD PARTITION (year_month = '2025-03-01') LOCATION '{tmp_path}/elsewhere'"
    )
    assert sources.version("transaction_log") != sources.version("transaction_log")


def test_interrupted_run_on_catalog_inputs_resumes_without_rewriting_published_tables(
    spark, tmp_path
):
    tables = register_tables(
        spark, write_tables(tmp_path, transaction_log=[make_payment("2025-10-05")])
    )
    namespace = Namespace(spark, unique_namespace())
    with stop_before_publishing(after=2), pytest.raises(Stopped):
        flash_daily_run(spark, tables, namespace=namespace.name)
    assert sum(namespace.table(name).exists for name in FLASH_TABLES) == 2
    flash_daily_run(spark, tables, namespace=namespace.name)
    assert {namespace.table(name).version for name in FLASH_TABLES} == {1}
