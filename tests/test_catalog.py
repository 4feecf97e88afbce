"""Tests for reading job inputs from the session catalog and publishing results that can be queried by name."""

import re
from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from runrate.cli import main
from runrate.crosscheck import render_reference_sql
from runrate.operators import billing
from runrate.operators.quality import ReconciliationError
from runrate.plans.loading.upserts import upsert_user_billing
from runrate.plans.publishing.runs import (
    FLASH_TABLES,
    OUTLOOK_TABLES,
    flash_daily_run,
    warehouse_month_outlook,
)
from runrate.sources import SchemaError, Sources, named_tables
from runrate.storage import Namespace, ResultTable
from tests.building import (
    collect_sorted,
    make_df,
    register_tables,
    unique_namespace,
    make_payment,
    make_subscription,
    write_tables,
)
from tests.comparing import assert_tables_equal, explain_plan, query
from tests.stopping import Stopped, stop_before_publishing


def test_replace_exposes_only_latest_version_and_keeps_old_files(spark, tmp_path):
    namespace = Namespace(spark, unique_namespace(), tmp_path / "a b")
    original_df = namespace.replace("numbers", spark.range(3))
    namespace.replace("numbers", spark.range(7, 9))
    assert collect_sorted(
        spark.newSession().sql(f"SELECT * FROM {namespace.name}.numbers")
    ) == [(7,), (8,)]
    assert collect_sorted(original_df) == [(0,), (1,), (2,)]

    namespace.replace(
        "numbers", namespace.read("numbers").selectExpr("string(id) AS label")
    )
    assert spark.table(f"{namespace.name}.numbers").dtypes == [("label", "string")]
    assert (
        namespace.replace("numbers", namespace.read("numbers").limit(0)).isEmpty()
        and original_df.count() == 3
    )


def test_failed_replace_keeps_previous_version(spark):
    namespace = Namespace(spark, unique_namespace())
    namespace.replace("numbers", spark.range(1))
    with stop_before_publishing(after=0), pytest.raises(Stopped):
        namespace.replace("numbers", spark.range(5))
    assert collect_sorted(namespace.read("numbers")) == [(0,)]


@pytest.mark.parametrize("made_as", ["TABLE {} USING parquet", "VIEW {}"])
def test_replace_rejects_externally_created_tables_and_views(spark, made_as):
    namespace = Namespace(spark, unique_namespace())
    spark.sql(f"CREATE {made_as.format(f'{namespace.name}.theirs')} AS SELECT 1L AS id")
    with pytest.raises(ValueError, match="not a published result"):
        namespace.replace("theirs", spark.range(5))
    assert collect_sorted(namespace.read("theirs")) == [(1,)]


def test_catalog_inputs_are_validated_and_support_filter_pushdown(spark, small):
    tables = register_tables(spark, small)
    assert "EqualTo(run_date,2025-10-17)" in explain_plan(
        Sources(spark, tables).snapshot(date(2025, 10, 17))
    )
    with pytest.raises(SchemaError, match="cvr is missing"):
        Sources(spark, tables | {"channel_cvr": tables["channel_share"]}).check(
            "channel_cvr"
        )
    with pytest.raises(
        ValueError, match="no catalog table was named for the input fx_rates"
    ):
        Sources(spark, {}).check("fx_rates")
    with pytest.raises(ValueError, match="unknown input tables: ledger"):
        named_tables("finance", ledger="payments.log")
    view = f"{tables['transaction_log']}_in_gbp"
    spark.sql(
        f"CREATE VIEW {view} AS SELECT * FROM {tables['transaction_log']} WHERE currency = 'GBP'"
    )
    with pytest.raises(ValueError, match="follows the files"):
        upsert_user_billing(spark, tables | {"transaction_log": view})


def test_outlook_tables_reflect_only_latest_successful_run(
    spark, small, awkward, monkeypatch
):
    target = unique_namespace()
    warehouse_month_outlook(spark, register_tables(spark, small), target)
    warehouse_month_outlook(spark, register_tables(spark, awkward), target)
    with monkeypatch.context() as patch, pytest.raises(ReconciliationError):
        patch.setattr(billing, "earnings", lambda billed_users, paying_users: lit(1.0))
        warehouse_month_outlook(spark, register_tables(spark, small), target)
    for name in OUTLOOK_TABLES:
        reference_sql = render_reference_sql(
            "warehouse_month_outlook" if name == "month_outlook" else name
        )
        assert_tables_equal(
            spark.newSession().table(f"{target}.{name}"), query(awkward, reference_sql)
        )


def test_crashed_run_registers_no_tables_and_restart_registers_all(spark, tmp_path):
    data_dir = write_tables(tmp_path, transaction_log=[make_payment("2025-10-05")])
    target = unique_namespace()
    with stop_before_publishing(after=2), pytest.raises(Stopped):
        flash_daily_run(spark, data_dir, namespace=target)
    assert not spark.catalog.listTables(target)
    totals = flash_daily_run(spark, data_dir, namespace=target)
    counts = [
        (name, spark.table(f"{target}.{name}").count()) for name in sorted(FLASH_TABLES)
    ]
    assert collect_sorted(totals, "table_name", "row_count") == counts


def test_cli_reads_and_writes_catalog_tables(spark, empty, tmp_path):
    input_namespace = register_tables(spark, empty)["fx_rates"].partition(".")[0]
    snapshots = [make_subscription(1), make_subscription(2, "2025-07-15")]
    override_table = register_tables(
        spark, write_tables(tmp_path, subscription_snapshots=snapshots)
    )["subscription_snapshots"]
    output_table = f"{unique_namespace()}.curves"
    main(
        [
            "retention_curves",
            input_namespace,
            "--catalog",
            f"--source=subscription_snapshots={override_table}",
            "--table",
            output_table,
        ]
    )
    assert_tables_equal(
        spark.table(output_table),
        query(tmp_path, render_reference_sql("retention_curves")),
    )


def test_expose_registers_table_without_copying_and_preserves_partition_pruning(
    spark, tmp_path
):
    namespace = Namespace(spark, unique_namespace())
    table = ResultTable(spark, tmp_path / "it's `a` b", "month")
    table.replace(
        make_df(
            spark,
            "month date, n bigint",
            [("2025-01-01", 1), ("2025-02-01", 2), (None, 3)],
        )
    )
    original_df = namespace.expose("months", table)
    table.replace_partitions(
        make_df(spark, "month date, n bigint", [("2025-02-01", 20)])
    )
    table.replace_partitions(make_df(spark, "month date, n bigint", [(None, 30)]))
    assert collect_sorted(namespace.read("months"), "n") == [(1,), (2,), (3,)]

    files_before = set(tmp_path.rglob("*.parquet"))
    namespace.expose("months", table)
    catalog_df = spark.newSession().table(f"{namespace.name}.months")
    assert_tables_equal(catalog_df, table.read())
    assert set(tmp_path.rglob("*.parquet")) == files_before and collect_sorted(
        original_df, "n"
    ) == [(1,), (2,), (3,)]
    january_df = catalog_df.where(col("month") == date(2025, 1, 1))
    assert re.search(
        r"PartitionFilters: [^\n]*month#\d+ = 2025-01-01", explain_plan(january_df)
    )

    table.clear()
    assert (
        namespace.expose("months", table).isEmpty()
        and namespace.read("months").dtypes == original_df.dtypes
    )
    with pytest.raises(ValueError, match="not a published result"):
        namespace.replace("months", spark.range(1))
