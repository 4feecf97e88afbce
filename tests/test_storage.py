import csv
from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import expr

from runrate.storage import ReportSet, ResultTable, materialise, tables
from runrate.storage.workspace import get_checkpoint_dir
from tests.building import make_df

JANUARY = date(2025, 1, 1)
FEBRUARY = date(2025, 2, 1)


def make_monthly_df(spark, *rows):
    return make_df(spark, "month date, n int", rows)


def collect_numbers(df):
    return sorted(row.n for row in df.collect())


def make_failing_df(spark):
    """Return a DataFrame whose write fails after some rows have been written."""
    return spark.range(0, 4, 1, 4).select(
        expr("int(if(id = 3, raise_error('disk full'), id)) AS n")
    )


def test_replace_supersedes_all_rows_without_deleting_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not ours")
    table = ResultTable(spark, tmp_path)
    table.replace(make_monthly_df(spark, (JANUARY, 1)))
    previous_df = table.read()
    table.replace(make_monthly_df(spark, (FEBRUARY, 2)), load=7)

    reopened = ResultTable(spark, tmp_path)
    assert (collect_numbers(reopened.read()), reopened.notes) == ([2], {"load": 7})
    assert collect_numbers(spark.read.parquet(*reopened.paths())) == [2]
    assert (
        collect_numbers(previous_df)
        == collect_numbers(spark.read.parquet(*reopened.superseded()))
        == [1]
    )
    assert (tmp_path / "notes.txt").exists()


def test_failed_write_leaves_data_and_metadata_unchanged(spark, tmp_path):
    ResultTable(spark, tmp_path).replace(make_monthly_df(spark, (JANUARY, 9)), load=1)
    with pytest.raises(Exception, match="disk full"):
        ResultTable(spark, tmp_path).replace(make_failing_df(spark), load=2)
    table = ResultTable(spark, tmp_path)
    assert (collect_numbers(table.read()), table.notes) == ([9], {"load": 1})


def test_uncommitted_draft_is_not_visible_to_readers(spark, tmp_path):
    ResultTable(spark, tmp_path).draft(make_monthly_df(spark, (JANUARY, 1)))
    with pytest.raises(FileNotFoundError):
        ResultTable(spark, tmp_path).read()


def test_stale_writer_fails_after_concurrent_commit(spark, tmp_path):
    stale_writer = ResultTable(spark, tmp_path)
    concurrent_writer = ResultTable(spark, tmp_path)
    concurrent_writer.append(make_monthly_df(spark, (JANUARY, 1)))
    with pytest.raises(FileExistsError):
        stale_writer.append(make_monthly_df(spark, (JANUARY, 2)))


def test_partitions_can_be_replaced_and_read_individually(spark, tmp_path):
    table = ResultTable(spark, tmp_path, "month")
    table.replace(make_monthly_df(spark, (JANUARY, 1), (FEBRUARY, 2), (None, 3)))
    table.append(make_monthly_df(spark, (JANUARY, 4), (FEBRUARY, 5)))
    table.replace_partitions(make_monthly_df(spark, (FEBRUARY, 6), (None, 7)))
    assert collect_numbers(table.read()) == [1, 4, 6, 7]
    assert set(table.read([FEBRUARY, None]).collect()) == {(FEBRUARY, 6), (None, 7)}
    assert (
        table.read([]).dtypes == [("month", "date"), ("n", "int")]
        and table.read([]).isEmpty()
    )


def test_superseded_lists_replaced_partitions_but_not_uncommitted_drafts(
    spark, tmp_path
):
    table = ResultTable(spark, tmp_path, "month")
    table.replace(make_monthly_df(spark, (JANUARY, 1), (FEBRUARY, 2)))
    table.replace_partitions(make_monthly_df(spark, (FEBRUARY, 3)))
    table.draft(make_monthly_df(spark, (FEBRUARY, 4)))
    assert collect_numbers(spark.read.parquet(*table.superseded())) == [2]


def test_reports_are_plain_csv_with_empty_cells_for_missing_values(spark, tmp_path):
    # Synthetic labels that cover CSV quoting, escaping and encoding edge cases.
    labels = [' a, "b" ', "line\nbreak", "return\r\n", "é\\", "#1"]
    rows = [(label, 0.1 + 0.2, JANUARY) for label in labels] + [
        ("", float("nan"), None),
        (None, float("inf"), None),
    ]
    reports = ReportSet(spark, tmp_path)
    reports.replace(
        {"r": make_df(spark, "label string, x double, month date", rows).coalesce(1)}
    )

    assert reports.read("r").collect() == rows[: len(labels)] + [(None, None, None)] * 2
    (part_file,) = Path(reports.path("r")).glob("*.csv")
    with part_file.open(newline="", encoding="utf-8") as csv_file:
        header, *records = csv.reader(csv_file)
    assert header == ["label", "x", "month"]
    assert (
        records
        == [[label, repr(0.1 + 0.2), "2025-01-01"] for label in labels]
        + [["", "", ""]] * 2
    )


def test_reports_are_replaced_atomically(spark, tmp_path):
    old_df = make_monthly_df(spark, (JANUARY, 1))
    new_df = make_monthly_df(spark, (JANUARY, 2))
    ReportSet(spark, tmp_path).replace({"first": old_df, "second": old_df})
    with pytest.raises(Exception, match="disk full"):
        ReportSet(spark, tmp_path).replace(
            {"first": new_df, "second": make_failing_df(spark)}
        )
    reports = ReportSet(spark, tmp_path)
    assert (
        collect_numbers(reports.read("first"))
        == collect_numbers(reports.read("second"))
        == [1]
    )
    reports.replace({"first": new_df, "second": new_df.limit(0)})
    assert (
        collect_numbers(reports.read("first")),
        collect_numbers(reports.read("second")),
    ) == ([2], [])


def test_publishing_one_report_leaves_other_reports_unchanged(spark, tmp_path):
    ReportSet(spark, tmp_path).replace(
        {
            "first": make_monthly_df(spark, (JANUARY, 1)),
            "second": make_monthly_df(spark, (JANUARY, 2)),
        }
    )
    reports = ReportSet(spark, tmp_path)
    replaced_path = reports.path("second")
    reports.replace({"second": make_monthly_df(spark, (JANUARY, 3))})
    assert (
        collect_numbers(reports.read("first")),
        collect_numbers(reports.read("second")),
    ) == ([1], [3])
    assert reports.superseded() == [replaced_path]


def test_materialise_checkpoints_to_shared_directory(spark):
    df = materialise(spark.range(3))
    assert df.count() == 3
    assert get_checkpoint_dir(spark) in spark.sparkContext.getCheckpointDir()


def cluster_session(checkpoint_dir):
    session = Mock(
        **{
            "conf.get.return_value": checkpoint_dir,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = "yarn"
    return session


def test_cluster_uses_configured_checkpoint_dir_without_local_fallback():
    session = cluster_session("hdfs:///shared")
    assert get_checkpoint_dir(session) == "hdfs:///shared"
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session(None))


def test_append_compacts_partitions_and_clear_empties_table(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_FOLDERS_PER_PARTITION", 2)
    table = ResultTable(spark, tmp_path, "month")
    table.append(make_monthly_df(spark, (FEBRUARY, -1)))
    february_paths = table.paths()
    for n in range(5):
        table.append(make_monthly_df(spark, (JANUARY, n)), last=n)
        assert len(table.paths()) <= 3 and february_paths[0] in table.paths()
    assert sorted(row.n for row in table.read().collect()) == list(range(-1, 5))
    table.clear()
    assert table.is_blank and table.read().isEmpty() and not table.notes
