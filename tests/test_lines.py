"""Test that text files of any size are read once, in parallel, with line numbers preserved."""

import gzip
from random import Random

import pytest

from runrate.plans.budget.revisions import budget_version_bridge
from runrate.plans.loading.jobs import load_curve_file
from runrate.sources import SchemaError
from runrate.sources.lines import read_lines
from runrate.sources.worksheets import read_assumptions
from runrate.storage import ResultTable
from tests.awkward import CURVE_LINES
from tests.building import collect_sorted


@pytest.mark.parametrize("split_bytes", [97, 1500, 1 << 20])
def test_line_numbers_are_independent_of_input_partitioning(
    spark, tmp_path, split_bytes
):
    session = spark.newSession()
    rng = Random(1)
    expected = []
    session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    session.conf.set("spark.sql.files.openCostInBytes", 1)
    session.conf.set("spark.sql.files.minPartitionNum", 1)
    for name, newline, compress in (
        ("a [1].csv", "\n", bytes),
        ("b.csv", "\r\n", bytes),
        ("c.csv.gz", "\n", gzip.compress),
    ):
        lines = [rng.choice(["", "same", "é字\rx", "long " * 50]) for _ in range(30)]
        (tmp_path / name).write_bytes(
            compress("".join(line + newline for line in lines).encode("utf-8-sig"))
        )
        expected += [(name, line_no, line) for line_no, line in enumerate(lines, 1)]
    (tmp_path / "empty.csv").touch()
    lines_df = read_lines(session, tmp_path)
    for file in tmp_path.iterdir():
        file.write_bytes(b"not read again")
    assert collect_sorted(lines_df) == expected


def test_100_mb_file_loads_with_correct_line_numbers(spark, tmp_path):
    label, n_lines = "made-up label " * 28, 250_000
    with (tmp_path / "curves.csv").open("w") as file:
        file.write(CURVE_LINES[0] + "\n")
        file.writelines(
            f"0,{n},UK,year,{label},0.5\n" if n % 100_000 else f"{n}\n"
            for n in range(2, n_lines + 1)
        )
    assert (tmp_path / "curves.csv").stat().st_size > 100e6
    loaded_df = load_curve_file(
        spark, "never-read", tmp_path / "out", tmp_path / "curves.csv"
    )
    assert loaded_df.selectExpr(
        "count(*)", "count_if(line_no = month_index)"
    ).first() == (n_lines - 1, n_lines - 3)
    quarantine_df = ResultTable(spark, tmp_path / "out" / "quarantine").read()
    assert collect_sorted(quarantine_df, "line_no", "line_text") == [
        (100_000, "100000"),
        (200_000, "200000"),
    ]
    assert len(ResultTable(spark, tmp_path / "out" / "curves").read().inputFiles()) > 1


def test_every_curve_file_requires_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text("\n".join(CURVE_LINES))
    (tmp_path / "b.csv").write_text(CURVE_LINES[1])
    with pytest.raises(SchemaError, match="header"):
        load_curve_file(spark, "never-read", curve_file=tmp_path)


def test_directory_without_worksheets_is_read_as_empty(spark, empty, tmp_path):
    assert read_assumptions(spark, tmp_path).isEmpty()
    (tmp_path / "notes.csv").write_text("label,figure\nin no scenario,1")
    assert budget_version_bridge(spark, empty, tmp_path, tmp_path / "out").count() == 42
    assert ResultTable(spark, tmp_path / "out" / "quarantine").read().isEmpty()
