"""Helpers for comparing Spark and DuckDB query results by schema and data, ignoring row order."""

import re
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from runrate.sources.schemas import TABLES


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in `data_dir`."""
    connection = duckdb.connect()
    for name in TABLES:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return connection


def query(data_dir: str | Path, sql: str) -> pa.Table:
    with connect(data_dir) as connection:
        return connection.sql(sql).to_arrow_table()


def explain_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def shuffled_columns(df: DataFrame) -> list[set[str]]:
    """Return the input column names of each shuffle (Exchange) in the physical plan."""
    inputs = re.findall(
        r"^\(\d+\) Exchange\nInput \[\d+\]: (.*)", explain_plan(df), flags=re.MULTILINE
    )
    return [set(re.findall(r"(\w+)#\d+", columns)) for columns in inputs]


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table, absolute: float = 1e-7
) -> None:
    """Assert that schemas and rows match, ignoring row order. Only doubles are compared with a tolerance."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    for name, dtype in _column_types(actual):
        if dtype == pa.float64():
            assert (
                actual[name].is_null().equals(expected[name].is_null())
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-9, atol=absolute, err_msg=name
            )
        elif not actual[name].equals(expected[name]):
            pairs = zip(actual.to_pylist(), expected.to_pylist(), strict=True)
            actual_row, expected_row = next(
                (left, right) for left, right in pairs if left[name] != right[name]
            )
            raise AssertionError(
                f"{name} differs: found {actual_row}, expected {expected_row}"
            )


def _column_types(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [(field.name, field.type) for field in table.schema]


def _sort_rows(table: pa.Table) -> pa.Table:
    """Sort by the non-double columns, then by the rounded doubles, breaking ties at full precision."""
    exact_cols = [column for column in table.columns if column.type != pa.float64()]
    double_cols = [column for column in table.columns if column.type == pa.float64()]
    # The offset moves monetary amounts off rounding boundaries, where floating-point error could flip the result.
    sort_keys = [
        *exact_cols,
        *(pc.round(pc.add(column, 1.37e-7), 5) for column in double_cols),
        *double_cols,
    ]
    names = [str(position) for position in range(len(sort_keys))]
    return table.take(
        pc.sort_indices(
            pa.table(sort_keys, names=names), [(name, "ascending") for name in names]
        )
    )
