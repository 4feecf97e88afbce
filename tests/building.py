"""Helpers for building small input tables. All users, terms and amounts are synthetic test data."""

import uuid
from collections.abc import Iterable, Mapping
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from runrate.sources import named_tables
from runrate.sources.schemas import TABLES, Schema, to_ddl

Row = Mapping[str, Any]

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
}
_TEXT_PARSERS = {
    "date": date.fromisoformat,
    "timestamp_ntz": datetime.fromisoformat,
    "decimal(18,2)": Decimal,
}

ANNUAL_TERM = {
    "user_id": "U1",
    "term_id": "T1",
    "term_name": "Annual",
    "term_type": "Current Annual",
    "customer_type": "Subscription",
    "package_type": "DIGITAL Subscriber",
    "geo": "UK",
    "term_cadence": "year",
    "term_price": "GBP99.00",
    "trial_price": "GBP1.00",
    "trial_duration": "6 month",
    "trial_cadence": "6 month",
    "is_trialist": "tenured",
    "status": "active",
    "start_date": "2025-01-15",
}


def make_subscription(
    subscription_id: int, expires: str | None = "2026-01-15", **overrides: Any
) -> Row:
    """Build a snapshot row for an annual UK subscriber with a six-month trial."""
    row = ANNUAL_TERM | {
        "subscription_id": subscription_id,
        "run_date": "2025-10-17",
        "payment_currency": "GBP",
        "trial_duration_months": 6,
        "term_price_value": "99",
        "trial_price_value": "1",
        "user_access_expiration_date": expires,
        "is_blacklisted": False,
    }
    return (
        {"signup_cohort": overrides.get("start_date", row["start_date"])}
        | row
        | overrides
    )


def make_payment(paid_at: str, amount: float | None = 99, **overrides: Any) -> Row:
    """Build a completed ledger row for the default subscriber. A negative amount creates a refund."""
    row = {
        "subscription_id": 1,
        "currency": "GBP",
        "tax_type": "refund" if (amount or 0) < 0 else "payment",
        "transaction_status": "completed",
        "paid_at": paid_at,
        "loaded_at": paid_at,
        "year_month": f"{paid_at[:7]}-01",
        "local_price": amount,
    }
    return ANNUAL_TERM | row | overrides


def make_arrow_table(schema: Schema, rows: Iterable[Row | tuple]) -> pa.Table:
    """Build an Arrow table from tuples or mappings. Missing keys become null; dates and amounts may be strings."""
    records = [
        dict(zip(schema, row, strict=True)) if isinstance(row, tuple) else row
        for row in rows
    ]
    return pa.table(
        {
            name: _build_array(dtype, [row.get(name) for row in records])
            for name, dtype in schema.items()
        }
    )


def make_df(
    spark: SparkSession, table_or_ddl: str, rows: Iterable[Row | tuple]
) -> DataFrame:
    """Create a DataFrame whose schema is given by an input table name or a 'name type, name type' DDL string."""
    schema = TABLES.get(table_or_ddl) or dict(
        column.split() for column in table_or_ddl.split(", ")
    )
    return spark.createDataFrame(make_arrow_table(schema, rows), to_ddl(schema))


def write_tables(data_dir: Path, **tables: Iterable[Row | tuple]) -> str:
    """Write every input table to a directory as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLES.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, ())), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def unique_namespace() -> str:
    """Generate a unique catalog namespace name."""
    return f"space_{uuid.uuid4().hex}"


def register_tables(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """Register the input tables in `data_dir` under a new namespace and return their qualified names."""
    namespace = unique_namespace()
    spark.sql(f"CREATE NAMESPACE {namespace}")
    for table, name in named_tables(namespace).items():
        spark.sql(
            f"CREATE TABLE {name} ({to_ddl(TABLES[table])}) USING parquet LOCATION '{data_dir}/{table}.parquet'"
        )
    return named_tables(namespace)


def append_file(table_dir: Path, table: pa.Table) -> str:
    """Write `table` as the next numbered Parquet file in `table_dir`."""
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, table_dir / f"{len(list(table_dir.iterdir()))}.parquet")
    return str(table_dir)


def values(df: DataFrame, column: str, order_by: str) -> list:
    """Collect one column as a list, sorted by the `order_by` column."""
    return [row[column] for row in sorted(df.collect(), key=lambda row: row[order_by])]


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sorted(map(tuple, df.select(*columns or df.columns).collect()))


def _build_array(dtype: str, raw_values: list) -> pa.Array:
    parse = _TEXT_PARSERS.get(dtype)
    return pa.array(
        [parse(str(v)) if parse and v is not None else v for v in raw_values],
        _ARROW_TYPES[dtype],
    )
