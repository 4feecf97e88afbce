"""Splits a corpus, in `doc_id` order, into contiguous shards of nearly equal byte size, using only built-in functions.

A global running total would run in a single task. Instead the ids are range-partitioned, only each range's total is
collected, and each range's running sum is offset by the totals of the preceding ranges.
"""

from collections.abc import Iterable
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    expr,
    get,
    lit,
    octet_length,
    struct,
    when,
)

from runrate.llm.corpus import column
from runrate.llm.skew import shuffle_partitions
from runrate.operators.joins import apply_join_hint
from runrate.storage.workspace import materialise

ROW_OVERHEAD_BYTES = 8


def assign_shards(docs: DataFrame, n_shards: int) -> DataFrame:
    """Add `size` (the text's UTF-8 bytes plus 8), `shard` and `slot`, the consecutive 0-based position in the shard.

    Shards cover equal byte ranges, and a document is assigned to the one containing its midpoint. A shard therefore
    deviates from its target size by less than the largest document; shards next to a document larger than the target
    can be empty. Duplicate texts are assigned by id like any other row, so a large group of them cannot cause skew.

    A null text has size 8 and stays null. Rows with the same id each get a slot, smallest first. Rows with a null id
    are dropped. Other columns are preserved, except that existing `size`, `shard` and `slot` columns are replaced.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    size = coalesce(octet_length("text"), lit(0)).cast("long") + ROW_OVERHEAD_BYTES
    row = struct(*map(column, docs.drop("size", "shard", "slot").columns))
    rows = docs.where("doc_id IS NOT NULL").select(
        col("doc_id").cast("long"), size.alias("size"), row.alias("row")
    )

    sizes = materialise(rows.drop("row"))
    bounds = _compute_range_bounds(sizes)
    range_id = _range_index(col("doc_id"), bounds)
    totals = {
        record[0]: record[1:]
        for record in sizes.groupBy(range_id).agg(F.sum("size"), count("*")).collect()
    }
    range_totals = zip(*(totals.get(index, (0, 0)) for index in range(len(bounds) + 1)))
    byte_offsets, row_offsets = (
        list(accumulate(values, initial=0)) for values in range_totals
    )

    def with_shard_columns(df: DataFrame, *tie_breakers: Column) -> DataFrame:
        range_window = Window.partitionBy("range").orderBy(
            "doc_id", "size", *tie_breakers
        )
        running_window = range_window.rowsBetween(Window.unboundedPreceding, 0)
        with_totals = df.withColumn("range", range_id).withColumns(
            {
                "end": get(_long_array_literal(byte_offsets), "range")
                + F.sum("size").over(running_window),
                "number": get(_long_array_literal(row_offsets), "range")
                + count("*").over(running_window),
            }
        )
        doubled_midpoint_sql = "CAST(2 * `end` - size AS DECIMAL(20))"
        return with_totals.withColumn(
            "shard",
            expr(
                f"int({doubled_midpoint_sql} * {n_shards} DIV {2 * byte_offsets[-1] or 1})"
            ),
        )

    shard_starts = (
        with_shard_columns(sizes).groupBy("shard").agg(F.min("number").alias("first"))
    )
    assigned = with_shard_columns(rows, col("row.text")).join(
        apply_join_hint(shard_starts, n_shards), "shard"
    )
    return assigned.selectExpr("row.*", "size", "shard", "number - first AS slot")


def write_shards(docs: DataFrame, output_dir: str, n_shards: int) -> DataFrame:
    """Write the output of `assign_shards` as Parquet under `<output_dir>/shard=N`, and read it back.

    The directory must not already exist. Texts are shuffled once, and each shard is written by one task per range.
    """
    assigned = assign_shards(docs, n_shards)
    assigned.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )
    return (
        docs.sparkSession.read.schema(assigned.schema)
        .parquet(output_dir)
        .select(*map(column, assigned.columns))
    )


def _compute_range_bounds(sizes: DataFrame) -> list[int]:
    """Return id bounds for roughly equal ranges, a few per task. They affect load balancing, not the result."""
    n_ranges = 4 * shuffle_partitions(sizes)
    quantiles_sql = ", ".join(f"{index / n_ranges}D" for index in range(1, n_ranges))
    bounds = sizes.selectExpr(
        f"percentile_approx(doc_id, array({quantiles_sql}), {max(1000, 2 * n_ranges)})"
    ).first()[0]
    return sorted(set(bounds or []))


def _range_index(value: Column, bounds: list[int]) -> Column:
    """Count the bounds less than or equal to `value`, using binary search."""
    steps = lit([1 << power for power in range(len(bounds).bit_length(), -1, -1)])

    def advance(index: Column, step: Column) -> Column:
        return when(
            get(_long_array_literal(bounds), index + step - 1) <= value, index + step
        ).otherwise(index)

    return aggregate(steps, lit(0), advance)


def _long_array_literal(values: Iterable[int]) -> Column:
    return expr(
        f"CAST(array({', '.join(f'{value}L' for value in values)}) AS ARRAY<BIGINT>)"
    )
