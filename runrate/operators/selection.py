"""Filter, sample, rank and batch rows."""

from collections.abc import Mapping, Sequence
from datetime import date, datetime
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    lit,
    percentile_approx,
    struct,
    xxhash64,
)

from runrate.storage import materialise


def validate_filter(keys: Sequence[str], values: Mapping[str, Any]) -> None:
    """Raise `ValueError` unless the filter specifies exactly one value for each key."""
    if set(values) != set(keys):
        raise ValueError(
            f"expected a value for each of {', '.join(keys)}; got {', '.join(values) or 'none'}"
        )


def filter_segment(
    df: DataFrame, keys: Sequence[str], values: Mapping[str, Any]
) -> DataFrame:
    """Filter to one segment using null-safe equality, so a value of None matches a null key."""
    validate_filter(keys, values)
    for key, value in values.items():
        df = df.where(col(key).eqNullSafe(value))
    return df


def sample_segment_keys(
    df: DataFrame, keys: Sequence[str], size: int, seed: int
) -> DataFrame:
    """Sample `size` distinct keys uniformly. The sample depends only on the seed and the keys."""
    return (
        df.select(*keys)
        .distinct()
        .orderBy(xxhash64(lit(seed), *keys), *keys)
        .limit(size)
    )


def sample_segments(
    df: DataFrame, keys: Sequence[str], size: int, seed: int
) -> DataFrame:
    """Return all rows of `size` randomly sampled segments."""
    sampled_keys = sample_segment_keys(df, keys, size, seed).select(
        struct(*keys).alias("_segment")
    )
    return df.join(sampled_keys, struct(*keys) == col("_segment"), "left_semi")


def sort_with_row_numbers(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort the rows and add a 1-based `row_no` without moving all data to a single partition.

    Rows are numbered within each range partition, then offset by the row counts of the preceding partitions.
    The sort is checkpointed, because recomputing it could produce different partition boundaries.
    """
    sorted_df = materialise(
        df.orderBy(*order_by).selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _id",
        )
    )
    partition_stats = (
        sorted_df.groupBy("_range").agg(count("*"), F.min("_id")).collect()
    )
    offsets = [0] * (max((stats[0] for stats in partition_stats), default=0) + 1)
    row_no = 1
    for partition_id, row_count, first_id in sorted(partition_stats):
        offsets[partition_id] = row_no - first_id
        row_no += row_count
    return sorted_df.withColumn(
        "row_no", col("_id") + get(lit(offsets), "_range")
    ).drop("_range", "_id")


def collect_distinct_dates(
    df: DataFrame, date_column: Column | str
) -> list[date | None]:
    """Collect the distinct values of a date column, such as the partitions affected by a batch.

    Dates have low cardinality, so the result is safe to collect to the driver.
    """
    return [row[0] for row in df.select(date_column).distinct().collect()]


def compute_batch_boundaries(
    df: DataFrame, time_column: str, num_batches: int
) -> list[date | datetime]:
    """Return inclusive upper bounds for up to `num_batches` batches with roughly equal numbers of distinct times."""
    quantiles = [(batch + 1) / num_batches for batch in range(num_batches)]
    stats = (
        df.select(time_column)
        .distinct()
        .agg(percentile_approx(time_column, quantiles), F.max(time_column))
        .first()
    )
    return [] if stats[1] is None else sorted({*stats[0][:-1], stats[1]})
