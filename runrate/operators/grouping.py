"""Aggregation over many string keys, with partitions sized so that each task's groups fit in memory."""

from collections.abc import Callable, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, xxhash64

from runrate.sources.splits import parse_byte_size, fits_one_split

# About 100 MB of ledger rows. Can be overridden in the session config.
ROWS_PER_TASK = 250_000
ROWS_PER_TASK_CONF = "spark.runrate.rowsPerTask"
# Memory budget for a task's grouping keys, regardless of string length. Each task holds two copies of them.
KEY_BYTES_PER_TASK = 48 << 20
KEY_BYTES_PER_TASK_CONF = "spark.runrate.keyBytesPerTask"

KEY_HASH = "_key_hash"

_SAMPLES_PER_TASK = 200
_MAX_HOT_KEYS = 10_000
_BYTES_PER_FIELD = 16


def aggregate_by_wide_keys(
    rows: DataFrame,
    keys: Sequence[str],
    *measures: Column,
    dealt_by: Sequence[str] = (),
) -> DataFrame:
    """Return the equivalent of `rows.groupBy(*keys).agg(*measures)`, or the distinct keys if there are no measures.

    String keys are packed into one array, which Spark hashes, compares and copies as a single value. With a dozen
    string keys this saves about a third of the work. Filters on a key are still pushed down to the scan. `dealt_by`
    lists keys the input is already partitioned by; these stay out of the array to avoid another shuffle.
    """
    dtypes = dict(rows.dtypes)
    string_keys = [
        key for key in keys if dtypes[key] == "string" and key not in dealt_by
    ]
    packed_keys = ["_labels", *(key for key in keys if key not in string_keys)]
    packed = rows.selectExpr(
        "*", f"array({', '.join(f'`{key}`' for key in string_keys)}) AS _labels"
    )
    aggregated = (
        packed.groupBy(*packed_keys).agg(*measures)
        if measures
        else packed.select(*packed_keys).distinct()
    )
    unpack_exprs = {
        key: f"_labels[{position}] AS `{key}`"
        for position, key in enumerate(string_keys)
    }
    output_cols = (*keys, *aggregated.columns[len(packed_keys) :])
    return aggregated.selectExpr(
        *(unpack_exprs.get(name, f"`{name}`") for name in output_cols)
    )


def aggregate_high_cardinality(
    rows: DataFrame, keys: Sequence[str], *measures: Column
) -> DataFrame:
    """Apply `aggregate_by_wide_keys` to keys with nearly as many groups as rows, such as user and month."""
    return in_small_tasks(
        rows, keys, lambda df: aggregate_by_wide_keys(df, (KEY_HASH, *keys), *measures)
    )


def in_small_tasks(
    rows: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
    deal: Callable[
        [DataFrame, int], DataFrame
    ] = lambda rows, num_partitions: rows.repartition(num_partitions, KEY_HASH),
    extra_fields: int = 0,
) -> DataFrame:
    """Apply `transform`, which must process each key independently, keeping task size bounded as the table grows.

    Spark sizes post-shuffle tasks by compressed bytes and caps their number at the session's shuffle partitions.
    Large tables are therefore repartitioned based on row count and key size instead. `transform` receives the key
    hash in `KEY_HASH`, and needs no further shuffle if its groupings and windows include that column.
    Pass `deal` to repartition by other columns, which then take the place of `KEY_HASH`. Use `extra_fields` to
    reserve memory for the non-key fields that `transform` holds per row.

    Hot keys skip the repartition so that they are still partially aggregated before their shuffle. Sampling detects
    them and estimates the size of the remaining data; it affects only partitioning, never the result.
    """
    spark = rows.sparkSession
    hashed = rows.withColumn(KEY_HASH, xxhash64(*(f"`{key}`" for key in keys)))
    if rows.isStreaming or fits_one_split(rows):
        return transform(hashed).drop(KEY_HASH)
    hot_hashes, remaining_rows, remaining_bytes = _find_hot_keys(
        hashed, keys, _BYTES_PER_FIELD * extra_fields
    )
    num_partitions = max(
        get_num_partitions(spark, remaining_rows),
        ceil(remaining_bytes / _get_key_bytes_per_task(spark)),
    )
    is_hot = col(KEY_HASH).isin(hot_hashes) if hot_hashes else lit(False)
    repartitioned = deal(hashed.where(~is_hot), num_partitions)
    return (
        transform(repartitioned)
        .unionByName(transform(hashed.where(is_hot)))
        .drop(KEY_HASH)
    )


def get_num_partitions(spark: SparkSession, num_rows: float) -> int:
    """Return the number of partitions needed for `num_rows`, with at least one per core."""
    return max(
        spark.sparkContext.defaultParallelism,
        ceil(num_rows / _get_rows_per_task(spark)),
    )


def _find_hot_keys(
    hashed: DataFrame, keys: Sequence[str], extra_bytes: int
) -> tuple[list[int], float, float]:
    """Return key hashes that each exceed a quarter of a task's capacity, and the estimated remaining rows and bytes."""
    rows_per_task = _get_rows_per_task(hashed.sparkSession)
    if extra_bytes:
        rows_per_task = min(
            rows_per_task,
            ceil(_get_key_bytes_per_task(hashed.sparkSession) / extra_bytes),
        )
    fraction = min(1.0, _SAMPLES_PER_TASK / rows_per_task)
    measures = F.count("*").alias("count"), F.sum(
        _estimate_key_bytes(hashed, keys) + extra_bytes
    )
    sample_stats = hashed.sample(fraction, seed=0).rollup(KEY_HASH).agg(*measures)
    frequent_keys = sample_stats.where(col("count") > fraction * rows_per_task / 4)
    top_keys = frequent_keys.orderBy(desc("count")).limit(_MAX_HOT_KEYS + 1).collect()
    counts = {key: count for key, count, _ in top_keys}
    sizes = {key: size for key, _, size in top_keys}
    total_rows = counts.pop(None, 0)
    total_bytes = sizes.pop(None, 0)
    return (
        list(counts),
        (total_rows - sum(counts.values())) / fraction,
        (total_bytes - sum(sizes.values())) / fraction,
    )


def _estimate_key_bytes(rows: DataFrame, keys: Sequence[str]) -> Column:
    dtypes = dict(rows.dtypes)
    lengths = (
        expr(f"coalesce(octet_length(`{key}`), 0)")
        for key in keys
        if dtypes[key] == "string"
    )
    return sum(lengths, lit(_BYTES_PER_FIELD * len(keys)).cast("long"))


def _get_key_bytes_per_task(spark: SparkSession) -> int:
    return parse_byte_size(
        spark.conf.get(KEY_BYTES_PER_TASK_CONF, str(KEY_BYTES_PER_TASK))
    )


def _get_rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(ROWS_PER_TASK_CONF, str(ROWS_PER_TASK)))
