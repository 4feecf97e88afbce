"""Reads large tables in splits that are small enough for a task to group or sort in memory.

Spark sizes splits by bytes on disk. The ledger is mostly low-cardinality strings, so its rows are about 20 times
larger in memory, and a group-by on user or a partitioned write buffers nearly all rows of a split at once.
"""

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from runrate.session import clone_session

# About 700,000 ledger rows. Can be overridden with the session config below.
MAX_SPLIT_BYTES = 16 << 20
MAX_SPLIT_BYTES_CONF = "spark.runrate.maxSplitBytes"

_MAX_PARTITION_BYTES_CONF = "spark.sql.files.maxPartitionBytes"


def read_with_split_limit(
    spark: SparkSession, read_fn: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Return `read_fn(spark)` with its split size capped at the limit. Parquet row groups are never split.

    Split size comes from the config of the session that opened the files. A large table is therefore opened in a
    cloned session, which leaves the caller's other reads unaffected.
    """
    df = read_fn(spark)
    max_bytes = _get_split_limit(spark)
    if (
        min(
            _estimate_size_bytes(df),
            parse_byte_size(spark.conf.get(_MAX_PARTITION_BYTES_CONF)),
        )
        <= max_bytes
    ):
        return df
    # A union keeps the session of its left side (the caller's), and the optimiser prunes that side as empty.
    return df.limit(0).union(
        read_fn(clone_session(spark, {_MAX_PARTITION_BYTES_CONF: max_bytes}))
    )


def fits_one_split(df: DataFrame) -> bool:
    """Return whether plan statistics show that the DataFrame fits in one split, without reading any rows."""
    return _estimate_size_bytes(df) <= _get_split_limit(df.sparkSession)


def parse_byte_size(size: str) -> int:
    """Parse a Spark config size string, such as `16m`, into bytes."""
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) << 10 * " kmgtp".index(unit or " ")


def _get_split_limit(spark: SparkSession) -> int:
    return parse_byte_size(spark.conf.get(MAX_SPLIT_BYTES_CONF, str(MAX_SPLIT_BYTES)))


def _estimate_size_bytes(df: DataFrame) -> int:
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
