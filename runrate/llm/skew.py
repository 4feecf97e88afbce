"""Salted join and row numbering for DataFrames with skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, row_number, xxhash64


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    by: str,
    how: str = "inner",
) -> DataFrame:
    """Join to a lookup table with one row per key, salting the join key with a hash of the column `by`.

    Each lookup row is replicated only for the salts that occur with its key: once for a rare key, and at most once
    per shuffle partition for a hot key. Hot keys do not need to be known in advance. `df` is read twice.
    """
    salted = _with_salt(df, [by])
    salted_lookup = (
        salted.select(*join_keys, "_salt").distinct().join(lookup, list(join_keys))
    )
    return salted.join(salted_lookup, [*join_keys, "_salt"], how).drop("_salt")


def salted_row_number(
    df: DataFrame, key: str, by: Sequence[str], name: str
) -> DataFrame:
    """Add a zero-based row number per key, in an arbitrary order made deterministic by the columns `by`.

    Rows are numbered within each salt, and only the per-salt counts are partitioned by key alone. `df` is read twice.
    """
    salted = _with_salt(df, by)
    salt_offset = F.sum("count").over(Window.partitionBy(key).orderBy("_salt")) - col(
        "count"
    )
    offsets = (
        salted.groupBy(key, "_salt")
        .count()
        .select(key, "_salt", salt_offset.alias("_first"))
    )
    row_index = row_number().over(Window.partitionBy(key, "_salt").orderBy(*by)) - 1
    return (
        salted.join(offsets, [key, "_salt"])
        .withColumn(name, col("_first") + row_index)
        .drop("_salt", "_first")
    )


def _with_salt(df: DataFrame, by: Sequence[str]) -> DataFrame:
    return df.withColumn("_salt", pmod(xxhash64(*by), lit(shuffle_partitions(df))))
