"""Scalable join helpers: size-checked broadcasts, and skew-resistant lookup and as-of joins."""

import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from math import ceil, log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from runrate.functions.calendar import interval_literal

# About 50 MB of rates or curve points. Override it in the session config, where 0 disables these broadcasts.
MAX_BROADCAST_ROWS = 500_000
MAX_BROADCAST_ROWS_CONF = "spark.runrate.maxBroadcastRows"

_SLICES_PER_TASK = 8


def apply_join_hint(
    table: DataFrame, max_rows: int | None, limit: int | None = None
) -> DataFrame:
    """Hint a broadcast join if the table has at most `limit` rows, or a sort-merge join if it may have more.

    Intended for tables generated by gap filling, whose size Spark would estimate from their input. Use a `Lookup`
    if the other side of the join may be skewed.
    """
    return table.hint(
        "broadcast" if Lookup(table, max_rows, limit).is_broadcast else "merge"
    )


@dataclass(frozen=True)
class Lookup:
    """A lookup table with few rows per key and at most `most_rows` in total, for joining to possibly skewed data."""

    table: DataFrame
    most_rows: int | None
    limit: int | None = None

    @property
    def is_broadcast(self) -> bool:
        """Whether the table is within both the session's broadcast row limit and its own `limit`."""
        session_limit = int(
            self.table.sparkSession.conf.get(
                MAX_BROADCAST_ROWS_CONF, str(MAX_BROADCAST_ROWS)
            )
        )
        return (self.most_rows or 0) <= (
            session_limit if self.limit is None else min(session_limit, self.limit)
        )

    def attach_to(
        self, rows: DataFrame, keys: Sequence[str], how: str = "left"
    ) -> DataFrame:
        """Left- or inner-join the table to `rows`, using a broadcast if it is small enough, otherwise `join_salted`."""
        if self.is_broadcast:
            return rows.join(self.table.hint("broadcast"), list(keys), how)
        return join_salted(rows, self.table, keys, how)


def join_salted(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a left or inner shuffle join, salting hot keys (including null) to spread them across partitions.

    The join keys of `rows` are counted first. A key with more than an eighth of an average partition's rows gets a
    proportional number of salts, and only its rows in `table` are replicated. The number of hot keys and the number
    of replicas are therefore both bounded by the partition count. The counts affect only load balancing, never the
    result.
    """
    left_types = dict(rows.dtypes)
    right_types = dict(table.dtypes)
    key = xxhash64(
        *(
            (
                name
                if left_types[name] == right_types[name]
                else col(name).try_cast(right_types[name])
            )
            for name in keys
        )
    )
    salt_count = _get_salt_count(rows, key)
    # The salt must be deterministic across task retries, which floating-point sums do not guarantee.
    hash_columns = [
        f"`{name}`"
        for name, dtype in left_types.items()
        if not re.search("double|float|map", dtype)
    ]
    salt = pmod(xxhash64(spark_partition_id(), *hash_columns), salt_count).cast("int")
    replicated = table.withColumn("_salt", explode(sequence(lit(0), salt_count - 1)))
    return (
        rows.withColumn("_salt", salt)
        .join(replicated.hint("merge"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def _get_salt_count(rows: DataFrame, key: Column) -> Column:
    """Return the salt count for each key, rounded up to a power of four so only a few `isin` checks are needed."""
    num_slices = _SLICES_PER_TASK * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    counts = rows.groupBy(key.alias("key")).count()
    key_shares = counts.select(
        "key",
        (col("count") * num_slices / counts.agg(F.sum("count")).scalar()).alias(
            "shares"
        ),
    )
    hot_keys, salt_count = defaultdict(list), lit(1)
    for row in key_shares.where("shares > 1").collect():
        hot_keys[4 ** ceil(log(row.shares, 4))].append(row.key)
    for count, hashes in hot_keys.items():
        salt_count = when(key.isin(hashes), count).otherwise(salt_count)
    return salt_count


def asof_join(
    rows: DataFrame,
    candidates: DataFrame,
    *,
    key: str,
    time: str,
    within: timedelta,
    slot_minutes: int = 5,
) -> DataFrame:
    """Add a `match` struct: the latest candidate with the same key at or before each row, at most `within` earlier.

    The struct holds the candidate's timestamp and other columns; ties are broken by the largest values of those
    columns. It is null if no candidate qualifies or the key is null.

    To avoid a many-to-many join, rows and candidates are unioned and sorted within short time slots, and the latest
    candidate from earlier slots is carried forward into each slot. This spreads a hot key over one window partition
    per slot, and only one summary row per slot is shuffled by key alone. Both inputs are read twice.
    """
    value_columns = [name for name in candidates.columns if name not in (key, time)]
    epoch_minute = (
        f"unix_date(date(`{time}`)) * 1440L + hour(`{time}`) * 60 + minute(`{time}`)"
    )
    timeline = (
        rows.withColumn("_wanted", lit(True))
        .unionByName(
            candidates.dropna(subset=[key, time]).select(
                key, time, struct(time, *value_columns).alias("match")
            ),
            allowMissingColumns=True,
        )
        .withColumn("_slot", expr(f"({epoch_minute}) DIV {slot_minutes}"))
    )
    prior_slots_window = (
        Window.partitionBy(key)
        .orderBy("_slot")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carried_forward = (
        timeline.groupBy(key, "_slot")
        .agg(expr("max(match) AS match"), expr("any(_wanted) AS _wanted"))
        .withColumn("match", F.max("match").over(prior_slots_window))
        .where("_wanted AND match IS NOT NULL")
        .drop("_wanted")
    )
    # Carried-forward candidates have a null `time` column, so they sort first within their slot.
    slot_window = Window.partitionBy(key, "_slot").orderBy(asc_nulls_first(time))
    match = col("match")
    return (
        timeline.unionByName(carried_forward, allowMissingColumns=True)
        .withColumn("match", F.max(match).over(slot_window))
        .where("_wanted")
        .withColumn(
            "match", when(match[time] >= col(time) - interval_literal(within), match)
        )
        .drop("_wanted", "_slot")
    )
