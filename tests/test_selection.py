from collections import Counter
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, spark_partition_id

from runrate.operators.selection import (
    compute_batch_boundaries,
    sample_segment_keys,
    sample_segments,
    filter_segment,
    sort_with_row_numbers,
)
from tests.building import make_df, values


def test_sample_depends_on_seed_but_not_on_partitioning(spark):
    df = spark.range(1000).selectExpr("nullif(id % 50, 0) AS segment", "id")

    def sample_ids(df, seed, num_segments=5):
        return {
            row.id
            for row in sample_segments(df, ["segment"], num_segments, seed).collect()
        }

    assert sample_ids(df, 1) == sample_ids(df.repartition(3), 1) != sample_ids(df, 2)
    assert [len(sample_ids(df, 1)), len(sample_ids(df, 1, num_segments=99))] == [
        100,
        1000,
    ]


def test_segments_are_sampled_uniformly_regardless_of_size(spark):
    df = make_df(spark, "segment string", [("large",)] * 200 + [("small",), (None,)])
    samples_df = reduce(
        DataFrame.union,
        (sample_segment_keys(df, ["segment"], 1, seed) for seed in range(60)),
    )
    counts = Counter(row.segment for row in samples_df.collect())
    assert all(10 <= counts[segment] <= 30 for segment in ("large", "small", None))


def test_filter_segment_matches_null_key(spark):
    df = make_df(spark, "geo string, n int", [("UK", 1), (None, 2)])
    assert filter_segment(df, ["geo"], {"geo": None}).collect() == [(None, 2)]


def test_row_numbers_are_consecutive_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    ranked_df = sort_with_row_numbers(
        session.range(500).selectExpr("id % 7 AS score", "id"), [desc("score"), "id"]
    )
    assert ranked_df.select(spark_partition_id()).distinct().count() > 1
    assert values(ranked_df, "row_no", "row_no") == list(range(1, 501))
    assert values(ranked_df, "id", "row_no") == sorted(
        range(500), key=lambda n: (-(n % 7), n)
    )


def test_skewed_load_does_not_collapse_batch_boundaries(spark):
    load_times = [datetime(2025, 1, day, 6) for day in (1, 2, 3)]
    df = make_df(
        spark,
        "at timestamp_ntz",
        [(load_time,) for load_time in load_times + load_times[:1] * 100],
    )
    assert (
        compute_batch_boundaries(df, "at", 3)
        == compute_batch_boundaries(df, "at", 9)
        == load_times
    )
