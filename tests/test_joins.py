from datetime import datetime, timedelta
from random import Random

import pytest
from pyspark.sql.functions import spark_partition_id

from runrate.cli import discover_jobs
from runrate.crosscheck import render_reference_sql
from runrate.operators.cohorts import attach_retention_curves
from runrate.operators.fx import attach_rate
from runrate.operators.joins import (
    MAX_BROADCAST_ROWS_CONF,
    Lookup,
    join_salted,
    asof_join,
)
from tests.building import make_df, values
from tests.comparing import assert_tables_equal, explain_plan, query


@pytest.fixture
def no_broadcast(spark):
    session = spark.newSession()
    session.conf.set(MAX_BROADCAST_ROWS_CONF, 0)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


@pytest.mark.parametrize("slot_minutes", [1, 60, 10**6])
def test_asof_join_matches_brute_force_search(spark, slot_minutes):
    rng, tolerance = Random(3), timedelta(minutes=45)

    def generate_rows(count):
        timestamps = (
            datetime(1969, 12, 31, 20) + timedelta(seconds=450 * rng.randrange(64))
            for _ in range(count)
        )
        return [
            (rng.choice([1, 1, 1, 2, 3, None]), ts, n)
            for n, ts in enumerate(timestamps)
        ]

    def find_latest_match(key, ts):
        matches = (
            row[1:]
            for row in right_rows
            if row[0] == key and ts - tolerance <= row[1] <= ts
        )
        return None if key is None else max(matches, default=None)

    left_rows = generate_rows(200)
    right_rows = generate_rows(60)
    joined_df = asof_join(
        make_df(spark, "key int, at timestamp_ntz, n int", left_rows),
        make_df(spark, "key int, at timestamp_ntz, rank int", right_rows),
        key="key",
        time="at",
        within=tolerance,
        slot_minutes=slot_minutes,
    )
    assert values(joined_df, "match", "n") == [
        find_latest_match(key, ts) for key, ts, _ in left_rows
    ]


def test_asof_join_distributes_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(8000).selectExpr(
        "1 AS key", "TIMESTAMP_NTZ '2025-01-01' + make_dt_interval(0, 0, id) AS at"
    )
    matched_df = asof_join(
        df, df.limit(1), key="key", time="at", within=timedelta(days=9)
    ).dropna()
    partition_sizes = [
        row["count"]
        for row in matched_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 8000 and max(partition_sizes) < 1300


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_matches_plain_join_for_hot_null_unmatched_and_duplicate_keys(
    spark, how
):
    key_expr = "int(CASE id % 4 WHEN 0 THEN 7 WHEN 1 THEN NULL WHEN 2 THEN 999 ELSE id % 300 END) AS key"
    skewed_df = spark.range(4000).selectExpr(
        key_expr, "id % 2 AS `a.b`", "id / 3 AS share"
    )
    lookup_df = spark.range(250).selectExpr("id % 200 AS key", "id AS found")
    assert_tables_equal(
        join_salted(skewed_df, lookup_df, ["key"], how),
        skewed_df.join(lookup_df, "key", how),
    )
    assert join_salted(skewed_df.limit(0), lookup_df, ["key"], how).isEmpty()


@pytest.mark.parametrize(
    ("hot", "detail", "partitions"),
    [("'C0'", "id", 1), ("NULL", "id", 1), ("'C0'", "1", 64)],
)
def test_rate_join_distributes_hot_key_without_broadcast(
    no_broadcast, hot, detail, partitions
):
    payments_df = no_broadcast.range(0, 30_000, 1, partitions).selectExpr(
        f"if(id % 3 = 0, {hot}, concat('C', id % 499 + 1)) AS currency",
        "DATE '2025-10-01' AS day",
        f"{detail} AS n",
    )
    rates_df = no_broadcast.range(500).selectExpr(
        "concat('C', id) AS currency_code",
        "DATE '2025-10-01' AS rate_date",
        "double(id) AS gbp_conversion",
    )
    joined_df = attach_rate(payments_df, Lookup(rates_df, 500), "day", "currency")
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 6000


def test_retention_curve_join_distributes_hot_key_without_broadcast(no_broadcast):
    key_exprs = ("6 AS trial_duration_months", "'year' AS term_cadence")
    steps_df = no_broadcast.range(9000).selectExpr(
        "id", "string(if(id % 3 = 0, 0, id % 100)) AS package_type", *key_exprs
    )
    curves_df = no_broadcast.range(100).selectExpr(
        "string(id) AS package_type", *key_exprs, "array(1D, id / 100) AS curve"
    )
    joined_df = attach_retention_curves(steps_df, Lookup(curves_df, 200)).select(
        "package_type", "curve", spark_partition_id()
    )
    partition_ids = [
        partition_id
        for package, curve, partition_id in joined_df.collect()
        if package == "0" and curve == [1, 0]
    ]
    assert (
        len(partition_ids) > 3000
        and max(map(partition_ids.count, set(partition_ids))) < len(partition_ids) / 3
    )


@pytest.mark.parametrize(
    "name", ["flash_actuals", "payments_in_gbp", "upcoming_revenue"]
)
def test_jobs_match_reference_sql_without_broadcast(no_broadcast, awkward, name):
    result_df = discover_jobs()[name](no_broadcast, awkward)
    assert "_salt" in explain_plan(
        result_df
    ) and "BroadcastHashJoin" not in explain_plan(result_df)
    assert_tables_equal(result_df, query(awkward, render_reference_sql(name)))
