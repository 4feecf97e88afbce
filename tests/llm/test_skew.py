from runrate.llm.skew import salted_join, salted_row_number
from tests.llm.corpora import rows_of


def skewed_df(spark):
    """Return a DataFrame where two thirds of the rows share a key, with AQE and auto-broadcast off to expose the skew."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 32)
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session.range(3000, numPartitions=2).selectExpr(
        "id", "if(id % 3 = 0, id, -1) AS key"
    )


def max_partition_rows(df):
    return (
        df.selectExpr("*", "spark_partition_id() AS task")
        .toArrow()
        .to_pandas()
        .task.value_counts()
        .max()
    )


def test_salted_join_matches_regular_join_and_spreads_hot_key_across_partitions(spark):
    df = skewed_df(spark)
    lookup_df = df.sparkSession.range(-1, 100).selectExpr(
        "id AS key", "id * 2 AS value"
    )
    joined_df = salted_join(df, lookup_df, ["key"], by="id", how="left")
    assert rows_of(joined_df, "id", "value") == rows_of(
        df.join(lookup_df, "key", "left"), "id", "value"
    )
    assert max_partition_rows(joined_df) < 500


def test_salted_row_number_has_no_gaps_and_spreads_hot_key_across_partitions(spark):
    numbered_df = salted_row_number(skewed_df(spark), "key", ["id"], "rank")
    assert rows_of(numbered_df, "key", "rank") == [
        (-1, rank) for rank in range(2000)
    ] + [(n, 0) for n in range(0, 3000, 3)]
    assert max_partition_rows(numbered_df) < 500
