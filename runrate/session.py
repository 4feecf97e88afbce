"""SparkSession helpers with defaults tuned for the forecasts. The jobs also run on any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if the downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column costs more than building the plan itself.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A budget run generates more classes than the default codegen cache holds, and its tables share most of them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}


def get_spark(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the one passed to `spark-submit`."""
    # Local tasks fetch classes from the driver address and would hang if it were unreachable.
    host_conf = (
        {"spark.driver.host": "127.0.0.1"}
        if master and master.startswith("local")
        else {}
    )
    builder = SparkSession.builder.appName("runrate").config(
        map={**DEFAULT_SPARK_CONF, **host_conf, **(overrides or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(
    spark: SparkSession, overrides: Mapping[str, str | int]
) -> SparkSession:
    """Create a session on the same SparkContext, copying the configuration of `spark` and applying `overrides`."""
    session = spark.newSession()
    for key, value in {**spark.conf.getAll, **overrides}.items():
        if session.conf.get(key, None) != value:
            session.conf.set(key, value)
    return session
