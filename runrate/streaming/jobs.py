"""Jobs that refresh each stream from the stored source table and return its result.

When rerun with the same `output_dir`, a job reads only files added since the last run, however old their rows are.
Expired or compacted files leave the result unchanged. `rebuild` recomputes it from the current source files.
With `archive_dir`, the source is also archived, so that a file can still be corrected after others have expired.
With a `namespace`, other tools can read the result as `<namespace>.<job>`.
"""

from pyspark.sql import DataFrame, SparkSession

from runrate.config import DEFAULT_CONFIG, ForecastConfig
from runrate.sources import Sources
from runrate.sources.archive import open_archive
from runrate.storage import Namespace, output_folder
from runrate.streaming.base import TableStream
from runrate.streaming.ledger import (
    AmortisedRevenue,
    CleanLedger,
    DailyCash,
    RefundMatching,
)
from runrate.streaming.subscriptions import RenewalTracker, StatusChanges


def stream_clean_ledger(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: ForecastConfig = DEFAULT_CONFIG,
    rebuild: bool = False,
    archive_dir: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Build the clean ledger incrementally, deduplicating payments across loads."""
    stream = _open(CleanLedger, spark, data_dir, output_dir, config)
    return _refresh_stream(
        stream, "stream_clean_ledger", rebuild, archive_dir, namespace
    )


def stream_daily_cash(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: ForecastConfig = DEFAULT_CONFIG,
    rebuild: bool = False,
    archive_dir: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Update daily and month-to-date cash. A late-arriving row corrects its own day and the rest of its month."""
    stream = _open(DailyCash, spark, data_dir, output_dir, config)
    return _refresh_stream(stream, "stream_daily_cash", rebuild, archive_dir, namespace)


def stream_amortised_revenue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: ForecastConfig = DEFAULT_CONFIG,
    rebuild: bool = False,
    archive_dir: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Update monthly amortised revenue without reprocessing earlier loads."""
    stream = _open(AmortisedRevenue, spark, data_dir, output_dir, config)
    return _refresh_stream(
        stream, "stream_amortised_revenue", rebuild, archive_dir, namespace
    )


def stream_refund_matching(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: ForecastConfig = DEFAULT_CONFIG,
    rebuild: bool = False,
    archive_dir: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Match each refund to the payment that it most likely reverses."""
    stream = _open(RefundMatching, spark, data_dir, output_dir, config)
    return _refresh_stream(
        stream, "stream_refund_matching", rebuild, archive_dir, namespace
    ).drop("month")


def stream_status_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: ForecastConfig = DEFAULT_CONFIG,
    rebuild: bool = False,
    archive_dir: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Emit signups, grace periods, recoveries and cancellations as snapshots arrive."""
    stream = _open(StatusChanges, spark, data_dir, output_dir, config)
    return _refresh_stream(
        stream, "stream_status_changes", rebuild, archive_dir, namespace
    )


def stream_renewal_tracker(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: ForecastConfig = DEFAULT_CONFIG,
    rebuild: bool = False,
    archive_dir: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Count the renewals due in the last month, how many were paid, and how many were paid on the due date."""
    stream = _open(RenewalTracker, spark, data_dir, output_dir, config)
    return _refresh_stream(
        stream, "stream_renewal_tracker", rebuild, archive_dir, namespace
    )


def _open(
    stream: type[TableStream],
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    config: ForecastConfig,
) -> TableStream:
    return stream(
        Sources(spark, data_dir), output_folder(spark, output_dir, "stream"), config
    )


def _refresh_stream(
    stream: TableStream,
    name: str,
    rebuild: bool,
    archive_dir: str | None,
    namespace: str | None,
) -> DataFrame:
    result_df = stream.refresh(
        rebuild=rebuild, archive=open_archive(stream.spark, stream.source, archive_dir)
    )
    return (
        Namespace(stream.spark, namespace).expose(name, stream.result)
        if namespace
        else result_df
    )
