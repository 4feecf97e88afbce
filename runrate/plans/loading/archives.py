"""Jobs that archive snapshot and ledger files before they expire from the landing directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, regexp_extract

from runrate.functions.numbers import sum_money
from runrate.operators.history import count_first_seen
from runrate.sources import Sources
from runrate.sources.archive import LedgerArchive, SnapshotArchive
from runrate.sources.files import TableFiles
from runrate.sources.schemas import SUBSCRIPTION_SNAPSHOTS
from runrate.storage import Namespace, output_folder


def snapshot_file_intake(
    spark: SparkSession, delivery_dir: str, archive_dir: str
) -> DataFrame:
    """Ingest a directory of snapshot files into the archive and report on all deliveries to date.

    Returns one row per `delivery` and `run_date`; an empty delivery takes its date from its name. `file_state` is
    new, changed, expired or unchanged as of this run. Counts are read back from the archive: `subscriptions` is the
    total for that date, and `first_seen_count` is the number that appear in no earlier snapshot.
    """
    archive = SnapshotArchive(spark, archive_dir)
    file_states = archive.take_in(
        TableFiles(spark, delivery_dir, SUBSCRIPTION_SNAPSHOTS)
    )
    date_in_name = regexp_extract("delivery", "[0-9]{4}-[0-9]{2}-[0-9]{2}", 0).try_cast(
        "date"
    )
    return (
        file_states.join(archive.run_dates(), "delivery", "left")
        .withColumn("run_date", coalesce("run_date", date_in_name))
        .join(count_first_seen(archive.read()), "run_date", "left")
        .fillna(0, ["subscriptions", "first_seen_count"])
        .select(
            "delivery", "run_date", "file_state", "subscriptions", "first_seen_count"
        )
    )


def archive_ledger(
    spark: SparkSession,
    data_dir: str,
    archive_dir: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Update the ledger archive and return its control totals per load month and currency.

    `expired_rows` counts rows that now exist only in the archive. If `namespace` is set, the full history is exposed as
    `<namespace>.transaction_log`, so the flash can amortise three-year terms when the source retains only a few months.
    """
    archive = LedgerArchive(spark, output_folder(spark, archive_dir, "ledger_archive"))
    archive.take_in(Sources(spark, data_dir).files("transaction_log"))
    if namespace:
        Namespace(spark, namespace).expose("transaction_log", archive.table)
    return (
        archive.with_expiry()
        .groupBy("load_month", "currency")
        .agg(
            expr("count(*) AS ledger_rows"),
            expr("count_if(has_expired) AS expired_rows"),
            sum_money(
                "if(transaction_status = 'completed', local_price, 0)",
                "completed_amount",
            ),
        )
    )
