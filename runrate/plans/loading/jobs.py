"""Jobs that validate and cast source data, write valid rows and quarantine invalid ones."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, isnotnull, lit, when

from runrate.config import DEFAULT_CONFIG, ForecastConfig
from runrate.functions.calendar import trunc_month
from runrate.functions.numbers import parse_decimal, total
from runrate.operators.fx import get_daily_fx_rates, fill_fx_gaps
from runrate.operators.grouping import aggregate_by_wide_keys
from runrate.operators.history import build_scd2_history
from runrate.operators.ledger import with_verdict
from runrate.sources import Sources
from runrate.sources.lines import read_lines
from runrate.sources.worksheets import (
    IS_ACCEPTED,
    parse_curves,
    parse_sheets,
    read_assumptions,
)
from runrate.storage import ResultTable, output_folder, write_table
from runrate.storage.tables import Draft

_PRICE_COLUMNS = ("term_price_value", "trial_price_value")


def load_ledger(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: ForecastConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Write valid rows to `ledger`, partitioned by `paid_month`, and invalid rows with their `verdict` to `quarantine`.

    Returns the row counts and amounts written per verdict, month and currency.
    """
    source_df = Sources(spark, data_dir)["transaction_log"]
    output_path = output_folder(spark, output_dir, "load_ledger")
    validate = partial(
        with_verdict,
        run_date=config.run_date,
        currencies=config.geo_currencies.values(),
    )

    # Rejected rows get a null month and land in their own partition, so the source is scanned only once.
    partition_month = when(expr(IS_ACCEPTED), trunc_month("paid_at"))
    ledger = ResultTable(spark, f"{output_path}/ledger", "paid_month")
    rejected, accepted = ledger.draft(
        validate(source_df).withColumn("paid_month", partition_month).drop("verdict")
    ).split([None])
    quarantine_df = write_table(
        validate(ledger.read_draft(rejected).drop("paid_month")),
        f"{output_path}/quarantine",
    )
    ledger.publish(accepted)

    return (
        ledger.read()
        .withColumn("verdict", lit("accepted"))
        .unionByName(quarantine_df.withColumn("paid_month", trunc_month("paid_at")))
        .groupBy("verdict", "paid_month", "currency")
        .agg(
            expr("count(*) AS row_count"), expr("sum(local_price) AS total_local_price")
        )
    )


def load_snapshots(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate snapshot rows, parse their prices and overwrite only the `run_date` partitions in the input.

    Returns the source row count, deduplicated row count and price parse failures per stored run date.
    """
    snapshots = Sources(spark, data_dir)["subscription_snapshots"]
    parsed_prices = {name: parse_decimal(name) for name in _PRICE_COLUMNS}
    term_parse_failed, trial_parse_failed = (
        isnotnull(name) & price.isNull() for name, price in parsed_prices.items()
    )
    deduped_df = aggregate_by_wide_keys(
        snapshots, snapshots.columns, expr("count(*) AS source_rows")
    )
    typed_df = deduped_df.withColumns(
        parsed_prices | {"has_unreadable_price": term_parse_failed | trial_parse_failed}
    )
    table = ResultTable(
        spark, output_folder(spark, output_dir, "load_snapshots"), "run_date"
    )
    table.replace_partitions(typed_df)
    return (
        table.read()
        .groupBy("run_date")
        .agg(
            total("source_rows"),
            expr("count(*) AS subscriptions"),
            expr("count_if(has_unreadable_price) AS unreadable_prices"),
            total("term_price_value", "total_term_price_value"),
        )
    )


def load_assumption_sheets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sheets_dir: str | None = None,
) -> DataFrame:
    """Write parsed worksheet values to `assumptions` and invalid lines to `quarantine`, and return both.

    Reads `<sheets_dir>/<scenario>/<sheet>.csv` if `sheets_dir` is set, otherwise the `sheet_lines` table.
    """
    sources = Sources(spark, data_dir)
    assumptions = (
        read_assumptions(spark, sheets_dir)
        if sheets_dir
        else parse_sheets(sources["sheet_lines"])
    )
    return write_with_quarantine(
        assumptions,
        output_folder(spark, output_dir, "load_assumption_sheets"),
        "assumptions",
    )


def load_curve_file(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    curve_file: str | None = None,
) -> DataFrame:
    """Write parsed curve points to `curves` and malformed lines to `quarantine`, and return both.

    Reads `curve_file` (a CSV file of any size or a directory of them) if set, otherwise the `curve_file_lines` table.
    """
    lines = (
        read_lines(spark, str(curve_file))
        if curve_file
        else Sources(spark, data_dir)["curve_file_lines"]
    )
    return write_with_quarantine(
        parse_curves(lines),
        output_folder(spark, output_dir, "load_curve_file"),
        "curves",
    )


def fx_daily_rates(
    spark: SparkSession, data_dir: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return one GBP rate per currency and day, forward-filled across gaps and through the forecast period."""
    quotes = get_daily_fx_rates(Sources(spark, data_dir)["fx_rates"], config.run_date)
    return fill_fx_gaps(quotes, config.history_start, config.forecast_end)


def subscription_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build, write and return an SCD Type 2 subscription history table from the full snapshots.

    A new version starts when status, geo, term, expiry or grace period changes, or after the subscription was
    absent from a snapshot. The versions valid on a run date reproduce that snapshot.
    """
    history_df = build_scd2_history(Sources(spark, data_dir)["subscription_snapshots"])
    return write_table(
        history_df, output_folder(spark, output_dir, "subscription_history")
    )


def write_with_quarantine(
    validated_df: DataFrame, output_path: str, name: str
) -> DataFrame:
    """Write accepted rows to the table `name` and rejected rows, with their raw text, to `quarantine`.

    A single staging write partitioned by `verdict` ensures the lines are parsed only once.
    """
    table = ResultTable(validated_df.sparkSession, f"{output_path}/{name}", "verdict")
    staged = table.draft(
        validated_df.withColumn(
            "line_text", expr(f"if({IS_ACCEPTED}, NULL, line_text)")
        )
    )
    accepted, rejected = staged.split(["accepted"])
    quarantine_df = write_table(table.read_draft(rejected), f"{output_path}/quarantine")
    table.publish(
        Draft(accepted.folders, validated_df.drop("verdict", "line_text").schema)
    )
    return quarantine_df.drop("line_text").unionByName(
        table.read().withColumn("verdict", lit("accepted"))
    )
