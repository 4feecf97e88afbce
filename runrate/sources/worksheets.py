"""Parses manually maintained CSV files into typed rows. Invalid lines are flagged in `verdict` and never fail the load.

The parsers take a file as a DataFrame of `line_no` and `line_text`, so that a rejected line can be reported
with its line number and raw text.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    expr,
    from_csv,
    isnull,
    lit,
    regexp_extract,
    translate,
    when,
)

from runrate.functions.numbers import finite_or_null, parse_decimal
from runrate.sources.lines import read_lines
from runrate.sources.schemas import EXTERNAL_CURVES, SchemaError

IS_ACCEPTED = "verdict = 'accepted'"
CHANNEL_SHEETS = ("cvr", "share")

_SHEET_PATH_PATTERN = r"\A([^/]+)/([^/]+)\.csv\z"
_CURVE_FIELDS = ("row_number", *EXTERNAL_CURVES)
_CURVE_RATE = "average_retention_rates_smoothed"


def read_assumptions(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the worksheets stored as `<folder>/<scenario>/<sheet>.csv`. Returns no rows if there are none."""
    lines = read_lines(spark, folder, recursiveFileLookup=True, pathGlobFilter="*.csv")
    path_columns = {
        name: regexp_extract("file", _SHEET_PATH_PATTERN, group)
        for group, name in enumerate(("scenario", "sheet"), 1)
    }
    return parse_sheets(
        lines.where(col("file").rlike(_SHEET_PATH_PATTERN)).withColumns(path_columns)
    )


def read_curves(spark: SparkSession, path: str) -> DataFrame:
    """Read the valid rows of a retention curve CSV file, using the `external_curves` schema."""
    return (
        parse_curves(read_lines(spark, path))
        .where(IS_ACCEPTED)
        .select(*EXTERNAL_CURVES)
    )


def parse_sheets(lines: DataFrame) -> DataFrame:
    """Parse each worksheet line into a numeric `figure`, keyed by channel or month depending on the sheet.

    Values may contain commas as thousands separators and a percent sign. Headers and empty lines are skipped.
    """
    cells = (
        lines.where("line_no != 1")
        .withColumn("record", _split_record(("label", "figure")))
        .selectExpr(
            "*",
            "nullif(trim(record.label), '') AS label",
            "nullif(trim(record.figure), '') AS text",
        )
        .where("label IS NOT NULL OR text IS NOT NULL")
    )
    label = col("label")
    is_channel_sheet = col("sheet").isin(*CHANNEL_SHEETS)
    is_iso_date = label.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
    typed_df = cells.select(
        "scenario",
        "sheet",
        "line_no",
        "line_text",
        when(is_channel_sheet, label).alias("channel"),
        when(~is_channel_sheet & is_iso_date, label.try_cast("date")).alias(
            "plan_month"
        ),
        finite_or_null(parse_decimal(translate("text", ",", ""), percent=True)).alias(
            "figure"
        ),
    )
    validation_status = """
        CASE WHEN channel IS NULL AND plan_month IS NULL THEN 'bad_label'
             WHEN figure IS NULL THEN 'bad_figure'
             ELSE 'accepted' END"""
    return typed_df.withColumn("verdict", expr(validation_status))


def build_assumption_tables(
    assumptions: DataFrame, scenario: str
) -> dict[str, DataFrame]:
    """Build the four assumption tables from a scenario's accepted rows, keyed by table name."""
    accepted_df = assumptions.where(IS_ACCEPTED).where(col("scenario") == scenario)
    traffic_sheets = ("article_views", "promo_views")
    return {
        "traffic_plan": accepted_df.where(
            col("sheet").isin(*traffic_sheets)
        ).selectExpr(
            "plan_month",
            *(
                f"if(sheet = '{sheet}', figure, NULL) AS {sheet}"
                for sheet in traffic_sheets
            ),
        ),
        "channel_cvr": accepted_df.where("sheet = 'cvr'").selectExpr(
            "channel", "figure AS cvr"
        ),
        "channel_share": accepted_df.where("sheet = 'share'").selectExpr(
            "channel", "figure AS percentage"
        ),
        "signup_uplift": accepted_df.where("sheet = 'uplift'").selectExpr(
            "plan_month", "figure AS new_subscribers"
        ),
    }


def parse_curves(lines: DataFrame) -> DataFrame:
    """Parse each line into a curve point, dropping the unnamed row number column. Rejected lines get null values."""
    records = lines.withColumn("record", _split_record(_CURVE_FIELDS))
    _validate_curve_header(records)
    record = col("record")
    values = {name: record[name] for name in EXTERNAL_CURVES}
    values["month_index"] = regexp_extract(
        record.month_index, r"\A([0-9]{1,9})(\.0)?\z", 1
    ).try_cast("int")
    values[_CURVE_RATE] = finite_or_null(
        parse_decimal(record[_CURVE_RATE], exponent=True)
    )
    validation_status = (
        when(record.malformed.isNotNull(), "bad_field_count")
        .when(values["month_index"].isNull(), "bad_index")
        .when(
            record[_CURVE_RATE].isNotNull() & values[_CURVE_RATE].isNull(), "bad_rate"
        )
        .otherwise("accepted")
    )
    validated_df = records.where("line_no != 1 AND line_text != ''").withColumn(
        "verdict", validation_status
    )
    accepted_values = (
        when(expr(IS_ACCEPTED), value).alias(name) for name, value in values.items()
    )
    return validated_df.select("line_no", "line_text", *accepted_values, "verdict")


def _split_record(field_names: tuple[str, ...]) -> Column:
    """Parse a CSV line into string fields. Empty fields are null, and `malformed` is set on a wrong field count."""
    schema = ", ".join(f"{name} string" for name in (*field_names, "malformed"))
    return from_csv(
        "line_text", schema, {"escape": '"', "columnNameOfCorruptRecord": "malformed"}
    )


def _validate_curve_header(records: DataFrame) -> None:
    """Raise `SchemaError` unless every file's header matches the declared columns."""
    expected = [*EXTERNAL_CURVES]
    is_valid = (
        array(*(f"record.{name}" for name in expected)) == lit(expected)
    ) & isnull("record.malformed")
    header = (
        records.where("line_no = 1")
        .withColumn("is_right", is_valid)
        .orderBy("is_right")
        .first()
    )
    if header is None:
        if not records.isEmpty():
            raise SchemaError("the curve file has no header line")
    elif not header.is_right:
        raise SchemaError(
            f"the curve file's header is {header.line_text!r}, expected {','.join(['', *expected])!r}"
        )
