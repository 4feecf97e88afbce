from datetime import date

import pytest
from pyspark.sql.functions import collect_list

from runrate.sources import SchemaError, Sources
from runrate.sources.worksheets import parse_curves, read_assumptions, read_curves
from tests.awkward import CURVE_LINES
from tests.building import make_df, make_subscription
from tests.comparing import explain_plan


def test_schema_error_lists_all_missing_columns_and_type_mismatches(spark, tmp_path):
    make_df(spark, "quote_date string, currency_code string", []).write.parquet(
        str(tmp_path / "fx_rates.parquet")
    )
    with pytest.raises(
        SchemaError,
        match="quote_date is string, expected date; gbp_conversion is missing",
    ):
        Sources(spark, tmp_path).check("fx_rates")


def test_sources_accept_dataframe_override_and_drop_extra_columns(spark):
    rates_df = make_df(
        spark, "note string, cvr double, channel string", [("agreed", 0.5, "promo")]
    )
    assert Sources(spark, "never-read", channel_cvr=rates_df)[
        "channel_cvr"
    ].collect() == [("promo", 0.5)]


def test_snapshot_read_prunes_partitions_by_run_date(spark, tmp_path):
    all_snapshots_df = make_df(
        spark,
        "subscription_snapshots",
        [make_subscription(1), make_subscription(2, run_date="2025-10-16")],
    )
    all_snapshots_df.write.partitionBy("run_date").parquet(
        str(tmp_path / "subscription_snapshots.parquet")
    )
    snapshot_df = Sources(spark, tmp_path).snapshot(date(2025, 10, 16))
    assert snapshot_df.agg(collect_list("subscription_id")).first()[0] == [2]
    assert "PartitionFilters: [isnotnull(run_date" in explain_plan(snapshot_df)


def test_worksheets_are_read_from_csv_files(spark, tmp_path):
    (tmp_path / "plan b+").mkdir()
    (tmp_path / "plan b+" / "cvr.csv").write_bytes(
        b"channel,CVR,note\r\npromo , 2.5% ,\r\n\r\nevents,n/a\r\n"
    )
    (tmp_path / "plan b+" / "uplift.csv").write_text(
        'date,figure,note\n2026-01-01,"1,200","up, a lot"\n2026-13-01,5'
    )
    assert sorted(
        read_assumptions(spark, str(tmp_path)).drop("line_text").collect()
    ) == [
        ("plan b+", "cvr", 2, "promo", None, 2.5, "accepted"),
        ("plan b+", "cvr", 4, "events", None, None, "bad_figure"),
        ("plan b+", "uplift", 2, None, date(2026, 1, 1), 1200, "accepted"),
        ("plan b+", "uplift", 3, None, None, 5, "bad_label"),
    ]


def test_curve_csv_can_override_external_curves_table(spark, tmp_path):
    (tmp_path / "curves.csv").write_text("\n".join(CURVE_LINES), encoding="utf-8-sig")
    sources = Sources(
        spark,
        "never-read",
        external_curves=read_curves(spark, str(tmp_path / "curves.csv")),
    )
    assert sorted(sources["external_curves"].collect()) == [
        (0, "UK", "year", "Current Annual", 1.0),
        (3, " UK ", "year", 'Légacy, "old"', 0.5),
        (4, None, None, None, None),
    ]


@pytest.mark.parametrize(
    "line",
    [(1, ",geo,month_index"), (1, CURVE_LINES[0] + ",note"), (2, CURVE_LINES[1])],
)
def test_parse_curves_rejects_missing_or_invalid_header(spark, line):
    with pytest.raises(SchemaError, match="header"):
        parse_curves(make_df(spark, "curve_file_lines", [line]))
