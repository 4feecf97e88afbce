"""Forecast signups from planned page views."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    lit,
    map_from_arrays,
    try_divide,
    when,
)

from runrate.functions.calendar import trunc_month, month_sequence
from runrate.functions.labels import map_label
from runrate.functions.numbers import finite_or_null, total
from runrate.operators.joins import asof_join
from runrate.operators.series import build_spine
from runrate.storage import materialise

# Maps each channel to its page view column in the traffic plan.
CHANNEL_VIEWS = {"article_gate": "article_views", "promo": "promo_views"}
# Maps impression event types to channels. Signups with no matching impression are attributed to the direct channel.
IMPRESSION_CHANNELS = {"view": "article_gate", "click": "promo"}
DIRECT_CHANNEL = "Direct"


def compute_traffic_signups(
    traffic: DataFrame, cvr: DataFrame, traffic_after: date
) -> DataFrame:
    """Compute signups per plan row and channel as page views times the conversion rate, which is in percent."""
    views = map_from_arrays(lit(list(CHANNEL_VIEWS)), array(*CHANNEL_VIEWS.values()))
    return (
        traffic.where(col("plan_month") > traffic_after)
        .select(
            trunc_month("plan_month").alias("plan_month"),
            explode(views).alias("channel", "views"),
        )
        .withColumn("rates", _build_channel_map(cvr, "cvr", list(CHANNEL_VIEWS)))
        .selectExpr("plan_month", "channel", "views * rates[channel] / 100 AS signups")
    )


def derive_channels(
    signups: DataFrame,
    channel_shares: DataFrame,
    anchor_channel: str,
    channels: Sequence[str],
    start: date,
    end: date,
) -> DataFrame:
    """Return signups per month and channel, scaling channels without page views from `anchor_channel` by share.

    Derived channels are added for every month from `start` through `end`, with null signups if an input is missing.
    """
    month_spine = build_spine(
        signups.sparkSession, "plan_month", month_sequence(start, end)
    )
    shares = col("shares")
    channel = col("channel")
    derived = (
        signups.where(
            (channel == anchor_channel) & col("plan_month").between(start, end)
        )
        .unionByName(month_spine, allowMissingColumns=True)
        .withColumn(
            "shares",
            _build_channel_map(
                channel_shares, "percentage", [anchor_channel, *channels]
            ),
        )
        .withColumn("channel", explode(lit(list(channels)).cast("array<string>")))
        .select(
            "plan_month",
            channel,
            try_divide(col("signups") * shares[channel], shares[anchor_channel]),
        )
    )
    return (
        signups.union(derived)
        .groupBy("plan_month", "channel")
        .agg(expr("sum(signups) AS signups"))
    )


def add_uplift(signups: DataFrame, uplift: DataFrame) -> DataFrame:
    """Append marketing uplift as an additional channel, keeping months that appear only in `uplift`."""
    uplift_signups = uplift.where("plan_month IS NOT NULL").select(
        trunc_month("plan_month").alias("plan_month"),
        lit("uplift").alias("channel"),
        finite_or_null("new_subscribers").alias("signups"),
    )
    return signups.unionByName(uplift_signups)


def total_signups(signups: DataFrame) -> DataFrame:
    """Sum signups across all channels per month."""
    return signups.groupBy("plan_month").agg(total("signups", "total_signups"))


def compute_channel_metrics(
    events: DataFrame, attribution_window: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Compute each channel's conversion rate and share of signups, both in percent, from site events.

    Uses last-touch attribution: a signup is attributed to the user's latest impression within `attribution_window`.
    Ties go to the article gate.
    """
    event_counts = materialise(
        events.where(
            col("ts").isNotNull()
            & col("event_type").isin("signup", *IMPRESSION_CHANNELS)
        )
        .distinct()
        .groupBy("user_id", "ts", "event_type")
        .agg(expr("count(*) AS events"))
        .withColumn("channel", map_label("event_type", IMPRESSION_CHANNELS))
    )
    impressions = event_counts.where("event_type != 'signup'")
    attributed_signups = asof_join(
        event_counts.where("event_type = 'signup'").selectExpr(
            "user_id", "ts", "events AS signups"
        ),
        impressions.selectExpr(
            "user_id", "ts", "event_type = 'view' AS wins_ties", "channel"
        ),
        key="user_id",
        time="ts",
        within=attribution_window,
    ).select(coalesce("match.channel", lit(DIRECT_CHANNEL)).alias("channel"), "signups")
    channel_counts = (
        build_spine(
            events.sparkSession,
            "channel",
            lit([*IMPRESSION_CHANNELS.values(), DIRECT_CHANNEL]),
        )
        .unionByName(
            impressions.selectExpr("channel", "events AS impressions"),
            allowMissingColumns=True,
        )
        .unionByName(attributed_signups, allowMissingColumns=True)
        .groupBy("channel")
        .agg(total("impressions"), total("signups"))
    )
    return (
        channel_counts.selectExpr(
            "collect_list(struct(*)) AS channels", "sum(signups) AS all_signups"
        )
        .selectExpr("inline(channels)", "all_signups")
        .selectExpr(
            "channel",
            "impressions",
            "signups",
            "try_divide(100 * signups, impressions) AS cvr",
            "try_divide(100 * signups, all_signups) AS percentage",
        )
    )


def _build_channel_map(
    df: DataFrame, value_column: str, channels: Sequence[str]
) -> Column:
    """Build a scalar subquery that maps each channel to its maximum finite value of `value_column`."""
    channel = col("channel")
    value = finite_or_null(value_column)
    max_values = (F.max(when(channel == name, value)) for name in channels)
    return df.agg(map_from_arrays(lit(list(channels)), array(*max_values))).scalar()
