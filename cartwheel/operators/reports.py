"""The wide daily report assembled from the four metric tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.operators.daily_metrics import (
    FUNNEL_COLUMNS,
    REPURCHASE_COLUMNS,
    RETENTION_COLUMNS,
    SUMMARY_COLUMNS,
    TRAFFIC_COLUMNS,
)

_LONG_METRICS = {"pv", "uv", "pv_uv", "fav_cart_uv", "buy_uv", "active_uv", "buy_user_uv", "repurchase_user_uv"}


def _zero(name: str):
    return F.lit(0).cast("long") if name in _LONG_METRICS else F.lit(0.0)


def _null(name: str):
    return F.lit(None).cast("long" if name in _LONG_METRICS else "double")


def daily_summary(traffic: DataFrame, funnel: DataFrame, retention: DataFrame, repurchase: DataFrame) -> DataFrame:
    """One row per traffic day with all 17 metrics; a metric missing for a day is 0.

    The metric tables hold one row per day, so these are joins of small
    tables on ``dt`` (Spark broadcasts them when they fit).
    """
    joined = (
        traffic.select(*TRAFFIC_COLUMNS)
        .join(funnel.select(*FUNNEL_COLUMNS), "dt", "left")
        .join(retention.select(*RETENTION_COLUMNS), "dt", "left")
        .join(repurchase.select(*REPURCHASE_COLUMNS), "dt", "left")
    )
    return joined.select("dt", *[F.coalesce(F.col(c), _zero(c)).alias(c) for c in SUMMARY_COLUMNS[1:]])


def provisional(summary: DataFrame) -> DataFrame:
    """The summary with the four retention columns null (retention not known yet)."""
    retention = set(RETENTION_COLUMNS[1:])
    return summary.select(
        "dt", *[(_null(c) if c in retention else F.col(c)).alias(c) for c in SUMMARY_COLUMNS[1:]]
    )


def dashboard_feeds(summary: DataFrame, segment_counts: DataFrame, top: DataFrame) -> dict[str, DataFrame]:
    """The data behind the six dashboard charts, from the wide report, the segment counts and the top list.

    ``pv_uv_trend`` and ``repurchase_trend`` are daily series, ``funnel_percent``
    the funnel rates in percent with two decimals, ``retention_curve`` one row
    per day and offset, ``segment_share`` each segment's share of the day's
    buyers, and ``top_items`` the ranked list ordered by day and rank.
    """
    from cartwheel.operators.profiles import funnel_percent
    from cartwheel.operators.rfm import rfm_segment_share

    curve = summary.select(
        "dt",
        "active_uv",
        F.explode(
            F.array(
                *[F.struct(F.lit(n).alias("offset_days"), F.col(f"retention_{n}d").alias("retention")) for n in (1, 3, 7)]
            )
        ).alias("_r"),
    ).select("dt", F.col("_r.offset_days").cast("int").alias("offset_days"), "active_uv", F.col("_r.retention").alias("retention"))
    return {
        "pv_uv_trend": summary.select("dt", "pv", "uv"),
        "funnel_percent": funnel_percent(summary.select(*FUNNEL_COLUMNS)),
        "retention_curve": curve,
        "repurchase_trend": summary.select(*REPURCHASE_COLUMNS),
        "segment_share": rfm_segment_share(segment_counts),
        "top_items": top.orderBy("dt", "item_rank", "item_id"),
    }


def dashboard_points(feeds: dict[str, DataFrame]) -> DataFrame:
    """The :func:`dashboard_feeds` as one long table: chart, dt, series, value."""

    def points(chart: str, feed: DataFrame, **series) -> DataFrame:
        pairs = [F.struct(F.lit(name).alias("series"), F.col(c).cast("double").alias("value")) for name, c in series.items()]
        return feed.select(F.lit(chart).alias("chart"), "dt", F.inline(F.array(*pairs)))

    def named(chart: str, feed: DataFrame, series: str, value: str) -> DataFrame:
        return feed.select(F.lit(chart), "dt", F.col(series).cast("string"), F.col(value).cast("double"))

    rates = {"pv_2_fav_cart": "pv_2_fav_cart_pct", "fav_cart_2_buy": "fav_cart_2_buy_pct", "overall": "overall_pct"}
    charts = [
        points("traffic", feeds["pv_uv_trend"], pv="pv", uv="uv"),
        points("funnel", feeds["funnel_percent"], **rates),
        named("retention", feeds["retention_curve"], "offset_days", "retention"),
        points("repurchase", feeds["repurchase_trend"], repurchase_rate="repurchase_rate"),
        named("segments", feeds["segment_share"], "segment_label", "share"),
        named("top_items", feeds["top_items"], "item_id", "buy_cnt"),
    ]
    return reduce(DataFrame.union, charts)
