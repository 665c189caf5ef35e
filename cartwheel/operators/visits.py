"""Visits: runs of a user's events without a long pause."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions import BUY, PV, count_where, day_string, event_day, safe_ratio

PAUSE_SECONDS = 1800


def visits(events: DataFrame, pause: int = PAUSE_SECONDS) -> DataFrame:
    """One row per visit: user_id, first_at, last_at (epoch seconds), events, views, buys.

    An event more than ``pause`` seconds after the user's previous one starts
    a new visit. Events of a user within one clock interval of ``pause``
    seconds always share a visit, so they are added up first: a user who
    holds a large share of all events is at most one row per interval.
    """
    at, kind = F.col("timestamp"), F.col("behavior_type")
    intervals = events.groupBy("user_id", F.floor(at / pause).alias("interval")).agg(
        F.min(at).alias("first_at"),
        F.max(at).alias("last_at"),
        F.count("*").alias("events"),
        count_where(kind == PV).alias("views"),
        count_where(kind == BUY).alias("buys"),
    )
    in_order = Window.partitionBy("user_id").orderBy("interval")
    pause_before = F.col("first_at") - F.lag("last_at").over(in_order)
    starts = intervals.withColumn("starts", F.coalesce(pause_before > pause, F.lit(True)).cast("int"))
    numbered = starts.withColumn("visit", F.sum("starts").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return (
        numbered.groupBy("user_id", "visit")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            *(F.sum(c).alias(c) for c in ("events", "views", "buys")),
        )
        .drop("visit")
    )


def session_metrics(visited: DataFrame) -> DataFrame:
    """Visits per day on which they started, with bounce rate, depth, length and share with a purchase.

    A visit bounces if it is a single view; the rate is taken over visits with a view.
    """
    sessions, viewed = F.count("*"), count_where(F.col("views") > 0)
    return visited.groupBy(day_string(event_day(F.col("first_at"))).alias("dt")).agg(
        sessions.alias("sessions"),
        safe_ratio(count_where((F.col("views") == 1) & (F.col("events") == 1)), viewed).alias("bounce_rate"),
        (F.sum("views") / sessions).alias("avg_views"),
        (F.sum(F.col("last_at") - F.col("first_at")) / sessions).alias("avg_seconds"),
        (count_where(F.col("buys") > 0) / sessions).alias("buy_rate"),
    )
