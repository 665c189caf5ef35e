"""Cleaning the raw log into the detail layer.

Cleaning keeps a row when it has a user, a positive item, one of the four
behaviour codes and a positive timestamp, then derives the event day and
hour. It never deduplicates: repeated rows are real repeated actions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions import (
    BEHAVIORS,
    day_epoch_bounds,
    day_string,
    event_day,
    event_hour,
    is_valid_event,
)
from cartwheel.functions.events import END_OF_TIME, UTC

DETAIL_COLUMNS = [
    "user_id",
    "item_id",
    "category_id",
    "behavior_type",
    "event_date",
    "event_hour",
    "dt",
]

# Cleaning rules in the order they are checked; a rejected row is counted
# under the first one it breaks. The last also counts times after year 9999.
REJECT_REASONS = (
    "user_id_null",
    "item_id_not_positive",
    "behavior_type_unknown",
    "timestamp_not_positive",
)


def filter_valid_events(raw: DataFrame) -> DataFrame:
    return raw.where(is_valid_event())


def restrict_to_days(raw: DataFrame, start: str | None, end: str | None, tz: str = UTC) -> DataFrame:
    """Keep raw rows whose local day lies in ``[start, end]``.

    The bound is put on the stored epoch seconds so that the Parquet scan
    can push it down; an open side is left unbounded.
    """
    if start is None and end is None:
        return raw
    lo, hi = day_epoch_bounds(start or "1970-01-01", end or "9999-12-30", tz)
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("timestamp") >= F.lit(lo))
    if end is not None:
        cond = cond & (F.col("timestamp") < F.lit(hi))
    return raw.where(cond)


def derive_event_time(df: DataFrame, tz: str = UTC) -> DataFrame:
    """Add ``event_date``, ``event_hour`` and ``dt`` from the epoch ``timestamp``."""
    day = day_string(event_day(F.col("timestamp"), tz))
    return df.withColumn("event_date", day).withColumn("event_hour", event_hour(F.col("timestamp"), tz)).withColumn(
        "dt", F.col("event_date")
    )


def clean_events(raw: DataFrame, start: str | None = None, end: str | None = None, tz: str = UTC) -> DataFrame:
    """Raw log to detail rows, optionally only for days ``start`` to ``end``."""
    df = filter_valid_events(restrict_to_days(raw, start, end, tz))
    df = derive_event_time(df, tz)
    if start is not None:
        df = df.where(F.col("dt") >= F.lit(start))
    if end is not None:
        df = df.where(F.col("dt") <= F.lit(end))
    return df.select(*DETAIL_COLUMNS)


def clean_events_daily(raw: DataFrame, dt: str, tz: str = UTC) -> DataFrame:
    """Detail rows of the single day ``dt``."""
    return clean_events(raw, dt, dt, tz)


def reject_reason():
    """The first cleaning rule a raw row breaks, or null for a valid row."""
    return (
        F.when(F.col("user_id").isNull(), F.lit(REJECT_REASONS[0]))
        .when(F.col("item_id").isNull() | (F.col("item_id") <= 0), F.lit(REJECT_REASONS[1]))
        .when(
            F.col("behavior_type").isNull() | ~F.col("behavior_type").isin(*BEHAVIORS),
            F.lit(REJECT_REASONS[2]),
        )
        .when(F.col("timestamp").isNull() | (F.col("timestamp") <= 0) | (F.col("timestamp") >= END_OF_TIME), F.lit(REJECT_REASONS[3]))
    )


def invalid_event_reasons(raw: DataFrame) -> DataFrame:
    """Rejected raw rows counted by the first rule they break; all four reasons always appear.

    A single aggregate with one conditional count per rule, then unpivoted,
    so every reason has a row even when its count is 0.
    """
    reason = reject_reason()
    counts = raw.agg(*[F.count_if(reason == F.lit(r)).cast("long").alias(r) for r in REJECT_REASONS])
    return counts.unpivot([], list(REJECT_REASONS), "reason", "row_count")
