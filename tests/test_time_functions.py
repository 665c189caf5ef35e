"""Day and hour derivation from epoch seconds, in UTC and in another zone."""

from __future__ import annotations

import calendar
import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import functions as F

from cartwheel.functions import day_epoch_bounds, day_string, event_day, event_hour, shift_day
from cartwheel.operators.clean import clean_events
from cartwheel.schemas import RAW_SCHEMA

# Instants made up for the test: around midnight UTC, a far-future time and the autumn clock change in Berlin.
INSTANTS = [
    "2026-08-01 00:00:00",
    "2026-07-31 23:59:59",
    "2106-09-20 17:37:57",
    "2026-10-25 00:30:00",
    "2026-10-25 01:30:00",
]


def _epoch(text: str) -> int:
    return calendar.timegm(dt.datetime.fromisoformat(text).timetuple())


def test_day_and_hour_match_python_in_utc_and_berlin(spark):
    rows = [(_epoch(t),) for t in INSTANTS]
    df = spark.createDataFrame(rows, "ts long")
    for tz in ("UTC", "Europe/Berlin"):
        got = df.select(
            "ts", day_string(event_day(F.col("ts"), tz)).alias("d"), event_hour(F.col("ts"), tz).alias("h")
        ).collect()
        for r in got:
            local = dt.datetime.fromtimestamp(r["ts"], ZoneInfo(tz))
            assert (r["d"], r["h"]) == (local.date().isoformat(), local.hour), (tz, r)


def test_epoch_bounds_cover_exactly_the_local_days():
    lo, hi = day_epoch_bounds("2026-10-25", "2026-10-25", "Europe/Berlin")
    assert hi - lo == 25 * 3600  # the day the clocks go back has 25 hours
    lo, hi = day_epoch_bounds("2026-09-15", "2026-09-16")
    assert (lo, hi) == (_epoch("2026-09-15 00:00:00"), _epoch("2026-09-17 00:00:00"))
    assert shift_day("2026-03-01", -1) == "2026-02-28"


def test_clean_events_day_range_in_another_zone(spark):
    rows = [(1, 1, 1, "pv", _epoch(t)) for t in INSTANTS]
    raw = spark.createDataFrame(rows, RAW_SCHEMA)
    berlin = clean_events(raw, "2026-08-01", "2026-08-01", tz="Europe/Berlin").collect()
    # 2026-07-31 23:59:59 UTC is already 2026-08-01 in Berlin; midnight UTC is 02:00 there.
    assert sorted(r["event_hour"] for r in berlin) == [1, 2]
    assert all(r["dt"] == "2026-08-01" for r in berlin)
