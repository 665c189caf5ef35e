"""Column expressions for the behaviour log.

Everything here returns a ``Column`` built from Spark's own functions, so it
stays inside whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

import datetime as _dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four behaviour codes of the click stream, compared exactly (no trimming,
# case folding or width folding): view, favourite, add to cart, purchase.
BEHAVIORS = ("pv", "fav", "cart", "buy")
PV, FAV, CART, BUY = BEHAVIORS

SECONDS_PER_DAY = 86400
SECONDS_PER_HOUR = 3600
EPOCH_DAY = _dt.date(1970, 1, 1)
# First second after year 9999; later days have no yyyy-MM-dd form.
END_OF_TIME = 253_402_300_800
UTC = "UTC"


def is_valid_event() -> Column:
    """The cleaning rule: a known user, a positive item, a known code, a positive time up to year 9999."""
    return (
        F.col("user_id").isNotNull()
        & (F.col("item_id") > 0)
        & F.col("behavior_type").isin(*BEHAVIORS)
        & (F.col("timestamp") > 0)
        & (F.col("timestamp") < END_OF_TIME)
    )


def _local_wall_clock(ts: Column, tz: str) -> Column:
    """Epoch seconds as a TIMESTAMP_NTZ wall clock in ``tz``.

    Built from NTZ arithmetic so that the result does not depend on the
    session time zone.
    """
    utc_wall = F.timestamp_add("SECOND", ts, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return F.convert_timezone(F.lit(UTC), F.lit(tz), utc_wall)


def event_day(ts: Column, tz: str = UTC) -> Column:
    """Calendar day (DateType) of epoch seconds ``ts`` in time zone ``tz``."""
    if tz == UTC:
        return F.date_from_unix_date(F.floor(ts / F.lit(SECONDS_PER_DAY)).try_cast("int"))
    return F.to_date(_local_wall_clock(ts, tz))


def event_hour(ts: Column, tz: str = UTC) -> Column:
    """Hour of day, 0 to 23, of epoch seconds ``ts`` in time zone ``tz``."""
    if tz == UTC:
        return F.floor(F.pmod(ts, F.lit(SECONDS_PER_DAY)) / F.lit(SECONDS_PER_HOUR)).cast("int")
    return F.hour(_local_wall_clock(ts, tz)).cast("int")


def day_string(day: Column) -> Column:
    """A DateType column as the ``yyyy-MM-dd`` partition string."""
    return F.date_format(day, "yyyy-MM-dd")


def dt_to_date(dt: Column | str = "dt") -> Column:
    """The ``yyyy-MM-dd`` partition string back to a DateType."""
    c = F.col(dt) if isinstance(dt, str) else dt
    return F.to_date(c, "yyyy-MM-dd")


def unix_day(dt: Column | str = "dt") -> Column:
    """Days since 1970-01-01 of a ``yyyy-MM-dd`` string, for range frames."""
    return F.unix_date(dt_to_date(dt))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double, 0.0 when the denominator is 0 or null."""
    return F.coalesce(F.try_divide(numerator.cast("double"), denominator.cast("double")), F.lit(0.0))


def parse_day(value: str | _dt.date) -> _dt.date:
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(value)


def shift_day(value: str | _dt.date, days: int) -> str:
    """``value`` moved by ``days`` calendar days, as ``yyyy-MM-dd``."""
    return (parse_day(value) + _dt.timedelta(days=days)).isoformat()


def day_epoch_bounds(start: str | _dt.date, end: str | _dt.date, tz: str = UTC) -> tuple[int, int]:
    """Half-open epoch-second range ``[lo, hi)`` covering local days ``start`` to ``end``.

    Used to turn a filter on the derived day into a filter on the stored
    ``timestamp`` column, which Parquet can push down and prune on.
    """
    first, last = parse_day(start), parse_day(end)
    if tz == UTC:
        lo = (first - EPOCH_DAY).days * SECONDS_PER_DAY
        hi = ((last - EPOCH_DAY).days + 1) * SECONDS_PER_DAY
        return lo, hi
    zone = ZoneInfo(tz)
    lo_local = _dt.datetime.combine(first, _dt.time(), tzinfo=zone)
    hi_local = _dt.datetime.combine(last + _dt.timedelta(days=1), _dt.time(), tzinfo=zone)
    return int(lo_local.timestamp()), int(hi_local.timestamp())


def count_where(condition: Column) -> Column:
    """Number of rows for which ``condition`` holds, as a bigint."""
    return F.count_if(condition).cast("long")
