"""Reusable column expressions."""

from cartwheel.functions.events import (
    BEHAVIORS,
    BUY,
    CART,
    FAV,
    PV,
    count_where,
    day_epoch_bounds,
    day_string,
    dt_to_date,
    event_day,
    event_hour,
    is_valid_event,
    parse_day,
    safe_ratio,
    shift_day,
    unix_day,
)
from cartwheel.functions.segments import (
    SEGMENT_LABELS,
    SEGMENT_ORDER,
    segment_label,
)

__all__ = [
    "BEHAVIORS",
    "BUY",
    "CART",
    "FAV",
    "PV",
    "SEGMENT_LABELS",
    "SEGMENT_ORDER",
    "count_where",
    "day_epoch_bounds",
    "day_string",
    "dt_to_date",
    "event_day",
    "event_hour",
    "is_valid_event",
    "parse_day",
    "safe_ratio",
    "segment_label",
    "shift_day",
    "unix_day",
]
