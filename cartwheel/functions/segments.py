"""Recency/frequency customer segments."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Segment labels of the recency/frequency model, emitted verbatim:
# high value (recent and frequent), develop (recent, not yet frequent),
# keep (frequent but lapsing), ordinary (neither).
HIGH_VALUE = "重要价值客户"
DEVELOP = "重要发展客户"
KEEP = "重要保持客户"
ORDINARY = "一般客户"

SEGMENT_LABELS = (HIGH_VALUE, DEVELOP, KEEP, ORDINARY)
# Priority order of the operations call list: most valuable first.
SEGMENT_ORDER = {label: i for i, label in enumerate(SEGMENT_LABELS)}

DEFAULT_RECENCY_DAYS = 30
DEFAULT_FREQUENCY = 5


def segment_label(
    r_value: Column | str = "r_value",
    f_value: Column | str = "f_value",
    recency_days: int = DEFAULT_RECENCY_DAYS,
    frequency: int = DEFAULT_FREQUENCY,
) -> Column:
    """Label from recency ``r_value`` (days since last purchase) and frequency ``f_value``."""
    r = F.col(r_value) if isinstance(r_value, str) else r_value
    f = F.col(f_value) if isinstance(f_value, str) else f_value
    recent = r <= recency_days
    frequent = f >= frequency
    return (
        F.when(recent & frequent, F.lit(HIGH_VALUE))
        .when(recent, F.lit(DEVELOP))
        .when(frequent, F.lit(KEEP))
        .otherwise(F.lit(ORDINARY))
    )


def segment_rank(label: Column | str = "segment_label") -> Column:
    """Position of a label in the priority order (0 = most valuable)."""
    c = F.col(label) if isinstance(label, str) else label
    expr = F.when(c == F.lit(SEGMENT_LABELS[0]), F.lit(0))
    for i, name in enumerate(SEGMENT_LABELS[1:], start=1):
        expr = expr.when(c == F.lit(name), F.lit(i))
    return expr.otherwise(F.lit(len(SEGMENT_LABELS)))
