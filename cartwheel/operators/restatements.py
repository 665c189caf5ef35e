"""Traffic figures as they stood after every arrival of late lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions import PV, count_where


def traffic_revisions(events: DataFrame) -> DataFrame:
    """One row per event day and arrival day on which events for it arrived, figures before and after.

    ``events`` has dt, arrival_date, user_id and behavior_type. A visitor
    counts from the first arrival that names them for the day.
    """
    arrivals = events.groupBy("dt", "user_id", "arrival_date").agg(count_where(F.col("behavior_type") == PV).alias("pv"))
    first = F.min("arrival_date").over(Window.partitionBy("dt", "user_id"))
    added = (
        arrivals.withColumn("new", (F.col("arrival_date") == first).cast("int"))
        .groupBy("dt", "arrival_date")
        .agg(F.sum("pv").alias("pv"), F.sum("new").alias("uv"))
    )
    in_order = Window.partitionBy("dt").orderBy("arrival_date")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = added.select(
        "dt",
        "arrival_date",
        F.row_number().over(in_order).cast("bigint").alias("revision"),
        *(F.sum(c).over(so_far).alias(c) for c in ("pv", "uv")),
    )
    before = lambda c: F.lag(c).over(in_order).alias(f"prev_{c}")
    return totals.select("dt", "arrival_date", "revision", "pv", before("pv"), "uv", before("uv"))
