"""The scheduled T+1 run for one day, and the single-day restatements it is made of.

For day ``dt`` the run cleans that day into its detail partition, overwrites
the ``dt`` partitions of the metric tables and reports, publishes a
provisional summary row (retention unknown yet), and restates the retention
and summary rows of ``dt - 7``, whose seven-day retention is now known.
Every write replaces exactly one named partition, so a rerun after a stop
reproduces the same tables and leaves other days untouched.

Each metric reads only the days it depends on: traffic, funnel and items
the day itself, repurchase the 30 days ending on it, retention the 8 days
starting on the base day, and the segment snapshot the purchases up to it.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions import shift_day
from cartwheel.operators import daily_metrics as dm
from cartwheel.operators import items, quality, reports, rfm
from cartwheel.operators.clean import DETAIL_COLUMNS, clean_events, restrict_to_days
from cartwheel.plans.concurrency import run_concurrently
from cartwheel.schemas import (
    DETAIL,
    FUNNEL,
    ITEM_RANK,
    REPURCHASE,
    RETENTION,
    RFM,
    RFM_COUNTS,
    SUMMARY,
    TOP_ITEMS,
    TRAFFIC,
)
from cartwheel.sources.warehouse import Warehouse

RESTATE_AFTER_DAYS = 7
LOADS = "detail_loads"
WINDOW_DAYS = dm.DEFAULT_REPURCHASE_DAYS


def summary_for_day(detail: DataFrame, dt: str, with_retention: bool) -> DataFrame:
    """The wide report row of ``dt`` from detail rows covering the days it depends on."""
    row = dm.daily_summary_single_pass(dm.user_day_activity(detail)).where(F.col("dt") == F.lit(dt))
    return row if with_retention else reports.provisional(row)


def summary_days(dt: str, with_retention: bool) -> tuple[str, str]:
    """First and last day whose activity bears on the summary row of ``dt``."""
    return shift_day(dt, -(WINDOW_DAYS - 1)), shift_day(dt, RESTATE_AFTER_DAYS if with_retention else 0)


def load_detail_day(wh: Warehouse, raw: DataFrame, dt: str) -> None:
    """Clean day ``dt`` into exactly its detail partition (an empty day clears it)."""
    wh.overwrite_partition(clean_events(raw, dt, dt), DETAIL.name, dt)


def loaded_through(wh: Warehouse) -> str | None:
    """The last day up to which daily runs have recorded a complete detail table."""
    try:
        loads = wh.spark.read.schema("through string").parquet(wh.path(LOADS))
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    return loads.agg(F.max("through")).first()[0]


def ensure_detail_history(wh: Warehouse, raw: DataFrame, before: str) -> None:
    """Load the detail days before ``before`` that no completed run has covered.

    Completed loads are recorded, so rows that other jobs left in the table
    do not pass for the whole history, and days that no run covered are made up for.
    """
    last = shift_day(before, -1)
    done = loaded_through(wh)
    if done is not None and done >= last:
        return
    wh.overwrite_dynamic(clean_events(raw, shift_day(done, 1) if done else None, last), DETAIL.name)


def record_load(wh: Warehouse, dt: str) -> None:
    wh.append(wh.spark.createDataFrame([(dt,)], "through string"), LOADS)


def publish_day_metrics(wh: Warehouse, dt: str) -> None:
    """Overwrite the ``dt`` partitions of the metric tables and of the segment and top-50 reports.

    The metric partitions only read the detail table, so they are written as
    concurrent jobs; the two reports then read those partitions.
    """
    day = wh.read(DETAIL.name, dt, dt).select(*DETAIL_COLUMNS)
    window = wh.read(DETAIL.name, shift_day(dt, -(WINDOW_DAYS - 1)), dt).select(*DETAIL_COLUMNS)
    history = wh.read(DETAIL.name, end=dt).select(*DETAIL_COLUMNS)
    day_activity = dm.user_day_activity(day)
    run_concurrently(
        [
            lambda: wh.overwrite_partition(dm.traffic_metrics(day_activity), TRAFFIC.name, dt),
            lambda: wh.overwrite_partition(dm.funnel_metrics(day_activity), FUNNEL.name, dt),
            lambda: wh.overwrite_partition(dm.repurchase_metrics(dm.user_day_activity(window)), REPURCHASE.name, dt),
            lambda: wh.overwrite_partition(rfm.rfm_snapshot(history, dt), RFM.name, dt),
            lambda: wh.overwrite_partition(items.item_rank(day), ITEM_RANK.name, dt),
        ]
    )
    run_concurrently(
        [
            lambda: wh.overwrite_partition(rfm.rfm_segment_counts(wh.read(RFM.name, dt, dt)), RFM_COUNTS.name, dt),
            lambda: wh.overwrite_partition(items.top_items(wh.read(ITEM_RANK.name, dt, dt)), TOP_ITEMS.name, dt),
        ]
    )


def publish_summary(wh: Warehouse, dt: str, with_retention: bool) -> None:
    """Overwrite the summary partition of ``dt`` (provisional without retention)."""
    first, last = summary_days(dt, with_retention)
    detail = wh.read(DETAIL.name, first, last).select(*DETAIL_COLUMNS)
    wh.overwrite_partition(summary_for_day(detail, dt, with_retention), SUMMARY.name, dt)


def restate_retention(wh: Warehouse, base_dt: str) -> None:
    """Overwrite the retention partition of ``base_dt`` from days ``base_dt`` to ``base_dt + 7``."""
    detail = wh.read(DETAIL.name, base_dt, shift_day(base_dt, RESTATE_AFTER_DAYS)).select(*DETAIL_COLUMNS)
    out = dm.retention_metrics(dm.user_day_activity(detail))
    wh.overwrite_partition(out, RETENTION.name, base_dt)


def check_daily_run(wh: Warehouse, raw: DataFrame, dt: str) -> DataFrame:
    """The quality rules on what the run for ``dt`` loaded and wrote, one row per check; failures raise one alert."""
    written = (DETAIL, TRAFFIC, FUNNEL, REPURCHASE, RFM, ITEM_RANK, SUMMARY, RFM_COUNTS, TOP_ITEMS)
    detail = wh.read(DETAIL.name, shift_day(dt, -1), dt)
    tables = {table.name: wh.read(table.name, dt, dt) for table in written}
    wh.checkpoint_dir()
    findings = quality.check_day(detail, restrict_to_days(raw, dt, dt), tables, dt).checkpoint()
    quality.raise_on_failure(findings, f"of the daily run for {dt}", "rule", "target")
    return findings


def run_daily(wh: Warehouse, raw: DataFrame, dt: str) -> DataFrame:
    """The T+1 run for ``dt``; returns the summary rows of ``dt`` and ``dt - 7`` as written."""
    restated = shift_day(dt, -RESTATE_AFTER_DAYS)
    ensure_detail_history(wh, raw, dt)
    load_detail_day(wh, raw, dt)
    record_load(wh, dt)
    run_concurrently(
        [
            lambda: publish_day_metrics(wh, dt),
            lambda: publish_summary(wh, dt, with_retention=False),
            lambda: restate_retention(wh, restated),
            lambda: publish_summary(wh, restated, with_retention=True),
        ]
    )
    summary = wh.read(SUMMARY.name)
    return summary.where(F.col("dt").isin(dt, restated)).select(*dm.SUMMARY_COLUMNS)
