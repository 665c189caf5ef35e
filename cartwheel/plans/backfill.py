"""Full historical backfill: raw log -> detail -> six metric tables -> three reports.

Layers run in dependency order; the tables of one layer do not depend on
each other and are written as concurrent Spark jobs. Each table is written
with the dynamic partition sink (only the days present in its output are
replaced), and the next layer reads the written table back, so a failure
part way through can be resumed from the last finished layer and a rerun
rewrites identical tables.

The user-day activity table feeds four metric tables; it is written once to
the checkpoint folder so the window pass of retention and repurchase and the
traffic and funnel aggregates all start from the same materialised table
instead of re-reading the detail layer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.operators import daily_metrics as dm
from cartwheel.operators import items, quality, reports, rfm
from cartwheel.operators.clean import DETAIL_COLUMNS, clean_events
from cartwheel.schemas import (
    DETAIL,
    FUNNEL,
    ITEM_RANK,
    RAW,
    REPURCHASE,
    RETENTION,
    RFM,
    RFM_COUNTS,
    SUMMARY,
    TOP_ITEMS,
    TRAFFIC,
    WAREHOUSE_TABLES,
)
from cartwheel.plans.concurrency import run_concurrently
from cartwheel.sources.warehouse import Warehouse

TOP_N = 50


def write_all(wh: Warehouse, outputs: dict[str, DataFrame]) -> None:
    """Write each (table, DataFrame) with the backfill sink, as concurrent jobs."""
    run_concurrently([lambda t=table, d=df: wh.overwrite_dynamic(d, t) for table, df in outputs.items()])


def build_detail(wh: Warehouse, raw: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    wh.overwrite_dynamic(clean_events(raw, start, end), DETAIL.name)
    return wh.read(DETAIL.name, start, end).select(*DETAIL_COLUMNS)


def build_metrics(wh: Warehouse, detail: DataFrame) -> dict[str, DataFrame]:
    """Write the six metric tables from the detail layer; return them read back."""
    wh.checkpoint_dir()
    activity = dm.user_day_activity(detail).checkpoint()
    write_all(
        wh,
        {
            TRAFFIC.name: dm.traffic_metrics(activity),
            FUNNEL.name: dm.funnel_metrics(activity),
            RETENTION.name: dm.retention_metrics(activity),
            REPURCHASE.name: dm.repurchase_metrics(activity),
            RFM.name: rfm.rfm_history(detail),
            ITEM_RANK.name: items.item_rank_history(detail),
        },
    )
    names = (TRAFFIC, FUNNEL, RETENTION, REPURCHASE, RFM, ITEM_RANK)
    return {t.name: wh.read(t.name) for t in names}


def build_reports(wh: Warehouse, metrics: dict[str, DataFrame]) -> DataFrame:
    """Write the summary, segment-count and top-50 reports; return the summary read back."""
    summary = reports.daily_summary(
        metrics[TRAFFIC.name], metrics[FUNNEL.name], metrics[RETENTION.name], metrics[REPURCHASE.name]
    )
    write_all(
        wh,
        {
            SUMMARY.name: summary,
            RFM_COUNTS.name: rfm.rfm_segment_counts(metrics[RFM.name]),
            TOP_ITEMS.name: items.top_items(metrics[ITEM_RANK.name], TOP_N),
        },
    )
    return wh.read(SUMMARY.name).select(*dm.SUMMARY_COLUMNS)


def check_warehouse(wh: Warehouse, raw: DataFrame) -> DataFrame:
    """Failed checks on a built warehouse (rule, target): volatile days, nulls in ``raw``, empty tables.

    All of them go into one alert.
    """
    tables = {t.name: raw if t is RAW else wh.read(t.name) for t in WAREHOUSE_TABLES}
    findings = (
        quality.check_volatility(wh.read(TRAFFIC.name))
        .select(F.lit("volatility").alias("rule"), F.col("dt").alias("target"), "passed")
        .union(quality.check_not_null(raw, RAW.column_names).select(F.lit("nulls"), "column_name", "passed"))
        .union(quality.check_not_empty(tables).select(F.lit("rows"), "table_name", "passed"))
    )
    wh.checkpoint_dir()
    failed = findings.where(~F.col("passed")).checkpoint()
    quality.raise_on_failure(failed, "of the warehouse", "rule", "target")
    return failed.drop("passed")


def run_backfill(wh: Warehouse, raw: DataFrame) -> DataFrame:
    """Clean, build every metric table and report, and return the wide report."""
    detail = build_detail(wh, raw)
    metrics = build_metrics(wh, detail)
    return build_reports(wh, metrics)
