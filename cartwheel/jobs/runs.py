"""Whole runs over the warehouse: from landing files, with quality rules, and with the table lifetime applied."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.functions import shift_day
from cartwheel.jobs import items, landing, layers, metrics, rfm
from cartwheel.jobs.common import raw_log, warehouse, with_valid
from cartwheel.operators import reports
from cartwheel.operators.clean import restrict_to_days
from cartwheel.plans import backfill, catalog, daily, incremental
from cartwheel.schemas import RAW, RFM_COUNTS, TOP_ITEMS

CHECKED_DAY = "2026-09-30"
LIFETIME_AS_OF = "2026-10-09"
LIFETIME_DAYS = 30

WAREHOUSE_FROM_LANDING_SQL = (
    landing.PARSE_SQL + ",\n" + layers.SUMMARY_CTES.strip().removeprefix("WITH ") + "\nSELECT * FROM summary"
)

_DAY_COUNTS = {
    "dwd_user_behavior_detail": layers.CLEAN_DETAIL_BACKFILL_SQL,
    "dws_traffic_metrics_daily": layers.LIST_LOADED_DAYS_SQL,
    "dws_funnel_metrics_daily": layers.LIST_LOADED_DAYS_SQL,
    "dws_repurchase_metrics": layers.LIST_LOADED_DAYS_SQL,
    "dws_user_rfm_segment": rfm.RFM_SEGMENT_HISTORY_SQL,
    "dws_item_top_metrics_daily": items.ITEM_RANK_HISTORY_SQL,
    "ads_user_behavior_daily_summary": layers.LIST_LOADED_DAYS_SQL,
    "ads_user_rfm_daily_summary": rfm.RFM_SEGMENT_COUNTS_SQL,
    "ads_item_top50_daily": items.TOP50_ITEMS_DAILY_SQL,
}

DAILY_RUN_WITH_QUALITY_RULES_SQL = with_valid(f"""
WITH t AS (
    SELECT count(*) FILTER (WHERE dt = '{shift_day(CHECKED_DAY, -1)}') AS n0,
           count(*) FILTER (WHERE dt = '{shift_day(CHECKED_DAY, -1)}' AND behavior_type = 'pv') AS pv0,
           count(DISTINCT user_id) FILTER (WHERE dt = '{shift_day(CHECKED_DAY, -1)}') AS uv0,
           count(*) FILTER (WHERE dt = '{CHECKED_DAY}' AND behavior_type = 'pv') AS pv1,
           count(DISTINCT user_id) FILTER (WHERE dt = '{CHECKED_DAY}') AS uv1
    FROM valid
),
moves AS (SELECT 'pv' AS target, n0, pv0 AS x0, pv1 AS x1 FROM t UNION ALL SELECT 'uv', n0, uv0, uv1 FROM t),
day AS (
    SELECT * FROM behavior_log WHERE "timestamp" > 0
    AND "timestamp" // 86400 = DATE '{CHECKED_DAY}' - DATE '1970-01-01'
),
nulls AS (
""" + "UNION ALL".join(
    f" SELECT '{c}' AS target, coalesce((count(*) - count({c})) / nullif(count(*), 0), 0.0) AS value FROM day "
    for c in ("user_id", "item_id", "category_id", "behavior_type")
) + """),
counts AS (
""" + "UNION ALL".join(
    f" SELECT '{name}' AS target, CAST(count(*) AS DOUBLE) AS value FROM ({sql.strip()}) WHERE dt = '{CHECKED_DAY}' "
    for name, sql in {**_DAY_COUNTS, "dws_item_top_metrics_daily": items.ITEM_RANKS_SQL}.items()
) + """)
SELECT 'volatility' AS rule, target, CASE WHEN x0 > 0 THEN abs(x1 - x0) / x0 END AS value,
       CASE WHEN n0 = 0 THEN true WHEN x0 = 0 THEN x1 = 0 ELSE abs(x1 - x0) / x0 <= 0.5 END AS passed
FROM moves
UNION ALL SELECT 'null_rate', target, value, value = 0 FROM nulls
UNION ALL SELECT 'row_count', target, value, value > 0 FROM counts
""")

WAREHOUSE_AFTER_EXPIRY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, dt, count(*) AS row_count FROM ({sql.strip()})"
    + ("" if name.startswith("dwd_") else f" WHERE dt >= '{shift_day(LIFETIME_AS_OF, -LIFETIME_DAYS)}'")
    + " GROUP BY dt"
    for name, sql in {**_DAY_COUNTS, "dws_retention_metrics_daily": layers.LIST_LOADED_DAYS_SQL}.items()
)

DASHBOARD_REFRESH_SQL = f"""
WITH s AS ({layers.DAILY_SUMMARY_BACKFILL_SQL}),
f AS ({metrics.DASHBOARD_FUNNEL_PERCENT_SQL}),
g AS ({rfm.RFM_SEGMENT_SHARE_SQL}),
i AS ({items.TOP50_ITEMS_DAILY_SQL})
SELECT 'traffic' AS chart, dt, 'pv' AS series, CAST(pv AS DOUBLE) AS value FROM s
UNION ALL SELECT 'traffic', dt, 'uv', uv FROM s
UNION ALL SELECT 'funnel', dt, 'pv_2_fav_cart', pv_2_fav_cart_pct FROM f
UNION ALL SELECT 'funnel', dt, 'fav_cart_2_buy', fav_cart_2_buy_pct FROM f
UNION ALL SELECT 'funnel', dt, 'overall', overall_pct FROM f
UNION ALL SELECT 'retention', dt, '1', retention_1d FROM s
UNION ALL SELECT 'retention', dt, '3', retention_3d FROM s
UNION ALL SELECT 'retention', dt, '7', retention_7d FROM s
UNION ALL SELECT 'repurchase', dt, 'repurchase_rate', repurchase_rate FROM s
UNION ALL SELECT 'segments', dt, segment_label, share FROM g
UNION ALL SELECT 'top_items', dt, CAST(item_id AS VARCHAR), buy_cnt FROM i
"""


def warehouse_from_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load delivered files into the raw log, build every table from it, check them, and return the wide report."""
    wh = warehouse(spark, data_dir, "warehouse_from_landing")
    incremental.run_incremental(wh, landing.landing_lines(spark, data_dir))
    raw = incremental.raw_lines(wh).select(*RAW.column_names)
    summary = backfill.run_backfill(wh, raw)
    backfill.check_warehouse(wh, raw)
    return wh.result(summary)


def daily_run_with_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily run of the checked day, then the quality rules on what it loaded and wrote."""
    wh = warehouse(spark, data_dir, "daily_run_with_quality_rules")
    raw = restrict_to_days(raw_log(spark, data_dir), None, CHECKED_DAY)
    daily.run_daily(wh, raw, CHECKED_DAY)
    return daily.check_daily_run(wh, raw, CHECKED_DAY)


def warehouse_after_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """The days that each table holds after the lifetime was applied and the tables were created again."""
    wh = warehouse(spark, data_dir, "warehouse_after_expiry")
    backfill.run_backfill(wh, raw_log(spark, data_dir))
    catalog.expire_partitions(wh, LIFETIME_AS_OF, LIFETIME_DAYS)
    catalog.register_tables(wh)
    return wh.result(catalog.held_days(wh))


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The points of all six dashboard charts, from the tables that a backfill builds."""
    wh = warehouse(spark, data_dir, "dashboard_refresh")
    summary = backfill.run_backfill(wh, raw_log(spark, data_dir))
    feeds = reports.dashboard_feeds(summary, wh.read(RFM_COUNTS.name), wh.read(TOP_ITEMS.name))
    return wh.result(reports.dashboard_points(feeds))
