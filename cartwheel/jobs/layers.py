"""Warehouse layer jobs: cleaning, the wide report, backfill, daily run, quality and upkeep."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions import shift_day
from cartwheel.jobs import items as item_jobs
from cartwheel.jobs import rfm as rfm_jobs
from cartwheel.jobs.common import BEHAVIOR_LOG, detail, raw_log, warehouse, with_valid
from cartwheel.operators import daily_metrics as dm
from cartwheel.operators import quality
from cartwheel.operators.clean import (
    DETAIL_COLUMNS,
    clean_events,
    derive_event_time,
    filter_valid_events,
    invalid_event_reasons as count_reject_reasons,
)
from cartwheel.plans import backfill, daily
from cartwheel.plans.catalog import describe_tables, expire_partitions as drop_expired, register_tables
from cartwheel.plans.sampling import export_sample, sample_exact
from cartwheel.schemas import DETAIL, RAW, SUMMARY, WAREHOUSE_TABLES
from cartwheel.sources.raw_log import table_path

CLEANED_DAY = "2026-09-15"
PROVISIONAL_DAY = "2026-09-30"
REFRESHED_DAY = "2026-09-23"
RUN_DAY = "2026-09-30"
EXPIRY_AS_OF = "2026-10-09"
EXPIRY_DAYS = 30
SAMPLE_SIZE = 5000
SAMPLE_SEED = 111

# -- cleaning -----------------------------------------------------------------

CLEAN_DETAIL_BACKFILL_SQL = with_valid("""
SELECT user_id, item_id, category_id, behavior_type, dt AS event_date, event_hour, dt FROM valid
""")

CLEAN_DETAIL_DAILY_SQL = with_valid(f"""
SELECT user_id, item_id, category_id, behavior_type, dt AS event_date, event_hour, dt FROM valid
WHERE dt = '{CLEANED_DAY}'
""")

INVALID_EVENT_REASONS_SQL = """
WITH tagged AS (
    SELECT CASE WHEN user_id IS NULL THEN 'user_id_null'
                WHEN item_id IS NULL OR item_id <= 0 THEN 'item_id_not_positive'
                WHEN behavior_type IS NULL OR behavior_type NOT IN ('pv', 'fav', 'cart', 'buy') THEN 'behavior_type_unknown'
                WHEN "timestamp" IS NULL OR "timestamp" <= 0 THEN 'timestamp_not_positive' END AS reason
    FROM behavior_log
),
reasons AS (SELECT unnest(['user_id_null', 'item_id_not_positive', 'behavior_type_unknown', 'timestamp_not_positive']) AS reason)
SELECT r.reason, count(t.reason) AS row_count
FROM reasons r LEFT JOIN tagged t ON t.reason = r.reason GROUP BY r.reason
"""

LIST_LOADED_DAYS_SQL = with_valid("SELECT dt, count(*) AS row_count FROM valid GROUP BY dt")

DUPLICATE_EVENT_REPORT_SQL = with_valid("""
SELECT dt, count(*) AS row_count,
       count(DISTINCT (user_id, item_id, category_id, behavior_type, "timestamp")) AS distinct_rows,
       count(*) - count(DISTINCT (user_id, item_id, category_id, behavior_type, "timestamp")) AS duplicate_rows
FROM valid GROUP BY dt
""")

PROFILE_COLUMNS_SQL = """
SELECT column_name, data_type, row_count, non_null FROM (
    SELECT 'user_id' AS column_name, 'bigint' AS data_type, count(*) AS row_count, count(user_id) AS non_null FROM behavior_log
    UNION ALL SELECT 'item_id', 'bigint', count(*), count(item_id) FROM behavior_log
    UNION ALL SELECT 'category_id', 'bigint', count(*), count(category_id) FROM behavior_log
    UNION ALL SELECT 'behavior_type', 'string', count(*), count(behavior_type) FROM behavior_log
    UNION ALL SELECT 'timestamp', 'bigint', count(*), count("timestamp") FROM behavior_log
)
"""

CHECK_KEY_NULLS_SQL = """
SELECT column_name, row_count, null_rows,
       coalesce(null_rows / nullif(row_count, 0), 0.0) AS null_rate, null_rows = 0 AS passed
FROM (
    SELECT 'user_id' AS column_name, count(*) AS row_count, count(*) - count(user_id) AS null_rows FROM behavior_log
    UNION ALL SELECT 'item_id', count(*), count(*) - count(item_id) FROM behavior_log
    UNION ALL SELECT 'category_id', count(*), count(*) - count(category_id) FROM behavior_log
    UNION ALL SELECT 'behavior_type', count(*), count(*) - count(behavior_type) FROM behavior_log
    UNION ALL SELECT 'timestamp', count(*), count(*) - count("timestamp") FROM behavior_log
)
"""

EXPIRE_PARTITIONS_SQL = with_valid(f"""
SELECT DISTINCT dt, CAST(dt AS DATE) < DATE '{EXPIRY_AS_OF}' - INTERVAL {EXPIRY_DAYS} DAY AS expired FROM valid
""")


def clean_detail_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the whole raw log into the day-partitioned detail table (no deduplication)."""
    wh = warehouse(spark, data_dir, "clean_detail_backfill")
    return wh.result(backfill.build_detail(wh, raw_log(spark, data_dir)))


def clean_detail_day(spark: SparkSession, data_dir: str, dt: str) -> DataFrame:
    """Clean one day into exactly its detail partition, scanning only that day's epoch range."""
    wh = warehouse(spark, data_dir, "clean_detail_day")
    daily.load_detail_day(wh, raw_log(spark, data_dir), dt)
    return wh.result(wh.read(DETAIL.name, dt, dt).select(*DETAIL_COLUMNS))


def clean_detail_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily clean of the cleaned day."""
    return clean_detail_day(spark, data_dir, CLEANED_DAY)


def invalid_event_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows rejected by cleaning, counted by the first rule they break."""
    return count_reject_reasons(raw_log(spark, data_dir))


def list_loaded_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days loaded into the detail table with their row counts.

    The table is (re)loaded from the whole raw log first, an idempotent step,
    so the list does not depend on which single-day loads ran before.
    """
    wh = warehouse(spark, data_dir, "list_loaded_days")
    return wh.result(quality.list_loaded_days(backfill.build_detail(wh, raw_log(spark, data_dir))))


def duplicate_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: valid raw rows, distinct five-column tuples, and exact repeats."""
    valid = derive_event_time(filter_valid_events(raw_log(spark, data_dir)))
    return quality.duplicate_event_report(valid)


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw column's type, the row count and the column's non-null count."""
    return quality.profile_columns(raw_log(spark, data_dir))


# -- the wide report ----------------------------------------------------------

SUMMARY_CTES = """
WITH ud AS (
    SELECT dt, user_id,
           count(*) FILTER (WHERE behavior_type = 'pv') AS pv_cnt,
           count(*) FILTER (WHERE behavior_type IN ('fav', 'cart')) AS fc_cnt,
           count(*) FILTER (WHERE behavior_type = 'buy') AS buy_cnt
    FROM valid GROUP BY dt, user_id
),
traffic AS (
    SELECT dt, CAST(sum(pv_cnt) AS BIGINT) AS pv, count(*) AS uv,
           coalesce(sum(pv_cnt) / nullif(count(*), 0), 0.0) AS visit_depth,
           coalesce(count(*) FILTER (WHERE pv_cnt = 1) / nullif(count(*) FILTER (WHERE pv_cnt > 0), 0), 0.0) AS bounce_rate,
           count(*) FILTER (WHERE pv_cnt > 0) AS pv_uv,
           count(*) FILTER (WHERE pv_cnt > 0 AND fc_cnt > 0) AS fav_cart_uv,
           count(*) FILTER (WHERE pv_cnt > 0 AND fc_cnt > 0 AND buy_cnt > 0) AS buy_uv
    FROM ud GROUP BY dt
),
retention AS (
    SELECT a.dt, count(*) AS active_uv,
           coalesce(count(r1.user_id) / nullif(count(*), 0), 0.0) AS retention_1d,
           coalesce(count(r3.user_id) / nullif(count(*), 0), 0.0) AS retention_3d,
           coalesce(count(r7.user_id) / nullif(count(*), 0), 0.0) AS retention_7d
    FROM ud a
    LEFT JOIN ud r1 ON r1.user_id = a.user_id AND r1.dt = strftime(CAST(a.dt AS DATE) + 1, '%Y-%m-%d')
    LEFT JOIN ud r3 ON r3.user_id = a.user_id AND r3.dt = strftime(CAST(a.dt AS DATE) + 3, '%Y-%m-%d')
    LEFT JOIN ud r7 ON r7.user_id = a.user_id AND r7.dt = strftime(CAST(a.dt AS DATE) + 7, '%Y-%m-%d')
    GROUP BY a.dt
),
win AS (
    SELECT a.dt, a.user_id, coalesce(sum(b.buy_cnt), 0) AS s
    FROM ud a LEFT JOIN ud b ON b.user_id = a.user_id
        AND CAST(b.dt AS DATE) BETWEEN CAST(a.dt AS DATE) - 29 AND CAST(a.dt AS DATE)
    GROUP BY a.dt, a.user_id
),
repurchase AS (
    SELECT dt, count(*) FILTER (WHERE s >= 1) AS buy_user_uv, count(*) FILTER (WHERE s >= 2) AS repurchase_user_uv,
           coalesce(count(*) FILTER (WHERE s >= 2) / nullif(count(*) FILTER (WHERE s >= 1), 0), 0.0) AS repurchase_rate
    FROM win GROUP BY dt
),
summary AS (
    SELECT t.dt, t.pv, t.uv, t.visit_depth, t.bounce_rate, t.pv_uv, t.fav_cart_uv, t.buy_uv,
           coalesce(t.fav_cart_uv / nullif(t.pv_uv, 0), 0.0) AS pv_2_fav_cart_rate,
           coalesce(t.buy_uv / nullif(t.fav_cart_uv, 0), 0.0) AS fav_cart_2_buy_rate,
           coalesce(t.buy_uv / nullif(t.pv_uv, 0), 0.0) AS overall_rate,
           coalesce(r.active_uv, 0) AS active_uv, coalesce(r.retention_1d, 0.0) AS retention_1d,
           coalesce(r.retention_3d, 0.0) AS retention_3d, coalesce(r.retention_7d, 0.0) AS retention_7d,
           coalesce(p.buy_user_uv, 0) AS buy_user_uv, coalesce(p.repurchase_user_uv, 0) AS repurchase_user_uv,
           coalesce(p.repurchase_rate, 0.0) AS repurchase_rate
    FROM traffic t LEFT JOIN retention r ON r.dt = t.dt LEFT JOIN repurchase p ON p.dt = t.dt
)"""

_PROVISIONAL_SELECT = """
SELECT dt, pv, uv, visit_depth, bounce_rate, pv_uv, fav_cart_uv, buy_uv, pv_2_fav_cart_rate,
       fav_cart_2_buy_rate, overall_rate, CAST(NULL AS BIGINT) AS active_uv, CAST(NULL AS DOUBLE) AS retention_1d,
       CAST(NULL AS DOUBLE) AS retention_3d, CAST(NULL AS DOUBLE) AS retention_7d,
       buy_user_uv, repurchase_user_uv, repurchase_rate
FROM summary"""


def bounded(sql: str, last_day: str) -> str:
    """Restrict the ``valid`` CTE to days up to ``last_day``."""
    return sql.replace(
        "AND behavior_type IN ('pv', 'fav', 'cart', 'buy') AND \"timestamp\" > 0\n)",
        "AND behavior_type IN ('pv', 'fav', 'cart', 'buy') AND \"timestamp\" > 0\n"
        f"      AND \"timestamp\" < (DATE '{last_day}' - DATE '1970-01-01' + 1) * 86400\n)",
        1,
    )


DAILY_SUMMARY_BACKFILL_SQL = with_valid(SUMMARY_CTES + "\nSELECT * FROM summary")
BACKFILL_ALL_LAYERS_SQL = DAILY_SUMMARY_BACKFILL_SQL
DAILY_SUMMARY_PROVISIONAL_SQL = bounded(
    with_valid(SUMMARY_CTES + _PROVISIONAL_SELECT + f"\nWHERE dt = '{PROVISIONAL_DAY}'"), PROVISIONAL_DAY
)
DAILY_SUMMARY_REFRESH_SQL = with_valid(SUMMARY_CTES + f"\nSELECT * FROM summary WHERE dt = '{REFRESHED_DAY}'")
DAILY_RUN_SQL = bounded(
    with_valid(
        SUMMARY_CTES
        + _PROVISIONAL_SELECT
        + f"\nWHERE dt = '{RUN_DAY}'\nUNION ALL\nSELECT * FROM summary WHERE dt = '{shift_day(RUN_DAY, -7)}'"
    ),
    RUN_DAY,
)


def daily_summary_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide daily report over the whole log; writes the summary table."""
    out = dm.daily_summary_single_pass(dm.user_day_activity(detail(spark, data_dir)))
    return warehouse(spark, data_dir, "daily_summary_backfill").publish(out, SUMMARY.name, dm.SUMMARY_COLUMNS)


def _summary_day(spark: SparkSession, data_dir: str, dt: str, with_retention: bool) -> DataFrame:
    first, last = daily.summary_days(dt, with_retention)
    out = daily.summary_for_day(detail(spark, data_dir, first, last), dt, with_retention)
    wh = warehouse(spark, data_dir, "summary_day")
    wh.overwrite_partition(out, SUMMARY.name, dt)
    return wh.result(wh.read(SUMMARY.name, dt, dt).select(*dm.SUMMARY_COLUMNS))


def daily_summary_provisional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yesterday's wide row with retention still unknown (null); overwrites its partition."""
    return _summary_day(spark, data_dir, PROVISIONAL_DAY, with_retention=False)


def daily_summary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate an older wide row once its 7-day retention is known; overwrites its partition."""
    return _summary_day(spark, data_dir, REFRESHED_DAY, with_retention=True)


def backfill_all_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, build the six metric tables and three reports in order; return the wide report."""
    wh = warehouse(spark, data_dir, "backfill_all_layers")
    return wh.result(backfill.run_backfill(wh, raw_log(spark, data_dir)))


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The T+1 run of the run day: its provisional row and the restated row of a week earlier."""
    raw = raw_log(spark, data_dir).where(F.col("timestamp") < F.lit(_day_end_epoch(RUN_DAY)))
    wh = warehouse(spark, data_dir, "daily_run")
    return wh.result(daily.run_daily(wh, raw, RUN_DAY))


def _day_end_epoch(dt: str) -> int:
    from cartwheel.functions import day_epoch_bounds

    return day_epoch_bounds(dt, dt)[1]


# -- quality rules ------------------------------------------------------------


CHECK_PV_UV_VOLATILITY_SQL = with_valid("""
WITH t AS (
    SELECT dt, count(*) FILTER (WHERE behavior_type = 'pv') AS pv, count(DISTINCT user_id) AS uv FROM valid GROUP BY dt
),
j AS (
    SELECT c.dt, c.pv, p.pv AS prev_pv, c.uv, p.uv AS prev_uv FROM t c
    JOIN t p ON p.dt = strftime(CAST(c.dt AS DATE) - 1, '%Y-%m-%d')
)
SELECT dt, pv, prev_pv,
       CASE WHEN prev_pv <> 0 THEN abs(pv - prev_pv) / prev_pv END AS pv_change,
       uv, prev_uv,
       CASE WHEN prev_uv <> 0 THEN abs(uv - prev_uv) / prev_uv END AS uv_change,
       NOT (coalesce(prev_pv <> 0 AND abs(pv - prev_pv) / prev_pv > 0.5, false) OR (prev_pv = 0 AND pv <> 0)
            OR coalesce(prev_uv <> 0 AND abs(uv - prev_uv) / prev_uv > 0.5, false) OR (prev_uv = 0 AND uv <> 0)) AS passed
FROM j
""")


def check_pv_uv_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality rule: days whose PV or UV moved more than 50% from the previous day fail."""
    traffic = dm.traffic_metrics(dm.user_day_activity(detail(spark, data_dir)))
    findings = _materialised(spark, data_dir, quality.check_volatility(traffic, 0.5))
    quality.raise_on_failure(findings, "check_pv_uv_volatility", "dt")
    return findings


def check_key_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality rule: the raw log's key columns must have no nulls."""
    raw = raw_log(spark, data_dir)
    findings = _materialised(spark, data_dir, quality.check_not_null(raw, raw.columns))
    quality.raise_on_failure(findings, "check_key_nulls", "column_name")
    return findings


def _count_of(sql: str) -> str:
    return f"(SELECT count(*) FROM ({sql.strip()}))"


_TABLE_COUNT_SQL = {
    "ods_user_behavior_sync": "(SELECT count(*) FROM behavior_log)",
    "dwd_user_behavior_detail": _count_of(CLEAN_DETAIL_BACKFILL_SQL),
    "dws_traffic_metrics_daily": _count_of(LIST_LOADED_DAYS_SQL),
    "dws_funnel_metrics_daily": _count_of(LIST_LOADED_DAYS_SQL),
    "dws_retention_metrics_daily": _count_of(LIST_LOADED_DAYS_SQL),
    "dws_repurchase_metrics": _count_of(LIST_LOADED_DAYS_SQL),
    "dws_user_rfm_segment": _count_of(rfm_jobs.RFM_SEGMENT_HISTORY_SQL),
    "dws_item_top_metrics_daily": _count_of(item_jobs.ITEM_RANK_HISTORY_SQL),
    "ads_user_behavior_daily_summary": _count_of(LIST_LOADED_DAYS_SQL),
    "ads_user_rfm_daily_summary": _count_of(rfm_jobs.RFM_SEGMENT_COUNTS_SQL),
    "ads_item_top50_daily": _count_of(item_jobs.TOP50_ITEMS_DAILY_SQL),
}

CHECK_TABLES_NOT_EMPTY_SQL = (
    "SELECT table_name, row_count, row_count > 0 AS passed FROM (\n"
    + "\nUNION ALL\n".join(f"SELECT '{name}' AS table_name, {sql} AS row_count" for name, sql in _TABLE_COUNT_SQL.items())
    + "\n)"
)


def check_tables_not_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality rule: every table built by the backfill must have rows (builds them first)."""
    wh = warehouse(spark, data_dir, "check_tables_not_empty")
    raw = raw_log(spark, data_dir)
    backfill.run_backfill(wh, raw)
    tables = {RAW.name: raw}
    tables.update({t.name: wh.read(t.name) for t in WAREHOUSE_TABLES if t is not RAW})
    findings = _materialised(spark, data_dir, quality.check_not_empty(tables))
    quality.raise_on_failure(findings, "check_tables_not_empty", "table_name")
    return findings


def _materialised(spark: SparkSession, data_dir: str, findings: DataFrame) -> DataFrame:
    """Findings computed once: the alert and the returned table both read the checkpoint."""
    warehouse(spark, data_dir, "materialised").checkpoint_dir()
    return findings.checkpoint()


# -- upkeep ---------------------------------------------------------------------


def create_warehouse_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the eleven typed, commented, dt-partitioned tables (idempotent) and describe them."""
    wh = warehouse(spark, data_dir, "create_warehouse_tables")
    database = register_tables(wh)
    return describe_tables(spark, database)


def expire_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the 30-day lifetime as of the run date to the metric and report tables.

    A warehouse without tables is built first.
    """
    wh = warehouse(spark, data_dir, "expire_partitions")
    raw = raw_log(spark, data_dir)
    if not wh.exists(SUMMARY.name):
        backfill.run_backfill(wh, raw)
    drop_expired(wh, EXPIRY_AS_OF, EXPIRY_DAYS)
    days = wh.read(DETAIL.name).select("dt").distinct()
    return wh.result(quality.expiry_plan(days, EXPIRY_AS_OF, EXPIRY_DAYS))


def sample_behavior_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """An exact-size seeded sample of raw rows, exported as CSV with a header."""
    wh = warehouse(spark, data_dir, "sample_behavior_log")
    source = table_path(data_dir, BEHAVIOR_LOG)
    sample = sample_exact(raw_log(spark, data_dir), SAMPLE_SIZE, SAMPLE_SEED, wh, root=source)
    export_sample(sample, f"{wh.root}/exports/sample_behavior_log", forbidden=[source])
    return sample
