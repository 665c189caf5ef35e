"""Daily traffic, funnel, retention and repurchase jobs over the behaviour log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions import shift_day
from cartwheel.jobs.common import detail, warehouse, with_valid
from cartwheel.operators import daily_metrics as dm
from cartwheel.operators import profiles
from cartwheel.schemas import FUNNEL, REPURCHASE, RETENTION, TRAFFIC

# -- user-day activity --------------------------------------------------------

USER_DAY_ACTIVITY_SQL = with_valid("""
SELECT dt, user_id,
       count(*) FILTER (WHERE behavior_type = 'pv') AS pv_cnt,
       count(*) FILTER (WHERE behavior_type IN ('fav', 'cart')) AS fav_cart_cnt,
       count(*) FILTER (WHERE behavior_type = 'buy') AS buy_cnt
FROM valid GROUP BY dt, user_id
""")


def user_day_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and day: views, favourites or cart additions, and purchases."""
    return dm.user_day_activity(detail(spark, data_dir))


# -- traffic ------------------------------------------------------------------

TRAFFIC_METRICS_DAILY_SQL = with_valid("""
WITH ud AS (
    SELECT dt, user_id, count(*) FILTER (WHERE behavior_type = 'pv') AS pv_cnt
    FROM valid GROUP BY dt, user_id
)
SELECT dt,
       CAST(sum(pv_cnt) AS BIGINT) AS pv,
       count(*) AS uv,
       coalesce(sum(pv_cnt) / nullif(count(*), 0), 0.0) AS visit_depth,
       coalesce(count(*) FILTER (WHERE pv_cnt = 1) / nullif(count(*) FILTER (WHERE pv_cnt > 0), 0), 0.0) AS bounce_rate
FROM ud GROUP BY dt
""")


def traffic_metrics_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily PV, UV, visit depth and bounce rate over the whole log; writes the traffic table."""
    out = dm.traffic_metrics(dm.user_day_activity(detail(spark, data_dir)))
    return warehouse(spark, data_dir, "traffic_metrics_daily").publish(out, TRAFFIC.name, dm.TRAFFIC_COLUMNS)


STRICT_BOUNCE_RATE_SQL = with_valid("""
WITH ud AS (
    SELECT dt, user_id,
           count(*) FILTER (WHERE behavior_type = 'pv') AS pv_cnt,
           count(*) FILTER (WHERE behavior_type <> 'pv') AS other_cnt
    FROM valid GROUP BY dt, user_id
)
SELECT dt,
       count(*) FILTER (WHERE pv_cnt > 0) AS pv_uv,
       count(*) FILTER (WHERE pv_cnt = 1 AND other_cnt = 0) AS strict_bounce_uv,
       coalesce(count(*) FILTER (WHERE pv_cnt = 1 AND other_cnt = 0)
                / nullif(count(*) FILTER (WHERE pv_cnt > 0), 0), 0.0) AS strict_bounce_rate
FROM ud GROUP BY dt
""")


def strict_bounce_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily share of viewers with exactly one view and nothing else that day."""
    return dm.strict_bounce_rate(dm.user_day_activity(detail(spark, data_dir)))


HOURLY_TRAFFIC_PROFILE_SQL = with_valid("""
SELECT dt, event_hour,
       count(*) FILTER (WHERE behavior_type = 'pv') AS pv,
       count(DISTINCT user_id) AS uv,
       count(*) FILTER (WHERE behavior_type = 'buy') AS buy_cnt
FROM valid GROUP BY dt, event_hour
""")


def hourly_traffic_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views, visitors and purchases per day and UTC hour."""
    return profiles.hourly_traffic_profile(detail(spark, data_dir))


WEEKLY_TRAFFIC_ROLLUP_SQL = with_valid("""
SELECT strftime(date_trunc('week', CAST(dt AS DATE)), '%Y-%m-%d') AS week_start,
       count(*) FILTER (WHERE behavior_type = 'pv') AS pv,
       count(DISTINCT user_id) AS uv,
       count(*) FILTER (WHERE behavior_type = 'buy') AS buy_cnt,
       CAST(count(DISTINCT dt) AS INTEGER) AS active_days
FROM valid GROUP BY 1
""")


def weekly_traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly views, distinct visitors, purchases and active days (weeks start on Monday)."""
    return profiles.weekly_traffic_rollup(dm.user_day_activity(detail(spark, data_dir)))


ROLLING_ACTIVE_USERS_SQL = with_valid("""
WITH act AS (SELECT DISTINCT dt, user_id FROM valid),
days AS (SELECT DISTINCT dt FROM act)
SELECT d.dt,
       count(DISTINCT a.user_id) FILTER (WHERE a.dt = d.dt) AS dau,
       count(DISTINCT a.user_id) FILTER (WHERE CAST(a.dt AS DATE) >= CAST(d.dt AS DATE) - 6) AS wau,
       count(DISTINCT a.user_id) AS mau,
       coalesce(count(DISTINCT a.user_id) FILTER (WHERE a.dt = d.dt) / nullif(count(DISTINCT a.user_id), 0), 0.0) AS stickiness
FROM days d
JOIN act a ON CAST(a.dt AS DATE) BETWEEN CAST(d.dt AS DATE) - 29 AND CAST(d.dt AS DATE)
GROUP BY d.dt
""")


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily, 7-day and 30-day active users and DAU/MAU stickiness."""
    return dm.rolling_active_users(dm.user_day_activity(detail(spark, data_dir)))


USER_LIFETIME_SUMMARY_SQL = with_valid("""
SELECT user_id, min(dt) AS first_dt, max(dt) AS last_dt, count(DISTINCT dt) AS active_days,
       count(*) FILTER (WHERE behavior_type = 'pv') AS pv_cnt,
       count(*) FILTER (WHERE behavior_type = 'fav') AS fav_cnt,
       count(*) FILTER (WHERE behavior_type = 'cart') AS cart_cnt,
       count(*) FILTER (WHERE behavior_type = 'buy') AS buy_cnt,
       count(DISTINCT item_id) FILTER (WHERE behavior_type = 'pv') AS items_viewed,
       count(DISTINCT item_id) FILTER (WHERE behavior_type = 'buy') AS items_bought
FROM valid GROUP BY user_id
""")


def user_lifetime_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One profile row per user over the whole log."""
    return profiles.user_lifetime_summary(detail(spark, data_dir))


def approx_daily_uv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily page views with a HyperLogLog++ estimate of unique visitors."""
    return profiles.approx_daily_uv(detail(spark, data_dir))


def approx_events_per_user_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50/p90/p99 of events per active user per day."""
    per_user = detail(spark, data_dir).groupBy("dt", "user_id").agg(F.count(F.lit(1)).alias("c"))
    return profiles.events_per_user_quantiles(per_user)


# -- funnel -------------------------------------------------------------------

_FUNNEL_FLAGS = """
WITH flags AS (
    SELECT dt, user_id,
           bool_or(behavior_type = 'pv') AS v,
           bool_or(behavior_type IN ('fav', 'cart')) AS fc,
           bool_or(behavior_type = 'buy') AS b
    FROM valid GROUP BY dt, user_id
),
steps AS (
    SELECT dt,
           count(*) FILTER (WHERE v) AS pv_uv,
           count(*) FILTER (WHERE v AND fc) AS fav_cart_uv,
           count(*) FILTER (WHERE v AND fc AND b) AS buy_uv
    FROM flags GROUP BY dt
)"""

FUNNEL_METRICS_DAILY_SQL = with_valid(_FUNNEL_FLAGS + """
SELECT dt, pv_uv, fav_cart_uv, buy_uv,
       coalesce(fav_cart_uv / nullif(pv_uv, 0), 0.0) AS pv_2_fav_cart_rate,
       coalesce(buy_uv / nullif(fav_cart_uv, 0), 0.0) AS fav_cart_2_buy_rate,
       coalesce(buy_uv / nullif(pv_uv, 0), 0.0) AS overall_rate
FROM steps
""")

DASHBOARD_FUNNEL_PERCENT_SQL = with_valid(_FUNNEL_FLAGS + """
SELECT dt, pv_uv, fav_cart_uv, buy_uv,
       round(coalesce(100.0::DOUBLE * fav_cart_uv / nullif(pv_uv, 0), 0.0), 2) AS pv_2_fav_cart_pct,
       round(coalesce(100.0::DOUBLE * buy_uv / nullif(fav_cart_uv, 0), 0.0), 2) AS fav_cart_2_buy_pct,
       round(coalesce(100.0::DOUBLE * buy_uv / nullif(pv_uv, 0), 0.0), 2) AS overall_pct
FROM steps
""")


def funnel_metrics_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily nested funnel and its step rates; writes the funnel table."""
    out = dm.funnel_metrics(dm.user_day_activity(detail(spark, data_dir)))
    return warehouse(spark, data_dir, "funnel_metrics_daily").publish(out, FUNNEL.name, dm.FUNNEL_COLUMNS)


def dashboard_funnel_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard feed: funnel rates as percentages with two decimals."""
    return profiles.funnel_percent(dm.funnel_metrics(dm.user_day_activity(detail(spark, data_dir))))


CATEGORY_FUNNEL_DAILY_SQL = with_valid("""
WITH flags AS (
    SELECT dt, category_id, user_id,
           bool_or(behavior_type = 'pv') AS v,
           bool_or(behavior_type IN ('fav', 'cart')) AS fc,
           bool_or(behavior_type = 'buy') AS b
    FROM valid WHERE category_id IS NOT NULL GROUP BY dt, category_id, user_id
)
SELECT dt, category_id,
       count(*) FILTER (WHERE v) AS pv_uv,
       count(*) FILTER (WHERE v AND fc) AS fav_cart_uv,
       count(*) FILTER (WHERE v AND fc AND b) AS buy_uv,
       coalesce(count(*) FILTER (WHERE v AND fc AND b) / nullif(count(*) FILTER (WHERE v), 0), 0.0) AS overall_rate
FROM flags GROUP BY dt, category_id
""")


def category_funnel_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nested funnel per category and day."""
    return profiles.category_funnel_daily(detail(spark, data_dir))


# -- retention ----------------------------------------------------------------

RETENTION_METRICS_DAILY_SQL = with_valid("""
WITH act AS (SELECT DISTINCT dt, user_id FROM valid)
SELECT a.dt, count(*) AS active_uv,
       coalesce(count(r1.user_id) / nullif(count(*), 0), 0.0) AS retention_1d,
       coalesce(count(r3.user_id) / nullif(count(*), 0), 0.0) AS retention_3d,
       coalesce(count(r7.user_id) / nullif(count(*), 0), 0.0) AS retention_7d
FROM act a
LEFT JOIN act r1 ON r1.user_id = a.user_id AND r1.dt = strftime(CAST(a.dt AS DATE) + 1, '%Y-%m-%d')
LEFT JOIN act r3 ON r3.user_id = a.user_id AND r3.dt = strftime(CAST(a.dt AS DATE) + 3, '%Y-%m-%d')
LEFT JOIN act r7 ON r7.user_id = a.user_id AND r7.dt = strftime(CAST(a.dt AS DATE) + 7, '%Y-%m-%d')
GROUP BY a.dt
""")


def retention_metrics_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each day's users active again 1, 3 and 7 days later; writes the retention table."""
    out = dm.retention_metrics(dm.user_day_activity(detail(spark, data_dir)))
    return warehouse(spark, data_dir, "retention_metrics_daily").publish(out, RETENTION.name, dm.RETENTION_COLUMNS)


RESTATED_DAY = "2026-09-20"

RETENTION_RESTATEMENT_SQL = with_valid(f"""
WITH act AS (SELECT DISTINCT dt, user_id FROM valid
             WHERE dt BETWEEN '{RESTATED_DAY}' AND '{shift_day(RESTATED_DAY, 7)}')
SELECT a.dt, count(*) AS active_uv,
       coalesce(count(r1.user_id) / nullif(count(*), 0), 0.0) AS retention_1d,
       coalesce(count(r3.user_id) / nullif(count(*), 0), 0.0) AS retention_3d,
       coalesce(count(r7.user_id) / nullif(count(*), 0), 0.0) AS retention_7d
FROM act a
LEFT JOIN act r1 ON r1.user_id = a.user_id AND r1.dt = strftime(CAST(a.dt AS DATE) + 1, '%Y-%m-%d')
LEFT JOIN act r3 ON r3.user_id = a.user_id AND r3.dt = strftime(CAST(a.dt AS DATE) + 3, '%Y-%m-%d')
LEFT JOIN act r7 ON r7.user_id = a.user_id AND r7.dt = strftime(CAST(a.dt AS DATE) + 7, '%Y-%m-%d')
WHERE a.dt = '{RESTATED_DAY}'
GROUP BY a.dt
""")


def restate_retention(spark: SparkSession, data_dir: str, dt: str) -> DataFrame:
    """Retention of base day ``dt`` from days ``dt`` to ``dt + 7`` only; overwrites its partition."""
    days = detail(spark, data_dir, dt, shift_day(dt, 7))
    out = dm.retention_metrics(dm.user_day_activity(days)).where(F.col("dt") == F.lit(dt))
    wh = warehouse(spark, data_dir, "restate_retention")
    wh.overwrite_partition(out, RETENTION.name, dt)
    return wh.result(wh.read(RETENTION.name, dt, dt).select(*dm.RETENTION_COLUMNS))


def retention_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven days late: restate the retention partition of the base day."""
    return restate_retention(spark, data_dir, RESTATED_DAY)


DASHBOARD_RETENTION_CURVE_SQL = with_valid("""
WITH act AS (SELECT DISTINCT dt, user_id FROM valid),
offs AS (SELECT unnest([1, 3, 7]) AS offset_days)
SELECT a.dt, CAST(o.offset_days AS INTEGER) AS offset_days, count(*) AS active_uv,
       count(r.user_id) AS retained_uv,
       coalesce(count(r.user_id) / nullif(count(*), 0), 0.0) AS retention
FROM act a CROSS JOIN offs o
LEFT JOIN act r ON r.user_id = a.user_id
               AND r.dt = strftime(CAST(a.dt AS DATE) + o.offset_days, '%Y-%m-%d')
GROUP BY a.dt, o.offset_days
""")


def dashboard_retention_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard feed: retention per base day and offset, in long form."""
    return dm.retention_curve(dm.user_day_activity(detail(spark, data_dir)))


NEW_USER_COHORT_RETENTION_SQL = with_valid("""
WITH act AS (SELECT DISTINCT dt, user_id FROM valid),
firsts AS (SELECT user_id, min(dt) AS cohort_dt FROM act GROUP BY user_id),
offs AS (SELECT unnest([1, 3, 7]) AS offset_days)
SELECT f.cohort_dt, CAST(o.offset_days AS INTEGER) AS offset_days, count(*) AS cohort_users,
       count(a.user_id) AS retained_users,
       coalesce(count(a.user_id) / nullif(count(*), 0), 0.0) AS retention
FROM firsts f CROSS JOIN offs o
LEFT JOIN act a ON a.user_id = f.user_id
               AND a.dt = strftime(CAST(f.cohort_dt AS DATE) + o.offset_days, '%Y-%m-%d')
GROUP BY f.cohort_dt, o.offset_days
""")


def new_user_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retention of new-user cohorts grouped by first active day."""
    return dm.new_user_cohort_retention(dm.user_day_activity(detail(spark, data_dir)))


# -- repurchase ---------------------------------------------------------------

REPURCHASE_METRICS_ROLLING_SQL = with_valid("""
WITH act AS (SELECT DISTINCT dt, user_id FROM valid),
buys AS (SELECT dt, user_id, count(*) AS n FROM valid WHERE behavior_type = 'buy' GROUP BY dt, user_id),
win AS (
    SELECT a.dt, a.user_id, coalesce(sum(b.n), 0) AS s
    FROM act a
    LEFT JOIN buys b ON b.user_id = a.user_id
                    AND CAST(b.dt AS DATE) BETWEEN CAST(a.dt AS DATE) - 29 AND CAST(a.dt AS DATE)
    GROUP BY a.dt, a.user_id
)
SELECT dt,
       count(*) FILTER (WHERE s >= 1) AS buy_user_uv,
       count(*) FILTER (WHERE s >= 2) AS repurchase_user_uv,
       coalesce(count(*) FILTER (WHERE s >= 2) / nullif(count(*) FILTER (WHERE s >= 1), 0), 0.0) AS repurchase_rate
FROM win GROUP BY dt
""")


def repurchase_metrics_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling 30-day repurchase among each day's active users; writes the repurchase table."""
    out = dm.repurchase_metrics(dm.user_day_activity(detail(spark, data_dir)))
    return warehouse(spark, data_dir, "repurchase_metrics_rolling").publish(out, REPURCHASE.name, dm.REPURCHASE_COLUMNS)


REPURCHASE_ALL_BUYERS_SQL = with_valid("""
WITH days AS (SELECT DISTINCT dt FROM valid),
buys AS (SELECT dt, user_id, count(*) AS n FROM valid WHERE behavior_type = 'buy' GROUP BY dt, user_id),
win AS (
    SELECT d.dt, b.user_id, sum(b.n) AS s
    FROM days d
    JOIN buys b ON CAST(b.dt AS DATE) BETWEEN CAST(d.dt AS DATE) - 29 AND CAST(d.dt AS DATE)
    GROUP BY d.dt, b.user_id
)
SELECT d.dt,
       count(w.user_id) FILTER (WHERE w.s >= 1) AS buy_user_uv,
       count(w.user_id) FILTER (WHERE w.s >= 2) AS repurchase_user_uv,
       coalesce(count(w.user_id) FILTER (WHERE w.s >= 2)
                / nullif(count(w.user_id) FILTER (WHERE w.s >= 1), 0), 0.0) AS repurchase_rate
FROM days d LEFT JOIN win w ON w.dt = d.dt
GROUP BY d.dt
""")


def repurchase_all_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling 30-day repurchase over every buyer of the window."""
    return dm.repurchase_all_buyers(detail(spark, data_dir))
