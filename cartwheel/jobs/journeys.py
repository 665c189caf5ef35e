"""Jobs over single events: visits, purchase paths and abandoned carts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.jobs.common import raw_log, with_valid
from cartwheel.operators import item_journeys, visits
from cartwheel.operators.clean import filter_valid_events, restrict_to_days

CARTS_AS_OF = "2026-10-09"

SESSION_METRICS_DAILY_SQL = with_valid("""
WITH gaps AS (
    SELECT *, "timestamp" - lag("timestamp") OVER (PARTITION BY user_id ORDER BY "timestamp") AS pause FROM valid
),
numbered AS (
    SELECT *, count(*) FILTER (WHERE pause IS NULL OR pause > 1800)
                  OVER (PARTITION BY user_id ORDER BY "timestamp" RANGE UNBOUNDED PRECEDING) AS session
    FROM gaps
),
sessions AS (
    SELECT min(dt) AS dt, count(*) AS n, count(*) FILTER (WHERE behavior_type = 'pv') AS views,
           count(*) FILTER (WHERE behavior_type = 'buy') AS buys, max("timestamp") - min("timestamp") AS seconds
    FROM numbered GROUP BY user_id, session
)
SELECT dt, count(*) AS sessions,
       coalesce(count(*) FILTER (WHERE n = 1 AND views = 1) / nullif(count(*) FILTER (WHERE views > 0), 0), 0.0) AS bounce_rate,
       sum(views) / count(*) AS avg_views, avg(seconds) AS avg_seconds,
       count(*) FILTER (WHERE buys > 0) / count(*) AS buy_rate
FROM sessions GROUP BY dt
""")

PURCHASE_PATHS_DAILY_SQL = with_valid("""
WITH buys AS (SELECT row_number() OVER () AS id, user_id, item_id, "timestamp" AS t, dt FROM valid WHERE behavior_type = 'buy'),
touched AS (
    SELECT b.id, b.dt, b.t, min(v."timestamp") AS first_at, count(*) FILTER (WHERE v.behavior_type = 'pv') AS views,
           count(*) FILTER (WHERE v.behavior_type IN ('fav', 'cart')) AS kept
    FROM buys b LEFT JOIN valid v ON v.user_id = b.user_id AND v.item_id = b.item_id AND v.behavior_type <> 'buy'
         AND v."timestamp" BETWEEN b.t - 604800 AND b.t
    GROUP BY b.id, b.dt, b.t
)
SELECT dt, CASE WHEN views > 0 AND kept > 0 THEN 'view_fav_cart' WHEN views > 0 THEN 'view'
                WHEN kept > 0 THEN 'fav_cart' ELSE 'direct' END AS path,
       count(*) AS purchases, avg(t - first_at) / 3600 AS avg_hours
FROM touched GROUP BY 1, 2
""")

ABANDONED_CARTS_SQL = with_valid(f"""
WITH known AS (SELECT * FROM valid WHERE dt <= '{CARTS_AS_OF}'),
carts AS (
    SELECT user_id, item_id, max("timestamp") AS t, max(dt) AS dt FROM known WHERE behavior_type = 'cart' GROUP BY ALL
)
SELECT c.user_id, c.item_id, c.dt AS last_cart_dt, DATE '{CARTS_AS_OF}' - CAST(c.dt AS DATE) AS days_in_cart,
       (SELECT count(*) FROM known v WHERE v.user_id = c.user_id AND v.item_id = c.item_id
        AND v.behavior_type = 'pv' AND v."timestamp" > c.t) AS views_since
FROM carts c
WHERE NOT EXISTS (SELECT 1 FROM known b WHERE b.user_id = c.user_id AND b.item_id = c.item_id
                  AND b.behavior_type = 'buy' AND b."timestamp" >= c.t)
""")


def session_metrics_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits per day, split at pauses of more than 30 minutes."""
    return visits.session_metrics(visits.visits(filter_valid_events(raw_log(spark, data_dir))))


def purchase_paths_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases per day by what the buyer did with the item in the week before."""
    return item_journeys.purchase_paths(item_journeys.pair_seconds(filter_valid_events(raw_log(spark, data_dir))))


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every item left in a cart as of the recall day."""
    known = filter_valid_events(restrict_to_days(raw_log(spark, data_dir), None, CARTS_AS_OF))
    return item_journeys.abandoned_carts(item_journeys.pair_seconds(known), CARTS_AS_OF)
