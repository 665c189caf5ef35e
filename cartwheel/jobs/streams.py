"""Streaming jobs: the behaviour log and the landing lines read as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.jobs.common import BEHAVIOR_LOG, LANDING_LINES, warehouse, with_valid
from cartwheel.jobs.landing import STREAM_LANDING_INGEST_SQL
from cartwheel.sources.raw_log import table_path
from cartwheel.streaming import queries

STREAM_TRAFFIC_BY_DAY_SQL = with_valid("""
SELECT dt, count(*) FILTER (WHERE behavior_type = 'pv') AS pv, count(DISTINCT user_id) AS uv,
       count(*) FILTER (WHERE behavior_type = 'buy') AS buy_cnt
FROM valid GROUP BY dt
""")

STREAM_HOURLY_BEHAVIOR_COUNTS_SQL = with_valid("""
SELECT make_timestamptz(1970, 1, 1, 0, 0, 0, 'UTC') + to_seconds(("timestamp" // 3600) * 3600) AS window_start,
       behavior_type, count(*) AS events, count(DISTINCT user_id) AS users
FROM valid GROUP BY 1, 2
""")

STREAM_USER_BUY_STATE_SQL = with_valid("""
SELECT user_id, count(*) AS buy_cnt, min(dt) AS first_buy_dt, max(dt) AS last_buy_dt
FROM valid WHERE behavior_type = 'buy' GROUP BY user_id
""")

__all__ = ["STREAM_LANDING_INGEST_SQL"]


def stream_traffic_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily PV, UV and purchases from the behaviour log read as a stream."""
    wh = warehouse(spark, data_dir, "stream_traffic_by_day")
    return wh.result(queries.traffic_by_day(spark, wh, table_path(data_dir, BEHAVIOR_LOG)))


def stream_hourly_behavior_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tumbling one-hour windows of events and distinct users per behaviour, from the log stream."""
    wh = warehouse(spark, data_dir, "stream_hourly_behavior_counts")
    return wh.result(queries.hourly_behavior_counts(spark, wh, table_path(data_dir, BEHAVIOR_LOG)))


def stream_user_buy_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each buyer's purchase count and first and last purchase day, kept up to date from the stream."""
    wh = warehouse(spark, data_dir, "stream_user_buy_state")
    return wh.result(queries.user_buy_state(spark, wh, table_path(data_dir, BEHAVIOR_LOG)))


def stream_landing_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuous ingest of landing lines into line-keyed detail rows with restartable progress."""
    wh = warehouse(spark, data_dir, "stream_landing_ingest")
    return wh.result(queries.landing_ingest(spark, wh, table_path(data_dir, LANDING_LINES)))
