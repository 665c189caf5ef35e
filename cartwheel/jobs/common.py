"""Shared pieces of the job entry points.

A job takes a Spark session and the folder of source Parquet tables
(``behavior_log``, ``landing_lines``, ``outlet_revenue``), reads what it
needs, writes the warehouse tables its step owns under the session's
warehouse root (one sub-folder per source folder), and returns its result
as a DataFrame.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from cartwheel.operators.clean import clean_events
from cartwheel.sources.raw_log import read_behavior_log, table_path
from cartwheel.sources.warehouse import WAREHOUSE_CONF, Warehouse

BEHAVIOR_LOG = "behavior_log"
LANDING_LINES = "landing_lines"
OUTLET_REVENUE = "outlet_revenue"


def raw_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_behavior_log(spark, table_path(data_dir, BEHAVIOR_LOG))


def detail(spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Cleaned detail rows straight from the raw log, optionally for days ``start`` to ``end``."""
    return clean_events(raw_log(spark, data_dir), start, end)


def warehouse(spark: SparkSession, data_dir: str, job: str = "") -> Warehouse:
    """The warehouse that ``job`` writes to.

    A session that names a warehouse has one for all jobs, which then build on
    each other's tables. Otherwise every call has a folder of its own, so that
    no call replaces files that another one's result still has to read.
    """
    shared = Warehouse.for_source(spark, data_dir)
    if not job or spark.conf.get(WAREHOUSE_CONF, None):
        return shared
    return Warehouse(spark, f"{shared.root}/{job}/{uuid.uuid4().hex}", shared=False)


# Valid events with their UTC day and hour, for the DuckDB statements that
# restate each query over the same Parquet tables.
VALID_EVENTS_SQL = """
WITH valid AS (
    SELECT user_id, item_id, category_id, behavior_type, "timestamp",
           strftime(DATE '1970-01-01' + CAST("timestamp" // 86400 AS INTEGER), '%Y-%m-%d') AS dt,
           CAST(("timestamp" % 86400) // 3600 AS INTEGER) AS event_hour
    FROM behavior_log
    WHERE user_id IS NOT NULL AND item_id > 0
      AND behavior_type IN ('pv', 'fav', 'cart', 'buy') AND "timestamp" > 0
)"""


def with_valid(body: str) -> str:
    """A DuckDB statement over the ``valid`` events CTE (``body`` may add more CTEs)."""
    body = body.strip()
    if body.upper().startswith("WITH "):
        return VALID_EVENTS_SQL + ",\n" + body[5:]
    return VALID_EVENTS_SQL + "\n" + body
