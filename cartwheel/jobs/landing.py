"""Jobs over the delivered landing lines of the behaviour CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions import day_string, event_day, is_valid_event
from cartwheel.jobs.common import LANDING_LINES, warehouse
from cartwheel.operators import daily_metrics as dm
from cartwheel.operators.restatements import traffic_revisions
from cartwheel.plans import incremental
from cartwheel.schemas import TRAFFIC
from cartwheel.sources import landing
from cartwheel.sources.raw_log import table_path

INCREMENTAL_BATCHES = 2

# The landing parse in DuckDB, for restating the landing jobs.
PARSE_SQL = r"""
WITH dist AS (
    SELECT file_name, line_no, min(line) AS line, min(arrived_at) AS arrived_at
    FROM landing_lines GROUP BY file_name, line_no
),
body AS (
    SELECT *, regexp_replace(regexp_replace(line, '^' || chr(65279), ''), chr(13) || '$', '') AS b FROM dist
),
split AS (
    SELECT *, string_split(b, ',') AS parts,
           regexp_full_match(b, ' *') OR b = 'user_id,item_id,category_id,behavior_type,timestamp' AS skip
    FROM body
),
fields AS (
    SELECT *, list_transform(parts, lambda p: CASE WHEN length(trim(p, ' ')) >= 2 AND starts_with(trim(p, ' '), '"')
                                                  AND ends_with(trim(p, ' '), '"')
                                             THEN trim(p, ' ')[2:-2] ELSE trim(p, ' ') END) AS f
    FROM split
),
nulled AS (
    SELECT *, list_transform(f, lambda x: nullif(x, '')) AS g FROM fields
),
checked AS (
    SELECT *,
           len(parts) <> 5 AS wrong_count,
           len(parts) = 5 AND (
               (g[1] IS NOT NULL AND (NOT regexp_full_match(g[1], '-?[0-9]+') OR try_cast(g[1] AS BIGINT) IS NULL)) OR
               (g[2] IS NOT NULL AND (NOT regexp_full_match(g[2], '-?[0-9]+') OR try_cast(g[2] AS BIGINT) IS NULL)) OR
               (g[3] IS NOT NULL AND (NOT regexp_full_match(g[3], '-?[0-9]+') OR try_cast(g[3] AS BIGINT) IS NULL)) OR
               (g[5] IS NOT NULL AND (NOT regexp_full_match(g[5], '-?[0-9]+') OR try_cast(g[5] AS BIGINT) IS NULL))
           ) AS bad_number
    FROM nulled
),
parsed AS (
    SELECT file_name, line_no, line, arrived_at,
           CASE WHEN skip THEN 'skipped' WHEN wrong_count OR bad_number THEN 'rejected' ELSE 'accepted' END AS status,
           CASE WHEN skip THEN NULL WHEN wrong_count THEN 'field_count' WHEN bad_number THEN 'bad_number' END AS reason,
           TRY_CAST(g[1] AS BIGINT) AS user_id, TRY_CAST(g[2] AS BIGINT) AS item_id, TRY_CAST(g[3] AS BIGINT) AS category_id,
           g[4] AS behavior_type, TRY_CAST(g[5] AS BIGINT) AS "timestamp"
    FROM checked WHERE NOT (wrong_count OR bad_number) OR skip
    UNION ALL
    SELECT file_name, line_no, line, arrived_at, 'rejected',
           CASE WHEN wrong_count THEN 'field_count' ELSE 'bad_number' END,
           NULL, NULL, NULL, NULL, NULL
    FROM checked WHERE (wrong_count OR bad_number) AND NOT skip
),
valid AS (
    SELECT *, strftime(DATE '1970-01-01' + CAST("timestamp" // 86400 AS INTEGER), '%Y-%m-%d') AS dt,
           CAST(("timestamp" % 86400) // 3600 AS INTEGER) AS event_hour
    FROM parsed
    WHERE status = 'accepted' AND user_id IS NOT NULL AND item_id > 0
      AND behavior_type IN ('pv', 'fav', 'cart', 'buy') AND "timestamp" > 0
)"""

INGEST_LANDING_CSV_SQL = PARSE_SQL + """
SELECT file_name, line_no, user_id, item_id, category_id, behavior_type, "timestamp"
FROM parsed WHERE status = 'accepted'
"""

LANDING_REJECTS_SQL = PARSE_SQL + """
SELECT file_name, line_no, line, reason FROM parsed WHERE status = 'rejected'
"""

LANDING_FILE_AUDIT_SQL = PARSE_SQL + """,
deliveries AS (
    SELECT file_name, count(DISTINCT arrived_at) AS deliveries, min(arrived_at) AS first_arrived_at,
           max(arrived_at) AS last_arrived_at
    FROM landing_lines GROUP BY file_name
),
outcomes AS (
    SELECT file_name, count(*) AS lines,
           count(*) FILTER (WHERE status = 'accepted') AS accepted,
           count(*) FILTER (WHERE status = 'skipped') AS skipped,
           count(*) FILTER (WHERE status = 'rejected') AS rejected
    FROM parsed GROUP BY file_name
)
SELECT d.file_name, d.deliveries, d.first_arrived_at, d.last_arrived_at, o.lines, o.accepted, o.skipped, o.rejected
FROM deliveries d JOIN outcomes o ON o.file_name = d.file_name
"""

LATE_ARRIVAL_REPORT_SQL = PARSE_SQL + """
SELECT strftime(CAST(timezone('UTC', arrived_at) AS DATE), '%Y-%m-%d') AS arrival_date, dt,
       CAST(CAST(timezone('UTC', arrived_at) AS DATE) - CAST(dt AS DATE) AS INTEGER) AS lag_days,
       count(*) AS lines
FROM valid GROUP BY 1, 2, 3
"""

_DETAIL_LINES_SQL = PARSE_SQL + """
SELECT file_name, line_no, user_id, item_id, category_id, behavior_type, dt AS event_date, event_hour, dt
FROM valid
"""
LANDING_TO_DETAIL_INCREMENTAL_SQL = _DETAIL_LINES_SQL
STREAM_LANDING_INGEST_SQL = _DETAIL_LINES_SQL

TRAFFIC_RESTATEMENTS_SQL = PARSE_SQL + """,
arrived AS (SELECT *, strftime(CAST(timezone('UTC', arrived_at) AS DATE), '%Y-%m-%d') AS arrival_date FROM valid),
revisions AS (
    SELECT d.dt, d.arrival_date, row_number() OVER (PARTITION BY d.dt ORDER BY d.arrival_date) AS revision,
           count(*) FILTER (WHERE v.behavior_type = 'pv') AS pv, count(DISTINCT v.user_id) AS uv
    FROM (SELECT DISTINCT dt, arrival_date FROM arrived) d
    JOIN arrived v ON v.dt = d.dt AND v.arrival_date <= d.arrival_date
    GROUP BY d.dt, d.arrival_date
)
SELECT dt, arrival_date, revision, pv, lag(pv) OVER w AS prev_pv, uv, lag(uv) OVER w AS prev_uv
FROM revisions WINDOW w AS (PARTITION BY dt ORDER BY arrival_date)
"""


def landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.read_landing_lines(spark, table_path(data_dir, LANDING_LINES))


def ingest_landing_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse delivered lines into the typed raw log table, quarantining rejected lines.

    Lines are told apart by file and number, so a rerun or a redelivered file adds none twice.
    """
    wh = warehouse(spark, data_dir, "ingest_landing_csv")
    incremental.run_incremental(wh, landing_lines(spark, data_dir))
    return wh.result(incremental.raw_lines(wh))


def landing_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered lines that cannot be parsed, with the reason, as the load put them in quarantine."""
    wh = warehouse(spark, data_dir, "landing_rejects")
    incremental.run_incremental(wh, landing_lines(spark, data_dir))
    return wh.result(incremental.quarantined_lines(wh))


def landing_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: deliveries, arrival times and accepted/skipped/rejected line counts."""
    return landing.file_audit(landing_lines(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted valid lines counted by arrival day and event day."""
    return landing.late_arrivals(landing_lines(spark, data_dir))


def landing_to_detail_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load landing deliveries into the detail table in arrival-ordered batches, once per line."""
    wh = warehouse(spark, data_dir, "landing_to_detail_incremental")
    incremental.run_incremental(wh, landing_lines(spark, data_dir), INCREMENTAL_BATCHES)
    return wh.result(incremental.loaded_detail(wh))


def traffic_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every revision of a day's traffic as late lines arrived; the days' traffic rows are published as of the last one."""
    wh = warehouse(spark, data_dir, "traffic_restatements")
    wh.checkpoint_dir()
    parsed = landing.parsed_landing(landing_lines(spark, data_dir))
    valid = parsed.where((F.col("status") == landing.ACCEPTED) & is_valid_event())
    events = valid.select(
        day_string(event_day(F.col("timestamp"))).alias("dt"),
        landing.utc_day(F.col("arrived_at")).alias("arrival_date"),
        "user_id",
        "behavior_type",
    ).checkpoint()
    wh.overwrite_dynamic(dm.traffic_metrics(dm.user_day_activity(events)), TRAFFIC.name)
    return traffic_revisions(events)
