"""Recency/frequency segmentation jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.jobs.common import detail, warehouse, with_valid
from cartwheel.operators import rfm
from cartwheel.plans.buyer_days import merge_days, states_by_merge
from cartwheel.plans.state_merge import merge_buyer_state, segment_state
from cartwheel.schemas import RFM, RFM_COUNTS

SNAPSHOT_DAY = "2026-10-09"
TRANSITION_FROM = "2026-09-09"
TRANSITION_TO = "2026-10-09"

def _label_sql(r: str = "r_value", f: str = "f_value") -> str:
    return (
        f"CASE WHEN {r} <= 30 AND {f} >= 5 THEN '重要价值客户' WHEN {r} <= 30 THEN '重要发展客户' "
        f"WHEN {f} >= 5 THEN '重要保持客户' ELSE '一般客户' END"
    )


_LABEL_SQL = _label_sql()

_HISTORY_GRID = """
WITH days AS (SELECT DISTINCT dt FROM valid),
buys AS (SELECT user_id, dt FROM valid WHERE behavior_type = 'buy'),
grid AS (
    SELECT d.dt, b.user_id,
           CAST(CAST(d.dt AS DATE) - CAST(max(b.dt) AS DATE) AS BIGINT) AS r_value,
           count(*) AS f_value
    FROM days d JOIN buys b ON b.dt <= d.dt
    GROUP BY d.dt, b.user_id
),
history AS (SELECT dt, user_id, r_value, f_value, """ + _LABEL_SQL + """ AS segment_label FROM grid)"""


def _snapshot_sql(day: str) -> str:
    return f"""
WITH per_user AS (
    SELECT user_id, count(*) AS f_value,
           CAST(DATE '{day}' - CAST(max(dt) AS DATE) AS BIGINT) AS r_value
    FROM valid WHERE behavior_type = 'buy' AND dt <= '{day}' GROUP BY user_id
),
snapshot AS (SELECT '{day}' AS dt, user_id, r_value, f_value, {_LABEL_SQL} AS segment_label FROM per_user)"""


RFM_SEGMENT_HISTORY_SQL = with_valid(_HISTORY_GRID + "\nSELECT dt, user_id, r_value, f_value, segment_label FROM history")

RFM_SEGMENT_COUNTS_SQL = with_valid(
    _HISTORY_GRID + "\nSELECT dt, segment_label, count(*) AS user_cnt FROM history GROUP BY dt, segment_label"
)

RFM_SEGMENT_SHARE_SQL = with_valid(_HISTORY_GRID + """
SELECT dt, segment_label, count(*) AS user_cnt,
       count(*) / sum(count(*)) OVER (PARTITION BY dt) AS share
FROM history GROUP BY dt, segment_label
""")

RFM_SEGMENT_SNAPSHOT_SQL = with_valid(
    _snapshot_sql(SNAPSHOT_DAY) + "\nSELECT dt, user_id, r_value, f_value, segment_label FROM snapshot"
)

RFM_PRIORITY_LIST_SQL = with_valid(_snapshot_sql(SNAPSHOT_DAY) + """
SELECT * FROM (
    SELECT row_number() OVER (ORDER BY CASE segment_label WHEN '重要价值客户' THEN 0 WHEN '重要发展客户' THEN 1
                                                        WHEN '重要保持客户' THEN 2 ELSE 3 END, user_id) AS list_position,
           user_id, r_value, f_value, segment_label
    FROM snapshot
) WHERE list_position <= 1000
""")

RFM_SCORE_GRID_SQL = with_valid(_snapshot_sql(SNAPSHOT_DAY) + """
SELECT user_id, r_value, f_value,
       CAST(CASE WHEN r_value <= 7 THEN 3 WHEN r_value <= 30 THEN 2 ELSE 1 END AS INTEGER) AS r_score,
       CAST(CASE WHEN f_value < 2 THEN 1 WHEN f_value < 5 THEN 2 ELSE 3 END AS INTEGER) AS f_score,
       'R' || CAST(CASE WHEN r_value <= 7 THEN 3 WHEN r_value <= 30 THEN 2 ELSE 1 END AS VARCHAR)
           || 'F' || CAST(CASE WHEN f_value < 2 THEN 1 WHEN f_value < 5 THEN 2 ELSE 3 END AS VARCHAR) AS grid_class
FROM snapshot
""")

RFM_SEGMENT_TRANSITIONS_SQL = with_valid(f"""
WITH to_user AS (
    SELECT user_id, count(*) AS f_value, CAST(DATE '{TRANSITION_TO}' - CAST(max(dt) AS DATE) AS BIGINT) AS r_value
    FROM valid WHERE behavior_type = 'buy' AND dt <= '{TRANSITION_TO}' GROUP BY user_id
),
from_user AS (
    SELECT user_id, count(*) AS f_value, CAST(DATE '{TRANSITION_FROM}' - CAST(max(dt) AS DATE) AS BIGINT) AS r_value
    FROM valid WHERE behavior_type = 'buy' AND dt <= '{TRANSITION_FROM}' GROUP BY user_id
),
labelled AS (
    SELECT {_label_sql("f.r_value", "f.f_value")} AS from_segment,
           {_label_sql("t.r_value", "t.f_value")} AS to_segment,
           f.user_id AS from_user
    FROM to_user t LEFT JOIN from_user f ON f.user_id = t.user_id
)
SELECT CASE WHEN from_user IS NULL THEN NULL ELSE from_segment END AS from_segment, to_segment, count(*) AS user_cnt
FROM labelled GROUP BY 1, 2
""")

RFM_STATE_MERGE_SQL = with_valid(f"""
WITH last_day AS (SELECT max(dt) AS d FROM valid),
per_user AS (
    SELECT user_id, max(dt) AS last_buy_dt, count(*) AS f_value
    FROM valid WHERE behavior_type = 'buy' GROUP BY user_id
),
scored AS (
    SELECT p.user_id, p.last_buy_dt, p.f_value,
           CAST(CAST(l.d AS DATE) - CAST(p.last_buy_dt AS DATE) AS BIGINT) AS r_value
    FROM per_user p CROSS JOIN last_day l
)
SELECT user_id, last_buy_dt, f_value, r_value, {_LABEL_SQL} AS segment_label FROM scored
""")


def rfm_segment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every buyer's recency, frequency and segment on every day with activity; writes the RFM table."""
    out = rfm.rfm_history(detail(spark, data_dir))
    return warehouse(spark, data_dir, "rfm_segment_history").publish(out, RFM.name, rfm.RFM_COLUMNS)


def rfm_segment_snapshot_for(spark: SparkSession, data_dir: str, as_of: str) -> DataFrame:
    """Segments as of ``as_of`` from the log up to that day; overwrites the RFM partition of that day."""
    out = rfm.rfm_snapshot(detail(spark, data_dir, end=as_of), as_of)
    wh = warehouse(spark, data_dir, "rfm_segment_snapshot_for")
    wh.overwrite_partition(out, RFM.name, as_of)
    return wh.result(wh.read(RFM.name, as_of, as_of).select(*rfm.RFM_COLUMNS))


def rfm_segment_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segments as of the snapshot day for the daily run."""
    return rfm_segment_snapshot_for(spark, data_dir, SNAPSHOT_DAY)


def rfm_segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers per segment per day, counted from purchase spans; writes the segment report."""
    out = rfm.rfm_segment_counts_from_spans(detail(spark, data_dir))
    return warehouse(spark, data_dir, "rfm_segment_counts").publish(out, RFM_COUNTS.name, ["dt", "segment_label", "user_cnt"])


def rfm_segment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard feed: each segment's share of the day's buyers."""
    return rfm.rfm_segment_share(rfm.rfm_segment_counts_from_spans(detail(spark, data_dir)))


def rfm_priority_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call list: the first 1000 buyers as of the snapshot day, most valuable segment first."""
    return rfm.rfm_priority_list(rfm.rfm_snapshot(detail(spark, data_dir, end=SNAPSHOT_DAY), SNAPSHOT_DAY), 1000)


def rfm_score_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine-class recency/frequency grid as of the snapshot day."""
    return rfm.rfm_score_grid(rfm.rfm_snapshot(detail(spark, data_dir, end=SNAPSHOT_DAY), SNAPSHOT_DAY))


def rfm_segment_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers counted by (segment a month earlier, segment on the last day)."""
    return rfm.rfm_segment_transitions(detail(spark, data_dir, end=TRANSITION_TO), TRANSITION_FROM, TRANSITION_TO)


def rfm_state_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every day's purchases into the customer-state table, then segment as of the last day."""
    wh = warehouse(spark, data_dir, "rfm_state_merge")
    state = merge_buyer_state(wh, detail(spark, data_dir))
    return segment_state(state)


# A day that arrives late, after the others up to LATE_UNTIL, and one that is merged a second time at the end.
LATE_DAY, LATE_UNTIL, REPLAYED_DAY = "2026-09-10", "2026-09-20", "2026-09-15"

RFM_STATE_DAILY_MERGE_SQL = with_valid(f"""
WITH days AS (SELECT DISTINCT dt FROM valid),
queue AS (
    SELECT dt, CASE WHEN dt = '{LATE_DAY}' THEN '{LATE_UNTIL}' ELSE dt END AS due, dt = '{LATE_DAY}' AS late, false AS again FROM days
    UNION ALL SELECT dt, dt, false, true FROM days WHERE dt = '{REPLAYED_DAY}'
),
merges AS (SELECT row_number() OVER (ORDER BY again, due, late) AS merge_no, dt AS merged_dt FROM queue),
states AS (
    SELECT m.merge_no, m.merged_dt, b.user_id, max(b.dt) AS last_buy_dt, count(*) AS f_value
    FROM merges m JOIN valid b ON b.behavior_type = 'buy'
         AND b.dt IN (SELECT e.merged_dt FROM merges e WHERE e.merge_no <= m.merge_no)
    GROUP BY 1, 2, 3
),
aged AS (
    SELECT *, CAST((SELECT max(e.merged_dt) FROM merges e WHERE e.merge_no <= s.merge_no) AS DATE) - CAST(last_buy_dt AS DATE) AS r_value
    FROM states s
)
SELECT merge_no, merged_dt, user_id, last_buy_dt, f_value, r_value, {_LABEL_SQL} AS segment_label FROM aged
""")


def rfm_state_daily_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer state after each day's merge, with one day merged late and one merged twice."""
    wh = warehouse(spark, data_dir, "rfm_state_daily_merge")
    events = detail(spark, data_dir)
    days = sorted(r.dt for r in events.select("dt").distinct().collect())
    due = lambda dt: (LATE_UNTIL, 1) if dt == LATE_DAY else (dt, 0)
    merge_days(wh, events, sorted(days, key=due))
    merge_days(wh, events, [dt for dt in days if dt == REPLAYED_DAY])
    return wh.result(states_by_merge(wh))


REPURCHASE_INTERVAL_DISTRIBUTION_SQL = with_valid("""
WITH days AS (SELECT DISTINCT user_id, CAST(dt AS DATE) AS d FROM valid WHERE behavior_type = 'buy'),
gaps AS (
    SELECT user_id, CAST(lead(d) OVER (PARTITION BY user_id ORDER BY d) - d AS INTEGER) AS gap_days FROM days
)
SELECT gap_days, count(*) AS day_pairs, count(DISTINCT user_id) AS buyers
FROM gaps WHERE gap_days IS NOT NULL GROUP BY gap_days
""")


def repurchase_interval_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days between consecutive purchase days of the same buyer, counted per gap length."""
    return rfm.repurchase_intervals(detail(spark, data_dir))
