"""Incremental load of landing deliveries into the raw log and the line-keyed detail table.

Each batch takes the deliveries (file_name, arrived_at) that no earlier batch
has recorded, in arrival order. Accepted lines go to the raw log table, the
valid ones among them to the detail table, and rejected ones to the
quarantine. Every batch writes folders of its own, named by its number, and
records its deliveries last. A run that stops before that leaves the number
free: the next run takes the same deliveries, with what has come since,
under the same number and replaces the unfinished folders. So no line is lost
or repeated, and no file that another batch wrote is touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.plans.concurrency import run_concurrently
from cartwheel.schemas import RAW
from cartwheel.sources import landing
from cartwheel.sources.warehouse import Warehouse

DETAIL_LINES = "dwd_user_behavior_detail_lines"
QUARANTINE = "quarantine_landing_rejects"
PROCESSED = "meta_processed_deliveries"

LINE_KEY = ["file_name", "line_no"]
# Tables of landing lines are partitioned by batch and delivery day, the detail by batch and event day.
RAW_LINES_SCHEMA = (
    "file_name string, line_no bigint, user_id bigint, item_id bigint, category_id bigint, "
    "behavior_type string, timestamp bigint, batch bigint, landing_day string"
)
DETAIL_LINES_SCHEMA = (
    "file_name string, line_no bigint, user_id bigint, item_id bigint, category_id bigint, "
    "behavior_type string, event_date string, event_hour int, batch bigint, dt string"
)
QUARANTINE_SCHEMA = "file_name string, line_no bigint, line string, reason string, batch bigint, landing_day string"
PROCESSED_SCHEMA = "file_name string, arrived_at timestamp, batch bigint"


def write_batch(wh: Warehouse, table: str, batch: int, rows: DataFrame, *partitions: str) -> None:
    """Write the rows of one batch, replacing what an unfinished try of it has left."""
    rows.write.mode("overwrite").partitionBy(*partitions).parquet(f"{wh.path(table)}/batch={batch}")


def _new_lines(wh: Warehouse, table: str, schema: str, batch: int, lines: DataFrame, days: list[str]) -> DataFrame:
    """The ``lines`` that no earlier batch has written; ``days`` are those of the files delivered before."""
    if not days:
        return lines
    written = wh.read_if_there(table, schema).where((F.col("batch") < batch) & F.col("landing_day").isin(days))
    return lines.join(written.select(*LINE_KEY), LINE_KEY, "left_anti")


def process_batch(wh: Warehouse, lines: DataFrame, until=None) -> int:
    """Load pending deliveries that arrived up to ``until`` (all when None); return how many."""
    done = wh.read_if_there(PROCESSED, PROCESSED_SCHEMA)
    batch = (done.agg(F.max("batch")).first()[0] or 0) + 1
    delivery = ["file_name", "arrived_at"]
    pending = lines.select(*delivery).distinct().join(done.select(*delivery), delivery, "left_anti")
    if until is not None:
        pending = pending.where(F.col("arrived_at") <= F.lit(until))
    wh.checkpoint_dir()
    pending = pending.checkpoint()
    count = pending.count()
    if count == 0:
        return 0
    day = landing.landing_day(F.col("file_name"))
    again = pending.join(done.select("file_name"), "file_name", "left_semi")
    days = [r[0] for r in again.select(day).distinct().collect()]

    parsed = landing.parsed_landing(lines.join(pending, delivery, "left_semi")).withColumn("landing_day", day).checkpoint()
    accepted = parsed.where(F.col("status") == landing.ACCEPTED).select(*landing.PARSED_COLUMNS, "landing_day")
    rejected = parsed.where(F.col("status") == landing.REJECTED).select(*landing.REJECT_COLUMNS, "landing_day")
    fresh = _new_lines(wh, RAW.name, RAW_LINES_SCHEMA, batch, accepted, days)
    refused = _new_lines(wh, QUARANTINE, QUARANTINE_SCHEMA, batch, rejected, days)
    run_concurrently(
        [
            lambda: write_batch(wh, RAW.name, batch, fresh, "landing_day"),
            lambda: write_batch(wh, DETAIL_LINES, batch, landing.detail_rows(fresh), "dt"),
            lambda: write_batch(wh, QUARANTINE, batch, refused, "landing_day"),
        ]
    )
    write_batch(wh, PROCESSED, batch, pending)
    return count


def arrival_cutoffs(lines: DataFrame, batches: int) -> list:
    """``batches`` arrival-time cut-offs splitting the delivery span evenly (the last is the latest arrival)."""
    lo, hi = lines.agg(F.min("arrived_at"), F.max("arrived_at")).first()
    if lo is None:
        return []
    step = (hi - lo) / batches
    return [lo + step * (i + 1) for i in range(batches - 1)] + [hi]


def run_incremental(wh: Warehouse, lines: DataFrame, batches: int = 1) -> None:
    """Load all pending deliveries in ``batches`` arrival-ordered batches."""
    for cutoff in arrival_cutoffs(lines, batches):
        process_batch(wh, lines, cutoff)


def _recorded(wh: Warehouse, table: str, schema: str) -> DataFrame:
    """Rows of finished batches; those of one that stopped half way are left out until it is done again."""
    last = wh.read_if_there(PROCESSED, PROCESSED_SCHEMA).agg(F.max("batch")).first()[0] or 0
    return wh.read_if_there(table, schema).where(F.col("batch") <= last)


def raw_lines(wh: Warehouse) -> DataFrame:
    """The accepted lines loaded so far, as typed raw rows with their file and line number."""
    return _recorded(wh, RAW.name, RAW_LINES_SCHEMA).select(*landing.PARSED_COLUMNS)


def loaded_detail(wh: Warehouse) -> DataFrame:
    return _recorded(wh, DETAIL_LINES, DETAIL_LINES_SCHEMA).select(*landing.DETAIL_LINE_COLUMNS)


def quarantined_lines(wh: Warehouse) -> DataFrame:
    return _recorded(wh, QUARANTINE, QUARANTINE_SCHEMA).select(*landing.REJECT_COLUMNS)
