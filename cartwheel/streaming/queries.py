"""Structured Streaming jobs over the behaviour log and the landing lines.

Every query checkpoints its offsets and state under the warehouse, runs with
the ``availableNow`` trigger (process what has arrived, then stop; a later
run continues from the checkpoint), and never drops a row for lateness:
aggregates keep their state without a watermark and write the rows that
changed, one folder per micro-batch. Exact distinct counts, which a single
streaming aggregate cannot produce, come from keeping the state at the
(group, user) grain and counting the newest rows of the written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions import BUY, PV, count_where, is_valid_event
from cartwheel.operators.clean import clean_events
from cartwheel.schemas import RAW_SCHEMA
from cartwheel.sources import landing
from cartwheel.sources.warehouse import Warehouse
from cartwheel.streaming.sinks import newest_rows, write_changes

USER_DAY_TABLE = "stream_user_day_counts"
USER_DAY_SCHEMA = "dt string, user_id bigint, pv bigint, buy bigint"
HOURLY_TABLE = "stream_hour_behavior_user_counts"
HOURLY_SCHEMA = "window_start timestamp, behavior_type string, user_id bigint, events bigint"
BUY_STATE_TABLE = "stream_user_buy_state"
BUY_STATE_SCHEMA = "user_id bigint, buy_cnt bigint, first_buy_dt string, last_buy_dt string"
STREAM_DETAIL_TABLE = "stream_detail_lines"
STREAM_REJECTS_TABLE = "stream_quarantine_rejects"
REDELIVERY_HORIZON = "3 days"


def read_stream_files(spark: SparkSession, path: str, schema) -> DataFrame:
    """A file stream over ``path``; a single file is read through a one-name glob."""
    parent, _, leaf = path.rstrip("/").rpartition("/")
    glob = f"{parent}/{{{leaf}}}" if leaf.endswith(".parquet") else path
    return spark.readStream.schema(schema).parquet(glob)


def _checkpoint(wh: Warehouse, name: str) -> str:
    return f"{wh.root}/_streams/{name}"


def _start(writer, wh: Warehouse, name: str):
    return writer.option("checkpointLocation", _checkpoint(wh, name)).trigger(availableNow=True).start()


def _run(writer, wh: Warehouse, name: str) -> None:
    _start(writer, wh, name).awaitTermination()


def traffic_by_day(spark: SparkSession, wh: Warehouse, log_path: str) -> DataFrame:
    """Daily PV, UV and purchases, continuously updated from the log stream."""
    detail = clean_events(read_stream_files(spark, log_path, RAW_SCHEMA))
    per_user = detail.groupBy("dt", "user_id").agg(
        count_where(F.col("behavior_type") == PV).alias("pv"),
        count_where(F.col("behavior_type") == BUY).alias("buy"),
    )
    sink = write_changes(wh, USER_DAY_TABLE)
    _run(per_user.writeStream.outputMode("update").foreachBatch(sink), wh, "traffic_by_day")
    table = newest_rows(wh, USER_DAY_TABLE, USER_DAY_SCHEMA, ["dt", "user_id"])
    return table.groupBy("dt").agg(
        F.sum("pv").cast("long").alias("pv"), F.count(F.lit(1)).cast("long").alias("uv"), F.sum("buy").cast("long").alias("buy_cnt")
    )


def hourly_behavior_counts(spark: SparkSession, wh: Warehouse, log_path: str) -> DataFrame:
    """Tumbling one-hour event-time windows of events and distinct users per behaviour."""
    rows = read_stream_files(spark, log_path, RAW_SCHEMA).where(is_valid_event())
    hour = F.window(F.timestamp_seconds("timestamp"), "1 hour").start
    per_user = rows.groupBy(hour.alias("window_start"), "behavior_type", "user_id").agg(
        F.count(F.lit(1)).cast("long").alias("events")
    )
    sink = write_changes(wh, HOURLY_TABLE)
    _run(per_user.writeStream.outputMode("update").foreachBatch(sink), wh, "hourly_behavior_counts")
    table = newest_rows(wh, HOURLY_TABLE, HOURLY_SCHEMA, ["window_start", "behavior_type", "user_id"])
    return table.groupBy("window_start", "behavior_type").agg(
        F.sum("events").cast("long").alias("events"), F.count(F.lit(1)).cast("long").alias("users")
    )


def user_buy_state(spark: SparkSession, wh: Warehouse, log_path: str) -> DataFrame:
    """Per buyer: purchase count and first and last purchase day, kept up to date."""
    detail = clean_events(read_stream_files(spark, log_path, RAW_SCHEMA))
    per_user = (
        detail.where(F.col("behavior_type") == BUY)
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).cast("long").alias("buy_cnt"), F.min("dt").alias("first_buy_dt"), F.max("dt").alias("last_buy_dt"))
    )
    sink = write_changes(wh, BUY_STATE_TABLE)
    _run(per_user.writeStream.outputMode("update").foreachBatch(sink), wh, "user_buy_state")
    return newest_rows(wh, BUY_STATE_TABLE, BUY_STATE_SCHEMA, ["user_id"])


def landing_ingest(spark: SparkSession, wh: Warehouse, landing_path: str) -> DataFrame:
    """Continuous ingest of landing lines into line-keyed detail rows and a quarantine.

    Redelivered lines (same file_name and line_no, at most three days after
    the first delivery) are dropped by event-time deduplication on the
    arrival time; the file sinks commit each micro-batch exactly once.
    """
    lines = read_stream_files(spark, landing_path, landing.LANDING_SCHEMA)
    first = lines.withWatermark("arrived_at", REDELIVERY_HORIZON).dropDuplicatesWithinWatermark(["file_name", "line_no"])
    parsed = landing.parse_lines(first)
    detail = landing.detail_lines(parsed)
    rejects = landing.rejected_lines(parsed)
    detail_sink = detail.writeStream.format("parquet").partitionBy("dt").option("path", wh.path(STREAM_DETAIL_TABLE))
    reject_sink = rejects.writeStream.format("parquet").option("path", wh.path(STREAM_REJECTS_TABLE))
    # Two queries over the same source, each with its own checkpoint, run side by side.
    running = [
        _start(detail_sink.outputMode("append"), wh, "landing_detail"),
        _start(reject_sink.outputMode("append"), wh, "landing_rejects"),
    ]
    for query in running:
        query.awaitTermination()
    schema = (
        "file_name string, line_no bigint, user_id bigint, item_id bigint, category_id bigint, "
        "behavior_type string, event_date string, event_hour int, dt string"
    )
    return spark.read.schema(schema).parquet(wh.path(STREAM_DETAIL_TABLE)).select(*landing.DETAIL_LINE_COLUMNS)
