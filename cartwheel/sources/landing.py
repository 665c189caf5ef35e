"""Parsing delivered landing lines of the headerless behaviour CSV.

Per line: drop one leading byte-order mark and one trailing carriage return;
skip empty (or all-space) lines and the header line; split on commas and
reject lines without exactly five fields; trim spaces around each field and
remove one pair of enclosing double quotes, an empty field being null; the
id and time fields must be an optional ``-`` and ASCII digits within signed
64 bits. The behaviour code is kept as delivered (cleaning checks it later).

A file delivered again repeats the same lines, so a (file_name, line_no)
counts once, with its earliest arrival. All of it is column expressions on
Spark's side; no line goes through Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions import day_string, event_day, event_hour, is_valid_event

LANDING_SCHEMA = "file_name string, line_no bigint, arrived_at timestamp, line string"
# The CSV header some files start with; such a line is skipped.
HEADER_LINE = "user_id,item_id,category_id,behavior_type,timestamp"
FIELDS = ("user_id", "item_id", "category_id", "behavior_type", "timestamp")
NUMERIC_FIELDS = ("user_id", "item_id", "category_id", "timestamp")

ACCEPTED, SKIPPED, REJECTED = "accepted", "skipped", "rejected"
FIELD_COUNT, BAD_NUMBER = "field_count", "bad_number"

PARSED_COLUMNS = ["file_name", "line_no", *FIELDS]
DETAIL_LINE_COLUMNS = [
    "file_name",
    "line_no",
    "user_id",
    "item_id",
    "category_id",
    "behavior_type",
    "event_date",
    "event_hour",
    "dt",
]
REJECT_COLUMNS = ["file_name", "line_no", "line", "reason"]


def read_landing_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LANDING_SCHEMA).parquet(path)


def first_deliveries(lines: DataFrame) -> DataFrame:
    """One row per (file_name, line_no): the line and its first and last arrival."""
    return lines.groupBy("file_name", "line_no").agg(
        F.min("line").alias("line"),
        F.min("arrived_at").alias("arrived_at"),
        F.max("arrived_at").alias("last_arrived_at"),
    )


def _clean_field(raw_field: Column) -> Column:
    trimmed = F.trim(raw_field)
    quoted = (F.length(trimmed) >= 2) & F.startswith(trimmed, F.lit('"')) & F.endswith(trimmed, F.lit('"'))
    unquoted = F.when(quoted, F.substring(trimmed, F.lit(2), F.length(trimmed) - 2)).otherwise(trimmed)
    return F.when(unquoted == F.lit(""), F.lit(None).cast("string")).otherwise(unquoted)


def _not_a_long(field: Column) -> Column:
    return field.isNotNull() & ~(F.regexp_like(field, F.lit(r"\A-?[0-9]+\z")) & field.try_cast("bigint").isNotNull())


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add ``status`` (accepted, skipped, rejected), ``reason`` and the five parsed fields.

    Each step is one projection over an array of fields, so the cleaning
    and number checks appear once in the generated code, not once per field.
    """
    body = F.regexp_replace(F.regexp_replace(F.col("line"), r"\A\x{FEFF}", ""), r"\r\z", "")
    step1 = lines.select(*lines.columns, body.alias("_body"))
    step2 = step1.select(
        "*",
        (F.regexp_like(F.col("_body"), F.lit(r"\A *\z")) | (F.col("_body") == F.lit(HEADER_LINE))).alias("_skip"),
        F.transform(F.split(F.col("_body"), ",", -1), _clean_field).alias("_fields"),
    )
    numeric_positions = [FIELDS.index(n) for n in NUMERIC_FIELDS]
    step3 = step2.select(
        "*",
        (F.size("_fields") != 5).alias("_wrong_count"),
        F.exists(F.array(*[F.get(F.col("_fields"), i) for i in numeric_positions]), _not_a_long).alias("_bad_number"),
    )
    skip, wrong_count, bad_number = F.col("_skip"), F.col("_wrong_count"), F.col("_bad_number")
    status = F.when(skip, F.lit(SKIPPED)).when(wrong_count | bad_number, F.lit(REJECTED)).otherwise(F.lit(ACCEPTED))
    reason = F.when(skip, F.lit(None).cast("string")).when(wrong_count, F.lit(FIELD_COUNT)).when(bad_number, F.lit(BAD_NUMBER))
    accepted = ~skip & ~wrong_count & ~bad_number
    parsed = [
        F.when(accepted, F.get(F.col("_fields"), i).try_cast("bigint") if n in NUMERIC_FIELDS else F.get(F.col("_fields"), i)).alias(n)
        for i, n in enumerate(FIELDS)
    ]
    return step3.select(*lines.columns, status.alias("status"), reason.alias("reason"), *parsed)


def parsed_landing(lines: DataFrame) -> DataFrame:
    """Distinct delivered lines, parsed."""
    return parse_lines(first_deliveries(lines))


def accepted_rows(parsed: DataFrame) -> DataFrame:
    """The typed five-column raw rows of accepted lines, keyed by (file_name, line_no)."""
    return parsed.where(F.col("status") == F.lit(ACCEPTED)).select(*PARSED_COLUMNS)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("status") == F.lit(REJECTED)).select(*REJECT_COLUMNS)


def detail_lines(parsed: DataFrame) -> DataFrame:
    """Valid accepted lines as detail rows keyed by (file_name, line_no)."""
    return detail_rows(accepted_rows(parsed))


def detail_rows(accepted: DataFrame) -> DataFrame:
    """The valid ones of typed raw rows as detail rows keyed by (file_name, line_no)."""
    day = day_string(event_day(F.col("timestamp")))
    return accepted.where(is_valid_event()).select(
        "file_name",
        "line_no",
        "user_id",
        "item_id",
        "category_id",
        "behavior_type",
        day.alias("event_date"),
        event_hour(F.col("timestamp")).alias("event_hour"),
        day.alias("dt"),
    )


def landing_day(file_name: Column) -> Column:
    """The delivery day named by the file's ``dt=yyyy-MM-dd`` folder, or ``unknown``."""
    found = F.regexp_extract(file_name, r"dt=(\d{4}-\d{2}-\d{2})", 1)
    return F.when(found == F.lit(""), F.lit("unknown")).otherwise(found)


def utc_day(ts: Column) -> Column:
    """UTC calendar day of an instant, independent of the session time zone."""
    return day_string(F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int")))


def file_audit(lines: DataFrame) -> DataFrame:
    """Per delivered file: deliveries, first and last arrival, and line outcome counts."""
    deliveries = lines.select("file_name", "arrived_at").distinct().groupBy("file_name").agg(
        F.count(F.lit(1)).cast("long").alias("deliveries"),
        F.min("arrived_at").alias("first_arrived_at"),
        F.max("arrived_at").alias("last_arrived_at"),
    )
    parsed = parsed_landing(lines)
    outcomes = parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.count_if(F.col("status") == ACCEPTED).cast("long").alias("accepted"),
        F.count_if(F.col("status") == SKIPPED).cast("long").alias("skipped"),
        F.count_if(F.col("status") == REJECTED).cast("long").alias("rejected"),
    )
    return deliveries.join(outcomes, "file_name").select(
        "file_name", "deliveries", "first_arrived_at", "last_arrived_at", "lines", "accepted", "skipped", "rejected"
    )


def late_arrivals(lines: DataFrame) -> DataFrame:
    """Valid distinct lines counted by (UTC arrival day of the first delivery, event day)."""
    parsed = parsed_landing(lines)
    valid = parsed.where((F.col("status") == ACCEPTED) & is_valid_event())
    keyed = valid.select(
        utc_day(F.col("arrived_at")).alias("arrival_date"), day_string(event_day(F.col("timestamp"))).alias("dt")
    )
    counted = keyed.groupBy("arrival_date", "dt").agg(F.count(F.lit(1)).cast("long").alias("lines"))
    return counted.select(
        "arrival_date", "dt", F.datediff(F.to_date("arrival_date"), F.to_date("dt")).cast("int").alias("lag_days"), "lines"
    )
