"""Data-quality rules and table overviews.

Every rule is one aggregate (or a small window over a daily series) whose
result is a table of findings with a ``passed`` flag; :func:`raise_on_failure`
turns failed rows into an alert.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions import PV, safe_ratio, shift_day, unix_day

log = logging.getLogger(__name__)


class QualityAlert(RuntimeError):
    """A quality rule failed."""


def raise_on_failure(findings: DataFrame, rule: str, *key: str, strict: bool = False) -> list:
    """Alert on rows whose ``passed`` is false, naming every one of them.

    Findings have one row per day, column or table, so the failed ones are
    few. With ``strict`` the alert is raised as an exception, otherwise it is
    logged.
    """
    failed = findings.where(~F.col("passed")).select(F.concat_ws(" ", *key)).collect()
    if failed:
        message = f"quality rule {rule} failed for {[r[0] for r in failed]}"
        if strict:
            raise QualityAlert(message)
        log.warning(message)
    return failed


def check_volatility(traffic: DataFrame, limit: float = 0.5) -> DataFrame:
    """Flag days whose PV or UV moved more than ``limit`` from the previous calendar day.

    Days whose previous day has no row are not judged. A change from 0 to a
    non-zero value fails.
    """
    w = Window.orderBy("_day")
    prev = traffic.select("dt", "pv", "uv", unix_day("dt").alias("_day"))
    prev = (
        prev.withColumn("_prev_day", F.lag("_day").over(w))
        .withColumn("prev_pv", F.lag("pv").over(w))
        .withColumn("prev_uv", F.lag("uv").over(w))
        .where(F.col("_prev_day") == F.col("_day") - 1)
    )

    def change(cur, before):
        return F.when(F.col(before) != 0, F.abs(F.col(cur) - F.col(before)).cast("double") / F.col(before).cast("double"))

    def fails(cur, before, ch):
        return F.coalesce(F.col(ch) > F.lit(limit), F.lit(False)) | ((F.col(before) == 0) & (F.col(cur) != 0))

    out = prev.select(
        "dt", "pv", "prev_pv", change("pv", "prev_pv").alias("pv_change"), "uv", "prev_uv", change("uv", "prev_uv").alias("uv_change")
    )
    return out.withColumn("passed", ~(fails("pv", "prev_pv", "pv_change") | fails("uv", "prev_uv", "uv_change")))


def check_not_null(df: DataFrame, columns) -> DataFrame:
    """Null count and rate of each column; a column passes when it has no null."""
    columns = list(columns)
    counts = df.agg(
        F.count(F.lit(1)).cast("long").alias("_rows"),
        *[F.count_if(F.col(c).isNull()).cast("long").alias(c) for c in columns],
    )
    long = counts.unpivot(["_rows"], columns, "column_name", "null_rows")
    return long.select(
        "column_name",
        F.col("_rows").alias("row_count"),
        "null_rows",
        safe_ratio(F.col("null_rows"), F.col("_rows")).alias("null_rate"),
        (F.col("null_rows") == 0).alias("passed"),
    )


def check_not_empty(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row count of each named table; a table passes when it has rows."""
    parts = [df.agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("row_count") > 0)


def check_day(detail: DataFrame, raw: DataFrame, tables: Mapping[str, DataFrame], dt: str, limit: float = 0.5) -> DataFrame:
    """The three rules for day ``dt``: one row per check with rule, target, value and passed.

    ``volatility`` compares PV and UV of ``detail`` with the day before; a
    value that has nothing to be compared with is null. ``null_rate`` looks at
    the key columns of ``raw`` and ``row_count`` at each of ``tables``; both
    hold rows of ``dt`` alone.
    """
    before = shift_day(dt, -1)
    of = lambda day: F.col("dt") == day
    views = lambda day: F.count_if(of(day) & (F.col("behavior_type") == PV))
    users = lambda day: F.count_distinct(F.when(of(day), F.col("user_id")))
    moved = detail.where(F.col("dt").isin(before, dt)).agg(
        F.count_if(of(before)).alias("rows_before"),
        F.array(
            *(
                F.struct(F.lit(name).alias("target"), figure(dt).alias("now"), figure(before).alias("before"))
                for name, figure in (("pv", views), ("uv", users))
            )
        ).alias("figures"),
    )
    change = F.when(F.col("before") > 0, F.abs(F.col("now") - F.col("before")) / F.col("before"))
    volatility = moved.select("rows_before", F.inline("figures")).select(
        F.lit("volatility").alias("rule"),
        "target",
        change.alias("value"),
        F.when(F.col("rows_before") == 0, True).otherwise(F.coalesce(change <= limit, F.col("now") == 0)).alias("passed"),
    )
    keys = ("user_id", "item_id", "category_id", "behavior_type")
    nulls = check_not_null(raw, keys).select(F.lit("null_rate"), "column_name", "null_rate", "passed")
    rows = check_not_empty(tables).select(F.lit("row_count"), "table_name", F.col("row_count").cast("double"), "passed")
    return volatility.union(nulls).union(rows)


def duplicate_event_report(raw_valid: DataFrame) -> DataFrame:
    """Per day: valid rows, distinct five-column tuples, and the repeats between them."""
    per_tuple = raw_valid.groupBy("dt", "user_id", "item_id", "category_id", "behavior_type", "timestamp").agg(
        F.count(F.lit(1)).alias("_n")
    )
    per_day = per_tuple.groupBy("dt").agg(
        F.sum("_n").cast("long").alias("row_count"), F.count(F.lit(1)).cast("long").alias("distinct_rows")
    )
    return per_day.withColumn("duplicate_rows", F.col("row_count") - F.col("distinct_rows"))


def profile_columns(df: DataFrame) -> DataFrame:
    """Each column's Spark type name, the row count and the column's non-null count."""
    names = df.columns
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    counts = df.agg(F.count(F.lit(1)).cast("long").alias("_rows"), *[F.count(F.col(c)).cast("long").alias(c) for c in names])
    long = counts.unpivot(["_rows"], names, "column_name", "non_null")
    type_map = F.create_map(*[x for n in names for x in (F.lit(n), F.lit(types[n]))])
    return long.select(
        "column_name", type_map[F.col("column_name")].alias("data_type"), F.col("_rows").alias("row_count"), "non_null"
    )


def list_loaded_days(detail: DataFrame) -> DataFrame:
    """Days present in the detail table with their row counts."""
    return detail.groupBy("dt").agg(F.count(F.lit(1)).cast("long").alias("row_count"))


def expiry_plan(days: DataFrame, as_of: str, keep_days: int = 30) -> DataFrame:
    """Which days fall out of a ``keep_days`` lifetime counted back from ``as_of``.

    A day expires when it is earlier than ``as_of - keep_days``; later days,
    future ones included, are kept.
    """
    cutoff = F.date_sub(F.lit(as_of).cast("date"), keep_days)
    return days.select("dt", (F.to_date("dt") < cutoff).alias("expired"))


def preview(df: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows, for a look at a table (no ordering or randomness is implied)."""
    return df.limit(n)
