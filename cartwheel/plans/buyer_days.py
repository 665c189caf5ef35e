"""Customer state as a sum of daily contributions that can be replayed.

Each merged day has a partition with its buyers and their purchases. Merging
a day again replaces its partition instead of adding to a total, so late,
corrected and repeated days all leave the state of the days as they are now.
A log numbers the merges in the order in which they were done.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions import dt_to_date
from cartwheel.functions.segments import DEFAULT_FREQUENCY, DEFAULT_RECENCY_DAYS, segment_label
from cartwheel.operators.rfm import buy_days
from cartwheel.sources.warehouse import Warehouse

BUYER_DAYS = "state_buyer_days"
BUYER_DAYS_SCHEMA = "user_id bigint, n_buys bigint, dt string"
MERGES = "meta_buyer_day_merges"
MERGES_SCHEMA = "merge_no bigint, merged_dt string"


def merge_days(wh: Warehouse, detail: DataFrame, days: list[str]) -> None:
    """Merge the buyers of ``days`` into the state, in that order.

    Different days do not touch each other's contributions, so all that are
    new are written in one job. A run that stops before its merges are logged
    can be repeated as it was.
    """
    log = wh.read_if_there(MERGES, MERGES_SCHEMA)
    merged = {r.merged_dt for r in log.collect()}
    done = log.agg(F.max("merge_no")).first()[0] or 0
    buyers = buy_days(detail).select("user_id", F.col("n_buys").cast("bigint").alias("n_buys"), "dt")
    new = [dt for dt in days if dt not in merged]
    if new:
        wh.overwrite_dynamic(buyers.where(F.col("dt").isin(new)), BUYER_DAYS)
    for dt in sorted(merged.intersection(days)):
        wh.overwrite_partition(buyers, BUYER_DAYS, dt)
    numbers = [(done + k, dt) for k, dt in enumerate(days, start=1)]
    wh.append(wh.spark.createDataFrame(numbers, MERGES_SCHEMA), MERGES)


def states_by_merge(
    wh: Warehouse, recency_days: int = DEFAULT_RECENCY_DAYS, frequency: int = DEFAULT_FREQUENCY
) -> DataFrame:
    """One row per merge and buyer known by then, with recency as of the latest day merged so far.

    A day counts from its first merge on, with the contributions that it has now.
    """
    log = wh.read_if_there(MERGES, MERGES_SCHEMA)
    # The log has one row per merged day.
    so_far = Window.orderBy("merge_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merges = log.select("merge_no", "merged_dt", F.max("merged_dt").over(so_far).alias("as_of"))
    first = log.groupBy(F.col("merged_dt").alias("dt")).agg(F.min("merge_no").alias("since"))
    last = log.agg(F.max("merge_no")).first()[0] or 0

    by_user = Window.partitionBy("user_id").orderBy("since")
    running = by_user.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = wh.read_if_there(BUYER_DAYS, BUYER_DAYS_SCHEMA).join(first, "dt").select(
        "user_id",
        F.max("dt").over(running).alias("last_buy_dt"),
        F.sum("n_buys").over(running).alias("f_value"),
        "since",
        F.lead("since", 1, last + 1).over(by_user).alias("until"),
    )
    # A buyer's figures hold from one merge that brings a purchase day to the next.
    spans = known.withColumn("merge_no", F.explode(F.sequence("since", F.col("until") - 1)))
    r_value = F.datediff(dt_to_date("as_of"), dt_to_date("last_buy_dt")).cast("bigint")
    return spans.join(merges, "merge_no").select(
        "merge_no",
        "merged_dt",
        "user_id",
        "last_buy_dt",
        "f_value",
        r_value.alias("r_value"),
        segment_label(r_value, F.col("f_value"), recency_days, frequency).alias("segment_label"),
    )
