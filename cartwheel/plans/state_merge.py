"""A current customer-state table kept up to date by merging each day's purchases.

The state holds, per buyer, the latest purchase day and the purchase count,
plus one marker row per merged day. Each merge writes a new numbered version
of the table next to the old ones, so a merge that stops half way leaves the
previous version intact, and merging a day that is already marked changes
nothing.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions import BUY, dt_to_date
from cartwheel.functions.segments import DEFAULT_FREQUENCY, DEFAULT_RECENCY_DAYS, segment_label
from cartwheel.sources.warehouse import Warehouse

STATE_TABLE = "state_rfm_customer"
STATE_SCHEMA = "user_id bigint, last_buy_dt string, f_value bigint, merged_dt string, version int"


def _empty_state(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], STATE_SCHEMA).drop("version")


def latest_version(wh: Warehouse, table: str = STATE_TABLE) -> tuple[int, DataFrame]:
    """The newest complete version number of the state and its rows (0 and empty when none)."""
    spark = wh.spark
    try:
        versions = spark.read.schema(STATE_SCHEMA).parquet(wh.path(table))
        newest = versions.agg(F.max("version")).first()[0]
    except AnalysisException:
        newest = None
    if newest is None:
        return 0, _empty_state(spark)
    return newest, versions.where(F.col("version") == F.lit(newest)).drop("version")


def merge_buyer_state(wh: Warehouse, detail: DataFrame, table: str = STATE_TABLE) -> DataFrame:
    """Merge all days of ``detail`` not yet merged into the state; return the new state rows.

    Days are merged together in one pass, which equals merging them one by
    one in day order: counts add up and the latest purchase day is a maximum.
    """
    version, state = latest_version(wh, table)
    # One marker per merged day: a list bounded by the calendar. Filtering on
    # it keeps the detail rows where they are (and prunes day partitions)
    # instead of shuffling them by day.
    merged_days = [r[0] for r in state.where(F.col("merged_dt").isNotNull()).select("merged_dt").collect()]
    fresh = detail.where(~F.col("dt").isin(merged_days)) if merged_days else detail
    new_days = fresh.select("dt").distinct()
    if version > 0 and new_days.limit(1).count() == 0:
        # Nothing to merge: the current version stays as it is.
        return state
    delta = (
        fresh.where(F.col("behavior_type") == BUY)
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).cast("long").alias("_f"), F.max("dt").alias("_last"))
    )
    users = state.where(F.col("merged_dt").isNull()).select("user_id", "last_buy_dt", "f_value")
    merged_users = users.join(delta, "user_id", "full_outer").select(
        "user_id",
        F.greatest("last_buy_dt", "_last").alias("last_buy_dt"),
        (F.coalesce("f_value", F.lit(0)) + F.coalesce("_f", F.lit(0))).cast("long").alias("f_value"),
        F.lit(None).cast("string").alias("merged_dt"),
    )
    markers = state.where(F.col("merged_dt").isNotNull()).unionByName(
        new_days.select(
            F.lit(None).cast("long").alias("user_id"),
            F.lit(None).cast("string").alias("last_buy_dt"),
            F.lit(None).cast("long").alias("f_value"),
            F.col("dt").alias("merged_dt"),
        )
    )
    new_state = merged_users.unionByName(markers)
    target = f"{wh.path(table)}/version={version + 1}"
    new_state.write.mode("overwrite").parquet(target)
    return wh.spark.read.schema(STATE_SCHEMA.replace(", version int", "")).parquet(target)


def segment_state(
    state: DataFrame, recency_days: int = DEFAULT_RECENCY_DAYS, frequency: int = DEFAULT_FREQUENCY
) -> DataFrame:
    """Segments of the state's buyers as of its latest merged day."""
    as_of = state.agg(F.max("merged_dt")).first()[0]
    users = state.where(F.col("merged_dt").isNull())
    r_value = F.datediff(F.lit(as_of).cast("date"), dt_to_date("last_buy_dt")).cast("long")
    return users.select(
        "user_id",
        "last_buy_dt",
        "f_value",
        r_value.alias("r_value"),
        segment_label(r_value, F.col("f_value"), recency_days, frequency).alias("segment_label"),
    )
