"""Best-seller rankings of items and categories.

Ranks are "1 + the number of rivals with a larger count" (ties share a rank,
gaps follow), computed after purchases are reduced to one row per item. A
group then has at most as many rows as the catalogue has items, whatever the
number of purchases. A top-k report filters on the rank, which lets Spark cut
each task's rows to the best k before the shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions import BUY, CART, FAV, PV, count_where, safe_ratio

# Events that one task of the item conversion holds by user.
TASK_EVENTS = 250_000

ITEM_RANK_COLUMNS = ["dt", "item_id", "buy_cnt", "buy_user_cnt", "item_rank"]


def rank_by_count(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    rank_col: str,
    max_rank: int | None = None,
) -> DataFrame:
    """Add ``rank_col`` = 1 + rows of the same group with a larger ``value_col``.

    With ``max_rank``, keep only rows ranked at most ``max_rank`` (ties kept).
    """
    group_cols = list(group_cols)
    ranked = df.withColumn(rank_col, F.rank().over(Window.partitionBy(*group_cols).orderBy(F.col(value_col).desc())))
    if max_rank is not None:
        ranked = ranked.where(F.col(rank_col) <= max_rank)
    return ranked.withColumn(rank_col, F.col(rank_col).cast("long"))


def purchases_by(detail: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Purchases and distinct buyers per ``keys``.

    Two-level aggregate: (keys, user) first, then keys. Both levels combine
    map-side, so a hot item or user never sends its raw rows through a
    shuffle.
    """
    keys = list(keys)
    per_user = (
        detail.where(F.col("behavior_type") == BUY)
        .groupBy(*keys, "user_id")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return per_user.groupBy(*keys).agg(
        F.sum("_n").cast("long").alias("buy_cnt"), F.count(F.lit(1)).cast("long").alias("buy_user_cnt")
    )


def item_rank(detail: DataFrame, max_rank: int | None = None) -> DataFrame:
    """Per (dt, item_id): purchases, distinct buyers and rank by purchases."""
    counts = purchases_by(detail, ["dt", "item_id"])
    return rank_by_count(counts, ["dt"], "buy_cnt", "item_rank", max_rank).select(*ITEM_RANK_COLUMNS)


def item_rank_history(detail: DataFrame) -> DataFrame:
    """:func:`item_rank` for every day, plus one all-null row for each day with
    activity but no purchase (so the day stays visible in the table)."""
    ranked = item_rank(detail)
    days = detail.select("dt").distinct()
    sale_days = detail.where(F.col("behavior_type") == BUY).select("dt").distinct()
    placeholders = days.join(sale_days, "dt", "left_anti").select(
        "dt",
        F.lit(None).cast("long").alias("item_id"),
        F.lit(None).cast("long").alias("buy_cnt"),
        F.lit(None).cast("long").alias("buy_user_cnt"),
        F.lit(None).cast("long").alias("item_rank"),
    )
    return ranked.unionByName(placeholders)


def category_rank_history(detail: DataFrame) -> DataFrame:
    """Per (dt, category_id): purchases and distinct buyers with a rank by each.

    Days with activity but no purchase in a known category have one row that is null but for ``dt``.
    """
    counts = purchases_by(detail.where(F.col("category_id").isNotNull()), ["dt", "category_id"])
    ranked = rank_by_count(counts, ["dt"], "buy_cnt", "category_rank")
    ranked = rank_by_count(ranked, ["dt"], "buy_user_cnt", "buyer_rank")
    return detail.select("dt").distinct().join(ranked, "dt", "left")


def top_items(item_ranks: DataFrame, n: int = 50) -> DataFrame:
    """Rows ranked at most ``n``, ties kept; placeholder rows drop out."""
    return item_ranks.where(F.col("item_rank") <= n)


def top_items_by_buyers(detail: DataFrame, n: int = 50) -> DataFrame:
    """Daily item ranking by distinct buyers, top ``n`` with ties."""
    counts = purchases_by(detail, ["dt", "item_id"])
    ranked = rank_by_count(counts, ["dt"], "buy_user_cnt", "buyer_rank", n)
    return ranked.select("dt", "item_id", "buy_user_cnt", "buy_cnt", "buyer_rank")


def top_categories(detail: DataFrame, n: int = 10) -> DataFrame:
    """Daily best-selling categories by purchases, top ``n`` with ties."""
    counts = purchases_by(detail.where(F.col("category_id").isNotNull()), ["dt", "category_id"])
    ranked = rank_by_count(counts, ["dt"], "buy_cnt", "category_rank", n)
    return ranked.select("dt", "category_id", "buy_cnt", "buy_user_cnt", "category_rank")


def top_items_per_category(detail: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` best-selling items of each category over all history, ties kept."""
    buys = detail.where((F.col("behavior_type") == BUY) & F.col("category_id").isNotNull())
    counts = buys.groupBy("category_id", "item_id").agg(F.count(F.lit(1)).cast("long").alias("buy_cnt"))
    ranked = rank_by_count(counts, ["category_id"], "buy_cnt", "item_rank", n)
    return ranked.select("category_id", "item_id", "buy_cnt", "item_rank")


def item_conversion_daily(detail: DataFrame) -> DataFrame:
    """Per (dt, item_id): behaviour counts, viewers, buyers and the viewers' buy rate.

    The rows are counted first and dealt to as many tasks as their number
    asks for, so that the users a task keeps apart do not grow with the log.
    """
    bt = F.col("behavior_type")
    tasks = max(1, math.ceil(detail.count() / TASK_EVENTS))
    dealt = detail.select("dt", "item_id", "user_id", "behavior_type").repartition(tasks, "dt", "item_id")
    per_user = dealt.groupBy("dt", "item_id", "user_id").agg(
        count_where(bt == PV).alias("pv"),
        count_where(bt == FAV).alias("fav"),
        count_where(bt == CART).alias("cart"),
        count_where(bt == BUY).alias("buy"),
    )
    per_item = per_user.groupBy("dt", "item_id").agg(
        F.sum("pv").cast("long").alias("pv_cnt"),
        F.sum("fav").cast("long").alias("fav_cnt"),
        F.sum("cart").cast("long").alias("cart_cnt"),
        F.sum("buy").cast("long").alias("buy_cnt"),
        count_where(F.col("pv") > 0).alias("pv_users"),
        count_where(F.col("buy") > 0).alias("buy_users"),
        count_where((F.col("pv") > 0) & (F.col("buy") > 0)).alias("_viewer_buyers"),
    )
    return per_item.select(
        "dt",
        "item_id",
        "pv_cnt",
        "fav_cnt",
        "cart_cnt",
        "buy_cnt",
        "pv_users",
        "buy_users",
        safe_ratio(F.col("_viewer_buyers"), F.col("pv_users")).alias("viewer_buy_rate"),
    )


def approx_item_buyers(detail: DataFrame, precision: int = 12) -> DataFrame:
    """Per (dt, item_id): exact purchases and estimated distinct buyers.

    One aggregate with a sketch per group instead of a distinct shuffle. A
    sketch starts small and grows with its buyers up to 2^``precision``
    registers, so the many items with one buyer cost little.
    """
    buys = detail.where(F.col("behavior_type") == BUY)
    return buys.groupBy("dt", "item_id").agg(
        F.count(F.lit(1)).cast("long").alias("buy_cnt"),
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", precision)).cast("long").alias("approx_buyers"),
    )


def purchases_and_days(detail: DataFrame) -> DataFrame:
    """Purchases per (dt, item, user), and one row without item and user for each day's other events."""
    buy = F.col("behavior_type") == BUY
    return detail.groupBy(
        "dt", F.when(buy, F.col("item_id")).alias("item_id"), F.when(buy, F.col("user_id")).alias("user_id")
    ).agg(count_where(buy).alias("_buys"))


def item_rank_single_scan(detail: DataFrame) -> DataFrame:
    """:func:`item_rank_history` from one grouping-sets aggregate over all detail rows.

    The (dt, item) set gives each item's purchases and buyers; the (dt) set
    gives each day's purchase total, whose zero marks a day without sales
    that gets the placeholder row. Other events only show that a day exists:
    without item and user they shrink to one row per day before the shuffle.
    """
    sets = purchases_and_days(detail).groupingSets([["dt", "item_id"], ["dt"]], "dt", "item_id").agg(
        F.sum("_buys").cast("long").alias("buy_cnt"),
        F.count("user_id").cast("long").alias("buy_user_cnt"),
        F.grouping("item_id").alias("_day_row"),
    )
    item_rows = sets.where((F.col("_day_row") == 0) & (F.col("buy_cnt") > 0)).select("dt", "item_id", "buy_cnt", "buy_user_cnt")
    ranked = rank_by_count(item_rows, ["dt"], "buy_cnt", "item_rank").select(*ITEM_RANK_COLUMNS)
    empty_days = sets.where((F.col("_day_row") == 1) & (F.col("buy_cnt") == 0)).select(
        "dt",
        F.lit(None).cast("long").alias("item_id"),
        F.lit(None).cast("long").alias("buy_cnt"),
        F.lit(None).cast("long").alias("buy_user_cnt"),
        F.lit(None).cast("long").alias("item_rank"),
    )
    return ranked.unionByName(empty_days)
