"""Subtotals in one aggregate: grouping sets, rollups and cubes.

``grouping(col)`` tells a subtotal's null (1 = rolled up) from a null that
is a real value of the data, so a null branch or product stays its own group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions import BUY

# Level labels of the outlet revenue rollup, from the grand total down:
# national total, region subtotal, branch subtotal, store subtotal, product detail.
ROLLUP_LEVEL_LABELS = ("全国总计", "大区小计", "网点小计", "门店小计", "产品明细")
HIERARCHY = ("region", "branch", "store", "product")


def item_day_grouping_sets(detail: DataFrame) -> DataFrame:
    """Purchases and distinct buyers per (dt, item) and per dt, in one grouping-sets aggregate.

    Buys are first reduced to (dt, item, user) with a partial aggregate, so
    the grouping sets expand user-level rows, not events.
    """
    per_user = (
        detail.where(F.col("behavior_type") == BUY)
        .groupBy("dt", "item_id", "user_id")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    grouped = per_user.groupingSets([["dt", "item_id"], ["dt"]], "dt", "item_id").agg(
        F.sum("_n").cast("long").alias("buy_cnt"),
        F.count_distinct("user_id").cast("long").alias("buy_user_cnt"),
        F.grouping("item_id").alias("_g_item"),
    )
    return grouped.select(
        "dt", "item_id", (F.col("_g_item") == 1).alias("is_day_total"), "buy_cnt", "buy_user_cnt"
    )


def item_day_union_all(detail: DataFrame) -> DataFrame:
    """The same result as :func:`item_day_grouping_sets` from two aggregates and ``unionByName``."""
    buys = detail.where(F.col("behavior_type") == BUY)
    items = buys.groupBy("dt", "item_id").agg(
        F.count(F.lit(1)).cast("long").alias("buy_cnt"), F.count_distinct("user_id").cast("long").alias("buy_user_cnt")
    )
    days = buys.groupBy("dt").agg(
        F.count(F.lit(1)).cast("long").alias("buy_cnt"), F.count_distinct("user_id").cast("long").alias("buy_user_cnt")
    )
    return items.select("dt", "item_id", F.lit(False).alias("is_day_total"), "buy_cnt", "buy_user_cnt").unionByName(
        days.select("dt", F.lit(None).cast("long").alias("item_id"), F.lit(True).alias("is_day_total"), "buy_cnt", "buy_user_cnt")
    )


def rollup_subtotals(df: DataFrame, levels=HIERARCHY, measure: str = "amount", labels=ROLLUP_LEVEL_LABELS) -> DataFrame:
    """Sum of ``measure`` down a strict hierarchy, with ``g_<level>`` flags and a level label.

    ``labels[i]`` names the rows grouped by the first ``i`` levels (0 = grand total).
    """
    levels = list(levels)
    flags = [F.grouping(c).cast("int").alias(f"g_{c}") for c in levels]
    out = df.rollup(*levels).agg(F.sum(measure).alias("total_sales"), *flags)
    depth = sum(1 - F.col(f"g_{c}") for c in levels)
    label = F.element_at(F.array(*[F.lit(s) for s in labels]), (depth + 1).cast("int"))
    return out.select(*levels, *[f"g_{c}" for c in levels], "total_sales", label.alias("level_label"))


def cube_totals(df: DataFrame, dims=("region", "product"), measure: str = "amount") -> DataFrame:
    """Sum of ``measure`` and row count for every combination of ``dims``, totals included."""
    dims = list(dims)
    flags = [F.grouping(c).cast("int").alias(f"g_{c}") for c in dims]
    out = df.cube(*dims).agg(F.sum(measure).alias("total_sales"), F.count(F.lit(1)).cast("long").alias("row_count"), *flags)
    return out.select(*dims, *[f"g_{c}" for c in dims], "total_sales", "row_count")
