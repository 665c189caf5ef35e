"""What users did with an item before and after: purchase paths and abandoned carts.

Events are first added up per user, item and second. However many events one
pair has, later steps see at most one row per second of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions import BUY, CART, FAV, PV, count_where, day_string, event_day

LOOK_BACK_SECONDS = 7 * 86_400
DIRECT, VIEW, FAV_CART, VIEW_FAV_CART = "direct", "view", "fav_cart", "view_fav_cart"


def pair_seconds(events: DataFrame) -> DataFrame:
    """Counts of each behaviour per (user_id, item_id, timestamp)."""
    return events.groupBy("user_id", "item_id", "timestamp").agg(
        *(count_where(F.col("behavior_type") == kind).alias(kind) for kind in (PV, FAV, CART, BUY))
    )


def purchase_paths(seconds: DataFrame, look_back: int = LOOK_BACK_SECONDS) -> DataFrame:
    """Purchases per day and path, with the mean hours since the earliest touch.

    Touches are views, favourites and cart additions of the same user and
    item in the ``look_back`` seconds up to the purchase, both ends included.
    Every purchase sends a probe back to where its window opens; the first
    touches from there on are running minimums over the pair's seconds, read
    backwards. They count if they do not come after the purchase.
    """
    at = F.col("timestamp")
    touches = seconds.where((F.col(PV) + F.col(FAV) + F.col(CART)) > 0).select(
        "user_id",
        "item_id",
        "timestamp",
        F.when(F.col(PV) > 0, at).alias("view_at"),
        F.when(F.col(FAV) + F.col(CART) > 0, at).alias("fav_cart_at"),
    )
    probes = seconds.where(F.col(BUY) > 0).select(
        "user_id", "item_id", (at - look_back).alias("timestamp"), at.alias("bought_at"), F.col(BUY).alias("purchases")
    )
    from_here_on = (
        Window.partitionBy("user_id", "item_id")
        .orderBy(F.desc("timestamp"))
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    first = lambda c: F.min(c).over(from_here_on)
    found = (
        touches.unionByName(probes, allowMissingColumns=True)
        .select("bought_at", "purchases", first("view_at").alias("view_at"), first("fav_cart_at").alias("fav_cart_at"))
        .where("bought_at is not null")
    )
    in_time = lambda c: F.when(F.col(c) <= F.col("bought_at"), F.col(c))
    viewed, kept = in_time("view_at"), in_time("fav_cart_at")
    path = (
        F.when(viewed.isNotNull() & kept.isNotNull(), VIEW_FAV_CART)
        .when(viewed.isNotNull(), VIEW)
        .when(kept.isNotNull(), FAV_CART)
        .otherwise(DIRECT)
    )
    waited = (F.col("bought_at") - F.least(viewed, kept)) * F.col("purchases")
    return (
        found.groupBy(day_string(event_day(F.col("bought_at"))).alias("dt"), path.alias("path"))
        .agg(F.sum("purchases").alias("purchases"), F.sum(waited).alias("waited"))
        .select("dt", "path", "purchases", (F.col("waited") / F.col("purchases") / 3600).alias("avg_hours"))
    )


def abandoned_carts(seconds: DataFrame, as_of: str) -> DataFrame:
    """Items that a user put in the cart and has not bought since, as of the end of day ``as_of``.

    A purchase in the second of the latest cart addition counts as bought.
    """
    latest = lambda kind: F.max(F.when(F.col(kind) > 0, F.col("timestamp")))
    pair = Window.partitionBy("user_id", "item_id")
    placed = seconds.withColumn("carted_at", latest(CART).over(pair)).withColumn("bought_at", latest(BUY).over(pair))
    left = placed.where("carted_at is not null and (bought_at is null or bought_at < carted_at)")
    day = event_day(F.col("carted_at"))
    return (
        left.groupBy("user_id", "item_id", "carted_at")
        .agg(F.sum(F.when(F.col("timestamp") > F.col("carted_at"), F.col(PV)).otherwise(0)).alias("views_since"))
        .select(
            "user_id",
            "item_id",
            day_string(day).alias("last_cart_dt"),
            F.datediff(F.lit(as_of).cast("date"), day).cast("bigint").alias("days_in_cart"),
            "views_since",
        )
    )
