"""Traffic profiles at other grains: hours, weeks, users, and approximate views."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions import BUY, CART, FAV, PV, count_where, day_string, dt_to_date, safe_ratio


def hourly_traffic_profile(detail: DataFrame) -> DataFrame:
    """Page views, distinct visitors and purchases per (dt, event_hour)."""
    bt = F.col("behavior_type")
    per_user = detail.groupBy("dt", "event_hour", "user_id").agg(
        count_where(bt == PV).alias("_pv"), count_where(bt == BUY).alias("_buy")
    )
    return per_user.groupBy("dt", "event_hour").agg(
        F.sum("_pv").cast("long").alias("pv"),
        F.count(F.lit(1)).cast("long").alias("uv"),
        F.sum("_buy").cast("long").alias("buy_cnt"),
    )


def weekly_traffic_rollup(activity: DataFrame) -> DataFrame:
    """Per week (starting Monday): views, distinct visitors, purchases and active days.

    Built from the user-day table, so each visitor is counted once per week.
    """
    week = day_string(F.date_trunc("week", dt_to_date("dt")).cast("date"))
    per_user = activity.withColumn("week_start", week).groupBy("week_start", "user_id").agg(
        F.sum("pv_cnt").alias("_pv"), F.sum("buy_cnt").alias("_buy")
    )
    users = per_user.groupBy("week_start").agg(
        F.sum("_pv").cast("long").alias("pv"),
        F.count(F.lit(1)).cast("long").alias("uv"),
        F.sum("_buy").cast("long").alias("buy_cnt"),
    )
    days = activity.select("dt").distinct().withColumn("week_start", week).groupBy("week_start").agg(
        F.count(F.lit(1)).cast("int").alias("active_days")
    )
    return users.join(days, "week_start").select("week_start", "pv", "uv", "buy_cnt", "active_days")


def user_lifetime_summary(detail: DataFrame) -> DataFrame:
    """One profile row per user over the whole log.

    Distinct items are counted from a (user, item) pre-aggregate, so no
    distinct aggregate runs over raw events.
    """
    bt = F.col("behavior_type")
    per_item = detail.groupBy("user_id", "item_id").agg(
        count_where(bt == PV).alias("_pv"),
        count_where(bt == FAV).alias("_fav"),
        count_where(bt == CART).alias("_cart"),
        count_where(bt == BUY).alias("_buy"),
    )
    counts = per_item.groupBy("user_id").agg(
        F.sum("_pv").cast("long").alias("pv_cnt"),
        F.sum("_fav").cast("long").alias("fav_cnt"),
        F.sum("_cart").cast("long").alias("cart_cnt"),
        F.sum("_buy").cast("long").alias("buy_cnt"),
        count_where(F.col("_pv") > 0).alias("items_viewed"),
        count_where(F.col("_buy") > 0).alias("items_bought"),
    )
    days = detail.groupBy("user_id", "dt").agg(F.count(F.lit(1)).alias("_n")).groupBy("user_id").agg(
        F.min("dt").alias("first_dt"), F.max("dt").alias("last_dt"), F.count(F.lit(1)).cast("long").alias("active_days")
    )
    return days.join(counts, "user_id").select(
        "user_id", "first_dt", "last_dt", "active_days", "pv_cnt", "fav_cnt", "cart_cnt", "buy_cnt", "items_viewed", "items_bought"
    )


def approx_daily_uv(detail: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Exact page views and a HyperLogLog++ estimate of active users per day."""
    return detail.groupBy("dt").agg(
        count_where(F.col("behavior_type") == PV).alias("pv"),
        F.approx_count_distinct("user_id", rsd).cast("long").alias("approx_uv"),
    )


def events_per_user_quantiles(activity_events: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of valid events per active user per day.

    ``activity_events`` has one row per (dt, user_id) with the user's event
    count ``c``; ``percentile_approx`` keeps a bounded sketch per day.
    """
    q = F.percentile_approx("c", [0.5, 0.9, 0.99], accuracy)
    per_day = activity_events.groupBy("dt").agg(F.count(F.lit(1)).cast("long").alias("users"), q.alias("_q"))
    return per_day.select(
        "dt",
        "users",
        F.col("_q")[0].cast("long").alias("p50"),
        F.col("_q")[1].cast("long").alias("p90"),
        F.col("_q")[2].cast("long").alias("p99"),
    )


def funnel_percent(funnel: DataFrame) -> DataFrame:
    """Funnel rates as percentages rounded half away from zero to two decimals.

    Each comes from its counts in one division, so an exact tie stays one.
    """
    def pct(part, whole):
        return F.round(safe_ratio(F.lit(100.0) * F.col(part), F.col(whole)), 2)

    return funnel.select(
        "dt",
        "pv_uv",
        "fav_cart_uv",
        "buy_uv",
        pct("fav_cart_uv", "pv_uv").alias("pv_2_fav_cart_pct"),
        pct("buy_uv", "fav_cart_uv").alias("fav_cart_2_buy_pct"),
        pct("buy_uv", "pv_uv").alias("overall_pct"),
    )


def category_funnel_daily(detail: DataFrame) -> DataFrame:
    """The nested view, favourite-or-cart, buy funnel per (dt, category_id)."""
    bt = F.col("behavior_type")
    per_user = (
        detail.where(F.col("category_id").isNotNull())
        .groupBy("dt", "category_id", "user_id")
        .agg(
            count_where(bt == PV).alias("_pv"),
            count_where(bt.isin(FAV, CART)).alias("_fc"),
            count_where(bt == BUY).alias("_buy"),
        )
    )
    viewed = F.col("_pv") > 0
    engaged = viewed & (F.col("_fc") > 0)
    bought = engaged & (F.col("_buy") > 0)
    per_cat = per_user.groupBy("dt", "category_id").agg(
        count_where(viewed).alias("pv_uv"), count_where(engaged).alias("fav_cart_uv"), count_where(bought).alias("buy_uv")
    )
    return per_cat.select("dt", "category_id", "pv_uv", "fav_cart_uv", "buy_uv", safe_ratio(F.col("buy_uv"), F.col("pv_uv")).alias("overall_rate"))
