"""Daily traffic, funnel, retention and repurchase metrics.

All of them start from :func:`user_day_activity`, one row per active
(day, user). Events shrink to user-days with a map-side partial aggregate
before the first shuffle, so a crawler account with a large share of the
rows costs one row per day, not one row per event.

Retention and repurchase look at other days of the same user. They use
range frames over the user's day numbers (one shuffle by ``user_id`` of
the small user-day table, with every frame computed in the same window
pass) instead of self-joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions import BUY, CART, FAV, PV, count_where, safe_ratio, unix_day

DEFAULT_OFFSETS = (1, 3, 7)
DEFAULT_REPURCHASE_DAYS = 30

TRAFFIC_COLUMNS = ["dt", "pv", "uv", "visit_depth", "bounce_rate"]
FUNNEL_COLUMNS = [
    "dt",
    "pv_uv",
    "fav_cart_uv",
    "buy_uv",
    "pv_2_fav_cart_rate",
    "fav_cart_2_buy_rate",
    "overall_rate",
]
RETENTION_COLUMNS = ["dt", "active_uv", "retention_1d", "retention_3d", "retention_7d"]
REPURCHASE_COLUMNS = ["dt", "buy_user_uv", "repurchase_user_uv", "repurchase_rate"]
SUMMARY_COLUMNS = (
    TRAFFIC_COLUMNS + FUNNEL_COLUMNS[1:] + RETENTION_COLUMNS[1:] + REPURCHASE_COLUMNS[1:]
)


def user_day_activity(detail: DataFrame) -> DataFrame:
    """Per (dt, user_id): views, favourites or cart additions, and purchases."""
    bt = F.col("behavior_type")
    return detail.groupBy("dt", "user_id").agg(
        count_where(bt == PV).alias("pv_cnt"),
        count_where(bt.isin(FAV, CART)).alias("fav_cart_cnt"),
        count_where(bt == BUY).alias("buy_cnt"),
    )


# -- single-day aggregates ---------------------------------------------------


def _traffic_aggs():
    return [
        F.sum("pv_cnt").cast("long").alias("pv"),
        F.count(F.lit(1)).cast("long").alias("uv"),
        count_where(F.col("pv_cnt") == 1).alias("_bounce_uv"),
        count_where(F.col("pv_cnt") > 0).alias("_viewer_uv"),
    ]


def _traffic_cols():
    return [
        "pv",
        "uv",
        safe_ratio(F.col("pv"), F.col("uv")).alias("visit_depth"),
        safe_ratio(F.col("_bounce_uv"), F.col("_viewer_uv")).alias("bounce_rate"),
    ]


def _funnel_aggs():
    viewed = F.col("pv_cnt") > 0
    engaged = viewed & (F.col("fav_cart_cnt") > 0)
    bought = engaged & (F.col("buy_cnt") > 0)
    return [
        count_where(viewed).alias("pv_uv"),
        count_where(engaged).alias("fav_cart_uv"),
        count_where(bought).alias("buy_uv"),
    ]


def _funnel_cols():
    return [
        "pv_uv",
        "fav_cart_uv",
        "buy_uv",
        safe_ratio(F.col("fav_cart_uv"), F.col("pv_uv")).alias("pv_2_fav_cart_rate"),
        safe_ratio(F.col("buy_uv"), F.col("fav_cart_uv")).alias("fav_cart_2_buy_rate"),
        safe_ratio(F.col("buy_uv"), F.col("pv_uv")).alias("overall_rate"),
    ]


def traffic_metrics(activity: DataFrame) -> DataFrame:
    """PV, UV, visit depth and bounce rate per day.

    Bounce: users with exactly one view that day over users with at least one.
    """
    return activity.groupBy("dt").agg(*_traffic_aggs()).select("dt", *_traffic_cols())


def funnel_metrics(activity: DataFrame) -> DataFrame:
    """Nested, unordered funnel per day: viewers, then favourite/cart, then buy."""
    return activity.groupBy("dt").agg(*_funnel_aggs()).select("dt", *_funnel_cols())


def strict_bounce_rate(activity: DataFrame) -> DataFrame:
    """Viewers with exactly one view and no favourite, cart or purchase that day."""
    strict = (F.col("pv_cnt") == 1) & (F.col("fav_cart_cnt") == 0) & (F.col("buy_cnt") == 0)
    return (
        activity.groupBy("dt")
        .agg(count_where(F.col("pv_cnt") > 0).alias("pv_uv"), count_where(strict).alias("strict_bounce_uv"))
        .select("dt", "pv_uv", "strict_bounce_uv", safe_ratio(F.col("strict_bounce_uv"), F.col("pv_uv")).alias("strict_bounce_rate"))
    )


# -- cross-day frames --------------------------------------------------------


def _user_days_window():
    return Window.partitionBy("user_id").orderBy("_day")


def with_user_frames(
    activity: DataFrame,
    offsets: Sequence[int] = DEFAULT_OFFSETS,
    repurchase_days: int | None = DEFAULT_REPURCHASE_DAYS,
) -> DataFrame:
    """Add, per active user-day, whether the user is active ``n`` days later
    (``_active_plus_n``) and the purchases of the trailing window (``_window_buys``).

    All frames share one partitioning and ordering, so Spark evaluates them
    in a single window pass after one shuffle by ``user_id``.
    """
    w = _user_days_window()
    df = activity.withColumn("_day", unix_day("dt"))
    for n in offsets:
        df = df.withColumn(f"_active_plus_{n}", F.count(F.lit(1)).over(w.rangeBetween(n, n)) > 0)
    if repurchase_days is not None:
        df = df.withColumn(
            "_window_buys", F.sum("buy_cnt").over(w.rangeBetween(-(repurchase_days - 1), 0))
        )
    return df


def _retention_aggs(offsets):
    aggs = [F.count(F.lit(1)).cast("long").alias("active_uv")]
    aggs += [count_where(F.col(f"_active_plus_{n}")).alias(f"_retained_{n}") for n in offsets]
    return aggs


def _retention_cols(offsets):
    return ["active_uv"] + [
        safe_ratio(F.col(f"_retained_{n}"), F.col("active_uv")).alias(f"retention_{n}d") for n in offsets
    ]


def _repurchase_aggs():
    return [
        count_where(F.col("_window_buys") >= 1).alias("buy_user_uv"),
        count_where(F.col("_window_buys") >= 2).alias("repurchase_user_uv"),
    ]


def _repurchase_cols():
    return [
        "buy_user_uv",
        "repurchase_user_uv",
        safe_ratio(F.col("repurchase_user_uv"), F.col("buy_user_uv")).alias("repurchase_rate"),
    ]


def retention_metrics(activity: DataFrame, offsets: Sequence[int] = DEFAULT_OFFSETS) -> DataFrame:
    """Share of each day's active users active again exactly ``n`` days later.

    The cohort is every user active on the day; activity in between is not
    required, and days past the end of the data give 0.
    """
    framed = with_user_frames(activity, offsets, repurchase_days=None)
    return framed.groupBy("dt").agg(*_retention_aggs(offsets)).select("dt", *_retention_cols(offsets))


def retention_curve(activity: DataFrame, offsets: Sequence[int] = DEFAULT_OFFSETS) -> DataFrame:
    """The retention table in long form: one row per base day and offset."""
    framed = with_user_frames(activity, offsets, repurchase_days=None)
    daily = framed.groupBy("dt").agg(*_retention_aggs(offsets))
    stacked = daily.select(
        "dt",
        "active_uv",
        F.explode(
            F.array(*[F.struct(F.lit(n).alias("offset_days"), F.col(f"_retained_{n}").alias("retained_uv")) for n in offsets])
        ).alias("_o"),
    )
    return stacked.select(
        "dt",
        F.col("_o.offset_days").cast("int").alias("offset_days"),
        "active_uv",
        F.col("_o.retained_uv").cast("long").alias("retained_uv"),
        safe_ratio(F.col("_o.retained_uv"), F.col("active_uv")).alias("retention"),
    )


def repurchase_metrics(activity: DataFrame, days: int = DEFAULT_REPURCHASE_DAYS) -> DataFrame:
    """Rolling repurchase among the users active on each day.

    For each user active on ``dt``, purchases over ``[dt - days + 1, dt]``:
    buyers have at least one, repeat buyers at least two.
    """
    framed = with_user_frames(activity, offsets=(), repurchase_days=days)
    return framed.groupBy("dt").agg(*_repurchase_aggs()).select("dt", *_repurchase_cols())


def daily_summary_single_pass(
    activity: DataFrame,
    offsets: Sequence[int] = DEFAULT_OFFSETS,
    repurchase_days: int = DEFAULT_REPURCHASE_DAYS,
) -> DataFrame:
    """All four metric families per day from one window pass and one aggregate.

    Equal to joining the four metric tables on ``dt``: every metric is
    defined for every day that has activity.
    """
    framed = with_user_frames(activity, offsets, repurchase_days)
    agg = framed.groupBy("dt").agg(
        *_traffic_aggs(), *_funnel_aggs(), *_retention_aggs(offsets), *_repurchase_aggs()
    )
    return agg.select("dt", *_traffic_cols(), *_funnel_cols(), *_retention_cols(offsets), *_repurchase_cols())


def _running_counts_on_days(steps: DataFrame, days: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Per day of ``days`` (column ``_day``), the running sum of each metric's +1/-1 steps.

    ``steps`` has columns ``_metric``, ``_day`` and ``_delta``. Steps are summed
    per (metric, day) first, so the running sums go over one small table per
    metric (at most one row per calendar day that starts or ends a run).
    """
    per_day = steps.groupBy("_metric", "_day").agg(F.sum("_delta").alias("_delta"), F.lit(0).alias("_seen"))
    markers = days.select(
        F.explode(F.array(*[F.lit(m) for m in metrics])).alias("_metric"),
        "_day",
        F.lit(0).cast("long").alias("_delta"),
        F.lit(1).alias("_seen"),
    )
    merged = per_day.unionByName(markers).groupBy("_metric", "_day").agg(
        F.sum("_delta").alias("_delta"), F.max("_seen").alias("_seen")
    )
    running = F.sum("_delta").over(Window.partitionBy("_metric").orderBy("_day").rowsBetween(Window.unboundedPreceding, 0))
    read = merged.select("_metric", "_day", "_seen", running.alias("_value")).where(F.col("_seen") == 1)
    return read.groupBy("_day").pivot("_metric", list(metrics)).agg(F.first("_value"))


def _step(metric: str, day, delta: int, keep=None):
    return F.struct(
        F.lit(metric).alias("_metric"),
        day.alias("_day"),
        F.lit(delta).cast("long").alias("_delta"),
        (F.lit(True) if keep is None else keep).alias("_keep"),
    )


def _explode_steps(df: DataFrame, *steps) -> DataFrame:
    return df.select(F.explode(F.array(*steps)).alias("_s")).where("_s._keep").select("_s._metric", "_s._day", "_s._delta")


def repurchase_all_buyers(detail: DataFrame, days: int = DEFAULT_REPURCHASE_DAYS) -> DataFrame:
    """Rolling repurchase over every buyer of the window, active on the day or not.

    A user's purchases over the trailing ``days`` change only on a purchase
    day ``b`` (up by its purchases) and on ``b + days`` (down again). Per
    user, the running total between change points gives runs of days with at
    least one and at least two purchases in the window; each run adds a
    +1/-1 step, and running sums of the steps over the days give the counts.
    Work grows with purchase days, not with purchase days x window length.
    Only days with activity are reported.
    """
    buys = detail.where(F.col("behavior_type") == BUY).groupBy("user_id", "dt").agg(F.count(F.lit(1)).alias("n"))
    changes = (
        buys.select("user_id", "n", unix_day("dt").alias("_b"))
        .select(
            "user_id",
            F.explode(
                F.array(
                    F.struct(F.col("_b").alias("_day"), F.col("n").alias("_d")),
                    F.struct((F.col("_b") + days).alias("_day"), (-F.col("n")).alias("_d")),
                )
            ).alias("_c"),
        )
        .groupBy("user_id", F.col("_c._day").alias("_day"))
        .agg(F.sum("_c._d").alias("_d"))
    )
    w = Window.partitionBy("user_id").orderBy("_day")
    runs = changes.select(
        "_day",
        F.sum("_d").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("_total"),
        F.lead("_day").over(w).alias("_next"),
    ).where(F.col("_next").isNotNull())
    steps = _explode_steps(
        runs,
        _step("buy_user_uv", F.col("_day"), 1, F.col("_total") >= 1),
        _step("buy_user_uv", F.col("_next"), -1, F.col("_total") >= 1),
        _step("repurchase_user_uv", F.col("_day"), 1, F.col("_total") >= 2),
        _step("repurchase_user_uv", F.col("_next"), -1, F.col("_total") >= 2),
    )
    seen = detail.select("dt").distinct().select("dt", unix_day("dt").alias("_day"))
    counts = _running_counts_on_days(steps, seen, ["buy_user_uv", "repurchase_user_uv"])
    out = seen.join(counts, "_day")
    return out.select(
        "dt",
        F.coalesce("buy_user_uv", F.lit(0)).cast("long").alias("buy_user_uv"),
        F.coalesce("repurchase_user_uv", F.lit(0)).cast("long").alias("repurchase_user_uv"),
        safe_ratio(F.col("repurchase_user_uv"), F.col("buy_user_uv")).alias("repurchase_rate"),
    )


def rolling_active_users(activity: DataFrame, short_days: int = 7, long_days: int = 30) -> DataFrame:
    """Daily, weekly and monthly active users per day, and DAU/MAU stickiness.

    A user active on day ``d`` and next on day ``n`` is counted on the days
    ``d`` to ``min(d + k - 1, n - 1)`` of a ``k``-day window; each such run
    adds a +1/-1 step and running sums over the days give the counts, so the
    work grows with user-days, not with user-days x window length.
    """
    w = Window.partitionBy("user_id").orderBy("_day")
    spans = activity.select("user_id", unix_day("dt").alias("_day")).withColumn("_next", F.lead("_day").over(w))

    def run_end(k):
        reach = F.col("_day") + k
        return F.when(F.col("_next").isNull(), reach).otherwise(F.least(reach, F.col("_next")))

    steps = _explode_steps(
        spans,
        _step("dau", F.col("_day"), 1),
        _step("dau", F.col("_day") + 1, -1),
        _step("wau", F.col("_day"), 1),
        _step("wau", run_end(short_days), -1),
        _step("mau", F.col("_day"), 1),
        _step("mau", run_end(long_days), -1),
    )
    seen = activity.select("dt").distinct().select("dt", unix_day("dt").alias("_day"))
    counts = _running_counts_on_days(steps, seen, ["dau", "wau", "mau"])
    out = seen.join(counts, "_day")
    return out.select(
        "dt",
        F.col("dau").cast("long").alias("dau"),
        F.col("wau").cast("long").alias("wau"),
        F.col("mau").cast("long").alias("mau"),
        safe_ratio(F.col("dau"), F.col("mau")).alias("stickiness"),
    )


def new_user_cohort_retention(activity: DataFrame, offsets: Sequence[int] = DEFAULT_OFFSETS) -> DataFrame:
    """Users grouped by first active day; share active again ``n`` days after it."""
    framed = with_user_frames(activity, offsets, repurchase_days=None)
    first = framed.withColumn("_first", F.min("_day").over(Window.partitionBy("user_id")))
    cohort_rows = first.where(F.col("_day") == F.col("_first"))
    daily = cohort_rows.groupBy("dt").agg(*_retention_aggs(offsets))
    stacked = daily.select(
        F.col("dt").alias("cohort_dt"),
        F.col("active_uv").alias("cohort_users"),
        F.explode(
            F.array(*[F.struct(F.lit(n).alias("offset_days"), F.col(f"_retained_{n}").alias("retained")) for n in offsets])
        ).alias("_o"),
    )
    return stacked.select(
        "cohort_dt",
        F.col("_o.offset_days").cast("int").alias("offset_days"),
        "cohort_users",
        F.col("_o.retained").cast("long").alias("retained_users"),
        safe_ratio(F.col("_o.retained"), F.col("cohort_users")).alias("retention"),
    )
