"""Recency/frequency customer segmentation.

As of a day ``d``, a buyer is a user with a purchase on or before ``d``;
``f_value`` counts those purchases and ``r_value`` is the number of days from
the latest purchase day to ``d``. There is no monetary value in the log.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions import BUY, dt_to_date, safe_ratio
from cartwheel.functions.segments import (
    DEFAULT_FREQUENCY,
    DEFAULT_RECENCY_DAYS,
    DEVELOP,
    HIGH_VALUE,
    KEEP,
    ORDINARY,
    SEGMENT_LABELS,
    segment_label,
    segment_rank,
)

RFM_COLUMNS = ["dt", "user_id", "r_value", "f_value", "segment_label"]


def buy_days(detail: DataFrame) -> DataFrame:
    """Purchases per (user_id, dt)."""
    return (
        detail.where(F.col("behavior_type") == BUY)
        .groupBy("user_id", "dt")
        .agg(F.count(F.lit(1)).alias("n_buys"))
    )


def _with_label(df: DataFrame, recency_days: int, frequency: int) -> DataFrame:
    return df.withColumn("segment_label", segment_label("r_value", "f_value", recency_days, frequency))


def rfm_snapshot(
    detail: DataFrame,
    as_of: str,
    recency_days: int = DEFAULT_RECENCY_DAYS,
    frequency: int = DEFAULT_FREQUENCY,
) -> DataFrame:
    """Every buyer's recency, frequency and segment as of ``as_of``, with ``dt = as_of``.

    Rows after ``as_of`` are filtered before the aggregate (and pruned from
    the scan when ``detail`` is a partitioned table).
    """
    buys = detail.where((F.col("dt") <= F.lit(as_of)) & (F.col("behavior_type") == BUY))
    per_user = buys.groupBy("user_id").agg(
        F.count(F.lit(1)).cast("long").alias("f_value"), F.max("dt").alias("last_buy_dt")
    )
    out = per_user.select(
        F.lit(as_of).alias("dt"),
        "user_id",
        F.datediff(F.lit(as_of).cast("date"), dt_to_date("last_buy_dt")).cast("long").alias("r_value"),
        "f_value",
    )
    return _with_label(out, recency_days, frequency).select(*RFM_COLUMNS)


def rfm_history(
    detail: DataFrame,
    recency_days: int = DEFAULT_RECENCY_DAYS,
    frequency: int = DEFAULT_FREQUENCY,
) -> DataFrame:
    """Recency, frequency and segment of every buyer on every day that has activity.

    The output is buyers x observed days, so it is built sparsely: each
    purchase day of a user carries its running purchase count forward until
    the user's next purchase day. Observed days are numbered once (a small
    table of distinct days), the span of each purchase day becomes an index
    range, and the range is exploded and joined back to the days by index.
    Only equi-joins against the small day table are used, and no day outside
    a buyer's history is generated.
    """
    days = detail.select("dt").distinct()
    numbered = days.select(
        "dt",
        (F.row_number().over(Window.orderBy("dt")) - 1).alias("day_idx"),
        F.count(F.lit(1)).over(Window.partitionBy()).alias("n_days"),
    )
    w = Window.partitionBy("user_id").orderBy("dt")
    spans = (
        buy_days(detail)
        .withColumn("f_value", F.sum("n_buys").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("long"))
        .withColumn("next_buy_dt", F.lead("dt").over(w))
    )
    start = numbered.select(F.col("dt"), F.col("day_idx").alias("start_idx"), "n_days")
    stop = numbered.select(F.col("dt").alias("next_buy_dt"), F.col("day_idx").alias("stop_idx"))
    ranged = spans.join(start, "dt").join(stop, "next_buy_dt", "left")
    exploded = ranged.select(
        "user_id",
        F.col("dt").alias("last_buy_dt"),
        "f_value",
        F.explode(
            F.sequence(F.col("start_idx"), F.coalesce(F.col("stop_idx"), F.col("n_days")) - 1)
        ).alias("day_idx"),
    )
    out = exploded.join(numbered.select("dt", "day_idx"), "day_idx").select(
        "dt",
        "user_id",
        F.datediff(dt_to_date("dt"), dt_to_date("last_buy_dt")).cast("long").alias("r_value"),
        "f_value",
    )
    return _with_label(out, recency_days, frequency).select(*RFM_COLUMNS)


def rfm_segment_counts(rfm: DataFrame) -> DataFrame:
    """Buyers per (dt, segment_label); empty segments have no row."""
    return rfm.groupBy("dt", "segment_label").agg(F.count(F.lit(1)).cast("long").alias("user_cnt"))


def rfm_segment_share(counts: DataFrame) -> DataFrame:
    """Each segment's share of the day's buyers (the shares of a day sum to 1)."""
    total = F.sum("user_cnt").over(Window.partitionBy("dt"))
    return counts.select("dt", "segment_label", "user_cnt", safe_ratio(F.col("user_cnt"), total).alias("share"))


def rfm_priority_list(snapshot: DataFrame, n: int = 1000) -> DataFrame:
    """The first ``n`` buyers, most valuable segment first, then by ``user_id``.

    The limit is the feature here: an operations call list of fixed length.
    Spark plans the ordered limit as a per-partition top-k and a final merge.
    """
    ordered = snapshot.select(
        "user_id", "r_value", "f_value", "segment_label", segment_rank("segment_label").alias("_seg")
    ).orderBy("_seg", "user_id").limit(n)
    w = Window.orderBy("_seg", "user_id")
    return ordered.select(
        F.row_number().over(w).cast("long").alias("list_position"), "user_id", "r_value", "f_value", "segment_label"
    )


def rfm_score_grid(snapshot: DataFrame, r_cuts: Sequence[int] = (7, 30), f_cuts: Sequence[int] = (2, 5)) -> DataFrame:
    """Recency and frequency scored 1 to 3 with the given cut-offs: a nine-class grid.

    ``r_score`` is 3 up to ``r_cuts[0]`` days, 2 up to ``r_cuts[1]``, else 1;
    ``f_score`` is 1 below ``f_cuts[0]`` purchases, 2 below ``f_cuts[1]``, else 3.
    """
    r1, r2 = r_cuts
    f1, f2 = f_cuts
    r_score = F.when(F.col("r_value") <= r1, 3).when(F.col("r_value") <= r2, 2).otherwise(1).cast("int")
    f_score = F.when(F.col("f_value") < f1, 1).when(F.col("f_value") < f2, 2).otherwise(3).cast("int")
    scored = snapshot.select("user_id", "r_value", "f_value", r_score.alias("r_score"), f_score.alias("f_score"))
    return scored.withColumn(
        "grid_class", F.concat(F.lit("R"), F.col("r_score").cast("string"), F.lit("F"), F.col("f_score").cast("string"))
    )


def rfm_segment_transitions(
    detail: DataFrame,
    from_d: str,
    to_d: str,
    recency_days: int = DEFAULT_RECENCY_DAYS,
    frequency: int = DEFAULT_FREQUENCY,
) -> DataFrame:
    """How buyers as of ``to_d`` moved from their segment as of ``from_d``.

    Both snapshots come from one aggregate per user (conditional counts and
    maxima), so no join of the two snapshots is needed. ``from_segment`` is
    null for users who had not bought yet on ``from_d``.
    """
    buys = detail.where((F.col("behavior_type") == BUY) & (F.col("dt") <= F.lit(to_d)))
    early = F.col("dt") <= F.lit(from_d)
    per_user = buys.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("f_to"),
        F.max("dt").alias("last_to"),
        F.count_if(early).alias("f_from"),
        F.max(F.when(early, F.col("dt"))).alias("last_from"),
    )
    r_to = F.datediff(F.lit(to_d).cast("date"), dt_to_date("last_to"))
    r_from = F.datediff(F.lit(from_d).cast("date"), dt_to_date("last_from"))
    labelled = per_user.select(
        F.when(F.col("f_from") > 0, segment_label(r_from, F.col("f_from"), recency_days, frequency)).alias("from_segment"),
        segment_label(r_to, F.col("f_to"), recency_days, frequency).alias("to_segment"),
    )
    return labelled.groupBy("from_segment", "to_segment").agg(F.count(F.lit(1)).cast("long").alias("user_cnt"))


def repurchase_intervals(detail: DataFrame) -> DataFrame:
    """Gaps in days between each buyer's consecutive purchase days, counted per gap length.

    ``day_pairs`` counts (purchase day, next purchase day) pairs with that gap;
    ``buyers`` the distinct users with at least one such pair. Built from the
    (user, purchase day) table with one window pass by user, so a user's
    repeated purchases on one day count once.
    """
    days = buy_days(detail).select("user_id", dt_to_date("dt").alias("_d"))
    w = Window.partitionBy("user_id").orderBy("_d")
    gaps = days.select("user_id", F.datediff(F.lead("_d").over(w), F.col("_d")).alias("gap_days")).where(
        F.col("gap_days").isNotNull()
    )
    per_user = gaps.groupBy("gap_days", "user_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_user.groupBy("gap_days").agg(
        F.sum("_n").cast("long").alias("day_pairs"), F.count(F.lit(1)).cast("long").alias("buyers")
    ).select(F.col("gap_days").cast("int").alias("gap_days"), "day_pairs", "buyers")


def rfm_segment_counts_from_spans(
    detail: DataFrame,
    recency_days: int = DEFAULT_RECENCY_DAYS,
    frequency: int = DEFAULT_FREQUENCY,
) -> DataFrame:
    """:func:`rfm_segment_counts` of :func:`rfm_history` without building the history.

    Between one purchase day ``b`` and the user's next one ``n``, the user's
    frequency is fixed, so the segment is the "recent" one on days ``b`` to
    ``b + recency_days`` and the "lapsed" one after that. Each such run adds
    +1 on its first calendar day and -1 after its last; a running sum of these
    steps per segment, read on the days that have activity, counts the
    buyers in each segment. The work grows with purchase days, not with
    buyers x days, and the running sums run over one small table per segment.
    """
    w = Window.partitionBy("user_id").orderBy("_b")
    spans = (
        buy_days(detail)
        .select("user_id", F.unix_date(dt_to_date("dt")).alias("_b"), "n_buys")
        .withColumn("_f", F.sum("n_buys").over(w.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("_n", F.lead("_b").over(w))
    )
    frequent = F.col("_f") >= frequency
    recent_label = F.when(frequent, F.lit(HIGH_VALUE)).otherwise(F.lit(DEVELOP))
    lapsed_label = F.when(frequent, F.lit(KEEP)).otherwise(F.lit(ORDINARY))
    lapse_day = F.col("_b") + (recency_days + 1)
    recent_end = F.when(F.col("_n").isNull(), lapse_day).otherwise(F.least(lapse_day, F.col("_n")))
    lapses = F.col("_n").isNull() | (F.col("_n") > lapse_day)

    def step(label, day, delta, keep):
        return F.struct(label.alias("label"), day.alias("day"), F.lit(delta).alias("delta"), keep.alias("keep"))

    steps = spans.select(
        F.explode(
            F.array(
                step(recent_label, F.col("_b"), 1, F.lit(True)),
                step(recent_label, recent_end, -1, F.lit(True)),
                step(lapsed_label, lapse_day, 1, lapses),
                step(lapsed_label, F.col("_n"), -1, lapses & F.col("_n").isNotNull()),
            )
        ).alias("_s")
    ).where("_s.keep")
    deltas = steps.groupBy(F.col("_s.label").alias("segment_label"), F.col("_s.day").alias("_day")).agg(
        F.sum("_s.delta").alias("_delta"), F.lit(0).alias("_seen")
    )
    observed = detail.select("dt").distinct().select(
        F.explode(F.array(*[F.lit(x) for x in SEGMENT_LABELS])).alias("segment_label"),
        F.unix_date(dt_to_date("dt")).alias("_day"),
        F.lit(0).cast("long").alias("_delta"),
        F.lit(1).alias("_seen"),
    )
    merged = deltas.unionByName(observed).groupBy("segment_label", "_day").agg(
        F.sum("_delta").alias("_delta"), F.max("_seen").alias("_seen")
    )
    running = F.sum("_delta").over(
        Window.partitionBy("segment_label").orderBy("_day").rowsBetween(Window.unboundedPreceding, 0)
    )
    counted = merged.select("segment_label", "_day", "_seen", running.alias("user_cnt"))
    return counted.where((F.col("_seen") == 1) & (F.col("user_cnt") > 0)).select(
        F.date_format(F.date_from_unix_date("_day"), "yyyy-MM-dd").alias("dt"),
        "segment_label",
        F.col("user_cnt").cast("long").alias("user_cnt"),
    )
