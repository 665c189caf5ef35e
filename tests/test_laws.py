"""Laws the metrics obey and equivalences between alternative formulations."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cartwheel.jobs.common import detail as load_detail
from cartwheel.operators import daily_metrics as dm
from cartwheel.operators import items, reports, rfm, subtotals
from cartwheel.plans import daily


@pytest.fixture(scope="module")
def detail(spark, medium_dir):
    return load_detail(spark, medium_dir).cache()


@pytest.fixture(scope="module")
def activity(detail):
    return dm.user_day_activity(detail).cache()


def test_funnel_is_nested_and_rates_bounded(activity):
    summary = dm.daily_summary_single_pass(activity)
    bad = summary.where(
        (F.col("buy_uv") > F.col("fav_cart_uv"))
        | (F.col("fav_cart_uv") > F.col("pv_uv"))
        | (F.col("pv_uv") > F.col("uv"))
        | (F.col("uv") != F.col("active_uv"))
    )
    assert bad.count() == 0
    rates = ["bounce_rate", "pv_2_fav_cart_rate", "fav_cart_2_buy_rate", "overall_rate", "retention_1d", "retention_3d", "retention_7d", "repurchase_rate"]
    for r in rates:
        assert summary.where((F.col(r) < 0) | (F.col(r) > 1)).count() == 0, r


def test_single_pass_summary_equals_joined_metric_tables(activity):
    joined = reports.daily_summary(
        dm.traffic_metrics(activity), dm.funnel_metrics(activity), dm.retention_metrics(activity), dm.repurchase_metrics(activity)
    )
    single = dm.daily_summary_single_pass(activity)
    assert joined.exceptAll(single).count() == 0
    assert single.exceptAll(joined).count() == 0


def test_frequency_never_decreases(detail):
    hist = rfm.rfm_history(detail)
    w = F.lag("f_value").over(Window.partitionBy("user_id").orderBy("dt"))
    assert hist.withColumn("prev", w).where(F.col("f_value") < F.col("prev")).count() == 0


def test_snapshot_equals_history_on_observed_days(detail):
    hist = rfm.rfm_history(detail).where(F.col("dt") == "2026-09-20")
    snap = rfm.rfm_snapshot(detail, "2026-09-20")
    assert hist.exceptAll(snap).count() == 0 and snap.exceptAll(hist).count() == 0


def test_grouping_sets_equal_union_all(detail):
    a = subtotals.item_day_grouping_sets(detail)
    b = subtotals.item_day_union_all(detail)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    totals = a.where("is_day_total").select("dt", F.col("buy_cnt").alias("total"))
    sums = a.where("not is_day_total").groupBy("dt").agg(F.sum("buy_cnt").alias("s"))
    assert totals.join(sums, "dt").where(F.col("total") != F.col("s")).count() == 0


def test_rank_is_one_plus_rivals_with_more_purchases(detail):
    ranked = items.item_rank(detail).collect()
    sales = {}
    for r in ranked:
        sales.setdefault(r["dt"], []).append(r["buy_cnt"])
    assert all(r["item_rank"] == 1 + sum(n > r["buy_cnt"] for n in sales[r["dt"]]) for r in ranked)
    top = items.item_rank(detail, 5).collect()
    assert sorted(top) == sorted(r for r in ranked if r["item_rank"] <= 5)


def test_daily_summary_row_equals_backfill_slice(detail, activity):
    backfill = dm.daily_summary_single_pass(activity).where(F.col("dt") == "2026-09-10")
    first, last = daily.summary_days("2026-09-10", with_retention=True)
    one_day = daily.summary_for_day(detail.where(F.col("dt").between(first, last)), "2026-09-10", True)
    assert backfill.exceptAll(one_day).count() == 0 and one_day.count() == 1


def test_rolling_active_users_ordered(activity):
    rau = dm.rolling_active_users(activity)
    assert rau.where((F.col("dau") > F.col("wau")) | (F.col("wau") > F.col("mau"))).count() == 0


def test_segment_shares_sum_to_one(detail):
    share = rfm.rfm_segment_share(rfm.rfm_segment_counts(rfm.rfm_history(detail)))
    sums = share.groupBy("dt").agg(F.sum("share").alias("s"))
    assert sums.where(F.abs(F.col("s") - 1.0) > 1e-9).count() == 0


def test_single_scan_ranking_equals_two_scan_ranking(detail):
    a = items.item_rank_history(detail)
    b = items.item_rank_single_scan(detail)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_dashboard_feeds(activity, detail):
    from cartwheel.operators import quality

    summary = dm.daily_summary_single_pass(activity)
    feeds = reports.dashboard_feeds(summary, rfm.rfm_segment_counts(rfm.rfm_history(detail)), items.top_items(items.item_rank(detail), 50))
    assert set(feeds) == {"pv_uv_trend", "funnel_percent", "retention_curve", "repurchase_trend", "segment_share", "top_items"}
    days = summary.count()
    assert feeds["retention_curve"].count() == 3 * days
    assert feeds["pv_uv_trend"].count() == days
    assert quality.preview(feeds["top_items"], 5).count() == 5


def test_segment_counts_from_spans_equal_counts_of_history(detail):
    from_history = rfm.rfm_segment_counts(rfm.rfm_history(detail))
    from_spans = rfm.rfm_segment_counts_from_spans(detail)
    assert from_history.exceptAll(from_spans).count() == 0 and from_spans.exceptAll(from_history).count() == 0
