"""Physical plans: filters reach the scan, partitions are pruned, everything stays on the JVM."""

from __future__ import annotations

from cartwheel.jobs import common, items, layers, metrics, rfm
from cartwheel.operators import daily_metrics as dm, items as rankings
from cartwheel.operators.clean import clean_events_daily
from cartwheel.schemas import DETAIL


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_daily_clean_pushes_epoch_bounds_to_parquet(spark, small_dir):
    plan = _plan(clean_events_daily(common.raw_log(spark, small_dir), "2026-09-15"))
    assert "PushedFilters" in plan and "GreaterThanOrEqual(timestamp" in plan and "LessThan(timestamp" in plan


def test_only_needed_columns_are_read(spark, small_dir):
    plan = _plan(metrics.strict_bounce_rate(spark, small_dir))
    scan = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "item_id" in scan and "category_id" not in scan


def test_warehouse_reads_prune_day_partitions(spark, small_dir, fresh_warehouse):
    wh = common.warehouse(spark, small_dir)
    layers.clean_detail_backfill(spark, small_dir)
    plan = _plan(wh.read(DETAIL.name, "2026-09-10", "2026-09-17"))
    assert "PartitionFilters" in plan and "2026-09-10" in plan


def test_no_python_evaluation_or_cartesian_product(spark, small_dir):
    jobs = [
        metrics.traffic_metrics_daily,
        metrics.rolling_active_users,
        rfm.rfm_segment_history,
        items.co_purchase_rules,
        items.top50_items_daily,
        layers.daily_summary_backfill,
    ]
    for job in jobs:
        df = job(spark, small_dir)
        df.collect()
        plan = df._jdf.queryExecution().executedPlan().toString()
        for marker in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert marker not in plan, (job.__name__, marker)


def test_retention_and_repurchase_share_one_window_pass(spark, small_dir):
    framed = dm.with_user_frames(dm.user_day_activity(common.detail(spark, small_dir)))
    logical = framed._jdf.queryExecution().optimizedPlan().toString()
    assert logical.count("Window [") == 1


def test_best_seller_pruning_is_a_broadcast_semi_join(spark, small_dir):
    df = items.co_purchase_rules(spark, small_dir)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "LeftSemi, BuildRight" in plan
    assert "SortMergeJoin [item_id], [item_id], LeftSemi" not in plan


def test_top_items_are_cut_before_the_shuffle_by_day(spark, small_dir):
    plan = _plan(items.top_items_by_buyers(spark, small_dir))
    assert "WindowGroupLimit" in plan and "Join" not in plan


def test_rolling_counts_do_not_expand_rows_per_window_day(spark, small_dir):
    from cartwheel.operators import daily_metrics as dm

    activity = dm.user_day_activity(common.detail(spark, small_dir))
    plan = dm.rolling_active_users(activity)._jdf.queryExecution().optimizedPlan().toString()
    assert "sequence(" not in plan


def test_item_conversion_deals_more_events_to_more_tasks(spark, small_dir, monkeypatch):
    events = common.detail(spark, small_dir)
    expected = sorted(rankings.item_conversion_daily(events).collect())
    monkeypatch.setattr(rankings, "TASK_EVENTS", 100)
    dealt = rankings.item_conversion_daily(events)
    assert dealt.rdd.getNumPartitions() == -(-events.count() // 100)
    assert sorted(dealt.collect()) == expected


def test_single_scan_ranking_shuffles_purchases_and_days_only(spark, small_dir):
    events = common.detail(spark, small_dir)
    buys = events.where("behavior_type = 'buy'").select("dt", "item_id", "user_id").distinct().count()
    other_days = events.where("behavior_type <> 'buy'").select("dt").distinct().count()
    assert rankings.purchases_and_days(events).count() == buys + other_days
