"""Jobs of one session do not disturb each other's results or history."""

from __future__ import annotations

import pytest

from cartwheel.jobs import items, landing, layers, metrics, rfm, streams
from cartwheel.operators.profiles import funnel_percent
from cartwheel.sources.warehouse import source_tag


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_results_stay_readable_while_other_jobs_write(spark, small_dir):
    restated = metrics.retention_restatement(spark, small_dir)
    summary = layers.backfill_all_layers(spark, small_dir)
    provisional = layers.daily_summary_provisional(spark, small_dir)
    metrics.retention_metrics_daily(spark, small_dir)
    layers.clean_detail_backfill(spark, small_dir)
    layers.daily_summary_backfill(spark, small_dir)
    assert len(_rows(restated)) == 1 and len(_rows(provisional)) == 1
    assert len(_rows(summary)) > 60


WRITING_JOBS = [
    items.item_rank_history,
    items.item_rank_one_day,
    landing.ingest_landing_csv,
    landing.landing_to_detail_incremental,
    layers.clean_detail_daily,
    layers.daily_run,
    layers.daily_summary_backfill,
    layers.daily_summary_refresh,
    metrics.retention_restatement,
    metrics.traffic_metrics_daily,
    rfm.rfm_segment_snapshot,
    rfm.rfm_state_merge,
    streams.stream_user_buy_state,
]


@pytest.mark.parametrize("shared", [False, True])
def test_a_second_call_leaves_the_first_result_alone(spark, small_dir, request, shared):
    if shared:
        request.getfixturevalue("fresh_warehouse")
    first = [job(spark, small_dir) for job in WRITING_JOBS]
    second = [job(spark, small_dir) for job in WRITING_JOBS]
    for job, one, two in zip(WRITING_JOBS, first, second):
        assert _rows(one) == _rows(two), job.__name__


def test_daily_run_is_the_same_after_a_single_day_load(spark, small_dir, fresh_warehouse):
    layers.clean_detail_daily(spark, small_dir)
    after_load = _rows(layers.daily_run(spark, small_dir))
    spark.conf.set("spark.cartwheel.warehouse", fresh_warehouse + "-other")
    assert after_load == _rows(layers.daily_run(spark, small_dir))
    assert len(after_load) == 2


def test_exact_ties_of_percentages_round_away_from_zero(spark):
    counts = spark.createDataFrame([("2026-09-01", 160, 160, 23)], "dt string, pv_uv long, fav_cart_uv long, buy_uv long")
    assert funnel_percent(counts).first().overall_pct == pytest.approx(14.38, abs=1e-9)


def test_remote_folders_have_the_same_tag_from_everywhere(monkeypatch, tmp_path):
    before = source_tag("s3a://shop/logs")
    monkeypatch.chdir(tmp_path)
    assert source_tag("s3a://shop/logs/") == before
