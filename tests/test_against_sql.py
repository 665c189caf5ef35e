"""Every job that has a SQL restatement matches it in DuckDB, on clean and on odd data."""

from __future__ import annotations

import pytest

from cartwheel.jobs import customers, items, journeys, landing, layers, metrics, outlets, rfm, runs, streams
from tests.helpers import assert_same_rows, duckdb_frame

CASES = {
    "user_day_activity": (metrics.user_day_activity, metrics.USER_DAY_ACTIVITY_SQL),
    "traffic_metrics_daily": (metrics.traffic_metrics_daily, metrics.TRAFFIC_METRICS_DAILY_SQL),
    "funnel_metrics_daily": (metrics.funnel_metrics_daily, metrics.FUNNEL_METRICS_DAILY_SQL),
    "retention_metrics_daily": (metrics.retention_metrics_daily, metrics.RETENTION_METRICS_DAILY_SQL),
    "retention_restatement": (metrics.retention_restatement, metrics.RETENTION_RESTATEMENT_SQL),
    "repurchase_metrics_rolling": (metrics.repurchase_metrics_rolling, metrics.REPURCHASE_METRICS_ROLLING_SQL),
    "repurchase_all_buyers": (metrics.repurchase_all_buyers, metrics.REPURCHASE_ALL_BUYERS_SQL),
    "strict_bounce_rate": (metrics.strict_bounce_rate, metrics.STRICT_BOUNCE_RATE_SQL),
    "new_user_cohort_retention": (metrics.new_user_cohort_retention, metrics.NEW_USER_COHORT_RETENTION_SQL),
    "rolling_active_users": (metrics.rolling_active_users, metrics.ROLLING_ACTIVE_USERS_SQL),
    "hourly_traffic_profile": (metrics.hourly_traffic_profile, metrics.HOURLY_TRAFFIC_PROFILE_SQL),
    "weekly_traffic_rollup": (metrics.weekly_traffic_rollup, metrics.WEEKLY_TRAFFIC_ROLLUP_SQL),
    "user_lifetime_summary": (metrics.user_lifetime_summary, metrics.USER_LIFETIME_SUMMARY_SQL),
    "category_funnel_daily": (metrics.category_funnel_daily, metrics.CATEGORY_FUNNEL_DAILY_SQL),
    "dashboard_funnel_percent": (metrics.dashboard_funnel_percent, metrics.DASHBOARD_FUNNEL_PERCENT_SQL),
    "dashboard_retention_curve": (metrics.dashboard_retention_curve, metrics.DASHBOARD_RETENTION_CURVE_SQL),
    "rfm_segment_history": (rfm.rfm_segment_history, rfm.RFM_SEGMENT_HISTORY_SQL),
    "rfm_segment_snapshot": (rfm.rfm_segment_snapshot, rfm.RFM_SEGMENT_SNAPSHOT_SQL),
    "rfm_segment_counts": (rfm.rfm_segment_counts, rfm.RFM_SEGMENT_COUNTS_SQL),
    "rfm_segment_share": (rfm.rfm_segment_share, rfm.RFM_SEGMENT_SHARE_SQL),
    "rfm_segment_transitions": (rfm.rfm_segment_transitions, rfm.RFM_SEGMENT_TRANSITIONS_SQL),
    "rfm_priority_list": (rfm.rfm_priority_list, rfm.RFM_PRIORITY_LIST_SQL),
    "rfm_score_grid": (rfm.rfm_score_grid, rfm.RFM_SCORE_GRID_SQL),
    "rfm_state_merge": (rfm.rfm_state_merge, rfm.RFM_STATE_MERGE_SQL),
    "repurchase_interval_distribution": (rfm.repurchase_interval_distribution, rfm.REPURCHASE_INTERVAL_DISTRIBUTION_SQL),
    "item_rank_history": (items.item_rank_history, items.ITEM_RANK_HISTORY_SQL),
    "category_rank_history": (items.category_rank_history, items.CATEGORY_RANK_HISTORY_SQL),
    "item_rank_single_scan": (items.item_rank_single_scan, items.ITEM_RANK_SINGLE_SCAN_SQL),
    "item_day_union_all": (items.item_day_union_all, items.ITEM_DAY_UNION_ALL_SQL),
    "item_rank_one_day": (items.item_rank_one_day, items.ITEM_RANK_ONE_DAY_SQL),
    "top50_items_daily": (items.top50_items_daily, items.TOP50_ITEMS_DAILY_SQL),
    "top_items_by_buyers": (items.top_items_by_buyers, items.TOP_ITEMS_BY_BUYERS_SQL),
    "top_categories": (items.top_categories, items.TOP_CATEGORIES_SQL),
    "top_items_per_category": (items.top_items_per_category, items.TOP_ITEMS_PER_CATEGORY_SQL),
    "item_conversion_daily": (items.item_conversion_daily, items.ITEM_CONVERSION_DAILY_SQL),
    "item_day_grouping_sets": (items.item_day_grouping_sets, items.ITEM_DAY_GROUPING_SETS_SQL),
    "co_purchase_rules": (items.co_purchase_rules, items.CO_PURCHASE_RULES_SQL),
    "cross_sell_offers": (items.cross_sell_offers, items.CROSS_SELL_OFFERS_SQL),
    "frequent_itemsets": (items.frequent_itemsets, items.FREQUENT_ITEMSETS_SQL),
    "category_co_purchase_rules": (items.category_co_purchase_rules, items.CATEGORY_CO_PURCHASE_RULES_SQL),
    "outlet_revenue_rollup": (outlets.outlet_revenue_rollup, outlets.OUTLET_REVENUE_ROLLUP_SQL),
    "outlet_revenue_cube": (outlets.outlet_revenue_cube, outlets.OUTLET_REVENUE_CUBE_SQL),
    "clean_detail_backfill": (layers.clean_detail_backfill, layers.CLEAN_DETAIL_BACKFILL_SQL),
    "clean_detail_daily": (layers.clean_detail_daily, layers.CLEAN_DETAIL_DAILY_SQL),
    "invalid_event_reasons": (layers.invalid_event_reasons, layers.INVALID_EVENT_REASONS_SQL),
    "list_loaded_days": (layers.list_loaded_days, layers.LIST_LOADED_DAYS_SQL),
    "duplicate_event_report": (layers.duplicate_event_report, layers.DUPLICATE_EVENT_REPORT_SQL),
    "profile_columns": (layers.profile_columns, layers.PROFILE_COLUMNS_SQL),
    "daily_summary_backfill": (layers.daily_summary_backfill, layers.DAILY_SUMMARY_BACKFILL_SQL),
    "daily_summary_provisional": (layers.daily_summary_provisional, layers.DAILY_SUMMARY_PROVISIONAL_SQL),
    "daily_summary_refresh": (layers.daily_summary_refresh, layers.DAILY_SUMMARY_REFRESH_SQL),
    "backfill_all_layers": (layers.backfill_all_layers, layers.BACKFILL_ALL_LAYERS_SQL),
    "daily_run": (layers.daily_run, layers.DAILY_RUN_SQL),
    "check_pv_uv_volatility": (layers.check_pv_uv_volatility, layers.CHECK_PV_UV_VOLATILITY_SQL),
    "check_key_nulls": (layers.check_key_nulls, layers.CHECK_KEY_NULLS_SQL),
    "check_tables_not_empty": (layers.check_tables_not_empty, layers.CHECK_TABLES_NOT_EMPTY_SQL),
    "expire_partitions": (layers.expire_partitions, layers.EXPIRE_PARTITIONS_SQL),
    "ingest_landing_csv": (landing.ingest_landing_csv, landing.INGEST_LANDING_CSV_SQL),
    "landing_rejects": (landing.landing_rejects, landing.LANDING_REJECTS_SQL),
    "landing_file_audit": (landing.landing_file_audit, landing.LANDING_FILE_AUDIT_SQL),
    "late_arrival_report": (landing.late_arrival_report, landing.LATE_ARRIVAL_REPORT_SQL),
    "landing_to_detail_incremental": (landing.landing_to_detail_incremental, landing.LANDING_TO_DETAIL_INCREMENTAL_SQL),
    "session_metrics_daily": (journeys.session_metrics_daily, journeys.SESSION_METRICS_DAILY_SQL),
    "purchase_paths_daily": (journeys.purchase_paths_daily, journeys.PURCHASE_PATHS_DAILY_SQL),
    "abandoned_carts": (journeys.abandoned_carts, journeys.ABANDONED_CARTS_SQL),
    "traffic_restatements": (landing.traffic_restatements, landing.TRAFFIC_RESTATEMENTS_SQL),
    "rfm_state_daily_merge": (rfm.rfm_state_daily_merge, rfm.RFM_STATE_DAILY_MERGE_SQL),
    "warehouse_from_landing": (runs.warehouse_from_landing, runs.WAREHOUSE_FROM_LANDING_SQL),
    "daily_run_with_quality_rules": (runs.daily_run_with_quality_rules, runs.DAILY_RUN_WITH_QUALITY_RULES_SQL),
    "warehouse_after_expiry": (runs.warehouse_after_expiry, runs.WAREHOUSE_AFTER_EXPIRY_SQL),
    "dashboard_refresh": (runs.dashboard_refresh, runs.DASHBOARD_REFRESH_SQL),
    "rfm_segment_revenue": (customers.rfm_segment_revenue, customers.RFM_SEGMENT_REVENUE_SQL),
    "cohort_lifetime_revenue": (customers.cohort_lifetime_revenue, customers.COHORT_LIFETIME_REVENUE_SQL),
    "weekly_user_growth": (customers.weekly_user_growth, customers.WEEKLY_USER_GROWTH_SQL),
    "item_category_history": (customers.item_category_history, customers.ITEM_CATEGORY_HISTORY_SQL),
    "stream_traffic_by_day": (streams.stream_traffic_by_day, streams.STREAM_TRAFFIC_BY_DAY_SQL),
    "stream_hourly_behavior_counts": (streams.stream_hourly_behavior_counts, streams.STREAM_HOURLY_BEHAVIOR_COUNTS_SQL),
    "stream_user_buy_state": (streams.stream_user_buy_state, streams.STREAM_USER_BUY_STATE_SQL),
    "stream_landing_ingest": (streams.stream_landing_ingest, streams.STREAM_LANDING_INGEST_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_on_small_tables(spark, small_dir, fresh_warehouse, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, small_dir).toPandas(), duckdb_frame(sql, small_dir))


# The odd tables add nulls, repeated rows and repeated keys; the jobs most
# sensitive to them are checked there as well.
ODD_CASES = [
    "traffic_metrics_daily",
    "retention_metrics_daily",
    "repurchase_all_buyers",
    "rfm_segment_history",
    "item_rank_history",
    "co_purchase_rules",
    "frequent_itemsets",
    "cross_sell_offers",
    "outlet_revenue_rollup",
    "outlet_revenue_cube",
    "invalid_event_reasons",
    "duplicate_event_report",
    "session_metrics_daily",
    "purchase_paths_daily",
    "abandoned_carts",
    "traffic_restatements",
    "rfm_state_daily_merge",
    "daily_run_with_quality_rules",
    "ingest_landing_csv",
    "landing_file_audit",
    "daily_run",
    "rfm_segment_revenue",
    "cohort_lifetime_revenue",
    "weekly_user_growth",
    "item_category_history",
]


@pytest.mark.parametrize("name", ODD_CASES)
def test_matches_sql_on_odd_tables(spark, odd_dir, fresh_warehouse, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, odd_dir).toPandas(), duckdb_frame(sql, odd_dir))
