"""Values at the edge of what the jobs accept, in rows made up for the tests."""

from __future__ import annotations

from collections import Counter

from cartwheel.operators.baskets import frequent_itemsets
from cartwheel.operators.clean import clean_events, invalid_event_reasons
from cartwheel.operators.profiles import funnel_percent
from cartwheel.schemas import RAW_SCHEMA


def test_times_after_year_9999_are_rejected(spark):
    times = [1511568000, 253402300799, 253402300800, 2**63 - 1]
    raw = spark.createDataFrame([(1, 2, 3, "pv", t) for t in times], RAW_SCHEMA)
    assert sorted(r["dt"] for r in clean_events(raw).collect()) == ["2017-11-25", "9999-12-31"]
    assert {r["reason"]: r["row_count"] for r in invalid_event_reasons(raw).collect()}["timestamp_not_positive"] == 2


def test_percentages_round_exact_ties_up(spark):
    funnel = spark.createDataFrame([("2026-09-01", 160, 160, 23)], "dt string, pv_uv long, fav_cart_uv long, buy_uv long")
    assert funnel_percent(funnel).first()["overall_pct"] == 14.38


def test_large_shared_baskets_give_sets_of_up_to_three_items(spark):
    rows = [(user, item, "buy") for user in (1, 2) for item in range(40)] + [(3, 99, "buy")]
    sets = frequent_itemsets(spark.createDataFrame(rows, "user_id long, item_id long, behavior_type string")).collect()
    assert Counter(r["set_size"] for r in sets) == {1: 40, 2: 780, 3: 9880}
    assert all(r["buyers"] == 2 and list(r["items"]) == sorted(set(r["items"])) for r in sets)
