"""A hand-checkable behaviour log covering every boundary of the metric definitions.

The rows are made up for the test; the expected values were worked out by hand.
"""

from __future__ import annotations

import calendar
import datetime as dt
from fractions import Fraction

import pytest

from cartwheel.operators import baskets, daily_metrics as dm, items, rfm
from cartwheel.operators.clean import clean_events, invalid_event_reasons
from cartwheel.schemas import RAW_SCHEMA


def _epoch(text: str) -> int:
    return calendar.timegm(dt.datetime.fromisoformat(text).timetuple())


# (user, item, category, behaviour, UTC time, repeats); made up for the test.
ROWS = [
    (1, 10, 100, "pv", "2017-11-25 00:00:00", 2),
    (1, 10, 100, "cart", "2017-11-25 01:00:00", 1),
    (1, 10, 100, "buy", "2017-11-25 02:00:00", 5),
    (2, 10, 100, "pv", "2017-11-25 03:00:00", 1),
    (2, 20, 100, "buy", "2017-11-25 04:00:00", 1),
    (3, 30, 200, "fav", "2017-11-25 05:00:00", 1),
    (3, 30, 200, "buy", "2017-11-25 06:00:00", 1),
    (4, 20, 100, "pv", "2017-11-25 23:59:59", 1),
    (4, 20, 100, "fav", "2017-11-25 23:59:59", 1),
    (1, 10, 100, "pv", "2017-11-26 00:00:00", 1),
    (2, 10, 100, "buy", "2017-11-28 12:00:00", 1),
    (3, 30, 200, "cart", "2017-12-02 12:00:00", 1),
    (1, 10, 100, "pv", "2017-12-24 12:00:00", 1),
    (1, 10, 100, "pv", "2017-12-25 12:00:00", 1),
    (4, 20, 100, "pv", "2017-12-26 12:00:00", 1),
    (None, 10, 100, "pv", "2017-11-25 00:00:00", 1),
    (5, 0, 100, "pv", "2017-11-25 00:00:00", 1),
    (5, 10, 100, "click", "2017-11-25 00:00:00", 1),
    (5, 10, 100, "pv", "1970-01-01 00:00:00", 1),
]


@pytest.fixture(scope="module")
def detail(spark):
    rows = [(u, i, c, b, _epoch(t)) for u, i, c, b, t, n in ROWS for _ in range(n)]
    raw = spark.createDataFrame(rows, RAW_SCHEMA)
    return raw, clean_events(raw)


def _by_day(df, cols):
    return {r["dt"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_cleaning_keeps_twenty_rows_and_counts_rejects(detail):
    raw, d = detail
    assert raw.count() == 24
    assert d.count() == 20
    reasons = {r["reason"]: r["row_count"] for r in invalid_event_reasons(raw).collect()}
    assert reasons == {
        "user_id_null": 1,
        "item_id_not_positive": 1,
        "behavior_type_unknown": 1,
        "timestamp_not_positive": 1,
    }
    last_second = d.where("user_id = 4 and behavior_type = 'fav'").first()
    assert (last_second["dt"], last_second["event_hour"]) == ("2017-11-25", 23)


def test_traffic_and_funnel(detail):
    _, d = detail
    act = dm.user_day_activity(d)
    traffic = _by_day(dm.traffic_metrics(act), ["pv", "uv", "bounce_rate"])
    assert traffic["2017-11-25"][:2] == (4, 4)
    assert traffic["2017-11-25"][2] == pytest.approx(2 / 3)
    assert traffic["2017-11-26"] == (1, 1, 1.0)
    assert traffic["2017-11-28"] == (0, 1, 0.0)
    funnel = _by_day(dm.funnel_metrics(act), ["pv_uv", "fav_cart_uv", "buy_uv"])
    assert funnel["2017-11-25"] == (3, 2, 1)
    assert funnel["2017-11-26"] == (1, 0, 0)
    assert funnel["2017-12-02"] == (0, 0, 0)


def test_retention_exact_day(detail):
    _, d = detail
    ret = _by_day(dm.retention_metrics(dm.user_day_activity(d)), ["active_uv", "retention_1d", "retention_3d", "retention_7d"])
    assert ret["2017-11-25"] == (4, 0.25, 0.25, 0.25)
    assert ret["2017-12-24"] == (1, 1.0, 0.0, 0.0)
    assert ret["2017-12-26"] == (1, 0.0, 0.0, 0.0)


def test_repurchase_active_users_and_all_buyers(detail):
    _, d = detail
    m5 = _by_day(dm.repurchase_metrics(dm.user_day_activity(d)), ["buy_user_uv", "repurchase_user_uv"])
    d4 = _by_day(dm.repurchase_all_buyers(d), ["buy_user_uv", "repurchase_user_uv"])
    expected_m5 = {
        "2017-11-25": (3, 1), "2017-11-26": (1, 1), "2017-11-28": (1, 1), "2017-12-02": (1, 0),
        "2017-12-24": (1, 1), "2017-12-25": (0, 0), "2017-12-26": (0, 0),
    }
    expected_d4 = {
        "2017-11-25": (3, 1), "2017-11-26": (3, 1), "2017-11-28": (3, 2), "2017-12-02": (3, 2),
        "2017-12-24": (3, 2), "2017-12-25": (1, 0), "2017-12-26": (1, 0),
    }
    assert m5 == expected_m5
    assert d4 == expected_d4


def test_rfm_history_and_snapshot(detail):
    _, d = detail
    hist = rfm.rfm_history(d)
    assert hist.count() == 21
    got = {(r["dt"], r["user_id"]): (r["r_value"], r["f_value"], r["segment_label"]) for r in hist.collect()}
    assert got[("2017-12-25", 1)] == (30, 5, "重要价值客户")
    assert got[("2017-12-25", 2)] == (27, 2, "重要发展客户")
    assert got[("2017-12-25", 3)] == (30, 1, "重要发展客户")
    assert got[("2017-12-26", 1)] == (31, 5, "重要保持客户")
    assert got[("2017-12-26", 2)] == (28, 2, "重要发展客户")
    assert got[("2017-12-26", 3)] == (31, 1, "一般客户")
    snap = {r["user_id"]: (r["r_value"], r["f_value"]) for r in rfm.rfm_snapshot(d, "2017-12-26").collect()}
    assert snap == {1: (31, 5), 2: (28, 2), 3: (31, 1)}
    counts = rfm.rfm_segment_counts(hist)
    spans = rfm.rfm_segment_counts_from_spans(d)
    assert counts.exceptAll(spans).count() == 0 and spans.exceptAll(counts).count() == 0
    last = {r["segment_label"]: r["user_cnt"] for r in spans.where("dt = '2017-12-26'").collect()}
    assert last == {"重要保持客户": 1, "重要发展客户": 1, "一般客户": 1}


def test_item_ranks_with_ties_and_placeholders(detail):
    _, d = detail
    hist = items.item_rank_history(d).collect()
    day1 = sorted((r["item_id"], r["buy_cnt"], r["buy_user_cnt"], r["item_rank"]) for r in hist if r["dt"] == "2017-11-25")
    assert day1 == [(10, 5, 1, 1), (20, 1, 1, 2), (30, 1, 1, 2)]
    placeholders = [r for r in hist if r["item_id"] is None]
    assert len(placeholders) == 5
    assert all(r["buy_cnt"] is None and r["item_rank"] is None for r in placeholders)
    top2 = items.top_items(items.item_rank_history(d), 2).where("dt = '2017-11-25'")
    assert top2.count() == 3


def test_co_purchase_rules(detail):
    _, d = detail
    rules = {(r["item_a"], r["item_b"]): r for r in baskets.association_rules(d, "item_id", 100, "item_a", "item_b").collect()}
    assert set(rules) == {(10, 20), (20, 10)}
    a = rules[(10, 20)]
    b = rules[(20, 10)]
    assert Fraction(a["support"]).limit_denominator(100) == Fraction(1, 3)
    assert a["confidence"] == pytest.approx(0.5)
    assert a["lift"] == pytest.approx(1.5)
    assert b["confidence"] == pytest.approx(1.0)
    assert b["lift"] == pytest.approx(1.5)
