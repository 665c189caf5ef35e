"""Visits, purchase paths, abandoned carts and traffic revisions against direct computations on made-up events."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from cartwheel.operators.item_journeys import abandoned_carts, pair_seconds, purchase_paths
from cartwheel.operators.restatements import traffic_revisions
from cartwheel.operators.visits import session_metrics, visits

EVENTS = "user_id bigint, item_id bigint, behavior_type string, timestamp bigint"
NOON = 1_788_264_000  # 2026-09-01 12:00 UTC
WEEK = 604_800


def _day(at: int) -> str:
    return dt.datetime.fromtimestamp(at, dt.UTC).strftime("%Y-%m-%d")


@pytest.fixture(scope="module")
def events():
    chance = random.Random(8)
    rows = [
        (
            chance.choice([1, 1, 1, 2, 3]),
            chance.choice([10, 10, 11]),
            chance.choice(["pv", "pv", "fav", "cart", "buy"]),
            NOON + chance.choice([0, 1799, 1800, 1801, 3600, WEEK, WEEK + 1]) + chance.choice([0, 0, 1, 86_400]) * chance.randrange(9),
        )
        for _ in range(250)
    ]
    return rows + rows[:20]


def test_visits_split_at_long_pauses_only(spark):
    late = NOON + 43_000  # 23:56:40
    rows = [(1, 5, "pv", NOON), (1, 5, "pv", NOON + 1800), (1, 5, "buy", NOON + 3601), (2, 5, "pv", late), (2, 6, "pv", late + 1500)]
    found = visits(spark.createDataFrame(rows, EVENTS)).collect()
    assert sorted((v.user_id, v.first_at, v.last_at, v.events, v.views, v.buys) for v in found) == [
        (1, NOON, NOON + 1800, 2, 2, 0),
        (1, NOON + 3601, NOON + 3601, 1, 0, 1),
        (2, late, late + 1500, 2, 2, 0),
    ]


def test_session_metrics_equal_a_walk_through_each_users_events(spark, events):
    by_user = defaultdict(list)
    for user, _, kind, at in sorted(events, key=lambda e: e[3]):
        runs = by_user[user]
        if not runs or at - runs[-1][-1][0] > 1800:
            runs.append([])
        runs[-1].append((at, kind))
    by_day = defaultdict(list)
    for run in (run for runs in by_user.values() for run in runs):
        by_day[_day(run[0][0])].append(run)
    found = {r.dt: r for r in session_metrics(visits(spark.createDataFrame(events, EVENTS))).collect()}
    assert set(found) == set(by_day)
    for day, runs in by_day.items():
        viewed = [run for run in runs if any(kind == "pv" for _, kind in run)]
        views = sum(kind == "pv" for run in runs for _, kind in run)
        bounced = sum(len(run) == 1 for run in viewed)
        assert found[day].sessions == len(runs)
        assert found[day].bounce_rate == pytest.approx(bounced / len(viewed) if viewed else 0)
        assert found[day].avg_views == pytest.approx(views / len(runs))
        assert found[day].avg_seconds == pytest.approx(sum(run[-1][0] - run[0][0] for run in runs) / len(runs))
        assert found[day].buy_rate == pytest.approx(sum(any(k == "buy" for _, k in run) for run in runs) / len(runs))


def test_purchase_paths_equal_a_search_through_all_touches(spark, events):
    rows = events + [(7, 1, "buy", NOON), (8, 1, "pv", NOON), (8, 1, "buy", NOON), (9, 1, "cart", NOON), (9, 1, "buy", NOON + WEEK)]
    rows += [(10, 1, "pv", NOON), (10, 1, "buy", NOON + WEEK + 1)]
    expected = defaultdict(list)
    for user, item, kind, at in rows:
        if kind == "buy":
            touches = [(t, k) for u, i, k, t in rows if (u, i) == (user, item) and k != "buy" and at - WEEK <= t <= at]
            kinds = {"pv" if k == "pv" else "kept" for _, k in touches}
            path = {"pv": "view", "kept": "fav_cart"}[kinds.pop()] if len(kinds) == 1 else "view_fav_cart" if kinds else "direct"
            expected[_day(at), path].append((at - min(touches)[0]) / 3600 if touches else None)
    found = purchase_paths(pair_seconds(spark.createDataFrame(rows, EVENTS))).collect()
    assert {(r.dt, r.path): r.purchases for r in found} == {key: len(waits) for key, waits in expected.items()}
    for row in found:
        waits = expected[row.dt, row.path]
        assert row.avg_hours is None if row.path == "direct" else row.avg_hours == pytest.approx(sum(waits) / len(waits))


def test_a_purchase_in_the_second_of_the_cart_addition_counts(spark):
    rows = [
        (1, 1, "cart", NOON), (1, 1, "buy", NOON),
        (2, 1, "cart", NOON), (2, 1, "buy", NOON - 1), (2, 1, "pv", NOON), (2, 1, "pv", NOON + 5), (2, 1, "pv", NOON + 5),
        (3, 1, "cart", NOON), (3, 1, "buy", NOON + 9), (3, 1, "cart", NOON + 10),
        (4, 1, "pv", NOON),
    ]
    found = abandoned_carts(pair_seconds(spark.createDataFrame(rows, EVENTS)), "2026-09-03").collect()
    assert sorted(map(tuple, found)) == [(2, 1, "2026-09-01", 2, 2), (3, 1, "2026-09-01", 2, 0)]


def test_revisions_equal_recounts_of_all_lines_so_far(spark):
    chance = random.Random(2)
    days, arrivals = ["2026-09-01", "2026-09-02"], ["2026-09-02", "2026-09-03", "2026-09-05"]
    rows = [(chance.choice(days), chance.choice(arrivals), chance.randrange(12), chance.choice(["pv", "buy"])) for _ in range(60)]
    found = traffic_revisions(spark.createDataFrame(rows, "dt string, arrival_date string, user_id bigint, behavior_type string"))
    expected = []
    for day in days:
        before = (None, None)
        for number, arrival in enumerate(sorted({r[1] for r in rows if r[0] == day}), start=1):
            known = [r for r in rows if r[0] == day and r[1] <= arrival]
            now = sum(r[3] == "pv" for r in known), len({r[2] for r in known})
            expected.append((day, arrival, number, now[0], before[0], now[1], before[1]))
            before = now
    assert sorted(map(tuple, found.collect())) == expected
