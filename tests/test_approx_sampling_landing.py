"""Approximate jobs against exact counts, the sampler, and the landing line rules."""

from __future__ import annotations

import math
import shutil

import pytest
from pyspark.sql import functions as F

from cartwheel.jobs import common, items, layers, metrics
from cartwheel.plans.sampling import _keyed, _same_path, export_sample, sample_exact
from cartwheel.sources import landing


def _within(approx: int, exact: int, tol: float) -> bool:
    return abs(approx - exact) <= tol * exact


@pytest.mark.parametrize("which", ["small", "medium"])
def test_approx_uv_error_bounds(spark, small_dir, medium_dir, which):
    d = small_dir if which == "small" else medium_dir
    approx = {r["dt"]: r["approx_uv"] for r in metrics.approx_daily_uv(spark, d).collect()}
    exact = {r["dt"]: r["uv"] for r in common.detail(spark, d).groupBy("dt").agg(F.count_distinct("user_id").alias("uv")).collect()}
    assert approx.keys() == exact.keys()
    close = [_within(approx[k], exact[k], 0.10) for k in exact]
    assert sum(close) >= 0.95 * len(close)
    assert all(_within(approx[k], exact[k], 0.25) for k in exact)


def test_approx_item_buyers_error_bounds(spark, medium_dir):
    got = items.approx_item_buyers(spark, medium_dir)
    exact = common.detail(spark, medium_dir).where("behavior_type = 'buy'").groupBy("dt", "item_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("user_id").alias("u")
    )
    rows = got.join(exact, ["dt", "item_id"], "full_outer").collect()
    assert all(r["buy_cnt"] == r["n"] for r in rows)
    close = [_within(r["approx_buyers"], r["u"], 0.10) for r in rows]
    assert sum(close) >= 0.95 * len(close)
    assert all(_within(r["approx_buyers"], r["u"], 0.25) for r in rows)


def test_quantiles_rank_within_tolerance(spark, medium_dir):
    q = {r["dt"]: r for r in metrics.approx_events_per_user_quantiles(spark, medium_dir).collect()}
    per_user = common.detail(spark, medium_dir).groupBy("dt", "user_id").agg(F.count(F.lit(1)).alias("c"))
    counts = {}
    for r in per_user.collect():
        counts.setdefault(r["dt"], []).append(r["c"])
    for day, cs in counts.items():
        cs.sort()
        n = len(cs)
        assert q[day]["users"] == n
        for name, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            target = math.ceil(p * n)
            v = q[day][name]
            ranks = [i + 1 for i, c in enumerate(cs) if c == v]
            assert ranks and min(abs(rk - target) for rk in ranks) <= max(1, 0.01 * n) + 1e-9, (day, name)


def test_sample_is_exact_size_without_replacement_and_repeatable(spark, small_dir, tmp_path):
    raw = common.raw_log(spark, small_dir)
    a = sample_exact(raw, 500, 111)
    b = sample_exact(raw, 500, 111)
    c = sample_exact(raw, 500, 7)
    rows_a, rows_b, rows_c = a.collect(), b.collect(), c.collect()
    assert len(rows_a) == 500
    assert sorted(map(tuple, rows_a), key=str) == sorted(map(tuple, rows_b), key=str)
    assert sorted(map(tuple, rows_a), key=str) != sorted(map(tuple, rows_c), key=str)
    # Never more copies of a row than the input holds.
    # exceptAll keeps multiplicity and treats nulls as equal.
    assert a.exceptAll(raw).count() == 0
    assert sample_exact(raw, 10**9, 1).count() == raw.count()
    export_sample(a, str(tmp_path / "sample"))
    back = spark.read.option("header", True).csv(str(tmp_path / "sample"))
    assert back.columns == raw.columns and back.count() == 500
    with pytest.raises(ValueError):
        export_sample(a, small_dir + "/behavior_log.parquet", forbidden=[small_dir + "/behavior_log.parquet"])
    assert _same_path("file:/a/b/", "/a/b")


def test_sample_job_returns_requested_size(spark, small_dir, fresh_warehouse):
    assert layers.sample_behavior_log(spark, small_dir).count() == 5000


# Delivered lines made up for the test, covering each parsing rule.
LINES = [
    ("landing/dt=2026-08-01/a.csv", 1, "user_id,item_id,category_id,behavior_type,timestamp", "skipped", None),
    ("landing/dt=2026-08-01/a.csv", 2, "\ufeff1,2,3,pv,100", "accepted", None),
    ("landing/dt=2026-08-01/a.csv", 3, "1,2,3,pv,100\r", "accepted", None),
    ("landing/dt=2026-08-01/a.csv", 4, "   ", "skipped", None),
    ("landing/dt=2026-08-01/a.csv", 5, "", "skipped", None),
    ("landing/dt=2026-08-01/a.csv", 6, "1,2,3,pv", "rejected", "field_count"),
    ("landing/dt=2026-08-01/a.csv", 7, "1,2,3,pv,100,9", "rejected", "field_count"),
    ("landing/dt=2026-08-01/a.csv", 8, "1.0e6,2,3,pv,100", "rejected", "bad_number"),
    ("landing/dt=2026-08-01/a.csv", 9, "１２,2,3,pv,100", "rejected", "bad_number"),
    ("landing/dt=2026-08-01/a.csv", 10, "99999999999999999999,2,3,pv,100", "rejected", "bad_number"),
    ("landing/dt=2026-08-01/a.csv", 11, ' 7 , "8" ,,"buy", -5 ', "accepted", None),
    ("landing/dt=2026-08-01/a.csv", 12, "0x1F,2,3,pv,100", "rejected", "bad_number"),
    ("landing/dt=2026-08-01/a.csv", 13, "1,2,3,pv,100\r\r", "rejected", "bad_number"),
    ("landing/dt=2026-08-01/a.csv", 14, "NaN,2,3,pv,100", "rejected", "bad_number"),
    ("landing/dt=2026-08-01/a.csv", 15, "-9223372036854775808,2,3,PV ,100", "accepted", None),
]


def test_landing_line_rules(spark):
    import datetime as dt

    rows = [(f, n, dt.datetime(2026, 8, 2, 3, 0), line) for f, n, line, _, _ in LINES]
    df = spark.createDataFrame(rows, landing.LANDING_SCHEMA)
    parsed = {r["line_no"]: r for r in landing.parse_lines(df).collect()}
    for _, n, _, status, reason in LINES:
        assert (parsed[n]["status"], parsed[n]["reason"]) == (status, reason), n
    r11 = parsed[11]
    assert (r11["user_id"], r11["item_id"], r11["category_id"], r11["behavior_type"], r11["timestamp"]) == (7, 8, None, "buy", -5)
    assert parsed[15]["user_id"] == -(2**63) and parsed[15]["behavior_type"] == "PV"
    assert parsed[2]["user_id"] == 1 and parsed[3]["timestamp"] == 100


def test_redelivery_counts_once(spark):
    import datetime as dt

    first = dt.datetime(2026, 8, 2, 3, 0)
    later = dt.datetime(2026, 8, 4, 3, 0)
    rows = [("landing/dt=2026-08-01/a.csv", 1, t, "1,2,3,pv,100") for t in (first, later)]
    df = spark.createDataFrame(rows, landing.LANDING_SCHEMA)
    parsed = landing.parsed_landing(df).collect()
    assert len(parsed) == 1
    audit = landing.file_audit(df).first()
    assert (audit["deliveries"], audit["lines"], audit["accepted"]) == (2, 1, 1)


def test_range_selection_equals_ordered_limit(spark, medium_dir):
    raw = common.raw_log(spark, medium_dir)
    ordered = _keyed(raw, 5, "").orderBy("_key", "_file", "_pos").limit(20000).select(*raw.columns).collect()
    ranged = sample_exact(raw, 20000, 5).collect()
    assert sorted(map(tuple, ordered), key=repr) == sorted(map(tuple, ranged), key=repr)


def test_sample_stays_the_same_when_the_table_moves(spark, small_dir, tmp_path):
    samples = []
    for place in ("a", "b/c"):
        table = tmp_path / place / "log"
        table.mkdir(parents=True)
        shutil.copy(small_dir + "/behavior_log.parquet", table / "part-0.parquet")
        rows = sample_exact(spark.read.parquet(str(table)), 300, 5, root=str(table)).collect()
        samples.append(sorted(map(tuple, rows), key=repr))
    assert samples[0] == samples[1]


def test_headerless_csv_reads_with_the_fixed_schema(spark, tmp_path):
    from cartwheel.operators.clean import clean_events
    from cartwheel.schemas import RAW_SCHEMA
    from cartwheel.sources.raw_log import ingest_csv

    # Lines made up for the test; the second has a non-numeric item id.
    path = tmp_path / "log.csv"
    path.write_text("1,10,100,pv,1511568000\n2,abc,100,buy,1511568000\n3,30,,fav,1511654400\n", encoding="utf-8")
    df = ingest_csv(spark, str(path))
    assert df.schema == RAW_SCHEMA
    rows = sorted(df.collect(), key=lambda r: r["user_id"])
    assert rows[1]["item_id"] is None and rows[2]["category_id"] is None
    cleaned = clean_events(df).collect()
    assert sorted((r["user_id"], r["dt"]) for r in cleaned) == [(1, "2017-11-25"), (3, "2017-11-26")]
