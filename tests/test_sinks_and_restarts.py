"""Sinks replace exactly their partitions; reruns, redeliveries and restarts change nothing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cartwheel.jobs import landing as landing_jobs
from cartwheel.jobs import layers, rfm as rfm_jobs, streams
from cartwheel.jobs.common import raw_log, warehouse
from cartwheel.plans import incremental
from cartwheel.plans.buyer_days import merge_days, states_by_merge
from cartwheel.plans.catalog import database_name, list_partitions
from cartwheel.plans.state_merge import merge_buyer_state, segment_state
from cartwheel.schemas import DETAIL
from cartwheel.operators.clean import clean_events
from cartwheel.sources.warehouse import Warehouse
from cartwheel.streaming.sinks import newest_rows, write_changes


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_daily_clean_replaces_only_its_day(spark, small_dir, fresh_warehouse):
    wh = warehouse(spark, small_dir)
    backfilled = layers.clean_detail_backfill(spark, small_dir)
    before_other = _sorted(backfilled.where("dt <> '2026-09-15'"))
    day = _sorted(layers.clean_detail_daily(spark, small_dir))
    again = _sorted(layers.clean_detail_daily(spark, small_dir))
    assert day == again
    table = wh.read(DETAIL.name)
    assert _sorted(table.where("dt <> '2026-09-15'").select(*backfilled.columns)) == before_other
    assert len(_sorted(table.where("dt = '2026-09-15'"))) == len(day)


def test_empty_day_clears_its_partition(spark, small_dir, fresh_warehouse):
    wh = warehouse(spark, small_dir)
    layers.clean_detail_backfill(spark, small_dir)
    empty = clean_events(raw_log(spark, small_dir)).where(F.lit(False))
    wh.overwrite_partition(empty, DETAIL.name, "2026-09-15")
    assert wh.read(DETAIL.name, "2026-09-15", "2026-09-15").count() == 0
    assert wh.read(DETAIL.name, "2026-09-16", "2026-09-16").count() > 0


def test_backfill_rerun_gives_identical_tables(spark, small_dir, fresh_warehouse):
    first = _sorted(layers.backfill_all_layers(spark, small_dir))
    second = _sorted(layers.backfill_all_layers(spark, small_dir))
    assert first == second


def test_incremental_load_is_batching_independent_and_restartable(spark, small_dir, fresh_warehouse):
    lines = landing_jobs.landing_lines(spark, small_dir)
    whole = warehouse(spark, small_dir)
    incremental.run_incremental(whole, lines, batches=1)
    one = _sorted(incremental.loaded_detail(whole))
    batched = Warehouse(spark, whole.root + "_batched")
    incremental.run_incremental(batched, lines, batches=4)
    four = _sorted(incremental.loaded_detail(batched))
    assert one == four
    # A rerun finds nothing pending and leaves the table as it was.
    assert incremental.process_batch(batched, lines) == 0
    assert _sorted(incremental.loaded_detail(batched)) == four
    assert len(four) == len({(r[0], r[1]) for r in four})


def test_a_load_that_stops_before_its_record_is_done_again(spark, small_dir, fresh_warehouse, monkeypatch):
    lines = landing_jobs.landing_lines(spark, small_dir)
    cutoff = incremental.arrival_cutoffs(lines, 3)
    wh, write = warehouse(spark, small_dir), incremental.write_batch
    incremental.process_batch(wh, lines, cutoff[0])
    before = _sorted(incremental.raw_lines(wh))

    def stop_at_the_record(wh, table, *rest):
        if table == incremental.PROCESSED:
            raise InterruptedError
        write(wh, table, *rest)

    monkeypatch.setattr(incremental, "write_batch", stop_at_the_record)
    with pytest.raises(InterruptedError):
        incremental.process_batch(wh, lines, cutoff[1])
    assert _sorted(incremental.raw_lines(wh)) == before
    monkeypatch.setattr(incremental, "write_batch", write)
    assert incremental.process_batch(wh, lines) > 0
    apart = Warehouse(spark, wh.root + "_apart")
    incremental.run_incremental(apart, lines)
    for table in (incremental.raw_lines, incremental.loaded_detail, incremental.quarantined_lines):
        assert _sorted(table(wh)) == _sorted(table(apart))


def test_a_repeated_micro_batch_replaces_its_own_rows_only(spark, fresh_warehouse):
    wh = Warehouse(spark, fresh_warehouse)
    write = write_changes(wh, "totals")
    changes = lambda *rows: spark.createDataFrame(rows, "user_id bigint, n bigint")
    write(changes((1, 1), (2, 1)), 0)
    write(changes((1, 3), (None, 1)), 1)
    write(changes((1, 3), (None, 1)), 1)
    found = newest_rows(wh, "totals", "user_id bigint, n bigint", ["user_id"])
    assert _sorted(found) == [(1, 3), (2, 1), (None, 1)]


def test_state_merge_is_idempotent(spark, small_dir, fresh_warehouse):
    wh = warehouse(spark, small_dir)
    detail = clean_events(raw_log(spark, small_dir))
    first = _sorted(segment_state(merge_buyer_state(wh, detail)))
    # Merging the last day again changes nothing.
    last_day = detail.agg(F.max("dt")).first()[0]
    again = _sorted(segment_state(merge_buyer_state(wh, detail.where(F.col("dt") == last_day))))
    assert first == again
    assert first == _sorted(rfm_jobs.rfm_state_merge(spark, small_dir))


def test_a_replayed_day_replaces_its_purchases(spark, fresh_warehouse):
    wh = Warehouse(spark, fresh_warehouse)
    detail = lambda *rows: spark.createDataFrame([(u, "buy", d) for u, d in rows], "user_id bigint, behavior_type string, dt string")
    merge_days(wh, detail((1, "2026-09-01"), (1, "2026-09-03"), (2, "2026-09-03")), ["2026-09-03", "2026-09-01"])
    merge_days(wh, detail((1, "2026-09-03"), (1, "2026-09-03")), ["2026-09-03"])
    found = {(r.merge_no, r.user_id): (r.last_buy_dt, r.f_value, r.r_value) for r in states_by_merge(wh).collect()}
    assert found == {
        (1, 1): ("2026-09-03", 2, 0),
        (2, 1): ("2026-09-03", 3, 0),
        (3, 1): ("2026-09-03", 3, 0),
    }


def test_day_by_day_merge_equals_one_merge(spark, small_dir, fresh_warehouse):
    detail = clean_events(raw_log(spark, small_dir)).cache()
    days = sorted(r[0] for r in detail.select("dt").distinct().where("dt between '2026-08-01' and '2026-08-06'").collect())
    part = detail.where(F.col("dt") <= days[-1])
    whole = _sorted(segment_state(merge_buyer_state(Warehouse(spark, fresh_warehouse + "/a"), part)))
    wh = Warehouse(spark, fresh_warehouse + "/b")
    state = None
    for d in days:
        state = merge_buyer_state(wh, detail.where(F.col("dt") == d))
    assert _sorted(segment_state(state)) == whole
    detail.unpersist()


def test_stream_restart_does_not_double_count(spark, small_dir, fresh_warehouse):
    first = _sorted(streams.stream_traffic_by_day(spark, small_dir))
    second = _sorted(streams.stream_traffic_by_day(spark, small_dir))
    assert first == second
    state1 = _sorted(streams.stream_user_buy_state(spark, small_dir))
    assert state1 == _sorted(streams.stream_user_buy_state(spark, small_dir))
    ingest1 = _sorted(streams.stream_landing_ingest(spark, small_dir))
    assert ingest1 == _sorted(streams.stream_landing_ingest(spark, small_dir))
    assert len(ingest1) == len({(r[0], r[1]) for r in ingest1})


def test_expiry_drops_old_partitions_from_the_catalog(spark, small_dir, fresh_warehouse):
    layers.backfill_all_layers(spark, small_dir)
    plan = layers.expire_partitions(spark, small_dir)
    expired = {r["dt"] for r in plan.where("expired").collect()}
    assert "2026-09-08" in expired and "2026-09-09" not in expired
    db = database_name(warehouse(spark, small_dir))
    left = set(list_partitions(spark, f"{db}.dws_traffic_metrics_daily"))
    assert not (left & expired)
    # Neither a new registration nor a read by path brings them back.
    layers.create_warehouse_tables(spark, small_dir)
    assert set(list_partitions(spark, f"{db}.dws_traffic_metrics_daily")) == left
    assert {r.dt for r in warehouse(spark, small_dir).read("dws_traffic_metrics_daily").collect()} == left
    detail_days = set(list_partitions(spark, f"{db}.dwd_user_behavior_detail"))
    assert expired <= detail_days


def test_warehouse_tables_are_created_idempotently_and_described(spark, small_dir, fresh_warehouse):
    first = layers.create_warehouse_tables(spark, small_dir)
    again = layers.create_warehouse_tables(spark, small_dir)
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, again.collect()))
    rows = first.collect()
    tables = {r["table_name"] for r in rows}
    assert len(tables) == 11 and "ods_user_behavior_sync" in tables
    partitioned = {r["table_name"] for r in rows if r["column_name"] == "dt" and r["is_partition"]}
    assert partitioned == tables - {"ods_user_behavior_sync"}
    assert all(r["comment"] for r in rows) and all(r["table_comment"] for r in rows)
    detail_types = {r["column_name"]: r["data_type"] for r in rows if r["table_name"] == "dwd_user_behavior_detail"}
    assert detail_types["event_hour"] == "int" and detail_types["user_id"] == "bigint"
