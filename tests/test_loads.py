"""Incremental loads: strict and look-back marks, upsert idempotency, the hourly replay."""

from __future__ import annotations

import datetime as dt

from runsight.plans import loads, refresh
from runsight.plans.search_index import SegmentedIndex
from runsight.plans.store import MonitorStore
from tests.helpers import history, record

T0 = dt.datetime(2026, 11, 19, 20, 0)
SPLIT = "2026-11-20 00:00:00"


def rows():
    h = dt.timedelta(hours=1)
    return [
        record("early1", start=T0, elapsed_ms=1000),
        record("early2", start=T0 + 2 * h, elapsed_ms=1000),
        # in flight at the split, final version arrives later
        record("long", start=T0 + h, status="RUNNING", elapsed_ms=None, end=None),
        record("long", start=T0 + h, status="SUCCESS", elapsed_ms=int(4.5 * 3600 * 1000)),
        # started just before the mark but arrived after the split
        record("late", start=T0 + 2 * h - dt.timedelta(minutes=30), elapsed_ms=int(3 * 3600 * 1000)),
        # started well before the mark, arrived after the split
        record("very_late", start=T0 - 3 * h, elapsed_ms=int(8 * 3600 * 1000)),
        record("new1", start=T0 + 5 * h, elapsed_ms=1000, status="FAIL"),
        record("new1", start=T0 + 5 * h, elapsed_ms=1000, status="FAIL"),
        record("new2", start=T0 + 6 * h, elapsed_ms=400_000),
    ]


def first_load(spark, name):
    data = rows()
    data[2]["end_time"] = None
    store = MonitorStore.create(spark, name)
    early, late = loads.split_by_arrival(history(spark, data), SPLIT)
    loads.first_load(store, early, SPLIT)
    return store, late


def by_id(df):
    return {r.query_id: r for r in df.collect()}


def test_strict_mark_skips_late_rows(spark):
    store, late = first_load(spark, "t-strict")
    assert loads.high_water_mark(store) == T0 + dt.timedelta(hours=2)
    out = by_id(loads.incremental_load(store, late))
    assert out["long"].execution_status == "RUNNING"
    assert "late" not in out and "very_late" not in out
    assert {"new1", "new2", "early1", "early2"} <= set(out)


def test_lookback_repairs_in_flight_rows_and_is_idempotent(spark):
    store, late = first_load(spark, "t-lookback")
    once = by_id(loads.incremental_load(store, late, dt.timedelta(hours=2)))
    assert once["long"].execution_status == "SUCCESS"
    assert "late" in once and "very_late" not in once
    twice = by_id(loads.incremental_load(store, late, dt.timedelta(hours=2)))
    assert sorted(once) == sorted(twice)
    assert all(once[k].asDict() == twice[k].asDict() for k in once)


def test_append_keeps_repeated_deliveries(spark):
    store, late = first_load(spark, "t-append")
    out = loads.append_problem_runs(store, late).collect()
    ids = sorted(r.query_id for r in out)
    assert ids.count("new1") == 2 and ids.count("new2") == 1


def test_missed_by_mark_lists_late_starters(spark):
    store, late = first_load(spark, "t-missed")
    mark = loads.high_water_mark(store)
    out = by_id(loads.missed_by_mark(loads.read_staged(store), late, mark))
    assert set(out) == {"long", "late", "very_late"}
    assert out["long"].stored_status == "RUNNING" and out["late"].stored_status is None


def test_windowed_replay_equals_hour_by_hour_loads(spark):
    end = "2026-11-20 12:00:00"
    store_a, late = first_load(spark, "t-replay-a")
    replayed = by_id(loads.replay_hourly(store_a, late, SPLIT, end))

    store_b, late_b = first_load(spark, "t-replay-b")
    start = dt.datetime.fromisoformat(SPLIT)
    for k in range(1, 13):
        t = start + dt.timedelta(hours=k)
        arrived = loads.arrival_time()
        seen = late_b.filter((arrived >= loads.ts(t - dt.timedelta(hours=1))) & (arrived < loads.ts(t)))
        loads.incremental_load(store_b, seen, dt.timedelta(hours=2))
    looped = by_id(loads.read_staged(store_b))
    assert sorted(replayed) == sorted(looped)
    assert all(replayed[k].asDict() == looped[k].asDict() for k in looped)


def test_hourly_task_adds_new_problems_in_short_form(spark):
    hour = dt.timedelta(hours=1)
    first = [record("old", start=T0, status="FAIL"), record("fine", start=T0 + hour)]
    later = [
        record("old", start=T0 + 2 * hour, status="FAIL", elapsed_ms=9000),
        record("twice", start=T0 + 3 * hour, status="FAIL", elapsed_ms=2000),
        record("twice", start=T0 + 3 * hour, status="FAIL", elapsed_ms=5000),
        record("good", start=T0 + 3 * hour),
        record("slow", start=T0 + 3 * hour, elapsed_ms=400_000),
    ]
    store = MonitorStore.create(spark, "hourly-task")
    loads.incremental_load(store, history(spark, first))
    before = {r.query_id: r for r in refresh.enrich_pass(store, SPLIT).collect()}

    def echo(df):
        return df.withColumn("model_fix", df.prompt)

    for _ in range(2):
        found = refresh.hourly_task(store, history(spark, later), "2026-12-01 00:00:00", echo).collect()
        after = {r.query_id: r for r in found}
        assert len(found) == len(after) and after.keys() == {"old", "twice", "slow"}
        assert after["old"] == before["old"]
        assert after["twice"].total_elapsed_seconds == 5.0
        assert after["twice"].incident_summary.startswith("dbt model m1 ")
        assert after["twice"].fix_suggestion == (
            "You are a senior data engineer. Provide a 2-3 sentence fix for this dbt incident: " + after["twice"].incident_summary
        ).strip()


def test_refresh_cycle_updates_every_table_and_can_be_repeated(spark):
    store, late = first_load(spark, "t-cycle")
    refresh.enrich_pass(store, SPLIT)
    as_of = "2026-11-21 00:00:00"

    def tables():
        health = refresh.refresh_cycle(store, late, as_of)
        parts = (loads.read_staged(store), store.read(refresh.INCIDENTS), health, SegmentedIndex(store).postings())
        return [sorted(map(str, part.collect())) for part in parts]

    first = tables()
    staged, incidents = by_id(loads.read_staged(store)), by_id(store.read(refresh.INCIDENTS))
    # The failed and the slow statement of the second load are incidents now, with summaries in their final form.
    assert set(incidents) == {k for k, r in staged.items() if r.is_failure or r.slow_run_flag or r.has_spill} >= {"new1", "new2"}
    assert all(r.incident_summary.startswith("Model: ") for r in incidents.values())
    [health] = store.read(refresh.MODEL_HEALTH).collect()
    assert (health.total_runs, health.total_failures, health.max_elapsed_seconds) == (len(staged), 1, 16200.0)
    assert {r.incident_id for r in SegmentedIndex(store).documents().collect()} == {r.incident_id for r in incidents.values()}
    assert tables() == first
