"""Streaming jobs converge on the batch result whatever the arrival order, and survive restarts."""

from __future__ import annotations

import datetime as dt
import uuid

from runsight.operators import incidents as inc
from runsight.operators import staging
from runsight.plans.store import MonitorStore, work_root
from runsight.streaming import monitor
from tests.helpers import history, record

T0 = dt.datetime(2026, 11, 25, 8, 0)


def log_rows():
    return [
        record("a", start=T0, status="RUNNING", elapsed_ms=None, end=None, bytes_spilled_to_local_storage=None),
        record("a", start=T0, status="SUCCESS", elapsed_ms=500_000),
        record("b", start=T0 + dt.timedelta(minutes=5), status="FAIL", error_message="Statement timed out"),
        record("b", start=T0 + dt.timedelta(minutes=5), status="FAIL", error_message="Statement timed out"),
        record("c", start=T0 + dt.timedelta(hours=1), elapsed_ms=100, warehouse_name=None),
        record("d", start=T0, elapsed_ms=100, bytes_spilled_to_remote_storage=3),
    ]


def write_files(spark, folder, order):
    rows = log_rows()
    rows[0]["end_time"] = None
    df = history(spark, rows)
    for n, idx in enumerate(order):
        history(spark, [rows[i] for i in idx]).coalesce(1).write.mode("overwrite").parquet(f"{folder}/part{n}")
    return df


def run(spark, order, job):
    root = f"{work_root(spark)}/runsight-test-stream-{uuid.uuid4().hex}"
    batch = write_files(spark, f"{root}/in", order)
    store = MonitorStore(spark, f"{root}/store")
    stream = monitor.read_history_stream(spark, f"{root}/in/*", files_per_batch=1)
    return batch, job(store, stream, f"{root}/checkpoint"), store, root


def test_stream_staging_equals_batch_staging_in_any_order(spark):
    for order in ([[0, 2, 4], [1, 3, 5]], [[1, 3, 5], [0, 2, 4]], [[5], [1], [0], [2, 3, 4]]):
        batch, got, _, _ = run(spark, order, monitor.stream_staged_runs)
        expected = staging.stage_runs(batch, days=None)
        assert sorted(got.collect()) == sorted(expected.select(*got.columns).collect())


def test_stream_incidents_follow_the_final_record(spark):
    batch, got, _, _ = run(spark, [[0], [2, 3, 4, 5], [1]], monitor.stream_new_incidents)
    out = {r.query_id: r for r in got.collect()}
    assert set(out) == {"a", "b", "d"}
    assert out["a"].slow_run_flag == "slow" and out["a"].execution_status == "SUCCESS"
    assert out["b"].failure_category == "timeout"
    assert got.columns == inc.INCIDENT_COLUMNS


def test_restart_from_checkpoint_changes_nothing(spark):
    root = f"{work_root(spark)}/runsight-test-restart-{uuid.uuid4().hex}"
    write_files(spark, f"{root}/in", [[0, 2], [1, 3]])
    store = MonitorStore(spark, f"{root}/store")
    first = monitor.stream_warehouse_hourly_load(
        store, monitor.read_history_stream(spark, f"{root}/in/*", files_per_batch=1), f"{root}/checkpoint"
    ).collect()
    again = monitor.stream_warehouse_hourly_load(
        store, monitor.read_history_stream(spark, f"{root}/in/*", files_per_batch=1), f"{root}/checkpoint"
    ).collect()
    assert sorted(first) == sorted(again)
    totals = {(r.warehouse_name, r.run_hour): r.statements for r in first}
    assert totals[("WH", T0.replace(minute=0))] == 2


def test_incident_is_withdrawn_when_the_final_record_is_clean(spark):
    root = f"{work_root(spark)}/runsight-test-withdraw-{uuid.uuid4().hex}"
    early = record("z", start=T0, status="RUNNING", elapsed_ms=None, end=None, bytes_spilled_to_local_storage=7)
    early["end_time"] = None
    final = record("z", start=T0, status="SUCCESS", elapsed_ms=2000)
    other = record("y", start=T0, status="FAIL", error_message="Out of memory")
    history(spark, [early, other]).coalesce(1).write.parquet(f"{root}/in/part0")
    history(spark, [final]).coalesce(1).write.parquet(f"{root}/in/part1")
    store = MonitorStore(spark, f"{root}/store")
    got = monitor.stream_new_incidents(
        store, monitor.read_history_stream(spark, f"{root}/in/*", files_per_batch=1), f"{root}/checkpoint"
    )
    assert {r.query_id: r.failure_category for r in got.collect()} == {"y": "warehouse_too_small"}


def test_stream_monitor_health_equals_batch_health(spark):
    from runsight.operators import marts

    batch, health, store, _ = run(spark, [[0, 4], [2, 3, 5], [1]], lambda st, sm, cp: monitor.stream_monitor(st, sm, cp, "2026-12-01 00:00:00"))
    staged = staging.stage_runs(batch, days=None)
    expected = marts.model_health(marts.run_metrics(staged, inc.enrich_incidents(staged, None)), "2026-12-01 00:00:00")

    def rows(df):
        return sorted((tuple(r) for r in df.select(*marts.HEALTH_COLUMNS).collect()), key=lambda t: tuple(str(v) for v in t))

    assert rows(health) == rows(expected)
    assert {r.query_id for r in monitor.read_incidents(store).collect()} == {"a", "b", "d"}


def test_a_first_batch_needs_no_join_with_its_own_statements(spark):
    store = MonitorStore.create(spark, "t-first")
    first = monitor.upsert_staged(store, history(spark, log_rows()))
    assert monitor._unless_all(store, first) is None
    later = monitor.upsert_staged(store, history(spark, [record("e", start=T0)]))
    assert [r.query_id for r in monitor._rows_of(monitor.loads.read_staged(store), monitor._unless_all(store, later)).collect()] == ["e"]
