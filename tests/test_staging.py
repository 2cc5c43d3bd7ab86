"""Staging rules on hand-built rows, and the whole staging job against DuckDB SQL."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from pathlib import Path

import duckdb

from runsight.operators import staging
from runsight.sources import scan_query_history, table_path
from tests.helpers import BASE, history, record, tag

AS_OF = "2026-12-01 00:00:00"


def staged_by_id(spark, rows, **kw):
    return {r.query_id: r for r in staging.stage_runs(history(spark, rows), AS_OF, **kw).collect()}


def test_slow_flags_and_queue_wait_boundaries(spark):
    rows = [
        record("a", elapsed_ms=300_000),
        record("b", elapsed_ms=300_001),
        record("c", elapsed_ms=600_000),
        record("d", elapsed_ms=600_001),
        record("e", queued_overload_time=30_000),
        record("f", queued_overload_time=30_001),
    ]
    out = staged_by_id(spark, rows)
    assert [out[k].slow_run_flag for k in "abcd"] == [None, "slow", "slow", "critical_slow"]
    assert out["e"].had_queue_wait is False and out["f"].had_queue_wait is True
    assert out["b"].total_elapsed_seconds == Decimal("300.001")


def test_spill_is_three_valued_and_gb_rounds_half_up_exactly(spark):
    rows = [
        record("a", bytes_spilled_to_local_storage=0, bytes_spilled_to_remote_storage=0, bytes_scanned=5_368_709),
        record("b", bytes_spilled_to_local_storage=1, bytes_spilled_to_remote_storage=None, bytes_scanned=5_368_710),
        record("c", bytes_spilled_to_local_storage=0, bytes_spilled_to_remote_storage=None, bytes_scanned=134_217_728),
        record("d", bytes_scanned=None),
    ]
    out = staged_by_id(spark, rows)
    assert [out[k].has_spill for k in "abc"] == [False, True, None]
    assert [out[k].gb_scanned for k in "abcd"] == [Decimal("0.00"), Decimal("0.01"), Decimal("0.13"), None]


def test_tag_filter_keeps_only_strict_project_tags(spark):
    multi_line = '{\n  "app": "dbt",\n  "node_name": "m2",\n  "node_resource_type": "seed",\n  "invocation_id": "i"\n}'
    rows = [
        record("null", query_tag=None),
        record("empty", query_tag=""),
        record("single_quotes", query_tag="{'app': 'dbt', 'node_name': 'x', 'node_resource_type': 'model'}"),
        record("truncated", query_tag='{"app": "dbt", "node_name": "x", "node_resource'),
        record("upper_app", query_tag=tag(app="DBT")),
        record("operation", query_tag=tag(rtype="operation")),
        record("trailing", query_tag=tag() + " tail"),
        record("multi_line", query_tag=multi_line),
        record("full", query_tag=tag(materialized="table", full_refresh=True, node_id="model.p.m1")),
    ]
    rows[0]["query_tag"] = None
    out = staged_by_id(spark, rows)
    assert set(out) == {"multi_line", "full"}
    m = out["multi_line"]
    assert (m.dbt_model_name, m.dbt_resource_type, m.dbt_materialization, m.is_full_refresh) == ("m2", "seed", None, None)
    f = out["full"]
    assert (f.dbt_materialization, f.is_full_refresh, f.dbt_node_id) == ("table", True, "model.p.m1")


def test_first_load_bound_is_inclusive_and_latest_record_wins(spark):
    bound = dt.datetime(2026, 11, 1)
    rows = [
        record("at_bound", start=bound),
        record("before", start=bound - dt.timedelta(microseconds=1000)),
        record("x", start=BASE, status="RUNNING", elapsed_ms=None, end=None),
        record("x", start=BASE, status="FAIL", elapsed_ms=5000),
        record("x", start=BASE, status="FAIL", elapsed_ms=5000),
    ]
    rows[2]["end_time"] = None
    out = staged_by_id(spark, rows)
    assert set(out) == {"at_bound", "x"}
    assert out["x"].execution_status == "FAIL" and out["x"].is_failure and not out["x"].is_success
    assert out["x"].run_date == BASE.date() and out["x"].run_hour == BASE.replace(minute=0)


def test_staging_job_matches_duckdb_sql(spark, sf001):
    sql = (Path(staging.__file__).parent / "staged_runs.sql").read_text()
    con = duckdb.connect()
    con.execute(f"CREATE VIEW query_history AS SELECT * FROM '{table_path(sf001, 'query_history')}'")
    expected = con.execute(sql).fetchall()
    cols = [d[0] for d in con.description]
    got = staging.stage_runs(scan_query_history(spark, table_path(sf001, "query_history")), AS_OF)
    got_rows = [tuple(r[c] for c in cols) for r in got.collect()]

    def key(row):
        return row[0]

    assert len(got_rows) == len(expected)
    assert sorted(got_rows, key=key) == sorted(expected, key=key)


def test_results_do_not_depend_on_the_session_time_zone(spark):
    from runsight.operators.quality import history_freshness

    # 2026-11-01 01:30 happens twice in New York; naive timestamps must not care.
    rows = [record("a", start=dt.datetime(2026, 11, 1, 1, 30)), record("b", start=dt.datetime(2026, 11, 30, 23, 59))]
    before = spark.conf.get("spark.sql.session.timeZone")
    out = {}
    try:
        for tz in ["UTC", "America/New_York"]:
            spark.conf.set("spark.sql.session.timeZone", tz)
            log = history(spark, rows)
            staged_rows = sorted(tuple(r) for r in staging.stage_runs(log, AS_OF).select("query_id", "run_hour", "run_date").collect())
            out[tz] = (staged_rows, history_freshness(log, AS_OF).first().lag_minutes)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert out["UTC"] == out["America/New_York"]
    assert out["UTC"][0][0][1] == dt.datetime(2026, 11, 1, 1, 0)


def test_only_shared_keys_are_sorted_for_the_latest_record(spark):
    rows = [("a", 1), ("b", None), ("b", 2), ("b", 1), ("c", 3), ("c", 3), (None, 1), (None, 2)]
    records = spark.createDataFrame(rows, "query_id string, end_time int")
    found = staging.latest_stored_record(records)
    assert sorted(map(tuple, found.collect()), key=str) == sorted([("a", 1), ("b", 2), ("c", 3), (None, 2)], key=str)
    assert sorted(map(str, found.collect())) == sorted(map(str, staging.latest_record(records).collect()))
