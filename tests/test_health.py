"""The health mart and the reports over it, on hand-worked cases."""

from __future__ import annotations

import datetime as dt

from runsight.operators import marts, staging
from runsight.operators.investigations import month_over_month
from tests.helpers import history, record

AS_OF = "2026-12-01 00:00:00"


def health_of(spark, rows):
    staged = staging.stage_runs(history(spark, rows), AS_OF)
    return marts.model_health(staged.select(*marts.RUN_METRIC_COLUMNS), AS_OF)


def test_p95_interpolates_and_nulls_are_ignored(spark):
    rows = [record(str(i), elapsed_ms=ms) for i, ms in enumerate([1000, 2000, 10000, None])]
    rows[3]["end_time"] = None
    r = health_of(spark, rows).first()
    assert abs(r.p95_elapsed_seconds - 9.2) < 1e-9
    assert r.total_runs == 4


def test_score_is_not_clamped(spark):
    d = dt.datetime
    rows = [
        record("1", start=d(2026, 11, 5), elapsed_ms=1000, status="FAIL"),
        record("2", start=d(2026, 11, 29), elapsed_ms=9000, status="FAIL", bytes_spilled_to_local_storage=1),
    ]
    assert health_of(spark, rows).first().health_score == -15.0


def test_slowing_needs_more_than_a_quarter(spark):
    d = dt.datetime
    rows = [
        record("1", start=d(2026, 11, 5), elapsed_ms=75_000),
        record("2", start=d(2026, 11, 28), elapsed_ms=125_000),
    ]
    r = health_of(spark, rows).first()
    assert (r.avg_elapsed_last_7d, r.avg_elapsed_last_30d, r.is_slowing_down) == (125.0, 100.0, False)


def test_month_over_month_is_null_across_a_gap(spark):
    d = dt.datetime
    rows = [
        record("1", start=d(2026, 9, 3), elapsed_ms=10_000),
        record("2", start=d(2026, 10, 3), elapsed_ms=15_000),
        record("3", start=d(2026, 12, 3), elapsed_ms=30_000),
    ]
    staged = staging.stage_runs(history(spark, rows), days=None)
    out = {r.month: r for r in month_over_month(staged).collect()}
    assert out[dt.date(2026, 10, 1)].pct_change == 50.0
    assert out[dt.date(2026, 12, 1)].prev_avg_elapsed_seconds is None


def test_incident_recurrence_matches_pairwise_gaps(spark):
    from runsight.operators.investigations import incident_recurrence

    d = dt.datetime
    starts = [d(2026, 11, 1, 1), d(2026, 11, 1, 20), d(2026, 11, 2, 10), d(2026, 11, 5, 0), d(2026, 11, 5, 23, 59), d(2026, 11, 9, 0)]
    rows = [("m1", "timeout", s) for s in starts] + [("m1", "logic_error", d(2026, 11, 1, 2)), (None, None, d(2026, 11, 1, 3)), (None, None, d(2026, 11, 1, 4))]
    df = spark.createDataFrame(rows, "dbt_model_name string, failure_category string, start_time timestamp_ntz")
    out = {(r.dbt_model_name, r.failure_category): r for r in incident_recurrence(df).collect()}
    # Brute force over the sorted starts of each group.
    assert (out[("m1", "timeout")].incidents, out[("m1", "timeout")].recurrences) == (6, 3)
    assert out[("m1", "logic_error")].recurrences == 0
    assert out[(None, None)].recurrences == 1


def test_warehouse_right_sizing_splits_by_size(spark):
    from runsight.operators.investigations import warehouse_right_sizing

    d = dt.datetime
    rows = [record("1", start=d(2026, 11, 1), warehouse_size="Small", bytes_spilled_to_local_storage=1),
            record("2", start=d(2026, 11, 2), warehouse_size="Small"),
            record("3", start=d(2026, 11, 3), warehouse_size="Small", queued_overload_time=31_000),
            record("4", start=d(2026, 11, 20), warehouse_size="Large", status="FAIL")]
    staged = staging.stage_runs(history(spark, rows), days=None)
    out = {r.warehouse_size: r for r in warehouse_right_sizing(staged).collect()}
    small, large = out["Small"], out["Large"]
    assert (small.statements, small.spill_rate_pct, small.queue_rate_pct, small.failures) == (3, 33.3, 33.3, 0)
    assert (large.statements, large.failures, large.first_seen) == (1, 1, d(2026, 11, 20))
