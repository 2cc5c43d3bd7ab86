"""Declared measures, their synonyms, and reports over small marts with results worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from runsight.operators import investigations, metrics, staging
from tests.helpers import history, record, tag

HEALTH = (
    "dbt_model_name string, dbt_materialization string, warehouse_name string, is_slowing_down boolean, total_runs long, total_failures long, "
    "success_rate_pct double, avg_elapsed_seconds double, p95_elapsed_seconds double, avg_gb_scanned double, total_gb_scanned double, "
    "health_score double, spill_run_count long"
)


@pytest.fixture(scope="module")
def health(spark):
    rows = [
        ("a", "table", "W1", False, 10, 2, 80.0, 5.0, 9.0, 1.0, 10.0, 70.0, 1),
        ("a", "table", "W2", True, 2, 0, 100.0, 15.0, 19.0, None, None, 95.0, 0),
        ("b", "view", "W1", False, 4, 2, 50.0, 15.0, 20.0, 3.0, 12.0, 70.0, 0),
        (None, "view", "W1", False, 1, 1, 0.0, None, None, 0.5, 0.5, 0.0, 0),
    ]
    return spark.createDataFrame(rows, HEALTH)


@pytest.fixture(scope="module")
def runs(spark):
    d = dt.datetime
    rows = [
        record("1", start=d(2026, 11, 28, 1), elapsed_ms=2000, status="FAIL", warehouse_size="Large"),
        record("2", start=d(2026, 11, 28, 2), elapsed_ms=4000),
        record("3", start=d(2026, 11, 29, 1), elapsed_ms=6000, status="FAIL", query_tag=tag("m2", target_name="dev", invocation_id="inv-2")),
        record("4", start=d(2026, 11, 29, 2), elapsed_ms=1000, warehouse_size="Huge"),
    ]
    return staging.stage_runs(history(spark, rows), days=None)


def test_health_measures_answer_to_declared_words(health):
    found = metrics.health_metrics(health, ["pipeline step"], ["executions", "pass rate", "cost", "p95"]).collect()
    assert {tuple(r) for r in found} == {("a", 12, 90.0, 1.0, 14.0), ("b", 4, 50.0, 3.0, 20.0), (None, 1, 0.0, 0.5, None)}
    with pytest.raises(ValueError):
        metrics.health_metrics(health, ["root cause"])


def test_run_measures_by_day(runs):
    found = metrics.run_metric_rollup(runs, ["day"], ["total_elapsed_seconds", "failure_count"]).collect()
    assert {tuple(r) for r in found} == {(dt.date(2026, 11, 28), 3.0, 1), (dt.date(2026, 11, 29), 3.5, 1)}
    monthly = metrics.run_metric_trend(runs, ["failure_count"], "month").collect()
    assert [tuple(r) for r in monthly] == [(dt.date(2026, 11, 1), 2)]
    # "cost" is declared for the health mart only.
    with pytest.raises(ValueError):
        metrics.run_metric_rollup(runs, ["day"], ["cost"])


def test_glossary_keeps_the_marts_apart(health, runs):
    found = {(r.table_name, r.term): (r.column_name, r.value) for r in metrics.declared_terms(health, runs).collect()}
    assert found["fct_dbt_model_health", "broken runs"] == ("total_failures", 5.0)
    assert found["fct_dbt_model_health", "GB"] == ("avg_gb_scanned", 1.5)
    assert found["fct_dbt_run_metrics", "root cause"] == ("failure_category", None)
    assert found["fct_dbt_run_metrics", "total_elapsed_seconds"] == ("total_elapsed_seconds", 3.25)
    assert ("fct_dbt_run_metrics", "model") not in found


def test_invocation_cost(spark, runs):
    nodes = spark.createDataFrame([("inv-1", "prod"), ("inv-1", "ci"), ("inv-1", "ci"), ("inv-3", "x")], "invocation_id string, target_name string")
    found = {(r[0], r[1]): tuple(r)[2:] for r in investigations.cost_by_invocation(nodes, runs).collect()}
    target = runs.filter("query_id = '3'").first().dbt_target
    # Large counts 8 times, Small twice; the unknown size has no price.
    assert found == {("inv-1", "ci"): (3, 1, Decimal("7.000"), Decimal("24.000")), ("inv-2", target): (1, 0, Decimal("6.000"), Decimal("12.000"))}


INCIDENTS = "incident_id string, query_id string, dbt_model_name string, start_time timestamp_ntz, execution_status string, error_code string, error_message string, failure_category string, fix_suggestion string"


@pytest.fixture(scope="module")
def incidents(spark):
    d = dt.datetime
    rows = [
        ("i1", "1", "a", d(2026, 11, 30, 1), "FAIL", "1", "slow", "timeout", "x" * 300),
        ("i2", "2", "a", d(2026, 11, 30, 1), "SUCCESS", None, None, "timeout", "y"),
        ("i3", "3", "b", d(2026, 11, 20), "FAIL", "2", "bad", None, None),
        ("i4", "4", None, d(2026, 12, 1), "FAIL", "3", "end", "timeout", "z"),
    ]
    return spark.createDataFrame(rows, INCIDENTS)


def test_failures_without_a_later_success(spark, runs):
    from pyspark.sql import functions as F

    with_category = runs.withColumn("failure_category", F.lit(None).cast("string"))
    assert [r.query_id for r in investigations.unresolved_failures(with_category, "2026-12-01 00:00:00").collect()] == ["3"]


def test_outages_last_until_the_next_good_run(spark):
    start = dt.datetime(2026, 11, 20)
    at = lambda hour: start + dt.timedelta(hours=hour)
    # Made-up runs: (invocation, hour, statuses of its statements).
    runs = [
        ("a", 0, ["FAIL", "SUCCESS"]), ("b", 2, ["FAIL", "FAIL"]), ("c", 3, ["SUCCESS", "RUNNING"]), ("d", 5, ["SUCCESS"]),
        ("e", 6, ["SUCCESS"]), ("f", 6, ["FAIL"]), ("g", 8, ["FAIL"]),
    ]
    rows = [
        record(f"{inv}{k}", at(hour) + dt.timedelta(minutes=k), status=status, query_tag=tag("m", invocation_id=inv))
        for inv, hour, statuses in runs for k, status in enumerate(statuses)
    ]
    rows.append(record("x", at(1), status="SUCCESS", database_name="D", query_tag=tag("m", invocation_id="b")))
    found = investigations.model_outages(staging.stage_runs(history(spark, rows), days=None)).orderBy("started_at").collect()
    assert [tuple(r) for r in found] == [
        (None, "m", at(0), at(5), 5.0, 2, 3), (None, "m", at(6), at(6), 0.0, 1, 1), (None, "m", at(8), None, None, 1, 1),
    ]
