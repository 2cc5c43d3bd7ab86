"""Incident templates, classifier rules, summaries and the enrichment pass."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from runsight.operators import incidents as inc
from runsight.operators import staging
from tests.helpers import history, record

AS_OF = "2026-12-01 00:00:00"


def staged(spark, rows):
    return staging.stage_runs(history(spark, rows), AS_OF)


def enriched(spark, rows):
    return {r.query_id: r for r in inc.enrich_incidents(staged(spark, rows), AS_OF).collect()}


def test_failed_template_with_flags_and_long_message(spark):
    msg = "x" * 401
    rows = [
        record("f", status="FAIL", elapsed_ms=7000, error_code="002003", error_message=msg, bytes_scanned=134_217_728,
               bytes_spilled_to_local_storage=5, queued_overload_time=31_000),
    ]
    d = staged(spark, rows).transform(inc.select_incidents).transform(inc.describe_incidents).first()
    assert d.incident_description == (
        "dbt model m1 (unknown materialization) failed on warehouse WH (size: Small). It ran for 7.0 seconds "
        "before failing. Error code: 002003. Error message: " + "x" * 400 + ". "
        "The query spilled data to storage, indicating the warehouse was undersized. "
        "The query waited in queue before executing, indicating warehouse contention. Scanned 0.13 GB of data."
    )


def test_slow_and_unusual_templates(spark):
    rows = [
        record("slow", status="RUNNING", elapsed_ms=400_050, warehouse_size=None, bytes_scanned=None),
        record("spill", elapsed_ms=100, bytes_spilled_to_remote_storage=1),
        record("queued_only", elapsed_ms=100, queued_overload_time=60_000),
    ]
    out = {r.query_id: r for r in staged(spark, rows).transform(inc.select_incidents).transform(inc.describe_incidents).collect()}
    assert set(out) == {"slow", "spill"}
    assert out["slow"].incident_description == (
        "dbt model m1 (unknown materialization) completed successfully but was flagged as slow. It ran for 400.1 "
        "seconds on warehouse WH (size: unknown). Scanned 0 GB of data."
    )
    assert out["spill"].incident_description == "dbt model m1 had an unusual execution pattern."


@pytest.mark.parametrize(
    "message,label",
    [
        ("Statement timed out", "timeout"),
        ("Invalid identifier ORDER_TOTAL", "schema_drift"),
        ("Column DELIVERY_ETA not found in source relation", "schema_drift"),
        ("Column X\nobject not found", "missing_object"),
        ("Division by zero", "logic_error"),
        ("Out of memory", "warehouse_too_small"),
        ("Too many queries are waiting", "warehouse_overloaded"),
        ("Table RAW_ORDERS does not exist", "missing_object"),
        ("Schema does not exist or not authorized", "permission_denied"),
        ("Credit quota exceeded", "cost_spike"),
        ("Duplicate row detected", "data_quality_failure"),
        ("Connection reset by peer", "network_error"),
        ("NETWORK TIMEOUT", "network_error"),
        (None, "logic_error"),
    ],
)
def test_rule_classifier(spark, message, label):
    rows = [record("q", status="FAIL", error_message=message)]
    got = enriched(spark, rows)["q"]
    assert got.failure_category == label
    assert got.fix_suggestion == inc.FIX_TEMPLATES[label]


def test_non_failed_categories_and_null_duration(spark):
    rows = [
        record("spill", elapsed_ms=400_000, bytes_spilled_to_local_storage=1, queued_overload_time=40_000),
        record("queue", elapsed_ms=400_000, queued_overload_time=40_000),
        record("slow", elapsed_ms=700_000),
        record("nodur", status="FAIL", elapsed_ms=None, error_message="timeout"),
    ]
    rows[3]["end_time"] = None
    out = enriched(spark, rows)
    assert [out[k].failure_category for k in ["spill", "queue", "slow"]] == [
        "warehouse_too_small", "warehouse_overloaded", "cost_spike",
    ]
    assert out["nodur"].incident_summary is None
    assert out["nodur"].failure_category is None and out["nodur"].fix_suggestion is None
    assert out["slow"].incident_summary.startswith(
        "Incident for dbt model m1. Category will be classified as AI_CLASSIFY result. dbt model m1"
    )


def test_incident_id_is_sha256_of_query_id(spark):
    row = enriched(spark, [record("abc", status="FAIL")])["abc"]
    assert row.incident_id == "ba7816bf8f01cfea414140de5dae2223b00361a396177a9cb410ff61f20015ad"


def test_final_summary_matches_the_published_sample(spark):
    df = spark.createDataFrame(
        [("fct_dbt_run_metrics", "permission_denied", "TB_DE_WH", None, 0.1, 0.0, "Grant it.", "draft")],
        "dbt_model_name string, failure_category string, warehouse_name string, warehouse_size string, "
        "total_elapsed_seconds double, gb_scanned double, fix_suggestion string, incident_summary string",
    )
    got = inc.rewrite_summaries(df).first().incident_summary
    assert got == (
        "Model: fct_dbt_run_metrics. Category: permission_denied. Warehouse: TB_DE_WH (unknown). "
        "Duration: 0.1 seconds. Data scanned: 0 GB. Fix: Grant it."
    )


def test_final_summary_number_formats(spark):
    df = spark.createDataFrame(
        [(7.0, 12.5, "a"), (12.54, None, "b"), (0.05, 1.1, "c"), (None, 1.0, "d"), (10.0, 100.0, "e")],
        "total_elapsed_seconds double, gb_scanned double, incident_summary string",
    ).withColumns({c: F.lit(None).cast("string") for c in
                   ["dbt_model_name", "failure_category", "warehouse_name", "warehouse_size", "fix_suggestion"]})
    texts = [r.incident_summary for r in inc.rewrite_summaries(df).orderBy(F.col("gb_scanned").asc_nulls_first()).collect()]
    joined = " | ".join(t or "NULL" for t in texts)
    assert "Duration: 7 seconds. Data scanned: 12.5 GB" in joined
    assert "Duration: 12.5 seconds. Data scanned: 0 GB" in joined
    assert "Duration: 0.1 seconds. Data scanned: 1.1 GB" in joined
    assert "Duration: 10 seconds. Data scanned: 100 GB" in joined
    assert "NULL" in joined


def test_second_pass_adds_only_new_ids(spark):
    first = inc.enrich_incidents(staged(spark, [record("a", status="FAIL")]), AS_OF)
    both = staged(spark, [record("a", status="FAIL"), record("b", status="FAIL"), record("b", status="FAIL")])
    second = inc.enrich_incidents(both, AS_OF, stored=first)
    assert [r.query_id for r in second.collect()] == ["b"]


def test_fix_prompt_prefix(spark):
    d = staged(spark, [record("f", status="FAIL")]).transform(inc.select_incidents).transform(inc.describe_incidents)
    prompt = inc.build_fix_prompts(d).first().prompt
    assert prompt.startswith("You are a senior data engineer reviewing a dbt pipeline incident.")
    assert prompt.endswith("Incident: " + d.first().incident_description)


def test_total_seconds_are_exact_decimals(spark):
    row = staged(spark, [record("x", elapsed_ms=1)]).first()
    assert row.total_elapsed_seconds == Decimal("0.001")
