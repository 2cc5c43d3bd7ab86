"""The triage-label classifier on held-out labels, and paraphrase-tolerant search."""

from __future__ import annotations

from pyspark.sql import functions as F

from runsight.operators import classifier, search, search_blocks, semantic
from runsight.operators import incidents as inc
from runsight.operators import staging
from runsight.sources import scan_query_history, scan_source, table_path


def test_classifier_meets_held_out_accuracy(spark, sf001):
    staged = staging.stage_runs(scan_query_history(spark, table_path(sf001, "query_history")), days=None)
    candidates = inc.select_incidents(staged).withColumn("incident_id", inc.incident_id(F.col("query_id"))).cache()
    labels = scan_source(spark, sf001, "incident_labels")
    _, predictions, report = classifier.train_incident_classifier(candidates, labels)
    r = report.first()
    assert r.holdout_rows > 0 and r.accuracy >= 0.8
    assert predictions.count() == candidates.count()
    assert predictions.filter(~F.col("predicted_category").isin(inc.FAILURE_CATEGORIES)).count() == 0


def test_label_normalisation(spark):
    import datetime as dt

    t = dt.datetime(2026, 11, 1)
    # Labels below are made up for the test.
    rows = [
        ("q1", " Warehouse Too Small ", t),
        ("q1", "timeout", t - dt.timedelta(hours=1)),
        ("q2", "OTHER", t),
        ("q3", None, t),
        ("q4", "Schema  drift", t),
    ]
    df = spark.createDataFrame(rows, "query_id string, failure_category string, labeled_at timestamp_ntz")
    got = {r.query_id: r.label for r in classifier.normalise_labels(df).collect()}
    assert got == {"q1": "warehouse_too_small", "q4": "schema_drift"}


def summaries(spark, rows):
    """Incidents with an id, a summary and an error message."""
    cols = {c: None for c in search.RETURNABLE_COLUMNS}
    types = {"start_time": "timestamp_ntz", "total_elapsed_seconds": "double", "gb_scanned": "double"}
    schema = ", ".join(f"{c} {types.get(c, 'string')}" for c in [*search.RETURNABLE_COLUMNS, "error_message"])
    return spark.createDataFrame([cols | {"incident_id": i, "incident_summary": s, "error_message": m} for i, s, m in rows], schema)


def test_hybrid_search_matches_paraphrases(spark):
    # Summaries and queries below are made up for the test.
    incidents = summaries(spark, [
        ("a", "Model: m1. Category: warehouse_too_small. Fix: the statement ran out of memory and spilled", None),
        ("b", "Model: m2. Category: permission_denied. Fix: grant the role", None),
    ])
    requests = spark.createDataFrame([(1, '{"query": "OOM"}'), (2, '{"query": "spilling"}')], "request_id bigint, request string")
    parsed = search.parse_requests(requests)
    plain = search_blocks.search(search_blocks.build_block_index(incidents), parsed).collect()
    assert plain == []
    hits = {(r.request_id, r.rank): r.incident_id for r in semantic.semantic_search(*semantic.build_semantic_index(incidents), parsed).collect()}
    assert hits[(1, 1)] == "a" and hits[(2, 1)] == "a"


def test_search_finds_incidents_by_words_that_only_others_use(spark):
    # Made-up incidents: "gremlin" stands only in messages, beside the summaries' words for one kind of problem.
    kinds = {"memory": ("undersized cluster", "gremlin ate heap"), "grant": ("role lacks usage", "forbidden by policy"), "socket": ("link dropped", "peer vanished")}
    rows = [
        (f"{kind}{k}", f"Model m{k}. {kind} {text}", message if k % 2 else None)
        for kind, (text, message) in kinds.items() for k in range(12)
    ]
    index, vectors = semantic.build_semantic_index(summaries(spark, rows))
    requests = spark.createDataFrame([(1, '{"query": "gremlin", "limit": 12}'), (2, '{"query": "Model", "limit": 1}')], "request_id bigint, request string")
    hits = semantic.semantic_search(index, vectors, search.parse_requests(requests)).collect()
    assert {r.incident_id for r in hits if r.request_id == 1} == {f"memory{k}" for k in range(12)}
    assert sum(r.request_id == 2 for r in hits) == 1
