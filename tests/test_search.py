"""BM25 search against a brute-force computation, request validation and JSON results."""

from __future__ import annotations

import datetime as dt
import json
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from runsight.operators import search, search_blocks
from runsight.plans.search_index import FANOUT, SegmentedIndex
from runsight.plans.store import MonitorStore

# Summaries and requests below are made up for the test.
DOCS = [
    ("a", "Model: m1. Category: timeout. Fix: raise the timeout, timeout again"),
    ("b", "Model: m2. Category: schema_drift. Warehouse: WH (Small)"),
    ("c", "Model: m3. Category: network_error. Réseau coupé, connexion perdue"),
    ("d", "Model: m1. Category: warehouse_too_small. Spilled to storage"),
]
REQUESTS = [
    (1, '{"query": "timeout model"}'),
    (2, '{"query": "Schema Drift", "limit": 1, "columns": ["incident_id", "dbt_model_name"]}'),
    (3, '{"query": "réseau", "filter": {"dbt_model_name": "m3"}}'),
    (4, '{"query": "model", "filter": {"dbt_model_name": "m1"}, "limit": 2}'),
    (5, '{"query": "model", "limit": 0}'),
    (6, "timeout failures"),
    (7, '{"query": 5}'),
    (8, '{"query": "model", "limit": "3"}'),
    (9, None),
    (10, '{"query": "nothing matches here"}'),
]


def incidents(spark):
    rows = [
        {c: None for c in search.RETURNABLE_COLUMNS} | {"incident_id": i, "incident_summary": s, "dbt_model_name": s.split(".")[0].split(": ")[1]}
        for i, s in DOCS
    ]
    schema = ", ".join(
        f"{c} {'timestamp_ntz' if c == 'start_time' else 'double' if c in ('total_elapsed_seconds', 'gb_scanned') else 'string'}"
        for c in search.RETURNABLE_COLUMNS
    )
    return spark.createDataFrame(rows, schema)


def brute_force(query, allowed, limit, docs=DOCS):
    toks = {i: re.findall(r"[^\W_]+", s.lower()) for i, s in docs}
    n = len(toks)
    avgdl = sum(len(t) for t in toks.values()) / n
    df = Counter(t for ts in toks.values() for t in set(ts))
    scores = {}
    for i, ts in toks.items():
        tf = Counter(ts)
        s = 0.0
        for t in set(re.findall(r"[^\W_]+", query.lower())):
            if t in tf:
                idf = math.log(1 + (n - df[t] + 0.5) / (df[t] + 0.5))
                s += idf * tf[t] * 2.2 / (tf[t] + 1.2 * (0.25 + 0.75 * len(ts) / avgdl))
        if s > 0 and i in allowed:
            scores[i] = s
    ranked = sorted(scores.items(), key=lambda kv: (-kv[1], kv[0]))[:limit]
    return [(r + 1, i, s) for r, (i, s) in enumerate(ranked)]


def test_search_matches_brute_force(spark):
    parsed = search.parse_requests(spark.createDataFrame(REQUESTS, "request_id bigint, request string"))
    hits = search_blocks.search(search_blocks.build_block_index(incidents(spark)), parsed).collect()
    got = {}
    for h in hits:
        got.setdefault(h.request_id, []).append((h.rank, h.incident_id, h.score))
    everything = {i for i, _ in DOCS}
    m1 = {"a", "d"}
    expected = {
        1: brute_force("timeout model", everything, 5),
        2: brute_force("Schema Drift", everything, 1),
        3: brute_force("réseau", {"c"}, 5),
        4: brute_force("model", m1, 2),
    }
    for rid, exp in expected.items():
        assert [(r, i) for r, i, _ in sorted(got[rid])] == [(r, i) for r, i, _ in exp]
        for (_, _, s1), (_, _, s2) in zip(sorted(got[rid]), exp):
            assert abs(s1 - s2) < 1e-9
    assert 10 not in got
    reasons = {r.request_id: r.reason for r in search.rejected_requests(parsed).collect()}
    assert set(reasons) == {5, 6, 7, 8, 9}


def test_results_json_holds_requested_columns(spark):
    index = search_blocks.build_block_index(incidents(spark))
    parsed = search.parse_requests(spark.createDataFrame(REQUESTS, "request_id bigint, request string"))
    hits = search_blocks.search(index, parsed)
    out = {r.request_id: json.loads(r.results) for r in search.search_results_json(hits, index.documents, parsed).collect()}
    assert out[2] == {"results": [{"incident_id": "b", "dbt_model_name": "m2"}]}
    assert out[10] == {"results": []}
    assert set(out[1]["results"][0]) == set(search.RETURNABLE_COLUMNS)
    assert out[1]["results"][0]["start_time"] is None
    assert 5 not in out


def test_refreshed_index_equals_a_new_one(spark):
    store = MonitorStore.create(spark, "t-index")
    index, rng = SegmentedIndex(store), random.Random(6)
    schema = incidents(spark).schema
    rows = {}
    assert index.refresh(spark.createDataFrame([], schema)).count() == 0
    for step in range(6):
        before = dict(rows)
        for k in rng.sample(range(12), 4):
            # Made-up summaries; some incidents lose theirs, some are gone, and one only changes its fix.
            summary = rng.choice([f"Model m{k} waits, step {step}", "one text for all", None])
            rows[str(k)] = {c: None for c in search.RETURNABLE_COLUMNS} | {"incident_id": str(k), "query_id": f"q{k}", "incident_summary": summary}
        if step == 3:
            rows.pop(rng.choice(sorted(rows)))
            kept = next(iter(rows))
            rows[kept] = rows[kept] | {"fix_suggestion": "another fix"}
        changed = [(f"q{k}",) for k in before.keys() | rows.keys() if before.get(k) != rows.get(k)]
        current = spark.createDataFrame(list(rows.values()), schema)
        found = index.refresh(current, spark.createDataFrame(changed, "query_id string") if step % 2 else None)
        post, docs = search.build_search_index(current)
        assert sorted(found.collect()) == sorted(post.collect())
        assert sorted(map(str, index.documents().select(*docs.columns).collect())) == sorted(map(str, docs.collect()))
        segments = index.segments()
        assert sorted(index.refresh(current).collect()) == sorted(post.collect()) and index.segments() == segments
    assert max(segments.values()) > 0 and len(segments) <= 2 * (FANOUT - 1)


def test_refresh_tokenises_only_changed_incidents(spark):
    store = MonitorStore.create(spark, "t-index")
    index, rows = SegmentedIndex(store), incidents(spark)
    index.refresh(rows.filter("incident_id != 'd'"))
    index.refresh(rows)
    assert [spark.read.parquet(f"{store.path('index_documents')}/segment={s}").count() for s in sorted(index.segments())] == [3, 1]


def test_one_search_with_filters(spark):
    day = dt.datetime(2026, 11, 24)
    start = F.when(F.col("incident_id") == "a", F.lit(day)).otherwise(F.lit(day - dt.timedelta(seconds=1)))
    index = search_blocks.build_block_index(incidents(spark).withColumn("start_time", start.cast("timestamp_ntz")), block_documents=2)
    found = lambda where, limit=5: [r.incident_id for r in search_blocks.search_one(index, "Model", where, limit).orderBy("rank").collect()]
    assert set(found({})) == {"a", "b", "c", "d"} and len(found({}, 2)) == 2
    assert set(found({"dbt_model_name": "m1"})) == {"a", "d"}
    assert found({"dbt_model_name": "m1", "since": "2026-11-24 00:00:00"}) == ["a"]
    with pytest.raises(ValueError):
        found({"incident_summary": "x"})


def test_skipping_blocks_loses_no_hits(spark):
    # Made-up summaries: one word is in all of them, some are in few, and many are equal.
    rng = random.Random(3)
    words = ["timeout", "drift", "quota", "memory", "socket", "grant"]
    texts = {f"i{k:04d}": " ".join(["Model", *rng.choices(words, [9, 5, 3, 2, 1, 1], k=rng.randint(1, 6))]) for k in range(3000)}
    schema = incidents(spark).schema
    none = {c: None for c in search.RETURNABLE_COLUMNS}
    rows = [none | {"incident_id": i, "incident_summary": t, "dbt_model_name": f"m{i[-1]}"} for i, t in texts.items()]
    index = search_blocks.build_block_index(spark.createDataFrame(rows, schema), block_documents=16)
    asked = [("model", 2000, None), ("model", 3, None), ("socket grant memory", 10, None), ("model grant", 40, "m7"), ("quota", 5, "none")]
    requests = [
        (k, json.dumps({"query": q, "limit": n, "filter": {"dbt_model_name": m} if m else {}})) for k, (q, n, m) in enumerate(asked)
    ]
    parsed = search.parse_requests(spark.createDataFrame(requests, "request_id bigint, request string"))
    got = {k: [] for k in range(len(asked))}
    for r in search_blocks.search(index, parsed).orderBy("request_id", "rank").collect():
        got[r.request_id].append((r.rank, r.incident_id, round(r.score, 9)))
    for k, (query, limit, model) in enumerate(asked):
        allowed = {i for i in texts if model in (None, f"m{i[-1]}")}
        assert got[k] == [(r, i, round(s, 9)) for r, i, s in brute_force(query, allowed, limit, texts.items())]


def test_only_the_best_documents_leave_a_block(spark):
    # Made-up summaries that all match.
    none = {c: None for c in search.RETURNABLE_COLUMNS}
    rows = [none | {"incident_id": f"i{k:03d}", "incident_summary": f"Model kind{k % 7} failed"} for k in range(300)]
    index = search_blocks.build_block_index(spark.createDataFrame(rows, incidents(spark).schema), block_documents=100)
    requests = spark.createDataFrame([(1, '{"query": "failed", "limit": 2}')], "request_id bigint, request string")
    specs = search_blocks.request_specs(search.parse_requests(requests))
    weights = search_blocks.term_weights(index, specs)
    every = search_blocks.block_bounds(index, specs, weights).withColumn("least", F.lit(0.0))
    assert every.count() == 3
    assert search_blocks._scores(index, specs, weights, every).count() == 6


def test_a_common_word_does_not_open_every_block(spark):
    # Made-up summaries of 40 kinds.
    none = {c: None for c in search.RETURNABLE_COLUMNS}
    rows = [none | {"incident_id": f"i{k:04d}", "incident_summary": f"Model kind{k % 40} failed"} for k in range(1600)]
    index = search_blocks.build_block_index(spark.createDataFrame(rows, incidents(spark).schema), block_documents=16)
    requests = spark.createDataFrame([(1, '{"query": "failed model kind7", "limit": 10}')], "request_id bigint, request string")
    specs = search_blocks.request_specs(search.parse_requests(requests))
    weights = search_blocks.term_weights(index, specs)
    bounds = search_blocks.block_bounds(index, specs, weights)
    assert bounds.count() >= 100
    assert search_blocks.blocks_in_reach(index, specs, weights, bounds).count() <= 5


def test_questions_are_sent_to_few_blocks_of_a_large_index(spark):
    # Made-up summaries that all match.
    rows = spark.range(40_000).select(F.col("id").cast("string").alias("incident_id"), F.format_string("Model m%d failed", "id").alias("incident_summary"))
    empty = incidents(spark).filter("false")
    index = search_blocks.build_block_index(empty.unionByName(rows, allowMissingColumns=True))
    requests = spark.createDataFrame([(1, '{"query": "failed", "limit": 2}')], "request_id bigint, request string")
    specs = search_blocks.request_specs(search.parse_requests(requests))
    bounds = search_blocks.block_bounds(index, specs, search_blocks.term_weights(index, specs))
    assert bounds.count() <= 20
    assert index.zones.agg(F.sum("n_docs")).first()[0] == 40_000


def test_more_questions_do_not_copy_the_index_more_often(spark, monkeypatch):
    index = search_blocks.build_block_index(incidents(spark), block_documents=2)
    # Made-up questions, each about a model of its own.
    asked = [(k, json.dumps({"query": "model timeout", "limit": 1 + k % 4, "filter": {"dbt_model_name": f"m{k}"}})) for k in range(12)]
    parsed = search.parse_requests(spark.createDataFrame(asked, "request_id bigint, request string"))
    found = sorted(search_blocks.search(index, parsed).collect())
    assert {r.request_id for r in found} == {1, 2, 3}
    monkeypatch.setattr(search_blocks, "QUESTIONS_PER_TASK", 1)
    assert sorted(search_blocks.search(index, parsed).collect()) == found
    specs = search_blocks.request_specs(parsed)
    weights = search_blocks.term_weights(index, specs)
    once = search_blocks._held(index, weights, 1).count()
    assert search_blocks._held(index, weights, search_blocks._shares(specs.count())).count() <= 4 * once


def test_postings_count_words_without_a_shuffle(spark):
    docs = search.documents(incidents(spark).withColumn("incident_summary", F.when(F.col("incident_id") == "b", "... ").otherwise(F.col("incident_summary"))))
    found = search.postings(docs)
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
    expected = {(t, i, n) for i, s in DOCS if i != "b" for t, n in Counter(re.findall(r"[^\W_]+", s.lower())).items()}
    assert {(r.term, r.incident_id, r.tf) for r in found.collect()} == expected
