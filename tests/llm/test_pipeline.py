"""The corpus pipeline from start to end on made-up documents with odd rows."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline
from runsight.plans.workspace import new_folder

SCHEMA = "doc_id long, text string, lang string, source string, hit_id string, own_id int, shard string"


@pytest.fixture(scope="module")
def tables():
    rng = random.Random(8)
    prose = ["the", "river", "runs", "past", "old", "mills", "and", "fields", "of", "barley", "where", "herons", "wait"]
    say = lambda n: " ".join(rng.choice(prose) + rng.choice(["", "s", "ly"]) for _ in range(n))
    junk = lambda: " ".join(rng.choice(["$$$", "BUY!!", "now***", "win###"]) for _ in range(60))
    item = say(15)
    good = [say(60) for _ in range(120)]
    texts = [*good, *[junk() for _ in range(60)], *[good[0]] * 4, f"{good[1]} more", f"{say(20)} {item} {say(20)}"]
    rows = [(k, t, None, None if k % 11 == 0 else f"s{k % 3}", "x", 1, None) for k, t in enumerate(texts)]
    rows += [(None, say(60), "en", "s1", None, None, "a") for _ in range(40)]
    return rows, [(k, int(k < 120)) for k in range(180)], [(1, item), (None, None)]


def _run(spark, rows, labels, benchmark):
    folder = new_folder(spark, "test-corpus")
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(benchmark, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return corpus_pipeline.run(spark, folder)


def test_pipeline_keeps_the_right_documents(spark, tables):
    found = _run(spark, *tables)
    assert found.columns == ["doc_id", "text", "lang", "source", "hit_id", "own_id", "shard"]
    rows = found.collect()
    kept = {r["doc_id"] for r in rows} - {None}
    # Junk, later copies, the near copy and the document with the benchmark item are gone.
    assert kept <= set(range(120)) and len(kept) > 60
    assert all("$$$" not in r["text"] for r in rows)
    alone = [r for r in rows if r["doc_id"] is None]
    # The mix takes a part of their source.
    assert len({r["text"] for r in alone}) > 10 and max(Counter(r["shard"] for r in alone).values()) < 10


def test_pipeline_of_empty_tables(spark, tables):
    rows, labels, benchmark = tables
    assert _run(spark, [], labels, benchmark).count() == 0
    assert _run(spark, [], [], []).count() == 0
