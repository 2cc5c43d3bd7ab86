"""Address rules, target resampling and ranked search against plain Python, on small made-up rows with odd ones."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from runsight.llm import queries, ranked_search, target_resampling, url_filter

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def corpus():
    """Made-up documents and items: copies, empty, null and long texts, long words, and characters of several bytes."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choice("abcdeéß日") for _ in range(rng.randint(1, 6))) for _ in range(150)]
    say = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    texts = [say(rng.randint(1, 60)) for _ in range(150)]
    texts += [texts[0]] * 15 + ["", None, "...", "ONE_two", "x" * 300, "ab" * 900 + " b " + "é" * 70, say(4000), say(30).upper()]
    items = [(k, say(12)) for k in range(5)] + [(7, ""), (8, None), (9, texts[0]), (9, "b b b"), (10, "nowhere"), (None, say(3))]
    return list(enumerate(texts, -5)), items


@pytest.fixture(scope="module")
def tables(spark, corpus):
    docs = spark.createDataFrame([(k, t, "own", 1) for k, t in corpus[0]], "doc_id long, text string, rank string, n int").repartition(5)
    return docs.persist(), spark.createDataFrame(corpus[1], "item_id long, text string")


def _expected_draw(docs, items, percent=25):
    def buckets(text):
        w = _words(text)
        return [zlib.crc32(f.encode()) % 10000 for f in w + [" ".join(p) for p in zip(w, w[1:])]]

    corpus, target = Counter(), Counter()
    for _, text in docs:
        corpus.update(buckets(text))
    for _, text in items:
        target.update(buckets(text))
    total, wanted = sum(corpus.values()), sum(target.values())
    gain = lambda b: math.floor(1000 * math.log((target[b] + 1) * (total + 10000) / ((corpus[b] + 1) * (wanted + 10000))))
    rows = {}
    for k, text in docs:
        found = buckets(text)
        h = int(hashlib.sha256(f"7:{k}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, found)) // len(found) if found else 0
        rows[k] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    long = sorted((k for k, text in docs if len(_words(text)) >= 20), key=lambda k: (-rows[k][2], k))
    for place, k in enumerate(long[: percent * len(long) // 100], 1):
        rows[k][3] = place
    return {(k, *r) for k, r in rows.items()}


@pytest.mark.parametrize("piece", [target_resampling.PIECE_BYTES, 50])
def test_draw_follows_the_gains(tables, corpus, piece, monkeypatch):
    monkeypatch.setattr(target_resampling, "PIECE_BYTES", piece)
    texts = [(t or "").encode() for _, t in corpus[0]]
    _, features, words = target_resampling.feature_buckets(texts)
    assert words.tolist() == [len(_words(t)) for _, t in corpus[0]] and (features == np.maximum(2 * words - 1, 0)).all()
    found = target_resampling.draw_like_target(*tables)
    assert {tuple(r) for r in found.collect()} == _expected_draw(*corpus)


def test_draw_from_odd_tables(spark, tables):
    docs, items = tables
    assert target_resampling.draw_like_target(docs.limit(0), items).count() == 0
    assert target_resampling.draw_like_target(docs, items.limit(0)).filter("rank is not null").count() > 0
    no_ids = spark.createDataFrame([(None, "a " * 30)] * 8, "doc_id long, text string")
    assert sorted(r["rank"] or 0 for r in target_resampling.draw_like_target(no_ids, items).collect()) == [0] * 6 + [1, 2]


def _expected_ranks(docs, items, most=10):
    counts = {k: Counter(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))) for k, t in docs}
    counts = {k: c for k, c in counts.items() if c}
    n, total = len(counts), sum(sum(c.values()) for c in counts.values())
    df = Counter(w for c in counts.values() for w in c)
    terms = {}
    for item, text in items:
        terms.setdefault(item, set()).update(_words(text))
    rows = set()
    for item, wanted in terms.items():
        scores = []
        for k, c in counts.items():
            m = 10 + 90 * sum(c.values()) * n // total
            weight = lambda w: math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1)))
            score = sum(weight(w) * (10**9 * c[w] // (1000 * c[w] + 8 * m)) for w in wanted if c[w])
            scores += [(-score, k)] if score > 0 else []
        rows |= {(item, rank, k, -s) for rank, (s, k) in enumerate(sorted(scores)[:most], 1)}
    return rows


@pytest.mark.parametrize("tile", [(256, 4096, 1024), (2, 7, 16)])
def test_ranks_equal_brute_force(tables, corpus, tile, monkeypatch):
    for name, size in zip(("QUERIES", "WORDS", "DOCUMENTS"), tile):
        monkeypatch.setattr(ranked_search, name, size)
    expected = _expected_ranks(*corpus)
    assert {tuple(r) for r in ranked_search.rank_documents(*tables).collect()} == expected
    assert {tuple(r) for r in ranked_search.rank_documents(*tables, part_bytes=100).collect()} == expected


def test_ranks_of_empty_tables(tables):
    docs, items = tables
    assert ranked_search.rank_documents(docs.limit(0), items).count() == 0
    assert ranked_search.rank_documents(docs, items.limit(0)).count() == 0


def test_tile_keeps_ties():
    best = ranked_search.Ranker([], np.zeros(0), 0, 1, 2).best
    query, doc, score = ranked_search._candidates(np.array([[5], [7], [5], [5], [0]]), np.array([9, 8, 7, 3, 1]), 4, 2)
    assert [x.tolist() for x in best(query, doc, score)] == [[4, 4], [8, 3], [7, 5]]


def test_rules_and_words_judge_addresses(spark):
    texts = spark.createDataFrame([("the river mill sells garden tools " * 50,), (None,)], "text string")
    good = [f"https://blog.rivermill{k % 7}.example.org/en/{k}" for k in range(90)]
    bad = [f"http://{name}.example.org/en/{k}" for k, name in enumerate(["megacasino", "mega-bets", "casinobets"] * 5)]
    urls = [*good, *bad, "http://mega-tricks.example.org/x", "HTTP://WWW.Example.com/en/?a://b", "http://a.example.com/en/1", "http://xexample.com/en/1", None, "no address", "https://b.net", "https://net/es/1?x", "http://gardentools.example.org/en/é"]
    pages = spark.createDataFrame([(k, u, "own") for k, u in enumerate(urls)], "page_id long, url string, host string")
    found = {r["page_id"]: r for r in url_filter.judge_addresses(pages, texts, queries.ALLOWED, queries.BLOCKED).collect()}
    assert len(found) == len(urls)
    assert {found[k]["verdict"] for k in range(90)} == {"allow"} and {found[k]["verdict"] for k in range(90, 106)} == {"block"}
    rest = [(found[k]["host"], found[k]["path"], found[k]["rule"], found[k]["verdict"]) for k in range(106, len(urls))]
    assert rest == [
        ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        ("a.example.com", "/en/1", "example.com/en/", "block"),
        ("xexample.com", "/en/1", "com/", "allow"),
        ("", "", None, "allow"),
        ("", "", None, "allow"),
        ("b.net", "", None, "allow"),
        ("net", "/es/1", "net/es/", "block"),
        ("gardentools.example.org", "/en/é", None, "allow"),
    ]
    assert url_filter.judge_addresses(pages.limit(0), texts).count() == 0
    assert url_filter.judge_addresses(pages, texts.limit(0)).count() == len(urls)


def test_words_are_split_where_they_are_most_likely(spark):
    texts = spark.createDataFrame([("free garden bets the den gar " * 20,)], "text string")
    dictionary = url_filter.learn_dictionary(texts, ["casino"])
    assert dictionary.split("freegardenbets") == ["free", "garden", "bets"]
    assert dictionary.split("thecasino") == ["the", "casino"] and dictionary.split("qqzz") == ["qqzz"]
