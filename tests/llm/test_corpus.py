"""Corpus operators against brute-force versions, on small made-up documents with odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

import corpus_pipeline
from runsight.llm import (
    decontamination,
    digest_merge,
    language_evidence,
    license_scan,
    range_coding,
    repeated_spans,
    shard_packing,
    shingle_join,
    source_mixing,
    subword_quality,
    token_files,
)
from runsight.plans.workspace import new_folder

SCHEMA = "doc_id long, text string, source string, shard string"


def _texts() -> list[str | None]:
    """Made-up texts: unrelated ones, copies, near copies, a shared passage, repetitive, empty and null ones."""
    rng = random.Random(7)
    words = ["".join(rng.choice("abcdeéß") for _ in range(rng.randint(2, 8))) for _ in range(400)]
    say = lambda n: " ".join(rng.choice(words) for _ in range(n))
    base, passage = say(120), say(30)
    near = [" ".join("changed" if k == 7 * i else w for k, w in enumerate(base.split())) for i in range(1, 8)]
    texts = [say(rng.randint(1, 90)) for _ in range(60)] + [base] * 5 + near + [f"{say(40)} {passage} {say(20)}" for _ in range(6)]
    return texts + ["ab" * 400, "", None, " \t\n", "one", "One  ", "x " * 300, say(4000), passage]


@pytest.fixture(scope="module")
def rows():
    texts = _texts()
    random.Random(1).shuffle(texts)
    return [(3 * k - 20, t, None if k % 9 == 0 else f"s{k % 4}", "own") for k, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(4).persist()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_exact_duplicates(docs, rows, none):
    groups = defaultdict(list)
    for k, t, *_ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", t or "")].append(k)
    expected = {(k, min(g), len(g), k == min(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for k in g}
    assert {tuple(r) for r in digest_merge.exact_duplicates(docs).collect()} == expected
    assert digest_merge.exact_duplicates(none).count() == 0


def test_shards_are_even_and_slots_gapless(docs, rows, none):
    found = shard_packing.shard_documents(docs, 3).collect()
    assert sorted(r["doc_id"] for r in found) == sorted(r[0] for r in rows)
    sizes, slots = Counter(), defaultdict(list)
    for r in found:
        sizes[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    largest = max(r["size"] for r in found)
    assert max(sizes.values()) <= max(largest, 1.1 * sum(sizes.values()) / 3)
    assert shard_packing.shard_documents(none, 3).count() == 0
    assert shard_packing.with_shards(docs, 3).columns == ["doc_id", "text", "source", "shard"]


def test_copies_stay_together_if_a_shard_has_room(spark):
    # Made-up texts: three groups of copies of under half a shard each, one group larger than a shard, and single ones.
    texts = [c * 100 for c in "abc" for _ in range(20)] + ["d" * 100] * 150 + [f"{k:0100}" for k in range(150)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    shards, rows = defaultdict(set), Counter()
    for r in shard_packing.shard_documents(docs, 3).collect():
        shards[texts[r["doc_id"]][0]].add(r["shard"])
        rows[r["shard"]] += 1
    assert [len(shards[c]) for c in "abc"] == [1, 1, 1] and len(shards["d"]) > 1
    assert max(rows.values()) <= 1.1 * len(texts) / 3


def test_packing_prefers_the_shard_with_matching_room():
    items = np.array([[8, 1], [1, 8], [1, 8], [8, 1]], float)
    placed = shard_packing.pack_vectors(items, 2, np.zeros(2))
    assert all(items[placed == k].sum(axis=0).tolist() == [9, 9] for k in (0, 1))


def test_mix_meets_every_budget(docs, rows, none):
    found = source_mixing.mix_sources(docs).collect()
    taken, target = Counter(), {}
    for r in found:
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
        assert r["taken"] <= 3 * r["size"]
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)
    assert abs(sum(target.values()) - sum(r["size"] for r in found)) < 1e-6
    assert source_mixing.mixed_documents(docs).columns == docs.columns
    assert source_mixing.mix_sources(none).count() == 0


def test_budget_above_the_limit_goes_to_the_others():
    assert source_mixing.share_budget([10, 100, 100], [5, 1, 1], 210, 3) == [30.0, 90.0, 90.0]


def test_benchmark_words(spark, docs, rows, none):
    passage = rows[[len(r[1] or "") for r in rows].index(max(len(r[1] or "") for r in rows))][1].split()[100:125]
    items = [("b", " ".join(passage)), ("a", "one"), (None, None), ("b", "never here")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    pattern, windows = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), defaultdict(set)
    for name, text in items:
        w = pattern.findall(_lower(text))
        for k in range(len(w) - min(10, len(w)) + 1 if w else 0):
            windows[tuple(w[k : k + 10])].add(name or "")
    expected = {}
    for key, text, *_ in rows:
        w, hit, names = pattern.findall(_lower(text)), set(), set()
        for n in {len(x) for x in windows}:
            for k in range(len(w) - n + 1):
                if owners := windows.get(tuple(w[k : k + n])):
                    hit |= set(range(k, k + n))
                    names |= owners
        expected[key] = (len(w), len(hit), sorted(names))
    for part in (decontamination.PART_BYTES, 60):
        found = decontamination.find_benchmark_words(docs, benchmark, part_bytes=part).withColumn("n_hit", decontamination.hit_words())
        assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in found.collect()} == expected
    assert decontamination.without_benchmark(docs, benchmark).count() == sum(not e[1] for e in expected.values())
    assert decontamination.find_benchmark_words(none, benchmark).count() == 0


def test_similar_documents_share_a_component(docs, rows, none):
    sets = {}
    for k, t, *_ in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", _lower(t))
        sets[k] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    component = {k: k for k in sets}
    for _ in sets:
        before = dict(component)
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    component[a] = min(component[a], component[b])
        if component == before:
            break
    assert {tuple(r) for r in shingle_join.link_similar(docs).collect()} == {(k, len(s), component[k]) for k, s in sets.items()}
    assert shingle_join.link_similar(none).count() == 0


def test_link_behind_longer_documents_with_the_same_passage(spark):
    # Made-up texts: two that are mostly one passage, after many longer ones that quote it.
    rng = random.Random(0)
    say = lambda n: " ".join(str(rng.randrange(10**6)) for _ in range(n))
    passage = say(200)
    texts = [f"{say(170)} {passage}" for _ in range(600)] + [f"{passage} {say(9)}" for _ in range(2)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r["doc_id"]: r["component_id"] for r in shingle_join.link_similar(docs).collect()} == {k: min(k, 600) for k in range(602)}


def _groups(sets, threshold=80):
    """Each set's smallest reachable index, by comparing all pairs."""
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return group


def test_family_around_the_threshold(spark):
    # Made-up texts on one template, most pairs of which are 65 to 85 percent similar.
    rng = random.Random(3)
    template = [str(rng.randrange(10**6)) for _ in range(200)]
    texts = []
    for k in range(400):
        words = list(template)
        for place in rng.sample(range(200), rng.choice([3, 4, 5, 6])):
            words[place] = f"new{k}x{place}"
        texts.append(" ".join(words))
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    expected = _groups(sets)
    assert 20 < len(set(expected)) < 380
    assert {r["doc_id"]: r["component_id"] for r in shingle_join.link_similar(docs).collect()} == dict(enumerate(expected))


def test_few_links_hold_all_groups_together():
    rng = np.random.default_rng(4)
    sets = [np.unique(rng.choice(40, 25)).astype(np.uint64) for _ in range(150)]
    links = shingle_join.joining_links(sets, 60)
    expected = _groups([set(s.tolist()) for s in sets], 60)
    assert len(links) == 150 - len(set(expected))
    group = list(range(150))
    for a, b in links:
        low, high = sorted((group[a], group[b]))
        group = [low if g == high else g for g in group]
    assert group == expected


def test_blocks_of_a_large_bucket_all_meet(spark):
    docs = spark.createDataFrame([(k, 5, [1, 2]) for k in range(60)], "doc_id long, n_shingles long, keys array<long>")
    cells = defaultdict(set)
    for r in shingle_join.bucket_cells(docs, block=15 * shingle_join.LEAST).collect():
        cells[r["cell"]].add(r["doc_id"])
    assert len(cells) == 6 and {(a, b) for c in cells.values() for a in c for b in c} == {(a, b) for a in range(60) for b in range(60)}


def test_repeated_strings_are_cut(docs, rows, none):
    seen, expected = set(), set()
    for k, t, *_ in sorted(rows, key=lambda r: r[0]):
        data, gone = (t or "").encode(), set()
        for p in range(len(data) - 99):
            if data[p : p + 100] in seen:
                gone |= set(range(p, p + 100))
            seen.add(data[p : p + 100])
        spans = sum(p - 1 not in gone for p in gone)
        kept = bytes(x for p, x in enumerate(data) if p not in gone)
        expected.add((k, len(data), len(gone), spans, hashlib.sha256(kept).hexdigest()))
    assert {tuple(r)[:5] for r in repeated_spans.remove_repeats(docs).collect()} == expected
    assert repeated_spans.remove_repeats(none).count() == 0


def test_token_files_round_trip(spark, docs, rows):
    from tokenizers import Tokenizer

    path, folder = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), new_folder(spark, "test-tokens")
    token_files.write_token_files(docs, folder, path, 2)
    tokenizer, start, expected = Tokenizer.from_file(path), 0, []
    for k, t, *_ in sorted(rows, key=lambda r: r[0]):
        ids = [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2]
        expected.append((k, start, np.array(ids, "<u4").tobytes()))
        start += len(ids)
    found = token_files.read_token_files(spark, folder).collect()
    assert sorted((r["doc_id"], r["start"], bytes(r["ids"])) for r in found) == expected


def test_coded_blocks_decode_from_checkpoints_and_detect_damage():
    ids = np.minimum(np.random.default_rng(3).zipf(1.3, 1_200_000), 50_000).astype(np.uint32)
    table = range_coding.Frequencies(np.bincount(ids))
    block = range_coding.encode(ids, table)
    assert block.checksum == zlib.crc32(ids.tobytes())
    assert (range_coding.decode(block, table) == ids).all()
    assert (range_coding.decode(block, table, 900_000, 900_010) == ids[900_000:900_010]).all()
    damaged = block._replace(stream=b"\0" * 400 + block.stream[400:])
    with pytest.raises(ValueError):
        range_coding.decode(damaged, table)


def test_quality_is_learnt(spark, none):
    rng = random.Random(2)
    # Made-up prose and junk.
    good = [" ".join(rng.choice(["the", "river", "runs", "past", "old", "mills"]) for _ in range(40)) for _ in range(60)]
    junk = [" ".join(rng.choice(["$$$", "BUY!!", "now***", "win###"]) for _ in range(40)) for _ in range(60)]
    docs = spark.createDataFrame([(k, t) for k, t in enumerate([*good, *junk, "", None])], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k < 60)) for k in range(120)] + [(500, 1), (3, None)], "doc_id long, quality int")
    found = {r["doc_id"]: r["score"] for r in subword_quality.quality_scores(docs, labels).collect()}
    assert len(found) == 122 and all((found[k] >= 0.5) == (k < 60) for k in range(120))
    assert all(s == 0.5 for s in [r["score"] for r in subword_quality.quality_scores(docs, labels.limit(0)).collect() if r["doc_id"] >= 120])
    assert subword_quality.quality_scores(none, labels).count() == 0


def test_licenses(spark, none):
    texts = [
        "Released under the MIT License. mit license",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "the gnu general public license",
        "mit and license apart",
        "",
        None,
    ]
    found = license_scan.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(r["phrase_starts"], r["labels"]) for r in found] == [([3, 5], ["mit"]), ([], ["mit"]), ([2], ["gpl"]), ([], []), ([], []), ([], [])]
    assert license_scan.scan_licenses(none).count() == 0


def test_page_languages(spark):
    docs = spark.createDataFrame([("en", "the river and the old mill " * 20), ("de", "der fluss und die alte mühle " * 20), (None, "?")], "lang string, text string")
    page = lambda lang, text: f'<html lang="{lang}"><script>the the</script><p>{text}</p></html>'
    pages = [
        (1, "http://a.example.de/1", page("de", "die alte mühle und der fluss")),
        (2, "http://a.example.de/2", page("de", "der fluss und die mühle")),
        (3, "http://b.example.com/", page("en", "the old mill and the river")),
        (4, "http://a.example.de/3", ""),
        (5, None, None),
    ]
    found = language_evidence.identify_languages(spark.createDataFrame(pages, "page_id long, url string, html string"), docs).collect()
    by_page = {r["page_id"]: r["lang"] for r in found}
    assert len(found) == 5 and [by_page[k] for k in (1, 2, 3, 4)] == ["de", "de", "en", "de"]


def test_documents_without_an_id_are_judged_one_by_one(spark):
    # Made-up texts without ids: one holds a benchmark item, and a small budget takes only some of them.
    leak = "one two three four five six seven eight nine ten"
    texts = [leak, *(f"clean text number {k}" for k in range(20))]
    docs = spark.createDataFrame([(None, t, "a", "own") for t in texts] + [(1, "word " * 40, "b", "own")], SCHEMA)
    clean = decontamination.without_benchmark(docs, spark.createDataFrame([("x", leak)], "item_id string, text string"))
    assert sorted(r["text"] for r in clean.collect()) == sorted([*texts[1:], "word " * 40])
    mixed = source_mixing.mixed_documents(docs, weights=(1, 2)).filter("source = 'a'")
    assert 0 < mixed.distinct().count() < len(texts)


def test_pipeline_keeps_one_of_similar(spark, rows, none):
    # Made-up odd rows: a repeated one, and texts without an id.
    odd = [*rows, rows[0], (None, "no id", "s1", "own"), (None, "no id either", "s1", "own")]
    docs = spark.createDataFrame(odd, SCHEMA)
    first = shingle_join.link_similar(docs).filter("doc_id = component_id").distinct().count()
    kept = corpus_pipeline.keep_one_of_similar(spark, docs, "")
    assert kept.columns == docs.columns
    ids = [r["doc_id"] for r in kept.collect()]
    assert ids.count(None) == 2
    assert len(set(ids)) == first + 1 == len(ids) - 1
    assert corpus_pipeline.keep_one_of_similar(spark, none, "").count() == 0
