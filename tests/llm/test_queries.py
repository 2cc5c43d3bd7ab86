"""The columns that the ready-made corpus jobs derive, against plain Python on a small made-up folder."""

from __future__ import annotations

import hashlib
import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from runsight.llm import queries
from runsight.plans.workspace import new_folder

ITEM = "one two three four five six seven eight nine ten"
TEXTS = [
    f"before {ITEM} after",
    "Under the MIT License, or the apache license; the mit license wins",
    "é" * 40,
    "",
    None,
    f"{ITEM} eleven",
]


@pytest.fixture(scope="module")
def folder(spark):
    path = new_folder(spark, "test-queries")
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").write.parquet(f"{path}/documents.parquet")
    items = [(10, ITEM), (9, f"{ITEM} eleven"), (8, "not there")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def _rows(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_shard_columns(spark, folder):
    found = _rows(queries.shard_corpus(spark, folder))
    for k, text in enumerate(TEXTS):
        data = (text or "").encode()
        assert (found[k]["size"], found[k]["text_crc32"], found[k]["law"], found[k]["grown_shard"]) == (len(data) + 16, zlib.crc32(data), "bytes", None)


def test_leak_columns(spark, folder):
    digest = lambda *items: hashlib.sha256(",".join(items).encode()).hexdigest()
    columns = ("n_words", "n_hit", "n_items", "items_sha256", "contaminated")
    found = {k: tuple(r[c] for c in columns) for k, r in _rows(queries.find_benchmark_leaks(spark, folder)).items()}
    # Item ids are sorted as text, so 10 comes before 9.
    assert found[0] == (12, 10, 2, digest("10", "9"), True)
    assert found[5] == (11, 11, 2, digest("10", "9"), True)
    assert found[2] == (1, 0, 0, digest(), False) and found[4] == found[3] == (0, 0, 0, digest(), False)


def test_license_columns(spark, folder):
    found = _rows(queries.scan_corpus_licenses(spark, folder))
    columns = ("n_words", "n_base", "first_word", "last_word", "base_labels")
    assert tuple(found[1][c] for c in columns) == (12, 3, 2, 9, "apache,mit")
    assert tuple(found[4][c] for c in columns) == (0, 0, None, None, "") and 0 <= found[1]["score"] <= 1


def test_token_columns(spark, folder):
    tokenizer, start = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER)), 0
    found = _rows(queries.store_tokens(spark, folder))
    for k, text in enumerate(TEXTS):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, queries.END_OF_TEXT]
        assert tuple(found[k]) == (k, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
