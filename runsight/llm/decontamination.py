"""Find the passages that training documents share with benchmark items.

The items' n-word windows form a hash set that is broadcast to every task.
Each document is scanned once: the hashes of its own windows are looked up in
the set, and a hit is verified word by word. Benchmarks beyond
``PART_BYTES`` are handled in parts of that size, one scan each, so what is
broadcast stays bounded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runsight.llm import textarrays as ta
from runsight.plans.workspace import written

#: Text of benchmark items that one broadcast set holds.
PART_BYTES = 16 << 20
_FILTER_BITS = 20
FOUND_SCHEMA = "doc_id long, text string, n_words long, hit array<int>, items array<string>"


class WindowSet:
    """The distinct windows of benchmark items, by length: sorted hashes, their words' hashes, and the items of each."""

    def __init__(self, items: list[tuple[str, str]], n: int):
        self.names = sorted({name for name, _ in items})
        number = {name: k for k, name in enumerate(self.names)}
        data, offsets = ta.text_bytes(pa.array([text for _, text in items], pa.large_string()))
        found = ta.words(data, offsets, ta.ALPHANUMERIC)
        by_length: dict[int, dict[bytes, set[int]]] = {}
        for (name, _), first, last in zip(items, found.first[:-1], found.first[1:]):
            length = min(n, last - first)
            for k in range(first, last - length + 1 if length else first):
                by_length.setdefault(length, {}).setdefault(found.hash[k : k + length].tobytes(), set()).add(number[name])
        self.windows = {}
        for length, owners in by_length.items():
            words = np.frombuffer(b"".join(owners), np.uint64).reshape(-1, length)
            hashes = np.concatenate([ta.ngrams(w, length) for w in words])
            order = np.argsort(hashes)
            sets = [sorted(x) for x in owners.values()]
            seen = np.zeros(1 << _FILTER_BITS, bool)
            seen[hashes >> np.uint64(64 - _FILTER_BITS)] = True
            ends = np.cumsum([0, *(len(sets[k]) for k in order)])
            self.windows[length] = (seen, hashes[order], words[order], ends, np.array([x for k in order for x in sets[k]]))

    def find(self, found: ta.Words) -> tuple[np.ndarray, np.ndarray]:
        """Which words lie in a window of an item, and the distinct (row, item) pairs, coded as row * items + item."""
        depth = np.zeros(len(found.hash) + 1, np.int64)
        pairs = [np.zeros(0, np.int64)]
        for length, (seen, hashes, words, ends, owners) in self.windows.items():
            grams = ta.ngrams(found.hash, length)
            start = np.flatnonzero(seen[grams >> np.uint64(64 - _FILTER_BITS)])
            start = start[found.row[start] == found.row[start + length - 1]]
            at = np.minimum(np.searchsorted(hashes, grams[start]), len(hashes) - 1)
            same = (words[at] == found.hash[start[:, None] + np.arange(length)]).all(axis=1)
            start, at = start[same], at[same]
            np.add.at(depth, start, 1)
            np.add.at(depth, start + length, -1)
            sizes = ends[at + 1] - ends[at]
            inner = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            pairs.append(np.repeat(found.row[start], sizes) * len(self.names) + owners[np.repeat(ends[at], sizes) + inner])
        return np.cumsum(depth[:-1]) > 0, np.unique(np.concatenate(pairs))


def _ranges(covered: np.ndarray, found: ta.Words, earlier: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Runs of covered words as flat [start, end, ...] lists per row, counted within the row; earlier runs are joined in."""
    for row, runs in enumerate(earlier):
        for start, end in zip(runs[::2], runs[1::2]):
            covered[found.first[row] + start : found.first[row] + end] = True
    edge = np.zeros(len(covered) + 1, bool)
    edge[1:-1] = found.row[1:] != found.row[:-1]
    padded = np.concatenate([[False], covered, [False]])
    starts = np.flatnonzero(padded[1:-1] & (~padded[:-2] | edge[:-1]))
    ends = np.flatnonzero(padded[1:-1] & (~padded[2:] | edge[1:])) + 1
    rows = found.row[starts]
    flat = np.stack([starts - found.first[rows], ends - found.first[rows]], axis=1).ravel()
    return flat, 2 * np.searchsorted(rows, np.arange(len(found.first)))


def _scan(windows) -> callable:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = windows.value
        for batch in batches:
            data, offsets = ta.text_bytes(batch.column("text"))
            for first, last in ta.blocks(offsets):
                part = batch.slice(first, last - first)
                found = ta.words(data, offsets[first : last + 1], ta.ALPHANUMERIC)
                covered, pairs = known.find(found)
                earlier = part.column("hit").to_pylist() if part.column("hit").values.__len__() else []
                hit, hit_ends = _ranges(covered, found, earlier)
                row, item = np.divmod(pairs, max(1, len(known.names)))
                names = pa.array(known.names, pa.string()).take(pa.array(item))
                item_ends = np.searchsorted(row, np.arange(last - first + 1))
                items = pa.ListArray.from_arrays(pa.array(item_ends, pa.int32()), names)
                if any(old := part.column("items").to_pylist() if earlier else []):
                    items = pa.array([a + b for a, b in zip(old, items.to_pylist())], pa.list_(pa.string()))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        part.column("text"),
                        pa.array(np.diff(found.first), pa.int64()),
                        pa.ListArray.from_arrays(pa.array(hit_ends, pa.int32()), pa.array(hit, pa.int32())),
                        items,
                    ],
                    ["doc_id", "text", "n_words", "hit", "items"],
                )

    return scan


def find_benchmark_words(docs: DataFrame, benchmark: DataFrame, n: int = 10, part_bytes: int = PART_BYTES) -> DataFrame:
    """Per document, its words that lie in an n-word window of a benchmark item.

    Words are runs of letters, digits and non-ASCII characters, with A-Z as
    a-z. An item with fewer than ``n`` words is one window; one without words
    has none. Columns: ``doc_id``, ``text``, ``n_words``, ``hit`` (runs of hit
    words as a flat list of first word and end, from 0) and ``items`` (the ids
    of the items found, each once, sorted). A null text has no words, items
    without an id count under the empty id, and items that share an id count
    as one. An empty benchmark hits nothing. Other columns are ignored.
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // part_bytes + 1
    context = docs.sparkSession.sparkContext
    rows = docs.select(
        "doc_id",
        "text",
        F.lit(0).cast("long").alias("n_words"),
        F.array().cast("array<int>").alias("hit"),
        F.array().cast("array<string>").alias("items"),
    )
    for part in range(parts):
        chosen = items.filter(F.pmod(F.xxhash64("text"), F.lit(parts)) == part)
        windows = context.broadcast(WindowSet([(r["id"], r["text"]) for r in chosen.collect()], n))
        if part:
            rows = written(rows, "benchmark-hits")
        rows = rows.mapInArrow(_scan(windows), FOUND_SCHEMA)
    return rows.withColumn("items", F.array_sort(F.array_distinct("items")))


def hit_words(hit: str = "hit"):
    """The number of words in the runs of ``hit``."""
    signed = F.transform(F.col(hit), lambda x, k: F.when(k % 2 == 1, x).otherwise(-x))
    return F.aggregate(signed, F.lit(0).cast("long"), lambda total, x: total + x)


def without_benchmark(docs: DataFrame, benchmark: DataFrame, n: int = 10) -> DataFrame:
    """The documents that share no window with a benchmark item, with all their columns.

    Rows that repeat a ``doc_id`` go if one of them is hit. Those without an id
    are judged by their own text.
    """
    own_id = F.coalesce("doc_id", F.xxhash64("text", F.lit("no id")))
    hit = find_benchmark_words(docs.withColumn("doc_id", own_id), benchmark, n).filter(F.size("hit") > 0).select("doc_id").distinct()
    # As one value, the document can't clash with the columns that it is joined to.
    rows = docs.select(F.struct("*").alias("doc"), own_id.alias("own_id"))
    return rows.join(hit, F.col("own_id") == F.col("doc_id"), "left_anti").select("doc.*")
