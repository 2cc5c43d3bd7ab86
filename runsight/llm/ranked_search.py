"""Rank all documents for every query text, by dense matrix products.

The queries' words form a vocabulary. Each document is read once and keeps how
often it holds the words of that vocabulary. Queries are then taken in tiles:
the words of a tile's queries are the columns of two dense matrices, the impact
of each word on each document and the weight of each word in each query, and
their product holds all scores. All factors are whole numbers, and a tile's
columns are so few that every sum stays below 2**53, so float64 arithmetic is
exact. A task keeps the best documents of each query as it goes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runsight.llm import textarrays as ta
from runsight.plans.workspace import written

#: Text of the queries that are answered in one go; larger query sets take several.
PART_BYTES = 4 << 20
#: Queries, words and documents of one matrix product.
QUERIES, WORDS, DOCUMENTS = 256, 4096, 1024
#: A word's impact is below 10**6 and its weight below 10**5, so the sum over a tile's words is below 2**53.
assert WORDS * 10**11 < 2**53
_FILTER_BITS = 20


class Vocabulary:
    """The distinct words of a set of queries, by hash, and each query's words."""

    def __init__(self, texts: list[str]):
        data, offsets = ta.text_bytes(pa.array(texts, pa.large_string()))
        found = ta.words(data, offsets, ta.ALPHANUMERIC)
        self.hashes, column = np.unique(found.hash, return_inverse=True)
        self.queries = [np.unique(column[a:b]) for a, b in zip(found.first[:-1], found.first[1:])]
        self.seen = np.zeros(1 << _FILTER_BITS, bool)
        self.seen[self.hashes >> np.uint64(64 - _FILTER_BITS)] = True

    def count(self, found: ta.Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """How often each row holds each word of the vocabulary: rows, columns and counts, by row."""
        likely = np.flatnonzero(self.seen[found.hash >> np.uint64(64 - _FILTER_BITS)])
        at = np.minimum(np.searchsorted(self.hashes, found.hash[likely]), max(0, len(self.hashes) - 1))
        same = self.hashes[at] == found.hash[likely] if len(self.hashes) else np.zeros(0, bool)
        cells, counts = np.unique(found.row[likely[same]] * max(1, len(self.hashes)) + at[same], return_counts=True)
        rows, columns = np.divmod(cells, max(1, len(self.hashes)))
        return rows, columns, counts


COUNT_SCHEMA = "doc_id long, n long, words array<int>, counts array<int>"


def _count_words(vocabulary) -> callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = ta.text_bytes(batch.column("text"))
            for first, last in ta.blocks(offsets):
                found = ta.words(data, offsets[first : last + 1], ta.ALPHANUMERIC)
                rows, columns, counts = vocabulary.value.count(found)
                ends = pa.array(np.searchsorted(rows, np.arange(last - first + 1)), pa.int32())
                lists = [pa.ListArray.from_arrays(ends, pa.array(x, pa.int32())) for x in (columns, counts)]
                sizes = pa.array(np.diff(found.first), pa.int64())
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, last - first), sizes, *lists], ["doc_id", "n", "words", "counts"])

    return count


def _tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The number of documents with each word; word -1 stands for the documents with any, and -2 for all their words."""
    counts = np.zeros(0, np.int64)
    texts = words = 0
    for batch in batches:
        sizes = batch.column("n").to_numpy()
        texts, words = texts + int((sizes > 0).sum()), words + int(sizes.sum())
        found = np.bincount(batch.column("words").flatten().to_numpy(), minlength=len(counts))
        found[: len(counts)] += counts
        counts = found
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array([-1, -2, *used], pa.int64()), pa.array([texts, words, *counts[used]], pa.int64())], ["word", "n"])


class Ranker(NamedTuple):
    """The queries' words, their weights, and what word impacts depend on."""

    queries: list[np.ndarray]
    weights: np.ndarray
    n_docs: int
    n_words: int
    most: int

    def tiles(self) -> Iterator[tuple[int, list[tuple[np.ndarray, np.ndarray]]]]:
        """The first query of each tile, and its words, some at a time, with their weight in each query."""
        for first in range(0, len(self.queries), QUERIES):
            part, blocks = self.queries[first : first + QUERIES], []
            used = np.unique(np.concatenate(part))
            for start in range(0, len(used), WORDS):
                columns = used[start : start + WORDS]
                weight = np.zeros((len(columns), len(part)))
                for k, words in enumerate(part):
                    words = words[(words >= columns[0]) & (words <= columns[-1])]
                    weight[np.searchsorted(columns, words), k] = self.weights[words]
                blocks.append((columns, weight))
            if blocks:
                yield first, blocks

    def impacts(self, sizes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The impact of a word that occurs ``counts`` times in texts of ``sizes`` words; long texts count less."""
        length = 10 + (90 * sizes * self.n_docs) // self.n_words
        return (1_000_000_000 * counts) // (1000 * counts + 8 * length)

    def best(self, query: np.ndarray, doc: np.ndarray, score: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The highest scores of each query, at equal scores the smaller ids."""
        order = np.lexsort([doc, -score, query])
        query = query[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        order = order[place < self.most]
        return query[place < self.most], doc[order], score[order]


def _dense(rows: np.ndarray, words: np.ndarray, impact: np.ndarray, columns: np.ndarray, n: int) -> np.ndarray:
    """The impacts of the words that ``columns`` lists, as a matrix of ``n`` documents."""
    at = np.minimum(np.searchsorted(columns, words), len(columns) - 1)
    known = columns[at] == words
    dense = np.zeros((n, len(columns)))
    dense[rows[known], at[known]] = impact[known]
    return dense


def _rank(shared) -> callable:
    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranker = shared.value
        best = tuple(np.zeros(0, np.int64) for _ in range(3))
        for batch in batches:
            ids, sizes = batch.column("doc_id").to_numpy(), batch.column("n").to_numpy()
            ends = np.concatenate([[0], np.cumsum(batch.column("words").value_lengths().to_numpy())])
            words, counts = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in ("words", "counts"))
            row = np.repeat(np.arange(len(ids)), np.diff(ends))
            impact = ranker.impacts(sizes[row], counts)
            for first, blocks in ranker.tiles():
                for start in range(0, len(ids), DOCUMENTS):
                    some = ids[start : start + DOCUMENTS]
                    part = slice(ends[start], ends[start + len(some)])
                    cells = row[part] - start, words[part], impact[part]
                    scores = sum((_dense(*cells, columns, len(some)) @ weight).astype(np.int64) for columns, weight in blocks)
                    found = _candidates(scores, some, first, ranker.most)
                    best = ranker.best(*(np.concatenate(x) for x in zip(best, found)))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in best], ["query", "doc_id", "score"])

    return rank


def _candidates(scores: np.ndarray, ids: np.ndarray, first: int, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every score above 0 that is no lower than its query's ``most``-th highest; all that are equal to it stay."""
    least = np.partition(scores, len(scores) - most, axis=0)[len(scores) - most] if len(scores) > most else np.zeros(scores.shape[1], np.int64)
    doc, query = np.nonzero((scores >= least) & (scores > 0))
    return query + first, ids[doc], scores[doc, query]


def rank_documents(docs: DataFrame, queries: DataFrame, most: int = 10, part_bytes: int = PART_BYTES) -> DataFrame:
    """The ``most`` best documents for each text of ``queries``: ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``.

    Words are runs of ASCII letters and digits and of non-ASCII characters, with
    A-Z as a-z. Rare words weigh more, further occurrences of a word add less
    and less, and long documents count less. Each word of a query counts once;
    only scores above 0 are returned, at equal scores the smaller id first.
    Query rows that share an id count as one query. Null and empty texts have no
    words and match nothing. Documents without an id can't be named and are left
    out; rows that repeat an id are ranked one by one. Without documents or
    queries there are no rows. A long text is read as a block of its own. Other
    columns are ignored.
    """
    spark = docs.sparkSession
    texts = queries.select("item_id", F.coalesce("text", F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts, found = size // part_bytes + 1, None
    for part in range(parts):
        chosen: dict = {}
        for r in texts.filter(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).collect():
            chosen[r["item_id"]] = f"{chosen[r['item_id']]} {r['text']}" if r["item_id"] in chosen else r["text"]
        vocabulary = Vocabulary(list(chosen.values()))
        counting = docs.filter("doc_id is not null").select("doc_id", "text").mapInArrow(_count_words(spark.sparkContext.broadcast(vocabulary)), COUNT_SCHEMA)
        counted = written(counting, "query-words")
        totals = {r["word"]: r["n"] for r in counted.select("n", "words").mapInArrow(_tally, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()}
        n_docs = totals.get(-1, 0)
        weights = [math.floor(1000 * math.log((2.0 * n_docs + 2) / (2.0 * totals.get(k, 0) + 1))) for k in range(len(vocabulary.hashes))]
        ranker = Ranker(vocabulary.queries, np.array(weights, np.int64), n_docs, max(1, totals.get(-2, 0)), most)
        hits = counted.filter("size(words) > 0").mapInArrow(_rank(spark.sparkContext.broadcast(ranker)), "query long, doc_id long, score long")
        names = spark.createDataFrame(list(enumerate(chosen)), f"query long, item_id {queries.schema['item_id'].dataType.simpleString()}")
        # The best of a few groups first, so that no task gets the hits of every other task.
        order = [F.desc("score"), "doc_id"]
        near = Window.partitionBy("query", F.pmod(F.xxhash64("doc_id"), F.lit(64))).orderBy(*order)
        best = hits.withColumn("rank", F.row_number().over(near)).filter(F.col("rank") <= most)
        best = best.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(*order))).filter(F.col("rank") <= most)
        answers = best.join(F.broadcast(names), "query").select("item_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score")
        found = answers if found is None else found.unionByName(answers)
    return found
