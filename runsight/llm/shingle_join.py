"""Documents whose sets of word shingles are nearly equal, by filters under many token orders.

Two sets with a Jaccard similarity of 0.8 have the same first token under most
random orders of all tokens. So each document takes its first token under many
global orders, and a filter intersects ``JOINED`` of them: only documents that
agree under all of these orders meet in a bucket. There are ``FILTERS`` such
filters, each with orders of its own, and one is enough to bring a pair
together. All of them miss a pair at the threshold with a probability of
(1 - 0.8**5)**40, about one in eight million, and a closer pair far less often.

The documents of a bucket carry their shingles with them and are compared
exactly, within the task. It returns only as many links as it takes to hold
its groups together, so the rows of a large family grow with its size, not with
its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runsight.llm import textarrays as ta
from runsight.llm.components import connected_components
from runsight.plans.workspace import written

WORDS = 5
JOINED = 5
FILTERS = 40
#: Shingles that one block of a bucket holds; a document counts as ``LEAST`` at least. A task compares two blocks.
BLOCK = 1 << 20
LEAST = 128

_ORDERS = np.random.default_rng(11).integers(0, 1 << 63, (FILTERS * JOINED, 2), np.uint64) | np.uint64(1)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, n: int = WORDS) -> list[np.ndarray]:
    """Each row's distinct shingle hashes, sorted. A row of fewer than n words has one shingle, without words none."""
    found = ta.words(data, offsets, ta.SPACED)
    grams, sets = ta.ngrams(found.hash, n), []
    for first, last in zip(found.first[:-1], found.first[1:]):
        if last - first >= n:
            hashes = np.sort(grams[first : last - n + 1])
            sets.append(hashes[np.append(True, hashes[1:] != hashes[:-1])])
        else:
            sets.append(ta.ngrams(found.hash[first:last], last - first) if last > first else np.zeros(0, np.uint64))
    return sets


def first_tokens(sets: list[np.ndarray]) -> np.ndarray:
    """The first token of each set under every order, one row per set; sets must not be empty."""
    tokens = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    return np.stack([np.minimum.reduceat((tokens ^ flip) * factor, starts) for flip, factor in _ORDERS], axis=1)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = ta.text_bytes(batch.column("text"))
        for first, last in ta.blocks(offsets):
            sets = shingle_sets(data, offsets[first : last + 1])
            full = [k for k, s in enumerate(sets) if len(s)]
            tokens = np.zeros((len(sets), len(_ORDERS)), np.uint64)
            if full:
                tokens[full] = first_tokens([sets[k] for k in full])
            keys = ta.ngrams(tokens.ravel(), JOINED)[::JOINED].reshape(-1, FILTERS) + np.arange(FILTERS, dtype=np.uint64)
            with np.errstate(over="ignore"):
                identity = [ta.mix(s).sum(dtype=np.uint64) ^ (ta.mix(~s).sum(dtype=np.uint64) << np.uint64(1)) for s in sets]
            ends = np.arange(len(sets) + 1, dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").slice(first, last - first),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(np.array(identity, np.uint64).view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(ends * FILTERS), pa.array(keys.ravel().view(np.int64))),
                ],
                ["doc_id", "n_shingles", "identity", "keys"],
            )


SKETCH_SCHEMA = "doc_id long, n_shingles long, identity long, keys array<long>"


def _shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = ta.text_bytes(batch.column("text"))
        for first, last in ta.blocks(offsets):
            sets = [s.tobytes() for s in shingle_sets(data, offsets[first : last + 1])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, last - first), pa.array(sets, pa.binary())], ["doc_id", "shingles"])


def joining_links(sets: list[np.ndarray], threshold: int) -> list[tuple[int, int]]:
    """Links between the sets that are similar enough, as few as hold all their groups together.

    One set after the other is compared with all sets. Those of the largest
    group need no turn: whatever lies outside of it has one.
    """
    starts = np.cumsum([0, *map(len, sets)])
    _, columns = np.unique(np.concatenate(sets), return_inverse=True)
    sizes, held = np.diff(starts), np.zeros(columns.max() + 1, np.uint8)
    group, waiting, largest, links = np.arange(len(sets)), np.ones(len(sets), bool), 0, []
    while len(left := np.flatnonzero(waiting & (group != largest))):
        one = left[0]
        own = columns[starts[one] : starts[one + 1]]
        held[own] = 1
        both = np.add.reduceat(held[columns], starts[:-1], dtype=np.int64)
        held[own] = 0
        near = np.flatnonzero((100 * both >= threshold * (sizes + sizes[one] - both)) & (group != group[one]))
        groups, first = np.unique(group[near], return_index=True)
        links += [(one, other) for other in near[first]]
        group[np.isin(group, groups)] = group[one]
        waiting[one] = False
        largest = np.bincount(group).argmax() if len(near) else largest
    return links


def _compare(threshold: int) -> callable:
    def cell_links(rows: pa.Table) -> pa.RecordBatch:
        cell, docs, found = rows.column("cell").to_numpy(), rows.column("doc_id").to_numpy(), []
        sets = [np.frombuffer(s, np.uint64) for s in rows.column("shingles").to_pylist()]
        edges = np.flatnonzero(np.concatenate([[True], cell[1:] != cell[:-1], [True]]))
        for first, last in zip(edges[:-1], edges[1:]):
            found += [(docs[first + a], docs[first + b]) for a, b in joining_links(sets[first:last], threshold)]
        return pa.RecordBatch.from_arrays([pa.array([p[k] for p in found], pa.int64()) for k in (0, 1)], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            cell = batch.column("cell").to_numpy()
            # The last cell may go on in the next batch.
            whole = int(np.searchsorted(cell, cell[-1])) if len(cell) else 0
            if held and len(cell) and (whole or held[-1].column("cell")[0].as_py() != cell[0]):
                yield cell_links(pa.Table.from_batches([*held, batch.slice(0, whole)]))
                held = []
            elif whole:
                yield cell_links(pa.Table.from_batches([batch.slice(0, whole)]))
            held.append(batch.slice(whole))
        if held:
            yield cell_links(pa.Table.from_batches(held))

    return run


def bucket_cells(filtered: DataFrame, block: int = BLOCK) -> DataFrame:
    """The documents (``doc_id``) to compare with each other in every ``cell``.

    A cell is a bucket of several documents. Buckets of the same documents count
    as one. A large bucket is dealt into blocks, and every two blocks form a cell.
    """
    members = filtered.select("doc_id", F.greatest("n_shingles", F.lit(LEAST)).alias("size"), F.explode("keys").alias("key"))
    buckets = members.groupBy("key").agg(F.count("*").alias("n"), F.sum("size").alias("size"), F.bit_xor(F.xxhash64("doc_id")).alias("all"))
    buckets = buckets.filter("n > 1").groupBy("n", "all", "size").agg(F.min("key").alias("key"))
    blocks = F.ceil(F.col("size") / block).cast("int")
    dealt = members.select("doc_id", "key").join(buckets.select("key", blocks.alias("blocks")), "key")
    dealt = dealt.withColumn("own", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: (k != F.col("own")) | (F.col("blocks") == 1))
    met = dealt.select("*", F.explode(others).alias("other"))
    return met.select(F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("cell"), "doc_id")


def near_links(filtered: DataFrame, docs: DataFrame, threshold: int = 80) -> DataFrame:
    """Links (``a``, ``b``) that connect all documents whose shingles have ``threshold`` percent of their union in common.

    ``filtered`` holds the documents to compare, with ``n_shingles`` and the ``keys`` of their buckets.
    """
    cells = written(bucket_cells(filtered), "shingle-cells")
    texts = docs.select("doc_id", "text").join(cells.select("doc_id").distinct().hint("merge"), "doc_id").dropDuplicates(["doc_id"])
    sets = texts.mapInArrow(_shingles, "doc_id long, shingles binary")
    rows = cells.join(sets, "doc_id").repartition("cell").sortWithinPartitions("cell")
    return rows.select("cell", "doc_id", "shingles").mapInArrow(_compare(threshold), "a long, b long")


def link_similar(docs: DataFrame, threshold: int = 80) -> DataFrame:
    """Group documents that a chain of near-equal shingle sets connects.

    Shingles are five words in a row; words are separated by ASCII white space
    and A-Z count as a-z. Two documents link when their sets have at least
    ``threshold`` percent of their union in common. Columns: ``doc_id``,
    ``n_shingles`` and ``component_id``, the smallest id that links reach. A
    document of fewer words has its whole sequence as one shingle. Null and
    empty texts have none and stay alone. Rows that repeat an id need equal
    texts; a row without an id joins the group of an equal text, if there is
    one. No documents give no rows. A long text is read as a block of its own.
    Other columns are ignored.
    """
    sketches = written(docs.select("doc_id", "text").mapInArrow(_sketch, SKETCH_SCHEMA), "shingle-sketches")
    # Equal sets are one node, named by their smallest id.
    nodes = sketches.filter("n_shingles > 0").groupBy("identity", "n_shingles").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n"))
    nodes = written(nodes.filter("doc_id is not null"), "shingle-nodes")
    kept = sketches.join(nodes.select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    components = connected_components(near_links(kept, docs, threshold))

    linked = nodes.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    named = linked.select("identity", "n_shingles", "n", F.coalesce("component", "doc_id").alias("component_id"))
    rows = sketches.select("doc_id", "n_shingles", "identity")
    # A text with a thousandth of all documents: there are at most a thousand, so their copies need no shuffle.
    common = F.broadcast(named.filter(F.col("n") > sketches.count() / 1000).drop("n"))
    keys = ["identity", "n_shingles"]
    rest = rows.join(common, keys, "left_anti").join(named.drop("n"), keys, "left")
    found = rows.join(common, keys).unionByName(rest)
    return found.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
