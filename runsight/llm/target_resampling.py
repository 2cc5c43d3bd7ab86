"""Draw the documents that look most like a target text collection, by importance weights.

Texts are split into words by the pre-tokenizer of the ``tokenizers`` library,
untrained: a regular expression over the text with A-Z lower-cased. It returns
each word's place, and every window of one or two words becomes a feature whose
CRC-32 names its bucket. How much more often a bucket occurs in the target than
in the corpus is its gain; a document's weight is the mean gain of its
features. Adding a Gumbel-distributed number, derived from the document's id,
to the weight and taking the highest sums draws documents without replacement
in proportion to their weights.
"""

from __future__ import annotations

import functools
import math
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runsight.llm import textarrays as ta
from runsight.plans.workspace import written

BUCKETS = 10_000
#: Only documents of at least so many words are drawn.
LEAST_WORDS = 20
#: A longer text is split in pieces of about so many bytes.
PIECE_BYTES = 1 << 20
#: What separates words: ASCII characters other than letters and digits.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_SEPARATOR = re.compile(SEPARATORS.encode())
#: Words up to this length are hashed together, longer ones one by one.
_LONG = 48


@functools.cache
def _crc_steps() -> np.ndarray:
    """What one byte adds to a CRC-32, for every value of its last eight bits."""
    steps = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        steps = np.where(steps & 1, np.uint32(0xEDB88320), np.uint32(0)) ^ (steps >> np.uint32(1))
    return steps


def slice_crc32(data: np.ndarray, start: np.ndarray, end: np.ndarray, before: np.ndarray) -> np.ndarray:
    """The CRC-32 of every slice of ``data``, carried on from the checksums ``before``."""
    order = np.argsort(start - end, kind="stable")
    first, size = start[order], (end - start)[order]
    state = ~before[order]
    for k in range(min(_LONG, size[0] if len(size) else 0)):
        n = np.searchsorted(-size, -k)
        part = state[:n]
        state[:n] = _crc_steps()[(part ^ data[first[:n] + k]) & np.uint32(255)] ^ (part >> np.uint32(8))
    found = ~state
    for k in range(np.searchsorted(-size, -_LONG)):
        found[k] = zlib.crc32(data[first[k] + _LONG : first[k] + size[k]], int(found[k]))
    sums = np.empty_like(found)
    sums[order] = found
    return sums


@functools.cache
def _splitter():
    from tokenizers import Regex
    from tokenizers.pre_tokenizers import Split

    return Split(Regex(SEPARATORS), "removed")


def word_places(text: bytes) -> np.ndarray:
    """First byte and end of every word of a text in lower case, one row per word."""
    from tokenizers import PreTokenizedString

    places, at = [np.zeros((0, 2), np.int64)], 0
    while at < len(text):
        cut = _SEPARATOR.search(text, at + PIECE_BYTES)
        end = cut.start() if cut else len(text)
        piece = PreTokenizedString(text[at:end].decode())
        _splitter().pre_tokenize(piece)
        spans = [span for _, span, _ in piece.get_splits(offset_referential="original", offset_type="byte")]
        places.append(np.array(spans, np.int64).reshape(-1, 2) + at)
        at = end
    return np.concatenate(places)


def feature_buckets(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The buckets of all features, text after text, with each text's number of features and of words."""
    joined = b"\n".join(texts).lower()
    start, end = word_places(joined).T
    sizes = np.array([len(t) + 1 for t in texts], np.int64)
    row = np.searchsorted(np.cumsum(sizes), start, side="right")
    data = np.frombuffer(joined, np.uint8)
    single = slice_crc32(data, start, end, np.zeros(len(start), np.uint32))
    pair = np.flatnonzero(row[1:] == row[:-1])
    blank = np.full(1, ord(" "), np.uint8)
    spaced = slice_crc32(blank, np.zeros(len(pair), np.int64), np.ones(len(pair), np.int64), single[pair])
    double = slice_crc32(data, start[pair + 1], end[pair + 1], spaced)
    rows = np.concatenate([row, row[pair]])
    buckets = (np.concatenate([single, double]) % np.uint32(BUCKETS)).astype(np.uint16)
    return buckets[np.argsort(rows, kind="stable")], np.bincount(rows, minlength=len(texts)), np.bincount(row, minlength=len(texts))


FEATURE_SCHEMA = "doc_id long, n_words long, n_features long, buckets binary"


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = ta.text_bytes(batch.column("text"))
        for first, last in ta.blocks(offsets):
            texts = [data[a:b].tobytes() for a, b in zip(offsets[first:last], offsets[first + 1 : last + 1])]
            buckets, n_features, n_words = feature_buckets(texts)
            ends = np.concatenate([[0], np.cumsum(n_features)])
            parts = [buckets[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(first, last - first), pa.array(n_words, pa.int64()), pa.array(n_features, pa.int64()), pa.array(parts, pa.binary())],
                ["doc_id", "n_words", "n_features", "buckets"],
            )


def _buckets(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of all rows, and where each row's begin and end."""
    data, offsets = ta.text_bytes(batch.column("buckets"))
    return np.frombuffer(data[offsets[0] : offsets[-1]].tobytes(), np.uint16), (offsets - offsets[0]) // 2


def _tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        counts += np.bincount(_buckets(batch)[0], minlength=BUCKETS)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(counts[used])], ["bucket", "n"])


def bucket_counts(features: DataFrame) -> np.ndarray:
    """How many features each bucket holds; counted within every task first."""
    counts = np.zeros(BUCKETS, np.int64)
    for r in features.select("buckets").mapInArrow(_tally, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[r["bucket"]] = r["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1,000 times the logarithm of how much more frequent each bucket is in the target, with one feature added to each."""
    s, t = float(corpus.sum()) + BUCKETS, float(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((b + 1.0) * s / ((a + 1.0) * t))) for a, b in zip(corpus.tolist(), target.tolist())], np.int64)


def _weigh(gains) -> callable:
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets, edges = _buckets(batch)
            sums = np.concatenate([[0], np.cumsum(gains.value[buckets])])
            total, n = sums[edges[1:]] - sums[edges[:-1]], np.diff(edges)
            weight = pa.array(total // np.maximum(n, 1))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "n_words", "n_features")), weight], ["doc_id", "n_words", "n_features", "weight"])

    return weigh


def gumbel(doc_id: Column, seed: int) -> Column:
    """1,000 times a Gumbel-distributed number, rounded down, that depends on the id and the seed alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / F.lit(4294967296.0)
    return F.floor(F.lit(-1000.0) * F.log(-F.log(uniform))).cast("long")


def draw_like_target(docs: DataFrame, target: DataFrame, percent: int = 25, seed: int = 7) -> DataFrame:
    """Draw ``percent`` percent of the documents, those like the texts of ``target`` more likely.

    Columns: ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank``
    (from 1, highest score first, at equal scores the smaller id; null if not
    drawn). Documents of fewer than ``LEAST_WORDS`` words are never drawn. Null
    and empty texts have no features and the weight 0. Rows that repeat an id
    are judged one by one; those without an id share one random number and come
    last among equals. An empty target makes frequent words count less, and no
    documents give no rows. Long texts are split piece by piece. Other columns
    are ignored.
    """
    features = written(docs.select("doc_id", "text").mapInArrow(_features, FEATURE_SCHEMA), "text-features")
    wanted = target.select(F.lit(None).cast("long").alias("doc_id"), "text").mapInArrow(_features, FEATURE_SCHEMA)
    gains = docs.sparkSession.sparkContext.broadcast(bucket_gains(bucket_counts(features), bucket_counts(wanted)))
    weighed = features.mapInArrow(_weigh(gains), "doc_id long, n_words long, n_features long, weight long")
    scored = written(weighed.withColumn("score", F.col("weight") + gumbel(F.col("doc_id"), seed)), "text-weights")

    # Scores are whole numbers within some 100,000 of each other, so this table and its window stay small.
    tied = scored.filter(F.col("n_words") >= LEAST_WORDS).groupBy("score").agg(F.count("*").alias("n"))
    above = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum("n").over(Window.partitionBy())
    places = tied.select("score", F.coalesce(F.sum("n").over(above), F.lit(0)).alias("above"), F.floor(total * percent / 100).alias("drawn"))
    within = Window.partitionBy("score", F.col("n_words") >= LEAST_WORDS).orderBy(F.col("doc_id").asc_nulls_last())
    rank = (F.col("above") + F.row_number().over(within)).cast("long")
    ranked = scored.join(F.broadcast(places), "score", "left").withColumn("rank", rank)
    kept = (F.col("n_words") >= LEAST_WORDS) & (F.col("rank") <= F.col("drawn"))
    return ranked.select("doc_id", "n_features", "weight", "score", F.when(kept, F.col("rank")).alias("rank"))
