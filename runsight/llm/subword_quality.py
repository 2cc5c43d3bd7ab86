"""A quality classifier over learned word and subword vectors.

Every word and every run of four bytes of a text is hashed to one of
``BUCKETS`` learned vectors. A document is the average of its vectors, and a
softmax layer turns that into class probabilities. Vectors and layer are
trained together by stochastic gradient descent in numpy, on a sample of
labelled documents of bounded size; then every document is scored where it lies.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runsight.llm import textarrays as ta

BUCKET_BITS = 15
BUCKETS = 1 << BUCKET_BITS
#: Bytes of a character n-gram. White space may be part of it and so marks word ends.
GRAM = 4
#: The hash that stands for a word which repeats the one before.
AGAIN = ta.BYTE_CODES[0]
#: Labelled documents that the model is fitted on, at most: those with the smallest hashed ids.
SAMPLE = 2000


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of all words and n-grams of some rows, and the row of each; a word that follows itself adds ``AGAIN``."""
    found = ta.words(data, offsets, ta.SPACED, ta.BYTE_CODES)
    base = offsets[0]
    sums = ta.prefix_hash(data[base : offsets[-1]], ta.BYTE_CODES)
    start = np.arange(max(0, len(sums) - GRAM))
    grams = ta.slice_hash(sums, start, start + GRAM)
    edges = offsets - base
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(edges))
    inside = row[: len(start)] == row[GRAM - 1 :]
    again = found.row[1:][(found.hash[1:] == found.hash[:-1]) & (found.row[1:] == found.row[:-1])]
    hashes = np.concatenate([found.hash, grams[inside], np.full(len(again), AGAIN)])
    return (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), np.concatenate([found.row, row[: len(start)][inside], again])


class Example(NamedTuple):
    """A document as its distinct buckets, their shares of all its features, and its label."""

    buckets: np.ndarray
    shares: np.ndarray
    label: int


def fit(examples: list[Example], width: int = 8, passes: int = 6, rate: float = 1.0, seed: int = 5) -> np.ndarray:
    """Train by SGD; the result holds the log odds of label 1 that each bucket adds, and last the layer's own.

    With two classes the softmax depends on the difference of the two outputs,
    which is linear in the averaged vector. So each bucket's vector is reduced
    to what it adds to that difference.
    """
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1 / width, 1 / width, (BUCKETS, width))
    layer, bias = random.uniform(-1 / width, 1 / width, (width, 2)), np.zeros(2)
    steps, step = max(1, passes * len(examples)), 0
    for _ in range(passes):
        for k in random.permutation(len(examples)):
            x = examples[k]
            hidden = x.shares @ vectors[x.buckets]
            output = hidden @ layer + bias
            error = np.exp(output - output.max())
            error /= error.sum()
            error[x.label] -= 1
            pace = rate * (1 - step / steps)
            back = layer @ error
            layer -= pace * np.outer(hidden, error)
            bias -= pace * error
            # Shares of a long text are tiny; scaled to length one they move its vectors at the same pace as a short one's.
            vectors[x.buckets] -= pace * np.outer(x.shares / max(1e-12, np.sqrt(x.shares @ x.shares)), back)
            step += 1
    return np.append(vectors @ (layer[:, 1] - layer[:, 0]), bias[1] - bias[0])


def _featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = ta.text_bytes(batch.column("text"))
        for k, label in enumerate(batch.column("label").to_pylist()):
            buckets, counts = np.unique(features(data, offsets[k : k + 2])[0], return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([buckets.astype(np.uint16).tobytes()], pa.binary()),
                    pa.array([counts.astype(np.float32).tobytes()], pa.binary()),
                    pa.array([label], pa.int32()),
                ],
                ["buckets", "counts", "label"],
            )


def train(docs: DataFrame, labels: DataFrame, label: str, sample: int = SAMPLE) -> np.ndarray:
    """Fit on at most ``sample`` rows of ``labels`` (``doc_id`` and ``label``, 0 or 1) that have a document.

    The sample is the rows with the smallest hashed ids, so it is random but
    repeatable. Null labels are left out. Without examples every score is 0.5.
    """
    chosen = (
        labels.filter(F.col(label).isin(0, 1))
        .select("doc_id", F.col(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(sample)
    )
    rows = (
        docs.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")
        .select("text", "label")
        .mapInArrow(_featurise, "buckets binary, counts binary, label int")
        .collect()
    )
    examples = []
    for r in sorted(rows, key=lambda r: (r["buckets"], r["counts"], r["label"])):
        counts = np.frombuffer(r["counts"], np.float32).astype(float)
        if len(counts):
            examples.append(Example(np.frombuffer(r["buckets"], np.uint16).astype(np.int64), counts / counts.sum(), r["label"]))
    return fit(examples)


def _probabilities(batch: pa.RecordBatch, model: np.ndarray) -> np.ndarray:
    data, offsets = ta.text_bytes(batch.column("text"))
    weights, bias, scores = model[:-1], model[-1], [np.zeros(0)]
    for first, last in ta.blocks(offsets):
        buckets, row = features(data, offsets[first : last + 1])
        count = np.bincount(row, minlength=last - first)
        odds = np.bincount(row, weights[buckets], minlength=last - first) / np.maximum(count, 1) + bias
        scores.append(1 / (1 + np.exp(-np.clip(odds, -50, 50))))
    return np.concatenate(scores)


def score(docs: DataFrame, model: np.ndarray) -> DataFrame:
    """The probability of label 1 for every document: its columns ``doc_id`` and ``score``.

    The whole text counts. A null or empty text, which has no features, gets
    what the layer alone says. Other columns are ignored, and repeated rows are
    scored alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(_probabilities(batch, shared.value))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")


def good_documents(docs: DataFrame, model: np.ndarray, least: float = 0.5) -> DataFrame:
    """The documents that score at least ``least``, with all their columns; nothing is shuffled.

    Null and empty texts score what the layer alone says and stay if that is
    enough. Repeated rows are judged alike, and long texts as a whole.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_probabilities(batch, shared.value) >= least))

    return docs.mapInArrow(run, docs.schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document's label is kept from training, to test on: a third of all ids, by checksum."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def quality_scores(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """Learn ``labels.quality`` from ids that are not held out, and score every document."""
    model = train(docs, labels.filter(~held_out()), "quality", sample)
    return score(docs, model)
