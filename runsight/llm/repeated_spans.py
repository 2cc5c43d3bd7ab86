"""Remove every byte that a long string seen earlier in the corpus covers.

Which strings of ``LENGTH`` bytes occur before is found by sorting them into
buckets that get finer step by step:

1. Of the q-grams in each string only the one with the smallest hash counts, and
   neighbouring strings that share it form a run, so one bucket entry stands for
   about thirty strings.
2. Sorted by bucket, entries are compared by a hash of the text that their whole
   run spans. In a bucket of equal runs all but the first are repeats.
3. Runs that share a bucket but not their whole text overlap in part. Their
   strings are grouped one by one, by a hash of all their bytes.

Text outside repeated buckets, which is most of it, never gets to step 3. Every
step streams over sorted rows, so a string with very many copies fills no memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runsight.llm import textarrays as ta
from runsight.plans.workspace import written

LENGTH = 100
GRAM = 32
#: Strings in one run, at most: as many as can hold one place of a q-gram.
RUN = LENGTH - GRAM + 1
#: A run's state: to be compared, known to repeat an earlier run, or with strings that may repeat each other.
FRESH, SETTLED, LOOPING = 0, 1, 2

RUN_SCHEMA = "bucket long, content long, doc_id long, start long, n int, state int"


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def _ids(doc_id: pa.Array) -> np.ndarray:
    return np.array(doc_id.fill_null(np.iinfo(np.int64).min), np.int64)


def find_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of strings with the same smallest q-gram: row, start in the row, number of strings, bucket, hash of the text spanned, and whether the q-gram stands in it more than once."""
    edges, data = offsets - offsets[0], data[offsets[0] : offsets[-1]]
    if len(data) < LENGTH:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64, bool))
    sums = ta.prefix_hash(data, ta.BYTE_CODES)
    grams = ta.mix((sums[GRAM:] - sums[:-GRAM]) * ta.powers(len(sums))[1][: len(sums) - GRAM])
    smallest = _sliding_min(grams, LENGTH - GRAM + 1)
    room = np.maximum(np.diff(edges) - LENGTH + 1, 0)
    first = edges[:-1][room > 0]
    inside = np.zeros(len(smallest) + 1, np.int8)
    inside[first] += 1
    inside[first + room[room > 0]] -= 1
    inside = np.cumsum(inside[:-1]).astype(bool)
    change = np.ones(len(smallest), bool)
    change[1:] = smallest[1:] != smallest[:-1]
    change[first] = True
    change &= inside
    starts = np.flatnonzero(change)
    row = np.searchsorted(edges, starts, side="right") - 1
    ends = np.minimum(np.append(starts[1:], len(smallest)), edges[row] + room[row])
    # Repetitive text gives long runs; they are cut at equal distances from their start.
    pieces = -(-(ends - starts) // RUN)
    starts = np.repeat(starts, pieces) + RUN * (np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces))
    row, ends = np.repeat(row, pieces), np.minimum(np.repeat(ends, pieces), starts + RUN)
    size, bucket = ends - starts, smallest[starts]
    spans = np.lib.stride_tricks.sliding_window_view(np.append(grams, np.zeros(2 * RUN, np.uint64)), 2 * RUN - 1)[starts]
    places = (spans == bucket[:, None]) & (np.arange(2 * RUN - 1) < (size + RUN - 1)[:, None])
    return row, starts - edges[row], size, bucket, ta.slice_hash(sums, starts, ends - 1 + LENGTH), places.sum(axis=1) > 1


def _firsts(*keys: np.ndarray) -> np.ndarray:
    """Where any of the sorted keys changes."""
    new = np.ones(len(keys[0]), bool)
    new[1:] = np.any([k[1:] != k[:-1] for k in keys], axis=0)
    return new


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = ta.text_bytes(batch.column("text"))
        ids = _ids(batch.column("doc_id"))
        for first, last in ta.blocks(offsets):
            row, start, n, bucket, content, loops = find_runs(data, offsets[first : last + 1])
            doc = ids[first:last][row]
            # Copies within the block are settled here, so that frequent text is thinned out before the shuffle.
            order = np.lexsort((start, doc, n, content, bucket))
            doc, start, n, bucket, content, loops = (x[order] for x in (doc, start, n, bucket, content, loops))
            head = np.maximum.accumulate(np.where(_firsts(bucket, content, n), np.arange(len(doc)), 0))
            settled = (doc != doc[head]) | (start != start[head])
            bucket = np.where(settled, ta.mix(doc.view(np.uint64) + content), bucket)
            state = np.where(settled, SETTLED, np.where(loops, LOOPING, FRESH))
            columns = [bucket.view(np.int64), content.view(np.int64), doc, start, n.astype(np.int32), state.astype(np.int32)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["bucket", "content", "doc_id", "start", "n", "state"])


def _refine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of runs sorted by bucket, keep the repeats, and as open those that share a bucket but not their text."""
    held = None  # The first run of the last text, and whether another text came before it in its bucket.
    names = ["bucket", "content", "n", "doc_id", "start", "state"]

    def rows(c: list[np.ndarray], is_open: bool) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(c[0]), pa.array(c[3]), pa.array(c[4]), pa.array(c[2]), pa.array(np.full(len(c[0]), is_open))], ["bucket", "doc_id", "start", "n", "open"]
        )

    for batch in batches:
        c = [np.array(batch.column(x)) for x in names]
        if not len(c[0]):
            continue
        shared = held[1] if held else False
        if held:
            c = [np.concatenate([h, x]) for h, x in zip(held[0], c)]
        new = _firsts(*c[:3])
        head = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
        repeat = ((c[3] != c[3][head]) | (c[4] != c[4][head]) | (c[5] == SETTLED))
        yield rows([x[repeat] for x in c], False)
        texts = [x[new] for x in c]
        same = texts[0][1:] == texts[0][:-1]
        several = np.append(shared, same) | np.append(same, False)
        several = (several | (texts[5] == LOOPING)) & (texts[5] != SETTLED)
        yield rows([x[:-1][several[:-1]] for x in texts], True)
        # A settled run was handed on above and is not held again.
        held = ([x[-1:] for x in texts], bool(same[-1]) if len(same) else shared)
        if held[0][5][0] == SETTLED:
            held = None
    if held and (held[1] or held[0][5][0] == LOOPING):
        yield rows(held[0], True)


def _strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The identifier of each string in the open runs of some documents."""
    for batch in batches:
        batch = batch.filter(batch.column("runs").is_valid())
        data, offsets = ta.text_bytes(batch.column("text"))
        for k, (doc, runs) in enumerate(zip(_ids(batch.column("doc_id")), batch.column("runs"))):
            runs = runs.values
            start, n, bucket = (np.array(runs.field(c), np.int64) for c in ("start", "n", "bucket"))
            sums = ta.prefix_hash(data[offsets[k] : offsets[k + 1]], ta.BYTE_CODES)
            place = np.repeat(start, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            quarters = [ta.slice_hash(sums, place + p, place + p + LENGTH // 4) for p in range(0, LENGTH, LENGTH // 4)]
            factor = np.uint64(ta.BASE)
            halves = [ta.mix(quarters[p] * factor + quarters[p + 1]) for p in (0, 2)]
            string = ta.mix(halves[0] * factor + halves[1])
            # Half of the bucket tells strings apart that share an identifier by chance.
            columns = [np.repeat((bucket >> 32).astype(np.int32), n), string.view(np.int64), np.full(len(place), doc), place]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["bucket", "string", "doc_id", "start"])


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of strings sorted by identifier and place, all but the first of each."""
    held = None
    for batch in batches:
        c = [np.array(batch.column(x)) for x in ("bucket", "string", "doc_id", "start")]
        if not len(c[0]):
            continue
        if held:
            c = [np.concatenate([h, x]) for h, x in zip(held, c)]
        head = np.maximum.accumulate(np.where(_firsts(*c[:2]), np.arange(len(c[0])), 0))
        repeat = (c[2] != c[2][head]) | (c[3] != c[3][head])
        held = [x[head[-1] :][:1] for x in c]
        yield pa.RecordBatch.from_arrays([pa.array(c[2][repeat]), pa.array(c[3][repeat])], ["doc_id", "start"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = ta.text_bytes(batch.column("text"))
        result = []
        for k, (first, last) in enumerate(zip(offsets[:-1], offsets[1:])):
            text, spans = data[first:last], 0
            runs = batch.column("runs")[k].values
            if runs is not None and len(runs):
                start, n = np.array(runs.field("start")), np.array(runs.field("n"))
                depth = np.zeros(len(text) + 1, np.int64)
                np.add.at(depth, start, 1)
                np.add.at(depth, start + n - 1 + LENGTH, -1)
                gone = np.cumsum(depth[:-1]) > 0
                spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                text = text[~gone]
            result.append((int(last - first), int(last - first) - len(text), spans, text.tobytes()))
        sizes = [pa.array([r[k] for r in result], pa.int64()) for k in range(3)]
        digests = pa.array([sha256(r[3]).hexdigest() for r in result], pa.string())
        kept = pa.array([r[3] for r in result], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *sizes, digests, kept], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Cut every byte that lies in a string of ``LENGTH`` bytes which also starts earlier.

    Earlier means in a document with a smaller ``doc_id``, or before it in the
    same document. Texts are UTF-8 bytes, null ones empty; strings never cross
    documents and are judged on the texts as they come in. Columns: ``doc_id``,
    ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed bytes),
    ``kept_sha256`` and ``kept`` (the remaining bytes, which may end within a
    character). Rows that repeat an id must be copies; they count as one
    document and stay alike. A null id comes before all others. Other columns
    are ignored.
    """
    texts = docs.select("doc_id", "text")
    runs = written(
        texts.mapInArrow(_scan, RUN_SCHEMA)
        .repartition("bucket")
        .sortWithinPartitions("bucket", "content", "n", "doc_id", "start")
        .mapInArrow(_refine, "bucket long, doc_id long, start long, n int, open boolean"),
        "repeated-runs",
    )
    # Both joins below take the texts through the same shuffle, which Spark writes once.
    keyed = texts.select(F.coalesce("doc_id", F.lit(np.iinfo(np.int64).min).cast("long")).alias("key"), "doc_id", "text")
    partly = runs.filter("open").groupBy("doc_id").agg(F.collect_list(F.struct("start", "n", "bucket")).alias("runs"))
    strings = keyed.join(partly.withColumnRenamed("doc_id", "key"), "key", "left").select("doc_id", "text", "runs")
    repeats = (
        strings.mapInArrow(_strings, "bucket int, string long, doc_id long, start long")
        .repartition("bucket", "string")
        .sortWithinPartitions("bucket", "string", "doc_id", "start")
        .mapInArrow(_repeats, "doc_id long, start long")
    )
    found = runs.filter("not open").select("doc_id", "start", "n").unionByName(repeats.withColumn("n", F.lit(1)))
    spans = found.groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("runs")).withColumnRenamed("doc_id", "key")
    return keyed.join(spans, "key", "left").select("doc_id", "text", "runs").mapInArrow(
        _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    )
