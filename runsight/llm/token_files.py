"""Token id files: tokenised documents in id order, coded in independent blocks.

A folder of token files holds two Parquet tables. ``frequencies`` is the table
that all blocks share: one row per token that occurs. ``blocks`` has one row
per block of whole documents, with these columns:

* ``part``, ``start``: documents are ordered by id over numbered parts; the block
  starts at this token of its part.
* ``doc_ids``, ``sizes``: its documents and their numbers of tokens.
* ``n_tokens``, ``states``, ``positions``, ``stream``, ``checksum``: the coded ids
  (see ``range_coding``), with checkpoints and a CRC-32.

Every block can be read, verified and decoded on its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runsight.llm import range_coding as rc
from runsight.llm import textarrays as ta
from runsight.llm.token_cache import CachedTokenizer
from runsight.plans.workspace import written

#: Tokens per block; a longer document is a block of its own.
BLOCK_TOKENS = 1 << 20
_BLOCKS = "part int, start long, doc_ids array<long>, sizes array<long>, n_tokens long, states binary, positions binary, stream binary, checksum long"
_tokenizers: dict[str, CachedTokenizer] = {}


def _tokenise(path: str, end_id: int) -> callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers outlive their tasks, and what a tokenizer has learnt stays useful.
        tokenizer = _tokenizers.get(path) or _tokenizers.setdefault(path, CachedTokenizer(path))
        part, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            data, offsets = ta.text_bytes(batch.column("text"))
            for first, last in ta.blocks(offsets):
                ids, sizes = tokenizer.encode(data, offsets[first : last + 1])
                ends = np.cumsum(sizes)
                ids = np.insert(ids.astype(np.uint32), ends, end_id)
                total = np.concatenate([[0], ends + np.arange(1, len(ends) + 1)])
                column = pa.Array.from_buffers(
                    pa.binary(), len(sizes), [None, pa.py_buffer((4 * total).astype(np.int32)), pa.py_buffer(ids.astype("<u4"))]
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(sizes), part), pa.int32()),
                        pa.array(start + total[:-1]),
                        batch.column("doc_id").slice(first, last - first),
                        column,
                    ],
                    ["part", "start", "doc_id", "ids"],
                )
                start += int(total[-1])

    return run


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(0, np.int64)
    for batch in batches:
        data, offsets = ta.text_bytes(batch.column("ids"))
        for first, last in ta.blocks(offsets):
            more = np.bincount(data[offsets[first] : offsets[last]].view("<u4"), minlength=len(counts))
            more[: len(counts)] += counts
            counts = more
    seen = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["token", "count"])


def _encode(shared) -> callable:
    def block(rows: list[tuple]) -> pa.RecordBatch:
        coded = rc.encode(np.frombuffer(b"".join(r[3] for r in rows), "<u4"), shared.value)
        values = [rows[0][0], rows[0][1], [r[2] for r in rows], [len(r[3]) // 4 for r in rows], *coded]
        fields = zip(["part", "start", "doc_ids", "sizes", *coded._fields], [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(), pa.binary(), pa.binary(), pa.binary(), pa.int64()])
        return pa.RecordBatch.from_pydict({name: pa.array([v], kind) for (name, kind), v in zip(fields, values)})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size, expected = [], 0, None
        for batch in batches:
            for row in zip(*(batch.column(c) if c == "ids" else batch.column(c).to_pylist() for c in ("part", "start", "doc_id", "ids"))):
                row = (*row[:3], row[3].as_buffer().to_pybytes())
                n = len(row[3]) // 4
                # A task may read pieces of several files; a block holds neighbours only.
                if rows and (size + n > BLOCK_TOKENS or row[:2] != expected):
                    yield block(rows)
                    rows, size = [], 0
                rows.append(row)
                size += n
                expected = (row[0], row[1] + n)
        if rows:
            yield block(rows)

    return run


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Tokenise whole texts and write their ids to the new folder ``path``, in ascending order of ``doc_id``.

    ``tokenizer`` is the path of a tokenizer file that every executor can open.
    ``end_id`` follows each document; a null text is empty and has only that.
    Null ids come first, and rows that repeat an id follow each other. Other
    columns are not stored.
    """
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    tokens = written(
        ordered.mapInArrow(_tokenise(tokenizer, end_id), "part int, start long, doc_id long, ids binary"), "token-ids", compression="zstd"
    )
    # At most one row per token of the vocabulary.
    found = tokens.select("ids").mapInArrow(_count, "token long, count long").groupBy("token").agg(F.sum("count").alias("count")).collect()
    counts = np.zeros(max([end_id, *(r["token"] for r in found)]) + 1, np.int64)
    for r in found:
        counts[r["token"]] = r["count"]
    table = rc.Frequencies(counts)
    spark = docs.sparkSession
    spark.createDataFrame([(k, int(n)) for k, n in enumerate(table.slots) if n], "token int, slots int").coalesce(1).write.parquet(f"{path}/frequencies")
    shared = spark.sparkContext.broadcast(table)
    tokens.mapInArrow(_encode(shared), _BLOCKS).write.option("compression", "none").parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a folder of token files: ``doc_id``, ``start`` (tokens of all documents before) and ``ids`` (little-endian unsigned 32-bit integers)."""
    blocks = spark.read.schema(_BLOCKS).parquet(f"{path}/blocks")
    # One row per part, and parts are as many as the tasks that wrote them.
    ends = blocks.groupBy("part").agg(F.max(F.col("start") + F.col("n_tokens")).alias("size"))
    offsets = ends.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("offset"))
    slots = spark.read.parquet(f"{path}/frequencies").collect()
    table = rc.Frequencies.of({r["token"]: r["slots"] for r in slots})
    shared = spark.sparkContext.broadcast(table)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                row = {name: batch.column(name)[k].as_py() for name in batch.schema.names}
                ids = rc.decode(rc.Block(*(row[c] for c in rc.Block._fields)), shared.value)
                ends = np.concatenate([[0], np.cumsum(row["sizes"])]).astype(np.int64)
                data = ids.astype("<u4").tobytes()
                for first, last in ta.blocks(4 * ends):
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(row["doc_ids"][first:last], pa.int64()),
                            pa.array(row["offset"] + row["start"] + ends[first:last]),
                            pa.array([data[4 * a : 4 * b] for a, b in zip(ends[first:last], ends[first + 1 : last + 1])], pa.binary()),
                        ],
                        ["doc_id", "start", "ids"],
                    )

    return blocks.join(F.broadcast(offsets), "part").mapInArrow(run, "doc_id long, start long, ids binary")
