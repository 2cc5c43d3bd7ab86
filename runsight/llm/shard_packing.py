"""Pack documents into shards by vector bin packing over bytes, tokens and rows.

Equal texts form a group and go to one shard. Only a group that no shard has
room for is split into pieces. Groups too small to place one by one are bundled
by hash and even out the shards. So the packing itself sees at most a fixed
number of items per shard, however many documents there are, and runs on the
driver: items are placed from large to small, each on the shard where the dot
product of its vector with the shard's residual capacity is highest.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runsight.llm.source_mixing import word_count
from runsight.plans.workspace import written

#: A group that holds this part of a shard in some dimension is placed by itself; a split one has pieces of about this size.
PIECES_PER_SHARD = 64
#: Bundles of small groups, per shard.
BUNDLES_PER_SHARD = 64
#: Bytes that a stored row takes besides its text.
ROW_BYTES = 16
#: Documents that are numbered in one go within a shard.
RANGE_ROWS = 20_000
DIMENSIONS = ["size", "tokens", "rows"]
#: Capacity beyond an equal share, by dimension: shards are filled to equal bytes first.
SLACK = np.array([0.0, 0.25, 0.5])


def pack_vectors(items: np.ndarray, shards: int, slack: np.ndarray = SLACK, total: np.ndarray | None = None) -> np.ndarray:
    """The shard of each item, a row of sizes by dimension.

    Among the shards where an item fits in every dimension, it goes where the
    dot product with the residual capacity is highest. If it fits nowhere, it
    goes where the largest overflow is smallest. With ``total``, the items are
    only a part of what the shards will hold; one that fits nowhere gets -1.
    """
    partial = total is not None
    total = total if partial else items.sum(axis=0)
    vectors = items / np.maximum(total / shards, 1e-9)
    residual = np.ones((shards, items.shape[1])) + slack
    placed = np.zeros(len(items), np.int64)
    for k in np.argsort(-vectors.max(axis=1), kind="stable"):
        left = residual - vectors[k]
        fits = (left >= -1e-9).all(axis=1)
        if partial and not fits.any():
            placed[k] = -1
            continue
        placed[k] = np.argmax(np.where(fits, residual @ vectors[k], -np.inf)) if fits.any() else np.argmax(left.min(axis=1))
        residual[placed[k]] -= vectors[k]
    return placed


def _with_items(measured: DataFrame, shards: int) -> DataFrame:
    """Add ``item``: what is placed together. A group that fits nowhere is split over several items by a hash of the document id."""
    row = measured.agg(*[F.greatest(F.sum(c), F.lit(1)).alias(c) for c in DIMENSIONS]).first()
    total = np.array([row[c] or 1 for c in DIMENSIONS], float)
    part = F.greatest(*[F.col(c) / F.lit(float(t)) for c, t in zip(DIMENSIONS, total)]) * F.lit(float(shards * PIECES_PER_SHARD))
    sums = measured.groupBy("group").agg(*[F.sum(c).alias(c) for c in DIMENSIONS]).withColumn("part", part)
    # At most PIECES_PER_SHARD groups per shard and dimension can be heavy.
    found = sums.filter("part >= 1").orderBy("group").collect()
    fitting = pack_vectors(np.array([[r[c] for c in DIMENSIONS] for r in found], float).reshape(-1, len(DIMENSIONS)), shards, total=total) >= 0
    heavy = measured.sparkSession.createDataFrame(
        [(r["group"], 1 if fits else math.ceil(r["part"])) for r, fits in zip(found, fitting)],
        T.StructType([measured.schema["group"], T.StructField("pieces", T.LongType())]),
    )
    joined = measured.join(F.broadcast(heavy), "group", "left")
    piece = F.pmod(F.xxhash64("doc_id", "size"), F.col("pieces"))
    bundle = F.pmod(F.xxhash64("group"), F.lit(shards * BUNDLES_PER_SHARD))
    return joined.withColumn(
        "item",
        F.when(F.col("pieces").isNull(), F.struct(bundle.alias("a"), F.lit(-1).cast("long").alias("b"))).otherwise(
            F.struct(F.xxhash64("group").alias("a"), piece.cast("long").alias("b"))
        ),
    )


def shard_documents(docs: DataFrame, shards: int) -> DataFrame:
    """The shard and slot of every document, with near-equal bytes per shard.

    Columns: ``doc_id``, ``size`` (UTF-8 bytes of the text and ``ROW_BYTES``; a
    null text has none), ``text_crc32``, ``shard`` from 0 and ``slot``, gapless
    from 0 within the shard. Rows that repeat are documents of their own. With
    fewer documents than shards, some shards stay empty; an empty table gives
    an empty result. The outcome depends on the rows only, not on their order.
    """
    text = F.coalesce("text", F.lit(""))
    size = (F.octet_length(text) + ROW_BYTES).cast("long")
    checksum = F.crc32(text)
    measured = written(
        docs.select(
            "doc_id",
            size.alias("size"),
            word_count(F.col("text")).alias("tokens"),
            F.lit(1).cast("long").alias("rows"),
            checksum.alias("text_crc32"),
            F.struct(F.xxhash64(text).alias("hash"), checksum.alias("crc32"), size.alias("size")).alias("group"),
        ),
        "document-measures",
    )
    itemised = _with_items(measured, shards)
    # A bounded number of items per shard, whatever the number of documents.
    items = itemised.groupBy("item").agg(*[F.sum(c).alias(c) for c in DIMENSIONS]).orderBy("item").collect()
    placed = pack_vectors(np.array([[r[c] for c in DIMENSIONS] for r in items], float).reshape(-1, len(DIMENSIONS)), shards)
    shard_of = docs.sparkSession.createDataFrame(
        [(r["item"]["a"], r["item"]["b"], int(s)) for r, s in zip(items, placed)], "a long, b long, shard int"
    )
    assigned = itemised.join(
        F.broadcast(shard_of), (F.col("item.a") == F.col("a")) & (F.col("item.b") == F.col("b"))
    ).select("doc_id", "size", "text_crc32", "shard")
    return number_slots(assigned, measured.count() // RANGE_ROWS + 1)


def number_slots(assigned: DataFrame, ranges: int) -> DataFrame:
    """Add ``slot``: documents are numbered within hash ranges of their ids, which start where the previous range ends."""
    ranged = assigned.withColumn("range", F.pmod(F.xxhash64("doc_id"), F.lit(ranges)))
    starts = (
        ranged.groupBy("shard", "range")
        .count()
        .withColumn("start", F.sum("count").over(Window.partitionBy("shard").orderBy("range")) - F.col("count"))
        .drop("count")
    )
    order = Window.partitionBy("shard", "range").orderBy("doc_id", "text_crc32", "size")
    return (
        ranged.withColumn("place", F.row_number().over(order))
        .join(starts, ["shard", "range"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("place") - 1).alias("slot"))
    )


def with_shards(docs: DataFrame, shards: int) -> DataFrame:
    """The documents with all their columns and their ``shard``; rows that share a ``doc_id`` stay together.

    Documents without an id are placed by their texts. An own column named
    ``shard`` is replaced.
    """
    own_id = F.coalesce("doc_id", F.xxhash64("text", F.lit("no id")))
    placed = shard_documents(docs.withColumn("doc_id", own_id), shards).groupBy("doc_id").agg(F.min("shard").alias("shard"))
    rows = docs.drop("shard").select(F.struct("*").alias("doc"), own_id.alias("own_id"))
    return rows.join(placed, F.col("own_id") == F.col("doc_id")).select("doc.*", "shard")
