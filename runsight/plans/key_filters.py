"""Which partitions of a stored table may hold a key, without reading the table.

Each partition has a Bloom filter over its keys, split into blocks of 32,768
bits, the size of Spark's bitmap functions. A key's hash picks one block and
``POSITIONS`` bits in it. All of them are set if the partition holds the key,
and by chance about twice in a million cases otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_BITS = 32_768
BITS_PER_KEY = 32
POSITIONS = 10


def _bits(key: Column) -> Column:
    """The bits of a key within its block, from two halves of its hash (double hashing)."""
    digest = F.xxhash64(key)
    first, step = F.pmod(digest, F.lit(BLOCK_BITS)), 2 * F.pmod(F.shiftright(digest, 15), F.lit(BLOCK_BITS // 2)) + 1
    return F.transform(F.sequence(F.lit(0), F.lit(POSITIONS - 1)), lambda k: F.pmod(first + k * step, F.lit(BLOCK_BITS)))


def _block(key: Column, blocks: Column) -> Column:
    return F.pmod(F.xxhash64(key, F.lit("block")), blocks)


def key_filters(keys: DataFrame) -> DataFrame:
    """The filters of all partitions in ``keys`` (``part``, ``key``): ``part``, ``blocks``, ``block`` and ``bits``."""
    # One row per partition, such as a day.
    sizes = keys.groupBy("part").agg(F.ceil(F.count("*") * BITS_PER_KEY / BLOCK_BITS).alias("blocks"))
    dealt = keys.join(F.broadcast(sizes), "part").withColumn("block", _block(F.col("key"), F.col("blocks")))
    bits = dealt.select("part", "blocks", "block", F.explode(_bits(F.col("key"))).alias("bit"))
    return bits.groupBy("part", "blocks", "block").agg(F.bitmap_construct_agg("bit").alias("bits"))


def parts_that_may_hold(filters: DataFrame, keys: DataFrame) -> DataFrame:
    """The distinct ``part`` values whose filter knows one of ``keys`` (``key``)."""
    sizes = filters.select("blocks").distinct()
    # Partitions of one size share the block that a key belongs to.
    wanted = keys.select("key", _bits(F.col("key")).alias("wanted")).crossJoin(F.broadcast(sizes))
    wanted = wanted.select("blocks", _block(F.col("key"), F.col("blocks")).alias("block"), "wanted")
    held = F.forall("wanted", lambda bit: _is_set(F.col("bits"), bit))
    return wanted.join(filters, ["blocks", "block"]).filter(held).select("part").distinct()


def _is_set(bits: Column, bit: Column) -> Column:
    byte = F.conv(F.hex(F.substring(bits, (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return F.call_function("shiftright", byte, (bit % 8).cast("int")) % 2 == 1
