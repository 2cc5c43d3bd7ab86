"""Connected components of a graph whose edges fill a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from runsight.plans.workspace import written


def _to_smallest(pairs: DataFrame) -> DataFrame:
    """Each row of (a, b) with ``low``, the smallest of a and everything a is paired with."""
    low = pairs.groupBy("a").agg(F.min("b").alias("low"))
    return pairs.join(low.select("a", F.least("a", "low").alias("low")), "a")


def _stored(edges: DataFrame) -> tuple[DataFrame, tuple]:
    """The distinct edges, written, and a checksum of them, equal only if nothing changed."""
    seen = Observation()
    state = [F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("a", "b")).alias("sum")]
    edges = written(edges.filter("a > b").distinct().observe(seen, *state), "component-edges")
    return edges, tuple(seen.get.values())


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges`` (``a``, ``b``) can reach: columns ``node`` and ``component``.

    Rounds of two steps turn every component into a star around its smallest
    node: each node hands its larger neighbours, then its smaller ones, to the
    smallest node it knows. A node with very many neighbours is aggregated
    before it is shuffled. Nodes without edges are not returned.
    """
    edges, before = _stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _to_smallest(both).filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        smaller = _to_smallest(larger)
        pairs = F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b"))))
        edges, state = _stored(smaller.select(pairs.alias("p")).select("p.*"))
        if state == before:
            break
        before = state
    centres = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(centres)
