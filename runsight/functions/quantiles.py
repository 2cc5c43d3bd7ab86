"""Exact continuous percentiles from counts, whose memory per group does not grow with the group.

Spark's ``percentile`` keeps every distinct value of a group in one buffer, so
a model with a third of all runs is merged in one task. Here rows are first
counted per group and value, where counts of several periods can be added up.
The values then fall into logarithmic buckets (about 1,300 buckets cover
milliseconds to years with 2 % wide buckets); running totals over those few
rows find the bucket that holds each target rank, and the rank is looked up
among the distinct values of that bucket. The result equals ``percentile``
(linear interpolation between the two neighbouring ranks), and other measures
are merged on the way, so everything comes from one pass over the rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKETS_PER_DOUBLING = 32


def _bucket(value: Column) -> Column:
    v = value.cast("double")
    return F.when(v <= 0, F.lit(-1)).otherwise(F.floor(F.log2(v * 1000 + 1) * BUCKETS_PER_DOUBLING)).cast("int")


def merge_counts(
    counts: DataFrame, keys: list[str], value: str, number: str, p: float, name: str, measures: dict[str, Callable[[str], Column]] = {}
) -> DataFrame:
    """One row per ``keys`` group with the ``p`` percentile of ``value`` (nulls ignored) and the merged ``measures``.

    ``counts`` holds how often (``number``) each group has each value. A measure
    is a column of ``counts`` and the aggregate that merges it, such as a sum of
    sums. Groups without a value get NULL.
    """
    v = F.col(value)
    buckets = counts.groupBy(*keys, _bucket(v).alias("_bucket")).agg(
        *[merge(c).alias(c) for c, merge in measures.items()],
        F.coalesce(F.sum(F.when(v.isNotNull(), F.col(number))), F.lit(0)).alias("_held"),
        F.sort_array(F.collect_list(F.when(v.isNotNull(), F.struct(v.alias("v"), F.col(number).alias("n"))))).alias("_values"),
    )
    group = Window.partitionBy(*keys)
    upto = F.sum("_held").over(group.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = buckets.withColumns({"_end": upto, "_place": F.lit(p) * (F.sum("_held").over(group) - 1)})
    start = F.col("_end") - F.col("_held")
    none = F.lit(None).cast(counts.schema[value].dataType)

    def at(rank: Column) -> Column:
        """The value at ``rank``, in the bucket that holds it."""
        def step(seen: Column, x: Column) -> Column:
            end = seen["end"] + x["n"]
            return F.struct(end.alias("end"), F.when(seen["v"].isNull() & (rank < end), x["v"]).otherwise(seen["v"]).alias("v"))

        found = F.aggregate("_values", F.struct(start.alias("end"), none.alias("v")), step)["v"]
        return F.when((rank >= start) & (rank < F.col("_end")), found)

    low, high = F.col("_low").cast("double"), F.col("_high").cast("double")
    merged = placed.withColumns({"_low": at(F.floor("_place")), "_high": at(F.ceil("_place"))}).groupBy(*keys).agg(
        *[merge(c).alias(c) for c, merge in measures.items()],
        F.max("_low").alias("_low"),
        F.max("_high").alias("_high"),
        F.max(F.col("_place") - F.floor("_place")).alias("_part"),
    )
    return merged.select(*keys, *measures, (low + F.col("_part") * (high - low)).alias(name))


def exact_percentile(df: DataFrame, keys: list[str], value: str, p: float, name: str) -> DataFrame:
    """One row per ``keys`` group with the ``p`` percentile of ``value`` (NULLs ignored)."""
    return merge_counts(df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n")), keys, value, "_n", p, name)
