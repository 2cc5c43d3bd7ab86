"""Mix the documents of several sources to target weights.

Every document gets a random key, a hash of its id. Documents are ordered by
that key within their source, and a distributed prefix sum of their sizes finds
where the source's budget ends: sizes are summed within ranges of the key
first, and the ranges' totals give each range its start. A source with a third
of all rows is therefore spread over many tasks. A budget above the source's
size takes whole passes over it first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runsight.plans.workspace import written

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Documents per key range of the prefix sum.
RANGE_ROWS = 20_000


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def own_id() -> Column:
    """The document's id or, if it has none, a hash of its source and text, so that such documents do not share one."""
    return F.coalesce("doc_id", F.xxhash64("source", "text", F.lit("no id")))


def share_budget(sizes: Sequence[int], weights: Sequence[float], total: float, most: float) -> list[float]:
    """Split ``total`` by weight; no share exceeds ``most`` times its size, and what is cut goes to the others by weight."""
    shares, open_ = [0.0] * len(sizes), [k for k, n in enumerate(sizes) if n and weights[k] > 0]
    left = float(total)
    while open_ and left > 0:
        unit = left / sum(weights[k] for k in open_)
        full = [k for k in open_ if weights[k] * unit >= most * sizes[k]]
        for k in full or open_:
            shares[k] = float(most * sizes[k]) if full else weights[k] * unit
        if not full:
            break
        left -= sum(shares[k] for k in full)
        open_ = [k for k in open_ if k not in full]
    return shares


def source_budgets(sized: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """One row per source: its number, size and target. Sources are ordered by code point, null last; weights repeat."""
    found = sized.groupBy("source").agg(F.sum("size").alias("size")).collect()
    found.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = [int(r["size"]) for r in found]
    targets = share_budget(sizes, [float(weights[k % len(weights)]) for k in range(len(found))], sum(sizes), most)
    return sized.sparkSession.createDataFrame(
        [(r["source"], k, sizes[k], targets[k]) for k, r in enumerate(found)],
        "source string, source_no int, source_size long, target double",
    )


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3, seed: int = 17) -> DataFrame:
    """How often the mix takes each document, in epochs and words.

    ``weights`` are dealt to the sources in code point order, null last, again
    and again; their targets share the size of the whole corpus, at most
    ``most`` times a source's own size. Columns: ``doc_id``, ``source``,
    ``size`` (words of the text; null has none), ``source_size``, ``target``,
    ``taken`` (words, repeats counted) and ``epochs``. Each source's budget is
    met to the word: the document at its end gives only its first words, and
    ``epochs`` rounds that to the whole document or none. The outcome depends
    on ids, texts and the seed only. Documents of a source without words are
    taken once. Repeated rows count as documents of their own. The list of
    sources must fit the driver, as the weights do.
    """
    sized = written(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "document-sizes")
    budgets = F.broadcast(source_budgets(sized, weights, most).withColumnRenamed("source", "budget_source"))
    ranges = sized.count() // RANGE_ROWS + 1
    key = F.xxhash64("doc_id", F.lit(seed))
    keyed = (
        sized.join(budgets, F.col("source").eqNullSafe(F.col("budget_source")))
        .drop("budget_source")
        .withColumn("key", key)
        # Key ranges of equal width hold equally many documents, as keys are uniform.
        .withColumn("range", F.floor((F.col("key") / F.lit(2.0**64) + F.lit(0.5)) * F.lit(ranges)).cast("long"))
    )
    starts = (
        keyed.groupBy("source_no", "range")
        .agg(F.sum("size").alias("range_size"))
        .withColumn("range_start", F.sum("range_size").over(Window.partitionBy("source_no").orderBy("range")) - F.col("range_size"))
        .drop("range_size")
    )
    within = Window.partitionBy("source_no", "range").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    passes = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)) + F.lit(1e-9))
    rest = F.col("target") - passes * F.col("source_size")
    before = F.col("range_start") + F.col("in_range") - F.col("size")
    part = F.greatest(F.lit(0), F.least("size", F.round(rest).cast("long") - before))
    return (
        keyed.withColumn("in_range", F.sum("size").over(within))
        .join(starts, ["source_no", "range"])
        .withColumn("passes", F.when(F.col("source_size") > 0, passes).otherwise(1).cast("long"))
        .withColumn("part", part)
        .select(
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
            (F.col("passes") + (2 * F.col("part") >= F.greatest("size", F.lit(1))).cast("long")).alias("epochs"),
            (F.col("passes") * F.col("size") + F.col("part")).alias("taken"),
        )
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix with all their columns, each as often as it is taken.

    Rows that share a ``doc_id`` share the decision that ``mix_sources`` takes
    for the first of them. Each document without an id has its own.
    """
    taken = mix_sources(docs.withColumn("doc_id", own_id()), **options).groupBy("doc_id").agg(F.min("epochs").alias("epochs"))
    rows = docs.select(F.struct("*").alias("doc"), own_id().alias("own_id"))
    joined = rows.join(taken, F.col("own_id") == F.col("doc_id")).filter("epochs > 0")
    return joined.select("doc", F.explode(F.sequence(F.lit(1), F.col("epochs").cast("int")))).select("doc.*")
