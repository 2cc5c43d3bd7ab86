"""The language of web pages, from several kinds of evidence combined by Bayes' rule.

* Text: likelihoods of hashed words and character n-grams, counted over
  documents of known language.
* Markup: the language that the page declares, as reliable as such
  declarations prove to be over all pages.
* Address: how often pages of each language have this suffix (``de``, ``com``).
* Host: the languages of the host's other pages. A host with few pages leans on
  its domain, and a domain with few pages on the whole table.

The last three are grouped counts of what the text alone says of every page.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runsight.llm import textarrays as ta
from runsight.llm.subword_quality import BUCKET_BITS, features
from runsight.plans.workspace import written

_SHIFT = BUCKET_BITS - 12
_BUCKETS = 1 << 12
#: N-grams overlap, so a text counts as at most this many independent ones.
INDEPENDENT = 100
#: Pages that the next wider level counts for.
PRIOR_PAGES = 5.0


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        data, offsets = ta.text_bytes(batch.column("text"))
        languages = batch.column("lang").to_pylist()
        for first, last in ta.blocks(offsets):
            buckets, row = features(data, offsets[first : last + 1])
            names, number = np.unique(languages[first:last], return_inverse=True)
            counts = np.bincount(number[row] * _BUCKETS + (buckets >> _SHIFT), minlength=len(names) * _BUCKETS)
            for name, more in zip(names, counts.reshape(-1, _BUCKETS)):
                totals[str(name)] = totals.get(str(name), 0) + more
    for name, counts in totals.items():
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array([name] * len(seen), pa.string()), pa.array(seen), pa.array(counts[seen])], ["lang", "bucket", "count"]
        )


def text_model(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """The languages of ``docs`` and the log likelihood of each n-gram bucket (columns) in each language (rows)."""
    counted = docs.filter("lang is not null").select("lang", "text").mapInArrow(_count_grams, "lang string, bucket long, count long")
    # A fixed number of buckets per language.
    rows = counted.groupBy("lang", "bucket").agg(F.sum("count").alias("count")).collect()
    languages = sorted({r["lang"] for r in rows})
    counts = np.full((len(languages), _BUCKETS), 0.5)
    for r in rows:
        counts[languages.index(r["lang"]), r["bucket"]] += r["count"]
    return languages, np.log(counts / counts.sum(axis=1, keepdims=True))


def visible_text(html: Column) -> Column:
    """The text of a page without scripts, styles, comments and tags."""
    bare = F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->", " ")
    return F.regexp_replace(bare, r"<[^>]*>|&\w+;", " ")


def _read_text(likelihoods: np.ndarray) -> callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = ta.text_bytes(batch.column("text"))
            scores = [np.zeros((0, len(likelihoods)))]
            for first, last in ta.blocks(offsets):
                buckets, row = features(data, offsets[first : last + 1])
                count = np.bincount(row, minlength=last - first)
                sums = [np.bincount(row, x[buckets >> _SHIFT], minlength=last - first) for x in likelihoods]
                scores.append(np.stack(sums, axis=1) * (np.minimum(count, INDEPENDENT) / np.maximum(count, 1))[:, None])
            ends = np.arange(len(batch) + 1) * len(likelihoods)
            scored = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(scores).ravel()))
            columns = [c for c in batch.schema.names if c != "text"]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), scored], [*columns, "by_text"])

    return run


def _shares(counts: list[Column], wider: Column | None, n: int) -> Column:
    """Smoothed shares of n languages from their counts; ``wider`` has the shares of the next level."""
    total = sum(counts[1:], counts[0])
    return F.array(*[(c + PRIOR_PAGES * (F.lit(1.0 / n) if wider is None else wider[k])) / (total + PRIOR_PAGES) for k, c in enumerate(counts)])


def identify_languages(pages: DataFrame, docs: DataFrame) -> DataFrame:
    """The language of every page, with its probability.

    ``pages`` has ``page_id``, ``url`` and ``html``; ``docs`` has texts of known
    ``lang``. Columns: ``page_id``, ``host``, ``declared`` (the markup's
    language, null without one), ``text_lang`` (by text alone), ``lang`` and
    ``probability``. Null addresses share one unknown host, null or empty pages
    are judged by the other evidence, and repeated rows are judged alike. If no
    document has a language, ``lang`` is null.
    """
    languages, likelihoods = text_model(docs)
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1))
    declared = F.lower(F.regexp_extract(F.coalesce("html", F.lit("")), r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]+)", 1))
    rows = pages.select(
        "page_id", host.alias("host"), F.when(declared != "", declared).alias("declared"), visible_text(F.col("html")).alias("text")
    )
    if not languages:
        unknown = F.lit(None).cast("string")
        return rows.select("page_id", "host", "declared", unknown.alias("text_lang"), unknown.alias("lang"), F.lit(None).cast("double").alias("probability"))
    n = len(languages)
    names = F.array(*[F.lit(x) for x in languages])
    scored = written(
        rows.mapInArrow(_read_text(likelihoods), "page_id long, host string, declared string, by_text array<double>")
        .withColumn("guess", F.array_position("by_text", F.array_max("by_text")).cast("int") - 1)
        .withColumn("domain", F.regexp_extract("host", r"([^.]*\.)?[^.]*$", 0))
        .withColumn("suffix", F.regexp_extract("host", r"[^.]*$", 0))
        .withColumn("declared_key", F.coalesce("declared", F.lit(""))),
        "page-evidence",
    )
    counts = [F.count(F.when(F.col("guess") == k, 1)).alias(f"n{k}") for k in range(n)]
    of = [F.col(f"n{k}").cast("double") for k in range(n)]
    total = scored.agg(*counts).select(_shares(of, None, n).alias("overall"), *[F.col(f"n{k}").alias(f"all{k}") for k in range(n)])
    per_host = scored.groupBy("domain", "host").agg(*counts)
    per_domain = per_host.groupBy("domain").agg(*[F.sum(f"n{k}").alias(f"n{k}") for k in range(n)])
    # The totals are one row.
    domains = per_domain.crossJoin(F.broadcast(total)).select("domain", _shares(of, F.col("overall"), n).alias("by_domain"))
    hosts = per_host.join(domains, "domain").select("host", _shares(of, F.col("by_domain"), n).alias("prior"))

    def likelihood(key: str, name: str) -> DataFrame:
        # The share of each language's pages that have this value.
        shares = [(of[k] + 1.0) / (F.col(f"all{k}") + 10.0) for k in range(n)]
        return scored.groupBy(key).agg(*counts).crossJoin(F.broadcast(total)).select(key, F.array(*shares).alias(name))

    joined = (
        scored.join(hosts, "host").join(likelihood("declared_key", "by_markup"), "declared_key").join(likelihood("suffix", "by_suffix"), "suffix")
    )
    fused = [F.col("by_text")[k] + F.log(F.col("prior")[k]) + F.log(F.col("by_markup")[k]) + F.log(F.col("by_suffix")[k]) for k in range(n)]
    best = joined.withColumn("odds", F.array(*fused)).withColumn("top", F.array_max("odds"))
    evidence = F.aggregate("odds", F.lit(0.0), lambda total, x: total + F.exp(x - F.col("top")))
    return best.select(
        "page_id",
        "host",
        "declared",
        names[F.col("guess")].alias("text_lang"),
        F.element_at(names, F.array_position("odds", F.col("top")).cast("int")).alias("lang"),
        (1 / evidence).alias("probability"),
    )
