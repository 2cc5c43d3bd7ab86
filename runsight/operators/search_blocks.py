"""Exact top hits from postings kept in blocks that know their highest possible score.

Documents are sorted by their text and cut into blocks, so that a block holds
documents that resemble each other. The postings of a term in one block are one
row: how many documents match, the best case for a score (the highest count of
the term and the shortest document), and the entries themselves. Each block also
knows the range of every attribute that a request may filter on.

A search adds up the best cases per query text and block. The most promising blocks
are scored first; their hits show which score the top needs at least. Only
blocks that can reach it are read after that. No hit is lost: a block is left out
only if even its best case stays below the request's last place.

A block is scored where its postings meet the questions that need it, once per
query text, and only each question's best documents leave it. A question is sent to
each block that it needs and brings back hits from each, so there are only a few blocks,
and they grow with the index. What is sent then grows with the documents and with the
questions, but not with their product.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runsight.operators.search import B, DEFAULT_LIMIT, FILTER_ATTRIBUTES, K1, documents, tokens
from runsight.operators.staging import micros_between, ts
from runsight.plans.workspace import written

#: Documents in a block, unless that makes more than about ``MOST_BLOCKS``; then blocks are larger.
BLOCK_DOCUMENTS = 1024
MOST_BLOCKS = 16
# So many documents are sorted by one task, and so many questions meet a block in one, unless
# that makes more than ``MOST_SHARES`` shares of the questions; each share needs a copy of the block.
DOCUMENTS_PER_TASK = 8192
QUESTIONS_PER_TASK = 100_000
MOST_SHARES = 4
# Sums of the same numbers in another order differ by less than this share.
ROUNDING = 1e-9
# Scores are added up in units of this share.
SCORE_UNITS = 1e14
# Stands for a missing time; it comes before all others.
EARLIEST = -(2**63)
# The blocks scored first hold this many times the documents that were asked for.
FIRST_LOOK = 8
SPEC_COLUMNS = ["query", *(f"f_{a}" for a in FILTER_ATTRIBUTES), "f_since"]


class BlockIndex(NamedTuple):
    """``postings`` per term and block, ``zones`` with the attribute ranges of each block, and the ``documents``."""

    postings: DataFrame
    zones: DataFrame
    documents: DataFrame


def build_block_index(incidents: DataFrame, on: str = "incident_summary", analyzer=tokens, block_documents: int | None = None,
                      save: Callable[[DataFrame, str], DataFrame] = written) -> BlockIndex:
    """Index the ``on`` text of incidents; ``save`` stores a table under a name and returns it read back."""
    order = [on, "incident_id"]
    size = incidents.filter(F.col(on).isNotNull()).count()
    # Tasks get unequal shares of the documents; a large index has one block in each.
    block_documents = block_documents or max(BLOCK_DOCUMENTS, -(-2 * size // MOST_BLOCKS))
    tasks = min(MOST_BLOCKS, size // DOCUMENTS_PER_TASK + 1)
    placed = documents(incidents, on, analyzer).repartitionByRange(tasks, *order).sortWithinPartitions(*order)
    # Each partition starts a new block, so no block spans two of them.
    placed = placed.withColumn("_row", F.monotonically_increasing_id())
    part, row = F.shiftright("_row", 33), F.col("_row").bitwiseAND(F.lit(2**33 - 1))
    placed = placed.withColumns({"block": F.shiftleft(part, 33) + F.floor(row / block_documents), "slot": (row % block_documents).cast("int")})
    docs = save(placed.drop("_row"), "search-documents")
    ranges = [f(c).alias(f"{name}_{c}") for c in [*FILTER_ATTRIBUTES, "start_time"] for name, f in (("min", F.min), ("max", F.max))]
    zones = docs.groupBy("block").agg(F.count(F.lit(1)).alias("n_docs"), F.sum("doc_length").alias("n_tokens"), *ranges)
    # Texts are sent to the task of their block, so both groupings below find their rows in place.
    terms = docs.select("block", "slot", "doc_length", on).repartition(min(4 * MOST_BLOCKS, size // BLOCK_DOCUMENTS + 1), "block")
    terms = terms.select("block", "slot", "doc_length", F.explode(analyzer(F.col(on))).alias("term"))
    counts = terms.groupBy("term", "block", "slot").agg(F.count(F.lit(1)).alias("tf"), F.first("doc_length").alias("doc_length"))
    postings = counts.groupBy("term", "block").agg(
        F.count(F.lit(1)).alias("matches"), F.max("tf").alias("max_tf"), F.min("doc_length").alias("min_length"),
        F.collect_list(F.struct("slot", "tf", "doc_length")).alias("entries"),
    )
    return BlockIndex(save(postings, "search-postings"), save(zones, "search-zones"), docs)


def _impact(tf: str, length: str) -> Column:
    """The share of a term's weight that a document gets; it rises with ``tf`` and falls with ``length``."""
    return F.col(tf) * (K1 + 1) / (F.col(tf) + F.lit(K1) * (F.lit(1 - B) + F.lit(B) * F.col(length) / F.col("avgdl")))


def _spec_id() -> Column:
    return F.unhex(F.md5(F.to_json(F.struct(*SPEC_COLUMNS))))


def request_specs(valid: DataFrame) -> DataFrame:
    """The different questions among valid requests, each with the highest limit asked for; those with one query text share a ``text_id``."""
    specs = valid.groupBy(*SPEC_COLUMNS).agg(F.max("req_limit").alias("spec_limit"))
    return specs.withColumns({"spec_id": _spec_id(), "text_id": F.unhex(F.md5("query"))})


def term_weights(index: BlockIndex, specs: DataFrame, analyzer=tokens, related: DataFrame | None = None) -> DataFrame:
    """The terms of each query text with their BM25 idf; only these terms are counted.

    ``related`` (``word``, ``term``, ``share``) adds terms that count for a share of their weight.
    """
    texts = specs.select("text_id", "query").distinct()
    words = texts.select("text_id", F.explode(F.array_distinct(analyzer(F.col("query")))).alias("term"), F.lit(1.0).alias("share"))
    if related is not None:
        added = words.select("text_id", F.col("term").alias("word")).join(related, "word").select("text_id", "term", "share")
        words = words.unionByName(added).groupBy("text_id", "term").agg(F.max("share").alias("share"))
    matches = index.postings.join(words.select("term").distinct(), "term").groupBy("term").agg(F.sum("matches").alias("df"))
    corpus = index.zones.agg(F.sum("n_docs").alias("n_docs"), (F.sum("n_tokens") / F.sum("n_docs")).alias("avgdl"))
    idf = F.log(F.lit(1.0) + (F.col("n_docs") - F.col("df") + F.lit(0.5)) / (F.col("df") + F.lit(0.5)))
    # ``corpus`` is a single row.
    return words.join(matches.crossJoin(F.broadcast(corpus)), "term").select("text_id", "term", (idf * F.col("share")).alias("idf"), "avgdl")


def _zone_may_match() -> Column:
    found = F.col("f_since").isNull() | (F.col("max_start_time") >= F.col("f_since"))
    for a in FILTER_ATTRIBUTES:
        found &= F.col(f"f_{a}").isNull() | F.col(f"f_{a}").between(F.col(f"min_{a}"), F.col(f"max_{a}"))
    return found


def block_bounds(index: BlockIndex, specs: DataFrame, weights: DataFrame) -> DataFrame:
    """Per question and block that may hold a hit: the highest score possible there, and how many documents match a word."""
    best = F.sum(F.col("idf") * _impact("max_tf", "min_length")).alias("bound")
    bounds = weights.join(index.postings.drop("entries"), "term").groupBy("text_id", "block").agg(best, F.max("matches").alias("matches"))
    # There are few blocks.
    bounds = bounds.join(F.broadcast(index.zones), "block").join(specs, "text_id").filter(_zone_may_match())
    return bounds.select("spec_id", "block", "bound", "matches", "spec_limit")


def _micros(time: str) -> Column:
    """A time as a number."""
    return F.coalesce(micros_between(ts("1970-01-01"), F.col(time)), F.lit(EARLIEST))


def _best_of_block(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
    """The best documents of one block for each question that needs it."""
    docs = held[held["term"].isna()].sort_values("incident_id", na_position="first")
    place = np.zeros(int(docs["slot"].max()) + 1 if len(docs) else 0, "int64")
    place[docs["slot"].to_numpy("int64")] = np.arange(len(docs))
    length, start, ids = docs["doc_length"].to_numpy("float64"), docs["start"].to_numpy("int64"), docs["incident_id"].to_numpy()
    postings = {p.term: (place[p.slots], p.tfs) for p in held[held["term"].notna()].itertuples()}
    having = {f"f_{a}": {value: np.isin(np.arange(len(docs)), at) for value, at in docs.groupby(a).indices.items()} for a in FILTER_ATTRIBUTES}
    nowhere = np.zeros(len(docs), bool)
    texts = {t.text_id: t for t in asked[asked["spec_id"].isna()].itertuples()}
    hits, counts, questions = [ids[:0]], [], asked[asked["spec_id"].notna()].sort_values("text_id")
    best, text_id = [np.zeros(0)], None
    for q in questions.itertuples():
        if q.text_id != text_id:
            text_id, text, points = q.text_id, texts[q.text_id], np.zeros(len(docs), "int64")
            for term, idf in zip(text.terms, text.idfs):
                if term in postings:
                    at, tf = postings[term]
                    part = idf * (tf * (K1 + 1) / (tf + K1 * ((1 - B) + B * length[at] / text.avgdl)))
                    # Whole numbers add up to the same sum in any order, so equal documents tie.
                    points[at] += np.floor(part * SCORE_UNITS + 0.5).astype("int64")
            order = np.argsort(-points, kind="stable")
            order = order[: np.count_nonzero(points > 0)]
            falling = -points[order] / SCORE_UNITS
        found = order[: np.searchsorted(falling, -q.least, "right")]
        for name, masks in having.items():
            if (wanted := getattr(q, name)) is not None:
                found = found[masks.get(wanted, nowhere)[found]]
        if q.since > EARLIEST:
            found = found[start[found] >= q.since]
        found = found[: int(q.spec_limit)]
        hits.append(ids[found])
        best.append(points[found] / SCORE_UNITS)
        counts.append(len(found))
    out = questions[["spec_id", "spec_limit"]].loc[questions.index.repeat(counts)]
    return out.assign(incident_id=np.concatenate(hits), score=np.concatenate(best))


def _held(index: BlockIndex, weights: DataFrame, shares: int) -> DataFrame:
    """The documents and asked postings of each block, once for each share of the questions."""
    entries = index.postings.join(weights.select("term").distinct(), "term", "left_semi")
    entries = entries.select("block", "term", F.col("entries.slot").alias("slots"), F.col("entries.tf").alias("tfs"))
    docs = index.documents.select("block", "slot", "incident_id", "doc_length", _micros("start_time").alias("start"), *FILTER_ATTRIBUTES)
    each = F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(shares - 1).cast("bigint")))
    return docs.unionByName(entries, allowMissingColumns=True).withColumn("share", each)


def _shares(questions: int) -> int:
    """Into how many shares the questions are dealt."""
    return max(1, min(MOST_SHARES, -(-questions // QUESTIONS_PER_TASK)))


def _scores(index: BlockIndex, specs: DataFrame, weights: DataFrame, blocks: DataFrame) -> DataFrame:
    """Each question's best documents in each of the given blocks: up to its limit, with a score of ``least`` or more, that pass the filter."""
    shares = _shares(specs.count())
    share = F.pmod(F.xxhash64("spec_id"), F.lit(shares)).alias("share")
    filters = [F.col(f"f_{a}") for a in FILTER_ATTRIBUTES]
    questions = blocks.select("spec_id", "block", "least").join(specs, "spec_id")
    questions = questions.select("block", share, "text_id", "spec_id", "spec_limit", "least", *filters, _micros("f_since").alias("since"))
    words = weights.groupBy("text_id").agg(F.collect_list(F.struct("term", "idf")).alias("words"), F.first("avgdl").alias("avgdl"))
    words = words.select("text_id", F.col("words.term").alias("terms"), F.col("words.idf").alias("idfs"), "avgdl")
    asked = questions.unionByName(questions.select("block", "share", "text_id").distinct().join(words, "text_id"), allowMissingColumns=True)
    pairs = asked.groupBy("block", "share").cogroup(_held(index, weights, shares).groupBy("block", "share"))
    return pairs.applyInPandas(_best_of_block, "spec_id binary, spec_limit bigint, incident_id string, score double")


def _ranked(scores: DataFrame) -> DataFrame:
    return scores.withColumn("rank", F.row_number().over(Window.partitionBy("spec_id").orderBy(F.col("score").desc(), "incident_id")))


def blocks_in_reach(index: BlockIndex, specs: DataFrame, weights: DataFrame, bounds: DataFrame) -> DataFrame:
    """The blocks that each question must read, with the score (``least``) that its last place needs at least."""
    before = Window.partitionBy("spec_id").orderBy(F.col("bound").desc(), "block").rowsBetween(Window.unboundedPreceding, -1)
    first = bounds.withColumn("before", F.coalesce(F.sum("matches").over(before), F.lit(0))).filter(F.col("before") < F.col("spec_limit") * FIRST_LOOK)
    first = first.withColumn("least", F.lit(0.0))
    last = _ranked(_scores(index, specs, weights, first)).filter("rank = spec_limit").select("spec_id", F.col("score").alias("least"))
    reach = bounds.join(last, "spec_id", "left").withColumn("least", F.coalesce("least", F.lit(0.0)))
    return reach.filter(F.col("bound") * (1 + ROUNDING) >= F.col("least")).select("spec_id", "block", "least")


def search(index: BlockIndex, parsed: DataFrame, analyzer=tokens, related: DataFrame | None = None) -> DataFrame:
    """Ranked hits ``(request_id, rank, incident_id, score)`` for every valid request.

    Requests with the same query text share one scoring, whatever their filters; each
    request then keeps its own number of hits. ``related`` adds terms, see ``term_weights``.
    """
    valid = parsed.filter(F.col("reason") == "ok")
    specs = written(request_specs(valid), "search-questions")
    weights = written(term_weights(index, specs, analyzer, related), "search-terms")
    bounds = written(block_bounds(index, specs, weights), "search-bounds")
    near = _scores(index, specs, weights, blocks_in_reach(index, specs, weights, bounds))
    # A constant bound lets Spark keep only the best rows per question in each map task.
    most = specs.agg(F.max("spec_limit")).first()[0] or 0
    top = _ranked(near).filter(F.col("rank") <= F.lit(int(most))).select("spec_id", "rank", "incident_id", "score")
    asked = valid.select("request_id", "req_limit", _spec_id().alias("spec_id"))
    return asked.join(top, "spec_id").filter("rank <= req_limit").select("request_id", "rank", "incident_id", "score")


def search_one(index: BlockIndex, query: str, where: dict | None = None, limit: int = DEFAULT_LIMIT, request_id: int = 0) -> DataFrame:
    """Ranked hits for one query text with optional equality filters and ``since``."""
    where = dict(where or {})
    since = where.pop("since", None)
    if unknown := set(where) - set(FILTER_ATTRIBUTES):
        raise ValueError(f"cannot filter on {sorted(unknown)}")
    filters = [f"f_{a}" for a in FILTER_ATTRIBUTES]
    schema = "request_id bigint, reason string, query string, req_limit bigint, f_since string, " + ", ".join(f"{f} string" for f in filters)
    row = (request_id, "ok", query, limit, since, *(where.get(a) for a in FILTER_ATTRIBUTES))
    parsed = index.documents.sparkSession.createDataFrame([row], schema)
    return search(index, parsed.withColumn("f_since", F.to_timestamp_ntz("f_since")))
