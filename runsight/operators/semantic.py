"""Incident search by meaning: whole words, word pieces and words learned to be related.

Three signals are scored together with BM25 on one index:

* whole-word terms, as in plain incident search;
* character trigrams of every word (``~spi``, ``pil``, ...), so "spill" meets
  "spilled", "timed out" meets "timeout" and a typo still scores;
* words that keep the same company in the log's error messages and summaries as
  the words asked for, each counting for as much as it is similar.

A short glossary adds abbreviations and foreign words that the log never uses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runsight.operators import search, search_blocks
from runsight.operators.word_vectors import learn_word_vectors, related_words
from runsight.plans.workspace import written

# Words that people ask with but the log never uses, and what the log says instead.
# Keys are Java regular expressions matched on the lower-cased query.
GLOSSARY = [
    (r"\boom\b", "out of memory"),
    (r"réseau|connexion", "network connection"),
    (r"doublon", "duplicate"),
    (r"coût", "cost"),
    (r"échec", "failed error"),
    (r"存在しない", "does not exist missing object"),
    (r"テーブル", "table"),
]

TRIGRAM_PREFIX = "~"


def expand_query(query: Column) -> Column:
    """The query followed by the words of every glossary entry it mentions."""
    q = F.lower(query)
    extra = [F.when(q.rlike(pattern), F.lit(words)) for pattern, words in GLOSSARY]
    return F.concat_ws(" ", query, *extra)


def hybrid_terms(text: Column) -> Column:
    """Whole-word tokens plus the character trigrams of each word, padded with ``#``."""
    words = search.tokens(text)
    padded = F.transform(words, lambda w: F.concat(F.lit("#"), w, F.lit("#")))
    grams = F.flatten(
        F.transform(
            padded,
            lambda w: F.transform(
                F.sequence(F.lit(1), F.greatest(F.length(w) - F.lit(2), F.lit(1))),
                lambda i: F.concat(F.lit(TRIGRAM_PREFIX), F.substring(w, i, 3)),
            ),
        )
    )
    return F.concat(words, grams)


def build_semantic_index(incidents: DataFrame, on: str = "incident_summary") -> tuple[search_blocks.BlockIndex, DataFrame]:
    """The index of words and word trigrams, and the word vectors learned from the incidents' messages and ``on`` texts."""
    texts = incidents.select(F.concat_ws(" ", "error_message", on).alias("text"))
    vectors = written(learn_word_vectors(texts, "text"), "word-vectors")
    return search_blocks.build_block_index(incidents, on, analyzer=hybrid_terms), vectors


def semantic_search(index: search_blocks.BlockIndex, vectors: DataFrame, parsed: DataFrame) -> DataFrame:
    """Ranked hits for parsed requests, each asked with its own, glossary and related words."""
    asked = parsed.withColumn("query", expand_query(F.col("query")))
    words = asked.filter("reason = 'ok'").select(F.explode(search.tokens(F.col("query"))).alias("word"))
    related = written(related_words(vectors, words), "related-words")
    return search_blocks.search(index, asked, hybrid_terms, related)
