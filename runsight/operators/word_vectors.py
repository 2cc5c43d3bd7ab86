"""Word vectors learned from which words the log uses together.

Each word has a fixed pattern of random signs. A text is the sum of its words'
patterns, rare words counting more; a word's vector is how the texts that hold it
differ from the average text, without the word's own part. That equals the table
of all word pairs after a random projection, but no pair is ever listed: two
grouped sums do it. Words that keep the same company get similar vectors, even if
they never meet, and a word that every text holds gets none.

Texts that differ only in digits, order or repetitions are counted together first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runsight.plans.workspace import written

DIMENSIONS = 64
# Vectors meet in a cell if they agree in all signs of one band; that holds for 99 % of pairs with a similarity of 0.8, for 90 % at 0.6 (computed).
BAND = 5
MIN_SIMILARITY = 0.6
RELATED_WORDS = 10


def words_of(text: Column) -> Column:
    """The different lower-cased runs of two or more letters."""
    return F.array_sort(F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}{2,}"), 0)))


def _signs(word: str) -> list[Column]:
    pattern = F.xxhash64(word)
    return [F.getbit(pattern, F.lit(i)) * 2 - 1 for i in range(DIMENSIONS)]


def learn_word_vectors(texts: DataFrame, text: str, min_texts: int = 2) -> DataFrame:
    """``(word, vector)`` of unit length for every word in at least ``min_texts`` texts; NULL texts teach nothing."""
    axes = range(DIMENSIONS)
    kinds = texts.filter(F.col(text).isNotNull()).groupBy(words_of(F.col(text)).alias("words")).agg(F.count(F.lit(1)).alias("n"))
    kinds = written(kinds.withColumn("kind", F.monotonically_increasing_id()), "text-kinds")
    uses = kinds.select("kind", "n", F.explode("words").alias("word"))
    # The number of texts and the average text are single rows.
    total = F.broadcast(kinds.agg(F.sum("n").alias("total")))
    share = uses.groupBy("word").agg(F.sum("n").alias("uses")).filter(F.col("uses") >= min_texts).crossJoin(total)
    weights = written(share.select("word", (F.col("uses") / F.col("total")).alias("share"), F.log(F.col("total") / F.col("uses")).alias("weight")), "word-weights")
    sums = [F.sum(F.col("weight") * sign).alias(f"x{i}") for i, sign in enumerate(_signs("word"))]
    contexts = written(uses.join(weights, "word").groupBy("kind", "n").agg(*sums), "text-vectors")
    mean = lambda name: [(F.sum(F.col("n") * F.col(f"x{i}")) / F.sum("n")).alias(f"{name}{i}") for i in axes]
    company = uses.select("kind", "word").join(contexts, "kind").groupBy("word").agg(*mean("w")).join(weights, "word")
    own = F.col("weight") * (1 - F.col("share"))
    parts = [F.col(f"w{i}") - F.col(f"c{i}") - own * sign for i, sign in enumerate(_signs("word"))]
    vectors = company.crossJoin(F.broadcast(contexts.agg(*mean("c")))).select("word", F.array(*parts).alias("vector"))
    vectors = vectors.withColumn("length", F.sqrt(_product("vector", "vector"))).filter("length > 1e-6")
    return vectors.select("word", F.transform("vector", lambda x: x / F.col("length")).alias("vector"))


def _product(a: str, b: str) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)


def _cells(vectors: DataFrame) -> DataFrame:
    """One row per vector and band of signs."""
    signs = F.transform("vector", lambda x: F.when(x > 0, "1").otherwise("0"))
    bands = [F.concat(F.lit(f"{i}:"), F.array_join(F.slice(signs, i + 1, BAND), "")) for i in range(0, DIMENSIONS - BAND + 1, BAND)]
    return vectors.select("*", F.explode(F.array(*bands)).alias("cell"))


def related_words(vectors: DataFrame, words: DataFrame, min_similarity: float = MIN_SIMILARITY, most: int = RELATED_WORDS) -> DataFrame:
    """``(word, term, share)``: the learned words nearest to each of ``words`` (``word``), with their cosine similarity."""
    asked = vectors.join(words.select("word").distinct(), "word", "left_semi")
    near = _cells(asked).join(_cells(vectors.withColumnsRenamed({"word": "term", "vector": "other"}).withColumn("vector", F.col("other"))).drop("vector"), "cell")
    near = near.filter("word != term").groupBy("word", "term").agg(F.first(_product("vector", "other")).alias("share"))
    best = Window.partitionBy("word").orderBy(F.col("share").desc(), "term")
    near = near.filter(F.col("share") >= min_similarity).withColumn("place", F.row_number().over(best))
    return near.filter(F.col("place") <= most).select("word", "term", "share")
