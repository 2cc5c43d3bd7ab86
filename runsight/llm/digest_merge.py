"""Exact duplicates of documents, found by merging runs of text digests in a tree.

Every input partition forms one run: its distinct digests, each with the
smallest document id and the number of copies. Neighbouring runs then merge in
rounds, ``FAN_IN`` at a time, until one run is left. Each round keeps one row
per digest, so a text with millions of copies shrinks where it is read and
never gathers in one task. Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runsight.plans.workspace import written

#: Bits of the run number that one round merges: eight runs become one.
FAN_IN_BITS = 3
#: Rounds; partitions beyond 8**ROUNDS share the first runs.
ROUNDS = 3
#: One space stands for each run of ASCII white space.
WHITE_SPACE = r"[\x20\x09-\x0D]+"
#: What equal texts share: a SHA-256 digest, verified by length and a second, independent hash.
IDENTITY = ["digest", "n_bytes", "check"]


def text_digests(docs: DataFrame) -> DataFrame:
    """Per document: its id, the identity of its normalised text, and the run that it starts in."""
    text = F.regexp_replace(F.coalesce("text", F.lit("")), WHITE_SPACE, " ")
    return docs.select("doc_id", text.alias("text")).select(
        "doc_id",
        F.unhex(F.sha2("text", 256)).alias("digest"),
        F.octet_length("text").alias("n_bytes"),
        F.xxhash64("text").alias("check"),
        F.pmod(F.spark_partition_id(), F.lit(1 << FAN_IN_BITS * ROUNDS)).alias("run"),
    )


def merge_runs(digests: DataFrame) -> DataFrame:
    """One row per distinct text: its identity, smallest document id and number of copies."""
    runs = digests.groupBy("run", *IDENTITY).agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    for _ in range(ROUNDS):
        runs = runs.groupBy(F.shiftright("run", FAN_IN_BITS).alias("run"), *IDENTITY).agg(
            F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")
        )
    return runs.drop("run")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """For every document, which document of its group of equal texts stays.

    Texts are equal when they are identical once each run of ASCII white space
    is one space. A null text counts as empty. The smallest ``doc_id`` of a
    group stays; rows that repeat a ``doc_id`` and text are marked alike, and
    a group whose ids are all null keeps none. Other columns are ignored; an
    empty table gives an empty result.
    """
    digests = written(text_digests(docs), "text-digests")
    return digests.join(merge_runs(digests), IDENTITY).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.coalesce(F.col("doc_id") == F.col("keep_id"), F.lit(False)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
