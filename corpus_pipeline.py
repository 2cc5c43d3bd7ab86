"""Prepare a text corpus for training: filter, deduplicate, decontaminate, mix and shard its documents.

Each stage takes the documents that the one before has kept, written as
Parquet and read again. Run it with ``run(spark, data_dir)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runsight.llm import decontamination, shard_packing, shingle_join, source_mixing, subword_quality
from runsight.plans.workspace import written
from runsight.sources import table_path

SHARDS = 40


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    labels = spark.read.parquet(table_path(data_dir, "labels")).filter(~subword_quality.held_out())
    return subword_quality.good_documents(docs, subword_quality.train(docs, labels, "quality"))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of every group of near-equal texts.

    A row that repeats the id and text of another goes too. A document without
    an id has no place in a group and stays.
    """
    later = shingle_join.link_similar(docs).filter("doc_id != component_id").select("doc_id").distinct()
    return docs.join(later, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that hold passages of benchmark items."""
    return decontamination.without_benchmark(docs, spark.read.parquet(table_path(data_dir, "benchmark")))


def mix_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each source's documents up to its share, repeating those of sources that are too small."""
    return source_mixing.mixed_documents(docs)


def assign_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the shard that each document is to be written to."""
    return shard_packing.with_shards(docs, SHARDS)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_similar),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_by_source),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the prepared corpus."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
