"""Corpus jobs: each takes a session and the folder holding the input tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runsight.llm import (
    decontamination,
    digest_merge,
    language_evidence,
    license_scan,
    ranked_search,
    repeated_spans,
    shard_packing,
    shingle_join,
    source_mixing,
    subword_quality,
    target_resampling,
    token_files,
    url_filter,
)
from runsight.plans.workspace import new_folder
from runsight.sources import table_path

SHARDS = 40
#: The tokenizer file in the folder that TOKENIZER_DIR names, and the id that ends each document.
TOKENIZER = "byte_bpe_50k.json"
END_OF_TEXT = 2
#: Addresses that are always taken or left out; the longest rule that fits counts.
ALLOWED = ("com/", "www.example.com/en/")
BLOCKED = ("example.com/en/", "net/es/", "net/fr/")


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def shard_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in shards of near-equal size."""
    placed = shard_packing.shard_documents(documents(spark, data_dir), SHARDS)
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def mix_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document a mix with weights 5, 2, 1 by source takes."""
    mixed = source_mixing.mix_sources(documents(spark, data_dir), weights=(5, 2, 1), most=3)
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "epochs")


def find_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal texts and the document of each that stays."""
    return digest_merge.exact_duplicates(documents(spark, data_dir))


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, learnt from the labels that are not held out."""
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    return subword_quality.quality_scores(documents(spark, data_dir), labels).select(
        "doc_id", subword_quality.held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words of every document that benchmark items also hold in windows of ten."""
    benchmark = spark.read.parquet(table_path(data_dir, "benchmark"))
    found = decontamination.find_benchmark_words(documents(spark, data_dir), benchmark)
    return found.select(
        "doc_id",
        "n_words",
        decontamination.hit_words().alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hit") > 0).alias("contaminated"),
    )


def scan_corpus_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that every document names or quotes."""
    return license_scan.scan_licenses(documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size("phrase_starts").cast("long").alias("n_base"),
        F.array_min("phrase_starts").cast("long").alias("first_word"),
        F.array_max("phrase_starts").cast("long").alias("last_word"),
        F.array_join("phrase_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def store_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, read them back, and report each document's place, size and checksum."""
    path = new_folder(spark, "token-files")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    token_files.write_token_files(documents(spark, data_dir), path, tokenizer, END_OF_TEXT)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", F.floor(F.octet_length("ids") / 4).alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def link_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-equal texts that every document belongs to."""
    return shingle_join.link_similar(documents(spark, data_dir))


def cut_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without strings of 100 bytes that occur earlier."""
    return repeated_spans.remove_repeats(documents(spark, data_dir)).drop("kept")


def identify_page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every web page, from its text, markup, address and host."""
    pages = spark.read.parquet(table_path(data_dir, "pages"))
    return language_evidence.identify_languages(pages, documents(spark, data_dir))


def filter_page_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which web pages to take or leave out, by their addresses alone."""
    pages = spark.read.parquet(table_path(data_dir, "pages"))
    return url_filter.judge_addresses(pages, documents(spark, data_dir), ALLOWED, BLOCKED)


def draw_benchmark_like(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a quarter of the documents, those that read like the benchmark more likely."""
    benchmark = spark.read.parquet(table_path(data_dir, "benchmark"))
    return target_resampling.draw_like_target(documents(spark, data_dir), benchmark, percent=25, seed=7)


def search_for_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    benchmark = spark.read.parquet(table_path(data_dir, "benchmark"))
    return ranked_search.rank_documents(documents(spark, data_dir), benchmark, most=10)
