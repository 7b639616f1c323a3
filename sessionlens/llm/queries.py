"""The corpus operators applied to the tables of a folder; each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens.llm import (
    decontamination,
    exact_dedup,
    merge_dropout,
    near_dedup,
    neighbours,
    packing,
    repeated_passages,
    sequence_files,
    sharding,
    token_counts,
    toxicity,
)


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The table of documents: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in packed sequences of 2048 tokens."""
    return packing.pack_documents(documents(spark, folder), tokenizer_path())


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The documents dealt into 16 shards of nearly equal bytes."""
    return sharding.shard_documents(documents(spark, folder))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's number of tokens, found in flat token files."""
    return token_counts.document_token_counts(documents(spark, folder), tokenizer_path())


def document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's tokens as read back from files of equal-length sequences."""
    return sequence_files.sequence_round_trip(documents(spark, folder), tokenizer_path())


def equal_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, which one stays of all that have its text; later documents are looked up among earlier."""
    earlier, later = exact_dedup.halves(documents(spark, folder))
    return exact_dedup.group_equal_texts(later, earlier)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their sequences of three words."""
    return near_dedup.group_near_duplicates(documents(spark, folder), words=3, percent=85)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity score, learnt from the labelled documents that aren't held out."""
    return toxicity.toxicity(documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return neighbours.nearest_neighbours(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 20 == 0)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 100 bytes that occur earlier."""
    return repeated_passages.repeated_bytes(documents(spark, folder))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SentencePiece ids with a tenth of the merges skipped."""
    return merge_dropout.encode_documents(documents(spark, folder), tokenizer_path("piece_bpe_32k.model"))


def documents_with_benchmark_text(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats ten words in a row of a benchmark item, and a digest of those items' ids."""
    leaks = decontamination.benchmark_leaks(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return leaks.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
