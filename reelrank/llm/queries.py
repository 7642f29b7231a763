"""Corpus jobs over a folder of tables: each applies one operator to a whole table.

Jobs take ``(spark, root)`` and return a DataFrame. Those that tokenize read
their tokenizer from the folder named by the environment variable
``TOKENIZER_DIR``, which every executor must be able to read.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm import (
    chat, fingerprints, line_dedup, mixing, near_dedup, packing, quality_model, quality_rules, repeats,
    token_alignment, token_store, vector_search,
)
from reelrank.sources.sinks import new_run_dir


def documents(spark: SparkSession, root: str) -> DataFrame:
    """The ``documents`` table of a data folder."""
    return spark.read.parquet(f"{root}/documents.parquet")


def tokenizer(name: str) -> str:
    """Path of a tokenizer file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document, by its pairs of neighbouring words."""
    return near_dedup.near_duplicates(documents(spark, root), width=2)


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that an earlier line makes redundant."""
    return line_dedup.drop_repeated_lines(documents(spark, root)).select("doc_id", "n_lines_dropped", "text")


def stored_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents to a token store, and describe what it gives back for each."""
    path = new_run_dir(spark, "token-store")
    token_store.write_store(documents(spark, root), path, tokenizer("byte_bpe_50k.json"), end_id=0)
    return token_store.read_store(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document, and how near it is to an edited text and to an unrelated one."""
    return fingerprints.edited_likeness(documents(spark, root))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the 50-byte strings of earlier ones."""
    cut = repeats.remove_repeats(documents(spark, root))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def rotated_chats(spark: SparkSession, root: str) -> DataFrame:
    """Every conversation as a training example for each of its participants."""
    return chat.rotate_perspectives(spark.read.parquet(f"{root}/conversations.parquet"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Place of every piece of every document in training sequences of 2048 tokens."""
    return packing.pack(documents(spark, root), tokenizer("word_bpe_49k.json"), end_id=1)


def graded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Expected grade of every document: 0 toxic, 1 poor, 2 good.

    The labels table rates some documents as toxic or not and good or not.
    """
    labels = spark.read.parquet(f"{root}/labels.parquet")
    grade = F.when(F.col("toxic") == 1, 0).otherwise(F.col("quality") + 1)
    model = quality_model.fit_quality_model(documents(spark, root), labels.select("doc_id", grade.alias("grade")))
    return quality_model.grade_documents(documents(spark, root), model)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes from every document."""
    mix = mixing.mix(documents(spark, root))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def rule_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Measurements of every document and whether the current quality policy keeps it."""
    entries = quality_rules.ledger(documents(spark, root))
    return entries.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality_rules.passes("base")).alias("base_failed"), quality_rules.passes("v1").alias("kept"), "failed_rules",
    )


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer correspond in every document."""
    aligned = token_alignment.align(documents(spark, root), tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return aligned.select("doc_id", *token_alignment.SIZES, digest.alias("groups_sha256"))


def highest_vector_products(spark: SparkSession, root: str) -> DataFrame:
    """The five vectors of highest inner product for every fiftieth id of the ``embeddings`` table."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet")
    return vector_search.highest_products(vectors, F.col("vec_id") % 50 == 0)
