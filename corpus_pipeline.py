"""From raw documents to packed training sequences, as a chain of stages.

Each stage takes ``(spark, docs, root)`` and returns a DataFrame, which is
written as Parquet and read again as the next stage's documents. All but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm import line_dedup, mixing, near_dedup, packing, quality_rules
from reelrank.llm.queries import documents, tokenizer
from reelrank.llm.runs import Run


def quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.passing(docs, "v1")


def lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without repeated lines; one that has no words left goes."""
    cut = line_dedup.drop_repeated_lines(docs)
    kept = cut.where(F.col("n_lines_dropped").eqNullSafe(0) | F.col("text").rlike(quality_rules.WORD))
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates."""
    groups = near_dedup.near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(groups, "doc_id", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    taken = mixing.mix(docs).where("copies > 0").groupBy(F.col("doc_id").alias("id")).agg(F.max("copies").alias("copies"))
    joined = docs.join(taken, docs["doc_id"].eqNullSafe(taken["id"]))
    return joined.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every piece and its place in the training sequences."""
    return packing.pack(docs, tokenizer("word_bpe_49k.json"), end_id=1, with_ids=True)


STAGES = [("quality rules", quality), ("line dedup", lines), ("near duplicates", near_duplicates), ("mix", mix), ("pack", pack)]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply every stage to the ``documents`` of a data folder."""
    folder, docs = Run(spark, "corpus-pipeline"), documents(spark, root)
    for step, (_, stage) in enumerate(STAGES):
        docs = folder.save(stage(spark, docs, root), str(step))
    return docs
