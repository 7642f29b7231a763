"""Intermediate tables of a corpus job, written once in the session's shared folder.

A written table cuts the lineage: a lost executor sends later steps back to
these files, not to the raw texts, and steps that read a table twice see the
same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank.sources.sinks import new_run_dir, save_step


class Run:
    """A fresh folder for one run of ``job`` under ``spark.checkpoint.dir``."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = new_run_dir(spark, job)

    def save(self, df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
        """Write ``df`` as Parquet and return the written table."""
        return save_step(df, f"{self.folder}/{name}", compression)
