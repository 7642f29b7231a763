"""Streaming jobs run over a data folder until its input is consumed.

Each job streams the delivered table (read as an append-only file source),
runs with an ``availableNow`` trigger into a fresh run folder under the
session's shared folder, and returns the resulting table as a batch
DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators.requests import VALIDATION_COLUMNS
from reelrank.plans.cleaning import CLEAN_RATINGS_SQL
from reelrank.plans.profiling import ITEM_ACTIVITY_SQL
from reelrank.plans.serving import REQUEST_VALIDATION_SQL
from reelrank.sources import sinks, tables
from reelrank.streaming import jobs as J

STREAM_INGEST_RATINGS_SQL = """SELECT CAST(userId AS INTEGER) AS user_id, CAST(movieId AS INTEGER) AS item_id,
       rating, "timestamp" AS ts FROM ratings
WHERE userId IS NOT NULL AND movieId IS NOT NULL AND rating IS NOT NULL AND "timestamp" IS NOT NULL
  AND rating BETWEEN 0.5 AND 5.0"""


def stream_ingest_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Stream-ingest the ratings file: valid rows appended, bad rows quarantined; returns the valid table."""
    out = sinks.new_run_dir(spark, "stream_ingest_ratings")
    J.await_all(J.start_ingest_ratings(spark, tables.table_path(root, "ratings"), out))
    return spark.read.parquet(f"{out}/ratings").select(*J.INGEST_COLUMNS)


STREAM_LATEST_RATINGS_SQL = CLEAN_RATINGS_SQL


def stream_latest_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Upsert each user's current rating per movie from the rating stream; returns the table."""
    out = sinks.new_run_dir(spark, "stream_latest_ratings")
    J.await_all([J.start_latest_ratings(spark, tables.table_path(root, "ratings"), out)])
    return spark.read.parquet(sinks.write_parquet(J.latest_ratings_table(spark, out), f"{out}/table"))


STREAM_ITEM_ACTIVITY_SQL = ITEM_ACTIVITY_SQL


def stream_item_activity(spark: SparkSession, root: str) -> DataFrame:
    """Running count of distinct raters per movie from the rating stream; returns the counts."""
    out = sinks.new_run_dir(spark, "stream_item_activity")
    J.await_all([J.start_item_activity(spark, tables.table_path(root, "ratings"), out)])
    return spark.read.parquet(sinks.write_parquet(J.item_activity_table(spark, out), f"{out}/table"))


STREAM_REQUEST_VALIDATION_SQL = REQUEST_VALIDATION_SQL


def stream_request_validation(spark: SparkSession, root: str) -> DataFrame:
    """Validate the request log as a stream (each id once) with a quarantine; returns the validated rows."""
    out = sinks.new_run_dir(spark, "stream_request_validation")
    J.await_all([J.start_request_validation(spark, tables.table_path(root, "lookup_requests"), out)])
    J.await_all([J.start_request_quarantine(spark, out)])
    return spark.read.parquet(f"{out}/validated").select(*VALIDATION_COLUMNS)
