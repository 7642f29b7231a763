"""Streaming versions of ingest, per-pair latest ratings, item activity and request validation."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelrank.operators import clean as C
from reelrank.operators import conform as K
from reelrank.operators import requests as R
from reelrank.sources import tables

INGEST_COLUMNS = ["user_id", "item_id", "rating", "ts"]


def read_stream(
    spark: SparkSession, source: str, schema: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Parquet files appended to ``source`` as a stream.

    ``source`` is a folder, a glob, or a single ``.parquet`` file. A single
    file is turned into a one-name glob (``dir/{name}``): the file source
    takes a plain path as the base folder of partition discovery, which a
    file cannot be.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = source.rstrip("/")
    if path.endswith(".parquet") and not any(c in path for c in "*?[{"):
        path = f"{os.path.dirname(path)}/{{{os.path.basename(path)}}}"
    return reader.parquet(path)


def _start(df: DataFrame, checkpoint: str, available_now: bool):
    writer = df.writeStream.option("checkpointLocation", checkpoint)
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for each query to stop (an ``availableNow`` query stops once its input is consumed)."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def rejection_reason() -> Column:
    """Why a conformed rating is not valid: a missing field first, then the range."""
    any_null = F.col("user_id").isNull() | F.col("item_id").isNull() | F.col("rating").isNull() | F.col("ts").isNull()
    return F.when(any_null, F.lit("null_field")).when(
        ~F.col("rating").between(C.MIN_RATING, C.MAX_RATING), F.lit("rating_out_of_range")
    )


def start_ingest_ratings(
    spark: SparkSession,
    source: str,
    out_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> list[StreamingQuery]:
    """Type each streamed rating; append valid ones to ``out_dir/ratings`` and the rest,
    with a reason, to ``out_dir/quarantine``.

    Two queries on the same source, each with its own checkpoint under
    ``out_dir/_checkpoints``; file sinks commit each batch exactly once.
    """
    typed = K.conform_ratings(read_stream(spark, source, tables.RATINGS_SCHEMA, max_files_per_trigger))
    tagged = typed.withColumn("reason", rejection_reason())
    valid = tagged.where(F.col("reason").isNull()).select(*INGEST_COLUMNS)
    bad = tagged.where(F.col("reason").isNotNull())
    cp = os.path.join(out_dir, "_checkpoints")
    return [
        _start(valid, os.path.join(cp, "ratings"), available_now).format("parquet").start(os.path.join(out_dir, "ratings")),
        _start(bad, os.path.join(cp, "quarantine"), available_now).format("parquet").start(os.path.join(out_dir, "quarantine")),
    ]


def _valid_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None) -> DataFrame:
    typed = K.conform_ratings(read_stream(spark, source, tables.RATINGS_SCHEMA, max_files_per_trigger))
    return C.valid_ratings(typed)


def _append(rows: DataFrame, path: str, batch_id: int) -> None:
    """Append a batch's rows to ``path`` under ``batch_id=<id>``."""
    rows.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").partitionBy("batch_id").parquet(path)


def _start_batches(valid: DataFrame, checkpoint: str, write: Callable[[DataFrame, int], None], available_now: bool) -> StreamingQuery:
    return _start(valid, checkpoint, available_now).foreachBatch(write).start()


def merged_table(spark: SparkSession, out_dir: str, merge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Current table of a stream's changes: one row for each key."""
    return merge(spark.read.parquet(os.path.join(out_dir, "changes")).drop("batch_id"))


def start_latest_ratings(
    spark: SparkSession,
    source: str,
    out_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep each (user, item)'s current rating from a rating stream.

    Every batch is reduced to its newest rating per pair and appended to
    ``out_dir/changes`` (one folder per batch); :func:`latest_ratings_table`
    merges them. A later time wins and, at the same time, the higher rating, so
    a late row with an older time never replaces a newer one, and a replay after
    a failure, which appends the same values again, changes nothing. No pair is
    held in a state store, which would have to fit in the executors' memory.
    """
    valid = _valid_stream(spark, source, max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        _append(merge_latest(batch), os.path.join(out_dir, "changes"), batch_id)

    return _start_batches(valid, os.path.join(out_dir, "_checkpoints", "latest"), write, available_now)


def merge_latest(rows: DataFrame) -> DataFrame:
    """Newest ``(ts, rating)`` per pair (the upsert rule)."""
    return C.latest_per_pair(rows.select(*INGEST_COLUMNS))


def latest_ratings_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The upserted table: for each pair, its newest value."""
    return merged_table(spark, out_dir, merge_latest)


def start_item_activity(
    spark: SparkSession,
    source: str,
    out_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Running number of distinct users with a valid rating of each movie.

    Every batch appends the pairs that no earlier batch had to ``out_dir/pairs``,
    so repeats and re-ratings add nothing, and the new count of each of their
    movies to ``out_dir/changes``. Only earlier batches are looked at, so a replay
    after a failure appends the same rows again, which changes no count.
    """
    valid = _valid_stream(spark, source, max_files_per_trigger).select("user_id", "item_id")
    pairs, changes = os.path.join(out_dir, "pairs"), os.path.join(out_dir, "changes")

    def write(batch: DataFrame, batch_id: int) -> None:
        read = batch.sparkSession.read
        new = batch.distinct()
        if batch_id:
            known = read.schema("user_id int, item_id int, batch_id bigint").parquet(pairs).where(F.col("batch_id") < batch_id)
            new = new.join(known, ["user_id", "item_id"], "left_anti")
        _append(new, pairs, batch_id)
        own = read.schema("user_id int, item_id int, batch_id bigint").parquet(pairs).where(F.col("batch_id") == batch_id)
        counts = own.select("user_id", "item_id").distinct().groupBy("item_id").agg(F.count("*").alias("n_ratings_item"))
        if batch_id:
            before = read.schema("item_id int, n_ratings_item bigint, batch_id bigint").parquet(changes).where(F.col("batch_id") < batch_id)
            before = merge_counts(before).withColumnRenamed("n_ratings_item", "n_before")
            total = F.col("n_ratings_item") + F.coalesce("n_before", F.lit(0))
            counts = counts.join(before, "item_id", "left").select("item_id", total.alias("n_ratings_item"))
        _append(counts, changes, batch_id)

    return _start_batches(valid, os.path.join(out_dir, "_checkpoints", "activity"), write, available_now)


def merge_counts(rows: DataFrame) -> DataFrame:
    """Current count per movie: counts only grow, so the largest is the current one."""
    return rows.groupBy("item_id").agg(F.max("n_ratings_item").alias("n_ratings_item"))


def item_activity_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current count of distinct raters per movie."""
    return merged_table(spark, out_dir, merge_counts)


def start_request_validation(
    spark: SparkSession,
    source: str,
    out_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Validate the request log as a stream, each request id emitted once however late it repeats.

    Deduplication keeps every seen request id in state (no watermark, since a
    copy may arrive arbitrarily late). Validated rows go to ``out_dir/validated``
    through an exactly-once file sink; :func:`start_request_quarantine`
    streams the invalid ones on into the quarantine.
    """
    raw = read_stream(spark, source, tables.REQUESTS_SCHEMA, max_files_per_trigger)
    validated = R.request_validation(raw)
    return (
        _start(validated, os.path.join(out_dir, "_checkpoints", "validated"), available_now)
        .format("parquet")
        .start(os.path.join(out_dir, "validated"))
    )


def start_request_quarantine(spark: SparkSession, out_dir: str, available_now: bool = True) -> StreamingQuery:
    """Stream the invalid rows of ``out_dir/validated`` into ``out_dir/quarantine``."""
    validated = spark.readStream.schema(REQUEST_VALIDATED_SCHEMA).parquet(os.path.join(out_dir, "validated"))
    return (
        _start(R.quarantine(validated), os.path.join(out_dir, "_checkpoints", "quarantine"), available_now)
        .format("parquet")
        .start(os.path.join(out_dir, "quarantine"))
    )


REQUEST_VALIDATED_SCHEMA = (
    "request_id BIGINT, requested_at TIMESTAMP, endpoint STRING, user_ref STRING, limit_param STRING, "
    "user_id BIGINT, limit_value INT, reason STRING, valid BOOLEAN"
)
