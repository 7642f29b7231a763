"""Cleaning of ratings and the catalogue, and its audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.text import is_blank

MIN_RATING = 0.5
MAX_RATING = 5.0
ROWS = 1_000_000  # ratings cleaned in one task


def valid_ratings(ratings: DataFrame, lo: float = MIN_RATING, hi: float = MAX_RATING) -> DataFrame:
    """Rows with all four columns present and ``lo <= rating <= hi``."""
    return ratings.where(
        F.col("user_id").isNotNull()
        & F.col("item_id").isNotNull()
        & F.col("rating").isNotNull()
        & F.col("ts").isNotNull()
        & F.col("rating").between(lo, hi)
    )


def tasks_for(spark: SparkSession, n_rows: int) -> list[int]:
    """Into how many tasks ``n_rows`` ratings are dealt; empty for few rows, where the session's number does."""
    return [-(-n_rows // ROWS)] if n_rows > ROWS * spark.sparkContext.defaultParallelism else []


def latest_per_pair(ratings: DataFrame, n_rows: int = 0) -> DataFrame:
    """One row per (user_id, item_id): the latest ``ts``, then the higher rating.

    Two grouped aggregates over plain values rather than a window or a ``max``
    of ``(ts, rating)``: both hash instead of sorting the log. The rows are dealt
    out by pair first, which serves both aggregates, so the log is shuffled once.
    The result does not depend on row order. Tasks hold their pairs in memory;
    with the number of rows given as ``n_rows``, more rows make more tasks, not
    larger ones.
    """
    ratings = ratings.repartition(*tasks_for(ratings.sparkSession, n_rows), "user_id", "item_id")
    highest = ratings.groupBy("user_id", "item_id", "ts").agg(F.max("rating").alias("rating"))
    return highest.groupBy("user_id", "item_id").agg(F.max_by("rating", "ts").alias("rating"), F.max("ts").alias("ts"))


def clean_ratings(ratings: DataFrame, lo: float = MIN_RATING, hi: float = MAX_RATING, n_rows: int = 0) -> DataFrame:
    """Drop incomplete and out-of-range ratings, then keep each pair's latest rating.

    Ratings of movies missing from the catalogue are kept. ``n_rows`` is the number
    of ratings, if known (see :func:`latest_per_pair`).
    """
    return latest_per_pair(valid_ratings(ratings, lo, hi), n_rows)


def clean_movies(movies: DataFrame) -> DataFrame:
    """Drop rows with no id or a blank title, then keep one row per id.

    The survivor is the first by title, then by genres with nulls last (both
    in code-point order). Titles and genres are kept exactly as written.
    """
    kept = movies.where(
        F.col("item_id").isNotNull() & F.col("title").isNotNull() & ~is_blank(F.col("title"))
    )
    first = kept.groupBy("item_id").agg(
        F.min(F.struct("title", F.col("genres").isNull().alias("_no_genres"), "genres")).alias("_first")
    )
    return first.select("item_id", F.col("_first.title").alias("title"), F.col("_first.genres").alias("genres"))


def cleaning_audit(
    raw_ratings: DataFrame, clean_ratings_df: DataFrame, raw_movies: DataFrame, clean_movies_df: DataFrame
) -> DataFrame:
    """Rows before and after cleaning: ``table, n_before, n_after, n_dropped``.

    The four counts are global aggregates combined in one plan.
    """

    def one(name: str, before: DataFrame, after: DataFrame) -> DataFrame:
        b = before.agg(F.count(F.lit(1)).alias("n_before"))
        a = after.agg(F.count(F.lit(1)).alias("n_after"))
        return b.crossJoin(a).select(
            F.lit(name).alias("table"),
            "n_before",
            "n_after",
            (F.col("n_before") - F.col("n_after")).alias("n_dropped"),
        )

    return one("ratings", raw_ratings, clean_ratings_df).unionByName(
        one("movies", raw_movies, clean_movies_df)
    )
