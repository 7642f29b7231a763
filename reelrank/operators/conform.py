"""Project and type raw tables into the library's column names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.ids import checked_int


def conform_ratings(
    raw: DataFrame,
    user: str = "userId",
    item: str = "movieId",
    rating: str = "rating",
    ts: str = "timestamp",
) -> DataFrame:
    """``user_id INT, item_id INT, rating DOUBLE, ts BIGINT``, one row per input row.

    Nothing is filtered; nulls stay null. An id beyond 32 bits fails the job
    with an error naming the column.
    """
    return raw.select(
        checked_int(F.col(user), "user_id").alias("user_id"),
        checked_int(F.col(item), "item_id").alias("item_id"),
        F.col(rating).cast("double").alias("rating"),
        F.col(ts).cast("bigint").alias("ts"),
    )


def conform_movies(
    raw: DataFrame, item: str = "movieId", title: str = "title", genres: str = "genres"
) -> DataFrame:
    """``item_id INT, title STRING, genres STRING``; every row and value kept as written."""
    return raw.select(
        checked_int(F.col(item), "item_id").alias("item_id"),
        F.col(title).cast("string").alias("title"),
        F.col(genres).cast("string").alias("genres"),
    )


def conform_links(
    raw: DataFrame, item: str = "movieId", imdb: str = "imdbId", tmdb: str = "tmdbId"
) -> DataFrame:
    """``item_id INT, imdb_id STRING, tmdb_id INT``; leading zeros of imdb ids kept."""
    return raw.select(
        checked_int(F.col(item), "item_id").alias("item_id"),
        F.col(imdb).cast("string").alias("imdb_id"),
        checked_int(F.col(tmdb), "tmdb_id").alias("tmdb_id"),
    )
