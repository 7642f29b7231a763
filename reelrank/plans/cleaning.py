"""Typed and cleaned tables, the catalogue views built on them, and CSV round trips."""

from __future__ import annotations

import logging
import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators import clean as C
from reelrank.operators import conform as K
from reelrank.operators import profile as P
from reelrank.operators.films import film_ids, merge_films
from reelrank.sources import sinks, tables

log = logging.getLogger(__name__)


# ---------------------------------------------------------------- shared inputs


def conformed_ratings(spark: SparkSession, root: str) -> DataFrame:
    return K.conform_ratings(tables.read_ratings(spark, root))


def conformed_movies(spark: SparkSession, root: str) -> DataFrame:
    return K.conform_movies(tables.read_movies(spark, root))


def clean_ratings_at(spark: SparkSession, root: str, users: DataFrame | None = None, by_user: bool = False) -> DataFrame:
    """Clean ratings, only of the given users (``user_id``) if any; the others are dropped before cleaning.

    With ``by_user``, each user's ratings of a large table are brought together, in
    more tasks for more ratings: histories and profiles then sort them where they are.
    """
    ratings = conformed_ratings(spark, root)
    if users is not None:
        ratings = ratings.join(users, "user_id", "left_semi").select(ratings.columns)
    # Parquet files know their number of rows, so no column is read for it.
    n_rows = tables.read_ratings(spark, root).count()
    cleaned = C.clean_ratings(ratings, n_rows=n_rows)
    tasks = C.tasks_for(spark, n_rows) if by_user else []
    return cleaned.repartition(*tasks, "user_id") if tasks else cleaned


def clean_movies_at(spark: SparkSession, root: str) -> DataFrame:
    return C.clean_movies(conformed_movies(spark, root))


# Reference SQL building blocks (DuckDB, over the raw tables).
BLANK_CHARS_SQL = "' ' || chr(9) || chr(13) || chr(10)"

CLEAN_RATINGS_CTE = """clean_ratings AS (
  SELECT user_id, item_id, rating, ts FROM (
    SELECT CAST(userId AS INTEGER) AS user_id, CAST(movieId AS INTEGER) AS item_id,
           rating, "timestamp" AS ts,
           row_number() OVER (PARTITION BY userId, movieId
                              ORDER BY "timestamp" DESC, rating DESC) AS rn
    FROM ratings
    WHERE userId IS NOT NULL AND movieId IS NOT NULL AND rating IS NOT NULL
      AND "timestamp" IS NOT NULL AND rating BETWEEN 0.5 AND 5.0) r
  WHERE rn = 1)"""

CLEAN_MOVIES_CTE = f"""clean_movies AS (
  SELECT item_id, title, genres FROM (
    SELECT CAST(movieId AS INTEGER) AS item_id, title, genres,
           row_number() OVER (PARTITION BY movieId ORDER BY title, genres NULLS LAST) AS rn
    FROM movies
    WHERE movieId IS NOT NULL AND title IS NOT NULL AND trim(title, {BLANK_CHARS_SQL}) <> '') m
  WHERE rn = 1)"""

# ---------------------------------------------------------------- jobs

CONFORM_RATINGS_SQL = """SELECT CAST(userId AS INTEGER) AS user_id, CAST(movieId AS INTEGER) AS item_id,
       rating, "timestamp" AS ts FROM ratings"""


def conform_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Raw ratings typed as ``user_id INT, item_id INT, rating DOUBLE, ts BIGINT``, every row kept."""
    return conformed_ratings(spark, root)


CONFORM_MOVIES_SQL = "SELECT CAST(movieId AS INTEGER) AS item_id, title, genres FROM movies"


def conform_movies(spark: SparkSession, root: str) -> DataFrame:
    """Raw catalogue typed as ``item_id INT, title, genres``, values exactly as written."""
    return conformed_movies(spark, root)


CONFORM_LINKS_SQL = """SELECT CAST(movieId AS INTEGER) AS item_id, imdbId AS imdb_id,
       CAST(tmdbId AS INTEGER) AS tmdb_id FROM links"""


def conform_links(spark: SparkSession, root: str) -> DataFrame:
    """External ids typed as ``item_id INT, imdb_id STRING, tmdb_id INT``; missing input is an error."""
    return K.conform_links(tables.read_links(spark, root))


CLEAN_RATINGS_SQL = f"WITH {CLEAN_RATINGS_CTE} SELECT * FROM clean_ratings"


def clean_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Complete, in-range ratings, one per user and movie (the latest)."""
    return clean_ratings_at(spark, root)


CLEAN_MOVIES_SQL = f"WITH {CLEAN_MOVIES_CTE} SELECT * FROM clean_movies"


def clean_movies(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue rows with an id and a non-blank title, one per id."""
    return clean_movies_at(spark, root)


CLEANING_AUDIT_SQL = f"""WITH {CLEAN_RATINGS_CTE}, {CLEAN_MOVIES_CTE}
SELECT 'ratings' AS "table", (SELECT count(*) FROM ratings) AS n_before,
       (SELECT count(*) FROM clean_ratings) AS n_after,
       (SELECT count(*) FROM ratings) - (SELECT count(*) FROM clean_ratings) AS n_dropped
UNION ALL
SELECT 'movies', (SELECT count(*) FROM movies), (SELECT count(*) FROM clean_movies),
       (SELECT count(*) FROM movies) - (SELECT count(*) FROM clean_movies)"""


def cleaning_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows before and after cleaning for ratings and movies."""
    raw_r, raw_m = conformed_ratings(spark, root), conformed_movies(spark, root)
    return C.cleaning_audit(raw_r, C.clean_ratings(raw_r), raw_m, C.clean_movies(raw_m))


TABLE_PREVIEW_SQL = """SELECT CAST(row_number() OVER (ORDER BY movieId NULLS FIRST, title NULLS FIRST,
                                  genres NULLS FIRST) AS INTEGER) AS pos, movieId, title, genres
FROM movies ORDER BY movieId NULLS FIRST, title NULLS FIRST, genres NULLS FIRST LIMIT 10"""


def table_preview(spark: SparkSession, root: str) -> DataFrame:
    """First ten catalogue rows by id, as delivered."""
    return P.table_preview(tables.read_movies(spark, root))


MOVIE_GENRES_SQL = f"""WITH {CLEAN_MOVIES_CTE}
SELECT item_id, CAST(g.pos - 1 AS INTEGER) AS pos, g.genre
FROM clean_movies,
     LATERAL (SELECT unnest(string_split(genres, '|')) AS genre,
                     generate_subscripts(string_split(genres, '|'), 1) AS pos) g
WHERE genres IS NOT NULL"""


def movie_genres(spark: SparkSession, root: str) -> DataFrame:
    """One row per clean movie and genre piece."""
    return P.movie_genres(clean_movies_at(spark, root))


SHORT_TITLES_SQL = f"""WITH {CLEAN_MOVIES_CTE}
SELECT item_id, title,
       substring(CASE WHEN position(' (' IN title) > 0
                      THEN substring(title, 1, position(' (' IN title) - 1) ELSE title END, 1, 30)
         AS short_title
FROM clean_movies"""


def short_titles(spark: SparkSession, root: str) -> DataFrame:
    """Display title of every clean movie."""
    return P.short_titles(clean_movies_at(spark, root))


GENRE_ITEM_COUNTS_SQL = f"""WITH {CLEAN_MOVIES_CTE},
g AS (SELECT unnest(string_split(genres, '|')) AS genre FROM clean_movies WHERE genres IS NOT NULL),
c AS (SELECT genre, count(*) AS n_items FROM g GROUP BY genre)
SELECT CAST(row_number() OVER (ORDER BY n_items DESC, genre) AS INTEGER) AS rank, genre, n_items FROM c"""


def genre_item_counts(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue movies per genre, most common first."""
    return P.genre_item_counts(clean_movies_at(spark, root))


MOVIES_CSV_SCHEMA = "item_id INT, title STRING, genres STRING"


def csv_round_trip(spark: SparkSession, root: str, out_dir: str | None = None, overwrite: bool = False) -> DataFrame:
    """Write clean movies as CSV with a header and read them back with the declared schema.

    Writes into ``out_dir`` (replacing earlier output there only when
    ``overwrite``) or a fresh run folder; returns the rows read back.
    """
    path = out_dir or os.path.join(sinks.new_run_dir(spark, "csv_round_trip"), "movies_csv")
    sinks.write_csv(clean_movies_at(spark, root), path, overwrite=overwrite or out_dir is None)
    return sinks.read_csv(spark, path, MOVIES_CSV_SCHEMA)


CSV_ROUND_TRIP_SQL = CLEAN_MOVIES_SQL

PREPARE_PARQUET_SQL = """SELECT 'ratings' AS "table", count(*) AS n_rows FROM ratings
UNION ALL SELECT 'movies', count(*) FROM movies"""


def prepare_parquet_job(
    spark: SparkSession, source_root: str, out_root: str, fmt: str = "parquet", overwrite: bool = False
) -> DataFrame:
    """Copy delivered ratings and movies unchanged into processed Parquet folders.

    Each copy goes to ``out_root/<table>``, replacing earlier output there
    when ``overwrite`` (otherwise an existing copy is an error). A missing input
    is skipped with a message. Returns ``table, n_rows`` counted from the
    written copies.
    """
    counts = []
    for name in ("ratings", "movies"):
        source = tables.table_path(source_root, name, fmt)
        try:
            df = tables.read_named(spark, source_root, name, fmt)
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            log.warning("prepare_parquet: %s not found at %s, skipped", name, source)
            continue
        target = os.path.join(out_root, name)
        sinks.write_parquet(df, target, overwrite=overwrite)
        written = spark.read.parquet(target)
        counts.append((name, written.count()))
    return spark.createDataFrame(counts, "table string, n_rows bigint")


def prepare_parquet(spark: SparkSession, root: str) -> DataFrame:
    """Processed Parquet copies of ratings and movies in a fresh run folder, with row counts."""
    return prepare_parquet_job(spark, root, sinks.new_run_dir(spark, "prepare_parquet"), overwrite=True)


def import_csv_job(spark: SparkSession, source_root: str, out_root: str, overwrite: bool = False) -> DataFrame:
    """Import delivered CSV files of ratings and movies into Parquet copies, and profile every column.

    Reads ``ratings.csv`` and ``movies.csv`` under ``source_root``: a header, text in
    double quotes with inner quotes doubled, null as an empty field and an empty
    text as two quotes. Copies go to ``out_root/<table>``, replacing earlier ones when
    ``overwrite``. A missing file is skipped with a message. Returns ``table, column,
    type, n_rows, n_null, n_distinct``, taken from the copies.
    """
    profile = None
    for name in ("ratings", "movies"):
        source = tables.table_path(source_root, name, "csv")
        try:
            df = sinks.read_csv(spark, source, tables.SCHEMAS[name], multi_line=name == "movies")  # only titles hold line breaks
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            log.warning("import_csv: %s not found at %s, skipped", name, source)
            continue
        copy = spark.read.parquet(sinks.write_parquet(df, os.path.join(out_root, name), overwrite=overwrite))
        own = P.column_profile(copy).select(F.lit(name).alias("table"), "*")
        profile = own if profile is None else profile.union(own)
    if profile is None:
        return spark.createDataFrame([], "table string, column string, type string, n_rows bigint, n_null bigint, n_distinct bigint")
    return profile


MERGE_DUPLICATE_FILMS_SQL = f"""WITH RECURSIVE {CLEAN_RATINGS_CTE},
pairs AS (SELECT a.movieId AS a, b.movieId AS b FROM links a JOIN links b ON a.imdbId = b.imdbId
          UNION SELECT a.movieId, b.movieId FROM links a JOIN links b ON a.tmdbId = b.tmdbId),
reached AS (SELECT a, b FROM pairs UNION SELECT r.a, p.b FROM reached r JOIN pairs p ON p.a = r.b),
films AS (SELECT a AS item_id, CAST(min(b) AS INTEGER) AS film_id FROM reached GROUP BY a)
SELECT r.user_id, coalesce(f.film_id, r.item_id) AS film_id, first(r.rating ORDER BY r.ts DESC, r.rating DESC) AS rating,
       max(r.ts) AS ts, count(*) AS n_merged
FROM clean_ratings r LEFT JOIN films f ON f.item_id = r.item_id GROUP BY r.user_id, coalesce(f.film_id, r.item_id)"""


def merge_duplicate_films_job(spark: SparkSession, root: str, out_dir: str, overwrite: bool = False) -> DataFrame:
    """Ratings per user and film; writes every linked movie and its film as ``films`` under ``out_dir``."""
    films = film_ids(K.conform_links(tables.read_links(spark, root)))
    path = sinks.write_parquet(films, os.path.join(out_dir, "films"), overwrite=overwrite)
    return merge_films(clean_ratings_at(spark, root), spark.read.parquet(path))


def merge_duplicate_films(spark: SparkSession, root: str) -> DataFrame:
    """Clean ratings with the votes of catalogue ids that are one film counted together."""
    return merge_duplicate_films_job(spark, root, sinks.new_run_dir(spark, "merge_duplicate_films"))
