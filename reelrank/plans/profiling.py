"""Profiles of the clean ratings: headline counts, activity, sparsity, popularity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators import profile as P
from reelrank.plans.cleaning import CLEAN_MOVIES_CTE, CLEAN_RATINGS_CTE, clean_movies_at, clean_ratings_at

DATASET_STATS_SQL = f"""WITH {CLEAN_RATINGS_CTE}, {CLEAN_MOVIES_CTE}
SELECT (SELECT count(DISTINCT user_id) FROM clean_ratings) AS total_users,
       (SELECT count(*) FROM clean_movies) AS total_movies,
       (SELECT count(*) FROM clean_ratings) AS total_ratings"""


def dataset_stats(spark: SparkSession, root: str) -> DataFrame:
    """Distinct users, catalogue rows and ratings."""
    return P.dataset_stats(clean_ratings_at(spark, root), clean_movies_at(spark, root))


MATRIX_DENSITY_SQL = f"""WITH {CLEAN_RATINGS_CTE}
SELECT count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items, count(*) AS n_ratings,
       coalesce(CAST(count(*) AS DOUBLE)
                / nullif(CAST(count(DISTINCT user_id) AS DOUBLE) * count(DISTINCT item_id), 0), 0.0)
         AS density
FROM clean_ratings"""


def matrix_density(spark: SparkSession, root: str) -> DataFrame:
    """Size and fill of the user x movie matrix."""
    return P.matrix_density(clean_ratings_at(spark, root))


USER_ACTIVITY_SQL = f"""WITH {CLEAN_RATINGS_CTE}
SELECT user_id, count(*) AS n_ratings_user FROM clean_ratings GROUP BY user_id"""


def user_activity(spark: SparkSession, root: str) -> DataFrame:
    """Clean ratings per user."""
    return P.user_activity(clean_ratings_at(spark, root))


ITEM_ACTIVITY_SQL = f"""WITH {CLEAN_RATINGS_CTE}
SELECT item_id, count(*) AS n_ratings_item FROM clean_ratings GROUP BY item_id"""


def item_activity(spark: SparkSession, root: str) -> DataFrame:
    """Clean ratings per rated movie."""
    return P.item_activity(clean_ratings_at(spark, root))


ACTIVITY_CTE = f"""{CLEAN_RATINGS_CTE},
counts AS (SELECT 'user' AS entity, count(*) AS c FROM clean_ratings GROUP BY user_id
           UNION ALL SELECT 'item', count(*) FROM clean_ratings GROUP BY item_id)"""

ACTIVITY_SUMMARY_SQL = f"""WITH {ACTIVITY_CTE},
ranked AS (SELECT entity, c, row_number() OVER (PARTITION BY entity ORDER BY c) AS r,
                  count(*) OVER (PARTITION BY entity) AS n FROM counts),
agg AS (SELECT entity, max(n) AS n, min(c) AS min,
               max(CASE WHEN r = ceil(0.25 * n) THEN c END) AS q25,
               max(CASE WHEN r = ceil(0.5 * n) THEN c END) AS median,
               max(CASE WHEN r = ceil(0.75 * n) THEN c END) AS q75,
               max(c) AS max, avg(c) AS mean FROM ranked GROUP BY entity),
ents AS (SELECT 'user' AS entity UNION ALL SELECT 'item')
SELECT e.entity, coalesce(a.n, 0) AS n, a.min, a.q25, a.median, a.q75, a.max, a.mean
FROM ents e LEFT JOIN agg a ON a.entity = e.entity"""


def activity_summary(spark: SparkSession, root: str) -> DataFrame:
    """Count, min, exact quartiles, max and mean of ratings per user and per movie."""
    return P.activity_summary(clean_ratings_at(spark, root))


def activity_summary_approx(spark: SparkSession, root: str) -> DataFrame:
    """As activity_summary with quartiles of rank error at most 1% of the entities."""
    return P.activity_summary_approx(clean_ratings_at(spark, root), relative_error=0.01)


RARE_ENTITIES_SQL = f"""WITH {ACTIVITY_CTE},
ents AS (SELECT 'user' AS entity UNION ALL SELECT 'item'),
agg AS (SELECT entity, count(*) FILTER (WHERE c < 5) AS n_rare, count(*) AS n_total
        FROM counts GROUP BY entity)
SELECT e.entity, coalesce(n_rare, 0) AS n_rare, coalesce(n_total, 0) AS n_total,
       coalesce(CAST(n_rare AS DOUBLE) / nullif(n_total, 0), 0.0) AS rate
FROM ents e LEFT JOIN agg a ON a.entity = e.entity"""


def rare_entities(spark: SparkSession, root: str) -> DataFrame:
    """Users and movies with fewer than five clean ratings: count and share."""
    return P.rare_entities(clean_ratings_at(spark, root), min_ratings=5)


ACTIVITY_HISTOGRAM_SQL = f"""WITH {ACTIVITY_CTE},
b AS (SELECT entity, min(c) AS lo, max(c) AS hi FROM counts GROUP BY entity),
binned AS (SELECT c.entity,
                  CASE WHEN b.hi = b.lo THEN 0
                       ELSE least(((c.c - b.lo) * 30) // (b.hi - b.lo), 29) END AS bin
           FROM counts c JOIN b ON c.entity = b.entity),
filled AS (SELECT entity, bin, count(*) AS n FROM binned GROUP BY entity, bin),
grid AS (SELECT b.entity, CAST(g.bin AS INTEGER) AS bin, b.lo, b.hi
         FROM b, range(30) g(bin))
SELECT g.entity, g.bin, g.lo + g.bin * CAST(g.hi - g.lo AS DOUBLE) / 30 AS lo_edge,
       g.lo + (g.bin + 1) * CAST(g.hi - g.lo AS DOUBLE) / 30 AS hi_edge,
       coalesce(f.n, 0) AS n_entities
FROM grid g LEFT JOIN filled f ON f.entity = g.entity AND f.bin = g.bin"""


def activity_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Thirty equal-width bins of ratings per user and per movie, empty bins included."""
    return P.activity_histogram(spark, clean_ratings_at(spark, root), bins=30)


TOP_RATED_MOVIES_SQL = f"""WITH {CLEAN_RATINGS_CTE}, {CLEAN_MOVIES_CTE},
per AS (SELECT item_id, avg(rating) AS mean_rating, count(*) AS n_votes
        FROM clean_ratings GROUP BY item_id HAVING count(*) >= 50),
top AS (SELECT *, row_number() OVER (ORDER BY mean_rating DESC, n_votes DESC, item_id) AS rn FROM per)
SELECT CAST(rn AS INTEGER) AS rank, t.item_id, m.title, t.mean_rating, t.n_votes
FROM top t LEFT JOIN clean_movies m ON m.item_id = t.item_id WHERE rn <= 10"""


def top_rated_movies(spark: SparkSession, root: str) -> DataFrame:
    """The ten best mean ratings among movies with at least 50 votes."""
    return P.top_rated_movies(clean_ratings_at(spark, root), clean_movies_at(spark, root), min_votes=50, n=10)


GENRE_RATING_COUNTS_SQL = f"""WITH {CLEAN_RATINGS_CTE}, {CLEAN_MOVIES_CTE},
g AS (SELECT item_id, unnest(string_split(genres, '|')) AS genre FROM clean_movies WHERE genres IS NOT NULL),
per AS (SELECT g.genre, CAST(count(*) AS BIGINT) AS n_ratings
        FROM clean_ratings r JOIN g ON g.item_id = r.item_id GROUP BY g.genre),
top AS (SELECT *, row_number() OVER (ORDER BY n_ratings DESC, genre) AS rn FROM per)
SELECT CAST(rn AS INTEGER) AS rank, genre, n_ratings FROM top WHERE rn <= 10"""


def genre_rating_counts(spark: SparkSession, root: str) -> DataFrame:
    """The ten genres whose movies received the most clean ratings."""
    return P.genre_rating_counts(clean_ratings_at(spark, root), clean_movies_at(spark, root), n=10)
