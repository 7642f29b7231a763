"""Time cutoffs, temporal and hashed splits, their reports, and the exploration job."""

from __future__ import annotations

import logging
import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from reelrank.operators import clean as C
from reelrank.operators import profile as P
from reelrank.operators import split as S
from reelrank.plans.cleaning import CLEAN_RATINGS_CTE, clean_ratings_at, conformed_movies, conformed_ratings
from reelrank.sources import sinks

log = logging.getLogger(__name__)

CUTOFFS_CTE = f"""{CLEAN_RATINGS_CTE},
ranked_ts AS (SELECT ts, row_number() OVER (ORDER BY ts) AS rn, count(*) OVER () AS n FROM clean_ratings),
cutoffs AS (SELECT max(CASE WHEN rn = ceil(0.8 * n) THEN ts END) AS t80,
                   max(CASE WHEN rn = ceil(0.9 * n) THEN ts END) AS t90 FROM ranked_ts)"""

SPLITS_CTE = f"""{CUTOFFS_CTE},
splits AS (SELECT r.user_id, r.item_id, r.rating, r.ts,
                  CASE WHEN r.ts <= c.t80 THEN 'train' WHEN r.ts <= c.t90 THEN 'validation'
                       WHEN r.ts > c.t90 THEN 'test' END AS split
           FROM clean_ratings r CROSS JOIN cutoffs c)"""


def splits_at(spark: SparkSession, root: str) -> DataFrame:
    """Clean ratings labelled by the exact time cutoffs (cutoffs computed eagerly; the plan stays lazy)."""
    return S.temporal_split(clean_ratings_at(spark, root))


def _write_splits(ratings: DataFrame, path: str, approx: bool, overwrite: bool) -> None:
    # Kept only while the cutoffs are found and the labelled table is written,
    # so the deduplicating shuffle runs once.
    ratings = ratings.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        splits = S.temporal_split_approx(ratings, 0.001) if approx else S.temporal_split(ratings)
        sinks.write_parquet(splits, path, partition_by=["split"], overwrite=overwrite)
    finally:
        ratings.unpersist()


def prepared_splits(
    spark: SparkSession, root: str, out_dir: str, approx: bool = False, overwrite: bool = False
) -> DataFrame:
    """Clean ratings labelled by time, written once under ``out_dir`` and read back.

    The written table cuts the lineage (a lost executor does not recompute
    the deduplication and cutoffs) and is partitioned by ``split``, so each
    fit or score reads only its own split's files. ``approx`` uses the
    one-pass approximate cutoffs meant for very large inputs.
    """
    path = os.path.join(out_dir, "splits")
    _write_splits(clean_ratings_at(spark, root), path, approx, overwrite)
    sinks.free_shuffles(spark)
    return spark.read.parquet(path).select("user_id", "item_id", "rating", "ts", "split")


TIME_CUTOFFS_SQL = f"WITH {CUTOFFS_CTE} SELECT t80, t90 FROM cutoffs"


def time_cutoffs(spark: SparkSession, root: str) -> DataFrame:
    """Exact 0.8 and 0.9 time quantiles of clean ratings (one row)."""
    t80, t90 = S.time_cutoffs(clean_ratings_at(spark, root))
    return spark.createDataFrame([(t80, t90)], "t80 bigint, t90 bigint")


def time_cutoffs_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate cutoffs with rank error at most 0.001 of the ratings, in one pass."""
    return S.time_cutoffs_approx(clean_ratings_at(spark, root), relative_error=0.001)


TEMPORAL_SPLIT_SQL = f"WITH {SPLITS_CTE} SELECT * FROM splits"


def temporal_split(spark: SparkSession, root: str, out_dir: str | None = None, overwrite: bool = False) -> DataFrame:
    """Label every clean rating by time and write the table partitioned by split.

    Writes into ``out_dir`` (replaced only when ``overwrite``) or a fresh run
    folder. Returns the written table read back (``split`` is its partition
    column).
    """
    path = out_dir or os.path.join(sinks.new_run_dir(spark, "temporal_split"), "splits")
    # Kept while the cutoffs are found and the table is written: one deduplication.
    ratings = clean_ratings_at(spark, root).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        sinks.write_parquet(S.temporal_split(ratings), path, partition_by=["split"], overwrite=overwrite or out_dir is None)
    finally:
        ratings.unpersist()
    return spark.read.parquet(path).select("user_id", "item_id", "rating", "ts", "split")


SPLIT_REPORT_SQL = f"""WITH {SPLITS_CTE},
names AS (SELECT * FROM (VALUES ('train', 0), ('validation', 1), ('test', 2)) v(split, o)),
per AS (SELECT split, count(*) AS n_rows, min(ts) AS ts_min, max(ts) AS ts_max FROM splits GROUP BY split),
total AS (SELECT count(*) AS n FROM splits)
SELECT n.split, coalesce(p.n_rows, 0) AS n_rows,
       coalesce(CAST(coalesce(p.n_rows, 0) AS DOUBLE) / nullif(t.n, 0), 0.0) AS share,
       p.ts_min, p.ts_max
FROM names n LEFT JOIN per p ON p.split = n.split CROSS JOIN total t ORDER BY n.o"""


def split_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows, share and time range of each temporal split."""
    return S.split_report(splits_at(spark, root))


SPLIT_CARDINALITY_SQL = f"""WITH {SPLITS_CTE},
names AS (SELECT * FROM (VALUES ('train', 0), ('validation', 1), ('test', 2)) v(split, o)),
per AS (SELECT split, count(*) AS n_rows, count(DISTINCT user_id) AS n_users,
               count(DISTINCT item_id) AS n_items FROM splits GROUP BY split)
SELECT n.split, coalesce(n_rows, 0) AS n_rows, coalesce(n_users, 0) AS n_users, coalesce(n_items, 0) AS n_items
FROM names n LEFT JOIN per p ON p.split = n.split ORDER BY n.o"""


def split_cardinality(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct users and distinct movies per temporal split."""
    return S.split_cardinality(splits_at(spark, root))


HASH_SPLIT_SQL = f"""WITH {CLEAN_RATINGS_CTE}
SELECT *, CASE WHEN substr(md5(concat_ws(':', user_id, item_id, 42)), 1, 8) <= 'cccccccc'
               THEN 'train' ELSE 'test' END AS split
FROM clean_ratings"""


def hash_split(spark: SparkSession, root: str) -> DataFrame:
    """Seeded 80/20 split of clean ratings by an MD5 of user, movie and seed."""
    return S.hash_split(clean_ratings_at(spark, root), seed=42)


def random_split(spark: SparkSession, root: str) -> DataFrame:
    """Seeded random 80/20 row split of clean ratings (``randomSplit``)."""
    return S.random_split(clean_ratings_at(spark, root), (0.8, 0.2), seed=42)


UNION_TRAIN_VALIDATION_SQL = f"""WITH {SPLITS_CTE}
SELECT * FROM splits WHERE split = 'train' UNION ALL SELECT * FROM splits WHERE split = 'validation'"""


def union_train_validation(spark: SparkSession, root: str) -> DataFrame:
    """Train and validation rows together, the input of the final fit."""
    return S.union_train_validation(splits_at(spark, root))


COLD_ROWS_REPORT_SQL = f"""WITH {SPLITS_CTE},
tv_users AS (SELECT DISTINCT user_id FROM splits WHERE split IN ('train', 'validation')),
tv_items AS (SELECT DISTINCT item_id FROM splits WHERE split IN ('train', 'validation')),
t AS (SELECT s.user_id, s.item_id, u.user_id IS NOT NULL AS ku, i.item_id IS NOT NULL AS ki
      FROM splits s LEFT JOIN tv_users u ON u.user_id = s.user_id
      LEFT JOIN tv_items i ON i.item_id = s.item_id WHERE s.split = 'test'),
a AS (SELECT count(*) AS n_test, count(*) FILTER (WHERE ku AND ki) AS n_scorable,
             count(*) FILTER (WHERE NOT ku) AS n_cold_user, count(*) FILTER (WHERE NOT ki) AS n_cold_item FROM t)
SELECT n_test, n_scorable, n_cold_user, n_cold_item, n_test - n_scorable AS n_dropped,
       coalesce(CAST(n_test - n_scorable AS DOUBLE) / nullif(n_test, 0), 0.0) AS dropped_share FROM a"""


def cold_rows_report(spark: SparkSession, root: str) -> DataFrame:
    """Test ratings a train + validation model can score, and those dropped as cold."""
    return S.cold_rows_report(splits_at(spark, root))


EXPLORE_AND_SPLIT_SQL = SPLIT_REPORT_SQL


def explore_and_split_job(spark: SparkSession, root: str, out_root: str, overwrite: bool = False) -> DataFrame:
    """Clean, profile and split the data, saving everything for modelling.

    Writes under ``out_root``: ``clean_ratings``, ``clean_movies``,
    ``splits`` (partitioned by split), and the reports ``cleaning_audit``,
    ``activity_summary``, ``matrix_density`` and ``rare_entities``. Clean
    ratings are written first and read back, so the deduplicating shuffle
    runs once and every later step scans the written table. Returns the
    split report. Rerunning with ``overwrite`` over the same input rewrites
    the same outputs; without it, existing outputs are an error.
    """
    raw_r, raw_m = conformed_ratings(spark, root), conformed_movies(spark, root)
    ratings_path = sinks.write_parquet(C.clean_ratings(raw_r), os.path.join(out_root, "clean_ratings"), overwrite=overwrite)
    movies_path = sinks.write_parquet(C.clean_movies(raw_m), os.path.join(out_root, "clean_movies"), overwrite=overwrite)
    ratings = spark.read.parquet(ratings_path)
    movies = spark.read.parquet(movies_path)

    reports = {
        "cleaning_audit": C.cleaning_audit(raw_r, ratings, raw_m, movies),
        "activity_summary": P.activity_summary(ratings),
        "matrix_density": P.matrix_density(ratings),
        "rare_entities": P.rare_entities(ratings, min_ratings=5),
    }
    for name, df in reports.items():
        path = sinks.write_parquet(df.coalesce(1), os.path.join(out_root, name), overwrite=overwrite)
        for row in spark.read.parquet(path).collect():
            log.info("%s: %s", name, row.asDict())

    splits_path = sinks.write_parquet(
        S.temporal_split(ratings), os.path.join(out_root, "splits"), partition_by=["split"], overwrite=overwrite
    )
    return S.split_report(spark.read.parquet(splits_path))


def explore_and_split(spark: SparkSession, root: str) -> DataFrame:
    """Exploration job into a fresh run folder; returns the split report."""
    return explore_and_split_job(spark, root, sinks.new_run_dir(spark, "explore_and_split"), overwrite=True)
