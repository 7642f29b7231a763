"""Evaluation jobs on the item-mean baseline scorer.

The baseline is exact and repeatable, so these jobs check every evaluation
step end to end; the same operators score ALS in the tuning jobs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators import als as A
from reelrank.operators import baseline as B
from reelrank.operators import evaluate as E
from reelrank.operators import split as S
from reelrank.plans.cleaning import CLEAN_MOVIES_CTE, clean_movies_at
from reelrank.plans.splitting import SPLITS_CTE, prepared_splits, splits_at
from reelrank.sources import sinks

BASELINE_CTE = f"""{SPLITS_CTE},
item_scores AS (SELECT item_id, avg(rating) AS item_score FROM splits
                WHERE split IN ('train', 'validation') GROUP BY item_id),
tv_users AS (SELECT DISTINCT user_id FROM splits WHERE split IN ('train', 'validation')),
predictions AS (SELECT s.user_id, s.item_id, s.rating, i.item_score AS prediction
                FROM splits s JOIN item_scores i ON i.item_id = s.item_id
                WHERE s.split = 'test' AND s.user_id IN (SELECT user_id FROM tv_users)),
eval_users AS (SELECT user_id FROM tv_users
               INTERSECT SELECT DISTINCT user_id FROM splits WHERE split = 'test'),
slice_top AS (SELECT item_id, item_score,
                     row_number() OVER (PARTITION BY item_id % 5 ORDER BY item_score DESC, item_id) AS rn
              FROM item_scores),
recs AS (SELECT u.user_id, t.item_id, t.item_score AS score, CAST(t.rn AS INTEGER) AS rank
         FROM eval_users u JOIN slice_top t ON u.user_id % 5 = t.item_id % 5 WHERE t.rn <= 10),
relevant AS (SELECT DISTINCT user_id, item_id FROM splits WHERE split = 'test' AND rating >= 4.0),
hits AS (SELECT r.user_id, count(*) AS n_rec, count(v.user_id) AS tp
         FROM recs r LEFT JOIN relevant v ON v.user_id = r.user_id AND v.item_id = r.item_id
         GROUP BY r.user_id),
counts AS (SELECT h.user_id, h.tp, h.n_rec, coalesce(n.n_rel, 0) AS n_rel
           FROM hits h LEFT JOIN (SELECT user_id, count(*) AS n_rel FROM relevant GROUP BY user_id) n
           ON n.user_id = h.user_id),
per_user AS (SELECT user_id, CAST(tp AS DOUBLE) / n_rec AS precision,
                    CASE WHEN n_rel = 0 THEN 0.0 ELSE CAST(tp AS DOUBLE) / n_rel END AS recall FROM counts)"""


ITEM_MEAN_PREDICTIONS_SQL = f"WITH {BASELINE_CTE} SELECT * FROM predictions"


def item_mean_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Predict each scorable test rating by the movie's mean train + validation rating."""
    return B.item_mean_predictions(splits_at(spark, root))


ITEM_MEAN_RECOMMENDATIONS_SQL = f"WITH {BASELINE_CTE} SELECT * FROM recs"


def item_mean_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Top 10 of each evaluation user's catalogue slice by mean rating."""
    return B.item_mean_recommendations(splits_at(spark, root), k=10)


ATTACH_TITLES_SQL = f"""WITH {BASELINE_CTE}, {CLEAN_MOVIES_CTE}
SELECT r.user_id, r.item_id, r.score, r.rank, m.title FROM recs r LEFT JOIN clean_movies m ON m.item_id = r.item_id"""


def stored_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Baseline recommendations with titles: the stored table the serving jobs read."""
    recs = B.item_mean_recommendations(splits_at(spark, root), k=10)
    return E.attach_titles(recs, clean_movies_at(spark, root)).select("user_id", "item_id", "score", "rank", "title")


def attach_titles(spark: SparkSession, root: str) -> DataFrame:
    """Baseline recommendations with catalogue titles (null for unknown movies)."""
    return stored_recommendations(spark, root)


RMSE_SQL = f"""WITH {BASELINE_CTE}
SELECT count(*) AS n_scored, sqrt(avg((prediction - rating) * (prediction - rating))) AS rmse FROM predictions"""


def rmse(spark: SparkSession, root: str) -> DataFrame:
    """RMSE of the baseline predictions and the number of scored rows."""
    return E.rmse(B.item_mean_predictions(splits_at(spark, root)))


RMSE_GATE_SQL = f"""WITH {BASELINE_CTE},
r AS (SELECT sqrt(avg((prediction - rating) * (prediction - rating))) AS rmse FROM predictions)
SELECT rmse, printf('%.4f', rmse) AS rmse_text, CAST(1.2 AS DOUBLE) AS threshold, coalesce(rmse < 1.2, false) AS passed FROM r"""


def rmse_gate(spark: SparkSession, root: str) -> DataFrame:
    """Baseline RMSE recorded to four decimals, passing only below 1.2."""
    return E.rmse_gate(E.rmse(B.item_mean_predictions(splits_at(spark, root))), threshold=1.2)


PREDICTION_ERRORS_SQL = f"""WITH {BASELINE_CTE}, {CLEAN_MOVIES_CTE}
SELECT p.user_id, p.item_id, m.title, p.rating, p.prediction, abs(p.rating - p.prediction) AS abs_error
FROM predictions p LEFT JOIN clean_movies m ON m.item_id = p.item_id"""


def _errors(spark: SparkSession, root: str) -> DataFrame:
    return E.prediction_errors(B.item_mean_predictions(splits_at(spark, root)), clean_movies_at(spark, root))


def prediction_errors(spark: SparkSession, root: str) -> DataFrame:
    """Actual, predicted and absolute error for every scored test row, with title."""
    return _errors(spark, root)


SAMPLE_PREDICTIONS_SQL = f"""WITH {BASELINE_CTE}, {CLEAN_MOVIES_CTE},
e AS (SELECT p.user_id, p.item_id, m.title, p.rating, p.prediction, abs(p.rating - p.prediction) AS abs_error
      FROM predictions p LEFT JOIN clean_movies m ON m.item_id = p.item_id),
o AS (SELECT *, row_number() OVER (ORDER BY md5(concat_ws(':', user_id, item_id, 42)), user_id, item_id) AS pos
      FROM e)
SELECT CAST(pos AS INTEGER) AS pos, user_id, item_id, title, rating, prediction, abs_error FROM o WHERE pos <= 20"""


def sample_predictions(spark: SparkSession, root: str) -> DataFrame:
    """A seeded, repeatable sample of 20 prediction errors."""
    return E.sample_predictions(_errors(spark, root), n=20, seed=42)


COMPARE_FOR_USERS_SQL = f"""WITH {BASELINE_CTE}, {CLEAN_MOVIES_CTE},
e AS (SELECT p.user_id, p.item_id, m.title, p.rating, p.prediction
      FROM predictions p LEFT JOIN clean_movies m ON m.item_id = p.item_id),
u AS (SELECT DISTINCT user_id FROM e ORDER BY user_id LIMIT 5),
o AS (SELECT *, row_number() OVER (ORDER BY user_id, prediction DESC, item_id) AS pos
      FROM e WHERE user_id IN (SELECT user_id FROM u))
SELECT CAST(pos AS INTEGER) AS pos, user_id, item_id, title, rating, prediction FROM o WHERE pos <= 50"""


def compare_for_users(spark: SparkSession, root: str) -> DataFrame:
    """Actual against predicted for five users, best predictions first, 50 rows at most.

    The errors are needed twice, to find the users and to list their rows, so the splits are written once.
    """
    splits = prepared_splits(spark, root, sinks.new_run_dir(spark, "compare_for_users"))
    errors = E.prediction_errors(B.item_mean_predictions(splits), clean_movies_at(spark, root))
    return E.compare_for_users(errors, n_users=5, n_rows=50)


EVALUATION_USERS_SQL = f"WITH {BASELINE_CTE} SELECT user_id FROM eval_users"


def evaluation_users(spark: SparkSession, root: str) -> DataFrame:
    """Users in both train + validation and test."""
    return E.evaluation_users(splits_at(spark, root))


EVALUATION_USER_COVERAGE_SQL = f"""WITH {BASELINE_CTE},
a AS (SELECT (SELECT count(*) FROM tv_users) AS n_users_train_val,
             (SELECT count(DISTINCT user_id) FROM splits WHERE split = 'test') AS n_users_test,
             (SELECT count(*) FROM eval_users) AS n_eval_users)
SELECT *, coalesce(CAST(n_eval_users AS DOUBLE) / nullif(n_users_test, 0), 0.0) AS user_coverage FROM a"""


def evaluation_user_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Test users that can be evaluated because they also appear in train + validation."""
    return E.evaluation_user_coverage(splits_at(spark, root))


RELEVANT_ITEMS_SQL = f"WITH {BASELINE_CTE} SELECT * FROM relevant"


def relevant_items(spark: SparkSession, root: str) -> DataFrame:
    """Test pairs rated 4.0 or higher."""
    return E.relevant_items(splits_at(spark, root), threshold=4.0)


HIT_COUNTS_SQL = f"WITH {BASELINE_CTE} SELECT user_id, tp, n_rec, n_rel FROM counts"


def _counts(splits: DataFrame) -> DataFrame:
    return E.hit_counts(B.item_mean_recommendations(splits, k=10), E.relevant_items(splits, 4.0))


def hit_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per user with baseline recommendations: hits, recommended and relevant counts."""
    return _counts(splits_at(spark, root))


USER_PRECISION_RECALL_SQL = f"WITH {BASELINE_CTE} SELECT * FROM per_user"


def user_precision_recall(spark: SparkSession, root: str) -> DataFrame:
    """Precision and recall at 10 per user with recommendations."""
    return E.user_precision_recall(_counts(splits_at(spark, root)))


PRECISION_RECALL_AT_K_SQL = f"""WITH {BASELINE_CTE}
SELECT avg(precision) AS precision_at_k, avg(recall) AS recall_at_k, count(*) AS n_users FROM per_user"""


def precision_recall_at_k(spark: SparkSession, root: str) -> DataFrame:
    """Mean precision and recall at 10 over users with recommendations."""
    return E.precision_recall_at_k(E.user_precision_recall(_counts(splits_at(spark, root))))


CATALOG_COVERAGE_AT_K_SQL = f"""WITH {BASELINE_CTE},
a AS (SELECT (SELECT count(DISTINCT item_id) FROM recs) AS n_items_recommended,
             (SELECT count(DISTINCT item_id) FROM splits WHERE split IN ('train', 'validation')) AS n_items_catalog)
SELECT *, coalesce(CAST(n_items_recommended AS DOUBLE) / nullif(n_items_catalog, 0), 0.0) AS coverage_at_k FROM a"""


def catalog_coverage_at_k(spark: SparkSession, root: str) -> DataFrame:
    """Share of the training catalogue appearing in anyone's baseline recommendations."""
    splits = splits_at(spark, root)
    recs = B.item_mean_recommendations(splits, k=10)
    return E.catalog_coverage_at_k(recs, splits.where(F.col("split").isin(*S.TRAIN_VALIDATION)))


METRICS_SUMMARY_SQL = f"""WITH {BASELINE_CTE},
pr AS (SELECT avg(precision) AS precision_at_k, avg(recall) AS recall_at_k FROM per_user),
cov AS (SELECT coalesce(CAST((SELECT count(DISTINCT item_id) FROM recs) AS DOUBLE)
          / nullif((SELECT count(DISTINCT item_id) FROM splits WHERE split IN ('train', 'validation')), 0), 0.0)
          AS coverage_at_k),
uc AS (SELECT (SELECT count(*) FROM eval_users) AS n_eval_users,
              (SELECT count(DISTINCT user_id) FROM splits WHERE split = 'test') AS n_users_test)
SELECT 'item_mean' AS method, 10 AS k, CAST(4.0 AS DOUBLE) AS relevance_threshold,
       (SELECT sqrt(avg((prediction - rating) * (prediction - rating))) FROM predictions) AS rmse_test,
       precision_at_k, recall_at_k, coverage_at_k, n_eval_users, n_users_test,
       coalesce(CAST(n_eval_users AS DOUBLE) / nullif(n_users_test, 0), 0.0) AS user_coverage
FROM pr, cov, uc"""


def metrics_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row of baseline results: RMSE, precision, recall and coverage at 10, users.

    Every part reads the splits, so they are written once.
    """
    splits = prepared_splits(spark, root, sinks.new_run_dir(spark, "metrics_summary"))
    return E.metrics_summary(
        B.item_mean_predictions(splits), B.item_mean_recommendations(splits, k=10), splits, "item_mean", 10, 4.0
    )


FLATTEN_RECOMMENDATIONS_SQL = ITEM_MEAN_RECOMMENDATIONS_SQL


def flatten_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Nest the baseline lists per user, then flatten them back to one row per item."""
    nested = A.nest_recommendations(B.item_mean_recommendations(splits_at(spark, root), k=10))
    return A.flatten_recommendations(nested, score="score")


EXPORT_COLUMNS = ["user_id", "item_id", "title", "predicted_rating", "rank"]
EXPORT_SCHEMA = "user_id INT, item_id INT, title STRING, predicted_rating DOUBLE, rank INT"


def export_recommendations_job(
    recs: DataFrame, out_dir: str, single_file: bool = False, overwrite: bool = False
) -> tuple[str, str]:
    """Write titled recommendations as Parquet and CSV, sorted by user then rank.

    ``recs`` has ``user_id, item_id, title, predicted_rating, rank``. The
    sort is a range-partitioned distributed sort, so files hold contiguous
    users in order. The CSV is written from the written Parquet copy, each file
    in order again, so the recommendations are computed and dealt out once. Existing output is replaced only when
    ``overwrite``. Returns the Parquet and CSV folder paths.
    """
    spark = recs.sparkSession
    ordered = recs.select(*EXPORT_COLUMNS).orderBy("user_id", "rank")
    parquet_path = sinks.write_parquet(ordered, os.path.join(out_dir, "parquet"), overwrite=overwrite)
    written = spark.read.parquet(parquet_path)
    written = (written.coalesce(1) if single_file else written).sortWithinPartitions("user_id", "rank")
    csv_path = sinks.write_csv(written, os.path.join(out_dir, "csv"), overwrite=overwrite)
    return parquet_path, csv_path


EXPORT_RECOMMENDATIONS_SQL = f"""WITH {BASELINE_CTE}, {CLEAN_MOVIES_CTE}
SELECT r.user_id, r.item_id, m.title, r.score AS predicted_rating, r.rank
FROM recs r LEFT JOIN clean_movies m ON m.item_id = r.item_id"""


def export_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Export the titled baseline recommendations and return the CSV read back."""
    recs = stored_recommendations(spark, root).withColumnRenamed("score", "predicted_rating")
    _, csv_path = export_recommendations_job(recs, sinks.new_run_dir(spark, "export_recommendations"), overwrite=True)
    return sinks.read_csv(spark, csv_path, EXPORT_SCHEMA)
