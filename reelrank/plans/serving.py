"""Serving jobs: every request of the log answered in one batch, and per-user views.

The stored recommendation table these jobs read is the titled item-mean
baseline list (see :func:`reelrank.plans.evaluation.stored_recommendations`);
the same operators serve ALS lists exported by the batch job.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators import als as A
from reelrank.operators import requests as R
from reelrank.operators import views as V
from reelrank.operators.split import union_train_validation
from reelrank.plans.cleaning import CLEAN_MOVIES_CTE, CLEAN_RATINGS_CTE, clean_movies_at, clean_ratings_at
from reelrank.plans.evaluation import BASELINE_CTE, stored_recommendations
from reelrank.plans.modelling import BATCH_SCHEMA, batch_recommend_job
from reelrank.plans.splitting import prepared_splits
from reelrank.sources import sinks, tables

REQUESTS_CTE = """req AS (SELECT request_id, any_value(endpoint) AS endpoint, any_value(user_ref) AS user_ref,
                    any_value(limit_param) AS limit_param FROM lookup_requests GROUP BY request_id),
parsed AS (SELECT request_id, endpoint,
                  CASE WHEN regexp_full_match(user_ref, '[0-9]{1,18}') THEN TRY_CAST(user_ref AS BIGINT) END
                    AS user_id,
                  CASE WHEN limit_param IS NULL THEN
                         CASE endpoint WHEN 'recommendations' THEN 10 WHEN 'ratings' THEN 50 END
                       WHEN regexp_full_match(limit_param, '[0-9]+') AND length(ltrim(limit_param, '0')) <= 3
                            AND coalesce(TRY_CAST(nullif(ltrim(limit_param, '0'), '') AS INTEGER), 0)
                                BETWEEN 1 AND 100
                       THEN TRY_CAST(ltrim(limit_param, '0') AS INTEGER) END AS limit_value
           FROM req),
validated AS (SELECT request_id, endpoint, user_id, limit_value,
                     CASE WHEN endpoint IS NULL OR endpoint NOT IN ('recommendations', 'ratings') THEN 'bad_endpoint'
                          WHEN user_id IS NULL THEN 'bad_user'
                          WHEN limit_value IS NULL THEN 'bad_limit' END AS reason
              FROM parsed)"""


def validated_requests(spark: SparkSession, root: str) -> DataFrame:
    return R.request_validation(tables.read_requests(spark, root))


def history_users(validated: DataFrame) -> DataFrame:
    """Users named by a valid history request."""
    return R.valid_requests(validated, "ratings").select("user_id").distinct()


REQUEST_VALIDATION_SQL = f"""WITH {REQUESTS_CTE}
SELECT request_id, endpoint, user_id, limit_value, reason IS NULL AS valid, reason FROM validated"""


def request_validation_job(spark: SparkSession, root: str, out_dir: str, overwrite: bool = False) -> DataFrame:
    """Validate each distinct request; write the validated table and the quarantine.

    Existing output under ``out_dir`` is replaced only when ``overwrite``.
    Returns the validated table read back.
    """
    validated = validated_requests(spark, root)
    path = sinks.write_parquet(validated, os.path.join(out_dir, "validated"), overwrite=overwrite)
    written = spark.read.parquet(path)
    sinks.write_parquet(R.quarantine(written), os.path.join(out_dir, "quarantine"), overwrite=overwrite)
    return written.select(*R.VALIDATION_COLUMNS)


def request_validation(spark: SparkSession, root: str) -> DataFrame:
    """Each logged request once, parsed and checked; invalid ones quarantined with a reason."""
    return request_validation_job(spark, root, sinks.new_run_dir(spark, "request_validation"), overwrite=True)


STORED_CTE = f"""{BASELINE_CTE}, {CLEAN_MOVIES_CTE},
stored AS (SELECT r.user_id, r.item_id, r.score, r.rank, m.title
           FROM recs r LEFT JOIN clean_movies m ON m.item_id = r.item_id),
top100 AS (SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS INTEGER)
                    AS rank, item_id, title, score, 'als_model' AS source FROM stored),
lists AS (SELECT CAST(user_id AS BIGINT) AS user_id,
                 list(struct_pack(rank := rank, item_id := item_id, title := title, score := score,
                                  source := source) ORDER BY rank) AS recs
          FROM top100 WHERE rank <= 100 GROUP BY user_id),
n_stored AS (SELECT count(*) AS n FROM stored)"""

RECOMMENDATION_REQUESTS_SQL = f"""WITH {REQUESTS_CTE}, {STORED_CTE},
served AS (SELECT v.request_id, v.user_id,
                  CASE WHEN s.n = 0 THEN [] ELSE list_slice(coalesce(l.recs, []), 1, v.limit_value) END AS recs,
                  s.n AS n_stored
           FROM validated v LEFT JOIN lists l ON l.user_id = v.user_id CROSS JOIN n_stored s
           WHERE v.reason IS NULL AND v.endpoint = 'recommendations')
SELECT request_id, user_id,
       CASE WHEN n_stored = 0 THEN 'unavailable' WHEN len(recs) > 0 THEN 'ok' ELSE 'no_recommendations' END
         AS status,
       CAST(len(recs) AS INTEGER) AS n_returned, recs AS recommendations
FROM served"""


def recommendation_requests_job(
    spark: SparkSession, root: str, out_dir: str, export: str | None = None, overwrite: bool = False
) -> DataFrame:
    """Answer valid recommendation requests; writes quarantine and responses under ``out_dir``.

    ``export`` is the Parquet folder of exported model recommendations to
    answer from; without it, the baseline lists are used.
    """
    validated = request_validation_job(spark, root, out_dir, overwrite=overwrite)
    if export is None:
        stored = stored_recommendations(spark, root)
    else:
        score = F.col("predicted_rating").cast("double").alias("score")
        stored = spark.read.parquet(export).select("user_id", "item_id", "title", score, "rank")
    answers = R.recommendation_requests(validated, stored)
    path = sinks.write_parquet(answers, os.path.join(out_dir, "recommendation_responses"), overwrite=overwrite)
    return spark.read.parquet(path)


def recommendation_requests(spark: SparkSession, root: str) -> DataFrame:
    """Every logged recommendation request answered from the stored lists."""
    return recommendation_requests_job(spark, root, sinks.new_run_dir(spark, "recommendation_requests"), overwrite=True)


def model_recommendation_requests(spark: SparkSession, root: str) -> DataFrame:
    """Train and export the model's lists, then answer every logged recommendation request from the export."""
    run = sinks.new_run_dir(spark, "model_recommendation_requests")
    batch_recommend_job(spark, root, run)
    return recommendation_requests_job(spark, root, os.path.join(run, "answers"), export=os.path.join(run, "parquet"))


def exported_requests_job(spark: SparkSession, root: str, out_dir: str, export: str, overwrite: bool = False) -> DataFrame:
    """Answer valid recommendation requests from the batch job's CSV export at ``export``.

    Writes the validated requests, the quarantine and ``recommendation_responses`` under ``out_dir``.
    """
    validated = request_validation_job(spark, root, out_dir, overwrite=overwrite)
    answers = R.exported_requests(validated, sinks.read_csv(spark, export, BATCH_SCHEMA))
    return spark.read.parquet(sinks.write_parquet(answers, os.path.join(out_dir, "recommendation_responses"), overwrite=overwrite))


def serve_exported_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Run the batch job, then answer every logged recommendation request from its CSV export."""
    run = sinks.new_run_dir(spark, "serve_exported_recommendations")
    batch_recommend_job(spark, root, run)
    return exported_requests_job(spark, root, os.path.join(run, "answers"), os.path.join(run, "csv"))


def recommendation_outcomes_job(spark: SparkSession, root: str, out_dir: str, overwrite: bool = False) -> DataFrame:
    """What users did with the movies that a model, fitted before their requests, would have listed.

    The model knows ratings up to the end of validation; requests made later are
    answered. Writes ``lists``, the list behind every request, under ``out_dir``.
    """
    splits = prepared_splits(spark, root, out_dir, overwrite=overwrite)
    model = A.fit_als(union_train_validation(splits), A.PRIOR_PARAMS)
    known_until = splits.where("split <> 'test'").agg(F.max("ts").alias("known_until"))
    requests = validated_requests(spark, root).where("valid and endpoint = 'recommendations'")
    requests = requests.crossJoin(F.broadcast(known_until)).where(F.unix_micros("requested_at") > F.col("known_until") * 1_000_000)
    requests = requests.select("request_id", "user_id", "limit_value", "requested_at")
    users = requests.select(F.expr("try_cast(user_id as int)").alias("user_id")).where("user_id is not null")
    best = A.flatten_recommendations(A.recommend_for_users(model, users, V.MAX_LIST_LIMIT))
    lists = R.lists_with_later_ratings(requests, best, splits)
    path = sinks.write_parquet(lists, os.path.join(out_dir, "lists"), overwrite=overwrite)
    return R.recommendation_outcomes(spark.read.parquet(path))


def recommendation_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Whether users later rated and liked the movies listed for their requests."""
    return recommendation_outcomes_job(spark, root, sinks.new_run_dir(spark, "recommendation_outcomes"))


HISTORY_CTE = f"""{CLEAN_RATINGS_CTE}, {CLEAN_MOVIES_CTE},
latest AS (SELECT r.user_id, r.item_id, m.title, r.rating, r.ts,
                  strftime(make_timestamp(r.ts * 1000000), '%Y-%m-%d') AS date,
                  row_number() OVER (PARTITION BY r.user_id ORDER BY r.ts DESC, r.item_id) AS pos
           FROM clean_ratings r LEFT JOIN clean_movies m ON m.item_id = r.item_id)"""

HISTORY_REQUESTS_SQL = f"""WITH {REQUESTS_CTE}, {HISTORY_CTE},
lists AS (SELECT CAST(user_id AS BIGINT) AS user_id,
                 list(struct_pack(item_id := item_id, title := title, rating := rating, ts := ts, date := date)
                      ORDER BY pos) AS h
          FROM latest WHERE pos <= 100 GROUP BY user_id),
served AS (SELECT v.request_id, v.user_id, list_slice(coalesce(l.h, []), 1, v.limit_value) AS h
           FROM validated v LEFT JOIN lists l ON l.user_id = v.user_id
           WHERE v.reason IS NULL AND v.endpoint = 'ratings')
SELECT request_id, user_id, CAST(len(h) AS INTEGER) AS n_returned, h AS ratings FROM served"""


def history_requests_job(spark: SparkSession, root: str, out_dir: str, overwrite: bool = False) -> DataFrame:
    """Answer valid history requests; writes quarantine and responses under ``out_dir``."""
    validated = request_validation_job(spark, root, out_dir, overwrite=overwrite)
    ratings = clean_ratings_at(spark, root, users=history_users(validated), by_user=True)
    answers = R.history_requests(validated, ratings, clean_movies_at(spark, root))
    path = sinks.write_parquet(answers, os.path.join(out_dir, "history_responses"), overwrite=overwrite)
    return spark.read.parquet(path)


def history_requests(spark: SparkSession, root: str) -> DataFrame:
    """Every logged history request answered with the user's latest ratings."""
    return history_requests_job(spark, root, sinks.new_run_dir(spark, "history_requests"), overwrite=True)


PROFILE_REQUESTS_SQL = f"""WITH {REQUESTS_CTE}, {HISTORY_CTE},
users AS (SELECT DISTINCT user_id FROM validated WHERE reason IS NULL AND endpoint = 'ratings'),
prof AS (SELECT CAST(user_id AS BIGINT) AS user_id, count(*) AS n_ratings, avg(rating) AS mean_rating,
                max(rating) AS best_rating, min(rating) AS worst_rating
         FROM latest WHERE pos <= 100 GROUP BY user_id)
SELECT u.user_id, coalesce(p.n_ratings, 0) AS n_ratings, p.mean_rating, p.best_rating, p.worst_rating
FROM users u LEFT JOIN prof p ON p.user_id = u.user_id"""


def profile_requests(spark: SparkSession, root: str) -> DataFrame:
    """Profile panel over the latest 100 ratings of every user named by a valid history request."""
    validated = validated_requests(spark, root)
    return R.profile_requests(validated, clean_ratings_at(spark, root, users=history_users(validated), by_user=True), last_n=100)


TOP_RECOMMENDATIONS_SQL = f"""WITH {STORED_CTE}
SELECT user_id, rank, item_id, title, score, source FROM top100 WHERE rank <= 10"""


def top_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Each user's ten best stored recommendations with rank and source."""
    return V.top_recommendations(stored_recommendations(spark, root), limit=10)


RECOMMENDATION_LISTS_SQL = f"""WITH {REQUESTS_CTE}, {STORED_CTE},
users AS (SELECT DISTINCT user_id FROM validated WHERE reason IS NULL AND endpoint = 'recommendations'),
lists10 AS (SELECT user_id, list_slice(recs, 1, 10) AS recs FROM lists),
j AS (SELECT u.user_id, CASE WHEN s.n = 0 THEN [] ELSE coalesce(l.recs, []) END AS recs, s.n AS n_stored
      FROM users u LEFT JOIN lists10 l ON l.user_id = u.user_id CROSS JOIN n_stored s)
SELECT user_id,
       CASE WHEN n_stored = 0 THEN 'unavailable' WHEN len(recs) > 0 THEN 'ok' ELSE 'no_recommendations' END
         AS status,
       recs AS recommendations,
       CASE WHEN n_stored = 0 THEN 'No recommendations are stored at the moment.'
            WHEN len(recs) = 0 THEN 'No recommendations for this user yet.' END AS note
FROM j"""


def recommendation_lists(spark: SparkSession, root: str) -> DataFrame:
    """One record per user of a valid recommendation request, with the top-10 list and a status."""
    users = R.valid_requests(validated_requests(spark, root), "recommendations").select("user_id").distinct()
    return V.recommendation_lists(users, stored_recommendations(spark, root), limit=10)


USER_HISTORY_SQL = f"""WITH {HISTORY_CTE}
SELECT user_id, CAST(pos AS INTEGER) AS pos, item_id, title, rating, ts, date FROM latest WHERE pos <= 50"""


def user_history(spark: SparkSession, root: str) -> DataFrame:
    """Every user's 50 latest ratings with title, time and UTC date."""
    return V.user_history(clean_ratings_at(spark, root, by_user=True), clean_movies_at(spark, root), limit=50)


USER_PROFILE_SQL = f"""WITH {HISTORY_CTE}
SELECT user_id, count(*) AS n_ratings, avg(rating) AS mean_rating, max(rating) AS best_rating,
       min(rating) AS worst_rating
FROM latest WHERE pos <= 100 GROUP BY user_id"""


def user_profile(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, best and worst rating over each user's latest 100 ratings."""
    return V.user_profile(clean_ratings_at(spark, root, by_user=True), last_n=100)


HISTORY_LABELS_SQL = f"""WITH {HISTORY_CTE}
SELECT user_id, CAST(pos AS INTEGER) AS pos, substring(title, 1, 40) AS film,
       repeat('★', CAST(floor(rating) AS INTEGER)) || repeat('☆', 5 - CAST(floor(rating) AS INTEGER)) AS stars,
       printf('%.1f', rating) || '/5' AS score
FROM latest WHERE pos <= 15"""


def history_labels(spark: SparkSession, root: str) -> DataFrame:
    """Display labels for each user's 15 latest ratings."""
    history = V.user_history(clean_ratings_at(spark, root, by_user=True), clean_movies_at(spark, root), limit=15)
    return V.history_labels(history)
