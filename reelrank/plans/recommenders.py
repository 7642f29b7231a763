"""Recommenders beside matrix factorisation, and the comparison that picks one to ship."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators import als as A
from reelrank.operators import bootstrap as B
from reelrank.operators import content as C
from reelrank.operators import evaluate as E
from reelrank.operators import neighbours as N
from reelrank.operators import split as S
from reelrank.plans.cleaning import CLEAN_MOVIES_CTE, CLEAN_RATINGS_CTE, clean_movies_at, clean_ratings_at
from reelrank.plans.splitting import SPLITS_CTE, prepared_splits
from reelrank.sources import sinks

SIMILAR_MOVIES_SQL = f"""WITH {CLEAN_RATINGS_CTE}, {CLEAN_MOVIES_CTE},
liked AS (SELECT user_id, item_id, count(*) OVER (PARTITION BY item_id) AS fans FROM clean_ratings WHERE rating >= 4.0),
pairs AS (SELECT a.item_id, b.item_id AS similar_item_id, any_value(a.fans) AS fans_a, any_value(b.fans) AS fans_b, count(*) AS n_both
          FROM liked a JOIN liked b ON a.user_id = b.user_id AND a.item_id <> b.item_id
          WHERE a.fans >= 5 AND b.fans >= 5 GROUP BY 1, 2),
ranked AS (SELECT *, n_both / (fans_a + fans_b - n_both) AS similarity,
                  row_number() OVER (PARTITION BY item_id ORDER BY n_both / (fans_a + fans_b - n_both) DESC, similar_item_id) AS rank
           FROM pairs)
SELECT r.item_id, r.similar_item_id, m.title AS similar_title, r.n_both, r.similarity, CAST(r.rank AS INTEGER) AS rank
FROM ranked r LEFT JOIN clean_movies m ON m.item_id = r.similar_item_id WHERE r.rank <= 10"""


def similar_movies(spark: SparkSession, root: str) -> DataFrame:
    """For each movie, the ten others most often liked by the same users."""
    return N.similar_movies(N.likes(clean_ratings_at(spark, root)), clean_movies_at(spark, root))


TRAINED_CTE = f"""{SPLITS_CTE},
train AS (SELECT * FROM splits WHERE split IN ('train', 'validation')),
asking AS (SELECT user_id FROM train INTERSECT SELECT user_id FROM splits WHERE split = 'test')"""

KNN_RECOMMENDATIONS_SQL = f"""WITH {TRAINED_CTE},
liked AS (SELECT user_id, item_id, count(*) OVER (PARTITION BY user_id) AS size FROM train WHERE rating >= 4.0),
shared AS (SELECT a.user_id, b.user_id AS neighbour_id, count(*) / (any_value(a.size) + any_value(b.size) - count(*)) AS similarity
           FROM liked a JOIN liked b ON a.item_id = b.item_id AND a.user_id <> b.user_id
           WHERE a.user_id IN (SELECT user_id FROM asking) GROUP BY 1, 2),
near AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY similarity DESC, neighbour_id) AS place FROM shared),
totals AS (SELECT n.user_id, t.item_id, sum(t.rating) AS total, count(*) AS n_raters
           FROM near n JOIN train t ON t.user_id = n.neighbour_id WHERE n.place <= 20 GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(total, 6) DESC, item_id) AS rank FROM totals)
SELECT user_id, item_id, total / n_raters AS score, n_raters, CAST(rank AS INTEGER) AS rank FROM ranked WHERE rank <= 10"""


def knn_recommendations_job(spark: SparkSession, root: str, out_dir: str, overwrite: bool = False) -> DataFrame:
    """Top 10 movies per evaluation user by the ratings of the 20 users of most similar taste.

    Writes the time splits and the neighbours, with their similarity, under ``out_dir``.
    """
    splits = prepared_splits(spark, root, out_dir, overwrite=overwrite)
    train = S.union_train_validation(splits)
    near = N.nearest_users(N.likes(train), E.evaluation_users(splits), 20, out_dir, overwrite)
    return N.neighbour_recommendations(N.neighbour_ratings(near, train))


def knn_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """The nearest-neighbour recommender in a fresh run folder."""
    return knn_recommendations_job(spark, root, sinks.new_run_dir(spark, "knn_recommendations"))


CONTENT_RECOMMENDATIONS_SQL = f"""WITH {TRAINED_CTE}, {CLEAN_MOVIES_CTE},
g AS (SELECT DISTINCT item_id, unnest(string_split(genres, '|')) AS genre FROM clean_movies WHERE genres IS NOT NULL),
means AS (SELECT t.user_id, g.genre, avg(t.rating) AS mean FROM train t JOIN g ON g.item_id = t.item_id
          WHERE t.user_id IN (SELECT user_id FROM asking) GROUP BY 1, 2),
counts AS (SELECT item_id, count(*) AS n FROM train GROUP BY item_id),
scores AS (SELECT m.user_id, g.item_id, any_value(c.n) AS n, round(avg(m.mean), 6) AS score
           FROM means m JOIN g ON g.genre = m.genre JOIN counts c ON c.item_id = g.item_id GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, n DESC, item_id) AS rank FROM scores)
SELECT user_id, item_id, score, CAST(rank AS INTEGER) AS rank FROM ranked WHERE rank <= 10"""


def content_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Top 10 movies per evaluation user by how the user rated the movies' genres."""
    splits = prepared_splits(spark, root, sinks.new_run_dir(spark, "content_recommendations"))
    train, sets = S.union_train_validation(splits), C.genre_sets(clean_movies_at(spark, root))
    return C.content_recommendations(train, C.genre_tastes(train, sets, E.evaluation_users(splits)), sets)


def compare_recommenders_job(
    spark: SparkSession, root: str, out_dir: str, k: int = 10, threshold: float = 4.0, overwrite: bool = False
) -> DataFrame:
    """Score ALS, content-based and nearest-neighbour recommenders on the same time split.

    Each learns from train plus validation, predicts the evaluation users' test
    ratings that it has a score for, and lists its top ``k`` for those users.
    Writes ``predictions`` and ``lists``, partitioned by method, and the
    ``comparison`` under ``out_dir``. ``rmse_common`` covers the test rows that all
    three predicted; an RMSE over no rows is null.
    """
    splits = prepared_splits(spark, root, out_dir, overwrite=overwrite)
    train, users = S.union_train_validation(splits), E.evaluation_users(splits)
    users = spark.read.parquet(sinks.write_parquet(users, os.path.join(out_dir, "users"), overwrite=overwrite))
    test = splits.where("split = 'test'").join(users, "user_id", "left_semi").select("user_id", "item_id", "rating")

    model = A.fit_als(train, A.PRIOR_PARAMS)
    sets = C.genre_sets(clean_movies_at(spark, root))
    tastes = C.genre_tastes(train, sets, users)
    totals = N.neighbour_ratings(N.nearest_users(N.likes(train), users, 20, out_dir, overwrite), train)
    totals = spark.read.parquet(sinks.write_parquet(totals, os.path.join(out_dir, "neighbour_ratings"), overwrite=overwrite))
    by_neighbours = test.join(totals, ["user_id", "item_id"]).select(*test.columns, (F.col("total") / F.col("n_raters")).alias("prediction"))
    methods = {
        "ALS": (A.predict_ratings(model, test), A.flatten_recommendations(A.recommend_for_users(model, users, k))),
        "content": (C.content_predictions(test, tastes, sets), C.content_recommendations(train, tastes, sets, k)),
        "KNN": (by_neighbours, N.neighbour_recommendations(totals, k)),
    }

    def written(name: str, part: int, columns: list) -> DataFrame:
        tables = [both[part].select(F.lit(method).alias("method"), *columns) for method, both in methods.items()]
        path = sinks.write_parquet(tables[0].union(tables[1]).union(tables[2]), os.path.join(out_dir, name), ["method"], overwrite)
        return spark.read.schema(tables[0].schema).parquet(path)

    score = [F.col(x).cast("double").alias(x) for x in ("prediction", "score")]
    predictions = written("predictions", 0, ["user_id", "item_id", "rating", score[0]])
    lists = written("lists", 1, ["user_id", "item_id", score[1], "rank"])
    error = F.pow(F.col("prediction") - F.col("rating"), 2)
    by_row = predictions.groupBy("user_id", "item_id").agg(F.count("*").alias("methods"), F.collect_list(F.struct("method", error.alias("error"))).alias("errors"))
    by_row = by_row.select("methods", F.explode("errors").alias("e")).select("methods", "e.*")
    common = F.when(F.col("methods") == len(methods), F.col("error"))
    errors = by_row.groupBy("method").agg(
        F.count("*").alias("n_scored"), F.sqrt(F.avg("error")).alias("rmse_test"), F.count(common).alias("n_common"), F.sqrt(F.avg(common)).alias("rmse_common")
    )
    counts = splits.agg(F.count_if(F.col("split") == "test").alias("n_test")).crossJoin(users.agg(F.count("*").alias("n_eval_users")))
    parts = []
    for method in methods:
        own = lists.where(F.col("method") == method)
        ranking = E.ranking_metrics(own, splits, threshold).crossJoin(own.agg(F.count_distinct("user_id").alias("n_listed_users")))
        parts.append(ranking.withColumn("method", F.lit(method)))
    table = parts[0].union(parts[1]).union(parts[2]).join(errors, "method", "left").crossJoin(counts)
    zero = [F.coalesce(x, F.lit(0)).cast("long").alias(x) for x in ("n_scored", "n_common")]
    table = table.select(
        "method", F.lit(k).alias("k"), F.lit(threshold).alias("relevance_threshold"), "n_test", zero[0], "rmse_test", zero[1], "rmse_common",
        "precision_at_k", "recall_at_k", "coverage_at_k", "n_eval_users", "n_listed_users",
    )
    return spark.read.parquet(sinks.write_parquet(table, os.path.join(out_dir, "comparison"), overwrite=overwrite))


def compare_recommenders(spark: SparkSession, root: str) -> DataFrame:
    """The comparison in a fresh run folder; one row for each method."""
    return compare_recommenders_job(spark, root, sinks.new_run_dir(spark, "compare_recommenders"))


PAIRS = [("ALS", "content"), ("ALS", "KNN"), ("content", "KNN")]


def recommender_lead_job(lists: DataFrame, splits: DataFrame, threshold: float = 4.0) -> DataFrame:
    """How far each recommender leads another in precision and recall, and whether that is more than chance.

    ``lists`` are those of :func:`compare_recommenders_job`. Users with a list from both
    methods are compared; ``low`` and ``high`` hold 95 % of the mean differences when the
    users are drawn anew. ``clear`` is true when zero lies outside.
    """
    relevant = E.relevant_items(splits, threshold)
    scores = {m: E.user_precision_recall(E.hit_counts(lists.where(F.col("method") == m), relevant)) for pair in PAIRS for m in pair}
    values = None
    for a, b in PAIRS:
        both = scores[a].toDF("user_id", "precision_a", "recall_a").join(scores[b].toDF("user_id", "precision_b", "recall_b"), "user_id")
        metrics = [F.struct(F.lit(f"{a}|{b}|{m}").alias("label"), (F.col(f"{m}_a") - F.col(f"{m}_b")).alias("value")) for m in ("precision", "recall")]
        own = both.select("user_id", F.explode(F.array(*metrics)).alias("v")).select("user_id", "v.*")
        values = own if values is None else values.union(own)
    names = [(f"{a}|{b}|{m}", a, b, m) for a, b in PAIRS for m in ("precision", "recall")]
    rows = lists.sparkSession.createDataFrame(names, "label string, method_a string, method_b string, metric string")
    clear = F.coalesce((F.col("low") > 0) | (F.col("high") < 0), F.lit(False))
    return rows.join(B.mean_intervals(values), "label", "left").select(
        "method_a", "method_b", "metric", F.coalesce("n_users", F.lit(0)).cast("long").alias("n_users"),
        F.col("mean").alias("difference"), "low", "high", clear.alias("clear"),
    )


def recommender_lead(spark: SparkSession, root: str) -> DataFrame:
    """The leads between the three compared recommenders, from a comparison in a fresh run folder."""
    out = sinks.new_run_dir(spark, "recommender_lead")
    compare_recommenders_job(spark, root, out)
    return recommender_lead_job(spark.read.parquet(f"{out}/lists"), spark.read.parquet(f"{out}/splits"))
