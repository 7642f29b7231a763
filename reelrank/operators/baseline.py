"""Item-mean baseline recommender.

A deterministic stand-in for a model: it predicts a rating by the item's mean
training rating and recommends, to each user, the best-scored items of a
fixed slice of the catalogue. It gives every downstream evaluation step an
exactly reproducible input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.operators.split import TRAIN_VALIDATION
from reelrank.operators.evaluate import evaluation_users


def item_scores(splits: DataFrame) -> DataFrame:
    """Mean rating per item over train and validation rows: ``item_id, item_score``."""
    tv = splits.where(F.col("split").isin(*TRAIN_VALIDATION))
    return tv.groupBy("item_id").agg(F.avg("rating").alias("item_score"))


def item_mean_predictions(splits: DataFrame) -> DataFrame:
    """Predict each scorable test rating by its item's mean training rating.

    Test rows whose user has no train or validation row, or whose item has no
    score, give no row.
    """
    tv_users = splits.where(F.col("split").isin(*TRAIN_VALIDATION)).select("user_id").distinct()
    test = splits.where(F.col("split") == "test").select("user_id", "item_id", "rating")
    scored = test.join(item_scores(splits), "item_id").join(tv_users, "user_id", "left_semi")
    return scored.select("user_id", "item_id", "rating", F.col("item_score").alias("prediction"))


def item_mean_recommendations(splits: DataFrame, k: int = 10, slices: int = 5) -> DataFrame:
    """Top ``k`` items of the user's catalogue slice (``item_id % slices == user_id % slices``).

    Users are the evaluation users. The top ``k`` of each slice is computed
    once (``slices * k`` rows at most, so it is broadcast) and joined to the
    users on the slice number: no per-user ranking and no product of users and
    items.
    """
    scores = item_scores(splits).withColumn("slice", F.col("item_id") % slices)
    order = Window.partitionBy("slice").orderBy(F.col("item_score").desc(), F.col("item_id").asc())
    best = (
        scores.withColumn("rank", F.row_number().over(order).cast("int"))
        .where(F.col("rank") <= k)
        .select("slice", "item_id", F.col("item_score").alias("score"), "rank")
    )
    users = evaluation_users(splits).withColumn("slice", F.col("user_id") % slices)
    return users.join(F.broadcast(best), "slice").select("user_id", "item_id", "score", "rank")
