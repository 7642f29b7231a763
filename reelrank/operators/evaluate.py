"""Evaluation of predictions and top-K lists.

Every function takes prediction or recommendation tables, not a model, so the
same code scores ALS, the item-mean baseline or any other recommender.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.text import utc_month, with_fixed_decimals
from reelrank.operators.split import TRAIN_VALIDATION, split_key


def _safe_ratio(num, den):
    return F.coalesce(F.try_divide(num.cast("double"), den), F.lit(0.0))


def rmse(predictions: DataFrame, rating: str = "rating", prediction: str = "prediction") -> DataFrame:
    """One row: ``n_scored`` and the root mean squared error (null with no rows)."""
    err = F.col(prediction).cast("double") - F.col(rating).cast("double")
    return predictions.agg(
        F.count(F.lit(1)).alias("n_scored"), F.sqrt(F.avg(err * err)).alias("rmse")
    )


def accuracy_by_month(test: DataFrame, predictions: DataFrame) -> DataFrame:
    """Reach and RMSE of a model per UTC month of the ``test`` rows.

    ``predictions`` holds the test rows that could be scored, with their ``ts``.
    Columns: ``month, n_test, n_scored, dropped_share, rmse`` (null when no row
    of the month was scored). Months without test rows give no row.
    """
    month = utc_month(F.col("ts")).alias("month")
    offered = test.groupBy(month).agg(F.count("*").alias("n_test"))
    err = F.col("prediction").cast("double") - F.col("rating")
    scored = predictions.groupBy(month).agg(F.count("*").alias("n"), F.sqrt(F.avg(err * err)).alias("rmse"))
    n_scored = F.coalesce("n", F.lit(0).cast("bigint"))
    dropped = (F.col("n_test") - n_scored) / F.col("n_test")
    return offered.join(scored, "month", "left").select("month", "n_test", n_scored.alias("n_scored"), dropped.alias("dropped_share"), "rmse")


def rmse_gate(rmse_row: DataFrame, threshold: float = 1.2) -> DataFrame:
    """RMSE with its 4-decimal text and a ``passed`` flag (strictly below ``threshold``).

    A null RMSE fails. The gate reports; it does not raise.
    """
    return with_fixed_decimals(rmse_row, "rmse", "rmse_text", 4).select(
        "rmse",
        "rmse_text",
        F.lit(float(threshold)).alias("threshold"),
        F.coalesce(F.col("rmse") < F.lit(float(threshold)), F.lit(False)).alias("passed"),
    )


def attach_titles(df: DataFrame, movies: DataFrame) -> DataFrame:
    """Left join of catalogue titles on ``item_id``; unknown items keep a null title."""
    return df.join(movies.select("item_id", "title"), "item_id", "left")


def prediction_errors(predictions: DataFrame, movies: DataFrame) -> DataFrame:
    """Actual, predicted and absolute error per scored row, with title."""
    titled = attach_titles(predictions, movies)
    return titled.select(
        "user_id",
        "item_id",
        "title",
        "rating",
        "prediction",
        F.abs(F.col("rating") - F.col("prediction")).alias("abs_error"),
    )


def sample_predictions(errors: DataFrame, n: int = 20, seed: int = 42) -> DataFrame:
    """A repeatable sample of ``n`` rows, ordered by the seeded digest of user and item.

    A distributed top-``n`` on the digest; independent of partitioning.
    """
    order = [split_key(seed).asc(), F.col("user_id").asc(), F.col("item_id").asc()]
    top = errors.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("pos"), *errors.columns)


def compare_for_users(errors: DataFrame, n_users: int = 5, n_rows: int = 50) -> DataFrame:
    """Actual against predicted for the ``n_users`` smallest user ids, best predictions first.

    The users are found with a distributed top-``n_users`` and semi-joined as
    a broadcast of at most ``n_users`` rows; nothing is collected.
    """
    users = errors.select("user_id").distinct().orderBy("user_id").limit(n_users)
    chosen = errors.join(F.broadcast(users), "user_id", "left_semi")
    order = [F.col("user_id").asc(), F.col("prediction").desc(), F.col("item_id").asc()]
    top = chosen.orderBy(*order).limit(n_rows)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("pos"),
        "user_id",
        "item_id",
        "title",
        "rating",
        "prediction",
    )


def _user_split_flags(splits: DataFrame) -> DataFrame:
    """Per user: has a train/validation row, has a test row (one grouped pass)."""
    return splits.groupBy("user_id").agg(
        F.bool_or(F.col("split").isin(*TRAIN_VALIDATION)).alias("in_train_val"),
        F.bool_or(F.col("split") == "test").alias("in_test"),
    )


def evaluation_users(splits: DataFrame) -> DataFrame:
    """Users with a train or validation row and a test row."""
    flags = _user_split_flags(splits)
    return flags.where(F.col("in_train_val") & F.col("in_test")).select("user_id")


def evaluation_user_coverage(splits: DataFrame) -> DataFrame:
    """Users in train + validation, in test, in both, and the share of test users in both."""
    flags = _user_split_flags(splits)
    agg = flags.agg(
        F.count_if(F.col("in_train_val")).alias("n_users_train_val"),
        F.count_if(F.col("in_test")).alias("n_users_test"),
        F.count_if(F.col("in_train_val") & F.col("in_test")).alias("n_eval_users"),
    )
    return agg.select(
        "n_users_train_val",
        "n_users_test",
        "n_eval_users",
        _safe_ratio(F.col("n_eval_users"), F.col("n_users_test")).alias("user_coverage"),
    )


def relevant_items(splits: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Distinct test pairs rated at or above ``threshold``."""
    test = splits.where((F.col("split") == "test") & (F.col("rating") >= threshold))
    return test.select("user_id", "item_id").distinct()


def hit_counts(recs: DataFrame, relevant: DataFrame) -> DataFrame:
    """Per user with recommendations: ``tp``, ``n_rec`` and ``n_rel``.

    Recommendations and relevant pairs are tagged, unioned and aggregated
    first per pair, then per user. Both aggregates combine map-side, so a
    user with a huge test history does not overload one task.
    """
    tagged = recs.select("user_id", "item_id", F.lit(1).alias("rec_rows"), F.lit(False).alias("rel")).unionByName(
        relevant.select("user_id", "item_id", F.lit(0).alias("rec_rows"), F.lit(True).alias("rel"))
    )
    per_pair = tagged.groupBy("user_id", "item_id").agg(
        F.sum("rec_rows").alias("rec_rows"), F.bool_or("rel").alias("rel")
    )
    per_user = per_pair.groupBy("user_id").agg(
        F.sum(F.when(F.col("rel"), F.col("rec_rows")).otherwise(0)).cast("bigint").alias("tp"),
        F.sum("rec_rows").cast("bigint").alias("n_rec"),
        F.count_if(F.col("rel")).alias("n_rel"),
    )
    return per_user.where(F.col("n_rec") > 0)


def user_precision_recall(counts: DataFrame) -> DataFrame:
    """Precision ``tp / n_rec`` and recall ``tp / n_rel`` (0.0 when nothing is relevant)."""
    return counts.select(
        "user_id",
        (F.col("tp") / F.col("n_rec")).alias("precision"),
        F.when(F.col("n_rel") == 0, F.lit(0.0)).otherwise(F.col("tp") / F.col("n_rel")).alias("recall"),
    )


def precision_recall_at_k(per_user: DataFrame) -> DataFrame:
    """Unweighted means of per-user precision and recall, and the number of users."""
    return per_user.agg(
        F.avg("precision").alias("precision_at_k"),
        F.avg("recall").alias("recall_at_k"),
        F.count(F.lit(1)).alias("n_users"),
    )


def catalog_coverage_at_k(recs: DataFrame, train_val: DataFrame) -> DataFrame:
    """Distinct recommended items over distinct train + validation items."""
    rec = recs.agg(F.count_distinct("item_id").alias("n_items_recommended"))
    cat = train_val.agg(F.count_distinct("item_id").alias("n_items_catalog"))
    return rec.crossJoin(cat).select(
        "n_items_recommended",
        "n_items_catalog",
        _safe_ratio(F.col("n_items_recommended"), F.col("n_items_catalog")).alias("coverage_at_k"),
    )


def ranking_metrics(recs: DataFrame, splits: DataFrame, threshold: float) -> DataFrame:
    """One row: mean precision and recall at K and catalogue coverage of ``recs``."""
    per_user = user_precision_recall(hit_counts(recs, relevant_items(splits, threshold)))
    pr = precision_recall_at_k(per_user).select("precision_at_k", "recall_at_k")
    tv = splits.where(F.col("split").isin(*TRAIN_VALIDATION))
    cov = catalog_coverage_at_k(recs, tv).select("coverage_at_k")
    return pr.crossJoin(cov)


def metrics_summary(
    predictions: DataFrame,
    recs: DataFrame,
    splits: DataFrame,
    method: str,
    k: int,
    threshold: float = 4.0,
) -> DataFrame:
    """One row of results for a recommender: RMSE, precision, recall, coverage, users.

    Every part is a one-row aggregate; the row is their cross product.
    """
    err = rmse(predictions).select(F.col("rmse").alias("rmse_test"))
    users = evaluation_user_coverage(splits).select("n_eval_users", "n_users_test", "user_coverage")
    return (
        err.crossJoin(ranking_metrics(recs, splits, threshold))
        .crossJoin(users)
        .select(
            F.lit(method).alias("method"),
            F.lit(int(k)).alias("k"),
            F.lit(float(threshold)).alias("relevance_threshold"),
            "rmse_test",
            "precision_at_k",
            "recall_at_k",
            "coverage_at_k",
            "n_eval_users",
            "n_users_test",
            "user_coverage",
        )
    )
