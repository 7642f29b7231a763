"""Matrix factorisation with MLlib ALS: fitting, scoring, top-K and tuning.

All fits use explicit ratings, non-negative factors, a fixed seed and
``coldStartStrategy="drop"``, so users or items unseen in training are left
out of scores rather than given NaN. Scoring and top-K use MLlib's blocked
kernels; nothing here forms a users x items product as a DataFrame.
"""

from __future__ import annotations

import logging
import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import product

from pyspark import StorageLevel
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.operators.evaluate import rmse
from reelrank.sources.sinks import free_shuffles, new_run_dir, shared_dir

log = logging.getLogger(__name__)

SEED = 42
BLOCKS = 16  # user blocks and item blocks of a fit
FITTED_AT_ONCE = 4_000_000  # ratings in the fits that run side by side


@dataclass(frozen=True)
class AlsParams:
    """One ALS setting."""

    rank: int = 10
    reg_param: float = 0.1
    max_iter: int = 10

    def as_row(self) -> dict:
        return {"rank": self.rank, "reg_param": float(self.reg_param), "max_iter": self.max_iter}


# Parameter sets used by the jobs.
BATCH_PARAMS = AlsParams(rank=10, reg_param=0.01, max_iter=10)
PRIOR_PARAMS = AlsParams(rank=40, reg_param=0.1, max_iter=10)
HIGH_RANK_PARAMS = AlsParams(rank=100, reg_param=0.1, max_iter=15)
GRID = {"rank": [20, 40], "reg_param": [0.05, 0.1], "max_iter": [10, 15]}


def param_grid(grid: dict = GRID) -> list[AlsParams]:
    """Every combination, in rank, then reg_param, then max_iter order."""
    return [AlsParams(r, g, i) for r, g, i in product(grid["rank"], grid["reg_param"], grid["max_iter"])]


def als_estimator(
    params: AlsParams,
    seed: int = SEED,
    checkpoint_interval: int = 1,
    num_blocks: int = BLOCKS,
) -> ALS:
    """The ALS estimator for ``params`` over ``user_id, item_id, rating``.

    ``checkpoint_interval`` cuts the factor lineage every that many
    iterations when the session has a checkpoint folder, so long fits survive
    lost executors without recomputing from the start. Each iteration sends
    every factor to many blocks, and these shuffle files stay on disk until the
    next cut: at 1 only those of the last iteration do. ``num_blocks`` is the
    number of user blocks and of item blocks. It does not follow the cluster or
    the input's partitions, so the same ratings give the same factors; raise it
    for large inputs, keeping its square small (each map task holds a buffer
    for every pair of blocks).
    """
    est = ALS(
        userCol="user_id",
        itemCol="item_id",
        ratingCol="rating",
        rank=params.rank,
        regParam=params.reg_param,
        maxIter=params.max_iter,
        seed=seed,
        nonnegative=True,
        implicitPrefs=False,
        coldStartStrategy="drop",
        checkpointInterval=checkpoint_interval,
    )
    return est.setNumUserBlocks(num_blocks).setNumItemBlocks(num_blocks)


def fit_als(train: DataFrame, params: AlsParams = AlsParams(), seed: int = SEED, **kwargs) -> ALSModel:
    """Fit ALS on rating rows (eager).

    The factors are stored in a fresh run folder and read from there. A fitted model
    holds on to the shuffled ratings and factors of its fit, several times the input,
    for as long as it is used; the stored one lets them go.
    """
    spark = train.sparkSession
    path = new_run_dir(spark, "als_factors")
    als_estimator(params, seed, **kwargs).fit(train.select("user_id", "item_id", "rating")).save(path)
    free_shuffles(spark)
    return ALSModel.load(path)


def factor_table(model: ALSModel) -> DataFrame:
    """Factors as rows: ``side ('user' | 'item'), id, features``."""
    users = model.userFactors.select(F.lit("user").alias("side"), F.col("id").cast("int").alias("id"), "features")
    items = model.itemFactors.select(F.lit("item").alias("side"), F.col("id").cast("int").alias("id"), "features")
    return users.unionByName(items)


def predict_ratings(model: ALSModel, pairs: DataFrame) -> DataFrame:
    """Score pairs; pairs whose user or item has no factors give no row."""
    return model.transform(pairs)


def scoring_counts(model: ALSModel, pairs: DataFrame) -> DataFrame:
    """One row: pairs offered, pairs scored and pairs dropped as cold."""
    users = model.userFactors.select(F.col("id").alias("user_id"), F.lit(True).alias("_u"))
    items = model.itemFactors.select(F.col("id").alias("item_id"), F.lit(True).alias("_i"))
    flagged = pairs.select("user_id", "item_id").join(users, "user_id", "left").join(items, "item_id", "left")
    agg = flagged.agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.count_if(F.col("_u").isNotNull() & F.col("_i").isNotNull()).alias("n_scored"),
    )
    return agg.withColumn("n_dropped", F.col("n_pairs") - F.col("n_scored"))


def recommend_for_users(model: ALSModel, users: DataFrame | None = None, k: int = 10) -> DataFrame:
    """Top ``k`` items per user as ``user_id, recommendations[(item_id, rating)]``.

    Already rated items are kept. Users without factors give no row.
    """
    if users is None:
        return model.recommendForAllUsers(k)
    return model.recommendForUserSubset(users.select("user_id").distinct(), k)


def flatten_recommendations(nested: DataFrame, score: str = "rating", score_type: str | None = None) -> DataFrame:
    """One row per user and list element: ``user_id, item_id, score, rank`` (1-based)."""
    exploded = nested.select("user_id", F.posexplode("recommendations").alias("_pos", "_rec"))
    value = F.col(f"_rec.{score}")
    if score_type:
        value = value.cast(score_type)
    return exploded.select(
        "user_id",
        F.col("_rec.item_id").alias("item_id"),
        value.alias("score"),
        (F.col("_pos") + 1).cast("int").alias("rank"),
    )


def nest_recommendations(flat: DataFrame, score: str = "score") -> DataFrame:
    """Inverse of :func:`flatten_recommendations`: rank-ordered ``(item_id, score)`` arrays.

    Lists are bounded by K, so the per-user collect is bounded.
    """
    entry = F.struct("rank", "item_id", F.col(score).alias("score"))
    collected = flat.groupBy("user_id").agg(F.array_sort(F.collect_list(entry)).alias("_l"))
    return collected.select(
        "user_id",
        F.transform("_l", lambda e: F.struct(e["item_id"].alias("item_id"), e["score"].alias("score"))).alias(
            "recommendations"
        ),
    )


def recommend_unseen(model: ALSModel, seen: DataFrame, k: int = 10, users: DataFrame | None = None) -> DataFrame:
    """Top ``k`` items per user among trained items the user has not rated.

    A plain top-K followed by removing rated items leaves short lists. Here
    each user is asked for ``k + 2**b`` items, where ``2**b`` is the user's
    history size rounded up to a power of two, so after removing at most that
    many seen items ``k`` remain (or every unseen trained item, when fewer
    exist). Users are grouped by ``b``: one MLlib top-K per group (about
    log2 of the largest history), and a heavy user enlarges only its own
    group's lists. Result: ``user_id, item_id, score, rank``.
    """
    seen_pairs = seen.select("user_id", "item_id").distinct()
    history = seen_pairs.groupBy("user_id").agg(F.count(F.lit(1)).alias("h"))
    trained_users = model.userFactors.select(F.col("id").alias("user_id"))
    if users is not None:
        trained_users = trained_users.join(users.select("user_id").distinct(), "user_id", "left_semi")
    sized = trained_users.join(history, "user_id", "left").select(
        "user_id", F.ceil(F.log2(F.coalesce(F.col("h"), F.lit(0)) + 1)).cast("int").alias("b")
    )
    # Cut the lineage once: every group below reads this small per-user table.
    shared_dir(sized.sparkSession)
    sized = sized.checkpoint(eager=True)
    groups = sorted(r["b"] for r in sized.select("b").distinct().collect())
    if not groups:
        return sized.sparkSession.createDataFrame([], "user_id int, item_id int, score float, rank int")
    parts = []
    for b in groups:
        group_users = sized.where(F.col("b") == b).select("user_id")
        parts.append(flatten_recommendations(model.recommendForUserSubset(group_users, k + (1 << b))))
    candidates = parts[0]
    for p in parts[1:]:
        candidates = candidates.unionByName(p)
    unseen = candidates.join(seen_pairs, ["user_id", "item_id"], "left_anti")
    order = Window.partitionBy("user_id").orderBy(F.col("score").desc(), F.col("item_id").asc())
    ranked = unseen.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k)
    return ranked.select("user_id", "item_id", F.col("score").cast("float").alias("score"), "rank")


def validation_rmse(model: ALSModel, validation: DataFrame) -> tuple[float | None, int]:
    """RMSE and scored row count of ``model`` on ``validation`` (eager)."""
    row = rmse(predict_ratings(model, validation)).first()
    return row["rmse"], row["n_scored"]


def grid_search(
    train: DataFrame,
    validation: DataFrame,
    grid: list[AlsParams] | None = None,
    seed: int = SEED,
    parallelism: int = 1,
    known: dict[AlsParams, tuple[float | None, int]] | None = None,
) -> tuple[list[dict], dict]:
    """Fit every setting on ``train`` and score it on ``validation`` (eager).

    Returns the result rows (``rank, reg_param, max_iter, rmse_validation,
    n_scored, is_best``) in grid order and the best row: lowest RMSE, the
    first in grid order on a tie. ``parallelism`` fits up to that many settings
    at once, as MLlib's tuning estimators do. Each fit keeps shuffle files of several
    times its ratings, so large tables are fitted fewer at a time; one such fit
    has work for every core by itself. ``known`` holds the validation
    RMSE and scored rows of settings fitted before, which are not fitted again. Raises when no validation row
    can be scored.
    """
    settings = grid or param_grid()
    train = train.select("user_id", "item_id", "rating").persist(StorageLevel.MEMORY_AND_DISK)
    validation = validation.select("user_id", "item_id", "rating").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        def run(params: AlsParams) -> dict:
            if known and params in known:
                err, n = known[params]
            else:
                err, n = validation_rmse(fit_als(train, params, seed), validation)
            return {**params.as_row(), "rmse_validation": err, "n_scored": n}

        if parallelism > 1:
            parallelism = max(1, min(parallelism, FITTED_AT_ONCE // max(1, train.count())))
        if parallelism > 1:
            with ThreadPoolExecutor(max_workers=parallelism) as pool:
                rows = list(pool.map(run, settings))
        else:
            rows = [run(p) for p in settings]
    finally:
        train.unpersist()
        validation.unpersist()
    scored = [r for r in rows if r["rmse_validation"] is not None and not math.isnan(r["rmse_validation"])]
    if not scored:
        raise ValueError("grid search: no validation row has both its user and item in training")
    best = min(scored, key=lambda r: r["rmse_validation"])
    for r in rows:
        r["is_best"] = r is best
    return rows, best


GRID_SCHEMA = "rank int, reg_param double, max_iter int, rmse_validation double, n_scored bigint, is_best boolean"
GRID_SCHEMA_COLUMNS = ["rank", "reg_param", "max_iter", "rmse_validation", "n_scored", "is_best"]
