"""Train / validation / test splits and their reports."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.operators.quantiles import approx_quantiles_expr, exact_quantiles

SPLITS = ("train", "validation", "test")
TRAIN_VALIDATION = ("train", "validation")


def time_cutoffs(ratings: DataFrame, probs: tuple[float, float] = (0.8, 0.9)) -> tuple[int | None, int | None]:
    """Exact times at ranks ``ceil(0.8 n)`` and ``ceil(0.9 n)`` (eager).

    Counts ratings per distinct time first (at most one row per second of
    the time range), keeps that table for the few histogram passes of
    :func:`exact_quantiles`, and releases it afterwards.
    """
    per_ts = ratings.where(F.col("ts").isNotNull()).groupBy("ts").agg(F.count(F.lit(1)).alias("k"))
    per_ts = per_ts.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        t80, t90 = exact_quantiles(per_ts, "ts", list(probs), weight="k")
    finally:
        per_ts.unpersist()
    return t80, t90


def time_cutoffs_approx(ratings: DataFrame, relative_error: float = 0.001) -> DataFrame:
    """One-row ``t80, t90`` with rank error at most ``relative_error * n`` (lazy, one pass)."""
    q = ratings.agg(approx_quantiles_expr(F.col("ts"), [0.8, 0.9], relative_error).alias("q"))
    return q.select(F.col("q")[0].cast("bigint").alias("t80"), F.col("q")[1].cast("bigint").alias("t90"))


def label_by_time(ratings: DataFrame, t80, t90) -> DataFrame:
    """Add ``split``: train when ``ts <= t80``, validation up to ``t90``, test after.

    ``t80`` and ``t90`` are literals or columns (for example from a one-row
    cutoff table joined in). Equal times always share a split; a null time or
    cutoff gets no split.
    """
    ts = F.col("ts")
    split = (
        F.when(ts <= t80, F.lit("train"))
        .when(ts <= t90, F.lit("validation"))
        .when(ts > t90, F.lit("test"))
    )
    return ratings.withColumn("split", split)


def temporal_split(ratings: DataFrame) -> DataFrame:
    """Label every rating by the exact 0.8 / 0.9 time cutoffs (cutoffs computed eagerly)."""
    t80, t90 = time_cutoffs(ratings)
    return label_by_time(ratings, F.lit(t80).cast("bigint"), F.lit(t90).cast("bigint"))


def temporal_split_approx(ratings: DataFrame, relative_error: float = 0.001) -> DataFrame:
    """Temporal split on approximate cutoffs, all in one lazy plan."""
    cut = F.broadcast(time_cutoffs_approx(ratings, relative_error))
    labelled = ratings.crossJoin(cut)
    return label_by_time(labelled, F.col("t80"), F.col("t90")).drop("t80", "t90")


def _all_splits(per_split: DataFrame, zero_cols: dict) -> DataFrame:
    spark = per_split.sparkSession
    names = spark.createDataFrame([(s, i) for i, s in enumerate(SPLITS)], "split string, _order int")
    joined = F.broadcast(names).join(per_split, "split", "left")
    cols = [F.coalesce(F.col(c), F.lit(v)).alias(c) if v is not None else F.col(c) for c, v in zero_cols.items()]
    return joined.orderBy("_order").select("split", *cols)


def split_report(splits: DataFrame) -> DataFrame:
    """Rows, share and time range per split; all three splits always present."""
    per = splits.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("ts").alias("ts_min"), F.max("ts").alias("ts_max")
    )
    total = splits.agg(F.count(F.lit(1)).alias("_total"))
    out = _all_splits(per, {"n_rows": 0, "ts_min": None, "ts_max": None})
    share = F.coalesce(F.try_divide(F.col("n_rows").cast("double"), F.col("_total")), F.lit(0.0))
    return out.crossJoin(F.broadcast(total)).select(
        "split", F.col("n_rows").cast("bigint").alias("n_rows"), share.alias("share"), "ts_min", "ts_max"
    )


def split_cardinality(splits: DataFrame) -> DataFrame:
    """Rows, distinct users and distinct items per split; zeros for an empty split."""
    per = splits.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("item_id").alias("n_items"),
    )
    out = _all_splits(per, {"n_rows": 0, "n_users": 0, "n_items": 0})
    return out.select("split", *[F.col(c).cast("bigint").alias(c) for c in ("n_rows", "n_users", "n_items")])


def split_key(seed: int = 42) -> Column:
    """Hex MD5 of ``user_id:item_id:seed``; the same digest orders seeded samples."""
    return F.md5(
        F.concat_ws(":", F.col("user_id").cast("string"), F.col("item_id").cast("string"), F.lit(str(seed)))
    )


def hash_split(ratings: DataFrame, seed: int = 42, train_bound: str = "cccccccc") -> DataFrame:
    """Repeatable 80/20 split: train when the digest's first 8 hex digits <= ``train_bound``.

    Depends only on user, item and seed, never on partitioning.
    """
    label = F.when(F.substring(split_key(seed), 1, 8) <= F.lit(train_bound), F.lit("train")).otherwise(F.lit("test"))
    return ratings.withColumn("split", label)


def random_split(ratings: DataFrame, weights: tuple[float, float] = (0.8, 0.2), seed: int = 42) -> DataFrame:
    """Seeded random row split labelled ``train`` / ``test`` (depends on data layout)."""
    train, test = ratings.randomSplit(list(weights), seed)
    return train.withColumn("split", F.lit("train")).unionByName(test.withColumn("split", F.lit("test")))


def union_train_validation(splits: DataFrame) -> DataFrame:
    """Bag union of the train and validation rows, keeping their labels."""
    train = splits.where(F.col("split") == "train")
    validation = splits.where(F.col("split") == "validation")
    return train.unionByName(validation)


def cold_rows_report(splits: DataFrame) -> DataFrame:
    """How many test rows a model fitted on train + validation can score.

    One row: ``n_test, n_scorable, n_cold_user, n_cold_item, n_dropped,
    dropped_share``. Known users and items are found with two grouped
    aggregates and flagged by left joins; AQE broadcasts the item side when it
    is small and splits a skewed user partition when it is not.
    """
    tv = splits.where(F.col("split").isin(*TRAIN_VALIDATION))
    users = tv.select("user_id").distinct().withColumn("_u", F.lit(True))
    items = tv.select("item_id").distinct().withColumn("_i", F.lit(True))
    test = splits.where(F.col("split") == "test").select("user_id", "item_id")
    flagged = test.join(users, "user_id", "left").join(items, "item_id", "left")
    agg = flagged.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.count_if(F.col("_u").isNotNull() & F.col("_i").isNotNull()).alias("n_scorable"),
        F.count_if(F.col("_u").isNull()).alias("n_cold_user"),
        F.count_if(F.col("_i").isNull()).alias("n_cold_item"),
    )
    dropped = F.col("n_test") - F.col("n_scorable")
    return agg.select(
        "n_test",
        "n_scorable",
        "n_cold_user",
        "n_cold_item",
        dropped.alias("n_dropped"),
        F.coalesce(F.try_divide(dropped.cast("double"), F.col("n_test")), F.lit(0.0)).alias("dropped_share"),
    )
