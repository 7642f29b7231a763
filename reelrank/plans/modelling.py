"""Model jobs: ALS fits, scoring, top-K lists, tuning runs and their reports.

Fits are eager (MLlib trains when asked); everything downstream of a model
stays a lazy plan until a job writes it. Each job writes its time splits
once into its run folder (partitioned by split) and reads them back, and
long fits checkpoint their factors into the session's shared checkpoint
folder, so a lost executor never sends a job back to the raw log.
"""

from __future__ import annotations

import datetime as _dt
import logging
import os

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators import als as A
from reelrank.operators import evaluate as E
from reelrank.operators import fold_in as N
from reelrank.operators import split as S
from reelrank.plans.cleaning import clean_movies_at, clean_ratings_at
from reelrank.plans.evaluation import export_recommendations_job
from reelrank.plans.splitting import prepared_splits
from reelrank.sources import sinks

log = logging.getLogger(__name__)

# Known best setting on the small reference data, its test RMSE there, and
# the slack allowed before the grid is searched again.
REFERENCE_RMSE = 0.902036
RMSE_TOLERANCE = 0.03
RMSE_GATE = 1.2
DATA_SOURCE = "ratings"


def _train(splits: DataFrame) -> DataFrame:
    return splits.where(F.col("split") == "train")


def _validation(splits: DataFrame) -> DataFrame:
    return splits.where(F.col("split") == "validation")


def _test(splits: DataFrame) -> DataFrame:
    return splits.where(F.col("split") == "test")


def _train_val(splits: DataFrame) -> DataFrame:
    return S.union_train_validation(splits)


# ---------------------------------------------------------------- fits and scores


def fit_als(spark: SparkSession, root: str) -> DataFrame:
    """Factors of ALS (rank 10, regParam 0.1, 10 iterations) fitted on the train split."""
    splits = prepared_splits(spark, root, sinks.new_run_dir(spark, "fit_als"))
    model = A.fit_als(_train(splits), A.AlsParams(10, 0.1, 10))
    return A.factor_table(model)


def fit_als_checkpointed(spark: SparkSession, root: str) -> DataFrame:
    """Rank-100 ALS on train + validation, lineage cut by a checkpoint every 10 iterations."""
    checkpoint_dir = sinks.shared_dir(spark)
    log.info("checkpointing ALS factors under %s", checkpoint_dir)
    splits = prepared_splits(spark, root, sinks.new_run_dir(spark, "fit_als_checkpointed"))
    model = A.fit_als(_train_val(splits), A.HIGH_RANK_PARAMS, checkpoint_interval=10)
    return A.factor_table(model)


def predict_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Test pairs scored by an ALS model fitted on train; cold pairs dropped and counted."""
    splits = prepared_splits(spark, root, sinks.new_run_dir(spark, "predict_ratings"))
    model = A.fit_als(_train(splits), A.AlsParams(10, 0.1, 10))
    test = _test(splits).select("user_id", "item_id", "rating", "ts")
    counts = A.scoring_counts(model, test).first()
    log.info("predict_ratings: %d pairs, %d scored, %d dropped as cold", counts["n_pairs"], counts["n_scored"], counts["n_dropped"])
    return A.predict_ratings(model, test).select("user_id", "item_id", "rating", "ts", "prediction")


def grid_search_job(
    spark: SparkSession,
    splits: DataFrame,
    out_dir: str | None,
    parallelism: int = 4,
    overwrite: bool = False,
    known: dict[A.AlsParams, tuple[float | None, int]] | None = None,
):
    rows, best = A.grid_search(_train(splits), _validation(splits), A.param_grid(), parallelism=parallelism, known=known)
    grid = spark.createDataFrame([tuple(r[c] for c in A.GRID_SCHEMA_COLUMNS) for r in rows], A.GRID_SCHEMA)
    if out_dir:
        ordered = grid.orderBy(F.col("rmse_validation").asc_nulls_last(), "rank", "reg_param", "max_iter")
        sinks.write_csv(ordered.coalesce(1), os.path.join(out_dir, "grid"), overwrite=overwrite)
    return grid, best


def grid_search(spark: SparkSession, root: str) -> DataFrame:
    """Eight ALS settings fitted on train and scored on validation; the lowest RMSE wins."""
    run_dir = sinks.new_run_dir(spark, "grid_search")
    grid, _ = grid_search_job(spark, prepared_splits(spark, root, run_dir), run_dir)
    return grid


def choose_params(
    spark: SparkSession,
    splits: DataFrame,
    out_dir: str | None,
    prior: A.AlsParams = A.PRIOR_PARAMS,
    reference: float | None = REFERENCE_RMSE,
    tolerance: float = RMSE_TOLERANCE,
    use_prior: bool = True,
    gate_on: str = "validation",
    overwrite: bool = False,
) -> dict:
    """Keep the prior setting if it scores within ``reference + tolerance``, else search the grid.

    The prior is fitted once on train and scored on ``gate_on``: validation by
    default, or ``"test"``, which gates on test data and so lets the test split
    steer the choice. Its validation RMSE is found in either case, and the grid
    takes it over instead of fitting the setting again.
    """
    bar = None if reference is None else reference + tolerance
    rmse_prior = rmse_validation = None
    used, known = False, None
    if use_prior:
        model = A.fit_als(_train(splits), prior)
        known = {prior: A.validation_rmse(model, _validation(splits))}
        rmse_validation = known[prior][0]
        rmse_prior = rmse_validation if gate_on == "validation" else A.validation_rmse(model, _test(splits))[0]
        used = bar is None or (rmse_prior is not None and rmse_prior <= bar)
    grid = None
    if used:
        chosen, rmse_chosen = prior, rmse_validation
    else:
        grid, best = grid_search_job(spark, splits, out_dir, overwrite=overwrite, known=known)
        chosen = A.AlsParams(best["rank"], best["reg_param"], best["max_iter"])
        rmse_chosen = best["rmse_validation"]
    return {
        "used_prior": used,
        "grid_ran": not used,
        "params": chosen,
        "rmse_prior": rmse_prior,
        "rmse_chosen": rmse_chosen,
        "bar": bar,
        "grid": grid,
    }


TUNE_FROM_PRIOR_SCHEMA = (
    "used_prior boolean, grid_ran boolean, rank int, reg_param double, max_iter int, "
    "rmse_prior double, rmse_chosen double, bar double"
)


def tune_from_prior(spark: SparkSession, root: str) -> DataFrame:
    """Keep the known prior (40, 0.1, 10) if its validation RMSE is within 0.03 of 0.902036, else search."""
    run_dir = sinks.new_run_dir(spark, "tune_from_prior")
    c = choose_params(spark, prepared_splits(spark, root, run_dir), run_dir)
    p = c["params"]
    row = (c["used_prior"], c["grid_ran"], p.rank, float(p.reg_param), p.max_iter, c["rmse_prior"], c["rmse_chosen"], c["bar"])
    return spark.createDataFrame([row], TUNE_FROM_PRIOR_SCHEMA)


def refit_and_score(splits: DataFrame, params: A.AlsParams, **fit_args) -> tuple[ALSModel, dict]:
    """Fit ``params`` on train + validation and score the test split (eager)."""
    model = A.fit_als(_train_val(splits), params, **fit_args)
    test = _test(splits)
    n_test = test.count()
    err, n_scored = A.validation_rmse(model, test)
    return model, {"n_test": n_test, "n_scored": n_scored, "rmse_test": err}


REFIT_SCHEMA = "rank int, reg_param double, max_iter int, n_test bigint, n_scored bigint, rmse_test double"


def refit_and_test(spark: SparkSession, root: str) -> DataFrame:
    """Refit (40, 0.1, 10) on train + validation and score the test ratings."""
    p = A.PRIOR_PARAMS
    _, s = refit_and_score(prepared_splits(spark, root, sinks.new_run_dir(spark, "refit_and_test")), p)
    return spark.createDataFrame([(p.rank, p.reg_param, p.max_iter, s["n_test"], s["n_scored"], s["rmse_test"])], REFIT_SCHEMA)


PRIOR_SCHEMA = (
    "rank int, reg_param double, max_iter int, n_validation_scored bigint, rmse_validation double, "
    "n_test_scored bigint, rmse_test double, reference_rmse double, max_rmse double, within_tolerance boolean"
)


def evaluate_prior(spark: SparkSession, root: str) -> DataFrame:
    """Validation and test RMSE of the known best setting, from one fit each, and whether it carries over."""
    p, bar = A.PRIOR_PARAMS, round(REFERENCE_RMSE + RMSE_TOLERANCE, 6)
    splits = prepared_splits(spark, root, sinks.new_run_dir(spark, "evaluate_prior"))
    rmse_validation, n_validation = A.validation_rmse(A.fit_als(_train(splits), p), _validation(splits))
    rmse_test, n_test = A.validation_rmse(A.fit_als(_train_val(splits), p), _test(splits))
    within = rmse_test is not None and rmse_test <= bar
    row = (p.rank, p.reg_param, p.max_iter, n_validation, rmse_validation, n_test, rmse_test, REFERENCE_RMSE, bar, within)
    return spark.createDataFrame([row], PRIOR_SCHEMA)


def new_user_recommendations_job(spark: SparkSession, root: str, out_dir: str, k: int = 50, overwrite: bool = False) -> DataFrame:
    """Top ``k`` titled movies for every user who joined after the fit, from the user's first ratings.

    The model is fitted on train plus validation; new users have test ratings only.
    Writes ``item_factors``, ``user_factors`` (of the new users) and ``recommendations``
    under ``out_dir`` and returns the latter.
    """
    splits = prepared_splits(spark, root, out_dir, overwrite=overwrite)
    model = A.fit_als(_train_val(splits), A.PRIOR_PARAMS)
    newcomers = _test(splits).join(_train_val(splits).select("user_id").distinct(), "user_id", "left_anti")

    def written(df: DataFrame, name: str) -> DataFrame:
        return spark.read.parquet(sinks.write_parquet(df, os.path.join(out_dir, name), overwrite=overwrite))

    items = written(model.itemFactors, "item_factors")
    users = written(N.fold_in(items, newcomers, A.PRIOR_PARAMS.reg_param), "user_factors")
    titled = E.attach_titles(N.highest_scores(users, items, k), clean_movies_at(spark, root))
    return written(titled.select("user_id", "item_id", "title", F.col("score").alias("predicted_rating"), "rank"), "recommendations")


def new_user_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Recommendations for new users in a fresh run folder."""
    return new_user_recommendations_job(spark, root, sinks.new_run_dir(spark, "new_user_recommendations"))


def _refit_model(spark: SparkSession, root: str, job: str) -> tuple[ALSModel, DataFrame]:
    splits = prepared_splits(spark, root, sinks.new_run_dir(spark, job))
    model = A.fit_als(_train_val(splits), A.PRIOR_PARAMS)
    return model, splits


def model_aging(spark: SparkSession, root: str) -> DataFrame:
    """How a model that is never refitted loses accuracy and reach, per month of the test ratings."""
    model, splits = _refit_model(spark, root, "model_aging")
    return E.accuracy_by_month(_test(splits), A.predict_ratings(model, _test(splits)))


def recommend_for_users(spark: SparkSession, root: str) -> DataFrame:
    """Top 10 movies for every evaluation user from the refitted model, as nested lists."""
    model, splits = _refit_model(spark, root, "recommend_for_users")
    return A.recommend_for_users(model, E.evaluation_users(splits), k=10)


def recommend_unseen(spark: SparkSession, root: str) -> DataFrame:
    """Top 10 movies per evaluation user that the user has not rated in train + validation."""
    model, splits = _refit_model(spark, root, "recommend_unseen")
    return A.recommend_unseen(model, _train_val(splits), k=10, users=E.evaluation_users(splits))


def versioned_model_dir(base: str, prefix: str = "als") -> str:
    """A new model folder name under ``base``, stamped with the UTC time of the run."""
    return os.path.join(base, f"{prefix}_{sinks.run_id()}")


def save_model(model: ALSModel, path: str, overwrite: bool = False) -> str:
    """Save ``model`` at ``path``; an existing folder is refused unless ``overwrite``."""
    writer = model.write()
    if overwrite:
        writer = writer.overwrite()
    writer.save(path)
    return path


def save_and_load_model(spark: SparkSession, root: str) -> DataFrame:
    """Save the refitted model into a new versioned folder, load it, and score test with both."""
    model, splits = _refit_model(spark, root, "save_and_load_model")
    path = save_model(model, versioned_model_dir(sinks.new_run_dir(spark, "models")), overwrite=False)
    loaded = ALSModel.load(path)
    test = _test(splits).select("user_id", "item_id", "rating")
    saved_pred = A.predict_ratings(model, test).select("user_id", "item_id", F.col("prediction").alias("prediction_saved"))
    loaded_pred = A.predict_ratings(loaded, test).select("user_id", "item_id", F.col("prediction").alias("prediction_loaded"))
    return saved_pred.join(loaded_pred, ["user_id", "item_id"])


# ---------------------------------------------------------------- whole runs

BATCH_SCHEMA = "user_id INT, item_id INT, title STRING, predicted_rating FLOAT, rank INT"


def batch_recommend_job(
    spark: SparkSession,
    root: str,
    out_dir: str,
    k: int = 50,
    fail_on_gate: bool = False,
    single_csv: bool = False,
    overwrite: bool = False,
) -> tuple[DataFrame, dict]:
    """Gate ALS on a seeded 80/20 split, refit on all clean ratings, export top ``k`` for every user.

    Writes under ``out_dir``: ``clean_ratings`` (read back by every later
    step), ``gate`` (RMSE row), ``model``, ``parquet`` and ``csv`` (titled
    recommendations sorted by user and rank); with ``overwrite`` a rerun
    replaces all of them, otherwise existing outputs are an error. A failed gate warns and the job goes on unless
    ``fail_on_gate``. Returns the recommendations read back and the gate row.
    """
    ratings_path = sinks.write_parquet(clean_ratings_at(spark, root), os.path.join(out_dir, "clean_ratings"), overwrite=overwrite)
    ratings = spark.read.parquet(ratings_path)
    split = S.random_split(ratings, (0.8, 0.2), seed=A.SEED)
    gate_model = A.fit_als(split.where(F.col("split") == "train"), A.BATCH_PARAMS)
    gate_df = E.rmse_gate(E.rmse(A.predict_ratings(gate_model, split.where(F.col("split") == "test"))), RMSE_GATE)
    gate_path = sinks.write_json(gate_df.coalesce(1), os.path.join(out_dir, "gate"), overwrite=overwrite)
    gate = spark.read.json(gate_path).first().asDict()
    if not gate["passed"]:
        message = f"RMSE gate failed: {gate['rmse_text']} is not below {RMSE_GATE}"
        if fail_on_gate:
            raise RuntimeError(message)
        log.warning(message)
    model = A.fit_als(ratings, A.BATCH_PARAMS)
    save_model(model, os.path.join(out_dir, "model"), overwrite=overwrite)
    flat = A.flatten_recommendations(A.recommend_for_users(model, None, k))
    titled = E.attach_titles(flat, clean_movies_at(spark, root)).select(
        "user_id", "item_id", "title", F.col("score").alias("predicted_rating"), "rank"
    )
    parquet_path, _ = export_recommendations_job(titled, out_dir, single_file=single_csv, overwrite=overwrite)
    return spark.read.parquet(parquet_path).select("user_id", "item_id", "title", "predicted_rating", "rank"), gate


def batch_recommend(spark: SparkSession, root: str) -> DataFrame:
    """The batch job into a fresh run folder; returns the exported top-50 lists."""
    recs, _ = batch_recommend_job(spark, root, sinks.new_run_dir(spark, "batch_recommend"), overwrite=True)
    return recs


def _ranking_row(recs: DataFrame, splits: DataFrame, threshold: float) -> dict:
    return E.ranking_metrics(recs, splits, threshold).first().asDict()


TUNE_AND_EVALUATE_SCHEMA = (
    "method string, k int, relevance_threshold double, rank int, reg_param double, max_iter int, "
    "rmse_validation double, rmse_test double, precision_at_k double, recall_at_k double, "
    "coverage_at_k double, n_eval_users bigint"
)


def _top_k_table(
    spark: SparkSession, model: ALSModel, splits: DataFrame, k: int, path: str, overwrite: bool = False
) -> DataFrame:
    """Write the top ``k`` of every evaluation user with the run and read it back."""
    users = E.evaluation_users(splits)
    flat = A.flatten_recommendations(A.recommend_for_users(model, users, k))
    sinks.write_parquet(flat, path, overwrite=overwrite)
    return spark.read.parquet(path)


def tune_and_evaluate_job(
    spark: SparkSession, root: str, out_dir: str, k: int = 10, threshold: float = 4.0, overwrite: bool = False
) -> DataFrame:
    """Grid-search on the time splits, refit the winner, and evaluate it at ``k``.

    Writes the grid (ordered by validation RMSE), the final model, the top
    ``k`` lists and the metrics row under ``out_dir``, replacing earlier
    output there only when ``overwrite``.
    """
    splits = prepared_splits(spark, root, out_dir, overwrite=overwrite)
    _, best = grid_search_job(spark, splits, out_dir, overwrite=overwrite)
    params = A.AlsParams(best["rank"], best["reg_param"], best["max_iter"])
    model, scored = refit_and_score(splits, params)
    save_model(model, os.path.join(out_dir, "model"), overwrite=overwrite)
    recs = _top_k_table(spark, model, splits, k, os.path.join(out_dir, f"top_{k}"), overwrite=overwrite)
    metrics = _ranking_row(recs, splits, threshold)
    n_eval = E.evaluation_users(splits).count()
    row = (
        "ALS", k, float(threshold), params.rank, float(params.reg_param), params.max_iter,
        best["rmse_validation"], scored["rmse_test"], metrics["precision_at_k"], metrics["recall_at_k"],
        metrics["coverage_at_k"], n_eval,
    )
    result = spark.createDataFrame([row], TUNE_AND_EVALUATE_SCHEMA)
    sinks.write_csv(result.coalesce(1), os.path.join(out_dir, "metrics"), overwrite=overwrite)
    return result


def tune_and_evaluate(spark: SparkSession, root: str) -> DataFrame:
    """Grid search, refit and test evaluation at 10 in a fresh run folder."""
    return tune_and_evaluate_job(spark, root, sinks.new_run_dir(spark, "tune_and_evaluate"), overwrite=True)


TUNE_FROM_PRIOR_RUN_SCHEMA = (
    "used_prior boolean, grid_search_executed boolean, rank int, reg_param double, max_iter int, "
    "rmse_prior double, rmse_validation_selected double, rmse_test_final double, "
    "small_reference_rmse_test double, rmse_tolerance double, model_output_dir string"
)


def tune_from_prior_run_job(
    spark: SparkSession,
    root: str,
    out_dir: str,
    use_prior: bool = True,
    gate_on: str = "validation",
    k: int = 10,
    threshold: float = 4.0,
    overwrite: bool = False,
) -> tuple[DataFrame, dict]:
    """Large-data tuning run: approximate time cutoffs, prior first, grid if needed, refit, evaluate, save.

    Writes under ``out_dir``: the model in a new time-stamped folder, the
    grid (when it ran), the metrics row and the run summary as JSON.
    Returns the result row and the summary record.
    """
    started = _dt.datetime.now(_dt.timezone.utc).isoformat(timespec="seconds")
    splits = prepared_splits(spark, root, out_dir, approx=True, overwrite=overwrite)
    c = choose_params(spark, splits, out_dir, use_prior=use_prior, gate_on=gate_on, overwrite=overwrite)
    params = c["params"]
    model, scored = refit_and_score(splits, params)
    model_dir = save_model(model, versioned_model_dir(os.path.join(out_dir, "models")), overwrite=False)
    recs = _top_k_table(spark, model, splits, k, os.path.join(out_dir, f"top_{k}"), overwrite=overwrite)
    metrics = _ranking_row(recs, splits, threshold)
    metrics_row = spark.createDataFrame(
        [("ALS", k, float(threshold), scored["rmse_test"], metrics["precision_at_k"], metrics["recall_at_k"], metrics["coverage_at_k"])],
        "method string, k int, relevance_threshold double, rmse_test double, precision_at_k double, "
        "recall_at_k double, coverage_at_k double",
    )
    sinks.write_csv(metrics_row.coalesce(1), os.path.join(out_dir, "metrics"), overwrite=overwrite)
    summary = {
        "timestamp_utc": started,
        "data_source": DATA_SOURCE,
        "random_seed": A.SEED,
        "small_best_params": {"rank": A.PRIOR_PARAMS.rank, "regParam": A.PRIOR_PARAMS.reg_param, "maxIter": A.PRIOR_PARAMS.max_iter},
        "selected_best_params": {"rank": params.rank, "regParam": float(params.reg_param), "maxIter": params.max_iter},
        "rmse_validation_selected": c["rmse_chosen"],
        "rmse_test_final": scored["rmse_test"],
        "small_reference_rmse_test": REFERENCE_RMSE,
        "rmse_tolerance": RMSE_TOLERANCE,
        "grid_search_executed": c["grid_ran"],
        "model_output_dir": model_dir,
    }
    summary_df = spark.createDataFrame([summary_row(summary)], RUN_SUMMARY_SCHEMA)
    sinks.write_json(summary_df.coalesce(1), os.path.join(out_dir, "summary"), overwrite=overwrite)
    row = (
        c["used_prior"], c["grid_ran"], params.rank, float(params.reg_param), params.max_iter, c["rmse_prior"],
        c["rmse_chosen"], scored["rmse_test"], REFERENCE_RMSE, RMSE_TOLERANCE, model_dir,
    )
    return spark.createDataFrame([row], TUNE_FROM_PRIOR_RUN_SCHEMA), summary


def tune_from_prior_run(spark: SparkSession, root: str) -> DataFrame:
    """The prior-first tuning run in a fresh run folder; one result row."""
    result, _ = tune_from_prior_run_job(spark, root, sinks.new_run_dir(spark, "tune_from_prior_run"), overwrite=True)
    return result


RUN_SUMMARY_SCHEMA = (
    "timestamp_utc string, data_source string, random_seed int, "
    "small_best_params struct<rank:int,regParam:double,maxIter:int>, "
    "selected_best_params struct<rank:int,regParam:double,maxIter:int>, "
    "rmse_validation_selected double, rmse_test_final double, small_reference_rmse_test double, "
    "rmse_tolerance double, grid_search_executed boolean, model_output_dir string"
)


def summary_row(summary: dict) -> tuple:
    p, s = summary["small_best_params"], summary["selected_best_params"]
    return (
        summary["timestamp_utc"], summary["data_source"], summary["random_seed"],
        (p["rank"], float(p["regParam"]), p["maxIter"]), (s["rank"], float(s["regParam"]), s["maxIter"]),
        summary["rmse_validation_selected"], summary["rmse_test_final"], summary["small_reference_rmse_test"],
        summary["rmse_tolerance"], summary["grid_search_executed"], summary["model_output_dir"],
    )


def write_run_report_job(
    spark: SparkSession,
    summary: dict,
    grid: DataFrame | None,
    metrics: DataFrame,
    out_dir: str,
    overwrite: bool = False,
) -> DataFrame:
    """Write a run's summary (JSON), grid (CSV, when given) and metrics (CSV); read the summary back."""
    summary_df = spark.createDataFrame([summary_row(summary)], RUN_SUMMARY_SCHEMA)
    path = sinks.write_json(summary_df.coalesce(1), os.path.join(out_dir, "summary"), overwrite=overwrite)
    if grid is not None:
        sinks.write_csv(grid.coalesce(1), os.path.join(out_dir, "grid"), overwrite=overwrite)
    sinks.write_csv(metrics.coalesce(1), os.path.join(out_dir, "metrics"), overwrite=overwrite)
    return spark.read.schema(RUN_SUMMARY_SCHEMA).json(path)


def write_run_report(spark: SparkSession, root: str) -> DataFrame:
    """Run the prior-first tuning, then save its report in its own run folder and read the summary back."""
    run_dir = sinks.new_run_dir(spark, "tune_from_prior_run")
    result, summary = tune_from_prior_run_job(spark, root, run_dir, overwrite=True)
    grid_path = os.path.join(run_dir, "grid")
    grid = sinks.read_csv(spark, grid_path, A.GRID_SCHEMA) if summary["grid_search_executed"] else None
    metrics = sinks.read_csv(
        spark, os.path.join(run_dir, "metrics"),
        "method string, k int, relevance_threshold double, rmse_test double, precision_at_k double, "
        "recall_at_k double, coverage_at_k double",
    )
    return write_run_report_job(spark, summary, grid, metrics, sinks.new_run_dir(spark, "run_reports"), overwrite=True)


FINETUNE_SCHEMA = (
    "method string, k int, relevance_threshold double, rmse_test double, precision_at_k double, "
    "recall_at_k double, coverage_at_k double, n_eval_users bigint, model_output_dir string"
)


def finetune_high_rank_job(
    spark: SparkSession, root: str, out_dir: str, k: int = 5, threshold: float = 3.8, overwrite: bool = False
) -> DataFrame:
    """Rank-100 ALS with checkpoints on train + validation, scored on test, ranked at ``k``.

    The model goes into a new versioned folder; the top ``k`` lists, metrics
    and run summary are written under ``out_dir``. A rerun after a stop
    starts a new versioned folder and gives a result that passes the same
    checks.
    """
    sinks.shared_dir(spark)
    splits = prepared_splits(spark, root, out_dir, overwrite=overwrite)
    model, scored = refit_and_score(splits, A.HIGH_RANK_PARAMS, checkpoint_interval=10)
    model_dir = save_model(model, versioned_model_dir(os.path.join(out_dir, "models"), "als_rank100"), overwrite=False)
    recs = _top_k_table(spark, model, splits, k, os.path.join(out_dir, f"top_{k}"), overwrite=overwrite)
    metrics = _ranking_row(recs, splits, threshold)
    n_eval = E.evaluation_users(splits).count()
    row = (
        "ALS", k, float(threshold), scored["rmse_test"], metrics["precision_at_k"], metrics["recall_at_k"],
        metrics["coverage_at_k"], n_eval, model_dir,
    )
    result = spark.createDataFrame([row], FINETUNE_SCHEMA)
    sinks.write_csv(result.coalesce(1), os.path.join(out_dir, "metrics"), overwrite=overwrite)
    p = A.HIGH_RANK_PARAMS
    summary = {
        "timestamp_utc": _dt.datetime.now(_dt.timezone.utc).isoformat(timespec="seconds"),
        "data_source": DATA_SOURCE,
        "random_seed": A.SEED,
        "small_best_params": {"rank": A.PRIOR_PARAMS.rank, "regParam": A.PRIOR_PARAMS.reg_param, "maxIter": A.PRIOR_PARAMS.max_iter},
        "selected_best_params": {"rank": p.rank, "regParam": p.reg_param, "maxIter": p.max_iter},
        "rmse_validation_selected": None,
        "rmse_test_final": scored["rmse_test"],
        "small_reference_rmse_test": REFERENCE_RMSE,
        "rmse_tolerance": RMSE_TOLERANCE,
        "grid_search_executed": False,
        "model_output_dir": model_dir,
    }
    sinks.write_json(
        spark.createDataFrame([summary_row(summary)], RUN_SUMMARY_SCHEMA).coalesce(1),
        os.path.join(out_dir, "summary"),
        overwrite=overwrite,
    )
    return result


def finetune_high_rank(spark: SparkSession, root: str) -> DataFrame:
    """The rank-100 fine-tuning run in a fresh run folder; one result row."""
    return finetune_high_rank_job(spark, root, sinks.new_run_dir(spark, "finetune_high_rank"), overwrite=True)
