"""What jobs do not do: follow the partitioning, copy tables, fit twice, or clean what nobody asked for."""

from __future__ import annotations

import os
import time

from conftest import data_root
from reelrank.operators import als, clean
from reelrank.plans import evaluation, modelling, serving
from reelrank.sources import sinks, tables


def test_als_blocks_do_not_follow_the_input(spark):
    rows = [(u, i, float(1 + (u * i) % 5)) for u in range(12) for i in range(9)]
    ratings = spark.createDataFrame(rows, "user_id int, item_id int, rating double")
    for parts in (1, 7):
        model = als.fit_als(ratings.repartition(parts), als.AlsParams(2, 0.1, 1))
        assert model.userFactors.count() == 12
    assert als.als_estimator(als.AlsParams()).getNumUserBlocks() == als.BLOCKS


def test_a_longer_fit_keeps_no_more_shuffle_files(spark):
    rows = [(u, i, float(1 + (u * i) % 5)) for u in range(40) for i in range(30)]
    ratings = spark.createDataFrame(rows, "user_id int, item_id int, rating double")
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def files_left(iterations: int) -> int:
        before = disk.getAllFiles().size()
        als.fit_als(ratings, als.AlsParams(2, 0.1, iterations))
        time.sleep(2)  # files are removed in the background
        return disk.getAllFiles().size() - before

    assert files_left(12) <= files_left(3) + 2 * als.BLOCKS


def test_a_model_in_use_keeps_no_shuffle_files_of_its_fit(spark):
    rows = [(u, i, float(1 + (u * i) % 5)) for u in range(40) for i in range(30)]
    ratings = spark.createDataFrame(rows, "user_id int, item_id int, rating double")
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    before = disk.getAllFiles().size()
    model = als.fit_als(ratings, als.AlsParams(2, 0.1, 2))
    time.sleep(2)  # files are removed in the background
    assert disk.getAllFiles().size() <= before
    assert als.predict_ratings(model, ratings).count() == len(rows)


def test_rmse_writes_no_split_table(spark):
    runs = os.path.join(sinks.shared_dir(spark).removeprefix("file:"), "reelrank-runs")
    before = {d: sorted(os.listdir(os.path.join(runs, d))) for d in os.listdir(runs)} if os.path.isdir(runs) else {}
    assert evaluation.rmse(spark, data_root("sf0.001")).count() == 1
    after = {d: sorted(os.listdir(os.path.join(runs, d))) for d in os.listdir(runs)} if os.path.isdir(runs) else {}
    assert after == before


def test_a_prior_that_misses_the_bar_is_not_fitted_again(spark, monkeypatch):
    fits, fit = [], als.fit_als
    monkeypatch.setattr(als, "fit_als", lambda train, params, *a, **k: fits.append(params) or fit(train, als.AlsParams(2, 0.1, 1)))
    from reelrank.plans.splitting import splits_at

    splits = splits_at(spark, data_root("sf0.001"))
    chosen = modelling.choose_params(spark, splits, None, reference=0.0, tolerance=0.0, gate_on="test")
    assert chosen["grid_ran"] and sorted(map(str, fits)) == sorted(map(str, als.param_grid()))


def test_histories_are_built_for_requested_users_only(spark):
    plan = serving.profile_requests(spark, data_root("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    lines = plan.splitlines()
    semi = next(i for i, x in enumerate(lines) if "LeftSemi" in x)
    latest = next(i for i, x in enumerate(lines) if "Aggregate" in x and "max(" in x)
    assert latest < semi


def _small_tables(spark, root: str) -> str:
    ratings = [(u, i, 1.0 + (u * i) % 5, 1000 * (u + i)) for u in range(30) for i in range(20)]
    spark.createDataFrame(ratings, tables.RATINGS_SCHEMA).write.parquet(f"{root}/ratings.parquet")
    movies = [(i, f"Film {i}", ("Drama", "Drama|War", None)[i % 3]) for i in range(18)]
    spark.createDataFrame(movies, tables.MOVIES_SCHEMA).write.parquet(f"{root}/movies.parquet")
    return root


def test_a_comparison_for_users_cleans_the_ratings_once(spark, tmp_path):
    files = evaluation.compare_for_users(spark, _small_tables(spark, str(tmp_path))).inputFiles()
    assert files and not any("ratings.parquet" in f for f in files)
