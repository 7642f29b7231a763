"""Whole model runs on the smallest data set, checked through what they write."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pytest
from pyspark.ml.recommendation import ALSModel
from pyspark.sql import functions as F

from conftest import data_root
from reelrank.operators import evaluate as E
from reelrank.plans import modelling as M
from reelrank.sources import sinks

ROOT = data_root("sf0.001")


def _out():
    return os.path.join(tempfile.mkdtemp(prefix="run-"), "out")


def _factors(model):
    return (
        {r.id: np.array(r.features) for r in model.userFactors.collect()},
        {r.id: np.array(r.features) for r in model.itemFactors.collect()},
    )


def test_batch_recommend_lists_are_exact_top_50(spark):
    out = _out()
    recs, gate = M.batch_recommend_job(spark, ROOT, out)
    assert len(gate["rmse_text"].split(".")[1]) == 4 and gate["passed"] == (gate["rmse"] < 1.2)
    users, items = _factors(ALSModel.load(os.path.join(out, "model")))
    rows = recs.collect()
    by_user = {}
    for r in rows:
        by_user.setdefault(r.user_id, []).append(r)
    assert set(by_user) == set(users)
    for u, lst in list(by_user.items())[:40]:
        lst.sort(key=lambda r: r.rank)
        assert [r.rank for r in lst] == list(range(1, len(lst) + 1)) and len(lst) == min(50, len(items))
        for r in lst:
            assert r.predicted_rating == pytest.approx(float(users[u] @ items[r.item_id]), rel=1e-4, abs=1e-4)
        listed = {r.item_id for r in lst}
        last = lst[-1].predicted_rating
        assert all(float(users[u] @ v) <= last + 1e-4 for i, v in items.items() if i not in listed)
    back = sinks.read_csv(spark, os.path.join(out, "csv"), "user_id int, item_id int, title string, predicted_rating float, rank int")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, rows))
    # A rerun into the same folder is refused unless asked to replace the outputs.
    with pytest.raises(Exception):
        M.batch_recommend_job(spark, ROOT, out)
    recs2, _ = M.batch_recommend_job(spark, ROOT, out, overwrite=True)
    assert recs2.count() == len(rows)


def test_tune_and_evaluate_is_consistent_with_what_it_wrote(spark):
    out = _out()
    row = M.tune_and_evaluate_job(spark, ROOT, out).first()
    grid = sinks.read_csv(spark, os.path.join(out, "grid"), "rank int, reg_param double, max_iter int, rmse_validation double, n_scored bigint, is_best boolean").collect()
    assert len(grid) == 8
    best = min(grid, key=lambda r: r.rmse_validation)
    assert (row.rank, row.reg_param, row.max_iter) == (best.rank, best.reg_param, best.max_iter)
    assert row.rmse_validation == pytest.approx(best.rmse_validation, abs=1e-12)
    splits = spark.read.parquet(os.path.join(out, "splits"))
    top = spark.read.parquet(os.path.join(out, "top_10"))
    again = E.ranking_metrics(top, splits, 4.0).first()
    assert abs(again.precision_at_k - row.precision_at_k) <= 1e-9
    assert abs(again.recall_at_k - row.recall_at_k) <= 1e-9
    assert abs(again.coverage_at_k - row.coverage_at_k) <= 1e-9
    assert row.n_eval_users == E.evaluation_users(splits).count()


def test_finetune_high_rank_factors_and_users(spark):
    out = _out()
    row = M.finetune_high_rank_job(spark, ROOT, out).first()
    model = ALSModel.load(row.model_output_dir)
    assert model.rank == 100
    assert model.userFactors.where(F.exists("features", lambda x: x < 0)).count() == 0
    splits = spark.read.parquet(os.path.join(out, "splits"))
    assert row.n_eval_users == E.evaluation_user_coverage(splits).first().n_eval_users
    assert row.k == 5 and row.relevance_threshold == 3.8


def test_prior_run_and_its_report(spark):
    out = _out()
    result, summary = M.tune_from_prior_run_job(spark, ROOT, out)
    r = result.first()
    assert r.grid_search_executed == (not r.used_prior)
    if r.used_prior:
        assert r.rmse_prior <= 0.932036 + 1e-12 and (r.rank, r.reg_param, r.max_iter) == (40, 0.1, 10)
    assert os.path.isdir(r.model_output_dir.replace("file:", ""))
    metrics = sinks.read_csv(spark, os.path.join(out, "metrics"), "method string, k int, relevance_threshold double, rmse_test double, precision_at_k double, recall_at_k double, coverage_at_k double")
    report_dir = _out()
    back = M.write_run_report_job(spark, summary, None, metrics, report_dir).first()
    assert back.model_output_dir == r.model_output_dir and back.rmse_test_final == r.rmse_test_final
    assert tuple(back.small_best_params) == (40, 0.1, 10) and back.random_seed == 42


def test_prior_switched_off_runs_the_grid(spark):
    out = _out()
    result, _ = M.tune_from_prior_run_job(spark, ROOT, out, use_prior=False)
    r = result.first()
    assert r.grid_search_executed and not r.used_prior and r.rmse_prior is None
    assert os.path.isdir(os.path.join(out, "grid"))


def test_versioned_save_never_reuses_a_folder(spark):
    base = tempfile.mkdtemp(prefix="models-")
    a, b = M.versioned_model_dir(base), M.versioned_model_dir(base)
    assert a != b
    splits = M.prepared_splits(spark, ROOT, _out())
    from reelrank.operators import als as A

    model = A.fit_als(splits.where(F.col("split") == "train"), A.AlsParams(2, 0.1, 2))
    M.save_model(model, a, overwrite=False)
    with pytest.raises(Exception):
        M.save_model(model, a, overwrite=False)
