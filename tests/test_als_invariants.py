"""ALS has no exact oracle: check its invariants against brute force on a small planted data set."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelrank.operators import als as A
from reelrank.operators import evaluate as E

RANK = 4


@pytest.fixture(scope="module")
def planted(spark):
    rnd = random.Random(3)
    rows = []
    for u in range(60):
        for i in range(40):
            if rnd.random() < 0.6:
                r = 1.0 + (u % 3) + 0.5 * (i % 4) + (0.5 if (u + i) % 2 else 0.0)
                rows.append((u, i, min(5.0, r), 1000 + u * 40 + i))
    df = spark.createDataFrame(rows, "user_id int, item_id int, rating double, ts bigint")
    return df


@pytest.fixture(scope="module")
def model(planted):
    return A.fit_als(planted, A.AlsParams(RANK, 0.05, 10))


def _factors(model):
    users = {r.id: np.array(r.features) for r in model.userFactors.collect()}
    items = {r.id: np.array(r.features) for r in model.itemFactors.collect()}
    return users, items


def test_factors_nonnegative_and_ranked(model, planted):
    table = A.factor_table(model).collect()
    assert all(len(r.features) == RANK and min(r.features) >= 0 for r in table)
    users = {r.id for r in table if r.side == "user"}
    assert users == {r.user_id for r in planted.select("user_id").distinct().collect()}


def test_predictions_are_dot_products_and_beat_mean(model, planted):
    users, items = _factors(model)
    preds = A.predict_ratings(model, planted).collect()
    for r in preds[:200]:
        assert r.prediction == pytest.approx(float(users[r.user_id] @ items[r.item_id]), rel=1e-4, abs=1e-4)
    err = E.rmse(A.predict_ratings(model, planted)).first().rmse
    mean = planted.agg(F.avg("rating")).first()[0]
    base = planted.agg(F.sqrt(F.avg((F.col("rating") - mean) ** 2))).first()[0]
    assert err < base and err < 1.2


def test_cold_pairs_dropped(spark, model):
    pairs = spark.createDataFrame([(0, 0, 3.0), (999, 0, 3.0), (0, 999, 3.0)], "user_id int, item_id int, rating double")
    assert [(r.user_id, r.item_id) for r in A.predict_ratings(model, pairs).collect()] == [(0, 0)]
    assert A.scoring_counts(model, pairs).first().asDict() == {"n_pairs": 3, "n_scored": 1, "n_dropped": 2}


def test_top_k_matches_brute_force(spark, model):
    users, items = _factors(model)
    k = 5
    recs = A.recommend_for_users(model, spark.createDataFrame([(u,) for u in range(10)], "user_id int"), k).collect()
    assert len(recs) == 10
    for r in recs:
        scores = sorted(((float(users[r.user_id] @ v), i) for i, v in items.items()), reverse=True)
        listed = [e.item_id for e in r.recommendations]
        assert len(set(listed)) == k
        last = r.recommendations[-1].rating
        assert all(s <= last + 1e-4 for s, i in scores if i not in listed)


def test_unseen_lists_are_full_and_exact(spark, model, planted):
    users, items = _factors(model)
    k = 10
    out = A.recommend_unseen(model, planted, k=k).collect()
    seen = {}
    for r in planted.collect():
        seen.setdefault(r.user_id, set()).add(r.item_id)
    by_user = {}
    for r in out:
        by_user.setdefault(r.user_id, []).append(r)
    assert set(by_user) == set(users)
    for u, rows in by_user.items():
        unseen = [i for i in items if i not in seen[u]]
        assert len(rows) == min(k, len(unseen))
        assert not {r.item_id for r in rows} & seen[u]
        assert sorted(r.rank for r in rows) == list(range(1, len(rows) + 1))
        last = min(r.score for r in rows)
        listed = {r.item_id for r in rows}
        assert all(float(users[u] @ items[i]) <= last + 1e-4 for i in unseen if i not in listed)


def test_grid_search_picks_lowest(planted):
    held_out = (F.col("user_id") + 3 * F.col("item_id")) % 5 == 0
    train = planted.where(~held_out)
    validation = planted.where(held_out)
    grid = [A.AlsParams(2, 0.1, 5), A.AlsParams(4, 0.05, 5)]
    rows, best = A.grid_search(train, validation, grid, parallelism=2)
    assert best is min(rows, key=lambda r: r["rmse_validation"])
    assert sum(r["is_best"] for r in rows) == 1
    assert len({r["n_scored"] for r in rows}) == 1


def test_large_tables_are_fitted_one_at_a_time(planted, monkeypatch):
    running, most, fit = [], [], A.fit_als

    def watched(train, params, *args):
        running.append(params)
        most.append(len(running))
        try:
            return fit(train, params, *args)
        finally:
            running.remove(params)

    monkeypatch.setattr(A, "fit_als", watched)
    monkeypatch.setattr(A, "FITTED_AT_ONCE", planted.count())
    rows, _ = A.grid_search(planted, planted, [A.AlsParams(2, x, 1) for x in (0.05, 0.1, 0.2)], parallelism=3)
    assert len(rows) == 3 and most == [1, 1, 1]


def test_grid_search_raises_when_nothing_scores(spark, planted):
    cold = spark.createDataFrame([(999, 999, 3.0)], "user_id int, item_id int, rating double")
    with pytest.raises(ValueError):
        A.grid_search(planted, cold, [A.AlsParams(2, 0.1, 2)])


def test_flatten_and_nest_round_trip(spark):
    flat = spark.createDataFrame([(1, 5, 2.0, 2), (1, 7, 3.0, 1), (2, 5, 1.0, 1)], "user_id int, item_id int, score double, rank int")
    back = A.flatten_recommendations(A.nest_recommendations(flat), score="score")
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in flat.select("user_id", "item_id", "score", "rank").collect())
