"""Similar movies, neighbours, genre lists, fold-in and point-in-time means on small, made-up ratings."""

from __future__ import annotations

import random
import tempfile

import numpy as np
import pytest

from conftest import data_root
from reelrank.plans import recommenders

RATINGS = "user_id int, item_id int, rating double, ts bigint"


@pytest.fixture(scope="module")
def fans():
    """Who likes what: one user likes a third of the catalogue, one movie is liked by nearly all, and there are ties."""
    rng = random.Random(4)
    liked = {u: {rng.choice(range(1, 40)) if rng.random() < 0.6 else rng.randrange(1, 900) for _ in range(rng.randint(1, 12))} for u in range(2, 160)}
    for u in liked:
        liked[u] |= {1} if u % 10 else {1, 2}
    return liked | {1: set(range(1, 301)), 200: {7}, 201: {7}, 202: {-5, 901}}


@pytest.fixture(scope="module")
def liked(spark, fans):
    return spark.createDataFrame([(u, i) for u, items in fans.items() for i in items], "user_id int, item_id int").repartition(4).cache()


def similarity(a: set, b: set) -> float:
    return len(a & b) / len(a | b)


def test_comparison_follows_from_what_it_wrote(spark):
    out = tempfile.mkdtemp(prefix="compare-") + "/out"
    rows = {r.method: r for r in recommenders.compare_recommenders_job(spark, data_root("sf0.001"), out).collect()}
    written = {tuple(r)[:3]: r for r in spark.read.parquet(f"{out}/predictions").select("method", "user_id", "item_id", "rating", "prediction").collect()}
    common = {p for p in {k[1:] for k in written} if all((m, *p) in written for m in rows)}
    assert set(rows) == {"ALS", "content", "KNN"} and {r.n_common for r in rows.values()} == {len(common)}
    for method, row in rows.items():
        own = [r for k, r in written.items() if k[0] == method]
        assert row.n_scored == len(own) <= row.n_test
        for value, part in ((row.rmse_test, own), (row.rmse_common, [r for r in own if (r.user_id, r.item_id) in common])):
            assert value == (pytest.approx(np.sqrt(np.mean([(r.rating - r.prediction) ** 2 for r in part]))) if part else None)
