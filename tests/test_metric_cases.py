"""The worked ranking-metric case at K = 2 and the RMSE gate."""

from __future__ import annotations

import pytest

from reelrank.operators import evaluate as E


@pytest.fixture
def case(spark):
    tv = [(1, 10), (1, 50), (2, 20), (3, 30), (4, 40)]
    test = [(1, 20, 5.0), (1, 30, 4.0), (1, 40, 4.5), (2, 10, 3.5), (3, 10, 4.0), (9, 10, 5.0)]
    rows = [(u, i, 3.0, 1, "train") for u, i in tv] + [(u, i, r, 2, "test") for u, i, r in test]
    splits = spark.createDataFrame(rows, "user_id int, item_id int, rating double, ts bigint, split string")
    recs = spark.createDataFrame([(1, 20), (1, 10), (2, 10), (2, 30), (3, 10)], "user_id int, item_id int")
    return splits, recs


def test_hit_counts_and_per_user(case):
    splits, recs = case
    counts = E.hit_counts(recs, E.relevant_items(splits, 4.0))
    assert sorted(tuple(r) for r in counts.collect()) == [(1, 1, 2, 3), (2, 0, 2, 0), (3, 1, 1, 1)]
    per = {r.user_id: (r.precision, r.recall) for r in E.user_precision_recall(counts).collect()}
    assert per[1] == (0.5, pytest.approx(1 / 3)) and per[2] == (0.0, 0.0) and per[3] == (1.0, 1.0)


def test_means_and_coverage(case):
    splits, recs = case
    row = E.ranking_metrics(recs, splits, 4.0).first()
    assert row.precision_at_k == pytest.approx(0.5)
    assert row.recall_at_k == pytest.approx(4 / 9)
    assert row.coverage_at_k == pytest.approx(3 / 5)
    assert E.evaluation_user_coverage(splits).first().user_coverage == pytest.approx(3 / 4)


def test_rmse_empty_and_gate(spark):
    empty = spark.createDataFrame([], "rating double, prediction double")
    row = E.rmse(empty).first()
    assert row.n_scored == 0 and row.rmse is None
    gate = E.rmse_gate(E.rmse(empty)).first()
    assert gate.passed is False and gate.rmse_text is None
    preds = spark.createDataFrame([(3.0, 4.0), (3.0, 2.0)], "rating double, prediction double")
    gate = E.rmse_gate(E.rmse(preds), threshold=1.0).first()
    assert gate.rmse == 1.0 and gate.rmse_text == "1.0000" and gate.passed is False
