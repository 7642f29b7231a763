"""Approximate jobs stay within their stated rank error on the real tables."""

from __future__ import annotations

import math

import pytest

from conftest import data_root
from reelrank.plans import cleaning, profiling, splitting


def _rank_ok(sorted_values, value, target, slack):
    ranks = [i + 1 for i, v in enumerate(sorted_values) if v == value]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= slack


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_time_cutoffs_approx_bound(spark, name):
    root = data_root(name)
    ts = sorted(r.ts for r in cleaning.clean_ratings(spark, root).select("ts").collect())
    n = len(ts)
    row = splitting.time_cutoffs_approx(spark, root).first()
    assert row.t80 <= row.t90
    assert _rank_ok(ts, row.t80, math.ceil(0.8 * n), 0.001 * n)
    assert _rank_ok(ts, row.t90, math.ceil(0.9 * n), 0.001 * n)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_activity_summary_approx_bound(spark, name):
    root = data_root(name)
    exact = {r.entity: r for r in profiling.activity_summary(spark, root).collect()}
    approx = {r.entity: r for r in profiling.activity_summary_approx(spark, root).collect()}
    counts = {
        "user": sorted(r.n_ratings_user for r in profiling.user_activity(spark, root).collect()),
        "item": sorted(r.n_ratings_item for r in profiling.item_activity(spark, root).collect()),
    }
    for entity, values in counts.items():
        a, e = approx[entity], exact[entity]
        assert (a.n, a.min, a.max) == (e.n, e.min, e.max) and a.mean == pytest.approx(e.mean)
        assert a.min <= a.q25 <= a.median <= a.q75 <= a.max
        n = len(values)
        for p, v in ((0.25, a.q25), (0.5, a.median), (0.75, a.q75)):
            assert _rank_ok(values, v, math.ceil(p * n), 0.01 * n)
