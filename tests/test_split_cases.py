"""Time cutoffs, temporal split and exact quantiles against brute force."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from reelrank.operators import split as S
from reelrank.operators.quantiles import exact_quantiles

RATINGS = "user_id int, item_id int, rating double, ts bigint"


def _times(spark, times):
    return spark.createDataFrame([(i, i, 3.0, t) for i, t in enumerate(times)], RATINGS)


@pytest.mark.parametrize(
    "times,cutoffs,sizes",
    [
        (list(range(1, 11)), (8, 9), {"train": 8, "validation": 1, "test": 1}),
        (list(range(1, 6)), (4, 5), {"train": 4, "validation": 1}),
        ([7] * 6, (7, 7), {"train": 6}),
    ],
)
def test_time_split_examples(spark, times, cutoffs, sizes):
    df = _times(spark, times)
    assert S.time_cutoffs(df) == cutoffs
    counts = {r["split"]: r["count"] for r in S.temporal_split(df).groupBy("split").count().collect()}
    assert counts == sizes


def test_time_cutoffs_empty(spark):
    assert S.time_cutoffs(_times(spark, [])) == (None, None)


def test_split_report_always_three_rows(spark):
    rows = S.split_report(S.temporal_split(_times(spark, [5, 5, 5]))).collect()
    assert [(r["split"], r["n_rows"], r["share"], r["ts_min"]) for r in rows] == [
        ("train", 3, 1.0, 5), ("validation", 0, 0.0, None), ("test", 0, 0.0, None)
    ]


def _brute(values, p):
    s = sorted(values)
    return s[max(1, math.ceil(round(p * 10**6) * len(s) / 10**6)) - 1]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_exact_quantiles_match_brute_force(spark, seed):
    rnd = random.Random(seed)
    values = [rnd.choice([rnd.randint(-5, 5), rnd.randint(0, 10**12), 2**40 + rnd.randint(0, 3)]) for _ in range(3000)]
    df = spark.createDataFrame([(v,) for v in values], "v bigint")
    probs = [0.0001, 0.25, 0.5, 0.8, 0.9, 1.0]
    got = exact_quantiles(df, "v", probs, bins=64)
    assert got == [_brute(values, p) for p in probs]


def test_exact_quantiles_weighted(spark):
    df = spark.createDataFrame([(1, 5), (2, 1), (10, 4)], "v bigint, w bigint")
    assert exact_quantiles(df, "v", [0.5, 0.6, 0.61, 1.0], weight="w") == [1, 2, 10, 10]


def test_approx_cutoffs_within_rank_error(spark):
    rnd = random.Random(7)
    times = [rnd.randint(0, 10**6) for _ in range(20000)]
    row = S.time_cutoffs_approx(_times(spark, times), 0.001).first()
    s = sorted(times)
    n = len(s)
    for p, got in ((0.8, row["t80"]), (0.9, row["t90"])):
        ranks = [i + 1 for i, t in enumerate(s) if t == got]
        target = math.ceil(p * n)
        assert ranks and min(abs(r - target) for r in ranks) <= 0.001 * n


def test_hash_split_independent_of_partitioning(spark):
    df = spark.createDataFrame([(u, i, 3.0, 1) for u in range(40) for i in range(25)], RATINGS)
    a = {(r.user_id, r.item_id): r.split for r in S.hash_split(df.repartition(7)).collect()}
    b = {(r.user_id, r.item_id): r.split for r in S.hash_split(df.coalesce(1)).collect()}
    assert a == b
    share = sum(v == "train" for v in a.values()) / len(a)
    assert 0.7 < share < 0.9


def test_random_split_every_row_once(spark):
    df = spark.createDataFrame([(u, i, 3.0, 1) for u in range(50) for i in range(40)], RATINGS)
    out = S.random_split(df, (0.8, 0.2), seed=42)
    assert out.count() == 2000 and out.select("user_id", "item_id").distinct().count() == 2000
    share = out.where(F.col("split") == "train").count() / 2000
    assert abs(share - 0.8) <= max(0.002, 4 * math.sqrt(0.16 / 2000))
