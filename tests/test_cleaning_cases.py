"""Hand-worked cleaning, typing and catalogue cases."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from reelrank.operators import clean as C
from reelrank.operators import conform as K
from reelrank.operators import profile as P
from reelrank.plans import serving

RATINGS = "user_id int, item_id int, rating double, ts bigint"


def test_clean_ratings_keeps_latest_valid(spark):
    rows = [
        (1, 10, 3.0, 100), (1, 10, 4.0, 200), (1, 10, 4.0, 200), (2, 10, 0.5, 100),
        (2, 20, 5.5, 100), (None, 10, 3.0, 100), (3, 10, None, 100), (3, 20, 3.0, None),
    ]
    out = C.clean_ratings(spark.createDataFrame(rows, RATINGS)).collect()
    assert sorted(tuple(r) for r in out) == [(1, 10, 4.0, 200), (2, 10, 0.5, 100)]


def test_clean_ratings_same_second_keeps_higher_and_bounds_inclusive(spark):
    rows = [(1, 1, 2.0, 50), (1, 1, 3.5, 50), (1, 2, 5.0, 1), (1, 3, 0.49, 1), (1, 4, 3.47, 1)]
    out = sorted(tuple(r) for r in C.clean_ratings(spark.createDataFrame(rows, RATINGS)).collect())
    assert out == [(1, 1, 3.5, 50), (1, 2, 5.0, 1), (1, 4, 3.47, 1)]


def test_clean_movies_rules(spark):
    rows = [(10, "A (1999)", "x"), (10, "A (1999)", "x"), (20, None, "y"), (30, " \t", "z"), (None, "B", "w"),
            (40, "Z", None), (40, "Z", "Drama"), (50, "b", None), (50, "a", None)]
    df = spark.createDataFrame(rows, "item_id int, title string, genres string")
    out = sorted(tuple(r) for r in C.clean_movies(df).collect())
    assert out == [(10, "A (1999)", "x"), (40, "Z", "Drama"), (50, "a", None)]


def test_conform_rejects_wide_ids(spark):
    df = spark.createDataFrame([(2**31, 1, 3.0, 1)], "userId bigint, movieId bigint, rating double, timestamp bigint")
    with pytest.raises(PySparkException, match="user_id"):
        K.conform_ratings(df).collect()
    ok = spark.createDataFrame([(2**31 - 1, None, None, None)], "userId bigint, movieId bigint, rating double, timestamp bigint")
    assert K.conform_ratings(ok).collect()[0]["user_id"] == 2**31 - 1


def test_movie_genres_pieces(spark):
    df = spark.createDataFrame(
        [(1, "t", "Comedy|Drama"), (2, "t", None), (3, "t", ""), (4, "t", "Drama |comedy|Drama")],
        "item_id int, title string, genres string",
    )
    out = sorted(tuple(r) for r in P.movie_genres(df).collect())
    assert out == [(1, 0, "Comedy"), (1, 1, "Drama"), (3, 0, ""), (4, 0, "Drama "), (4, 1, "comedy"), (4, 2, "Drama")]


def test_short_titles_first_bracket_and_code_points(spark):
    df = spark.createDataFrame(
        [(1, "A (x) (1995)", ""), (2, "  Lead (2000)", ""), (3, "😀" * 40, ""), (4, "No year", "")],
        "item_id int, title string, genres string",
    )
    out = {r["item_id"]: r["short_title"] for r in P.short_titles(df).collect()}
    assert out == {1: "A", 2: "  Lead", 3: "😀" * 30, 4: "No year"}


def test_activity_histogram_flat_and_empty(spark):
    flat = spark.createDataFrame([(1, 1, 3.0, 1), (2, 1, 3.0, 1)], RATINGS)
    rows = P.activity_histogram(spark, flat, bins=30).where(F.col("entity") == "user").collect()
    assert len(rows) == 30 and rows[0]["n_entities"] == 2 and sum(r["n_entities"] for r in rows) == 2
    empty = spark.createDataFrame([], RATINGS)
    assert P.activity_histogram(spark, empty).count() == 0


def test_activity_summary_empty(spark):
    rows = P.activity_summary(spark.createDataFrame([], RATINGS)).collect()
    assert [(r["entity"], r["n"], r["median"]) for r in rows] == [("user", 0, None), ("item", 0, None)]


def test_table_preview_orders_nulls_first(spark):
    rows = [(2, "b", "x"), (1, None, "y"), (1, "a", None), (1, "a", "g"), (3, "c", "z")]
    df = spark.createDataFrame(rows, "movieId bigint, title string, genres string")
    out = [tuple(r) for r in P.table_preview(df, n=4).collect()]
    assert out == [(1, 1, None, "y"), (2, 1, "a", None), (3, 1, "a", "g"), (4, 2, "b", "x")]


def test_genre_ranks_break_ties_by_name(spark):
    df = spark.createDataFrame(
        [(1, "t", "Drama|Comedy"), (2, "t", "Comedy|Drama"), (3, "t", "Action"), (4, "t", "comedy")],
        "item_id int, title string, genres string",
    )
    out = [tuple(r) for r in P.genre_item_counts(df).orderBy("rank").collect()]
    assert out == [(1, "Comedy", 2), (2, "Drama", 2), (3, "Action", 1), (4, "comedy", 1)]


def test_more_ratings_make_more_tasks_not_larger_ones(spark, monkeypatch):
    monkeypatch.setattr(C, "ROWS", 10)
    rows = [(u, i, 1.0 + u % 4, 100 * t) for u in range(40) for i in range(5) for t in range(2)]
    ratings = spark.createDataFrame(rows, "user_id int, item_id int, rating double, ts bigint")
    cleaned = C.clean_ratings(ratings, n_rows=len(rows))
    assert cleaned.rdd.getNumPartitions() == 40
    assert sorted(map(tuple, cleaned.collect())) == sorted(r for r in rows if r[3] == 100)


def test_profiles_of_more_ratings_take_more_tasks_not_larger_ones(spark, monkeypatch, tmp_path):
    rows = [(u, i, 1.0 + u % 4, 100 * i) for u in range(80) for i in range(5)]
    spark.createDataFrame(rows, "userId long, movieId long, rating double, timestamp long").write.parquet(f"{tmp_path}/ratings.parquet")
    plain = sorted(map(tuple, serving.user_profile(spark, str(tmp_path)).collect()))
    monkeypatch.setattr(C, "ROWS", 5)
    profiles = serving.user_profile(spark, str(tmp_path))
    assert profiles.rdd.getNumPartitions() == 80
    assert sorted(map(tuple, profiles.collect())) == plain
