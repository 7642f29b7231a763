"""Small cases worked out by hand, with ties, nulls and empty tables."""

from __future__ import annotations

import pytest

from reelrank.operators import evaluate as E
from reelrank.operators import profile as P
from reelrank.operators import split as S

RATINGS = "user_id int, item_id int, rating double, ts bigint"
MOVIES = "item_id int, title string, genres string"
SPLITS = RATINGS + ", split string"
SCORED = "user_id int, item_id int, rating double, prediction double"


def rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def test_headline_counts(spark):
    ratings = spark.createDataFrame([(1, 1, 3.0, 1), (1, 2, 3.0, 1), (2, 9, 3.0, 1)], RATINGS)
    movies = spark.createDataFrame([(1, "a", None), (2, "b", ""), (3, "c", "X"), (4, "d", "X")], MOVIES)
    assert rows(P.dataset_stats(ratings, movies)) == [(2, 4, 3)]
    assert rows(P.dataset_stats(ratings.where("false"), movies.where("false"))) == [(0, 0, 0)]


def test_most_rated_genres(spark):
    """Ties go to the smaller name; a movie without genres or outside the catalogue counts nowhere, an empty genre does."""
    movies = spark.createDataFrame([(1, "a", "B|A"), (2, "b", "C"), (3, "c", None), (4, "d", ""), (5, "e", "Unrated")], MOVIES)
    ratings = spark.createDataFrame([(u, i, 3.0, 1) for u, i in [(1, 1), (2, 1), (1, 2), (2, 2), (3, 2), (1, 3), (1, 4), (1, 77)]], RATINGS)
    assert rows(P.genre_rating_counts(ratings, movies)) == [(1, "C", 3), (2, "A", 2), (3, "B", 2), (4, "", 1)]
    assert rows(P.genre_rating_counts(ratings, movies, 2)) == [(1, "C", 3), (2, "A", 2)]
    assert rows(P.genre_rating_counts(ratings.where("false"), movies)) == []


def test_users_and_movies_of_each_split(spark):
    splits = spark.createDataFrame([(1, 1, 3.0, 1, "train"), (1, 2, 3.0, 2, "train"), (2, 2, 3.0, 3, "train"), (1, 1, 4.0, 9, "test")], SPLITS)
    assert rows(S.split_cardinality(splits)) == [("train", 3, 2, 2), ("validation", 0, 0, 0), ("test", 1, 1, 1)]
    assert rows(S.split_cardinality(splits.where("false"))) == [("train", 0, 0, 0), ("validation", 0, 0, 0), ("test", 0, 0, 0)]


def test_train_and_validation_keep_repeated_rows(spark):
    given = [(1, 1, 3.0, 1, "train"), (1, 1, 3.0, 1, "train"), (1, 1, 3.0, 1, "validation"), (1, 1, 3.0, 1, "test"), (1, 1, 3.0, 1, None)]
    assert sorted(rows(S.union_train_validation(spark.createDataFrame(given, SPLITS)))) == given[:3]


def test_titles_and_errors(spark):
    """Rows of movies without a title, or outside the catalogue, stay."""
    movies = spark.createDataFrame([(1, "One", "A"), (2, None, "A")], MOVIES)
    scored = spark.createDataFrame([(1, 1, 4.0, 4.5), (1, 2, 4.0, 1.0), (1, 3, 2.0, 2.0)], SCORED)
    assert sorted(rows(E.attach_titles(scored, movies).select("item_id", "title"))) == [(1, "One"), (2, None), (3, None)]
    errors = E.prediction_errors(scored, movies)
    assert sorted(rows(errors)) == [(1, 1, "One", 4.0, 4.5, 0.5), (1, 2, None, 4.0, 1.0, 3.0), (1, 3, None, 2.0, 2.0, 0.0)]
    assert rows(E.prediction_errors(scored.where("false"), movies)) == []


def test_samples_do_not_depend_on_the_layout(spark):
    movies = spark.createDataFrame([], MOVIES)
    errors = E.prediction_errors(spark.createDataFrame([(u, i, 3.0, 3.0) for u in range(9) for i in range(9)], SCORED), movies)
    first = rows(E.sample_predictions(errors, 20))
    assert [r[0] for r in first] == list(range(1, 21)) and len({r[1:3] for r in first}) == 20
    assert first == rows(E.sample_predictions(errors.orderBy("item_id").repartition(5), 20))
    assert first != rows(E.sample_predictions(errors, 20, seed=1))
    assert len(rows(E.sample_predictions(errors.where("user_id = 1"), 20))) == 9


def test_best_predictions_of_the_first_users(spark):
    """Equal predictions come in the order of movies; later users and rows are left out."""
    scored = [(3, 1, 3.0, 9.0), (2, 5, 3.0, 4.0), (2, 4, 1.0, 4.0), (2, 6, 3.0, 4.5), (1, 1, 3.0, 1.0)]
    errors = E.prediction_errors(spark.createDataFrame(scored, SCORED), spark.createDataFrame([], MOVIES))
    found = rows(E.compare_for_users(errors, 2, 3).select("pos", "user_id", "item_id"))
    assert found == [(1, 1, 1), (2, 2, 6), (3, 2, 4)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Raw tables with a changed rating, a repeated genre, missing genres and requests without sense; all made up."""
    root = tmp_path_factory.mktemp("tables")
    new_year = 1735689600  # 2025-01-01
    ratings = [(1, 1, 1.0, new_year - 9), (1, 1, 4.0, new_year - 1), (2, 1, 3.47, new_year), (1, 2, 5.0, new_year), (1, 3, 5.0, new_year), (1, 9, 5.0, new_year)]
    movies = [(1, "One (1999)", "A|B"), (2, "Two (1990-1999) ", "A|A"), (3, "Three", None), (4, "Four (1999)", "A"), (5, " ", "A")]
    requests = [(1, "recommendations", "7", None), (1, "recommendations", "7", None), (2, "recommendations", "7", "30"), (3, "ratings", "x", None)]
    spark.createDataFrame(ratings, "userId long, movieId long, rating double, timestamp long").write.parquet(f"{root}/ratings.parquet")
    spark.createDataFrame(movies, "movieId long, title string, genres string").write.parquet(f"{root}/movies.parquet")
    requests = spark.createDataFrame(requests, "request_id long, endpoint string, user_ref string, limit_param string")
    requests.selectExpr("request_id", f"timestamp_seconds({new_year} - request_id) as requested_at", "endpoint", "user_ref", "limit_param").write.parquet(
        f"{root}/lookup_requests.parquet"
    )
    return str(root)
