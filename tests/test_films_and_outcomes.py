"""Merged films, model ageing, and answers from exported lists, on made-up rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from reelrank.operators.evaluate import accuracy_by_month
from reelrank.operators.films import film_ids, merge_films

LINKS = "item_id int, imdb_id string, tmdb_id int"
RATINGS = "user_id int, item_id int, rating double, ts bigint"
REQUESTS = "request_id bigint, user_id bigint, limit_value int, endpoint string, valid boolean"


def test_movies_joined_by_a_chain_are_one_film(spark):
    links = [(5, "a", 70), (8, "b", 70), (9, "b", None), (9, "b", None), (3, None, None), (4, None, None), (2, "70", None), (None, "a", 1)]
    films = film_ids(spark.createDataFrame(links, LINKS))
    assert sorted(map(tuple, films.collect())) == [(2, 2), (3, 3), (4, 4), (5, 5), (8, 5), (9, 5)]
    ratings = [(1, 8, 3.0, 100), (1, 9, 4.0, 200), (2, 5, 2.0, 7), (2, 8, 4.5, 7), (2, 9, 5.0, 6), (2, 77, 1.0, 1)]
    merged = merge_films(spark.createDataFrame(ratings, RATINGS), films)
    assert sorted(map(tuple, merged.collect())) == [(1, 5, 4.0, 200, 2), (2, 5, 4.5, 7, 3), (2, 77, 1.0, 1, 1)]


def test_films_of_long_chains_in_any_order(spark):
    """Two chains of 60 movies with shuffled ids, and one external id that 50 movies share."""
    ids = random.Random(8).sample(range(1000), 170)
    chains = [ids[:60], ids[60:120]]
    links = [(m, f"{c}-{k // 2}", c * 1000 + (k + 1) // 2) for c, chain in enumerate(chains, 1) for k, m in enumerate(chain)]
    links += [(m, "same", None) for m in ids[120:]]
    expected = {m: min(group) for group in [*chains, ids[120:]] for m in group}
    assert {r.item_id: r.film_id for r in film_ids(spark.createDataFrame(links, LINKS)).collect()} == expected


def test_no_links(spark):
    films = film_ids(spark.createDataFrame([], LINKS))
    assert films.count() == 0
    assert [tuple(r) for r in merge_films(spark.createDataFrame([(1, 2, 3.0, 4)], RATINGS), films).collect()] == [(1, 2, 3.0, 4, 1)]


def test_accuracy_by_utc_month(spark):
    """The last second of January and the first of February 2025; nothing of March can be scored."""
    february, march = 1738368000, 1740787200
    test = [(1, 1, 4.0, february - 1), (1, 2, 3.0, february), (2, 2, 5.0, february), (3, 2, 5.0, february), (3, 3, 5.0, march)]
    test = spark.createDataFrame(test, RATINGS)
    scores = spark.createDataFrame([(1, 1, 3.5), (1, 2, 6.0), (2, 2, 1.0)], "user_id int, item_id int, prediction float")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    try:
        rows = accuracy_by_month(test, test.join(scores, ["user_id", "item_id"])).orderBy("month").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [tuple(r)[:3] for r in rows] == [("2025-01", 1, 1), ("2025-02", 3, 2), ("2025-03", 1, 0)]
    assert [r.dropped_share for r in rows] == pytest.approx([0, 1 / 3, 1])
    assert rows[0].rmse == 0.5 and rows[1].rmse == pytest.approx(12.5**0.5) and rows[2].rmse is None
