"""Laws checked on generated inputs: brute force in plain Python against the Spark operators."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from reelrank.operators import clean as C

RATINGS = "user_id int, item_id int, rating double, ts bigint"

rating_rows = st.lists(
    st.tuples(
        st.one_of(st.none(), st.integers(1, 4)),
        st.one_of(st.none(), st.integers(1, 3)),
        st.one_of(st.none(), st.sampled_from([0.0, 0.5, 1.0, 2.5, 3.47, 4.0, 5.0, 5.5])),
        st.one_of(st.none(), st.integers(0, 3)),
    ),
    max_size=40,
)


def brute_clean(rows):
    best = {}
    for u, i, r, t in rows:
        if None in (u, i, r, t) or not 0.5 <= r <= 5.0:
            continue
        if (u, i) not in best or (t, r) > best[(u, i)]:
            best[(u, i)] = (t, r)
    return sorted((u, i, r, t) for (u, i), (t, r) in best.items())


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rating_rows, st.integers(1, 5))
def test_clean_ratings_matches_brute_force_in_any_layout(spark, rows, parts):
    df = spark.createDataFrame(rows, RATINGS)
    expected = brute_clean(rows)
    assert sorted(map(tuple, C.clean_ratings(df).collect())) == expected
    shuffled = df.repartition(parts).orderBy(F.rand(parts))
    assert sorted(map(tuple, C.clean_ratings(shuffled).collect())) == expected


refs = st.one_of(
    st.from_regex(r"\A[0-9]{1,20}\Z"),
    st.sampled_from(["", " 12", "12 ", "+1", "-1", "1.0", "１２", "0x1f", "user_7", "null"]),
    st.text(max_size=6),
)
limits = st.one_of(st.none(), st.from_regex(r"\A[0-9]{1,5}\Z"), st.sampled_from(["", " 5", "ten", "10.5", "-5", "0"]))


def brute_request(endpoint, ref, limit):
    user = int(ref) if re.fullmatch(r"[0-9]{1,18}", ref) else None
    defaults = {"recommendations": 10, "ratings": 50}
    if limit is None:
        lim = defaults.get(endpoint)
    elif re.fullmatch(r"[0-9]+", limit) and 1 <= int(limit) <= 100:
        lim = int(limit)
    else:
        lim = None
    if endpoint not in defaults:
        why = "bad_endpoint"
    elif user is None:
        why = "bad_user"
    elif lim is None:
        why = "bad_limit"
    else:
        why = None
    return user, lim, why
