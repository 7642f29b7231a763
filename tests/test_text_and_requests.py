"""Display text, exact decimal rounding and request parsing."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from reelrank.functions.text import star_bar, utc_date, with_fixed_decimals

import pytest


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.floats(0, 60, allow_nan=False), st.integers(0, 6000).map(lambda i: i / 1000)), min_size=1, max_size=50))
def test_fixed_decimals_rounds_exact_binary_half_even(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v double")
    out = with_fixed_decimals(with_fixed_decimals(df, "v", "one", 1), "v", "four", 4).collect()
    for r in out:
        assert r.one == format(r.v, ".1f")
        assert r.four == format(r.v, ".4f")


def test_fixed_decimals_known_ties(spark):
    df = spark.createDataFrame([(3.25,), (3.45,), (0.5,), (None,)], "v double")
    assert [r.t for r in with_fixed_decimals(df, "v", "t", 1).collect()] == ["3.2", "3.5", "0.5", None]


def test_stars_and_dates(spark):
    df = spark.createDataFrame([(3.5, 0), (0.5, -1), (5.0, 86399)], "r double, ts bigint")
    out = df.select(star_bar(F.col("r")).alias("s"), utc_date(F.col("ts")).alias("d")).collect()
    assert [(r.s, r.d) for r in out] == [("★★★☆☆", "1970-01-01"), ("☆☆☆☆☆", "1969-12-31"), ("★★★★★", "1970-01-01")]
