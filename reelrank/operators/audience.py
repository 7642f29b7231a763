"""Active users by day, week and month from small daily summaries.

A day's users are kept as a sketch that can be merged with others: those of later
deliveries with late ratings of the same day, and those of neighbouring days. So
old ratings are never read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.text import utc_date
from reelrank.operators.clean import valid_ratings

PRECISION = 14  # sketches of 2**14 registers: a standard error of 0.8 %, in 16 KB at most


def daily_summaries(ratings: DataFrame) -> DataFrame:
    """Valid ratings and a sketch of their users for each UTC day: ``day, n_ratings, users``."""
    days = valid_ratings(ratings).groupBy(F.floor(F.col("ts") / 86_400).alias("day"))
    return days.agg(F.count("*").alias("n_ratings"), F.hll_sketch_agg("user_id", PRECISION).alias("users"))


def audience(summaries: DataFrame) -> DataFrame:
    """Daily ratings, and distinct users of the day and of the 7 and 30 days ending with it.

    ``summaries`` may hold several rows for a day, from several deliveries. The window
    over all days has one row a day, however many ratings there are.
    """
    days = summaries.groupBy("day").agg(F.sum("n_ratings").alias("n_ratings"), F.hll_union_agg("users").alias("users"))

    def users(n: int):
        past = Window.orderBy("day").rangeBetween(1 - n, 0)
        return F.hll_sketch_estimate(F.hll_union_agg("users").over(past)).alias(f"users_{n}d")

    return days.select(utc_date(F.col("day") * 86_400).alias("date"), "n_ratings", users(1), users(7), users(30))
