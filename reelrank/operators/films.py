"""Catalogue ids that stand for one film, and ratings counted per film."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.sources.sinks import shared_dir


def film_ids(links: DataFrame) -> DataFrame:
    """The film of every linked movie: ``item_id, film_id``, one row for each movie.

    Movies that share an external id are one film, also through a chain of such
    pairs; ``film_id`` is the smallest ``item_id`` of the film. Missing ids connect
    nothing. Only movies that share an id with another take part in the search:
    in each round every group of movies joins the lowest group that it touches,
    until none touches a lower one. Each round's table is checkpointed (eager).
    """
    shared_dir(links.sparkSession)
    external = F.create_map(F.lit("imdb"), F.col("imdb_id"), F.lit("tmdb"), F.col("tmdb_id").cast("string"))
    linked = links.where("item_id is not null")
    keys = linked.select("item_id", F.explode(external).alias("db", "id")).where("id is not null")
    shared = keys.groupBy("db", "id").agg(F.min("item_id").alias("low"), F.max("item_id").alias("high")).where("low < high")
    keys = keys.distinct().join(shared.select("db", "id"), ["db", "id"]).checkpoint()
    films = keys.select("item_id", F.col("item_id").alias("film_id")).distinct()
    while True:
        touching = keys.join(films, "item_id").select("db", "id", "film_id").distinct()
        lowest = touching.groupBy("db", "id").agg(F.min("film_id").alias("low"))
        moves = touching.join(lowest, ["db", "id"]).groupBy("film_id").agg(F.min("low").alias("low")).where("low < film_id").checkpoint()
        if moves.isEmpty():
            break
        films = films.join(moves, "film_id", "left").select("item_id", F.coalesce("low", "film_id").alias("film_id")).checkpoint()
    return linked.select("item_id").distinct().join(films, "item_id", "left").select("item_id", F.coalesce("film_id", "item_id").alias("film_id"))


def merge_films(ratings: DataFrame, films: DataFrame) -> DataFrame:
    """Clean ratings per user and film: ``user_id, film_id, rating, ts, n_merged``.

    Keeps the latest rating of any of the film's movies (at equal times the
    higher one) and counts those ratings. A movie without a row in ``films``
    is its own film. The rows are dealt out once for both aggregates.
    """
    known = ratings.join(films, "item_id", "left").withColumn("film_id", F.coalesce("film_id", "item_id"))
    dealt = known.select("user_id", "film_id", "rating", "ts").repartition("user_id", "film_id")
    highest = dealt.groupBy("user_id", "film_id", "ts").agg(F.max("rating").alias("rating"), F.count("*").alias("n"))
    latest = [F.max_by("rating", "ts").alias("rating"), F.max("ts").alias("ts"), F.sum("n").alias("n_merged")]
    return highest.groupBy("user_id", "film_id").agg(*latest)
