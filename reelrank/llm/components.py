"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.runs import Run


def connected_components(links: DataFrame, run: Run) -> DataFrame:
    """Component of every linked node: columns ``node`` and ``component``, its smallest node.

    ``links`` has the long columns ``a`` and ``b``; direction and repeats do
    not matter, null ends are ignored. Links are rewired in alternating star
    steps: first every node's larger neighbours, then its smaller ones, are
    tied to the smallest node around it, until each component is one star.
    Each step is a grouped minimum and a join on node ids, so no component has
    to fit in one task, and each pass is written to the run's folder.
    """
    pairs = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    stars, state, step = run.save(pairs.distinct(), "links-0"), None, 0
    while True:
        found = stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v") % 1_000_003)).first()
        if found == state or found[0] == 0:
            break
        state, step = found, step + 1
        both = stars.union(stars.select("v", "u"))
        nearest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        up = both.where("v > u").join(nearest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = up.groupBy("u").agg(F.min("v").alias("m"))
        down = up.join(lowest, "u").select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
        stars = run.save(down.where("u <> v").distinct(), f"links-{step}")
    members = stars.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return members.union(stars.select("v", "v").distinct())
