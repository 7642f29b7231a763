"""Activity, sparsity and catalogue profiles of clean ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.functions.text import short_title
from reelrank.operators.quantiles import approx_quantiles_expr

QUARTILES = (0.25, 0.5, 0.75)
QUARTILE_NAMES = ("q25", "median", "q75")


def dataset_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Distinct users, catalogue rows and rating rows (the service's headline counts)."""
    r = ratings.agg(
        F.count_distinct("user_id").alias("total_users"), F.count(F.lit(1)).alias("total_ratings")
    )
    m = movies.agg(F.count(F.lit(1)).alias("total_movies"))
    return r.crossJoin(m).select("total_users", "total_movies", "total_ratings")


def matrix_density(ratings: DataFrame) -> DataFrame:
    """Users, rated items, ratings, and ratings / (users x items); 0.0 when empty."""
    agg = ratings.agg(
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("item_id").alias("n_items"),
        F.count(F.lit(1)).alias("n_ratings"),
    )
    cells = F.col("n_users").cast("double") * F.col("n_items").cast("double")
    return agg.select(
        "n_users",
        "n_items",
        "n_ratings",
        F.coalesce(F.try_divide(F.col("n_ratings").cast("double"), cells), F.lit(0.0)).alias("density"),
    )


def user_activity(ratings: DataFrame) -> DataFrame:
    """Ratings per user: ``user_id, n_ratings_user``."""
    return ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_ratings_user"))


def item_activity(ratings: DataFrame) -> DataFrame:
    """Ratings per rated item: ``item_id, n_ratings_item``; unrated items are absent."""
    return ratings.groupBy("item_id").agg(F.count(F.lit(1)).alias("n_ratings_item"))


def _entity_counts(ratings: DataFrame) -> list[tuple[str, DataFrame]]:
    return [
        ("user", user_activity(ratings).select(F.col("n_ratings_user").alias("c"))),
        ("item", item_activity(ratings).select(F.col("n_ratings_item").alias("c"))),
    ]


def count_summary(counts: DataFrame, entity: str) -> DataFrame:
    """n, min, exact quartiles, max and mean of an integer column ``c``.

    Quartiles are the count at rank ``ceil(p * n)``. They come from the
    frequency table of distinct count values: there are at most sqrt(2N) of
    them for N ratings (and, for users of clean ratings, no more than the
    catalogue size), so the running sum over that table stays small while
    the counts themselves are never sorted.
    """
    totals = counts.agg(
        F.count(F.lit(1)).alias("n"),
        F.min("c").cast("bigint").alias("min"),
        F.max("c").cast("bigint").alias("max"),
        F.avg("c").alias("mean"),
    )
    ranks = totals.select(
        *[
            F.ceil(F.lit(p).cast("decimal(10,4)") * F.col("n")).cast("bigint").alias(f"r_{name}")
            for p, name in zip(QUARTILES, QUARTILE_NAMES)
        ]
    )
    freq = counts.groupBy("c").agg(F.count(F.lit(1)).alias("k"))
    running = Window.orderBy("c").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = freq.withColumn("cum", F.sum("k").over(running))
    picked = cum.crossJoin(F.broadcast(ranks)).agg(
        *[
            F.min(F.when(F.col("cum") >= F.col(f"r_{name}"), F.col("c"))).cast("bigint").alias(name)
            for name in QUARTILE_NAMES
        ]
    )
    return totals.crossJoin(picked).select(
        F.lit(entity).alias("entity"), "n", "min", *QUARTILE_NAMES, "max", "mean"
    )


def activity_summary(ratings: DataFrame) -> DataFrame:
    """Two rows, ``user`` and ``item``: count, min, quartiles, max and mean activity."""
    parts = [count_summary(c, e) for e, c in _entity_counts(ratings)]
    return parts[0].unionByName(parts[1])


def count_summary_approx(counts: DataFrame, entity: str, relative_error: float = 0.01) -> DataFrame:
    """As :func:`count_summary` in one pass, with quartiles of bounded rank error."""
    agg = counts.agg(
        F.count(F.lit(1)).alias("n"),
        F.min("c").cast("bigint").alias("min"),
        F.max("c").cast("bigint").alias("max"),
        F.avg("c").alias("mean"),
        approx_quantiles_expr(F.col("c"), list(QUARTILES), relative_error).alias("q"),
    )
    return agg.select(
        F.lit(entity).alias("entity"),
        "n",
        "min",
        *[F.col("q")[i].cast("bigint").alias(name) for i, name in enumerate(QUARTILE_NAMES)],
        "max",
        "mean",
    )


def activity_summary_approx(ratings: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Quick :func:`activity_summary` for very large inputs; n, min, max, mean exact."""
    parts = [count_summary_approx(c, e, relative_error) for e, c in _entity_counts(ratings)]
    return parts[0].unionByName(parts[1])


def rare_entities(ratings: DataFrame, min_ratings: int = 5) -> DataFrame:
    """Users and items with fewer than ``min_ratings`` ratings: count and share."""
    out = []
    for entity, counts in _entity_counts(ratings):
        agg = counts.agg(
            F.count_if(F.col("c") < min_ratings).alias("n_rare"), F.count(F.lit(1)).alias("n_total")
        )
        out.append(
            agg.select(
                F.lit(entity).alias("entity"),
                "n_rare",
                "n_total",
                F.coalesce(F.try_divide(F.col("n_rare").cast("double"), F.col("n_total")), F.lit(0.0)).alias("rate"),
            )
        )
    return out[0].unionByName(out[1])


def count_histogram(spark: SparkSession, counts: DataFrame, entity: str, bins: int = 30) -> DataFrame:
    """Equal-width histogram of an integer column ``c`` with every bin present.

    Bin of c is ``min((c - lo) * bins div (hi - lo), bins - 1)`` in exact
    integer arithmetic, or 0 when ``hi = lo``.
    """
    bounds = counts.agg(F.min("c").cast("bigint").alias("lo"), F.max("c").cast("bigint").alias("hi"))
    span = F.col("hi") - F.col("lo")
    bin_of = F.when(
        span == 0, F.lit(0)
    ).otherwise(F.least(F.expr(f"((c - lo) * {int(bins)}) div (hi - lo)"), F.lit(bins - 1)))
    filled = (
        counts.crossJoin(F.broadcast(bounds))
        .select(bin_of.cast("int").alias("bin"))
        .groupBy("bin")
        .agg(F.count(F.lit(1)).alias("n_entities"))
    )
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin")).crossJoin(
        F.broadcast(bounds.where(F.col("lo").isNotNull()))
    )
    def edge(b):
        return F.col("lo") + (b * span.cast("double")) / F.lit(float(bins))

    return grid.join(F.broadcast(filled), "bin", "left").select(
        F.lit(entity).alias("entity"),
        "bin",
        edge(F.col("bin")).alias("lo_edge"),
        edge(F.col("bin") + 1).alias("hi_edge"),
        F.coalesce(F.col("n_entities"), F.lit(0)).cast("bigint").alias("n_entities"),
    )


def activity_histogram(spark: SparkSession, ratings: DataFrame, bins: int = 30) -> DataFrame:
    """Histogram of ratings per user and per item: ``entity, bin, lo_edge, hi_edge, n_entities``."""
    parts = [count_histogram(spark, c, e, bins) for e, c in _entity_counts(ratings)]
    return parts[0].unionByName(parts[1])


def _ranked(df: DataFrame, order: list, n: int) -> DataFrame:
    """First ``n`` rows in ``order`` with a 1-based ``rank`` (top-k, then a window over k rows)."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_rated_movies(ratings: DataFrame, movies: DataFrame, min_votes: int = 50, n: int = 10) -> DataFrame:
    """Best mean rating among items with at least ``min_votes`` ratings, titled.

    Aggregates per item, keeps the top ``n`` with a distributed top-k, and
    only then joins the catalogue, so the join sees ``n`` rows.
    """
    per_item = ratings.groupBy("item_id").agg(
        F.avg("rating").alias("mean_rating"), F.count(F.lit(1)).alias("n_votes")
    )
    order = [F.col("mean_rating").desc(), F.col("n_votes").desc(), F.col("item_id").asc()]
    top = _ranked(per_item.where(F.col("n_votes") >= min_votes), order, n)
    titles = movies.select("item_id", "title")
    return (
        F.broadcast(top)
        .join(titles, "item_id", "left")
        .select("rank", "item_id", "title", "mean_rating", "n_votes")
    )


def movie_genres(movies: DataFrame) -> DataFrame:
    """One row per movie and pipe-separated genre piece: ``item_id, pos, genre``.

    Pieces are kept as written; an empty genres string gives one empty genre
    and a null gives none.
    """
    return movies.select(
        "item_id", F.posexplode(F.split(F.col("genres"), r"\|", -1)).alias("pos", "genre")
    ).select("item_id", F.col("pos").cast("int").alias("pos"), "genre")


def genre_item_counts(movies: DataFrame) -> DataFrame:
    """Movies per genre, most common first: ``rank, genre, n_items``.

    The number of distinct genre strings is bounded by the catalogue, so the
    final ranking window runs over a small table.
    """
    counts = movie_genres(movies).groupBy("genre").agg(F.count(F.lit(1)).alias("n_items"))
    order = Window.orderBy(F.col("n_items").desc(), F.col("genre").asc())
    return counts.select(F.row_number().over(order).cast("int").alias("rank"), "genre", "n_items")


def genre_rating_counts(ratings: DataFrame, movies: DataFrame, n: int = 10) -> DataFrame:
    """Genres whose movies received the most ratings, top ``n``: ``rank, genre, n_ratings``.

    Ratings are counted per item first, so the genre join sees one row per
    rated item instead of one per rating.
    """
    per_item = item_activity(ratings)
    per_genre = (
        movie_genres(movies)
        .join(per_item, "item_id")
        .groupBy("genre")
        .agg(F.sum("n_ratings_item").cast("bigint").alias("n_ratings"))
    )
    order = [F.col("n_ratings").desc(), F.col("genre").asc()]
    return _ranked(per_genre, order, n).select("rank", "genre", "n_ratings")


def table_preview(raw_movies: DataFrame, n: int = 10) -> DataFrame:
    """First ``n`` raw catalogue rows by id, title and genres (nulls first), with ``pos``."""
    order = [
        F.col("movieId").asc_nulls_first(),
        F.col("title").asc_nulls_first(),
        F.col("genres").asc_nulls_first(),
    ]
    top = raw_movies.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("pos"), "movieId", "title", "genres"
    )


def short_titles(movies: DataFrame, max_chars: int = 30) -> DataFrame:
    """Display title of every movie: text before the first ``" ("``, at most ``max_chars``."""
    return movies.select("item_id", "title", short_title(F.col("title"), max_chars).alias("short_title"))


def column_profile(df: DataFrame) -> DataFrame:
    """Rows, nulls and distinct values of every column, in one pass: ``column, type, n_rows, n_null, n_distinct``.

    Each row gives one entry a column, and equal entries are counted before they
    are shuffled. Text is compared exactly; numbers by value.
    """
    kinds = {f.name: f.dataType.simpleString().upper() for f in df.schema.fields}
    # Adding zero makes a negative zero an ordinary one.
    value = {name: F.col(f"`{name}`") + 0 if kind in ("FLOAT", "DOUBLE") else F.col(f"`{name}`") for name, kind in kinds.items()}
    entries = F.array(*[F.struct(F.lit(i).alias("pos"), value[name].cast("string").alias("value")) for i, name in enumerate(kinds)])
    counts = df.select(F.explode(entries).alias("e")).groupBy("e.pos", "e.value").agg(F.count("*").alias("n"))
    found = counts.groupBy("pos").agg(
        F.sum("n").alias("n_rows"), F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("n_null"), F.count("value").alias("n_distinct")
    )
    names = df.sparkSession.createDataFrame([(i, *x) for i, x in enumerate(kinds.items())], "pos int, column string, type string")
    zero = [F.coalesce(x, F.lit(0)).cast("long").alias(x) for x in ("n_rows", "n_null", "n_distinct")]
    return names.join(found, "pos", "left").select("column", "type", *zero)
