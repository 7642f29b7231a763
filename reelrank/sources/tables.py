"""Declared schemas of the raw input tables and their readers.

Every reader declares the schema instead of inferring it, so a file with a
missing or retyped column fails (or reads as null) predictably and the scan
never pays for a sampling pass.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Raw column layout of each delivered table, as written by the upstream export.
RATINGS_SCHEMA = "userId BIGINT, movieId BIGINT, rating DOUBLE, timestamp BIGINT"
MOVIES_SCHEMA = "movieId BIGINT, title STRING, genres STRING"
LINKS_SCHEMA = "movieId BIGINT, imdbId STRING, tmdbId BIGINT"
REQUESTS_SCHEMA = (
    "request_id BIGINT, requested_at TIMESTAMP, endpoint STRING, "
    "user_ref STRING, limit_param STRING"
)

SCHEMAS = {
    "ratings": RATINGS_SCHEMA,
    "movies": MOVIES_SCHEMA,
    "links": LINKS_SCHEMA,
    "lookup_requests": REQUESTS_SCHEMA,
}


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    """Location of table ``name`` inside a data folder."""
    return os.path.join(root, f"{name}.{fmt}")


def read_table(
    spark: SparkSession, path: str, schema: str | None, fmt: str = "parquet", multi_line: bool = True
) -> DataFrame:
    """Read one table, with a declared schema unless ``schema`` is None.

    ``fmt`` is ``parquet`` or ``csv``. CSV files carry a header row and use
    doubled quotes inside quoted fields, so titles holding quotes and commas
    survive the trip. Without a schema, CSV column types are inferred, which
    costs an extra pass over the files; Parquet carries its own schema.
    ``multi_line`` allows line breaks inside CSV fields, at the price of one
    task per file; without it, large files are split.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    if fmt == "parquet":
        return reader.parquet(path)
    if fmt == "csv":
        options = {"header": True, "quote": '"', "escape": '"', "multiLine": multi_line}
        if schema is None:
            options["inferSchema"] = True
        return reader.csv(path, **options)
    raise ValueError(f"unsupported format: {fmt}")


def read_named(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read a known table (ratings, movies, links, lookup_requests) from ``root``."""
    # Only titles can hold line breaks.
    return read_table(spark, table_path(root, name, fmt), SCHEMAS[name], fmt, multi_line=name == "movies")


def read_ratings(spark: SparkSession, root: str) -> DataFrame:
    return read_named(spark, root, "ratings")


def read_movies(spark: SparkSession, root: str) -> DataFrame:
    return read_named(spark, root, "movies")


def read_links(spark: SparkSession, root: str) -> DataFrame:
    return read_named(spark, root, "links")


def read_requests(spark: SparkSession, root: str) -> DataFrame:
    return read_named(spark, root, "lookup_requests")
