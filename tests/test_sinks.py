"""Files written by the jobs read back unchanged."""

from __future__ import annotations

import os
import tempfile

import pytest

from reelrank.plans.cleaning import prepare_parquet_job
from reelrank.plans.evaluation import EXPORT_SCHEMA, export_recommendations_job
from reelrank.sources import sinks, tables


def test_csv_round_trip_keeps_awkward_text(spark):
    # Titles made up for the test: quotes, commas, edge spaces, tabs, line breaks and non-Latin text.
    rows = [
        (1, 'Say "Hi", Bob (1999)', "Comedy|Drama"), (2, "", None), (3, "  lead and trail  ", ""),
        (4, "tab\there", "a\nb"), (5, None, "x"), (6, "Город 😀 Straße", '""'), (7, "a,b,\"c\"", " ,"),
    ]
    df = spark.createDataFrame(rows, "item_id int, title string, genres string")
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "out")
    sinks.write_csv(df, path)
    back = sinks.read_csv(spark, path, "item_id int, title string, genres string")
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)
    with pytest.raises(Exception):
        sinks.write_csv(df.limit(2), path)
    sinks.write_csv(df.limit(2), path, overwrite=True)
    assert sinks.read_csv(spark, path, "item_id int, title string, genres string").count() == 2


def test_csv_files_quote_only_what_needs_it(spark):
    # Titles made up for the test.
    rows = [(1, " lead"), (2, "trail "), (3, "plain title"), (4, ""), (5, None), (6, 'a "b"')]
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "out")
    sinks.write_csv(spark.createDataFrame(rows, "item_id int, title string"), path, single_file=True)
    (name,) = [f for f in os.listdir(path) if f.startswith("part-")]
    with open(os.path.join(path, name), encoding="utf-8") as fh:
        lines = fh.read().splitlines()
    assert lines[0] == "item_id,title"
    assert sorted(lines[1:]) == ['1," lead"', '2,"trail "', "3,plain title", '4,""', "5,", '6,"a ""b"""']


def test_delivered_csv_becomes_parquet(spark):
    # Movies and ratings made up for the test.
    folder = tempfile.mkdtemp(prefix="delivery-")
    with open(os.path.join(folder, "movies.csv"), "w", encoding="utf-8") as fh:
        fh.write('movieId,title,genres\n1,"Say ""Hi"", Bob (1999)",Comedy|Drama\n2,"Two\nlines",\n')
    with open(os.path.join(folder, "ratings.csv"), "w", encoding="utf-8") as fh:
        fh.write("userId,movieId,rating,timestamp\n1,1,3.5,964982703\n2,2,,964981247\n")
    counts = prepare_parquet_job(spark, folder, os.path.join(folder, "out"), fmt="csv")
    assert {r["table"]: r.n_rows for r in counts.collect()} == {"ratings": 2, "movies": 2}
    movies = spark.read.parquet(os.path.join(folder, "out", "movies")).collect()
    assert sorted(tuple(r) for r in movies) == [(1, 'Say "Hi", Bob (1999)', "Comedy|Drama"), (2, "Two\nlines", None)]
    ratings = spark.read.parquet(os.path.join(folder, "out", "ratings")).collect()
    assert sorted(tuple(r) for r in ratings) == [(1, 1, 3.5, 964982703), (2, 2, None, 964981247)]


def test_reading_delivered_csv_line(spark):
    folder = tempfile.mkdtemp(prefix="movies-")
    with open(os.path.join(folder, "movies.csv"), "w", encoding="utf-8") as fh:
        fh.write('movieId,title,genres\n1,"Say ""Hi"", Bob (1999)",Comedy|Drama\n')
    row = tables.read_named(spark, folder, "movies", fmt="csv").first()
    assert (row.movieId, row.title, row.genres) == (1, 'Say "Hi", Bob (1999)', "Comedy|Drama")


def test_reading_csv_with_inferred_types(spark):
    folder = tempfile.mkdtemp(prefix="ratings-")
    with open(os.path.join(folder, "ratings.csv"), "w", encoding="utf-8") as fh:
        fh.write("userId,movieId,rating,timestamp\n1,10,3.5,964982703\n2,20,4.0,964981247\n")
    df = tables.read_table(spark, os.path.join(folder, "ratings.csv"), None, fmt="csv")
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["int", "int", "double", "int"]
    assert df.count() == 2


def test_export_sorted_and_single_file(spark):
    recs = spark.createDataFrame(
        [(2, 5, "B, \"quoted\"", 1.5, 2), (1, 7, None, 3.0, 1), (2, 8, "Ünï", 2.5, 1)], EXPORT_SCHEMA
    )
    out = tempfile.mkdtemp(prefix="export-")
    _, csv_path = export_recommendations_job(recs, out, single_file=True)
    files = [f for f in os.listdir(csv_path) if f.startswith("part-")]
    assert len(files) == 1
    back = sinks.read_csv(spark, csv_path, EXPORT_SCHEMA).collect()
    assert [(r.user_id, r.rank) for r in back] == [(1, 1), (2, 1), (2, 2)]
    assert sorted(tuple(r) for r in back) == sorted(tuple(r) for r in recs.collect())


def test_run_folders_are_new(spark):
    a, b = sinks.new_run_dir(spark, "job"), sinks.new_run_dir(spark, "job")
    assert a != b and not os.path.exists(a.replace("file:", ""))


def test_csv_import_profiles_every_column(spark):
    from reelrank.plans import cleaning

    source, out = tempfile.mkdtemp(prefix="delivery-"), tempfile.mkdtemp(prefix="imported-") + "/out"
    titles = ['say "hi", a', "line\nbreak\r\n", " edge ", "", None, "映画", "映画"]
    movies = spark.createDataFrame([(i, t, None) for i, t in enumerate(titles)], "movieId bigint, title string, genres string")
    sinks.write_csv(movies, f"{source}/movies.csv")
    rows = cleaning.import_csv_job(spark, source, out).collect()  # the ratings are missing
    assert sorted(map(tuple, rows)) == [
        ("movies", "genres", "STRING", 7, 7, 0), ("movies", "movieId", "BIGINT", 7, 0, 7), ("movies", "title", "STRING", 7, 1, 5)
    ]
    assert [r.title for r in spark.read.parquet(f"{out}/movies").orderBy("movieId").collect()] == titles
    assert cleaning.import_csv_job(spark, out, out + "-none").count() == 0


def test_csv_export_runs_without_python_and_keeps_a_header(spark):
    path = tempfile.mkdtemp(prefix="csv-") + "/out"
    sinks.write_csv(spark.createDataFrame([], "a int, b string"), path)
    assert [r.value for r in spark.read.text(path).collect()] == ["a,b"]
    sinks.write_csv(spark.range(5).repartition(3), path, single_file=True, overwrite=True)
    assert [r.value for r in spark.read.text(path).collect()][0] == "id" and spark.read.text(path).count() == 6
