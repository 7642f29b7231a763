"""Jobs that write: reruns, missing inputs and what the written tables hold."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest

from conftest import data_root
from reelrank.plans import cleaning, serving, splitting

ROOT = data_root("sf0.001")


def _out():
    return os.path.join(tempfile.mkdtemp(prefix="run-"), "out")


def test_explore_and_split_rerun_gives_same_outputs(spark):
    out = _out()
    first = sorted(map(tuple, splitting.explore_and_split_job(spark, ROOT, out).collect()))
    with pytest.raises(Exception):
        splitting.explore_and_split_job(spark, ROOT, out)
    again = sorted(map(tuple, splitting.explore_and_split_job(spark, ROOT, out, overwrite=True).collect()))
    assert first == again
    for name in ("clean_ratings", "clean_movies", "splits", "cleaning_audit", "activity_summary", "matrix_density", "rare_entities"):
        assert os.path.isdir(os.path.join(out, name))
    parts = sorted(p for p in os.listdir(os.path.join(out, "splits")) if p.startswith("split="))
    assert parts == ["split=test", "split=train", "split=validation"]


def test_prepare_parquet_skips_missing_and_counts_copies(spark):
    source = tempfile.mkdtemp(prefix="delivery-")
    shutil.copy(os.path.join(ROOT, "movies.parquet"), os.path.join(source, "movies.parquet"))
    out = _out()
    rows = cleaning.prepare_parquet_job(spark, source, out).collect()
    assert [(r.table, r.n_rows) for r in rows] == [("movies", spark.read.parquet(os.path.join(ROOT, "movies.parquet")).count())]
    copy = spark.read.parquet(os.path.join(out, "movies"))
    original = spark.read.parquet(os.path.join(ROOT, "movies.parquet"))
    assert copy.schema == original.schema
    assert sorted(map(tuple, copy.collect()), key=repr) == sorted(map(tuple, original.collect()), key=repr)


def test_request_jobs_write_quarantine_and_responses(spark):
    out = _out()
    answers = serving.history_requests_job(spark, ROOT, out)
    quarantine = spark.read.parquet(os.path.join(out, "quarantine"))
    validated = spark.read.parquet(os.path.join(out, "validated"))
    assert quarantine.count() == validated.where("NOT valid").count()
    assert quarantine.where("reason IS NULL").count() == 0
    assert answers.where("n_returned > 100 OR n_returned < 0").count() == 0
    assert validated.count() == validated.select("request_id").distinct().count()
