"""The command-line runner finds jobs by name."""

from __future__ import annotations

import pytest

from reelrank.__main__ import find_job
from reelrank.plans import profiling, serving


def test_find_job_by_name():
    assert find_job("top_rated_movies") is profiling.top_rated_movies
    assert find_job("history_requests") is serving.history_requests


def test_unknown_or_internal_names_are_rejected():
    for name in ("no_such_job", "_errors", "export_recommendations_job"):
        with pytest.raises(SystemExit):
            find_job(name)


def test_cli_writes_and_refuses_existing_output(spark):
    import os
    import tempfile

    from conftest import data_root
    from reelrank.__main__ import main

    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "top")
    main(["top_rated_movies", data_root("sf0.001"), "--out", out])
    assert spark.read.parquet(out).count() == profiling.top_rated_movies(spark, data_root("sf0.001")).count()
    with pytest.raises(Exception):
        main(["top_rated_movies", data_root("sf0.001"), "--out", out])
    main(["top_rated_movies", data_root("sf0.001"), "--out", out, "--overwrite"])
