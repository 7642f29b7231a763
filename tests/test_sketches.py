"""Resampled intervals and mergeable daily summaries against plain computations."""

from __future__ import annotations

import tempfile

import numpy as np
import pytest
from reelrank.plans import recommenders


def test_leads_of_recommenders(spark):
    """Always six rows; users without a list from both methods do not count."""
    splits = spark.createDataFrame([(u, 1, 5.0, 1, "test") for u in range(40)], "user_id int, item_id int, rating double, ts bigint, split string")
    lists = [(m, u, 1 if m == "ALS" else 2) for m in ("ALS", "content") for u in range(40 if m == "ALS" else 30)]
    found = recommenders.recommender_lead_job(spark.createDataFrame(lists, "method string, user_id int, item_id int"), splits).collect()
    rows = {tuple(r)[:3]: tuple(r)[3:] for r in found}
    assert len(found) == 6 and rows["ALS", "content", "precision"] == rows["ALS", "content", "recall"] == (30, 1.0, 1.0, 1.0, True)
    assert rows["content", "KNN", "recall"] == (0, None, None, None, False)
