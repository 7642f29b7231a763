"""Batch answers to logged requests on small hand-made inputs."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from conftest import data_root
from reelrank.plans import evaluation
from reelrank.plans.evaluation import EXPORT_SCHEMA, export_recommendations_job
from reelrank.plans.serving import recommendation_requests_job
from reelrank.sources import tables

T = dt.datetime(2025, 1, 7, tzinfo=dt.timezone.utc)


def test_baseline_slice_table_is_broadcast(spark):
    df = evaluation.item_mean_recommendations(spark, data_root("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "BroadcastNestedLoopJoin" not in plan


def test_requests_answered_from_a_model_export(spark):
    """A known user gets the exported list up to the limit, an unknown one none; both requests are made up."""
    folder = tempfile.mkdtemp(prefix="export-")
    requests = [(1, None, "recommendations", "7", "2"), (2, None, "recommendations", "8", None)]
    spark.createDataFrame(requests, tables.REQUESTS_SCHEMA).write.parquet(os.path.join(folder, "lookup_requests.parquet"))
    recs = [(7, 10 + rank, f"Title {rank}", 5.0 - rank, rank) for rank in (1, 2, 3)]
    export, _ = export_recommendations_job(spark.createDataFrame(recs, EXPORT_SCHEMA), folder)
    rows = recommendation_requests_job(spark, folder, os.path.join(folder, "answers"), export=export).collect()
    got = {r.request_id: (r.status, [(x.item_id, x.score) for x in r.recommendations]) for r in rows}
    assert got == {1: ("ok", [(11, 4.0), (12, 3.0)]), 2: ("no_recommendations", [])}
