"""Physical plans: built-in expressions only, filters reach the scan, per-user limits run before the shuffle."""

from __future__ import annotations

from conftest import data_root
from pyspark.sql import functions as F

from reelrank.plans import cleaning, evaluation, profiling, serving


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation(spark):
    root = data_root("sf0.001")
    for job in (serving.history_labels, serving.recommendation_requests, evaluation.rmse_gate, profiling.activity_summary):
        plan = _plan(job(spark, root))
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_filters_run_before_the_shuffle(spark):
    df = cleaning.clean_ratings(spark, data_root("sf0.001")).where(F.col("user_id") == 7)
    plan = _plan(df)
    # One user's rows are selected in the scan stage, below the deduplicating exchange.
    assert plan.index("Exchange") < plan.index("= 7)")
    # Completeness and range checks reach the Parquet reader itself.
    assert "PushedFilters: [IsNotNull(rating), IsNotNull(timestamp), GreaterThanOrEqual(rating,0.5)" in plan


def test_per_user_limit_is_partial_before_shuffle(spark):
    plan = _plan(serving.user_history(spark, data_root("sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_scan_reads_only_needed_columns(spark):
    df = profiling.item_activity(spark, data_root("sf0.001"))
    plan = _plan(df)
    assert "ReadSchema: struct<userId:bigint,movieId:bigint,rating:double,timestamp:bigint>" in plan
    movies = cleaning.short_titles(spark, data_root("sf0.001"))
    assert "ReadSchema: struct<movieId:bigint,title:string,genres:string>" in _plan(movies)
