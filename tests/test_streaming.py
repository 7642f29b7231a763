"""Streaming jobs over files arriving in several batches, with a stop and restart in between."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from reelrank.operators import clean as C
from reelrank.operators import conform as K
from reelrank.sources import tables
from reelrank.streaming import jobs as J

RAW = tables.RATINGS_SCHEMA

BATCHES = [
    [(1, 10, 3.0, 100), (1, 10, 3.0, 100), (2, 10, 4.0, 50), (3, 11, None, 10), (4, 12, 7.0, 10)],
    [(1, 10, 4.5, 200), (2, 10, 2.0, 40), (5, 13, 0.5, 1), (None, 13, 3.0, 1)],
    [(1, 10, 1.0, 200), (1, 10, 5.0, 200), (2, 11, 3.0, 60), (5, 13, 5.0, 1)],
    [(6, 14, 3.5, 5), (2, 10, 3.0, 45), (1, 11, 2.5, 7)],
]


def _write_files(spark, folder, batches, schema):
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"part{i}"))
        for f in os.listdir(os.path.join(folder, f"part{i}")):
            if f.endswith(".parquet"):
                os.rename(os.path.join(folder, f"part{i}", f), os.path.join(folder, f"batch{i}.parquet"))


def _two_stage(spark, start, batches, schema):
    """Run a stream over the first two files, stop, add the rest and restart from the checkpoint."""
    work = tempfile.mkdtemp(prefix="stream-")
    source = os.path.join(work, "in")
    os.makedirs(source)
    out = os.path.join(work, "out")
    _write_files(spark, os.path.join(work, "staging1"), batches[:2], schema)
    for f in sorted(os.listdir(os.path.join(work, "staging1"))):
        if f.endswith(".parquet"):
            os.rename(os.path.join(work, "staging1", f), os.path.join(source, f))
    queries = start(source, out)
    J.await_all(queries if isinstance(queries, list) else [queries])
    _write_files(spark, os.path.join(work, "staging2"), batches[2:], schema)
    for f in sorted(os.listdir(os.path.join(work, "staging2"))):
        if f.endswith(".parquet"):
            os.rename(os.path.join(work, "staging2", f), os.path.join(source, f.replace("batch", "late")))
    queries = start(source, out)
    J.await_all(queries if isinstance(queries, list) else [queries])
    return out


def _all_rows(spark):
    return spark.createDataFrame([r for b in BATCHES for r in b], RAW)


def test_ingest_keeps_each_row_once(spark):
    out = _two_stage(spark, lambda s, o: J.start_ingest_ratings(spark, s, o, max_files_per_trigger=1), BATCHES, RAW)
    typed = K.conform_ratings(_all_rows(spark))
    expected = sorted(tuple(r) for r in C.valid_ratings(typed).collect())
    assert sorted(tuple(r) for r in spark.read.parquet(os.path.join(out, "ratings")).collect()) == expected
    bad = {(r.user_id, r.reason) for r in spark.read.parquet(os.path.join(out, "quarantine")).collect()}
    assert bad == {(3, "null_field"), (4, "rating_out_of_range"), (None, "null_field")}


def test_latest_ratings_upsert_equals_batch_cleaning(spark):
    out = _two_stage(spark, lambda s, o: J.start_latest_ratings(spark, s, o, max_files_per_trigger=1), BATCHES, RAW)
    expected = sorted(tuple(r) for r in C.clean_ratings(K.conform_ratings(_all_rows(spark))).collect())
    got = sorted(tuple(r) for r in J.latest_ratings_table(spark, out).collect())
    assert got == expected
    assert (1, 10, 5.0, 200) in got and (2, 11, 3.0, 60) in got
    # Pairs are not held in the executors' memory.
    assert not os.path.exists(os.path.join(out, "_checkpoints", "latest", "state"))


def test_item_activity_counts_distinct_raters(spark):
    out = _two_stage(spark, lambda s, o: J.start_item_activity(spark, s, o, max_files_per_trigger=1), BATCHES, RAW)
    clean = C.clean_ratings(K.conform_ratings(_all_rows(spark)))
    expected = sorted(tuple(r) for r in clean.groupBy("item_id").count().collect())
    assert sorted(tuple(r) for r in J.item_activity_table(spark, out).collect()) == expected
    assert not os.path.exists(os.path.join(out, "_checkpoints", "activity", "state"))
