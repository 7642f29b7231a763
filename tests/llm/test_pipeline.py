"""The corpus pipeline's stages on documents made up for these tests, with odd rows."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
needs_tokenizers = pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 8))) for _ in range(3000)]

    def prose(n: int) -> str:
        return "\n".join(" ".join(rng.choice(words) for _ in range(10)) for _ in range(n))

    texts = [prose(rng.randint(4, 20)) for _ in range(60)]
    shared = prose(1)
    texts[10], texts[11] = texts[10] + "\n" + shared, texts[11] + "\n" + shared
    near = texts[0].split(" ")
    near[20] = "changed"
    texts += [" ".join(near), texts[1], texts[1], None, "", " \n", "too short", "same " * 300]
    return [(i, t, "en", ("a", "b", None)[i % 3], len(t or "")) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(4).cache()


def test_quality_stage_drops_junk_only(spark, rows, docs):
    kept = corpus_pipeline.quality(spark, docs, "")
    assert {r.doc_id for r in kept.collect()} == set(range(63)) and kept.columns == docs.columns


def test_line_stage_keeps_the_first_copy_of_a_line(spark, rows, docs):
    kept = {r.doc_id: r for r in corpus_pipeline.lines(spark, docs.where("doc_id < 63"), "").collect()}
    line = rows[10][1].split("\n")[-1]
    assert kept[10].text == rows[10][1] and line not in kept[11].text and kept[11].n_chars == len(kept[11].text)
    assert set(kept) == set(range(60))  # exact copies, and the one with a changed word, have no line left


def test_near_duplicate_stage_keeps_one_of_each_group(spark, docs):
    kept = corpus_pipeline.near_duplicates(spark, docs.where("doc_id < 63"), "")
    assert {r.doc_id for r in kept.collect()} == set(range(60)) and kept.columns == docs.columns


def test_mix_stage_repeats_documents_at_most_twice(spark, docs):
    ids = [r.doc_id for r in corpus_pipeline.mix(spark, docs, "").collect()]
    assert len(ids) > 60 and max(ids.count(i) for i in ids) <= 2


@needs_tokenizers
def test_whole_pipeline(spark, docs, tmp_path):
    for name, table in (("full", docs), ("empty", docs.limit(0))):
        table.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        pieces = corpus_pipeline.run(spark, f"{tmp_path}/{name}")
        found = {r.doc_id for r in pieces.select("doc_id").distinct().collect()}
        assert found <= set(range(60)) and (len(found) > 50 if name == "full" else not found)
