"""Spelling variants, token alignment and vector search against brute-force versions on small, made-up rows."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelrank.llm import spelling, token_alignment, vector_search
from reelrank.llm.perfect_hash import PerfectHash

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")


def near(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced code point turns ``a`` into ``b``."""
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def variants_by_hand(words: list[str | None]) -> set[tuple]:
    n = {w: k for w, k in Counter(words).items() if w and len(w) >= 5 and k >= 3}
    others = {w: [x for x in n if near(w, x)] for w in n}
    form = {w: min(x, key=lambda y: (-n[y], y)) if x else None for w, x in others.items()}
    form = {w: x if x and n[x] >= 2 * n[w] else None for w, x in form.items()}

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n[w], len(others[w]), n.get(form[w])) for w in n}


@pytest.mark.parametrize("part", [40_000, 25])
def test_variants_equal_those_of_all_pairs(spark, monkeypatch, part):
    """Few letters, so that words have many near ones, runs of one letter and ties; also dealt over many parts."""
    monkeypatch.setattr(spelling, "PART", part)
    rng = random.Random(3)
    made_up = ["".join(rng.choices("aabé😀", k=rng.randint(3, 9))) for _ in range(500)] + ["a" * 400, "a" * 401]
    words = [w for w in made_up for _ in range(rng.choice([1, 3, 3, 6, 7, 12, 25, 60]))] + [None, "", None]
    table = spark.createDataFrame([(w, "x") for w in words], "word string, n string")
    found = spelling.group_variants(table).collect()
    assert {tuple(r) for r in found} == variants_by_hand(words) and len(found) == len({r.word for r in found})


def test_words_of_texts(spark):
    texts = [(1, "ÄPFEL Apfel's naïve×x, abcd ABCDE"), (2, None), (3, ""), (None, "x1hello2")]
    found = spelling.words(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.word) for r in found) == [(0, "hello"), (1, "abcde"), (1, "apfel"), (1, "naïve×x"), (1, "Äpfel")]


def test_no_words(spark):
    assert spelling.group_variants(spark.createDataFrame([], "word string")).count() == 0


def test_perfect_hash_numbers_every_key_once():
    for size in (0, 1, 5, 30_000):
        keys = np.unique(np.random.default_rng(1).integers(-(2**62), 2**62, size))
        numbers = PerfectHash.of(keys)
        assert sorted(numbers.numbers(keys)) == list(range(len(keys)))
        assert numbers.numbers(keys + 1).max(initial=-1) < max(len(keys), 1)


ALIGNED_TEXTS = [
    "The café, naïve  words.\nNew\tlines", "", None, " ", "  two  spaces ", "a▁b is not given back", "<s> </s> <|endoftext|> plain",
    "漢字かな交じり文 and 🤗🤗", "x" * 3000, " " * 5000 + "a", "The the THE the", "don't they're here 　 wide", "The the THE the", "\x00\x01 control",
]


@pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")
@pytest.mark.parametrize("bucket,table", [(1 << 18, 1 << 22), (40, 80)])
def test_alignment_equals_that_of_whole_texts(spark, monkeypatch, bucket, table):
    """Also with more pairs than are looked up at once."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_alignment, "BUCKET", bucket)
    monkeypatch.setattr(token_alignment, "TABLE", table)
    paths = [os.path.join(TOKENIZERS, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    a, b = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    a.encode_special_tokens = True
    a_bytes, b_bytes = (words.entries.to_pylist() for words in (token_alignment._byte_level(a), token_alignment._pieces(b)))

    def groups(text: str | None) -> list[tuple[list[int], list[int]]]:
        left = [(i, a_bytes[i]) for i in a.encode(f" {text}", add_special_tokens=False).ids] if text else []
        right = [(i, b_bytes[i]) for i in b.encode(text)] if text else []
        if any(b"".join(x for _, x in side) != f" {text}".encode() for side in (left, right)):
            return []
        ends = [np.cumsum([len(x) for _, x in side]).tolist() for side in (left, right)]
        found = defaultdict(lambda: ([], []))
        cuts = sorted(set(ends[0]) & set(ends[1]))
        for k, side in enumerate((left, right)):
            for (i, _), end in zip(side, ends[k]):
                found[next(c for c in cuts if c >= end)][k].append(i)
        return [found[c] for c in cuts]

    aligned = [groups(t) if t else [] for t in ALIGNED_TEXTS]
    docs_of = Counter(p for g in aligned for p in {(x, y) for xs, ys in g for x in xs for y in ys})
    expected = []
    for i, g in enumerate(aligned):
        links = [(x, y) for xs, ys in g for x in xs for y in ys]
        best = sum(docs_of[p] == max(n for q, n in docs_of.items() if q[0] == p[0]) for p in links[:400])
        text = ";".join(f"{','.join(map(str, xs))}|{','.join(map(str, ys))}" for xs, ys in g)
        expected.append((i, sum(len(x) for x, _ in g), sum(len(y) for _, y in g), len(g), len(links), best if len(links) <= 400 else None, sum(docs_of[p] for p in links), text))
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(ALIGNED_TEXTS)], "doc_id int, text string, n_a int").repartition(3)
    found = token_alignment.align(docs, *paths).orderBy("doc_id").collect()
    assert [tuple(r)[:5] for r in found] == [e[:5] for e in expected]
    assert [tuple(r)[6:] for r in found] == [e[6:] for e in expected]
    assert all(e[5] in (None, r.n_best) for r, e in zip(found, expected))


@pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")
def test_alignment_of_no_documents(spark):
    paths = [os.path.join(TOKENIZERS, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    assert token_alignment.align(spark.createDataFrame([], "doc_id long, text string"), *paths).count() == 0


def products_by_hand(rows: list[tuple], k: int) -> set[tuple]:
    usable = [(i, np.floor(256 * np.array(v or [0.0]))) for i, v in rows if i is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    width = max((len(v) for _, v in usable), default=1)
    usable = [(i, np.pad(v, (0, width - len(v))).astype(int)) for i, v in usable]
    out = set()
    for query in {i for i, _ in usable if i % 5 == 0}:
        own = np.array(min(tuple(v) for i, v in usable if i == query))
        best = sorted((-int(own @ v), i) for i, v in usable if i != query)[:k]
        out |= {(query, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    return out


def test_search_equals_all_products(spark, monkeypatch):
    """Clustered vectors that pivots can tell apart, in several passes, with ties and rows that take no part."""
    monkeypatch.setattr(vector_search, "QUERIES", 30)
    monkeypatch.setattr(vector_search, "FIRST", 4)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(8, 6)) * 5
    rows = [(int(i), [float(x) for x in centres[i % 8] + rng.normal(size=6) / 20]) for i in range(400)]
    rows += [(1000 + i, rows[5][1]) for i in range(12)] + [(7, rows[9][1]), (10, rows[3][1])]
    rows += [(500, None), (505, [1.0, None]), (510, [float("nan")] * 6), (515, [float("inf"), 1.0]), (520, []), (525, [2.0]), (None, [1.0] * 6)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, score string").repartition(4)
    found = vector_search.highest_products(table, F.col("vec_id") % 5 == 0).collect()
    assert {tuple(r) for r in found} == products_by_hand(rows, 5) and len(found) == len({(r.query_id, r.rank) for r in found})


def test_search_of_one_and_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    for rows in ([], [(5, [1.0, 2.0])], [(5, None)]):
        assert vector_search.highest_products(spark.createDataFrame(rows, schema), F.lit(True)).count() == 0
