"""Alignment of two tokenizers over a corpus: which tokens of one stand where which of the other do.

Both tokenizations of a text cover the same bytes. Offsets at which tokens of both
end cut them into groups, and all tokens of the first (A) in a group are linked with
all of the second (B). For every pair of ids, the number of documents that hold it
linked tells usual counterparts from chance ones.

The first pass over the texts counts pairs within each task. The distinct pairs then
get a minimal perfect hash, so that counts are dense vectors without keys: each
branch of the tasks' counts becomes one such vector, and the vectors are summed.
The second pass aligns the texts again and looks every link up, where the stored
pairs, kept in the order of the hash, prove that a count belongs to its pair.

Neither tokenizer joins a space to text before it, so texts are cut before single
spaces and each distinct part is aligned once for a worker's block of documents.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm import arrays
from reelrank.llm.perfect_hash import PerfectHash
from reelrank.llm.runs import Run

BLOCK = 1 << 22  # text bytes aligned at a time
UNIT = 1000  # new parts tokenized in one text
KNOWN = 500_000  # distinct parts remembered in one Python worker
HELD = 2_000_000  # pairs counted in a task before they are handed on
BUCKET = 1 << 18  # pairs hashed and counted in one task, about
BRANCHES = 16  # count vectors summed for each bucket
TABLE = 1 << 22  # pairs looked up in one pass over the texts; their table is broadcast


def _ragged(starts: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the elements of the chosen lists, and for each its place in ``which``."""
    counts = starts[which + 1] - starts[which]
    row = np.repeat(np.arange(len(which)), counts)
    return starts[which[row]] + np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts), row


def _joined(starts: np.ndarray, texts: pa.Array, separator: str) -> pa.Array:
    """Each list of texts as one text."""
    return pc.binary_join(pa.LargeListArray.from_arrays(starts, texts), pa.scalar(separator, pa.large_string()))


def _visible(data: np.ndarray) -> np.ndarray:
    """Bytes that end a visible ASCII or two-byte character (those led by C2 may be white space)."""
    out = (data > 32) & (data < 127)
    out[1:] |= (data[1:] >= 0x80) & (data[1:] < 0xC0) & (data[:-1] >= 0xC3) & (data[:-1] < 0xE0)
    return out


def _starts(counts: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)


class _Vocabulary:
    """The bytes that each token id stands for."""

    def __init__(self, entries: list[bytes]):
        self.entries = pa.array(entries, pa.large_binary())
        self.lengths = np.array([len(x) for x in entries])
        self.names = pa.array([str(i) for i in range(len(entries))], pa.large_string())

    def bytes_of(self, ids: np.ndarray) -> np.ndarray:
        return np.frombuffer(self.entries.take(pa.array(ids)).buffers()[2] or b"", np.uint8)[: self.lengths[ids].sum()]

    def joined(self, ids: np.ndarray, starts: np.ndarray) -> pa.Array:
        return _joined(starts, self.names.take(pa.array(ids)), ",")


def _byte_level(tokenizer) -> _Vocabulary:
    """Entries of a byte-level tokenizer, which writes each byte as one printable character."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*plain}))}
    entries = [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())]
    return _Vocabulary([bytes(of[c] for c in x) if all(c in of for c in x) else x.encode() for x in entries])


def _pieces(processor) -> _Vocabulary:
    """Entries of a piece tokenizer, which writes a space as U+2581 and some bytes as ``<0xHH>``."""
    names = [processor.id_to_piece(i) for i in range(processor.get_piece_size())]
    return _Vocabulary([bytes([int(x[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", x) else x.replace("▁", " ").encode() for x in names])


# How byte-level tokenizers of this kind split a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _quick_encoder(tokenizer, words: _Vocabulary):
    """The same tokenizer in a library that is several times faster, but fails on very long white space."""
    import tiktoken

    special = {i for i, token in tokenizer.get_added_tokens_decoder().items() if token.special}
    ranks = {entry: i for i, entry in enumerate(words.entries.to_pylist()) if i not in special}
    return tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


class Aligner:
    """Aligned parts of texts for one pair of tokenizer files."""

    def __init__(self, byte_path: str, piece_path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a, self.b = Tokenizer.from_file(byte_path), SentencePieceProcessor(model_file=piece_path)
        self.a.encode_special_tokens = True  # their names inside texts are plain text
        self.a_words, self.b_words = _byte_level(self.a), _pieces(self.b)
        self.quick = _quick_encoder(self.a, self.a_words)
        self._forget()

    def _forget(self) -> None:
        self.parts, self.groups = pa.array([], pa.large_string()), pa.array([], pa.large_string())
        self.sizes = np.empty((0, 4), np.int64)  # tokens of A, of B, groups, and 1 if the bytes differ
        self.links, self.times, self.first = np.empty(0, np.int64), np.empty(0, np.int64), np.zeros(1, np.int64)

    def _learn(self, parts: pa.Array) -> np.ndarray:
        """Align new parts, each of which begins with a space, and return their places in this memory."""
        data, begin = arrays.buffers(parts)
        # Parts that end visibly can follow each other in one text, which is much faster than a call for each.
        plain = _visible(data)[begin[1:] - 1] & (np.diff(begin) < 1000) & ~np.asarray(pc.match_substring(parts, "▁"))
        order = np.concatenate([np.flatnonzero(plain), np.flatnonzero(~plain)])
        units = np.concatenate([np.arange(0, plain.sum(), UNIT), np.arange(plain.sum(), len(parts) + 1)])
        self._align(parts.take(pa.array(order)), np.unique(units), -(-int(plain.sum()) // UNIT))
        place = np.empty(len(parts), np.int64)
        place[order] = np.arange(len(self.parts) - len(parts), len(self.parts))
        return place

    def _align(self, parts: pa.Array, units: np.ndarray, joined: int) -> None:
        """Align parts, tokenized in texts that begin at the parts ``units`` (the last entry is their number).

        The first ``joined`` texts hold many short parts each.
        """
        data, begin = arrays.buffers(parts)
        n, edges = len(parts), begin[units]
        texts = [data[at:to].tobytes().decode() for at, to in zip(edges, edges[1:])]
        odd = [x.ids for x in self.a.encode_batch_fast(texts[joined:], add_special_tokens=False)]
        coded = [
            ([self.quick.encode_ordinary(x) for x in texts[:joined]] + odd, self.a_words),
            (self.b.encode([x[1:] for x in texts], num_threads=1), self.b_words),  # it adds the space itself
        ]
        fits, sides = np.ones(len(texts), bool), []
        for lists, words in coded:
            ids = np.fromiter(chain.from_iterable(lists), np.int64)
            unit = np.repeat(np.arange(len(texts)), [len(x) for x in lists])
            fits &= np.bincount(unit, words.lengths[ids], minlength=len(texts)).astype(np.int64) == np.diff(edges)
            sides.append((ids, unit, words))
        for ids, unit, words in sides:
            same, here = np.ones(len(data), bool), np.repeat(fits, np.diff(edges))
            same[here] = words.bytes_of(ids[fits[unit]]) == data[here]
            fits &= np.logical_and.reduceat(same, edges[:-1]) if len(texts) else fits
        if not fits.all() and len(texts) < n:  # find the parts that differ
            self._align(parts, np.arange(n + 1), 0)
            return
        good = np.ones(n, bool) if fits.all() else fits
        sides = [(ids[fits[unit]], words) for ids, unit, words in sides]
        base = _starts(np.diff(begin) * good)
        ends = [np.cumsum(words.lengths[ids]) for ids, words in sides]
        cuts = np.intersect1d(*ends, assume_unique=True)
        owner = np.flatnonzero(good)[np.searchsorted(base[1:][good], cuts)]  # the part of each group
        kinds, names, sizes = [], [], []
        for (ids, words), end in zip(sides, ends):
            group = np.searchsorted(cuts, end)
            names.append(words.joined(ids, _starts(np.bincount(group, minlength=len(cuts)))))
            kinds.append(np.unique(group << 32 | ids, return_counts=True))
            sizes.append(np.bincount(owner[group], minlength=n))
        (a, a_times), (b, b_times) = kinds
        b_first = np.searchsorted(b >> 32, np.arange(len(cuts) + 1))
        other, row = _ragged(b_first, a >> 32)  # repeated ids of a group meet once, with their number
        n_groups = np.bincount(owner, minlength=n)
        text = _joined(_starts(n_groups), pc.binary_join_element_wise(*names, pa.scalar("|", pa.large_string())), ";")
        self.parts, self.groups = pa.concat_arrays([self.parts, parts]), pa.concat_arrays([self.groups, text])
        self.sizes = np.concatenate([self.sizes, np.stack([*sizes, n_groups, ~good], axis=1)])
        low = (1 << 32) - 1
        self.links = np.concatenate([self.links, (a[row] & low) << 32 | b[other] & low])
        self.times = np.concatenate([self.times, a_times[row] * b_times[other]])
        made = np.bincount(owner[a[row] >> 32], minlength=n)
        self.first = np.concatenate([self.first, self.first[-1] + np.cumsum(made)])

    def blocks(self, column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """For each block of texts: its range of rows, all parts as places in this memory, and where each text's start.

        Texts that either tokenizer does not give back byte for byte have no parts.
        """
        data, starts = arrays.buffers(column)
        for at, to in arrays.blocks(starts, BLOCK):
            begin = starts[at : to + 1] - starts[at]
            filled = np.diff(begin) > 0
            block = np.insert(data[starts[at] : starts[to]], begin[:-1][filled], 32)
            begin = begin + np.concatenate([[0], np.cumsum(filled)])
            cut = np.zeros(len(block), bool)
            cut[1:] = (block[1:] == 32) & _visible(block)[:-1]
            cut[begin[1:][filled] - 1] = False  # the piece tokenizer has no tokens for a part that is only its own space
            cut[begin[:-1][filled]] = True
            edges = np.append(np.flatnonzero(cut), len(block))
            coded = pa.LargeStringArray.from_buffers(len(edges) - 1, pa.py_buffer(edges), pa.py_buffer(block)).dictionary_encode()
            if len(self.parts) + len(coded.dictionary) > KNOWN:
                self._forget()
            place = pc.index_in(coded.dictionary, value_set=self.parts)
            new, place = np.asarray(place.is_null()), place.fill_null(0).to_numpy().astype(np.int64)
            if new.any():
                place[new] = self._learn(coded.dictionary.filter(pa.array(new)))
            place = place[coded.indices.to_numpy()]
            first = np.searchsorted(edges, begin)
            text = np.repeat(np.arange(to - at), np.diff(first))
            fits = np.bincount(text, self.sizes[place, 3], minlength=to - at) == 0
            yield at, to, place[fits[text]], _starts(np.diff(first) * fits)


@lru_cache(maxsize=1)
def aligner(byte_path: str, piece_path: str) -> Aligner:
    """The worker's aligner for two tokenizer files; kept between tasks."""
    return Aligner(byte_path, piece_path)


def _summed(pairs: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distinct, place = np.unique(pairs, return_inverse=True)
    return distinct, np.bincount(place, counts, minlength=len(distinct)).astype(np.int64)


def _pair_counts(docs: DataFrame, *paths: str) -> DataFrame:
    """``pair``, and in how many documents of a task it is linked (``docs``)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = aligner(*paths)
        pairs, counts = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            for _, _, parts, starts in own.blocks(batch["text"]):
                text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
                seen = np.unique(text * len(own.parts) + parts)
                place, row = _ragged(own.first, seen % max(len(own.parts), 1))
                found, code = np.unique(own.links[place], return_inverse=True)
                once = np.unique(seen[row] // max(len(own.parts), 1) * max(len(found), 1) + code)
                here = np.bincount(once % max(len(found), 1), minlength=len(found))
                pairs, counts = _summed(np.append(pairs, found), np.append(counts, here))
                if len(pairs) > HELD:
                    yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], ["pair", "docs"])
                    pairs, counts = pairs[:0], counts[:0]
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], ["pair", "docs"])

    return docs.select("text").mapInArrow(count, "pair long, docs long")


def _hashed(part: pa.Table) -> pa.Table:
    """Perfect hash of a bucket's distinct pairs, and the pairs in its order."""
    pairs = np.unique(part["pair"].to_numpy())
    numbers = PerfectHash.of(pairs)
    ordered = np.empty_like(pairs)
    ordered[numbers.numbers(pairs)] = pairs
    return pa.table({"bucket": part["bucket"][:1], "sizes": [numbers.sizes.tobytes()], "bits": [numbers.bits.tobytes()], "pairs": [ordered.tobytes()]})


def _hash_of(row: dict) -> PerfectHash:
    return PerfectHash(np.frombuffer(row["sizes"], np.int64), np.frombuffer(row["bits"], np.uint64))


def _vector(counts: pa.Table, index: pa.Table) -> pa.Table:
    """One branch's counts as a dense vector in the order of the bucket's hash."""
    row = index.to_pylist()[0]
    place = _hash_of(row).numbers(counts["pair"].to_numpy())
    vector = np.bincount(place, counts["docs"].to_numpy(), minlength=len(row["pairs"]) // 8).astype(np.int64)
    return pa.table({"bucket": index["bucket"], "vector": [vector.tobytes()]})


def _total(vectors: pa.Table, index: pa.Table) -> pa.Table:
    """Sum of a bucket's vectors, and for each pair whether no other pair of its A id has a higher count."""
    row = index.to_pylist()[0]
    total = sum(np.frombuffer(x, np.int64) for x in vectors["vector"].to_pylist())
    _, owner = np.unique(np.frombuffer(row["pairs"], np.int64) >> 32, return_inverse=True)
    most = np.zeros(owner.max() + 1, np.int64)
    np.maximum.at(most, owner, total)
    best = (total == most[owner]).astype(np.uint8)
    return index.append_column("counts", [[total.tobytes()]]).append_column("best", [[best.tobytes()]])


INDEX = "bucket long, sizes binary, bits binary, pairs binary"


def _count_tables(partial: DataFrame, run: Run) -> tuple[DataFrame, int]:
    """One row for each bucket of pairs with its hash, pairs, counts and best marks; and the number of buckets."""
    buckets = max(1, -(-partial.select("pair").distinct().count() // BUCKET))
    bucket = F.pmod(F.xxhash64(F.shiftright("pair", 32)), F.lit(buckets))  # all pairs of an A id meet in one
    partial = run.save(partial.withColumn("bucket", bucket), "bucketed")
    index = run.save(partial.select("bucket", "pair").distinct().groupBy("bucket").applyInArrow(_hashed, INDEX), "index")
    branches = F.explode(F.sequence(F.lit(0), F.lit(BRANCHES - 1))).alias("branch")
    dealt = partial.withColumn("branch", F.pmod(F.spark_partition_id(), F.lit(BRANCHES)))
    used = dealt.select("bucket", "branch").distinct()
    copies = index.select("*", branches).join(used, ["bucket", "branch"], "left_semi")
    vectors = dealt.groupBy("bucket", "branch").cogroup(copies.groupBy("bucket", "branch")).applyInArrow(_branch_vector, "bucket long, vector binary")
    tables = vectors.groupBy("bucket").cogroup(index.groupBy("bucket")).applyInArrow(_total, f"{INDEX}, counts binary, best binary")
    return run.save(tables, "counts"), buckets


def _branch_vector(counts: pa.Table, index: pa.Table) -> pa.Table:
    return _vector(counts, index.drop_columns(["branch"]))


class _Counts:
    """Counts of the pairs of some buckets."""

    def __init__(self, rows: list[dict]):
        self.tables = [
            (_hash_of(x), *(np.frombuffer(x[name], kind) for name, kind in (("pairs", np.int64), ("counts", np.int64), ("best", np.uint8))))
            for x in rows
        ]

    def look_up(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count of each pair and whether it is its A id's highest; 0 for pairs of other buckets."""
        count, best = np.zeros(len(pairs), np.int64), np.zeros(len(pairs), np.int64)
        for numbers, own, counts, marks in self.tables:
            place = numbers.numbers(pairs)
            known = (place >= 0) & (own[place] == pairs)
            count[known], best[known] = counts[place[known]], marks[place[known]]
        return count, best


SIZES = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
RESULT = f"doc_id long, {', '.join(f'{name} long' for name in SIZES)}, groups string"


def align(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """How every text's tokens by a byte-level (A) and a piece tokenizer (B) correspond.

    A reads the text after a space, which B adds itself. Returns ``doc_id``; the
    numbers of A and B tokens, groups and links; ``n_best``, the links whose pair
    is in more documents than, or as many as, any other pair of its A id;
    ``count_sum``, the sum of all links' document counts; and ``groups``, the ids as
    ``a1,a2|b1;a3|b2``. Null and empty texts, and those that either tokenizer does not
    give back byte for byte, have zeros and an empty string. Every row counts as a
    document, also with a repeated or null id.

    The number of pairs is limited by the two vocabularies, not by the corpus. Up to
    ``TABLE`` of them are broadcast; with more, the texts are aligned once for each
    such share of the pairs and the results added up.
    """
    spark = docs.sparkSession
    run = Run(spark, "token-alignment")
    partial = run.save(_pair_counts(docs, byte_path, piece_path), "pairs")
    tables, buckets = _count_tables(partial, run)
    shares = -(-buckets * BUCKET // TABLE)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    if shares > 1:
        rows = rows.withColumn("row", F.monotonically_increasing_id())
        rows = run.save(rows, "texts")
    found = []
    for share in range(shares):
        counts = spark.sparkContext.broadcast(tables.where(F.col("bucket") % shares == share).toArrow().to_pylist())

        def look_up(batches: Iterator[pa.RecordBatch], counts=counts) -> Iterator[pa.RecordBatch]:
            own, known = aligner(byte_path, piece_path), _Counts(counts.value)
            for batch in batches:
                for at, to, parts, starts in own.blocks(batch["text"]):
                    distinct, code = np.unique(parts, return_inverse=True)
                    place, row = _ragged(own.first, distinct)
                    count, best = known.look_up(own.links[place])
                    times = own.times[place]
                    sums = np.zeros((len(distinct), 3), np.int64)
                    for i, each in enumerate((times, times * best, times * count)):
                        np.add.at(sums[:, i], row, each)
                    running = np.concatenate([np.zeros((1, 6), np.int64), np.cumsum(np.hstack([own.sizes[distinct, :3], sums])[code], axis=0)])
                    totals = running[starts[1:]] - running[starts[:-1]]
                    text = _joined(starts, own.groups.take(pa.array(parts)), ";")
                    kept = batch.select([x for x in batch.schema.names if x != "text"]).slice(at, to - at)
                    yield pa.RecordBatch.from_arrays([*kept.columns, *map(pa.array, totals.T), text.cast(pa.string())], [*kept.schema.names, *SIZES, "groups"])

        found.append(rows.mapInArrow(look_up, RESULT if shares == 1 else RESULT.replace("doc_id long", "doc_id long, row long")))
    if shares == 1:
        return found[0]
    # Only these two differ between the shares.
    more = [x.select("row", "n_best", "count_sum") for x in found]
    added = more[0]
    for x in more[1:]:
        added = added.union(x)
    added = added.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return found[0].drop("n_best", "count_sum").join(added, "row").select("doc_id", *SIZES, "groups")
