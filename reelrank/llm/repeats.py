"""Removal of byte strings that repeat across documents, found from positions sampled by content.

Strings are compared by hashes, called ranks here, in two rounds. A position
whose rank is unique, or whose whole surroundings are known to repeat, leaves
before the second:

1. 24 bytes, then the 76 around them, at sampled positions, which Spark sorts. A position is
   sampled when its 24-byte string hashes lowest among those inside some 50-byte
   string, so every 50-byte string holds a sampled position that depends on its
   content alone, and equal strings hold the same one.
2. 50 bytes, at every position near a sampled one that the first round left open,
   which Spark groups.

Inside a task, the rank of a string is a hash built by doubling: the rank of 2n
bytes comes from the ranks of its two halves.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm import arrays
from reelrank.llm.runs import Run

LENGTH = 50  # bytes of a string that counts as a repeat
GRAM = 24
INSIDE = LENGTH - GRAM + 1  # 24-byte strings inside one of 50

_U = np.uint64
_BYTE = arrays.seeds(256, 8)
_BASE = 0x9E3779B97F4A7C15


def ranks(data: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` bytes from each position on."""
    part, width, base = _BYTE[data], 1, _BASE
    out, have = None, 0
    while length:
        if length & 1:
            out = part if out is None else out[: len(part) - have] * _U(base) + part[have:]
            have += width
        length >>= 1
        if length:
            part = part[:-width] * _U(base) + part[width:]
            width, base = 2 * width, base * base % (1 << 64)
    return arrays.mix(out)


def _slide(values: np.ndarray, width: int, best: Callable) -> np.ndarray:
    """``best`` (minimum or maximum) of every ``width`` neighbouring values."""
    step = 1
    while 2 * step <= width:
        values, step = best(values[:-step], values[step:]), 2 * step
    return best(values[: step - width], values[width - step :]) if width > step else values


def _lowest(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ranks of all 24-byte strings, and the lowest inside each 50-byte one (0 if it crosses an end)."""
    gram = ranks(data, GRAM)
    lowest = _slide(gram, INSIDE, np.minimum)
    for end in ends[:-1]:
        lowest[max(0, end - LENGTH + 1) : end] = 0
    return gram, lowest


def _sampled(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Sampled positions in a block of texts: text, place in it, rank of 24 bytes, rank of their surroundings."""
    gram, lowest = _lowest(data, starts[1:])
    edge = np.zeros(INSIDE - 1, _U)
    at = np.flatnonzero(_slide(np.concatenate([edge, lowest, edge]), INSIDE, np.maximum) == gram)
    row = np.searchsorted(starts, at, "right") - 1
    left = np.maximum(at - INSIDE + 1, starts[row])
    right = np.minimum(at + LENGTH, starts[row + 1])
    # The surroundings are at least 50 bytes, so two overlapping ranks of 32 and the offsets of both ends tell them apart.
    half = ranks(data, 32)
    middle = np.minimum(left + 22, right - 32)
    around = half[left] * _U(3) + half[middle] * _U(5) + half[right - 32] * _U(7) + ((at - left) * 128 + right - at).astype(_U)
    return row, at - starts[row], gram[at], arrays.mix(around)


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, starts = arrays.buffers(batch.column(1))
        ids = batch.column(0).to_numpy()
        for a, b in arrays.blocks(starts, arrays.BLOCK_BYTES // 4):
            if starts[b] - starts[a] >= LENGTH:
                row, at, gram, around = _sampled(data[starts[a] : starts[b]], starts[a : b + 1] - starts[a])
                columns = [_signed(gram), _signed(around), pa.array(ids[a + row]), pa.array(at)]
                yield pa.RecordBatch.from_arrays(columns, ["gram", "around", "id", "at"])


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by rank pair and document: keep those that repeat, or may once looked at more closely.

    ``open`` is false where the same surroundings occur in an earlier document.
    Rows of a rank at the border of a batch count as open, which the next round settles.
    """
    gram, around, first = None, None, None
    for batch in batches:
        g, c, d = (batch.column(i).to_numpy() for i in range(3))
        if not len(g):
            continue
        new_gram = np.append(gram is None or g[0] != gram, g[1:] != g[:-1])
        new = new_gram | np.append(around is None or c[0] != around, c[1:] != c[:-1])
        begin = np.maximum.accumulate(np.where(new, np.arange(len(g)), -1))
        earliest = np.where(begin >= 0, d[begin], d[0] if first is None else first)
        group = np.cumsum(new_gram)
        several = np.bincount(group, new)[group] > 1
        several |= (group == group[0]) | (group == group[-1])
        again = d > earliest
        keep = pa.array(again | several)
        yield pa.RecordBatch.from_arrays([batch.column(2), batch.column(3), pa.array(~again)], ["id", "at", "open"]).filter(keep)
        gram, around, first = g[-1], c[-1], earliest[-1]


def _closer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ranks of the 50-byte strings that belong to open positions."""
    for batch in batches:
        for i in range(len(batch)):
            data = np.frombuffer(batch.column(1)[i].as_py().encode(), np.uint8)
            if len(data) < LENGTH:
                continue
            at = np.unique(batch.column(2)[i].values.to_numpy())
            gram, lowest = _lowest(data, np.array([len(data)]))
            at = at[at < len(gram)]
            near = np.unique((at[:, None] - np.arange(INSIDE)).ravel())
            near = near[(near >= 0) & (near < len(lowest))]
            near = near[np.isin(lowest[near], gram[at])]
            names = pa.array(np.full(len(near), batch.column(0)[i].as_py()))
            yield pa.RecordBatch.from_arrays([_signed(ranks(data, LENGTH)[near]), names, pa.array(near)], ["string", "id", "at"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove the marked strings from each text."""
    for batch in batches:
        rows = []
        for i in range(len(batch)):
            data = np.frombuffer((batch.column(1)[i].as_py() or "").encode(), np.uint8)
            marks = batch.column(2)[i]
            change = np.zeros(len(data) + 1, np.int64)
            if marks.is_valid:
                spans = marks.values.to_numpy()  # place and, in the lowest bit, whether it is a sampled one
                at, wide = spans >> 1, spans & 1
                np.add.at(change, np.clip(at - wide * (INSIDE - 1), 0, len(data)), 1)
                np.add.at(change, np.clip(at + LENGTH, 0, len(data)), -1)
            gone = np.cumsum(change[:-1]) > 0
            runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
            rows.append((len(data), int(gone.sum()), runs, data[~gone].tobytes()))
        columns = [pa.array(c, pa.binary() if k == 3 else pa.int64()) for k, c in enumerate(zip(*rows))] if rows else []
        if rows:
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every byte inside a 50-byte string that also starts in a document with a smaller id.

    Strings are judged on the input texts and never cross documents. Returns
    one row per input row: the id, ``n_bytes``, ``n_removed``, ``n_spans``
    (runs of removed bytes) and ``kept``, the remaining UTF-8 bytes joined. A
    null text counts as empty, and texts under 50 bytes stay whole, as do rows
    without an id. Rows that repeat an id count as one document: a place marked
    in one is removed in all. Other columns are ignored.
    """
    run = Run(docs.sparkSession, "repeats")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    named = texts.where("id is not null and text is not null")
    order = ["gram", "around", "id", "at"]
    sampled = named.mapInArrow(_sample, "gram long, around long, id long, at long")
    ranked = sampled.repartitionByRange(*order).sortWithinPartitions(*order)
    settled = run.save(ranked.mapInArrow(_settle, "id long, at long, open boolean"), "settled")

    unsettled = settled.where("open").groupBy("id").agg(F.collect_list("at").alias("at"))
    strings = named.join(unsettled, "id").select("id", "text", "at").mapInArrow(_closer, "string long, id long, at long")
    strings = run.save(strings, "strings")
    first = strings.groupBy("string").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    first = run.save(first, "first")  # frees the space of this shuffle before the next
    again = run.save(strings.join(first, "string").where("id > first").select("id", F.expr("2 * at").alias("mark")), "again")
    marks = again.union(settled.where("not open").select("id", F.expr("2 * at + 1")))
    marked = texts.join(marks.groupBy("id").agg(F.collect_list("mark").alias("marks")), "id", "left")
    cut = marked.select("id", "text", "marks").mapInArrow(_cut, "id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return cut.withColumnRenamed("id", id_col)
