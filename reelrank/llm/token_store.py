"""A token store: documents' token ids as compact binary blocks in one order.

A store is a Parquet table of blocks. A block holds the concatenated ids of
consecutive documents, two bytes each when the vocabulary allows it, and their
end positions in Elias-Fano form: about two bits and the logarithm of the mean
document length for each document, with samples that let one boundary be read
without unpacking the others.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.llm.tokens import encoder

BLOCK_TOKENS = 1 << 19  # a block ends with the document that reaches this many ids
SAMPLE = 64  # bytes of the upper bits between two samples

_BLOCK = (
    "part int, before long, n_tokens long, width int, doc_ids array<long>, ids binary, "
    "low_bits int, low binary, high binary, samples binary"
)


@dataclass
class Boundaries:
    """A sorted list of numbers in Elias-Fano form."""

    count: int
    low_bits: int
    low: bytes
    high: bytes
    samples: bytes

    @classmethod
    def build(cls, values: np.ndarray) -> Boundaries:
        """Encode non-decreasing, non-negative ``values``."""
        n = len(values)
        low_bits = max(0, int(values[-1] // n).bit_length() - 1) if n else 0
        bits = (values[:, None] >> np.arange(low_bits)) & 1
        high = np.zeros((int(values[-1] >> low_bits) + n + 7) // 8 * 8 if n else 0, np.uint8)
        high[(values >> low_bits) + np.arange(n)] = 1
        ones = np.concatenate([[0], np.cumsum(high, dtype=np.int64)])
        return cls(
            n,
            low_bits,
            np.packbits(bits.astype(np.uint8).ravel(), bitorder="little").tobytes(),
            np.packbits(high, bitorder="little").tobytes(),
            ones[:: 8 * SAMPLE].astype("<u4").tobytes(),
        )

    def _low(self, at: int, to: int) -> np.ndarray:
        bits = np.unpackbits(np.frombuffer(self.low, np.uint8), bitorder="little", count=None) if to - at > 1 else None
        if bits is None:
            first, last = at * self.low_bits, to * self.low_bits
            part = np.frombuffer(self.low, np.uint8)[first // 8 : (last + 7) // 8]
            bits = np.unpackbits(part, bitorder="little")[first % 8 :][: last - first]
        return bits[: (to - at) * self.low_bits].reshape(to - at, self.low_bits) @ (1 << np.arange(self.low_bits, dtype=np.int64))

    def select(self, i: int) -> int:
        """The i-th value, from one sample and the few bytes after it."""
        samples = np.frombuffer(self.samples, "<u4")
        block = int(np.searchsorted(samples, i, "right")) - 1
        bits = np.unpackbits(np.frombuffer(self.high, np.uint8)[block * SAMPLE : (block + 1) * SAMPLE], bitorder="little")
        place = block * SAMPLE * 8 + int(np.flatnonzero(bits)[i - int(samples[block])])
        return ((place - i) << self.low_bits) + int(self._low(i, i + 1)[0])

    def all(self) -> np.ndarray:
        """Every value."""
        ones = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, np.uint8), bitorder="little"))
        return ((ones - np.arange(self.count)) << self.low_bits) + (self._low(0, self.count) if self.count > 1 else np.array([self._low(0, 1)[0]] if self.count else [], np.int64))


def write_store(
    docs: DataFrame, path: str, tokenizer: str, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Tokenize whole texts and write them as a store at ``path``, in ascending id order.

    ``tokenizer`` is a tokenizers file that every executor can read; ``end_id``
    is added after each document. A null or empty text is only that id. Rows
    without an id come first; rows that repeat one are all stored, side by
    side. Other columns are ignored.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        width = 2 if max(encode.size, end_id + 1) <= 1 << 16 else 4
        part, before = TaskContext.get().partitionId(), 0
        ids: list[np.ndarray] = []
        names: list[int | None] = []
        ends, length = [], 0

        def block() -> pa.RecordBatch:
            edge = Boundaries.build(np.array(ends, np.int64))
            row = {
                "part": part, "before": before, "n_tokens": length, "width": width, "doc_ids": names,
                "ids": np.concatenate(ids).tobytes(), "low_bits": edge.low_bits, "low": edge.low,
                "high": edge.high, "samples": edge.samples,
            }
            return pa.RecordBatch.from_pylist([row], schema)

        for batch in batches:
            known = batch.column(0).to_pylist()
            for at, to, found, starts in encode.encode(batch.column(1)):
                found = found.astype(f"<u{width}")
                for k in range(at, to):
                    ids += [found[starts[k - at] : starts[k - at + 1]], np.array([end_id], f"<u{width}")]
                    length += int(starts[k - at + 1] - starts[k - at]) + 1
                    names.append(known[k])
                    ends.append(length)
                    if length >= BLOCK_TOKENS:
                        yield block()
                        before += length
                        ids, names, ends, length = [], [], [], 0
        if names:
            yield block()

    schema = pa.schema(
        [("part", pa.int32()), ("before", pa.int64()), ("n_tokens", pa.int64()), ("width", pa.int32()),
         ("doc_ids", pa.list_(pa.int64())), ("ids", pa.binary()), ("low_bits", pa.int32()), ("low", pa.binary()),
         ("high", pa.binary()), ("samples", pa.binary())]
    )
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    texts.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(write, _BLOCK).write.parquet(path)


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a store: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``.

    ``ids`` is binary, little-endian unsigned 32-bit integers.
    """
    blocks = spark.read.schema(_BLOCK).parquet(path)
    # One row per written partition is put in order, not one per block or document.
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
    order = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    first = parts.select("part", (F.sum("tokens").over(order) - F.col("tokens")).alias("first"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                edges = Boundaries(len(row["doc_ids"]), row["low_bits"], row["low"], row["high"], row["samples"])
                ends = edges.all()
                starts = np.concatenate([[0], ends[:-1]])
                ids = np.frombuffer(row["ids"], f"<u{row['width']}").astype("<u4").tobytes()
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(starts + row["first"] + row["before"]),
                        pa.array(ends - starts),
                        pa.array([ids[4 * a : 4 * b] for a, b in zip(starts, ends)], pa.binary()),
                    ],
                    ["doc_id", "start", "n_tokens", "ids"],
                )

    return blocks.join(F.broadcast(first), "part").mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")
