"""Document fingerprints by one-permutation MinHash.

Each word shingle is hashed once and dropped into one of ``BINS`` bins, which
keeps its smallest value. Empty bins borrow from full ones along a fixed random
probe sequence (optimal densification), so fingerprints of short texts stay
comparable. Only the low four bits of each bin are stored, as one hexadecimal
digit; chance agreement of those bits is taken out of the estimate.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm import arrays

BINS = 512
BITS = 4
WIDTH = 5  # words in a shingle

_BIN = arrays.seeds(BINS, 6)
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
_PROBES = (arrays.seeds(BINS * 2048, 5) % np.uint64(BINS)).astype(np.int64).reshape(2048, BINS)


def fingerprints(column: pa.Array) -> np.ndarray:
    """One row of ``BINS`` small numbers per text; 255 throughout for a text without words."""
    rows = [np.empty((0, BINS), np.uint8)]
    for at, to, hashes, starts in arrays.text_shingles(column, WIDTH):
        bins = np.full((to - at, BINS), _EMPTY)
        doc = np.repeat(np.arange(to - at), np.diff(starts))
        place = doc * BINS + (hashes >> np.uint64(55)).astype(np.int64)
        np.minimum.at(bins.reshape(-1), place, hashes & np.uint64((1 << 55) - 1))
        _densify(bins)
        # Stirred with the bin's number, or borrowed values would agree in all bins by one chance.
        digits = (arrays.mix(bins + _BIN) & np.uint64((1 << BITS) - 1)).astype(np.uint8)
        digits[starts[1:] == starts[:-1]] = 255
        rows.append(digits)
    return np.concatenate(rows)


def _densify(bins: np.ndarray) -> None:
    """Fill empty bins from full ones, the same way for the same set of full bins."""
    empty = bins == _EMPTY
    full = BINS - empty.sum(axis=1)
    single = full == 1
    bins[single] = bins[single].min(axis=1)[:, None]
    row, bin_ = np.nonzero(empty & (full > 1)[:, None])
    for probe in _PROBES:
        if not len(row):
            return
        source = probe[bin_]
        found = ~empty[row, source]
        bins[row[found], bin_[found]] = bins[row[found], source[found]]
        row, bin_ = row[~found], bin_[~found]
    for r, b in zip(row, bin_):  # next to impossible: take the nearest full bin
        bins[r, b] = bins[r, np.flatnonzero(~empty[r])[0]]


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated overlap of the shingle sets behind two rows of fingerprints, from 0 to 1.

    Two texts without words are alike (1); one such text is like no other (0).
    """
    blank_a, blank_b = a[:, 0] == 255, b[:, 0] == 255
    chance = 1 / (1 << BITS)
    estimate = np.clip(((a == b).mean(axis=1) - chance) / (1 - chance), 0, 1)
    return np.where(blank_a | blank_b, (blank_a & blank_b).astype(float), estimate)


def as_text(prints: np.ndarray) -> list[str]:
    """Fingerprints as hexadecimal text; empty for texts without words."""
    digits = np.frombuffer(b"0123456789abcdef", np.uint8)[prints & 15]
    return ["" if p[0] == 255 else d.tobytes().decode() for p, d in zip(prints, digits)]


def fingerprint_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Id and ``fingerprint`` of every text; null, empty and blank texts have an empty fingerprint."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(as_text(fingerprints(batch.column(1))), pa.string())], [id_col, "fingerprint"]
            )

    texts = docs.select(F.col(id_col).cast("long").alias(id_col), F.col(text_col).alias("text"))
    return texts.mapInArrow(run, f"`{id_col}` long, fingerprint string")


def with_next_document(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Documents dealt so that each partition holds a run of ids in descending order and the row after it.

    That last row has ``borrowed`` true. After the smallest id comes the
    largest. Only one id for each partition passes the driver.
    """
    spark = docs.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    key = F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63)))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), key.alias("key"), F.col(text_col).alias("text"))
    edges = texts.agg(F.percentile_approx("key", [i / n for i in range(1, n)] or [0.5], 10 * n + 100)).first()[0] or []
    inner = sorted({float(e) for e in edges}) or [0.0]
    splits = [-float("inf"), *inner, float("inf")]
    bucketed = Bucketizer(splits=splits, inputCol="as_double", outputCol="bucket")

    def dealt(df: DataFrame) -> DataFrame:
        return bucketed.transform(df.withColumn("as_double", F.col("key").cast("double"))).withColumn("bucket", F.col("bucket").cast("int"))

    heads = sorted(dealt(texts.select("key")).groupBy("bucket").agg(F.max("key").alias("head")).collect())
    after = [(heads[i - 1]["head"], heads[i]["bucket"]) for i in range(len(heads))]
    lent = F.broadcast(spark.createDataFrame(after, "key long, lent_to int"))
    placed = dealt(texts).join(lent, "key", "left")
    both = F.array_compact(F.array(F.struct(F.col("bucket").alias("to"), F.lit(False).alias("borrowed")), F.when(F.col("lent_to").isNotNull(), F.struct(F.col("lent_to").alias("to"), F.lit(True).alias("borrowed")))))
    rows = placed.select("id", "key", "text", F.explode(both).alias("at")).select("id", "key", "text", "at.*")
    ordered = rows.repartitionById(len(splits) - 1, F.col("to")).sortWithinPartitions("borrowed", F.desc("key"), "text")
    return ordered.select("id", "text", "borrowed")


def edited_likeness(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How well fingerprints tell an edited text from an unrelated one.

    Every text's last third is replaced by as much of the start of the next
    document (in descending id order, the first following the last). Returns
    the id, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` (likeness to the edited text) and
    ``near_next`` (likeness to the next document). A null text counts as
    empty. Rows without an id come last; rows that repeat one follow each
    other in the order of their texts. A lone document is its own next one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            for at in range(0, len(batch), 256):
                rows = batch.slice(at, 256)
                ids, texts = rows.column(0).to_pylist(), [t or "" for t in rows.column(1).to_pylist()]
                borrowed, prints = rows.column(2).to_pylist(), fingerprints(rows.column(1))
                if held:
                    ids, texts, borrowed = [held[0], *ids], [held[1], *texts], [False, *borrowed]
                    prints = np.concatenate([held[2], prints])
                own = borrowed.index(True) if True in borrowed else len(ids) - 1
                held = None if True in borrowed else (ids[-1], texts[-1], prints[-1:])
                thirds = [len(t) // 3 for t in texts[:own]]
                edited = [t[: len(t) - k] + after[:k] for t, k, after in zip(texts[:own], thirds, texts[1:])]
                other = fingerprints(pa.array(edited, pa.string()))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(ids[:own], pa.int64()),
                        pa.array([len(t) for t in texts[:own]], pa.int64()),
                        pa.array([sha256(t.encode()).hexdigest() for t in edited], pa.string()),
                        pa.array(as_text(prints[:own]), pa.string()),
                        pa.array(as_text(other), pa.string()),
                        pa.array(likeness(prints[:own], other)),
                        pa.array(likeness(prints[:own], prints[1 : own + 1])),
                    ],
                    [id_col, "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
                )
                if True in borrowed:
                    return

    return with_next_document(docs, id_col, text_col).mapInArrow(
        run,
        f"`{id_col}` long, n_chars long, edited_sha256 string, fingerprint string, "
        "edited_fingerprint string, near_edited double, near_next double",
    )
