"""Exact search for the highest inner products, by elimination with a table of pivot distances.

Every vector is stored with its distances to a few dozen pivot vectors. For a
query, the largest difference between its own and a candidate's pivot distances
is a lower bound on how far apart the two are, and so an upper bound on their
inner product. Candidates are evaluated in the order of that bound until it
falls below the worst score still in the query's list: no later candidate can
enter it, so the result is exact whatever the pivots. Pivots only decide how
much work is saved: little for vectors that all lie equally far apart.

Components are turned into the integers ``floor(scale * x)`` and scores are exact
integers. Vectors without an id, that are null, hold a null, infinite or NaN
component, or are so long that a score could leave the range of a long take no
part; shorter vectors count as ending in zeros. An id's own rows are never its
neighbours. A query id in several rows is answered once, for its smallest vector;
candidates that repeat an id are listed once for each row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.llm.runs import Run

PIVOTS = 32
SAMPLE = 2000  # vectors that pivots are chosen from
QUERIES = 1 << 14  # queries answered in one pass over the table
GROUP = 128  # queries whose bounds are held at a time
FIRST = 128  # candidates evaluated before the bound is looked at again; doubles each time


def _integers(column: pa.Array, dims: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """One row of ``dims`` integers for each vector, and which of them can take part."""
    lengths = pc.list_value_length(column).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    values = pc.list_flatten(column).cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False) * scale
    row = np.repeat(np.arange(len(column)), lengths)
    place = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    with np.errstate(over="ignore", invalid="ignore"):
        squares = np.bincount(row, values * values, minlength=len(column))
    usable = np.asarray(column.is_valid()) & (squares < 2.0**61)  # false for NaN too
    out = np.zeros((len(column), dims), np.int64)
    kept = usable[row]
    out[row[kept], place[kept]] = np.floor(values[kept])
    return out, usable


def _distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Euclidean distance of every vector to every pivot."""
    out = np.empty((len(vectors), len(pivots)))
    for i, pivot in enumerate(pivots.astype(float)):
        out[:, i] = np.sqrt(((vectors - pivot) ** 2).sum(axis=1))
    return out


def _spread_out(vectors: np.ndarray, n: int) -> np.ndarray:
    """Up to ``n`` of the vectors, each the farthest from those chosen before."""
    chosen, gap = [], np.full(len(vectors), np.inf)
    while len(chosen) < min(n, len(vectors)) and gap.max() > 0:
        chosen.append(int(gap.argmax()))
        gap = np.minimum(gap, _distances(vectors, vectors[chosen[-1:]])[:, 0])
    return vectors[chosen]


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    values = pc.list_flatten(column).to_numpy(zero_copy_only=False).astype(kind)
    return values.reshape(len(column), len(values) // max(len(column), 1))


class _Lists:
    """The best candidates seen so far for each of a set of queries."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, distances: np.ndarray, k: int):
        self.ids, self.vectors, self.distances, self.k = ids, vectors, distances, k
        self.squares = (vectors.astype(float) ** 2).sum(axis=1)
        self.found = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in ids]

    def _bounds(self, group: slice, distances: np.ndarray, squares: np.ndarray) -> np.ndarray:
        """No candidate's score with a query exceeds this, rounding included."""
        apart = np.zeros((len(self.ids[group]), len(distances)))
        for own, other in zip(self.distances[group].T, distances.T):
            np.maximum(apart, np.abs(own[:, None] - other), out=apart)
        total = self.squares[group][:, None] + squares
        return (total * (1 + 1e-9) - apart**2) / 2 + 1

    def offer(self, ids: np.ndarray, vectors: np.ndarray, distances: np.ndarray) -> None:
        """Let a block of candidates compete."""
        squares = (vectors.astype(float) ** 2).sum(axis=1)
        for at in range(0, len(self.ids), GROUP):
            bounds = self._bounds(slice(at, at + GROUP), distances, squares)
            for query, bound in enumerate(bounds, at):
                order, done, size = np.argsort(-bound), 0, FIRST
                while done < len(order):
                    scores, names = self.found[query]
                    if len(scores) == self.k and bound[order[done]] < scores[-1]:
                        break  # an equal bound may still win by a smaller id
                    part = order[done : done + size]
                    part = part[ids[part] != self.ids[query]]
                    scores = np.append(scores, vectors[part] @ self.vectors[query])
                    names = np.append(names, ids[part])
                    best = np.lexsort((names, -scores))[: self.k]
                    self.found[query] = scores[best], names[best]
                    done, size = done + size, size * 2

    def table(self) -> pa.RecordBatch:
        counts = [len(names) for _, names in self.found]
        scores, names = (np.concatenate([x[i] for x in self.found] or [np.empty(0, np.int64)]) for i in (0, 1))
        return pa.RecordBatch.from_pydict({"query_id": np.repeat(self.ids, counts), "vec_id": names, "score": scores})


def highest_products(
    vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """The ``k`` other rows of highest inner product for each row where ``is_query`` holds.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the
    smaller id. The vectors are stored once with their pivot distances. Queries
    are then answered in groups of about ``QUERIES``, each in one pass over that
    table, in which a task returns no more than ``k`` rows a query.
    """
    run = Run(vectors.sparkSession, "vector-search")
    rows = vectors.select(
        F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks")
    ).where("id is not null")
    dims = max(rows.agg(F.max(F.size("vector"))).first()[0] or 0, 1)
    sample = rows.select("vector").orderBy(F.xxhash64("id")).limit(SAMPLE).toArrow()["vector"].combine_chunks()
    found, usable = _integers(sample, dims, scale)
    pivots = _spread_out(found[usable], PIVOTS)

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers, usable = _integers(batch["vector"], dims, scale)
            numbers, n = numbers[usable], int(usable.sum())
            distances = _distances(numbers, pivots)
            kept = batch.filter(pa.array(usable))
            lists = [
                pa.ListArray.from_arrays(np.arange(n + 1, dtype=np.int32) * x.shape[1], pa.array(x.ravel(), kind))
                for x, kind in ((numbers, pa.int32()), (distances, pa.float64()))
            ]
            yield pa.RecordBatch.from_arrays([kept["id"], kept["asks"], *lists], ["id", "asks", "vector", "distances"])

    index = run.save(rows.mapInArrow(measured, "id long, asks boolean, vector array<int>, distances array<double>"), "index")
    queries = run.save(index.where("asks").groupBy("id").agg(F.min(F.struct("vector", "distances")).alias("own")).select("id", "own.*"), "queries")
    passes = max(1, -(-queries.count() // QUERIES))
    lists = None
    for i in range(passes):
        part = queries.where(F.pmod(F.xxhash64("id"), F.lit(passes)) == i).toArrow().combine_chunks()
        asked = part["id"].to_numpy(), _matrix(part["vector"].combine_chunks(), np.int64), _matrix(part["distances"].combine_chunks(), float)

        def search(batches: Iterator[pa.RecordBatch], asked=asked) -> Iterator[pa.RecordBatch]:
            best = _Lists(*asked, k)
            for batch in batches:
                if len(batch) and len(asked[0]):
                    best.offer(batch["id"].to_numpy(), _matrix(batch["vector"], np.int64), _matrix(batch["distances"], float))
            yield best.table()

        own = index.select("id", "vector", "distances").mapInArrow(search, "query_id long, vec_id long, score long")
        own = run.save(own, f"found-{i}")
        lists = own if lists is None else lists.union(own)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return lists.select("query_id", F.row_number().over(order).alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
