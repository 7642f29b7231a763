"""Near-duplicate documents by an LSH forest over MinHash signatures.

Every document's set of word shingles gets one MinHash signature, cut into
several labels of ``DEPTH`` hashes. Sorting all documents by one label puts
those that share a long prefix next to each other, so each document's
candidates are its nearest neighbours in each sorted order. How many hashes two
neighbours share adapts to the region: where documents crowd, neighbours agree
on more of the label, and elsewhere on fewer. Candidates are confirmed on the
full shingle sets, and links are followed to whole groups.

In a crowded region a document's nearest neighbours need not be the ones it is
linked with. Where candidates of different groups only just fail, the links
between the groups around them are found exactly: two sets that overlap enough
share one of their rarest shingles, so documents are joined on those. Bounds on
the overlap, which no linked pair fails, rule out most pairs before the full
sets are compared.

The orders are range-sorted over the cluster, so a group of copies that holds a
third of the corpus spreads over many tasks, and each document compares with a
fixed number of neighbours there whatever the size of its group. The exact join
has no such bound: different groups that share a template are compared pair by
pair, spread over tasks by slices.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.llm import arrays
from reelrank.llm.components import connected_components
from reelrank.llm.runs import Run

TREES = 20  # sorted orders
DEPTH = 8  # hashes in a label
SHARED = 2  # hashes that neighbours must share to be candidates
NEAREST = 4  # neighbours on each side in each order
CLOSE = 15  # points of overlap below the threshold at which two groups are looked at again
CELLS = 1 << 20  # counters that tell rare shingles from common ones
BITS = 1024  # parities of a set's shingles, which bound how far two sets are apart
SLICE = 4096  # documents with the same shingle that one task holds


SETS = "id long, n long, key binary, labels array<binary>"


def near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group of near-duplicate texts that every document belongs to.

    Two documents are linked when their sets of ``width``-word shingles overlap
    by at least ``percent`` % of their union; groups follow links. Returns one
    row per input row: the id, ``n_shingles`` (size of the set),
    ``component_id`` (smallest id in the group) and ``kept`` (true for the row
    with that id).

    A text with fewer words than ``width`` is one shingle. Null, empty and
    blank texts have no shingles and stand alone. Rows that repeat an id get
    the same answer. A row without an id stands alone with a null group and is
    kept. Other columns are ignored.
    """
    run = Run(docs.sparkSession, "near-duplicates")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sets = run.save(texts.mapInArrow(_signer(width), SETS), "sets")
    equal = sets.where("n > 0 and id is not null").groupBy("key").agg(F.min("id").alias("first"))
    equal = run.save(equal, "equal")
    firsts = sets.join(equal.select("key", F.col("first").alias("id")), ["key", "id"], "left_semi")
    labels = firsts.select("id", F.posexplode("labels").alias("tree", "label"))
    checked = run.save(_confirm(_candidates(labels, run), texts, width, percent), "checked")
    groups = run.save(connected_components(checked.where("linked"), run), "groups")
    again = run.save(_crowded(checked.where("not linked"), firsts, groups), "crowded")
    if not again.isEmpty():
        pairs = run.save(_sharing(again, texts, run, width, percent), "sharing")
        # One link joins two groups, so their closest pair goes first; then all pairs of groups still apart.
        ends = _with_groups(pairs, groups).groupBy(F.least("own_a", "own_b"), F.greatest("own_a", "own_b"))
        closest = ends.agg(F.min(F.struct("apart", "a", "b")).alias("pair")).select("pair.a", "pair.b")
        groups = run.save(_joined(groups, _confirm(closest, texts, width, percent), run), "closer")
        rest = _with_groups(pairs, groups).where("own_a <> own_b").select("a", "b")
        groups = _joined(groups, _confirm(rest, texts, width, percent), run)
    own = equal.join(groups, F.col("first") == F.col("node"), "left").select(
        "key", F.coalesce("component", "first").alias("component")
    )
    answer = sets.select("id", "n", F.when(F.col("n") > 0, F.col("key")).alias("key")).join(own, "key", "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return answer.select(
        F.col("id").alias(id_col),
        F.col("n").alias("n_shingles"),
        component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
    )


def _signer(width: int):
    """Arrow function: size, 128-bit key and forest labels of each text's shingle set."""
    factors = arrays.seeds(TREES * DEPTH, 3) | np.uint64(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, to, hashes, starts in arrays.text_shingles(batch.column(1), width):
                own = [np.unique(hashes[a:b]) for a, b in zip(starts[:-1], starts[1:])]
                sizes = np.array([len(x) for x in own])
                full = sizes > 0
                begin = (np.cumsum(sizes) - sizes)[full]
                least = np.zeros((to - at, TREES * DEPTH), ">u4")
                keys = np.zeros((to - at, 2), np.uint64)
                if full.any():
                    flat = np.concatenate(own)
                    for k, factor in enumerate(factors):
                        least[full, k] = np.minimum.reduceat((flat * factor) >> np.uint64(32), begin)
                    keys[full, 0] = np.add.reduceat(flat, begin)
                    keys[full, 1] = np.add.reduceat(arrays.mix(flat), begin)
                label = pa.FixedSizeBinaryArray.from_buffers(
                    pa.binary(4 * DEPTH), (to - at) * TREES, [None, pa.py_buffer(least.tobytes())]
                ).cast(pa.binary())
                places = pa.array(np.arange(to - at + 1, dtype=np.int32) * TREES)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0)[at:to],
                        pa.array(sizes),
                        pa.array([x.tobytes() for x in keys], pa.binary()),
                        pa.ListArray.from_arrays(places, label),
                    ],
                    ["id", "n", "key", "labels"],
                )

    return sign


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Candidate pairs among rows sorted by tree and label.

    The first and last rows of the partition are returned too (``b`` null), so
    that neighbours across partition borders can be paired afterwards.
    """
    held, first = None, True
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if first and len(table):
            yield from _border(table.slice(0, NEAREST))
            first = False
        new = len(table)
        table = table if held is None else pa.concat_tables([held, table])
        old = len(table) - new
        ids = table["id"].to_numpy()
        tree = table["tree"].to_numpy()
        prefix = np.array([x[: 4 * SHARED] for x in table["label"].to_pylist()], f"S{4 * SHARED}")
        left, right = [], []
        for gap in range(1, NEAREST + 1):
            a, b = np.arange(max(0, old - gap), len(table) - gap), np.arange(max(gap, old), len(table))
            near = (tree[a] == tree[b]) & (prefix[a] == prefix[b])
            left.append(np.minimum(ids[a], ids[b])[near])
            right.append(np.maximum(ids[a], ids[b])[near])
        pairs = np.unique(np.stack([np.concatenate(left), np.concatenate(right)]), axis=1)
        n = pairs.shape[1]
        yield pa.RecordBatch.from_arrays(
            [pa.array(pairs[0]), pa.array(pairs[1]), pa.nulls(n, pa.int32()), pa.nulls(n, pa.binary())],
            ["a", "b", "tree", "label"],
        )
        held = table.slice(max(0, len(table) - NEAREST))
    if held is not None:
        yield from _border(held)


def _border(rows: pa.Table) -> Iterator[pa.RecordBatch]:
    columns = [rows["id"], pa.nulls(len(rows), pa.int64()), rows["tree"], rows["label"]]
    yield from pa.table(columns, ["a", "b", "tree", "label"]).to_batches()


def _candidates(labels: DataFrame, run: Run) -> DataFrame:
    """Pairs (``a`` < ``b``) of documents that are close neighbours in some sorted order."""
    ordered = labels.repartitionByRange("tree", "label", "id").sortWithinPartitions("tree", "label", "id")
    found = run.save(
        ordered.select("id", "tree", "label").mapInArrow(_neighbours, "a long, b long, tree int, label binary"),
        "neighbours",
    )
    # A few rows for each partition and order: their number does not depend on how long the partitions are.
    borders = found.where("b is null").select("a", "tree", "label").distinct()
    order = Window.partitionBy("tree").orderBy("label", "a")
    near = [F.struct(F.lead("a", k).over(order).alias("id"), F.lead("label", k).over(order).alias("label")) for k in range(1, NEAREST + 1)]
    across = (
        borders.select("a", "label", F.array(*near).alias("near"))
        .select("a", "label", F.explode("near").alias("other"))
        .where(F.substring("label", 1, 4 * SHARED) == F.substring("other.label", 1, 4 * SHARED))
        .select(F.least("a", "other.id").alias("a"), F.greatest("a", "other.id").alias("b"))
    )
    return run.save(found.where("b is not null").select("a", "b").union(across).where("a <> b").distinct(), "pairs")


def _confirm(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets overlap enough (``linked``), or only just fail."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    wanted = texts.join(ids, "id", "left_semi").dropDuplicates(["id"])
    left = wanted.select(F.col("id").alias("a"), F.col("text").alias("left"))
    right = wanted.select(F.col("id").alias("b"), F.col("text").alias("right"))

    def overlap(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked, close = np.zeros(len(batch), bool), np.zeros(len(batch), bool)
            one = arrays.text_shingles(batch.column(2), width)
            two = _each(arrays.text_shingles(batch.column(3), width))
            for row, (x, y) in enumerate(zip(_each(one), two)):
                shared = len(np.intersect1d(x, y, assume_unique=True))
                union = len(x) + len(y) - shared
                linked[row] = 100 * shared >= percent * union
                close[row] = 100 * shared >= (percent - CLOSE) * union
            found = pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(linked)], ["a", "b", "linked"])
            yield found.filter(pa.array(close))

    both = pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right")
    return both.mapInArrow(overlap, "a long, b long, linked boolean")


def _each(found) -> Iterator[np.ndarray]:
    """Shingle set of one text after the other."""
    for at, to, hashes, starts in found:
        for k in range(to - at):
            yield np.unique(hashes[starts[k] : starts[k + 1]])


def _with_groups(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs of documents with the groups that they belong to, ``own_a`` and ``own_b``."""
    for end in ("a", "b"):
        own = groups.select(F.col("node").alias(end), F.col("component").alias("own"))
        pairs = pairs.join(own, end, "left").withColumn(f"own_{end}", F.coalesce("own", end)).drop("own")
    return pairs


def _between_groups(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs of documents as pairs of the groups that they belong to, without those inside one group."""
    return _with_groups(pairs, groups).where("own_a <> own_b").select(F.col("own_a").alias("a"), F.col("own_b").alias("b")).distinct()


def _joined(groups: DataFrame, checked: DataFrame, run: Run) -> DataFrame:
    """Groups after those with a link between them became one."""
    links = _between_groups(checked.where("linked"), groups)
    return _merge(groups, connected_components(links, Run(run.spark, "near-duplicates")))


def _merge(groups: DataFrame, joined: DataFrame) -> DataFrame:
    """Groups after some of them were joined: ``joined`` gives their nodes' new component."""
    new = joined.select(F.col("node").alias("component"), F.col("component").alias("new"))
    moved = groups.join(new, "component", "left").select("node", F.coalesce("new", "component").alias("component"))
    return moved.union(joined.join(groups, "node", "left_anti").select("node", "component"))


def _crowded(close: DataFrame, firsts: DataFrame, groups: DataFrame) -> DataFrame:
    """Documents of all groups that came close to another group."""
    touched = _between_groups(close, groups).select(F.explode(F.array("a", "b")).alias("component")).distinct()
    own = groups.select(F.col("node").alias("id"), "component")
    placed = firsts.select("id").join(own, "id", "left").withColumn("component", F.coalesce("component", "id"))
    return placed.join(touched, "component", "left_semi").select("id", "component")


def _cell(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(32)).astype(np.int64) % CELLS


def _counter(width: int):
    """Arrow function: how many shingles of the partition's texts fall into each cell."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CELLS, np.int64)
        for batch in batches:
            for own in _each(arrays.text_shingles(batch.column(2), width)):
                np.add.at(total, _cell(own), 1)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["cell", "n"])

    return count


def _rarest(width: int, percent: int, common: np.ndarray):
    """Arrow function: size, parities and rarest shingles of each text's set, the rarest first.

    Of two sets that overlap by ``percent`` % of their union, each holds at
    least that part of itself in common, so one of the shingles beyond it is shared.
    """

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, bits, rare = [], [], []
            for own in _each(arrays.text_shingles(batch.column(2), width)):
                n = len(own)
                odd = np.bincount((own % np.uint64(BITS)).astype(np.int64), minlength=BITS) & 1
                order = np.lexsort((own, common[_cell(own)]))
                sizes.append(n)
                bits.append(np.packbits(odd.astype(bool)).view(np.int64))
                rare.append(own[order[: n + 1 + (-percent * n) // 100]].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(bits, pa.list_(pa.int64())), pa.array(rare, pa.list_(pa.int64()))],
                ["id", "component", "n", "bits", "rare"],
            )

    return pick


def _sharing(docs: DataFrame, texts: DataFrame, run: Run, width: int, percent: int) -> DataFrame:
    """Every pair of documents of different groups that may be linked, and a lower bound on how far ``apart`` they are.

    No linked pair is missing. A shingle of many documents is cut into slices
    of them, each joined with all the others by itself.
    """
    wanted = docs.join(texts, "id").select("id", "component", "text")
    cells = wanted.mapInArrow(_counter(width), "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    common = np.zeros(CELLS, np.int32)
    common[cells["cell"].to_numpy()] = np.minimum(cells["n"].to_numpy(), np.iinfo(np.int32).max)
    rare = run.save(
        wanted.mapInArrow(_rarest(width, percent, common), "id long, component long, n long, bits array<long>, rare array<long>"), "rare"
    )
    places = rare.select("id", "component", "n", "bits", F.posexplode("rare").alias("place", "shingle"))
    shared = places.groupBy("shingle").agg(
        F.min("component").alias("least"), F.max("component").alias("most"), F.ceil(F.count("*") / SLICE).alias("slices")
    )
    shared = run.save(shared.where("least <> most").select("shingle", "slices"), "shared")
    places = places.join(shared, "shingle")
    # The smaller set comes from a slice; what it shares with a larger one starts even earlier among its rarest.
    small = places.where(f"(n - place) * {100 + percent} >= {2 * percent} * n").withColumn("slice", F.expr("pmod(xxhash64(id), slices)"))
    large = places.withColumn("slice", F.explode(F.expr("sequence(0L, slices - 1)")))
    apart = " + ".join(f"bit_count(l.bits[{i}] ^ s.bits[{i}])" for i in range(BITS // 64))
    fits = [
        "l.shingle = s.shingle and l.slice = s.slice and l.component <> s.component",
        "(s.n < l.n or (s.n = l.n and s.id < l.id))",
        f"100 * s.n >= {percent} * l.n",
        f"least(s.n - s.place, l.n - l.place) * {100 + percent} >= {percent} * (s.n + l.n)",
        f"({apart}) * {100 + percent} <= {100 - percent} * (s.n + l.n)",
    ]
    pairs = large.alias("l").join(small.alias("s"), F.expr(" and ".join(fits)))
    return pairs.select(F.least("l.id", "s.id").alias("a"), F.greatest("l.id", "s.id").alias("b"), F.expr(apart).alias("apart")).groupBy(
        "a", "b"
    ).agg(F.min("apart").alias("apart"))
