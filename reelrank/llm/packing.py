"""Packing documents into fixed-length training sequences as a cutting-stock problem.

Documents are tokenized and cut into full sequences and one shorter tail each.
Tails are counted by length class, and column generation finds how often to use
each pattern of classes: a linear program prices the classes, and a knapsack
over those prices proposes the next pattern. Only the histogram reaches the
driver. Documents are ranked within their class and take the places that the
rounded patterns offer, all in joins on small integers.

A seeded few tails are kept aside. They are strung together and cut to fill the
gaps that the patterns leave, so sequences come out full; what is left of them
makes sequences whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.llm.runs import Run
from reelrank.llm.tokens import encoder

LENGTH = 2048
CLASS = 16  # tail lengths are counted in steps of this many tokens
FILL = 0.04  # share of tails kept aside for the gaps
SLICES = 4096  # parts in which a group is numbered
TILE = 4096  # tokens of the string of fillers that are matched with gaps at a time

_PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, ids binary"


def tokenized(docs: DataFrame, tokenizer: str, end_id: int, id_col: str, text_col: str) -> DataFrame:
    """Pieces of at most ``LENGTH`` tokens, with their ids as little-endian unsigned 32-bit integers."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        for batch in batches:
            names = batch.column(0).to_pylist()
            for at, to, ids, starts in encode.encode(batch.column(1)):
                rows = []
                for k in range(to - at):
                    own = np.append(ids[starts[k] : starts[k + 1]], end_id).astype("<u4")
                    for i in range(0, len(own), LENGTH):
                        piece = own[i : i + LENGTH].tobytes()
                        rows.append((names[at + k], i, len(piece) // 4, zlib.crc32(piece), len(own), piece))
                columns = [pa.array(c, pa.binary() if i == 5 else pa.int64()) for i, c in enumerate(zip(*rows))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(cut, _PIECE)


def cutting_patterns(counts: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """How often to use which pattern: (times, pieces of each class), rounded down.

    ``counts[c]`` is the number of pieces of size ``c + 1``; a sequence holds
    ``len(counts)``. Starting from one pattern for each class, every step
    prices the classes by the current patterns and swaps in the pattern that a
    knapsack finds to be worth more than a sequence, until there is none.
    """
    room, classes = len(counts), np.flatnonzero(counts)
    if not len(classes):
        return []
    sizes, need = classes + 1, counts[classes].astype(float)
    basis = np.diag(room // sizes).astype(float)
    for _ in range(50 * len(classes)):
        prices = np.linalg.solve(basis.T, np.ones(len(classes)))
        best, last = np.zeros(room + 1), np.full(room + 1, -1)
        for space in range(1, room + 1):
            best[space] = best[space - 1]
            fit = sizes <= space
            worth = best[space - sizes[fit]] + prices[fit]
            if len(worth) and worth.max() > best[space] + 1e-12:
                last[space] = int(worth.argmax())
                best[space] = worth[last[space]]
        if best[room] <= 1 + 1e-9:
            break
        pattern, space = np.zeros(len(classes)), room
        while space > 0:
            if last[space] < 0:
                space -= 1
            else:
                pattern[last[space]] += 1
                space -= sizes[last[space]]
        used, change = np.linalg.solve(basis, need), np.linalg.solve(basis, pattern)
        ratio = np.where(change > 1e-9, np.maximum(used, 0) / np.where(change > 1e-9, change, 1), np.inf)
        basis[:, int(ratio.argmin())] = pattern
    times = np.floor(np.linalg.solve(basis, need) + 1e-6).astype(int)
    result = []
    for k in np.flatnonzero(times > 0):
        whole = np.zeros(room, int)
        whole[classes] = np.round(basis[:, k]).astype(int)
        result.append((int(times[k]), whole))
    return result


def _before(df: DataFrame, keys: list[str], value: str | Column, name: str) -> DataFrame:
    """Add to each row the sum of ``value`` over the rows before it, in seeded order within ``keys``.

    Sums of slices are put in order first, then the rows of each slice, so no
    group is put in order as a whole.
    """
    sliced = df.withColumn("__slice", F.pmod(F.xxhash64("uid"), F.lit(SLICES))).withColumn("__value", F.lit(value) if isinstance(value, int) else F.col(value))
    slices = sliced.groupBy(*keys, "__slice").agg(F.sum("__value").alias("__sum"))
    order = Window.partitionBy(*keys).orderBy("__slice")
    slices = slices.select(*keys, "__slice", (F.sum("__sum").over(order) - F.col("__sum")).alias("__before"))
    inner = Window.partitionBy(*keys, "__slice").orderBy("uid")
    joined = sliced.join(slices, [*keys, "__slice"])
    return joined.withColumn(name, F.col("__before") + F.sum("__value").over(inner) - F.col("__value")).drop("__slice", "__value", "__before")


def pack(
    docs: DataFrame, tokenizer: str, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text", with_ids: bool = False
) -> DataFrame:
    """Place every token of every document in sequences of at most 2048 tokens.

    A document is its token ids and then ``end_id``; a null or empty text is
    only that id. Returns one row per piece: ``doc_id``, ``start`` (its
    document's ids before it), ``length``, ``ids_crc32`` (checksum of its ids
    as little-endian unsigned 32-bit integers), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in the sequence, and with ``with_ids`` the
    ids themselves. Pieces fill a sequence without gaps. Rows that repeat an
    id, or have none, are packed one by one. An empty table gives no pieces.
    """
    run = Run(docs.sparkSession, "packing")
    # The number given to each piece is fixed once it is written.
    pieces = run.save(
        tokenized(docs, tokenizer, end_id, id_col, text_col).withColumn("uid", F.monotonically_increasing_id()), "pieces", "zstd"
    )
    aside = F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(10_000)) < int(FILL * 10_000)
    kind = F.when(F.col("length") == LENGTH, 0).when(aside, -1).otherwise(F.ceil(F.col("length") / CLASS))
    known = pieces.select("uid", "length", kind.cast("int").alias("kind"))
    counts, tokens, spare = np.zeros(LENGTH // CLASS, int), np.zeros(LENGTH // CLASS), 0
    for row in known.where("kind <> 0").groupBy("kind").agg(F.count("*").alias("n"), F.sum("length").alias("tokens")).collect():
        if row["kind"] > 0:
            counts[row["kind"] - 1], tokens[row["kind"] - 1] = row["n"], row["tokens"]
        else:
            spare = row["tokens"]
    places, n_sequences = _places(counts, tokens, spare)
    numbered = _before(known.where("kind >= 0"), ["kind"], 1, "rank")
    # Pieces beyond the last place of their class, left by rounding, join the fillers.
    seats = docs.sparkSession.createDataFrame(places, "kind int, first long, last long, each long, sequence long, slot long")
    seated = numbered.where("kind > 0").join(F.broadcast(seats), "kind").where("rank between first and last")
    seated = seated.select(
        "uid", "length", (F.col("sequence") + F.expr("(rank - first) div each")).alias("sequence_id"),
        (F.col("slot") + F.expr("(rank - first) % each")).alias("slot"),
    )
    ends = Window.partitionBy("sequence_id").orderBy("slot")
    seated = run.save(seated.withColumn("offset", F.sum("length").over(ends) - F.col("length")).drop("slot"), "seated")
    full = numbered.where("kind = 0").select(
        "uid", "length", (F.col("rank") + n_sequences).alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )
    whole = seated.union(full).withColumn("from", F.lit(0).cast("long"))
    last = F.broadcast(seats.groupBy("kind").agg(F.max("last").alias("last")))
    rest = numbered.where("kind > 0").join(last, "kind", "left").where("last is null or rank > last")
    fillers = known.where("kind < 0").select("uid", "length").union(rest.select("uid", "length"))
    first_free = n_sequences + known.where("kind = 0").count()
    filled = _fill(run.save(_before(fillers, [], "length", "at"), "fillers"), seated, first_free, run)
    placed = whole.unionByName(filled).withColumnRenamed("length", "size")
    named = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    if with_ids:
        joined = pieces.join(placed, "uid")
        ids = F.expr("substring(ids, cast(4 * from as int) + 1, cast(4 * size as int))")
        return joined.select(
            "doc_id", (F.col("start") + F.col("from")).alias("start"), F.col("size").alias("length"),
            F.crc32(ids).alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", ids.alias("ids"),
        )
    uncut = pieces.select("uid", *named).join(placed, "uid").where("size = length")
    cut = pieces.join(placed.join(fillers.select("uid"), "uid", "left_semi"), "uid").where("size < length")
    checksum = F.expr("crc32(substring(ids, cast(4 * from as int) + 1, cast(4 * size as int)))")
    return uncut.select(*named, "sequence_id", "offset").union(
        cut.select("doc_id", F.col("start") + F.col("from"), "size", checksum, "doc_tokens", "sequence_id", "offset")
    )


def _places(counts: np.ndarray, tokens: np.ndarray, spare: int) -> tuple[list[tuple[int, ...]], int]:
    """Ranges of ranks of each class and the sequences they go to; the number of sequences.

    ``tokens`` are those of each class and ``spare`` those kept aside. Where
    long tails leave more room than these can fill, fewer sequences are built
    from patterns, and the tails left over are cut up as well.
    """
    patterns = cutting_patterns(counts)
    room = LENGTH * sum(times for times, _ in patterns)
    share = min(1.0, 0.999 * (spare + tokens.sum()) / room) if room else 1.0
    places, taken, sequence = [], np.zeros(len(counts), int), 0
    for times, pattern in patterns:
        times, slot = int(times * share), 0
        for c in np.flatnonzero(pattern) if times else ():
            each = int(pattern[c])
            to = min(int(counts[c]), int(taken[c]) + times * each)
            if to > taken[c]:
                places.append((int(c) + 1, int(taken[c]), to - 1, each, sequence, slot))
            taken[c], slot = to, slot + each
        sequence += times
    return places, sequence


def _fill(fillers: DataFrame, seated: DataFrame, first_free: int, run: Run) -> DataFrame:
    """Cut the string of fillers to fit the gaps, then sequences of their own."""
    spark = fillers.sparkSession
    total = fillers.agg(F.sum("length")).first()[0] or 0
    gaps = seated.groupBy(F.col("sequence_id").alias("uid")).agg(F.sum("length").alias("offset"))
    gaps = _before(gaps.withColumn("room", LENGTH - F.col("offset")).where("room > 0"), [], "room", "at")
    gaps = run.save(gaps.select(F.col("uid").alias("sequence_id"), "offset", "room", "at"), "gaps")
    left = max(0, total - (gaps.agg(F.sum("room")).first()[0] or 0))
    start = total - left
    own = spark.range(left // LENGTH).select(
        (F.col("id") + first_free).alias("sequence_id"), F.lit(0).cast("long").alias("offset"),
        F.lit(LENGTH).cast("long").alias("room"), (F.col("id") * LENGTH + start).alias("at"),
    )
    tail, at, free = [], total - left % LENGTH, first_free + left // LENGTH
    for bit in reversed(range(LENGTH.bit_length() - 1)):
        if left % LENGTH >> bit & 1:
            tail.append((free, 0, 1 << bit, at))
            at, free = at + (1 << bit), free + 1
    gaps = gaps.union(own).union(spark.createDataFrame(tail, "sequence_id long, offset long, room long, at long"))

    def tiles(length: str) -> Column:
        return F.explode(F.expr(f"sequence(at div {TILE}, (at + {length} - 1) div {TILE})"))

    strung = fillers.select("uid", "length", F.col("at").alias("piece_at"), tiles("length").alias("tile"))
    holes = gaps.select("sequence_id", "offset", "room", F.col("at").alias("hole_at"), tiles("room").alias("tile"))
    low, high = F.greatest("piece_at", "hole_at"), F.least(F.expr("piece_at + length"), F.expr("hole_at + room"))
    met = strung.join(holes, "tile").withColumn("low", low).withColumn("high", high)
    # A piece and a gap can meet in several tiles; the one where they first overlap counts.
    return met.where(f"low < high and low div {TILE} = tile").select(
        "uid", (F.col("high") - F.col("low")).alias("length"), "sequence_id",
        (F.col("offset") + F.col("low") - F.col("hole_at")).alias("offset"), (F.col("low") - F.col("piece_at")).alias("from"),
    )
