"""Mixing overlapping sources to target weights as a min-cost flow.

Documents are summed by membership pattern (the set of sources they belong to).
Word capacity then flows from patterns to source quotas; each further copy of a
pattern's words costs more than the one before, so repetition is spread before
it is stacked. A source that shares no document with another needs no search: its
quota is taken from its own words. Only these sums reach the driver: one row per distinct pattern.
The documents themselves are chosen by a seeded order, cut where each pattern's
flow is used up.
"""

from __future__ import annotations

from collections import Counter, deque
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.llm.quality_rules import WORD
from reelrank.llm.runs import Run

COPIES = 2  # times a document may be taken
SLICES = 1 << 16  # parts of the seeded order that are summed before the exact cut


def repeating_weights(sources: Sequence[str | None], cycle: Sequence[float] = (3, 1, 2)) -> list[float]:
    """Weights dealt to the sources in order, starting over when they run out."""
    return [cycle[i % len(cycle)] for i in range(len(sources))]


def quotas(sizes: Sequence[int], weights: Sequence[float], budget: float, copies: int = COPIES) -> list[float]:
    """Split ``budget`` by weight; a source stops at ``copies`` times its size and the rest share its excess."""
    targets, open_ = [0.0] * len(sizes), set(range(len(sizes)))
    while open_:
        left = budget - sum(targets[i] for i in range(len(sizes)) if i not in open_)
        whole = sum(weights[i] for i in open_)
        for i in open_:
            targets[i] = left * weights[i] / whole if whole else 0.0
        over = {i for i in open_ if targets[i] > copies * sizes[i]}
        if not over:
            break
        for i in over:
            targets[i] = float(copies * sizes[i])
        open_ -= over
    return targets


def route(patterns: Sequence[tuple[Sequence[int], int]], targets: Sequence[int], copies: int = COPIES) -> list[int]:
    """Words to take from each pattern so that the source quotas fill at least cost.

    ``patterns`` are (members, words). The k-th copy of a word costs k - 1.
    Only sources that share patterns, or have several, take part in the flow.
    """
    uses = Counter(s for members, _ in patterns for s in members)
    tied = [p for p, (members, _) in enumerate(patterns) if len(members) > 1 or uses[members[0]] > 1]
    taken = [min(targets[members[0]], copies * words) for members, words in patterns]
    if tied:
        place = {s: i for i, s in enumerate(sorted({s for p in tied for s in patterns[p][0]}))}
        joint = [([place[s] for s in patterns[p][0]], patterns[p][1]) for p in tied]
        for p, words in zip(tied, _flow(joint, [targets[s] for s in place], copies)):
            taken[p] = words
    return taken


def _flow(patterns: Sequence[tuple[Sequence[int], int]], targets: Sequence[int], copies: int) -> list[int]:
    """Words from each pattern: flow is augmented along cheapest paths of the residual graph."""
    n, sink = len(patterns), 1 + len(patterns) + len(targets)
    graph: list[list[list]] = [[] for _ in range(sink + 1)]  # arcs: [to, room, cost, place of the reverse arc]

    def arc(a: int, b: int, room: int, cost: int) -> None:
        graph[a].append([b, room, cost, len(graph[b])])
        graph[b].append([a, 0, -cost, len(graph[a]) - 1])

    for p, (members, words) in enumerate(patterns):
        for k in range(copies):
            arc(0, 1 + p, words, k)
        for s in members:
            arc(1 + p, 1 + n + s, copies * words, 0)
    for s, target in enumerate(targets):
        arc(1 + n + s, sink, target, 0)
    while True:
        cost, via, queue, queued = {0: 0}, {}, deque([0]), {0}
        while queue:
            a = queue.popleft()
            queued.discard(a)
            for i, (b, room, price, _) in enumerate(graph[a]):
                if room > 0 and cost[a] + price < cost.get(b, 1 << 60):
                    cost[b], via[b] = cost[a] + price, (a, i)
                    if b not in queued:
                        queue.append(b)
                        queued.add(b)
        if sink not in cost:
            break
        path, b = [], sink
        while b:
            a, i = via[b]
            path.append(graph[a][i])
            b = a
        step = min(x[1] for x in path)
        for x in path:
            x[1] -= step
            graph[x[0]][x[3]][1] += step
    return [sum(graph[1 + p][k][1] for k in range(copies)) for p in range(n)]


def mix(
    docs: DataFrame,
    weigh: Callable[[Sequence[str | None]], Sequence[float]] = repeating_weights,
    share: float = 1.5,
    seed: int = 42,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """How often a mix takes each document.

    A document's size is its number of words. ``source_col`` is one source or
    an array of the sources a document belongs to; a null source (or an empty
    array) is a source of its own, ordered last. ``weigh`` gives the sources'
    weights, in code point order, and ``share`` the size of the mix as a part
    of all words. Returns per row: the id, ``sources``, ``size``,
    ``source_size`` and ``target`` (of its first source) and ``copies`` (0 to
    2). Texts without words have size 0 and are taken once when their source
    is taken whole, else by the seeded order. Ties in the order fall to the
    id; rows that repeat an id share one fate. Reruns agree.
    """
    spark, run = docs.sparkSession, Run(docs.sparkSession, "mixing")
    source = F.col(source_col)
    if docs.schema[source_col].dataType.typeName() != "array":
        source = F.array(source)
    source = F.when(F.size(source) > 0, F.array_distinct(F.sort_array(source))).otherwise(F.array(F.lit(None).cast("string")))
    sized = run.save(
        docs.select(
            F.col(id_col).alias("id"),
            source.alias("sources"),
            F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        ),
        "sizes",
    )
    totals = sized.groupBy("sources").agg(F.sum("size").alias("words")).collect()
    names = sorted({s for row in totals for s in row.sources}, key=lambda s: (s is None, s or ""))
    place = {s: i for i, s in enumerate(names)}
    words: Counter = Counter()
    for row in totals:
        words.update(dict.fromkeys(row.sources, row.words))
    own = [words[s] for s in names]
    targets = quotas(own, weigh(names), share * sum(row.words for row in totals))
    flows = route([([place[s] for s in row.sources], row.words) for row in totals], [round(t) for t in targets])
    plan = spark.createDataFrame(
        [
            (k, row.sources, own[place[row.sources[0]]], targets[place[row.sources[0]]], *divmod(flow, max(row.words, 1)))
            for k, (row, flow) in enumerate(zip(totals, flows))
        ],
        "pattern int, sources array<string>, source_size long, target double, whole long, part long",
    )
    # Sources compare as text, with a mark for null, which would match nothing in a join.
    key = F.to_json(F.struct(F.transform("sources", lambda s: F.struct(s.alias("s")))))
    planned = sized.withColumn("key", key).join(
        F.broadcast(plan.withColumn("key", key).drop("sources")) if len(totals) <= 10_000 else plan.withColumn("key", key).drop("sources"),
        "key",
    )
    draw = F.xxhash64(F.lit(seed), "id")
    drawn = planned.withColumn("draw", draw).withColumn("slice", F.pmod("draw", F.lit(SLICES)))
    order = Window.partitionBy("pattern").orderBy("slice")
    slices = drawn.groupBy("pattern", "slice", "part").agg(F.sum("size").alias("words"))
    cut = (
        slices.withColumn("before", F.sum("words").over(order) - F.col("words"))
        .where("before < part")
        .groupBy("pattern")
        .agg(F.max("slice").alias("cut"), F.max("before").alias("before"))
    )
    cut = run.save(cut, "cuts")
    cut = F.broadcast(cut) if len(totals) <= 10_000 else cut
    placed = drawn.join(cut, "pattern", "left")
    # Only the slice in which a pattern's flow ends is put in order, a small part of its documents.
    inside = Window.partitionBy("pattern").orderBy("draw", "id").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    edge = placed.where("slice = cut").withColumn("upto", F.col("before") + F.sum("size").over(inside))
    edge = edge.withColumn("more", (F.col("upto") - F.col("size") / 2 <= F.col("part")).cast("long")).drop("upto")
    rest = placed.where("cut is null or slice <> cut").withColumn("more", F.coalesce((F.col("slice") < F.col("cut")).cast("long"), F.lit(0)))
    columns = [F.col("id").alias(id_col), "sources", "size", "source_size", "target", (F.col("whole") + F.col("more")).alias("copies")]
    return rest.select(*columns).unionByName(edge.select(*columns))
