"""Groups of spelling variants: words that differ in one letter, tied to their commonest form.

Every word is looked up in the whole vocabulary allowing for one inserted,
deleted or replaced code point. Such an error leaves one half of the word
untouched, so a search reads one half exactly and then the other with one error:
once from the front, and once from the back for errors in the first half. Both run
on an FM-index of the delimited vocabulary for that reading direction: a set of
entries that begin alike is an interval of ranks, and reading one more letter maps
it to the next interval with two look-ups, however many words begin that way.

The vocabulary is dealt out in sorted order, once by the words and once by the
words read backwards, and each part is indexed in a task of its own. A word is
searched for in all parts that hold entries with its exact half, mostly one. So
the size of a task is bounded and no part of the vocabulary has to be shared.
"""

from __future__ import annotations

import math
import string
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.runs import Run

PART = 40_000  # entries indexed in one task
CHUNK = 1 << 17  # letters of the words searched for at a time
LETTERS = "A-Za-zÀ-ÿ"


def words(docs: DataFrame, min_length: int = 5) -> DataFrame:
    """Every run of at least ``min_length`` letters in the texts, with its ``doc_id``; only A-Z are lower-cased."""
    runs = F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{min_length},}}"), F.lit(0))
    lower = F.translate("word", string.ascii_uppercase, string.ascii_lowercase)
    return docs.select("doc_id", F.explode(runs).alias("word")).select("doc_id", lower.alias("word"))


def _codes(entries: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all strings, a zero after each, and where each string starts."""
    text = "\0".join([*entries.to_pylist(), ""])
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)
    return codes, np.concatenate([[0], np.flatnonzero(codes == 0)[:-1] + 1])


class Index:
    """FM-index of a set of distinct strings, each read from its start to its delimiter.

    Row ``i`` stands for one place in one string; rows are sorted by what was
    read before that place, last letter first. The rows after reading a beginning
    are one interval, and reading a letter maps an interval to another.
    """

    def __init__(self, codes: np.ndarray, starts: np.ndarray):
        size = len(codes)
        place = np.arange(size) - np.repeat(starts, np.diff(np.append(starts, size)))
        rank, width = np.where(place > 0, np.roll(codes, 1), 0), 1
        while width <= place.max():  # sort by twice as many letters each time
            earlier = np.where(place >= width, np.roll(rank, width), 0)
            rank = np.unique(rank * (rank.max() + 1) + earlier, return_inverse=True)[1]
            width *= 2
        self.node, order = np.unique(rank, return_inverse=True)[1], np.argsort(rank, kind="stable")
        self.node, following = self.node[order], codes[order]
        self.size, self.strings = size, len(starts)
        self.steps = np.sort(following * size + np.arange(size))
        self.ends = np.searchsorted(starts, order[following == 0], "right") - 1
        span = int(codes.max()) + 1
        branches = np.unique(self.node * span + following)
        self.letters = branches % span
        self.first = np.searchsorted(branches // span, np.arange(self.node[-1] + 2))

    def read(self, low: np.ndarray, high: np.ndarray, letter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Intervals after one more letter; for the delimiter, the range in ``ends``."""
        return np.searchsorted(self.steps, letter * self.size + low), np.searchsorted(self.steps, letter * self.size + high)

    def branches(self, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All letters that can follow each interval: which interval, and the letter."""
        node = self.node[low]
        counts = self.first[node + 1] - self.first[node]
        which = np.repeat(np.arange(len(low)), counts)
        offset = np.arange(len(which)) - np.repeat(np.cumsum(counts) - counts, counts)
        return which, self.letters[self.first[node[which]] + offset]


def _search(index: Index, codes: np.ndarray, starts: np.ndarray, exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a searched string and an indexed one that differ in one letter after the first ``exact`` ones."""
    query, at = np.arange(len(starts)), starts
    low, high = np.zeros(len(starts), np.int64), np.full(len(starts), index.strings)
    erring = []
    for depth in range(len(codes)):
        free = exact <= depth
        if free.any():  # the next letter may be wrong: another one stands there, comes before it, or it is missing
            q, a, lo, hi = query[free], at[free], low[free], high[free]
            which, letter = index.branches(lo)
            other = (letter != codes[a[which]]) & (letter != 0)
            which, letter = which[other], letter[other]
            lo2, hi2 = index.read(lo[which], hi[which], letter)
            swap = codes[a[which]] != 0
            skip = codes[a] != 0
            skip[skip] = codes[a[skip]] != codes[a[skip] + 1]
            erring += [
                (q[which][swap], a[which][swap] + 1, lo2[swap], hi2[swap]),
                (q[which], a[which], lo2, hi2),
                (q[skip], a[skip] + 1, lo[skip], hi[skip]),
            ]
        low, high = index.read(low, high, codes[at])
        alive = (low < high) & (codes[at] != 0)
        query, at, low, high, exact = query[alive], at[alive] + 1, low[alive], high[alive], exact[alive]
        if not len(query):
            break
    query, at, low, high = (np.concatenate(x) for x in zip(*erring)) if erring else (query, at, low, high)
    found = []
    while len(query):  # the rest must fit exactly
        letter = codes[at]
        low, high = index.read(low, high, letter)
        fits = low < high
        whole = fits & (letter == 0)
        found.append((query[whole], index.ends[low[whole]]))
        fits &= letter != 0
        query, at, low, high = query[fits], at[fits] + 1, low[fits], high[fits]
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (query, query)


def _share_half(a: tuple, b: tuple, half: np.ndarray) -> np.ndarray:
    """Whether two strings read backwards end alike for ``half`` letters: a search from the front finds them too."""
    (a, a_end), (b, b_end) = a, b
    same, left = np.ones(len(half), bool), np.flatnonzero(half > 0)
    for i in range(1, int(half.max(initial=0)) + 1):
        left = left[half[left] >= i]
        equal = a[a_end[left] - i] == b[b_end[left] - i]
        same[left[~equal]] = False
        left = left[equal]
    return same


def _near_in_part(part: pa.Table) -> pa.Table:
    """What one part of the vocabulary holds for each word searched for: the number of near words and the commonest."""
    part = part.combine_chunks()
    entries, asked = part.filter(pc.invert(part["asks"])), part.filter(part["asks"])
    codes, starts = _codes(entries["key"])
    index, lasts = Index(codes, starts), np.append(starts[1:], len(codes)) - 1
    n = entries["n"].to_numpy()
    alphabetical = np.empty(len(entries), np.int64)
    alphabetical[pc.sort_indices(entries["word"]).to_numpy()] = np.arange(len(entries))
    wanted, begins = _codes(asked["key"])
    finals = np.append(begins[1:], len(wanted)) - 1
    exact, backwards = asked["exact"].to_numpy(), wanted[begins] == ord(">")
    count, best = np.zeros(len(asked), np.int64), np.full(len(asked), -1)
    edges = np.unique(np.searchsorted(begins, np.arange(0, len(wanted), CHUNK)))
    for at, to in zip(edges, [*edges[1:], len(begins)]):
        base = begins[at]
        query, entry = _search(index, wanted[base : finals[to - 1] + 1], begins[at:to] - base, exact[at:to])
        query += at
        again = backwards[query]
        half = np.where(again, finals[query] - begins[query] - exact[query], 0)
        again[again] = _share_half((wanted, finals[query[again]]), (codes, lasts[entry[again]]), half[again])
        query, entry = query[~again], entry[~again]
        count += np.bincount(query, minlength=len(asked))
        order = np.lexsort((alphabetical[entry], -n[entry], query))
        first, where = np.unique(query[order], return_index=True)
        best[first] = entry[order][where]
    form = pa.array(best, mask=best < 0)
    return pa.table(
        {"word": asked["word"], "n": asked["n"], "n_near": count, "form_n": entries["n"].take(form), "form": entries["word"].take(form)}
    )


def _near_words(vocabulary: DataFrame, run: Run) -> DataFrame:
    """``word``, ``n``, ``n_near`` and, of the near words, the commonest as ``form`` with its count ``form_n``."""
    both = F.array(F.concat(F.lit("<"), "word"), F.concat(F.lit(">"), F.reverse("word")))
    parts = max(1, math.ceil(2 * vocabulary.count() / PART))
    keys = vocabulary.select("word", "n", F.explode(both).alias("key")).repartitionByRange(parts, "key")
    keys = run.save(keys.withColumn("part", F.spark_partition_id()), "keys")
    spans = keys.groupBy("part").agg(F.min("key"), F.max("key")).orderBy("part").collect()  # one row for PART entries
    names, lows, highs = zip(*spans) if spans else ((), (), ())

    def routed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, parts, exact = [], [], []
            for row, key in enumerate(batch["key"].to_pylist()):
                length = len(key) - 1
                size = 1 + (length // 2 if key[0] == "<" else length - length // 2)
                half = key[:size]
                for i in range(bisect_left(highs, half), bisect_right(lows, half, key=lambda low: low[:size])):
                    rows.append(row)
                    parts.append(names[i])
                    exact.append(size)
            asked = batch.select(["word", "n", "key"]).take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([*asked.columns, pa.array(parts, pa.int32()), pa.array(exact, pa.int64())], ["word", "n", "key", "part", "exact"])

    asked = keys.mapInArrow(routed, "word string, n long, key string, part int, exact long").withColumn("asks", F.lit(True))
    entries = keys.select("word", "n", "key", "part", F.lit(0).cast("long").alias("exact"), F.lit(False).alias("asks"))
    found = entries.union(asked).groupBy("part").applyInArrow(_near_in_part, "word string, n long, n_near long, form_n long, form string")
    best = F.min(F.when(F.col("form").isNotNull(), F.struct((-F.col("form_n")).alias("less"), "form")))
    merged = found.groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), best.alias("best"))
    return merged.select("word", "n", "n_near", (-F.col("best.less")).alias("form_n"), "best.form")


def group_variants(words: DataFrame, min_length: int = 5, min_count: int = 3, ratio: int = 2) -> DataFrame:
    """Form and root of every distinct word, from a table with a row for each occurrence (column ``word``).

    Words are those of at least ``min_length`` code points that occur ``min_count``
    times or more; null words are left out. A word's ``form`` is the commonest word
    one letter away (ties: the first in code-point order) if that occurs at least
    ``ratio`` times as often, else null. ``root`` follows the forms to the last;
    a word without a form is its own root. Returns ``word``, ``form``, ``root``,
    ``n``, ``n_near`` (number of words one letter away) and ``form_n``.
    """
    if ratio < 2:
        raise ValueError("ratio must be 2 or more, so that counts at least double from form to form")
    run = Run(words.sparkSession, "spelling")
    counts = words.groupBy("word").agg(F.count("*").alias("n"))
    vocabulary = run.save(counts.where((F.col("n") >= min_count) & (F.char_length("word") >= min_length)), "vocabulary")
    near = _near_words(vocabulary, run)
    follows = F.col("form_n") >= ratio * F.col("n")
    near = run.save(near.select("word", F.when(follows, F.col("form")).alias("form"), "n", "n_near", F.when(follows, F.col("form_n")).alias("form_n")), "near")
    # Counts double from form to form, so no chain is longer than log2 of the largest count; each pass doubles the reach.
    longest = math.log2(near.agg(F.max("n")).first()[0] or 1)
    reach = near.where("form is not null").select("word", F.col("form").alias("root"))
    for i in range(math.ceil(math.log2(longest + 1))):
        further = reach.select(F.col("word").alias("root"), F.col("root").alias("next"))
        reach = run.save(reach.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), f"roots-{i}")
    return near.join(reach, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
