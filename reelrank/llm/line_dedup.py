"""Repeated lines by a hash group-by and a deletion-neighbourhood join, in built-in SQL only.

Exact repeats are found at every length, by grouping hashes of the lines. Two
lines of ``MIN_WORDS`` words or more (or as the caller says) are also near when one changed, added or
missing word turns one into the other. Deleting each word of such a line in turn
gives its deletion neighbourhood; near lines share a member of it. Members are
joined as hashed keys, and for each key only the earliest line is carried on, so
a line shape that fills a third of the corpus costs one row per key, not a row
per pair.

Deletion variants are only made for lines that can have a partner: one edit
leaves either the first or the second half of a line as it was, so lines whose
halves occur nowhere else are ruled out by four keys each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.llm.quality_rules import WORD
from reelrank.llm.runs import Run

MIN_WORDS = 8  # shorter lines (headings, names) only repeat exact copies: one word is too much of them

# Hashes of the line's first and last half, also as they are in a line of one word less.
_HALVES = (
    "array_distinct(array("
    "xxhash64(1, slice(words, 1, n div 2)), xxhash64(1, slice(words, 1, (n - 1) div 2)),"
    "xxhash64(2, slice(words, n - n div 2 + 1, n div 2)), xxhash64(2, slice(words, n - (n - 1) div 2 + 1, (n - 1) div 2))))"
)
# Words before the first difference of two word lists.
_SAME = "coalesce(nullif(array_position(zip_with(words, other, (x, y) -> x <=> y), false), 0) - 1, greatest(size(words), size(other)))"


def _words() -> Column:
    return F.regexp_extract_all("text", F.lit(WORD), F.lit(0))


def repeated_lines(
    docs: DataFrame, run: Run, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS
) -> DataFrame:
    """Lines that repeat an earlier one: ``id``, ``line`` (from 0) and where the earlier line is.

    Lines are compared as sequences of words, so white space does not matter.
    Earlier means a smaller id, then a smaller line number, judged on the
    input. Lines of fewer than ``min_words`` words are listed if they equal an
    earlier one; lines without words, which part paragraphs, never are.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    lines = texts.select("id", F.posexplode(F.split("text", "\n")).alias("line", "text"))
    # Exploded rather than filtered: a filter on the words would find them a second time.
    some = F.filter(F.array(_words()), lambda words: F.size(words) > 0)
    worded = lines.select("id", "line", F.explode(some).alias("words")).withColumn("n", F.size("words"))
    keyed = worded.select(
        F.struct("id", "line").alias("at"),
        F.struct("n", F.xxhash64("words").alias("k1"), F.xxhash64(F.lit(3), "words").alias("k2")).alias("key"),
        F.when(F.col("n") >= min_words, F.expr(_HALVES)).alias("halves"),
    )
    keyed = run.save(keyed, "lines")
    firsts = run.save(keyed.groupBy("key", "halves").agg(F.min("at").alias("first"), F.count("*").alias("lines")), "firsts")
    equal = keyed.select("key", "at").join(firsts.where("lines > 1").select("key", "first"), "key").where("at <> first").select("at", "first")

    halves = firsts.select("first", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").count().where("count > 1")
    hopeful = halves.join(shared, "half", "left_semi").select("first.*").distinct()
    near = _near(texts, hopeful, run)
    return run.save(equal.union(near).groupBy("at").agg(F.min("first").alias("first")).select("at.*", "first"), "repeats")


def _near(texts: DataFrame, hopeful: DataFrame, run: Run) -> DataFrame:
    """Lines within one word edit of an earlier line (``at``, ``first``), among the ``hopeful`` ones."""
    wanted = hopeful.groupBy("id").agg(F.collect_set("line").alias("wanted"))
    lines = (
        texts.join(wanted, "id")
        .select("id", F.split("text", "\n").alias("lines"), F.explode("wanted").alias("line"))
        .select("id", "line", F.expr("lines[line]").alias("text"))
        .select(F.struct("id", "line").alias("at"), _words().alias("words"))
    )
    lines = run.save(lines, "hopeful")
    # The line without its word i: the words before it at their own places, those after it one place down.
    before = Window.partitionBy("at").orderBy("i").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy("at").orderBy(F.desc("i")).rowsBetween(Window.unboundedPreceding, -1)
    words = lines.select("at", F.size("words").alias("n"), F.posexplode("words").alias("i", "word"))
    kept = words.select(
        "at", "n", "i",
        F.bit_xor(F.xxhash64("word", "i")).over(before).alias("head"),
        F.bit_xor(F.xxhash64("word", F.col("i") - 1)).over(after).alias("tail"),
    )
    short = kept.select("at", "i", F.xxhash64(F.coalesce("head", F.lit(0)).bitwiseXOR(F.coalesce("tail", F.lit(0))), F.col("n") - 1).alias("variant"))
    whole = words.groupBy("at", "n").agg(F.bit_xor(F.xxhash64("word", "i")).alias("all")).select(
        "at", F.lit(-1).alias("i"), F.xxhash64("all", "n").alias("variant")
    )
    variants = run.save(short.union(whole), "variants")
    # A line with one word more meets the whole shorter line; two lines that differ in word i meet at (variant, i).
    least = variants.groupBy("variant", "i").agg(F.min("at").alias("first"), F.count("*").alias("lines"))
    wholes = F.min(F.when(F.col("i") < 0, F.col("first")))
    group = least.groupBy("variant").agg(
        wholes.alias("whole"), F.min(F.when(F.col("i") >= 0, F.col("first"))).alias("short"), F.sum("lines").alias("lines")
    )
    least = least.where("lines > 1 and i >= 0").select("variant", "i", "first")
    changed = variants.join(least, ["variant", "i"]).select("at", "first")
    resized = variants.join(group.where("lines > 1"), "variant").select("at", F.expr("if(i < 0, short, whole)").alias("first"))
    found = changed.union(resized).where("first < at").distinct()
    # Keys are hashes: confirm the edit distance on the words themselves.
    pairs = found.join(lines, "at").join(lines.select(F.col("at").alias("first"), F.col("words").alias("other")), "first")
    longer = F.size("words") - F.size("other")
    same = F.expr(_SAME)
    rest = F.when(longer == 0, F.expr("slice(words, same + 2, size(words)) = slice(other, same + 2, size(other))")).when(
        longer == 1, F.expr("slice(words, same + 2, size(words)) = slice(other, same + 1, size(other))")
    ).when(longer == -1, F.expr("slice(words, same + 1, size(words)) = slice(other, same + 2, size(other))"))
    return pairs.withColumn("same", same.cast("int")).where(rest).select("at", "first")


def drop_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS
) -> DataFrame:
    """Documents without lines that repeat an earlier line, or differ from one in a single word.

    Only lines of ``min_words`` words or more are compared up to a word; equal
    lines go at any length, but for those without words. The earliest such line
    stays. Returns every input row and column with its text rewritten, plus ``n_lines_dropped``. A null text stays null, a text
    that loses every line becomes empty, and a text that loses none is
    returned as it was. Rows that repeat an id, or have none, are taken as one
    document: a line that both hold at the same place is not a repeat.
    """
    run = Run(docs.sparkSession, "line-dedup")
    dropped = repeated_lines(docs, run, id_col, text_col, min_words).groupBy(F.col("id").alias("__id")).agg(F.collect_set("line").alias("__dropped"))
    joined = docs.join(dropped, docs[id_col].eqNullSafe(dropped["__id"]), "left")
    lines = joined.withColumn("__lines", F.split(F.col(text_col), "\n"))
    kept = F.expr("transform(array_except(sequence(0, size(__lines) - 1), __dropped), i -> __lines[i])")
    text = F.when(F.col("__dropped").isNull(), F.col(text_col)).otherwise(F.array_join(kept, "\n"))
    return lines.withColumn(text_col, text).select(
        *[docs[c] if c != text_col else F.col(c) for c in docs.columns],
        F.greatest(F.size("__dropped"), F.lit(0)).alias("n_lines_dropped"),
    )
