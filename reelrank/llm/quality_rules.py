"""Quality rules as a bitmask ledger.

Every rule is evaluated once per document. The ledger stores the measurements
and one integer whose bits say which rules failed, so a new policy version or
the effect of a single rule is bit arithmetic over the ledger, not another pass
over the texts. Everything is built-in SQL: there is no shuffle, and the memory
a document needs is in proportion to its own length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"

# Bit positions of the rules in the ledger. Append new rules, never renumber.
RULES: dict[str, str] = {
    "few_words": "m.n_words < 10",
    "repeated_words": "100 * m.n_repeat_words > 20 * m.n_words",
    "symbols": "100 * m.n_symbols > 10 * m.n_words",
    "repeated_lines": "100 * m.n_dup_lines > 30 * m.n_lines",
    "word_length": "m.word_chars < 2 * m.n_words or m.word_chars > 20 * m.n_words",
    "capitals": "100 * m.n_capitals > 50 * m.word_chars",
}

# Rules that reject a document, by policy version.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_words"),
    "v1": tuple(RULES),
}


def _let(value: str, name: str, body: str) -> str:
    """SQL that evaluates ``value`` once per row and uses it in ``body`` as ``name``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _measured() -> str:
    """SQL for all measurements of a row's ``text`` and its failed rules, as one value.

    It is one expression so that a filter on the result evaluates it once.
    """
    windows = (
        "transform(sequence(4, size(words) - 1), "
        "i -> xxhash64(words[i-4], words[i-3], words[i-2], words[i-1], words[i]))"
    )
    any_twice = _let("array_sort(windows)", "sorted", "exists(sequence(1, size(sorted) - 1), i -> sorted[i] = sorted[i - 1])")
    # Places of five-word windows that occur more than once, in order; each covers up to five new words.
    placed = "sort_array(transform(windows, (x, i) -> struct(x as h, i as i)))"
    twice = (
        "array_sort(transform(filter(placed, (x, i) -> "
        "(i > 0 and x.h = placed[i - 1].h) or (i < size(placed) - 1 and x.h = placed[i + 1].h)), x -> x.i))"
    )
    covered = (
        "aggregate(twice, named_struct('n', 0L, 'last', -5), "
        "(a, x) -> named_struct('n', a.n + least(5, x - a.last), 'last', x), a -> a.n)"
    )
    repeated = _let(windows, "windows", f"if({any_twice}, {_let(placed, 'placed', _let(twice, 'twice', covered))}, 0L)")
    lines = r"filter(split(text, '\n'), x -> x rlike '[^\\x20\\x09-\\x0D]')"
    line_counts = _let(lines, "lines", "struct(size(lines) as n, size(lines) - size(array_distinct(lines)) as twice)")
    words = "regexp_extract_all(text, '" + WORD.replace("\\", "\\\\") + "', 0)"
    counts = _let(words, "words", f"""struct(
        bigint(size(words)) as n_words, bigint(length(array_join(words, ''))) as word_chars,
        bigint(regexp_count(text, '[#*$%&|<>]')) as n_symbols, {line_counts} as lines,
        if(size(words) < 6, 0L, {repeated}) as n_repeat_words, bigint(regexp_count(text, '[A-Z]')) as n_capitals)""")
    flat = _let(counts, "c", """struct(
        c.n_words, c.word_chars, c.n_symbols, bigint(c.lines.n) as n_lines, bigint(c.lines.twice) as n_dup_lines,
        c.n_repeat_words, c.n_capitals)""")
    bits = " | ".join(f"if({test}, {1 << bit}L, 0L)" for bit, test in enumerate(RULES.values()))
    return _let(flat, "m", f"""struct(
        m.n_words, m.word_chars, m.n_symbols, m.n_lines, m.n_dup_lines, m.n_repeat_words, m.n_capitals,
        {bits} as failed_rules)""")


def ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, measurements and ``failed_rules``, the bitmask of failed rules.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (any of
    ``#*$%&|<>``), ``n_lines`` and ``n_dup_lines`` (lines with a word; those
    equal to an earlier one), ``n_repeat_words`` (words inside five-word
    windows that occur at least twice) and ``n_capitals`` (A to Z). A null text
    counts as empty: every count is 0, and it fails ``few_words``. Repeated
    rows are measured one by one; other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.col(id_col).alias("id"), text.alias("text"))
    return texts.select(F.col("id").alias(id_col), F.expr(_measured()).alias("m")).select(id_col, "m.*")


def mask(policy: str) -> int:
    """Bits of the rules that reject a document under a policy version."""
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in POLICIES[policy])


def passes(policy: str, failed: str = "failed_rules") -> Column:
    """Whether a ledger row passes a policy version."""
    return F.col(failed).bitwiseAND(F.lit(mask(policy))) == 0


def ablations(entries: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy does to the corpus, from the ledger alone.

    One row per rule: ``n_failed`` documents fail it, and ``n_only`` of them
    fail no other rule of the policy, so dropping the rule would keep them.
    The ledger is first counted by bit pattern, at most one row for each
    combination of rules.
    """
    names = list(RULES)
    patterns = entries.groupBy(F.col("failed_rules").bitwiseAND(F.lit(mask(policy))).alias("bits")).count()
    rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << names.index(r)).alias("bit")) for r in POLICIES[policy]])
    each = patterns.select("bits", "count", F.explode(rules).alias("r"))
    failed = F.col("bits").bitwiseAND(F.col("r.bit")) != 0
    return each.groupBy(F.col("r.rule").alias("rule")).agg(
        F.sum(F.when(failed, F.col("count")).otherwise(0)).alias("n_failed"),
        F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("n_only"),
    )


def passing(docs: DataFrame, policy: str, text_col: str = "text") -> DataFrame:
    """The documents that pass a policy version, as they were."""
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(text_col).alias("text"))
    return ledger(rows, "row", "text").where(passes(policy)).select("row.*")
