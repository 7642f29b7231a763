"""Chat formatting by perspective rotation.

A dialogue between several people trains a model once per participant: that
speaker's turns become the assistant's, with a mask that marks them as the part
to learn, and everybody else speaks as a named user. Built-in SQL throughout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MARK = "<|"  # begins every turn's header


def _plain(text: Column) -> Column:
    """Text that cannot be taken for a header: one more bar follows each of its marks."""
    return F.replace(text, F.lit(MARK), F.lit(MARK + "|"))


def rotate_perspectives(turns: DataFrame, context_role: str = "system") -> DataFrame:
    """Render every dialogue, whole, once for each of its participants.

    ``turns`` has ``conv_id``, ``turn``, ``role`` (the speaker's name) and
    ``text``. Turns of ``context_role`` set the scene: they are rendered as
    such and are nobody's perspective. Returns ``conv_id``, ``speaker``,
    ``text`` and ``learn``, the ranges of characters (``start``, ``stop``)
    that the speaker said. A null speaker is called ``unknown``, a null text
    is empty, turns without a number come last, ties are ordered by speaker and
    text, and exact repeats of a turn are kept. A turn without a ``conv_id`` is a
    dialogue of its own. ``<|`` in a text or name becomes ``<||``, so that nobody
    can speak a header; the reverse replacement gives the text back. Dialogues of
    context turns alone give no example. Other columns are ignored.
    """
    named = turns.select(
        "conv_id",
        F.when(F.col("conv_id").isNull(), F.monotonically_increasing_id()).alias("alone"),
        F.struct(
            F.col("turn").isNull().alias("late"), "turn",
            F.coalesce("role", F.lit("unknown")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
        ).alias("said"),
    )
    parts = named.groupBy("conv_id", "alone").agg(F.sort_array(F.collect_list("said")).alias("said"))
    speakers = F.array_distinct(F.transform("said", lambda x: x["role"]))
    views = parts.withColumn("speaker", F.explode(F.filter(speakers, lambda x: x != context_role)))

    def head(turn):
        return (
            F.when(turn["role"] == F.col("speaker"), F.lit("<|assistant|>\n"))
            .when(turn["role"] == context_role, F.lit("<|system|>\n"))
            .otherwise(F.concat(F.lit("<|user|>\n"), _plain(turn["role"]), F.lit(": ")))
        )

    lines = views.withColumn(
        "lines",
        F.transform("said", lambda x: F.struct(head(x).alias("head"), F.concat(_plain(x["text"]), F.lit("\n")).alias("body"), (x["role"] == F.col("speaker")).alias("own"))),
    )
    spans = F.expr(
        "aggregate(lines, struct(0 as at, cast(array() as array<struct<start:int,stop:int>>) as spans), (a, x) -> struct("
        "a.at + length(x.head) + length(x.body) as at,"
        "if(x.own, array_append(a.spans, struct(a.at + length(x.head) as start, a.at + length(x.head) + length(x.body) as stop)), a.spans) as spans"
        "), a -> a.spans)"
    )
    text = F.array_join(F.transform("lines", lambda x: F.concat(x["head"], x["body"])), "")
    return lines.select("conv_id", "speaker", text.alias("text"), spans.alias("learn"))
