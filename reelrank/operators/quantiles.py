"""Exact and approximate order statistics of a numeric column.

``exact_quantiles`` finds the value at rank ``ceil(p * n)`` without sorting
the column or holding it in one place. It narrows a value range with
fixed-size histograms: each pass is one distributed aggregate whose result
has at most ``bins`` rows, so memory stays bounded however large the input
is, and the number of passes grows only with log(value range) / log(bins)
(two or three for Unix seconds).
"""

from __future__ import annotations

import math
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_BINS = 1 << 16


def target_rank(p: float, n: int) -> int:
    """``ceil(p * n)`` computed on the decimal value of ``p`` (0.8 means exactly 8/10)."""
    return max(1, math.ceil(Fraction(Decimal(str(p))) * n))


def exact_quantiles(
    df: DataFrame,
    column: str,
    probs: list[float],
    weight: str | None = None,
    bins: int = DEFAULT_BINS,
) -> list[int | None]:
    """Values at ranks ``ceil(p * n)`` of an integer column (nulls ignored).

    ``weight`` names an optional column of multiplicities, so a table that is
    already counted per distinct value (far smaller than the rows behind it)
    can be used directly. Returns one value per probability, or ``None`` for
    each when there are no values. Runs a handful of small aggregates; persist
    ``df`` first when it is expensive to recompute.
    """
    value = F.col(column).cast("bigint")
    w = F.col(weight).cast("bigint") if weight else F.lit(1).cast("bigint")
    data = df.select(value.alias("v"), w.alias("w")).where(F.col("v").isNotNull())
    stats = data.agg(F.sum("w").alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    n = stats["n"]
    if not n:
        return [None for _ in probs]
    # Per target: [rank still to find inside [lo, hi], lo, hi]
    targets = [[target_rank(p, n), stats["lo"], stats["hi"]] for p in probs]
    while True:
        open_ranges = sorted({(t[1], t[2]) for t in targets if t[1] < t[2]})
        if not open_ranges:
            return [t[1] for t in targets]
        # Ranges of different targets are either equal or disjoint.
        steps = {r: max(1, -(-(r[1] - r[0] + 1) // bins)) for r in open_ranges}
        label = F.lit(None).cast("int")
        bucket = F.lit(None).cast("bigint")
        for idx in reversed(range(len(open_ranges))):
            r = open_ranges[idx]
            inside = F.col("v").between(F.lit(r[0]), F.lit(r[1]))
            # Exact integral division; the offset may exceed the BIGINT range.
            b = F.expr(f"(CAST(v AS DECIMAL(20,0)) - CAST({int(r[0])} AS DECIMAL(20,0))) div {int(steps[r])}")
            label = F.when(inside, F.lit(idx)).otherwise(label)
            bucket = F.when(inside, b).otherwise(bucket)
        hist = (
            data.select(label.alias("r"), bucket.alias("b"), "w")
            .where(F.col("r").isNotNull())
            .groupBy("r", "b")
            .agg(F.sum("w").alias("k"))
            .collect()
        )
        by_range: dict[int, list[tuple[int, int]]] = {}
        for row in hist:
            by_range.setdefault(row["r"], []).append((row["b"], row["k"]))
        for t in targets:
            if t[1] >= t[2]:
                continue
            r = (t[1], t[2])
            step = steps[r]
            seen = 0
            for b, k in sorted(by_range.get(open_ranges.index(r), [])):
                if seen + k >= t[0]:
                    t[0] -= seen
                    t[1] = r[0] + b * step
                    t[2] = t[1] if step == 1 else min(r[1], t[1] + step - 1)
                    break
                seen += k
            else:
                raise RuntimeError("rank outside the histogram; the input changed between passes")


def approx_quantiles_expr(value: Column, probs: list[float], relative_error: float) -> Column:
    """``percentile_approx`` with rank error at most ``relative_error * n``."""
    accuracy = max(1, math.ceil(1.0 / relative_error))
    return F.percentile_approx(value, [float(p) for p in probs], accuracy)
