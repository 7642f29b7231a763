"""Text helpers for display columns and reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters a blank title may consist of: space, tab, carriage return, line feed.
BLANK_CHARS = " \t\r\n"
FULL_STAR = "★"
EMPTY_STAR = "☆"


def is_blank(text: Column) -> Column:
    """True when ``text`` is empty after removing blank characters at both ends."""
    return F.btrim(text, F.lit(BLANK_CHARS)) == F.lit("")


def short_title(title: Column, max_chars: int = 30) -> Column:
    """Title up to (not including) its first ``" ("``, cut to ``max_chars`` code points."""
    return F.substring(F.substring_index(title, " (", 1), 1, max_chars)


def star_bar(rating: Column, stars: int = 5) -> Column:
    """Full stars for the whole part of ``rating``, empty stars for the rest."""
    full = F.floor(rating).cast("int")
    return F.concat(F.repeat(F.lit(FULL_STAR), full), F.repeat(F.lit(EMPTY_STAR), F.lit(stars) - full))


def utc_date(epoch_seconds: Column) -> Column:
    """Calendar date of Unix seconds in UTC as ``YYYY-MM-DD``, whatever the session zone."""
    days = F.floor(epoch_seconds / F.lit(86400)).cast("int")
    return F.date_from_unix_date(days).cast("string")


def utc_month(epoch_seconds: Column) -> Column:
    """Calendar month of Unix seconds in UTC as ``YYYY-MM``, whatever the session zone."""
    return F.substring_index(utc_date(epoch_seconds), "-", 2)


def _pow2(exponent: Column) -> Column:
    """2 ** exponent as an exact DECIMAL(38,0), for 0 <= exponent <= 120."""
    low = F.least(exponent, F.lit(60))
    high = exponent - low

    # Powers of two are exact doubles and exact BIGINTs up to 2**62.
    def part(e: Column) -> Column:
        return F.pow(F.lit(2.0), e).cast("bigint").cast("decimal(38,0)")

    return part(low) * part(high)


def with_fixed_decimals(df: DataFrame, value: str, out: str, places: int) -> DataFrame:
    """Add column ``out``: text of the non-negative double ``value`` with ``places`` decimals.

    Rounds the exact binary value of the double, ties to even: 3.25 gives
    ``3.2`` at one place, and 3.45 (stored just above 3.45) gives ``3.5``.
    Spark's own formatting rounds the shortest decimal form half-up instead,
    so the rounding is done in exact integer arithmetic: the double is
    ``m / 2**z`` with integer ``m``; ``n = floor(m * 10**places / 2**z)`` and
    twice the remainder against ``2**z`` decides the last digit. Values below
    1e-9 print as zero; null, negative, NaN, infinite or huge values give
    null. The steps are separate projections, so each intermediate value is
    computed once per row.
    """
    if not 0 <= places <= 9:
        raise ValueError("places must be between 0 and 9")
    scale = F.lit(10**places).cast("decimal(38,0)")
    tmp = [f"_fd{i}_{out}" for i in range(4)]
    v = F.col(value).cast("double")
    ok = v.isNotNull() & (v >= 0) & ~F.isnan(v) & (v < F.lit(min(2.0**52, 9.0e18 / 10**places)))
    # z = 53 - floor(log2(v)) makes v * 2**z an integer below 2**55, even if
    # log2 is off by one near a power of two.
    z = (F.lit(53) - F.floor(F.log2(F.greatest(v, F.lit(1e-9))))).cast("int")
    staged = df.withColumn(tmp[0], F.when(ok, z))
    m = (v * F.pow(F.lit(2.0), F.col(tmp[0]))).cast("decimal(38,0)")
    staged = staged.withColumn(tmp[1], m * scale).withColumn(tmp[2], _pow2(F.col(tmp[0])))
    num, den = F.col(tmp[1]), F.col(tmp[2])
    staged = staged.withColumn(tmp[3], F.expr(f"CAST({tmp[1]} div {tmp[2]} AS DECIMAL(38,0))"))
    n0 = F.col(tmp[3])
    twice_rem = (num - n0 * den) * F.lit(2)
    up = (twice_rem > den) | ((twice_rem == den) & (n0 % 2 == 1))
    n = F.when(v < F.lit(1e-9), F.lit(0).cast("decimal(38,0)")).otherwise(F.when(up, n0 + 1).otherwise(n0))
    staged = staged.withColumn(tmp[3], n.cast("decimal(38,0)"))
    n = F.col(tmp[3])
    frac_part = (n % scale).cast("decimal(38,0)")
    whole = ((n - frac_part) / scale).cast("decimal(38,0)").cast("string")
    text = F.concat(whole, F.lit("."), F.lpad(frac_part.cast("string"), places, "0")) if places else whole
    return staged.withColumn(out, F.when(ok, text)).drop(*tmp)
