"""Identifier checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1


def checked_int(value: Column, name: str) -> Column:
    """Cast an id to INT, failing the job on a value outside the signed 32-bit range.

    ALS and the output schemas use 32-bit ids. A wider id is never nulled,
    wrapped or dropped: the query stops with an error naming ``name``.
    """
    fits = value.isNull() | value.between(INT32_MIN, INT32_MAX)
    message = F.concat(
        F.lit(f"{name}: id outside the signed 32-bit range: "), value.cast("string")
    )
    return F.when(fits, value.cast("int")).otherwise(F.raise_error(message)).cast("int")
