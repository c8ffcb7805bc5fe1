"""Lenient and strict text-to-number readers and rounding helpers.

Spark's own casts accept ``NaN``, ``1d`` or ``1e3``; the readers here accept
plain decimal text only, so one rule holds everywhere.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillfold.functions.text import strip_ws

# Optional sign, digits with an optional fraction (also "21." and ".5").
SIGNED_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# Digits with at most one dot and at least one digit.
UNSIGNED_DECIMAL = r"^([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# Optional leading minus, digits, at most one dot, at least one digit.
MINUS_DECIMAL = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def nan_to_null(c: Column) -> Column:
    """NaN becomes null; other values unchanged."""
    return F.when(F.isnan(c), None).otherwise(c)


def read_decimal(c: Column, strip: bool = True) -> Column:
    """Text read as a signed decimal number, else null.

    Surrounding whitespace is ignored when ``strip``; ``twenty``, ``1e3``,
    ``NaN`` and null give null.
    """
    s = strip_ws(c.cast("string")) if strip else c.cast("string")
    return F.when(s.rlike(SIGNED_DECIMAL), s.try_cast("double"))


def to_number(c: Column, dtype: T.DataType) -> Column:
    """Any column as a double: numbers cast (NaN as null), text read strictly."""
    if isinstance(dtype, T.NumericType):
        return nan_to_null(c.cast("double"))
    return read_decimal(c)


def digits_and_dots(c: Column) -> Column:
    """Keep ASCII digits and dots; read the rest if it is one decimal number."""
    s = F.regexp_replace(c.cast("string"), r"[^0-9.]", "")
    return F.when(s.rlike(UNSIGNED_DECIMAL), s.try_cast("double"))


def digits_only(c: Column) -> Column:
    """Keep ASCII digits only and read them as a whole number (null if none)."""
    s = F.regexp_replace(c.cast("string"), r"[^0-9]", "")
    return F.when(F.length(s) > 0, s.try_cast("long"))


def digits_dots_minus(c: Column) -> Column:
    """Keep ASCII digits, dots and minus signs; read an optionally negative decimal."""
    s = F.regexp_replace(c.cast("string"), r"[^0-9.\-]", "")
    return F.when(s.rlike(MINUS_DECIMAL), s.try_cast("double"))


def round_half_even(c: Column, digits: int) -> Column:
    """Nearest multiple of 10^-digits of the binary double, ties to even.

    ``rint(x * 10^d) / 10^d`` rounds the scaled double, so 1.015 gives 1.01,
    where ``bround`` would give 1.02.
    """
    scale = float(10**digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale)
