"""Column-level operators: amounts, drops, date text, canonical headers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillfold.functions.dates import parse_day_first_date
from tillfold.functions.numbers import to_number
from tillfold.functions.text import canonical_name


def column_type(df: DataFrame, name: str) -> T.DataType:
    return df.schema[name].dataType


def with_total_amount(
    df: DataFrame,
    quantity: str = "Quantity",
    price: str = "UnitPrice",
    out: str = "TotalAmount",
) -> DataFrame:
    """Add ``out = quantity × price`` as double; null when either is null or NaN.

    Text operands are read as plain decimals rather than failing the run. A
    table without a quantity column has one unit per line.
    """
    q = to_number(F.col(quantity), column_type(df, quantity)) if quantity in df.columns else F.lit(1.0)
    p = to_number(F.col(price), column_type(df, price))
    return df.withColumn(out, q * p)


def drop_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop the listed columns; names that do not exist are ignored."""
    present = set(df.columns)
    return df.drop(*[c for c in columns if c in present])


def format_dates(df: DataFrame, columns: Sequence[str], fmt: str = "yyyy/MM/dd") -> DataFrame:
    """Rewrite date columns as ``fmt`` text, reading day-first dates.

    Values of no known shape, or naming an impossible date, become null.
    Typed date and timestamp columns are formatted as they are.
    """
    out = df
    for c in columns:
        if c not in df.columns:
            continue
        dtype = column_type(df, c)
        if isinstance(dtype, (T.DateType, T.TimestampType, T.TimestampNTZType)):
            value = F.col(c)
        else:
            value = parse_day_first_date(F.col(c).cast("string"))
        out = out.withColumn(c, F.date_format(value, fmt))
    return out


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column to its canonical name (trimmed, lower-cased, aliased).

    Raises when two columns land on one name, which Spark could not tell apart.
    """
    names = [canonical_name(c) for c in df.columns]
    seen: dict[str, str] = {}
    for raw, name in zip(df.columns, names):
        key = name.lower()
        if key in seen:
            raise ValueError(f"columns {seen[key]!r} and {raw!r} both map to {name!r}")
        seen[key] = raw
    return df.toDF(*names)
