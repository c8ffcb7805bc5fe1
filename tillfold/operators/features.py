"""Student features: income, age and attendance bands, score averages,
weighted index, excellence flag and column scaling.

Row features are column expressions; scaling reads its statistics in one
aggregate and inlines them as literals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillfold.functions.bins import right_closed_bins
from tillfold.functions.numbers import (
    digits_and_dots,
    digits_dots_minus,
    digits_only,
    read_decimal,
    round_half_even,
)

SCORES = ("score_math", "score_english", "score_physics")
# Band edges and labels (right-closed intervals).
INCOME_EDGES = (-1, 4_999_999, 10_000_000, float("inf"))
INCOME_LABELS = ("Low", "Medium", "High")
AGE_EDGES = (-1, 19, 22, 25, 100)
AGE_LABELS = ("Teen", "Young Adult", "Adult", "Other")
ATTENDANCE_EDGES = (-1, 69.99, 84.99, 100)
ATTENDANCE_LABELS = ("Low", "Medium", "High")
PERFORMANCE_WEIGHTS = (0.4, 0.3, 0.3)
EXCELLENT_FROM = 8.5


def find_column(df: DataFrame, keyword: str, whole: bool = False) -> str | None:
    """First column whose lower-cased name contains (or equals) ``keyword``."""
    for c in df.columns:
        name = c.lower()
        if (name == keyword) if whole else (keyword in name):
            return c
    return None


def _is_numeric(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, T.NumericType)


def income_value(df: DataFrame, c: str) -> Column:
    """Income read from its digits only (lossy by design), 0 when none.
    A numeric column keeps its absolute value instead."""
    if _is_numeric(df, c):
        return F.coalesce(F.abs(F.col(c)).cast("long"), F.lit(0).cast("long"))
    return F.coalesce(digits_only(F.col(c)), F.lit(0).cast("long"))


def with_income_level(df: DataFrame, column: str | None = None) -> DataFrame:
    c = column or find_column(df, "income")
    if c is None:
        return df
    value = income_value(df, c)
    return df.withColumn(c, value).withColumn(
        "Income_Level", right_closed_bins(F.col(c), INCOME_EDGES, INCOME_LABELS)
    )


def with_age_group(df: DataFrame, column: str | None = None) -> DataFrame:
    """Age read as a decimal (0 if unreadable), absolute value, banded."""
    c = column or find_column(df, "age", whole=True)
    if c is None:
        return df
    value = F.abs(F.coalesce(read_decimal(F.col(c)), F.lit(0.0)))
    return df.withColumn(c, value).withColumn("age_group", right_closed_bins(F.col(c), AGE_EDGES, AGE_LABELS))


def _scores(df: DataFrame) -> list[str] | None:
    found = [find_column(df, s) for s in SCORES]
    return None if any(f is None for f in found) else found


def with_filled_scores(df: DataFrame) -> DataFrame:
    cols = _scores(df)
    if cols is None:
        return df
    return df.select(
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) if c in cols else F.col(c) for c in df.columns]
    )


def average_score(df: DataFrame) -> Column:
    m, e, p = _scores(df)
    total = F.coalesce(F.col(m), F.lit(0.0)) + F.coalesce(F.col(e), F.lit(0.0)) + F.coalesce(F.col(p), F.lit(0.0))
    return round_half_even(total / F.lit(3.0), 2)


def with_average_score(df: DataFrame) -> DataFrame:
    """Fill missing scores with 0 and add their mean, two decimals."""
    if _scores(df) is None:
        return df
    filled = with_filled_scores(df)
    return filled.withColumn("average_score", average_score(filled))


def with_performance_index(df: DataFrame) -> DataFrame:
    """0.4·math + 0.3·english + 0.3·physics, summed in that order, two decimals."""
    cols = _scores(df)
    if cols is None:
        return df
    filled = with_filled_scores(df)
    wm, we, wp = PERFORMANCE_WEIGHTS
    m, e, p = cols
    idx = F.lit(wm) * F.col(m) + F.lit(we) * F.col(e) + F.lit(wp) * F.col(p)
    return filled.withColumn("Performance_Index", round_half_even(idx, 2))


def with_is_excellent(df: DataFrame, score: str = "average_score") -> DataFrame:
    if score not in df.columns:
        df = with_average_score(df)
        if score not in df.columns:
            return df
    return df.withColumn("Is_Excellent", F.when(F.col(score) >= EXCELLENT_FROM, 1).otherwise(0).cast("int"))


def with_attendance_category(df: DataFrame, column: str | None = None) -> DataFrame:
    """Attendance read from digits and dots (0 if unreadable), banded."""
    c = column or find_column(df, "attendance")
    if c is None:
        return df
    if _is_numeric(df, c):
        value = F.coalesce(F.col(c).cast("double"), F.lit(0.0))
    else:
        value = F.coalesce(digits_and_dots(F.col(c)), F.lit(0.0))
    return df.withColumn(c, value).withColumn(
        "Attendance_Category", right_closed_bins(F.col(c), ATTENDANCE_EDGES, ATTENDANCE_LABELS)
    )


def student_features(df: DataFrame) -> DataFrame:
    """Every derived student feature, in the order the columns are reported."""
    out = with_income_level(df)
    out = with_age_group(out)
    out = with_average_score(out)
    out = with_performance_index(out)
    out = with_is_excellent(out)
    return with_attendance_category(out)


# ---------------------------------------------------------------- scaling


def _minmax_stats(df: DataFrame, columns: Sequence[str]):
    row = df.agg(
        *[F.min(F.col(c).cast("double")).alias(f"lo_{c}") for c in columns],
        *[F.max(F.col(c).cast("double")).alias(f"hi_{c}") for c in columns],
    ).first()
    return {c: (row[f"lo_{c}"], row[f"hi_{c}"]) for c in columns}


def minmax_scale(df: DataFrame, columns: Sequence[str], digits: int = 4) -> DataFrame:
    """(x − min) / (max − min), rounded; a constant column is left unchanged
    and absent columns are skipped."""
    present = [c for c in columns if c in df.columns]
    stats = _minmax_stats(df, present) if present else {}
    exprs = {}
    for c, (lo, hi) in stats.items():
        if lo is None or lo == hi:
            continue
        exprs[c] = round_half_even((F.col(c).cast("double") - F.lit(lo)) / F.lit(hi - lo), digits)
    return df.select(*[exprs[c].alias(c) if c in exprs else F.col(c) for c in df.columns])


def normalize_scores(df: DataFrame, columns: Sequence[str] = SCORES, digits: int = 2) -> DataFrame:
    """Min-max each score column to 0..1, rounded; a constant column becomes
    0.0 in every row, nulls included."""
    present = [c for c in columns if c in df.columns]
    stats = _minmax_stats(df, present) if present else {}
    exprs = {}
    for c, (lo, hi) in stats.items():
        if lo is None:
            continue
        if lo == hi:
            exprs[c] = F.lit(0.0)
        else:
            exprs[c] = round_half_even((F.col(c).cast("double") - F.lit(lo)) / F.lit(hi - lo), digits)
    return df.select(*[exprs[c].alias(c) if c in exprs else F.col(c) for c in df.columns])


def zscore_income(df: DataFrame, column: str | None = None) -> DataFrame:
    """(x − mean) / sample std of income read from digits, dots and minus.

    Nulls stay null; a zero deviation turns every row into 0.0; fewer than
    two values leave every row null.
    """
    c = column or find_column(df, "income")
    if c is None:
        return df
    value = F.col(c).cast("double") if _is_numeric(df, c) else digits_dots_minus(F.col(c))
    staged = df.withColumn(c, value)
    row = staged.agg(F.avg(c).alias("m"), F.stddev_samp(c).alias("s"), F.count(c).alias("n")).first()
    if row["n"] < 2 or row["s"] is None:
        expr = F.lit(None).cast("double")
    elif row["s"] == 0:
        expr = F.lit(0.0)
    else:
        expr = (F.col(c) - F.lit(row["m"])) / F.lit(row["s"])
    return staged.withColumn(c, expr)
