"""Row and cell cleaning: duplicates, whitespace, numbers, case, blanks,
imputation and outlier capping.

Each operator takes and returns a DataFrame. Statistics an operator needs
(votes, medians, modes, quartiles) are computed in one aggregate per call and
inlined as literals, so plans stay flat when operators are chained. Counters
are separate aggregate expressions, so a caller can fold several of them into
one pass.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillfold.functions.numbers import nan_to_null
from tillfold.functions.text import is_blank, strip_ws, title_case
from tillfold.operators.quantiles import counted_quantiles, exact_quantiles
from tillfold.session import new_work_path, write_and_reload

NUMERIC_VOTE = 0.8
# Hashes of repeated rows that every task may hold, about 100 MB.
SHARED_HASHES = 4_000_000
# Different texts of a column that every task may hold.
SHARED_VALUES = 1_000_000


def string_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    skip = set(exclude)
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and f.name not in skip]


def numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    skip = set(exclude)
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType) and f.name not in skip]


def _floating(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType))


def measure(df: DataFrame, name: str) -> Column:
    """A numeric column as double with NaN read as null."""
    c = F.col(name).cast("double")
    return nan_to_null(c) if _floating(df, name) else c


def _measures(df: DataFrame, columns: Sequence[str], rows: str | None = None) -> DataFrame:
    """Only ``columns``, each as a measure, and the number of ``rows`` if there is one."""
    return df.select(*[measure(df, c).alias(c) for c in columns], *([rows] if rows else []))


def _tally(condition: Column, rows: str | None = None) -> Column:
    """Aggregate: rows that meet ``condition``, each counted as often as ``rows`` says."""
    return F.coalesce(F.sum(F.when(condition, F.col(rows) if rows else F.lit(1))), F.lit(0))


def _replace(df: DataFrame, exprs: dict[str, Column]) -> DataFrame:
    """Replace columns in place, keeping column order."""
    return df.select(*[exprs[c].alias(c) if c in exprs else F.col(c) for c in df.columns])


# ---------------------------------------------------------------- duplicates


def drop_duplicates(df: DataFrame) -> DataFrame:
    """One row per distinct row over all columns; null equals null, NaN equals NaN.

    Rows are compared as a whole only where another one has the same hash, so most
    rows of a table with few copies are never shuffled. ``df`` is read three times.
    """
    spark = df.sparkSession
    keyed = df.withColumn("__hash", F.xxhash64(*df.columns))
    repeated = write_and_reload(repeated_values(keyed, "__hash"), new_work_path(spark, "repeated-rows"))
    if repeated.count() > SHARED_HASHES:
        return df.dropDuplicates()
    single = keyed.join(F.broadcast(repeated), "__hash", "left_anti")
    copies = keyed.join(F.broadcast(repeated), "__hash", "left_semi").dropDuplicates()
    # Adding 0.0 turns -0.0 into 0.0, which grouping does too.
    plain = {c: (F.col(c) + F.lit(0.0)).cast(df.schema[c].dataType) for c in df.columns if _floating(df, c)}
    return _replace(single.unionByName(copies).drop("__hash"), plain)


def repeated_values(df: DataFrame, column: str) -> DataFrame:
    """Every value that ``column`` holds more than once, listed once.

    Made for columns with few repeats. Counting would keep all values in a hash map
    before and after the shuffle; here they are shuffled as they are read and then
    sorted, which takes a fraction of the memory of a task.
    """
    alike = Window.partitionBy(column).orderBy(column)
    placed = df.select(column).repartition(column).withColumn("__place", F.row_number().over(alike))
    return placed.where(F.col("__place") == 2).select(column)


# ---------------------------------------------------------------- different values


def cell_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Every different value of each column with the number of ``rows`` that hold it.

    A value stands in its own column, which ``cell`` names; the other columns are null.
    Row-wise cleaning steps apply to this table as to ``df``, and what cleaning learns
    from ``df`` can be learned from these fewer rows.
    """
    schema = T.StructType([*[df.schema[c] for c in columns], T.StructField("cell", T.StringType()), T.StructField("rows", T.LongType())])
    cells = df.sparkSession.createDataFrame([], schema)
    for c in columns:
        others = [F.col(c) if o == c else F.lit(None).cast(df.schema[o].dataType).alias(o) for o in columns]
        cells = cells.unionByName(df.groupBy(c).agg(F.count("*").alias("rows")).select(*others, F.lit(c).alias("cell"), "rows"))
    return cells


def by_value(
    df: DataFrame, values: dict[str, DataFrame], step: Callable[[DataFrame, Sequence[str]], DataFrame]
) -> DataFrame:
    """``step(df, [])`` for a row-wise ``step`` that is costly on text and keeps nulls.

    ``values`` has, for some text columns, a table of their different values. The step
    runs once for each of them, and rows look the result up, unless there are too many.
    The step leaves the columns named in its second argument alone.
    """
    columns, found = df.columns, {}
    for c, texts in values.items():
        if texts.count() <= SHARED_VALUES:
            found[c] = f"__{c}"
            known = step(texts.where(F.col(c).isNotNull()).select(F.col(c).alias("__text"), c), ["__text"])
            known = F.broadcast(known.withColumnRenamed(c, found[c]))
            df = df.join(known, F.col(c) == F.col("__text"), "left").drop("__text")
    return step(df, list(found.values())).select(*[F.col(found.get(c, c)).alias(c) for c in columns])


# ---------------------------------------------------------------- whitespace


def trim_strings(df: DataFrame, exclude: Iterable[str] = ()) -> DataFrame:
    """Strip surrounding Unicode whitespace from string columns not excluded."""
    return _replace(df, {c: strip_ws(F.col(c)) for c in string_columns(df, exclude)})


def trimmed_cells(df: DataFrame, exclude: Iterable[str] = (), rows: str | None = None) -> Column:
    """Aggregate: cells of ``df`` that :func:`trim_strings` would change."""
    terms = [_tally(F.col(c) != strip_ws(F.col(c)), rows) for c in string_columns(df, exclude)]
    return _sum_terms(terms)


def _sum_terms(terms: Sequence[Column]) -> Column:
    total = F.lit(0).cast("long")
    for t in terms:
        total = total + t
    return total


# ---------------------------------------------------------------- numbers


def numeric_text(c: Column) -> Column:
    """Digits and dots kept; the rest read when it is one decimal number."""
    s = F.regexp_replace(c, r"[^0-9.]+", "")
    # Only digits and dots are left, so "at most one dot and some digit" is
    # the unsigned decimal shape, checked without a second regex.
    dots = F.length(s) - F.length(F.replace(s, F.lit("."), F.lit("")))
    return F.when((dots <= 1) & (F.length(s) > dots), s.try_cast("double"))


def numeric_votes(df: DataFrame, exclude: Iterable[str] = ()) -> dict[str, float]:
    """Share of all rows whose cleaned text parses, per string column."""
    cols = string_columns(df, exclude)
    if not cols:
        return {}
    row = df.agg(
        F.count(F.lit(1)).alias("__n"),
        *[F.count(numeric_text(F.col(c))).alias(c) for c in cols],
    ).first()
    n = row["__n"]
    return {c: (row[c] / n if n else 0.0) for c in cols}


def coerce_numeric(
    df: DataFrame,
    exclude: Iterable[str] = (),
    threshold: float = NUMERIC_VOTE,
    votes: dict[str, float] | None = None,
) -> DataFrame:
    """Turn string columns whose cleaned text parses in strictly more than
    ``threshold`` of all rows into doubles; other columns are unchanged.

    Cleaning deletes every character but ASCII digits and dots, so the rule
    is lossy by design: ``$4.50`` → 4.5, ``4,50`` → 450, ``-5`` → 5.
    """
    votes = numeric_votes(df, exclude) if votes is None else votes
    chosen = [c for c, share in votes.items() if share > threshold]
    return _replace(df, {c: numeric_text(F.col(c)) for c in chosen})


# ---------------------------------------------------------------- case


def title_case_strings(df: DataFrame, exclude: Iterable[str] = ()) -> DataFrame:
    """Title-case every string column not excluded (see ``functions.text.title_case``)."""
    return _replace(df, {c: title_case(F.col(c)) for c in string_columns(df, exclude)})


# ---------------------------------------------------------------- blanks


def blank_to_null(df: DataFrame, exclude: Iterable[str] = ()) -> DataFrame:
    """Empty or whitespace-only text becomes null; padded non-blank text stays."""
    return _replace(
        df,
        {c: F.when(is_blank(F.col(c)), None).otherwise(F.col(c)) for c in string_columns(df, exclude)},
    )


# ---------------------------------------------------------------- imputation


def column_medians(
    df: DataFrame, columns: Sequence[str], approx: bool = False, accuracy: int = 10000, rows: str | None = None
) -> dict[str, float | None]:
    """Median of each numeric column (NaN as null).

    Exact medians interpolate between the two middle values and are found by
    bracketed selection (see ``operators.quantiles``), so no task holds a
    whole column. The approximate form is one aggregate of bounded-memory
    quantile sketches with rank error 1/accuracy. ``rows`` names the column that
    says how often a row counts; such medians are always exact.
    """
    if not columns:
        return {}
    if rows:
        found = counted_quantiles(_measures(df, columns, rows), columns, [0.5], rows)
        return {c: found[c][0] for c in columns}
    if not approx:
        found = exact_quantiles(_measures(df, columns), columns, [0.5])
        return {c: found[c][0] for c in columns}
    aggs = [F.percentile_approx(measure(df, c), 0.5, accuracy).alias(c) for c in columns]
    row = df.agg(*aggs).first()
    return {c: (None if row[c] is None else float(row[c])) for c in columns}


def impute_median(
    df: DataFrame,
    exclude: Iterable[str] = (),
    approx: bool = False,
    medians: dict[str, float | None] | None = None,
) -> DataFrame:
    """Fill nulls (and NaN) of numeric columns not excluded with the column
    median; the columns become double. An all-null column stays null."""
    cols = numeric_columns(df, exclude)
    medians = column_medians(df, cols, approx) if medians is None else medians
    exprs = {}
    for c in cols:
        m = medians.get(c)
        exprs[c] = measure(df, c) if m is None else F.coalesce(measure(df, c), F.lit(m))
    return _replace(df, exprs)


def missing_cells(df: DataFrame, columns: Sequence[str], cell: str | None = None, rows: str | None = None) -> Column:
    """Aggregate: null (or NaN) cells over ``columns``; in a table of :func:`cell_counts`
    only those of the column that ``cell`` names."""
    terms = []
    for c in columns:
        miss = F.col(c).isNull()
        if _floating(df, c):
            miss = miss | F.isnan(F.col(c))
        terms.append(_tally(miss & (F.col(cell) == c) if cell else miss, rows))
    return _sum_terms(terms)


def column_modes(df: DataFrame, columns: Sequence[str], rows: str | None = None) -> dict[str, str | None]:
    """Most frequent non-null value of each string column; ties go to the
    smallest value in binary UTF-8 order.

    All columns are counted in one shuffle: cells are unpivoted to
    (column, value), pre-aggregated map-side, and the winner of each column
    is picked with ``min_by`` over (−count, value). Memory never holds a
    column's distinct values in one task.
    """
    if not columns:
        return {}
    cells = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("col"), F.col(c).cast("string").alias("val")) for c in columns])
        ).alias("cell"),
        (F.col(rows) if rows else F.lit(1)).alias("n"),
    ).select("cell.col", "cell.val", "n")
    counts = cells.where(F.col("val").isNotNull()).groupBy("col", "val").agg(F.sum("n").alias("count"))
    winners = counts.groupBy("col").agg(
        F.min_by("val", F.struct((-F.col("count")).alias("neg"), F.col("val").alias("v"))).alias("mode")
    )
    found = {r["col"]: r["mode"] for r in winners.collect()}
    return {c: found.get(c) for c in columns}


def impute_mode(
    df: DataFrame,
    exclude: Iterable[str] = (),
    fallback: str = "Unknown",
    modes: dict[str, str | None] | None = None,
) -> DataFrame:
    """Fill nulls of string columns not excluded with the column's mode,
    or ``fallback`` when the column has no value at all."""
    cols = string_columns(df, exclude)
    modes = column_modes(df, cols) if modes is None else modes
    return _replace(
        df, {c: F.coalesce(F.col(c), F.lit(modes.get(c) if modes.get(c) is not None else fallback)) for c in cols}
    )


# ---------------------------------------------------------------- outliers


def iqr_fences(
    df: DataFrame,
    columns: Sequence[str],
    approx: bool = False,
    accuracy: int = 10000,
    k: float = 1.5,
    rows: str | None = None,
) -> dict[str, tuple[float, float] | None]:
    """``(Q1 − k·IQR, Q3 + k·IQR)`` per column, from one aggregate.

    Exact quartiles interpolate linearly (position p·(n − 1)) and are found
    by bracketed selection; the approximate form uses ``percentile_approx``.
    ``rows`` names the column that says how often a row counts.
    """
    if not columns:
        return {}
    if rows:
        quartiles = counted_quantiles(_measures(df, columns, rows), columns, [0.25, 0.75], rows)
    elif approx:
        probs = F.array(F.lit(0.25), F.lit(0.75))
        row = df.agg(*[F.percentile_approx(measure(df, c), probs, accuracy).alias(c) for c in columns]).first()
        quartiles = {c: row[c] for c in columns}
    else:
        quartiles = exact_quantiles(_measures(df, columns), columns, [0.25, 0.75])
    out: dict[str, tuple[float, float] | None] = {}
    for c in columns:
        q = quartiles[c]
        if q is None or q[0] is None:
            out[c] = None
            continue
        q1, q3 = float(q[0]), float(q[1])
        iqr = q3 - q1
        out[c] = (q1 - k * iqr, q3 + k * iqr)
    return out


def _clamp(value: Column, fence: tuple[float, float] | None) -> Column:
    if fence is None:
        return value
    lo, hi = fence
    return F.when(value < F.lit(lo), F.lit(lo)).when(value > F.lit(hi), F.lit(hi)).otherwise(value)


def cap_outliers(
    df: DataFrame,
    exclude: Iterable[str] = (),
    approx: bool = False,
    fences: dict[str, tuple[float, float] | None] | None = None,
) -> DataFrame:
    """Clamp numeric columns not excluded into their IQR fences; nulls stay,
    no row is dropped, and the columns become double."""
    cols = numeric_columns(df, exclude)
    fences = iqr_fences(df, cols, approx) if fences is None else fences
    return _replace(df, {c: _clamp(measure(df, c), fences.get(c)) for c in cols})


def capped_cells(df: DataFrame, fences: dict[str, tuple[float, float] | None], rows: str | None = None) -> Column:
    """Aggregate: non-null cells of ``df`` outside their fences."""
    terms = []
    for c, fence in fences.items():
        if fence is None:
            continue
        v = measure(df, c)
        terms.append(_tally((v < F.lit(fence[0])) | (v > F.lit(fence[1])), rows))
    return _sum_terms(terms)
