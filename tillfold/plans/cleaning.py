"""The invoice-line cleaning plan and its audit counters.

Order: amount, deduplicate, trim, coerce numbers, title case, blanks to
null, median fill, mode fill, outlier caps. The distinct lines are written once. All
statistics come from one table of the different values of each column and how
often they occur, and are inlined as literals, so the final plan is a single
projection over the distinct lines.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillfold.functions.dates import as_invoice_time
from tillfold.operators import cleaning as C
from tillfold.operators.columns import with_total_amount
from tillfold.session import new_work_path, write_and_reload

IGNORE = ("InvoiceNo", "CustomerID")
DATE_COLUMNS = ("InvoiceDate",)


@dataclass
class CleaningValues:
    """What cleaning learns from a table: the share of numeric text per text
    column, medians, most frequent values and outlier fences."""

    votes: dict[str, float]
    medians: dict[str, float | None]
    modes: dict[str, str | None]
    fences: dict[str, tuple[float, float] | None]


@dataclass
class CleanResult:
    """Cleaned rows, what cleaning did to them and the values it used."""

    rows: DataFrame
    audit: dict[str, int]
    staged: list[DataFrame]
    values: CleaningValues

    def audit_frame(self) -> DataFrame:
        spark = self.rows.sparkSession
        cols = list(AUDIT_COLUMNS)
        return spark.createDataFrame([tuple(int(self.audit[c]) for c in cols)], ", ".join(f"{c} bigint" for c in cols))

    def release(self) -> None:
        for df in self.staged:
            df.unpersist()


AUDIT_COLUMNS = (
    "rows_before",
    "rows_after",
    "cols_before",
    "cols_after",
    "duplicates_removed",
    "noisy_values_cleaned",
    "missing_filled",
    "outliers_capped",
)


def clean_invoice_lines(
    df: DataFrame,
    ignore: Sequence[str] = IGNORE,
    date_columns: Sequence[str] = DATE_COLUMNS,
    approx: bool = False,
    columns: Sequence[str] | None = None,
    read_times: bool = False,
) -> CleanResult:
    """Clean invoice lines in the fixed order and count what changed.

    ``ignore`` columns (ids) are never trimmed, coerced, title-cased,
    imputed or capped; ``date_columns`` are not trimmed, coerced or
    mode-filled. ``approx`` switches medians and quartiles to bounded-memory
    sketches for very large tables. With ``columns`` only those are cleaned and
    returned; duplicates are still judged on whole lines. ``read_times`` returns
    date columns as invoice times, so that later steps need not read their text.
    """
    ignore = list(ignore)
    keep_text = ignore + list(date_columns)
    spark = df.sparkSession

    # The amount follows from the other columns, so it can't tell lines apart.
    lines = C.drop_duplicates(df)
    if "UnitPrice" in df.columns:
        lines = with_total_amount(lines).withColumn("TotalAmount", F.col("TotalAmount") + F.lit(0.0))  # no -0.0
    if columns is not None:
        lines = lines.select(*columns)
    if read_times:
        texts = [c for c in date_columns if c in lines.columns]
        lines = lines.withColumns({c: as_invoice_time(F.col(c), lines.schema[c].dataType) for c in texts})
    lines = write_and_reload(lines, new_work_path(spark, "distinct-lines"))
    rows_before, n = df.count(), lines.count()

    # Everything below is learned from the different values of each column.
    text_cols = C.string_columns(lines, keep_text)
    cells = C.cell_counts(lines, text_cols + C.numeric_columns(lines, ignore))
    cells = write_and_reload(cells, new_work_path(spark, "cells"))
    numeric = [F.sum(F.when(C.numeric_text(F.col(c)).isNotNull(), F.col("rows"))).alias(c) for c in text_cols]
    seen = cells.agg(C.trimmed_cells(cells, ["cell"], "rows").alias("__trimmed"), *numeric).first()
    votes = {c: ((seen[c] or 0) / n if n else 0.0) for c in text_cols}

    def prepared(table: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Trimmed, typed and in title case, blanks as null."""
        coerced = C.coerce_numeric(C.trim_strings(table, [*keep_text, *keep]), votes=votes)
        return C.blank_to_null(C.title_case_strings(coerced, [*ignore, *keep]))

    blanked = C.by_value(lines, {c: cells.where(F.col("cell") == c).select(c) for c in text_cols}, prepared)
    cells = prepared(cells, ["cell"]).persist(StorageLevel.MEMORY_AND_DISK)
    num_cols = C.numeric_columns(blanked, ignore)
    text_cols = C.string_columns(blanked, keep_text)
    if approx:
        medians = C.column_medians(blanked, num_cols, approx=True)
    else:
        medians = C.column_medians(cells, num_cols, rows="rows")
    modes = C.column_modes(cells, text_cols, rows="rows")
    imputed = C.impute_mode(C.impute_median(blanked, ignore, medians=medians), keep_text, modes=modes)

    # A cell is filled in its own column only.
    own = {c: F.when(F.col("cell") == c, F.coalesce(C.measure(cells, c), F.lit(medians[c]))) for c in num_cols}
    filled = cells.select("rows", *[value.cast("double").alias(c) for c, value in own.items()])
    fences = C.iqr_fences(imputed, num_cols, approx=True) if approx else C.iqr_fences(filled, num_cols, rows="rows")
    capped = filled.agg(C.capped_cells(filled, fences, "rows").alias("c")).first()["c"]
    fillable = [c for c in num_cols if medians[c] is not None] + text_cols
    missing = cells.agg(C.missing_cells(cells, fillable, "cell", "rows").alias("m")).first()["m"]
    cleaned = C.cap_outliers(imputed, ignore, fences=fences)

    audit = {
        "rows_before": rows_before,
        "rows_after": n,
        "cols_before": len(df.columns),
        "cols_after": len(cleaned.columns),
        "duplicates_removed": rows_before - n,
        "noisy_values_cleaned": seen["__trimmed"],
        "missing_filled": missing,
        "outliers_capped": capped,
    }
    values = CleaningValues(votes, medians, modes, fences)
    return CleanResult(rows=cleaned, audit=audit, staged=[cells], values=values)


def clean_with(
    df: DataFrame,
    values: CleaningValues,
    ignore: Sequence[str] = IGNORE,
    date_columns: Sequence[str] = DATE_COLUMNS,
) -> DataFrame:
    """Clean each line on its own with values learned before; works on streams."""
    keep_text = [*ignore, *date_columns]
    typed = C.coerce_numeric(C.trim_strings(with_total_amount(df), keep_text), keep_text, votes=values.votes)
    blanked = C.blank_to_null(C.title_case_strings(typed, ignore))
    imputed = C.impute_mode(C.impute_median(blanked, ignore, medians=values.medians), keep_text, modes=values.modes)
    return C.cap_outliers(imputed, ignore, fences=values.fences)
