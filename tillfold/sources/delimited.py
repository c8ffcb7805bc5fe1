"""Delimited text files dropped by shops.

Files of any size are read by many tasks: a task gets the lines that start in its byte
range, and a small table tells it the header, the delimiter and how many lines come before.
New files of a stream are read whole, one row each. Both give the same lines, and all
parsing after that is expressions over one line: fields are split by a quote-aware regular
expression per delimiter.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillfold.functions.numbers import read_decimal
from tillfold.functions.text import canonical_name_col
from tillfold.session import new_work_path, write_and_reload

DELIMITERS = (",", ";", "\t", "|")
# Missing-value tokens of common CSV readers.
READER_MISSING_TOKENS = ("", "NA", "N/A", "n/a", "null", "NULL", "NaN", "nan", "#N/A", "None", "<NA>")
# Missing-value tokens the shop feeds use.
FEED_MISSING_TOKENS = ("", "NA", "N/A", "null", "NaN", "#N/A", "None")
CANONICAL_FEED_COLUMNS = ("InvoiceNo", "CustomerID", "InvoiceDate", "ProductName", "Quantity", "UnitPrice", "country")


def _field_pattern(d: str) -> str:
    """Regex for one field and the delimiter before it; group 1 is the field:
    quoted (``""`` inside is one quote) or a run of other characters."""
    e = "\\t" if d == "\t" else "\\" + d
    return f'{e}("(?:[^"]++|"")*+"(?={e}|$)|[^{e}]*+)'


def split_fields(line: Column, delim: Column) -> Column:
    """The fields of ``line`` for the file's delimiter, quotes kept. The line
    is read with a delimiter in front, so every field, the first and empty
    ones included, is one match that consumes its own delimiter."""
    expr = None
    for d in DELIMITERS:
        hit = F.regexp_extract_all(F.concat(F.lit(d), line), F.lit(_field_pattern(d)), 1)
        expr = F.when(delim == d, hit) if expr is None else expr.when(delim == d, hit)
    return expr


def unquote(field: Column) -> Column:
    """A double-quoted field without its quotes, ``""`` read as one quote."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.regexp_replace(F.substring(field, F.lit(2), F.length(field) - 2), '""', '"')
    return F.when(quoted, inner).otherwise(field)


def sniff_delimiter(header: Column) -> Column:
    """The first of , ; tab | present in the header line."""
    expr = None
    for d in DELIMITERS:
        cond = F.instr(header, d) > 0
        expr = F.when(cond, F.lit(d)) if expr is None else expr.when(cond, F.lit(d))
    return expr.otherwise(F.lit(","))


@dataclass
class TextFiles:
    """Delimited files as tables. ``headers`` has one row per file: ``file_name``, the ``header``
    line, its ``delim``, the unquoted field ``names`` and their canonical form ``canon``. ``lines`` has one row per physical line
    with its 1-based ``line_no``, and what ``headers`` says about its file."""

    headers: DataFrame
    lines: DataFrame


def _sniffed(headers: DataFrame) -> DataFrame:
    """``headers`` with the delimiter and the field names of the ``header`` line."""
    named = F.transform(split_fields(F.col("header"), F.col("delim")), lambda name: unquote(name))
    named = headers.withColumn("delim", sniff_delimiter(F.col("header"))).withColumn("names", named)
    return named.withColumn("canon", F.transform("names", lambda name: canonical_name_col(name)))


def read_text_files(spark: SparkSession, path: str) -> TextFiles:
    """Every text file below ``path``, read in splits; workbooks there are left to their own reader.

    Lines are numbered by their place in the split that a task read, so they are written to the
    shared folder once: another scan may cut the files elsewhere. Empty files have no rows.
    """
    text = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    text = text.where(~F.col("_metadata.file_name").endswith(".xlsx")).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split"),
        F.regexp_replace("value", "\r$", "").alias("line"),
    )
    lines = write_and_reload(text.withColumn("place", F.monotonically_increasing_id()), new_work_path(spark, "lines"))

    earlier = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = lines.groupBy("file", "split").agg(F.min("place").alias("first"), F.count("*").alias("size"))
    splits = splits.select("file", "split", (F.coalesce(F.sum("size").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift"))
    headers = lines.where("split = 0").groupBy("file", "file_name").agg(F.min_by("line", "place").alias("header"))
    # Written, so that its true size decides whether every task gets it or lines are joined by split.
    known = write_and_reload(_sniffed(headers).join(splits, "file"), new_work_path(spark, "splits"))
    numbered = lines.drop("file_name").join(known, ["file", "split"])
    return TextFiles(
        headers=known.where("split = 0").select("file_name", "header", "delim", "names", "canon"),
        lines=numbered.select("file_name", (F.col("place") + F.col("shift")).alias("line_no"), "line", "header", "delim", "names", "canon"),
    )


def whole_files(files: DataFrame) -> TextFiles:
    """Files given as one row each, ``file_name`` and whole ``text``; all steps are row-wise, as a stream needs."""
    split = files.select("file_name", F.split("text", "\r?\n").alias("lines"))
    headers = _sniffed(split.withColumn("header", F.element_at("lines", 1)))
    exploded = headers.select("file_name", "header", "delim", "names", "canon", F.posexplode("lines").alias("pos", "line"))
    return TextFiles(
        headers=headers.drop("lines"),
        lines=exploded.select("file_name", (F.col("pos") + 1).cast("long").alias("line_no"), "line", "header", "delim", "names", "canon"),
    )


def _parsed(lines: DataFrame, missing: Sequence[str]) -> DataFrame:
    """Data lines with their fields (missing tokens as null) and header names.

    ``kept`` is false for lines with more fields than the header;
    ``field_count`` is the number of fields on the line.
    """
    fields = split_fields(F.col("line"), F.col("delim"))
    tokens = list(missing)
    data = lines.where((F.col("line_no") > 1) & (F.col("line") != ""))
    split_data = data.select("file_name", "line_no", "line", "names", "canon", fields.alias("fields"))
    return split_data.select(
        "file_name",
        "line_no",
        "line",
        "names",
        "canon",
        F.size("fields").alias("field_count"),
        F.transform("fields", lambda f: F.when(unquote(f).isin(tokens), None).otherwise(unquote(f))).alias("values"),
        (F.size("fields") <= F.size("names")).alias("kept"),
    )


def delimited_cells(files: TextFiles, missing: Sequence[str] = READER_MISSING_TOKENS) -> DataFrame:
    """Long form of the kept data lines: one row per line and header position.

    Short lines are padded with nulls; empty lines are skipped; lines with
    more fields than the header are dropped (see :func:`overlong_lines`).
    """
    parsed = _parsed(files.lines, missing).where("kept")
    return parsed.select(
        "file_name",
        "line_no",
        F.posexplode("names").alias("pos", "column_name"),
        "values",
    ).select(
        "file_name",
        "line_no",
        (F.col("pos") + 1).cast("int").alias("position"),
        "column_name",
        F.get(F.col("values"), F.col("pos")).alias("value"),
    )


def overlong_lines(files: TextFiles) -> DataFrame:
    """Dropped lines per file: those with more fields than the header."""
    parsed = _parsed(files.lines, READER_MISSING_TOKENS)
    return parsed.groupBy("file_name").agg(F.count_if(~F.col("kept")).cast("long").alias("dropped_lines"))


def names_clash(canon: Column) -> Column:
    """Whether two header fields have the same canonical name, in any case."""
    return F.size(F.array_distinct(F.transform(canon, lambda name: F.lower(name)))) < F.size(canon)


def header_names(files: TextFiles) -> DataFrame:
    """Raw and canonical header names per file and position, and whether any two of the file ``clash``."""
    clash = names_clash(F.col("canon")).alias("clash")
    return files.headers.select("file_name", clash, F.posexplode("names").alias("pos", "raw_name")).select(
        "file_name",
        (F.col("pos") + 1).cast("int").alias("position"),
        "raw_name",
        canonical_name_col(F.col("raw_name")).alias("canonical_name"),
        "clash",
    )


def feed_rows(
    files: TextFiles, missing: Sequence[str] = FEED_MISSING_TOKENS, require: Sequence[str] = ()
) -> DataFrame:
    """The canonical columns of every kept data line as text, and
    ``TotalAmount`` from Quantity and UnitPrice."""
    out = line_columns(files, CANONICAL_FEED_COLUMNS, missing, require).drop("header_names")
    return out.withColumn("TotalAmount", read_decimal(F.col("Quantity")) * read_decimal(F.col("UnitPrice")))


def line_columns(
    files: TextFiles, columns: Sequence[str], missing: Sequence[str] = FEED_MISSING_TOKENS, require: Sequence[str] = ()
) -> DataFrame:
    """One row per kept data line with the named canonical columns as text,
    null where the file lacks them, and the file's canonical ``header_names``.

    Files whose header puts two positions on one canonical name are left
    out; :func:`header_names` reports them.
    """
    parsed = _parsed(files.lines, missing).where("kept")
    keyed = parsed.where(~names_clash(F.col("canon"))).select("file_name", "line_no", "canon", "values")
    for name in require:
        keyed = keyed.where(F.array_contains("canon", name))
    cols = {}
    for name in columns:
        pos = F.array_position(F.col("canon"), F.lit(name))
        cols[name] = F.when(pos > 0, F.get(F.col("values"), (pos - 1).cast("int")))
    return keyed.select(
        "file_name", "line_no", *[cols[n].alias(n) for n in columns], F.col("canon").alias("header_names")
    )


OVERLONG_LINE = "more fields than header"
CLASHING_HEADER = "header names collide"


def feed_rejections(files: TextFiles) -> DataFrame:
    """Everything the feed reader leaves out, one row per rejection, with
    the reason: each line with more fields than its file's header, and each
    file whose header puts two positions on one canonical name (reported on
    its header line; the whole file is left out of the feed rows).

    Both parts are expressions over lines and headers already read, so the
    report costs no shuffle.
    """
    parsed = _parsed(files.lines, FEED_MISSING_TOKENS)
    overlong = parsed.where(~F.col("kept")).select(
        "file_name",
        "line_no",
        F.lit(OVERLONG_LINE).alias("reason"),
        F.col("field_count").cast("int").alias("field_count"),
        F.size("names").alias("header_count"),
        "line",
    )
    clashing = files.headers.where(names_clash(F.col("canon"))).select(
        "file_name",
        F.lit(1).cast("long").alias("line_no"),
        F.lit(CLASHING_HEADER).alias("reason"),
        F.size("names").alias("field_count"),
        F.size("names").alias("header_count"),
        F.col("header").alias("line"),
    )
    return overlong.unionByName(clashing)

