"""Ingestion jobs over folders of shop-dropped files.

These take the folder the files landed in. Feed files are read in splits,
many tasks per large file; workbooks are decoded where the files are, one
task per workbook. Typed results are appended to a Parquet table when a target is
given.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillfold.functions.dates import parse_month_first_minutes
from tillfold.functions.text import canonical_name_col, strip_ws
from tillfold.session import write_report
from tillfold.sources import delimited as D
from tillfold.sources import workbooks as W

WHOLE_NUMBER = r"^[0-9]+$"
SIGNED_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def delimited_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Long form of every kept data line of every delimited file in ``folder``;
    reports the lines dropped per file."""
    files = D.read_text_files(spark, folder)
    write_report(D.overlong_lines(files), "read_delimited", "dropped_lines")
    return D.delimited_cells(files)


def header_mapping(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical names of each file's headers; files where two headers land
    on one name are left out here and reported with their headers."""
    names = D.header_names(D.read_text_files(spark, folder))
    columns = ("file_name", "position", "raw_name", "canonical_name")
    write_report(names.where("clash").select(*columns), "normalize_columns", "conflicts")
    return names.where(~F.col("clash")).select(*columns)


def header_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Files rejected because two header positions share a canonical name."""
    names = D.header_names(D.read_text_files(spark, folder))
    return names.where("clash").select("file_name", "position", "raw_name", "canonical_name")


def feed_rejections(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and files of ``folder`` the feed reader leaves out, with the
    reason, so a shop can be told which of its rows were not loaded."""
    return D.feed_rejections(D.read_text_files(spark, folder))


@dataclass
class FeedIngest:
    rows: DataFrame
    dropped: DataFrame


def ingest_feed(spark: SparkSession, folder: str, target: str | None = None) -> FeedIngest:
    """Canonical text rows of every feed file with ``TotalAmount``; reports the
    lines dropped per file.

    With ``target`` the rows are appended to that Parquet table, which is
    then read back.
    """
    files = D.read_text_files(spark, folder)
    rows = D.feed_rows(files)
    if target is not None:
        rows.write.mode("append").parquet(target)
        rows = spark.read.parquet(target)
    dropped = D.overlong_lines(files)
    write_report(dropped, "ingest_delimited_feed", "dropped_lines")
    return FeedIngest(rows=rows, dropped=dropped)


def workbook_cells(spark: SparkSession, folder: str) -> DataFrame:
    return W.workbook_cells(W.list_workbooks(spark, folder))


def ingest_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    return W.workbook_rows(W.list_workbooks(spark, folder))


def typed_feed_transactions(feed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Feed text rows as typed transactions.

    Ids become whole numbers when they are digits only; the date is read
    month-first; quantities and prices are read as signed decimals. Columns in
    ``keep`` pass unchanged.
    """
    trimmed = {c: strip_ws(F.col(c)) for c in ("InvoiceNo", "CustomerID", "Quantity", "UnitPrice")}

    def whole(c):
        return F.when(trimmed[c].rlike(WHOLE_NUMBER), trimmed[c].try_cast("long"))

    def number(c):
        return F.when(trimmed[c].rlike(SIGNED_NUMBER), trimmed[c].try_cast("double"))

    return feed.select(
        F.col("file_name").alias("source"),
        F.col("line_no").alias("row_no"),
        whole("InvoiceNo").alias("InvoiceNo"),
        whole("CustomerID").alias("CustomerID"),
        parse_month_first_minutes(F.col("InvoiceDate")).alias("InvoiceDate"),
        strip_ws(F.col("ProductName")).alias("ProductName"),
        number("Quantity").alias("Quantity"),
        number("UnitPrice").alias("UnitPrice"),
        *keep,
    ).withColumn("TotalAmount", F.col("Quantity") * F.col("UnitPrice"))


def typed_workbook_transactions(rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    timed = W.workbook_invoice_time(rows)
    return timed.select(
        F.col("book_name").alias("source"),
        "row_no",
        "InvoiceNo",
        "CustomerID",
        "InvoiceDate",
        strip_ws(F.col("ProductName")).alias("ProductName"),
        "Quantity",
        "UnitPrice",
        "TotalAmount",
        *keep,
    )


def unified_transactions(spark: SparkSession, feed_folder: str, book_folder: str) -> DataFrame:
    """Sales feed rows (files whose header has ProductName and Quantity) and
    workbook rows as one typed transaction table."""
    feed = D.feed_rows(D.read_text_files(spark, feed_folder), require=("ProductName", "Quantity"))
    books = W.workbook_rows(W.list_workbooks(spark, book_folder))
    return typed_feed_transactions(feed).unionByName(typed_workbook_transactions(books))


def is_sales_header(names: Column) -> Column:
    """Whether canonical header names hold a product and something to charge for."""
    return F.array_contains(names, "ProductName") & (
        F.array_contains(names, "Quantity") | F.array_contains(names, "UnitPrice")
    )


def shop_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Every sale in the delimited files and workbooks of ``folder``, typed, with the
    country and store as read. Files without quantities have one unit per line."""
    columns = (*D.CANONICAL_FEED_COLUMNS, "store")
    lines = D.line_columns(D.read_text_files(spark, folder), columns).where(is_sales_header(F.col("header_names")))
    counted = F.array_contains("header_names", "Quantity")
    lines = lines.withColumn("Quantity", F.when(counted, F.col("Quantity")).otherwise("1"))
    books = W.workbook_rows(W.list_workbooks(spark, folder)).withColumn("country", F.lit(None).cast("string"))
    places = ("country", "store")
    rows = typed_feed_transactions(lines, places).unionByName(typed_workbook_transactions(books, places))
    return rows.select(*(c for c in rows.columns if c not in ("source", "row_no", "TotalAmount")), "TotalAmount")


def files_left_out(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and files of ``folder`` that :func:`shop_transactions` leaves out, with the reason."""
    files = D.read_text_files(spark, folder)
    names = F.transform("names", lambda h: canonical_name_col(h))
    others = files.headers.where(~is_sales_header(names)).select(
        "file_name",
        F.lit(1).cast("long").alias("line_no"),
        F.lit("no sales columns").alias("reason"),
        F.size("names").alias("field_count"),
        F.size("names").alias("header_count"),
        F.col("header").alias("line"),
    )
    return D.feed_rejections(files).unionByName(others)
