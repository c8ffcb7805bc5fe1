"""Spreadsheet workbooks (.xlsx) dropped by shops.

Files are listed with Spark's ``binaryFile`` source and decoded on the
executors with ``mapInPandas``: a workbook is a zip archive of XML parts, so
one task decodes one file with ``zipfile`` and ``xml.etree`` (no spreadsheet
library is needed). Only the first sheet is read; later sheets are ignored.
"""

from __future__ import annotations

import io
import math
import re
import zipfile
from collections.abc import Iterable, Iterator
from datetime import datetime, timedelta
from xml.etree import ElementTree as ET

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillfold.functions.dates import parse_day_first_midnight

NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "rel": "http://schemas.openxmlformats.org/package/2006/relationships",
}
# Built-in number formats that display dates or times.
BUILTIN_DATE_FORMATS = set(range(14, 23)) | set(range(45, 48)) | set(range(27, 37)) | set(range(50, 59))
EXCEL_EPOCH = datetime(1899, 12, 30)
CELL_SCHEMA = "book_name string, row_no bigint, column_name string, cell_type string, value_text string"
ROW_SCHEMA = (
    "book_name string, row_no bigint, InvoiceNo bigint, CustomerID bigint, InvoiceDate timestamp_ntz, "
    "InvoiceDate_text string, ProductName string, Quantity double, UnitPrice double, store string"
)


def _is_date_format(code: str) -> bool:
    """A custom number format shows a date when it has date or time letters
    outside quoted text and bracketed parts."""
    bare = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", code)
    return re.search(r"[dmyhs]", bare, re.IGNORECASE) is not None


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    book = ET.fromstring(z.read("xl/workbook.xml"))
    first = book.find("m:sheets/m:sheet", NS)
    rid = first.get(f"{{{NS['r']}}}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("rel:Relationship", NS):
        if rel.get("Id") == rid:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else f"xl/{target}"
    return "xl/worksheets/sheet1.xml"


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    root = ET.fromstring(z.read("xl/sharedStrings.xml"))
    return ["".join(t.text or "" for t in si.iter(f"{{{NS['m']}}}t")) for si in root.findall("m:si", NS)]


def _date_styles(z: zipfile.ZipFile) -> set[int]:
    """Indexes of cell styles whose number format shows a date."""
    if "xl/styles.xml" not in z.namelist():
        return set()
    root = ET.fromstring(z.read("xl/styles.xml"))
    custom = {}
    for nf in root.findall("m:numFmts/m:numFmt", NS):
        custom[int(nf.get("numFmtId"))] = nf.get("formatCode") or ""
    dates = set()
    xfs = root.find("m:cellXfs", NS)
    for i, xf in enumerate([] if xfs is None else xfs.findall("m:xf", NS)):
        fid = int(xf.get("numFmtId", "0"))
        if fid in BUILTIN_DATE_FORMATS or (fid in custom and _is_date_format(custom[fid])):
            dates.add(i)
    return dates


def _column_letters(ref: str) -> str:
    return re.match(r"[A-Z]+", ref).group(0)


def number_text(v: float) -> str:
    """Shortest round-trip decimal; integral values without ``.0``."""
    if math.isfinite(v) and v == int(v) and abs(v) < 1e17:
        return str(int(v))
    return repr(v)


def serial_to_datetime(v: float) -> datetime:
    """Spreadsheet serial date: days since 1899-12-30, the fraction being the
    time of day rounded to the second."""
    days = math.floor(v)
    seconds = round((v - days) * 86400)
    return EXCEL_EPOCH + timedelta(days=days, seconds=seconds)


def decode_cells(content: bytes) -> list[tuple[int, str, str, str, object]]:
    """Non-blank cells of the first sheet: (row, column letters, type, text, value).

    ``type`` is 'date' for a number with a date format, 'number' for other
    numbers and booleans, 'text' for shared, inline and formula strings.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        strings = _shared_strings(z)
        dates = _date_styles(z)
        sheet = ET.fromstring(z.read(_first_sheet_path(z)))
    out = []
    for row in sheet.iter(f"{{{NS['m']}}}row"):
        for c in row.findall("m:c", NS):
            ref = c.get("r")
            t = c.get("t", "n")
            v = c.find("m:v", NS)
            if t == "inlineStr":
                node = c.find("m:is", NS)
                if node is None:
                    continue
                text = "".join(x.text or "" for x in node.iter(f"{{{NS['m']}}}t"))
                out.append((int(re.sub(r"[A-Z]+", "", ref)), _column_letters(ref), "text", text, text))
                continue
            if v is None or v.text is None:
                continue
            r = int(re.sub(r"[A-Z]+", "", ref))
            col = _column_letters(ref)
            if t == "s":
                text = strings[int(v.text)]
                out.append((r, col, "text", text, text))
            elif t in ("str", "e"):
                out.append((r, col, "text", v.text, v.text))
            else:
                num = float(v.text)
                if t == "n" and int(c.get("s", "0")) in dates:
                    dt = serial_to_datetime(num)
                    out.append((r, col, "date", dt.strftime("%Y-%m-%d %H:%M:%S"), dt))
                else:
                    out.append((r, col, "number", number_text(num), num))
    return out


def _with_headers(cells):
    header = {col: text for r, col, _, text, _ in cells if r == 1}
    return [(r, header.get(col), kind, text, value) for r, col, kind, text, value in cells if r > 1]


def list_workbooks(spark: SparkSession, path: str) -> DataFrame:
    """``book_name`` and bytes of every .xlsx file below ``path``."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.xlsx")
        .option("recursiveFileLookup", True)
        .load(path)
        .select(F.col("_metadata.file_name").alias("book_name"), "content")
    )


def _each_book(batches: Iterable) -> Iterator[tuple[str, bytes]]:
    """Name and bytes of one workbook after another. Decoded cells take many times the
    room of a file, so callers hand on those of each workbook before they take the next."""
    for b in batches:
        for name, content in zip(b["book_name"], b["content"]):
            yield name, bytes(content)


def workbook_cells(books: DataFrame) -> DataFrame:
    """One row per non-blank cell below the header of each first sheet."""

    def decode(batches):
        import pandas as pd

        for name, content in _each_book(batches):
            rows = [(name, r, header, kind, text) for r, header, kind, text, _ in _with_headers(decode_cells(content))]
            yield pd.DataFrame(rows, columns=["book_name", "row_no", "column_name", "cell_type", "value_text"])

    return books.mapInPandas(decode, CELL_SCHEMA)


def _whole(value, kind):
    if kind in ("number",) and value is not None and float(value).is_integer():
        return int(value)
    if kind == "text" and isinstance(value, str) and value.strip().isdigit():
        return int(value.strip())
    return None


def workbook_rows(books: DataFrame) -> DataFrame:
    """One typed row per sheet row below the header, canonical column names."""
    from tillfold.functions.text import canonical_name

    def decode(batches):
        import pandas as pd

        for name, content in _each_book(batches):
            rows = []
            per_row: dict[int, dict[str, tuple]] = {}
            for r, header, kind, text, value in _with_headers(decode_cells(content)):
                if header is None:
                    continue
                per_row.setdefault(r, {})[canonical_name(header)] = (kind, text, value)
            for r in sorted(per_row):
                cells = per_row[r]

                def get(col):
                    return cells.get(col, (None, None, None))

                inv_k, _, inv_v = get("InvoiceNo")
                cus_k, _, cus_v = get("CustomerID")
                d_k, d_t, d_v = get("InvoiceDate")
                p_k, p_t, _ = get("ProductName")
                q_k, _, q_v = get("Quantity")
                u_k, _, u_v = get("UnitPrice")
                s_k, s_t, _ = get("store")
                rows.append(
                    (
                        name,
                        r,
                        _whole(inv_v, inv_k),
                        _whole(cus_v, cus_k),
                        d_v if d_k == "date" else None,
                        d_t if d_k == "text" else None,
                        p_t,
                        float(q_v) if q_k in ("number", "date") else None,
                        float(u_v) if u_k in ("number", "date") else None,
                        s_t,
                    )
                )
            yield pd.DataFrame(
                rows,
                columns=[
                    "book_name",
                    "row_no",
                    "InvoiceNo",
                    "CustomerID",
                    "InvoiceDate",
                    "InvoiceDate_text",
                    "ProductName",
                    "Quantity",
                    "UnitPrice",
                    "store",
                ],
            ).astype({"InvoiceNo": "Int64", "CustomerID": "Int64"})

    typed = books.mapInPandas(decode, ROW_SCHEMA)
    return typed.withColumn("TotalAmount", F.col("Quantity") * F.col("UnitPrice"))


def workbook_invoice_time(rows: DataFrame) -> DataFrame:
    """Invoice time from the date cell, else the text read day-first at midnight."""
    return rows.withColumn(
        "InvoiceDate", F.coalesce(F.col("InvoiceDate"), parse_day_first_midnight(F.col("InvoiceDate_text")))
    )
