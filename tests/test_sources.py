import io
import os
import zipfile

import pandas as pd

from tillfold.plans import ingest_jobs as IJ
from tillfold.session import read_report
from tillfold.sources import delimited as D
from tillfold.sources.workbooks import workbook_cells


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write(text)


def test_feed_files_sniff_delimiters_and_canonical_headers(spark, scratch):
    folder = os.path.join(scratch, "feed")
    # Made-up shop drops for the test: one comma file, one semicolon file with
    # a missing-value token and an over-long row, one file whose headers clash.
    _write(folder, "a.csv", "InvoiceNo, customerid ,INVOICEDATE,ProductName,Quantity,UnitPrice\n1,10,1/2/2023 9:05,Milk,2,1.5\n")
    _write(folder, "b.csv", "invoiceno;quantity;unitprice;productname\n2;NA;3.0;Jam\n3;1;2.0;Eggs;extra\n4;2;2.5;Bread\n")
    _write(folder, "c.csv", "Quantity,quantity\n1,2\n")
    rows = IJ.ingest_feed(spark, folder).rows.orderBy("file_name", "line_no").collect()
    got = [(r["file_name"], r["line_no"], r["InvoiceNo"], r["Quantity"], r["ProductName"], r["TotalAmount"]) for r in rows]
    assert got == [
        ("a.csv", 2, "1", "2", "Milk", 3.0),
        ("b.csv", 2, "2", None, "Jam", None),
        ("b.csv", 4, "4", "2", "Bread", 5.0),
    ]
    conflicts = {r["file_name"] for r in IJ.header_conflicts(spark, folder).collect()}
    assert conflicts == {"c.csv"}


def _expected_rejections(folder):
    """Brute force: split every file with the csv module on its sniffed
    delimiter and list over-long lines and clashing headers."""
    import csv

    out = set()
    for name in sorted(os.listdir(folder)):
        with open(os.path.join(folder, name), encoding="utf-8", newline="") as f:
            lines = f.read().replace("\r\n", "\n").split("\n")
        delim = next((d for d in ",;\t|" if d in lines[0]), ",")
        header = next(csv.reader([lines[0]], delimiter=delim))
        canon = [h.strip().lower() for h in header]
        if len(set(canon)) < len(canon):
            out.add((name, 1, D.CLASHING_HEADER, len(header), len(header)))
        for no, line in enumerate(lines[1:], start=2):
            if line == "":
                continue
            fields = next(csv.reader([line], delimiter=delim))
            if len(fields) > len(header):
                out.add((name, no, D.OVERLONG_LINE, len(fields), len(header)))
    return out


def test_feed_rejections_list_every_left_out_line_and_file(spark, scratch):
    folder = os.path.join(scratch, "feed")
    # Made-up shop drops for the test: a quoted delimiter that is not an extra
    # field, blank and CRLF lines, two over-long rows, a header-only file and
    # a clashing file that also has an over-long row.
    _write(folder, "a.csv", 'InvoiceNo,ProductName,Quantity\r\n1,"Jam, strawberry",2\r\n2,Milk,1,9\r\n\r\n3,Eggs,4\r\n')
    _write(folder, "b.csv", "invoiceno|quantity\n5|1|x|y\n6|2\n")
    _write(folder, "c.csv", "Quantity;quantity\n1;2\n1;2;3\n")
    _write(folder, "d.csv", "InvoiceNo,Quantity\n")
    rows = IJ.feed_rejections(spark, folder).collect()
    got = {(r["file_name"], r["line_no"], r["reason"], r["field_count"], r["header_count"]) for r in rows}
    assert len(rows) == len(got)
    assert got == _expected_rejections(folder)
    assert (("a.csv", 3, D.OVERLONG_LINE, 4, 3)) in got
    assert {r["line"] for r in rows if r["file_name"] == "b.csv"} == {"5|1|x|y"}
    kept = {(r["file_name"], r["line_no"]) for r in IJ.ingest_feed(spark, folder).rows.collect()}
    assert kept == {("a.csv", 2), ("a.csv", 5), ("b.csv", 3)}


def test_fields_split_at_every_delimiter(spark):
    rows, expected = [], {}
    for delim in D.DELIMITERS:
        for i, fields in enumerate([["", "b", "c"], ["a", "", "c"], ["a", "b", ""], ["", "", ""], [f'"x{delim}""y"""', "b", '"q"'], ["z" * 20_000, '"' + "w" * 20_000 + '"', ""]]):
            rows.append((len(rows), delim, delim.join(fields)))
            expected[rows[-1][0]] = fields
    df = spark.createDataFrame(rows, "i int, delim string, line string")
    got = {r.i: r.fields for r in df.select("i", D.split_fields(df["line"], df["delim"]).alias("fields")).collect()}
    assert got == expected


def test_lines_that_begin_with_an_empty_field(spark, scratch):
    folder = os.path.join(scratch, "feed")
    _write(folder, "a.csv", "InvoiceNo,ProductName,Quantity\n,Milk,2\n,Jam,1,extra\n,,\n")
    cells = {(r.line_no, r.position): r.value for r in IJ.delimited_cells(spark, folder).collect()}
    assert cells == {(2, 1): None, (2, 2): "Milk", (2, 3): "2", (4, 1): None, (4, 2): None, (4, 3): None}
    assert [(r.ProductName, r.Quantity) for r in IJ.ingest_feed(spark, folder).rows.orderBy("line_no").collect()] == [("Milk", "2"), (None, None)]
    assert [(r.line_no, r.field_count) for r in IJ.feed_rejections(spark, folder).collect()] == [(3, 4)]
    assert [tuple(r) for r in read_report(spark, "read_delimited", "dropped_lines").collect()] == [("a.csv", 1)]


def test_large_files_are_read_by_many_tasks_with_the_same_lines(spark, scratch):
    folder = os.path.join(scratch, "feed")
    # Made-up shop drops for the test: line ends of both kinds, blank lines, a very long field, no last line end.
    rows = [f"{i};Jam é{i % 7};{i % 5}" + ";extra" * (i % 97 == 0) + "\r" * (i % 3 == 0) for i in range(4000)]
    rows[1234] = "1234;" + "x" * 20_000 + ";2"
    rows[77] = rows[2000] = ""
    _write(folder, "large.csv", "﻿InvoiceNo;ProductName;Quantity\r\n" + "\n".join(rows))
    _write(os.path.join(folder, "shop"), "small.csv", "Quantity\tquantity\n1\t2\n")
    _write(folder, "header.csv", "InvoiceNo|Quantity")
    _write(folder, "empty.csv", "")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        assert spark.read.text(folder, lineSep="\n", recursiveFileLookup=True).rdd.getNumPartitions() > 10
        files = D.read_text_files(spark, folder)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    got = [(r.line_no, r.line) for r in files.lines.where("file_name = 'large.csv'").orderBy("line_no").collect()]
    assert got == list(enumerate(["InvoiceNo;ProductName;Quantity", *(row.rstrip("\r") for row in rows)], start=1))
    assert {(r.file_name, r.delim, tuple(r.names)) for r in files.headers.collect()} == {
        ("large.csv", ";", ("InvoiceNo", "ProductName", "Quantity")),
        ("small.csv", "\t", ("Quantity", "quantity")),
        ("header.csv", "|", ("InvoiceNo", "Quantity")),
    }
    assert D.overlong_lines(files).where("file_name = 'large.csv'").first().dropped_lines == len(range(0, 4000, 97))
    assert D.feed_rows(files).where("ProductName IS NOT NULL").count() == 4000 - 2 - len(range(0, 4000, 97))
    assert {r.file_name for r in D.header_names(files).where("clash").collect()} == {"small.csv"}


def test_header_mapping_lists_names_and_reports_clashes(spark, scratch):
    folder = os.path.join(scratch, "feed")
    # Made-up shop drops for the test: aliases, padding and case, and one file whose names meet.
    _write(folder, "a.csv", " invoiceno ,DATE,itemDescription,colour\n")
    _write(folder, "b.csv", "Quantity;QUANTITY \n")
    got = sorted(tuple(r) for r in IJ.header_mapping(spark, folder).collect())
    assert [(f, p, raw) for f, p, raw, _ in got] == [("a.csv", 1, " invoiceno "), ("a.csv", 2, "DATE"), ("a.csv", 3, "itemDescription"), ("a.csv", 4, "colour")]
    assert [name for *_, name in got] == ["InvoiceNo", "InvoiceDate", "ProductName", "colour"]
    report = read_report(spark, "normalize_columns", "conflicts").collect()
    assert sorted(map(tuple, report)) == [("b.csv", 1, "Quantity", "Quantity"), ("b.csv", 2, "QUANTITY ", "Quantity")]


def test_workbooks_are_decoded_one_after_another():
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    book = io.BytesIO()
    with zipfile.ZipFile(book, "w") as z:  # a made-up workbook with one header and one value
        z.writestr("xl/workbook.xml", f'<workbook {ns} xmlns:r="{rel}"><sheets><sheet r:id="a"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", "<Relationships/>")
        cells = '<row><c r="A1" t="str"><v>Quantity</v></c></row><row><c r="A2"><v>3</v></c></row>'
        z.writestr("xl/worksheets/sheet1.xml", f"<worksheet {ns}><sheetData>{cells}</sheetData></worksheet>")

    class Books:
        def mapInPandas(self, decode, schema):
            return decode([pd.DataFrame({"book_name": ["a", "b"], "content": [book.getvalue()] * 2})])

    frames = [list(frame.itertuples(index=False, name=None)) for frame in workbook_cells(Books())]
    assert frames == [[("a", 2, "Quantity", "number", "3")], [("b", 2, "Quantity", "number", "3")]]
