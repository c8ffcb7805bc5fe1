"""Results worked out by hand for the reports on models and for workbooks."""

import datetime as dt
import io
import os
import zipfile

from pyspark.sql import functions as F

from tillfold.operators import segmentation as S
from tillfold.plans import ingest_jobs as IJ
from tillfold.plans.retail_run import segment_grade, tree_grade, trend_grade


def test_grades_at_their_bounds(spark):
    def graded(grade, values):
        df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v double")
        return [r[0] for r in df.orderBy("i").select(grade(F.col("v"))).collect()]

    assert graded(segment_grade, [0.51, 0.5, 0.25, 0.2499, -1.0]) == ["good", "fair", "fair", "weak", "weak"]
    assert graded(tree_grade, [0.9, 0.8999, 0.75, 0.7499]) == ["excellent", "good", "good", "review"]
    assert graded(trend_grade, [0.81, 0.8, 0.5, 0.4999]) == ["good", "acceptable", "acceptable", "weak"]


def test_segment_profile_rounds_half_to_even(spark):
    rows = [(0, 1, 2, 0.25), (0, 2, 2, 0.25), (1, 10, 1, 0.35), (1, 11, 2, 0.15), (1, 12, 3, 0.25)]
    df = spark.createDataFrame(rows, "Cluster int, Recency long, Frequency long, Monetary double")
    assert [tuple(r) for r in S.segment_profile(df).collect()] == [(0, 2, 1.5, 2.0, 0.2), (1, 3, 11.0, 2.0, 0.2)]


def test_tree_holdout_counts_rows_and_right_answers(spark):
    train = [(i, 10 + i % 50 if i % 2 else 400 + i % 50, 5, 1.0, i % 2, "train") for i in range(100)]
    test = [(1000 + i, 20, 5, 1.0, 1 if i < 3 else 0, "test") for i in range(4)]  # the last one looks like segment 1
    split = spark.createDataFrame(train + test, "CustomerID long, Recency long, Frequency long, Monetary double, Cluster int, part string")
    assert tuple(S.tree_holdout(split).first()) == (100, 4, 0.75)


def _workbook(rows):
    """A made-up workbook: the sheet XML holds each cell as (reference, type, style, value)."""
    cells = "".join(
        f'<row r="{r}">' + "".join(f'<c r="{ref}{r}" t="{t}" s="{style}">' + (f"<is><t>{v}</t></is>" if t == "inlineStr" else f"<v>{v}</v>") + "</c>" for ref, t, style, v in row) + "</row>"
        for r, row in rows
    )
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    relations = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{relations}"><sheets><sheet name="Sales" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships"><Relationship Id="rId1" Type="{relations}/worksheet" Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/styles.xml", f'<styleSheet xmlns="{main}"><cellXfs count="2"><xf numFmtId="0"/><xf numFmtId="14"/></cellXfs></styleSheet>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{main}"><sheetData>{cells}</sheetData></worksheet>')
    return out.getvalue()


def test_workbooks_are_read_by_cell_and_by_row(spark, scratch):
    text, number = "inlineStr", "n"
    header = [(c, text, 0, name) for c, name in zip("ABCDEFG", ("InvoiceNo", "CustomerID", "InvoiceDate", "ProductName", "Quantity", "UnitPrice", "store"))]
    book = _workbook([
        (1, header),
        (2, [("A", number, 0, 7), ("C", number, 1, 45292.5), ("D", text, 0, "Jam"), ("E", number, 0, 2), ("F", number, 0, 1.5)]),
        (4, [("A", number, 0, 8), ("B", number, 0, 3), ("C", text, 0, "5/2/2024"), ("F", text, 0, "n/a"), ("G", text, 0, "Hue")]),
    ])
    folder = os.path.join(scratch, "books")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.xlsx"), "wb") as file:
        file.write(book)
    cells = {(r.row_no, r.column_name): (r.cell_type, r.value_text) for r in IJ.workbook_cells(spark, folder).collect()}
    assert len(cells) == 10
    assert cells[2, "InvoiceNo"] == ("number", "7") and cells[2, "UnitPrice"] == ("number", "1.5")
    assert cells[2, "InvoiceDate"][0] == "date" and cells[4, "UnitPrice"] == ("text", "n/a")
    first, second = IJ.ingest_workbooks(spark, folder).orderBy("row_no").collect()
    assert (first.InvoiceNo, first.CustomerID, first.InvoiceDate, first.ProductName, first.TotalAmount) == (7, None, dt.datetime(2024, 1, 1, 12), "Jam", 3.0)
    assert (second.InvoiceNo, second.CustomerID, second.InvoiceDate_text, second.UnitPrice, second.store) == (8, 3, "5/2/2024", None, "Hue")
