import math

import numpy as np
import pytest

from tillfold.operators import cleaning as C
from tillfold.operators.columns import drop_columns, format_dates, with_total_amount
from tillfold.plans.cleaning import clean_invoice_lines

LINES = "InvoiceNo long, CustomerID long, InvoiceDate string, ProductName string, Quantity long, UnitPrice double, shipping string, store string"


def _lines(spark):
    rows = [
        (1, 10, "1/2/2023 9:05", "  sour milk ", 2, 1.5, "$4.50", "north hub"),
        (1, 10, "1/2/2023 9:05", "  sour milk ", 2, 1.5, "$4.50", "north hub"),  # exact repeat
        (1, 10, "1/2/2023 9:05", "creamy chips", 1, None, "4.50", "NORTH HUB"),
        (2, None, "2023-01-03 10:00:00", "   ", None, 2.0, "free", None),
        (3, 11, "unknown", None, 400, float("nan"), " $ 12.00 ", "bến mới"),
        (4, 12, None, "baby-soap", 3, 1.0, "", "x"),
    ]
    return spark.createDataFrame(rows, LINES)


def test_drop_duplicates_keeps_one_copy_and_treats_nulls_as_equal(spark):
    df = spark.createDataFrame([(1, None), (1, None), (1, "a"), (2, None)], "a long, b string")
    assert sorted(map(tuple, C.drop_duplicates(df).collect()), key=str) == sorted(
        [(1, None), (1, "a"), (2, None)], key=str
    )


def test_total_amount_is_null_for_nan_or_missing_operands(spark):
    out = {r["InvoiceNo"]: r["TotalAmount"] for r in with_total_amount(_lines(spark)).collect()}
    assert out[4] == 3.0
    assert out[3] is None  # NaN price
    assert out[2] is None  # missing quantity


def test_trim_and_title_case(spark):
    df = spark.createDataFrame([("  baby-soap\t", "x"), ("o'neil  mART", "y")], "p string, q string")
    trimmed = C.trim_strings(df)
    assert [r["p"] for r in trimmed.collect()] == ["baby-soap", "o'neil  mART"]
    titled = C.title_case_strings(trimmed)
    assert [r["p"] for r in titled.collect()] == ["Baby-Soap", "O'Neil  Mart"]


def test_blank_to_null(spark):
    df = spark.createDataFrame([(" ",), ("",), ("a",), (None,)], "s string")
    assert [r["s"] for r in C.blank_to_null(df).collect()] == [None, None, "a", None]


def test_coerce_numeric_only_when_most_values_parse(spark):
    df = spark.createDataFrame(
        [("$4.50", "free"), ("4.50", "x"), (" $ 12.00 ", "y"), ("1", "z"), ("2", "w")], "fee string, word string"
    )
    out = C.coerce_numeric(df)
    assert dict(out.dtypes)["fee"] == "double"
    assert dict(out.dtypes)["word"] == "string"
    assert [r["fee"] for r in out.collect()] == [4.5, 4.5, 12.0, 1.0, 2.0]


def test_median_and_mode_fill(spark):
    df = spark.createDataFrame([(1.0, "a"), (None, "b"), (3.0, "b"), (10.0, None)], "x double, s string")
    med = C.impute_median(df)
    assert [r["x"] for r in med.collect()] == [1.0, 3.0, 3.0, 10.0]
    mode = C.impute_mode(df)
    assert [r["s"] for r in mode.collect()] == ["a", "b", "b", "b"]


def test_cap_outliers_matches_numpy_fences(spark):
    values = [1.0, 2.0, 2.5, 3.0, 3.5, 4.0, 100.0, -50.0, None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r["x"] for r in C.cap_outliers(df).collect()]
    arr = np.array([v for v in values if v is not None])
    q1, q3 = np.percentile(arr, [25, 75])
    lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    want = [None if v is None else min(max(v, lo), hi) for v in values]
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert (g is None and w is None) or math.isclose(g, w)


def test_drop_columns_ignores_missing_names(spark):
    out = drop_columns(_lines(spark), ["store", "no_such_column"])
    assert "store" not in out.columns and "InvoiceNo" in out.columns


def test_format_dates_reads_day_first(spark):
    df = spark.createDataFrame([("05-01-2024",), ("5/1/2024",), ("31/02/2024",), ("junk",), (None,)], "Date string")
    assert [r["Date"] for r in format_dates(df, ["Date"]).collect()] == [
        "2024/01/05",
        "2024/01/05",
        None,
        None,
        None,
    ]


def test_clean_invoice_lines_counts(spark):
    result = clean_invoice_lines(_lines(spark))
    rows = result.rows.collect()
    audit = result.audit
    result.release()
    assert audit["rows_before"] == 6
    assert audit["rows_after"] == 5
    assert audit["duplicates_removed"] == 1
    assert len(rows) == 5
    names = {r["ProductName"] for r in rows}
    assert "Sour Milk" in names and None not in names
    assert all(r["Quantity"] is not None for r in rows)


@pytest.mark.parametrize("approx", [False, True])
def test_clean_invoice_lines_keeps_id_columns(spark, approx):
    result = clean_invoice_lines(_lines(spark), approx=approx)
    ids = sorted(r["InvoiceNo"] for r in result.rows.collect())
    result.release()
    assert ids == [1, 1, 2, 3, 4]


def test_amounts_and_prices_have_no_negative_zero(spark):
    df = spark.createDataFrame([(1, -1, 0.0), (2, 2, -0.0)], "InvoiceNo long, Quantity long, UnitPrice double")
    assert {str(r["UnitPrice"]) for r in C.drop_duplicates(df).collect()} == {"0.0"}
    assert {str(r["TotalAmount"]) for r in clean_invoice_lines(df).rows.collect()} == {"0.0"}


def test_only_repeated_rows_are_grouped(spark):
    rows = [(i, None if i % 3 else "a") for i in range(50)] + [(7, None), (9, "a"), (9, "a")]
    distinct = C.drop_duplicates(spark.createDataFrame(rows, "x long, s string"))
    assert sorted(map(tuple, distinct.collect()), key=str) == sorted(set(rows), key=str)
    # Rows without a copy reach the result by a join with the few repeated hashes, not by grouping.
    assert "LeftAnti" in distinct._jdf.queryExecution().toString()


@pytest.mark.parametrize("limit", [0, 100])
def test_steps_by_value_equal_steps_by_row(spark, monkeypatch, limit):
    monkeypatch.setattr(C, "SHARED_VALUES", limit)
    df = spark.createDataFrame([(1, " a b", "x"), (2, None, "o'neil"), (3, "", None), (4, " a b", "x")], "n long, p string, q string")
    cells = C.cell_counts(df, ["p", "q"])
    assert {(r["cell"], r["p"], r["q"], r["rows"]) for r in cells.collect()} >= {("p", " a b", None, 2), ("q", None, "x", 2)}

    def step(table, keep):
        return C.blank_to_null(C.title_case_strings(C.trim_strings(table, keep), keep), keep)

    out = C.by_value(df, {c: cells.where(f"cell = '{c}'").select(c) for c in ("p", "q")}, step)
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, step(df, []).collect()))


def test_repeated_values_are_found_without_a_map_of_all_values(spark):
    df = spark.createDataFrame([(1,), (2,), (2,), (3,), (3,), (3,), (None,), (None,), (4,)], "x long")
    found = C.repeated_values(df, "x")
    assert sorted((r["x"] for r in found.collect()), key=str) == [2, 3, None]
    assert "Aggregate" not in found._jdf.queryExecution().executedPlan().toString()
