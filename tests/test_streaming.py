import datetime as dt
import os

from tillfold.plans.customer_table import CustomerTable
from tillfold.sources.delimited import feed_rows, whole_files
from tillfold.streaming import feed_stream as FS

SCHEMA = "InvoiceNo long, CustomerID long, InvoiceDate string, Quantity long, UnitPrice double, received_at timestamp_ntz"


def _t(day, hour=9):
    return dt.datetime(2024, 1, day, hour, 0, 0)


def _drops():
    first = [
        (1, 10, "1/1/2024 9:00", 2, 1.0, _t(1)),
        (1, 10, "1/1/2024 9:00", 2, 1.0, _t(1)),  # re-sent copy in the same drop
        (2, None, "1/1/2024 10:00", 1, None, _t(1, 11)),
    ]
    second = [
        (2, None, "1/1/2024 10:00", 1, None, _t(1, 11)),  # re-sent copy in a later drop
        (3, 11, "1/2/2024 9:00", 1, 5.0, _t(2)),
    ]
    third = [
        (4, 10, "1/1/2024 9:30", 3, 2.0, _t(4)),  # arrives days after its time
        (5, 12, None, 1, 1.0, _t(4, 10)),
    ]
    return [first, second, third]


def _land(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).write.mode("append").parquet(folder)


def test_feed_stream_resumes_without_repeating_files(spark, scratch):
    folder, target, ckpt = (os.path.join(scratch, x) for x in ("in", "out", "ckpt"))
    os.makedirs(folder)
    header = "InvoiceNo,Quantity,UnitPrice\n"
    for i, body in enumerate(["1,2,1.5\n", "2,1,4.0\n3,1,1.0\n", "4,5,1.0\n"]):
        with open(os.path.join(folder, f"f{i}.csv"), "w") as f:
            f.write(header + body)
        FS.start_feed_ingest(FS.feed_file_stream(spark, folder), target, ckpt).awaitTermination()
    got = sorted((r["file_name"], r["line_no"], r["TotalAmount"]) for r in spark.read.parquet(target).collect())
    assert got == [("f0.csv", 2, 3.0), ("f1.csv", 2, 4.0), ("f1.csv", 3, 1.0), ("f2.csv", 2, 5.0)]


def test_customer_table_merge_is_idempotent(spark, scratch):
    from pyspark.sql import functions as F

    rows = [r for drop in _drops() for r in drop]
    lines = spark.createDataFrame(rows, SCHEMA)
    day = F.to_date("received_at")
    table = CustomerTable(spark, os.path.join(scratch, "customers"))
    assert table.read().count() == 0
    table.merge(lines.where(day <= F.lit(dt.date(2024, 1, 1))), day)
    v = table.merge(lines.where(day <= F.lit(dt.date(2024, 1, 2))), day)
    assert table.merge(lines.where(day == F.lit(dt.date(2024, 1, 2))), day) == v  # replay changes nothing
    table.merge(lines, day)
    got = {r["CustomerID"]: (r["last_purchase"], r["Frequency"], r["Monetary"]) for r in table.read().collect()}
    assert got == {
        10: (dt.datetime(2024, 1, 1, 9, 30), 3, 2.0 + 2.0 + 6.0),
        11: (dt.datetime(2024, 1, 2, 9, 0), 1, 5.0),
        12: (None, 1, 1.0),
    }


def test_customer_table_history_keeps_committed_versions_only(spark, scratch):
    from pyspark.sql import functions as F

    rows = [r for drop in _drops() for r in drop]
    lines = spark.createDataFrame(rows, SCHEMA)
    day = F.to_date("received_at")
    path = os.path.join(scratch, "customers")
    table = CustomerTable(spark, path)
    assert table.history().count() == 0
    for last in (dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 4)):
        table.merge(lines.where(day <= F.lit(last)), day)
    # A run that died after writing its customer rows but before its marker.
    table.read().write.parquet(os.path.join(path, "customers", "version=4", "attempt=dead"))
    history = table.history().collect()
    by_version = {}
    for r in history:
        by_version.setdefault(r["version"], set()).add(r["CustomerID"])
    assert by_version == {1: {10}, 2: {10, 11}, 3: {10, 11, 12}}
    last = {tuple(r[c] for c in table.read().columns) for r in history if r["version"] == 3}
    assert last == {tuple(r) for r in table.read().collect()}


def test_batches_of_a_losing_attempt_are_merged_again(spark, scratch):
    """Two runs commit version 1 with different batches; the one that is not read still counts as pending."""
    from pyspark.sql import functions as F

    lines = spark.createDataFrame([r for drop in _drops() for r in drop], SCHEMA)
    day = F.to_date("received_at")
    table, other = (CustomerTable(spark, os.path.join(scratch, name)) for name in ("customers", "other"))
    table.merge(lines.where(day <= F.lit(dt.date(2024, 1, 1))), day)
    other.merge(lines.where(day > F.lit(dt.date(2024, 1, 1))), day)
    for part in ("customers", "applied"):
        rows = spark.read.parquet(os.path.join(scratch, "other", part)).drop("version", "attempt")
        rows.write.parquet(os.path.join(scratch, "customers", part, "version=1", "attempt=zz"))
    table.merge(lines, day)
    assert {r["CustomerID"]: r["Frequency"] for r in table.read().collect()} == {10: 3, 11: 1, 12: 1}


def test_whole_files_know_their_canonical_names_before_lines_are_read(spark):
    files = spark.createDataFrame([("a.csv", "Date;quantity\n1;2\n3;4")], "file_name string, text string")
    assert [r.canon for r in whole_files(files).headers.collect()] == [["InvoiceDate", "Quantity"]]
    assert [(r.InvoiceDate, r.Quantity) for r in feed_rows(whole_files(files)).collect()] == [("1", "2"), ("3", "4")]
