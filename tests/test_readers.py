"""Text of dates and labels is read with little work per row, and gives the same values."""

from datetime import datetime

from pyspark.sql import functions as F

from tillfold.functions.dates import parse_invoice_time


def test_invoice_times_are_matched_once_and_cast(spark):
    texts = {
        "2024-01-05 10:11:12": datetime(2024, 1, 5, 10, 11, 12),
        "2024-12-31 23:59:60": datetime(2025, 1, 1),
        " 1/2/2023 6:13\t": datetime(2023, 1, 2, 6, 13),
        "2/30/2024 1:00": None,
        "2024-1-5 10:11:12": None,
        "05.01.2024 10:11": None,
    }
    df = spark.createDataFrame([(t,) for t in texts], "time string")
    assert {r.time: r.read for r in df.select("time", parse_invoice_time(F.col("time")).alias("read")).collect()} == texts
    assert "split(" not in str(parse_invoice_time(F.col("time")))
