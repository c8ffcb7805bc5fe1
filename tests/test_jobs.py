"""Whole jobs on small tables: results, reports beside them and side tables."""

import datetime as dt
import os
from tillfold.operators import segmentation as S
from tillfold.plans import invoice_jobs, retail_run, student_jobs
from tillfold.plans import segment_moves
from tillfold.plans.segment_moves import yearly_segments
from tillfold.session import read_report

LINES = "InvoiceNo long, CustomerID long, InvoiceDate string, ProductName string, Quantity long, UnitPrice double, shipping string, store string, note string, received_at timestamp_ntz"


def lines(n_days=40):
    """Made-up invoice lines: a few customers, two products together, one exact copy."""
    rows = []
    for day in range(n_days):
        when = dt.datetime(2024, 1, 1) + dt.timedelta(days=day)
        for item, price in (("Milk", 1.0), ("Bread", 2.0)):
            rows.append((day, day % 7, f"{when.month}/{when.day}/2024 9:00", f" {item}", 1 + day % 3, price, "4.5", "north", None, when))
    return [*rows, rows[0]]


def counts(spark, job):
    return tuple(read_report(spark, job, "counts").first())


def test_cleaning_jobs_report_what_they_changed(spark, scratch):
    rows = lines() + [(99, None, None, None, None, None, None, None, None, dt.datetime(2024, 3, 1)), (98, 1, "1/1/2024 9:00", "Jam", 9000, 1.0, "1", "n", "x", dt.datetime(2024, 3, 1))]
    spark.createDataFrame(rows, LINES).write.parquet(os.path.join(scratch, "invoice_lines.parquet"))
    assert invoice_jobs.deduplicated_lines(spark, scratch).count() == 82 and counts(spark, "drop_duplicates") == (1,)
    invoice_jobs.trimmed_lines(spark, scratch)
    assert counts(spark, "trim_strings") == (81,)
    invoice_jobs.median_filled_lines(spark, scratch)
    assert counts(spark, "impute_median") == (2,)
    invoice_jobs.mode_filled_lines(spark, scratch)
    assert counts(spark, "impute_mode") == (3 + 82,)
    invoice_jobs.capped_lines(spark, scratch)
    assert counts(spark, "cap_outliers") == (1,)
    invoice_jobs.cleaned_lines(spark, scratch)
    audit = read_report(spark, "clean_invoice_lines", "audit").first()
    assert (audit.rows_before, audit.rows_after, audit.duplicates_removed) == (83, 82, 1)


def test_rule_jobs_count_and_quarantine(spark, scratch):
    spark.createDataFrame(lines(5), LINES).write.parquet(os.path.join(scratch, "invoice_lines.parquet"))
    specs = [(4, "invoice_lines", "UnitPrice", None, 1.5, None, None), (2, "invoice_lines", "Quantity", None, 1.0, 2.0, None)]
    schema = "rule_id long, target_table string, column_name string, mapping array<struct<from_value:string,to_value:string>>, min_value double, max_value double, allowed_values array<string>"
    spark.createDataFrame(specs, schema).write.parquet(os.path.join(scratch, "rule_specs.parquet"))
    assert student_jobs.passing_invoice_lines(spark, scratch).count() == 4
    assert counts(spark, "invoice_rule_check") == (4, 7)
    rejected = [r.rejected_by for r in read_report(spark, "invoice_rule_check", "quarantine").collect()]
    assert sorted(rejected) == [2, 2, 4, 4, 4, 4, 4]


def test_dropped_columns_do_not_merge_lines(spark, scratch):
    rows = [(1, 1, "1/1/2024 9:00", "Milk", 1, 2.0, "1", "n", note, dt.datetime(2024, 1, 1)) for note in ("a", "b", "b")]
    run = retail_run.retail_batch_run(spark, spark.createDataFrame(rows + lines(), LINES), os.path.join(scratch, "out"), drop=("note",))
    assert run.rows.count() == 2 + 80 and "note" not in run.rows.columns
    steps = os.listdir(os.path.join(scratch, "out", "steps"))
    assert {"segment_profile", "segment_tree", "tree_rules", "kmeans_segment_profile", "association_rules", "sales_forecast"} <= set(steps)
    cleaned = spark.read.parquet(os.path.join(scratch, "out", "cleaned"))
    known = S.segment_profile(S.standin_segments(S.rfm(cleaned))).collect()
    assert sorted(spark.read.parquet(os.path.join(scratch, "out", "steps", "segment_profile")).collect()) == sorted(known)


def test_recency_does_not_depend_on_the_time_zone(spark):
    rows = [(1, "2023-03-12 02:30:00", 1.0), (2, "2023-03-21 01:00:00", 1.0)]
    df = spark.createDataFrame(rows, "CustomerID long, InvoiceDate string, TotalAmount double")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for name in ("UTC", "America/New_York", "Asia/Ho_Chi_Minh"):
            spark.conf.set("spark.sql.session.timeZone", name)
            assert {r.CustomerID: r.Recency for r in S.rfm(df).collect()} == {1: 9, 2: 1}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_run_from_dropped_files_without_quantities(spark, scratch):
    """Made-up shop files: two delimiters, no quantities, and a member log that is no sales file."""
    folder = os.path.join(scratch, "feed")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.csv"), "w") as f:
        f.write("InvoiceNo,CustomerID,Date,itemDescription,UnitPrice,Country\n")
        f.writelines(f"{i},{i % 5},1/{1 + i % 28}/2024 10:00,Milk,{i % 4 + 1}.5,VN\n" for i in range(30))
    with open(os.path.join(folder, "b.csv"), "w") as f:
        f.write("invoiceno;customerid;invoicedate;productname;unitprice;quantity\n100;7;1/5/2024 9:00;Jam;2.0;1\n")
    with open(os.path.join(folder, "c.csv"), "w") as f:
        f.write("Member_number,itemDescription\n1,Milk\n")
    run = retail_run.retail_run_from_files(spark, folder, os.path.join(scratch, "out"))
    assert run.rows.columns == ["InvoiceNo", "CustomerID", "InvoiceDate", "ProductName", "Quantity", "UnitPrice", "country", "store", "TotalAmount"]
    rows = {r.InvoiceNo: r for r in run.rows.collect()}
    assert len(rows) == 31 and run.skipped == []
    assert (rows[0].TotalAmount, rows[0].Quantity, rows[0].InvoiceDate, rows[0].country) == (1.5, 1.0, "2024/01/01", "VN")
    assert [(r.file_name, r.reason) for r in read_report(spark, "retail_files_run", "left_out").collect()] == [("c.csv", "no sales columns")]
    assert any(name.endswith(".csv") for name in os.listdir(os.path.join(scratch, "out", "export_csv")))


def test_segments_of_one_year_place_the_next(spark, scratch):
    rows = []
    for customer, (lines_before, lines_after) in {1: (1, 30), 2: (1, 0), 3: (30, 30), 4: (30, 1), 5: (0, 30), 6: (12, 12), 7: (12, 0)}.items():
        rows += [(customer, f"6/{1 + i % 28}/2023 9:00", 10.0) for i in range(lines_before)]
        rows += [(customer, f"6/{1 + i % 28}/2024 9:00", 10.0) for i in range(lines_after)]
    lines = spark.createDataFrame(rows, "CustomerID long, InvoiceDate string, TotalAmount double")
    got = {r.CustomerID: r for r in yearly_segments(lines, 2023, "moves_test").collect()}
    assert sorted(got) == [1, 2, 3, 4, 5, 6, 7]
    assert got[1].segment_2024 == got[3].segment_2024 == got[5].segment_2024 == got[3].segment_2023
    assert got[5].segment_2023 is None and got[2].segment_2024 is None and got[2].Monetary is None
    assert got[4].segment_2024 == got[1].segment_2023 == got[2].segment_2023 and got[4].Frequency == 1
    assert sum(r.customers for r in read_report(spark, "moves_test", "moves").collect()) == 7


def test_price_only_lines_forecast_their_prices(spark):
    df = spark.createDataFrame(lines(), LINES).drop("Quantity")
    got = retail_run.price_only_forecast(df).orderBy("Date").collect()
    assert [r.part for r in got] == ["train"] * 32 + ["test"] * 8 + ["forecast"] * 30
    assert {r.Sales for r in got[:40]} == {3.0} and abs(got[-1].Sales - 3.0) < 1e-6
    assert read_report(spark, "price_only_forecast_run", "customer_segments").count() == 7


def test_segment_moves_read_each_invoice_time_once(spark, monkeypatch):
    seen, rfm = [], segment_moves.S.rfm

    def watched(lines):
        seen.append(lines.schema["InvoiceDate"].dataType.simpleString())
        return rfm(lines)

    monkeypatch.setattr(segment_moves.S, "rfm", watched)
    rows = [(c, f"6/{c}/{year} 9:00", 10.0 * c) for c in range(1, 7) for year in (2023, 2024)]
    lines = spark.createDataFrame(rows, "CustomerID long, InvoiceDate string, TotalAmount double")
    assert yearly_segments(lines, 2023, "times_test").count() == 6
    assert seen == ["timestamp_ntz", "timestamp_ntz"]


def test_price_only_forecast_reads_each_invoice_time_once(spark, monkeypatch):
    seen, rfm, daily = [], retail_run.S.rfm, retail_run.FC.daily_sales
    monkeypatch.setattr(retail_run.S, "rfm", lambda t: seen.append(t.schema["InvoiceDate"].dataType.simpleString()) or rfm(t))
    monkeypatch.setattr(retail_run.FC, "daily_sales", lambda t: seen.append(t.schema["InvoiceDate"].dataType.simpleString()) or daily(t))
    assert retail_run.price_only_forecast(spark.createDataFrame(lines(), LINES).drop("Quantity")).count() == 70
    assert seen == ["timestamp_ntz", "timestamp_ntz"]


def test_revenue_forecast_gets_times_and_only_columns_it_needs(spark, scratch, monkeypatch):
    spark.createDataFrame(lines(), LINES).write.parquet(f"{scratch}/invoice_lines.parquet")
    seen, daily = [], retail_run.FC.daily_sales
    monkeypatch.setattr(retail_run.FC, "daily_sales", lambda t: seen.append(dict(t.dtypes)) or daily(t))
    got = retail_run.revenue_forecast_job(spark, scratch).orderBy("Date").collect()
    assert len(got) == 30 and got[0].Date == dt.date(2024, 2, 10)
    assert seen == [{"InvoiceDate": "timestamp_ntz", "TotalAmount": "double"}]


def test_audit_counts_without_keeping_columns_that_cleaning_leaves(spark, scratch, monkeypatch):
    table = spark.createDataFrame(lines(), LINES)
    table.write.parquet(f"{scratch}/invoice_lines.parquet")
    clean, kept = invoice_jobs.clean_invoice_lines, []

    def watched(df, **options):
        result = clean(df, **options)
        kept.extend(result.rows.columns)
        return result

    monkeypatch.setattr(invoice_jobs, "clean_invoice_lines", watched)
    assert invoice_jobs.cleaning_audit(spark, scratch).first().asDict() == clean(table).audit
    assert kept == ["ProductName", "Quantity", "UnitPrice", "shipping", "store", "note", "TotalAmount"]


def test_segments_are_added_to_customers_without_a_shuffle(spark):
    rows = [(i, 1 + i % 3 * 200, 1 + i % 5, float(i % 3 * 1000 + i)) for i in range(60)]
    features = spark.createDataFrame(rows, "CustomerID long, Recency long, Frequency long, Monetary double").repartition(40)
    got = retail_run.segment_features(features, ks=[2]).rows
    assert "Exchange" not in got._jdf.queryExecution().executedPlan().toString()
    scaled = S.standardize_features(features)
    expected = {r.CustomerID: r.Cluster for r in S.kmeans(scaled).labels.collect()}
    assert {r.CustomerID: r.Cluster for r in got.collect()} == expected
