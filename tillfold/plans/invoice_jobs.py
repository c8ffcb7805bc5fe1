"""Jobs over the point-of-sale invoice lines.

Each job takes a Spark session and the folder holding the tables, reads
``invoice_lines.parquet`` from it and returns a DataFrame. Jobs that build
on the cleaned lines clean once and write the result below the shared
folder, so later branches read a written table instead of a long lineage.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillfold.operators import baskets as B
from tillfold.operators import cleaning as C
from tillfold.operators import forecast as FC
from tillfold.operators import segmentation as S
from tillfold.operators.columns import drop_columns, with_total_amount
from tillfold.operators.profiling import missing_report
from tillfold.plans.cleaning import IGNORE, clean_invoice_lines
from tillfold.session import new_work_path, read_table, write_and_reload, write_counts, write_report

MIN_SUPPORT = 0.05

# DuckDB SQL stating what several jobs return, over a view per table. The
# invoice time: trimmed text read as yyyy-MM-dd HH:mm:ss or M/d/yyyy H:mm.
INVOICE_TIME_SQL = """CASE
  WHEN regexp_matches(regexp_replace(InvoiceDate, '^\\s+|\\s+$', '', 'g'),
                      '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
    THEN try_strptime(regexp_replace(InvoiceDate, '^\\s+|\\s+$', '', 'g'), '%Y-%m-%d %H:%M:%S')
  WHEN regexp_matches(regexp_replace(InvoiceDate, '^\\s+|\\s+$', '', 'g'),
                      '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}$')
    THEN try_strptime(regexp_replace(InvoiceDate, '^\\s+|\\s+$', '', 'g'), '%m/%d/%Y %H:%M')
END"""
# Line amount: quantity times price, null when either is null or NaN.
AMOUNT_SQL = "CASE WHEN isnan(UnitPrice) THEN NULL ELSE Quantity * UnitPrice END"

TOTAL_AMOUNT_SQL = f"SELECT *, {AMOUNT_SQL} AS TotalAmount FROM invoice_lines"

DROP_DUPLICATES_SQL = "SELECT DISTINCT * FROM invoice_lines"

DAILY_SALES_SQL = f"""
SELECT CAST(t AS DATE) AS Date, coalesce(sum(amount), 0.0) AS Sales
FROM (SELECT {INVOICE_TIME_SQL} AS t, {AMOUNT_SQL} AS amount FROM invoice_lines)
WHERE t IS NOT NULL
GROUP BY 1
"""

RFM_SQL = f"""
WITH lines AS (SELECT CustomerID, {INVOICE_TIME_SQL} AS t, {AMOUNT_SQL} AS amount FROM invoice_lines),
snap AS (SELECT max(t) + INTERVAL 1 DAY AS snapshot FROM lines)
SELECT CustomerID,
       CAST(CASE WHEN max(t) IS NOT NULL
                 THEN greatest(floor((epoch_us(snapshot) - epoch_us(max(t))) / 86400000000.0), 1) END AS BIGINT)
         AS Recency,
       count(*) AS Frequency,
       coalesce(sum(amount), 0.0) AS Monetary
FROM lines, snap
WHERE CustomerID IS NOT NULL
GROUP BY CustomerID, snapshot
"""

BASKETS_SQL = """
SELECT InvoiceNo, list_sort(list(ProductName) FILTER (WHERE qty >= 1)) AS items
FROM (SELECT InvoiceNo, ProductName, coalesce(sum(Quantity), 0) AS qty
      FROM invoice_lines WHERE InvoiceNo IS NOT NULL AND ProductName IS NOT NULL
      GROUP BY 1, 2)
GROUP BY InvoiceNo
"""

FILL_CALENDAR_SQL = f"""
WITH daily AS ({DAILY_SALES_SQL}),
bounds AS (SELECT min(Date) AS lo, max(Date) AS hi FROM daily),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS Date, lo
         FROM bounds WHERE lo IS NOT NULL)
SELECT days.Date, coalesce(daily.Sales, 0.0) AS Sales, CAST(days.Date - days.lo AS BIGINT) AS DayIndex
FROM days LEFT JOIN daily ON days.Date = daily.Date
"""

SEGMENT_PROFILE_SQL = f"""
WITH rfm AS ({RFM_SQL}),
labelled AS (
  SELECT *, CAST(CASE WHEN Recency > 365 THEN 0 WHEN Frequency < 40 THEN 1 ELSE 2 END AS INTEGER) AS Cluster
  FROM rfm WHERE Recency IS NOT NULL)
SELECT Cluster, count(*) AS customers,
       round_even(avg(Recency), 1) AS Recency,
       round_even(avg(Frequency), 1) AS Frequency,
       round_even(avg(Monetary), 1) AS Monetary
FROM labelled GROUP BY Cluster
"""
MIN_CONFIDENCE = 0.2
PERIODS = 30


def invoice_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "invoice_lines")


def lines_with_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice lines plus ``TotalAmount = Quantity × UnitPrice``."""
    return with_total_amount(invoice_lines(spark, tables_dir))


# ---------------------------------------------------------------- cleaning steps


# Columns that cleaning leaves as typed: ids and dates.
AS_TYPED = ("InvoiceNo", "CustomerID", "InvoiceDate")


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct lines; reports how many copies went."""
    lines = invoice_lines(spark, tables_dir)
    distinct = write_and_reload(C.drop_duplicates(lines), new_work_path(spark, "distinct-lines"))
    write_counts(spark, "drop_duplicates", rows_removed=lines.count() - distinct.count())
    return distinct


def trimmed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines with trimmed text; reports how many cells changed."""
    lines = invoice_lines(spark, tables_dir)
    write_counts(spark, "trim_strings", cells_changed=lines.agg(C.trimmed_cells(lines, AS_TYPED)).first()[0])
    return C.trim_strings(lines, AS_TYPED)


def coerced_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.coerce_numeric(invoice_lines(spark, tables_dir), AS_TYPED)


def title_cased_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.title_case_strings(invoice_lines(spark, tables_dir), IGNORE)


def blank_nulled_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.blank_to_null(invoice_lines(spark, tables_dir))


def median_filled_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines with missing numbers filled by medians; reports how many cells."""
    lines = invoice_lines(spark, tables_dir)
    medians = C.column_medians(lines, C.numeric_columns(lines, IGNORE))
    filled = [c for c, median in medians.items() if median is not None]
    write_counts(spark, "impute_median", cells_filled=lines.agg(C.missing_cells(lines, filled)).first()[0])
    return C.impute_median(lines, IGNORE, medians=medians)


def approx_median_filled_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.impute_median(invoice_lines(spark, tables_dir), IGNORE, approx=True)


def mode_filled_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines with missing text filled by modes; reports how many cells."""
    lines = invoice_lines(spark, tables_dir)
    missing = C.missing_cells(lines, C.string_columns(lines, AS_TYPED))
    write_counts(spark, "impute_mode", cells_filled=lines.agg(missing).first()[0])
    return C.impute_mode(lines, AS_TYPED)


def capped_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines with outliers capped at the quartile fences; reports how many cells."""
    lines = invoice_lines(spark, tables_dir)
    fences = C.iqr_fences(lines, C.numeric_columns(lines, IGNORE))
    write_counts(spark, "cap_outliers", cells_capped=lines.agg(C.capped_cells(lines, fences)).first()[0])
    return C.cap_outliers(lines, IGNORE, fences=fences)


def approx_capped_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.cap_outliers(invoice_lines(spark, tables_dir), IGNORE, approx=True)


def lines_without_extras(spark: SparkSession, tables_dir: str) -> DataFrame:
    return drop_columns(invoice_lines(spark, tables_dir), ["note", "received_at", "no_such_column"])


def invoice_missing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return missing_report(invoice_lines(spark, tables_dir))


def cleaned_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned invoice lines, written below the shared folder and read back;
    reports the counters of the cleaning audit."""
    result = clean_invoice_lines(invoice_lines(spark, tables_dir))
    write_report(result.audit_frame(), "clean_invoice_lines", "audit")
    out = write_and_reload(result.rows, new_work_path(spark, "clean-invoice-lines"))
    result.release()
    return out


def cleaning_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row of counters describing what cleaning did."""
    lines = invoice_lines(spark, tables_dir)
    # Only text and numbers are counted, so the other columns of the distinct lines are not kept.
    whole = with_total_amount(lines)
    counted = {*C.string_columns(whole, AS_TYPED), *C.numeric_columns(whole, AS_TYPED)}
    result = clean_invoice_lines(lines, columns=[c for c in whole.columns if c in counted])
    result.audit["cols_after"] = len(whole.columns)
    audit = result.audit_frame()
    result.release()
    return audit


# ---------------------------------------------------------------- customers


def customer_rfm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recency, frequency and spend per customer from raw lines."""
    return S.rfm(lines_with_amount(spark, tables_dir))


def customer_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RFM rows kept in memory (spilling to disk) for the jobs that pass over
    them several times: scaling, k-means starts, tree levels, splits. One row
    per customer, so the cache grows with customers, not with lines."""
    return customer_rfm(spark, tables_dir).persist(StorageLevel.MEMORY_AND_DISK)


def _clusterable(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_features(spark, tables_dir).where(F.col("Recency").isNotNull())


def standardized_rfm(spark: SparkSession, tables_dir: str) -> DataFrame:
    features = customer_features(spark, tables_dir)
    return S.standardize_features(features)


def kmeans_customer_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    scaled = standardized_rfm(spark, tables_dir).where(F.col("Recency").isNotNull())
    fit = S.kmeans(scaled)
    return fit.labels.select("CustomerID", "Cluster")


def kmeans_convergence_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each start of the customer segmentation's k-means fit: seed, passes
    to converge, within-cluster sum of squares and which start was chosen,
    to show how much the segments depend on the start."""
    scaled = standardized_rfm(spark, tables_dir).where(F.col("Recency").isNotNull())
    return S.kmeans_start_report(S.kmeans(scaled))


def kmeans_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    features = _clusterable(spark, tables_dir)
    scaled = S.standardize_features(features)
    labels = S.kmeans(scaled).labels.select("CustomerID", "Cluster")
    return S.segment_profile(features.join(labels, "CustomerID"))


def labelled_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RFM rows with the threshold stand-in segments."""
    return S.standin_segments(customer_features(spark, tables_dir))


def standin_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.segment_profile(labelled_customers(spark, tables_dir))


def standin_silhouette(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.silhouette(labelled_customers(spark, tables_dir))


def kmeans_sweep(spark: SparkSession, tables_dir: str, ks=(2, 3, 4, 5)) -> DataFrame:
    """WCSS and silhouette of k-means on unscaled RFM for each k."""
    features = _clusterable(spark, tables_dir).persist()
    return S.k_sweep(features, ks)


def standin_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    labelled = labelled_customers(spark, tables_dir)
    predicted = S.predict_tree(S.fit_tree(labelled), labelled).select("CustomerID", "Cluster", "Predicted")
    write_report(predicted.agg(S.accuracy(predicted).alias("training_accuracy")), "segment_tree", "fit")
    return predicted


def standin_tree_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    labelled = labelled_customers(spark, tables_dir).persist()
    fit = S.fit_tree(labelled)
    return S.tree_rules(fit, labelled)


def standin_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.stratified_split(labelled_customers(spark, tables_dir)).select("CustomerID", "Cluster", "part")


def standin_tree_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    split = S.stratified_split(labelled_customers(spark, tables_dir)).persist()
    return S.tree_holdout(split)


# ---------------------------------------------------------------- baskets


def invoice_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.invoice_baskets(invoice_lines(spark, tables_dir))


def invoice_basket_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.basket_stats(invoice_baskets(spark, tables_dir))


def invoice_basket_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.basket_matrix(invoice_baskets(spark, tables_dir))


def _itemsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.frequent_itemsets(invoice_baskets(spark, tables_dir), MIN_SUPPORT)


def invoice_itemsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.public_itemsets(_itemsets(spark, tables_dir))


def invoice_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.public_rules(B.association_rules(_itemsets(spark, tables_dir), MIN_CONFIDENCE))


def invoice_top_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.top_rules(B.association_rules(_itemsets(spark, tables_dir), MIN_CONFIDENCE))


# ---------------------------------------------------------------- revenue


def revenue_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FC.daily_sales(lines_with_amount(spark, tables_dir))


def revenue_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FC.fill_calendar(revenue_by_day(spark, tables_dir))


def revenue_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FC.time_split(revenue_calendar(spark, tables_dir))


def revenue_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FC.trend_holdout(revenue_split(spark, tables_dir))


def revenue_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FC.sales_forecast(revenue_calendar(spark, tables_dir), PERIODS)


def revenue_trend_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FC.trend_metrics(revenue_calendar(spark, tables_dir))


def revenue_forecast_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FC.forecast_preview(revenue_forecast(spark, tables_dir))


def revenue_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    series = revenue_calendar(spark, tables_dir).persist()
    return FC.forecast_timeline(FC.time_split(series), FC.sales_forecast(series, PERIODS))

