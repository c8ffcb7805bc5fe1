"""How customers move between segments from one year to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillfold.functions.dates import as_invoice_time
from tillfold.operators import segmentation as S
from tillfold.operators.columns import with_total_amount
from tillfold.operators.kmeans import assign
from tillfold.session import new_work_path, read_table, write_and_reload, write_report


def yearly_segments(lines: DataFrame, fit_year: int, job: str = "segment_moves") -> DataFrame:
    """Segments fitted on the purchases of ``fit_year`` and applied to the next year.

    One row per customer of either year with the features of the later one. The
    fitted means, deviations and centroids are saved as the report ``model``, and
    the customers per pair of old and new segment as ``moves``.
    """
    spark, later = lines.sparkSession, fit_year + 1
    time = as_invoice_time(F.col("InvoiceDate"), lines.schema["InvoiceDate"].dataType)
    # Written, so that each time is read from its text once, not for every filter and feature.
    bought = lines.select("CustomerID", time.alias("InvoiceDate"), "TotalAmount")
    bought = write_and_reload(bought, new_work_path(spark, "purchase-times"))
    before, after = (S.rfm(bought.where(F.year("InvoiceDate") == y)).persist() for y in (fit_year, later))
    stats = S.feature_stats(before)
    fit = S.kmeans(S.standardize_features(before, stats=stats))
    model = [(c, stats[c][0], stats[c][1], [centre[i] for centre in fit.centers]) for i, c in enumerate(S.FEATURES)]
    write_report(spark.createDataFrame(model, "feature string, mean double, deviation double, centroids array<double>"), job, "model")

    old, new = f"segment_{fit_year}", f"segment_{later}"
    first = fit.labels.select("CustomerID", F.col("Cluster").alias(old))
    if fit.centers:
        placed = assign(S.standardize_features(after, stats=stats), S.FEATURES, fit.centers, out=new)
    else:  # nobody bought anything in the year to fit
        placed = after.withColumn(new, F.lit(None))
    second = after.join(placed.select("CustomerID", F.col(new).cast("int").alias(new)), "CustomerID")
    moves = write_and_reload(
        first.join(second, "CustomerID", "full").select("CustomerID", *S.FEATURES, old, new), new_work_path(spark, job)
    )
    write_report(moves.groupBy(old, new).agg(F.count("*").alias("customers")), job, "moves")
    return moves


def segment_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers' segments of 2023 and where their purchases of 2024 place them."""
    return yearly_segments(with_total_amount(read_table(spark, tables_dir, "invoice_lines")), 2023)
