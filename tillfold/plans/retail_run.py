"""The end-to-end supermarket job and its three analysis branches.

``retail_batch_run`` loads invoice lines, reports missing values, cleans
the lines once (written to a table, so each branch starts from a short
lineage), then runs customer segmentation, basket rules and the revenue
forecast on the cleaned rows, grades the models and exports the cleaned
rows as CSV. A branch whose input columns are absent is skipped and named in
the result instead of failing the run.

Every branch returns a :class:`RunResult`: its main table plus the named
side tables it reports. With an output folder the side tables are written
below it, one Parquet table per step.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillfold.functions.dates import as_invoice_time
from tillfold.operators import baskets as B
from tillfold.operators import forecast as FC
from tillfold.operators import segmentation as S
from tillfold.operators.columns import drop_columns
from tillfold.operators.profiling import missing_report
from tillfold.plans.ingest_jobs import files_left_out, shop_transactions
from tillfold.plans.cleaning import DATE_COLUMNS, IGNORE, clean_invoice_lines
from tillfold.session import new_work_path, read_table, write_and_reload, write_report
from tillfold.sources.csv_export import read_csv_text, write_csv

MIN_SUPPORT = 0.05
MIN_CONFIDENCE = 0.2
K = 3
PERIODS = 30
K_SWEEP = (2, 3, 4, 5)

SEGMENT_COLUMNS = ("CustomerID", "InvoiceDate", "TotalAmount")
BASKET_COLUMNS = ("InvoiceNo", "ProductName")
FORECAST_COLUMNS = ("InvoiceDate", "TotalAmount")


@dataclass
class RunResult:
    """A branch's main table, the side tables it reports and what it skipped."""

    rows: DataFrame
    steps: dict[str, DataFrame] = field(default_factory=dict)
    skipped: list[str] = field(default_factory=list)

    def write_steps(self, folder: str) -> None:
        for name, df in self.steps.items():
            df.write.mode("overwrite").parquet(f"{folder.rstrip('/')}/{name}")

    def reported(self, job: str) -> DataFrame:
        """The main table, after writing the side tables as reports of ``job``."""
        for name, df in self.steps.items():
            write_report(df, job, name)
        return self.rows


# ---------------------------------------------------------------- segmentation


def segment_customers(lines: DataFrame, k: int = K, ks: Sequence[int] = K_SWEEP) -> RunResult:
    """RFM per customer, z-scored, k-means into ``k`` segments numbered by
    ascending centroid spend, and a depth-3 Gini tree on the unscaled
    features that explains the segments.

    Side tables: the k sweep on unscaled features, the profile of each
    segment and the tree as if-then rules.
    """
    return segment_features(S.rfm(lines), k, ks)


def segment_features(features: DataFrame, k: int = K, ks: Sequence[int] = K_SWEEP) -> RunResult:
    """:func:`segment_customers` from recency, frequency and spend already known."""
    # Fitting passes over the customers many times, and every task of a pass reports to the
    # driver. The written table is read in few tasks, and labels are added without a shuffle.
    features = features.where(F.col("Recency").isNotNull())
    features = write_and_reload(features, new_work_path(features.sparkSession, "features"))
    features = features.persist(StorageLevel.MEMORY_AND_DISK)
    stats = S.feature_stats(features)
    fit = S.kmeans(S.standardize_features(features, stats=stats), k=k)
    labelled = S.label_unscaled(features, fit, stats).persist(StorageLevel.MEMORY_AND_DISK)
    tree = S.fit_tree(labelled)
    rows = S.predict_tree(tree, labelled).select(
        "CustomerID", "Recency", "Frequency", "Monetary", "Cluster", "Predicted"
    )
    steps = {
        "k_sweep": S.k_sweep(features, ks),
        "kmeans_segment_profile": S.segment_profile(labelled),
        "kmeans_tree_rules": S.tree_rules(tree, labelled),
    }
    return RunResult(rows=rows, steps=steps)


# ---------------------------------------------------------------- baskets


def basket_rules(
    lines: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE
) -> RunResult:
    """Baskets per invoice, frequent itemsets and every association rule;
    side tables: basket counts and the five strongest rules by lift."""
    baskets = B.invoice_baskets(lines).persist(StorageLevel.MEMORY_AND_DISK)
    itemsets = B.frequent_itemsets(baskets, min_support)
    rules = B.association_rules(itemsets, min_confidence).persist(StorageLevel.MEMORY_AND_DISK)
    steps = {"basket_stats": B.basket_stats(baskets), "top_rules": B.top_rules(rules)}
    return RunResult(rows=B.public_rules(rules), steps=steps)


# ---------------------------------------------------------------- revenue


def revenue_forecast(lines: DataFrame, periods: int = PERIODS) -> RunResult:
    """Gap-filled daily revenue, a chronological hold-out check of the
    straight-line trend, and the trend refit on all days projected
    ``periods`` days ahead; side tables: hold-out errors, in-sample quality
    and the charting timeline."""
    series = FC.fill_calendar(FC.daily_sales(lines)).persist(StorageLevel.MEMORY_AND_DISK)
    split = FC.time_split(series)
    forecast = FC.sales_forecast(series, periods)
    steps = {
        "trend_holdout": FC.trend_holdout(split),
        "trend_metrics": FC.trend_metrics(series),
        "forecast_timeline": FC.forecast_timeline(split, forecast),
    }
    return RunResult(rows=forecast, steps=steps)


# ---------------------------------------------------------------- scorecard

SCORECARD_SCHEMA = "model string, metric string, value double, verdict string"


def _graded(df: DataFrame, model: str, metric: str, value: str, verdict) -> DataFrame:
    v = F.col(value).cast("double")
    return df.where(v.isNotNull()).select(
        F.lit(model).alias("model"), F.lit(metric).alias("metric"), v.alias("value"), verdict(v).alias("verdict")
    )


def segment_grade(silhouette: Column) -> Column:
    return F.when(silhouette > 0.5, "good").when(silhouette >= 0.25, "fair").otherwise("weak")


def tree_grade(accuracy: Column) -> Column:
    return F.when(accuracy >= 0.90, "excellent").when(accuracy >= 0.75, "good").otherwise("review")


def trend_grade(r2: Column) -> Column:
    return F.when(r2 > 0.8, "good").when(r2 >= 0.5, "acceptable").otherwise("weak")


def model_scorecard(lines: DataFrame, features: DataFrame | None = None) -> DataFrame:
    """One graded row per model that could be fitted on ``lines``; their
    recency, frequency and spend are computed unless given as ``features``.

    The segment silhouette and tree hold-out use the threshold segments, so
    their grades are reproducible; the trend grade uses the in-sample R².
    A model whose input columns are missing, or whose metric is null, has
    no row.
    """
    parts = []
    if set(SEGMENT_COLUMNS) <= set(lines.columns):
        features = S.rfm(lines) if features is None else features
        labelled = S.standin_segments(features).persist(StorageLevel.MEMORY_AND_DISK)
        parts.append(
            _graded(
                S.silhouette(labelled),
                "segments",
                "silhouette",
                "silhouette",
                segment_grade,
            )
        )
        holdout = S.tree_holdout(S.stratified_split(labelled).persist(StorageLevel.MEMORY_AND_DISK))
        parts.append(
            _graded(
                holdout,
                "segment_tree",
                "holdout_accuracy",
                "accuracy",
                tree_grade,
            )
        )
    if set(FORECAST_COLUMNS) <= set(lines.columns):
        metrics = FC.trend_metrics(FC.fill_calendar(FC.daily_sales(lines)))
        parts.append(
            _graded(
                metrics,
                "sales_trend",
                "r2",
                "r2",
                trend_grade,
            )
        )
    if not parts:
        return lines.sparkSession.createDataFrame([], SCORECARD_SCHEMA)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- export


def export_rows(cleaned: DataFrame, date: str = "InvoiceDate") -> DataFrame:
    """Cleaned rows with the date column written as yyyy/MM/dd text of its
    invoice time, null when it has none.

    Cleaning leaves date columns untrimmed and unfilled and only changes
    letter case, so the time read here equals the time of the raw value.
    """
    if date not in cleaned.columns:
        return cleaned
    return cleaned.withColumn(date, F.date_format(as_invoice_time(F.col(date), cleaned.schema[date].dataType), "yyyy/MM/dd"))


def export_csv(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as CSV with header and byte-order mark, replacing
    ``folder``, and read it back as text."""
    write_csv(df, folder)
    return read_csv_text(df.sparkSession, folder)


# ---------------------------------------------------------------- the whole job


def retail_batch_run(
    spark: SparkSession,
    lines: DataFrame,
    out_dir: str,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
    k: int = K,
    periods: int = PERIODS,
    ignore: Sequence[str] = IGNORE,
    date_columns: Sequence[str] = DATE_COLUMNS,
    drop: Sequence[str] = (),
) -> RunResult:
    """Run the whole job on raw invoice ``lines``, writing into ``out_dir``.

    ``out_dir`` receives the cleaned rows (``cleaned``), every side table
    (``steps/<name>``) and the CSV export (``export_csv``). The returned rows
    are the exported table, typed.
    """
    out_dir = out_dir.rstrip("/")
    steps_dir = f"{out_dir}/steps"
    steps: dict[str, DataFrame] = {}
    skipped: list[str] = []

    steps["missing_report"] = missing_report(lines)
    # Columns are dropped after cleaning: lines that differ only in them are
    # different lines and must not be deduplicated.
    result = clean_invoice_lines(lines, ignore=ignore, date_columns=date_columns)
    cleaned = write_and_reload(drop_columns(result.rows, drop), f"{out_dir}/cleaned")
    steps["cleaning_audit"] = result.audit_frame()
    result.release()
    RunResult(rows=cleaned, steps=dict(steps)).write_steps(steps_dir)
    present = set(cleaned.columns)
    features = None
    if set(SEGMENT_COLUMNS) <= present:  # one row per customer, for three branches
        features = write_and_reload(S.rfm(cleaned), new_work_path(spark, "rfm"))

    def segmentation() -> dict[str, DataFrame]:
        """k-means segments with their tree, and the same for the threshold segments."""
        seg = segment_features(features, k=k)
        known = S.standin_segments(features).persist(StorageLevel.MEMORY_AND_DISK)
        tree = S.fit_tree(known)
        return {
            "customer_segmentation_run": seg.rows,
            **seg.steps,
            "segment_profile": S.segment_profile(known),
            "segment_tree": S.predict_tree(tree, known).select("CustomerID", "Cluster", "Predicted"),
            "tree_rules": S.tree_rules(tree, known),
        }

    def rules() -> dict[str, DataFrame]:
        br = basket_rules(cleaned, min_support, min_confidence)
        return {"association_rules": br.rows, **br.steps}

    def forecast() -> dict[str, DataFrame]:
        fc = revenue_forecast(cleaned, periods)
        return {"sales_forecast": fc.rows, **fc.steps}

    def scorecard() -> dict[str, DataFrame]:
        return {"model_scorecard": model_scorecard(cleaned, features)}

    branches = []
    for name, needed, fn in (
        ("segmentation", SEGMENT_COLUMNS, segmentation),
        ("basket_rules", BASKET_COLUMNS, rules),
        ("forecast", FORECAST_COLUMNS, forecast),
        ("model_scorecard", (), scorecard),
    ):
        if set(needed) <= present:
            branches.append(fn)
        else:
            skipped.append(name)

    def run_branch(fn) -> dict[str, DataFrame]:
        made = fn()
        RunResult(rows=cleaned, steps=made).write_steps(steps_dir)
        return made

    # The branches only read the cleaned table, so they run as concurrent
    # Spark jobs; each writes its own side tables when it finishes.
    with ThreadPoolExecutor(max_workers=max(1, len(branches))) as pool:
        for made in pool.map(run_branch, branches):
            steps.update(made)

    exported = export_rows(cleaned)
    write_csv(exported, f"{out_dir}/export_csv")
    if skipped:
        spark.createDataFrame([(s,) for s in skipped], "branch string").write.mode("overwrite").parquet(
            f"{out_dir}/skipped"
        )
    return RunResult(rows=exported, steps=steps, skipped=skipped)


def retail_run_from_files(spark: SparkSession, folder: str, out_dir: str, **options) -> RunResult:
    """The whole job on the delimited files and workbooks that shops dropped in
    ``folder``; reports the lines and files left out. ``options`` are those of
    :func:`retail_batch_run`."""
    write_report(files_left_out(spark, folder), "retail_files_run", "left_out")
    lines = write_and_reload(shop_transactions(spark, folder), f"{out_dir.rstrip('/')}/loaded")
    return retail_batch_run(spark, lines, out_dir, **{"ignore": (*IGNORE, "country", "store")} | options)


def price_only_forecast(lines: DataFrame, periods: int = PERIODS) -> DataFrame:
    """Daily revenue and its forecast from lines without quantities, each one unit.

    Customer segments by the same revenue and the hold-out errors are reported.
    """
    columns = sorted({*SEGMENT_COLUMNS, *FORECAST_COLUMNS})
    result = clean_invoice_lines(lines, columns=columns, read_times=True)
    result.release()
    cleaned = result.rows  # numbers and times only, cheap to clean again
    customers = segment_customers(cleaned)
    write_report(customers.reported("price_only_forecast_run"), "price_only_forecast_run", "customer_segments")
    forecast = revenue_forecast(cleaned, periods)
    forecast.reported("price_only_forecast_run")
    return forecast.steps["forecast_timeline"]


# ---------------------------------------------------------------- table entry points


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "invoice_lines")


def _cleaned(spark: SparkSession, tables_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    result = clean_invoice_lines(_lines(spark, tables_dir), columns=columns)
    cleaned = write_and_reload(result.rows, new_work_path(spark, "clean-invoice-lines"))
    result.release()
    return cleaned


def customer_segmentation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segments and tree predictions for every customer of the raw lines."""
    from tillfold.operators.columns import with_total_amount

    return segment_customers(with_total_amount(_lines(spark, tables_dir))).reported("customer_segmentation_run")


def basket_rules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Association rules mined from the cleaned invoice lines."""
    return basket_rules(_cleaned(spark, tables_dir, BASKET_COLUMNS)).reported("basket_rules_run")


def revenue_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 30-day revenue forecast from the cleaned invoice lines."""
    result = clean_invoice_lines(_lines(spark, tables_dir), columns=FORECAST_COLUMNS, read_times=True)
    result.release()
    return revenue_forecast(result.rows).reported("revenue_forecast_run")


def model_scorecard_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grades of the segment, tree and trend models on the raw lines."""
    from tillfold.operators.columns import with_total_amount

    return model_scorecard(with_total_amount(_lines(spark, tables_dir)))


def write_csv_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned invoice lines exported as CSV and read back as text."""
    return export_csv(_cleaned(spark, tables_dir), new_work_path(spark, "invoice-csv"))


def retail_batch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole job on the invoice lines table, into a fresh output folder."""
    return retail_batch_run(spark, _lines(spark, tables_dir), new_work_path(spark, "retail-run")).rows
