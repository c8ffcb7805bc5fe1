"""A per-customer table of last purchase, line count and spend, kept up to
date by merging batches of invoice lines.

Layout below the table folder:

* ``customers/version=N/attempt=A`` — the whole table as of version N;
* ``applied/version=N/attempt=A`` — the batch ids first merged by version
  N (the commit marker, written after the customers).

The current version is the largest N present in ``applied``. A merge reads
the current version, anti-joins the incoming lines against the batch ids
already applied (so replaying a batch after a failed run changes nothing),
summarises the pending lines per customer map-side, full-outer-joins the
summary into the table and writes version N + 1. A run that dies before
writing its marker leaves version N current; the next run writes N + 1
again under a new attempt id. Older versions stay readable until an
operator removes them.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillfold.functions.dates import as_invoice_time
from tillfold.operators.columns import with_total_amount
from tillfold.plans.invoice_jobs import AMOUNT_SQL, INVOICE_TIME_SQL

# DuckDB SQL stating the table after every batch is merged once, over a
# view of the invoice lines.
CUSTOMER_TABLE_SQL = f"""
SELECT CustomerID, max(t) AS last_purchase, count(*) AS Frequency, coalesce(sum(amount), 0.0) AS Monetary
FROM (SELECT CustomerID, {INVOICE_TIME_SQL} AS t, {AMOUNT_SQL} AS amount FROM invoice_lines)
WHERE CustomerID IS NOT NULL
GROUP BY CustomerID
"""

CUSTOMER_SCHEMA = "CustomerID bigint, last_purchase timestamp_ntz, Frequency bigint, Monetary double"


@dataclass
class CustomerTable:
    """The customer table at ``path``; ``batch_type`` is the type of batch ids."""

    spark: SparkSession
    path: str
    batch_type: str = "date"

    @property
    def _customers(self) -> str:
        return f"{self.path.rstrip('/')}/customers"

    @property
    def _applied(self) -> str:
        return f"{self.path.rstrip('/')}/applied"

    def _markers(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(self._applied)
        except AnalysisException:
            return None

    def current(self) -> tuple[int, str | None]:
        """The current version and the attempt that wrote it; (0, None) for a
        table never written."""
        markers = self._markers()
        if markers is None:
            return 0, None
        row = markers.select("version", "attempt").distinct().orderBy(F.desc("version"), "attempt").first()
        return (int(row["version"]), row["attempt"]) if row else (0, None)

    def applied(self) -> DataFrame:
        """Batch ids merged so far (one row per batch). Where two runs committed
        one version, only the batches of the attempt that is read count."""
        markers = self._markers()
        if markers is None:
            return self.spark.createDataFrame([], f"batch {self.batch_type}")
        markers = markers.join(self._committed(markers), ["version", "attempt"], "left_semi")
        return markers.select(F.col("batch").cast(self.batch_type).alias("batch"))

    @staticmethod
    def _committed(markers: DataFrame) -> DataFrame:
        """The attempt that is read of each version."""
        return markers.groupBy("version").agg(F.min("attempt").alias("attempt"))

    def read(self) -> DataFrame:
        """The current customer rows."""
        v, attempt = self.current()
        if v == 0:
            return self.spark.createDataFrame([], CUSTOMER_SCHEMA)
        rows = self.spark.read.parquet(self._customers)
        return rows.where((F.col("version") == v) & (F.col("attempt") == attempt)).drop("version", "attempt")

    def history(self) -> DataFrame:
        """The customer rows as of every committed version, with ``version``,
        to audit how each customer's totals grew merge by merge. Attempts
        that died before writing their marker are left out, as :meth:`read`
        leaves them out. The committed (version, attempt) pairs are one row
        per version; the customer rows are only filtered, never shuffled by
        customer."""
        markers = self._markers()
        if markers is None:
            return self.spark.createDataFrame([], f"version int, {CUSTOMER_SCHEMA}")
        rows = self.spark.read.parquet(self._customers)
        kept = rows.join(self._committed(markers), ["version", "attempt"], "left_semi")
        return kept.select(F.col("version").cast("int").alias("version"), *[c for c in rows.columns if c not in ("version", "attempt")])

    def merge(self, lines: DataFrame, batch: F.Column) -> int:
        """Merge every batch of ``lines`` not merged before; ``batch`` gives
        each line's batch id. Returns the new version (the old one when no
        batch was pending).

        Each attempt writes into its own ``version=N/attempt=<id>`` folders,
        customers first and the batch markers last, so nothing is ever
        overwritten and an attempt that dies half-way is never read.
        """
        v, _ = self.current()
        tagged = lines.withColumn("__batch", batch.cast(self.batch_type))
        applied = self.applied()
        pending = tagged.join(applied, tagged["__batch"] == applied["batch"], "left_anti")
        new_batches = pending.select(F.col("__batch").alias("batch")).distinct()
        if new_batches.isEmpty():
            return v
        merged = merge_summaries(self.read(), customer_summary(pending.drop("__batch")))
        nxt, attempt = v + 1, "a" + uuid.uuid4().hex
        merged.write.mode("errorifexists").parquet(f"{self._customers}/version={nxt}/attempt={attempt}")
        new_batches.write.mode("errorifexists").parquet(f"{self._applied}/version={nxt}/attempt={attempt}")
        return nxt


def customer_summary(lines: DataFrame, customer: str = "CustomerID", date: str = "InvoiceDate") -> DataFrame:
    """Per non-null customer: latest invoice time, line count and amount sum."""
    amounts = lines if "TotalAmount" in lines.columns else with_total_amount(lines)
    t = as_invoice_time(F.col(date), amounts.schema[date].dataType)
    return (
        amounts.where(F.col(customer).isNotNull())
        .groupBy(F.col(customer).cast("long").alias("CustomerID"))
        .agg(
            F.max(t).alias("last_purchase"),
            F.count(F.lit(1)).cast("long").alias("Frequency"),
            F.coalesce(F.sum(F.col("TotalAmount").cast("double")), F.lit(0.0)).alias("Monetary"),
        )
    )


def merge_summaries(table: DataFrame, update: DataFrame) -> DataFrame:
    """Insert new customers and fold the update into existing ones."""
    t, u = table.alias("t"), update.alias("u")
    joined = t.join(u, F.col("t.CustomerID") == F.col("u.CustomerID"), "full_outer")
    return joined.select(
        F.coalesce(F.col("t.CustomerID"), F.col("u.CustomerID")).alias("CustomerID"),
        F.greatest(F.col("t.last_purchase"), F.col("u.last_purchase")).alias("last_purchase"),
        (F.coalesce(F.col("t.Frequency"), F.lit(0)) + F.coalesce(F.col("u.Frequency"), F.lit(0)))
        .cast("long")
        .alias("Frequency"),
        (F.coalesce(F.col("t.Monetary"), F.lit(0.0)) + F.coalesce(F.col("u.Monetary"), F.lit(0.0))).alias(
            "Monetary"
        ),
    )
