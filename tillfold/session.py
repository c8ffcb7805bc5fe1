"""Session-level helpers: table loading, the shared work folder and job reports."""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Written tables that cut lineage, staged files and streaming checkpoints
    all live below it, so every executor can reach them. The session must
    name one; a machine-local temporary folder would break on a cluster.
    """
    d = spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
        if d:
            spark.sparkContext.setCheckpointDir(d)
            d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
    return d.rstrip("/")


def new_work_path(spark: SparkSession, label: str) -> str:
    """A fresh, unused path below the shared folder for one run's output."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex}"


def write_and_reload(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and read it back, cutting lineage."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_report(table: DataFrame, job: str, name: str) -> None:
    """Append what a job reports beside its result to ``reports/<job>/<name>``
    below the shared folder, stamped with the time of the run."""
    stamped = table.withColumn("reported_at", F.lit(datetime.now()))
    stamped.write.mode("append").parquet(f"{shared_dir(table.sparkSession)}/reports/{job}/{name}")


def write_counts(spark: SparkSession, job: str, **counts: int) -> None:
    """Report one row of counters under the name ``counts``."""
    row = tuple(int(n or 0) for n in counts.values())
    write_report(spark.createDataFrame([row], ", ".join(f"{c} long" for c in counts)), job, "counts")


def read_report(spark: SparkSession, job: str, name: str) -> DataFrame:
    """The latest report of that name."""
    reports = spark.read.parquet(f"{shared_dir(spark)}/reports/{job}/{name}")
    latest = reports.agg(F.max("reported_at")).first()[0]
    return reports.where(F.col("reported_at") == F.lit(latest)).drop("reported_at")
