"""Continuous ingestion of shop-dropped delimited files.

The watched folder is read as a whole-file text stream (one row per new
file), and each file goes through the same header sniffing, canonical
naming and line parsing as the batch reader. Every step is row-wise, so the
stream needs no state; the file source remembers which files it has
committed and the Parquet file sink writes each batch once, so restarts
neither lose nor repeat files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillfold.sources.delimited import feed_rows, whole_files


def feed_file_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """New files in ``folder`` as rows of ``file_name`` and whole ``text``."""
    reader = spark.readStream.format("text").option("wholetext", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    whole = reader.load(folder)
    return whole.select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("text"))


def start_feed_ingest(files: DataFrame, target: str, checkpoint: str) -> StreamingQuery:
    """Append the canonical rows of every new file to the Parquet table
    ``target``; runs until the files present now are processed."""
    return (
        feed_rows(whole_files(files))
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
