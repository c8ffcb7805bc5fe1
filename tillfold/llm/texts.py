"""Row-wise text work in Arrow batches: the shared frame of the per-document operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


BATCH_BYTES = 4 << 20


def bound_batches(spark: SparkSession) -> None:
    """Send Python tasks of this session a few megabytes at a time.

    Batches are otherwise cut by rows only up to a much larger size, and with
    long texts the buffers on both sides then outgrow an executor.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def utf8_column(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text (or the bytes of each binary value); null is empty."""
    kind = pa.large_binary() if pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type) else pa.binary()
    return [text or b"" for text in column.cast(kind).to_pylist()]


def map_texts(
    docs: DataFrame,
    schema: str,
    start: Callable[[], Callable[[list[bytes]], dict[str, object]]],
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One output row per document: its id, then the columns that ``start()(texts)`` returns.

    ``start`` runs once per task, so it can build tables that all batches use.
    """
    bound_batches(docs.sparkSession)
    struct = StructType.fromDDL(f"{id_col} long, {schema}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns_of, arrow = start(), to_arrow_schema(struct)
        for batch in batches:
            found = columns_of(utf8_column(batch.column(1)))
            columns = [batch.column(0), *(found[name] for name in arrow.names[1:])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, type=f.type) if not isinstance(c, pa.Array) else c.cast(f.type)
                 for c, f in zip(columns, arrow)],
                schema=arrow,
            )

    return docs.select(docs[id_col].cast("long").alias(id_col), docs[text_col]).mapInArrow(run, struct)
