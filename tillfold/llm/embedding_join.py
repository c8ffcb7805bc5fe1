"""Exact range join of embedding vectors, cut into independent cells around pivots.

A vector's home cell is that of its nearest pivot. For two vectors within the radius, the
triangle inequality bounds how much farther than its own pivot one of them can be from the
other's pivot, and how far it can lie from the plane midway between the two pivots. So every
cell gets copies of just those outside vectors that may have a partner in it. Each cell then
compares its vectors on its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillfold.llm import groups
from tillfold.session import new_work_path, write_and_reload

CELL_VECTORS = 4096
MAX_PIVOTS = 4096
BLOCK = 1024


def unit_vectors(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)
    flat = flat / np.abs(flat).max(axis=1, keepdims=True)  # keeps squares in range
    return flat / np.linalg.norm(flat, axis=1, keepdims=True)


def similar_vectors(
    vectors: DataFrame, cosine: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
) -> DataFrame:
    """Link vectors of one label whose cosine similarity is at least ``cosine``.

    One row per vector: its id, ``n_links`` (vectors linked to it), ``component_id`` (smallest
    id that links lead to, its own included) and ``kept`` (whether it is that vector).
    Vectors that are null, empty, all zero or hold null or non-finite values, and those without a
    label, link with nothing; vectors of different lengths do not link. Equal vectors are joined
    as one. Rows that repeat an id are vectors of their own. Other columns are ignored.

    The pivots are a sample of at most ``MAX_PIVOTS`` vectors and serve only to cut the work:
    any sample gives the same links. Cells of any size are cut into blocks for tasks of bounded
    memory.
    """
    spark = vectors.sparkSession
    value = F.col("vector")
    usable = F.col("label").isNotNull() & (F.size(value) > 0) & F.forall(
        value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    ) & F.exists(value, lambda x: x != 0)
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).cast("array<double>").alias("vector"))
    rows = rows.withColumn("node", F.when(F.coalesce(usable, F.lit(False)), F.xxhash64("label", "vector")))
    classes = write_and_reload(
        rows.where("node is not null").groupBy("node", "label", "vector").agg(F.min("id").alias("first_id"), F.count("*").alias("copies")),
        new_work_path(spark, "vectors"),
    )
    # Labels and lengths that never meet are told apart by one key.
    keyed = classes.withColumn("space", F.xxhash64("label", F.size("vector")))
    share = max(CELL_VECTORS, math.ceil(classes.count() / (MAX_PIVOTS // 2)))
    sample = keyed.where(F.pmod(F.xxhash64("node"), F.lit(share)) == 0).select("space", "vector").limit(MAX_PIVOTS).collect()
    pivots: dict[int, np.ndarray] = {}
    for space in {r.space for r in sample}:
        found = np.array([r.vector for r in sample if r.space == space])
        found = found / np.abs(found).max(axis=1, keepdims=True)
        pivots[space] = found / np.linalg.norm(found, axis=1, keepdims=True)
    known = spark.sparkContext.broadcast(pivots)
    radius = math.sqrt(max(0.0, 2 - 2 * cosine)) + 1e-9

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Cells of each vector: its home, and cells of lower number that may hold a partner."""
        for batch in batches:
            spaces, column = batch.column(1).to_numpy(), batch.column(3)
            for space in np.unique(spaces):
                at = np.flatnonzero(spaces == space)
                near = known.value.get(int(space))
                if near is None:  # no pivot was drawn: all in one cell
                    row, cell, home = at, np.zeros(len(at), np.int64), np.zeros(len(at), np.int64)
                else:
                    units = unit_vectors(column.take(pa.array(at)))
                    away = np.sqrt(np.maximum(0, 2 - 2 * units @ near.T))
                    homes = away.argmin(axis=1)
                    reach = away <= away.min(axis=1, keepdims=True) + 2 * radius
                    reach &= np.arange(len(near)) <= homes[:, None]
                    # A partner lies beyond the plane midway between the pivots; that is at most the radius away.
                    between = np.sqrt(np.maximum(0, 2 - 2 * near[homes] @ near.T))
                    reach &= away**2 - away.min(axis=1, keepdims=True) ** 2 <= 2 * radius * between + 1e-9
                    pick, cell = np.nonzero(reach)
                    row, home = at[pick], homes[pick]
                taken = batch.take(pa.array(row))
                yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(cell), pa.array(home)], names=[*batch.schema.names, "cell", "home"])

    placed = keyed.select("node", "space", "copies", "vector").mapInArrow(
        place, "node long, space long, copies long, vector array<double>, cell long, home long"
    ).withColumn("group", F.struct("space", "cell"))
    cells = placed.groupBy("group").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    dealt = groups.block_pairs(placed.join(cells, "group"), "node")

    def compare(table: pa.Table) -> pa.Table:
        """Links in a cell. Pairs that both live elsewhere are left to their own cells."""
        column = {c: table.column(c).to_numpy() for c in ("node", "copies", "own_block", "block_a", "block_b", "cell", "home")}
        units = unit_vectors(table.column("vector").combine_chunks())
        linked = units @ units.T >= cosine
        here = column["home"] == column["cell"]
        linked &= here[:, None] | here[None, :]
        if column["block_a"][0] != column["block_b"][0]:
            linked &= column["own_block"][:, None] != column["own_block"][None, :]
        return pa.table(groups.link_summary(linked, column["node"], column["copies"]))

    links = groups.settled(dealt.groupBy("group", "block_a", "block_b").applyInArrow(compare, groups.LINKS))
    named = classes.select("node", "first_id", "copies").join(links, "node")
    smallest = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    found = named.join(smallest, "root").select("node", "component_id", (F.col("n_links") + F.col("copies") - 1).alias("n_links"))
    component = F.coalesce("component_id", "id")
    return rows.select("id", "node").join(found, "node", "left").select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("id")).alias("kept"),
    )
