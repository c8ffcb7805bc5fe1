"""Mix sources to target weights by apportioning equal blocks of words.

Words of a source are dealt to shards of bounded size and each shard is cut into blocks of
equal length. Sainte-Lague apportionment turns a target into whole blocks: block after block
goes to the claimant with the highest quotient weight / (2 * blocks so far + 1). A shard that
gets more blocks than it has repeats all of them; the remainder is drawn by a seeded hash.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tillfold.llm.passages import kept_text
from tillfold.llm.texts import bound_batches, utf8_column

MAX_REPEATS = 3
BLOCK_WORDS = 64
SHARD_WORDS = 500_000
MIXED = ("source_size", "target", "taken", "ranges")
_HELD = ("mix_source", "mix_shards", "mix_shard", "mix_part", "mix_size", "mix_blocks", "mix_quota", "mix_from", "mix_step")


def apportion(weights: list[float], blocks: int) -> list[int]:
    """Whole blocks per claimant by highest quotients weight / (2 * given + 1); ties go to the first.

    Blocks that the highest quotients are sure to give are given at once, so at most a few
    blocks per claimant are dealt one by one.
    """
    total = sum(weights)
    if not total or blocks <= 0:
        return [0] * len(weights)
    sure = max(0.0, blocks - len(weights) / 2 - 1)
    given = [math.floor(w * sure / total + 0.5) for w in weights]
    queue = [(-w / (2 * g + 1), i) for i, (w, g) in enumerate(zip(weights, given)) if w > 0]
    heapq.heapify(queue)
    for _ in range(blocks - sum(given)):
        i = queue[0][1]
        given[i] += 1
        heapq.heapreplace(queue, (-weights[i] / (2 * given[i] + 1), i))
    return given


def word_count(text: Column) -> Column:
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")).cast("long")


def source_targets(sizes: dict[str | None, int], weights: dict[str | None, float], repeats: int = MAX_REPEATS) -> dict[str | None, float]:
    """Words wanted from each source: all words shared by weight, none above ``repeats`` times its size.

    What a full source cannot take is shared again among the others.
    """
    left, open_sources = float(sum(sizes.values())), {s for s in sizes if weights.get(s, 0) > 0 and sizes[s] > 0}
    targets = {s: 0.0 for s in sizes}
    while open_sources:
        unit = left / sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if unit * weights[s] > repeats * sizes[s]}
        for s in full or open_sources:
            targets[s] = float(repeats * sizes[s]) if full else unit * weights[s]
            left -= targets[s]
        open_sources = open_sources - full if full else set()
    return targets


def mix_sources(
    docs: DataFrame, weights: Mapping[str | None, float], size_col: str = "size", id_col: str = "doc_id",
    source_col: str = "source", seed: int = 17,
) -> DataFrame:
    """``docs`` with what a mix by source takes of each: as many words in all as there are.

    ``weights`` are per source, as a mix is configured; sources without one give nothing. Adds
    ``source_size``, ``target`` (words wanted of the source), ``taken`` (words the mix takes of the
    document, repeats counted) and ``ranges`` (which words, and how many times). No document is
    taken more than three times. Reruns take the same words.

    ``size_col`` holds the documents' word counts. Null sources are a source of their own.
    Documents without words give nothing. Input columns named like a result are replaced, names that begin with ``mix_`` are reserved. Large
    sources are spread over shards, so no task holds more than a shard.
    """
    spark = docs.sparkSession
    docs = docs.drop(*MIXED, *_HELD)
    source, size = F.col(source_col), F.col(size_col)
    sizes = {r[0]: r[1] for r in docs.groupBy(source).agg(F.sum(size)).collect()}
    targets = source_targets(sizes, weights)
    rows = [(s, n, targets[s], max(1, -(-n // SHARD_WORDS))) for s, n in sizes.items()]
    sources = spark.createDataFrame(rows, "mix_source string, source_size long, target double, mix_shards long")
    placed = docs.join(F.broadcast(sources), source.eqNullSafe(F.col("mix_source")), "left").drop("mix_source")  # one row per weight
    placed = placed.withColumn("mix_shard", F.pmod(F.xxhash64(F.lit(seed), id_col), F.col("mix_shards")))

    shards = placed.groupBy(source.alias("mix_source"), F.col("mix_shard").alias("mix_part")).agg(F.sum(size).alias("mix_size"))
    shards = shards.where("mix_size > 0").withColumn(
        "mix_blocks", F.greatest(F.lit(1), F.round(F.col("mix_size") / BLOCK_WORDS)).cast("long")
    )
    blocks = {r[0]: r[1] for r in shards.groupBy("mix_source").agg(F.sum("mix_blocks")).collect()}
    names = list(blocks)
    claims = [targets[s] * blocks[s] / sizes[s] for s in names]
    quotas = dict(zip(names, apportion(claims, round(sum(claims)))))

    def deal(table: pd.DataFrame) -> pd.DataFrame:
        """A source's blocks among its shards, and a step by which each shard draws its remainder."""
        table = table.sort_values("mix_part")
        name = table["mix_source"].iloc[0]
        given = np.array(apportion(table["mix_blocks"].tolist(), quotas[None if pd.isna(name) else name]))
        steps = []
        for shard, count in zip(table["mix_part"], table["mix_blocks"]):
            step = int(np.random.default_rng([seed, int(shard)]).integers(1, count + 1))
            while math.gcd(step, int(count)) != 1:
                step = step % int(count) + 1
            steps.append(step)
        return table.assign(mix_quota=np.minimum(given, MAX_REPEATS * table["mix_blocks"]), mix_step=steps)

    dealt = shards.groupBy("mix_source").applyInPandas(
        deal, "mix_source string, mix_part long, mix_size long, mix_blocks long, mix_quota long, mix_step long"
    )
    placed = placed.join(dealt, source.eqNullSafe(F.col("mix_source")) & (F.col("mix_shard") == F.col("mix_part")), "left")
    order = Window.partitionBy(source_col, "mix_shard").orderBy(F.xxhash64(F.lit(seed), id_col), id_col, size_col)
    placed = placed.withColumn("mix_from", F.sum(size).over(order.rowsBetween(Window.unboundedPreceding, 0)) - size)

    count, total, begin = F.col("mix_blocks"), F.col("mix_size"), F.col("mix_from")
    first, last = F.floor(begin * count / total), F.floor((begin + size - 1) * count / total)

    def taken_range(block: Column) -> Column:
        """The document's part of a block, and how often the shard's quota repeats the block."""
        start, end = F.ceil(block * total / count), F.ceil((block + 1) * total / count)
        drawn = F.pmod(block * F.col("mix_step"), count) < F.pmod("mix_quota", count)
        return F.struct(
            (F.greatest(start, begin) - begin).cast("long").alias("start"),
            (F.least(end, begin + size) - begin).cast("long").alias("end"),
            (F.floor(F.col("mix_quota") / count) + drawn.cast("long")).alias("times"),
        )

    none = F.array().cast("array<struct<start:long,end:long,times:long>>")
    ranges = F.when((size > 0) & total.isNotNull(), F.filter(
        F.transform(F.sequence(first, last), taken_range), lambda r: (r["times"] > 0) & (r["end"] > r["start"])
    )).otherwise(none)
    return placed.withColumn("ranges", ranges).withColumn(
        "taken", F.aggregate("ranges", F.lit(0).cast("long"), lambda n, r: n + (r["end"] - r["start"]) * r["times"])
    ).drop(*_HELD)


def mixed_texts(mixed: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows that a mix holds: each document as often as it is taken, with the words taken that time."""
    bound_batches(mixed.sparkSession)
    schema = mixed.drop("ranges").schema

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = to_arrow_schema(schema)
        for batch in batches:
            rows, texts = [], []
            ranges = batch.column(batch.schema.get_field_index("ranges")).to_pylist()
            for row, text in enumerate(utf8_column(batch.column(batch.schema.get_field_index(text_col)))):
                n_words = len(text.split()) if ranges[row] else 0
                for time in range(1, max((r["times"] for r in ranges[row]), default=0) + 1):
                    removed = np.ones(n_words, bool)
                    for r in ranges[row]:
                        if r["times"] >= time:
                            removed[r["start"] : r["end"]] = False
                    rows.append(row)
                    texts.append(kept_text(text, removed))
            taken = batch.take(pa.array(rows, pa.int64()))
            columns = {name: taken.column(taken.schema.get_field_index(name)) for name in arrow.names}
            columns[text_col] = pa.array(texts, pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([columns[f.name].cast(f.type) for f in arrow], schema=arrow)

    return mixed.mapInArrow(cut, schema)
