"""Join documents whose word n-gram sets overlap: MinHash bands, then exact Jaccard."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillfold.llm import groups, marks
from tillfold.llm.texts import map_texts, utf8_column
from tillfold.session import new_work_path, write_and_reload

BLOCK = 512
COLUMNS = 4096


def choose_bands(similarity: float, recall: float, hashes: int) -> tuple[int, int]:
    """Bands and rows: the longest rows whose bands find pairs at ``similarity`` with ``recall``.

    Pairs share one band with probability similarity ** rows; ``hashes`` bounds bands times rows.
    """
    best = None
    for rows in range(1, hashes + 1):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows)) if similarity < 1 else 1
        if bands * rows > hashes:
            break
        best = bands, rows
    if best is None:
        raise ValueError(f"{hashes} hashes cannot reach a recall of {recall} at similarity {similarity}")
    return best


def ngram_set(text: bytes, n: int) -> np.ndarray:
    """Sorted distinct hashes of the text's word n-grams; a shorter text is one n-gram."""
    words = text.split()
    symbols = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    return np.unique(marks.rolling_hashes(symbols, min(n, len(words)))) if words else symbols


def band_hashes(grams: np.ndarray, factors: np.ndarray, bands: int) -> np.ndarray:
    low = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(grams), 2048):  # bounds the memory of very long texts
        mixed = grams[None, start : start + 2048] * factors[:, None]
        mixed ^= mixed >> np.uint64(31)
        mixed *= np.uint64(0x9E3779B97F4A7C15)
        low = np.minimum(low, mixed.min(axis=1))
    return np.array([xxhash.xxh3_64_intdigest(row.tobytes()) for row in low.reshape(bands, -1)], np.uint64).view(np.int64)


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all pairwise intersections, by matrix products over blocks of shared n-grams."""
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts[column] > 1
    row, column = row[shared], np.unique(column[shared], return_inverse=True)[1]
    order = np.argsort(column)
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        a, b = np.searchsorted(column, [start, start + COLUMNS])
        held = np.zeros((len(sets), COLUMNS), np.float32)
        held[row[a:b], column[a:b] - start] = 1
        common += held @ held.T
    return common


def similar_documents(
    docs: DataFrame, similarity: float = 0.8, n: int = 5, recall: float = 0.999, hashes: int = 128,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Group documents whose sets of ``n``-word runs have a Jaccard similarity of ``similarity`` or more.

    One row per document: its id, ``class_id`` (the smallest id that links lead to, its own
    included), ``n_links`` (other documents similar to it) and ``kept`` (whether it is the
    document that stands for its class). Every link is verified on the full n-gram sets.
    ``recall`` is the chance that a pair just at the limit is looked at.

    Documents with equal n-gram sets are joined as one. Null and empty texts link with nothing.
    Rows that repeat an id are documents of their own, of which the class keeps all that carry
    its smallest id; rows without an id come last. Other columns are ignored.

    Only signatures are shuffled for all documents. Texts move for documents that share a band,
    to tasks of bounded size, however many documents are alike.
    """
    spark = docs.sparkSession
    bands, rows = choose_bands(similarity, recall, hashes)
    factors = np.random.default_rng(7).integers(1, 1 << 63, bands * rows).astype(np.uint64) * np.uint64(2) + np.uint64(1)

    def node_of(grams: np.ndarray) -> int:
        return xxhash.xxh3_64_intdigest(grams.tobytes()) - (1 << 63)

    def start():
        def sign(texts: list[bytes]) -> dict[str, list]:
            sets = [ngram_set(text, n) for text in texts]
            return {
                "node": [node_of(grams) if len(grams) else None for grams in sets],
                "bands": [band_hashes(grams, factors, bands) if len(grams) else None for grams in sets],
            }

        return sign

    keyed = docs.select(marks.doc_key(id_col).alias("doc"), F.col(text_col).alias("text"))
    signed = write_and_reload(
        map_texts(keyed, "node long, bands array<long>", start, "doc", "text"), new_work_path(spark, "signatures")
    )
    classes = signed.where("node is not null").groupBy("node").agg(
        F.min("doc").alias("first_doc"), F.count("*").alias("copies"), F.first("bands").alias("bands")
    )
    at_most = signed.count()
    banded = classes.select("node", F.posexplode("bands").alias("band", "hash"))
    meeting = groups.with_totals(banded, ["band", "hash"], at_most * bands, at_least=2, low=F.min("node"))
    candidates = groups.components(meeting.where("node != low").select(F.col("node").alias("a"), F.col("low").alias("b")))
    members = classes.join(candidates, "node").select("node", "root", "first_doc", "copies")
    members = groups.with_totals(members, ["root"], at_most, blocks=F.ceil(F.count("*") / BLOCK))
    dealt = groups.block_pairs(members, "node").join(keyed, F.col("first_doc") == F.col("doc"))

    def verify(table: pa.Table) -> pa.Table:
        """Links between the members of two blocks, or within one."""
        columns = {c: table.column(c).to_numpy() for c in ("node", "copies", "own_block", "block_a", "block_b")}
        sets, picked = [], []
        for i, text in enumerate(utf8_column(table.column("text").combine_chunks())):
            grams = ngram_set(text, n)
            if len(grams) and node_of(grams) == columns["node"][i]:  # ids may repeat with other texts
                sets.append(grams)
                picked.append(i)
        nodes, unique = np.unique(columns["node"][picked], return_index=True)
        sets, picked = [sets[i] for i in unique], np.array(picked)[unique]
        common, sizes = overlaps(sets), np.array([len(s) for s in sets])
        linked = common >= similarity * (sizes[:, None] + sizes[None, :] - common) - 1e-6
        if columns["block_a"][0] != columns["block_b"][0]:
            own = columns["own_block"][picked]
            linked &= own[:, None] != own[None, :]
        return pa.table(groups.link_summary(linked, nodes, columns["copies"][picked]))

    links = groups.settled(dealt.groupBy("root", "block_a", "block_b").applyInArrow(verify, groups.LINKS))
    named = classes.select("node", "first_doc", "copies").join(links, "node", "left").withColumn("root", F.coalesce("root", "node"))
    found = groups.with_totals(named, ["root"], at_most, class_id=F.min("first_doc")).select(
        "node", "class_id", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    own = F.when(F.col("doc") != F.lit(int(marks.NO_ID)), F.col("doc"))
    class_id = F.coalesce("class_id", "doc")
    return signed.join(found, "node", "left").select(
        own.alias(id_col),
        F.when(class_id != F.lit(int(marks.NO_ID)), class_id).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        (class_id == F.col("doc")).alias("kept"),
    )
