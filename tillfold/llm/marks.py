"""Find what documents share without sending every window of text across the cluster.

Every window of symbols (bytes or words) has a mark: the smallest hash among the short
grams inside it. Equal windows have equal marks, and neighbouring windows mostly share
one, so there are far fewer marks than windows. Only windows whose mark stands in two
documents or more can repeat across documents; the others need no comparison.

Entries travel packed: one row for each task and part, holding arrays of document ids
and of values.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillfold.llm.texts import bound_batches, utf8_column

BASE = 0x5851F42D4C957F2B
NO_ID = np.iinfo(np.int64).max
PART_BYTES = 16 << 20
CHUNK_ENTRIES = 2_000_000
ENTRIES = "part long, known boolean, docs binary, values binary"


def rolling_hashes(symbols: np.ndarray, length: int) -> np.ndarray:
    """Rabin-Karp hash, modulo 2**64, of every run of ``length`` symbols.

    Runs of 1, 2, 4, ... symbols are joined until their lengths add up to ``length``.
    """
    if len(symbols) < length:
        return np.empty(0, np.uint64)
    whole, done = None, 0
    run, size = symbols.astype(np.uint64), 1
    n = len(symbols) - length + 1
    while True:
        if length & size:
            piece = run[done : done + n]
            whole = piece.copy() if whole is None else whole * np.uint64(pow(BASE, size, 1 << 64)) + piece
            done += size
        if done == length:
            return whole
        run = run[:-size] * np.uint64(pow(BASE, size, 1 << 64)) + run[size:]
        size *= 2


def mixed(hashes: np.ndarray) -> np.ndarray:
    """The hashes with every bit depending on all others."""
    hashes = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ (hashes >> np.uint64(32))


def window_marks(symbols: np.ndarray, window: int, gram: int) -> np.ndarray:
    """The mark of the window that starts at each symbol: its smallest gram hash."""
    low = mixed(rolling_hashes(symbols, gram))
    width, reach = 1, window - gram + 1
    if len(low) < reach:
        return np.empty(0, np.uint64)
    while width < reach:
        step = min(width, reach - width)
        low = np.minimum(low[:-step], low[step:])
        width += step
    return low


def count_parts(docs: DataFrame, text_col: str, part_bytes: int = PART_BYTES) -> int:
    """Parts of about ``part_bytes`` of text, at least as many as the session shuffles into; an odd number."""
    bound_batches(docs.sparkSession)
    total = docs.agg(F.sum(F.octet_length(text_col).cast("long"))).first()[0] or 0
    return max(int(total // part_bytes), int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))) | 1


def doc_key(id_col: str) -> Column:
    """The id by which documents are ordered; rows without one come last and count as one document."""
    return F.coalesce(F.col(id_col).cast("long"), F.lit(int(NO_ID)))


def placed_by_document(docs: DataFrame, parts: int, id_col: str) -> DataFrame:
    """Whole rows with the key and the part of their document."""
    key = doc_key(id_col)
    return docs.select(F.pmod(key, F.lit(parts)).alias("part"), key.alias("doc"), F.struct("*").alias("row"))


def placed_texts(table: pa.Table, text_col: str) -> Iterator[tuple[int, bytes]]:
    """Documents and texts of a part, as ``placed_by_document`` deals them."""
    if not len(table):
        return iter(())
    rows = table.column("row").combine_chunks()
    return zip(table.column("doc").to_pylist(), utf8_column(rows.field(rows.type.get_field_index(text_col))))


def pack(part: np.ndarray, known: bool, docs: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
    order = np.argsort(part, kind="stable")
    part, docs, values = part[order], docs[order], values[order]
    edges = [0, *(np.flatnonzero(part[1:] != part[:-1]) + 1).tolist(), len(part)] if len(part) else [0]
    slices = list(zip(edges, edges[1:]))
    return pa.RecordBatch.from_arrays(
        [
            pa.array(part[edges[:-1]].astype(np.int64)),
            pa.array([known] * len(slices), pa.bool_()),
            pa.array([docs[a:b].tobytes() for a, b in slices], pa.binary()),
            pa.array([values[a:b].tobytes() for a, b in slices], pa.binary()),
        ],
        names=["part", "known", "docs", "values"],
    )


def unpack(table: pa.Table, dtype: type = np.uint64) -> tuple[np.ndarray, np.ndarray]:
    docs, values = (b"".join(table.column(c).to_pylist()) for c in ("docs", "values"))
    return np.frombuffer(docs, np.int64), np.frombuffer(values, dtype)


def holders_in_order(docs: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (value, document) pairs in that order, with each one's place and count among its value's."""
    order = np.lexsort((docs, values))
    docs, values = docs[order], values[order]
    if len(docs):
        new = np.r_[True, (values[1:] != values[:-1]) | (docs[1:] != docs[:-1])]
        docs, values = docs[new], values[new]
    first = np.flatnonzero(np.r_[True, values[1:] != values[:-1]]) if len(values) else np.empty(0, np.int64)
    counts = np.diff(np.r_[first, len(values)])
    return docs, values, np.arange(len(values)) - np.repeat(first, counts), np.repeat(counts, counts)


def asked(docs: np.ndarray, values: np.ndarray, routes: np.ndarray, parts: int, dtype: type = np.uint64) -> list[pa.RecordBatch]:
    """Entries that ask who else holds a value, at most two for each value however many documents hold it.

    ``routes`` decide the part where equal values meet. Documents beyond the first two are
    known to share the value; they go on as such, spread by document. Values travel as ``dtype``.
    """
    order = np.lexsort((docs, values))
    docs, values, routes = docs[order], values[order], routes[order]
    keep = np.r_[True, (values[1:] != values[:-1]) | (docs[1:] != docs[:-1])] if len(docs) else np.empty(0, bool)
    docs, values, routes = docs[keep], values[keep], routes[keep]
    first_two = np.ones(len(values), bool)
    first_two[2:] = values[2:] != values[:-2]
    rest, values = ~first_two, values.astype(dtype)
    return [
        pack((routes[first_two] % np.uint64(parts)).astype(np.int64), False, docs[first_two], values[first_two]),
        pack(docs[rest] % parts, True, docs[rest], values[rest]),
    ]


def answers(entries: DataFrame, parts: int, with_first: bool, dtype: type = np.uint64) -> DataFrame:
    """Entries of documents whose value another document holds, dealt by document.

    Without ``with_first``, a value's smallest document gets no entry.
    """

    def settle(table: pa.Table) -> pa.Table:
        known = table.filter(table.column("known"))
        docs, values, place, count = holders_in_order(*unpack(table.filter(pc.invert(table.column("known"))), dtype))
        shared = (count > 1) if with_first else (place > 0)
        more_docs, more_values = unpack(known, dtype)
        docs, values = np.r_[docs[shared], more_docs], np.r_[values[shared], more_values]
        return pa.Table.from_batches([pack(docs % parts, True, docs, values)])

    return entries.groupBy("part").applyInArrow(settle, ENTRIES)


def shared_marks(docs: DataFrame, parts: int, marks_of: Callable[[bytes], np.ndarray]) -> DataFrame:
    """For every document, the marks that stand in another document too, packed by document part.

    ``docs`` has the columns ``doc`` and ``text``. Marks meet by their upper half and are told
    apart there by the lower half, which is all that travels. Two different marks that agree in
    both now and then pass for shared; that costs a comparison and never loses one.
    """

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[int, np.ndarray]] = []
        size = 0

        def flush() -> list[pa.RecordBatch]:
            ids = np.repeat(np.array([d for d, _ in held], np.int64), [len(m) for _, m in held])
            marks = np.concatenate([m for _, m in held])
            return asked(ids, marks, marks >> np.uint64(32), parts, np.uint32)

        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), utf8_column(batch.column(1))):
                marks = np.unique(marks_of(text))
                held.append((doc, marks))
                size += len(marks)
                if size >= CHUNK_ENTRIES:
                    yield from flush()
                    held, size = [], 0
        if held:
            yield from flush()

    return answers(docs.select("doc", "text").mapInArrow(ask, ENTRIES), parts, True, np.uint32)


def held_marks(low: np.ndarray, common: np.ndarray) -> np.ndarray:
    """Which marks are among the ``common`` ones that ``shared_marks`` reports for the document."""
    return np.isin(low.astype(np.uint32), common)


def by_document(table: pa.Table, dtype: type = np.uint64) -> Callable[[int], np.ndarray]:
    """Look up the values of one document among packed entries."""
    docs, values = unpack(table, dtype)
    order = np.argsort(docs, kind="stable")
    docs, values = docs[order], values[order]

    def of(doc: int) -> np.ndarray:
        return values[np.searchsorted(docs, doc) : np.searchsorted(docs, doc, side="right")]

    return of
