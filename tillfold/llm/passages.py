"""Remove word passages that stand earlier in the corpus.

Every window of a fixed number of words is hashed by Rabin-Karp. Equal windows meet in
one group and are counted there; each one but the first is removed, and removed windows
that touch merge into maximal spans. Windows without a shared mark (see ``marks``) stand
in one document only, so they are counted inside it.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillfold.llm import marks

GRAM = 8


def word_hashes(text: bytes) -> np.ndarray:
    words = text.split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def covered(starts: np.ndarray, window: int, size: int) -> np.ndarray:
    """Which of ``size`` places lie in a window that begins at a marked start."""
    edges = np.zeros(size + 1, np.int64)
    at = np.flatnonzero(starts)
    edges[at] += 1
    edges[at + window] -= 1
    return np.cumsum(edges)[:size] > 0


def kept_text(text: bytes, removed: np.ndarray) -> bytes:
    """The text without the removed words; kept runs stay as written and are joined by line breaks."""
    if not removed.any():
        return text
    codes = np.frombuffer(text, np.uint8)
    ink = np.r_[False, (codes != 32) & ((codes < 9) | (codes > 13)), False]
    begin, end = np.flatnonzero(ink[1:-1] & ~ink[:-2]), np.flatnonzero(ink[1:-1] & ~ink[2:]) + 1
    edge = np.diff(np.r_[True, removed, True].astype(np.int8))
    first, last = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1) - 1
    return b"\n".join(text[begin[a] : end[b]] for a, b in zip(first.tolist(), last.tolist()))


def drop_repeated_passages(docs: DataFrame, window: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the words of passages that start earlier, plus ``n_words`` and ``n_removed``.

    A word goes if it lies in a run of ``window`` words that also starts in a document with
    a smaller id, or earlier in the same document. Runs are judged on the texts as given.
    Null texts stay null and have no words; texts shorter than a window stay whole. Rows
    without an id come after all others. Rows that repeat an id do not cancel each other.
    Input columns named like a result are replaced.

    Texts are shuffled once, by part; hashes are shuffled only for windows that may repeat.
    A passage that stands in very many documents costs two entries for each task.
    """
    docs = docs.drop("n_words", "n_removed")
    parts = marks.count_parts(docs, text_col)
    placed = marks.placed_by_document(docs, parts, id_col)

    def marks_of(text: bytes) -> np.ndarray:
        return marks.window_marks(word_hashes(text), window, GRAM)

    shared = marks.shared_marks(docs.select(marks.doc_key(id_col).alias("doc"), F.col(text_col).alias("text")), parts, marks_of)

    def ask(left: pa.Table, right: pa.Table) -> pa.Table:
        """Hashes of the windows whose mark is shared. Only equal windows meet, so a phrase that very
        many different windows hold gathers nothing in one task."""
        marks_in = marks.by_document(right, np.uint32)
        docs, hashes = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
        for doc, text in marks.placed_texts(left, text_col):
            common = marks_in(doc)
            if len(common):
                symbols = word_hashes(text)
                may = marks.held_marks(marks.window_marks(symbols, window, GRAM), common)
                hashes.append(marks.rolling_hashes(symbols, window)[may])
                docs.append(np.full(len(hashes[-1]), doc))
        values = np.concatenate(hashes)
        # The hash's low bits depend on few words of the window, its mixed upper bits on all.
        return pa.Table.from_batches(marks.asked(np.concatenate(docs), values, marks.mixed(values), parts))

    repeats = marks.answers(
        placed.groupBy("part").cogroup(shared.groupBy("part")).applyInArrow(ask, marks.ENTRIES), parts, False
    )
    schema = StructType([*docs.schema.fields, *StructType.fromDDL("n_words long, n_removed long").fields])

    def cut(left: pa.Table, right: pa.Table) -> pa.Table:
        arrow = to_arrow_schema(schema)
        if not len(left):
            return arrow.empty_table()
        repeated_in: Callable[[int], np.ndarray] = marks.by_document(right)
        texts, n_words, n_removed = [], [], []
        for doc, text in marks.placed_texts(left, text_col):
            hashes = marks.rolling_hashes(symbols := word_hashes(text), window)
            again = np.ones(len(hashes), bool)
            again[np.unique(hashes, return_index=True)[1]] = False
            removed = covered(again | np.isin(hashes, repeated_in(doc)), window, len(symbols))
            texts.append(kept_text(text, removed))
            n_words.append(len(symbols))
            n_removed.append(int(removed.sum()))
        rows = left.column("row").combine_chunks()
        columns = dict(zip((f.name for f in rows.type), rows.flatten()))
        kept = pa.array(texts, pa.binary()).cast(pa.string())
        columns[text_col] = pc.if_else(columns[text_col].is_null(), None, kept)
        columns |= {"n_words": pa.array(n_words), "n_removed": pa.array(n_removed)}
        return pa.Table.from_arrays([columns[f.name].cast(f.type) for f in arrow], schema=arrow)

    return placed.groupBy("part").cogroup(repeats.groupBy("part")).applyInArrow(cut, schema)
