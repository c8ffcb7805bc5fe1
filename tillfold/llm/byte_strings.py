"""Remove byte strings that stand in an earlier document, by sorting suffixes.

Suffixes are ordered only through their first bytes, as many as a repeated string must
have. The sort works from the most significant digits down, several bytes a pass, and
drops each suffix whose group no longer spans two documents. Groups that survive the last
pass are exactly the strings that documents share. Windows whose mark (see ``marks``) no
other document has cannot survive, so they are not sent to the sort.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillfold.llm import marks

GRAM = 16
PART_BYTES = 8 << 20
STRETCHES = "part long, known boolean, docs binary, starts binary, sizes binary, content binary"


def repeated_suffixes(content: bytes, at: np.ndarray, docs: np.ndarray, depth: int) -> np.ndarray:
    """Which suffixes of ``content`` equal one of a smaller document through ``depth`` bytes.

    ``at`` holds where the suffixes begin and ``docs`` whose they are. Each pass sorts by the
    group found so far and by as many further bytes as fit beside it in 64 bits.
    """
    digits = np.ndarray((len(content),), ">u8", content + bytes(8), strides=(1,))
    live, group, groups, done = np.arange(len(at)), np.zeros(len(at), np.uint64), 1, 0
    found = np.zeros(len(at), bool)
    while len(live):
        take = min(depth - done, (64 - int(groups - 1).bit_length()) // 8)
        digit = digits[at[live] + done].astype(np.uint64) >> np.uint64(64 - 8 * take)
        key = digit if take == 8 else (group << np.uint64(8 * take)) | digit
        order = np.argsort(key)
        live, key = live[order], key[order]
        first = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
        sizes = np.diff(np.r_[first, len(key)])
        lowest = np.minimum.reduceat(docs[live], first)
        done += take
        if done == depth:
            found[live] = docs[live] > np.repeat(lowest, sizes)
            break
        several = lowest < np.maximum.reduceat(docs[live], first)
        live = live[np.repeat(several, sizes)]
        groups = max(1, int(several.sum()))
        group = np.repeat(np.arange(several.sum(), dtype=np.uint64), sizes[several])
    return found


def stretches_table(by_part: dict[tuple[int, bool], list[tuple[int, int, int, bytes]]]) -> pa.Table:
    """Stretches of documents (document, start, size, content), packed by part."""
    rows = [
        (part, known, np.array(docs, np.int64).tobytes(), np.array(starts, np.int32).tobytes(), np.array(sizes, np.int32).tobytes(), b"".join(contents))
        for (part, known), entries in by_part.items()
        for docs, starts, sizes, contents in [zip(*entries)]
    ]
    kinds = [pa.int64(), pa.bool_(), *[pa.binary()] * 4]
    columns = zip(*rows) if rows else [[]] * len(kinds)
    names = ["part", "known", "docs", "starts", "sizes", "content"]
    return pa.Table.from_arrays([pa.array(list(c), k) for c, k in zip(columns, kinds)], names=names)


def unpacked(table: pa.Table, name: str) -> np.ndarray:
    kind = np.int64 if name == "docs" else np.int32
    return np.frombuffer(b"".join(table.column(name).to_pylist()), kind).astype(np.int64)


def drop_repeated_strings(docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document, the bytes left when strings that earlier documents hold are removed.

    A byte goes if it lies in a string of ``length`` bytes that also starts in a document with
    a smaller id. Strings are judged on the UTF-8 texts as given and never cross documents.
    Returns the id, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept``,
    which is binary as a cut may fall inside a character. Null texts are empty. Rows without an
    id come after all others; rows that repeat an id do not cancel each other. Other columns are
    ignored.

    Texts are shuffled once, by part. A string that stands in very many documents is sent to the
    sort once for each part.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    parts = marks.count_parts(docs, "text", PART_BYTES)
    placed = marks.placed_by_document(docs, parts, "id")

    def marks_of(text: bytes) -> np.ndarray:
        return marks.window_marks(np.frombuffer(text, np.uint8), length, GRAM)

    shared = marks.shared_marks(docs.select(marks.doc_key("id").alias("doc"), "text"), parts, marks_of)

    def ask(left: pa.Table, right: pa.Table) -> pa.Table:
        """Stretches of windows with one shared mark; copies in later documents are settled here."""
        marks_in = marks.by_document(right, np.uint32)
        holder: dict[bytes, int] = {}
        out = defaultdict(list)
        for doc, text in sorted(marks.placed_texts(left, "text"), key=lambda entry: entry[0]):
            common = marks_in(doc)
            if not len(common):
                continue
            low = marks_of(text)
            edges = np.r_[0, np.flatnonzero(low[1:] != low[:-1]) + 1, len(low)]
            may = marks.held_marks(low[edges[:-1]], common)
            routes = (low[edges[:-1]][may] % np.uint64(parts)).tolist()
            for start, end, route in zip(edges[:-1][may].tolist(), edges[1:][may].tolist(), routes):
                content = text[start : end + length - 1]
                if holder.setdefault(content, doc) < doc:
                    out[doc % parts, True].append((doc, start, len(content), b""))
                else:
                    out[route, False].append((doc, start, len(content), content))
        return stretches_table(out)

    def settle(table: pa.Table) -> pa.Table:
        """Sort the suffixes that met here; pass on the removed stretches, dealt by document.

        Of equal stretches only the smallest document's is sorted. Its copies go as a whole.
        """
        asked = table.filter(pc.invert(table.column("known")))
        owners, starts, sizes = (unpacked(asked, c) for c in ("docs", "starts", "sizes"))
        content, ends = b"".join(asked.column("content").to_pylist()), np.cumsum(sizes)
        holder: dict[bytes, int] = {}
        copy = np.zeros(len(owners), bool)
        for i in np.argsort(owners, kind="stable").tolist():
            copy[i] = holder.setdefault(content[ends[i] - sizes[i] : ends[i]], owners[i]) < owners[i]
        del holder
        once = np.flatnonzero(~copy)
        counts = sizes[once] - length + 1
        item = np.repeat(once, counts)
        place = np.arange(len(item)) - np.repeat(np.cumsum(counts) - counts, counts)
        found = repeated_suffixes(content, (ends - sizes)[item] + place, owners[item], length)
        hit = np.flatnonzero(found)
        new = (np.diff(hit) != 1) | (np.diff(item[hit]) != 0)
        first, last = hit[np.r_[True, new][: len(hit)]], hit[np.r_[new, True][: len(hit)]]
        known = table.filter(table.column("known"))
        of = np.r_[owners[item[first]], owners[copy], unpacked(known, "docs")]
        begin = np.r_[starts[item[first]] + place[first], starts[copy], unpacked(known, "starts")]
        size = np.r_[last - first + length, sizes[copy], unpacked(known, "sizes")]
        out = defaultdict(list)
        for doc, start, width in zip(of.tolist(), begin.tolist(), size.tolist()):
            out[doc % parts, True].append((doc, start, width, b""))
        return stretches_table(out)

    asked = placed.groupBy("part").cogroup(shared.groupBy("part")).applyInArrow(ask, STRETCHES)
    removed = asked.groupBy("part").applyInArrow(settle, STRETCHES)
    schema = StructType.fromDDL(f"{id_col} long, n_bytes long, n_removed long, n_spans long, kept binary")

    def cut(left: pa.Table, right: pa.Table) -> pa.Table:
        arrow = to_arrow_schema(schema)
        if not len(left):
            return arrow.empty_table()
        owners, starts, sizes = (unpacked(right, c) for c in ("docs", "starts", "sizes"))
        order = np.argsort(owners, kind="stable")
        owners, starts, sizes = owners[order], starts[order], sizes[order]
        rows = []
        for doc, text in marks.placed_texts(left, "text"):
            a, b = np.searchsorted(owners, doc), np.searchsorted(owners, doc, side="right")
            if a == b:
                rows.append((len(text), 0, 0, text))
                continue
            edges = np.bincount(starts[a:b], minlength=len(text) + 1) - np.bincount(starts[a:b] + sizes[a:b], minlength=len(text) + 1)
            gone = np.cumsum(edges)[:-1] > 0
            spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
            rows.append((len(text), int(gone.sum()), spans, np.frombuffer(text, np.uint8)[~gone].tobytes()))
        ids = left.column("row").combine_chunks().field(0)
        return pa.Table.from_arrays([ids, *(pa.array(c, f.type) for c, f in zip(zip(*rows), list(arrow)[1:]))], schema=arrow)

    return placed.groupBy("part").cogroup(removed.groupBy("part")).applyInArrow(cut, schema)
