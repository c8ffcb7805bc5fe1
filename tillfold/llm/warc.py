"""Web archives: write pages as WARC records and read the archives back in splits.

Every record is a gzip member of its own, as the format asks. A reader task gets a byte range,
looks for a gzip header in it, accepts the first one whose content begins with a WARC header,
and then owns every record that starts inside its range.
"""

from __future__ import annotations

import base64
import gzip
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillfold.llm.texts import bound_batches
from tillfold.session import new_work_path, write_and_reload

MAGIC = b"\x1f\x8b\x08"
SPLIT_BYTES = 32 << 20
FILE_BYTES = 1 << 30
MIN_REVISIT = 1000
RECORDS = (
    "archive string, offset long, record_type string, record_id string, target_uri string, refers_to string,"
    " payload_digest string, payload_bytes long, payload binary"
)
_ID = "urn:record:"


def file_system(folder: str) -> tuple[fs.FileSystem, str]:
    """The store that holds a folder or file, by its URI, and the path in it."""
    uri = re.sub("^file:/(?!/)", "file:///", folder)
    return fs.FileSystem.from_uri(uri) if "://" in uri else (fs.LocalFileSystem(), uri)


def record_bytes(kind: str, record: int | None, uri: str | None, original: int | None, digest: str, payload: bytes, date: str) -> bytes:
    """One record. A revisit keeps the response's headers, with the full length, and no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if kind == "revisit" else http + payload
    fields = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<{_ID}{'' if record is None else record}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if uri is None else quote(uri, safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        "Content-Type": "application/http; msgtype=response",
    }
    if kind == "revisit":
        fields["WARC-Refers-To"] = f"<{_ID}{original}>"
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    fields["Content-Length"] = len(block)
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return gzip.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n", 6, mtime=0)


def write_archives(
    pages: DataFrame, folder: str, id_col: str = "page_id", uri_col: str = "url", payload_col: str = "html", min_revisit: int = MIN_REVISIT,
) -> DataFrame:
    """Write every page as a record below ``folder``; returns the archives written (``archive``, ``size``).

    Of pages with equal payloads of ``min_revisit`` bytes or more, the one with the largest id is
    a response and the others are revisits that refer to it. Null payloads are empty. Rows that
    repeat that largest id are all responses; rows without an id come before all others.

    ``folder`` must be reachable from every executor. Files have fresh names, and only those that
    a successful task reports count, so a retried task leaves nothing to read twice.
    """
    bound_batches(pages.sparkSession)
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(uri_col).alias("uri"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    originals = (
        rows.where(F.octet_length("payload") >= min_revisit)
        .groupBy("digest").agg(F.max("id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n")
    )
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = file_system(folder)
        done: list[tuple[str, int]] = []
        out, name, size = None, "", 0
        for batch in batches:
            for id_, uri, data, digest, original in zip(*(batch.column(c).to_pylist() for c in range(5))):
                if out is None:
                    name, size = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                kind = "response" if original is None or original == id_ else "revisit"
                record = record_bytes(kind, id_, uri, original, digest, data, date)
                out.write(record)
                size += len(record)
                if size >= FILE_BYTES:
                    out.close()
                    done.append((name, size))
                    out = None
        if out is not None:
            out.close()
            done.append((name, size))
        yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{n}" for n, _ in done], pa.string()), pa.array([s for _, s in done], pa.int64())], names=["archive", "size"])

    store, root = file_system(folder)
    store.create_dir(root)
    written = rows.join(originals, "digest", "left").select("id", "uri", "payload", "digest", "original").mapInArrow(write, "archive string, size long")
    return write_and_reload(written, new_work_path(pages.sparkSession, "archives"))


def parse_record(data: bytes) -> dict[str, object]:
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in head.decode().split("\r\n")[1:])}
    http, _, payload = rest[: int(fields["content-length"])].partition(b"\r\n\r\n")
    revisit = fields["warc-type"] == "revisit"
    length = re.search(rb"(?i)\r\ncontent-length: *(\d+)", http) if revisit else None
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")

    def bare(name: str) -> str | None:
        return fields[name].strip("<>").removeprefix(_ID) if name in fields else None

    return {
        "record_type": fields["warc-type"], "record_id": bare("warc-record-id"), "target_uri": fields.get("warc-target-uri"),
        "refers_to": bare("warc-refers-to"), "payload_digest": base64.b32decode(digest).hex() if digest else None,
        "payload_bytes": int(length[1]) if length else None if revisit else len(payload), "payload": None if revisit else payload,
    }


def records_in_range(file: pa.NativeFile, start: int, end: int, chunk: int = 128 << 10) -> Iterator[tuple[int, bytes]]:
    """Offset and content of every record that starts in [start, end)."""
    file.seek(start)
    buffer, at = file.read(chunk), start  # the buffer begins at offset ``at``

    def begins_record(data: bytes) -> bool:
        try:
            return zlib.decompressobj(31).decompress(data, 64).startswith(b"WARC/1.")
        except zlib.error:
            return False

    while True:  # find the first record
        hit = buffer.find(MAGIC)
        if at + (hit if hit >= 0 else max(0, len(buffer) - 2)) >= end:
            return
        if hit < 0 or len(buffer) - hit < 1024:  # keep what may begin a header, and read on
            keep = hit if hit >= 0 else max(0, len(buffer) - 2)
            more = file.read(chunk)
            at, buffer = at + keep, buffer[keep:] + more
            if more:
                continue
            if hit < 0:
                return
            hit = 0
        if begins_record(buffer[hit : hit + 65536]):
            at, buffer = at + hit, buffer[hit:]
            break
        at, buffer = at + hit + 1, buffer[hit + 1 :]
    while at < end:
        member, parts, size = zlib.decompressobj(31), [], 0
        while not member.eof:
            buffer = buffer or file.read(chunk)
            if not buffer:
                if parts or size:
                    raise EOFError(f"the record at byte {at} is cut off")
                return
            parts.append(member.decompress(buffer))
            size += len(buffer) - len(member.unused_data)
            buffer = member.unused_data
        yield at, b"".join(parts)
        at += size


def read_archives(archives: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Every record of the archives (``archive``, ``size``), read by tasks of about ``split_bytes``.

    Revisits have the length and digest of the payload that they refer to, and no payload.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in RECORDS.split(", ")]
        kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
        schema = pa.schema([(n, kinds[c.split()[1]]) for n, c in zip(names, RECORDS.split(", "))])
        for batch in batches:
            for archive, size, start in zip(*(c.to_pylist() for c in batch.columns)):
                store, path = file_system(archive)
                rows, held = [], 0
                with store.open_input_file(path) as file:
                    for offset, data in records_in_range(file, start, min(size, start + split_bytes)):
                        rows.append({"archive": archive, "offset": offset} | parse_record(data))
                        held += len(data)
                        if held >= 32 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    splits = archives.where("size > 0").select(
        "archive", "size", F.explode(F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(split_bytes).cast("long"))).alias("start")
    )
    count = archives.agg(F.sum(F.ceil(F.col("size") / split_bytes))).first()[0] or 1
    # With their number given, tasks stay apart however few bytes the rows that name the splits take.
    return splits.repartitionByRange(int(count), "archive", "start").mapInArrow(read, RECORDS)
