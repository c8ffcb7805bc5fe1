import gzip
import hashlib
import random

import pyarrow as pa

from tillfold.llm.warc import read_archives, record_bytes, records_in_range, write_archives


def test_pages_come_back_from_archives(spark, scratch):
    rng = random.Random(1)
    long_texts = ["<p>" + "é" * 600, "x" * 1000, "y" * 999, "z" * 50_000]
    rows = [(i, f"http://h/{i} ü\r\nX: y", rng.choice([*long_texts, None, "", f"page {i} " * rng.randrange(400)]), 1) for i in range(300)]
    rows += [(None, None, long_texts[0], 1), (299, None, "x" * 1000, 1), (299, None, "x" * 1000, 1)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, payload int").repartition(5)
    got = read_archives(write_archives(pages, f"file:{scratch}/out"), split_bytes=3000).collect()
    assert len(got) == len(rows)
    newest = {}
    for page, _, html, _ in rows:
        data = (html or "").encode()
        newest[data] = max(newest.get(data, -1), -1 if page is None else page)
    expected = []
    for page, _, html, _ in rows:
        data = (html or "").encode()
        revisit = len(data) >= 1000 and page != newest[data]
        expected.append((str(page or "") if page != 0 else "0", len(data), hashlib.sha1(data).hexdigest(), "revisit" if revisit else "response", str(newest[data]) if revisit else None))
    assert sorted(expected, key=str) == sorted(((r.record_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in got), key=str)
    assert all(hashlib.sha1(r.payload).hexdigest() == r.payload_digest for r in got if r.record_type == "response")


def test_every_split_owns_the_records_that_start_in_it():
    # Stored blocks show a gzip header inside a payload, which is no record.
    inner = gzip.compress(b"not a record " * 9, 0)
    records = [record_bytes("response", i, None, None, "00" * 20, inner * (i % 3) + b"p" * (i * 37 % 900), "d") for i in range(60)]
    data, starts = b"".join(records), []
    for record in records:
        starts.append(sum(map(len, records[: len(starts)])))
    for step in (1, 7, 100, 1000, len(data)):
        ranges = range(0, len(data), step) if step > 1 else range(0, 900)
        found = [at for a in ranges for at, _ in records_in_range(pa.BufferReader(data), a, a + step, 2048)]
        assert found == [s for s in starts if step > 1 or s < 900]


def test_empty_table(spark, scratch):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert read_archives(write_archives(pages, f"{scratch}/none")).collect() == []
