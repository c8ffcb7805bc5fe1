import random

import numpy as np

from tillfold.llm.byte_strings import drop_repeated_strings, repeated_suffixes


def brute(rows, length):
    """Kept bytes per document, by a dictionary of every string's smallest document."""
    lowest = {}
    for doc, text in rows:
        data = (text or "").encode()
        for i in range(len(data) - length + 1):
            key = data[i : i + length]
            lowest[key] = min(lowest.get(key, doc), doc)
    found = {}
    for doc, text in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data) + 2, bool)
        for i in range(len(data) - length + 1):
            if lowest[data[i : i + length]] < doc:
                gone[i + 1 : i + 1 + length] = True
        spans = int((gone[1:] & ~gone[:-1]).sum())
        found[doc] = (len(data), int(gone.sum()), spans, bytes(b for i, b in enumerate(data) if not gone[i + 1]))
    return found


def test_kept_bytes_match_a_plain_search(spark):
    rng = random.Random(8)
    passages = ["".join(rng.choices("ab é\n😀xyz", k=rng.randrange(20, 160))) for _ in range(12)]
    texts = []
    for _ in range(250):
        parts = [rng.choice(passages) if rng.random() < 0.5 else "".join(rng.choices("abcdefgh ", k=rng.randrange(90))) for _ in range(rng.randrange(6))]
        texts.append("".join(parts) if rng.random() > 0.1 or not texts else rng.choice(texts))
    texts += ["", None, "se " * 2000, "se " * 40, "x" * 49, "x" * 50, "x" * 51]
    order = list(range(len(texts)))
    rng.shuffle(order)
    rows = [(order[i] * 7 - 100, t) for i, t in enumerate(texts)]
    frame = spark.createDataFrame([(d, t, 1) for d, t in rows], "doc_id long, text string, kept int")
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in drop_repeated_strings(frame).collect()}
    assert got == brute(rows, 50)


def test_rows_without_or_with_repeated_ids(spark):
    text = "the same fifty bytes and more stand in all of these rows here"
    frame = spark.createDataFrame([(None, text), (5, text), (5, text)], "doc_id long, text string")
    got = sorted((r.doc_id or 99, r.n_removed) for r in drop_repeated_strings(frame).collect())
    assert got == [(5, 0), (5, 0), (99, len(text))]
    assert drop_repeated_strings(frame.limit(0)).collect() == []


def test_suffixes_are_compared_through_the_whole_depth():
    content = b"abcdefghijklmnop-abcdefghijklmnoq-abcdefghijklmnop"
    at, docs = np.array([0, 17, 34]), np.array([3, 2, 1])
    assert repeated_suffixes(content, at, docs, 16).tolist() == [True, False, False]
    assert repeated_suffixes(content, at, docs, 15).tolist() == [True, True, False]
