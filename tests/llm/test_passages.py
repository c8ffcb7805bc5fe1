import random
import re

import numpy as np

from tillfold.llm import marks
from tillfold.llm.passages import drop_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute(rows, window):
    """Kept words per document, by a dictionary over all windows in reading order."""
    seen, kept = set(), {}
    for doc, text in sorted(rows, key=lambda r: r[0]):
        words = WORD.findall(text or "")
        gone = set()
        for i in range(len(words) - window + 1):
            run = tuple(words[i : i + window])
            if run in seen:
                gone |= set(range(i, i + window))
            seen.add(run)
        kept[doc] = [w for i, w in enumerate(words) if i not in gone]
    return kept


def made_up_texts(rng, n, symbols, pieces):
    """Invented texts that share passages, with some whole copies."""
    passages = [[rng.choice(symbols) for _ in range(rng.randrange(5, 90))] for _ in range(pieces)]
    texts = []
    for _ in range(n):
        parts = [rng.choice(passages) if rng.random() < 0.4 else [rng.choice(symbols) for _ in range(rng.randrange(40))] for _ in range(rng.randrange(6))]
        texts.append(" ".join(sum(parts, [])) if rng.random() > 0.1 or not texts else rng.choice(texts))
    return texts


def test_kept_words_match_a_plain_search(spark):
    rng = random.Random(9)
    texts = made_up_texts(rng, 300, [f"w{i}é" for i in range(60)] + ["\n", "\t,"], 12)
    texts += ["", None, "  \n", "again " * 5000, "again " * 30, "a\xa0b " * 25]
    order = list(range(len(texts)))
    rng.shuffle(order)
    rows = [(order[i] * 64, t) for i, t in enumerate(texts)]
    frame = spark.createDataFrame([(d, t, "x", -1) for d, t in rows], "doc_id long, text string, part string, n_words int")
    got = {r.doc_id: r for r in drop_repeated_passages(frame).collect()}
    expected = brute(rows, 20)
    assert len(got) == len(rows)
    for doc, text in rows:
        r = got[doc]
        assert WORD.findall(r.text or "") == expected[doc]
        assert r.n_words - r.n_removed == len(expected[doc]) and r.part == "x"
        assert (r.text is None) == (text is None)
        if not r.n_removed:
            assert r.text == text


def test_rows_without_or_with_repeated_ids(spark):
    text = " ".join(f"w{i}" for i in range(30))
    frame = spark.createDataFrame([(None, text), (5, text), (5, text)], "doc_id long, text string")
    got = sorted((r.doc_id or 99, r.n_removed) for r in drop_repeated_passages(frame).collect())
    assert got == [(5, 0), (5, 0), (99, 30)]
    assert drop_repeated_passages(frame.limit(0)).collect() == []


def test_rolling_hashes_and_marks():
    symbols = np.random.default_rng(1).integers(0, 3, 500).astype(np.uint64)
    for length in (1, 2, 7, 20, 50):
        hashes = marks.rolling_hashes(symbols, length)
        expected = [sum(int(s) * pow(marks.BASE, length - 1 - j, 1 << 64) for j, s in enumerate(symbols[i : i + length])) % (1 << 64) for i in range(500 - length + 1)]
        assert hashes.tolist() == expected
    low = marks.window_marks(symbols, 20, 8)
    grams = marks.window_marks(symbols, 8, 8)
    assert low.tolist() == [min(grams[i : i + 13].tolist()) for i in range(481)]
