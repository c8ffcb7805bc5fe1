import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillfold.llm import groups, ngram_join
from tillfold.llm.ngram_join import choose_bands, overlaps, similar_documents


def shingles(text):
    words = (text or "").split()
    n = min(5, len(words))
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if words else set()


def brute(rows):
    """Links and classes by comparing all pairs."""
    sets = [shingles(t) for _, t in rows]
    links = {i: set() for i in range(len(rows))}
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and len(a & sets[j]) >= 0.8 * len(a | sets[j]):
                links[i].add(j)
                links[j].add(i)
    found = {}
    for i, (doc, _) in enumerate(rows):
        seen, todo = {i}, [i]
        while todo:
            for k in links[todo.pop()] - seen:
                seen.add(k)
                todo.append(k)
        found[doc] = (min(rows[k][0] for k in seen), len(links[i]))
    return found


def edited(rng, text, edits):
    words = text.split()
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(999)}"
    return " ".join(words)


@pytest.mark.parametrize("block, share", [(512, 200), (7, 3)])
def test_links_and_classes_match_all_pairs(spark, monkeypatch, block, share):
    monkeypatch.setattr(ngram_join, "BLOCK", block)  # small blocks cut groups across tasks
    monkeypatch.setattr(groups, "SHARE", share)  # and small shares the rows of one key
    rng = random.Random(6)
    seeds = [" ".join(f"w{rng.randrange(500)}" for _ in range(rng.randrange(60, 300))) for _ in range(40)]
    texts = seeds + [edited(rng, rng.choice(seeds[:8]), rng.randrange(4)) for _ in range(90)] + [seeds[0]] * 9
    texts += ["", None, "one two", "one two", " "]
    ids = rng.sample(range(1000), len(texts))
    rows = list(zip(ids, texts))
    got = similar_documents(spark.createDataFrame([(d, t, "z") for d, t in rows], "doc_id long, text string, node string")).collect()
    assert {r.doc_id: (r.class_id, r.n_links) for r in got} == brute(rows)
    assert all(r.kept == (r.doc_id == r.class_id) for r in got) and len(got) == len(rows)


def test_chosen_bands_reach_the_recall():
    bands, rows = choose_bands(0.8, 0.999, 128)
    assert bands * rows <= 128 and 1 - (1 - 0.8**rows) ** bands >= 0.999


def test_overlaps_are_intersection_sizes(monkeypatch):
    monkeypatch.setattr(ngram_join, "COLUMNS", 16)
    rng = np.random.default_rng(2)
    sets = [np.unique(rng.integers(0, 200, 60).astype(np.uint64)) for _ in range(9)]
    common = overlaps(sets)
    for i in range(9):
        for j in range(9):
            if i != j:
                assert common[i, j] == len(np.intersect1d(sets[i], sets[j]))


def test_components_of_long_chains_and_loops(spark):
    chain = [(i, i + 1) for i in range(0, 60)] + [(100, 100), (205, 201), (203, 205), (201, 203)]
    got = {r.node: r.root for r in groups.components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(61)} | {100: 100, 201: 201, 203: 201, 205: 201}


def test_totals_of_frequent_and_rare_keys(spark, monkeypatch):
    monkeypatch.setattr(groups, "SHARE", 10)
    rows = [(7, i) for i in range(400)] + [(7, 3)] * 5 + [(8, 1), (8, -2), (9, 4)]
    frame = spark.createDataFrame(rows, "key long, value long")
    got = groups.with_totals(frame, ["key"], len(rows), at_least=2, low=F.min("value")).collect()
    low = {7: 0, 8: -2}
    assert sorted((r.key, r.value, r.low) for r in got) == sorted((k, v, low[k]) for k, v in rows if k != 9)


def test_empty_table_and_rows_without_ids(spark):
    frame = spark.createDataFrame([(None, "a b c d e f"), (4, "a b c d e f")], "doc_id long, text string")
    assert sorted((r.doc_id or 99, r.class_id, r.n_links) for r in similar_documents(frame).collect()) == [(4, 4, 1), (99, 4, 1)]
    assert similar_documents(frame.limit(0)).collect() == []
