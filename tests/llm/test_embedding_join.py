import numpy as np
import pytest

from tillfold.llm import embedding_join
from tillfold.llm.embedding_join import similar_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, node string"


def brute(rows):
    """Links and components by comparing all pairs in double precision."""
    units = {}
    for vec, value, label, _ in rows:
        x = np.array([np.nan if v is None else v for v in value or [0.0]], float)
        units[vec] = x / np.linalg.norm(x) if label is not None and np.isfinite(x).all() and x.any() else None
    labels, ids = {r[0]: r[2] for r in rows}, [r[0] for r in rows]
    near = {a: {b for b in ids if a != b and units[a] is not None and units[b] is not None and labels[a] == labels[b]
                and len(units[a]) == len(units[b]) and units[a] @ units[b] >= 0.98} for a in ids}
    found = {}
    for a in ids:
        seen, todo = {a}, [a]
        while todo:
            for b in near[todo.pop()] - seen:
                seen.add(b)
                todo.append(b)
        found[a] = (len(near[a]), min(seen), min(seen) == a)
    return found


@pytest.mark.parametrize("cell,block", [(4096, 1024), (12, 9)])
def test_links_match_all_pairs(spark, monkeypatch, cell, block):
    monkeypatch.setattr(embedding_join, "CELL_VECTORS", cell)  # small cells: many pivots
    monkeypatch.setattr(embedding_join, "BLOCK", block)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(25, 8))
    rows = []
    for i in range(400):
        value = centres[rng.integers(25)] + rng.normal(size=8) * rng.choice([0, 0.03, 0.08, 0.3])
        rows.append((int(i * 3), [float(np.float32(v)) for v in value], int(rng.integers(3)) if i % 40 else None, "x"))
    rows += [(2000, None, 1, "x"), (2001, [0.0] * 8, 1, "x"), (2002, [float("nan")] * 8, 1, "x"), (2003, [1.0, None], 1, "x"),
             (2004, [], 1, "x"), (2005, [float("inf")] * 8, 1, "x"), (2006, [1.0, 2.0], 1, "x"), (2007, [2.0, 4.0], 1, "x")]
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in similar_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == brute(rows)


def test_repeated_rows_and_empty_table(spark):
    frame = spark.createDataFrame([(7, [1.0, 0.0], 1, ""), (7, [1.0, 0.0], 1, ""), (3, [2.0, 0.0], 1, "")], SCHEMA)
    assert sorted(map(tuple, similar_vectors(frame).collect())) == [(3, 2, 3, True), (7, 2, 3, False), (7, 2, 3, False)]
    assert similar_vectors(frame.limit(0)).collect() == []


def test_few_vectors_are_copied_to_other_cells(spark, monkeypatch):
    """Vectors of separate clusters stay in their own cells, and links still equal all pairs."""
    from tillfold.llm import embedding_join, groups

    rng = np.random.default_rng(12)
    centers = rng.normal(size=(40, 16))
    vectors = np.repeat(centers, 30, axis=0) + rng.normal(scale=0.05, size=(1200, 16))
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    rows = [(i, v.tolist(), "a") for i, v in enumerate(vectors)]
    dealt = []
    monkeypatch.setattr(embedding_join, "CELL_VECTORS", 60)
    monkeypatch.setattr(groups, "block_pairs", lambda members, *rest, pairs=groups.block_pairs: dealt.append(members.count()) or pairs(members, *rest))
    got = embedding_join.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string"))
    want = (units @ units.T >= 0.98).sum(axis=1) - 1
    assert [r.n_links for r in got.orderBy("vec_id").collect()] == want.tolist()
    assert dealt[0] < 2.5 * len(rows)
