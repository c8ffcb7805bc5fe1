import hashlib
import random

from pyspark.sql import functions as F

from tillfold.llm.merkle import folded_root, manifest, proof_digest, row_digest


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(*values):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climbed(digests, fanout):
    """The root over ``digests``, and for each of them the digests beside it on every level."""
    nodes, proofs = [(d, [i]) for i, d in enumerate(digests)], [[] for _ in digests]
    while len(nodes) > 1:
        runs = [nodes[i : i + fanout] for i in range(0, len(nodes), fanout)]
        for run in runs:
            for k, (_, leaves) in enumerate(run):
                for leaf in leaves:
                    proofs[leaf] += [d for j, (d, _) in enumerate(run) if j != k]
        nodes = [(sha("".join(d for d, _ in run)), [x for _, leaves in run for x in leaves]) for run in runs]
    return nodes[0][0], proofs


def expected(rows, fanout):
    groups = {}
    for row in sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0] is not None, r[0] or 0, leaf_of(*r))):
        groups.setdefault(row[1], []).append(row)
    inner = [climbed([leaf_of(*row) for row in members], fanout) for members in groups.values()]
    root, outer = climbed([subroot for subroot, _ in inner], fanout)
    return sorted(
        (repr(row[0]), leaf_of(*row), subroot, root, sha("".join(proof + above)))
        for members, (subroot, proofs), above in zip(groups.values(), inner, outer)
        for row, proof in zip(members, proofs)
    )


def proved(spark, rows, fanout, **options):
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    leaves = docs.select("doc_id", "source", row_digest(*[docs[c] for c in docs.columns]).alias("leaf"), F.lit(1).alias("at"))
    return manifest(leaves, fanout=fanout, **options)


def test_digests_and_proofs_equal_a_plain_tree(spark):
    rng = random.Random(3)
    sources = [None, "", "b", "é", "Z", "hot"] + [f"s{i}" for i in range(20)]
    rows = [(rng.randrange(400), rng.choice(sources + ["hot"] * 20), rng.choice([None, "", "é:1", "text"])) for _ in range(300)]
    rows += [(None, "b", "x"), (None, "b", "y"), (7, "alone", "z" * 100_000)] + [(5, "hot", "same")] * 3
    for fanout, options in ((2, {"joined_rows": 2}), (16, {})):
        got = proved(spark, rows, fanout, **options)
        assert got.columns == ["doc_id", "source", "leaf", "at", "subroot", "root", "proof"]
        got = got.select("*", proof_digest(F.col("proof")).alias("sha"), folded_root(F.col("leaf"), F.col("proof")).alias("folded")).collect()
        assert sorted((repr(r.doc_id), r.leaf, r.subroot, r.root, r.sha) for r in got) == expected(rows, fanout)
        assert all(r.folded == r.root for r in got)


def test_a_changed_row_does_not_verify(spark):
    got = proved(spark, [(i, "a", "text") for i in range(40)], 16)
    changed = F.when(F.col("doc_id") == 9, F.sha2(F.lit("other"), 256)).otherwise(F.col("leaf"))
    wrong = got.where(folded_root(changed, F.col("proof")) != F.col("root"))
    assert [r.doc_id for r in wrong.collect()] == [9]


def test_one_row_and_no_rows(spark):
    (row,) = proved(spark, [(1, None, "x")], 16).collect()
    assert row.leaf == row.subroot == row.root == leaf_of(1, None, "x") and row.proof == []
    assert proved(spark, [], 16).collect() == []
