import hashlib
import random

import corpus_pipeline


def words(rng, n):
    return " ".join(f"w{rng.randrange(5000)}" for _ in range(n))


def test_each_stage_decides_and_the_next_one_sees_it(spark, scratch):
    rng = random.Random(7)
    passage = words(rng, 60)
    rows = [(i, words(rng, 200), "en", f"s{i % 4}", 1) for i in range(60)]
    rows += [(100 + i, rows[i][1] + " end", "en", "s1", 1) for i in range(5)]  # near copies
    rows += [(200 + i, f"{words(rng, 150)}\n{passage}", "en", "s2", 1) for i in range(4)]
    rows += [(300, "too short", "en", "s0", 1), (301, None, None, None, None), (302, "### " * 90, "en", "s3", 1)]
    rows += [(None, words(rng, 100), "en", None, 1), (7, rows[7][1], "en", "s3", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch}/documents.parquet")
    seen = [docs]
    for _, stage in corpus_pipeline.STAGES:
        seen.append(stage(spark, seen[-1], scratch).persist())
    good, single, cut, mixed, ids = seen[1:]
    assert all(s.columns == docs.columns for s in seen[:-1])
    clean = sorted([*range(60), *range(200, 204)])

    def in_order(frame):
        return sorted(r.doc_id for r in frame.collect() if r.doc_id is not None)

    assert in_order(good) == sorted([*clean, 7, *range(100, 105)]) and good.where("doc_id is null").count() == 1
    assert in_order(single) == clean and single.where("doc_id is null").count() == 1
    holders = {r.doc_id for r in cut.collect() if passage in r.text}
    assert holders == {200} and in_order(cut) == clean
    assert all(r.n_chars == len(r.text) for r in cut.collect() + mixed.collect())
    n_words = [sum(len(r.text.split()) for r in s.collect()) for s in (cut, mixed)]
    assert abs(n_words[0] - n_words[1]) < 0.05 * n_words[0]
    texts = sorted(hashlib.sha256(r.text.encode()).hexdigest() for r in mixed.collect())
    assert sorted(r.decoded_sha256 for r in ids.collect()) == texts
    assert corpus_pipeline.run(spark, scratch).count() == len(texts)


def test_columns_of_any_name_pass_through(spark, scratch):
    names = ["kept", "n_words", "ranges", "size", "key", "part", "node", "others", "mix_shard", "quality_host"]
    rng = random.Random(8)
    rows = [(i, words(rng, 80), "s", *(f"{name} {i}" for name in names)) for i in range(6)]
    docs = spark.createDataFrame(rows, ", ".join(["doc_id long", "text string", "source string", *(f"{n} string" for n in names)]))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        assert docs.columns == ["doc_id", "text", "source", *names]
        for row in docs.collect():
            assert [row[n] for n in names] == [f"{n} {row.doc_id}" for n in names]


def test_empty_documents(spark, scratch):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, scratch)
        assert docs.collect() == []
