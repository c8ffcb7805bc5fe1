import random

from tillfold.llm.queries import sized_documents
from tillfold.llm.token_counts import TokenCounter, count_tokens, read_model

POOL = [*"abcé  \n\t'sß中文日本😀1٣\x1c\x85▁​\x00", "the ", " and", "ing", "<s>", "      ", "aaaaaaa"]


def test_chunked_counts_equal_the_library(spark):
    rng = random.Random(1)
    counter = TokenCounter(read_model(), chunk=200, overlap=16)
    texts = ["".join(rng.choices(POOL if i % 3 else rng.sample(POOL, 3), k=rng.randrange(1500))) for i in range(1500)]
    assert counter.counts(texts) == [len(counter.library.encode(text)) for text in texts]


def test_huge_texts_without_any_stable_boundary():
    counter = TokenCounter(read_model())
    for text in ("a" * 200_000, " " * 150_000, "a" * 40_000 + " b" * 40_000):
        assert counter.counts([text]) == [len(counter.library.encode(text))]


def test_odd_rows_and_other_columns(spark, scratch):
    rows = [(1, None, 5), (1, "", 5), (None, "two words", 5), (2, "é" * 3, None), (2, "é" * 3, None), (3, "word " * 50_000, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    got = sorted(map(tuple, count_tokens(docs).collect()), key=repr)
    size = TokenCounter(read_model()).library
    want = [(i, len((t or "").encode()), len(size.encode(t or ""))) for i, t, _ in rows]
    assert got == sorted(want, key=repr)
    assert count_tokens(docs.limit(0)).collect() == []
    docs.write.parquet(f"{scratch}/documents.parquet")
    assert {r.doc_id for r in sized_documents(spark, scratch).where("over_limit").collect()} == {3}
