import random

import pytest
from pyspark.sql import functions as F

from tillfold.llm import mixture
from tillfold.llm.mixture import apportion, mix_sources, mixed_texts, source_targets, word_count


def test_apportionment_equals_dealing_one_by_one():
    rng = random.Random(1)
    for _ in range(300):
        weights = [rng.choice([0, 1, 3, 50, 1000]) * rng.random() for _ in range(rng.randrange(1, 12))]
        blocks = rng.randrange(300)
        given = [0] * len(weights)
        for _ in range(blocks if sum(weights) else 0):
            given[max(range(len(weights)), key=lambda i: (weights[i] / (2 * given[i] + 1), -i))] += 1
        assert apportion(weights, blocks) == given


def test_targets_stop_at_three_times_the_source():
    targets = source_targets({"a": 10, "b": 1000, "c": 500, None: 0}, {"a": 5, "b": 2, "c": 1, None: 5})
    assert targets["a"] == 30 and targets[None] == 0
    assert targets["b"] == pytest.approx(1480 * 2 / 3) and targets["c"] == pytest.approx(1480 / 3)


@pytest.mark.parametrize("shard", [500_000, 3000])
def test_sources_come_near_their_targets(spark, monkeypatch, shard):
    monkeypatch.setattr(mixture, "SHARD_WORDS", shard)
    rng = random.Random(5)
    rows = [(i, " ".join(f"w{k}" for k in range(rng.choice([0, 1, 30, 700]))), rng.choice(["a", "a", "a", "b", None]), "x") for i in range(400)]
    rows += [(None, None, "b", "x"), (5, "one two", "b", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, target string").withColumn("size", word_count(F.col("text")))
    mixed = mix_sources(docs, {"a": 1, "b": 2, None: 5})
    got = mixed.collect()
    assert len(got) == len(rows) and sorted(got, key=str) == sorted(mixed.repartition(7).collect(), key=str)
    for name in ("a", "b", None):
        own = [r for r in got if r.source == name]
        assert {r.source_size for r in own} == {sum(r.size for r in own)}
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, rel=0.02)
    assert all(0 <= r.taken <= 3 * r.size for r in got)
    texts = mixed_texts(mixed).collect()
    assert sum(len(r.text.split()) for r in texts) == sum(r.taken for r in got)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string, size long")
    assert mix_sources(docs, {}).collect() == []
