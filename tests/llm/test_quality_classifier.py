import os
import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from tillfold.llm import queries
from tillfold.llm.quality_classifier import fit_hinge, score_quality, train_quality_model


def test_held_out_labels_are_predicted(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    scored = queries.scored_documents(spark, tables)
    assert scored.count() == spark.read.parquet(f"{tables}/documents.parquet").count()
    judged = scored.join(spark.read.parquet(f"{tables}/labels.parquet"), "doc_id").where("held_out").toPandas()
    good, bad = judged[judged.quality == 1].score.to_numpy(), judged[judged.quality == 0].score.to_numpy()
    assert (good[:, None] > bad[None, :]).mean() > 0.9
    assert (judged.predicted == judged.quality).mean() > 0.9
    assert judged.score.between(0, 1).all()


def test_odd_texts_labels_and_single_classes(spark):
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choices(["fine", "words", "here"] if i % 2 else ["bad***", "junk!!"], k=30)), i % 2) for i in range(60)]
    rows += [(100, None, 1), (101, "", 0), (102, "fine", None), (103, "x" * 100_000, 5)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, label int")
    scores = {r.doc_id: r.score for r in score_quality(frame, train_quality_model(frame)).collect()}
    assert len(scores) == 64 and all(0 <= s <= 1 for s in scores.values())
    assert min(scores[i] for i in range(1, 60, 2)) > max(scores[i] for i in range(0, 60, 2))
    for label, low, high in ((1, 0.9, 1), (0, 0, 0.1), (None, 0.5, 0.5)):
        only = train_quality_model(frame.withColumn("label", F.lit(label).cast("int")))
        assert low <= only.scores([b"any"])[0] <= high
    assert score_quality(frame.limit(0), only).collect() == []


def test_words_whose_hashes_end_alike_keep_their_own_weights(spark):
    seen, number = {}, 100_000
    while (ending := xxhash.xxh3_64_intdigest(b"wx%d" % number) % (1 << 18)) not in seen:
        seen[ending] = number
        number += 1
    rows = [(2 * i + label, f"x{word} n{i + 100}", label) for i in range(60) for label, word in enumerate((seen[ending], number))]
    frame = spark.createDataFrame(rows, "doc_id long, text string, label int")
    scores = {r.doc_id: r.score for r in score_quality(frame, train_quality_model(frame)).collect()}
    assert min(scores[i] for i in range(1, 120, 2)) > max(scores[i] for i in range(0, 120, 2))


def test_hinge_machine_reaches_the_optimum():
    rng = np.random.default_rng(1)
    rows = [np.sort(rng.choice(12, 4, replace=False)) for _ in range(80)]
    signs = np.array([1.0 if 0 in r or 1 in r else -1.0 for r in rows])
    scale = rng.uniform(0.5, 2, 12)

    def loss(w, b):
        return (w @ w + b * b) / 2 + 0.1 * sum(max(0, 1 - s * (w[r] @ scale[r] + b)) for r, s in zip(rows, signs))

    weights, bias = fit_hinge(rows, signs, scale, cost=0.1, passes=300)
    best = loss(weights, bias)
    for _ in range(300):
        assert best <= loss(weights + rng.normal(size=12) * 0.01, bias + rng.normal() * 0.01) + 1e-6
