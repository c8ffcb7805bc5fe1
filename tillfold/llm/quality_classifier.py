"""Text quality classifier: a linear support vector machine over naive Bayes features.

A text is the set of its word and word-shape n-grams. Each n-gram is scaled by the log ratio
of its rates in the two classes, counted over all labelled texts. A hinge-loss model over the
scaled indicators is fitted by dual coordinate descent on a bounded sample, and its margins
are turned into probabilities on texts that it has not seen.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillfold.llm.texts import bound_batches, map_texts, utf8_column
from tillfold.session import new_work_path, write_and_reload

SAMPLE = 12_000

# Shapes of characters: letters by case, digits as 0; runs of a letter shape are cut to two.
_SHAPE = bytes(
    0x41 if 0x41 <= b <= 0x5A else 0x61 if 0x61 <= b <= 0x7A or b >= 0x80 else 0x30 if 0x30 <= b <= 0x39 else b
    for b in range(256)
)


def shape(word: bytes) -> bytes:
    word = word.translate(_SHAPE)
    return word[:2] + b"~" + word[-3:]


def ngram_hashes(text: bytes) -> np.ndarray:
    """Sorted 64-bit hashes of the text's distinct words and of its distinct runs of one and two word shapes."""
    words = text.split()
    shapes = {word: shape(word) for word in {*words}}
    line = [shapes[word] for word in words]
    grams = {b"w" + word.lower() for word in shapes} | {*line} | {a + b" " + b for a, b in {*zip(line, line[1:])}}
    repeats = sum(map(eq, words, words[1:]))  # a word that follows itself is an n-gram of its own kind
    if repeats:
        grams.add(b"= %d" % min(9, 10 * repeats // len(words)))
    grams.add(b"words %d" % len(words).bit_length())
    return np.unique(np.fromiter(map(xxhash.xxh3_64_intdigest, grams), np.uint64, len(grams)))


def places(known: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Where those of ``hashes`` that are known stand in the sorted array ``known``."""
    at = np.searchsorted(known, hashes)
    inside = at < len(known)
    at = at[inside]
    return at[known[at] == hashes[inside]]


@dataclass
class QualityModel:
    known: np.ndarray  # sorted hashes of the n-grams that have a weight
    weights: np.ndarray
    bias: float
    slope: float
    offset: float

    def scores(self, texts: list[bytes]) -> np.ndarray:
        margins = np.array([self.weights[places(self.known, ngram_hashes(t))].sum() + self.bias for t in texts])
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.offset, -30, 30)))


def fit_hinge(rows: list[np.ndarray], signs: np.ndarray, scale: np.ndarray, cost: float = 0.1, passes: int = 12) -> tuple[np.ndarray, float]:
    """Weights and bias of the hinge-loss machine over scaled indicators, by dual coordinate descent."""
    rng = np.random.default_rng(11)
    values = [scale[row] for row in rows]
    norms = [float(v @ v) + 1.0 for v in values]
    weights, bias, dual = np.zeros(len(scale)), 0.0, np.zeros(len(rows))
    for _ in range(passes):
        for i in rng.permutation(len(rows)):
            row, value, sign = rows[i], values[i], signs[i]
            slope = sign * (weights[row] @ value + bias) - 1
            new = min(max(dual[i] - slope / norms[i], 0.0), cost)
            if new != dual[i]:
                step = (new - dual[i]) * sign
                weights[row] += step * value
                bias += step
                dual[i] = new
    return weights, bias


def fit_probability(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve from margins to labels, by Newton steps."""
    a, b = 1.0, 0.0
    n1, n0 = labels.sum(), (1 - labels).sum()
    goal = np.where(labels == 1, (n1 + 1) / (n1 + 2), 1 / (n0 + 2))
    inputs = np.stack([margins, np.ones(len(margins))])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a * margins + b, -30, 30)))
        gradient = inputs @ (p - goal) + np.array([1e-3 * (a - 1), 0])
        hessian = (inputs * np.maximum(p * (1 - p), 1e-6)) @ inputs.T + np.diag([1e-3, 1e-6])
        step = np.linalg.solve(hessian, gradient)
        step *= min(1.0, 2 / max(1e-9, np.abs(step).max()))
        a, b = a - step[0], b - step[1]
    return float(a), float(b)


def count_texts(read: DataFrame, known: np.ndarray) -> np.ndarray:
    """How many texts of label 0 and of label 1 hold each known n-gram."""
    shared = read.sparkSession.sparkContext.broadcast(known)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, len(shared.value)), np.int64)
        for batch in batches:
            for label, grams in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                counts[label, places(shared.value, np.frombuffer(grams, np.uint64))] += 1
        at = np.flatnonzero(counts.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(counts[0, at]), pa.array(counts[1, at])], names=["gram", "bad", "good"])

    parts = read.select("label", "grams").mapInArrow(count, "gram long, bad long, good long").groupBy("gram")
    totals = parts.agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")).toArrow()
    counts = np.zeros((2, len(known)))
    counts[:, totals["gram"].to_numpy()] = totals["bad"].to_numpy(), totals["good"].to_numpy()
    return counts


def train_quality_model(labelled: DataFrame, text_col: str = "text", label_col: str = "label", sample: int = SAMPLE) -> QualityModel:
    """Fit a model to texts labelled 1 (good) or 0.

    The machine is fitted on at most ``sample`` texts, those with the smallest content hashes,
    a fifth of which serve to turn margins into probabilities. The rates of its n-grams are
    counted over all labelled texts; other n-grams would get no weight, so they are not counted.
    Rows with other labels or none are ignored, null texts are empty. With fewer than two
    classes every text scores the share of good labels, or one half without labels.
    """
    bound_batches(labelled.sparkSession)
    rows = labelled.where(F.col(label_col).isin(0, 1)).select(
        F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("label"), F.xxhash64(text_col).alias("place")
    )

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [ngram_hashes(text).tobytes() for text in utf8_column(batch.column(0))]
            yield pa.RecordBatch.from_arrays([batch.column(1), batch.column(2), pa.array(found, pa.binary())], names=["label", "place", "grams"])

    # The texts are read once; what follows needs only their n-grams.
    read = write_and_reload(
        rows.mapInArrow(features, "label int, place long, grams binary"), new_work_path(labelled.sparkSession, "ngrams")
    )
    texts = {r.label: r.texts for r in read.groupBy("label").agg(F.count("*").alias("texts")).collect()}
    n_bad, n_good = texts.get(0, 0), texts.get(1, 0)
    if not (n_bad and n_good):
        share = 0.5 if n_bad == n_good else float(n_good > 0)
        return QualityModel(np.zeros(0, np.uint64), np.zeros(0), 0.0, 0.0, math.log((share + 0.01) / (1.01 - share)))

    # Content hashes are uniform, so those below this bound are about nine tenths of the
    # sample; equal texts count once there, however many copies there are.
    bound = min(int(2**64 * 0.9 * sample / (n_bad + n_good)), 2**64 - 1) - 2**63
    drawn = read.where(F.col("place") <= bound).dropDuplicates(["place", "label"]).collect()
    drawn = sorted(drawn, key=lambda r: (r.place, r.label))[:sample]
    labels = np.array([r.label for r in drawn])
    grams = [np.frombuffer(r.grams, np.uint64) for r in drawn]
    held = np.arange(len(drawn)) % 5 == 0
    fitted = [g for g, h in zip(grams, held) if not h]
    known = np.unique(np.concatenate([np.zeros(0, np.uint64), *fitted]))
    counts = count_texts(read, known)
    rates = (counts + 1) / (np.array([[n_bad], [n_good]]) + 2)
    ratio = np.log(rates[1] / rates[0])
    weights, bias = fit_hinge([places(known, g) for g in fitted], 2.0 * labels[~held] - 1, ratio)
    weights *= ratio
    margins = np.array([weights[places(known, g)].sum() + bias for g, h in zip(grams, held) if h])
    return QualityModel(known, weights, bias, *fit_probability(margins, labels[held]))


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``score`` of every document, from 0 to 1; null texts score as empty ones. Row-wise."""
    # As large as the n-grams of the sample; plain arrays travel to workers that lack this package.
    shared = docs.sparkSession.sparkContext.broadcast(tuple(vars(model).values()))

    def start():
        fitted = QualityModel(*shared.value)
        return lambda texts: {"score": fitted.scores(texts)}

    return map_texts(docs, "score double", start, id_col, text_col)
