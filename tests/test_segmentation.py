import math
import random

import numpy as np

from tillfold.operators import segmentation as S
from tillfold.operators.columns import with_total_amount

LINES = "InvoiceNo long, CustomerID long, InvoiceDate string, Quantity long, UnitPrice double"


def test_rfm_against_hand_computed_values(spark):
    rows = [
        (1, 10, "1/2/2023 9:05", 2, 1.5),
        (1, 10, "1/2/2023 9:05", 2, 1.5),  # repeats count
        (2, 10, "2023-01-05 08:00:00", -1, 1.5),  # returns count
        (3, 11, "1/3/2023 9:00", None, 2.0),
        (4, 12, "unknown", 1, 1.0),  # no readable time
        (5, None, "1/10/2023 12:00", 1, 1.0),  # guest line sets the snapshot
    ]
    df = with_total_amount(spark.createDataFrame(rows, LINES))
    got = {r["CustomerID"]: r for r in S.rfm(df).collect()}
    # snapshot = 2023-01-11 12:00
    assert got[10]["Recency"] == 6 and got[10]["Frequency"] == 3 and got[10]["Monetary"] == 4.5
    assert got[11]["Recency"] == 8 and got[11]["Frequency"] == 1 and got[11]["Monetary"] == 0.0
    assert got[12]["Recency"] is None and got[12]["Frequency"] == 1
    assert None not in got


def _features(spark, n=60, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        c = i % 3
        rows.append((i, 10 + 200 * c + rnd.randint(0, 20), 5 + 20 * c + rnd.randint(0, 3), 50.0 * (c + 1) + rnd.random()))
    return spark.createDataFrame(rows, "CustomerID long, Recency long, Frequency long, Monetary double")


def test_standardize_uses_population_deviation(spark):
    df = _features(spark, n=9)
    out = S.standardize_features(df).toPandas()
    for c in ("Recency", "Frequency", "Monetary"):
        assert abs(out[c].mean()) < 1e-9
        assert math.isclose(float(np.sqrt((out[c] ** 2).mean())), 1.0, rel_tol=1e-9)


def test_kmeans_converged_and_ordered_by_spend(spark):
    df = _features(spark)
    fit = S.kmeans(S.standardize_features(df), k=3, n_init=3)
    pdf = fit.labels.toPandas()
    x = pdf[["Recency", "Frequency", "Monetary"]].to_numpy()
    lab = pdf["Cluster"].to_numpy()
    centers = np.array([x[lab == j].mean(axis=0) for j in range(3)])
    reassigned = np.argmin(((x[:, None, :] - centers[None]) ** 2).sum(axis=2), axis=1)
    assert (reassigned == lab).all()
    assert list(centers[:, 2]) == sorted(centers[:, 2])


def _brute_silhouette(x, lab):
    n = len(x)
    d = np.sqrt(((x[:, None, :] - x[None]) ** 2).sum(axis=2))
    s = []
    for i in range(n):
        own = lab == lab[i]
        if own.sum() == 1:
            s.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, lab == u].mean() for u in set(lab) if u != lab[i])
        m = max(a, b)
        s.append(0.0 if m == 0 else (b - a) / m)
    return float(np.mean(s))


def test_silhouette_matches_brute_force(spark):
    df = S.standin_segments(_features(spark, n=40))
    got = S.silhouette(df).first()
    pdf = df.toPandas()
    want = _brute_silhouette(pdf[["Recency", "Frequency", "Monetary"]].to_numpy(float), pdf["Cluster"].to_numpy())
    assert got["customers"] == 40
    assert math.isclose(got["silhouette"], want, rel_tol=1e-9)


def test_silhouette_single_cluster_is_null(spark):
    df = spark.createDataFrame([(1, 0, 1.0, 1.0, 1.0), (2, 0, 2.0, 2.0, 2.0)], "CustomerID long, Cluster int, Recency double, Frequency double, Monetary double")
    assert S.silhouette(df).first()["silhouette"] is None


def test_stratified_split_keeps_shares_and_is_reproducible(spark):
    df = S.standin_segments(_features(spark, n=90))
    a = S.stratified_split(df).toPandas()
    b = S.stratified_split(df).toPandas()
    assert a.sort_values("CustomerID")["part"].tolist() == b.sort_values("CustomerID")["part"].tolist()
    for _, g in a.groupby("Cluster"):
        assert abs((g["part"] == "test").mean() - 0.2) <= 1.0 / len(g) + 1e-9


def test_tree_learns_threshold_segments(spark):
    df = S.standin_segments(_features(spark, n=90))
    fit = S.fit_tree(df)
    scored = S.predict_tree(fit, df)
    acc = scored.agg(S.accuracy(scored)).first()[0]
    assert acc >= 0.95
    rules = S.tree_rules(fit, df).collect()
    assert sum(r["customers"] for r in rules) == 90


def test_silhouette_sample_is_the_smallest_keys_of_many_customers(spark):
    rows = [(i, i % 2, float(i % 2 * 50 + i % 7), 1.0, float(i % 11)) for i in range(3000)]
    df = spark.createDataFrame(rows, "CustomerID long, Cluster int, Recency double, Frequency double, Monetary double")
    least = df.orderBy(S.md5_rank_key(df["CustomerID"])).limit(60)
    got, want = S.silhouette(df, sample=60).first(), S.silhouette(least, sample=60).first()
    assert got["customers"] == want["customers"] == 60
    assert math.isclose(got["silhouette"], want["silhouette"], rel_tol=1e-9)
