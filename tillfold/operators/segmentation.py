"""Customer segmentation: RFM features, scaling, k-means, silhouette,
decision-tree explanations and a reproducible stratified split.

Heavy work runs on Spark: RFM is one partially aggregated group-by, k-means
runs all its starts in shared aggregate passes, trees are MLlib fits, silhouette distances are computed by executors over
a sample whose size is capped, and the split ranks customers inside small
(class, hash prefix) windows instead of one window per class.
"""

from __future__ import annotations

import math
from fractions import Fraction
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml.classification import DecisionTreeClassificationModel, DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillfold.functions.dates import as_invoice_time
from tillfold.functions.numbers import round_half_even
from tillfold.operators.kmeans import Start, assign, best_start, fit_kmeans_starts, fit_kmeans_sweep
from tillfold.session import new_work_path

FEATURES = ("Recency", "Frequency", "Monetary")
SILHOUETTE_SAMPLE = 10_000
SEED = 42


# ---------------------------------------------------------------- RFM


def rfm(
    df: DataFrame,
    customer: str = "CustomerID",
    date: str = "InvoiceDate",
    amount: str = "TotalAmount",
) -> DataFrame:
    """Recency, frequency and monetary value per customer.

    The snapshot is the latest invoice time over all rows (guest lines
    included) plus one day. Recency counts whole 24-hour periods from a
    customer's latest time to the snapshot (null without any readable time);
    Frequency counts lines; Monetary sums amounts, 0 when there are none.

    The group-by includes the null customer, so the snapshot is the maximum
    over the grouped rows. It is taken over whole grouped rows, and the null
    customer is told by its count, so that both branches share one shuffle.
    """
    t = as_invoice_time(F.col(date), df.schema[date].dataType)
    per = df.groupBy(F.col(customer).alias("CustomerID")).agg(
        F.max(t).alias("last"),
        F.count(F.lit(1)).alias("Frequency"),
        F.coalesce(F.sum(F.col(amount).cast("double")), F.lit(0.0)).alias("Monetary"),
        F.count(customer).alias("known"),
    )
    snapshot = per.agg(F.max(F.struct("last", "Frequency", "Monetary", "known", "CustomerID"))["last"].alias("latest"))
    # Whole elapsed days between two wall-clock times, no time zone involved.
    days = F.extract(F.lit("DAY"), F.col("latest") - F.col("last"))
    return (
        per.where("known > 0")
        .crossJoin(F.broadcast(snapshot))
        .select(
            F.col("CustomerID").cast("long").alias("CustomerID"),
            (days + 1).cast("long").alias("Recency"),
            F.col("Frequency").cast("long").alias("Frequency"),
            F.col("Monetary").cast("double").alias("Monetary"),
        )
    )


def standin_segments(features: DataFrame) -> DataFrame:
    """Threshold labels used to test models on known structure: 0 when
    Recency > 365, else 1 when Frequency < 40, else 2."""
    return features.where(F.col("Recency").isNotNull()).withColumn(
        "Cluster",
        F.when(F.col("Recency") > 365, 0).when(F.col("Frequency") < 40, 1).otherwise(2).cast("int"),
    )


def feature_stats(features: DataFrame, columns: Sequence[str] = FEATURES) -> dict[str, tuple[float | None, float | None]]:
    """Mean and population standard deviation of each feature."""
    row = features.agg(
        *[F.avg(F.col(c).cast("double")).alias(f"m_{c}") for c in columns],
        *[F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}") for c in columns],
    ).first()
    return {c: (row[f"m_{c}"], row[f"s_{c}"]) for c in columns}


def standardize_features(
    features: DataFrame,
    columns: Sequence[str] = FEATURES,
    stats: dict[str, tuple[float | None, float | None]] | None = None,
) -> DataFrame:
    """Z-score each feature with the population standard deviation, of these
    rows or as given by ``stats``.

    A constant feature becomes 0; nulls stay null and are left out of the
    statistics. The means and deviations come from one aggregate and are
    inlined as literals.
    """
    stats = feature_stats(features, columns) if stats is None else stats
    exprs = {}
    for c in columns:
        mean, std = stats[c]
        v = F.col(c).cast("double")
        if mean is None:
            exprs[c] = v
        elif not std:
            exprs[c] = F.when(v.isNotNull(), F.lit(0.0))
        else:
            exprs[c] = (v - F.lit(mean)) / F.lit(std)
    return features.select(*[exprs[c].alias(c) if c in exprs else F.col(c) for c in features.columns])


def segment_profile(labelled: DataFrame, label: str = "Cluster") -> DataFrame:
    """Customers and mean R, F, M (one decimal, half to even) per segment."""
    return (
        labelled.groupBy(F.col(label).cast("int").alias("Cluster"))
        .agg(
            F.count(F.lit(1)).alias("customers"),
            *[round_half_even(F.avg(F.col(c).cast("double")), 1).alias(c) for c in FEATURES],
        )
        .orderBy("Cluster")
    )


# ---------------------------------------------------------------- k-means


@dataclass
class KMeansFit:
    """The chosen k-means model and its scored, relabelled customers."""

    labels: DataFrame
    wcss: float
    centers: list[list[float]]
    seed: int
    starts: tuple = ()  # every start of the fit, for the convergence report


def _vectors(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return VectorAssembler(inputCols=list(columns), outputCol="features").transform(df)


def cached_for_fitting(df: DataFrame) -> DataFrame:
    """``df`` in memory (spilling to disk) for fits that pass over it many times."""
    cached = df.persist()
    cached.count()
    return cached


def kmeans(
    features: DataFrame,
    k: int = 3,
    columns: Sequence[str] = FEATURES,
    n_init: int = 10,
    seed: int = SEED,
    order_by: str | None = "Monetary",
) -> KMeansFit:
    """Euclidean k-means, best (lowest within-cluster sum of squares) of
    ``n_init`` k-means++ starts with seeds ``seed, seed + 1, ...``.

    Each start runs Lloyd iterations until no centroid moves (tolerance 0),
    so the result is converged: reassigning to the final centroids moves no
    point. All starts share every pass over one cached feature table (see
    ``operators.kmeans``). Clusters are renumbered by ascending centroid
    ``order_by``.
    """
    data = cached_for_fitting(features)
    starts = fit_kmeans_starts(data, columns, k=k, n_init=n_init, seed=seed)
    return labelled_by_best(data, starts, columns, seed, order_by)


def labelled_by_best(
    data: DataFrame, starts: Sequence[Start], columns: Sequence[str], seed: int = SEED, order_by: str | None = None
) -> KMeansFit:
    """The best of the fitted ``starts`` with every row of ``data`` labelled by
    it, clusters numbered by ascending centroid ``order_by``."""
    if not starts:
        return KMeansFit(labels=data.withColumn("Cluster", F.lit(None).cast("int")), wcss=0.0, centers=[], seed=seed)
    best = best_start(starts)
    centers = best.centers
    idx = list(columns).index(order_by) if order_by in columns else None
    ranking = sorted(range(len(centers)), key=lambda i: (centers[i][idx] if idx is not None else 0.0, i))
    relabel = {old: new for new, old in enumerate(ranking)}
    mapping = F.create_map(*[F.lit(x) for kv in relabel.items() for x in kv])
    scored = assign(data, columns, centers, out="__nearest")
    labels = scored.withColumn("Cluster", mapping[F.col("__nearest")].cast("int")).drop("__nearest")
    return KMeansFit(
        labels=labels, wcss=float(best.cost), centers=[centers[i] for i in ranking], seed=best.seed, starts=tuple(starts)
    )


def label_unscaled(
    features: DataFrame, fit: KMeansFit, stats: dict[str, tuple[float | None, float | None]]
) -> DataFrame:
    """``features`` with the ``Cluster`` that ``fit``, made on their z-scores by ``stats``, gives each row."""
    scaled = {c: f"__{c}" for c in stats}
    both = features.select("*", *[F.col(c).alias(z) for c, z in scaled.items()])
    both = standardize_features(both, list(scaled.values()), {z: stats[c] for c, z in scaled.items()})
    labels = labelled_by_best(both, fit.starts, list(scaled.values()), fit.seed, scaled.get("Monetary")).labels
    return labels.select(*features.columns, "Cluster")


KMEANS_STARTS_SCHEMA = "seed int, iterations int, wcss double, chosen boolean"


def kmeans_start_report(fit: KMeansFit) -> DataFrame:
    """One row per k-means start: its seed, the assignment passes it took to
    converge, its within-cluster sum of squares and whether it was chosen.
    Close costs across seeds mean the segmentation is stable; a wide spread
    means it depends on the start. The table has ``n_init`` rows."""
    rows = [(s.seed, s.iterations, float(s.cost), s.seed == fit.seed) for s in fit.starts]
    return fit.labels.sparkSession.createDataFrame(rows, KMEANS_STARTS_SCHEMA)


# ---------------------------------------------------------------- silhouette


def md5_rank_key(customer: Column, seed: int = SEED) -> Column:
    """Reproducible pseudo-random key: md5 hex of ``'<seed>:<id>'``."""
    return F.md5(F.concat(F.lit(f"{seed}:"), customer.cast("string")))


def silhouette(
    labelled: DataFrame,
    label: str = "Cluster",
    columns: Sequence[str] = FEATURES,
    customer: str = "CustomerID",
    sample: int = SILHOUETTE_SAMPLE,
    seed: int = SEED,
) -> DataFrame:
    """Mean Euclidean silhouette over at most ``sample`` customers.

    The sample is the ``sample`` customers with the smallest md5 key, so it
    does not depend on partitioning. The capped sample (a proven bound of
    ``sample`` rows of a few doubles) is broadcast; executors score their
    share of it with vectorised distance sums, so no pair rows are built.
    """
    spark = labelled.sparkSession
    pts = labelled.select(
        F.col(customer).alias("id"),
        F.col(label).cast("int").alias("label"),
        *[F.col(c).cast("double").alias(f"x{i}") for i, c in enumerate(columns)],
        md5_rank_key(F.col(customer), seed).alias("key"),
    )
    # Keys are spread evenly, so a bound on them leaves little more than the sample to sort.
    size, share = pts.count(), 1.2 * sample + 100
    while share < size:
        near = pts.where(F.col("key").isNull() | (F.col("key") <= f"{int(share / size * 16**12):012x}"))
        if near.count() >= sample:
            pts = near
            break
        share *= 2
    kept = pts.orderBy("key").limit(sample)
    rows = kept.select("label", *[f"x{i}" for i in range(len(columns))]).collect()
    n = len(rows)
    if n == 0:
        return spark.createDataFrame([(None, 0)], "silhouette double, customers bigint")
    import numpy as np

    labels = np.array([r[0] for r in rows], dtype=np.int64)
    xs = np.array([[float(v) for v in r[1:]] for r in rows], dtype=np.float64)
    if len(set(labels.tolist())) < 2:
        return spark.createDataFrame([(None, n)], "silhouette double, customers bigint")
    shared = spark.sparkContext.broadcast((labels, xs))
    parts = max(1, min(spark.sparkContext.defaultParallelism, n // 500 + 1))
    probes = spark.range(0, n, numPartitions=parts)

    def score(batches):
        import numpy as np
        import pandas as pd

        lab, pts_ = shared.value
        uniq = np.unique(lab)
        sizes = np.array([(lab == u).sum() for u in uniq], dtype=np.float64)
        for b in batches:
            ids = b["id"].to_numpy()
            out = np.empty(len(ids))
            for j0 in range(0, len(ids), 256):
                sel = ids[j0 : j0 + 256]
                d = np.sqrt(((pts_[sel, None, :] - pts_[None, :, :]) ** 2).sum(axis=2))
                sums = np.stack([d[:, lab == u].sum(axis=1) for u in uniq], axis=1)
                own = np.searchsorted(uniq, lab[sel])
                own_size = sizes[own]
                a = np.where(own_size > 1, sums[np.arange(len(sel)), own] / np.maximum(own_size - 1, 1), 0.0)
                means = sums / sizes
                means[np.arange(len(sel)), own] = np.inf
                bb = means.min(axis=1)
                m = np.maximum(a, bb)
                s = np.where((own_size > 1) & (m > 0), (bb - a) / np.where(m > 0, m, 1.0), 0.0)
                out[j0 : j0 + len(sel)] = s
            yield pd.DataFrame({"s": out})

    scores = probes.mapInPandas(score, "s double")
    return scores.agg(F.avg("s").alias("silhouette"), F.count(F.lit(1)).cast("long").alias("customers"))


# ---------------------------------------------------------------- trees


@dataclass
class TreeFit:
    model: DecisionTreeClassificationModel
    columns: tuple[str, ...]


def fit_tree(
    train: DataFrame,
    label: str = "Cluster",
    columns: Sequence[str] = FEATURES,
    max_depth: int = 3,
    max_bins: int = 256,
    seed: int = SEED,
) -> TreeFit:
    """Gini classification tree of depth at most ``max_depth``.

    MLlib tries at most ``max_bins − 1`` thresholds per feature, taken from
    quantiles, rather than every midpoint.
    """
    # The fit makes one pass per tree level plus one for the bins; the
    # training vectors are cached for those passes only.
    data = cached_for_fitting(_vectors(train, columns).withColumn("__label", F.col(label).cast("double")))
    model = DecisionTreeClassifier(
        featuresCol="features",
        labelCol="__label",
        maxDepth=max_depth,
        maxBins=max_bins,
        impurity="gini",
        seed=seed,
    ).fit(data)
    data.unpersist()
    return TreeFit(model=model, columns=tuple(columns))


def predict_tree(fit: TreeFit, df: DataFrame, out: str = "Predicted") -> DataFrame:
    scored = fit.model.transform(_vectors(df, fit.columns))
    return scored.withColumn(out, F.col("prediction").cast("int")).drop(
        "features", "prediction", "rawPrediction", "probability"
    )


def tree_nodes(fit: TreeFit) -> list[dict]:
    """The fitted tree's nodes (id, children, split, prediction), read from
    the model as MLlib saves it. A depth-limited tree has at most
    2^(depth+1) − 1 nodes."""
    spark = _active()
    path = new_work_path(spark, "tree-model")
    fit.model.write().overwrite().save(path)
    nodes = spark.read.parquet(f"{path}/data").collect()
    out = []
    for r in nodes:
        d = r.asDict(recursive=True)
        if "nodeData" in d:
            d = d["nodeData"]
        out.append(d)
    return out


def _active():
    from pyspark.sql import SparkSession

    return SparkSession.getActiveSession()


def tree_leaf_paths(fit: TreeFit) -> list[tuple[list[tuple[int, str, float]], int]]:
    """Root-to-leaf paths: list of (feature index, '<=' or '>', threshold)
    and the leaf's predicted class."""
    nodes = {n["id"]: n for n in tree_nodes(fit)}
    children = {c for n in nodes.values() for c in (n["leftChild"], n["rightChild"]) if c >= 0}
    root = next(i for i in nodes if i not in children)
    paths = []

    def walk(i, conds):
        n = nodes[i]
        if n["leftChild"] < 0:
            paths.append((conds, int(n["prediction"])))
            return
        f = n["split"]["featureIndex"]
        t = float(n["split"]["leftCategoriesOrThreshold"][0])
        walk(n["leftChild"], conds + [(f, "<=", t)])
        walk(n["rightChild"], conds + [(f, ">", t)])

    walk(root, [])
    return paths


def tree_rules(fit: TreeFit, train: DataFrame, label: str = "Cluster") -> DataFrame:
    """One row per leaf: its conditions as text, predicted class, training
    customers reaching it and their Gini impurity.

    Leaf membership is evaluated on the training rows with the same
    ``<=`` threshold tests the tree uses, in one aggregate.
    """
    paths = tree_leaf_paths(fit)
    names = fit.columns
    leaf_of = None
    meta = []
    for li, (conds, pred) in enumerate(paths):
        test = F.lit(True)
        for f, op, t in conds:
            v = F.col(names[f]).cast("double")
            test = test & ((v <= F.lit(t)) if op == "<=" else (v > F.lit(t)))
        leaf_of = F.when(test, F.lit(li)) if leaf_of is None else leaf_of.when(test, F.lit(li))
        meta.append(([f"{names[f]} {op} {t!r}" for f, op, t in conds], pred))
    spark = train.sparkSession
    per_class = (
        train.select(leaf_of.alias("leaf"), F.col(label).cast("int").alias("y"))
        .groupBy("leaf", "y")
        .count()
    )
    per_leaf = per_class.groupBy("leaf").agg(
        F.sum("count").alias("customers"),
        (F.lit(1.0) - F.sum(F.col("count") * F.col("count")) / (F.sum("count") * F.sum("count"))).alias("gini"),
    )
    leaves = spark.createDataFrame(
        [(i, c, p) for i, (c, p) in enumerate(meta)], "leaf int, conditions array<string>, Predicted int"
    )
    return (
        leaves.join(per_leaf, "leaf", "left")
        .select(
            "conditions",
            "Predicted",
            F.coalesce(F.col("customers"), F.lit(0)).cast("long").alias("customers"),
            F.col("gini").cast("double").alias("gini"),
        )
        .orderBy("conditions")
    )


# ---------------------------------------------------------------- split


def stratified_split(
    labelled: DataFrame,
    label: str = "Cluster",
    customer: str = "CustomerID",
    test_share: float = 0.2,
    seed: int = SEED,
    prefix_chars: int = 4,
) -> DataFrame:
    """80/20 split keeping each class's share, independent of partitioning.

    The test size T = ceil(share · n) is shared among classes by largest
    remainder (ties to the smaller class). Within a class the customers with
    the smallest md5 keys are tested. Ranks are computed inside
    (class, key prefix) windows plus each prefix's offset, so a large class
    never lands in one task.
    """
    keyed = labelled.withColumn("__key", md5_rank_key(F.col(customer), seed)).withColumn(
        "__y", F.col(label).cast("int")
    )
    sizes = {r["__y"]: r["count"] for r in keyed.groupBy("__y").count().collect()}
    n = sum(sizes.values())
    share = Fraction(str(test_share))
    total_test = math.ceil(share * n)
    quota = {}
    remainders = []
    for c in sorted(sizes, key=lambda v: (v is None, v)):
        whole, rest = divmod(total_test * sizes[c], n)
        quota[c] = whole
        remainders.append((-rest, c))
    left = total_test - sum(quota.values())
    for _, c in sorted(remainders, key=lambda r: (r[0], r[1] is None, r[1]))[:left]:
        quota[c] += 1
    quota = {c: q for c, q in quota.items() if c is not None}
    keyed = keyed.withColumn("__prefix", F.substring("__key", 1, prefix_chars))
    buckets = keyed.groupBy("__y", "__prefix").count()
    offsets = buckets.withColumn(
        "__offset",
        F.sum("count").over(
            Window.partitionBy("__y").orderBy("__prefix").rowsBetween(Window.unboundedPreceding, -1)
        ),
    ).select("__y", "__prefix", F.coalesce("__offset", F.lit(0)).alias("__offset"))
    places = F.create_map(*[F.lit(x) for kv in quota.items() for x in kv])[F.col("__y")] if quota else F.lit(0)
    ranked = keyed.join(offsets, ["__y", "__prefix"]).withColumn(
        "__rank",
        F.col("__offset") + F.row_number().over(Window.partitionBy("__y", "__prefix").orderBy("__key")),
    )
    return ranked.withColumn(
        "part", F.when(F.col("__rank") <= F.coalesce(places, F.lit(0)), "test").otherwise("train")
    ).drop("__key", "__y", "__prefix", "__offset", "__rank")


def accuracy(df: DataFrame, label: str = "Cluster", predicted: str = "Predicted") -> Column:
    """Aggregate: share of rows whose prediction equals the label."""
    return F.avg((F.col(label).cast("int") == F.col(predicted).cast("int")).cast("double"))


def tree_holdout(split: DataFrame, label: str = "Cluster") -> DataFrame:
    """Fit a segment tree on the 'train' part of ``split`` and score the
    'test' part: one row of train rows, test rows and test accuracy."""
    train = split.where(F.col("part") == "train")
    test = split.where(F.col("part") == "test")
    fit = fit_tree(train, label=label)
    scored = predict_tree(fit, test)
    counts = split.agg(
        F.count_if(F.col("part") == "train").cast("long").alias("train_rows"),
        F.count_if(F.col("part") == "test").cast("long").alias("test_rows"),
    )
    return counts.crossJoin(scored.agg(accuracy(scored, label=label).alias("accuracy")))


def k_sweep(features: DataFrame, ks: Sequence[int] = (2, 3, 4, 5), columns: Sequence[str] = FEATURES) -> DataFrame:
    """Within-cluster sum of squares and silhouette of k-means on the given
    (unscaled) features for each k; one small row per k. All fits share their
    passes over the data."""
    spark = features.sparkSession
    features = cached_for_fitting(features)
    starts = fit_kmeans_sweep(features, columns, ks, seed=SEED)

    def graded(k: int) -> tuple:
        fit = labelled_by_best(features, starts[k], columns)
        sil = silhouette(fit.labels, columns=columns).first()["silhouette"]
        return (int(k), float(fit.wcss), None if sil is None else float(sil))

    with ThreadPoolExecutor(max_workers=max(1, len(ks))) as pool:
        rows = list(pool.map(graded, ks))
    return spark.createDataFrame(rows, "k int, wcss double, silhouette double")
