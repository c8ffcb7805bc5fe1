"""Groups of linked items: connected components, and links inside groups of any size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillfold.session import new_work_path, write_and_reload

LINKS = "node long, n_links long, root long"
FREQUENT = 1000
SHARE = 200


def with_totals(rows: DataFrame, keys: list[str], at_most: int, at_least: int = 1, **totals: Column) -> DataFrame:
    """``rows`` with totals over all rows of the same ``keys``, which are not null.

    Rows of a key that has fewer than ``at_least`` rows are left out. Rows of a frequent key are
    dealt over many tasks by their content, and its totals are repeated for each share. Frequent
    is what has over ``SHARE`` rows and over a thousandth of ``at_most``, an upper bound on the
    number of rows: fewer than a thousand keys, so these are broadcast.
    """
    limit = max(at_most // FREQUENT, SHARE)
    found = rows.groupBy(*keys).agg(
        *(total.alias(name) for name, total in totals.items()),
        F.ceil(F.count("*") / limit).alias("shares"),
        F.count("*").alias("held"),
    )
    found = found.where(F.col("held") >= at_least).drop("held")
    frequent = F.broadcast(found.where("shares > 1").select(*keys, "shares"))
    share = F.pmod(F.xxhash64(*rows.columns), F.coalesce("shares", F.lit(1)))
    dealt = rows.join(frequent, keys, "left").withColumn("share", share).drop("shares")
    repeated = found.withColumn("share", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1))).drop("shares")
    return dealt.join(repeated, [*keys, "share"]).drop("share")


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (smallest node reachable) for every node of the links (``a``, ``b``).

    Large and small stars alternate: each node hands its smallest neighbour first to the larger
    neighbours, then to the smaller ones. The number of rounds grows with the logarithm of the
    longest chain. Every round is written to the shared folder, so lineage stays short. Nodes
    that link only to themselves may be given and are their own root. A node with very many
    neighbours is spread over tasks.
    """
    spark = edges.sparkSession

    def saved(pairs: DataFrame) -> tuple[DataFrame, tuple]:
        pairs = write_and_reload(pairs.distinct(), new_work_path(spark, "links"))
        return pairs, tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    pairs, before = saved(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    alone = pairs.where("a = b").select("a", "b")
    while True:
        both = pairs.where("a != b").unionByName(pairs.where("a != b").select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = with_totals(both, ["a"], 2 * before[0], low=F.min("b")).where("b > a")
        large, (n_large, _) = saved(nearest.select(F.col("b").alias("a"), F.least("low", "a").alias("b")))
        small = with_totals(large, ["a"], n_large, low=F.min("b"))
        ends = F.when(F.col("b") != F.col("low"), F.array("a", "b")).otherwise(F.array("a"))
        pairs, after = saved(small.select(F.explode(ends).alias("a"), F.col("low").alias("b")))
        if after == before:
            break
        before = after
    roots = pairs.unionByName(pairs.select(F.col("b").alias("a"), "b")).unionByName(alone)
    return roots.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root"))


def block_pairs(members: DataFrame, item: str) -> DataFrame:
    """``members`` dealt to tasks that together compare every pair of a group.

    The column ``blocks`` says into how many blocks the member's group is cut. Each pair of
    blocks is one task, named by the columns ``block_a`` and ``block_b``; ``own_block`` is the
    member's own. A member is repeated once for each block of its group.
    """
    own, other = F.col("own_block"), F.col("other_block")
    return (
        members.withColumn("own_block", F.pmod(F.xxhash64(item), F.col("blocks")))
        .withColumn("other_block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .withColumns({"block_a": F.least(own, other), "block_b": F.greatest(own, other)})
        .drop("blocks", "other_block")
    )


def link_summary(linked: np.ndarray, nodes: np.ndarray, weights: np.ndarray) -> dict[str, np.ndarray]:
    """Per node of a symmetric link matrix: the weight of its links and its smallest reachable node."""
    linked = linked.copy()
    np.fill_diagonal(linked, False)
    roots = nodes.copy()
    a, b = np.nonzero(linked)
    while len(a):
        lower = roots.copy()
        np.minimum.at(lower, a, roots[b])
        if (lower == roots).all():
            break
        roots = lower
    return {"node": nodes, "n_links": linked @ weights, "root": roots}


def settled(summaries: DataFrame) -> DataFrame:
    """Sum the links that different tasks found for a node, and join their partial groups."""
    saved = write_and_reload(summaries, new_work_path(summaries.sparkSession, "summaries"))
    totals = saved.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    return totals.join(components(saved.select(F.col("node").alias("a"), F.col("root").alias("b"))), "node")
