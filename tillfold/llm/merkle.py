"""Merkle manifest of a dataset: one root digest vouches for every row, and short proofs check rows.

Rows are the leaves of one tree for each group (say, a source), and the groups' roots are the
leaves of a last tree. Sixteen neighbours at a time are hashed together until one digest remains.
A row's proof lists, for each level up to the root, the digests beside its own.

Proofs come from pointer jumping. At first every inner node knows the digests beside it and its
parent. In each round a node takes over what the node that it points to knows, and then points
twice as far up, so a tree of any size takes few rounds. Rows share the proofs of the run of
neighbours that they are hashed with, so only one node for sixteen rows takes part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillfold.session import new_work_path, write_and_reload

FANOUT = 16
TOP = -1  # number of the tree over the groups
JOINED_ROWS = 4096  # nodes that look up one ancestor in one place


def row_digest(*columns: Column) -> Column:
    """SHA-256 of the values, each written as its length in bytes, a colon and its text; null is a dash."""
    texts = [column.cast("string") for column in columns]
    sizes = [F.octet_length(text).cast("string") for text in texts]
    return F.sha2(F.concat(*[F.coalesce(F.concat(n, F.lit(":"), t), F.lit("-")) for n, t in zip(sizes, texts)]), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf digest leads to by its proof; equal to the manifest's root if the row is unchanged."""
    return F.aggregate(proof, leaf, lambda own, step: F.sha2(F.concat(step["left"], own, step["right"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all digests of a proof, level by level and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def ranked(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with their place ``at`` in the given order, from 0, and the ``part`` of the order they were sorted in."""
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id())
    ordered = write_and_reload(ordered, new_work_path(rows.sparkSession, "ranked")).withColumn("part", F.shiftright("at", 33))
    parts = ordered.groupBy("part").agg(F.min("at").alias("first"), F.count("*").alias("size"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # over one row for each task
    parts = parts.select("part", (F.coalesce(F.sum("size").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    return ordered.join(F.broadcast(parts), "part").withColumn("at", F.col("at") + F.col("shift")).drop("shift")


def beside(kids: Column, i: Column) -> Column:
    """The digests to the left and to the right of the ``i``-th of a run of neighbours."""
    digests = F.transform(kids, lambda kid: kid["digest"])
    return F.struct(
        F.array_join(F.slice(digests, F.lit(1), i), "").alias("left"),
        F.array_join(F.slice(digests, i + 2, F.size(kids)), "").alias("right"),
    )


def hashed_together(nodes: DataFrame, level: int, fanout: int, *payload: str) -> DataFrame:
    """The next level of all trees: runs of ``fanout`` neighbours (``kids``) and the digest of each run.

    ``of`` is how many nodes the tree has on the level. A tree of a single leaf is that leaf.
    """
    kids = F.array_sort(F.collect_list(F.struct("at", "digest", *payload)), lambda a, b: F.signum(a["at"] - b["at"]).cast("int"))
    runs = nodes.groupBy("tree", "of", F.expr(f"at div {fanout}").alias("at")).agg(kids.alias("kids"))
    joined = F.array_join(F.transform("kids", lambda kid: kid["digest"]), "")
    return runs.select(
        F.concat_ws(":", "tree", F.lit(level), "at").alias("node"),
        "tree", "at", F.ceil(F.col("of") / fanout).alias("of"), (F.col("of") == 1).alias("lone"),
        F.when(F.col("of") == 1, joined).otherwise(F.sha2(joined, 256)).alias("digest"), "kids",
    )


def upper_levels(nodes: DataFrame, level: int, fanout: int) -> tuple[list[DataFrame], list[DataFrame]]:
    """Hash ``nodes`` together until every tree has one node; returns links to parents, by level, and the last nodes."""
    spark, links, tops = nodes.sparkSession, [], [nodes.where("of = 1")]
    widest = nodes.agg(F.max("of")).first()[0] or 0
    while widest > 1:
        level, widest = level + 1, -(-widest // fanout)
        runs = hashed_together(nodes.where("of > 1"), level, fanout, "node")
        runs = write_and_reload(runs, new_work_path(spark, "level"))
        links.append(
            runs.select("*", F.posexplode("kids").alias("i", "kid")).select(
                F.col("kid.node").alias("node"), F.col("node").alias("up"),
                F.array(beside(F.col("kids"), F.col("i"))).alias("steps"),
                F.when((F.col("of") == 1) & (F.col("tree") != TOP), F.col("digest")).alias("subroot"),
            )
        )
        nodes = runs.drop("kids", "lone")
        tops.append(nodes.where("of = 1"))
    return links, tops


def union(tables: list[DataFrame]) -> DataFrame:
    whole = tables[0]
    for table in tables[1:]:
        whole = whole.unionByName(table)
    return whole


def jumped_to_root(links: DataFrame, height: int, root: str, fanout: int, joined_rows: int) -> DataFrame:
    """``links`` whose steps lead from every node to the root.

    Under one ancestor at distance d are up to fanout**d nodes; beyond ``joined_rows`` they are
    dealt over copies of it.
    """
    distance = 1
    while distance < height:
        copies = max(1, fanout**distance // joined_rows)
        there, below = links.where(F.col("up") == root), links.where(F.col("up") != root)
        pointed = below.select(F.col("up").alias("over")).distinct()
        above = links.select(F.col("node").alias("over"), F.col("up").alias("next"), F.col("steps").alias("more"), F.col("subroot").alias("theirs"))
        above = above.join(pointed, "over").withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
        below = below.withColumn("copy", F.pmod(F.hash("node"), F.lit(copies)))
        moved = below.join(above, (below["up"] == above["over"]) & (below["copy"] == above["copy"])).select(
            "node", F.col("next").alias("up"), F.concat("steps", "more").alias("steps"), F.coalesce("subroot", "theirs").alias("subroot")
        )
        links = write_and_reload(there.unionByName(moved), new_work_path(links.sparkSession, "jumped"))
        distance *= 2
    return links


def manifest(
    leaves: DataFrame, digest_col: str = "leaf", group_col: str = "source", order_col: str = "doc_id",
    fanout: int = FANOUT, joined_rows: int = JOINED_ROWS,
) -> DataFrame:
    """``leaves`` with the digest of their group (``subroot``), that of all groups (``root``) and a ``proof`` each.

    ``leaves`` holds a digest for every row, not the content. Rows of a group are ordered by
    ``order_col``, nulls first and ties by digest; groups by their UTF-8 names, null first. A
    proof is an array of the digests to the ``left`` and ``right`` on each level; it is empty for
    a lone row. Other columns pass unchanged, but for those named like a result. No rows, no manifest.
    """
    leaves = leaves.drop("subroot", "root", "proof")
    given = leaves.select(
        F.col(group_col).alias("group"), F.col(order_col).alias("order"), F.col(digest_col).alias("digest"), F.struct("*").alias("row")
    )
    # Written first, since sorting by range reads its input twice, and digests cost a pass over all content.
    given = ranked(write_and_reload(given, new_work_path(leaves.sparkSession, "leaves")), "group", "order", "digest")
    # A group may hold most of the rows: it is counted by the parts that it was sorted in.
    spans = given.groupBy(F.col("group").alias("name"), F.col("part").alias("within")).agg(F.min("at").alias("first"), F.count("*").alias("size"))
    whole = Window.partitionBy("name")
    spans = spans.select("name", "within", F.min("first").over(whole).alias("tree"), F.sum("size").over(whole).alias("of"))
    given = given.join(spans, given["group"].eqNullSafe(spans["name"]) & (given["part"] == spans["within"]))
    given = given.select("tree", "of", (F.col("at") - F.col("tree")).alias("at"), "digest", "row")

    runs = write_and_reload(hashed_together(given, 1, fanout, "row"), new_work_path(leaves.sparkSession, "level"))
    links, tops = upper_levels(runs.drop("kids", "lone"), 1, fanout)
    groups = ranked(union(tops).select("node", "digest", "tree"), "tree").drop("tree", "part")
    groups = groups.withColumns({"tree": F.lit(TOP).cast("long"), "of": F.lit(groups.count())})
    top_links, root = upper_levels(groups, 0, fanout)
    root = union(root).first()
    links, height = links + top_links, len(links) + len(top_links)
    if links:
        above = jumped_to_root(union(links), height, root.node, fanout, joined_rows)
        above = above.select("node", "steps", F.col("subroot").alias("above"))
        runs = runs.join(above, "node", "left")
    else:
        runs = runs.withColumns({"steps": F.lit(None).cast("array<struct<left:string,right:string>>"), "above": F.lit(None).cast("string")})
    steps = F.coalesce("steps", F.array().cast("array<struct<left:string,right:string>>"))
    own = F.when(F.col("lone"), F.array().cast("array<struct<left:string,right:string>>")).otherwise(F.array(beside(F.col("kids"), F.col("i"))))
    return runs.select("*", F.posexplode("kids").alias("i", "kid")).select(
        "kid.row.*",
        F.coalesce("above", "digest").alias("subroot"),
        F.lit(root.digest if root else None).cast("string").alias("root"),
        F.concat(own, steps).alias("proof"),
    )
