"""Tree of the openings that conversations share, to see what storing or computing them once would save.

Turns are replaced by fixed-length codes, and conversations are sorted by their sequences of
codes and cut into shards. Each shard builds a ternary search tree over its sequences, the
median one first so that it stays balanced, and sums up its nodes in one pass from the last to
the first. A node whose conversations lie in several shards is summed from its parts. The parts
add up because each node is counted as a child, and its text once, by the first shard that has
it, and as a leaf by the last one.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillfold.llm.texts import bound_batches
from tillfold.session import new_work_path, write_and_reload

SHARD_TURNS = 1_000_000
NODES = (
    "shard long, key binary, parent_key binary, conv_id long, depth long, parent_conv_id long, n_convs long,"
    " n_children long, n_leaves long, saved_tokens long, ends_sha256 string, ends binary"
)
SUMS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
RESULT = ("conv_id", "depth", "parent_conv_id", *SUMS, "ends_sha256")


def encode_turns(
    turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """One row per conversation: ``conv_id`` and ``turns`` in order, each a ``code`` and a ``size`` in characters.

    Turns have the same code if role and text are equal; null is empty. Turns without a number
    come first, ties are ordered by code. Rows without a conversation are ignored, other columns too.
    Texts are not shuffled, but the codes of one conversation, 20 bytes a turn, must fit a task.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col))
    code = F.substring(F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)), 1, 16)
    coded = turns.where(F.col(conv_col).isNotNull()).select(
        F.col(conv_col).cast("long").alias("conv_id"),
        F.struct(F.col(turn_col).alias("turn"), code.alias("code"), F.length(text).alias("size")).alias("one"),
    )
    ordered = F.transform(F.sort_array(F.collect_list("one")), lambda t: F.struct(t["code"].alias("code"), t["size"].alias("size")))
    return coded.groupBy("conv_id").agg(ordered.alias("turns"))


class TurnTree:
    """Ternary search tree: a node has the nodes of lower and higher turns beside it and one tree of next turns below.

    Node 0 is the root, before any turn. Nodes are numbered as they are made, so parents come before children.
    """

    def __init__(self) -> None:
        self.code, self.lower, self.higher, self.below, self.parent, self.size, self.depth = (array("q", [0]) for _ in range(7))

    def insert(self, codes: list[int], sizes: list[int]) -> int:
        """The node where the sequence ends."""
        at = 0
        for code, size in zip(codes, sizes):
            parent, side, last = at, self.below, at
            at = side[last]
            while at and self.code[at] != code:
                side, last = (self.lower if code < self.code[at] else self.higher), at
                at = side[last]
            if not at:
                at = side[last] = len(self.code)
                for column, value in zip(
                    (self.code, self.lower, self.higher, self.below, self.parent, self.size, self.depth),
                    (code, 0, 0, 0, parent, size, self.depth[parent] + 1),
                ):
                    column.append(value)
        return at

    def path(self, node: int) -> list[int]:
        """The nodes from the root to ``node``."""
        nodes = [node]
        while node:
            nodes.append(node := self.parent[node])
        return nodes[::-1]


def median_first(size: int) -> Iterator[int]:
    """All places below ``size``, the middle one first, then the middles of both halves, and so on."""
    spans = [(0, size)]
    for low, high in spans:
        if low < high:
            middle = (low + high) // 2
            yield middle
            spans += [(low, middle), (middle + 1, high)]


def shard_nodes(shard: pa.Table, schema: pa.Schema) -> pa.Table:
    """The nodes of one shard's tree as ``NODES``, with a ``key`` where other shards have a part of the node.

    ``before`` and ``after`` are the depths down to which the neighbouring shards share the
    first and the last sequence; -1 without a neighbour.
    """
    shard = shard.sort_by("place").combine_chunks()
    convs = shard["conv_id"].to_numpy()
    paths, sizes = shard["path"].chunk(0), shard["sizes"].chunk(0)
    edges = np.r_[0, np.cumsum(pc.list_value_length(paths).to_numpy(zero_copy_only=False))].tolist()
    words = paths.flatten().dictionary_encode()
    ordered = pc.sort_indices(words.dictionary).to_numpy()
    rank = np.argsort(ordered)
    codes = rank[words.indices.to_numpy()].tolist()
    sizes = sizes.flatten().to_pylist()

    starts = [i for i in range(len(convs)) if not i or codes[edges[i] : edges[i + 1]] != codes[edges[i - 1] : edges[i]]]
    tree, ended = TurnTree(), [0] * len(starts)
    for k in median_first(len(starts)):
        span = slice(edges[starts[k]], edges[starts[k] + 1])
        ended[k] = tree.insert(codes[span], sizes[span])

    count = len(tree.code)
    members, lowest = array("q", bytes(8 * count)), array("q", [np.iinfo(np.int64).max]) * count
    children, leaves, saved = (array("q", bytes(8 * count)) for _ in range(3))
    ends: dict[int, tuple[int, int]] = {}
    for node, first, last in zip(ended, starts, [*starts[1:], len(convs)]):
        ends[node], members[node], lowest[node] = (first, last), last - first, convs[first:last].min()
    before, after = shard["before"][0].as_py(), shard["after"][0].as_py()
    begun, open_ = set(tree.path(ended[0])[: before + 1]), set(tree.path(ended[-1])[: after + 1])
    for node in range(count - 1, -1, -1):
        leaves[node] += not tree.below[node] and node not in open_
        saved[node] += (members[node] - (node not in begun)) * tree.size[node]
        if node:
            up = tree.parent[node]
            members[up] += members[node]
            lowest[up] = min(lowest[up], lowest[node])
            children[up] += node not in begun
            leaves[up] += leaves[node]
            saved[up] += saved[node]

    keys: dict[int, bytes] = {}
    for path in (tree.path(ended[0])[: before + 1], tree.path(ended[-1])[: after + 1]):
        spelled = hashlib.sha256()
        for node in path:
            if node:
                spelled.update(words.dictionary[ordered[tree.code[node]]].as_py())
            keys[node] = spelled.digest()

    def joined(node: int) -> bytes:
        first, last = ends.get(node, (0, 0))
        return ",".join(map(str, convs[first:last].tolist())).encode()

    none = hashlib.sha256().hexdigest()
    parents = [None, *tree.parent[1:]]
    columns = {
        "shard": [shard["shard"][0].as_py()] * count,
        "key": [keys.get(node) for node in range(count)],
        "parent_key": [keys.get(up) for up in parents],
        "conv_id": lowest,
        "depth": tree.depth,
        "parent_conv_id": [None if up is None or up in keys else lowest[up] for up in parents],
        "n_convs": members, "n_children": children, "n_leaves": leaves, "saved_tokens": saved,
        "ends_sha256": [None if node in keys else hashlib.sha256(joined(node)).hexdigest() if node in ends else none for node in range(count)],
        "ends": [joined(node) if node in keys and node in ends else None for node in range(count)],
    }
    return pa.Table.from_arrays([pa.array(columns[f.name], f.type) for f in schema], schema=schema)


def common_turns(a: Column, b: Column) -> Column:
    """How many turns two sequences have in common from their start; -1 if one of them is missing."""
    differ = F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), F.lit(False))
    return F.coalesce(F.when(differ > 0, differ - 1).otherwise(F.size(a)), F.lit(-1)).cast("int")


def in_shards(encoded: DataFrame, shard_turns: int) -> DataFrame:
    """Conversations sorted by their turns and cut into shards, with what the neighbouring shards share."""
    spark = encoded.sparkSession
    rows = encoded.select("conv_id", F.col("turns.code").alias("path"), F.col("turns.size").alias("sizes"))
    rows = write_and_reload(rows, new_work_path(spark, "codes"))  # read three times below
    total = rows.agg(F.sum(F.size("path") + 1)).first()[0] or 0
    shards = max(int(total // shard_turns) + 1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    rows = rows.repartitionByRange(shards, "path", "conv_id").sortWithinPartitions("path", "conv_id")
    rows = write_and_reload(rows.withColumn("place", F.monotonically_increasing_id()), new_work_path(spark, "shards"))
    rows = rows.withColumn("shard", F.shiftright("place", 33))
    order = Window.orderBy("shard")  # over one row for each shard
    edges = rows.groupBy("shard").agg(F.min_by("path", "place").alias("first"), F.max_by("path", "place").alias("last")).select(
        "shard",
        common_turns(F.lag("last").over(order), F.col("first")).alias("before"),
        common_turns(F.lead("first").over(order), F.col("last")).alias("after"),
    )
    return rows.join(F.broadcast(edges), "shard")


def ends_digests(parts: DataFrame) -> DataFrame:
    """SHA-256 of the conversations that end at a node, over its parts in order; parts are streamed, never gathered."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, digest = None, None
        for batch in batches:
            done = []
            for next_key, ends in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if next_key == key:
                    digest.update(b"," + ends)
                    continue
                if key is not None:
                    done.append((key, digest.hexdigest()))
                key, digest = next_key, hashlib.sha256(ends)
            yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in done], pa.binary()), pa.array([d for _, d in done], pa.string())], names=["key", "ends_sha256"])
        if key is not None:
            yield pa.RecordBatch.from_arrays([pa.array([key], pa.binary()), pa.array([digest.hexdigest()])], names=["key", "ends_sha256"])

    ordered = parts.where("ends IS NOT NULL").repartition("key").sortWithinPartitions("key", "shard")
    return ordered.select("key", "ends").mapInArrow(run, "key binary, ends_sha256 string")


def prefix_tree(encoded: DataFrame, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row per distinct opening of the conversations that ``encode_turns`` returns, the empty one included.

    ``conv_id`` is the smallest conversation that begins so, ``parent_conv_id`` that of the opening
    without its last turn, ``n_convs`` how many begin so, ``n_children`` the distinct next turns,
    ``n_leaves`` the openings below (or itself) that nothing continues. ``saved_tokens`` are the
    characters, from here down, that need not be stored again for conversations after the first.
    ``ends_sha256`` digests the ids, ascending and joined by commas, of conversations that end here.
    Conversations without turns end at the empty opening. No conversations, no rows.
    """
    bound_batches(encoded.sparkSession)
    schema = to_arrow_schema(StructType.fromDDL(NODES))
    nodes = in_shards(encoded, shard_turns).groupBy("shard").applyInArrow(lambda shard: shard_nodes(shard, schema), NODES)
    nodes = write_and_reload(nodes, new_work_path(encoded.sparkSession, "nodes"))
    parts, whole = nodes.where("key IS NOT NULL"), nodes.where("key IS NULL")

    merged = parts.groupBy("key").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("parent_key").alias("parent_key"),
        *[F.sum(name).alias(name) for name in SUMS],
    )
    names = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    merged = merged.join(names, "parent_key", "left").join(ends_digests(parts), "key", "left")
    merged = merged.withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))

    # Very many openings continue one that shards share; they look it up by shard.
    by_shard = parts.select("shard", F.col("key").alias("parent_key")).join(names, "parent_key")
    below = whole.where("parent_key IS NOT NULL").drop("parent_conv_id").join(by_shard, ["shard", "parent_key"])
    settled = whole.where("parent_key IS NULL")
    return settled.select(*RESULT).unionByName(below.select(*RESULT)).unionByName(merged.select(*RESULT))
