import hashlib
import random

from tillfold.llm.prefix_tree import RESULT, encode_turns, prefix_tree


def expected(conversations):
    nodes = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            nodes.setdefault(turns[:depth], []).append(conv)
    rows = []
    for node, members in nodes.items():
        under = [other for other in nodes if other[: len(node)] == node]
        leaves = [u for u in under if not any(len(v) == len(u) + 1 and v[:-1] == u for v in under)]
        ended = ",".join(str(c) for c in sorted(members) if conversations[c] == node)
        rows.append((
            min(members), len(node), min(nodes[node[:-1]]) if node else None, len(members),
            sum(len(u) == len(node) + 1 for u in under), len(leaves),
            sum((len(nodes[u]) - 1) * len(u[-1][1]) for u in under if u), hashlib.sha256(ended.encode()).hexdigest(),
        ))
    return sorted(rows, key=repr)


def test_nodes_equal_a_plain_tree_whatever_the_shards(spark):
    rng = random.Random(5)
    # Turns made up for the test: few different ones, so that openings are shared and repeated.
    pool = [("user", "hi"), ("user", "é" * 9), ("assistant", "hi"), ("", ""), ("user", "long " * 2000)]
    conversations = {rng.randrange(10_000): tuple(rng.choices(pool, k=rng.randrange(1, 6))) for _ in range(250)}
    conversations |= {20_000 + i: (pool[0], pool[1]) for i in range(120)} | {-3: (pool[0],) * 300}
    rows = [
        (c, t, role or None, text or None, "x") for c, turns in conversations.items() for t, (role, text) in enumerate(turns)
    ] + [(None, 0, "user", "no conversation", "x")]
    rng.shuffle(rows)
    encoded = encode_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, path string"))
    turnless = spark.createDataFrame([(7777777, []), (-9, [])], encoded.schema)
    conversations |= {7777777: (), -9: ()}
    want = expected(conversations)
    for shard_turns in (1_000_000, 40):
        got = prefix_tree(encoded.unionByName(turnless), shard_turns)
        assert tuple(got.columns) == RESULT
        assert sorted(map(tuple, got.collect()), key=repr) == want


def test_empty_table(spark):
    assert prefix_tree(encode_turns(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))).collect() == []
