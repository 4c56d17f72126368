import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from llm import prefixtree
from llm.centroids import subtree_sums


def brute_force(conversations):
    """Nodes by listing the members of every beginning."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
        ends[tuple(turns)].append(conv)
    found = []
    for node, convs in members.items():
        below = [other for other in members if other[: len(node)] == node]
        children = sum(len(other) == len(node) + 1 for other in below)
        leaves = sum(not any(len(x) > len(other) and x[: len(other)] == other for x in below) for other in below)
        saved = sum((len(members[other]) - 1) * len(other[-1][1]) for other in below if other)
        parent = min(members[node[:-1]]) if node else None
        check = hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()
        found.append((min(convs), len(node), parent, len(convs), children, leaves, saved, check))
    return sorted(found, key=repr)


@pytest.mark.parametrize("block", [1, 40, 500_000])
def test_equals_brute_force(spark, block):
    rng = random.Random(4)
    # chat turns made up for this test
    conversations = {c: [(rng.choice("ua"), rng.choice(["hi", "hello", "", "ok é"])) for _ in range(rng.choice([1, 2, 3, 7]))] for c in range(120)}
    conversations |= {c: conversations[5] for c in range(200, 260)} | {300: [], 9: []}
    conversations |= {301: [("u", "deep")] * 80, 302: [("u", "deep")] * 50}
    rows = [(c, None if k == 0 else k, role or None, text or None, 1) for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "u", "lost", 1)], "conv_id int, turn int, role string, text string, node int").repartition(5)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id int")
    found = prefixtree.prefix_tree(turns, ids, block)
    assert sorted(map(tuple, found.collect()), key=repr) == brute_force(conversations)


def test_no_conversations(spark):
    assert prefixtree.prefix_tree(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0


def test_subtree_sums_of_any_forest():
    rng = np.random.default_rng(6)
    for n, reach in ((1, 1), (2000, 1), (2000, 5), (2000, 2000)):
        parent = np.full(n, -1)
        way = [0]
        for v in range(1, n):  # preorder: a parent is on the way to the node before
            way = way[: len(way) - rng.integers(0, min(reach, len(way)))] if rng.random() < 0.99 else []
            parent[v] = way[-1] if way else -1
            way.append(v)
        values = rng.integers(0, 100, (n, 2))
        sums, sizes = values.copy(), np.ones(n, int)
        for v in range(n - 1, 0, -1):
            if parent[v] >= 0:
                sums[parent[v]] += sums[v]
                sizes[parent[v]] += sizes[v]
        assert (subtree_sums(parent, np.arange(n) + sizes, values) == sums).all()
