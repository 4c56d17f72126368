import random

import pytest
import xxhash

from llm import simhash
from llm.graphs import components


def reference_groups(nodes, linked):
    """Smallest member of each node's group, by plain search."""
    group = {}
    for root in sorted(nodes):
        stack = [root] if root not in group else []
        while stack:
            node = stack.pop()
            if node not in group:
                group[node] = root
                stack += [n for n in nodes if n not in group and linked(node, n)]
    return group


def reference_print(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_documents_are_grouped_like_brute_force(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", " \t\n", "Hello", "hello", "hello world", "É a b", "é a b"]
    for _ in range(12):
        base = rng.choices(words, k=300)
        texts.append(" ".join(base))
        for _ in range(6):  # made-up near copies, each a step from the last
            base = list(base)
            base[rng.randrange(300)] = "changed"
            texts.append("\n".join(base))
    docs = spark.createDataFrame([(i + 5, t, "x", i) for i, t in enumerate(texts)], "doc_id long, text string, fingerprint string, key int")
    prints = {i + 5: reference_print(t) for i, t in enumerate(texts)}
    expected = reference_groups(prints, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    found = simhash.near_duplicates(docs).collect()
    assert len(found) == len(texts)
    assert {r.doc_id: r.fingerprint % 2**64 for r in found} == prints
    assert {r.doc_id: r.component_id for r in found} == expected
    assert len(set(expected.values())) < len(texts)


@pytest.mark.parametrize("long_posting", [20_000, 5])
def test_links_hold_for_dense_and_long_postings(spark, monkeypatch, long_posting):
    rng = random.Random(4)
    center = rng.getrandbits(64)
    prints = {center} | {center ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(1, 7))) for _ in range(150)}
    prints |= {rng.getrandbits(64) for _ in range(50)}
    nodes = dict(enumerate(sorted(prints)))
    monkeypatch.setattr(simhash, "LONG_POSTING", long_posting)
    rows = spark.createDataFrame([(p - (p >> 63 << 64), i) for i, p in nodes.items()], "fingerprint long, doc long")
    found = {r.node: r.component for r in components(simhash.links(rows, 3)).collect()}
    expected = reference_groups(nodes, lambda a, b: (nodes[a] ^ nodes[b]).bit_count() <= 3)
    assert {i: found.get(i, i) for i in nodes} == expected


def test_empty_table_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "a b c d"), (1, "a b c d"), (2, "x y z")], "doc_id long, text string")
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
    assert sorted(r.component_id for r in simhash.near_duplicates(docs).collect()) == [1, 1, 2]


def test_components_of_paths_stars_and_cycles(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 240)] + [(1, 2), (2, 3), (3, 1), (5, 5), (None, 4)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    expected = {i: 100 for i in range(100, 141)} | {i: 7 for i in [7, *range(200, 240)]} | {1: 1, 2: 1, 3: 1}
    assert found == expected
