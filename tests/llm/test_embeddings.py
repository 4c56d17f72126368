import numpy as np

from llm import embeddings
from llm.smallworld import SmallWorld


def reference(rows, cosine):
    """Links and groups by comparing all pairs."""
    sound = {i: np.array(v, float) for i, v in rows if v and all(x is not None and np.isfinite(x) for x in v) and any(v)}
    ids = [i for i in sound]
    near = {i: [] for i, _ in rows}
    for k, i in enumerate(ids):
        for j in ids[k + 1 :]:
            a, b = sound[i], sound[j]
            if len(a) == len(b) and a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= cosine:
                near[i].append(j)
                near[j].append(i)
    group = {}
    for root in sorted(near):
        stack = [root]
        while stack:
            i = stack.pop()
            if i not in group:
                group[i] = root
                stack += near[i]
    return {i: (len(near[i]), group[i], group[i] == i) for i in near}


def test_links_and_groups_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(40, 16))
    vectors = [centres[k % 40] * rng.uniform(0.5, 2) + rng.normal(size=16) * 0.12 for k in range(500)]
    rows = [(1000 - k, [float(np.float32(x)) for x in v]) for k, v in enumerate(vectors)]
    rows += [(2000 + k, rows[k % 3][1]) for k in range(30)]  # equal vectors
    rows += [(1, None), (2, []), (3, [0.0] * 16), (4, [None] + [1.0] * 15), (5, [float("nan")] * 16), (6, [float("inf")] + [1.0] * 15), (7, [1.0, 0.0]), (8, [2.0, 0.1])]
    table = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<float>, node string").repartition(4)
    found = embeddings.near_duplicates(table, 0.95).collect()
    assert len(found) == len(rows)
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found} == reference(rows, 0.95)


def test_repeated_rows_and_empty_table(spark):
    table = spark.createDataFrame([(3, [1.0, 2.0]), (3, [1.0, 2.0]), (4, [2.0, -1.0])], "vec_id long, embedding array<double>")
    found = sorted((r.vec_id, r.n_links, r.component_id) for r in embeddings.near_duplicates(table).collect())
    assert found == [(3, 1, 3), (3, 1, 3), (4, 0, 4)]
    assert embeddings.near_duplicates(table.limit(0)).count() == 0


def test_graph_recall():
    rng = np.random.default_rng(3)
    vectors = embeddings.unit(rng.normal(size=(3000, 24)))
    world = SmallWorld(vectors)
    assert [len(level) for level in world.levels] == [187, 3000]
    queries = embeddings.unit(vectors[:300] + rng.normal(size=(300, 24)) * 0.02)
    nodes, sims = world.search(queries.astype(np.float32), 48)
    best = nodes[np.arange(300), sims.argmax(1)]
    assert (best == (queries @ vectors.T).argmax(1)).mean() > 0.98


def test_graph_of_a_large_shard():
    rng = np.random.default_rng(5)
    vectors = embeddings.unit(rng.normal(size=(20_000, 16)))
    world = SmallWorld(vectors)
    assert [len(level) for level in world.levels] == [78, 1250, 20_000]
    query, node = world.within(embeddings.turned(vectors[:500], 0.96, rng), 0.95)
    assert len({(q, v) for q, v in zip(query.tolist(), node.tolist(), strict=True) if q == v}) >= 495


def test_beams_widen_no_further_than_the_audit_asks():
    class Counted(SmallWorld):
        """Misses everything with beams below 40."""

        def within(self, queries, cosine, width=32):
            tried.append(width)
            query, node = super().within(queries, cosine, width)
            return (query, node) if width >= 40 else (query[:0], node[:0])

    tried, rng = [], np.random.default_rng(7)
    vectors = embeddings.unit(rng.normal(size=(2000, 16)))
    world = Counted(vectors)
    query, node = embeddings._pairs(world, vectors, vectors[:300], 0.95)
    assert tried == [32, 48, 48]
    assert set(zip(query, node, strict=True)) == set(zip(*np.nonzero(vectors[:300] @ vectors.T >= 0.95), strict=True))
