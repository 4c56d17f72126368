"""Near-duplicate embedding vectors."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from llm.graphs import components, durable
from llm.smallworld import BEAM, DEGREE, SmallWorld

SHARD_ROWS = 200_000
SLICE_ROWS = 100_000
#: Shards let small tables use several cores too, but every further one is another search for half of all vectors.
LEAST_SHARDS = 4
AUDITED = 200
#: Single precision may miss a cosine by this much; what comes near is computed anew.
SLACK = 1e-5


def finite(vector: Column) -> Column:
    """Whether a vector is there, is not empty and has only finite components."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce((F.size(vector) > 0) & ~bad, F.lit(False))


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length one in double precision."""
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def stacked(column: pa.ChunkedArray) -> np.ndarray:
    return np.stack(column.to_numpy())


def _graph(shard: pa.Table) -> pa.Table:
    """One row per node of a shard's graph, in the graph's order, with its links on every level."""
    shard = shard.sort_by("node")
    shard = shard.take(np.random.default_rng(0).permutation(shard.num_rows))
    world = SmallWorld(unit(stacked(shard.column("vector"))))
    links = [b"".join(level[i].tobytes() for level in reversed(world.levels) if i < len(level)) for i in range(shard.num_rows)]
    return shard.append_column("place", pa.array(range(shard.num_rows), pa.int32())).append_column("links", pa.array(links, pa.binary()))


def _levels(links: list[bytes], degree_bytes: int) -> list[np.ndarray]:
    levels = []
    while size := sum(len(x) > degree_bytes * len(levels) for x in links):
        at = degree_bytes * len(levels)
        levels.append(np.frombuffer(b"".join(x[at : at + degree_bytes] for x in links[:size]), np.int32).reshape(size, -1))
    return levels[::-1]


def turned(vectors: np.ndarray, cosine: float, rng: np.random.Generator) -> np.ndarray:
    """Unit vectors turned away in a random direction, to the given cosine with what they were."""
    away = rng.normal(size=vectors.shape)
    away -= np.einsum("ij,ij->i", away, vectors)[:, None] * vectors
    size = np.linalg.norm(away, axis=1, keepdims=True)
    return cosine * vectors + math.sqrt(1 - cosine * cosine) * away / np.where(size > 0, size, 1)


def _misses(world: SmallWorld, nodes: np.ndarray, cosine: float, width: int) -> int:
    """How many of a sample of nodes are not found from a vector that barely links with them."""
    rng = np.random.default_rng(2)
    drawn = rng.permutation(len(nodes))[:AUDITED]
    query, node = world.within(turned(nodes[drawn], min(1.0, cosine + SLACK), rng), cosine - SLACK, width)
    return len(drawn) - (node == drawn[query]).sum()


def _pairs(world: SmallWorld, nodes: np.ndarray, queries: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """All pairs at `cosine` or above.

    Beams are widened until two audits find nothing missing: vectors made to link with nodes
    drawn at random, which also speaks for tables where links are rare, and queries compared
    with all nodes.
    """
    width, rng = BEAM, np.random.default_rng(1)
    while nodes.shape[1] > 1 and width < len(nodes) and _misses(world, nodes, cosine, width):
        width += width // 2
    while True:
        query, node = world.within(queries, cosine - SLACK, width)
        linked = np.unique(query)
        drawn = np.unique(np.concatenate([rng.permutation(linked)[:AUDITED], rng.permutation(len(queries))[:AUDITED]]).astype(int))
        true = (queries[drawn].astype(np.float32) @ world.vectors.T >= cosine + SLACK).sum()
        if np.isin(query, drawn).sum() >= true or width >= len(nodes):
            break
        width *= 2
    exact = np.concatenate([np.einsum("ij,ij->i", queries[query[k : k + 100_000]], nodes[node[k : k + 100_000]]) for k in range(0, len(query), 100_000)] or [np.zeros(0)])
    return query[exact >= cosine], node[exact >= cosine]


def _forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links from each value to the smallest that the pairs connect it with."""
    values, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = np.split(ends, 2)
    least = np.arange(len(values))
    while True:
        before = least.copy()
        low = np.minimum(least[a], least[b])
        np.minimum.at(least, least[a], low)
        np.minimum.at(least, least[b], low)
        least = least[least]
        if (least == before).all():
            return values, values[least]


def near_duplicates(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """Group vectors (vec_id, embedding) linked by a cosine of at least `cosine`, transitively.

    Equal vectors are handled as one. The others are dealt to shards, each with a small-world
    graph. Every vector is searched in its own shard and in half of the others, so that each two
    shards are compared once.

    One row per input row: vec_id, n_links (other rows linked directly), component_id
    (smallest vec_id reachable, the row's own where it has no links) and kept (whether the row
    is that one). Vectors that are null, empty, zero or not finite, and vectors of different
    size, do not link. Repeated rows link to each other; other columns are not used.
    """
    e = F.col("embedding")
    sound = finite(e) & F.exists(e, lambda x: x != 0)
    rows = vectors.select("vec_id", F.when(sound, e).alias("vector"))
    distinct = durable(rows.where("vector is not null").groupBy("vector").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")))
    n = distinct.count()
    shards, slices = max(LEAST_SHARDS, math.ceil(n / SHARD_ROWS)), max(1, math.ceil(n / SLICE_ROWS))
    # vectors of different size have shards of their own
    first = F.size("vector").cast("long") * shards
    placed = distinct.withColumn("shard", first + F.pmod(F.xxhash64("node"), F.lit(shards)))
    nodes = placed.schema.simpleString().removeprefix("struct<").removesuffix(">").replace(":", " ")
    graphs = durable(placed.groupBy("shard").applyInArrow(_graph, f"{nodes}, place int, links binary"))

    def searched(key: tuple, graph: pa.Table, queries: pa.Table) -> pa.Table:
        if not graph.num_rows or not queries.num_rows:
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64()), "n": pa.array([], pa.int64())})
        graph = graph.sort_by("place")
        nodes = unit(stacked(graph.column("vector")))
        world = SmallWorld(nodes, _levels(graph.column("links").to_pylist(), 4 * DEGREE))
        query, node = _pairs(world, nodes, unit(stacked(queries.column("vector"))), cosine)
        ids, names = np.asarray(queries.column("node")), np.asarray(graph.column("node"))
        other = ids[query] != names[node]
        query, node = query[other], node[other]
        # nodes of other shards are not searched here in turn: their links count for both ends
        guest = np.asarray(queries.column("home"))[query] != key[0].as_py()
        linked = np.concatenate([ids[query], names[node[guest]]])
        copies = np.concatenate([np.asarray(graph.column("copies"))[node], np.asarray(queries.column("copies"))[query[guest]]])
        some, at = np.unique(linked, return_inverse=True)
        counts = np.bincount(at, copies, len(some)).astype(np.int64)
        a, b = _forest(ids[query], names[node])
        return pa.table({"a": np.concatenate([some, a]), "b": np.concatenate([some, b]), "n": np.concatenate([counts, np.zeros(len(a), np.int64)])})

    # the shards from its own on, half way round; of two that face each other, the lower one's vectors go
    own = F.col("shard") - first
    ahead = F.when(own < shards // 2, shards // 2).otherwise((shards - 1) // 2)
    visited = F.transform(F.sequence(F.lit(0), ahead), lambda step: first + (own + step) % shards)
    queries = placed.select(
        F.explode(visited).alias("shard"),
        F.pmod(F.xxhash64(F.lit(1), "node"), F.lit(slices)).alias("slice"),
        F.col("shard").alias("home"),
        "node",
        "vector",
        "copies",
    )
    indexes = graphs.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1)).cast("array<long>")))
    pairs = indexes.groupBy("shard", "slice").cogroup(queries.groupBy("shard", "slice"))
    found = durable(pairs.applyInArrow(searched, "a long, b long, n long"))
    counts = found.where("n > 0").groupBy(F.col("a").alias("counted")).agg(F.sum("n").alias("n"))
    groups = components(found.where("n = 0")).withColumnRenamed("node", "grouped")
    classes = (
        distinct.join(counts, F.col("node") == F.col("counted"), "left")
        .join(groups, F.col("node") == F.col("grouped"), "left")
        .select(
            F.col("vector").alias("same"),
            (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "node").alias("component_id"),
        )
    )
    linked = rows.join(durable(classes), F.col("vector") == F.col("same")).select("vec_id", "n_links", "component_id")
    alone = rows.where("vector is null").select("vec_id", F.lit(0).cast("long"), F.col("vec_id"))
    return linked.union(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))
