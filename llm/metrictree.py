"""Exact search for the largest inner products with an M-tree."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from llm.embeddings import finite, stacked
from llm.graphs import durable

PAGE = 64
SHARD_ROWS = 100_000
SLICE_ROWS = 50_000
LEAST_SHARDS = 8
BATCH = 2048


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = (a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T
    return np.sqrt(np.maximum(squares, 0))


def _nearest(points: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest pivot of each point and its distance."""
    owner, distance = np.zeros(len(points), int), np.zeros(len(points))
    for k in range(0, len(points), 4096):
        d = _distances(points[k : k + 4096], pivots)
        owner[k : k + 4096], distance[k : k + 4096] = d.argmin(1), d.min(1)
    return owner, distance


class MetricTree:
    """Points in pages around pivots, and pages in nodes around pivots of their own.

    A page keeps its covering radius, its distance to the node's pivot and those of its points
    to its own pivot. By the triangle inequality each of them bounds distances from below that
    then need not be computed.

    Largest inner products are nearest neighbours once points are lifted to equal length.
    """

    def __init__(self, points: np.ndarray) -> None:
        squares = (points * points).sum(1)
        self.points, self.square = points, squares.max()
        lifted = np.hstack([points, np.sqrt(self.square - squares)[:, None]])
        drawn = np.random.default_rng(0).permutation(len(points))[: math.ceil(len(points) / PAGE * 2)]
        owner, distance = _nearest(lifted, lifted[drawn])
        order = np.lexsort((distance, owner))
        begins = np.flatnonzero(np.diff(owner[order], prepend=-1))
        within = np.arange(len(order)) - np.repeat(begins, np.diff(begins, append=len(order)))
        page = np.cumsum(within % PAGE == 0) - 1
        self.members = np.full((page[-1] + 1, PAGE), -1)
        self.members[page, within % PAGE] = order
        self.reach = np.full(self.members.shape, np.inf)
        self.reach[page, within % PAGE] = distance[order]
        self.pivots = lifted[drawn][owner[self.members[:, 0]]]
        self.radius = np.where(self.members >= 0, self.reach, 0).max(1)
        centres = self.pivots[np.random.default_rng(1).permutation(len(self.pivots))[: math.ceil(math.sqrt(len(self.pivots)))]]
        self.centres = centres
        self.node, self.to_centre = _nearest(self.pivots, centres)

    def search(self, queries: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The k largest inner products of each query and their points, lower points first among equals.

        `own` is the range of points of each query that do not count. Each query opens its best
        page by bound, then its best four, sixteen and so on, until none can hold a better
        point. Queries that open a page in one round share one matrix product.
        """
        n = len(queries)
        lifted, squares = np.hstack([queries, np.zeros((n, 1))]), (queries * queries).sum(1)
        slack = 1e-7 * (1 + np.sqrt(squares + self.square))
        bound = np.abs(_distances(lifted, self.centres)[:, self.node] - self.to_centre) - self.radius
        scores, found = np.full((n, k), -np.inf), np.full((n, k), len(self.points))
        limit, width = np.full(n, np.inf), 1
        while (todo := (bound <= limit[:, None]) & (bound < np.inf)).any():
            if width < bound.shape[1]:
                todo &= bound <= np.partition(bound, width - 1)[:, width - 1 : width]
            rows, points, values = [np.repeat(np.arange(n), k)], [found.ravel()], [scores.ravel()]
            for page in np.flatnonzero(todo.any(0)):
                asking = np.flatnonzero(todo[:, page])
                distance = np.linalg.norm(lifted[asking] - self.pivots[page], axis=1)
                near = distance - self.radius[page] <= limit[asking]
                asking, distance = asking[near], distance[near]
                if asking.size:
                    reach, room = self.reach[page], limit[asking]
                    members = self.members[page][(reach >= (distance - room).min()) & (reach <= (distance + room).max()) & (self.members[page] >= 0)]
                    product = queries[asking] @ self.points[members].T
                    row, column = np.nonzero((product >= scores[asking, -1:]) & ((members < own[asking, :1]) | (members >= own[asking, 1:])))
                    rows.append(asking[row])
                    points.append(members[column])
                    values.append(product[row, column])
            bound[todo] = np.inf
            row, point, value = map(np.concatenate, (rows, points, values))
            order = np.lexsort((point, -value, row))
            begins = np.searchsorted(row[order], np.arange(n))
            best = order[begins[:, None] + np.arange(k)]
            scores, found = value[best], point[best]
            limit = np.sqrt(np.maximum(squares + self.square - 2 * scores[:, -1], 0)) + slack
            width *= 4
        return scores, found


def top_products(points: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The `k` points with the largest inner product for each query, exactly.

    Both tables hold vec_id and vector (array<double>). A query's own vec_id is no candidate.
    Points are dealt to shards with a tree each, in which all queries are searched; the best of
    all shards are then ranked.

    Returns query_id, rank (from 1), vec_id and score, fewer than `k` rows where there are fewer
    points; equal scores go to the smaller vec_id. Vectors that are null, empty or hold null or
    non-finite components take no part, nor do points of another size than the query. Repeated
    queries share one answer, repeated points count each. Scores are exact for whole numbers
    up to 2^53. Other columns are not used.
    """
    sound = durable(points.where(finite(F.col("vector"))).select("vec_id", "vector"))
    asked = durable(queries.where(finite(F.col("vector"))).select("vec_id", "vector").dropDuplicates(["vec_id"]))
    shards, slices = max(LEAST_SHARDS, math.ceil(sound.count() / SHARD_ROWS)), max(1, math.ceil(asked.count() / SLICE_ROWS))
    first = F.size("vector").cast("long") * shards
    slice_ = F.explode(F.sequence(F.lit(0), F.lit(slices - 1)).cast("array<long>"))
    trees = sound.select("*", (first + F.pmod(F.xxhash64("vec_id", "vector"), F.lit(shards))).alias("shard"), slice_.alias("slice"))
    spread = asked.select("*", F.pmod(F.xxhash64("vec_id"), F.lit(slices)).alias("slice"), F.explode(F.sequence(first, first + shards - 1)).alias("shard"))

    def searched(shard: pa.Table, queries: pa.Table) -> pa.Table:
        parts = [pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})]
        if shard.num_rows and queries.num_rows:
            shard = shard.sort_by("vec_id")
            tree, names = MetricTree(stacked(shard.column("vector"))), np.asarray(shard.column("vec_id"))
            vectors, ids = stacked(queries.column("vector")), np.asarray(queries.column("vec_id"))
            own = np.stack([np.searchsorted(names, ids, side) for side in ("left", "right")], axis=1)
            for b in range(0, len(ids), BATCH):
                scores, found = tree.search(vectors[b : b + BATCH], own[b : b + BATCH], k)
                row, rank = np.nonzero(scores > -np.inf)
                parts.append(pa.table({"query_id": ids[b + row], "vec_id": names[found[row, rank]], "score": scores[row, rank]}))
        return pa.concat_tables(parts)

    pairs = trees.groupBy("shard", "slice").cogroup(spread.groupBy("shard", "slice"))
    found = pairs.applyInArrow(searched, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
