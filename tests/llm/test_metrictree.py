import math

import numpy as np
from pyspark.sql import functions as F

from llm import metrictree, queries


def reference(points, asked, k):
    """Rank all other points of each query by inner product."""
    found = set()
    for q, v in asked:
        scored = sorted((-sum(a * b for a, b in zip(v, w, strict=True)), i) for i, w in points if i != q and len(w) == len(v))
        found |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scored[:k], 1)}
    return found


def test_equals_brute_force_with_ties(spark):
    rng = np.random.default_rng(6)
    points = [(int(i), rng.integers(-6, 7, 8).astype(float).tolist()) for i in rng.permutation(3000)]
    points += [(5000 + i, points[0][1]) for i in range(40)]  # equal points
    points += [(6000, [1.0, 2.0]), (6001, [0.0, 1.0]), (6002, [0.0] * 8)]
    table = spark.createDataFrame(points, "vec_id long, vector array<double>").withColumn("score", F.lit("x"))
    bad = spark.createDataFrame([(7000, None), (7001, []), (7002, [math.nan] * 8), (7003, [None] * 8)], table.drop("score").schema)
    table = table.unionByName(bad, allowMissingColumns=True)
    asked = table.where("vec_id % 50 = 0 or vec_id > 5990")
    found = {tuple(r) for r in metrictree.top_products(table, asked, 7).collect()}
    assert found == reference(points, [p for p in points if p[0] % 50 == 0 or p[0] > 5990], 7)


def test_few_points_and_empty_tables(spark):
    table = spark.createDataFrame([(1, [1.0]), (2, [3.0]), (2, [3.0])], "vec_id long, vector array<double>")
    found = sorted(tuple(r) for r in metrictree.top_products(table, table, 5).collect())
    assert found == [(1, 1, 2, 3.0), (1, 2, 2, 3.0), (2, 1, 1, 3.0)]
    assert metrictree.top_products(table.limit(0), table, 5).count() == 0
    assert metrictree.top_products(table, table.limit(0), 5).count() == 0


def test_query_over_embeddings(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/embeddings.parquet").collect()
    points = [(r.vec_id, [math.floor(64 * x) for x in r.embedding]) for r in rows]
    found = {tuple(r) for r in queries.top_vectors(spark, sf001).collect()}
    assert found == reference(points, [p for p in points if p[0] % 20 == 0], 20)
