"""Connected components of link tables, and durable cuts of long lineages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, which all executors share.

    Without one, a folder beside the warehouse is taken, which they share too.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir") + "/checkpoints")
    return context.getCheckpointDir()


def durable(df: DataFrame) -> DataFrame:
    """Write a table to the shared folder and go on from there."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of `links` (a, b): node, component.

    Every round hangs each node's larger neighbours on its smallest one, then each node and
    its smaller neighbours likewise, until only stars around the smallest nodes are left.
    Nodes are handled through joins and partial minima, so a node with very many links is
    split like any skewed join key. Nulls, repeated links and links to oneself are ignored.
    """
    edges = durable(
        links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    state = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("k"), F.least("a", "m").alias("m"))
        large = both.join(least, both.a == least.k).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        large = durable(large)
        least = large.groupBy("a").agg(F.min("b").alias("m")).withColumnRenamed("a", "k")
        small = large.join(least, large.a == least.k).where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = durable(small.union(least).distinct())
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            return _labelled(edges)
        state = now


def _labelled(stars: DataFrame) -> DataFrame:
    roots = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
