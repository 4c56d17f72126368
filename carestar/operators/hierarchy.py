"""Walking code trees stored as node rows with child links.

A tree arrives as one row per fetched node (``url``, ``code``, ``title``, ``child`` urls),
possibly several releases in one table (``release`` column). The walk is a frontier loop:
each level is one join of the frontier with the exploded edge list, minus the nodes
already visited, so it runs on the cluster however wide the tree is, ends on cycles, and
ignores links to nodes that were never fetched. Each level is checkpointed, which keeps
the plan flat for deep trees. Nothing is collected to the driver except the frontier's
emptiness test.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _edges(nodes: DataFrame, release: str) -> DataFrame:
    return (
        nodes.where(F.col("child").isNotNull())
        .select(release, F.col("url").alias("parent"), F.explode("child").alias("url"))
        .distinct()
    )


def one_row_per_node(nodes: DataFrame, release: str) -> DataFrame:
    """Nodes stored more than once, reduced to the row with the greatest code, title and children."""
    rest = [c for c in ("code", "title", "child", "class_kind") if c in nodes.columns]
    kept = nodes.groupBy(release, "url").agg(F.max(F.struct(*rest)).alias("_node"))
    return kept.select(release, "url", "_node.*")


def reachable(nodes: DataFrame, release: str = "extract_date") -> DataFrame:
    """(release, url) of every stored node reachable from its release's root."""
    known = nodes.select(release, "url").distinct()
    edges = _edges(nodes, release).join(known, [release, "url"], "left_semi").checkpoint()
    frontier = nodes.where(F.col("class_kind") == "root").select(release, "url").distinct()
    visited = frontier.checkpoint()
    while True:
        nxt = (
            frontier.withColumnRenamed("url", "parent")
            .join(edges, [release, "parent"])
            .select(release, "url")
            .distinct()
            .join(visited, [release, "url"], "left_anti")
            .checkpoint()
        )
        if nxt.isEmpty():
            return visited
        visited = visited.unionByName(nxt).checkpoint()
        frontier = nxt


def tree_leaves(nodes: DataFrame, release: str = "extract_date") -> DataFrame:
    """Reached leaf nodes: no ``child`` list, and both ``code`` and ``title`` present.

    A node with an empty child list is not a leaf and has nothing below it. A node reached
    by several paths, or stored twice, is returned once.
    """
    nodes = one_row_per_node(nodes, release)
    reached = reachable(nodes, release)
    leaves = nodes.where(
        F.col("child").isNull() & F.col("code").isNotNull() & F.col("title").isNotNull()
    ).select(release, "url", "code", "title")
    return leaves.join(reached, [release, "url"], "left_semi").distinct()


def leaf_paths(nodes: DataFrame, release: str = "extract_date") -> DataFrame:
    """Every root-to-leaf path: one row per (release, leaf url, path of ancestor codes).

    ``path`` lists the codes from the first node below the root down to the leaf's parent
    (NULL codes kept). A leaf under two parents has two paths; a link back to a node already
    on the path (a cycle) is not followed; links to missing nodes are ignored.
    """
    nodes = one_row_per_node(nodes, release).checkpoint()
    info = nodes.select(release, "url", "code", "child", "title")
    edges = _edges(nodes, release)
    node_code = info.groupBy(release, "url").agg(F.max("code").alias("code")).checkpoint()
    roots = nodes.where(F.col("class_kind") == "root").select(release, "url").distinct()
    # walkers standing on a node: the codes above it (below the root) and the urls seen
    frontier = (
        roots.withColumnRenamed("url", "parent")
        .join(edges, [release, "parent"])
        .select(
            release,
            "url",
            F.array().cast("array<string>").alias("path"),
            F.array("parent").alias("seen"),
        )
        .distinct()
        .checkpoint()
    )
    leaf_info = info.where(
        F.col("child").isNull() & F.col("code").isNotNull() & F.col("title").isNotNull()
    ).select(release, "url", F.col("code").alias("icd_code")).distinct()
    found = []
    while True:
        present = frontier.join(node_code, [release, "url"], "left_semi")
        found.append(present.join(leaf_info, [release, "url"]).select(release, "url", "icd_code", "path"))
        nxt = (
            present.join(node_code, [release, "url"])
            .withColumnRenamed("url", "parent")
            .join(edges, [release, "parent"])
            .where(~F.array_contains("seen", F.col("url")) & (F.col("url") != F.col("parent")))
            .select(
                release,
                "url",
                F.concat("path", F.array("code")).alias("path"),
                F.concat("seen", F.array("parent")).alias("seen"),
            )
            .distinct()
            .checkpoint()
        )
        if nxt.isEmpty():
            break
        frontier = nxt
    out = found[0]
    for f in found[1:]:
        out = out.unionByName(f)
    return out.distinct().select(
        release,
        "url",
        "icd_code",
        "path",
        F.size("path").alias("depth"),
        F.get(F.col("path"), 0).alias("chapter_code"),
    )
