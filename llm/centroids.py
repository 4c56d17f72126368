"""Subtree totals of forests by centroid decomposition."""

from __future__ import annotations

import numpy as np


def subtree_sums(parent: np.ndarray, ends: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The sum of `values` (a row per node) over each node and all below it.

    Nodes come in preorder: the subtree of node v is v to ends[v] - 1. Trees are split again
    and again at their centroids. What a component holds from its centroid down is summed once
    and added to the nodes from there up to the component's top; the subtrees of the centroid's
    children and what is left above go on by themselves. As each has at most half of the nodes,
    depth does not matter.
    """
    sums, sizes = np.zeros_like(values), ends - np.arange(len(ends))
    # nodes still to be handled, by component and in preorder within it, and their component's top
    nodes = np.arange(len(parent))
    tops = np.maximum.accumulate(np.where(parent < 0, nodes, 0))
    while nodes.size:
        starts = np.flatnonzero(np.append(True, tops[1:] != tops[:-1]))
        group = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(nodes))))
        # nodes with half of their component below them: the way from the top to the centroid
        way = 2 * sizes[nodes] >= sizes[tops]
        centroids = np.maximum.reduceat(np.where(way, nodes, -1), starts)
        centroid = centroids[group]
        below = (nodes >= centroid) & (nodes < ends[centroid])
        totals = np.add.reduceat(np.where(below[:, None], values[nodes], 0), starts)
        sums[nodes[way]] += totals[group[way]]
        sizes[nodes[way]] -= sizes[centroids][group[way]]
        child = np.maximum.accumulate(np.where(parent[nodes] == centroid, np.arange(len(nodes)), 0))
        tops = np.where(below, nodes[child], tops)
        rest = nodes != centroid
        nodes, tops = nodes[rest], tops[rest]
        order = np.argsort(tops, kind="stable")
        nodes, tops = nodes[order], tops[order]
    return sums
