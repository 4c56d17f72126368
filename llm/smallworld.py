"""Hierarchical navigable small-world graphs over unit vectors, built and searched in batches."""

from __future__ import annotations

import numpy as np

DEGREE = 24
FANOUT = 16
BEAM = 32
BATCH = 512
#: A place of a beam without a node.
EMPTY = np.iinfo(np.int64).min


def _diverse(vectors: np.ndarray, nodes: np.ndarray, sims: np.ndarray, degree: int, room: int) -> np.ndarray:
    """Up to `degree` neighbours for each row of candidates, in rows of `room`.

    First those nearer to it than to any chosen before, then the nearest of the others.
    """
    order = np.argsort(-sims, axis=1)
    nodes, sims = np.take_along_axis(nodes, order, 1), np.take_along_axis(sims, order, 1)
    near = vectors[nodes]
    between = near @ near.transpose(0, 2, 1)
    chosen, rival, left = np.zeros(nodes.shape, bool), np.full(sims.shape, -np.inf), np.full(len(nodes), degree)
    for k in range(nodes.shape[1]):
        chosen[:, k] = new = np.isfinite(sims[:, k]) & (rival[:, k] < sims[:, k]) & (left > 0)
        np.maximum(rival, between[:, k], out=rival, where=new[:, None])
        left -= new
    rank = np.where(chosen, 0, np.where(np.isfinite(sims), 1, 2))
    first = np.argsort(rank, axis=1, kind="stable")[:, :degree]
    found = np.take_along_axis(np.where(np.isfinite(sims), nodes, -1), first, 1)
    return np.pad(found, ((0, 0), (0, room - found.shape[1])), constant_values=-1)


def _packed(sims: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Open nodes as numbers that sort by cosine: its bits in order, the node, and 1 until it is expanded."""
    bits = sims.view(np.int32)
    return (bits ^ (bits >> 31 & 0x7FFFFFFF)).astype(np.int64) << 32 | nodes.astype(np.int64) << 1 | 1


def _unpacked(beams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nodes and cosines of beams; -1 and -inf where a place is empty."""
    bits = (beams >> 32).astype(np.int32)
    sims = (bits ^ (bits >> 31 & 0x7FFFFFFF)).view(np.float32)
    there = beams != EMPTY
    return np.where(there, (beams & 0xFFFFFFFF) >> 1, -1).astype(np.int32), np.where(there, sims, np.float32(-np.inf))


def _beam(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, start: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The best nodes met by expanding the best open node of each query's beam until none is left."""
    n, room = len(queries), len(links) + 1
    # the last place of each row stands for the missing links, numbered -1, of the row after it
    seen = np.zeros(n * room, bool)
    seen[room - 1 :: room] = True
    row, every = np.arange(n) * room, np.arange(n)
    seen[row + start] = True
    found = np.full((n, width), EMPTY)
    beams = found.copy()
    beams[:, 0] = _packed(np.einsum("ij,ij->i", vectors[start], queries), start)
    while every.size:
        open_ = np.where(beams & 1, beams, EMPTY)
        best = open_.argmax(1)
        top = open_[np.arange(len(best)), best]
        live = top != EMPTY
        if not live.all():
            found[every[~live]] = beams[~live]
            every, row, queries, beams, best, top = (x[live] for x in (every, row, queries, beams, best, top))
        beams[np.arange(len(best)), best] -= 1
        near = links[(top & 0xFFFFFFFF) >> 1]
        places = row[:, None] + near
        fresh = ~seen[places]
        seen[places[fresh]] = True
        new = near[fresh]
        more = np.full(near.shape, EMPTY)
        more[fresh] = _packed(np.einsum("ij,ij->i", vectors[new], np.repeat(queries, fresh.sum(1), axis=0)), new)
        both = np.concatenate([beams, more], axis=1)
        both.partition(both.shape[1] - width, axis=1)
        beams = both[:, -width:]
    return _unpacked(found)


def _descend(vectors: np.ndarray, levels: list[np.ndarray], queries: np.ndarray) -> np.ndarray:
    """Where to enter the next level: the node that each level above leads to."""
    at = np.zeros(len(queries), np.int32)
    for links in levels:
        nodes, sims = _beam(vectors, links, queries, at, 4)
        at = nodes[np.arange(len(at)), sims.argmax(1)]
    return at


def _level(vectors: np.ndarray, size: int, above: list[np.ndarray]) -> np.ndarray:
    """Link the first `size` nodes: each batch to its nearest among those before it and its own."""
    links = np.full((size, DEGREE), -1, np.int32)
    done = 0
    while done < size:
        end = min(size, done + BATCH)
        new = vectors[done:end]
        own = new @ new.T
        np.fill_diagonal(own, -np.inf)
        top = np.argsort(-own, axis=1)[:, : DEGREE // 2]
        nodes, sims = (top + done).astype(np.int32), np.take_along_axis(own, top, 1)
        if done:
            # the level above leads to any of its nodes; until all of them are linked here, the first is the way in
            start = _descend(vectors, above, new) if above and done >= len(above[-1]) else np.zeros(len(new), np.int32)
            found = _beam(vectors, links[:done], new, start, BEAM)
            nodes, sims = np.hstack([found[0], nodes]), np.hstack([found[1], sims])
        links[done:end] = _diverse(vectors, nodes, sims, DEGREE // 2, DEGREE)
        _link_back(vectors, links, done, end)
        done = end
    return links


def _link_back(vectors: np.ndarray, links: np.ndarray, begin: int, end: int) -> None:
    """Add the opposite links of new nodes, up to as many again as a node may have, and choose anew."""
    source = np.repeat(np.arange(begin, end), DEGREE)
    target = links[begin:end].ravel()
    source, target = source[target >= 0], target[target >= 0]
    order = np.argsort(target, kind="stable")
    source, target = source[order], target[order]
    owners, first, counts = np.unique(target, return_index=True, return_counts=True)
    rank = np.arange(len(target)) - np.repeat(first, counts)
    fits = rank < DEGREE
    extra = np.full((len(owners), DEGREE), -1, np.int32)
    extra[np.repeat(np.arange(len(owners)), counts)[fits], rank[fits]] = source[fits]
    for k in range(0, len(owners), BATCH):
        own, more = owners[k : k + BATCH], extra[k : k + BATCH]
        more = np.where((more[:, :, None] == links[own][:, None, :]).any(2), -1, more)
        nodes = np.hstack([links[own], more])
        sims = np.einsum("ijk,ik->ij", vectors[nodes], vectors[own])
        links[own] = _diverse(vectors, nodes, np.where(nodes >= 0, sims, -np.inf), DEGREE, DEGREE)


class SmallWorld:
    """A graph over the rows of `vectors`, which should come in random order."""

    def __init__(self, vectors: np.ndarray, levels: list[np.ndarray] | None = None) -> None:
        self.vectors = vectors.astype(np.float32)
        self.levels = levels or []
        sizes = [len(vectors)]
        while not levels and sizes[-1] > FANOUT * FANOUT:
            sizes.append(sizes[-1] // FANOUT)
        for size in reversed(sizes if not levels else []):
            self.levels.append(_level(self.vectors, size, self.levels))

    def search(self, queries: np.ndarray, width: int = BEAM) -> tuple[np.ndarray, np.ndarray]:
        """Up to `width` near nodes of each query with their cosines; -1 and -inf where there are fewer."""
        start = _descend(self.vectors, self.levels[:-1], queries)
        return _beam(self.vectors, self.levels[-1], queries, start, width)

    def within(self, queries: np.ndarray, cosine: float, width: int = BEAM) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, node) at `cosine` or above.

        A query with that many in a quarter of its beam lies in a dense group, which a beam
        may cut off; it is compared with all nodes.
        """
        rows, found = [np.zeros(0, int)], [np.zeros(0, int)]
        for k in range(0, len(queries), BATCH):
            part = queries[k : k + BATCH].astype(np.float32)
            nodes, sims = self.search(part, width) if width < len(self.vectors) else (None, np.ones((len(part), 1)))
            full = 4 * (sims >= cosine).sum(1) > sims.shape[1]
            row, column = np.nonzero((sims >= cosine) & ~full[:, None])
            if row.size:
                rows.append(row + k)
                found.append(nodes[row, column])
            row, column = np.nonzero(part[full] @ self.vectors.T >= cosine)
            rows.append(np.flatnonzero(full)[row] + k)
            found.append(column)
        return np.concatenate(rows), np.concatenate(found)
