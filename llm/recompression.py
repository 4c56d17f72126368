"""Run-length grammars by recompression, and common extensions found in them."""

from __future__ import annotations

import numpy as np
import pandas as pd

LEFT = np.uint64(0x9E3779B97F4A7C15)


class Grammar:
    """A grammar of one sequence of symbols, as levels that are shorter and shorter.

    Levels take turns: one replaces each block of equal symbols, the next each pair of a left
    and a right symbol, by which symbols are told apart at random. What is replaced depends on
    the symbols alone, so equal stretches are replaced alike but for their borders.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        #: Per level: symbols, where each one begins on the level below (and its length), and which one each symbol below is in.
        self.symbols, self.begins, self.inside = [pd.factorize(symbols)[0]], [], []
        while len(self.symbols[-1]) > 1 and len(self.begins) < 120:
            below = self.symbols[-1]
            if len(self.begins) % 2 == 0:
                first = np.append(True, below[1:] != below[:-1])
            else:
                left = (below.astype(np.uint64) + np.uint64(len(self.begins))) * LEFT >> np.uint64(63) == 0
                first = np.append(True, ~(left[:-1] & ~left[1:]))
            begins = np.append(np.flatnonzero(first), len(below))
            sizes, heads = np.diff(begins), below[begins[:-1]]
            tails = sizes if len(self.begins) % 2 == 0 else np.where(sizes == 2, below[begins[1:] - 1] + 1, 0)
            self.symbols.append(pd.factorize(heads * (len(below) + 2) + tails)[0])
            self.begins.append(begins)
            self.inside.append(np.cumsum(first) - 1)

    def _match(self, level: int, x: np.ndarray, y: np.ndarray, way: int) -> np.ndarray:
        """How many symbols are surely equal from the borders x and y on: 0, 1 or the rest of a block."""
        symbols = self.symbols[level]
        side = 0 if way > 0 else -1
        here, there = x + side, y + side
        within = (np.minimum(here, there) >= 0) & (np.maximum(here, there) < len(symbols))
        here, there = np.where(within, here, 0), np.where(within, there, 0)
        equal = within & (symbols[here] == symbols[there])
        if level % 2 or level == len(self.begins):
            return equal.astype(np.int64)
        begins, inside = self.begins[level], self.inside[level]
        if way > 0:
            rest = np.minimum(begins[inside[here] + 1] - x, begins[inside[there] + 1] - y)
        else:
            rest = np.minimum(x - begins[inside[here]], y - begins[inside[there]])
        return np.where(equal, rest, 0)

    def extend(self, x: np.ndarray, y: np.ndarray, way: int) -> np.ndarray:
        """How far the sequence is equal from the borders x and y on, to the right (way 1) or left (-1).

        The borders climb while they are borders of the next level too, or become so by one
        match; from where they differ, they descend through what the differing symbols share.
        """
        start, top = x, len(self.begins)
        x, y, level = x.copy(), y.copy(), np.zeros(len(x), np.int64)
        climbing = np.arange(len(x))
        for k in range(top):
            begins, inside = self.begins[k], self.inside[k]
            last = len(inside) - 1

            def border(at: np.ndarray) -> np.ndarray:
                return (at > last) | (begins[inside[np.minimum(at, last)]] == at)

            a, b = x[climbing], y[climbing]
            step = np.where(border(a) & border(b), 0, self._match(k, a, b, way))
            a, b = a + way * step, b + way * step
            up = border(a) & border(b)
            x[climbing], y[climbing] = a, b
            climbing, a, b = climbing[up], a[up], b[up]
            x[climbing], y[climbing] = (np.where(at > last, len(begins) - 1, inside[np.minimum(at, last)]) for at in (a, b))
            level[climbing] = k + 1
        while climbing.size:
            step = self._match(top, x[climbing], y[climbing], way)
            climbing = climbing[step > 0]
            x[climbing] += way
            y[climbing] += way
        for k in range(top, 0, -1):
            on = np.flatnonzero(level == k)
            x[on], y[on], level[on] = self.begins[k - 1][x[on]], self.begins[k - 1][y[on]], k - 1
            step = way * self._match(k - 1, x[on], y[on], way)
            x[on] += step
            y[on] += step
        return np.abs(x - start)
