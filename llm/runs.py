"""Stretches of words that repeat themselves within a document."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from llm.memory import give_back
from llm.recompression import Grammar

SHARE_WORDS = 250_000
MOST_CANDIDATES = 500_000


def _candidates(symbols: np.ndarray, longest: int, exponent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods where a run may be, in portions.

    For each period q every (exponent - 2) q-th place is tried: a run that is long enough has
    one of them q words or more before its last period, and equals itself q words on from there.
    """
    n, places, periods, held = len(symbols), [], [], 0
    for q in range(1, longest // exponent + 1):
        step = (exponent - 2) * q
        equal = symbols[: n - 2 * q + 1 : step] == symbols[q : n - q + 1 : step]
        equal &= symbols[q - 1 : n - q : step] == symbols[2 * q - 1 : n : step]
        if equal.any():
            found = np.flatnonzero(equal) * step
            places.append(found)
            periods.append(np.full(len(found), q))
            held += len(found)
            if held > MOST_CANDIDATES:
                yield np.concatenate(places), np.concatenate(periods)
                places, periods, held = [], [], 0
    if held:
        yield np.concatenate(places), np.concatenate(periods)


def find_runs(symbols: np.ndarray, longest: int, exponent: int, least: int) -> np.ndarray:
    """Rows (start, length, period) of all runs, by start and period.

    No run may be longer than `longest`. A stretch has several periods if it has a small one;
    its row has the smallest.
    """
    runs, grammar = np.zeros((0, 3), np.int64), None
    for place, period in _candidates(symbols, longest, exponent):
        grammar = grammar or Grammar(symbols)
        right = grammar.extend(place, place + period, 1)
        left = grammar.extend(place, place + period, -1)
        found = np.stack([place - left, left + right + period, period], axis=1)
        found = np.vstack([runs, found[found[:, 1] >= np.maximum(least, exponent * period)]])
        found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
        new = np.append(True, (found[1:, :2] != found[:-1, :2]).any(1))[: len(found)]
        runs = found[new]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _share(texts: list[str], exponent: int, least: int) -> tuple[list[list[bytes]], list[np.ndarray]]:
    """Words and runs of each text."""
    words = [text.encode().split() for text in texts]
    sizes = np.array([len(w) for w in words])
    codes = pa.array([word for w in words for word in w], pa.large_binary()).dictionary_encode().indices.to_numpy()
    # texts are set apart by symbols of their own
    ends = np.cumsum(sizes + 1)
    symbols = np.empty(int(ends[-1]), np.int64)
    between = np.zeros(len(symbols), bool)
    between[ends - 1] = True
    symbols[~between], symbols[between] = codes, len(codes) + np.arange(len(sizes))
    runs = find_runs(symbols, int(sizes.max()), exponent, least)
    owner = np.searchsorted(ends, runs[:, 0], "right")
    runs[:, 0] -= (ends - sizes - 1)[owner]
    return words, np.split(runs, np.searchsorted(owner, np.arange(1, len(sizes))))


def _without(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words less those that a run has after its first period, joined by spaces."""
    if len(runs):
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
    return b" ".join(words)


def collapse_runs(docs: DataFrame, exponent: int = 4, least_words: int = 6) -> DataFrame:
    """Find stretches of words that repeat with some period, and keep only their first period.

    A run is a stretch in which words `period` apart are the same, of `exponent` (3 or more)
    periods and `least_words` words at least, that no neighbouring word continues. Words are
    whatever white space (ASCII) sets apart. Runs of long and of short periods are found alike:
    places on a grid per period are tried, and a grammar made by recompression tells how far
    the text around them goes on repeating.

    One output row per input row: doc_id, runs (start, length and period in words, by start and
    period) and text, the words that stay joined by single spaces. Null and empty texts have no
    runs and give an empty text; other columns are not used. One text must fit into memory.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text or "" for text in batch.column(1).to_pylist()]
            begin, size = 0, 0
            for k, text in enumerate(texts):
                size += len(text) // 6 + 1
                if size >= SHARE_WORDS or k + 1 == len(texts):
                    words, runs = _share(texts[begin : k + 1], exponent, least_words)
                    offsets = np.append(0, np.cumsum([len(r) for r in runs]))
                    parts = [pa.array(column) for column in np.vstack(runs).T]
                    listed = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(parts, ["start", "length", "period"]))
                    kept = pa.array(map(_without, words, runs), pa.binary()).cast(pa.string())
                    yield pa.RecordBatch.from_arrays([batch.column(0).slice(begin, k + 1 - begin), listed, kept], names=["doc_id", "runs", "text"])
                    begin, size = k + 1, 0
        give_back()

    found = T.StructType.fromDDL("runs array<struct<start: long, length: long, period: long>>, text string")
    return docs.select("doc_id", "text").mapInArrow(run, T.StructType([docs.schema["doc_id"], *found.fields]))
