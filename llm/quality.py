"""Quality scores from statistics of whole documents."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from llm import ridge
from llm.graphs import durable

SYMBOLS = b"#$%&*@^~|<>{}[]\\/=+_"
KINDS = {"upper": range(65, 91), "lower": range(97, 123), "digit": range(48, 58), "space": b" \t\r", "line": b"\n", "symbol": SYMBOLS, "mark": b".,;:!?'\"-()", "other": range(128, 256)}
MASKS = np.array([[b in k for k in KINDS.values()] for b in range(256)], float)
BINS = 1000


@dataclass(frozen=True)
class Model:
    """Random Fourier features of standardised statistics, their weights, and the calibration."""

    mean: np.ndarray
    deviation: np.ndarray
    waves: np.ndarray
    phases: np.ndarray
    weights: np.ndarray | None = None
    steps: np.ndarray | None = None
    chances: np.ndarray | None = None

    def features(self, statistics: np.ndarray) -> np.ndarray:
        waves = np.cos((statistics - self.mean) / self.deviation @ self.waves + self.phases)
        return np.hstack([waves * np.sqrt(2 / len(self.phases)), np.ones((len(waves), 1))])

    def raw(self, statistics: np.ndarray) -> np.ndarray:
        return (self.features(statistics) @ self.weights)[:, 0]

    def scores(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(statistics), self.steps, self.chances)


def statistics(text: str | None) -> list[float]:
    """Sizes, shares of kinds of characters, and repetition of words and lines."""
    data = (text or "").encode()
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    n, words, lines = max(len(data), 1), data.lower().split(), data.split(b"\n")
    shares = counts[counts > 0] / n
    distinct = set(words)
    return [
        np.log1p(len(data)),
        np.log1p(len(words)),
        np.log1p(max(map(len, distinct), default=0)),
        sum(map(len, words)) / max(len(words), 1),
        len(distinct) / max(len(words), 1),
        np.log1p(len(words) - len(distinct)),
        len(set(lines)) / len(lines),
        float(-(shares * np.log(shares)).sum()),
        *(np.sqrt(counts @ MASKS / n)).tolist(),
    ]


def described(docs: DataFrame) -> DataFrame:
    """Statistics of every document: doc_id, x."""

    @F.pandas_udf("array<double>")
    def x(texts: pd.Series) -> pd.Series:
        return pd.Series([statistics(t) for t in texts], dtype=object)

    return docs.select("doc_id", x("text").alias("x"))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def train(examples: DataFrame, waves: int = 256, width: float = 2.0, penalty: float = 1e-4, seed: int = 7) -> Model | None:
    """Fit on all `examples` (x, y with y 0 or 1); None if there are none.

    The waves approximate a Gaussian kernel whose width is `width` times the root of the
    number of statistics. Calibration turns regression values into the chance of y = 1.
    """
    examples = examples.where("y in (0, 1)")
    first = examples.select(F.size("x")).first()
    if first is None:
        return None
    rng, size = np.random.default_rng(seed), first[0]
    moments = examples.agg(*(f(F.col("x")[i]) for f in (F.avg, F.stddev_pop) for i in range(size))).first()
    mean, deviation = np.array(moments, float).reshape(2, size)
    directions = rng.normal(0, 1 / (width * np.sqrt(size)), (size, waves))
    model = Model(mean, np.where(deviation > 1e-9, deviation, 1), directions, rng.uniform(0, 2 * np.pi, waves))

    def columns(batch: pa.RecordBatch) -> np.ndarray:
        return np.hstack([model.features(_matrix(batch.column(0))), np.asarray(batch.column(1), float)[:, None]])

    gram = ridge.products(examples.select("x", F.col("y").cast("double")), columns)
    model = Model(mean, model.deviation, directions, model.phases, ridge.solve(gram, 1, penalty))

    def binned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bins = np.clip(np.floor(model.raw(_matrix(batch.column(0))) * BINS), -BINS, 2 * BINS).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(bins), batch.column(1)], names=["bin", "y"])

    bins = examples.select("x", F.col("y").cast("double")).mapInArrow(binned, "bin int, y double")
    table = bins.groupBy("bin").agg(F.count("*").alias("n"), F.sum("y").alias("y")).orderBy("bin").collect()
    steps, chances = isotonic([(r.bin + 0.5) / BINS for r in table], [r.n for r in table], [r.y for r in table])
    return Model(mean, model.deviation, directions, model.phases, model.weights, steps, chances)


def isotonic(places: list[float], sizes: list[int], hits: list[float]) -> tuple[np.ndarray, np.ndarray]:
    """Centres and hit rates of the pools in which the rate never falls."""
    pools: list[list[float]] = []
    for place, n, y in zip(places, sizes, hits, strict=True):
        pools.append([place * n, n, y])
        while len(pools) > 1 and pools[-2][2] * pools[-1][1] >= pools[-1][2] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last, strict=True)]
    table = np.array(pools)
    return table[:, 0] / table[:, 1], table[:, 2] / table[:, 1]


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Chance that each document's label would be 1, learned from `labels` (doc_id, y).

    One row per input row: doc_id, score (0 to 1) and predicted (1 from 0.5 on). Null texts
    count as empty and are scored like others; null labels and labels of other documents are
    ignored; without any label all scores are 0.5. Other columns are not used.
    """
    table = durable(described(docs))
    model = train(table.join(labels.select("doc_id", "y"), "doc_id"))

    @F.pandas_udf("double")
    def score(x: pd.Series) -> pd.Series:
        if model is None or x.empty:
            return pd.Series(0.5, index=x.index)
        return pd.Series(model.scores(np.stack(x)))

    scored = table.select("doc_id", score("x").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
