"""Ridge regression whose normal equations are summed where the rows lie."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def products(rows: DataFrame, columns: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray | None:
    """Sum of x xT over the vectors x that `columns` makes of the rows; None without rows.

    Each partition sends one matrix, row by row, and each of its rows is summed by itself.
    """

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                x = columns(batch)
                total = x.T @ x if total is None else total + x.T @ x
        if total is not None:
            yield pa.RecordBatch.from_pydict({"i": pa.array(range(len(total)), pa.int32()), "x": pa.array(list(total), pa.list_(pa.float64()))})

    def added(group: pa.Table) -> pa.Table:
        x = np.stack([np.asarray(v) for v in group.column("x").to_numpy()]).sum(0)
        return pa.table({"i": group.column("i")[:1], "x": pa.array([x], pa.list_(pa.float64()))})

    schema = "i int, x array<double>"
    found = rows.mapInArrow(part, schema).groupBy("i").applyInArrow(added, schema).collect()
    return np.array([r.x for r in sorted(found)]) if found else None


def solve(gram: np.ndarray, targets: int, penalty: float) -> np.ndarray:
    """Weights from the products of [inputs, targets]; `penalty` is relative to the mean input."""
    k = len(gram) - targets
    inputs = gram[:k, :k]
    return np.linalg.solve(inputs + penalty * np.trace(inputs) / k * np.eye(k), gram[:k, k:])
