"""Lines that many documents share, dropped everywhere but in one."""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from llm.graphs import durable
from llm.memory import give_back
from llm.perfecthash import PerfectHash

LEAST_SHARDS = 256
SHARD_LINES = 1_000_000
#: A line with this share of all lines is looked up before the shuffle; there are at most a thousand.
COMMON = 0.001
#: Stands for a null doc_id, which counts as the smallest.
NO_ID = -(1 << 63)


def line_hashes(text: str | None, least: int) -> list[tuple[int, int]]:
    """The hash, in two halves, of every line; (0, 0) for those with fewer than `least` characters.

    White space at the ends and the case of A-Z do not count.
    """
    found = []
    for line in (text or "").encode().split(b"\n"):
        key = line.strip().lower() if len(line) >= least else b""
        long = len(key) >= least and (key.isascii() or len(key.decode()) >= least)
        whole = xxhash.xxh3_128_intdigest(key) if long else 0
        found.append((whole >> 64, whole & (1 << 64) - 1))
    return found


def _hashed(docs: DataFrame, least: int) -> DataFrame:
    """A row (doc, low, high) for every distinct long line of a document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [set(line_hashes(text, least)) - {(0, 0)} for text in batch.column(1).to_pylist()]
            halves = np.array([pair for pairs in found for pair in pairs], np.uint64).reshape(-1, 2).view(np.int64)
            docs = np.repeat(batch.column(0).to_numpy(), [len(pairs) for pairs in found])
            yield pa.RecordBatch.from_arrays([pa.array(docs), pa.array(halves[:, 0]), pa.array(halves[:, 1])], names=["doc", "low", "high"])
        give_back()

    return docs.select("doc", "text").mapInArrow(run, "doc long, low long, high long")


class SharedLines:
    """Which of some shared lines a key is, by a perfect hash into arrays of fingerprints, counts and keepers."""

    def __init__(self, low: np.ndarray, high: np.ndarray, documents: np.ndarray, keeper: np.ndarray) -> None:
        self.hash = PerfectHash(low, high)
        order = np.argsort(self.hash.numbers(low, high))
        self.marks, self.documents, self.keepers = high[order], documents[order], keeper[order]

    def look_up(self, low: np.ndarray, high: np.ndarray, least_documents: int) -> tuple[np.ndarray, np.ndarray]:
        """Whether each key is a line of that many documents, and which of them keeps it."""
        number = self.hash.numbers(low, high)
        if not len(self.marks):
            return np.zeros(len(low), bool), number
        known = (number >= 0) & (self.marks[number] == high) & (self.documents[number] >= least_documents)
        return known, self.keepers[number]


def _arrays(table: pa.Table) -> SharedLines:
    low, high = (table.column(name).to_numpy().view(np.uint64) for name in ("low", "high"))
    return SharedLines(low, high, table.column("documents").to_numpy().astype(np.int32), table.column("keeper").to_numpy())


def _dropped(lines: DataFrame, least_documents: int) -> DataFrame:
    """The hashes (doc, low) of lines that documents lose, from those that they have."""
    counted = lines.groupBy("low", "high").agg(F.count("*").alias("documents"), F.max("doc").alias("keeper"))
    shared = durable(counted.where(F.col("documents") >= least_documents))
    often = F.col("documents") > COMMON * lines.count()
    common = _arrays(shared.where(often).toArrow())
    shards = max(LEAST_SHARDS, math.ceil(shared.count() / SHARD_LINES))
    shard = F.pmod("low", F.lit(shards)).cast("int").alias("shard")

    def build(table: pa.Table) -> pa.Table:
        return pa.table({"shard": table.column("shard").slice(0, 1), "arrays": pa.array([pickle.dumps(_arrays(table))], pa.binary())})

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Settle common lines; the others go on as they are."""
        for batch in batches:
            doc, low, high = (batch.column(k).to_numpy() for k in range(3))
            known, keeper = common.look_up(low.view(np.uint64), high.view(np.uint64), least_documents)
            stay = ~known | (keeper != doc)
            yield pa.RecordBatch.from_arrays([*(pa.array(x[stay]) for x in (doc, low, high, known))], names=["doc", "low", "high", "drop"])

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Look up the lines of each shard in its arrays, which come before them."""
        shard, arrays = None, None
        for batch in batches:
            shards, doc, low, high = (batch.column(k).to_numpy(zero_copy_only=False) for k in (0, 2, 3, 4))
            drop = batch.column(5).to_numpy(zero_copy_only=False).astype(bool)
            starts = np.flatnonzero(np.append(True, shards[1:] != shards[:-1])) if len(shards) else []
            for begin, end in zip(starts, [*starts[1:], len(shards)], strict=True):
                if shards[begin] != shard:
                    shard, blob = shards[begin], batch.column(1)[int(begin)].as_py()
                    arrays = pickle.loads(blob) if blob else None
                if arrays:
                    known, keeper = arrays.look_up(low[begin:end].view(np.uint64), high[begin:end].view(np.uint64), least_documents)
                    drop[begin:end] |= known & (keeper != doc[begin:end]) & batch.column(1).is_null().to_numpy(zero_copy_only=False)[begin:end]
            yield pa.RecordBatch.from_arrays([pa.array(doc[drop]), pa.array(low[drop])], names=["doc", "low"])
        give_back()

    nothing = [F.lit(0).cast("long").alias(name) for name in ("doc", "low", "high")]
    index = shared.where(~often).withColumn("shard", shard).groupBy("shard").applyInArrow(build, "shard int, arrays binary")
    open_ = lines.mapInArrow(decide, "doc long, low long, high long, drop boolean")
    # what is settled goes anywhere
    place = F.when(F.col("drop"), F.pmod(F.xxhash64("doc"), F.lit(shards)).cast("int")).otherwise(shard).alias("shard")
    rows = index.select("shard", "arrays", *nothing, F.lit(False).alias("drop")).union(
        open_.select(place, F.lit(None).cast("binary").alias("arrays"), "doc", "low", "high", "drop")
    )
    return rows.repartition("shard").sortWithinPartitions("shard", F.col("arrays").isNull()).mapInArrow(probe, "doc long, low long")


def drop_shared_lines(docs: DataFrame, least_length: int = 40, least_documents: int = 5) -> DataFrame:
    """Drop every line of `least_length` characters or more that `least_documents` documents have.

    It stays, as often as it stands there, in the document with the largest doc_id that has it.
    Lines are compared without white space at their ends and without the case of A-Z. Hashes of
    all shared lines are dealt to shards; in each, a minimal perfect hash leads to arrays of
    fingerprints, counts and keepers, and the documents' lines are looked up there.

    `docs` has an integer doc_id and text; other columns are not used. One output row per input
    row: doc_id, text (what stays), n_lines (before) and n_dropped. A null or empty text is one
    empty line. A null doc_id counts as the smallest. Repeated rows count as documents of their
    own and keep or lose the same lines.
    """
    rows = docs.select("doc_id", "text", F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc"))
    lost = _dropped(durable(_hashed(rows, least_length)), least_documents).groupBy("doc").agg(F.collect_set("low").alias("lost"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, n_lines, n_dropped = [], [], []
            for text, hashes in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                lines = (text or "").split("\n")
                n_lines.append(len(lines))
                if hashes:
                    gone = set(hashes)
                    halves = np.array(line_hashes(text, least_length), np.uint64)[:, 0].view(np.int64).tolist()
                    lines = [line for line, half in zip(lines, halves, strict=True) if half not in gone]
                n_dropped.append(n_lines[-1] - len(lines))
                texts.append("\n".join(lines))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string()), pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())], names=["doc_id", "text", "n_lines", "n_dropped"])
        give_back()

    schema = T.StructType([docs.schema["doc_id"], *T.StructType.fromDDL("text string, n_lines long, n_dropped long").fields])
    return rows.join(lost, "doc", "left").select("doc_id", "text", "lost").mapInArrow(cut, schema)
