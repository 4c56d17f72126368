"""Near-duplicate documents by SimHash fingerprints a few bits apart."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from llm.graphs import components, durable
from llm.memory import give_back

#: Byte positions of a posting's key: five shared positions hold three of one half at least.
HALVES = ((0, 1, 2, 3), (4, 5, 6, 7))
TRIPLES = [t for half in HALVES for t in combinations(half, 3)]
#: Postings with more fingerprints are split by two further bytes.
LONG_POSTING = 20_000
#: Groups up to this size yield their links one by one, larger ones a spanning forest.
SMALL_GROUP = 32


def fingerprint(text: Column, words: int = 3) -> Column:
    """64-bit SimHash of a text's word shingles as a signed long.

    A-Z are lower-cased, words end at ASCII white space, and repeated shingles count each
    time. A text with fewer words is one shingle; one without words, or null, has 0.
    """

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        give_back()
        return pd.Series([simhash(t.encode(), words) if t else 0 for t in texts], dtype="int64")

    return hashed(text)


def simhash(text: bytes, size: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[k:] for k in range(size)), strict=False)) if len(words) >= size else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.dtype(">u8"))
    total = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 1 << 16):
        total += np.unpackbits(hashes[k : k + (1 << 16)].view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * total > len(hashes)).view(">i8")[0])


def _byte(position: int) -> Column:
    return F.shiftright("fingerprint", 8 * position).bitwiseAND(F.lit(255))


def _key(positions: tuple[int, ...]) -> Column:
    """The positions and the fingerprint's bytes there in one number."""
    key = F.lit(sum(1 << p for p in positions)).cast("long")
    for p in positions:
        key = F.shiftleft(key, 8).bitwiseOR(_byte(p))
    return key


def _within_postings(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    """Links within each posting of a partition sorted by key; holds one batch and one posting."""
    rest = None
    for batch in _ended(batches):
        found: list[tuple[np.ndarray, np.ndarray]] = []
        if batch is not None:
            rows = np.stack([np.asarray(c) for c in batch.columns])
            rest = rows if rest is None else np.concatenate([rest, rows], axis=1)
            keep = int(np.searchsorted(rest[0], rest[0, -1]))
        else:
            keep = 0 if rest is None else rest.shape[1]
        if not keep:
            continue
        (keys, prints, docs), rest = rest[:, :keep], rest[:, keep:]
        _, begins, sizes = np.unique(keys, return_index=True, return_counts=True)
        room = np.repeat(np.where(sizes <= SMALL_GROUP, begins + sizes, 0), sizes)
        at = np.arange(keep)
        for step in range(1, SMALL_GROUP):
            at = at[at + step < room[at]]
            near = at[_near(prints[at], prints[at + step], distance)]
            found.append((docs[near], docs[near + step]))
        for begin, size in zip(begins[sizes > SMALL_GROUP], sizes[sizes > SMALL_GROUP], strict=True):
            found.append(_forest(prints[begin : begin + size], docs[begin : begin + size], distance))
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found, strict=True)], names=["a", "b"])


def _ended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from (b for b in batches if b.num_rows)
    yield None


def _near(left: np.ndarray, right: np.ndarray, distance: int) -> np.ndarray:
    """Pairs that share enough bytes to be near, and then are."""
    differing = left ^ right
    shared = (differing.view(np.uint8).reshape(-1, 8) == 0).sum(1)
    near = shared >= 8 - distance
    near[near] = np.bitwise_count(differing[near].view(np.uint64)) <= distance
    return near


def _forest(prints: np.ndarray, docs: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what all links of a large posting connect, fewer than it has rows."""
    labels, a, b = np.arange(len(prints)), [], []
    for i in range(1, len(prints)):
        differing = (prints[:i] ^ prints[i]).view(np.uint64)
        joined = np.unique(labels[:i][np.bitwise_count(differing) <= distance])
        if joined.size:
            a += [docs[i]] * joined.size
            b += docs[joined].tolist()
            labels[i] = joined[0]
            if joined.size > 1:
                labels[: i + 1][np.isin(labels[: i + 1], joined)] = joined[0]
    return np.array(a, np.int64), np.array(b, np.int64)


def links(prints: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) between the `doc` of distinct fingerprints at most `distance` bits apart.

    In dense groups only as many as connect the group.
    """
    postings = prints.select("fingerprint", "doc", F.explode(F.array(*map(_key, TRIPLES))).alias("key"))
    long = postings.groupBy("key").count().where(F.col("count") > LONG_POSTING).select("key", F.lit(True).alias("long"))
    # two of the five positions outside the three are shared as well
    taken = F.shiftright("key", 24)
    finer = F.array_compact(
        F.array(*(F.when(taken.bitwiseAND(F.lit(1 << p | 1 << q)) == 0, F.xxhash64("key", _key((p, q)))) for p, q in combinations(range(8), 2)))
    )
    keyed = postings.join(long, "key", "left").select(
        F.explode(F.when(F.col("long"), finer).otherwise(F.array("key"))).alias("key"), "fingerprint", "doc"
    )
    return keyed.repartition("key").sortWithinPartitions("key").mapInArrow(lambda b: _within_postings(b, distance), "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 3, distance: int = 3) -> DataFrame:
    """Group documents whose fingerprints differ in at most `distance` (up to 3) bits, transitively.

    Fingerprints are collapsed to distinct ones and indexed by their bytes at fixed
    positions. Two that differ in three bits share five of eight bytes, so three within one
    half: they meet in a posting keyed by those. Pairs are kept if they share enough bytes,
    then verified bit by bit.

    One row per input row: doc_id, fingerprint (long), component_id (smallest doc_id of the
    group, which is the document's own where it is alone). Null and empty texts have
    fingerprint 0 and form a group; repeated rows share theirs; other columns are not used.
    """
    if not 0 <= distance <= 3:
        raise ValueError("distance must be from 0 to 3")
    prints = durable(docs.select("doc_id", fingerprint(F.col("text"), words).alias("fingerprint")))
    distinct = durable(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc")))
    found = components(links(distinct, distance))
    groups = distinct.join(found, distinct.doc == found.node, "left").select(
        "fingerprint", F.coalesce("component", "doc").alias("component_id")
    )
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, words: int = 3, distance: int = 3) -> DataFrame:
    """Keep one row of every group of texts whose fingerprints differ in at most `distance` bits, transitively.

    It is one with the smallest doc_id. Groups are formed by texts, not by doc_id: of two
    texts under one doc_id, each stays or goes with its own group, and of repeated rows one
    stays. Null and empty texts are a group.
    """
    if not 0 <= distance <= 3:
        raise ValueError("distance must be from 0 to 3")
    text_id = F.struct(docs.doc_id.alias("d"), F.xxhash64(docs.text).alias("v"))
    texts = docs.select(text_id.alias("id"), fingerprint(F.col("text"), words).alias("fingerprint"))
    texts = durable(texts.groupBy("id", "fingerprint").agg(F.count("*").alias("n")))
    distinct = durable(texts.groupBy("fingerprint").agg(F.min("id").alias("first")))
    found = components(links(distinct.select("fingerprint", F.col("fingerprint").alias("doc")), distance))
    groups = distinct.join(found, distinct.fingerprint == found.node, "left").groupBy(F.coalesce("component", "fingerprint"))
    firsts = groups.agg(F.min("first").alias("kept")).select("kept")
    # texts that go (kept is null), and those that stay but have several rows
    marked = texts.join(firsts, F.col("id").eqNullSafe(F.col("kept")), "left").where("kept is null or n > 1")
    marked = durable(marked.select(F.col("id").alias("marked"), "kept"))
    single = docs.join(marked, text_id.eqNullSafe(marked.marked), "left_anti")
    repeated = docs.join(marked.where("kept is not null"), text_id.eqNullSafe(marked.marked), "left_semi")
    return single.union(repeated.dropDuplicates(["doc_id", "text"]))
