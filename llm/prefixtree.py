"""The tree of common beginnings of conversations."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from llm.centroids import subtree_sums
from llm.graphs import durable

BLOCK_TURNS = 500_000
ROOT = 0
NODE = (
    "node long, parent long, conv_id long, parent_conv_id long, depth long, n_convs long, n_children long, "
    "n_leaves long, saved_tokens long, length long, ends_sha256 string, border long"
)
NO_ENDS = hashlib.sha256(b"").hexdigest()


def _paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per conversation: its nodes from the first turn on, and the length of each one's text.

    A node's id combines the hashes of the turns up to it, each mixed with its place.
    """
    text = F.coalesce("text", F.lit(""))
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.xxhash64(F.coalesce("role", F.lit("")), text).alias("said"), F.char_length(text).alias("length"))
    listed = turns.select("conv_id", said.alias("said")).unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    listed = listed.where("conv_id is not null").groupBy(F.col("conv_id").cast("long")).agg(F.sort_array(F.collect_list("said")).alias("turns"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, lengths = batch.column(1), batch.column(2)
            offsets = hashes.offsets.to_numpy()
            begin = offsets[0]
            flat = hashes.values.to_numpy()[begin : offsets[-1]].view(np.uint64)
            sizes = np.diff(offsets)
            first = np.repeat(offsets[:-1] - begin, sizes)
            place = (np.arange(len(flat)) - first + 1).astype(np.uint64)
            mixed = (flat ^ place * np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xD6E8FEB86659FD93)
            mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15)
            so_far = np.append(np.uint64(0), np.bitwise_xor.accumulate(mixed ^ mixed >> np.uint64(29)))
            path = pa.ListArray.from_arrays(pa.array(offsets - begin), pa.array((so_far[1:] ^ so_far[first]).view(np.int64)))
            last = np.where(sizes > 0, np.append(path.values.to_numpy(), ROOT)[offsets[1:] - begin - 1], ROOT)
            yield pa.RecordBatch.from_arrays([batch.column(0), path, lengths, pa.array(last)], names=["conv_id", "path", "lengths", "last"])

    return listed.select("conv_id", "turns.said", "turns.length").mapInArrow(run, "conv_id long, path array<long>, lengths array<int>, last long")


def _ends(paths: DataFrame) -> DataFrame:
    """Per node at which conversations end: their number, the smallest conv_id and a checksum of all.

    Sorted ids are joined to texts in blocks first, so that a checksum over very many takes few rows.
    """

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            last, ids = (batch.column(k).to_numpy() for k in range(2))
            starts = np.flatnonzero(np.append(True, last[1:] != last[:-1])) if len(last) else np.zeros(0, int)
            stops = [*starts[1:].tolist(), len(last)][: len(starts)]
            texts = [",".join(map(str, ids[a:b].tolist())) for a, b in zip(starts.tolist(), stops, strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(last[starts]), pa.array(ids[starts]), pa.array(np.array(stops, np.int64) - starts), pa.array(texts, pa.string())], names=["last", "first", "n", "ids"])

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node = first = digest = None
        count = 0
        for batch in batches:
            found = []
            for last, least, n, ids in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if last != node:
                    if digest:
                        found.append((node, first, count, digest.hexdigest()))
                    node, first, count, digest = last, least, 0, hashlib.sha256()
                digest.update(f",{ids}".encode() if count else ids.encode())
                count += n
            yield _batch(found)
        if digest:
            yield _batch([(node, first, count, digest.hexdigest())])

    def _batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows, strict=True) if rows else [[]] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.string()), strict=True)], names=["last", "first", "n_ends", "ends_sha256"])

    ids = paths.select("last", "conv_id").repartitionByRange("last", "conv_id").sortWithinPartitions("last", "conv_id")
    blocks = ids.mapInArrow(joined, "last long, first long, n long, ids string")
    return blocks.repartition("last").sortWithinPartitions("last", "first").mapInArrow(digested, "last long, first long, n_ends long, ends_sha256 string")


def _block(rows: pa.Table, number: int) -> pa.Table:
    """The nodes of consecutive conversations in path order, with totals over what this block has below them.

    Nodes of its first and its last path may go on in other blocks: they come as `border` rows,
    once per path, and their own share of the totals is left out.
    """
    rows = rows.combine_chunks()
    lists = rows.column("path").chunk(0)
    offsets = lists.offsets.to_numpy()
    flat, lengths = (x.values.to_numpy()[x.offsets[0].as_py() : x.offsets[-1].as_py()] for x in (lists, rows.column("lengths").chunk(0)))
    offsets = offsets - offsets[0]
    n_ends, first, checks = (rows.column(name).to_numpy() for name in ("n_ends", "first", "ends_sha256"))
    sizes = np.diff(offsets)
    row = np.repeat(np.arange(len(sizes)), sizes)
    depth = np.arange(len(flat)) - offsets[row]
    before = offsets[np.maximum(row - 1, 0)] + depth
    new = (row == 0) | (depth >= sizes[np.maximum(row - 1, 0)])
    new |= flat[np.minimum(before, len(flat) - 1)] != flat
    # the root is node 0; every path's node at a depth is the newest there
    number_of = np.where(new, np.cumsum(new), 0)
    order = np.argsort(depth, kind="stable")
    shift = depth[order] * (len(flat) + 1)
    at = np.empty(len(flat), np.int64)
    at[order] = np.maximum.accumulate(number_of[order] + shift) - shift
    made = np.flatnonzero(new)
    n = len(made) + 1
    parent = np.full(n, -1)
    parent[1:] = np.where(depth[made] > 0, at[made - 1], 0)
    last_row = np.full(n, len(sizes) - 1)
    last_row[at] = row
    ends = np.cumsum(np.bincount(row[made], minlength=len(sizes)))[last_row] + 1
    convs = np.bincount(at, n_ends[row], n).astype(np.int64)
    convs[0] = n_ends.sum()
    least = np.full(n, first.min())
    least[1:] = first[row[made]]
    np.minimum.at(least, at, first[row])
    ids, long = np.append(ROOT, flat[made]), np.append(0, lengths[made]).astype(np.int64)
    check = np.full(n, NO_ENDS, object)
    check[np.where(sizes > 0, np.append(at, 0)[offsets[1:] - 1], 0)] = checks
    sides = [np.append(0, at[offsets[r] : offsets[r + 1]]) for r in {0, len(sizes) - 1}]
    border = np.zeros(n, bool)
    border[np.concatenate(sides)] = True
    children = np.bincount(parent[1:][~border[1:]], minlength=n)
    own = np.stack([(children == 0) & ~border, np.where(border, 0, (convs - 1) * long)], axis=1).astype(np.int64)
    totals = subtree_sums(parent, ends, own)
    inner = np.flatnonzero(~border)
    nodes = np.concatenate([inner, *sides])
    # a node on both paths is counted on one
    counted = np.ones(len(nodes), np.int64)
    if len(sides) == 2:
        counted[len(inner) + len(sides[0]) :] = ~np.isin(sides[1], sides[0])
    known = ~border[parent[nodes]] & (parent[nodes] >= 0)
    path = np.concatenate([np.full(len(side), 2 * number + k) for k, side in enumerate(sides)])
    return pa.table(
        {
            "node": ids[nodes],
            "parent": pa.array(ids[parent[nodes]], mask=parent[nodes] < 0),
            "conv_id": least[nodes],
            "parent_conv_id": pa.array(least[parent[nodes]], mask=~known),
            "depth": np.append(0, depth[made] + 1)[nodes],
            "n_convs": convs[nodes] * counted,
            "n_children": children[nodes] * counted,
            "n_leaves": totals[nodes, 0] * counted,
            "saved_tokens": totals[nodes, 1] * counted,
            "length": long[nodes],
            "ends_sha256": pa.array(np.where(check[nodes] == NO_ENDS, None, check[nodes]), pa.string()),
            "border": pa.array(np.append(np.zeros(len(inner), np.int64), path), mask=np.append(np.ones(len(inner), bool), np.zeros(len(path), bool))),
        }
    )


def _blocks(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """The nodes of a partition, in blocks of some `most` turns."""
    number, held, turns = TaskContext.get().partitionId() << 24, [], 0
    step = min(1000, most)
    for batch in batches:
        for k in range(0, batch.num_rows, step):
            part = batch.slice(k, step)
            held.append(part)
            turns += part.num_rows + len(part.column(0).flatten())
            if turns >= most:
                yield from _block(pa.Table.from_batches(held), number).to_batches(10_000)
                number, held, turns = number + 1, [], 0
    if turns:
        yield from _block(pa.Table.from_batches(held), number).to_batches(10_000)


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """Every distinct beginning of a conversation, as a node of the tree that they form.

    `turns` has an integer conv_id, turn, role and text; other columns are not used. Turns
    follow each other by turn (null first), those with the same one by role and a hash. A null
    role or text counts as empty; rows without a conv_id are left out. `conversations` names
    (conv_id) more conversations, which may have no turn. A conversation's turns must fit into
    memory, without their texts. No conversation gives no node.

    Per node: conv_id (smallest of the conversations that begin so) and depth (turns), which
    say where to read it; parent_conv_id (null for the root, which has no turn); n_convs that
    begin so; n_children; n_leaves below it, itself included if it has no child; saved_tokens,
    the characters that need not be stored or read again if common beginnings are kept once;
    ends_sha256, a checksum of the conversations that end here (their ids in ascending order,
    comma-separated), as their list may be long.

    Conversations are sorted by path, so that each task has connected parts of the tree, of some
    `block_turns` turns, and adds them up by centroid decomposition. Only paths at the borders of parts are put together
    across tasks.
    """
    paths = durable(_paths(turns, conversations if conversations is not None else turns.select("conv_id").limit(0)))
    distinct = _ends(paths).join(paths.drop("last"), F.col("first") == F.col("conv_id"))
    ordered = distinct.select("path", "lengths", "n_ends", "first", "ends_sha256").repartitionByRange("path").sortWithinPartitions("path")
    nodes = durable(ordered.mapInArrow(lambda batches: _blocks(batches, block_turns), NODE))

    border = nodes.where("border is not null")
    merged = durable(
        border.groupBy("node").agg(
            F.min("parent").alias("parent"),
            F.min("conv_id").alias("conv_id"),
            F.min("depth").alias("depth"),
            *(F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")),
            F.min("length").alias("length"),
            F.min("ends_sha256").alias("ends_sha256"),
            F.min("border").alias("owner"),
        )
    )
    more = merged.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("more"))
    merged = durable(merged.join(more, "node", "left").withColumn("n_children", F.col("n_children") + F.coalesce("more", F.lit(0))).drop("more"))
    # each border node's own share, added along the one path that owns it up to the root
    own = merged.select("node", F.col("owner").alias("border"), (F.col("n_children") == 0).cast("long").alias("leaf"), ((F.col("n_convs") - 1) * F.col("length")).alias("saved"))
    up = Window.partitionBy("border").orderBy(F.desc("depth"))
    shares = border.select("node", "border", "depth").join(own, ["node", "border"], "left")
    shares = shares.select("node", *(F.sum(F.coalesce(name, F.lit(0))).over(up).alias(name) for name in ("leaf", "saved")))
    shares = shares.groupBy("node").agg(F.sum("leaf").alias("leaf"), F.sum("saved").alias("saved"))
    whole = merged.join(shares, "node").withColumns({"n_leaves": F.col("n_leaves") + F.col("leaf"), "saved_tokens": F.col("saved_tokens") + F.col("saved"), "parent_conv_id": F.lit(None).cast("long")})
    columns = ["parent", "conv_id", "parent_conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    every = nodes.where("border is null").select(columns).union(whole.select(columns))
    above = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    return every.join(above, "parent", "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "above").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"),
    )
