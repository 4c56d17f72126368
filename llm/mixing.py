"""Sources mixed to tempered weights, by whole and partial passes over permuted blocks."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from llm.graphs import durable

#: Tables of up to this many rows (of a few numbers each) are sent to every executor.
BROADCAST_ROWS = 100_000


@dataclass(frozen=True)
class Weights:
    """Source weights are token shares to the power `exponent`, divided by `total`."""

    exponent: float
    total: float
    entropy: float
    budget: float
    most_repeats: float


def word_count(text: Column) -> Column:
    """Words of a text, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0))


def _measured(shares: DataFrame, exponents: list[float], tokens: int, budget: int | None) -> list[Weights]:
    """The weights that each exponent gives, from one pass over the sources."""
    power, tilt = F.pow("share", "a"), F.pow("share", F.col("a") - 1)
    rows = (
        shares.select("share", F.explode(F.array(*map(F.lit, exponents))).alias("a"))
        .groupBy("a")
        .agg(F.sum(power).alias("z"), F.sum(power * F.log("share")).alias("e"), F.min(tilt).alias("low"), F.max(tilt).alias("high"))
        .orderBy("a")
        .collect()
    )
    found = []
    for r in rows:
        size = budget or tokens * r.z / r.low
        found.append(Weights(r.a, r.z, math.log(r.z) - r.a * r.e / r.z, size, r.high / r.z * size / tokens))
    return found


def tempered_weights(
    shares: DataFrame, tokens: int, *, entropy: float | None = None, repeats: float | None = None, budget: int | None = None
) -> Weights:
    """Bisect the exponent until the weights have an entropy (in nats) or repetition.

    With `entropy`, the exponent between 0 and 8 whose weights come nearest to it from
    above; with `repeats`, the one nearest to 0 (equal weights) that passes over no source
    more than `repeats` times. Each pass over the sources tries 32 exponents of the interval.
    """
    if (entropy is None) == (repeats is None):
        raise ValueError("give either entropy or repeats")
    low, high = (0.0, 8.0) if repeats is None else (0.0, 1.0)
    for _ in range(6):
        tried = _measured(shares, [low + (high - low) * k / 32 for k in range(33)], tokens, budget)
        if repeats is None:
            right = [k for k, w in enumerate(tried) if w.entropy >= entropy] or [0]
            best = right[-1]
            low, high = tried[best].exponent, tried[min(best + 1, 32)].exponent
        else:
            right = [k for k, w in enumerate(tried) if w.most_repeats <= repeats * (1 + 1e-9)] or [32]
            best = right[0]
            low, high = tried[max(best - 1, 0)].exponent, tried[best].exponent
        if low == high:
            break
    return tried[best]


def mix_sources(
    docs: DataFrame,
    tokens: Column,
    *,
    source: str = "source",
    entropy: float | None = None,
    repeats: float | None = None,
    budget: int | None = None,
    block_tokens: int = 1_000_000,
    seed: int = 17,
) -> DataFrame:
    """Repeat documents so that sources have tempered weights (see `tempered_weights`).

    A source's part of `budget` tokens is spent on passes over its documents. Every pass
    takes the source's blocks, which hold about `block_tokens` each, in a new order; the
    last one ends with the document that still fits. Without a budget, the smallest one is
    taken that leaves no document out.

    Returns the columns of `docs`, then `pass` (from 1) and `place` (0 to 1, where in the mix
    the document comes; ordering by it interleaves the sources); columns of these
    names are replaced. A document counts as one token at least. A null source is a source
    like others; repeated rows are taken or left together.
    """
    kept = [c for c in docs.columns if c not in ("pass", "place")]
    h = F.xxhash64(F.lit(seed), F.col("doc.doc_id"))
    rows = docs.select(F.struct(*kept).alias("doc"), F.greatest(tokens, F.lit(1)).cast("long").alias("n")).withColumn("h", h)
    rows = rows.withColumn("s", F.col(f"doc.{source}"))
    sources = durable(rows.groupBy("s").agg(F.sum("n").alias("tokens")))
    count, total = sources.agg(F.count("*"), F.sum("tokens")).first()
    if not count:
        return docs.select(*kept, F.lit(1).alias("pass"), F.lit(0.0).alias("place"))
    shares = sources.withColumn("share", F.col("tokens") / total)
    chosen = tempered_weights(shares, total, entropy=entropy, repeats=repeats, budget=budget)
    plan = shares.select(
        F.col("s").alias("source"),
        "tokens",
        F.ceil(F.col("tokens") / block_tokens).alias("blocks"),
        (F.pow("share", F.lit(chosen.exponent)) / chosen.total * chosen.budget).alias("part"),
    )

    def dealt(table: DataFrame) -> DataFrame:
        side = F.broadcast(plan) if count <= BROADCAST_ROWS else plan
        return table.join(side, table.s.eqNullSafe(side.source)).withColumn("block", F.pmod("h", "blocks"))

    # every pass over every block, and the tokens of the source's passes before it
    small = dealt(rows.select("s", "h", "n"))
    blocks = small.groupBy("source", "block", "tokens", "part").agg(F.sum("n").alias("n"))
    passes = F.sequence(F.lit(1), F.greatest(F.ceil(F.col("part") / F.col("tokens") - 1e-9), F.lit(1)).cast("int"))
    order = Window.partitionBy("source", "pass").orderBy(F.xxhash64(F.lit(seed), "pass", "block"), "block")
    blocks = blocks.withColumn("pass", F.explode(passes)).withColumn(
        "before", (F.col("pass") - 1) * F.col("tokens") + F.sum("n").over(order) - F.col("n")
    )
    blocks = durable(blocks.withColumn("room", F.round(F.col("part") - F.col("before"))).where("room > 0"))
    # the block where a source's part ends: documents in the order of their hashes, while they fit
    last = blocks.where("room < n").select(F.col("source").alias("s2"), F.col("block").alias("b2"), "room", F.col("pass").alias("p2"))
    inner = small.join(last, small.source.eqNullSafe(last.s2) & (small.block == last.b2))
    fits = inner.withColumn("sum", F.sum("n").over(Window.partitionBy("source", "block").orderBy("h"))).where("sum <= room")
    ends = fits.groupBy("s2", "b2", "p2").agg(F.max("h").alias("end"))
    same = blocks.source.eqNullSafe(ends.s2) & (blocks.block == ends.b2) & (blocks["pass"] == ends.p2)
    taken = durable(
        blocks.join(ends, same, "left")
        .where("room >= n or end is not null")
        .select(F.col("source").alias("s3"), F.col("block").alias("b3"), "pass", "before", F.least("n", "room").alias("size"), F.col("part").alias("whole"), "end")
    )
    if taken.count() <= BROADCAST_ROWS:
        taken = F.broadcast(taken)
    whole = dealt(rows)
    mixed = whole.join(taken, whole.source.eqNullSafe(taken.s3) & (whole.block == taken.b3)).where("end is null or h <= end")
    # within its block a document's place is random, so that no place is crowded
    inside = F.pmod(F.xxhash64("h", "pass"), F.lit(2**30)) / 2**30
    return mixed.select("doc.*", "pass", ((F.col("before") + inside * F.col("size")) / F.col("whole")).alias("place"))
