"""Logged conversations reduced to the complete ones and rendered as training text."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from llm.graphs import durable


def ordered_turns(turns: DataFrame) -> DataFrame:
    """Distinct turns with their place in the conversation and a hash of everything up to them.

    The hash is rolled on by combining it with one of the next turn and its place, in two
    independent halves. `last` marks the turn that ends the conversation.
    """
    rows = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("unknown")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    ).distinct()
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    placed = rows.withColumns({"place": F.row_number().over(order), "last": F.lead(F.lit(False), 1, True).over(order)})
    so_far = Window.partitionBy("conv_id").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    halves = (F.bit_xor(F.xxhash64(F.lit(seed), "place", "role", "text")).over(so_far) for seed in (1, 2))
    return placed.withColumn("prefix", F.struct(*(half.alias(f"h{k}") for k, half in enumerate(halves))))


def complete_conversations(turns: DataFrame) -> DataFrame:
    """Conversations (conv_id, turns) that no other one continues; of equal ones the smallest conv_id."""
    prefixes = durable(ordered_turns(turns).select("conv_id", "place", "prefix", "last"))
    whole = prefixes.where("last").groupBy("place", "prefix").agg(F.min("conv_id").alias("conv_id"))
    continued = prefixes.where("not last").select("place", "prefix").distinct()
    return whole.join(continued, ["place", "prefix"], "left_anti").select("conv_id", F.col("place").alias("turns"))


def render(turns: DataFrame, turn_format: str = "<|im_start|>%s\n%s<|im_end|>\n") -> DataFrame:
    """Render complete conversations: conv_id, turns and text, one row each.

    Chat logs often store a conversation anew after every turn. Such snapshots, and repeated
    conversations, are left out: only those stay that are no beginning of another.

    `turns` holds conv_id, turn, role and text; other columns are not used. Turns follow each
    other by `turn` (null first), then role and text; repeated rows count once. A null role is
    rendered as `unknown`, a null text as an empty one. Rows without a conv_id are left out.
    """
    turns = turns.where("conv_id is not null")
    kept = complete_conversations(turns)
    one = F.format_string(turn_format, F.coalesce("role", F.lit("unknown")), F.coalesce("text", F.lit("")))
    said = turns.select("conv_id", "turn", F.coalesce("role", F.lit("unknown")).alias("role"), F.coalesce("text", F.lit("")).alias("text"), one.alias("said"))
    texts = said.join(kept, "conv_id").groupBy("conv_id", "turns").agg(
        F.array_sort(F.collect_set(F.struct(F.col("turn").isNotNull().alias("known"), "turn", "role", "text", "said"))).alias("all")
    )
    return texts.select("conv_id", "turns", F.array_join(F.col("all.said"), "").alias("text"))
