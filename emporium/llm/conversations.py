"""Chat formatting of logged conversations, without snapshots of longer ones.

A chat service logs a conversation again after each turn, so most logged
conversations are prefixes of longer ones.  Every prefix gets a rolling hash:
the exclusive or of its turns' hashes, each with its turn number inside.  A
conversation whose hash is that of a shorter part of another one is dropped by
an anti-join, equal conversations collapse to the smallest id, and the rest is
rendered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Turns that are hashed and rendered together; a longer conversation spreads
#: over several tasks and is rendered in several parts.
BLOCK_TURNS = 4096


def clean_turns(turns: DataFrame) -> DataFrame:
    """Rows with a conversation, without nulls in the other columns."""
    return turns.where("conv_id IS NOT NULL").select(
        "conv_id", F.coalesce(F.col("turn").cast("long"), F.lit(-1)).alias("turn"),
        F.coalesce("role", F.lit("unknown")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    ).withColumn("block", F.floor(F.greatest("turn", F.lit(0)) / BLOCK_TURNS))


def prefix_hashes(turns: DataFrame) -> DataFrame:
    """``a``, ``b`` (two 64-bit hashes) and ``size`` of every prefix of every
    conversation; ``whole`` marks the conversation itself."""
    said = turns.select("conv_id", "block", "turn", F.xxhash64("role", F.lit(0), "text").alias("said")).distinct()
    by_turn = said.groupBy("conv_id", "block", "turn").agg(
        F.bit_xor(F.xxhash64("turn", "said")).alias("a"), F.bit_xor(F.xxhash64("said", "turn", F.lit(1))).alias("b"), F.count("*").alias("size")
    )
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy("conv_id")
    blocks = by_turn.groupBy("conv_id", "block").agg(
        F.bit_xor("a").alias("ba"), F.bit_xor("b").alias("bb"), F.sum("size").alias("bs"), F.max("turn").alias("last")
    ).select(
        "conv_id", "block", F.max("last").over(later).alias("last"),
        *[F.coalesce(f(c).over(earlier), F.lit(0)).alias(c) for f, c in ((F.bit_xor, "ba"), (F.bit_xor, "bb"), (F.sum, "bs"))],
    )
    inside = Window.partitionBy("conv_id", "block").orderBy("turn").rowsBetween(Window.unboundedPreceding, 0)
    return by_turn.join(blocks, ["conv_id", "block"]).select(
        "conv_id", F.bit_xor("a").over(inside).bitwiseXOR(F.col("ba")).alias("a"), F.bit_xor("b").over(inside).bitwiseXOR(F.col("bb")).alias("b"),
        (F.sum("size").over(inside) + F.col("bs")).alias("size"), (F.col("turn") == F.col("last")).alias("whole"),
    )


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id`` of each conversation that no other one continues; of equal
    conversations that with the smallest id."""
    prefixes = prefix_hashes(turns)
    wholes = prefixes.where("whole").groupBy("a", "b", "size").agg(F.min("conv_id").alias("conv_id"))
    parts = prefixes.where("NOT whole").select("a", "b", "size").distinct()
    return wholes.join(parts, ["a", "b", "size"], "left_anti").select("conv_id")


def format_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``part``, ``n_turns`` and ``text`` of the maximal
    conversations, each turn as ``<|im_start|>role``, its text and
    ``<|im_end|>``.

    Turns are in the order of their number, then of role and text; repeated rows
    count once.  A null number comes first, a null role is ``unknown``, a null
    text is empty, and rows with a null ``conv_id`` are left out.
    """
    turns = clean_turns(turns)
    said = F.sort_array(F.collect_set(F.struct("turn", "role", "text")))
    line = lambda t: F.concat(F.lit("<|im_start|>"), t["role"], F.lit("\n"), t["text"], F.lit("<|im_end|>\n"))
    return (
        turns.join(maximal_conversations(turns), "conv_id", "left_semi")
        .groupBy("conv_id", "block").agg(said.alias("said"))
        .select("conv_id", F.col("block").alias("part"), F.size("said").alias("n_turns"), F.array_join(F.transform("said", line), "").alias("text"))
    )
