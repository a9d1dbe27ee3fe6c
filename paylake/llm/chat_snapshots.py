"""Training texts from logged conversations, without the snapshots that longer ones contain.

Chat logs often store a conversation again after every turn. A rolling hash of
the turns so far identifies every prefix, so a conversation that another one
continues is found by an equality join, whatever its length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paylake.llm.common import load, stored

# Turn numbers in one block. Prefixes are hashed within blocks, then across them.
BLOCK = 500


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id, snapshots`` of the conversations that no other one continues.

    Of conversations with the same turns the smallest conv_id stays, and
    ``snapshots`` says how many there were. Turns are told apart by number, role
    and text; nulls count as values, a repeated row counts once, and turns with
    the same number form one step.
    """
    number = F.coalesce(F.col("turn").cast("long"), F.lit(-1))
    said = (turns.select("conv_id", number.alias("turn"), F.xxhash64(number, "role", F.col("role").isNull(), "text", F.col("text").isNull()).alias("a"),
                         F.xxhash64(F.lit(7), "text", F.col("text").isNull(), "role", F.col("role").isNull(), number).alias("b"))
            .distinct())
    steps = stored(said.groupBy("conv_id", F.floor(F.col("turn") / BLOCK).alias("block"), "turn")
                   .agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b")), "chat_steps")
    before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (steps.groupBy("conv_id", "block").agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))
              .select("conv_id", "block", *(F.coalesce(F.bit_xor(c).over(before), F.lit(0)).alias(f"{c}0") for c in "ab")))
    so_far = Window.partitionBy("conv_id", "block").orderBy("turn")
    joined = steps.alias("s").join(blocks.alias("k"), F.expr("s.conv_id <=> k.conv_id AND s.block = k.block"))
    prefixes = (joined.select("s.conv_id", "s.block", "turn", "a0", "b0", "a", "b")
                .select(*(F.col(f"{c}0").bitwiseXOR(F.bit_xor(c).over(so_far)).alias(c) for c in "ab"))
                .groupBy("a", "b").agg(F.count("*").alias("reached")))
    whole = (steps.groupBy("conv_id").agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))
             .groupBy("a", "b").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("snapshots")))
    # More conversations reach this point than end here: some go on.
    continued = whole.join(prefixes, ["a", "b"]).filter("reached > snapshots").select("a", "b")
    return whole.join(continued, ["a", "b"], "left_anti").select("conv_id", "snapshots")


def render(turns: DataFrame, keep: DataFrame) -> DataFrame:
    """``conv_id, n_turns, snapshots, text``: the kept conversations in chat markup, one row each.

    Missing roles and texts render as empty. An opening marker inside a text gets a
    space, so that no text can start a turn. Rows without a conv_id form one conversation.
    """
    plain = lambda c: F.replace(F.coalesce(F.col(c), F.lit("")), F.lit("<|"), F.lit("< |"))
    number = F.coalesce(F.col("turn").cast("long"), F.lit(-1))
    chosen = turns.alias("t").join(keep.alias("k"), F.expr("t.conv_id <=> k.conv_id"))
    markup = F.concat(F.lit("<|im_start|>"), F.col("role"), F.lit("\n"), F.col("text"), F.lit("<|im_end|>\n"))
    return (chosen.select("t.conv_id", "snapshots", number.alias("turn"), plain("role").alias("role"), plain("text").alias("text"))
            .distinct()
            .select("conv_id", "snapshots", F.struct("turn", "role", markup.alias("line")).alias("x"))
            .groupBy("conv_id").agg(F.max("snapshots").alias("snapshots"), F.array_sort(F.collect_list("x")).alias("x"))
            .select("conv_id", F.size("x").alias("n_turns"), "snapshots", F.array_join("x.line", "").alias("text")))


def run_chat_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every maximal conversation of the logs in chat markup."""
    turns = load(spark, tables_dir, "conversations").select("conv_id", "turn", "role", "text")
    return render(turns, stored(maximal_conversations(turns), "chat_kept"))
