"""Chat logs as training text, without snapshots of conversations that went on.

Chat services log a conversation again after every turn, so most logged
conversations are the beginning of a longer one.  A rolling hash over the turns
gives every prefix of every conversation a fingerprint; a conversation whose
whole fingerprint is another's proper prefix is a snapshot and is dropped by an
anti-join.  Only hashes are compared; texts move once, when the conversations
that stay are rendered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storepulse.sources.sinks import checkpointed

START, END = "<|im_start|>", "<|im_end|>"


def _content(seed: int) -> Column:
    """Hash of a turn's role and text that tells null from empty."""
    return F.xxhash64(F.coalesce("role", F.lit("")), F.col("text").isNull(), F.coalesce("text", F.lit("")), F.lit(seed))


def prefixes(turns: DataFrame) -> DataFrame:
    """(conv_id, length, one, two, last): fingerprint of each prefix of each conversation.

    The fingerprint is a pair of running sums over hashes of (position, turn),
    128 bits that depend on content and order.  last marks the whole conversation.
    """
    rows = turns.filter("conv_id is not null").select("conv_id", "turn", "role", _content(0).alias("a"), _content(1).alias("b")).distinct()
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "a", "b")
    placed = rows.withColumn("length", F.row_number().over(order))
    summed = lambda c: F.sum(F.xxhash64("length", c).cast("decimal(20,0)")).over(
        order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return placed.select("conv_id", "length", summed("a").alias("one"), summed("b").alias("two"),
                         F.lead("length").over(order).isNull().alias("last"))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, n_turns, n_copies) of the conversations that no other one continues.

    Of conversations with equal turns the smallest conv_id stays; n_copies counts them.
    """
    found = checkpointed(prefixes(turns))
    whole = found.filter("last").groupBy("length", "one", "two").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies"))
    begun = found.filter("not last").select("length", "one", "two").distinct()
    return whole.join(begun, ["length", "one", "two"], "left_anti").select(
        "conv_id", F.col("length").cast("bigint").alias("n_turns"), "n_copies")


def render_conversations(turns: DataFrame) -> DataFrame:
    """One row for each conversation that stays: conv_id, n_turns, n_copies and its text in chat markup.

    ``turns`` has conv_id, turn, role and text; other columns are ignored.
    Repeated rows are one turn.  Turns sort by number (those without one first),
    then by role and content.  A null role is rendered as ``unknown`` and a null
    text as empty.  Markup inside a text is broken up so that it can't end or
    begin a turn.  Turns without conv_id belong to no conversation and are left out.
    """
    stay = checkpointed(maximal_conversations(turns))
    turn = F.struct("turn", "role", _content(0).alias("a"), _content(1).alias("b"), "text")
    together = (turns.join(stay, "conv_id").groupBy("conv_id", "n_turns", "n_copies")
                .agg(F.sort_array(F.collect_set(turn)).alias("turns")))
    plain = lambda c: F.regexp_replace(c, r"<\|(im_start|im_end)\|>", "<| $1 |>")
    line = lambda t: F.concat(F.lit(START), F.coalesce(plain(t["role"]), F.lit("unknown")), F.lit("\n"),
                              F.coalesce(plain(t["text"]), F.lit("")), F.lit(END + "\n"))
    return together.select("conv_id", "n_turns", "n_copies", F.array_join(F.transform("turns", line), "").alias("text"))
