"""Logged chats: cumulative snapshots collapse into the longest conversation.

Chat services often log a conversation again after every turn. A snapshot then
is a prefix of a longer one. Each turn gets a hash of its place, role and text,
and the running XOR of these identifies every prefix. Conversations whose own
hash is a proper prefix of another are dropped by an anti-join; the others are
rendered for training.

All of it is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockaudit.session import stored

#: Opens and closes a turn. Inside texts both are broken up, so that no text
#: can start a turn of its own.
OPEN, CLOSE = "<|im_start|>", "<|im_end|>"


def number_turns(turns: DataFrame) -> DataFrame:
    """``turns`` (``conv_id``, ``turn``, ``role``, ``text``) without repeated rows,
    with ``place`` from 1 and ``prefix``, two hashes of the turns up to here.

    Turns follow ``turn``, nulls last, then role and text. A null role or text
    differs from an empty one. Rows without ``conv_id`` belong to no
    conversation and are left out.
    """
    rows = turns.select("conv_id", "turn", "role", "text").filter("conv_id IS NOT NULL").distinct()
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    placed = rows.withColumn("place", F.row_number().over(order))
    known = F.concat(F.col("role").isNull().cast("string"), F.col("text").isNull().cast("string"))
    so_far = Window.partitionBy("conv_id").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    running = [F.bit_xor(F.xxhash64(F.lit(seed), "place", known, "role", "text")).over(so_far) for seed in (1, 2)]
    return placed.withColumn("prefix", F.struct(F.col("place").alias("n"), running[0].alias("a"), running[1].alias("b")))


def maximal_conversations(numbered: DataFrame) -> DataFrame:
    """``conv_id``, ``n_turns`` and ``n_copies`` of the conversations that no
    longer one continues; of equal ones, the smallest id stands for all.

    Both sides of the anti-join hold each hash once, however often a
    conversation or an opening turn occurs.
    """
    whole = numbered.groupBy("conv_id").agg(F.max("prefix").alias("prefix"))
    distinct = whole.groupBy("prefix").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_copies"))
    ends = numbered.select("conv_id", "place", "prefix").join(
        whole.select("conv_id", F.col("prefix.n").alias("n_turns")), "conv_id")
    continued = ends.filter(F.col("place") < F.col("n_turns")).select("prefix").distinct()
    return (distinct.join(continued, "prefix", "left_anti")
            .select("conv_id", F.col("prefix.n").alias("n_turns"), "n_copies"))


def _plain(value: str) -> Column:
    return F.replace(F.coalesce(value, F.lit("")), F.lit("<|"), F.lit("< |"))


def training_chats(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``n_turns``, ``n_copies`` and ``chat``, the rendered turns, of
    every maximal conversation. A null role or text is rendered empty."""
    numbered = stored(number_turns(turns), "turns")
    kept = maximal_conversations(numbered)
    line = F.concat(F.lit(OPEN), _plain("role"), F.lit("\n"), _plain("text"), F.lit(CLOSE + "\n"))
    rendered = (numbered.select("conv_id", F.struct("place", line.alias("line")).alias("turn"))
                .join(kept.select("conv_id"), "conv_id", "left_semi")
                .groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns")))
    return rendered.join(kept, "conv_id").select(
        "conv_id", "n_turns", "n_copies", F.array_join("turns.line", "").alias("chat"))
