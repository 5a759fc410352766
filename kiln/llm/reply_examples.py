"""Training examples from conversations, one for each assistant reply.

An example holds all turns up to a reply, and only that reply is trainable.
Turns stand between control marks; a backslash before marks and backslashes
that occur in the texts themselves makes the format reversible.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"


def escaped(text: Column) -> Column:
    """``text`` without any control mark; null is empty."""
    text = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    return F.replace(text, F.lit("<|"), F.lit("<\\|"))


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(.)", "$1")


def reply_examples(
    turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
    reply_role: str = "assistant",
) -> DataFrame:
    """``(conv_id, last_turn, text, loss_start, loss_end)``: an example per reply.

    ``last_turn`` counts turns from 1.  The characters from ``loss_start`` up
    to ``loss_end`` are trainable.  Turns after the last reply would be in no
    example; they come in one more that has nothing to train
    (``loss_start = loss_end``).  Null roles and texts are empty; rows with
    equal turn numbers are ordered by role from the last in the alphabet (user
    before assistant), then by text.
    """
    row = F.struct(F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text"))
    before = lambda a, b: (
        F.when(a["turn"].eqNullSafe(b["turn"]) & (a["role"] == b["role"]), F.when(a["text"] < b["text"], -1).when(a["text"] > b["text"], 1).otherwise(0))
        .when(a["turn"].eqNullSafe(b["turn"]), F.when(a["role"] > b["role"], -1).otherwise(1))
        .when(a["turn"].isNull() | (a["turn"] < b["turn"]), -1).otherwise(1)
    )
    talks = turns.groupBy(F.col(conv_col).alias("conv_id")).agg(F.array_sort(F.collect_list(row), before).alias("turns"))
    written = lambda t: F.concat(F.lit(TURN), escaped(t["role"]), F.lit(TEXT), escaped(t["text"]), F.lit(END))
    ends = F.filter(
        F.sequence(F.lit(1), F.size("turns")),
        lambda i: (F.element_at("turns", i)["role"] == reply_role) | (i == F.size("turns")),
    )
    each = talks.select("conv_id", "turns", F.transform("turns", written).alias("parts"), F.explode(ends).alias("last_turn"))
    last = F.element_at("turns", F.col("last_turn"))
    example = each.select(
        "conv_id", "last_turn", F.array_join(F.slice("parts", F.lit(1), F.col("last_turn")), "").alias("text"),
        F.when(last["role"] == reply_role, F.length(escaped(last["text"]))).otherwise(0).alias("size"),
    )
    end = F.length("text") - len(END)
    return example.select("conv_id", "last_turn", "text", (end - F.col("size")).alias("loss_start"), end.alias("loss_end"))


def turns_of(example: Column) -> Column:
    """The ``(role, text)`` turns that an example's text holds."""
    parts = F.filter(F.split(example, r"<\|turn\|>"), lambda p: p != "")
    return F.transform(parts, lambda p: F.struct(
        unescaped(F.substring_index(p, TEXT, 1)).alias("role"),
        unescaped(F.substring_index(F.substring_index(p, TEXT, -1), END, 1)).alias("text"),
    ))


def trainable(example: Column, start: Column, end: Column) -> Column:
    """What an example trains, as it stood in the conversation."""
    return unescaped(F.substring(example, start + 1, end - start))


def example_digests(examples: DataFrame) -> DataFrame:
    """Read examples back: checksums of each conversation's turns and of its trainable text."""
    said = examples.select(
        "conv_id", "last_turn", F.length("text").alias("chars"), "text",
        trainable(F.col("text"), F.col("loss_start"), F.col("loss_end")).alias("loss"),
    )
    talks = said.groupBy("conv_id").agg(
        F.max_by("text", "last_turn").alias("whole"), F.sum("chars").alias("formatted_chars"),
        F.array_sort(F.collect_list(F.struct("last_turn", "loss"))).alias("losses"),
    ).withColumn("turns", turns_of(F.col("whole"))).withColumn("loss", F.array_join("losses.loss", ""))
    flat = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return talks.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(flat.cast("binary"), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("long").alias("formatted_chars"),
    )
