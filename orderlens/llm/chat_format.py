"""Format conversations as training texts with a loss mask, and read them back.

A run of turns by one role is one block::

    <|im_start|>role<|im_sep|>text<|im_next|>next text of the same role<|im_end|>

Control strings inside roles and texts are escaped: a backslash is doubled and
``<|`` becomes ``<\\|``, so no text can end its own block, and reading back gives
every turn as it was.  The loss covers the texts of the assistant and nothing
else, neither marks nor other roles.  Everything is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, NEXT, END = "<|im_start|>", "<|im_sep|>", "<|im_next|>", "<|im_end|>"


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text): conv_id, formatted and segments.

    ``segments`` are the formatted text in order, as structs (text, loss), where
    loss marks what the model learns to write.  Turns are ordered by turn, then
    role and text, those without a turn number first; equal rows stay.  A null
    role or text is empty, and so is not the assistant's.  Rows with a null
    conv_id are one conversation.
    """
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    listed = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(row)).alias("turns"))

    def segments(turn: Column, i: Column) -> Column:
        before, after = F.get("turns", i - 1)["role"], F.get("turns", i + 1)["role"]
        head = F.when(before.eqNullSafe(turn["role"]), F.lit(NEXT)).otherwise(F.concat(F.lit(START), escape(turn["role"]), F.lit(SEPARATOR)))
        tail = F.when(after.eqNullSafe(turn["role"]), F.lit("")).otherwise(F.lit(END))
        parts = ((head, F.lit(False)), (escape(turn["text"]), turn["role"] == "assistant"), (tail, F.lit(False)))
        return F.array(*(F.struct(text.alias("text"), loss.alias("loss")) for text, loss in parts))

    built = listed.select("conv_id", F.flatten(F.transform("turns", segments)).alias("segments"))
    return built.select("conv_id", F.array_join(F.col("segments")["text"], "").alias("formatted"), "segments")


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) that a formatted conversation holds."""

    def block_turns(block: Column) -> Column:
        role = unescape(F.substring_index(block, SEPARATOR, 1))
        texts = F.split(F.substring_index(block, SEPARATOR, -1), f"\\Q{NEXT}\\E")
        return F.transform(texts, lambda text: F.struct(role.alias("role"), unescape(text).alias("text")))

    blocks = F.transform(F.split(formatted, f"\\Q{START}\\E"), lambda block: F.substring_index(block, END, 1))
    return F.flatten(F.transform(F.slice(blocks, F.lit(2), F.size(blocks)), block_turns))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back, and describe what was read.

    Returns conv_id, n_turns, turns_sha256 (of role, line feed, text, line feed
    for every turn), loss_chars and loss_sha256 (the unescaped text under the
    loss mask) and formatted_chars.
    """
    formatted = format_conversations(turns).select(
        "conv_id",
        "formatted",
        read_turns(F.col("formatted")).alias("read"),
        F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "").alias("loss"),
    )
    told = F.array_join(F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return formatted.select(
        "conv_id",
        F.size("read").cast("long").alias("n_turns"),
        F.sha2(told.cast("binary"), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
