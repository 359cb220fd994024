"""Chat formatting for supervised fine-tuning: one training example for each assistant turn.

An example is the conversation from its start to one assistant reply, in a marked template; only
that reply is trainable.  Marks cannot be forged: inside roles and texts a backslash is doubled
and ``<|`` becomes ``<\\|``, which ``unescape`` reverses.

Turns follow their number; equal numbers are ordered by role and text, null numbers come first and
repeated rows are repeated turns.  Null roles and texts count as empty.  Turns after the last
assistant reply, or conversations without one, end in an example with nothing trainable, so every
turn stands in the output.  A conversation must fit in memory, as its examples do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, ROLE_END, END = "<|im_start|>", "<|im_role|>", "<|im_end|>"


def escape(text: Column) -> Column:
    """``text`` with backslashes and the opening of control marks made harmless."""
    return F.replace(F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def training_examples(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                      role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Examples of each conversation: the conversation's id, ``example`` (from 0), ``text``, and
    the trainable characters' ``loss_start`` (from 0) and ``loss_length`` (0: none)."""
    rows = turns.select(
        F.col(conv_col).alias("conv"),
        F.struct(F.col(turn_col).alias("turn"), F.coalesce(F.col(role_col), F.lit("")).alias("role"),
                 F.coalesce(F.col(text_col), F.lit("")).alias("text")).alias("turn"))
    # Rendering happens once for each turn; examples are prefixes of the rendered conversation.
    talk = rows.groupBy("conv").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    rendered = talk.select("conv", F.transform("turns", lambda t: F.struct(
        F.concat(F.lit(START), escape(t["role"]), F.lit(ROLE_END)).alias("head"), escape(t["text"]).alias("body"),
        (t["role"] == "assistant").alias("reply"))).alias("turns"))
    spans = rendered.select(
        "conv", F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(END + "\n"))), "").alias("whole"),
        F.aggregate("turns", F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int,reply:boolean>>").alias("spans")),
                    lambda a, t: F.struct(
                        (a["at"] + F.length(t["head"]) + F.length(t["body"]) + len(END) + 1).alias("at"),
                        F.array_append(a["spans"], F.struct(
                            (a["at"] + F.length(t["head"])).alias("start"), F.length(t["body"]).alias("length"),
                            t["reply"].alias("reply"))).alias("spans")))["spans"].alias("spans"))
    last = F.element_at("spans", -1)
    targets = spans.select("conv", "whole", F.concat(
        F.filter("spans", lambda s: s["reply"]),
        F.when(~last["reply"], F.array(F.struct(F.length("whole").alias("start"), F.lit(0).alias("length"), F.lit(False).alias("reply"))))
        .otherwise(F.array().cast("array<struct<start:int,length:int,reply:boolean>>"))).alias("targets"))
    return (targets.select("conv", "whole", F.posexplode("targets").alias("example", "target"))
            .select(F.col("conv").alias(conv_col), "example",
                    F.when(F.col("target.reply"), F.substring("whole", F.lit(1), F.col("target.start") + F.col("target.length") + len(END) + 1))
                    .otherwise(F.col("whole")).alias("text"),
                    F.col("target.start").alias("loss_start"), F.col("target.length").alias("loss_length")))


def parse_turns(text: Column) -> Column:
    """The turns of a formatted example as an array of (role, text)."""
    parts = F.filter(F.split(text, r"<\|im_end\|>\n"), lambda x: x != "")
    # Escaped roles and texts never hold a control mark, so these cuts are certain.
    sides = F.transform(parts, lambda x: F.split(F.substring(x, F.lit(len(START) + 1), F.length(x)), r"<\|im_role\|>"))
    return F.transform(sides, lambda x: F.struct(unescape(x[0]).alias("role"), unescape(x[1]).alias("text")))


def conversation_digests(examples: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """What the formatted examples of each conversation say, as counts and digests: every turn, and
    all trainable text in order."""
    talk = examples.groupBy(conv_col).agg(
        F.max_by("text", "example").alias("whole"), F.sum(F.length("text")).alias("formatted_chars"),
        F.array_sort(F.collect_list(F.struct("example", unescape(F.expr("substring(text, loss_start + 1, loss_length)")).alias("loss")))).alias("losses"))
    read = talk.select(conv_col, "formatted_chars", parse_turns(F.col("whole")).alias("turns"),
                       F.array_join(F.col("losses.loss"), "").alias("loss"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(conv_col, F.size("turns").cast("bigint").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                       F.length("loss").cast("bigint").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")
