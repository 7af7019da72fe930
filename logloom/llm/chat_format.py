"""Training texts of chats, rebuilt from the events that a chat service logs.

A conversation's log holds pieces of streamed messages, edits and
regenerations. They are folded into the messages that stood at the end, and
these are written out by a template that marks each turn and tells which parts a
model learns from. Control strings inside a message are broken up by a backslash,
so no message can end its own turn, and every text can be read back exactly.

Only Spark's own functions are used. One shuffle brings a conversation together;
as it ends up in one value, it must fit into a row.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


class Template(NamedTuple):
    """Strings around a turn, the role whose texts are learned, and further strings that no text may hold."""

    start: str = "<|start|>"
    message: str = "<|message|>"
    end: str = "<|end|>"
    learned: str = "assistant"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|im_start|>", "<|im_end|>", "<|endoftext|>")


def escape(text: Column, template: Template) -> Column:
    """``text`` with its backslashes doubled and one put after the first character of each control string."""
    strings = {template.start, template.message, template.end, *template.reserved}
    first = "|".join(f"{re.escape(s[0])}(?={re.escape(s[1:])})" for s in sorted(strings))
    return F.regexp_replace(F.regexp_replace(text, r"\\", r"\\\\"), first, r"$0\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(\\?)", "$1")


def fold_events(events: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text): the messages that remain at the end of each conversation's log.

    ``events`` has conv_id, seq, turn, kind, role and text, in any order. By seq,

    * ``delta`` adds its text to the message of its turn,
    * ``edit`` puts its text in place of all that the message held,
    * ``regenerate`` empties the message and takes back all later turns.

    Other kinds count as ``delta`` and a null text as empty. A message has the
    role that was named last, or an empty one. Events should have a seq of their
    own; equal ones are taken in the order of their texts. Rows without
    conv_id, seq or turn are no events.
    """
    events = events.select("conv_id", "seq", "turn", "kind", "role", F.coalesce("text", F.lit("")).alias("text")).where("conv_id is not null and seq is not null and turn is not null")
    so_far, message = Window.partitionBy("conv_id").orderBy("turn"), Window.partitionBy("conv_id", "turn")
    begun = F.max(F.when(F.col("kind") == "regenerate", F.col("seq"))).over(so_far)
    edited = F.max(F.when(F.col("kind") == "edit", F.col("seq"))).over(message)
    left = events.withColumn("begun", begun).where("begun is null or seq >= begun").withColumn("edited", edited)
    left = left.withColumn("text", F.when(F.col("seq") < F.col("edited"), "").otherwise(F.col("text")))
    pieces = F.transform(F.sort_array(F.collect_list(F.struct("seq", "text"))), lambda e: e["text"])
    role = F.max(F.when(F.col("role").isNotNull(), F.struct("seq", "role")))["role"]
    return left.groupBy("conv_id", "turn").agg(F.coalesce(role, F.lit("")).alias("role"), F.array_join(pieces, "").alias("text"))


def format_messages(messages: DataFrame, template: Template = Template()) -> DataFrame:
    """(conv_id, segments): each conversation as pieces of text, and whether a model learns from them.

    ``messages`` has conv_id, turn, role and text without nulls. The pieces, put
    together, are the training text; those learned hold one message each.
    """
    escaped = messages.select("conv_id", "turn", F.col("role") == template.learned, escape(F.col("role"), template), escape(F.col("text"), template)).toDF("conv_id", "turn", "learned", "role", "text")
    piece = lambda learned, *parts: F.struct(F.concat(*parts).alias("text"), F.lit(learned).alias("learned"))
    head = lambda m: (F.lit(template.start), m["role"], F.lit(template.message))
    end = F.lit(template.end)
    turns = F.sort_array(F.collect_list(F.struct("turn", "learned", "role", "text")))
    pieces = F.transform(turns, lambda m: F.when(m["learned"], F.array(piece(False, *head(m)), piece(True, m["text"]), piece(False, end))).otherwise(F.array(piece(False, *head(m), m["text"], end))))
    return escaped.groupBy("conv_id").agg(F.flatten(pieces).alias("segments"))


def whole_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned_text(segments: Column) -> Column:
    """The messages that a model learns from, as they were before the template."""
    return unescape(whole_text(F.filter(segments, lambda s: s["learned"])))


def read_turns(text: Column, template: Template = Template()) -> Column:
    """The turns (role, text) that a formatted text holds."""
    turns = F.filter(F.split(text, re.escape(template.end)), lambda t: t != "")
    parts = lambda t: F.split(F.substring(t, len(template.start) + 1, 1 << 30), re.escape(template.message))
    return F.transform(F.transform(turns, parts), lambda p: F.struct(unescape(p[0]).alias("role"), unescape(p[1]).alias("text")))
