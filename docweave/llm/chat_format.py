"""Conversations as training text, with a mask of what a model should learn to say.

A conversation's turns are collected, sorted and written one after another:

    <|start|>user<|message|>How are you?<|end|><|start|>assistant<|message|>Fine.<|end|>

Adjacent turns of one role become one message, with ``<|next|>`` between their
texts. A backslash breaks up control strings inside texts, so a text can't pose
as a turn, and ``read_turns`` gives back exactly what was written. All of it is
Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, MESSAGE, NEXT, END = "<|start|>", "<|message|>", "<|next|>", "<|end|>"
LEARNED_ROLE = "assistant"
# Strings that this format or a tokenizer takes for a command, without their first character: <|, <s>, </s>, [INST], [/INST].
CONTROL = r"(\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    """One more backslash after the first character of every control string."""
    return F.regexp_replace(text, r"([<\[]\\*)" + CONTROL, r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[]\\*)\\" + CONTROL, "$1$2")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conv_id with ``segments``, whose texts in a row are the formatted conversation.

    ``turns`` has conv_id, turn, role and text. A segment has ``text`` and ``learned``, true for exactly the
    texts of the assistant. Turns with equal numbers are ordered by role and text, and repeated rows are all
    written. A NULL text counts as empty. A NULL role is written without a start mark and differs from all
    others. Turns without a conv_id form one conversation. Other columns are not carried.
    """
    turn = F.struct("turn", "role", F.coalesce("text", F.lit("")).alias("text"))
    sorted_turns = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    segment = lambda text, learned: F.struct(text.alias("text"), learned.alias("learned"))

    def written(turn: Column, at: Column) -> Column:
        # Neighbours are compared in place: an accumulating aggregate would copy what it has with every turn.
        before = F.get("turns", at - 1)
        header = F.coalesce(F.concat(F.lit(START), escape(turn["role"]), F.lit(MESSAGE)), F.lit(MESSAGE))
        mark = F.when(at == 0, header).when(turn["role"].eqNullSafe(before["role"]), NEXT).otherwise(F.concat(F.lit(END), header))
        return F.array(segment(mark, F.lit(False)), segment(escape(turn["text"]), F.coalesce(turn["role"] == LEARNED_ROLE, F.lit(False))))

    segments = F.concat(F.flatten(F.transform("turns", written)), F.array(segment(F.lit(END), F.lit(False))))
    return sorted_turns.select("conv_id", segments.alias("segments"))


def full_text(segments: str) -> Column:
    """The formatted conversation."""
    return F.array_join(F.col(segments)["text"], "")


def learned_texts(segments: str) -> Column:
    """The texts under the mask, as they were before formatting."""
    return F.transform(F.filter(segments, lambda s: s["learned"]), lambda s: unescape(s["text"]))


def read_turns(formatted: str) -> Column:
    """The turns of a formatted conversation: an array of ``role`` and ``text``."""
    literal = lambda mark: mark.replace("|", r"\|")
    messages = F.filter(F.split(formatted, literal(END)), lambda m: m != "")

    def turns(message: Column) -> Column:
        head = F.substring_index(message, MESSAGE, 1)
        role = F.when(head != "", unescape(F.substring(head, len(START) + 1, 2**31 - 1)))
        texts = F.split(F.substring_index(message, MESSAGE, -1), literal(NEXT))
        return F.transform(texts, lambda text: F.struct(role.alias("role"), unescape(text).alias("text")))

    return F.flatten(F.transform(messages, turns))
