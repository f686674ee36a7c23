"""Formatting conversations as training text with a reversible chat template.

Turns are collected and sorted as structs, neighbouring turns of one role become
one message, and messages are concatenated, all with Spark expressions. The
template is::

    <|start|>ROLE<|text|>TURN<|turn|>TURN<|end|>

A backslash inside a text, and one put into any control string that a text
contains, make the template reversible: no text can open or close a turn.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, TEXT, TURN, END = "<|start|>", "<|text|>", "<|turn|>", "<|end|>"
# what begins a control string, here or in other common templates: <|...|>, <s>, </s>, [INST], [/INST], <<SYS>>
_CONTROL = r"(\\|[<\[](?=\||/?s>|/?INST\]|<SYS>|</SYS>))"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _CONTROL, r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """Use a computed value several times while computing it once."""
    return F.transform(F.array(value), then)[0]


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One training text per conversation from rows of ``conv_id``, ``turn``, ``role``, ``text``.

    Returns ``conv_id``, ``segments`` (the output in pieces of ``text`` with a flag
    ``loss``: whether the model learns it) and ``formatted``, the pieces end to end.
    All of a ``trained_role`` turn's text is learned, and nothing else. Null texts
    and roles count as empty; a null turn number comes first; equal turn numbers
    follow role and text, and repeated rows are repeated turns. Rows without a
    conversation id form one conversation. Other columns are not read.
    """
    turn = F.struct(F.col("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    sized = grouped.withColumn("n", F.size("turns"))
    turn_at = lambda i: F.get(F.col("turns"), i)
    opens = F.filter(F.sequence(F.lit(0), F.col("n") - 1), lambda i: (i == 0) | (turn_at(i)["role"] != turn_at(i - 1)["role"]))
    messages = _let(opens, lambda starts: F.transform(starts, lambda at, k: F.slice("turns", at + 1, F.coalesce(F.get(starts, k + 1), F.col("n")) - at)))
    piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))

    def write(message: Column) -> Column:
        role = message[0]["role"]
        body = F.flatten(F.transform(message, lambda t, k: F.array(
            piece(F.when(k == 0, F.concat(F.lit(START), escape(role), F.lit(TEXT))).otherwise(F.lit(TURN)), F.lit(False)),
            piece(escape(t["text"]), role == trained_role))))
        return F.concat(body, F.array(piece(F.lit(END), F.lit(False))))

    out = sized.select("conv_id", F.flatten(F.transform(messages, write)).alias("segments"))
    return out.withColumn("formatted", F.array_join(F.col("segments.text"), ""))


def read_turns(formatted: Column) -> Column:
    """The turns (``role``, ``text``) that a formatted conversation holds, in order."""
    quote = lambda mark: mark.replace("|", r"\|")
    messages = F.filter(F.split(formatted, quote(END)), lambda m: m != "")

    def turns(message: Column) -> Column:
        return _let(F.split(message, quote(TEXT)), lambda part: F.transform(
            F.split(part[1], quote(TURN)), lambda t: F.struct(unescape(F.substring(part[0], len(START) + 1, 2**31 - 1)).alias("role"), unescape(t).alias("text"))))

    return F.flatten(F.transform(messages, turns))


def learned_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped, end to end."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
