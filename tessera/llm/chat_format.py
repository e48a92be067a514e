"""Conversations as training texts, with the parts that a model learns to produce marked.

A message reads ``<|start|>role<|message|>text<|end|>``; later texts of the same message
follow after ``<|next|>``. Every control string begins with ``<|``. Where a role or text
itself has a ``<`` and a ``|`` with nothing or only backslashes between them, one more
backslash goes in between, so ``<|`` never occurs inside a text and taking one backslash
out again gives the original. All other texts stay as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .conversations import gathered_turns

START, MESSAGE, NEXT, END = "<|start|>", "<|message|>", "<|next|>", "<|end|>"
# The role whose texts a model is trained to produce.
LEARNT_ROLE = "assistant"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


def _parts(text: Column, separator: str) -> Column:
    return F.split(text, separator.replace("|", r"\|"), -1)


def format_conversations(conversations: DataFrame, learnt_role: str = LEARNT_ROLE) -> DataFrame:
    """One training text per conversation.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    Neighbouring turns of one role become one message. Returns ``conv_id``,
    ``formatted`` and ``segments``: the same text cut into structs of ``text`` and
    ``in_loss``, which is true for the texts of ``learnt_role`` and false for roles,
    control strings and everybody else's texts.

    NULL roles and texts are empty; order, ties and missing ids are settled as
    ``gathered_turns`` says. A conversation is one training example, so it has to fit
    into a row. An empty table gives no rows.
    """
    role_at = lambda i: F.get("turns", i)["role"]
    begins = F.filter(F.sequence(F.lit(0), F.size("turns") - 1), lambda i: (i == 0) | (role_at(i) != role_at(i - 1)))
    with_begins = gathered_turns(conversations).select("conv_id", "turns", begins.alias("begins"))
    message = lambda begin, k: F.struct(
        role_at(begin).alias("role"),
        F.slice("turns", begin + 1, F.coalesce(F.get("begins", k + 1), F.size("turns")) - begin)["text"].alias("texts"),
    )
    merged = with_begins.select("conv_id", F.transform("begins", message).alias("messages"))

    segment = lambda text, in_loss: F.struct(text.alias("text"), in_loss.alias("in_loss"))
    control = lambda text: segment(text, F.lit(False))
    said = lambda m: F.transform(m["texts"], lambda text, k: F.array(
        segment(escaped(text), m["role"] == learnt_role),
        control(F.when(k + 1 < F.size(m["texts"]), NEXT).otherwise(END)),
    ))
    written = lambda m: F.concat(
        F.array(control(F.concat(F.lit(START), escaped(m["role"]), F.lit(MESSAGE)))), F.flatten(said(m))
    )
    cut = merged.select("conv_id", F.flatten(F.transform("messages", written)).alias("segments"))
    return cut.select("conv_id", F.array_join(F.col("segments")["text"], "").alias("formatted"), "segments")


def turns_of(formatted: Column) -> Column:
    """The original turns of a formatted conversation, as an array of structs of role and text."""
    messages = F.filter(_parts(formatted, END), lambda m: m != "")
    parts = F.transform(messages, lambda m: _parts(F.substr(m, F.lit(len(START) + 1)), MESSAGE))
    turns = lambda m: F.transform(_parts(F.get(m, 1), NEXT), lambda text: F.struct(
        unescaped(F.get(m, 0)).alias("role"), unescaped(text).alias("text")
    ))
    return F.flatten(F.transform(parts, turns))


def learnt_text(segments: Column) -> Column:
    """All text that counts towards the loss, as it was before formatting."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["in_loss"]), lambda s: unescaped(s["text"])), "")
