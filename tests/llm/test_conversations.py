"""Conversations formatted and read back, and the tree of their beginnings, on small made-up chats."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tessera.llm import prefix_trie as trie
from tessera.llm.chat_format import format_conversations, learnt_text, turns_of

SCHEMA = "conv_id long, turn long, role string, text string, turns string, formatted string"  # two names clash with the results'

# Made-up texts that imitate control strings and their escapes.
TRICKY = ["<|end|>", "<\\|end|>", "<\\\\|next|>", "<", "|>", "a<", "\\", "", None, "<<|start|>user<|message|>", "é\n$1", "$0\\|<"]


def chats():
    rng = random.Random(4)
    rows = [(c, t, rng.choice(["user", "assistant", "system", None, "<|end|>"]), rng.choice(TRICKY)) for c in range(60) for t in range(rng.randint(1, 9))]
    rows += [(100, None, "user", "no number"), (100, 1, "user", "b"), (100, 1, "assistant", "a"), (100, 1, "user", "b")]
    rows += [(101, t, "user" if t % 3 else "assistant", "again") for t in range(3000)]
    rows.append((102, 0, "assistant", "<|" * 50_000))
    return rows


def in_order(rows):
    found = {}
    for conv_id, turn, role, text in rows:
        found.setdefault(conv_id, []).append((-1 if turn is None else turn, role or "", text or ""))
    return {c: [(role, text) for _, role, text in sorted(turns)] for c, turns in found.items()}


def test_formatted_conversations_read_back(spark):
    rows = chats()
    expected = in_order(rows)
    table = spark.createDataFrame([(*r, "x", None) for r in rows], SCHEMA)
    read = format_conversations(table).select(
        "conv_id", "formatted", "segments", turns_of(F.col("formatted")).alias("turns"), learnt_text(F.col("segments")).alias("learnt")
    ).collect()
    assert len(read) == len(expected)
    for r in read:
        turns = expected[r.conv_id]
        assert [tuple(t) for t in r.turns] == turns
        assert r.learnt == "".join(text for role, text in turns if role == "assistant")
        assert "".join(s.text for s in r.segments) == r.formatted
        changes = sum(a[0] != b[0] for a, b in zip(turns, turns[1:], strict=False))
        assert r.formatted.count("<|start|>") == changes + 1


def test_rows_without_a_conversation_stay_apart(spark):
    table = spark.createDataFrame([(None, 1, "user", "a", "", ""), (None, 1, "user", "a", "", ""), (None, None, None, None, "", "")], SCHEMA)
    texts = [r.formatted for r in format_conversations(table).collect()]
    assert sorted(texts) == ["<|start|><|message|><|end|>", *["<|start|>user<|message|>a<|end|>"] * 2]


def brute_force(conversations):
    """The tree from all beginnings of all conversations."""
    whole = [(i, tuple((r or "", t or "") for r, t in turns or [])) for i, turns in conversations]
    nodes = {turns[:d] for _, turns in whole for d in range(len(turns) + 1)}
    members = {node: [i for i, turns in whole if turns[: len(node)] == node] for node in nodes}
    children = {node: [m for m in nodes if len(m) == len(node) + 1 and m[:-1] == node] for node in nodes}
    rows = set()
    for node in nodes:
        under = [m for m in nodes if m[: len(node)] == node]
        ends = ",".join(str(i) for i in sorted(i for i, turns in whole if turns == node))
        rows.add((
            min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(children[node]),
            sum(not children[m] for m in under),
            sum((len(members[m]) - 1) * len(m[-1][1].encode()) for m in under if m), hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return rows


@pytest.mark.parametrize("task_turns", [1, 40, trie.TASK_TURNS])
def test_prefix_trie(spark, monkeypatch, task_turns):
    monkeypatch.setattr(trie, "TASK_TURNS", task_turns)
    rng = random.Random(8)
    turn = lambda: (rng.choice(["user", "assistant"]), rng.choice(["a", "bé", None, ""]))
    conversations = [(i * 40_000, [turn() for _ in range(rng.randint(0, 6))]) for i in range(80)]
    conversations += [(-5, None), (7, conversations[3][1]), (8, conversations[3][1])]
    conversations += [(9 + i, [("user", "long")] * n) for i, n in enumerate((12, 12, 9))]
    table = spark.createDataFrame([(i, t, 1) for i, t in conversations], "conv_id long, turns array<struct<role string, text string>>, depth int")
    found = trie.prefix_trie(table).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == brute_force(conversations)


def test_empty_tables(spark):
    assert format_conversations(spark.createDataFrame([], SCHEMA)).collect() == []
    assert trie.prefix_trie(spark.createDataFrame([], "conv_id long, turns array<struct<role string, text string>>")).collect() == []
