"""Near words against a comparison of all pairs, on made-up words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tessera.llm.spelling import spelling_variants

SCHEMA = "doc_id long, text string, word string, n long"  # two names clash with the results'


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def brute_force(texts, ratio):
    runs = (re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for t in texts)
    counts = {w: n for w, n in Counter(w for t in runs for w in re.findall("[a-zÀ-ÿ]+", t) if len(w) >= 7).items() if n >= 2}
    others = {w: [v for v in counts if near(w, v)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in others.items() if vs}
    form = {w: v for w, v in best.items() if counts[v] >= ratio * counts[w]}
    rows = set()
    for w, n in counts.items():
        root = w
        while root in form:
            root = form[root]
        rows.add((w, form.get(w), root, n, len(others[w]), counts[form[w]] if w in form else None))
    return rows


@pytest.mark.parametrize("ratio", [2, 10])
def test_spelling_variants(spark, ratio):
    rng = random.Random(ratio)
    stems = ["".join(rng.choice("abÉé") for _ in range(rng.randint(6, 9))) for _ in range(120)]
    words = [w for w in stems for _ in range(rng.choice([1, 2, 3, 7, 30, 250]))]
    for w in stems[:60]:  # made-up typing errors
        at = rng.randrange(len(w))
        words += [w[:at] + w[at + 1 :], w[:at] + "b" + w[at:], w[:at] + "c" + w[at + 1 :]] * 2
    words += ["chained"] * 3 + ["chainéd"] * 40 + ["chainéé"] * 500
    rng.shuffle(words)
    texts = [" ".join(words[i : i + 50]) for i in range(0, len(words), 50)]
    texts += [None, "", "Aaaaaaa-aaaaaaa,AAAAAAAA aaaaaaaa", "x" * 20_000, "x" * 20_000 + " " + "x" * 19_999, "x" * 19_999, texts[0]]
    found = spelling_variants(spark.createDataFrame([(1, t, "x", 5) for t in texts], SCHEMA), form_ratio=ratio).collect()
    expected = brute_force(texts, ratio)
    assert len(found) == len(expected)
    assert {tuple(r) for r in found} == expected
    assert any(r[1] != r[2] for r in expected if r[1])


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], SCHEMA)).collect() == []
    assert spelling_variants(spark.createDataFrame([(1, "too short", "", 0)], SCHEMA)).collect() == []
