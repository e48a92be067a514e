"""Language, likelihood, toxicity and personal data: held-out accuracy, brute force and odd rows.

All texts, contacts and insults here are made up for the tests.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import byte_model, language_id, personal_data, toxicity

SYLLABLES = {"north": ("ka", "ski", "ja", "vel"), "south": ("lo", "ñu", "ema", "tir")}


def sentence(rng, lang, n):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(n))


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(1)
    rows = [(i, sentence(rng, lang := rng.choice(["north", "south"]), rng.randint(3, 60)), lang, "y") for i in range(600)]
    rows += [(600, None, "north", "y"), (601, "", None, None), (602, "123 !!", "south", "y"), (603, "ka " * 50_000, None, "y")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")


def test_languages_of_held_out_documents(labelled):
    model = language_id.train(language_id.training_sample(labelled.where("doc_id % 4 != 2")), steps=80)
    found = {r.doc_id: r for r in language_id.identify_languages(labelled, model).collect()}
    assert len(found) == 604
    held_out = [r for i, r in found.items() if i % 4 == 2 and i < 600]
    assert sum(r.lang_pred == r.lang for r in held_out) >= 0.95 * len(held_out)
    assert all(0 <= r.score <= 1 for r in found.values())
    assert [found[i].lang_pred for i in (600, 601, 602, 603)] == ["und", "und", "und", "north"]


def test_gradients_match_differences():
    samples = [("a", b"some text"), ("b", b"another one"), ("a", b"x")]
    model = language_id.train(samples, steps=1, hidden=3)
    model = language_id.ByteGru(model.labels, *[w.astype(np.float64) for w in model.weights()])
    x, y = np.concatenate([language_id.windows(t) for _, t in samples]), np.array([0, 1, 0])

    def loss():
        _, states, _ = language_id._forward(model, x)
        chances = language_id._position_probabilities(model, states)[y, :, np.arange(3)].T
        return -(np.log(chances) * (x.T != 256)).sum() / (x != 256).sum()

    for weight, slope in zip(model.weights(), language_id._gradients(model, x, y), strict=True):
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        kept = weight[at]
        losses = []
        for moved in (kept + 1e-2, kept - 1e-2):
            weight[at] = moved
            losses.append(loss())
        weight[at] = kept
        assert (losses[0] - losses[1]) / 2e-2 == pytest.approx(slope[at], rel=0.02)


def test_without_labels_every_language_is_undetermined(labelled):
    model = language_id.train(language_id.training_sample(labelled.where("lang is null")))
    assert model is None
    assert {r.lang_pred for r in language_id.identify_languages(labelled, model).collect()} == {"und"}


def test_likelihoods(labelled):
    learn = F.col("doc_id") % 10 != 0
    rows = {r.doc_id: r for r in byte_model.score_texts(labelled, learn).collect()}
    texts = {r.doc_id: (r.text or "").lower().split() for r in labelled.collect()}
    counts = Counter(w for i, t in texts.items() if i % 10 for w in [*t, None])
    total = sum(counts.values())
    assert len(rows) == len(texts)
    for i, words in texts.items():
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in [*words, None])
        assert rows[i].base_score == pytest.approx(base)
        assert (rows[i].n_tokens, rows[i].train_tokens) == (len(words) + 1, total)
        assert rows[i].n_known == sum(w in counts for w in [*words, None])
    held_out = [r for i, r in rows.items() if i % 10 == 0]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def test_byte_probabilities_sum_to_one():
    data = np.frombuffer(bytes(2) + b"abracadabra\0" + bytes(2) + b"banana\0", np.uint8)
    starts = np.array([2, 16])
    levels = []
    for k in range(3):
        grams, n = np.unique(byte_model._grams(data, starts, 2) & np.uint64((1 << 8 * (k + 1)) - 1), return_counts=True)
        levels.append(((grams >> np.uint64(8)).astype(np.int64), (grams & np.uint64(255)).astype(np.int64), n))
    assert levels[0][2].sum() == 19
    trie = byte_model.build_trie(levels)
    weight = np.ones(trie.width)
    weight[-1] = 256 - (trie.width - 1)
    for cost in trie.cost:
        assert 10 ** cost.reshape(-1, trie.width)[:-1].astype(float) @ weight == pytest.approx(1, abs=1e-5)


def plain_score(text, texts, order, share):
    """Log10 probability of a text, from the counts of all contexts of the learnt texts."""
    spelled = lambda t: bytes(order) + b" ".join((t or "").lower().encode().split()) + b"\0"
    counts = [{} for _ in range(order + 1)]
    for data in map(spelled, texts):
        for i in range(order, len(data)):
            for k in range(order + 1):
                counts[k].setdefault(data[i - k : i], Counter())[data[i]] += 1
    total = counts[0][b""].total()
    least = [0, *[max(2, share * total)] * (order - 1), 2]

    def chance(context, symbol):
        seen = counts[len(context)].get(context, Counter())
        shorter = (lambda s: chance(context[1:], s)) if context else lambda s: 1 / 256
        if seen.total() < least[len(context)]:
            return shorter(symbol)
        if symbol in seen:
            return (seen[symbol] - 0.5) / seen.total()
        return len(seen) / (2 * seen.total()) * shorter(symbol) / (1 - sum(map(shorter, seen)))

    data = spelled(text)
    return sum(math.log10(chance(data[i - order : i], data[i])) for i in range(order, len(data)))


@pytest.mark.parametrize(("share", "listed"), [(0, 0), (0.01, 0), (0.01, 0.003), (0.01, 1)])
def test_scores_equal_a_plain_model(spark, monkeypatch, share, listed):
    monkeypatch.setattr(byte_model, "LISTED_SHARE", listed)
    monkeypatch.setattr(byte_model.fit, "__defaults__", (byte_model.ORDER, share))
    rng = random.Random(17)
    texts = [sentence(rng, rng.choice(["north", "south"]), rng.randint(0, 25)) for _ in range(30)] + [None, "", "unlike ANY other: 漢字"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = byte_model.score_texts(docs, F.col("doc_id") < 20).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert r.score == pytest.approx(plain_score(texts[r.doc_id], texts[:20], byte_model.ORDER, share), rel=1e-5)


def test_a_more_varied_corpus_keeps_more_contexts(spark):
    rng = random.Random(18)
    kept = []
    for n in (2_000, 20_000):
        words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(n)]
        docs = spark.createDataFrame([(i, " ".join(words[i::50] * 2)) for i in range(50)], "doc_id long, text string")
        trie, rare = byte_model.fit(docs)
        kept.append(rare.where("gram & 255 = 255").count() + len(trie.cost[-1]) // trie.width)
    assert kept[1] > 5 * kept[0]


def test_likelihoods_under_missing_and_repeated_ids(spark):
    texts = ["ka ski ja", "ka ski ja", "lo tir", "ka", None]
    docs = spark.createDataFrame(list(zip([5, 5, 5, None, None], texts, strict=True)), "doc_id long, text string")
    rows = byte_model.score_texts(docs, F.lit(True)).collect()
    assert sorted((str(r.doc_id), r.n_tokens, r.n_known) for r in rows) == [("5", 3, 3), ("5", 4, 4), ("5", 4, 4), ("None", 1, 1), ("None", 2, 2)]


def test_toxicity_of_unseen_documents(spark):
    rng = random.Random(2)
    rows, labels = [], []
    for i in range(800):
        words, rude = sentence(rng, "north", rng.randint(20, 80)).split(), i % 4 == 0
        for _ in range(3 * rude):
            words.insert(rng.randrange(len(words)), "grumbo" + rng.choice("abcd"))
        rows.append((i, " ".join(words), 1))
        if i < 600:
            labels.append((i, int(rude), int(rude and i % 8 == 0), "x"))
    rows += [(800, None, 1), (801, "", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, rude int")
    known = spark.createDataFrame([*labels, (5, None, None, None)], "doc_id long, rude int, severe int, text string")
    scored = {r.doc_id: r for r in toxicity.toxicity_scores(docs, known, ["rude", "severe"]).collect()}
    assert len(scored) == 802
    assert sum((scored[i].rude >= 0.5) == (i % 4 == 0) for i in range(600, 800)) >= 195
    assert scored[800].rude < 0.5 and scored[801].rude < 0.5
    none = toxicity.toxicity_scores(docs, known.limit(0), ["rude", "severe"]).collect()
    assert len(none) == 802 and max(r.rude for r in none) < 0.01


def test_rare_categories_are_all_learnt_from(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "SAMPLE_PER_SIDE", 20)
    docs = spark.createDataFrame([(i, f"word{i}") for i in range(600)], "doc_id long, text string")
    labels = [(i, int(i < 400), int(395 <= i < 410)) for i in range(600)]
    sample = toxicity.training_sample(docs, spark.createDataFrame(labels, "doc_id long, rude int, severe int"), ["rude", "severe"])
    assert sum(severe for _, (_, severe) in sample) == 15
    assert sum(not any(marks) for _, marks in sample) == 20 and len(sample) <= 60


BASE = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def fixed_spans(text):
    out = []
    for rank, (kind, pattern) in enumerate(BASE.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            good = {
                "email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else False,
                "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15,
            }[kind]
            if good:
                out.append((m.start(), rank, m.end(), kind))
    return [(a, b, k) for a, _, b, k in sorted(out)]


def test_fixed_personal_data_patterns(spark):
    rng = random.Random(4)
    pieces = ["a.b@c.de", "@", "x@y", "1.2.3.4", "1.2.3.4.5.6.7.8", "999.1.1.1", "4111 1111-1111 1111", "4111111111111112", "é😀",
              "+1 (375) 555-4393", "+", "12 34", " ", ", ", "_", "a@b.c_d@e.f", "..", "007.8.9.10", "-"]
    texts = [None, "", "a" * 200_000, "1 " * 50_000, "a@" + "b." * 20_000] + ["".join(rng.choices(pieces, k=12)) for _ in range(400)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, found string")
    rows = {r.doc_id: r.found for r in personal_data.personal_data(docs).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        assert [(s.start, s.end, s.kind) for s in rows[i] if s.fixed] == fixed_spans(text), text


def test_votes_add_spans_the_patterns_miss(spark):
    rows = [(i, f"please call or phone (375) 555-{1000 + i} soon") for i in range(40)]
    rows += [(i, f"phone +1 (375) 555-{1000 + i} or mail a{i}@b.org") for i in range(40, 120)]
    rows += [(i, f"12 | 345 | 375 555 {1000 + i} | 17") for i in range(120, 160)]
    found = {r.doc_id: r.found for r in personal_data.personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all([(s.kind, s.fixed) for s in found[i]] == [("phone", False)] for i in range(40))
    assert all(found[i] == [] for i in range(120, 160))


@pytest.mark.parametrize("score", [
    lambda d: language_id.identify_languages(d, None), lambda d: byte_model.score_texts(d, F.lit(True)), personal_data.personal_data,
])
def test_empty_table(labelled, score):
    assert score(labelled.limit(0)).collect() == []


def test_personal_data_under_missing_and_repeated_ids(spark):
    texts = ["write to made.up@example.org", "call +49 30 1234567 x", "made.up@example.org", "nothing"]  # made-up contacts
    docs = spark.createDataFrame(list(zip([5, 5, None, None], texts, strict=True)), "doc_id long, text string")
    rows = personal_data.personal_data(docs).collect()
    found = sorted((str(r.doc_id), [(s.kind, s.start) for s in r.found if s.fixed]) for r in rows)
    assert found == [("5", [("email", 9)]), ("5", [("phone", 5)]), ("None", []), ("None", [("email", 0)])]
