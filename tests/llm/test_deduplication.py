"""Exact, near and passage duplicates against brute force on small made-up texts."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import numpy as np
import pytest
import xxhash
from plans_util import plan_text

from tessera.llm import exact_dedup, passages, simhash
from tessera.llm.components import connected_components
from tessera.llm.words import WordHashes, saved_by, shingles

SCHEMA = "doc_id long, text string, keep_id string, component_id string"  # two names clash with the results'


def table(spark, texts):
    return spark.createDataFrame([(i, t, "x", None) for i, t in texts], SCHEMA)


def made_up_words(rng, n):
    return ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 6))) for _ in range(n)]


@pytest.fixture(scope="module")
def varied():
    """Random texts with exact copies, small edits, white-space variants, NULL, blank and long ones."""
    rng = random.Random(5)
    texts = [" ".join(made_up_words(rng, rng.randint(1, 300))) for _ in range(60)]
    texts += [texts[3]] * 40 + [texts[4].replace(" ", "\t\n ")] * 3 + [None, "", " ", "\n", None, "Ünï", "Ünï"]
    for _ in range(40):
        words = texts[7].split()
        words[rng.randrange(len(words))] = "edited"
        texts.append(" ".join(words))
    texts.append("again " * 30_000)
    return list(enumerate(texts))


def test_exact_duplicates(spark, varied):
    normal = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t in varied}
    groups = {t: [i for i in normal if normal[i] == t] for t in normal.values()}
    rows = exact_dedup.exact_duplicates(table(spark, varied)).collect()
    assert len(rows) == len(varied)
    for r in rows:
        group = groups[normal[r.doc_id]]
        assert (r.keep_id, r.group_size, r.kept) == (min(group), len(group), r.doc_id == min(group))
        assert r.text_sha256 == hashlib.sha256(normal[r.doc_id].encode()).hexdigest()


def test_simhash_groups(spark, varied):
    def expected(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: expected(t) for i, t in varied[:-1]}
    group = {i: i for i in prints}
    for _ in prints:  # smallest id over links, until nothing changes
        new = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2) for i in prints}
        if new == group:
            break
        group = new
    rows = simhash.near_duplicates(table(spark, varied[:-1])).collect()
    assert {r.doc_id: r.fp % 2**64 for r in rows} == prints
    assert {r.doc_id: r.component_id for r in rows} == group
    assert len(set(group.values())) < len(group) - 40


def test_covering_masks_ignore_every_pair_of_bits():
    masks = simhash.covering_masks(2)
    for a, b in itertools.combinations(range(64), 2):
        assert any(not m >> a & 1 and not m >> b & 1 for m in masks)


def test_connected_components(spark):
    links = [(i, i + 1) for i in range(200)] + [(500, 400), (400, 450), (7, 7), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(201), 0), 400: 400, 450: 400, 500: 400}


@pytest.mark.parametrize("width", [1, 5, 12])
def test_compact_windows_are_the_wide_nodes_of_the_cartesian_tree(width):
    values = np.random.default_rng(width).integers(0, 2**63, 80).astype(np.uint64)
    expected = set()
    for i in range(80):
        a = next((j + 1 for j in range(i - 1, -1, -1) if values[j] < values[i]), 0)
        b = next((j - 1 for j in range(i + 1, 80) if values[j] < values[i]), 79)
        if b - a + 1 >= width:
            expected.add((a, i, b))
    assert set(passages.compact_windows(values, width)) == expected


def test_repeated_passages(spark):
    rng = random.Random(9)
    shared = made_up_words(rng, 60)
    edited = [*shared[:30], "edited", *shared[31:]]
    texts = [made_up_words(rng, 40) + part + made_up_words(rng, 50) for part in (shared, shared, edited, shared[:40], [])]
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)] + [(5, None), (6, ""), (7, "one two")]
    found = passages.repeated_passages(table(spark, rows)).collect()
    assert {r.doc_id for r in found} == {1, 2}
    for r in found:
        assert r.match_doc_id < r.doc_id and r.n_words >= 50 and r.similarity >= 0.8
        memo = WordHashes()
        own, its = (shingles(memo.of([w.encode() for w in texts[i]]), 5) for i in (r.doc_id, r.match_doc_id))
        n = r.n_words - 4
        same = int((own[r.start_word : r.start_word + n] == its[r.match_start_word : r.match_start_word + n]).sum())
        assert r.similarity == pytest.approx(same / (2 * n - same))


def test_passages_with_inserted_and_missing_words(spark):
    rng = random.Random(12)
    passage, long = made_up_words(rng, 70), made_up_words(rng, 880)
    stretched = [w for i, word in enumerate(long) for w in ([word, "inserted"] if i % 44 == 43 else [word])]
    around = lambda part: " ".join(made_up_words(rng, 60) + part + made_up_words(rng, 60))
    parts = [passage, [*passage[:35], "inserted", *passage[35:]], [*passage[:35], *passage[36:]], long, stretched]
    found = passages.repeated_passages(table(spark, [(i, around(p)) for i, p in enumerate(parts)])).collect()
    words = {i: sum(r.n_words for r in found if r.doc_id == i) for i in range(5)}
    assert words[1] >= 65 and words[2] >= 65 and words[4] >= 850
    assert words[0] == words[3] == 0 and all(r.similarity >= 0.8 for r in found)


def test_no_passage_of_the_least_length_and_similarity_is_missed(spark):
    rng = random.Random(31)
    around = lambda part: " ".join(made_up_words(rng, 30) + part + made_up_words(rng, 30))
    texts = []
    for i in range(400):
        passage = made_up_words(rng, 50)
        texts += [around(passage), around([*passage[: 5 + i % 40], "edited", *passage[6 + i % 40 :]])]
    found = passages.repeated_passages(table(spark, list(enumerate(texts)))).collect()
    assert {(r.doc_id, r.match_doc_id) for r in found} == {(i, i - 1) for i in range(1, 800, 2)}


def test_a_passage_in_every_document_is_linked_without_all_pairs(spark):
    rng = random.Random(3)
    shared = made_up_words(rng, 80)
    rows = [(i, " ".join(made_up_words(rng, 5) + shared + made_up_words(rng, 5))) for i in range(300)]
    found = passages.repeated_passages(table(spark, rows)).collect()
    assert {r.doc_id for r in found} == set(range(1, 300))
    assert len(found) < 1500


@pytest.mark.parametrize("frequent", [0, 28, 38, 42])
def test_passages_that_hold_a_frequent_phrase(spark, frequent):
    rng = random.Random(frequent)
    phrase = made_up_words(rng, frequent)
    around = lambda part: " ".join(made_up_words(rng, 40) + part + made_up_words(rng, 40))
    texts = [around(phrase) for _ in range(300)]
    for _ in range(150):
        passage = made_up_words(rng, (56 - frequent) // 2) + phrase
        passage += made_up_words(rng, 56 - len(passage))
        texts += [around(passage), around(passage)]
    found = {(r.doc_id, r.match_doc_id) for r in passages.repeated_passages(table(spark, list(enumerate(texts)))).collect()}
    assert found <= {(i, i - 1) for i in range(301, 600, 2)}
    assert len(found) >= 148


def test_shared_passages_against_all_pairs(spark):
    rng = random.Random(21)
    parts = [made_up_words(rng, rng.randint(20, 90)) for _ in range(25)]
    texts = [[w for _ in range(3) for w in made_up_words(rng, 15) + rng.choice(parts)] for _ in range(150)]
    runs = [{tuple(t[i : i + 50]) for i in range(len(t) - 49)} for t in texts]
    expected = {i for i, own in enumerate(runs) if any(own & earlier for earlier in runs[:i])}
    found = passages.repeated_passages(table(spark, [(i, " ".join(t)) for i, t in enumerate(texts)])).collect()
    assert expected <= {r.doc_id for r in found}
    for r in found:  # every passage is in its match, give or take edits
        own, its = (texts[i][at : at + r.n_words] for i, at in ((r.doc_id, r.start_word), (r.match_doc_id, r.match_start_word)))
        assert len(set(zip(own, own[1:])) & set(zip(its, its[1:]))) >= 0.8 * (r.n_words - 1)


def test_shared_passages_under_missing_and_repeated_ids(spark):
    rng = random.Random(22)
    passage = made_up_words(rng, 70)
    text = lambda: " ".join(made_up_words(rng, 20) + passage + made_up_words(rng, 20))
    once, long = text(), "word " * 60_000
    rows = [(5, once), (5, once), (None, text()), (None, text()), (3, " ".join(made_up_words(rng, 90))), (9, text()), (3, None), (10, long), (11, long)]
    found = passages.repeated_passages(table(spark, rows)).collect()
    assert sorted(str((r.doc_id, r.match_doc_id)) for r in found) == ["(11, 10)", "(9, 5)", "(None, 5)", "(None, 5)"]


@pytest.mark.parametrize("find", [exact_dedup.exact_duplicates, simhash.near_duplicates, passages.repeated_passages])
def test_empty_table(spark, find):
    assert find(table(spark, [])).collect() == []


def test_joins_leave_rows_saved_by_their_key_in_place(spark):
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    texts = saved_by(spark.range(100).selectExpr("id % 50 as doc_id", "id"), "doc_id")
    asked = spark.range(60).selectExpr("id as doc_id").hint("merge").join(texts, "doc_id")
    assert plan_text(asked, "simple").count("Exchange hashpartitioning") == 1
    assert asked.count() == 100
    assert spark.conf.get("spark.sql.adaptive.enabled") == adaptive
