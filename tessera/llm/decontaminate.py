"""Search of a corpus for passages of evaluation items, tolerant of substituted words."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import WordHashes, split_words, text_bytes, text_rows

# Spaced seeds: word positions compared (1) or ignored (0). With one word in five
# substituted, some seed still fits between the substitutions.
SEEDS = ("1111111", "110110101", "101100111", "11101011")
# Shortest overlap that counts, in words, and the share of its words that must be equal.
MIN_WORDS = 12
SIMILARITY = 0.8
# Shortest item searched for. Items under the shortest overlap count where they occur whole; the
# first seed fits into each of them.
MIN_ITEM_WORDS = len(SEEDS[0])
# Words of evaluation items searched in one pass over the corpus (about 150 MB in each task).
BLOCK_WORDS = 1_000_000

_FILTER_BITS = 22
_OVERLAPS = "doc_id {id}, item_id {item}, doc_start long, item_start long, n_words long, n_equal long"


@dataclass
class ItemIndex:
    """Evaluation items of one pass: their words end to end, and sorted seed hashes per mask."""

    ids: list
    starts: np.ndarray
    words: np.ndarray
    seeds: list[tuple[np.ndarray, np.ndarray, np.ndarray]]


def benchmark_overlaps(
    docs: DataFrame, items: DataFrame, min_words: int = MIN_WORDS, similarity: float = SIMILARITY
) -> DataFrame:
    """The longest overlap of every document with every evaluation item it contains a passage of.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``;
    other columns are ignored. An overlap is a stretch of at least ``min_words``
    aligned words in which every window of that length has a share of at least
    ``similarity`` equal words, cut to its first and last equal word. Returns ``doc_id``, ``item_id``, the first word of
    the overlap in either text, its length ``n_words`` and its equal words
    ``n_equal``; documents without an overlap have no row. An item of fewer than
    ``min_words`` words overlaps where a document has all of it, word for word. NULL and
    blank texts, and items of fewer than ``MIN_ITEM_WORDS`` words, which any text may
    hold by chance, overlap nothing. Either table may be empty.

    Items are indexed by hashes of their words at the positions each seed keeps.
    Every document position is looked up in that index and each hit is verified
    along its diagonal. The index goes to all tasks in blocks of at most
    ``BLOCK_WORDS`` words, one pass over the corpus each, so its size is bounded
    however many items there are; the corpus is never shuffled.
    """
    size = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks = max(1, math.ceil(size / 2 / BLOCK_WORDS))  # a word and its space take two characters at least
    source = docs.select("doc_id", text_bytes("text").alias("content"))
    schema = _OVERLAPS.format(id=docs.schema["doc_id"].dataType.simpleString(), item=items.schema["item_id"].dataType.simpleString())
    found = []
    for block in range(blocks):
        chosen = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        rows = chosen.select("item_id", text_bytes("text").alias("content")).collect()
        index = build_index([(r["item_id"], bytes(r["content"])) for r in rows])
        shared = docs.sparkSession.sparkContext.broadcast(index)
        found.append(source.mapInArrow(_searcher(shared, min_words, similarity, schema), schema))
    if blocks == 1:
        return found[0]
    # Equal items may fall into one block only, so a document and item meet once.
    return reduce(DataFrame.unionByName, found)


def build_index(items: list[tuple]) -> ItemIndex:
    """Index of ``(item_id, text)`` pairs; items shorter than ``MIN_ITEM_WORDS`` are left out."""
    memo = WordHashes()
    kept = [(i, h) for i, t in items if len(h := memo.of(split_words(t))) >= MIN_ITEM_WORDS]
    words = np.concatenate([h for _, h in kept]) if kept else np.zeros(0, np.uint64)
    starts = np.cumsum([0] + [len(h) for _, h in kept])
    seeds = []
    for mask in SEEDS:
        positions = [np.arange(a, b - len(mask) + 1) for a, b in zip(starts, starts[1:], strict=False)]
        where = np.concatenate(positions) if positions else np.zeros(0, np.int64)
        hashes = _seed_hashes(words, mask)[where] if len(where) else np.zeros(0, np.uint64)
        order = np.argsort(hashes, kind="stable")
        present = np.zeros(1 << _FILTER_BITS, bool)
        present[hashes >> np.uint64(64 - _FILTER_BITS)] = True
        seeds.append((hashes[order], where[order], present))
    return ItemIndex([i for i, _ in kept], starts, words, seeds)


def _seed_hashes(words: np.ndarray, mask: str) -> np.ndarray:
    """Hash of the words a seed keeps, for each position it can be laid on."""
    n = len(words) - len(mask) + 1
    out = np.zeros(max(0, n), np.uint64)
    if n > 0:
        for at, bit in enumerate(mask):
            if bit == "1":
                out = (out ^ words[at : at + n]) * np.uint64(0x9E3779B97F4A7C15)
    return out


def search(words: np.ndarray, index: ItemIndex, min_words: int = MIN_WORDS, similarity: float = SIMILARITY) -> list[tuple]:
    """``(item number, document start, item start, n_words, n_equal)`` of the longest overlap with each item."""
    diagonals = set()
    for mask, (hashes, where, present) in zip(SEEDS, index.seeds, strict=True):
        own = _seed_hashes(words, mask)
        maybe = np.flatnonzero(present[own >> np.uint64(64 - _FILTER_BITS)])
        if not len(maybe) or not len(hashes):
            continue
        first = np.searchsorted(hashes, own[maybe], "left")
        hits = np.searchsorted(hashes, own[maybe], "right") - first
        for at, f, n in zip(maybe[hits > 0].tolist(), first[hits > 0].tolist(), hits[hits > 0].tolist(), strict=True):
            for q in where[f : f + n].tolist():
                item = int(np.searchsorted(index.starts, q, "right")) - 1
                diagonals.add((item, at - (q - int(index.starts[item]))))
    best: dict[int, tuple] = {}
    for item, shift in sorted(diagonals):
        own_item = index.words[index.starts[item] : index.starts[item + 1]]
        a, b = max(0, -shift), min(len(own_item), len(words) - shift)
        size, least = (min_words, similarity * min_words) if len(own_item) >= min_words else (len(own_item), len(own_item))
        if b - a < size:
            continue
        equal = np.concatenate(([0], np.cumsum(words[a + shift : b + shift] == own_item[a:b])))
        good = np.flatnonzero(equal[size:] - equal[:-size] >= least)
        if not len(good):
            continue
        # Neighbouring good windows form one stretch.
        breaks = np.flatnonzero(np.diff(good) > 1)
        for s, e in zip(good[np.concatenate(([0], breaks + 1))], good[np.concatenate((breaks, [-1]))] + size, strict=True):
            s, e = np.searchsorted(equal, equal[s], "right") - 1, np.searchsorted(equal, equal[e], "left")  # to equal words
            row = (item, a + int(s) + shift, a + int(s), int(e - s), int(equal[e] - equal[s]))
            if item not in best or row[3:] > best[item][3:]:
                best[item] = row
    return [best[i] for i in sorted(best)]


def _searcher(shared, min_words: int, similarity: float, schema: str):
    def run(batches):
        index, memo = shared.value, WordHashes()
        for batch in batches:
            rows = []
            for doc, content in text_rows(batch, "doc_id", "content"):
                words = memo.of(split_words(content))
                if len(words) >= MIN_ITEM_WORDS:
                    rows += [(doc, index.ids[r[0]], *r[1:]) for r in search(words, index, min_words, similarity)]
            if rows:
                names = ["doc_id", "item_id", "doc_start", "item_start", "n_words", "n_equal"]
                types = [batch.schema.field("doc_id").type, None, *[pa.int64()] * 4]
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names)

    return run
