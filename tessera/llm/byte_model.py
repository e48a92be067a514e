"""Language-model scores by prediction by partial matching over bytes, with a word-frequency baseline."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .words import WordHashes, own_ids, saved, split_words, text_bytes, text_rows, unique_ids

# Longest context in bytes. One of that length is kept from this many occurrences on, so the
# model grows with the corpus; a shorter one if it is also at least this share of all bytes.
ORDER = 5
MIN_CONTEXT = 2
CONTEXT_SHARE = 5e-6
# Every task holds the contexts above CONTEXT_SHARE as a trie (at most 200,000 of each length) and
# the longest ones above this share as a list (at most a million). The others meet their costs in a join.
LISTED_SHARE = 1e-6
# Words that are at least this share of all words, so at most a million: every task holds
# their counts. The others meet their counts in a join.
FREQUENT_SHARE = 1e-6
# Added to every word count of the baseline.
SMOOTHING = 0.1

# Symbol after the last byte of a text, and a byte that no text has, which stands for every unseen symbol.
_END, _UNSEEN = 0, 255
# Bytes of text whose contexts are counted or scored at once.
_BLOCK = 1 << 22
# Bytes looked up together, few enough for the processor's cache.
_CHUNK = 1 << 15


@dataclass
class ByteTrie:
    """Contexts of up to ``len(step)`` bytes with the cost of every next symbol.

    ``step[k]`` leads from a context of k bytes and an earlier symbol to the context
    with that symbol added; ``cost[k]`` is the log10 probability of a symbol after a
    context of k bytes. Both are flat tables with a row of ``width`` entries for each
    context; the last row stands for unknown contexts.
    """

    symbols: np.ndarray
    width: int
    step: list[np.ndarray]
    cost: list[np.ndarray]


def spell(words: list[bytes], order: int) -> bytes:
    """The bytes that are scored: words with a space between, and the end; ``order`` end symbols lead in."""
    return bytes(order) + b" ".join(words) + b"\0"


def _blocks(texts: Iterator[bytes], order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Spelled texts joined to arrays of about ``_BLOCK`` bytes, with the first scored byte of each."""
    parts, held = [], 0

    def join():
        starts = np.cumsum([order] + [len(p) for p in parts[:-1]])
        return np.frombuffer(b"".join(parts), np.uint8), starts

    for text in texts:
        parts.append(text)
        held += len(text)
        if held >= _BLOCK:
            yield join()
            parts, held = [], 0
    if parts:
        yield join()


def _grams(data: np.ndarray, starts: np.ndarray, order: int) -> np.ndarray:
    """Every scored symbol with the ``order`` bytes before it; the symbol is lowest, the farthest byte highest."""
    wide = data.astype(np.uint64)
    out = wide[order:].copy()
    for k in range(1, order + 1):
        out |= wide[order - k : len(wide) - k] << np.uint64(8 * k)
    scored = np.ones(len(out), bool)
    for k in range(1, order + 1):
        scored[starts[1:] - order - k] = False
    return out[scored]


def context_counts(docs: DataFrame, order: int = ORDER) -> DataFrame:
    """``(gram, n)``: how often each symbol follows each context of ``order`` bytes, over all whole texts."""

    def count(batches):
        keys, sizes = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        texts = (spell(split_words(text), order) for batch in batches for (text,) in text_rows(batch, "content"))
        for data, starts in _blocks(texts, order):
            new, n = np.unique(_grams(data, starts, order), return_counts=True)
            merged, where = np.unique(np.concatenate([keys, new]), return_inverse=True)
            sizes = np.bincount(where, np.concatenate([sizes, n])).astype(np.int64)
            keys = merged
            if len(keys) > 4_000_000:
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(sizes)], ["gram", "n"])
                keys, sizes = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        if len(keys):
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(sizes)], ["gram", "n"])

    counted = docs.select(text_bytes("text").alias("content")).mapInArrow(count, "gram long, n long")
    return counted.groupBy("gram").agg(F.sum("n").alias("n"))


def fit(docs: DataFrame, order: int = ORDER, context_share: float = CONTEXT_SHARE) -> tuple[ByteTrie, DataFrame]:
    """Trie over all whole texts of ``docs``, and the rarer contexts of ``order`` bytes.

    Every text is counted. The trie has the contexts that make up at least
    ``context_share`` of all bytes, which bounds what all tasks hold; a symbol after any
    other context is predicted from the longest suffix in the trie. The table has, for
    each other context of full length that occurs ``MIN_CONTEXT`` times, ``gram``
    (context and symbol), ``gain`` (what it changes in the log10 probability that the
    trie gives) and ``share`` (of the context in all bytes); its row for ``_UNSEEN`` holds for
    all symbols without one.
    """
    counts = saved(context_counts(docs, order))
    total = counts.agg(F.sum("n")).first()[0] or 0
    levels = []
    for k in range(order + 1):
        gram = F.col("gram").bitwiseAND(F.lit((1 << 8 * (k + 1)) - 1))
        pairs = counts.groupBy(F.shiftright(gram, 8).alias("context"), gram.bitwiseAND(F.lit(255)).alias("symbol")).agg(
            F.sum("n").alias("n")
        )
        if k:
            common = pairs.groupBy("context").agg(F.sum("n").alias("all")).where(F.col("all") >= max(MIN_CONTEXT, context_share * total))
            pairs = pairs.join(F.broadcast(common.select("context")), "context")
        table = pairs.toArrow()  # at most 256 symbols for each kept context
        levels.append(tuple(table.column(c).to_numpy() for c in ("context", "symbol", "n")))
    trie = build_trie(levels)
    shared = docs.sparkSession.sparkContext.broadcast(trie)

    def gains(batches):
        for batch in batches:
            context, symbols, sizes = (batch.column(i) for i in range(3))
            row = np.repeat(np.arange(len(context)), np.diff(symbols.offsets.to_numpy()))
            context, symbol, n = context.to_numpy(), symbols.flatten().to_numpy(), sizes.flatten().to_numpy()
            bytes_before = [(context[row] >> 8 * k & 255).astype(np.uint8) for k in range(order)]
            known = symbol_costs(shared.value, [symbol.astype(np.uint8), *bytes_before])[0].astype(float)
            total_n, kinds = np.bincount(row, n), np.bincount(row)
            unseen = np.log10(kinds / (2 * total_n) / np.maximum(1 - np.bincount(row, 10**known), 1e-9))
            gram = np.concatenate([context[row] << 8 | symbol, context << 8 | _UNSEEN])
            gain = np.concatenate([np.log10((n - 0.5) / total_n[row]) - known, unseen])
            share = np.concatenate([total_n[row], total_n]) / total
            yield pa.RecordBatch.from_arrays([pa.array(gram), pa.array(gain), pa.array(share)], ["gram", "gain", "share"])

    grouped = counts.groupBy(F.shiftright("gram", 8).alias("context")).agg(
        F.collect_list(F.col("gram").bitwiseAND(F.lit(255))).alias("symbols"), F.collect_list("n").alias("sizes"), F.sum("n").alias("all")
    )
    rare = grouped.where((F.col("all") >= MIN_CONTEXT) & (F.col("all") < context_share * total)).drop("all")
    return trie, saved(rare.mapInArrow(gains, "gram long, gain double, share double"))


def build_trie(levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> ByteTrie:
    """Trie from ``(context, symbol, count)`` columns for contexts of 0, 1, 2.. bytes.

    A context packs its nearest byte lowest. Escape probabilities follow the number
    of distinct symbols seen (method D): a context with n occurrences of d symbols
    gives a symbol seen c times (c - 1/2) / n and leaves d / 2n to its suffix. There,
    the symbols of the longer context are excluded, so the others share all that is left.
    A symbol seen nowhere gets an even part of it.
    """
    used = np.unique(np.concatenate([[_END], *[s for _, s, _ in levels]])).astype(np.int64)
    width = len(used) + 1  # the last column stands for all bytes never seen
    symbols = np.full(256, width - 1, np.int32)
    symbols[used] = np.arange(len(used))
    weight = np.append(np.ones(width - 1), max(1, 256 - len(used)))

    step, cost = [], []
    names = chance = None
    for k, (context, symbol, n) in enumerate(levels):
        suffix = context & ((1 << 8 * max(0, k - 1)) - 1)
        if k:  # a context stays only if its suffix did, so lookups can go one byte at a time
            kept = np.isin(suffix, names)
            context, symbol, n = context[kept], symbol[kept], n[kept]
        own, row = np.unique(context, return_inverse=True)
        table = np.zeros((len(own), width))
        table[row, symbols[symbol]] = n
        if k:
            parents = np.searchsorted(names, own & ((1 << 8 * (k - 1)) - 1))
            link = np.full((len(names) + 1, width), len(own), np.int32)
            link[parents, symbols[own >> 8 * (k - 1)]] = np.arange(len(own))
            step.append(link.ravel())
            chance = _mix(table, chance[parents], weight)
        else:
            chance = _mix(table, np.full(table.shape, 1 / 256), weight)
        cost.append(np.log10(np.maximum(np.vstack([chance, np.ones(width)]), 1e-30)).astype(np.float32).ravel())
        names = own
    return ByteTrie(symbols, width, step, cost)


def _mix(counts: np.ndarray, shorter: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Probabilities of the symbols counted in each row; the others share the escape in proportion to ``shorter``."""
    n, d = counts.sum(axis=1, keepdims=True), (counts > 0).sum(axis=1, keepdims=True)
    left = np.where(counts > 0, 0, shorter)
    left *= d / np.maximum(2 * n, 1) / np.maximum((left * weight).sum(axis=1, keepdims=True), 1e-9)
    return np.where(counts > 0, (counts - 0.5) / np.maximum(n, 1), left)


def symbol_costs(trie: ByteTrie, recent: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Log10 probability of symbols, and which of them follow a context of full length that is in the trie.

    ``recent[0]`` are the symbols, ``recent[k]`` the bytes k places before them.
    """
    order, width = len(trie.step), trie.width
    now, node = trie.symbols[recent[0]], np.zeros(len(recent[0]), np.int32)
    best, known = trie.cost[0][now], np.ones(len(now), bool)
    for k in range(1, order + 1):
        node = trie.step[k - 1][node * width + trie.symbols[recent[k]]]
        known = node < len(trie.cost[k]) // width - 1
        if not known.any():
            break
        best = np.where(known, trie.cost[k][node * width + now], best)
        if k < order:
            node = np.where(known, node, len(trie.step[k]) // width - 1)
    return best, known


def listed_gains(listed: tuple[np.ndarray, np.ndarray], grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gains of the grams whose context is in the list, and which those are."""
    keys, gains = listed
    if not len(keys):
        return np.zeros(len(grams)), np.zeros(len(grams), bool)
    at = np.minimum(np.searchsorted(keys, grams), len(keys) - 1)
    missing = np.flatnonzero(keys[at] != grams)
    unseen = grams[missing] | _UNSEEN
    at[missing] = np.minimum(np.searchsorted(keys, unseen), len(keys) - 1)
    found = np.ones(len(grams), bool)
    found[missing] = keys[at[missing]] == unseen
    return np.where(found, gains[at], 0), found


def text_scores(
    trie: ByteTrie, listed: tuple[np.ndarray, np.ndarray], data: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Log10 probability of each of the joined texts, and its grams whose context is neither in the trie nor listed."""
    order = len(trie.step)
    total = np.zeros(len(data))
    bounds = np.column_stack([starts, np.append(starts[1:] - order, len(data))]).ravel()
    scored = np.zeros(len(data) + 1, np.int8)
    np.add.at(scored, bounds[::2], 1)
    np.add.at(scored, bounds[1::2], -1)
    scored = np.cumsum(scored[:-1], dtype=np.int8).astype(bool)
    places, grams = [], []
    for low in range(order, len(data), _CHUNK):
        high = min(len(data), low + _CHUNK)
        total[low:high], known = symbol_costs(trie, [data[low - k : high - k] for k in range(order + 1)])
        at = low + np.flatnonzero(~known & scored[low:high])
        gram = np.zeros(len(at), np.int64)
        for k in range(order + 1):
            gram |= data[at - k].astype(np.int64) << 8 * k
        gain, found = listed_gains(listed, gram)
        total[at] += gain
        places.append(at[~found])
        grams.append(gram[~found])
    places, grams = np.concatenate([*places, np.zeros(0, np.int64)]), np.concatenate([*grams, np.zeros(0, np.int64)])
    return np.add.reduceat(np.append(total, 0.0), bounds)[::2], np.split(grams, np.searchsorted(places, starts[1:]))


def score_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """Language-model score and word-frequency baseline of every document.

    Takes ``doc_id`` and ``text``; ``learn`` is true for the documents to learn from.
    Both models see a text as its lower-cased words and one end. Returns ``doc_id``,
    ``n_tokens`` (words and end), ``n_known`` (tokens that occur in the learnt
    texts), ``train_tokens`` (all tokens learnt from), ``base_score`` (log10
    probability under smoothed word frequencies) and ``score`` (log10 probability of
    the same tokens, spelled in bytes, under the trie of ``fit``). NULL and blank texts
    are the end alone. Extra columns are ignored; an empty table gives no rows. Rows
    without an id or with a repeated one are scored each on its own.

    Word and context counts cover all learnt texts. The most frequent ones go to every
    task, so none in the joins that follow is frequent enough to overload one.
    """
    source, names = unique_ids(docs.select("doc_id", "text", F.coalesce(learn, F.lit(False)).alias("learn")))
    id_type = source.schema["doc_id"].dataType.simpleString()
    trie, rare_contexts = fit(source.where("learn"))
    listed = rare_contexts.where(F.col("share") >= LISTED_SHARE).toArrow().sort_by("gram")
    listed = listed.column("gram").to_numpy(), listed.column("gain").to_numpy()
    vocabulary = saved(_word_counts(source.where("learn")))
    learnt = source.where("learn").count()
    total = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    tokens, distinct = total[0] + learnt, total[1] + (learnt > 0)
    base = np.log10(tokens + SMOOTHING * (distinct + 1))
    top = vocabulary.where(F.col("n") >= FREQUENT_SHARE * tokens).toPandas().sort_values("word")
    frequent = top["word"].to_numpy(np.int64), top["n"].to_numpy(np.int64)
    end = np.log10(learnt + SMOOTHING), int(learnt > 0)
    shared = docs.sparkSession.sparkContext.broadcast((trie, listed, frequent, end))

    def score(batches):
        trie, listed, (words, sizes), (end_score, end_known) = shared.value
        memo, order = WordHashes(), len(trie.step)
        for batch in batches:
            rows, rare_words, rare_counts = [], [], []

            def texts():
                for doc, text in text_rows(batch, "doc_id", "content"):
                    split = split_words(text)
                    hashes = memo.of(split).view(np.int64)
                    place = np.searchsorted(words, hashes)
                    place[place == len(words)] = 0
                    known = words[place] == hashes if len(words) else np.zeros(len(hashes), bool)
                    rare, n = np.unique(hashes[~known], return_counts=True)
                    rare_words.append(rare)
                    rare_counts.append(n)
                    local = float(np.log10(sizes[place[known]] + SMOOTHING).sum()) + end_score
                    rows.append((doc, len(split) + 1, int(known.sum()) + end_known, local))
                    yield spell(split, order)

            scored = [text_scores(trie, listed, data, starts) for data, starts in _blocks(texts(), order)]
            if rows:
                doc, n, known, local = zip(*rows, strict=True)
                lists = lambda parts: pa.ListArray.from_arrays(
                    pa.array(np.cumsum([0] + [len(p) for p in parts]), pa.int32()), pa.array(np.concatenate(parts), pa.int64())
                )
                arrays = [
                    pa.array(doc, batch.schema.field("doc_id").type), pa.array(n, pa.int64()), pa.array(known, pa.int64()),
                    pa.array(local, pa.float64()), pa.array(np.concatenate([s for s, _ in scored]), pa.float64()),
                    lists(rare_words), lists(rare_counts), lists([g for _, grams in scored for g in grams]),
                ]
                yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "n_tokens", "known", "local", "score", "words", "times", "grams"])

    schema = f"doc_id {id_type}, n_tokens long, known long, local double, score double, words array<long>, times array<long>, grams array<long>"
    scored = saved(source.select("doc_id", text_bytes("text").alias("content")).mapInArrow(score, schema))
    rare = scored.select("doc_id", F.explode(F.arrays_zip("words", "times")).alias("x")).select(
        "doc_id", F.col("x.words").alias("word"), F.col("x.times").alias("times")
    )
    weighed = rare.join(vocabulary, "word", "left").groupBy("doc_id").agg(
        F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("rare_known"),
        F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + F.lit(SMOOTHING))).alias("rare_score"),
    )
    gained = _rare_gains(scored.select("doc_id", F.explode("grams").alias("gram")), rare_contexts.where(F.col("share") < LISTED_SHARE))
    none = F.lit(0)
    result = scored.join(weighed, "doc_id", "left").join(gained, "doc_id", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("known") + F.coalesce("rare_known", none)).alias("n_known"),
        F.lit(int(tokens)).cast("long").alias("train_tokens"),
        (F.col("local") + F.coalesce("rare_score", none) - F.col("n_tokens") * F.lit(float(base))).alias("base_score"),
        (F.col("score") + F.coalesce("gain", none)).alias("score"),
    )
    return own_ids(result, names, "doc_id")


def _rare_gains(grams: DataFrame, rare_contexts: DataFrame) -> DataFrame:
    """``(doc_id, gain)``: what the contexts of the join add to the score of each document."""
    entry = F.struct(F.col("gram").bitwiseAND(F.lit(255)).alias("symbol"), "gain")
    context = F.shiftright("gram", 8).alias("context")
    table = rare_contexts.groupBy(context).agg(F.map_from_entries(F.collect_list(entry)).alias("gains"))
    met = grams.select("doc_id", context, F.col("gram").bitwiseAND(F.lit(255)).alias("symbol")).join(table, "context")
    gain = F.coalesce(F.try_element_at("gains", F.col("symbol")), F.try_element_at("gains", F.lit(_UNSEEN).cast("long")))
    return met.groupBy("doc_id").agg(F.sum(gain).alias("gain"))


def _word_counts(docs: DataFrame) -> DataFrame:
    """``(word, n)``: occurrences of every word's hash over all whole texts, counted per task before the shuffle."""

    def count(batches):
        memo = WordHashes()
        parts, held = [], 0

        def flush():
            words, n = np.unique(np.concatenate(parts), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n.astype(np.int64))], ["word", "n"])

        for batch in batches:
            for (text,) in text_rows(batch, "content"):
                parts.append(memo.of(split_words(text)))
                held += len(parts[-1])
                if held >= _BLOCK:
                    yield flush()
                    parts, held = [], 0
        if held:
            yield flush()

    counted = docs.select(text_bytes("text").alias("content")).mapInArrow(count, "word long, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))
