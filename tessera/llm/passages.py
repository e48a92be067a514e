"""Passages that several documents share, found by the word sequences that every such passage keeps."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from .words import WordHashes, own_ids, saved, saved_by, shingles, split_words, text_bytes, text_rows, unique_ids

SHINGLE_WORDS = 5
# Shortest passage in words, and the least share of common shingles in it.
MIN_WORDS = 50
SIMILARITY = 0.8
# Consecutive shingles that make up a signature: runs of 12 words.
SIGNATURE_SHINGLES = 8

# Texts are compared in regions that start and end at multiples of this many shingles.
_REGION = 256
# Windows whose surroundings are handed on at once.
_ROWS = 8192
# Shingles looked through at once for the next that both texts have.
_AHEAD = 64


def unchanged_run(width: int, similarity: float) -> int:
    """Shingles in a row that two similar passages of ``width`` have in common at least.

    An edit takes four shingles or more from one side and five from the other, so a similar passage
    has few of them, and the common shingles lie in one run more than it has edits.
    """
    lost = SHINGLE_WORDS - 1
    edits = int(width * (1 - similarity) / (lost + SHINGLE_WORDS * similarity) + 1e-9)
    return math.ceil(similarity * (width + lost * edits) / (edits + 1) - 1e-9)


def compact_windows(values: np.ndarray, width: int) -> list[tuple[int, int, int]]:
    """All ``(first, pivot, last)`` of at least ``width`` positions whose least value is at the pivot.

    Every range of ``width`` or more positions that holds the pivot and stays within
    first..last has the pivot as its minimum (of nearly equal values, the leftmost). These
    are the nodes of the values' Cartesian tree that span ``width`` positions. Each
    such pivot is the minimum of some range of exactly ``width``, so a sliding minimum
    finds the pivots and the tree is built over them alone.
    """
    n = len(values)
    if n < width:
        return []
    # The lowest bits give way to the position, which makes values unique.
    places = np.uint64((1 << n.bit_length()) - 1)
    least, span = (values & ~places) | np.arange(n, dtype=np.uint64), 1
    while span < width:  # sliding minimum by doubling
        step = min(span, width - span)
        least = np.minimum(least[: len(least) - step], least[step:])
        span += step
    ranks = least[np.concatenate(([True], least[1:] != least[:-1]))]
    pivots, ranks = (ranks & places).tolist(), ranks.tolist()
    first, last = [0] * len(pivots), [n - 1] * len(pivots)
    stack: list[int] = []
    for i, rank in enumerate(ranks):
        while stack and ranks[stack[-1]] > rank:
            last[stack.pop()] = pivots[i] - 1
        first[i] = pivots[stack[-1]] + 1 if stack else 0
        stack.append(i)
    return list(zip(first, pivots, last, strict=True))


def link_to_first(table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Link windows, sorted by signature and document, to the first of their signature.

    Takes rows ``(signature, document, first, pivot, last)``; returns ``(document, first
    document, shift, begin, end, signature, pivot)`` with the common interval around the
    aligned pivots, and the first window of every signature.
    """
    if not len(table):
        return np.zeros((0, 7), np.int64), table
    head = np.concatenate(([True], table[1:, 0] != table[:-1, 0]))
    first = table[np.maximum.accumulate(np.where(head, np.arange(len(table)), 0))][~head]
    other = table[~head]
    before = np.minimum(other[:, 3] - other[:, 2], first[:, 3] - first[:, 2])
    after = np.minimum(other[:, 4] - other[:, 3], first[:, 4] - first[:, 3])
    links = [other[:, 1], first[:, 1], first[:, 3] - other[:, 3], other[:, 3] - before, other[:, 3] + after, other[:, 0], other[:, 3]]
    return np.column_stack(links), table[head]


def _record(table: np.ndarray, links: np.ndarray | None) -> pa.RecordBatch:
    columns = [pa.array(table[:, 0]), pa.array(table[:, 1]), *[pa.array(table[:, i].astype(np.int32)) for i in (2, 3, 4)]]
    for i, kind in ((1, pa.int64()), (5, pa.int64()), (6, pa.int32())):
        columns.append(pa.nulls(len(table), kind) if links is None else pa.array(links[:, i]).cast(kind))
    return pa.RecordBatch.from_arrays(columns, ["signature", "doc_id", "a", "b", "c", "match_doc_id", "linked", "pivot"])


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS, similarity: float = SIMILARITY) -> DataFrame:
    """Passages of ``min_words`` or more words that a document shares with an earlier one.

    Takes ``doc_id`` (an integer) and ``text``; other columns are ignored. Returns
    ``doc_id``, ``start_word``, ``n_words``, ``match_doc_id``, ``match_start_word``
    and ``similarity``: the share of five-word shingles that both sides have in the same
    order among all of both, at least the threshold over the whole passage. Words may be
    replaced, inserted or left out; ``n_words`` counts the document's own.
    ``match_doc_id`` is an earlier document with the passage; copies of one passage
    are all reachable from the earliest over such links, without a row for every
    pair. NULL, blank and shorter texts share nothing; repetition inside one document
    does not count.

    Similar passages keep a run of words unchanged (see ``unchanged_run``). The least of all
    signatures in each stretch of that length is the same in both texts, so these
    few signatures of a document are enough to meet every partner. Each is linked to the
    first document that has it: within every batch read, then between batches, so a passage that a
    large share of documents hold sends one row a batch over the network. Links
    on one diagonal or on neighbouring ones, as inserted and missing words leave them, are
    merged and both texts are aligned there. Texts are read once; later steps use
    16 bits for each shingle, a third of the text, which cross the network once.
    """
    width = min_words - SHINGLE_WORDS + 1
    # Most words that are inserted or missing at one place of a similar passage of which neither
    # side is long enough alone.
    slack = width // 3
    docs, names = unique_ids(docs.select("doc_id", "text"))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_bytes("text").alias("content"))
    run = unchanged_run(width, similarity)
    size = min(SIGNATURE_SHINGLES, run)

    def shorten(batches):
        memo = WordHashes()
        for batch in batches:
            kept = []
            for doc, text in text_rows(batch, "doc_id", "content"):
                # Two different shingles look equal once in 65,536 times, a passage of them never.
                tokens = (shingles(memo.of(split_words(text)), SHINGLE_WORDS) >> np.uint64(48)).astype("<u2")
                if len(tokens) >= width:
                    kept.append((doc, tokens.tobytes()))
            if kept:
                ids, tokens = zip(*kept, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(tokens, pa.binary())], ["doc_id", "tokens"])

    def cut(batches):
        for batch in batches:
            parts = []
            for doc, tokens in text_rows(batch, "doc_id", "tokens"):
                mixed = shingles(np.frombuffer(tokens, "<u2").astype(np.uint64), size)
                pivots = np.array(compact_windows(mixed, run - size + 1), np.int64)[:, 1]
                # A signature that a text repeats counts where it first occurs.
                keys, where = np.unique(mixed[pivots], return_index=True)
                at = pivots[where]
                around = np.maximum(at - width, 0), at, np.minimum(at + width, len(tokens) // 2 - 1)
                parts.append(np.column_stack([keys.view(np.int64), np.full(len(keys), doc), *around]))
            if parts:
                table = np.concatenate(parts)
                table = table[np.lexsort((table[:, 1], table[:, 0]))]
                links, firsts = link_to_first(table)
                # The first position follows from the pivot, and the last is mostly as far from it: small when compressed.
                firsts[:, 2], firsts[:, 4] = 0, firsts[:, 4] - firsts[:, 3]
                yield _record(firsts, None)
                # Links found here need no partner; their signature only spreads them evenly.
                yield _record(np.column_stack([links[:, 0] * 31 + links[:, 2], links[:, [0, 2, 3, 4]]]), links)

    def join(batches):
        carried = np.zeros((0, 5), np.int64)
        for batch in batches:
            table = np.column_stack([batch.column(i).to_numpy() for i in range(5)]).astype(np.int64)
            match = batch.column(5)
            done = match.is_valid().to_numpy(zero_copy_only=False)
            fresh = table[~done]
            fresh[:, 2], fresh[:, 4] = np.maximum(fresh[:, 3] - width, 0), fresh[:, 3] + fresh[:, 4]
            links, firsts = link_to_first(np.concatenate([carried, fresh]))
            carried = firsts[-1:]
            ready = [table[done, 1], match.drop_null().to_numpy(), table[done, 2:], *[batch.column(i).drop_null().to_numpy() for i in (6, 7)]]
            out = np.concatenate([links, np.column_stack(ready)])
            names = ["doc_id", "match_doc_id", "shift", "begin", "end", "signature", "pivot"]
            yield pa.RecordBatch.from_arrays([pa.array(out[:, i]) for i in range(7)], names)

    shortened = saved(texts.mapInArrow(shorten, "doc_id long, tokens binary"))
    # Windows are linked in the order of the table, in which copies often lie close together.
    windows = shortened.mapInArrow(
        cut, "signature long, doc_id long, a int, b int, c int, match_doc_id long, linked long, pivot int"
    )
    linked = windows.repartition("signature").sortWithinPartitions("signature", "doc_id").mapInArrow(
        join, "doc_id long, match_doc_id long, shift long, begin long, end long, signature long, pivot long"
    )
    links = saved(_pairs(linked, slack))
    source = saved_by(shortened, "doc_id")
    # Inserted words shorten the interval around a pivot, by less than the similarity allows.
    long_enough = F.col("end") - F.col("begin") + 1 >= similarity * width
    found = saved(_compared(source, links.where(long_enough), slack, width, similarity))
    onward = _onward_links(source, links, found, slack, width, similarity)
    if onward is not None:
        found = found.unionByName(_compared(source, _pairs(onward, slack), slack, width, similarity))
    return own_ids(found, names, "doc_id", "match_doc_id").where("doc_id is null or match_doc_id is null or doc_id != match_doc_id")


def _pairs(linked: DataFrame, slack: int) -> DataFrame:
    """One row for each pair of documents and band of neighbouring shifts, with the windows that link them."""
    # All shifts of a pair are in one partition, so these steps need no other exchange.
    pair = ["doc_id", "match_doc_id"]
    window = F.struct("signature", "pivot")
    diagonals = linked.where("doc_id != match_doc_id").repartition(*pair).groupBy(*pair, "shift").agg(
        F.min("begin").alias("begin"), F.max("end").alias("end"),
        F.collect_list(window).alias("windows"),
    )
    by_shift = Window.partitionBy(*pair).orderBy("shift")
    apart = F.when(F.col("shift") - F.lag("shift").over(by_shift) > slack, 1).otherwise(0)
    return (
        diagonals.withColumn("apart", apart)
        .withColumn("band", F.sum("apart").over(by_shift))
        .groupBy(*pair, "band")
        .agg(
            F.min("begin").alias("begin"), F.max("end").alias("end"),
            F.min(F.col("begin") + F.col("shift")).alias("match_begin"), F.max(F.col("end") + F.col("shift")).alias("match_end"),
            F.array_sort(F.collect_list(F.array("begin", "end", "shift"))).alias("seeds"),
            F.flatten(F.collect_list("windows")).alias("windows"),
        )
    )


def _onward_links(source: DataFrame, links: DataFrame, found: DataFrame, slack: int, width: int, similarity: float) -> DataFrame | None:
    """Links to later documents of a signature, for windows that share too little with the first.

    A phrase of many documents sends all their windows to the first that has it. Where no
    passage came of that, the words around the pivot decide: documents with one
    signature are compared with the first of them, and those that differ too soon go on,
    grouped by the first differing shingle after the pivot and by the one before it.
    Two documents with a common passage agree in one of these, while those that
    only share the phrase part ways. Each pass lengthens what a group has in common, so few
    are needed and their number is bounded by the width.
    """
    members = links.select("doc_id", F.explode("windows").alias("w")).select("doc_id", "w.*").distinct()
    inside = found.select(F.col("doc_id").alias("its_doc"), "start_word", "n_words")
    lost = members.join(
        inside, (F.col("doc_id") == F.col("its_doc")) & F.col("pivot").between(F.col("start_word"), F.col("start_word") + F.col("n_words") - 1), "left_anti"
    )
    shared = members.groupBy("signature").agg(F.count(F.lit(1)).alias("n")).where("n > 1").join(lost.select("signature").distinct(), "signature")
    asked = members.join(shared.select("signature"), "signature").groupBy("doc_id").agg(F.collect_list(F.struct("signature", "pivot")).alias("windows"))
    reach, run = width - 1, unchanged_run(width, similarity)

    def surroundings(batches):
        rows = []
        names = ["key", "doc_id", "pivot", "n_before", "n_after", "before", "after"]
        types = [*[pa.int64()] * 5, pa.binary(), pa.binary()]

        def record():
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

        for batch in batches:
            for doc, windows, tokens in text_rows(batch, "doc_id", "windows", "tokens"):
                tokens = np.frombuffer(tokens, "<u2")
                for w in windows:
                    at = w["pivot"]
                    sides = tokens[max(0, at - reach) : at][::-1].tobytes(), tokens[at + 1 : at + width].tobytes()
                    rows.append((w["signature"], doc, at, 0, 0, *sides))
                if len(rows) >= _ROWS:
                    yield record()
                    rows = []
        if rows:
            yield record()

    def compare(batches):
        names = ["key", "doc_id", "pivot", "n_before", "n_after", "before", "after", "match_doc_id", "shift", "begin", "end"]
        types = [*[pa.int64()] * 5, pa.binary(), pa.binary(), *[pa.int64()] * 4]
        for batch in batches:
            rows = []
            for key, doc, pivot, *known, before, after, first in text_rows(batch, *names[:7], "first"):
                own, its = ([np.frombuffer(side, "<u2") for side in sides] for sides in ((before, after), (first["before"], first["after"])))
                equal = [a[: min(len(a), len(b))] == b[: min(len(a), len(b))] for a, b in zip(own, its, strict=True)]
                line = np.concatenate([equal[0][::-1], [True], equal[1]])
                same = np.convolve(line, np.ones(width, np.int64), "valid").max() if len(line) >= width else 0
                alike = same >= similarity * (2 * width - same)
                if not alike and line.sum() >= run:  # words may be inserted or missing
                    whole = [np.concatenate([sides[0][::-1], [0], sides[1]]).astype(np.int32) for sides in (own, its)]
                    if np.isin(*whole).sum() >= similarity * width:  # not just a frequent phrase
                        seed = (0, len(whole[0]) - 1, len(its[0]) - len(own[0]))
                        alike = bool(common_passages(*whole, [seed], slack, width, similarity))
                if alike:
                    ends = pivot - len(equal[0]), pivot + len(equal[1])
                    rows.append((key, doc, pivot, *known, None, None, first["doc_id"], first["pivot"] - pivot, *ends))
                    continue
                for side in (0, 1):
                    alike = int(np.argmin(np.append(equal[side], False)))
                    if alike < len(own[side]):
                        n_before, n_after = (alike + 1, known[1]) if side == 0 else (known[0], alike + 1)
                        common = b"%d %d " % (n_before, n_after) + own[0][:n_before].tobytes() + own[1][:n_after].tobytes()
                        further = xxhash.xxh64_intdigest(common) - (1 << 63)
                        rows.append((further, doc, pivot, n_before, n_after, before, after, None, None, None, None))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    state = "key long, doc_id long, pivot long, n_before long, n_after long, before binary, after binary"
    waiting = saved(asked.join(source, "doc_id").mapInArrow(surroundings, state))
    onward = None
    while True:
        groups = waiting.groupBy("key").agg(
            F.min(F.struct("doc_id", "pivot", "before", "after")).alias("first"), F.max("doc_id").alias("last")
        ).where("last > first.doc_id").drop("last")
        compared = saved(waiting.join(groups, "key").where("doc_id > first.doc_id").mapInArrow(
            compare, f"{state}, match_doc_id long, shift long, begin long, end long"
        ))
        waiting = compared.where("match_doc_id is null").select(*waiting.columns).dropDuplicates(["key", "doc_id", "pivot"])
        linked = compared.where("match_doc_id is not null").select(
            "doc_id", "match_doc_id", "shift", "begin", "end", F.col("key").alias("signature"), "pivot"
        )
        onward = linked if onward is None else onward.unionByName(linked)
        if waiting.isEmpty():
            return onward


def _compared(source: DataFrame, candidates: DataFrame, slack: int, width: int, similarity: float) -> DataFrame:
    """Passages that the texts of linked documents share around the windows that link them."""
    # Only the regions to compare are cut out of the texts. On a coarse grid, the many partners of one
    # document mostly ask for the same few.
    grid = F.lit(_REGION)
    low = lambda c: F.floor(F.greatest(F.col(c) - slack, F.lit(0)) / grid) * grid
    high = lambda c: F.ceil((F.col(c) + slack + 1) / grid) * grid
    placed = candidates.select(
        "doc_id", "match_doc_id", "seeds", low("begin").alias("low"), high("end").alias("high"),
        low("match_begin").alias("match_low"), high("match_end").alias("match_high"),
    )
    its = placed.select(F.col("match_doc_id").alias("doc_id"), F.col("match_low").alias("low"), F.col("match_high").alias("high"))

    def cut_out(batches):
        for batch in batches:
            rows = zip(*[batch.column(c).to_pylist() for c in ("low", "high")], batch.column("tokens"), strict=True)
            parts = [tokens.as_buffer()[2 * low : 2 * high].to_pybytes() for low, high, tokens in rows]
            kept = [c for c in batch.schema.names if c != "tokens"]
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in kept], pa.array(parts, pa.binary())], [*kept, "part"])

    def with_part(asked: DataFrame) -> DataFrame:
        return asked.join(source, "doc_id").mapInArrow(cut_out, StructType([*asked.schema, StructField("part", BinaryType())]))

    match_parts = with_part(its.distinct()).toDF("match_doc_id", "match_low", "match_high", "match_part")
    pairs = with_part(placed).join(match_parts, ["match_doc_id", "match_low", "match_high"])

    def verify(batches):
        names = ["doc_id", "start_word", "n_words", "match_doc_id", "match_start_word", "similarity"]
        columns = ("doc_id", "match_doc_id", "seeds", "low", "match_low", "part", "match_part")
        for batch in batches:
            rows = []
            for doc, match, seeds, low, match_low, part, match_part in text_rows(batch, *columns):
                own, its = np.frombuffer(part, "<u2"), np.frombuffer(match_part, "<u2")
                seeds = [(a - low, b - low, shift + low - match_low) for a, b, shift in seeds]
                found = common_passages(own, its, seeds, slack, width, similarity)
                rows += [(doc, a + low, n + SHINGLE_WORDS - 1, match, b + match_low, share) for a, b, n, share in found]
            if rows:
                types = [*[pa.int64()] * 5, pa.float64()]
                arrays = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
                yield pa.RecordBatch.from_arrays(arrays, names)

    return pairs.mapInArrow(
        verify, "doc_id long, start_word long, n_words long, match_doc_id long, match_start_word long, similarity double"
    )


def common_passages(own, its, seeds: list[tuple[int, int, int]], slack: int, width: int, similarity: float) -> list[tuple]:
    """``(start, match start, shingles, similarity)`` of the passages around ``seeds``, each ``(begin, end, shift)``.

    A seed that an earlier alignment runs through adds nothing new. Passages that overlap
    in both texts are the same one and are given once.
    """
    stop = min(len(own), max(end for _, end, _ in seeds) + slack + 1)
    seen = np.zeros((0, 3), np.int64)
    out: list[tuple] = []
    for begin, end, shift in seeds:
        if ((seen[:, 1] - seen[:, 0] == shift) & (seen[:, 0] <= end) & (seen[:, 0] + seen[:, 2] > begin)).any():
            continue
        start = max(0, begin - slack)
        runs = common_runs(own, its, start, stop, shift, slack)
        if len(runs):
            seen = np.concatenate([seen, runs])
            for a, b, n, share in similar_stretches(runs, start, stop, len(its), width, similarity):
                if not any(a < x + m and x < a + n and b < y + m and y < b + n for x, y, m, _ in out):
                    out.append((a, b, n, share))
    return out


def common_runs(own, its, at: int, stop: int, shift: int, slack: int) -> np.ndarray:
    """Rows ``(start, match start, length)`` of equal runs, in order in both texts, from ``at`` on.

    Where a run ends, the next may lie up to ``slack`` diagonals away. A single equal
    shingle on another diagonal is taken for chance.
    """
    edge = 2 * slack + _AHEAD + 1
    padded = np.full(len(its) + 2 * edge, -1, np.int32)
    padded[edge : edge + len(its)] = its
    runs, free = [], 0
    while at < stop and at + shift - slack < len(its):
        if at + shift + slack < 0:
            at = -shift - slack
            continue
        length, step = 0, 4 * _AHEAD
        while at + shift >= free:
            n = min(step, stop - at - length, len(its) - at - shift - length)
            if n <= 0:
                break
            here = at + length
            differ = own[here : here + n] != its[here + shift : here + shift + n]
            first = int(differ.argmax())
            if differ[first]:
                length += first
                break
            length, step = length + n, 2 * step
        if length:
            runs.append((at, at + shift, length))
            at, free = at + length, at + shift + length
            continue
        ahead = min(stop, at + _AHEAD)
        left = at + shift - slack
        near = np.lib.stride_tricks.sliding_window_view(padded[edge + left : edge + ahead + shift + slack], 2 * slack + 1)
        equal = near == own[at:ahead, None]
        if left < free:
            equal &= left + np.arange(ahead - at)[:, None] + np.arange(2 * slack + 1) >= free
        likely = equal[:-1] & equal[1:]
        likely[:, slack] |= equal[:-1, slack]
        rows = likely.any(axis=1)
        if rows.any():
            row = int(rows.argmax())
            columns = np.flatnonzero(likely[row]) - slack
            at, shift = at + row, shift + int(columns[np.abs(columns).argmin()])
        else:  # the last one is looked at again, with its successor
            at = max(at + 1, ahead - 1)
    return np.array(runs, np.int64).reshape(-1, 3)


def similar_stretches(runs: np.ndarray, begin: int, end: int, its_length: int, width: int, similarity: float) -> list[tuple]:
    """``(start, match start, shingles, similarity)`` of similar stretches between begin and end of aligned texts.

    Every shingle of a stretch is in some similar window of ``width``, and the stretch is similar as a whole.
    """
    starts, places, lengths = runs.T
    stops, ends = starts + lengths, places + lengths
    begin, end = max(begin, int(starts[0] - places[0])), min(end, int(stops[-1] - ends[-1]) + its_length)
    if end - begin < width:
        return []
    at = np.arange(begin, end + 1)
    # Between two runs, a stretch starts as far before the next as in the other text, and ends as far after the last.
    after = np.minimum(np.searchsorted(stops, at, "right"), len(runs) - 1)
    its_start = np.maximum(places[after] + at - starts[after], np.where(after > 0, ends[after - 1], 0))
    before = np.maximum(np.searchsorted(starts, at, "left") - 1, 0)
    its_end = np.minimum(places[before] + at - starts[before], np.append(places[1:], its_length)[before])
    common = np.cumsum(lengths)[after] - np.clip(stops[after] - at, 0, lengths[after])

    def alike(a, b):
        same, total = common[b] - common[a], b - a + its_end[b] - its_start[a]
        return same / np.maximum(total - same, 1)

    windows = np.arange(end - begin - width + 1)
    good = np.flatnonzero(alike(windows, windows + width) >= similarity)
    if not len(good):
        return []
    out = []
    at = 0
    for end_at in np.append(np.flatnonzero(np.diff(good) > width), len(good) - 1).tolist():
        # The longest similar stretch from the first window on, then on from where it ends.
        while at <= end_at:
            start, to = int(good[at]), good[at : end_at + 1] + width
            shares = alike(start, to)
            last = int(np.flatnonzero(shares >= similarity)[-1])
            out.append((begin + start, int(its_start[start]), int(to[last]) - start, float(shares[last])))
            at = end_at + 1 if at + last == end_at else min(int(np.searchsorted(good, to[last])), end_at)
    return out
