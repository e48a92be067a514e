"""Near-duplicate groups from 64-bit similarity fingerprints."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .words import saved, split_words, text_bytes, text_rows

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
BITS = 64
# Seed of the shingle hash.
_SEED = 42
# Shingle hashes whose bits are counted at once, which bounds memory for very long texts.
_BLOCK = 1 << 15


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Fingerprint of one text: a bit is 1 if set in over half of its shingles' hashes.

    Shingles are runs of ``shingle_words`` lower-cased words joined by a space,
    repeats included; a shorter text is one shingle, and a text without words has
    fingerprint 0.
    """
    words = split_words(text)
    if not words:
        return 0
    joined = b" ".join(words)
    size = min(shingle_words, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    count = len(words) - size + 1
    ones = np.zeros(BITS, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, count, _BLOCK):
        to = min(count, at + _BLOCK)
        spans = zip(starts[at:to].tolist(), ends[at + size - 1 : to + size - 1].tolist(), strict=True)
        hashes = np.array([digest(joined[a:b], _SEED) for a, b in spans], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return sum(1 << i for i in np.flatnonzero(2 * ones > count).tolist())


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, fp)`` of every document, the fingerprint as a signed long."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def sign(batches):
        for batch in batches:
            values = np.array([fingerprint(t, shingle_words) for (t,) in text_rows(batch, "content")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], ["doc_id", "fp"])

    return docs.select("doc_id", text_bytes("text").alias("content")).mapInArrow(sign, f"doc_id {id_type}, fp long")


def covering_masks(radius: int, bits: int = BITS) -> list[int]:
    """Bit masks such that any two values within ``radius`` bits agree under one of them.

    Bit ``i`` carries a vector of ``radius + 1`` binary digits; mask ``v`` keeps the
    bits whose vector has an odd product with ``v``. For any ``radius`` bits some
    non-zero ``v`` is orthogonal to all their vectors, so that mask ignores them all.
    """
    vectors = [1 + i % (2 ** (radius + 1) - 1) for i in range(bits)]
    return [sum(1 << i for i, x in enumerate(vectors) if (x & v).bit_count() % 2) for v in range(1, 2 ** (radius + 1))]


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row per document with its fingerprint and near-duplicate group.

    Takes ``doc_id`` (an integer) and ``text``; other columns are ignored.
    Documents link when their fingerprints differ in at most two bits; a group is
    everything reachable over links. Returns ``doc_id``, ``fp`` and
    ``component_id``, the smallest id of the group. NULL and blank texts have
    fingerprint 0 and link like any other. An empty table gives no rows.

    Equal fingerprints collapse first, so copies cost one row each. Covering
    masks then find fingerprints that share a bucket of some table; all pairs
    within the radius do. Inside a bucket two fingerprints lie within two bits
    exactly when one flip of each (or none) gives the same value, so members meet
    at such values: at most one per ignored bit, each linked to the smallest.
    No pairs are formed, whatever the size of a bucket.
    """
    signed = saved(fingerprints(docs, shingle_words))
    distinct = saved(signed.groupBy("fp").agg(F.min("doc_id").alias("first_id")))
    masks = [_signed(m) for m in covering_masks(MAX_DISTANCE)]
    tables = F.explode(F.array(*[
        F.struct(F.lit(t).alias("table"), F.col("fp").bitwiseAND(F.lit(m)).alias("bucket")) for t, m in enumerate(masks)
    ]))
    hashed = distinct.select("fp", "first_id", tables.alias("t")).select("fp", "first_id", "t.*")
    shared = hashed.groupBy("table", "bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    flips = F.array(*[
        F.array(F.lit(0).cast("long"), *[F.lit(_signed(1 << i)) for i in range(BITS) if not m >> i & 1])
        for m in covering_masks(MAX_DISTANCE)
    ])
    meeting = (
        hashed.join(shared, ["table", "bucket"])
        .select("table", "fp", "first_id", F.explode(F.get(flips, F.col("table"))).alias("flip"))
        .groupBy("table", F.col("fp").bitwiseXOR(F.col("flip")).alias("value"))
        .agg(F.collect_set("first_id").alias("members"))
        .where(F.size("members") > 1)
    )
    links = meeting.select(F.array_min("members").alias("a"), F.explode("members").alias("b"))
    groups = connected_components(links).withColumnRenamed("node", "first_id")
    labelled = distinct.join(groups, "first_id", "left").select(
        "fp", F.coalesce("component", "first_id").alias("component_id")
    )
    return signed.join(labelled, "fp").select("doc_id", "fp", "component_id")


def _signed(value: int) -> int:
    """A 64-bit pattern as the signed long that Spark stores."""
    return value - (1 << 64) if value >> 63 else value
