"""Packing of documents into padded training batches by length."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .words import saved, text_bytes, text_rows

# Longest training sequence; longer documents continue in further pieces.
MAX_TOKENS = 2048
# Number of padded lengths.
BUCKETS = 8
# Padded tokens in one batch.
BATCH_TOKENS = 65_536
# Pieces numbered together by one task.
_SLICE_ROWS = 100_000

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def word_tokens(text: bytes) -> int:
    """Words of a text plus one end token; counts without building the words."""
    space = _SPACE[np.frombuffer(text, np.uint8)]
    return 1 + int(np.count_nonzero(space[:-1] & ~space[1:])) + int(len(space) > 0 and not space[0])


def choose_lengths(histogram: dict[int, int], buckets: int) -> list[int]:
    """At most ``buckets`` padded lengths that minimise total padding for a length histogram.

    Dynamic programme over the lengths that occur: the best cost of covering the
    shortest ``j`` lengths with ``k`` buckets extends the best with ``k - 1``.
    """
    lengths = np.array(sorted(histogram), np.int64)
    if not len(lengths):
        return []
    upto = np.concatenate(([0], np.cumsum([histogram[n] for n in lengths.tolist()]))).astype(np.float64)
    n = len(lengths)
    cost = np.full(n + 1, np.inf)
    cost[0] = 0.0
    choices = []
    for _ in range(min(buckets, n)):
        new, back = np.full(n + 1, np.inf), np.zeros(n + 1, np.int64)
        new[0] = 0.0
        for j in range(1, n + 1):
            total = cost[:j] + (upto[j] - upto[:j]) * lengths[j - 1]
            back[j] = np.argmin(total)
            new[j] = total[back[j]]
        cost = new
        choices.append(back)
    chosen, j = [], n
    for back in reversed(choices):
        if j == 0:
            break
        chosen.append(int(lengths[j - 1]))
        j = int(back[j])
    return sorted(chosen)


def pack_by_length(
    docs: DataFrame,
    max_tokens: int = MAX_TOKENS,
    buckets: int = BUCKETS,
    batch_tokens: int = BATCH_TOKENS,
    count_tokens: Callable[[bytes], int] = word_tokens,
) -> DataFrame:
    """Plan of padded batches: where every token of every document goes.

    Takes ``doc_id`` and ``text``; other columns are ignored. Documents of more
    than ``max_tokens`` tokens are cut into pieces, none is dropped. NULL and
    blank texts have the end token alone. Returns per piece ``doc_id``, ``piece``,
    ``start_token``, ``n_tokens``, ``bucket_tokens`` (the padded length),
    ``batch`` (numbered from 0 in its bucket), ``slot`` and ``padding``. Every
    batch but the last of a bucket is full: it holds as many pieces as fit into
    ``batch_tokens`` padded tokens. An empty table gives no rows.

    The histogram has at most ``max_tokens`` entries, so bucket lengths are
    chosen on the driver. Pieces of a bucket are numbered in hashed slices of
    bounded size, each offset by the sizes of earlier slices, so no task numbers
    a whole bucket.
    """
    if batch_tokens < max_tokens:
        raise ValueError("a batch must hold at least one sequence of max_tokens")
    spark = docs.sparkSession
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def count(batches):
        for batch in batches:
            n = pa.array([count_tokens(text) for (text,) in text_rows(batch, "content")], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), n], ["doc_id", "total"])

    counted = docs.select("doc_id", text_bytes("text").alias("content")).mapInArrow(count, f"doc_id {id_type}, total long")
    last = F.greatest(F.lit(0), F.floor((F.col("total") - 1) / max_tokens)).cast("int")
    pieces = saved(
        counted.select("doc_id", "total", F.explode(F.sequence(F.lit(0), last)).alias("piece"))
        .withColumn("start_token", F.col("piece").cast("long") * max_tokens)
        .withColumn("n_tokens", F.least(F.lit(max_tokens), F.col("total") - F.col("start_token")))
        .drop("total")
    )
    histogram = {r["n_tokens"]: r["count"] for r in pieces.groupBy("n_tokens").count().collect()}
    chosen = choose_lengths(histogram, buckets)
    rows_in = {b: sum(c for n, c in histogram.items() if a < n <= b) for a, b in zip([-1, *chosen], chosen, strict=False)}
    lookup = [(n, (b := min(c for c in chosen if c >= n)), 1 + rows_in[b] // _SLICE_ROWS) for n in histogram]
    placed = pieces.join(
        F.broadcast(spark.createDataFrame(lookup, "n_tokens long, bucket_tokens long, slices long")), "n_tokens"
    ).withColumn("slice", F.pmod(F.xxhash64("doc_id", "piece"), "slices"))
    before = Window.partitionBy("bucket_tokens").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy("bucket_tokens", "slice").agg(F.count(F.lit(1)).alias("n"))
    offsets = sizes.select("bucket_tokens", "slice", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy("bucket_tokens", "slice").orderBy("doc_id", "piece")
    fits = F.floor(F.lit(batch_tokens) / F.col("bucket_tokens"))
    position = F.col("offset") + F.col("row") - 1
    # One offset for every _SLICE_ROWS pieces: small enough to send to all tasks.
    return placed.withColumn("row", F.row_number().over(within)).join(
        F.broadcast(offsets), ["bucket_tokens", "slice"]
    ).select(
        "doc_id", "piece", "start_token", "n_tokens", "bucket_tokens",
        F.floor(position / fits).alias("batch"),
        F.pmod(position, fits).alias("slot"),
        (F.col("bucket_tokens") - F.col("n_tokens")).alias("padding"),
    )
