"""Words, word hashes and shared Spark steps of the corpus operators.

Words are maximal runs of bytes other than ASCII white space, with A-Z
lower-cased; text in any script therefore splits the same way everywhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..settings import ensure_checkpoint_dir, shuffle_partitions

# ASCII white space as a Java regular expression class.
WHITE_SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"
# Entries kept by a word-hash memo before it starts afresh.
_MEMO_LIMIT = 500_000


def split_words(text: bytes | None) -> list[bytes]:
    """Lower-cased words of a UTF-8 text; none for NULL or blank text."""
    return text.lower().split() if text else []


class WordHashes(dict):
    """Hashes words to 64 bits, remembering frequent words within one task."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= _MEMO_LIMIT:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """64-bit hashes of every run of ``size`` consecutive words, from the words' hashes."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for i in range(size):
        out = (out ^ hashes[i : i + n]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out


def text_rows(batch, *columns: str) -> Iterator[tuple]:
    """Rows of an Arrow batch, one at a time, so only one long text is a Python object."""
    return zip(*[(value.as_py() for value in batch.column(c)) for c in columns], strict=True)


def text_bytes(column: str) -> Column:
    """A text column as UTF-8 bytes, NULL as empty."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary")


def unique_ids(docs: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Documents under ids that are neither NULL nor repeated, and the ``(doc_id, own_id)`` they stand for.

    Most tables have such ids already, which one aggregation of the ids shows; they are
    returned as they are, without a table of own ids. Otherwise every row gets a number, in
    order of its own id (rows without one last), and the numbered rows are saved with all their columns.
    """
    ids = docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n"))
    if ids.where("n > 1 or doc_id is null").isEmpty():
        return docs, None
    order = [F.col("doc_id").asc_nulls_last(), F.xxhash64("text")]
    rows = docs.repartitionByRange(*order).sortWithinPartitions(*order).withColumnRenamed("doc_id", "own_id")
    numbered = saved(rows.withColumn("doc_id", F.monotonically_increasing_id()))
    return numbered.drop("own_id"), numbered.select("doc_id", "own_id")


def own_ids(result: DataFrame, names: DataFrame | None, *columns: str) -> DataFrame:
    """A result with the documents' own ids instead of the numbers that ``unique_ids`` gave them."""
    if names is None:
        return result
    kept = result.columns
    for column in columns:
        result = result.join(names.toDF(column, "own_id"), column).drop(column).withColumnRenamed("own_id", column)
    return result.select(*kept)


def saved(df: DataFrame) -> DataFrame:
    """The DataFrame written to the session's shared checkpoint folder and read back.

    Later steps neither recompute it nor depend on the executors that made it.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def saved_by(df: DataFrame, key: str) -> DataFrame:
    """Like ``saved``, with the rows dealt out and sorted by ``key``.

    Joins on the key then leave these rows where they are and move only those of the other side.
    """
    spark = df.sparkSession
    # An adaptive plan does not tell the checkpoint how its rows are dealt out.
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return saved(df.repartition(shuffle_partitions(spark), key).sortWithinPartitions(key))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
