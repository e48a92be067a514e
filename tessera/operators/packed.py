"""Key maps packed into blocks, so that tens of millions of keys can be broadcast.

A broadcast row takes about a hundred bytes besides its text. Here one row holds a whole
block of keys: an array of the keys and one array for every other column, which takes a few
bytes a key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, IntegralType, LongType, StringType

PACKED_BYTE_LIMIT = 256 * 1024 * 1024
# A key with more rows than this would slow down the other keys of its block.
_MOST_REPEATS = 8
# Whole numbers that share a block, as a power of two, and texts that do on average.
_BLOCK_BITS, _BLOCK_TEXTS = 7, 32
_BYTES_PER_BLOCK = 100
_INT_RANGE = (-(2**31), 2**31 - 1)


def _is_whole(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, IntegralType)


def _is_text(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, StringType)


def _whole_block(key: Column) -> Column:
    return F.shiftright(key.cast("long"), _BLOCK_BITS)


def _block_and_place(key: Column, text_blocks: int | None) -> tuple[Column, Column]:
    """The block of a key, and what tells the key from others of that block."""
    if text_blocks:
        return F.pmod(F.xxhash64(key), F.lit(text_blocks)), key
    return _whole_block(key), key.cast("long").bitwiseAND(F.lit(2**_BLOCK_BITS - 1).cast("long")).cast("tinyint")


@dataclass(frozen=True)
class PackedLookup:
    """A packed table (see ``pack_lookup``) with its key column and the types of all its columns."""

    blocks: DataFrame
    text_blocks: int | None
    key: str
    types: dict[str, str]

    def left_join(self, left: DataFrame, left_key: str) -> DataFrame:
        """Left join of ``left`` to the table, without a shuffle of ``left``."""
        block, place = _block_and_place(F.col(left_key), self.text_blocks)
        at = F.col("__at")
        found = (
            left.withColumn("__of", F.when(F.col(left_key).isNotNull(), block))
            .join(F.broadcast(self.blocks), F.col("__of") == F.col("__block"), "left")
            .withColumn("__at", F.coalesce(F.array_position("__places", place).cast("int"), F.lit(0)))
            # The second and later rows of a key are in blocks of their own, which only add matches.
            .where((F.coalesce("__repeat", F.lit(1)) == 1) | (at > 0))
        )
        values = [
            (F.when(at > 0, F.col(left_key)) if name == self.key else F.get(f"__all_{name}", at - 1)).cast(kind).alias(name)
            for name, kind in self.types.items()
        ]
        return found.select(*left.columns, *values)


def pack_lookup(
    lookup: DataFrame, key: str, row_limit: int, byte_limit: int = PACKED_BYTE_LIMIT
) -> PackedLookup | None:
    """Pack a table for left joins on ``key``, a text or whole number; None if it stays too large.

    One count by key measures the table first. Whole numbers far apart from each other fill
    few places of a block, so they reach the limit earlier. A repeated key keeps all its
    rows, but a table with a key of very many rows is not packed.
    """
    if row_limit <= 0 or not (_is_whole(lookup, key) or _is_text(lookup, key)):
        return None
    known = lookup.where(F.col(key).isNotNull())
    others = [c for c in lookup.columns if c != key]
    texts = [c for c in lookup.columns if _is_text(lookup, c)]
    longs = [c for c in others if lookup.schema[c].dataType == LongType()]
    text_bytes = sum((F.coalesce(F.octet_length(c), F.lit(0)).cast("long") for c in texts), F.lit(0).cast("long"))
    measured = (
        known.groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("n"), F.sum(text_bytes).alias("bytes"),
            *[f(c).alias(f"{f.__name__}_{c}") for c in longs for f in (F.min, F.max)],
        )
        .agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("rows"), F.max("n").alias("repeats"), F.sum("bytes").alias("bytes"),
            F.approx_count_distinct(_whole_block(F.col(key)) if _is_whole(lookup, key) else F.lit(0)).alias("blocks"),
            *[f(f"{f.__name__}_{c}").alias(f"{f.__name__}_{c}") for c in longs for f in (F.min, F.max)],
        )
        .first()
    )
    rows = measured["rows"]
    if not 0 < rows <= row_limit or measured["repeats"] > _MOST_REPEATS:
        return None
    narrow = {
        c for c in longs
        if (measured[f"min_{c}"] or 0) >= _INT_RANGE[0] and (measured[f"max_{c}"] or 0) <= _INT_RANGE[1]
    }
    text_blocks = None if _is_whole(lookup, key) else -(-rows // _BLOCK_TEXTS)
    width = 0
    for c in lookup.columns:
        small = c in narrow or isinstance(lookup.schema[c].dataType, (IntegerType, DateType))
        width += 1 if c == key and not text_blocks else 4 if small else 16
    if measured["bytes"] + rows * width + (text_blocks or measured["blocks"]) * _BYTES_PER_BLOCK > byte_limit:
        return None

    block, place = _block_and_place(F.col(key), text_blocks)
    repeat = F.row_number().over(Window.partitionBy(key).orderBy(key)) if measured["repeats"] > 1 else F.lit(1)
    kept = [F.col(c).cast("int").alias(c) if c in narrow else F.col(c) for c in others]
    packed = (
        known.select(block.alias("__block"), repeat.alias("__repeat"), F.struct(place.alias("__place"), *kept).alias("__row"))
        .groupBy("__block", "__repeat")
        .agg(F.collect_list("__row").alias("__rows"))
        .select(
            "__block", "__repeat", F.col("__rows.__place").alias("__places"),
            *[F.col("__rows").getField(c).alias(f"__all_{c}") for c in others],
        )
    )
    return PackedLookup(packed, text_blocks, key, {f.name: f.dataType.simpleString() for f in lookup.schema.fields})
