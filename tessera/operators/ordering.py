"""Order-dependent operators that stay parallel at any scale.

A global ``row_number()`` window, or a ``lead()`` window whose partition key is
hot, runs in one task. The operators here instead range-partition the rows on
the complete sort order, so any key group, however large, is split across
many tasks, and repair the few partition boundaries with tables whose size is
bounded by the number of partitions.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from ..settings import ensure_checkpoint_dir, shuffle_partitions

_PART = "__part"
_POS = "__pos"


@contextmanager
def persisted(df: DataFrame) -> Iterator[DataFrame]:
    """Keep ``df`` cached while a block runs several jobs over it, then release it.

    Cached blocks lost with an executor are recomputed from lineage, so this
    only saves work and never changes results.
    """
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield cached
    finally:
        cached.unpersist()


def sort_spec(cols: Sequence[str], nulls_last: bool = True, descending: Sequence[str] = ()) -> list[Column]:
    """Ascending sort columns (descending for names in ``descending``) with one NULL placement."""
    spec = []
    for c in cols:
        col = F.col(c)
        if c in descending:
            spec.append(col.desc_nulls_last() if nulls_last else col.desc_nulls_first())
        else:
            spec.append(col.asc_nulls_last() if nulls_last else col.asc_nulls_first())
    return spec


def number_rows(
    df: DataFrame,
    order: Sequence[Column],
    name: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = 1..N following ``order``; equals ``row_number()`` over a global window.

    ``order`` must be total (every column as a tie-break) for the numbering to
    be reproducible; rows equal on every sort column are interchangeable.

    Plan: range-partition on the sort order, sort each partition, tag each
    row with its partition id and position, and checkpoint, because range
    bounds are sampled and a recomputation could place rows differently. The
    per-partition row counts (one row per partition) are prefix-summed and
    broadcast back as offsets. Work is spread over ``num_partitions`` tasks and
    only a table of ``num_partitions`` rows is ever gathered.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = num_partitions or shuffle_partitions(spark)
    # Range partitioning samples its input in a job of its own; keeping the
    # input for the checkpoint job avoids computing it twice. Lost cached
    # blocks are recomputed from lineage.
    with persisted(df) as source:
        tagged = (
            source.repartitionByRange(n, *order)
            .sortWithinPartitions(*order)
            .withColumn(_PART, F.spark_partition_id())
            .withColumn(_POS, F.monotonically_increasing_id())
        ).checkpoint(eager=True)
    counts = tagged.groupBy(_PART).agg(F.count(F.lit(1)).alias("__n"))
    # One row per partition: a bounded table, so a single-task window is fine.
    running = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PART, F.coalesce(F.sum("__n").over(running), F.lit(0)).alias("__offset"))
    # monotonically_increasing_id puts the partition id in the upper 31 bits.
    local_index = F.col(_POS) - F.shiftleft(F.col(_PART).cast("long"), 33)
    return (
        tagged.join(F.broadcast(offsets), _PART)
        .withColumn(name, (F.col("__offset") + local_index + F.lit(1)).cast("long"))
        .drop(_PART, _POS, "__offset")
    )


def lead_within_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    value: str,
    out: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``out`` = ``value`` of the next row of the same key group, NULL for the last.

    Equivalent to ``lead(value).over(Window.partitionBy(keys).orderBy(order))``
    with NULL keys forming one group, but a hot key group does not end up in
    one task: rows are numbered along (keys, order) with ``number_rows`` and
    each row is matched to row ``seq + 1`` by an equi-join on that unique
    sequence number.
    """
    key_order = [F.col(k).asc_nulls_first() for k in keys]
    numbered = number_rows(df, key_order + list(order), "__seq", num_partitions)
    following = numbered.select(
        (F.col("__seq") - 1).alias("__seq"),
        *[F.col(k).alias(f"__next_{k}") for k in keys],
        F.col(value).alias("__next_value"),
    )
    same_key = None
    for k in keys:
        eq = F.col(k).eqNullSafe(F.col(f"__next_{k}"))
        same_key = eq if same_key is None else same_key & eq
    return (
        numbered.join(following, "__seq", "left")
        .withColumn(out, F.when(same_key, F.col("__next_value")))
        .drop("__seq", "__next_value", *[f"__next_{k}" for k in keys])
    )


def lead_by_key(
    df: DataFrame,
    key: str,
    order: Sequence[Column],
    value: str,
    out: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """``lead(value)`` within each ``key`` group, splitting only the hot groups.

    One sketch aggregation finds keys (or the NULL key) holding a large share
    of the rows. Their rows go through ``lead_within_key``, spread over many
    tasks; all other rows use a plain window partitioned by the key, one
    shuffle and no extra jobs.
    """
    from .joins import find_hot_keys, hot_key_support, is_hot

    hot = find_hot_keys({"k": (df, key)}, hot_key_support(df.sparkSession, num_partitions))["k"]
    window = Window.partitionBy(key).orderBy(*order)
    if not hot:
        return df.withColumn(out, F.lead(value).over(window))
    hot_rows = df.where(is_hot(F.col(key), hot))
    cold_rows = df.where(~is_hot(F.col(key), hot))
    split = lead_within_key(hot_rows, [key], order, value, out, num_partitions)
    return cold_rows.withColumn(out, F.lead(value).over(window)).unionByName(split)


def running_max_before(
    df: DataFrame,
    order: Sequence[Column],
    value: str,
    out: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``out`` = max of ``value`` over all rows strictly before each row in ``order``.

    Equals ``max(value).over(Window.orderBy(order).rowsBetween(unboundedPreceding, -1))``
    (NULL when no earlier row has a value) without gathering the table into
    one task: rows are range-partitioned on ``order`` and checkpointed; each
    partition computes its own running maximum, and the maxima of all earlier
    partitions come from a table of one row per partition, prefix-maxed and
    broadcast back.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = num_partitions or shuffle_partitions(spark)
    with persisted(df) as source:
        tagged = (
            source.repartitionByRange(n, *order)
            .sortWithinPartitions(*order)
            .withColumn(_PART, F.spark_partition_id())
            .withColumn(_POS, F.monotonically_increasing_id())
        ).checkpoint(eager=True)
    # Rows keep their checkpointed order through the position tag.
    within = Window.partitionBy(_PART).orderBy(_POS).rowsBetween(Window.unboundedPreceding, -1)
    part_max = tagged.groupBy(_PART).agg(F.max(value).alias("__part_max"))
    # One row per partition: a bounded table, so a single-task window is fine.
    earlier_parts = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    carried = part_max.select(_PART, F.max("__part_max").over(earlier_parts).alias("__carried"))
    return (
        tagged.withColumn("__within", F.max(value).over(within))
        .join(F.broadcast(carried), _PART)
        .withColumn(out, F.greatest(F.col("__within"), F.col("__carried")))
        .drop(_PART, _POS, "__within", "__carried")
    )
