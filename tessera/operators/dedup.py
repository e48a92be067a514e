"""Deduplication and simple row filters of the cleaning layer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Discard rows without a business key."""
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df.where(cond)


def current_rows(df: DataFrame, end: str) -> DataFrame:
    """Keep open-ended versions (no end date)."""
    return df.where(F.col(end).isNull())


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep one whole row per key: the first one in ``order`` (fields are never merged).

    ``row_number() == 1`` is planned with a partial ``WindowGroupLimit`` before
    the shuffle, so each map task forwards at most one row per key and a hot
    key reaches its reducer as at most one row per map task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")
