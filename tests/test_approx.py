"""Approximate queries against exact counts computed by brute force."""

from __future__ import annotations

from pyspark.sql import functions as F

import tessera.queries as Q
from tessera.schemas import RAW_TABLES


def _within(approx: int, exact: int, share: float) -> bool:
    return abs(approx - exact) <= share * exact


def _check_error(pairs, small_exact_below: int):
    assert pairs
    close = 0
    for approx, exact in pairs:
        if exact < small_exact_below:
            assert approx == exact, (approx, exact)
        assert _within(approx, exact, 0.15), (approx, exact)
        close += _within(approx, exact, 0.05)
    assert close >= 0.95 * len(pairs)


def test_approx_column_profile(spark, sf01):
    got = {(r["table_name"], r["column_name"]): r for r in Q.approx_column_profile(spark, sf01).collect()}
    raw = Q.raw_tables(spark, sf01)
    pairs = []
    for t in RAW_TABLES:
        df = raw[t]
        total = df.count()
        for c in df.columns:
            row = got[(t, c)]
            assert row["rows"] == total
            assert row["nulls"] == df.where(F.col(c).isNull()).count()
            pairs.append((row["distinct_approx"], df.where(F.col(c).isNotNull()).select(c).distinct().count()))
    _check_error(pairs, 100)
