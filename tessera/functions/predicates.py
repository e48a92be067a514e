"""Row-level data-quality predicates.

Each function returns a boolean Column that is true for an offending row. A
predicate that evaluates to NULL is not a violation: ``where`` and
``count_if`` already treat NULL like false, and keeping predicates bare lets
Catalyst push simple ones into the Parquet scan. ``violated`` turns NULL into
false where a definite boolean is needed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .cleanse import ColumnOrName, _col


def violated(predicate: Column) -> Column:
    """True only where the predicate is true; NULL counts as passing."""
    return F.coalesce(predicate, F.lit(False))


def has_outer_spaces(*cols: ColumnOrName) -> Column:
    """Any of the values differs from itself with outer U+0020 spaces removed."""
    preds = [_col(c) != F.trim(_col(c)) for c in cols]
    out = preds[0]
    for p in preds[1:]:
        out = out | p
    return out


def null_or_negative(c: ColumnOrName) -> Column:
    """NULL or below zero; zero passes."""
    return _col(c).isNull() | (_col(c) < 0)


def negative(c: ColumnOrName) -> Column:
    return _col(c) < 0


def ends_before_start(start: ColumnOrName, end: ColumnOrName) -> Column:
    """End strictly earlier than start; NULL on either side passes."""
    return _col(end) < _col(start)


def int_date_malformed(c: ColumnOrName) -> Column:
    """A yyyyMMdd integer that is not positive or not eight characters long."""
    return (_col(c) <= 0) | (F.length(_col(c).cast("string")) != 8)


def outside_bounds(c: ColumnOrName, lo, hi) -> Column:
    """Strictly below ``lo`` or above ``hi``; both bounds pass."""
    return (_col(c) < F.lit(lo)) | (_col(c) > F.lit(hi))


def event_out_of_order(first: ColumnOrName, *later: ColumnOrName) -> Column:
    """``first`` comes after any of the later events (each compared alone)."""
    out = None
    for c in later:
        p = _col(first) > _col(c)
        out = p if out is None else out | p
    return out


def measure_broken(amount: ColumnOrName, qty: ColumnOrName, price: ColumnOrName) -> Column:
    """Any measure NULL or not positive, or amount != quantity x price (exact)."""
    a, q, p = _col(amount), _col(qty), _col(price)
    bad_value = a.isNull() | q.isNull() | p.isNull() | (a <= 0) | (q <= 0) | (p <= 0)
    # Products of two 32-bit values fit in 64 bits, so this compares exactly.
    mismatch = a.cast("long") != q.cast("long") * p.cast("long")
    return bad_value | mismatch


def after(c: ColumnOrName, as_of: str) -> Column:
    """A date or timestamp later than the run time."""
    return _col(c).cast("timestamp_ntz") > F.lit(as_of).cast("timestamp_ntz")


def starts_with(c: ColumnOrName, prefix: str) -> Column:
    """Case-sensitive prefix test."""
    return _col(c).startswith(prefix)


def contains(c: ColumnOrName, fragment: str) -> Column:
    return _col(c).contains(fragment)


def outside_domain(c: ColumnOrName, allowed) -> Column:
    """Not exactly one of the allowed values; NULL is outside the domain."""
    return _col(c).isNull() | ~_col(c).isin(list(allowed))
