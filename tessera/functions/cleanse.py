"""Column-to-column cleansing functions.

Every function here is a plain expression over ``pyspark.sql.functions``, so it
runs inside whole-stage code generation and needs no shuffle. Functions take
column names or Columns and return a Column.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..settings import UNKNOWN

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: ColumnOrName) -> Column:
    """Strip leading and trailing U+0020 spaces; tabs and no-break spaces stay."""
    return F.trim(_col(c))


def normalized_code(c: ColumnOrName) -> Column:
    """A code as compared by the decoders: spaces trimmed, upper-cased."""
    return F.upper(F.trim(_col(c)))


def decode_values(c: ColumnOrName, mapping: Mapping[str, str], default: str = UNKNOWN) -> Column:
    """Map a code to its label; anything else, NULL and empty included, is ``default``."""
    return normalize_synonyms(c, {label: (code,) for code, label in mapping.items()}, default)


def normalize_synonyms(
    c: ColumnOrName, groups: Mapping[str, Iterable[str]], default: str = UNKNOWN
) -> Column:
    """Map several spellings to one label after trim and upper-case; else ``default``."""
    code = normalized_code(c)
    expr = None
    for label, spellings in groups.items():
        cond = code.isin(list(spellings))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def normalize_country(
    c: ColumnOrName, aliases: Mapping[str, Iterable[str]], unknown: str = UNKNOWN
) -> Column:
    """Map country codes to names, case-sensitively, after trimming spaces.

    Blank or NULL becomes ``unknown``; any other value passes through trimmed.
    """
    value = F.trim(_col(c))
    expr = F.when(value.isNull() | (value == F.lit("")), F.lit(unknown))
    for name, codes in aliases.items():
        expr = expr.when(value.isin(list(codes)), F.lit(name))
    return expr.otherwise(value)


def category_id_of_key(c: ColumnOrName) -> Column:
    """Characters 1-5 of a composite product key with every ``-`` read as ``_``."""
    return F.translate(F.substring(_col(c), 1, 5), "-", "_")


def product_number_of_key(c: ColumnOrName) -> Column:
    """Characters 7 onward of a composite product key (empty when shorter)."""
    return F.substr(_col(c), F.lit(7))


def split_composite_key(c: ColumnOrName) -> tuple[Column, Column]:
    """(category id, product number) of a positional composite product key."""
    return category_id_of_key(c), product_number_of_key(c)


def strip_prefix(c: ColumnOrName, prefix: str) -> Column:
    """Remove one leading ``prefix``, case-sensitively; other values unchanged."""
    col = _col(c)
    return F.when(col.startswith(prefix), F.substr(col, F.lit(len(prefix) + 1))).otherwise(col)


def strip_separator(c: ColumnOrName, sep: str) -> Column:
    """Remove every occurrence of ``sep``."""
    return F.replace(_col(c), F.lit(sep), F.lit(""))


def fill_default(c: ColumnOrName, value) -> Column:
    """NULL becomes ``value``; everything else, negatives included, is kept."""
    return F.coalesce(_col(c), F.lit(value))


def timestamp_to_date(c: ColumnOrName) -> Column:
    """Drop the time of day."""
    return _col(c).cast("date")


def _days_in_month(year: Column, month: Column) -> Column:
    leap = ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)
    return (
        F.when(month == 2, F.when(leap, F.lit(29)).otherwise(F.lit(28)))
        .when(month.isin(4, 6, 9, 11), F.lit(30))
        .otherwise(F.lit(31))
    )


def int_to_date(c: ColumnOrName, strict: bool = False) -> Column:
    """Parse a yyyyMMdd integer.

    NULL when the value is NULL, 0, not eight characters as decimal text, or
    not a real calendar date. With ``strict`` an impossible eight-digit value
    raises instead.

    The value is split arithmetically and checked against the calendar, so no
    text is formatted or parsed per row.
    """
    value = _col(c)
    year = (value / 10000).cast("int")
    month = ((value / 100).cast("int")) % 100
    day = value % 100
    eight_digits = (value >= 10000000) & (value <= 99999999)
    real_date = (month >= 1) & (month <= 12) & (day >= 1) & (day <= _days_in_month(year, month))
    parsed = F.make_date(year, month, day)
    if strict:
        failure = F.raise_error(F.concat(F.lit("not a calendar date: "), value.cast("string")))
        return F.when(eight_digits, F.when(real_date, parsed).otherwise(failure.cast("date")))
    return F.when(eight_digits & real_date, parsed)


def null_future_dates(c: ColumnOrName, as_of: str) -> Column:
    """Keep a date only when it is not later than ``as_of``; no lower bound."""
    col = _col(c)
    return F.when(col.cast("timestamp_ntz") <= F.lit(as_of).cast("timestamp_ntz"), col)


def repair_amount(amount: ColumnOrName, qty: ColumnOrName, price: ColumnOrName, strict: bool = False) -> Column:
    """Rebuild a line amount from quantity and unit price when it is not credible.

    The amount becomes ``qty * |price|`` when it is NULL or not positive, or
    when both factors are known and it differs from their product; the product
    is NULL when a factor is NULL or when it exceeds the integer range, which is an
    error with ``strict``. Reads raw values only.
    """
    a, q, p = _col(amount), _col(qty), _col(price)
    exact = q.cast("long") * F.abs(p.cast("long"))
    product = exact.cast("int") if strict else exact.try_cast("int")
    bad = a.isNull() | (a <= 0) | (q.isNotNull() & p.isNotNull() & (a.cast("long") != q.cast("long") * F.abs(p.cast("long"))))
    return F.when(bad, product).otherwise(a)


def derive_unit_price(amount: ColumnOrName, qty: ColumnOrName, price: ColumnOrName) -> Column:
    """Derive a missing or non-positive unit price as raw amount / quantity.

    Integer division truncating toward zero; NULL when the amount or quantity
    is NULL or the quantity is 0. Reads raw values only, never the repaired
    amount.
    """
    a, q, p = _col(amount), _col(qty), _col(price)
    # Both operands fit in 31 bits, so the double quotient truncates exactly.
    quotient = (a / F.nullif(q, F.lit(0))).cast("int")
    return F.when(p.isNull() | (p <= 0), quotient).otherwise(p)


def resolve_by_precedence(primary: ColumnOrName, fallback: ColumnOrName, unknown: str = UNKNOWN) -> Column:
    """The primary value unless it is unknown or NULL, then the fallback, then ``unknown``."""
    return F.coalesce(F.nullif(_col(primary), F.lit(unknown)), _col(fallback), F.lit(unknown))


def stamp_load_time(as_of: str) -> Column:
    """The run's load time as a zone-less timestamp (for ``dwh_create_date``)."""
    return F.lit(as_of).cast("timestamp_ntz")
