"""Generic modelling operators: renaming, integration, lookups, versioning and keys.

They take column names and mappings as parameters, so the CRM/ERP model in
``plans`` is one configuration of them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructType

from .joins import BROADCAST_ROW_LIMIT, HotKeys, bounded_broadcast_join, find_hot_keys, fits_broadcast
from .joins import hot_key_support, merge_hot, skew_safe_join
from .ordering import lead_by_key, lead_within_key, number_rows
from .packed import pack_lookup

# A packed key map takes so much less space that this many times the rows can be broadcast.
_PACKED_SHARE = 50
# Different salts of fact lines.
_SALTS = 1 << 16


def project_rename(df: DataFrame, mapping: Mapping[str, str | Column]) -> DataFrame:
    """Select columns under business names: ``{new_name: source column or expression}``."""
    return df.select(*[(F.col(src) if isinstance(src, str) else src).alias(name) for name, src in mapping.items()])


def conform_to_schema(df: DataFrame, ddl: str, max_length: int | None = None) -> DataFrame:
    """Hold rows to a declared schema: columns by name, in declared order, cast to declared types.

    With ``max_length`` a string longer than that many characters fails the
    job (as a ``VARCHAR(n)`` column would reject it) instead of being stored.
    """
    schema = StructType.fromDDL(ddl)
    cols = []
    for field in schema.fields:
        c = F.col(field.name).cast(field.dataType)
        if max_length is not None and isinstance(field.dataType, StringType):
            c = F.when(
                F.length(c) > max_length,
                F.raise_error(F.concat(F.lit(f"value of {field.name} longer than {max_length} characters: "), c)),
            ).otherwise(c)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def integrate_sources(
    master: DataFrame, others: Sequence[tuple[DataFrame, str, str]], master_key: str | None = None
) -> DataFrame:
    """Left-join several sources to a master table, each on ``(df, master_key, other_key)``.

    Unmatched master rows get NULLs; a key repeated in another source
    multiplies the master row. Hot keys are detected for all joins in one
    aggregation and salted. Key columns of the other sources must not clash
    with master column names.
    """
    support = hot_key_support(master.sparkSession)
    sides = {"master": (master, master_key or others[0][1])}
    sides.update({f"other{i}": (df, other_key) for i, (df, _, other_key) in enumerate(others)})
    hot = find_hot_keys(sides, support)
    out = master
    hot_master = hot["master"]
    for i, (df, mkey, okey) in enumerate(others):
        hot_other = hot[f"other{i}"]
        out = skew_safe_join(out, df, mkey, okey, "left", hot=HotKeys(hot_master, hot_other))
        # After a join the master side also carries the other side's hot keys.
        hot_master = merge_hot(hot_master, hot_other)
    return out


def lookup_attributes(df: DataFrame, lookup: DataFrame, on: str, lookup_key: str) -> DataFrame:
    """Add a small lookup's attributes by left join; broadcast only after a size check."""
    return bounded_broadcast_join(df, lookup, on, lookup_key, "left")


def _key_kind(df: DataFrame, column: str) -> str:
    """Type of a key column; whole numbers of any size compare alike."""
    dtype = df.schema[column].dataType
    return "whole" if isinstance(dtype, IntegralType) else dtype.simpleString()


def lookup_surrogate_keys(
    fact: DataFrame, key_maps: Sequence[tuple[DataFrame, str, str]], row_limit: int = BROADCAST_ROW_LIMIT
) -> DataFrame:
    """Swap natural keys for surrogate keys by left joins to ``(map, fact_key, map_key)``.

    Each map holds the map key and the surrogate key column(s). Unmatched
    facts stay, with NULL keys.

    Maps measured to be small (at most ``row_limit`` rows) are broadcast, so the fact is
    not shuffled for them. Larger ones, up to fifty times as many rows, are packed first
    (``pack_lookup``). For maps too large even so, hot natural keys of the fact (and repeated
    keys of a map) are found in one aggregation and salted.

    Fact lines are tagged once, before any shuffle, with a hash of their
    content and position; the tag is the salt of every lookup, so even a hot
    key made of identical re-sent lines is split, and it is reproducible when
    the fact is read from storage (as the cleaned sales lines are).
    """
    small = [fits_broadcast(m, row_limit) for m, _, _ in key_maps]
    packed = [
        None if fits or _key_kind(fact, fkey) != _key_kind(m, mkey) else pack_lookup(m, mkey, _PACKED_SHARE * row_limit)
        for (m, fkey, mkey), fits in zip(key_maps, small)
    ]
    large = [key_map for key_map, fits, pack in zip(key_maps, small, packed) if not (fits or pack)]
    out = fact
    if large:
        sides = {}
        for i, (m, fkey, mkey) in enumerate(large):
            sides[f"f{i}"] = (fact, fkey)
            sides[f"m{i}"] = (m, mkey)
        hot = find_hot_keys(sides, hot_key_support(fact.sparkSession))
        # The position alone: hashing the columns would read all of them from storage. Two random bytes
        # spread a key over any number of buckets; eight would not compress and swell every shuffle of the fact.
        out = out.withColumn("__line_salt", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(_SALTS)))
        for i, (m, fkey, mkey) in enumerate(large):
            out = skew_safe_join(
                out, m, fkey, mkey, "left", hot=HotKeys(hot[f"f{i}"], hot[f"m{i}"]), left_salt="__line_salt"
            )
    for (m, fkey, mkey), fits, pack in zip(key_maps, small, packed):
        if fits:
            out = out.join(F.broadcast(m), F.col(fkey) == F.col(mkey), "left")
        elif pack:
            out = pack.left_join(out, fkey)
    return out.drop("__line_salt")


def close_validity_intervals(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], start: str, end: str
) -> DataFrame:
    """Set ``end`` to the next version's start minus one day within each key; NULL for the last.

    The source's own end is not consulted. ``order`` must start with the
    start column. Hot key groups are split over many tasks (``lead_by_key``,
    ``lead_within_key``); the others use a plain window.
    """
    if len(keys) == 1:
        with_next = lead_by_key(df, keys[0], order, start, "__next_start")
    else:
        with_next = lead_within_key(df, keys, order, start, "__next_start")
    return with_next.withColumn(end, F.date_sub(F.col("__next_start").cast("date"), 1)).drop("__next_start")


def surrogate_key(df: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """Number rows 1..N in ``order`` (a total order) without a single-partition window."""
    return number_rows(df, order, name)


def source_conflicts(a: DataFrame, b: DataFrame, a_key: str, b_key: str, a_col: str, b_col: str) -> DataFrame:
    """Distinct (a value, b value) pairs that differ for the same key; unmatched keys drop out.

    Each side is first cut to its distinct (key, value) pairs with partial
    aggregation, so repeated rows never reach the join.
    """
    left = a.select(F.col(a_key).alias("__ak"), F.col(a_col).alias(a_col)).distinct()
    right = b.select(F.col(b_key).alias("__bk"), F.col(b_col).alias(b_col)).distinct()
    joined = skew_safe_join(left, right, "__ak", "__bk", "inner")
    return joined.where(F.col(a_col) != F.col(b_col)).select(a_col, b_col).distinct()


def check_star_integrity(fact: DataFrame, keys: Mapping[str, str]) -> DataFrame:
    """Fact rows missing any surrogate key; ``keys`` maps key column to a label.

    Adds ``missing``: the label of the one missing key, or ``both`` when
    several are missing.
    """
    nulls = [F.col(k).isNull() for k in keys]
    any_null = nulls[0]
    for n in nulls[1:]:
        any_null = any_null | n
    count_null = sum(F.when(n, 1).otherwise(0) for n in nulls)
    missing = F.when(count_null > 1, F.lit("both"))
    for k, label in keys.items():
        missing = missing.when(F.col(k).isNull(), F.lit(label))
    return fact.where(any_null).withColumn("missing", missing)
