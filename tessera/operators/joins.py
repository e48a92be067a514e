"""Joins that survive hot keys and only broadcast what is proven small.

``skew_safe_join`` is an equi-join on one column whose hot keys (keys holding
a large share of either side's rows) are salted: rows of the side where the
key is hot are spread over buckets by a hash of their content and the
matching rows of the other side are copied into every bucket. Other keys join as usual, so
the plan is one shuffle join plus two bounded heavy-hitter passes.

Hot keys are found with ``approx_top_k``, a frequent-items sketch whose
result holds at most ``1 / support`` values per input, so the list sent to
the tasks has a proven bound.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from ..settings import shuffle_partitions

# Largest lookup that is broadcast instead of shuffled: rows, and bytes of text. A row takes
# about 100 bytes besides its text in an executor's memory.
BROADCAST_ROW_LIMIT = 1_000_000
BROADCAST_BYTE_LIMIT = 64 * 1024 * 1024
# Smallest share of rows treated as a possible hot key.
_MIN_SUPPORT = 1e-4


def hot_key_support(spark, num_partitions: int | None = None) -> float:
    """Share of rows above which a key would overload one of the shuffle tasks."""
    n = num_partitions or shuffle_partitions(spark)
    return max(_MIN_SUPPORT, min(0.5, 1.0 / (2 * n)))


def _python_value(value: str, dtype) -> object:
    return int(value) if isinstance(dtype, IntegralType) else value


# Stands for NULL in the frequent-items sketch; a real key equal to it would
# only make NULL keys look hot, which is harmless.
_NULL_TOKEN = "\u0000<null>"


def find_hot_keys(sides: dict[str, tuple[DataFrame, str]], support: float) -> dict[str, dict]:
    """Hot key values of several inputs, with their share of rows, found in one aggregation.

    Each input contributes its key column, tagged with its name; a bounded
    frequent-items sketch (``approx_top_k``) per input keeps at most
    ``ceil(1 / support)`` candidates with estimated counts, and a candidate is
    hot when its count reaches ``support`` of that input's rows. Each result
    maps a hot value to its estimated share of the input's rows; a ``None``
    key means the NULL key is hot (NULL keys hash to one task too). Only the
    small sketches cross the shuffle, and the result is bounded by
    construction.
    """
    top = int(math.ceil(1.0 / support))
    tracked = min(1_000_000, max(10_000, 8 * top))
    # Sides reading the same DataFrame share one scan: one sketch per column.
    groups: dict[int, list[str]] = {}
    for name, (df, _) in sides.items():
        groups.setdefault(id(df), []).append(name)
    parts = []
    for names in groups.values():
        df = sides[names[0]][0]
        keys = [
            F.coalesce(F.col(sides[name][1]).cast("string"), F.lit(_NULL_TOKEN)).alias(f"__k{i}")
            for i, name in enumerate(names)
        ]
        sketches = [F.expr(f"approx_top_k(__k{i}, {top}, {tracked})").alias(f"__t{i}") for i in range(len(names))]
        summary = df.select(*keys).agg(F.count(F.lit(1)).alias("__n"), *sketches)
        entries = [
            F.struct(F.lit(name).alias("side"), F.col(f"__t{i}").alias("top")) for i, name in enumerate(names)
        ]
        parts.append(
            summary.select("__n", F.explode(F.array(*entries)).alias("__e")).select(
                F.col("__e.side").alias("__side"), "__n", F.col("__e.top").alias("__top")
            )
        )
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    summary = union
    found: dict[str, dict] = {name: {} for name in sides}
    for row in summary.collect():
        df, col = sides[row["__side"]]
        dtype = df.schema[col].dataType
        total = row["__n"]
        found[row["__side"]] = {
            (None if item["item"] == _NULL_TOKEN else _python_value(item["item"], dtype)): item["count"] / total
            for item in (row["__top"] or [])
            if item["count"] >= support * total
        }
    return found


def merge_hot(*sets) -> dict:
    """Union of hot-key sets, keeping the larger share of a key found in several."""
    merged: dict = {}
    for hot in sets:
        for value in hot:
            share = hot[value] if isinstance(hot, dict) else 1.0
            merged[value] = max(share, merged.get(value, 0.0))
    return merged


def is_hot(key: Column, hot: tuple) -> Column:
    """True for rows whose key is one of the hot values (or NULL, when NULL is hot)."""
    values = [v for v in hot if v is not None]
    cond = F.coalesce(key.isin(values), F.lit(False)) if values else F.lit(False)
    return cond | key.isNull() if None in hot else cond


def hot_keys(df: DataFrame, col: str, support: float) -> list:
    """Values of ``col`` holding at least about ``support`` of the rows (``None``: NULL)."""
    return list(find_hot_keys({"only": (df, col)}, support)["only"])


@dataclass(frozen=True)
class HotKeys:
    """Hot keys of the two sides of a join, found up front.

    Each side is a mapping of value to share of rows (as ``find_hot_keys``
    returns) or a plain collection of values, which are then split over all
    buckets.
    """

    left: object
    right: object


def _buckets(key: Column, hot, n: int, include_null: bool) -> Column:
    """Buckets a hot key is split into, by its share of rows; 1 for other keys.

    A key holding share ``s`` gets about ``2 * s * n`` of the ``n`` buckets
    (at least 2), so all hot keys together use about ``3n`` buckets however
    many there are. Values given without a share get all ``n``. NULL keys,
    which never match, get ``n`` on their own side and are never copied.
    """
    groups: dict[int, list] = {}
    for value in hot:
        if value is None:
            continue
        share = hot[value] if isinstance(hot, dict) else None
        count = n if share is None else max(2, min(n, math.ceil(2 * share * n)))
        groups.setdefault(count, []).append(value)
    expr = F.when(key.isNull(), F.lit(n)) if include_null and None in hot else None
    for count, values in sorted(groups.items()):
        cond = key.isin(values)
        expr = F.when(cond, F.lit(count)) if expr is None else expr.when(cond, F.lit(count))
    return F.lit(1) if expr is None else expr.otherwise(F.lit(1))


def _spread(key: Column, hot, buckets: int) -> Column:
    """Buckets a row's own side spreads its key over."""
    return _buckets(key, hot, buckets, include_null=True)


def _copies(key: Column, hot, buckets: int) -> Column:
    """Copies a row needs for the other side's hot keys (NULL never matches, so never copied)."""
    return _buckets(key, hot, buckets, include_null=False)


def skew_safe_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    how: str = "left",
    buckets: int | None = None,
    hot: HotKeys | None = None,
    left_salt: str | None = None,
) -> DataFrame:
    """Equi-join ``left.left_key = right.right_key`` (``inner``, ``left``, ``left_anti``, ``left_semi``).

    ``buckets`` (default: the shuffle partitions) is the most buckets one hot
    key is split into. Hot right-side values passed in ``hot`` must occur in
    ``right`` (as those found by ``find_hot_keys`` do).

    Result rows equal the plain join's. The two key columns must have
    different names. For anti and semi joins the right side is first reduced
    to its distinct keys (with map-side partial aggregation), so only the left
    side can be hot.

    A row's bucket comes from a hash of its whole content, so a retried task
    puts every row where the lost attempt did, whatever order its input
    arrives in. Rows identical in every column share a bucket; when a hot key
    may consist of such copies, tag rows while their order is still fixed (as
    read from storage) and pass the tag column as ``left_salt``.
    """
    spark = left.sparkSession
    how = {"left_outer": "left", "leftouter": "left", "anti": "left_anti", "semi": "left_semi"}.get(how, how)
    if how not in ("inner", "left", "left_anti", "left_semi"):
        raise ValueError(f"unsupported join type {how}")
    n = buckets or shuffle_partitions(spark)
    if how in ("left_anti", "left_semi"):
        right = right.select(right_key).where(F.col(right_key).isNotNull()).distinct()
    support = hot_key_support(spark, n)
    if hot is None:
        sides = {"left": (left, left_key)}
        if how not in ("left_anti", "left_semi"):
            sides["right"] = (right, right_key)
        found = find_hot_keys(sides, support)
        hot = HotKeys(found["left"], found.get("right", {}))
    if how in ("left_anti", "left_semi"):
        # The right side now holds each key once, so it cannot be hot.
        hot = HotKeys(hot.left, {})
    if n <= 1 or (not hot.left and not hot.right):
        return left.join(right, F.col(left_key) == F.col(right_key), how)

    lk, rk = F.col(left_key), F.col(right_key)
    left_hash = F.col(left_salt) if left_salt else F.xxhash64(*[F.col(c) for c in left.columns])
    right_hash = F.xxhash64(*[F.col(c) for c in right.columns])
    # Each left row picks one left-bucket and is copied to every right-bucket
    # of its key; right rows mirror this, so every matching pair meets once.
    salted_left = (
        left.withColumn("__lb", F.pmod(left_hash, _spread(lk, hot.left, n)).cast("int"))
        .withColumn("__rb", F.explode(F.sequence(F.lit(0), _copies(lk, hot.right, n) - 1)))
    )
    salted_right = (
        right.withColumn("__rb2", F.pmod(right_hash, _spread(rk, hot.right, n)).cast("int"))
        .withColumn("__lb2", F.explode(F.sequence(F.lit(0), _copies(rk, hot.left, n) - 1)))
        .withColumn("__matched", F.lit(True))
    )
    cond = (lk == rk) & (F.col("__lb") == F.col("__lb2")) & (F.col("__rb") == F.col("__rb2"))
    if how == "left_anti":
        # Keys hot on the left only: the right holds one row per key, copied
        # into every left bucket, so a bucket without a match means no match.
        joined = salted_left.join(salted_right, cond, "left_anti")
    elif how == "left_semi":
        joined = salted_left.join(salted_right, cond, "left_semi")
    elif how == "inner":
        joined = salted_left.join(salted_right, cond, "inner")
    else:
        joined = salted_left.join(salted_right, cond, "left")
        right_values = tuple(v for v in hot.right if v is not None)
        if right_values:
            # A key hot on the right has right rows, so a left copy that found
            # none in its bucket is a duplicate of a matched copy: drop it.
            joined = joined.where(~(is_hot(lk, right_values) & F.col("__matched").isNull()))
    return joined.drop("__lb", "__rb", "__lb2", "__rb2", "__matched")


def fits_broadcast(
    lookup: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT, byte_limit: int = BROADCAST_BYTE_LIMIT
) -> bool:
    """Whether a table is small enough to be sent to every executor.

    One aggregation measures the row count and the text size of the row values, each part of
    the table in its own task; both must be within the limits.
    """
    text = F.concat_ws("\u0001", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in lookup.columns])
    measured = lookup.agg(
        F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(F.octet_length(text)), F.lit(0)).alias("bytes")
    ).first()
    return measured["rows"] <= row_limit and measured["bytes"] <= byte_limit


def bounded_broadcast_join(
    left: DataFrame,
    lookup: DataFrame,
    left_key: str,
    lookup_key: str,
    how: str = "left",
    row_limit: int = BROADCAST_ROW_LIMIT,
    byte_limit: int = BROADCAST_BYTE_LIMIT,
) -> DataFrame:
    """Join a lookup table, broadcasting it only after its size is checked (``fits_broadcast``).

    Beyond the limits it is joined with ``skew_safe_join`` instead.
    """
    if fits_broadcast(lookup, row_limit, byte_limit):
        return left.join(F.broadcast(lookup), F.col(left_key) == F.col(lookup_key), how)
    return skew_safe_join(left, lookup, left_key, lookup_key, how)


def orphan_rows(
    child: DataFrame,
    child_key: str,
    parent: DataFrame,
    parent_key: str,
    null_aware: bool = False,
) -> DataFrame:
    """Child rows whose non-NULL key matches no non-NULL parent key.

    With ``null_aware`` the result follows SQL ``NOT IN``: a NULL parent key
    hides every orphan, and NULL child keys are reported only when the parent
    is empty. Two one-row reads of the parent settle these cases, so the parent is never
    broadcast whole.
    """
    parent_keys = parent.select(F.col(parent_key).alias("__pk"))
    if null_aware:
        if parent_keys.isEmpty():
            return child
        if not parent_keys.where(F.col("__pk").isNull()).isEmpty():
            return child.where(F.lit(False))
    return skew_safe_join(
        child.where(F.col(child_key).isNotNull()), parent_keys, child_key, "__pk", "left_anti"
    )
