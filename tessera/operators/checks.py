"""Data-quality check operators.

A row rule is a (name, predicate, output columns) triple: the same definition
yields the offending rows (``offending_rows``) and, fused with the other
rules of its table into one aggregation, a violation count
(``count_row_rules``), so a whole suite scans each table once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class RowRule:
    """A rule checked row by row; ``predicate`` builds the violation test lazily."""

    name: str
    predicate: Callable[[], Column]
    columns: Sequence = field(default_factory=tuple)


def offending_rows(df: DataFrame, rule: RowRule) -> DataFrame:
    """Rows for which the rule's predicate is true (NULL passes), with its output columns.

    The bare predicate goes into ``where`` (which drops NULL like false), so
    simple predicates reach the Parquet scan as pushed filters.
    """
    out = df.where(rule.predicate())
    return out.select(*rule.columns) if rule.columns else out


def count_row_rules(df: DataFrame, rules: Sequence[RowRule]) -> DataFrame:
    """One scan and one aggregation for all rules of a table: (rule, violations)."""
    # count_if counts true only, so a NULL predicate passes.
    counts = df.agg(*[F.count_if(r.predicate()).alias(f"__r{i}") for i, r in enumerate(rules)])
    pairs = [F.struct(F.lit(r.name).alias("rule"), F.col(f"__r{i}").cast("long").alias("violations")) for i, r in enumerate(rules)]
    return counts.select(F.explode(F.array(*pairs)).alias("__c")).select("__c.rule", "__c.violations")


def count_rows(df: DataFrame, rule: str) -> DataFrame:
    """(rule, violations) where violations is the number of rows of ``df``."""
    return df.agg(F.count(F.lit(1)).cast("long").alias("violations")).select(F.lit(rule).alias("rule"), "violations")


def with_passed(counts: DataFrame) -> DataFrame:
    return counts.select("rule", "violations", (F.col("violations") == 0).alias("passed"))


def check_primary_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values held by more than one row, and the NULL key if any row lacks one, with counts.

    A grouped count with map-side partial aggregation, so a hot key costs one
    row per map task in the shuffle.
    """
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    any_null = None
    for k in keys:
        c = F.col(k).isNull()
        any_null = c if any_null is None else any_null | c
    return counted.where((F.col("rows") > 1) | any_null)


def check_join_fanout(df: DataFrame, key: str) -> DataFrame:
    """Key values held by more than one row (NULL counts as one value), with counts."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Every distinct value of ``col``, NULL included, with its row count."""
    return df.groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("rows"))


def distinct_domain(df: DataFrame, col: str, allowed: Sequence[str] | None = None) -> DataFrame:
    """Distinct values (NULL included) with counts; with ``allowed``, only values outside it."""
    counts = value_counts(df, col)
    if allowed is None:
        return counts
    return counts.where(F.col("value").isNull() | ~F.col("value").isin(list(allowed)))


def coded_value_domains(columns: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """Value counts of several coded columns: (table_name, column_name, value, rows)."""
    parts = [
        value_counts(df, col).select(
            F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), F.col("value").cast("string"), "rows"
        )
        for table, df, col in columns
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def sentinel_counts(df: DataFrame, col: str) -> DataFrame:
    """Row count per value of ``col`` that is zero or negative (a placeholder, not a date)."""
    return df.where(F.col(col) <= 0).groupBy(col).agg(F.count(F.lit(1)).alias("rows"))


def orphan_counts(child: DataFrame, key: Column, key_name: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Row count per non-NULL derived child key that matches no non-NULL parent key.

    Child rows are pre-aggregated per key before any shuffle, so the anti join
    sees one row per distinct key.
    """
    per_key = (
        child.select(key.alias(key_name))
        .where(F.col(key_name).isNotNull())
        .groupBy(key_name)
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    parent_keys = parent.select(F.col(parent_key).alias("__pk")).where(F.col("__pk").isNotNull()).distinct()
    return per_key.join(parent_keys, F.col(key_name) == F.col("__pk"), "left_anti")
