"""Column profiles of whole tables: NULL counts, approximate distinct counts, overlong text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, StringType

# Precision of the distinct-count sketches: 2^14 registers, about 0.8% error;
# below a few thousand values the sketch holds exact coupons.
PROFILE_LG_CONFIG_K = 14


def _sketchable(df: DataFrame, name: str):
    """The column in a type the HLL sketch accepts, one-to-one with its values."""
    dtype = df.schema[name].dataType
    if isinstance(dtype, (IntegerType, LongType)):
        return F.col(name)
    if isinstance(dtype, DateType):
        return F.unix_date(F.col(name))
    # The sketch skips empty strings; a fixed leading marker keeps '' countable
    # and leaves distinct values distinct.
    text = F.col(name) if isinstance(dtype, StringType) else F.col(name).cast("string")
    return F.concat(F.lit("#"), text)


def column_profile(df: DataFrame, table: str, lg_config_k: int = PROFILE_LG_CONFIG_K) -> DataFrame:
    """One row per column: (table_name, column_name, rows, nulls, distinct_approx).

    A single aggregation over the table computes every column's figures;
    distinct counts come from mergeable HLL sketches, so only sketches cross
    the shuffle.
    """
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(df.columns):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"__n{i}"))
        aggs.append(F.hll_sketch_estimate(F.hll_sketch_agg(_sketchable(df, c), lg_config_k)).alias(f"__d{i}"))
    wide = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"__n{i}").cast("long").alias("nulls"),
            F.coalesce(F.col(f"__d{i}"), F.lit(0)).cast("long").alias("distinct_approx"),
        )
        for i, c in enumerate(df.columns)
    ]
    return wide.select(
        F.lit(table).alias("table_name"), F.col("__rows").cast("long").alias("rows"), F.explode(F.array(*entries)).alias("__e")
    ).select("table_name", "__e.column_name", "rows", "__e.nulls", "__e.distinct_approx")


def overlong_values(df: DataFrame, table: str, max_length: int, columns: Sequence[str] | None = None) -> DataFrame:
    """Distinct string values longer than ``max_length`` characters, with row counts.

    Each string column is filtered on its own (one pruned scan per column),
    and only the overlong values are grouped, so the shuffle carries just
    those.
    """
    names = columns or [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    parts = [
        df.where(F.length(F.col(c)) > max_length).select(F.lit(c).alias("column_name"), F.col(c).alias("value"))
        for c in names
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(table).alias("table_name"), "column_name", "value", F.length("value").alias("length"), "rows"
    )
