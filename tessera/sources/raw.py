"""Readers for raw tables.

A raw source is a folder holding one Parquet table per source extract
(``<folder>/<table>.parquet``). Tables are read with their declared schema,
so no footer inference pass runs and types are the warehouse's, and Catalyst
prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..schemas import BRONZE_DDL, RAW_TABLES


def raw_path(source_dir: str, table: str) -> str:
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def read_raw(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Scan one raw table with its declared schema."""
    return spark.read.schema(BRONZE_DDL[table]).parquet(raw_path(source_dir, table))


def table_scan(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """All or some columns of a table; unused columns never leave the scan."""
    return df if cols is None else df.select(*cols)


class RawTables:
    """The six raw tables of one source folder, read lazily by name."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def __getitem__(self, table: str) -> DataFrame:
        if table not in RAW_TABLES:
            raise KeyError(table)
        return read_raw(self.spark, self.source_dir, table)

    def as_dict(self) -> dict[str, DataFrame]:
        return {t: self[t] for t in RAW_TABLES}
