"""Loading extracts line by line: faulty lines are set aside, all others load.

The plain bronze load stops at the first value that does not parse. This one keeps going.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import BRONZE_DDL, RAW_TABLES, column_types
from ..sources.csv import csv_ingest
from ..sources.warehouse import TableWrite, Warehouse, new_run_id
from .loads import extract_path

LAYER = "quarantine"
# How a value of each type is written in an extract.
FORMATS = {
    "int": r"^[+-]?[0-9]+$",
    "bigint": r"^[+-]?[0-9]+$",
    "date": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$",
    "timestamp_ntz": r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6}$",
}
# Spark puts a line here whose number of fields differs from the schema's.
_BROKEN = "_corrupt_record"


def _fault(column: str | None, reason: str, value: str) -> Column:
    return F.struct(F.lit(column).cast("string").alias("column_name"), F.lit(reason).alias("reason"), F.col(value).alias("value"))


def first_fault(ddl: str, max_length: int | None) -> Column:
    """The first faulty column of a line read as text, its reason and its value; NULL for a sound line.

    A line with too few or too many fields is ``unparseable`` as a whole: no column is named and
    the value is the line.
    """
    checks = [F.when(F.col(_BROKEN).isNotNull(), _fault(None, "unparseable", _BROKEN))]
    for name, dtype in column_types(ddl):
        c = F.col(name)
        if dtype != "string":
            parses = c.rlike(FORMATS[dtype]) & c.try_cast(dtype).isNotNull()
            checks.append(F.when(c.isNotNull() & ~parses, _fault(name, "unparseable", name)))
        elif max_length is not None:
            checks.append(F.when(F.length(c) > max_length, _fault(name, "too_long", name)))
    return F.coalesce(*checks)


def load_bronze_with_quarantine(
    spark: SparkSession, extract_dir: str, warehouse: Warehouse, max_length: int | None = None, run_id: str | None = None
) -> list[TableWrite]:
    """Load the sound lines of the six extracts as the raw layer; keep the others, whole, in ``quarantine``.

    With ``max_length`` a longer text makes a line faulty. Every line of an extract ends in exactly
    one of the two layers, and the run log holds both row counts of each table.
    """
    run = run_id or new_run_id()

    def lines(table: str) -> DataFrame:
        names = [name for name, _ in column_types(BRONZE_DDL[table])]
        text = ", ".join(f"{c} string" for c in (*names, _BROKEN))
        read = csv_ingest(spark, extract_path(extract_dir, table), text, strict=False)
        return read.withColumn("__fault", first_fault(BRONZE_DDL[table], max_length))

    def rejected(table: str) -> DataFrame:
        names = [name for name, _ in column_types(BRONZE_DDL[table])]
        faulty = lines(table).where(F.col("__fault").isNotNull())
        return faulty.select(F.lit(table).alias("table_name"), "__fault.*", F.array(*names).alias("fields"))

    def accepted(table: str) -> DataFrame:
        typed = [F.col(name).try_cast(dtype).alias(name) for name, dtype in column_types(BRONZE_DDL[table])]
        return lines(table).where(F.col("__fault").isNull()).select(*typed)

    written = warehouse.write_layer(LAYER, {t: (lambda t=t: rejected(t)) for t in RAW_TABLES}, run)
    return written + warehouse.write_layer("bronze", {t: (lambda t=t: accepted(t)) for t in RAW_TABLES}, run)


def rejected_lines(warehouse: Warehouse, run_id: str | None = None) -> DataFrame:
    """One row per line set aside: table_name, column_name, reason, value and all its fields."""
    return reduce(DataFrame.unionByName, warehouse.layer_tables(LAYER, RAW_TABLES, run_id).values())
