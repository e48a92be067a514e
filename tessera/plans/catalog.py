"""Column catalog of the warehouse: every column of the raw, cleaned and published tables.

Spark has no ``information_schema``; the catalog is built from the schemas of
the raw tables as read and from the declared schemas of the cleaned and
published tables (which the load jobs enforce on write).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..schemas import GOLD_DDL, GOLD_TABLES, RAW_TABLES, SILVER_DDL

CATALOG_DDL = "layer string, table_name string, column_name string, position int, data_type string"


def schema_rows(layer: str, table: str, schema) -> list[tuple]:
    return [
        (layer, table, field.name.lower(), i + 1, field.dataType.simpleString())
        for i, field in enumerate(schema.fields)
    ]


def column_catalog(spark: SparkSession, raw_tables, layers: tuple[str, ...] = ("bronze", "silver", "gold")) -> DataFrame:
    """(layer, table_name, column_name, position, data_type) for the requested layers."""
    from pyspark.sql.types import StructType

    rows: list[tuple] = []
    if "bronze" in layers:
        for t in RAW_TABLES:
            rows += schema_rows("bronze", t, raw_tables[t].schema)
    if "silver" in layers:
        for t in RAW_TABLES:
            rows += schema_rows("silver", t, StructType.fromDDL(SILVER_DDL[t]))
    if "gold" in layers:
        for t in GOLD_TABLES:
            rows += schema_rows("gold", t, StructType.fromDDL(GOLD_DDL[t]))
    return spark.createDataFrame(rows, CATALOG_DDL)
