"""Load jobs: extracts to raw, raw to cleaned, cleaned to published, and the whole refresh.

Each job replaces its layer whole and commits it only after every table was
written (see ``Warehouse``), so a rerun gives the same tables, never
duplicates, and a failed run keeps the previous tables and raises. Each
table write appends a run-log row.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.modeling import conform_to_schema
from ..schemas import BRONZE_DDL, GOLD_DDL, RAW_TABLES, SILVER_DDL
from ..settings import DEFAULT_AS_OF
from ..sources.csv import csv_ingest
from ..sources.warehouse import TableWrite, Warehouse, new_run_id
from . import gold, silver, updates

COUNTS_DDL = "table_name string, rows bigint"


def _counts(spark: SparkSession, written: list[TableWrite], with_status: bool = False) -> DataFrame:
    if with_status:
        rows = [(w.table_name, w.rows, "ok") for w in written]
        return spark.createDataFrame(rows, COUNTS_DDL + ", status string")
    return spark.createDataFrame([(w.table_name, w.rows) for w in written], COUNTS_DDL)


def extract_path(extract_dir: str, table: str) -> str:
    return f"{extract_dir.rstrip('/')}/{table}.csv"


def load_bronze(spark: SparkSession, extract_dir: str, warehouse: Warehouse, run_id: str | None = None) -> list[TableWrite]:
    """Read the six CSV extracts with their declared schemas and write the raw layer.

    A value that does not parse fails its table, and with it the run.
    """
    run = run_id or new_run_id()
    builders = {t: (lambda t=t: csv_ingest(spark, extract_path(extract_dir, t), BRONZE_DDL[t])) for t in RAW_TABLES}
    return warehouse.write_layer("bronze", builders, run)


def load_silver(
    spark: SparkSession,
    warehouse: Warehouse,
    as_of: str = DEFAULT_AS_OF,
    raw: Mapping[str, DataFrame] | None = None,
    run_id: str | None = None,
    bronze_run: str | None = None,
    max_length: int | None = None,
) -> list[TableWrite]:
    """Clean the raw tables into the silver layer.

    They are those given, or the raw layer of ``bronze_run``, or else the warehouse's current one.
    With ``max_length``, one cleaned text of more characters rejects the whole load: the
    error and the run log name its table and column, and the previous tables stay.
    """
    run = run_id or new_run_id()
    source = raw if raw is not None else warehouse.layer_tables("bronze", RAW_TABLES, bronze_run)
    builders = {
        t: (lambda t=t: conform_to_schema(silver.SILVER_PLANS[t](source[t], as_of), SILVER_DDL[t], max_length))
        for t in silver.SILVER_PLANS
    }
    return warehouse.write_layer("silver", builders, run)


def load_gold(
    spark: SparkSession, warehouse: Warehouse, run_id: str | None = None, silver_run: str | None = None
) -> list[TableWrite]:
    """Publish both dimensions, then the fact built from the written dimensions.

    The fact's keys are looked up in the dimension rows just written under
    this run id, so all three tables agree; readers see them only after the
    layer is committed. Reads the cleaned tables of ``silver_run``, by default the
    current ones. Order lines applied to the previous fact stay part of the new one.
    """
    run = run_id or new_run_id()
    cleaned = warehouse.layer_tables("silver", RAW_TABLES, silver_run)
    builders = {
        "dim_customer": lambda: conform_to_schema(
            gold.dim_customer(cleaned["crm_cust_info"], cleaned["erp_cust_az12"], cleaned["erp_loc_a101"]),
            GOLD_DDL["dim_customer"],
        ),
        "dim_products": lambda: conform_to_schema(
            gold.dim_products(cleaned["crm_prd_info"], cleaned["erp_px_cat_g1v2"]), GOLD_DDL["dim_products"]
        ),
        "fact_sales": lambda: conform_to_schema(
            gold.fact_sales(
                cleaned["crm_sales_details"],
                warehouse.read("gold", "dim_products", run),
                warehouse.read("gold", "dim_customer", run),
            ),
            GOLD_DDL["fact_sales"],
        ),
    }
    return warehouse.write_layer("gold", builders, run, before_commit=lambda: updates.carry_over(warehouse, run))


def load_warehouse(
    spark: SparkSession, extract_dir: str, warehouse: Warehouse, as_of: str = DEFAULT_AS_OF
) -> DataFrame:
    """Full refresh: raw, then cleaned, then published, each only after the previous committed.

    Stops at the first failure with every layer's previous data intact; a
    restart simply reruns and ends in the same state as a clean run.
    Returns (layer, table_name, rows) for the fifteen written tables.
    """
    run = new_run_id()
    written = load_bronze(spark, extract_dir, warehouse, run)
    written += load_silver(spark, warehouse, as_of, run_id=run, bronze_run=run)
    written += load_gold(spark, warehouse, run_id=run, silver_run=run)
    return spark.createDataFrame(
        [(w.layer, w.table_name, w.rows) for w in written], "layer string, table_name string, rows bigint"
    )


def append_load(df: DataFrame, target_path: str, columns: list[str]) -> None:
    """Insert rows into a table without truncating it, binding columns by name."""
    df.select(*columns).write.mode("append").parquet(target_path)


def bronze_counts(spark: SparkSession, written: list[TableWrite]) -> DataFrame:
    return _counts(spark, written, with_status=True)


def layer_counts(spark: SparkSession, written: list[TableWrite]) -> DataFrame:
    return _counts(spark, written)


def run_log_of(warehouse: Warehouse, run_ids: list[str] | None = None) -> DataFrame:
    """The run log, optionally restricted to some runs."""
    log = warehouse.run_log()
    return log if run_ids is None else log.where(F.col("run_id").isin(run_ids))


# The whole refresh under the name the pipeline runner is known by.
run_pipeline = load_warehouse
