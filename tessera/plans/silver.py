"""Cleaned (silver) layer: one cleaning plan per raw table.

Each function takes the raw DataFrame and the run time and returns the
cleaned table with its declared columns and ``dwh_create_date``. Only
customers (deduplication) and products (validity intervals) shuffle; the
other four are a single projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import cleanse as C
from ..operators.dedup import drop_null_keys, latest_per_key
from ..operators.modeling import close_validity_intervals
from ..operators.ordering import sort_spec
from ..settings import (
    COUNTRY_ALIASES,
    DEFAULT_AS_OF,
    DEMOGRAPHICS_ID_PREFIX,
    GENDER_LABELS,
    GENDER_SYNONYMS,
    LOCATION_ID_SEPARATOR,
    MARITAL_STATUS_LABELS,
    PRODUCT_LINE_LABELS,
)


def silver_customers(raw: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Newest whole record per customer id, trimmed names, decoded status and gender.

    Rows without an id are dropped first. The newest record has the latest
    create date (undated last); ties go to the smallest row on the other
    columns in schema order, ascending, NULLs last.
    """
    order = [F.col("cst_create_date").desc_nulls_last()] + sort_spec(
        ["cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr"]
    )
    latest = latest_per_key(drop_null_keys(raw, ["cst_id"]), ["cst_id"], order)
    return clean_customers(latest).withColumn("dwh_create_date", C.stamp_load_time(as_of))


def clean_customers(records: DataFrame) -> DataFrame:
    """Customer records with trimmed names and decoded marital status and gender."""
    return records.select(
        "cst_id",
        "cst_key",
        C.trim_spaces("cst_firstname").alias("cst_firstname"),
        C.trim_spaces("cst_lastname").alias("cst_lastname"),
        C.decode_values("cst_marital_status", MARITAL_STATUS_LABELS).alias("cst_marital_status"),
        C.decode_values("cst_gndr", GENDER_LABELS).alias("cst_gndr"),
        "cst_create_date",
    )


def silver_products(raw: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Split key, default cost, decoded line and rebuilt validity dates.

    The raw end date is ignored: within one full raw key, ordered by start
    (NULL first), id (NULL last) and the other columns, a version ends the day
    before the next version starts; the last version stays open (NULL).
    """
    order = [F.col("prd_start_dt").asc_nulls_first(), F.col("prd_id").asc_nulls_last()] + sort_spec(
        ["prd_nm", "prd_cost", "prd_line", "prd_end_dt"]
    )
    versioned = close_validity_intervals(raw, ["prd_key"], order, "prd_start_dt", "__end")
    return versioned.select(
        "prd_id",
        C.category_id_of_key("prd_key").alias("cat_id"),
        C.product_number_of_key("prd_key").alias("prd_key"),
        "prd_nm",
        C.fill_default("prd_cost", 0).alias("prd_cost"),
        C.decode_values("prd_line", PRODUCT_LINE_LABELS).alias("prd_line"),
        C.timestamp_to_date("prd_start_dt").alias("prd_start_dt"),
        F.col("__end").alias("prd_end_dt"),
        C.stamp_load_time(as_of).alias("dwh_create_date"),
    )


def silver_sales_columns(as_of: str = DEFAULT_AS_OF, strict: bool = False) -> list:
    """The cleaned sales-line projection; shared by the batch and streaming jobs.

    Amount and price are repaired in one projection so both read raw values.
    """
    return [
        "sls_ord_num",
        "sls_prd_key",
        "sls_cust_id",
        C.int_to_date("sls_order_dt", strict).alias("sls_order_dt"),
        C.int_to_date("sls_ship_dt", strict).alias("sls_ship_dt"),
        C.int_to_date("sls_due_dt", strict).alias("sls_due_dt"),
        C.repair_amount("sls_sales", "sls_quantity", "sls_price", strict).alias("sls_sales"),
        "sls_quantity",
        C.derive_unit_price("sls_sales", "sls_quantity", "sls_price").alias("sls_price"),
        C.stamp_load_time(as_of).alias("dwh_create_date"),
    ]


def silver_sales(raw: DataFrame, as_of: str = DEFAULT_AS_OF, strict: bool = False) -> DataFrame:
    """Parsed dates and repaired amount and unit price; one row per raw line, no shuffle."""
    return raw.select(*silver_sales_columns(as_of, strict))


def silver_demographics(raw: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Id without one leading NAS, no future birthdate, normalised gender."""
    return raw.select(
        C.strip_prefix("cid", DEMOGRAPHICS_ID_PREFIX).alias("cid"),
        C.null_future_dates("bdate", as_of).alias("bdate"),
        C.normalize_synonyms("gen", GENDER_SYNONYMS).alias("gen"),
        C.stamp_load_time(as_of).alias("dwh_create_date"),
    )


def silver_locations(raw: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Id without dashes, country codes mapped to names."""
    return raw.select(
        C.strip_separator("cid", LOCATION_ID_SEPARATOR).alias("cid"),
        C.normalize_country("cntry", COUNTRY_ALIASES).alias("cntry"),
        C.stamp_load_time(as_of).alias("dwh_create_date"),
    )


def silver_categories(raw: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Unchanged copy of the category lookup with the load stamp."""
    return raw.select("id", "cat", "subcat", "maintenance", C.stamp_load_time(as_of).alias("dwh_create_date"))


SILVER_PLANS = {
    "crm_cust_info": silver_customers,
    "crm_prd_info": silver_products,
    "crm_sales_details": silver_sales,
    "erp_cust_az12": silver_demographics,
    "erp_loc_a101": silver_locations,
    "erp_px_cat_g1v2": silver_categories,
}


def build_silver(raw_tables, as_of: str = DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """All six cleaned tables, keyed by the raw table they clean."""
    return {name: plan(raw_tables[name], as_of) for name, plan in SILVER_PLANS.items()}
