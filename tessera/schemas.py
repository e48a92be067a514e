"""Declared schemas of the three warehouse layers.

Schemas are fixed, never inferred. Raw (bronze) tables keep the types of the
source extracts; cleaned (silver) tables add ``dwh_create_date``; published
(gold) tables are the star schema.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

RAW_TABLES = (
    "crm_cust_info",
    "crm_prd_info",
    "crm_sales_details",
    "erp_loc_a101",
    "erp_cust_az12",
    "erp_px_cat_g1v2",
)

BRONZE_DDL = {
    "crm_cust_info": (
        "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, "
        "cst_marital_status string, cst_gndr string, cst_create_date date"
    ),
    "crm_prd_info": (
        "prd_id bigint, prd_key string, prd_nm string, prd_cost int, prd_line string, "
        "prd_start_dt timestamp_ntz, prd_end_dt timestamp_ntz"
    ),
    "crm_sales_details": (
        "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt int, "
        "sls_ship_dt int, sls_due_dt int, sls_sales int, sls_quantity int, sls_price int"
    ),
    "erp_loc_a101": "cid string, cntry string",
    "erp_cust_az12": "cid string, bdate date, gen string",
    "erp_px_cat_g1v2": "id string, cat string, subcat string, maintenance string",
}

# Order lines sent after the full extract, each identified by order and line number.
SALES_UPDATES_DDL = (
    "sls_ord_num string, sls_line_num bigint, sls_prd_key string, sls_cust_id bigint, sls_order_dt int, "
    "sls_ship_dt int, sls_due_dt int, sls_sales int, sls_quantity int, sls_price int, sls_sent_dt timestamp_ntz"
)

SILVER_DDL = {
    "crm_cust_info": BRONZE_DDL["crm_cust_info"] + ", dwh_create_date timestamp_ntz",
    "crm_prd_info": (
        "prd_id bigint, cat_id string, prd_key string, prd_nm string, prd_cost int, "
        "prd_line string, prd_start_dt date, prd_end_dt date, dwh_create_date timestamp_ntz"
    ),
    "crm_sales_details": (
        "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt date, "
        "sls_ship_dt date, sls_due_dt date, sls_sales int, sls_quantity int, sls_price int, "
        "dwh_create_date timestamp_ntz"
    ),
    "erp_loc_a101": BRONZE_DDL["erp_loc_a101"] + ", dwh_create_date timestamp_ntz",
    "erp_cust_az12": BRONZE_DDL["erp_cust_az12"] + ", dwh_create_date timestamp_ntz",
    "erp_px_cat_g1v2": BRONZE_DDL["erp_px_cat_g1v2"] + ", dwh_create_date timestamp_ntz",
}

GOLD_TABLES = ("dim_customer", "dim_products", "fact_sales")

GOLD_DDL = {
    "dim_customer": (
        "customer_key bigint, customer_id bigint, customer_number string, firstname string, "
        "lastname string, country string, marital_status string, gender string, "
        "birthdate date, create_date date"
    ),
    "dim_products": (
        "product_key bigint, product_id bigint, product_number string, product_name string, "
        "category_id string, category string, subcategory string, maintenance string, "
        "cost int, product_line string, start_date date"
    ),
    "fact_sales": (
        "order_number string, product_key bigint, customer_key bigint, order_date date, "
        "shipping_date date, due_date date, sales_amount int, quantity int, price int"
    ),
}


def bronze_schema(table: str) -> StructType:
    return StructType.fromDDL(BRONZE_DDL[table])


def silver_schema(table: str) -> StructType:
    return StructType.fromDDL(SILVER_DDL[table])


def gold_schema(table: str) -> StructType:
    return StructType.fromDDL(GOLD_DDL[table])


def column_names(ddl: str) -> list[str]:
    """Column names of a flat DDL string, in declared order."""
    return [part.strip().split(" ", 1)[0] for part in ddl.split(",")]


def column_types(ddl: str) -> list[tuple[str, str]]:
    """(name, simple type string) pairs of a flat DDL string, in declared order."""
    pairs = []
    for part in ddl.split(","):
        name, dtype = part.strip().split(" ", 1)
        pairs.append((name, dtype.strip()))
    return pairs
