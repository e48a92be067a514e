"""Reference SQL of the quality checks and suites, for DuckDB over the raw tables.

Each constant states what the same-named check returns; the suite SQL counts
the rows of those same statements, so a suite and its checks cannot drift.
"""

from .gold_sql import STAR_CTES
from .silver_sql import AS_OF_SQL, SILVER_CTES

_SALES9 = "sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt, sls_sales, sls_quantity, sls_price"


def _outer_spaces(*cols: str) -> str:
    return "(" + " OR ".join(f"{c} <> trim({c}, ' ')" for c in cols) + ")"


def _coded(source: str) -> str:
    parts = []
    for table, col in (
        ("crm_cust_info", "cst_marital_status"),
        ("crm_cust_info", "cst_gndr"),
        ("crm_prd_info", "prd_line"),
        ("erp_cust_az12", "gen"),
        ("erp_loc_a101", "cntry"),
        ("erp_px_cat_g1v2", "maintenance"),
    ):
        relation = source.format(table=table)
        parts.append(
            f"SELECT '{table}' AS table_name, '{col}' AS column_name, CAST({col} AS VARCHAR) AS value, "
            f"count(*) AS rows FROM {relation} GROUP BY {col}"
        )
    return " UNION ALL ".join(parts)


_SILVER_NAMES = {
    "crm_cust_info": "silver_customers",
    "crm_prd_info": "silver_products",
    "erp_cust_az12": "silver_demographics",
    "erp_loc_a101": "silver_locations",
    "erp_px_cat_g1v2": "silver_categories",
}

# Raw-layer checks.
CUSTOMER_ID_DUPLICATES_SQL = (
    "SELECT cst_id, count(*) AS rows FROM crm_cust_info GROUP BY cst_id HAVING count(*) > 1 OR cst_id IS NULL"
)
CUSTOMER_KEY_CONFLICTS_SQL = """
SELECT cst_key, count(DISTINCT cst_id) AS ids FROM crm_cust_info
WHERE cst_key IS NOT NULL AND cst_id IS NOT NULL
GROUP BY cst_key HAVING count(DISTINCT cst_id) > 1
"""
CUSTOMER_NAME_WHITESPACE_SQL = f"SELECT * FROM crm_cust_info WHERE {_outer_spaces('cst_firstname', 'cst_lastname')}"
CODED_VALUE_DOMAINS_BRONZE_SQL = _coded("{table}")
PRODUCT_ID_DUPLICATES_SQL = (
    "SELECT prd_id, count(*) AS rows FROM crm_prd_info GROUP BY prd_id HAVING count(*) > 1 OR prd_id IS NULL"
)
PRODUCT_CATEGORY_ORPHANS_SQL = """
SELECT cat_id, count(*) AS rows
FROM (SELECT replace(substr(prd_key, 1, 5), '-', '_') AS cat_id FROM crm_prd_info) p
WHERE cat_id IS NOT NULL AND cat_id NOT IN (SELECT id FROM erp_px_cat_g1v2 WHERE id IS NOT NULL)
GROUP BY cat_id
"""
PRODUCT_NAME_WHITESPACE_SQL = f"SELECT prd_id, prd_key, prd_nm FROM crm_prd_info WHERE {_outer_spaces('prd_nm')}"
PRODUCT_COST_VIOLATIONS_BRONZE_SQL = "SELECT prd_id, prd_key, prd_cost FROM crm_prd_info WHERE prd_cost IS NULL OR prd_cost < 0"
PRODUCT_INTERVAL_VIOLATIONS_BRONZE_SQL = (
    "SELECT prd_id, prd_key, prd_start_dt, prd_end_dt FROM crm_prd_info WHERE prd_end_dt < prd_start_dt"
)
CATEGORY_WHITESPACE_SQL = f"SELECT * FROM erp_px_cat_g1v2 WHERE {_outer_spaces('cat', 'subcat', 'maintenance')}"
DEMOGRAPHICS_KEY_PATTERN_BRONZE_SQL = "SELECT cid, bdate, gen FROM erp_cust_az12 WHERE starts_with(cid, 'NAS')"
DEMOGRAPHICS_FUTURE_BIRTHDATES_SQL = (
    f"SELECT cid, bdate, gen FROM erp_cust_az12 WHERE CAST(bdate AS TIMESTAMP) > {AS_OF_SQL}"
)
LOCATIONS_KEY_PATTERN_SQL = "SELECT cid, cntry FROM erp_loc_a101 WHERE contains(cid, '-')"
SALES_ORDER_NUMBER_WHITESPACE_SQL = f"SELECT {_SALES9} FROM crm_sales_details WHERE {_outer_spaces('sls_ord_num')}"
SALES_ORPHAN_PRODUCTS_SQL = f"""
SELECT {_SALES9} FROM crm_sales_details
WHERE sls_prd_key IS NOT NULL
  AND sls_prd_key NOT IN (SELECT substr(prd_key, 7) FROM crm_prd_info WHERE prd_key IS NOT NULL)
"""
SALES_ORPHAN_CUSTOMERS_SQL = f"""
SELECT {_SALES9} FROM crm_sales_details
WHERE sls_cust_id IS NOT NULL
  AND sls_cust_id NOT IN (SELECT cst_id FROM crm_cust_info WHERE cst_id IS NOT NULL)
"""
SALES_DUPLICATE_LINES_SQL = (
    f"SELECT {_SALES9}, count(*) AS copies FROM crm_sales_details GROUP BY ALL HAVING count(*) > 1"
)
SALES_DATE_SENTINELS_SQL = (
    "SELECT sls_order_dt, count(*) AS rows FROM crm_sales_details WHERE sls_order_dt <= 0 GROUP BY sls_order_dt"
)
SALES_DATE_FORMAT_VIOLATIONS_SQL = """
SELECT sls_ord_num, nullif(sls_order_dt, 0) AS sls_order_dt FROM crm_sales_details
WHERE sls_order_dt <= 0 OR length(CAST(sls_order_dt AS VARCHAR)) <> 8
"""
SALES_DATE_BOUNDS_BRONZE_SQL = """
SELECT sls_ord_num, nullif(sls_order_dt, 0) AS sls_order_dt FROM crm_sales_details
WHERE sls_order_dt > 20500101 OR sls_order_dt < 19900101
"""
SALES_EVENT_ORDER_BRONZE_SQL = f"""
SELECT {_SALES9} FROM crm_sales_details
WHERE coalesce(sls_order_dt > sls_ship_dt, false) OR coalesce(sls_order_dt > sls_due_dt, false)
"""
_MEASURE = """
sls_sales IS NULL OR sls_quantity IS NULL OR sls_price IS NULL
OR sls_sales <= 0 OR sls_quantity <= 0 OR sls_price <= 0
OR CAST(sls_sales AS BIGINT) <> CAST(sls_quantity AS BIGINT) * CAST(sls_price AS BIGINT)
"""
SALES_MEASURE_VIOLATIONS_BRONZE_SQL = (
    f"SELECT sls_ord_num, sls_sales, sls_quantity, sls_price FROM crm_sales_details WHERE {_MEASURE}"
)

# Cleaned-layer checks.
_parts = []
for _table, _col in (
    ("crm_cust_info", "cst_marital_status"),
    ("crm_cust_info", "cst_gndr"),
    ("crm_prd_info", "prd_line"),
    ("erp_cust_az12", "gen"),
    ("erp_loc_a101", "cntry"),
    ("erp_px_cat_g1v2", "maintenance"),
):
    _parts.append(
        f"SELECT '{_table}' AS table_name, '{_col}' AS column_name, CAST({_col} AS VARCHAR) AS value, "
        f"count(*) AS rows FROM {_SILVER_NAMES[_table]} GROUP BY {_col}"
    )
CODED_VALUE_DOMAINS_SILVER_SQL = f"WITH {SILVER_CTES} " + " UNION ALL ".join(_parts)

PRODUCT_COST_VIOLATIONS_SILVER_SQL = (
    f"WITH {SILVER_CTES} SELECT prd_id, prd_key, prd_cost FROM silver_products WHERE prd_cost < 0"
)
PRODUCT_INTERVAL_VIOLATIONS_SILVER_SQL = f"""
WITH {SILVER_CTES}
SELECT prd_id, cat_id, prd_key, prd_start_dt, prd_end_dt FROM silver_products WHERE prd_end_dt < prd_start_dt
"""
DEMOGRAPHICS_KEY_PATTERN_SILVER_SQL = (
    f"WITH {SILVER_CTES} SELECT cid, bdate, gen FROM silver_demographics WHERE starts_with(cid, 'NAS')"
)
SALES_DATE_BOUNDS_SILVER_SQL = f"""
WITH {SILVER_CTES}
SELECT {_SALES9} FROM silver_sales
WHERE sls_order_dt < DATE '1990-01-01' OR sls_order_dt > DATE '2050-01-01'
"""
SALES_EVENT_ORDER_SILVER_SQL = f"""
WITH {SILVER_CTES}
SELECT {_SALES9} FROM silver_sales
WHERE coalesce(sls_order_dt > sls_ship_dt, false) OR coalesce(sls_order_dt > sls_due_dt, false)
"""
SALES_MEASURE_VIOLATIONS_SILVER_SQL = (
    f"WITH {SILVER_CTES} SELECT sls_ord_num, sls_sales, sls_quantity, sls_price FROM silver_sales WHERE {_MEASURE}"
)
LATE_ARRIVING_ORDERS_SQL = f"""
WITH {SILVER_CTES},
orders AS (
    SELECT trim(sls_ord_num, ' ') AS order_number, min(sls_order_dt) AS order_date
    FROM silver_sales
    WHERE sls_ord_num IS NOT NULL AND sls_order_dt BETWEEN DATE '1990-01-01' AND DATE '2026-01-01'
    GROUP BY trim(sls_ord_num, ' ')
),
ranked AS (
    SELECT *, max(order_date) OVER (ORDER BY order_number ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
        AS latest_earlier_order_date
    FROM orders
)
SELECT order_number, order_date, latest_earlier_order_date,
       CAST(datediff('day', order_date, latest_earlier_order_date) AS INTEGER) AS days_late
FROM ranked WHERE latest_earlier_order_date > order_date
"""
ERP_ORPHAN_CUSTOMERS_SQL = f"""
WITH {SILVER_CTES},
crm AS (SELECT cst_key FROM silver_customers WHERE cst_key IS NOT NULL)
SELECT 'erp_cust_az12' AS source, cid FROM silver_demographics
WHERE cid IS NOT NULL AND cid NOT IN (SELECT cst_key FROM crm)
UNION ALL
SELECT 'erp_loc_a101' AS source, cid FROM silver_locations
WHERE cid IS NOT NULL AND cid NOT IN (SELECT cst_key FROM crm)
"""
GENDER_SOURCE_CONFLICTS_SQL = f"""
WITH {SILVER_CTES}
SELECT DISTINCT c.cst_gndr AS crm_gender, d.gen AS erp_gender
FROM silver_customers c JOIN silver_demographics d ON c.cst_key = d.cid
WHERE c.cst_gndr <> d.gen
"""

# Published-layer checks.
DIM_CUSTOMER_GENDER_DOMAIN_SQL = f"WITH {STAR_CTES} SELECT gender, count(*) AS rows FROM dim_customer GROUP BY gender"
STAR_INTEGRITY_ORPHANS_SQL = f"""
WITH {STAR_CTES}
SELECT *, CASE WHEN product_key IS NULL AND customer_key IS NULL THEN 'both'
               WHEN product_key IS NULL THEN 'product' ELSE 'customer' END AS missing
FROM fact_sales WHERE product_key IS NULL OR customer_key IS NULL
"""
PRODUCT_JOIN_FANOUT_SQL = (
    f"WITH {STAR_CTES} SELECT product_number, count(*) AS rows FROM dim_products "
    "GROUP BY product_number HAVING count(*) > 1"
)
CUSTOMER_JOIN_FANOUT_SQL = (
    f"WITH {STAR_CTES} SELECT customer_id, count(*) AS rows FROM dim_customer "
    "GROUP BY customer_id HAVING count(*) > 1"
)


def _count(rule: str, sql: str) -> str:
    return f"SELECT '{rule}' AS rule, CAST(count(*) AS BIGINT) AS violations FROM ({sql}) q"


def _suite(parts: list[str]) -> str:
    body = " UNION ALL ".join(parts)
    return f"SELECT rule, violations, violations = 0 AS passed FROM ({body}) s"


def _strip_with(sql: str, ctes: str) -> str:
    return sql.replace(f"WITH {ctes}", "", 1)


PROFILE_BRONZE_SQL = _suite(
    [
        _count("customer_id_duplicates", CUSTOMER_ID_DUPLICATES_SQL),
        _count("customer_name_whitespace", CUSTOMER_NAME_WHITESPACE_SQL),
        _count("product_id_duplicates", PRODUCT_ID_DUPLICATES_SQL),
        _count("product_category_orphans", PRODUCT_CATEGORY_ORPHANS_SQL),
        _count("product_name_whitespace", PRODUCT_NAME_WHITESPACE_SQL),
        _count("product_cost_violations_bronze", PRODUCT_COST_VIOLATIONS_BRONZE_SQL),
        _count("product_interval_violations_bronze", PRODUCT_INTERVAL_VIOLATIONS_BRONZE_SQL),
        _count("sales_order_number_whitespace", SALES_ORDER_NUMBER_WHITESPACE_SQL),
        _count("sales_orphan_products", SALES_ORPHAN_PRODUCTS_SQL),
        _count("sales_orphan_customers", SALES_ORPHAN_CUSTOMERS_SQL),
        _count("sales_date_sentinels", SALES_DATE_SENTINELS_SQL),
        _count("sales_date_format_violations", SALES_DATE_FORMAT_VIOLATIONS_SQL),
        _count("sales_date_bounds_bronze", SALES_DATE_BOUNDS_BRONZE_SQL),
        _count("sales_event_order_bronze", SALES_EVENT_ORDER_BRONZE_SQL),
        _count("sales_measure_violations_bronze", SALES_MEASURE_VIOLATIONS_BRONZE_SQL),
        _count("demographics_key_pattern_bronze", DEMOGRAPHICS_KEY_PATTERN_BRONZE_SQL),
        _count("demographics_future_birthdates", DEMOGRAPHICS_FUTURE_BIRTHDATES_SQL),
        _count("locations_key_pattern", LOCATIONS_KEY_PATTERN_SQL),
        _count("category_whitespace", CATEGORY_WHITESPACE_SQL),
    ]
)

_GENDERS = "('Male', 'Female', 'n/a')"

VALIDATE_SILVER_SQL = f"WITH {SILVER_CTES} " + _suite(
    [
        _count("product_id_duplicates", PRODUCT_ID_DUPLICATES_SQL),
        _count("product_category_orphans", PRODUCT_CATEGORY_ORPHANS_SQL),
        _count("product_name_whitespace", PRODUCT_NAME_WHITESPACE_SQL),
        _count("product_cost_violations_silver", _strip_with(PRODUCT_COST_VIOLATIONS_SILVER_SQL, SILVER_CTES)),
        _count("product_interval_violations_silver", _strip_with(PRODUCT_INTERVAL_VIOLATIONS_SILVER_SQL.strip(), SILVER_CTES)),
        _count("sales_order_number_whitespace", SALES_ORDER_NUMBER_WHITESPACE_SQL),
        _count("sales_orphan_products", SALES_ORPHAN_PRODUCTS_SQL),
        _count("sales_orphan_customers", SALES_ORPHAN_CUSTOMERS_SQL),
        _count("sales_date_bounds_silver", _strip_with(SALES_DATE_BOUNDS_SILVER_SQL.strip(), SILVER_CTES)),
        _count("sales_event_order_silver", _strip_with(SALES_EVENT_ORDER_SILVER_SQL.strip(), SILVER_CTES)),
        _count("sales_measure_violations_silver", _strip_with(SALES_MEASURE_VIOLATIONS_SILVER_SQL, SILVER_CTES)),
        _count("demographics_key_pattern_silver", _strip_with(DEMOGRAPHICS_KEY_PATTERN_SILVER_SQL, SILVER_CTES)),
        _count("category_whitespace", CATEGORY_WHITESPACE_SQL),
        _count(
            "customer_id_repeats",
            "SELECT cst_id FROM silver_customers GROUP BY cst_id HAVING count(*) > 1 OR cst_id IS NULL",
        ),
        _count(
            "customer_name_padding",
            f"SELECT * FROM silver_customers WHERE {_outer_spaces('cst_firstname', 'cst_lastname')}",
        ),
        _count(
            "customer_gender_domain",
            f"SELECT * FROM silver_customers WHERE cst_gndr IS NULL OR cst_gndr NOT IN {_GENDERS}",
        ),
        _count("demographics_gender_domain", f"SELECT * FROM silver_demographics WHERE gen IS NULL OR gen NOT IN {_GENDERS}"),
        _count(
            "demographics_future_birthdates_silver",
            f"SELECT * FROM silver_demographics WHERE CAST(bdate AS TIMESTAMP) > {AS_OF_SQL}",
        ),
        _count("locations_dash", "SELECT * FROM silver_locations WHERE contains(cid, '-')"),
        _count(
            "category_maintenance_domain",
            "SELECT * FROM silver_categories WHERE maintenance IS NULL OR maintenance NOT IN ('Yes', 'No')",
        ),
    ]
)


def _key_density(dim: str, key: str) -> str:
    return f"""
SELECT * FROM {dim}
WHERE {key} IS NULL OR {key} < 1 OR {key} > (SELECT count(*) FROM {dim})
   OR {key} IN (SELECT {key} FROM {dim} GROUP BY {key} HAVING count(*) > 1)
"""


VALIDATE_GOLD_SQL = f"WITH {STAR_CTES} " + _suite(
    [
        _count("gender_domain", f"SELECT * FROM dim_customer WHERE gender IS NULL OR gender NOT IN {_GENDERS}"),
        _count("star_integrity", _strip_with(STAR_INTEGRITY_ORPHANS_SQL.strip(), STAR_CTES)),
        _count("product_fanout", _strip_with(PRODUCT_JOIN_FANOUT_SQL, STAR_CTES)),
        _count("customer_fanout", _strip_with(CUSTOMER_JOIN_FANOUT_SQL, STAR_CTES)),
        _count("product_key_density", _key_density("dim_products", "product_key")),
        _count("customer_key_density", _key_density("dim_customer", "customer_key")),
    ]
)
