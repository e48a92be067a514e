"""Reference SQL of the reports and the overlong-value check, for DuckDB over the raw tables."""

from ..schemas import BRONZE_DDL, RAW_TABLES, column_types
from .gold_sql import STAR_CTES
from .silver_sql import SILVER_CTES

_MEASURES = "CAST(sum(sales_amount) AS BIGINT) AS sales, CAST(sum(quantity) AS BIGINT) AS quantity"

REPORT_CUSTOMERS_SQL = f"""
WITH {STAR_CTES},
per_customer AS (
    SELECT customer_key, count(DISTINCT order_number) AS orders, {_MEASURES},
           min(order_date) AS first_order_date, max(order_date) AS last_order_date
    FROM fact_sales WHERE customer_key IS NOT NULL GROUP BY customer_key
)
SELECT p.customer_key, d.customer_id, d.customer_number, d.firstname, d.lastname, d.country,
       p.orders, p.sales, p.quantity, p.first_order_date, p.last_order_date
FROM per_customer p LEFT JOIN dim_customer d ON p.customer_key = d.customer_key
"""

REPORT_PRODUCTS_SQL = f"""
WITH {STAR_CTES},
per_product AS (
    SELECT product_key, count(DISTINCT order_number) AS orders, count(DISTINCT customer_key) AS customers, {_MEASURES}
    FROM fact_sales WHERE product_key IS NOT NULL GROUP BY product_key
)
SELECT p.product_key, d.product_id, d.product_number, d.product_name, d.category, d.subcategory,
       p.orders, p.customers, p.sales, p.quantity
FROM per_product p LEFT JOIN dim_products d ON p.product_key = d.product_key
"""

REPORT_SALES_MONTHLY_SQL = f"""
WITH {STAR_CTES}
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month,
       count(DISTINCT order_number) AS orders, count(DISTINCT customer_key) AS customers, {_MEASURES}
FROM fact_sales WHERE order_date IS NOT NULL
GROUP BY 1
"""

SALES_BY_CATEGORY_YEAR_SQL = f"""
WITH {STAR_CTES}
SELECT d.category, CAST(year(f.order_date) AS INTEGER) AS order_year,
       count(DISTINCT f.order_number) AS orders,
       CAST(sum(f.sales_amount) AS BIGINT) AS sales, CAST(sum(f.quantity) AS BIGINT) AS quantity
FROM fact_sales f LEFT JOIN dim_products d ON f.product_key = d.product_key
WHERE f.order_date IS NOT NULL
GROUP BY 1, 2
"""

SALES_BY_COUNTRY_YEAR_SQL = f"""
WITH {STAR_CTES}
SELECT d.country, CAST(year(f.order_date) AS INTEGER) AS order_year,
       count(DISTINCT f.order_number) AS orders, count(DISTINCT f.customer_key) AS customers,
       CAST(sum(f.sales_amount) AS BIGINT) AS sales, CAST(sum(f.quantity) AS BIGINT) AS quantity
FROM fact_sales f LEFT JOIN dim_customer d ON f.customer_key = d.customer_key
WHERE f.order_date IS NOT NULL
GROUP BY 1, 2
"""


def _overlong_parts() -> list[str]:
    parts = []
    for table in RAW_TABLES:
        for col, dtype in column_types(BRONZE_DDL[table]):
            if dtype == "string":
                parts.append(
                    f"SELECT '{table}' AS table_name, '{col}' AS column_name, {col} AS value, "
                    f"CAST(length({col}) AS INTEGER) AS length, count(*) AS rows "
                    f"FROM {table} WHERE length({col}) > 50 GROUP BY {col}"
                )
    return parts


OVERLONG_VALUES_SQL = " UNION ALL ".join(_overlong_parts())


LOAD_SILVER_SQL = " UNION ALL ".join(
    ["SELECT 'crm_cust_info' AS table_name, count(DISTINCT cst_id) AS rows FROM crm_cust_info"]
    + [
        f"SELECT '{t}' AS table_name, count(*) AS rows FROM {t}"
        for t in ("crm_prd_info", "crm_sales_details", "erp_cust_az12", "erp_loc_a101", "erp_px_cat_g1v2")
    ]
)

LOAD_GOLD_SQL = f"WITH {STAR_CTES} " + " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows FROM {t}" for t in ("dim_customer", "dim_products", "fact_sales")
)

APPEND_LOAD_SALES_SQL = f"WITH {SILVER_CTES} SELECT * FROM silver_sales UNION ALL SELECT * FROM silver_sales"

PRODUCT_VERSIONS_ASOF_SQL = f"""
WITH {SILVER_CTES}
SELECT s.sls_ord_num AS order_number, s.sls_prd_key AS product_number, s.sls_cust_id AS customer_id,
       s.sls_order_dt AS order_date, s.sls_sales AS sales_amount, s.sls_quantity AS quantity, s.sls_price AS price,
       p.prd_id AS product_id, p.cat_id AS category_id, p.prd_nm AS product_name, p.prd_cost AS cost,
       p.prd_line AS product_line, p.prd_start_dt AS start_date, p.prd_end_dt AS end_date
FROM silver_sales s LEFT JOIN silver_products p
  ON p.prd_key = s.sls_prd_key
 AND s.sls_order_dt >= coalesce(p.prd_start_dt, s.sls_order_dt)
 AND s.sls_order_dt <= coalesce(p.prd_end_dt, s.sls_order_dt)
"""

REPORT_PRODUCT_PROFIT_SQL = f"""
WITH lines AS ({PRODUCT_VERSIONS_ASOF_SQL}),
flagged AS (SELECT *, coalesce(sales_amount IS NOT NULL AND quantity IS NOT NULL AND cost > 0, false) AS costed FROM lines),
sums AS (
    SELECT category_id, product_number, count(*) AS lines, count(*) FILTER (costed) AS costed_lines,
           CAST(sum(sales_amount) FILTER (costed) AS BIGINT) AS sales,
           CAST(sum(CAST(quantity AS BIGINT) * cost) FILTER (costed) AS BIGINT) AS cost
    FROM flagged GROUP BY category_id, product_number
)
SELECT *, sales - cost AS profit, CAST(sales - cost AS DOUBLE) / nullif(sales, 0) AS margin FROM sums
"""

REPORT_CUSTOMER_RETENTION_SQL = f"""
WITH {SILVER_CTES},
lines AS (
    SELECT sls_cust_id, CAST(date_trunc('month', sls_order_dt) AS DATE) AS month, sls_sales,
           CAST(date_trunc('month', min(sls_order_dt) OVER (PARTITION BY sls_cust_id)) AS DATE) AS cohort_month
    FROM silver_sales WHERE sls_cust_id IS NOT NULL AND sls_order_dt IS NOT NULL
),
sizes AS (SELECT cohort_month, count(DISTINCT sls_cust_id) AS cohort_size FROM lines GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since, cohort_size,
       count(DISTINCT sls_cust_id) AS customers, count(DISTINCT sls_cust_id) / cohort_size AS retention,
       CAST(sum(sls_sales) AS BIGINT) AS sales
FROM lines JOIN sizes USING (cohort_month) GROUP BY cohort_month, months_since, cohort_size
"""

REPORT_PRODUCTS_TOGETHER_SQL = """
WITH baskets AS (
    SELECT DISTINCT trim(sls_ord_num, ' ') AS ord, sls_prd_key AS product
    FROM crm_sales_details WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL
),
sold AS (SELECT product, count(*) AS orders FROM baskets GROUP BY product),
pairs AS (
    SELECT a.product AS product_a, b.product AS product_b, count(*) AS orders_together
    FROM baskets a JOIN baskets b ON a.ord = b.ord AND a.product < b.product
    GROUP BY a.product, b.product
)
SELECT product_a, product_b, orders_together, a.orders AS orders_a, b.orders AS orders_b,
       CAST(orders_together AS DOUBLE) * (SELECT count(DISTINCT ord) FROM baskets)
           / (CAST(a.orders AS DOUBLE) * b.orders) AS lift
FROM pairs JOIN sold a ON a.product = product_a JOIN sold b ON b.product = product_b
"""
