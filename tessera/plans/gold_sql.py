"""Reference SQL of the published star schema, for DuckDB over the raw tables."""

from .silver_sql import SILVER_CTES

_ASC = " ASC NULLS LAST, "

DIM_CUSTOMER_CTE = f"""
dim_customer_rows AS (
    SELECT c.cst_id AS customer_id, c.cst_key AS customer_number, c.cst_firstname AS firstname,
           c.cst_lastname AS lastname, l.cntry AS country, c.cst_marital_status AS marital_status,
           coalesce(nullif(c.cst_gndr, 'n/a'), d.gen, 'n/a') AS gender, d.bdate AS birthdate,
           c.cst_create_date AS create_date
    FROM silver_customers c
    LEFT JOIN silver_demographics d ON c.cst_key = d.cid
    LEFT JOIN silver_locations l ON c.cst_key = l.cid
),
dim_customer AS (
    SELECT CAST(row_number() OVER (ORDER BY {_ASC.join(['customer_id', 'customer_number', 'firstname',
        'lastname', 'country', 'marital_status', 'gender', 'birthdate', 'create_date'])} ASC NULLS LAST)
        AS BIGINT) AS customer_key, *
    FROM dim_customer_rows
)
"""

DIM_PRODUCTS_CTE = f"""
dim_products_rows AS (
    SELECT p.prd_id AS product_id, p.prd_key AS product_number, p.prd_nm AS product_name,
           p.cat_id AS category_id, k.cat AS category, k.subcat AS subcategory, k.maintenance,
           p.prd_cost AS cost, p.prd_line AS product_line, p.prd_start_dt AS start_date
    FROM silver_products p
    LEFT JOIN silver_categories k ON p.cat_id = k.id
    WHERE p.prd_end_dt IS NULL
),
dim_products AS (
    SELECT CAST(row_number() OVER (ORDER BY {_ASC.join(['start_date', 'product_number', 'product_id',
        'product_name', 'category_id', 'category', 'subcategory', 'maintenance', 'cost', 'product_line'])}
        ASC NULLS LAST) AS BIGINT) AS product_key,
           product_id, product_number, product_name, category_id, category, subcategory, maintenance,
           cost, product_line, start_date
    FROM dim_products_rows
)
"""

FACT_SALES_CTE = """
fact_sales AS (
    SELECT s.sls_ord_num AS order_number, p.product_key, c.customer_key, s.sls_order_dt AS order_date,
           s.sls_ship_dt AS shipping_date, s.sls_due_dt AS due_date, s.sls_sales AS sales_amount,
           s.sls_quantity AS quantity, s.sls_price AS price
    FROM silver_sales s
    LEFT JOIN dim_products p ON s.sls_prd_key = p.product_number
    LEFT JOIN dim_customer c ON s.sls_cust_id = c.customer_id
)
"""

# Every cleaned and published table as a common table expression.
STAR_CTES = f"{SILVER_CTES}, {DIM_CUSTOMER_CTE}, {DIM_PRODUCTS_CTE}, {FACT_SALES_CTE}"

DIM_CUSTOMER_SQL = f"WITH {STAR_CTES} SELECT * FROM dim_customer"
DIM_PRODUCTS_SQL = f"WITH {STAR_CTES} SELECT * FROM dim_products"
FACT_SALES_SQL = f"WITH {STAR_CTES} SELECT * FROM fact_sales"
