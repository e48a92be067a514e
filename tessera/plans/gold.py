"""Published (gold) star schema: two dimensions and the sales fact.

Dimensions are numbered with dense surrogate keys (``surrogate_key``), which
checkpoints the numbered rows; the fact is built from those same
DataFrames, so its keys always match the dimensions of the same run.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.cleanse import resolve_by_precedence
from ..operators.dedup import current_rows
from ..operators.modeling import integrate_sources, lookup_attributes, lookup_surrogate_keys
from ..operators.modeling import surrogate_key
from ..operators.ordering import sort_spec

DIM_CUSTOMER_ORDER = [
    "customer_id",
    "customer_number",
    "firstname",
    "lastname",
    "country",
    "marital_status",
    "gender",
    "birthdate",
    "create_date",
]

DIM_PRODUCTS_ORDER = [
    "start_date",
    "product_number",
    "product_id",
    "product_name",
    "category_id",
    "category",
    "subcategory",
    "maintenance",
    "cost",
    "product_line",
]


def integrate_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """CRM customers with ERP demographics and country (two left joins).

    Unmatched customers get NULLs; a customer number repeated in an ERP table
    multiplies that customer's rows.
    """
    demo = demographics.select(F.col("cid").alias("__d_cid"), F.col("bdate").alias("__bdate"), F.col("gen").alias("__gen"))
    loc = locations.select(F.col("cid").alias("__l_cid"), F.col("cntry").alias("__cntry"))
    joined = integrate_sources(customers, [(demo, "cst_key", "__d_cid"), (loc, "cst_key", "__l_cid")])
    return joined.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("firstname"),
        F.col("cst_lastname").alias("lastname"),
        F.col("__cntry").alias("country"),
        F.col("cst_marital_status").alias("marital_status"),
        resolve_by_precedence("cst_gndr", "__gen").alias("gender"),
        F.col("__bdate").alias("birthdate"),
        F.col("cst_create_date").alias("create_date"),
    )


def dim_customer(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Ten-column customer dimension with ``customer_key`` = 1..N."""
    rows = integrate_customers(customers, demographics, locations)
    numbered = surrogate_key(rows, sort_spec(DIM_CUSTOMER_ORDER), "customer_key")
    return numbered.select("customer_key", *DIM_CUSTOMER_ORDER)


def current_products_with_category(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Open product versions with category group, subcategory and maintenance flag."""
    lookup = categories.select(
        F.col("id").alias("__cat_key"), F.col("cat").alias("__cat"), "subcat", "maintenance"
    )
    joined = lookup_attributes(current_rows(products, "prd_end_dt"), lookup, "cat_id", "__cat_key")
    return joined.select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("__cat").alias("category"),
        F.col("subcat").alias("subcategory"),
        "maintenance",
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"),
    )


def dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Eleven-column dimension of current products with ``product_key`` = 1..N."""
    rows = current_products_with_category(products, categories)
    numbered = surrogate_key(rows, sort_spec(DIM_PRODUCTS_ORDER), "product_key")
    return numbered.select(
        "product_key",
        "product_id",
        "product_number",
        "product_name",
        "category_id",
        "category",
        "subcategory",
        "maintenance",
        "cost",
        "product_line",
        "start_date",
    )


def fact_sales(
    sales: DataFrame,
    products_dim: DataFrame,
    customers_dim: DataFrame,
    product_attributes: tuple[str, ...] = (),
    customer_attributes: tuple[str, ...] = (),
    line_attributes: tuple[str, ...] = (),
) -> DataFrame:
    """Sales lines with natural keys swapped for surrogate keys (left joins).

    Unmatched lines keep a NULL key; a key repeated in a dimension multiplies
    the line. Hot product numbers or customer ids (one wholesale account can
    hold a large share of all lines) are salted rather than sent to one task.

    ``product_attributes`` and ``customer_attributes`` name dimension columns
    to carry along with the keys. Because a surrogate key identifies one
    dimension row, this equals joining the finished fact back to the
    dimension on the key, without a second shuffle of the fact.
    ``line_attributes`` names further columns of ``sales`` to keep.

    A dimension that is not numbered (``current_products_with_category``,
    ``integrate_customers``) serves as well where its key is not needed; the
    fact then lacks that key.
    """
    product_keys = [c for c in ("product_key",) if c in products_dim.columns]
    customer_keys = [c for c in ("customer_key",) if c in customers_dim.columns]
    product_map = products_dim.select(
        F.col("product_number").alias("__product_number"), *product_keys, *product_attributes
    )
    customer_map = customers_dim.select(
        F.col("customer_id").alias("__customer_id"), *customer_keys, *customer_attributes
    )
    joined = lookup_surrogate_keys(
        sales, [(product_map, "sls_prd_key", "__product_number"), (customer_map, "sls_cust_id", "__customer_id")]
    )
    return joined.select(
        F.col("sls_ord_num").alias("order_number"),
        *product_keys,
        *customer_keys,
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
        *product_attributes,
        *customer_attributes,
        *line_attributes,
    )


def sales_with_attributes(
    silver: dict[str, DataFrame],
    product_attributes: tuple[str, ...] = (),
    customer_attributes: tuple[str, ...] = (),
    customer_key: bool = False,
) -> DataFrame:
    """The rows of the sales fact with attributes of the dimensions, for reports that group by those.

    Products are not numbered, and customers only if ``customer_key`` is asked for, which saves
    sorting the dimension. Repeated natural keys multiply lines as in the fact.
    """
    customers = (dim_customer if customer_key else integrate_customers)(
        silver["crm_cust_info"], silver["erp_cust_az12"], silver["erp_loc_a101"]
    )
    products = current_products_with_category(silver["crm_prd_info"], silver["erp_px_cat_g1v2"])
    return fact_sales(silver["crm_sales_details"], products, customers, product_attributes, customer_attributes)


@dataclass
class StarSchema:
    """The three published tables of one run."""

    dim_customer: DataFrame
    dim_products: DataFrame
    fact_sales: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {"dim_customer": self.dim_customer, "dim_products": self.dim_products, "fact_sales": self.fact_sales}


def build_star(
    silver: dict[str, DataFrame],
    product_attributes: tuple[str, ...] = (),
    customer_attributes: tuple[str, ...] = (),
) -> StarSchema:
    """Dimensions from the cleaned masters, then the fact against those same dimensions.

    Attribute names, if given, are carried into the fact (see ``fact_sales``).
    """
    customers = dim_customer(silver["crm_cust_info"], silver["erp_cust_az12"], silver["erp_loc_a101"])
    products = dim_products(silver["crm_prd_info"], silver["erp_px_cat_g1v2"])
    fact = fact_sales(silver["crm_sales_details"], products, customers, product_attributes, customer_attributes)
    return StarSchema(customers, products, fact)
