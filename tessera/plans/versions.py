"""Sales lines with the product version that was valid on their order date, and profit from its cost."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.joins import skew_safe_join

VERSION_COLUMNS = {
    "product_id": "prd_id",
    "category_id": "cat_id",
    "product_name": "prd_nm",
    "cost": "prd_cost",
    "product_line": "prd_line",
    "start_date": "prd_start_dt",
    "end_date": "prd_end_dt",
}


def product_versions_asof(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Every cleaned sales line with each product version valid on its order date.

    Both days of a version's validity count, and a missing start or end leaves that side
    open. A line without a valid version, order date or product number stays, with NULL
    version columns; several valid versions give one row each.

    The range condition is settled once for every (product, day) that was sold, so a
    product with many lines brings no more than its days to that join; the lines then
    find their versions by an equi-join on product and day.
    """
    number, day = F.col("sls_prd_key"), F.col("sls_order_dt")
    sold = (
        sales.where(number.isNotNull() & day.isNotNull())
        .select(number.alias("__number"), day.alias("__day"))
        .distinct()
    )
    versions = products.select(
        F.col("prd_key").alias("__version_of"), *[F.col(c).alias(name) for name, c in VERSION_COLUMNS.items()]
    )
    started = F.col("start_date").isNull() | (F.col("start_date") <= F.col("__day"))
    not_ended = F.col("end_date").isNull() | (F.col("end_date") >= F.col("__day"))
    valid = (
        skew_safe_join(sold, versions, "__number", "__version_of", "inner")
        .where(started & not_ended)
        .select(_day_key("__day", "__number").alias("__valid_for"), *VERSION_COLUMNS)
    )
    lines = sales.select(
        F.col("sls_ord_num").alias("order_number"),
        number.alias("product_number"),
        F.col("sls_cust_id").alias("customer_id"),
        day.alias("order_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
        _day_key("sls_order_dt", "sls_prd_key").alias("__sold_on"),
        F.xxhash64(F.monotonically_increasing_id()).alias("__salt"),
    )
    joined = skew_safe_join(lines, valid, "__sold_on", "__valid_for", "left", left_salt="__salt")
    return joined.drop("__sold_on", "__salt", "__valid_for")


def _day_key(day: str, number: str) -> F.Column:
    """Day and product number as one join key; NULL when either is missing."""
    return F.concat(F.col(day).cast("string"), F.lit(" "), F.col(number))


def report_product_profit(lines: DataFrame) -> DataFrame:
    """Profit and margin per category and product number, from ``product_versions_asof`` rows.

    Only lines with an amount, a quantity and a known cost (above 0) are costed; the sums
    are NULL for a product without any. Margin is NULL when the costed sales are 0.
    """
    costed = F.col("sales_amount").isNotNull() & F.col("quantity").isNotNull() & (F.col("cost") > 0)
    sums = lines.groupBy("category_id", "product_number").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(costed).alias("costed_lines"),
        F.sum(F.when(costed, F.col("sales_amount").cast("long"))).alias("sales"),
        F.sum(F.when(costed, F.col("quantity").cast("long") * F.col("cost"))).alias("cost"),
    )
    profit = F.col("sales") - F.col("cost")
    return sums.withColumns({"profit": profit, "margin": profit / F.nullif(F.col("sales"), F.lit(0))})
