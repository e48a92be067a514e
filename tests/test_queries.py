"""Every query with reference SQL equals DuckDB's answer over the same raw tables.

Runs on the smallest scale and on the odd tables (NULLs, repeated rows and
repeated keys).
"""

from __future__ import annotations

import pytest

import tessera.queries as Q
from oracle import assert_same_bag
from tessera.plans import gold_sql, quality_sql, report_sql, silver_sql

WITH_SQL = {
    "silver_customers": silver_sql.SILVER_CUSTOMERS_SQL,
    "silver_products": silver_sql.SILVER_PRODUCTS_SQL,
    "silver_sales": silver_sql.SILVER_SALES_SQL,
    "silver_demographics": silver_sql.SILVER_DEMOGRAPHICS_SQL,
    "silver_locations": silver_sql.SILVER_LOCATIONS_SQL,
    "silver_categories": silver_sql.SILVER_CATEGORIES_SQL,
    "dim_customer": gold_sql.DIM_CUSTOMER_SQL,
    "dim_products": gold_sql.DIM_PRODUCTS_SQL,
    "fact_sales": gold_sql.FACT_SALES_SQL,
    "product_versions_asof": report_sql.PRODUCT_VERSIONS_ASOF_SQL,
    "report_product_profit": report_sql.REPORT_PRODUCT_PROFIT_SQL,
    "overlong_values": report_sql.OVERLONG_VALUES_SQL,
}
CHECKS = [
    "customer_id_duplicates", "customer_name_whitespace", "customer_key_conflicts", "coded_value_domains_bronze", "product_id_duplicates",
    "product_category_orphans", "product_name_whitespace", "product_cost_violations_bronze",
    "product_interval_violations_bronze", "category_whitespace", "demographics_key_pattern_bronze",
    "demographics_future_birthdates", "locations_key_pattern", "sales_order_number_whitespace",
    "sales_orphan_products", "sales_orphan_customers", "sales_date_sentinels", "sales_duplicate_lines", "sales_date_format_violations",
    "sales_date_bounds_bronze", "sales_event_order_bronze", "sales_measure_violations_bronze",
    "coded_value_domains_silver", "product_cost_violations_silver", "product_interval_violations_silver",
    "demographics_key_pattern_silver", "sales_date_bounds_silver", "sales_event_order_silver",
    "sales_measure_violations_silver", "erp_orphan_customers", "late_arriving_orders", "gender_source_conflicts",
    "dim_customer_gender_domain", "star_integrity_orphans", "product_join_fanout", "customer_join_fanout",
    "profile_bronze", "validate_silver", "validate_gold",
]
WITH_SQL.update({name: getattr(quality_sql, name.upper() + "_SQL") for name in CHECKS})


@pytest.mark.parametrize("name", sorted(WITH_SQL))
def test_query_matches_sql_smallest_scale(spark, sf001, name):
    assert_same_bag(getattr(Q, name)(spark, sf001), sf001, WITH_SQL[name])


@pytest.mark.parametrize("name", sorted(WITH_SQL))
def test_query_matches_sql_odd_tables(spark, odd, name):
    assert_same_bag(getattr(Q, name)(spark, odd), odd, WITH_SQL[name])


def test_checks_find_planted_defects(spark, odd):
    summary = {r["rule"]: r["violations"] for r in Q.profile_bronze(spark, odd).collect()}
    for rule in ("customer_id_duplicates", "customer_name_whitespace", "sales_orphan_products", "sales_measure_violations_bronze"):
        assert summary[rule] > 0, rule


def test_surrogate_keys_are_dense_and_fact_keeps_every_line(spark, sf001):
    star = Q.star_schema(spark, sf001)
    for dim, key in ((star.dim_customer, "customer_key"), (star.dim_products, "product_key")):
        keys = sorted(r[key] for r in dim.select(key).collect())
        assert keys == list(range(1, len(keys) + 1))
    raw_lines = Q.raw_tables(spark, sf001)["crm_sales_details"].count()
    assert star.fact_sales.count() >= raw_lines


def test_star_does_not_depend_on_partitioning(spark, odd):
    from collections import Counter

    def star_rows():
        star = Q.star_schema(spark, odd)
        return [Counter(tuple(r) for r in df.collect()) for df in (star.dim_customer, star.dim_products, star.fact_sales)]

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = star_rows()
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = star_rows()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == many
