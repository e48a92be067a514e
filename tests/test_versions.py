"""Versions valid on the order date, their profit, and customer retention, on rows worked out by hand."""

from __future__ import annotations

from datetime import date

from tessera.functions.cleanse import repair_amount
from tessera.plans.versions import product_versions_asof, report_product_profit
from tessera.schemas import SILVER_DDL


def _sales(spark, rows):
    return spark.createDataFrame([(o, p, c, d, None, None, a, q, None, None) for o, p, c, d, a, q in rows], SILVER_DDL["crm_sales_details"])


def _products(spark, rows):
    return spark.createDataFrame([(i, cat, k, None, cost, None, s, e, None) for i, cat, k, cost, s, e in rows], SILVER_DDL["crm_prd_info"])


def test_lines_find_the_version_of_their_day(spark):
    products = _products(spark, [
        (1, "A", "P", 10, date(2024, 1, 1), date(2024, 1, 31)),
        (2, "A", "P", 20, date(2024, 2, 1), None),
        (3, "B", "P", 0, None, date(2024, 1, 10)),
        (4, "A", "P", 99, date(2024, 3, 2), date(2024, 3, 1)),  # ends before it starts
    ])
    days = [date(2023, 12, 31), date(2024, 1, 1), date(2024, 1, 31), date(2024, 2, 1), None]
    # Most lines repeat one product and day, so that its key is hot.
    lines = [("o", "P", 1, d, 100, 2) for d in days] + [("r", "P", 1, date(2024, 3, 1), 100, 2)] * 40 + [("n", None, 1, days[1], 100, 2)]
    out = product_versions_asof(_sales(spark, lines), products)
    found = sorted((r.order_number, str(r.order_date), r.product_id or 0) for r in out.collect())
    assert found == sorted(
        [("o", "2023-12-31", 3), ("o", "2024-01-01", 1), ("o", "2024-01-01", 3), ("o", "2024-01-31", 1),
         ("o", "2024-02-01", 2), ("o", "None", 0), ("n", "2024-01-01", 0)] + [("r", "2024-03-01", 2)] * 40
    )
    profit = {(r.category_id, r.product_number): r for r in report_product_profit(out).collect()}
    assert tuple(profit["A", "P"])[2:] == (43, 43, 4300, 2 * 20 + 41 * 40, 4300 - 1680, (4300 - 1680) / 4300)
    assert tuple(profit["B", "P"])[2:] == (2, 0, None, None, None, None)


def test_amount_beyond_the_integer_range_becomes_null(spark):
    row = spark.createDataFrame([(0, 100_000, 100_000)], "a int, q int, p int")
    assert row.select(repair_amount("a", "q", "p")).first()[0] is None
