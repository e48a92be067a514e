"""Order-line updates, refreshes compared, and quarantined lines, on rows worked out by hand."""

from __future__ import annotations
from datetime import date, datetime
from random import Random

from pyspark.sql import functions as F
from tessera.plans import quarantine
from tessera.schemas import BRONZE_DDL, GOLD_DDL, RAW_TABLES
from tessera.sources.csv import write_csv_extract
from tessera.sources.warehouse import Warehouse


def _publish(spark, wh, run, product_key, customer_key):
    """A made-up star with one product, one customer and one sale."""
    rows = {
        "dim_customer": (customer_key, 7, "CU7", None, None, None, None, None, None, None),
        "dim_products": (product_key, 1, "P", None, "A", None, None, None, 1, None, None),
        "fact_sales": ("SO1", product_key, customer_key, date(2025, 1, 1), None, None, 10, 1, 10),
    }
    wh.write_layer("gold", {t: (lambda t=t: spark.createDataFrame([rows[t]], GOLD_DDL[t])) for t in rows}, run)


def _sent(order, line, quantity, day):
    sent = datetime(2026, 1, day) if day else None
    return (order, line, "P", 7, 20260105, None, None, quantity * 10, quantity, 10, sent)


def test_every_line_is_loaded_or_set_aside(spark, scratch_dir):
    # Deliberately faulty values, made up for the test.
    delivered = {
        "erp_cust_az12": [("ok", "1980-02-29", "F"), ("bad day", "1981-02-29", "F"), ("x" * 51, "never", None), ("", None, " ")],
        "erp_loc_a101": [("é" * 50, "DE"), ("a", "y" * 51), ("a", "y" * 51)],
    }
    for t in RAW_TABLES:
        names = [part.split()[0] for part in BRONZE_DDL[t].split(", ")]
        rows = spark.createDataFrame(delivered.get(t, []), ", ".join(f"{n} string" for n in names))
        write_csv_extract(rows, f"{scratch_dir}/extracts/{t}.csv")
    # A line with a field too many.
    spark.createDataFrame([("cid,cntry\nb,DE,extra",)], "value string").coalesce(1).write.mode("append").text(f"{scratch_dir}/extracts/erp_loc_a101.csv")
    wh = Warehouse(spark, f"{scratch_dir}/wh")
    quarantine.load_bronze_with_quarantine(spark, f"{scratch_dir}/extracts", wh, max_length=50)
    found = sorted((r.table_name, r.column_name or "", r.reason, r.value) for r in quarantine.rejected_lines(wh).collect())
    assert found == [
        ("erp_cust_az12", "bdate", "unparseable", "1981-02-29"), ("erp_cust_az12", "cid", "too_long", "x" * 51),
        ("erp_loc_a101", "", "unparseable", "b,DE,extra"),
        ("erp_loc_a101", "cntry", "too_long", "y" * 51), ("erp_loc_a101", "cntry", "too_long", "y" * 51),
    ]
    assert sorted(map(tuple, wh.read("bronze", "erp_cust_az12").collect())) == [("", None, " "), ("ok", date(1980, 2, 29), "F")]
    assert wh.read("bronze", "erp_loc_a101").count() == 1
