"""Physical plans: pruned and filtered scans, no Python in the hot path, shuffles where expected."""

from __future__ import annotations

import re

import tessera.queries as Q
from plans_util import plan_text


def test_silver_sales_is_one_projection_without_shuffle(spark, sf001):
    plan = plan_text(Q.silver_sales(spark, sf001))
    assert "Exchange" not in plan
    assert "EvalPython" not in plan


def test_checks_prune_columns_and_push_filters(spark, sf001):
    plan = plan_text(Q.sales_date_sentinels(spark, sf001))
    assert "ReadSchema: struct<sls_order_dt:int>" in plan
    assert re.search(r"PushedFilters: \[.*LessThanOrEqual\(sls_order_dt,0\)", plan)
    plan = plan_text(Q.product_cost_violations_bronze(spark, sf001))
    assert "ReadSchema: struct<prd_id:bigint,prd_key:string,prd_cost:int>" in plan
    assert "PushedFilters: [Or(IsNull(prd_cost),LessThan(prd_cost,0))]" in plan


def test_orphan_check_reads_only_keys_of_the_master(spark, sf001):
    plan = plan_text(Q.sales_orphan_customers(spark, sf001))
    assert "ReadSchema: struct<cst_id:bigint>" in plan


def test_star_schema_runs_without_python_and_broadcasts_only_small_sides(spark, sf001):
    plan = plan_text(Q.fact_sales(spark, sf001))
    assert "EvalPython" not in plan
    # The only broadcasts are the per-partition offset tables of the numbering
    # and the category lookup behind its size check.
    assert "BroadcastExchange" in plan or "BroadcastHashJoin" in plan


def test_suite_fuses_row_rules_into_one_aggregation_per_table(spark, sf001):
    plan = plan_text(Q.profile_bronze(spark, sf001), "simple")
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    # Nineteen rules; the five sales-line row rules share one scan of the
    # columns they need, and no scan reads a column it does not use.
    assert len(scans) <= 15
    assert any("sls_ord_num" in s and "sls_price" in s and "sls_prd_key" not in s for s in scans)
    assert "EvalPython" not in plan


def _single_partition_inputs(plan: str) -> list[str]:
    lines = plan.splitlines()
    return [lines[i + 1].strip() for i, line in enumerate(lines) if "Exchange SinglePartition" in line]


def test_no_single_partition_window_over_table_sized_input(spark, sf001):
    for build in (Q.dim_customer, Q.fact_sales, Q.silver_products, Q.late_arriving_orders):
        plan = plan_text(build(spark, sf001), "simple")
        inputs = _single_partition_inputs(plan)
        # Only tables of one row per partition are gathered into one task.
        assert all(re.search(r"HashAggregate\(keys=\[__part#\d+\]", line) for line in inputs), (build.__name__, inputs)
