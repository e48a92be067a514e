"""Loads: CSV round trip, idempotent refresh, failed refresh keeps the previous tables."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

import tessera.queries as Q
from tessera.plans import loads
from tessera.plans.catalog import column_catalog
from tessera.schemas import BRONZE_DDL, GOLD_DDL, RAW_TABLES, SILVER_DDL, column_names
from tessera.sources.csv import csv_ingest, write_csv_extract
from tessera.sources.raw import read_raw
from tessera.sources.warehouse import LoadFailed, Warehouse


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def _extracts(spark, source, out):
    for t in RAW_TABLES:
        write_csv_extract(read_raw(spark, source, t), f"{out}/{t}.csv")
    return out


def test_csv_round_trip_keeps_padding_empty_strings_and_nulls(spark, odd, scratch_dir):
    out = _extracts(spark, odd, os.path.join(scratch_dir, "extracts"))
    for t in RAW_TABLES:
        back = csv_ingest(spark, f"{out}/{t}.csv", BRONZE_DDL[t])
        assert _bag(back) == _bag(read_raw(spark, odd, t)), t
    sample = next(f for f in os.listdir(f"{out}/crm_sales_details.csv") if f.endswith(".csv"))
    with open(f"{out}/crm_sales_details.csv/{sample}", "rb") as fh:
        assert b"\r\n" in fh.read(4096)


def test_csv_ingest_fails_on_a_malformed_value(spark, scratch_dir):
    path = os.path.join(scratch_dir, "bad.csv")
    # A deliberately malformed extract, made up for the test.
    with open(path, "w") as fh:
        fh.write("a,b\r\n1,x\r\nnot-a-number,y\r\n")
    with pytest.raises(Exception):
        csv_ingest(spark, path, "a int, b string").collect()


def test_refresh_is_idempotent_and_failure_keeps_previous_tables(spark, sf001, scratch_dir):
    wh = Warehouse(spark, os.path.join(scratch_dir, "warehouse"))
    extracts = _extracts(spark, sf001, os.path.join(scratch_dir, "extracts"))
    first = {(r["layer"], r["table_name"]): r["rows"] for r in loads.load_warehouse(spark, extracts, wh).collect()}
    assert len(first) == 15
    fact_before = _bag(wh.read("gold", "fact_sales"))
    second = {(r["layer"], r["table_name"]): r["rows"] for r in loads.load_warehouse(spark, extracts, wh).collect()}
    assert first == second
    assert _bag(wh.read("gold", "fact_sales")) == fact_before

    # A broken extract fails the raw layer; every layer keeps its previous run.
    broken = os.path.join(scratch_dir, "broken")
    os.makedirs(broken)
    for t in RAW_TABLES:
        if t != "crm_sales_details":
            os.symlink(f"{extracts}/{t}.csv", f"{broken}/{t}.csv")
    # A deliberately broken sales extract, made up for the test.
    with open(f"{broken}/crm_sales_details.csv", "w") as fh:
        fh.write(",".join(column_names(BRONZE_DDL["crm_sales_details"])) + "\r\nSO1,P-1,not-a-number,1,1,1,1,1,1\r\n")
    runs_before = {layer: wh.current_run(layer) for layer in ("bronze", "silver", "gold")}
    with pytest.raises(LoadFailed):
        loads.load_warehouse(spark, broken, wh)
    assert {layer: wh.current_run(layer) for layer in ("bronze", "silver", "gold")} == runs_before
    assert _bag(wh.read("gold", "fact_sales")) == fact_before
    log = wh.run_log()
    assert log.where(F.col("status") == "failed").count() == 1
    # Two clean runs of fifteen tables, plus the raw tables the failed run
    # wrote before the broken one (written, logged, never committed).
    assert log.where(F.col("status") == "ok").count() == 30 + RAW_TABLES.index("crm_sales_details")

    # Restarting after the failure with good extracts ends in the clean state.
    third = {(r["layer"], r["table_name"]): r["rows"] for r in loads.load_warehouse(spark, extracts, wh).collect()}
    assert third == first
    assert _bag(wh.read("gold", "fact_sales")) == fact_before
    assert wh.current_run("gold") != runs_before["gold"]


def test_silver_counts_follow_the_cleaning_rules(spark, sf001, scratch_dir):
    got = {r["table_name"]: r["rows"] for r in Q.load_silver(spark, sf001, root=os.path.join(scratch_dir, "wh")).collect()}
    raw = Q.raw_tables(spark, sf001)
    assert got["crm_cust_info"] == raw["crm_cust_info"].where(F.col("cst_id").isNotNull()).select("cst_id").distinct().count()
    for t in RAW_TABLES:
        if t != "crm_cust_info":
            assert got[t] == raw[t].count()


def test_append_load_doubles_every_row(spark, sf001, scratch_dir):
    got = _bag(Q.append_load_sales(spark, sf001, root=os.path.join(scratch_dir, "wh")))
    once = _bag(Q.silver_sales(spark, sf001))
    assert got == Counter({k: 2 * v for k, v in once.items()})


def test_declared_schemas_match_the_plans(spark, sf001):
    silver = Q.silver_tables(spark, sf001)
    for t in RAW_TABLES:
        assert silver[t].schema.simpleString() == f"struct<{SILVER_DDL[t].replace(' ', ':').replace(',:', ',')}>"
    star = Q.star_schema(spark, sf001)
    for name, df in star.as_dict().items():
        assert df.schema.simpleString() == f"struct<{GOLD_DDL[name].replace(' ', ':').replace(',:', ',')}>"
    catalog = column_catalog(spark, Q.raw_tables(spark, sf001))
    assert catalog.count() == sum(len(column_names(d)) for d in (*BRONZE_DDL.values(), *SILVER_DDL.values(), *GOLD_DDL.values()))


def test_command_line_runs_a_named_query(spark, sf001, capsys):
    from tessera.__main__ import main

    assert main(["query", "sales_date_sentinels", sf001]) == 0
    assert "sls_order_dt" in capsys.readouterr().out
