"""Logs under overlapping loads, runs that stay apart, strict extracts, and pruned report scans."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

import tessera.queries as Q
from tessera.plans import loads
from tessera.schemas import BRONZE_DDL, RAW_TABLES
from tessera.sources.csv import csv_ingest
from tessera.sources.raw import RawTables
from tessera.sources.warehouse import LoadFailed, Warehouse
from tessera.streaming.sales import read_rule_counts


def test_overlapping_writers_lose_no_record(spark, scratch_dir):
    wh = Warehouse(spark, f"{scratch_dir}/wh")

    def write(writer):
        for i in range(15):
            wh.write_table(spark.range(3), "silver", f"t{i}", f"run{writer}")
        wh.commit("silver", f"run{writer}", ["t0"])

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(write, range(4)))
    log = wh.run_log().collect()
    assert len({(r.run_id, r.table_name) for r in log}) == len(log) == 60
    assert wh.current_run("silver") in {f"run{i}" for i in range(4)}


def test_long_errors_are_kept_whole(spark, scratch_dir):
    wh = Warehouse(spark, f"{scratch_dir}/wh")
    message = "x" * 5000 + " the cause"

    def fail():
        raise ValueError(message)

    with pytest.raises(LoadFailed):
        wh.write_layer("silver", {"t": fail}, "run")
    assert wh.run_log().first().error.endswith(message)


def test_gold_uses_the_cleaned_tables_of_its_own_run(spark, sf001, scratch_dir):
    wh = Warehouse(spark, f"{scratch_dir}/wh")
    raw = RawTables(spark, sf001)
    loads.load_silver(spark, wh, raw=raw, run_id="first")
    fewer = {t: raw[t] for t in loads.RAW_TABLES} | {"crm_sales_details": raw["crm_sales_details"].limit(5)}
    loads.load_silver(spark, wh, raw=fewer, run_id="second")
    written = {w.table_name: w.rows for w in loads.load_gold(spark, wh, run_id="first", silver_run="first")}
    assert written["fact_sales"] >= raw["crm_sales_details"].count()  # the second run left five lines


def test_a_bad_value_fails_every_action(spark, tmp_path):
    (tmp_path / "t.csv").write_text("a,b\n1,2\nbad,3\n")
    rows = csv_ingest(spark, str(tmp_path / "t.csv"), "a int, b int")
    for act in (rows.count, rows.select("b").collect):
        with pytest.raises(Exception, match="MALFORMED_RECORD|bad"):
            act()


def test_missing_stream_output_raises(spark, scratch_dir):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_rule_counts(spark, f"{scratch_dir}/nothing").collect()


def test_orders_padded_in_some_lines_count_once(spark, sf001):
    late = Q.late_arriving_orders(spark, sf001)
    assert late.where(F.col("order_number") != F.trim("order_number")).count() == 0


def test_names_follow_the_newest_commit_in_every_session(spark, scratch_dir):
    wh = Warehouse(spark, f"{scratch_dir}/wh")
    wh.write_layer("gold", {"a": lambda: spark.range(3), "b": lambda: spark.range(4)}, "run1")
    wh.publish_names("gold", ["a", "b"], "published")

    def seen():
        return [spark.newSession().table(f"published.{t}").count() for t in ("a", "b")]

    def fail():
        raise ValueError("made up for the test")

    assert seen() == [3, 4]
    with pytest.raises(LoadFailed):
        wh.write_layer("gold", {"a": lambda: spark.range(9), "b": fail}, "run2")
    assert seen() == [3, 4]
    wh.write_layer("gold", {"a": lambda: spark.range(5), "b": lambda: spark.range(6)}, "run3")
    assert seen() == [5, 6]


def test_superseded_copies_are_listed_and_running_ones_are_not(spark, scratch_dir):
    wh = Warehouse(spark, f"{scratch_dir}/wh")
    for run in ("run1", "run2"):
        wh.write_layer("silver", {"s": lambda: spark.range(2)}, run)
        wh.write_layer("gold", {"g": lambda: spark.range(3)}, run)
    wh.write_table(spark.range(4), "silver", "s", "run3")  # still going
    listed = wh.superseded_runs().collect()
    assert sorted((r.layer, r.table_name, r.run, r.rows) for r in listed) == [("gold", "g", 1, 3), ("silver", "s", 1, 2)]
    assert all(r.bytes > 0 and r.path.endswith("run=run1") for r in listed)


def test_what_a_stopped_write_left_is_listed(spark, scratch_dir):
    wh = Warehouse(spark, f"{scratch_dir}/wh")
    wh.write_layer("gold", {"g": lambda: spark.range(3)}, "run1")
    attempt = f"{scratch_dir}/wh/gold/g/run=run2/_temporary/0/_temporary/attempt_1"  # as a stopped write leaves it
    os.makedirs(attempt)
    with open(f"{attempt}/part-0.parquet", "w") as f:
        f.write("half a file")
    assert wh.superseded_runs().collect() == []  # may still be going
    assert [(r.run, r.rows, r.bytes) for r in wh.superseded_runs(idle_hours=-1).collect()] == [(2, None, 11)]


def test_a_long_value_rejects_the_cleaned_load(spark, scratch_dir):
    wh = Warehouse(spark, f"{scratch_dir}/wh")
    raw = {t: spark.createDataFrame([], BRONZE_DDL[t]) for t in RAW_TABLES}
    loads.load_silver(spark, wh, raw=raw, run_id="kept", max_length=50)
    raw["erp_loc_a101"] = spark.createDataFrame([("a", "x" * 51)], BRONZE_DDL["erp_loc_a101"])
    with pytest.raises(LoadFailed, match="erp_loc_a101.*cntry"):
        loads.load_silver(spark, wh, raw=raw, max_length=50)
    assert wh.current_run("silver") == "kept"
    assert [r.table_name for r in wh.run_log().where("status = 'failed'").collect()] == ["erp_loc_a101"]
    loads.load_silver(spark, wh, raw=raw)
    assert wh.read("silver", "erp_loc_a101").count() == 1


def test_stored_tables_take_less_space_than_by_default(spark, scratch_dir):
    lines = spark.range(50_000).selectExpr("concat('SO', id) AS order_number", "id % 977 AS customer", "id % 31 AS price")
    lines.coalesce(1).write.parquet(f"{scratch_dir}/plain")
    wh = Warehouse(spark, f"{scratch_dir}/wh")
    wh.write_table(lines.coalesce(1), "gold", "t", "r")
    wh.commit("gold", "r", ["t"])

    def size(folder):
        return sum(os.path.getsize(os.path.join(folder, f)) for f in os.listdir(folder) if f.endswith(".parquet"))

    assert size(wh.table_path("gold", "t", "r")) < 0.9 * size(f"{scratch_dir}/plain")
    assert wh.read("gold", "t").exceptAll(lines).isEmpty() and wh.read("gold", "t").count() == 50_000
