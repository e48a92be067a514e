"""Streaming jobs: arrivals with a stop and restart end in the batch result, each line once."""

from __future__ import annotations

import os
import shutil
from collections import Counter

import tessera.queries as Q
from tessera.sources.csv import write_csv_extract
from tessera.sources.raw import read_raw
from tessera.streaming import sales as S


def _arrivals(spark, source, staging):
    write_csv_extract(read_raw(spark, source, "crm_sales_details").repartition(3), staging)
    return sorted(os.path.join(staging, f) for f in os.listdir(staging) if f.endswith(".csv"))


def _deliver(paths, incoming):
    os.makedirs(incoming, exist_ok=True)
    for p in paths:
        shutil.copy(p, incoming)


def test_clean_sales_stream_survives_a_restart(spark, odd, scratch_dir):
    files = _arrivals(spark, odd, f"{scratch_dir}/staging")
    for batch in (files[:1], files[1:]):
        _deliver(batch, f"{scratch_dir}/in")
        S.start_clean_sales(spark, f"{scratch_dir}/in", f"{scratch_dir}/sink", f"{scratch_dir}/ckpt").awaitTermination()
    # A restart with nothing new must not add anything.
    S.start_clean_sales(spark, f"{scratch_dir}/in", f"{scratch_dir}/sink", f"{scratch_dir}/ckpt").awaitTermination()
    got = Counter(tuple(r) for r in S.read_clean_sales(spark, f"{scratch_dir}/sink").collect())
    want = Counter(tuple(r) for r in Q.silver_sales(spark, odd).collect())
    assert got == want


def test_rule_counts_stream_equals_batch_checks(spark, odd, scratch_dir):
    files = _arrivals(spark, odd, f"{scratch_dir}/staging")
    products, customers = read_raw(spark, odd, "crm_prd_info"), read_raw(spark, odd, "crm_cust_info")
    for batch in (files[:2], files[2:]):
        _deliver(batch, f"{scratch_dir}/in")
        S.start_rule_counts(
            spark, f"{scratch_dir}/in", products, customers, f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
        ).awaitTermination()
    got = {r["rule"]: r["violations"] for r in S.read_rule_counts(spark, f"{scratch_dir}/out").collect()}
    for rule in S.STREAM_RULES:
        assert got[rule] == getattr(Q, rule)(spark, odd).count(), rule
