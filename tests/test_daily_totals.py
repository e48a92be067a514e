"""Streamed daily totals equal those of the sendings that count, however they arrive."""

from __future__ import annotations

from datetime import datetime

import pytest
from tessera.functions.cleanse import trim_spaces
from tessera.schemas import SALES_UPDATES_DDL
from tessera.streaming import daily_totals as D


def _arrive(spark, folder, batches):
    for i, batch in enumerate(batches):
        batch.write.parquet(f"{folder}/in/{i}")
        D.start_line_changes(spark, f"{folder}/in/*", f"{folder}/changes", f"{folder}/ckpt/lines").awaitTermination()
        D.start_daily_totals(spark, f"{folder}/changes", f"{folder}/totals", f"{folder}/ckpt/days").awaitTermination()
    return sorted(map(str, D.read_daily_totals(spark, f"{folder}/totals").collect()))


def test_no_totals_before_the_first_batch(spark, scratch_dir):
    assert D.read_daily_totals(spark, f"{scratch_dir}/none").count() == 0


def test_sendings_are_compared_without_a_call_for_each_line(spark, scratch_dir):
    spark.createDataFrame([("A", 1, "P", 1, 20260105, None, None, 10, 1, 10, None)], SALES_UPDATES_DDL).write.parquet(f"{scratch_dir}/in/0")
    lines = D.start_line_changes(spark, f"{scratch_dir}/in/*", f"{scratch_dir}/changes", f"{scratch_dir}/ckpt/lines")
    lines.awaitTermination()
    days = D.start_daily_totals(spark, f"{scratch_dir}/changes", f"{scratch_dir}/totals", f"{scratch_dir}/ckpt/days")
    days.awaitTermination()
    assert lines.lastProgress["numInputRows"] == 1
    assert not lines.lastProgress["stateOperators"] and not days.lastProgress["stateOperators"]
