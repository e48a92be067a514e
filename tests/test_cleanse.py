"""Edge vectors of the cleansing expressions, on small rows built here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from plans_util import plan_text
from tessera.functions import cleanse as C
from tessera.settings import COUNTRY_ALIASES, GENDER_LABELS, GENDER_SYNONYMS

AS_OF = "2026-01-01 00:00:00"


def _one(spark, rows, schema, *exprs):
    return [tuple(r) for r in spark.createDataFrame(rows, schema).select(*exprs).collect()]


def test_amount_and_price_repair(spark):
    # (amount, qty, price) -> (amount, price)
    cases = [
        ((20, 2, 10), (20, 10)),
        ((None, 2, 10), (20, 10)),
        ((0, 2, 10), (20, 10)),
        ((-20, 2, 10), (20, 10)),
        ((25, 2, 10), (20, 10)),
        ((20, 2, -10), (20, 10)),
        ((30, 2, -10), (20, 15)),
        ((25, 2, None), (25, 12)),
        ((20, 2, 0), (0, 10)),
        ((-7, 2, None), (None, -3)),
        ((None, 2, None), (None, None)),
        ((None, 2, -10), (20, None)),
        ((20, 0, None), (20, None)),
        ((20, 0, 10), (0, 10)),
        ((20, None, 10), (20, 10)),
        ((20, -2, 10), (-20, 10)),
    ]
    got = _one(
        spark,
        [c[0] for c in cases],
        "a int, q int, p int",
        C.repair_amount("a", "q", "p"),
        C.derive_unit_price("a", "q", "p"),
    )
    assert got == [c[1] for c in cases]


def test_int_to_date(spark):
    values = [20230105, 0, 1234, None, 20230231, -2023010, 20600101]
    got = [r[0] for r in _one(spark, [(v,) for v in values], "d int", C.int_to_date("d"))]
    assert got == [dt.date(2023, 1, 5), None, None, None, None, None, dt.date(2060, 1, 1)]


def test_decoders(spark):
    values = [" M", "f ", "X", "Male", "", None]
    got = [r[0] for r in _one(spark, [(v,) for v in values], "g string", C.decode_values("g", GENDER_LABELS))]
    assert got == ["Male", "Female", "n/a", "n/a", "n/a", "n/a"]
    values = [" male ", "F", "U", None, "FEMALE"]
    got = [r[0] for r in _one(spark, [(v,) for v in values], "g string", C.normalize_synonyms("g", GENDER_SYNONYMS))]
    assert got == ["Male", "Female", "n/a", "n/a", "Female"]


def test_country(spark):
    values = ["USA ", "DE", "de", " Peru", " ", None, "US"]
    got = [r[0] for r in _one(spark, [(v,) for v in values], "c string", C.normalize_country("c", COUNTRY_ALIASES))]
    assert got == ["United States", "Germany", "de", "Peru", "n/a", "n/a", "United States"]


def test_prefix_separator_and_key_split(spark):
    values = ["NASCU1", "NASNAS1", "NAS", "nasCU1", None]
    got = [r[0] for r in _one(spark, [(v,) for v in values], "c string", C.strip_prefix("c", "NAS"))]
    assert got == ["CU1", "NAS1", "", "nasCU1", None]
    got = _one(spark, [("AB-CD-X-1",), ("ABC",)], "k string", *C.split_composite_key("k"))
    assert got == [("AB_CD", "X-1"), ("ABC", "")]
    got = [r[0] for r in _one(spark, [("CU-1-",), ("CU1",)], "c string", C.strip_separator("c", "-"))]
    assert got == ["CU1", "CU1"]


def test_trim_keeps_tabs_and_no_break_spaces(spark):
    got = _one(spark, [("  a\t ",), (" b ",)], "s string", C.trim_spaces("s"))
    assert [r[0] for r in got] == ["a\t", " b"]


def test_future_dates_and_precedence(spark):
    rows = [(dt.date(2026, 1, 1),), (dt.date(1900, 1, 1),), (dt.date(2026, 1, 2),)]
    got = [r[0] for r in _one(spark, rows, "d date", C.null_future_dates("d", AS_OF))]
    assert got == [dt.date(2026, 1, 1), dt.date(1900, 1, 1), None]
    rows = [("Male", "Female"), ("n/a", "Female"), (None, "Female"), ("n/a", None)]
    got = [r[0] for r in _one(spark, rows, "a string, b string", C.resolve_by_precedence("a", "b"))]
    assert got == ["Male", "Female", "Female", "n/a"]


def test_load_stamp_is_zone_less(spark):
    row = spark.range(1).select(C.stamp_load_time(AS_OF).alias("t")).first()
    assert row["t"] == dt.datetime(2026, 1, 1)
    assert spark.range(1).select(C.stamp_load_time(AS_OF)).schema.fields[0].dataType.simpleString() == "timestamp_ntz"


def test_cleaning_expressions_need_no_python(spark):
    df = spark.range(10).select(
        F.col("id").cast("int").alias("a"), F.lit(2).alias("q"), F.lit(3).alias("p")
    ).select(C.repair_amount("a", "q", "p"), C.derive_unit_price("a", "q", "p"), C.int_to_date("a"))
    plan = plan_text(df)
    assert "EvalPython" not in plan and "codegen id" in plan


def test_int_to_date_equals_text_parsing(spark):
    # Brute force: every month and day 0..99 over many years, against parsing the text.
    text = F.col("v").cast("string")
    reference = F.when((F.col("v") != 0) & (F.length(text) == 8), F.try_to_date(text, "yyyyMMdd"))
    n_years = len(range(1000, 10000, 97))
    i = F.col("id")
    values = spark.range(0, n_years * 100 * 100).select(
        ((F.lit(1000) + F.floor(i / 10000) * 97) * 10000 + F.floor(i / 100) % 100 * 100 + i % 100).cast("int").alias("v")
    )
    edges = spark.createDataFrame(
        [(v,) for v in (0, -1, 9999999, 10000000, 99999999, 100000000, -2023010, 2147483647, -2147483648, 20240229, 21000229, None)],
        "v int",
    )
    values = values.unionByName(edges)
    assert values.where(~C.int_to_date("v").eqNullSafe(reference)).count() == 0


def test_int_to_date_strict_raises_on_impossible_dates(spark):
    import pytest

    df = spark.createDataFrame([(20230231,)], "v int")
    with pytest.raises(Exception):
        df.select(C.int_to_date("v", strict=True)).collect()
    ok = spark.createDataFrame([(20230105,), (0,), (None,)], "v int").select(C.int_to_date("v", strict=True)).collect()
    assert [r[0] for r in ok] == [dt.date(2023, 1, 5), None, None]
