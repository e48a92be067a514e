"""Operators against brute-force equivalents, on small rows built here (with odd rows)."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import Window
from pyspark.sql import functions as F

from plans_util import plan_text
from tessera.operators.checks import check_primary_key
from tessera.operators.dedup import latest_per_key
from tessera.operators.joins import HotKeys, find_hot_keys, orphan_rows, skew_safe_join
from tessera.operators.ordering import lead_by_key, lead_within_key, number_rows, sort_spec


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_number_rows_equals_global_row_number(spark):
    df = spark.range(0, 3000).select(
        (F.col("id") % 7).alias("a"),
        F.when(F.col("id") % 11 == 0, F.lit(None)).otherwise(F.col("id") % 13).alias("b"),
        F.col("id").cast("string").alias("c"),
    )
    order = sort_spec(["a", "b", "c"])
    got = number_rows(df, order, "k", num_partitions=5)
    want = df.withColumn("k", F.row_number().over(Window.orderBy(*order)).cast("long"))
    assert _rows(got.select("k", "a", "b", "c")) == _rows(want.select("k", "a", "b", "c"))


def test_number_rows_with_one_hot_value(spark):
    # A third of all rows share one leading sort value; keys stay dense 1..N.
    df = spark.range(0, 900).select(
        F.when(F.col("id") < 300, F.lit(1)).otherwise(F.col("id")).alias("a"), F.col("id").alias("b")
    )
    got = number_rows(df, sort_spec(["a", "b"]), "k", num_partitions=6)
    keys = sorted(r["k"] for r in got.collect())
    assert keys == list(range(1, 901))


def test_lead_within_key_equals_window_lead(spark):
    rows = []
    for key in ["A", "B", None]:
        for i in range(7):
            start = None if i == 3 else dt.date(2020, 1, 1) + dt.timedelta(days=30 * (i % 5))
            rows.append((key, i if i != 5 else None, start))
    rows.append(("A", 1, dt.date(2020, 1, 1)))  # a repeated row
    df = spark.createDataFrame(rows, "k string, id int, s date")
    order = [F.col("s").asc_nulls_first(), F.col("id").asc_nulls_last()]
    got = lead_within_key(df, ["k"], order, "s", "nxt", num_partitions=4)
    want = df.withColumn("nxt", F.lead("s").over(Window.partitionBy("k").orderBy(*order)))
    assert _rows(got.select("k", "id", "s", "nxt")) == _rows(want.select("k", "id", "s", "nxt"))


def test_latest_per_key_prefers_dated_rows_and_is_order_independent(spark):
    rows = [(1, "x", dt.date(2024, 1, 1)), (1, "y", dt.date(2024, 2, 1)), (1, "z", None), (2, "b", None), (2, "a", None)]
    df = spark.createDataFrame(rows, "id int, v string, d date")
    order = [F.col("d").desc_nulls_last(), F.col("v").asc_nulls_last()]
    got = {r["id"]: r["v"] for r in latest_per_key(df, ["id"], order).collect()}
    assert got == {1: "y", 2: "a"}
    again = {r["id"]: r["v"] for r in latest_per_key(df.orderBy(F.desc("v")), ["id"], order).collect()}
    assert again == got


def test_top_one_is_limited_before_the_shuffle(spark):
    df = spark.range(100).select((F.col("id") % 3).alias("k"), "id")
    plan = plan_text(latest_per_key(df, ["k"], [F.col("id").desc()]))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def _skewed(spark):
    # Key 0 holds a third of the left rows and also repeats on the right.
    left = spark.range(0, 3000).select(
        F.when(F.col("id") % 3 == 0, F.lit(0)).when(F.col("id") % 17 == 0, F.lit(None)).otherwise(F.col("id") % 50).alias("lk"),
        F.col("id").alias("lv"),
    )
    right = spark.createDataFrame(
        [(k, f"r{k}") for k in range(0, 40)] + [(0, "r0b"), (0, "r0c"), (None, "rn")] + [(7, f"h{i}") for i in range(300)],
        "rk long, rv string",
    )
    return left, right


def test_skew_safe_join_equals_plain_join(spark):
    left, right = _skewed(spark)
    for how in ("left", "inner", "left_anti", "left_semi"):
        plain = left.join(right, F.col("lk") == F.col("rk"), how)
        salted = skew_safe_join(left, right, "lk", "rk", how, buckets=4, hot=HotKeys((0,), (7,)))
        assert _rows(salted) == _rows(plain), how
        detected = skew_safe_join(left, right, "lk", "rk", how, buckets=4)
        assert _rows(detected) == _rows(plain), how


def test_orphan_rows_left_anti_and_null_aware(spark):
    child = spark.createDataFrame([(1,), (2,), (None,)], "c int")
    parent = spark.createDataFrame([(1,)], "p int")
    assert sorted(r["c"] for r in orphan_rows(child, "c", parent, "p").collect()) == [2]
    parent_with_null = spark.createDataFrame([(1,), (None,)], "p int")
    assert sorted(r["c"] for r in orphan_rows(child, "c", parent_with_null, "p").collect()) == [2]
    assert orphan_rows(child, "c", parent_with_null, "p", null_aware=True).count() == 0


def test_check_primary_key(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,)], "k int")
    got = {(r["k"], r["rows"]) for r in check_primary_key(df, ["k"]).collect()}
    assert got == {(1, 2), (None, 1)}


def test_lead_by_key_splits_hot_groups_and_equals_window_lead(spark):
    # Key "H" holds half of the rows and NULL keys a quarter: both are split.
    rows = [("H", i, dt.date(2020, 1, 1) + dt.timedelta(days=i % 40)) for i in range(200)]
    rows += [(None, i, dt.date(2021, 1, 1) + dt.timedelta(days=i % 9)) for i in range(100)]
    rows += [(f"k{i % 20}", i, dt.date(2019, 1, 1) + dt.timedelta(days=i % 3)) for i in range(100)]
    df = spark.createDataFrame(rows, "k string, id int, s date")
    order = [F.col("s").asc_nulls_first(), F.col("id").asc_nulls_last()]
    got = lead_by_key(df, "k", order, "s", "nxt", num_partitions=4)
    want = df.withColumn("nxt", F.lead("s").over(Window.partitionBy("k").orderBy(*order)))
    assert _rows(got.select("k", "id", "s", "nxt")) == _rows(want.select("k", "id", "s", "nxt"))


def test_hot_null_keys_are_spread_and_joins_stay_exact(spark):
    left = spark.range(0, 2000).select(
        F.when(F.col("id") % 2 == 0, F.lit(None)).otherwise(F.col("id") % 30).alias("lk"), F.col("id").alias("lv")
    )
    right = spark.createDataFrame([(k, f"r{k}") for k in range(25)] + [(None, "rn")], "rk long, rv string")
    hot = find_hot_keys({"l": (left, "lk")}, 0.1)["l"]
    assert None in hot
    for how in ("left", "inner", "left_anti"):
        plain = left.join(right, F.col("lk") == F.col("rk"), how)
        assert _rows(skew_safe_join(left, right, "lk", "rk", how, buckets=4)) == _rows(plain), how


def test_sales_lines_with_attributes_equal_the_fact_without_unused_keys(spark, sf001):
    import tessera.queries as Q
    from tessera.plans import gold

    lines = gold.sales_with_attributes(Q.silver_tables(spark, sf001), ("category",))
    assert not {"product_key", "customer_key"} & set(lines.columns)
    star = Q.star_schema(spark, sf001, product_attributes=("category",))
    assert _rows(lines) == _rows(star.fact_sales.select(lines.columns))


def test_running_max_before_equals_global_window(spark):
    from tessera.operators.ordering import running_max_before

    rows = [(f"o{i:04d}", None if i % 13 == 0 else dt.date(2020, 1, 1) + dt.timedelta(days=(i * 37) % 400)) for i in range(700)]
    df = spark.createDataFrame(rows, "k string, d date")
    got = running_max_before(df, [F.col("k").asc()], "d", "m", num_partitions=6)
    want = df.withColumn("m", F.max("d").over(Window.orderBy("k").rowsBetween(Window.unboundedPreceding, -1)))
    assert _rows(got.select("k", "d", "m")) == _rows(want.select("k", "d", "m"))


def test_hot_keys_get_buckets_by_share(spark):
    from tessera.operators.joins import _spread

    df = spark.range(1).select(F.lit(0).alias("k"), F.lit(5).alias("j"), F.lit(None).cast("int").alias("z"))
    hot = {0: 0.3, 5: 0.07, None: 0.2}
    row = df.select(_spread(F.col("k"), hot, 8), _spread(F.col("j"), hot, 8), _spread(F.col("z"), hot, 8)).first()
    # ceil(2 * 0.3 * 8) = 5; small shares get at least 2; hot NULLs spread over all 8.
    assert tuple(row) == (5, 2, 8)
    left, right = _skewed(spark)
    found = find_hot_keys({"l": (left, "lk"), "r": (right, "rk")}, 0.05)
    assert 0 in found["l"] and 7 in found["r"]
    plain = left.join(right, F.col("lk") == F.col("rk"), "left")
    salted = skew_safe_join(left, right, "lk", "rk", "left", buckets=8, hot=HotKeys(found["l"], found["r"]))
    assert _rows(salted) == _rows(plain)


def test_lookup_is_broadcast_only_within_its_limits(spark):
    from plans_util import plan_text
    from tessera.operators.joins import bounded_broadcast_join

    facts = spark.range(0, 500).select((F.col("id") % 7).alias("k"), "id")
    lookup = spark.createDataFrame([(k, f"name{k}") for k in range(5)], "lk long, name string")
    small = bounded_broadcast_join(facts, lookup, "k", "lk")
    assert "BroadcastHashJoin" in plan_text(small)
    plain = facts.join(lookup, F.col("k") == F.col("lk"), "left")
    assert _rows(small) == _rows(plain)
    # Over the row limit: no explicit broadcast, same rows.
    big = bounded_broadcast_join(facts, lookup, "k", "lk", row_limit=3)
    assert _rows(big) == _rows(plain)
    over_bytes = bounded_broadcast_join(facts, lookup, "k", "lk", byte_limit=10)
    assert _rows(over_bytes) == _rows(plain)


def test_key_lookup_is_the_same_for_small_and_large_maps(spark):
    from tessera.operators.modeling import lookup_surrogate_keys

    # One account holds most lines, and customer 2 has two keys.
    facts = spark.createDataFrame([("P", 1, i % 3) for i in range(200)] + [("Q", 2, 7), ("P", 9, 8), (None, None, 9)], "p string, c int, n int")
    products = spark.createDataFrame([("P", 10), (None, 11)], "pn string, product_key int")
    customers = spark.createDataFrame([(1, 20), (2, 21), (2, 22), (None, 23)], "ci int, customer_key int")
    maps = [(products, "p", "pn"), (customers, "c", "ci")]
    small, large = lookup_surrogate_keys(facts, maps), lookup_surrogate_keys(facts, maps, row_limit=0)
    mixed = lookup_surrogate_keys(facts, maps, row_limit=2)
    assert "__lb" in large._jdf.queryExecution().toString() and "__lb" not in small._jdf.queryExecution().toString()
    columns = ["p", "c", "n", "product_key", "customer_key"]
    assert _rows(small.select(columns)) == _rows(large.select(columns)) == _rows(mixed.select(columns))
    assert small.count() == 204


def test_a_fact_is_not_shuffled_for_hundreds_of_thousands_of_keys(spark):
    from plans_util import plan_text
    from tessera.operators.modeling import lookup_surrogate_keys

    facts = spark.range(1000).select((F.col("id") * 400).alias("c"), "id")
    customers = spark.range(300_000).select(F.col("id").alias("ci"), (F.col("id") + 1).alias("customer_key"))
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")  # Spark's own estimate takes no part
    try:
        found = lookup_surrogate_keys(facts, [(customers, "c", "ci")])
        assert "hashpartitioning" not in plan_text(found)
        assert found.where("customer_key = c + 1").count() == 750 and found.where("customer_key IS NULL").count() == 250
    finally:
        spark.conf.set(threshold, before)


def test_packed_keys_give_the_rows_of_a_plain_join(spark):
    from tessera.operators.packed import pack_lookup

    facts = spark.range(-300, 900).select(
        F.when(F.col("id") % 50 != 0, F.col("id")).alias("c"), F.concat(F.lit("P"), F.col("id")).alias("p"), "id"
    )
    # Every third id is missing, every seventh has two keys, and some keys and values are NULL or very large.
    ids = spark.range(-400, 800).where("id % 3 != 0").withColumn("ci", F.when(F.col("id") % 40 != 0, F.col("id")))
    ids = ids.unionByName(ids.where("id % 7 = 0")).withColumn("pn", F.concat(F.lit("P"), F.col("ci")))
    values = ids.select(
        "ci", "pn", F.when(F.col("id") % 5 != 0, F.col("id") + 7).alias("small"), (F.col("id") * 2**40).alias("large"),
        F.when(F.col("id") % 4 != 0, F.concat(F.lit("n"), F.col("id"))).alias("name"),
    )
    for key, other, fact_key in (("ci", "pn", "c"), ("pn", "ci", "p")):
        lookup = values.drop(other)
        packed = pack_lookup(lookup, key, row_limit=10_000)
        got, want = packed.left_join(facts, fact_key), facts.join(lookup, F.col(fact_key) == F.col(key), "left")
        assert got.dtypes == want.dtypes and _rows(got) == _rows(want)
        assert pack_lookup(lookup, key, row_limit=100) is None and pack_lookup(lookup, key, 10_000, byte_limit=100) is None


def test_a_fact_is_not_shuffled_for_more_keys_than_fit_a_plain_broadcast(spark):
    from tessera.operators.modeling import lookup_surrogate_keys

    facts = spark.range(1000).select((F.col("id") * 40).alias("c"), "id")
    customers = spark.range(30_000).select(F.col("id").alias("ci"), (F.col("id") + 1).alias("customer_key"))
    found = lookup_surrogate_keys(facts, [(customers, "c", "ci")], row_limit=1000)
    assert "SortMergeJoin" not in plan_text(found) and "__lb" not in plan_text(found)
    assert found.where("customer_key = c + 1").count() == 750 and found.where("customer_key IS NULL").count() == 250
