"""Customer records over time, waits between orders, and how the measures of sales lines move."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.dedup import drop_null_keys, latest_per_key
from ..operators.ordering import sort_spec
from .silver import clean_customers

MEASURES = ("sls_sales", "sls_quantity", "sls_price")
# Points at which two distributions are compared; their distance is exact to one part in this many.
_STEPS = 100


def customer_history(raw: DataFrame) -> DataFrame:
    """Every state of a customer's record with its validity dates.

    Records without an id are dropped. Of several records with one create date the one
    that the cleaned layer would prefer counts; undated ones come first. A record equal to
    the one before it starts no new version. ``valid_to`` is the day before the next
    version, NULL for the latest.
    """
    states = ["cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr"]
    daily = latest_per_key(drop_null_keys(raw, ["cst_id"]), ["cst_id", "cst_create_date"], sort_spec(states))
    # At most one row a day is left of each customer, which bounds these windows.
    by_date = Window.partitionBy("cst_id").orderBy(F.col("cst_create_date").asc_nulls_first())
    state = F.struct(*states)
    changed = clean_customers(daily).withColumn("before", F.lag(state).over(by_date)).where(~state.eqNullSafe(F.col("before")))
    return changed.select(
        F.col("cst_id").alias("customer_id"), F.col("cst_key").alias("customer_number"), F.col("cst_firstname").alias("firstname"),
        F.col("cst_lastname").alias("lastname"), F.col("cst_marital_status").alias("marital_status"), F.col("cst_gndr").alias("gender"),
        F.col("cst_create_date").alias("valid_from"), F.date_sub(F.lead("cst_create_date").over(by_date), 1).alias("valid_to"),
    )


def reorder_survival(sales: DataFrame, until: str) -> DataFrame:
    """How long customers wait before they order again, counting those who have not yet done so.

    Every day on which a customer orders starts a wait, which ends with the next such day or is
    cut off at ``until``. Returns for each length in ``days`` at which a wait ended with
    an order: ``waiting`` (waits of at least that length), ``reordered`` and
    ``still_waiting``, the estimated share of waits that last longer (Kaplan-Meier).
    """
    end = F.lit(until).cast("date")
    orders = sales.where(F.col("sls_cust_id").isNotNull() & (F.col("sls_order_dt") < end)).select("sls_cust_id", "sls_order_dt").distinct()
    # One row a day and customer is left, so a wholesale account has no more than its days.
    following = F.lead("sls_order_dt").over(Window.partitionBy("sls_cust_id").orderBy("sls_order_dt"))
    waits = orders.select("sls_order_dt", following.alias("next")).groupBy(
        F.date_diff(F.coalesce("next", end), "sls_order_dt").alias("days")
    ).agg(F.count(F.lit(1)).alias("ended"), F.count("next").alias("reordered"))
    # One row per length is left, so these windows stay small.
    lengths = waits.withColumn("waiting", F.sum("ended").over(Window.orderBy(F.col("days").desc()))).where("reordered > 0")
    lasting = F.product(1 - F.col("reordered") / F.col("waiting")).over(Window.orderBy("days"))
    return lengths.select("days", "waiting", "reordered", lasting.alias("still_waiting"))


def measure_drift(sales: DataFrame) -> DataFrame:
    """Distribution of each measure by order month, and how far it moved since the month before it.

    Returns ``measure``, ``order_month``, ``lines``, the quantiles ``p05``, ``p50`` and
    ``p95``, and ``distance``: the largest difference between the two months' shares of
    values up to any number (Kolmogorov-Smirnov), NULL for a measure's first month. Months
    are summarised by mergeable quantile sketches, so no month is ever gathered in one task.
    """
    measure = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in MEASURES]))
    values = sales.where("sls_order_dt is not null").select(F.trunc("sls_order_dt", "month").alias("order_month"), measure.alias("m"))
    steps = F.array(*[F.lit(i / _STEPS) for i in range(1, _STEPS + 1)])
    monthly = values.select("order_month", "m.*").where("value is not null").groupBy("measure", "order_month").agg(
        F.count(F.lit(1)).alias("lines"), F.percentile_approx("value", steps, 10_000).alias("own")
    )
    before = F.lag("own").over(Window.partitionBy("measure").orderBy("order_month"))
    up_to = lambda quantiles, v: F.size(F.filter(quantiles, lambda x: x <= v))
    apart = F.transform(F.array_distinct(F.concat("own", "before")), lambda v: F.abs(up_to("own", v) - up_to("before", v)))
    at = lambda share: F.get("own", F.lit(round(share * _STEPS) - 1))
    return monthly.withColumn("before", before).select(
        "measure", "order_month", "lines", at(0.05).alias("p05"), at(0.5).alias("p50"), at(0.95).alias("p95"),
        (F.array_max(apart) / _STEPS).alias("distance"),
    )
