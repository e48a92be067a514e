"""Daily sales totals, kept current while order lines and their corrections arrive as files.

Two streams work in a row. The first cleans arriving sendings of identified order lines and
appends each once. The second keeps, beside the totals, the sending of every line that counts.
For the orders that a batch touches, it compares the lines that counted before with those that
count now, and adds the difference to the totals of the days they are on.

Progress is in the checkpoint folder, which must be shared on a cluster, as must the totals.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.cleanse import trim_spaces
from ..operators.dedup import latest_per_key
from ..plans.silver import silver_sales_columns
from ..plans.updates import LINE_KEY, sending_order
from ..schemas import SALES_UPDATES_DDL
from ..settings import DEFAULT_AS_OF

MEASURES = ["orders", "lines", "sales", "sales_lines", "quantity", "quantity_lines"]
CHANGES_DDL = SALES_UPDATES_DDL + ", order_date date, sales bigint, quantity bigint"
# Batches after which all lines are written anew, so that a batch never looks through more folders.
_WHOLE_EVERY = 100


def _run(stream: DataFrame, checkpoint: str, available_now: bool):
    writer = stream.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")


def start_line_changes(
    spark: SparkSession, source_dir: str, changes_dir: str, checkpoint_dir: str,
    as_of: str = DEFAULT_AS_OF, available_now: bool = True, max_files_per_trigger: int | None = None,
):
    """First stream: arriving sendings (Parquet files) with their cleaned values, appended once each to ``changes_dir``.

    Rows without an order or line number are left out.
    """
    reader = spark.readStream.schema(SALES_UPDATES_DDL)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    sent = reader.parquet(source_dir).where("sls_ord_num IS NOT NULL AND sls_line_num IS NOT NULL")
    sent = sent.withColumn("sls_ord_num", trim_spaces("sls_ord_num"))
    out = sent.select(F.struct("*").alias("sent"), *silver_sales_columns(as_of)).select(
        "sent.*", F.col("sls_order_dt").alias("order_date"),
        F.col("sls_sales").cast("long").alias("sales"), F.col("sls_quantity").cast("long").alias("quantity"),
    )
    return _run(out, checkpoint_dir, available_now).format("parquet").start(changes_dir)


def counted_lines(arrived: DataFrame, known: DataFrame | None) -> DataFrame:
    """The sendings that counted ``before`` the arrived ones or count ``after`` them (each 1 or 0).

    ``known`` holds sendings that counted at some time, among them the last of every line.
    """
    rows = arrived.withColumn("before", F.lit(0))
    if known is not None:
        rows = known.withColumn("before", F.lit(1)).unionByName(rows)
    best = latest_per_key(rows, [*LINE_KEY, "before"], sending_order())
    # A copy of the sending that counts already changes nothing.
    place = F.row_number().over(Window.partitionBy(*LINE_KEY).orderBy(*sending_order(), F.col("before").desc()))
    return best.withColumn("after", F.when(place == 1, 1).otherwise(0)).where("before = 1 OR after = 1")


def day_changes(counted: DataFrame) -> DataFrame:
    """What the change from the lines before to those after adds to each day; an order counts once a day."""
    change = F.col("after") - F.col("before")
    sums = {"lines": F.sum(change)}
    for m in ("sales", "quantity"):
        sums[m] = F.coalesce(F.sum(F.col(m) * change), F.lit(0))
        sums[f"{m}_lines"] = F.sum(F.when(F.col(m).isNotNull(), change).otherwise(0))
    orders = counted.groupBy("sls_ord_num", "order_date").agg(
        (F.max("after") - F.max("before")).cast("long").alias("orders"), *[c.alias(m) for m, c in sums.items()]
    )
    return orders.select("order_date", *MEASURES)


def start_daily_totals(
    spark: SparkSession, changes_dir: str, totals_dir: str, checkpoint_dir: str, available_now: bool = True
):
    """Second stream: adds what the sendings change to the totals; each batch writes the totals of all days anew.

    The totals have one row a day. A repeated batch starts from the totals and lines before it,
    so it counts nothing twice.
    """
    folder = f"{totals_dir.rstrip('/')}/epoch={{:020d}}"
    lines_folder = f"{totals_dir.rstrip('/')}/_lines/epoch={{:020d}}"  # readers of the totals skip the underscore
    stored = spark.createDataFrame([], CHANGES_DDL + ", before int, after int").schema

    def add(batch: DataFrame, epoch: int) -> None:
        known = None
        if epoch:
            whole = (epoch - 1) // _WHOLE_EVERY * _WHOLE_EVERY
            earlier = spark.read.schema(stored).parquet(*[lines_folder.format(e) for e in range(whole, epoch)])
            known = earlier.where("after = 1").drop("before", "after")
            if epoch % _WHOLE_EVERY:
                known = known.join(batch.select("sls_ord_num").distinct(), "sls_ord_num", "left_semi")
        counted_lines(batch, known).write.mode("overwrite").parquet(lines_folder.format(epoch))
        totals = day_changes(spark.read.schema(stored).parquet(lines_folder.format(epoch)))
        if epoch:
            totals = spark.read.parquet(folder.format(epoch - 1)).unionByName(totals)
        totals = totals.groupBy("order_date").agg(*[F.sum(m).alias(m) for m in MEASURES])
        # One file, a row per day: a reader finds an epoch whole or not at all.
        totals.repartition(1).write.mode("overwrite").parquet(folder.format(epoch))

    changes = spark.readStream.schema(CHANGES_DDL).parquet(changes_dir)
    return _run(changes, checkpoint_dir, available_now).foreachBatch(add).start()


def read_daily_totals(spark: SparkSession, totals_dir: str) -> DataFrame:
    """Orders, lines, sales and quantity of every day that has lines, after the latest batch.

    Lines without a valid date have a row of their own; sums of only NULLs are NULL.
    """
    try:
        epochs = spark.read.parquet(totals_dir)
    except AnalysisException as exc:
        if exc.getCondition() not in ("UNABLE_TO_INFER_SCHEMA", "PATH_NOT_FOUND"):
            raise
        return spark.createDataFrame([], "order_date date, orders bigint, lines bigint, sales bigint, quantity bigint")
    latest = epochs.agg(F.max("epoch")).first()[0]
    return epochs.where((F.col("epoch") == latest) & (F.col("lines") > 0)).select(
        "order_date", "orders", "lines", *[F.when(F.col(f"{m}_lines") > 0, F.col(m)).alias(m) for m in ("sales", "quantity")]
    )
