"""Structured Streaming jobs over sales-line extracts arriving as files.

``start_clean_sales`` cleans each arriving line with the batch cleaning
projection (a stateless, per-line step) and appends it to a Parquet file
sink; the sink's commit log and the query checkpoint make each line land
exactly once across stops and restarts.

``start_rule_counts`` keeps running violation counts of the sales-line rules
in the streaming state store. Orphan rules join each micro-batch to the
distinct keys of the static product and customer masters (stream-static
left joins), checkpointed once when the stream starts. Each
micro-batch writes the complete counts under its epoch id, so a replayed
epoch overwrites its own output and readers take the latest epoch.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions import cleanse as C
from ..functions import predicates as P
from ..functions.predicates import violated
from ..plans.silver import silver_sales_columns
from ..schemas import BRONZE_DDL
from ..settings import DEFAULT_AS_OF, ORDER_DATE_MAX_INT, ORDER_DATE_MIN_INT, ensure_checkpoint_dir
from ..sources.csv import DATE_FORMAT, TIMESTAMP_FORMAT

# Rules counted by the streaming job, in report order.
STREAM_RULES = (
    "sales_order_number_whitespace",
    "sales_orphan_products",
    "sales_orphan_customers",
    "sales_date_format_violations",
    "sales_date_bounds_bronze",
    "sales_event_order_bronze",
    "sales_measure_violations_bronze",
)


def sales_line_stream(
    spark: SparkSession, source_dir: str, file_format: str = "csv", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Raw sales lines from files arriving in ``source_dir``, read with the declared schema."""
    reader = spark.readStream.schema(BRONZE_DDL["crm_sales_details"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_format == "csv":
        reader = (
            reader.option("header", True)
            .option("mode", "FAILFAST")
            .option("quote", '"')
            .option("escape", '"')
            .option("nullValue", "\u0000")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("dateFormat", DATE_FORMAT)
            .option("timestampNTZFormat", TIMESTAMP_FORMAT)
        )
        return reader.csv(source_dir)
    return reader.format(file_format).load(source_dir)


def start_clean_sales(
    spark: SparkSession,
    source_dir: str,
    sink_dir: str,
    checkpoint_dir: str,
    as_of: str = DEFAULT_AS_OF,
    file_format: str = "csv",
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Clean arriving sales lines and append each exactly once to a Parquet table."""
    lines = sales_line_stream(spark, source_dir, file_format, max_files_per_trigger)
    writer = (
        lines.select(*silver_sales_columns(as_of))
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start(sink_dir)


def read_clean_sales(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The cleaned lines committed so far (the sink's log hides uncommitted files)."""
    return spark.read.parquet(sink_dir)


def master_keys(products: DataFrame, customers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct non-NULL product numbers and customer ids of the static masters.

    Checkpointed once, so every micro-batch joins the same snapshot and reads
    it cheaply instead of re-scanning and re-aggregating the masters.
    """
    ensure_checkpoint_dir(products.sparkSession)
    product_numbers = (
        products.select(C.product_number_of_key("prd_key").alias("__pn")).where(F.col("__pn").isNotNull()).distinct()
    )
    customer_ids = customers.select(F.col("cst_id").alias("__cid")).where(F.col("__cid").isNotNull()).distinct()
    return product_numbers.checkpoint(eager=True), customer_ids.checkpoint(eager=True)


def rule_violations(lines: DataFrame, product_numbers: DataFrame, customer_ids: DataFrame) -> DataFrame:
    """One row (rule) per violated rule per line, orphans found against static master keys."""
    flagged = lines.join(product_numbers, F.col("sls_prd_key") == F.col("__pn"), "left").join(
        customer_ids, F.col("sls_cust_id") == F.col("__cid"), "left"
    )
    checks = {
        "sales_order_number_whitespace": P.has_outer_spaces("sls_ord_num"),
        "sales_orphan_products": F.col("sls_prd_key").isNotNull() & F.col("__pn").isNull(),
        "sales_orphan_customers": F.col("sls_cust_id").isNotNull() & F.col("__cid").isNull(),
        "sales_date_format_violations": P.int_date_malformed("sls_order_dt"),
        "sales_date_bounds_bronze": P.outside_bounds("sls_order_dt", ORDER_DATE_MIN_INT, ORDER_DATE_MAX_INT),
        "sales_event_order_bronze": P.event_out_of_order("sls_order_dt", "sls_ship_dt", "sls_due_dt"),
        "sales_measure_violations_bronze": P.measure_broken("sls_sales", "sls_quantity", "sls_price"),
    }
    names = [F.when(violated(cond), F.lit(rule)) for rule, cond in checks.items()]
    return flagged.select(F.explode(F.array_compact(F.array(*names))).alias("rule"))


def start_rule_counts(
    spark: SparkSession,
    source_dir: str,
    products: DataFrame,
    customers: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    file_format: str = "csv",
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Running violation counts per rule, kept in checkpointed streaming state."""
    lines = sales_line_stream(spark, source_dir, file_format, max_files_per_trigger)
    product_numbers, customer_ids = master_keys(products, customers)
    counts = (
        rule_violations(lines, product_numbers, customer_ids)
        .groupBy("rule")
        .agg(F.count(F.lit(1)).alias("violations"))
    )

    def write_epoch(batch: DataFrame, epoch_id: int) -> None:
        # One file, a row per rule: a reader finds an epoch whole or not at all.
        batch.repartition(1).write.mode("overwrite").parquet(f"{output_dir.rstrip('/')}/epoch={epoch_id:020d}")

    writer = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(write_epoch)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_rule_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Counts of the latest epoch, with every rule present (0 when never violated).

    A folder in which no epoch has finished yet gives zeros; one that is missing or
    cannot be read raises.
    """
    rules = spark.createDataFrame([(r,) for r in STREAM_RULES], "rule string")
    try:
        epochs = spark.read.parquet(output_dir)
        latest = epochs.agg(F.max("epoch").alias("__e"))
        current = epochs.join(latest, F.col("epoch") == F.col("__e")).select("rule", "violations")
    except AnalysisException as exc:
        if exc.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        current = spark.createDataFrame([], "rule string, violations bigint")
    return rules.join(current, "rule", "left").select(
        "rule", F.coalesce(F.col("violations"), F.lit(0)).cast("long").alias("violations")
    )
