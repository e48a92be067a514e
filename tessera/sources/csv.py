"""CSV extracts: typed bulk reading (and writing, for exporting tables as extracts).

Extracts carry a header line, comma-separated fields in schema order, fields
with a comma or double quote quoted with doubled quotes, an empty string as a
quoted empty field and NULL as an empty unquoted field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Written for NULL by nothing and read as NULL by nothing: with it, an empty
# unquoted field still reads as NULL while a quoted empty field stays ''.
_UNUSED_NULL_TOKEN = "\u0000"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
DATE_FORMAT = "yyyy-MM-dd"


def csv_ingest(
    spark: SparkSession,
    path: str,
    schema: str,
    strict: bool = True,
    multiline: bool = False,
) -> DataFrame:
    """Read an extract with its declared schema; never infers.

    The header line is skipped and columns bind by position (header names and
    their case are ignored); padding is kept. With ``strict`` a value that
    does not parse as its declared type fails every action on the result, also
    one that needs no or other columns. ``multiline`` allows quoted line breaks but stops the
    file from being split across tasks, so it is opt-in.
    """
    rows = (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", True)
        .option("mode", "FAILFAST" if strict else "PERMISSIVE")
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", _UNUSED_NULL_TOKEN)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("dateFormat", DATE_FORMAT)
        .option("timestampNTZFormat", TIMESTAMP_FORMAT)
        .option("multiLine", multiline)
        .csv(path)
    )
    # Always true, but needs every column, so Spark parses them all.
    return rows.where(F.bit_count(F.xxhash64(*rows.columns)) >= 0) if strict else rows


def write_csv_extract(df: DataFrame, path: str) -> None:
    """Write a table as a CSV extract in the format ``csv_ingest`` reads (CRLF line ends)."""
    (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("lineSep", "\r\n")
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("dateFormat", DATE_FORMAT)
        .option("timestampNTZFormat", TIMESTAMP_FORMAT)
        .csv(path)
    )
