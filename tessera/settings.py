"""Business constants of the warehouse model and small session helpers.

The label values below are the exact strings the cleaned and published layers
must carry; reports and downstream consumers compare against them.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Run time used when none is given; every run stamps one fixed value.
DEFAULT_AS_OF = "2026-01-01 00:00:00"

# Label for any code that is missing or not recognised.
UNKNOWN = "n/a"

# Code-to-label decodings used by the cleaned layer (codes compared after
# trimming spaces and upper-casing).
MARITAL_STATUS_LABELS = {"S": "Single", "M": "Married"}
GENDER_LABELS = {"F": "Female", "M": "Male"}
PRODUCT_LINE_LABELS = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}

# ERP gender spellings mapped to one label (compared after trim and upper-case).
GENDER_SYNONYMS = {"Female": ("F", "FEMALE"), "Male": ("M", "MALE")}

# ERP country codes mapped to names (compared after trim, case-sensitive).
COUNTRY_ALIASES = {"Germany": ("DE",), "United States": ("US", "USA")}

# Prefix carried by some ERP demographic customer numbers.
DEMOGRAPHICS_ID_PREFIX = "NAS"
# Separator that ERP location customer numbers carry and CRM numbers do not.
LOCATION_ID_SEPARATOR = "-"

# Allowed gender labels of the cleaned and published customer tables.
GENDER_DOMAIN = ("Male", "Female", UNKNOWN)
# Allowed maintenance flags of the category lookup.
MAINTENANCE_DOMAIN = ("Yes", "No")

# Plausible order-date range, inclusive, as yyyyMMdd integers and as dates.
ORDER_DATE_MIN_INT = 19900101
ORDER_DATE_MAX_INT = 20500101
ORDER_DATE_MIN = "1990-01-01"
ORDER_DATE_MAX = "2050-01-01"

# Length limit of every text column of the warehouse schema.
MAX_TEXT_LENGTH = 50


def shuffle_partitions(spark: SparkSession) -> int:
    """Current shuffle parallelism, used to size splits of hot keys and ranges."""
    value = spark.conf.get("spark.sql.shuffle.partitions", "200")
    try:
        return max(1, int(value))
    except ValueError:
        return 200


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the reliable checkpoint folder of the session, setting it if needed.

    Jobs that must not recompute a nondeterministic step (sampled range
    bounds, row positions) cut lineage with ``DataFrame.checkpoint``. The
    folder is ``spark.checkpoint.dir`` when the session names one (on a
    cluster, shared storage); otherwise a ``_checkpoints`` folder inside the
    warehouse root, which lives in Spark's warehouse directory.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    sc.setCheckpointDir(configured or warehouse_root(spark) + "/_checkpoints")
    return sc.getCheckpointDir()


def warehouse_root(spark: SparkSession) -> str:
    """Default folder of the layered warehouse: inside Spark's warehouse dir."""
    base = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
    return base.rstrip("/") + "/tessera"
