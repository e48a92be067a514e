"""Named data-quality checks and the three layer suites.

Raw-layer checks find the defects cleaning must fix; cleaned-layer checks
run after a load (some violations are expected to remain, e.g. a zero price
wipes a good amount); published-layer checks guard the star schema. Each
named check returns its offending rows; a suite returns one row per rule
(``rule, violations, passed``) and keeps each rule's rows available by name.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import cleanse as C
from ..functions import predicates as P
from ..operators.checks import (
    RowRule,
    check_join_fanout,
    check_primary_key,
    coded_value_domains,
    count_row_rules,
    count_rows,
    offending_rows,
    orphan_counts,
    sentinel_counts,
    with_passed,
)
from ..operators.joins import orphan_rows
from ..operators.modeling import check_star_integrity, source_conflicts
from ..operators.ordering import running_max_before
from ..schemas import BRONZE_DDL, SILVER_DDL, column_names
from ..settings import (
    DEFAULT_AS_OF,
    DEMOGRAPHICS_ID_PREFIX,
    GENDER_DOMAIN,
    LOCATION_ID_SEPARATOR,
    MAINTENANCE_DOMAIN,
    ORDER_DATE_MAX,
    ORDER_DATE_MAX_INT,
    ORDER_DATE_MIN,
    ORDER_DATE_MIN_INT,
)
from .catalog import CATALOG_DDL, schema_rows

RAW_SALES_COLUMNS = column_names(BRONZE_DDL["crm_sales_details"])
RAW_CUSTOMER_COLUMNS = column_names(BRONZE_DDL["crm_cust_info"])
CLEAN_SALES_COLUMNS = [c for c in column_names(SILVER_DDL["crm_sales_details"]) if c != "dwh_create_date"]
FACT_COLUMNS = [
    "order_number", "product_key", "customer_key", "order_date", "shipping_date",
    "due_date", "sales_amount", "quantity", "price",
]

# The coded columns whose values are listed by the domain checks.
CODED_COLUMNS = (
    ("crm_cust_info", "cst_marital_status"),
    ("crm_cust_info", "cst_gndr"),
    ("crm_prd_info", "prd_line"),
    ("erp_cust_az12", "gen"),
    ("erp_loc_a101", "cntry"),
    ("erp_px_cat_g1v2", "maintenance"),
)


def _order_date_shown() -> F.Column:
    """Integer order date with the 0 placeholder shown as NULL."""
    return F.nullif(F.col("sls_order_dt"), F.lit(0)).alias("sls_order_dt")


# Row rules ---------------------------------------------------------------------


def customer_row_rules() -> list[RowRule]:
    return [
        RowRule("customer_name_whitespace", lambda: P.has_outer_spaces("cst_firstname", "cst_lastname"), RAW_CUSTOMER_COLUMNS),
    ]


def raw_product_row_rules() -> list[RowRule]:
    return [
        RowRule("product_name_whitespace", lambda: P.has_outer_spaces("prd_nm"), ["prd_id", "prd_key", "prd_nm"]),
        RowRule("product_cost_violations_bronze", lambda: P.null_or_negative("prd_cost"), ["prd_id", "prd_key", "prd_cost"]),
        RowRule(
            "product_interval_violations_bronze",
            lambda: P.ends_before_start("prd_start_dt", "prd_end_dt"),
            ["prd_id", "prd_key", "prd_start_dt", "prd_end_dt"],
        ),
    ]


def clean_product_row_rules() -> list[RowRule]:
    return [
        RowRule("product_name_whitespace", lambda: P.has_outer_spaces("prd_nm"), ["prd_id", "prd_key", "prd_nm"]),
        RowRule("product_cost_violations_silver", lambda: P.negative("prd_cost"), ["prd_id", "prd_key", "prd_cost"]),
        RowRule(
            "product_interval_violations_silver",
            lambda: P.ends_before_start("prd_start_dt", "prd_end_dt"),
            ["prd_id", "cat_id", "prd_key", "prd_start_dt", "prd_end_dt"],
        ),
    ]


def raw_sales_row_rules() -> list[RowRule]:
    return [
        RowRule("sales_order_number_whitespace", lambda: P.has_outer_spaces("sls_ord_num"), RAW_SALES_COLUMNS),
        RowRule("sales_date_format_violations", lambda: P.int_date_malformed("sls_order_dt"), ["sls_ord_num", _order_date_shown()]),
        RowRule(
            "sales_date_bounds_bronze",
            lambda: P.outside_bounds("sls_order_dt", ORDER_DATE_MIN_INT, ORDER_DATE_MAX_INT),
            ["sls_ord_num", _order_date_shown()],
        ),
        RowRule(
            "sales_event_order_bronze",
            lambda: P.event_out_of_order("sls_order_dt", "sls_ship_dt", "sls_due_dt"),
            RAW_SALES_COLUMNS,
        ),
        RowRule(
            "sales_measure_violations_bronze",
            lambda: P.measure_broken("sls_sales", "sls_quantity", "sls_price"),
            ["sls_ord_num", "sls_sales", "sls_quantity", "sls_price"],
        ),
    ]


def clean_sales_row_rules() -> list[RowRule]:
    return [
        RowRule("sales_order_number_whitespace", lambda: P.has_outer_spaces("sls_ord_num"), CLEAN_SALES_COLUMNS),
        RowRule(
            "sales_date_bounds_silver",
            lambda: P.outside_bounds("sls_order_dt", F.lit(ORDER_DATE_MIN).cast("date"), F.lit(ORDER_DATE_MAX).cast("date")),
            CLEAN_SALES_COLUMNS,
        ),
        RowRule(
            "sales_event_order_silver",
            lambda: P.event_out_of_order("sls_order_dt", "sls_ship_dt", "sls_due_dt"),
            CLEAN_SALES_COLUMNS,
        ),
        RowRule(
            "sales_measure_violations_silver",
            lambda: P.measure_broken("sls_sales", "sls_quantity", "sls_price"),
            ["sls_ord_num", "sls_sales", "sls_quantity", "sls_price"],
        ),
    ]


def demographics_row_rules(layer: str, as_of: str) -> list[RowRule]:
    cols = ["cid", "bdate", "gen"]
    rules = [RowRule(f"demographics_key_pattern_{layer}", lambda: P.starts_with("cid", DEMOGRAPHICS_ID_PREFIX), cols)]
    if layer == "bronze":
        rules.append(RowRule("demographics_future_birthdates", lambda: P.after("bdate", as_of), cols))
    else:
        rules.append(RowRule("demographics_future_birthdates_silver", lambda: P.after("bdate", as_of), cols))
        rules.append(RowRule("demographics_gender_domain", lambda: P.outside_domain("gen", GENDER_DOMAIN), cols))
    return rules


def location_row_rules(layer: str) -> list[RowRule]:
    name = "locations_key_pattern" if layer == "bronze" else "locations_dash"
    return [RowRule(name, lambda: P.contains("cid", LOCATION_ID_SEPARATOR), ["cid", "cntry"])]


def category_row_rules(layer: str) -> list[RowRule]:
    rules = [
        RowRule(
            "category_whitespace",
            lambda: P.has_outer_spaces("cat", "subcat", "maintenance"),
            ["id", "cat", "subcat", "maintenance"],
        )
    ]
    if layer == "silver":
        rules.append(
            RowRule(
                "category_maintenance_domain",
                lambda: P.outside_domain("maintenance", MAINTENANCE_DOMAIN),
                ["id", "cat", "subcat", "maintenance"],
            )
        )
    return rules


# Grouped and cross-table checks -----------------------------------------------------


def customer_id_duplicates(customers: DataFrame) -> DataFrame:
    """Customer ids that repeat or are NULL, with row counts."""
    return check_primary_key(customers, ["cst_id"])


def customer_key_conflicts(customers: DataFrame) -> DataFrame:
    """Customer numbers held by more than one customer id, with the number of ids.

    ERP data joins on the customer number, so such a number hands its
    birthdate, gender and country to every id that holds it. The (number, id)
    pairs are made distinct first, with partial aggregation, so even a
    number repeated on a third of all rows costs one row per map task.
    """
    pairs = customers.where(F.col("cst_key").isNotNull() & F.col("cst_id").isNotNull()).select("cst_key", "cst_id").distinct()
    return pairs.groupBy("cst_key").agg(F.count(F.lit(1)).alias("ids")).where(F.col("ids") > 1)


def product_id_duplicates(products: DataFrame) -> DataFrame:
    """Product version ids that repeat or are NULL, with row counts."""
    return check_primary_key(products, ["prd_id"])


def product_category_orphans(products: DataFrame, categories: DataFrame, key_is_raw: bool = True) -> DataFrame:
    """Row count per derived category id that the category lookup lacks."""
    key = C.category_id_of_key("prd_key") if key_is_raw else F.col("cat_id")
    return orphan_counts(products, key, "cat_id", categories, "id")


def sales_orphan_products(sales: DataFrame, products: DataFrame, key_is_raw: bool = True) -> DataFrame:
    """Sales lines whose product number is in no product row of the master."""
    numbers = products.select((C.product_number_of_key("prd_key") if key_is_raw else F.col("prd_key")).alias("__pn"))
    return orphan_rows(sales, "sls_prd_key", numbers, "__pn")


def sales_orphan_customers(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Sales lines whose customer id is in no customer row of the master."""
    return orphan_rows(sales, "sls_cust_id", customers.select(F.col("cst_id").alias("__cid")), "__cid")


def sales_duplicate_lines(sales: DataFrame) -> DataFrame:
    """Sales lines that occur more than once, identical in every column, with their copy counts.

    Lines have no line number, so a re-sent line is indistinguishable from
    its original; this sizes how much re-sending inflates the fact. A grouped
    count with map-side partial aggregation, so even a huge group of copies
    reaches its reducer as one row per map task.
    """
    return (
        sales.groupBy(*RAW_SALES_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def late_arriving_orders(clean_sales: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Orders dated earlier than an order with a smaller order number, with how late they are.

    Order numbers are issued in sequence, so an order whose date lies before
    the latest date of all earlier-numbered orders arrived late (it was
    backdated or delivered late). One row per such order: its date (the
    earliest of its lines), the latest earlier date and the days between.
    This is the lateness a streaming job's watermark has to tolerate. Only
    plausible dates take part (from 1990-01-01 up to the run time), so one
    far-future typo cannot make every later order look late. The running
    maximum is computed without gathering the orders in one task.
    """
    plausible = F.col("sls_order_dt").between(F.lit(ORDER_DATE_MIN).cast("date"), F.lit(as_of).cast("date"))
    orders = (
        clean_sales.where(F.col("sls_ord_num").isNotNull() & plausible)
        .groupBy(F.trim("sls_ord_num").alias("order_number"))
        .agg(F.min("sls_order_dt").alias("order_date"))
    )
    ranked = running_max_before(orders, [F.col("order_number").asc()], "order_date", "latest_earlier_order_date")
    return ranked.where(F.col("latest_earlier_order_date") > F.col("order_date")).select(
        "order_number",
        "order_date",
        "latest_earlier_order_date",
        F.datediff("latest_earlier_order_date", "order_date").alias("days_late"),
    )


def sales_date_sentinels(sales: DataFrame) -> DataFrame:
    """Line count per order-date placeholder value (zero or negative)."""
    return sentinel_counts(sales, "sls_order_dt")


def erp_orphan_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Cleaned ERP rows whose customer number matches no CRM customer number."""
    crm = customers.select(F.col("cst_key").alias("__ck"))
    parts = []
    for source, df in (("erp_cust_az12", demographics), ("erp_loc_a101", locations)):
        rows = orphan_rows(df.select("cid"), "cid", crm, "__ck")
        parts.append(rows.select(F.lit(source).alias("source"), "cid"))
    return parts[0].unionByName(parts[1])


def gender_source_conflicts(customers: DataFrame, demographics: DataFrame) -> DataFrame:
    """Distinct (CRM gender, ERP gender) pairs that disagree for the same customer."""
    crm = customers.select("cst_key", F.col("cst_gndr").alias("crm_gender"))
    erp = demographics.select("cid", F.col("gen").alias("erp_gender"))
    return source_conflicts(crm, erp, "cst_key", "cid", "crm_gender", "erp_gender")


def coded_domains(tables: dict[str, DataFrame]) -> DataFrame:
    """Value counts of every coded column of the given layer's tables."""
    return coded_value_domains([(t, tables[t], c) for t, c in CODED_COLUMNS])


def dim_customer_gender_domain(dim_customer: DataFrame) -> DataFrame:
    """Gender values of the customer dimension with row counts."""
    return dim_customer.groupBy("gender").agg(F.count(F.lit(1)).alias("rows"))


def star_integrity_orphans(fact: DataFrame) -> DataFrame:
    """Fact lines without a product key or a customer key, naming which is missing."""
    return check_star_integrity(fact.select(*FACT_COLUMNS), {"product_key": "product", "customer_key": "customer"})


def product_join_fanout(dim_products: DataFrame) -> DataFrame:
    """Product numbers held by more than one product dimension row."""
    return check_join_fanout(dim_products, "product_number")


def customer_join_fanout(dim_customer: DataFrame) -> DataFrame:
    """Customer ids held by more than one customer dimension row."""
    return check_join_fanout(dim_customer, "customer_id")


def key_density_rows(dim: DataFrame, key: str) -> DataFrame:
    """Dimension rows whose surrogate key is NULL, repeated, or outside 1..row count."""
    total = dim.count()
    repeated = dim.groupBy(F.col(key).alias("__k")).agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") > 1)
    flagged = dim.join(repeated, F.col(key) == F.col("__k"), "left")
    bad = F.col(key).isNull() | (F.col(key) < 1) | (F.col(key) > F.lit(total)) | F.col("__n").isNotNull()
    return flagged.where(bad).drop("__k", "__n")


def key_density(dim: DataFrame, key: str, rule: str) -> DataFrame:
    """(rule, violations): dimension rows whose key is NULL, repeated or outside 1..N."""
    total = dim.count()
    per_key = dim.groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
    bad = F.col(key).isNull() | (F.col(key) < 1) | (F.col(key) > F.lit(total)) | (F.col("__n") > 1)
    return per_key.agg(F.coalesce(F.sum(F.when(bad, F.col("__n"))), F.lit(0)).cast("long").alias("violations")).select(
        F.lit(rule).alias("rule"), "violations"
    )


# Suites ---------------------------------------------------------------------------


@dataclass
class QualityReport:
    """Result of a suite: the per-rule summary, each rule's rows, and a value listing."""

    summary: DataFrame
    listing: DataFrame | None = None
    _rows: dict[str, Callable[[], DataFrame]] = field(default_factory=dict)

    @property
    def rules(self) -> list[str]:
        return list(self._rows)

    def violations(self, rule: str) -> DataFrame:
        """The offending rows of one rule, as the same-named check returns them."""
        return self._rows[rule]()


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _row_rule_part(df: DataFrame, rules: list[RowRule], rows: dict) -> DataFrame:
    for r in rules:
        rows[r.name] = (lambda d=df, rr=r: offending_rows(d, rr))
    return count_row_rules(df, rules)


def _grouped_part(name: str, builder: Callable[[], DataFrame], rows: dict) -> DataFrame:
    rows[name] = builder
    return count_rows(builder(), name)


def _orphan_part(name: str, lines: DataFrame, key: str, parent: DataFrame, parent_key, builder, rows: dict) -> DataFrame:
    """Number of orphan lines, from line counts per key: only the key column is read and shuffled."""
    rows[name] = builder
    counts = orphan_counts(lines, F.col(key), "__key", parent.select(parent_key.alias("__parent")), "__parent")
    total = F.coalesce(F.sum("rows"), F.lit(0)).cast("long")
    return counts.agg(total.alias("violations")).select(F.lit(name).alias("rule"), "violations")


def profile_bronze(raw, as_of: str = DEFAULT_AS_OF) -> QualityReport:
    """Every raw-layer rule with its violation count, plus the raw coded-value listing.

    Row rules of a table are fused into one aggregation, so each raw table is
    scanned once for them; grouped and cross-table rules add one aggregation
    or anti join each. The union is one Spark job.
    """
    cust, prd, sales = raw["crm_cust_info"], raw["crm_prd_info"], raw["crm_sales_details"]
    demo, loc, cat = raw["erp_cust_az12"], raw["erp_loc_a101"], raw["erp_px_cat_g1v2"]
    rows: dict = {}
    parts = [
        _grouped_part("customer_id_duplicates", lambda: customer_id_duplicates(cust), rows),
        _row_rule_part(cust, customer_row_rules(), rows),
        _grouped_part("product_id_duplicates", lambda: product_id_duplicates(prd), rows),
        _grouped_part("product_category_orphans", lambda: product_category_orphans(prd, cat), rows),
        _row_rule_part(prd, raw_product_row_rules(), rows),
        _row_rule_part(sales, raw_sales_row_rules(), rows),
        _orphan_part(
            "sales_orphan_products", sales, "sls_prd_key", prd, C.product_number_of_key("prd_key"),
            lambda: sales_orphan_products(sales, prd), rows,
        ),
        _orphan_part(
            "sales_orphan_customers", sales, "sls_cust_id", cust, F.col("cst_id"),
            lambda: sales_orphan_customers(sales, cust), rows,
        ),
        _grouped_part("sales_date_sentinels", lambda: sales_date_sentinels(sales), rows),
        _row_rule_part(demo, demographics_row_rules("bronze", as_of), rows),
        _row_rule_part(loc, location_row_rules("bronze"), rows),
        _row_rule_part(cat, category_row_rules("bronze"), rows),
    ]
    return QualityReport(with_passed(_union(parts)), coded_domains(raw), rows)


def validate_silver(silver: dict[str, DataFrame], as_of: str = DEFAULT_AS_OF) -> QualityReport:
    """Every cleaned-layer rule with its violation count, plus the cleaned coded-value listing."""
    cust, prd, sales = silver["crm_cust_info"], silver["crm_prd_info"], silver["crm_sales_details"]
    demo, loc, cat = silver["erp_cust_az12"], silver["erp_loc_a101"], silver["erp_px_cat_g1v2"]
    rows: dict = {}
    customer_rules = [
        RowRule("customer_name_padding", lambda: P.has_outer_spaces("cst_firstname", "cst_lastname"), RAW_CUSTOMER_COLUMNS),
        RowRule("customer_gender_domain", lambda: P.outside_domain("cst_gndr", GENDER_DOMAIN), RAW_CUSTOMER_COLUMNS),
    ]
    parts = [
        _grouped_part("customer_id_repeats", lambda: customer_id_duplicates(cust), rows),
        _row_rule_part(cust, customer_rules, rows),
        _grouped_part("product_id_duplicates", lambda: product_id_duplicates(prd), rows),
        _grouped_part("product_category_orphans", lambda: product_category_orphans(prd, cat, key_is_raw=False), rows),
        _row_rule_part(prd, clean_product_row_rules(), rows),
        _row_rule_part(sales, clean_sales_row_rules(), rows),
        _orphan_part(
            "sales_orphan_products", sales, "sls_prd_key", prd, F.col("prd_key"),
            lambda: sales_orphan_products(sales, prd, key_is_raw=False), rows,
        ),
        _orphan_part(
            "sales_orphan_customers", sales, "sls_cust_id", cust, F.col("cst_id"),
            lambda: sales_orphan_customers(sales, cust), rows,
        ),
        _row_rule_part(demo, demographics_row_rules("silver", as_of), rows),
        _row_rule_part(loc, location_row_rules("silver"), rows),
        _row_rule_part(cat, category_row_rules("silver"), rows),
    ]
    return QualityReport(with_passed(_union(parts)), coded_domains(silver), rows)


def validate_gold(star) -> QualityReport:
    """Gender labels, star integrity, dimension fan-out and surrogate-key density.

    The listing is the column catalog of the three tables.
    """
    dim_c, dim_p, fact = star.dim_customer, star.dim_products, star.fact_sales
    rows: dict = {}
    gender_rule = RowRule("gender_domain", lambda: P.outside_domain("gender", GENDER_DOMAIN), [])
    parts = [
        _row_rule_part(dim_c, [gender_rule], rows),
        _grouped_part("star_integrity", lambda: star_integrity_orphans(fact), rows),
        _grouped_part("product_fanout", lambda: product_join_fanout(dim_p), rows),
        _grouped_part("customer_fanout", lambda: customer_join_fanout(dim_c), rows),
        key_density(dim_p, "product_key", "product_key_density"),
        key_density(dim_c, "customer_key", "customer_key_density"),
    ]
    rows["product_key_density"] = lambda: key_density_rows(dim_p, "product_key")
    rows["customer_key_density"] = lambda: key_density_rows(dim_c, "customer_key")
    columns = [row for table, df in star.as_dict().items() for row in schema_rows("gold", table, df.schema)]
    listing = dim_c.sparkSession.createDataFrame(columns, CATALOG_DDL)
    return QualityReport(with_passed(_union(parts)), listing, rows)
