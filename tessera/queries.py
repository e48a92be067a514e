"""Named warehouse queries over a folder of raw extracts.

Every function here takes ``(spark, source_dir)``, where ``source_dir`` holds
the six raw tables as ``<table>.parquet``, and returns a DataFrame. Building one can
run small jobs (hot keys, dense surrogate keys) before the result is asked for. They
compose the layer plans: cleaned tables from raw, the star schema from the
cleaned tables, checks and reports from either. The run time is fixed per
call (``as_of``) so that results are reproducible.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from .operators import profile
from .operators.checks import offending_rows
from .plans import behaviour, catalog, gold, loads, quality, silver, versions
from .schemas import RAW_TABLES, SILVER_DDL, column_names
from .settings import DEFAULT_AS_OF, MAX_TEXT_LENGTH, warehouse_root
from .sources.warehouse import Warehouse, new_run_id
from .sources.raw import RawTables


def raw_tables(spark: SparkSession, source_dir: str) -> RawTables:
    return RawTables(spark, source_dir)


class LazyTables(Mapping):
    """Tables built on first access, so a query pays only for the tables it uses.

    Some plans (validity intervals, surrogate keys) checkpoint while they are
    built; building them lazily keeps that work out of unrelated queries.
    """

    def __init__(self, builders: dict):
        self._builders = builders
        self._built: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._built:
            self._built[name] = self._builders[name]()
        return self._built[name]

    def __iter__(self):
        return iter(self._builders)

    def __len__(self) -> int:
        return len(self._builders)


def silver_tables(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> LazyTables:
    """The six cleaned tables keyed by the raw table they clean, built on access."""
    raw = raw_tables(spark, source_dir)
    return LazyTables(
        {name: (lambda n=name, plan=plan: plan(raw[n], as_of)) for name, plan in silver.SILVER_PLANS.items()}
    )


def star_schema(
    spark: SparkSession,
    source_dir: str,
    as_of: str = DEFAULT_AS_OF,
    product_attributes: tuple[str, ...] = (),
    customer_attributes: tuple[str, ...] = (),
) -> gold.StarSchema:
    return gold.build_star(silver_tables(spark, source_dir, as_of), product_attributes, customer_attributes)


# Cleaned layer ---------------------------------------------------------------


def silver_customers(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One newest record per CRM customer id, trimmed names, decoded codes."""
    return silver.silver_customers(raw_tables(spark, source_dir)["crm_cust_info"], as_of)


def silver_products(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """CRM product versions with split key, default cost, decoded line, rebuilt validity."""
    return silver.silver_products(raw_tables(spark, source_dir)["crm_prd_info"], as_of)


def silver_sales(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """CRM sales lines with parsed dates and repaired amount and unit price."""
    return silver.silver_sales(raw_tables(spark, source_dir)["crm_sales_details"], as_of)


def silver_demographics(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """ERP demographics without the NAS prefix, future birthdates or gender spellings."""
    return silver.silver_demographics(raw_tables(spark, source_dir)["erp_cust_az12"], as_of)


def silver_locations(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """ERP customer countries with dash-free ids and country names."""
    return silver.silver_locations(raw_tables(spark, source_dir)["erp_loc_a101"], as_of)


def silver_categories(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """ERP category lookup copied unchanged with a load stamp."""
    return silver.silver_categories(raw_tables(spark, source_dir)["erp_px_cat_g1v2"], as_of)


# Published layer -------------------------------------------------------------


def dim_customer(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Customer dimension with ERP enrichment and a dense surrogate key."""
    s = silver_tables(spark, source_dir, as_of)
    return gold.dim_customer(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"])


def dim_products(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Current products with category attributes and a dense surrogate key."""
    s = silver_tables(spark, source_dir, as_of)
    return gold.dim_products(s["crm_prd_info"], s["erp_px_cat_g1v2"])


def fact_sales(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Sales fact at order-line grain keyed by the dimensions' surrogate keys."""
    return star_schema(spark, source_dir, as_of).fact_sales


# Raw-layer checks ---------------------------------------------------------------


def _raw(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return raw_tables(spark, source_dir)[table]


def _raw_rule(spark: SparkSession, source_dir: str, table: str, rules, name: str) -> DataFrame:
    rule = next(r for r in rules if r.name == name)
    return offending_rows(_raw(spark, source_dir, table), rule)


def customer_id_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw CRM customer ids that repeat or are NULL, with row counts."""
    return quality.customer_id_duplicates(_raw(spark, source_dir, "crm_cust_info"))


def customer_name_whitespace(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw CRM customer rows whose first or last name has outer spaces."""
    return _raw_rule(spark, source_dir, "crm_cust_info", quality.customer_row_rules(), "customer_name_whitespace")


def customer_key_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw CRM customer numbers held by more than one customer id."""
    return quality.customer_key_conflicts(_raw(spark, source_dir, "crm_cust_info"))


def coded_value_domains_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw values, with counts, of every coded column."""
    return quality.coded_domains(raw_tables(spark, source_dir))


def product_id_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product version ids that repeat or are NULL, with row counts."""
    return quality.product_id_duplicates(_raw(spark, source_dir, "crm_prd_info"))


def product_category_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product row count per derived category id missing from the category lookup."""
    raw = raw_tables(spark, source_dir)
    return quality.product_category_orphans(raw["crm_prd_info"], raw["erp_px_cat_g1v2"])


def product_name_whitespace(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product versions whose name has outer spaces."""
    return _raw_rule(spark, source_dir, "crm_prd_info", quality.raw_product_row_rules(), "product_name_whitespace")


def product_cost_violations_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw product versions with a missing or negative cost."""
    return _raw_rule(spark, source_dir, "crm_prd_info", quality.raw_product_row_rules(), "product_cost_violations_bronze")


def product_interval_violations_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw product versions whose recorded end precedes their start."""
    return _raw_rule(
        spark, source_dir, "crm_prd_info", quality.raw_product_row_rules(), "product_interval_violations_bronze"
    )


def category_whitespace(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category lookup rows whose group, subcategory or flag has outer spaces."""
    return _raw_rule(spark, source_dir, "erp_px_cat_g1v2", quality.category_row_rules("bronze"), "category_whitespace")


def demographics_key_pattern_bronze(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Raw ERP demographic rows whose customer number carries the NAS prefix."""
    return _raw_rule(
        spark, source_dir, "erp_cust_az12", quality.demographics_row_rules("bronze", as_of), "demographics_key_pattern_bronze"
    )


def demographics_future_birthdates(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Raw ERP demographic rows whose birthdate lies after the run time."""
    return _raw_rule(
        spark, source_dir, "erp_cust_az12", quality.demographics_row_rules("bronze", as_of), "demographics_future_birthdates"
    )


def locations_key_pattern(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw ERP location rows whose customer number contains a dash."""
    return _raw_rule(spark, source_dir, "erp_loc_a101", quality.location_row_rules("bronze"), "locations_key_pattern")


def sales_order_number_whitespace(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales lines whose order number has outer spaces."""
    return _raw_rule(spark, source_dir, "crm_sales_details", quality.raw_sales_row_rules(), "sales_order_number_whitespace")


def sales_orphan_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales lines whose product number matches no product of the master."""
    raw = raw_tables(spark, source_dir)
    return quality.sales_orphan_products(raw["crm_sales_details"], raw["crm_prd_info"])


def sales_orphan_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales lines whose customer id matches no CRM customer."""
    raw = raw_tables(spark, source_dir)
    return quality.sales_orphan_customers(raw["crm_sales_details"], raw["crm_cust_info"])


def sales_duplicate_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw sales lines repeated exactly, with their copy counts."""
    return quality.sales_duplicate_lines(_raw(spark, source_dir, "crm_sales_details"))


def sales_date_sentinels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Line count per zero or negative order-date placeholder."""
    return quality.sales_date_sentinels(_raw(spark, source_dir, "crm_sales_details"))


def sales_date_format_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw sales lines whose integer order date cannot be yyyyMMdd."""
    return _raw_rule(spark, source_dir, "crm_sales_details", quality.raw_sales_row_rules(), "sales_date_format_violations")


def sales_date_bounds_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw sales lines whose integer order date lies outside 1990-01-01..2050-01-01."""
    return _raw_rule(spark, source_dir, "crm_sales_details", quality.raw_sales_row_rules(), "sales_date_bounds_bronze")


def sales_event_order_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw sales lines ordered after their ship or due date."""
    return _raw_rule(spark, source_dir, "crm_sales_details", quality.raw_sales_row_rules(), "sales_event_order_bronze")


def sales_measure_violations_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw sales lines breaking amount = quantity x price or with a bad measure."""
    return _raw_rule(spark, source_dir, "crm_sales_details", quality.raw_sales_row_rules(), "sales_measure_violations_bronze")


# Cleaned-layer checks -------------------------------------------------------------


def _silver_rule(df: DataFrame, rules, name: str) -> DataFrame:
    return offending_rows(df, next(r for r in rules if r.name == name))


def coded_value_domains_silver(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Cleaned values, with counts, of every coded column."""
    return quality.coded_domains(silver_tables(spark, source_dir, as_of))


def product_cost_violations_silver(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Cleaned product versions whose cost is still negative."""
    return _silver_rule(silver_products(spark, source_dir, as_of), quality.clean_product_row_rules(), "product_cost_violations_silver")


def product_interval_violations_silver(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Cleaned product versions whose rebuilt end precedes their start."""
    return _silver_rule(
        silver_products(spark, source_dir, as_of), quality.clean_product_row_rules(), "product_interval_violations_silver"
    )


def demographics_key_pattern_silver(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Cleaned demographic rows whose customer number still starts with NAS."""
    return _silver_rule(
        silver_demographics(spark, source_dir, as_of),
        quality.demographics_row_rules("silver", as_of),
        "demographics_key_pattern_silver",
    )


def sales_date_bounds_silver(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Cleaned sales lines whose order date lies outside 1990-01-01..2050-01-01."""
    return _silver_rule(silver_sales(spark, source_dir, as_of), quality.clean_sales_row_rules(), "sales_date_bounds_silver")


def sales_event_order_silver(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Cleaned sales lines ordered after their ship or due date."""
    return _silver_rule(silver_sales(spark, source_dir, as_of), quality.clean_sales_row_rules(), "sales_event_order_silver")


def sales_measure_violations_silver(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Cleaned sales lines still breaking the measure rules after repair."""
    return _silver_rule(
        silver_sales(spark, source_dir, as_of), quality.clean_sales_row_rules(), "sales_measure_violations_silver"
    )


def late_arriving_orders(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Orders dated before an earlier-numbered order, with the days they arrived late."""
    return quality.late_arriving_orders(silver_sales(spark, source_dir, as_of), as_of)


def erp_orphan_customers(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Cleaned ERP rows whose customer number matches no CRM customer."""
    s = silver_tables(spark, source_dir, as_of)
    return quality.erp_orphan_customers(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"])


def gender_source_conflicts(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Distinct disagreeing (CRM, ERP) gender pairs of matched customers."""
    s = silver_tables(spark, source_dir, as_of)
    return quality.gender_source_conflicts(s["crm_cust_info"], s["erp_cust_az12"])


# Published-layer checks -----------------------------------------------------------


def _customers(spark: SparkSession, source_dir: str, as_of: str) -> DataFrame:
    """Rows of the customer dimension without their keys, for checks that need no numbering."""
    s = silver_tables(spark, source_dir, as_of)
    return gold.integrate_customers(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"])


def dim_customer_gender_domain(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Gender values of the customer dimension with counts."""
    return quality.dim_customer_gender_domain(_customers(spark, source_dir, as_of))


def star_integrity_orphans(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Fact lines referencing no product or no customer."""
    return quality.star_integrity_orphans(fact_sales(spark, source_dir, as_of))


def product_join_fanout(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Product numbers held by several product dimension rows."""
    s = silver_tables(spark, source_dir, as_of)
    return quality.product_join_fanout(gold.current_products_with_category(s["crm_prd_info"], s["erp_px_cat_g1v2"]))


def customer_join_fanout(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Customer ids held by several customer dimension rows."""
    return quality.customer_join_fanout(_customers(spark, source_dir, as_of))


# Suites ---------------------------------------------------------------------------


def profile_bronze(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Violation count of every raw-layer rule."""
    return quality.profile_bronze(raw_tables(spark, source_dir), as_of).summary


def validate_silver(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Violation count of every cleaned-layer rule."""
    return quality.validate_silver(silver_tables(spark, source_dir, as_of), as_of).summary


def validate_gold(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Violation count of every published-layer rule."""
    return quality.validate_gold(star_schema(spark, source_dir, as_of)).summary


# Reports ------------------------------------------------------------------------


def product_versions_asof(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Every sales line with the product version valid on its order date."""
    s = silver_tables(spark, source_dir, as_of)
    return versions.product_versions_asof(s["crm_sales_details"], s["crm_prd_info"])


def report_product_profit(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Profit and margin per product, each line charged the cost valid on its order date."""
    return versions.report_product_profit(product_versions_asof(spark, source_dir, as_of))


# Profiles and catalog ---------------------------------------------------------------


def approx_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count, NULL count and estimated distinct count of every raw column."""
    raw = raw_tables(spark, source_dir)
    parts = [profile.column_profile(raw[t], t) for t in RAW_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def overlong_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw string values longer than the warehouse's 50-character text limit."""
    raw = raw_tables(spark, source_dir)
    parts = [profile.overlong_values(raw[t], t, MAX_TEXT_LENGTH) for t in RAW_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _cleaned_values(spark: SparkSession, source_dir: str, as_of: str) -> dict[str, DataFrame]:
    """The six cleaned tables without their load stamp."""
    return {name: df.drop("dwh_create_date") for name, df in silver_tables(spark, source_dir, as_of).items()}


def customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every state a customer's CRM record went through, with its validity dates."""
    return behaviour.customer_history(raw_tables(spark, source_dir)["crm_cust_info"])


def reorder_survival(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """How long customers take to order again, counting those who have not yet done so."""
    return behaviour.reorder_survival(silver_sales(spark, source_dir, as_of), as_of[:10])


def measure_drift(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Monthly distributions of amount, quantity and price, and how far each moved."""
    return behaviour.measure_drift(silver_sales(spark, source_dir, as_of))


def column_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Columns and types of every raw table as stored, and of every cleaned and published table."""
    stored = {t: spark.read.parquet(f"{source_dir.rstrip('/')}/{t}.parquet") for t in RAW_TABLES}
    return catalog.column_catalog(spark, stored)


# Loads --------------------------------------------------------------------------


def _warehouse(spark: SparkSession, root: str | None = None) -> Warehouse:
    return Warehouse(spark, root or warehouse_root(spark))


def load_silver(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF, root: str | None = None) -> DataFrame:
    """Rebuild the six cleaned tables from the raw tables of ``source_dir``: (table_name, rows)."""
    written = loads.load_silver(spark, _warehouse(spark, root), as_of, raw=raw_tables(spark, source_dir))
    return loads.layer_counts(spark, written)


def load_gold(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF, root: str | None = None) -> DataFrame:
    """Clean the raw tables, then publish dimensions and fact of one run: (table_name, rows)."""
    wh = _warehouse(spark, root)
    run = new_run_id()
    loads.load_silver(spark, wh, as_of, raw=raw_tables(spark, source_dir), run_id=run)
    return loads.layer_counts(spark, loads.load_gold(spark, wh, run_id=run, silver_run=run))


def load_run_log(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF, root: str | None = None) -> DataFrame:
    """Refresh the cleaned and published layers from ``source_dir`` and return the warehouse's run log."""
    wh = _warehouse(spark, root)
    run = new_run_id()
    loads.load_silver(spark, wh, as_of, raw=raw_tables(spark, source_dir), run_id=run)
    loads.load_gold(spark, wh, run_id=run, silver_run=run)
    return loads.run_log_of(wh)


def append_load_sales(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF, root: str | None = None) -> DataFrame:
    """The appending loader run twice into a new, empty target: every cleaned line appears twice.

    Shows why the full-refresh loaders exist: inserting without truncating
    adds another copy of the data on every run.
    """
    target = f"{(root or warehouse_root(spark)).rstrip('/')}/append_target/run={new_run_id()}"
    columns = column_names(SILVER_DDL["crm_sales_details"])
    cleaned = silver_sales(spark, source_dir, as_of)
    for _ in range(2):
        loads.append_load(cleaned, target, columns)
    return spark.read.parquet(target).select(*columns)
