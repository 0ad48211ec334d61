"""Named warehouse jobs.

Each job takes a Spark session and the folder holding the source tables (one Parquet
table per feed, ``<folder>/<feed>.parquet``) and returns a DataFrame. Jobs that only
compute are lazy; jobs that store tables write under a fresh folder inside the
session's shared scratch root (``spark.checkpoint.dir``) and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.plans import baskets as B
from strata.plans import checks as C
from strata.plans import reports as A
from strata.plans import gold as G
from strata.plans import silver as S
from strata.plans import warehouse as W
from strata.plans import drivers, forecast, offers
from strata.plans.customers import changes_by_file
from strata.sources.feeds import read_parquet_feed, read_table
from strata.sources.schemas import FEEDS, SILVER
from strata.sources.storage import enforce_text_limits, new_workspace, shared_root


class Layers:
    """Lazily built silver and gold tables of one run over a source folder.

    The gold tables are built once per instance, so the fact and any report use the
    same dimension keys.
    """

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir
        self._cache: dict[str, DataFrame] = {}

    def raw(self, name: str) -> DataFrame:
        return read_parquet_feed(self.spark, self.source_dir, name)

    def _get(self, name: str, build) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    @property
    def customers(self) -> DataFrame:
        return self._get("customers", lambda: S.clean_customers(self.raw("crm_cust_info")))

    @property
    def products(self) -> DataFrame:
        return self._get("products", lambda: S.clean_products(self.raw("crm_prd_info")))

    @property
    def sales(self) -> DataFrame:
        return self._get("sales", lambda: S.clean_sales(self.raw("crm_sales_details")))

    @property
    def demographics(self) -> DataFrame:
        return self._get("demographics", lambda: S.clean_demographics(self.raw("erp_cust_az12")))

    @property
    def locations(self) -> DataFrame:
        return self._get("locations", lambda: S.clean_locations(self.raw("erp_loc_a101")))

    @property
    def categories(self) -> DataFrame:
        return self._get("categories", lambda: S.copy_categories(self.raw("erp_px_cat_g1v2")))

    @property
    def dim_customers(self) -> DataFrame:
        return self._get(
            "dim_customers",
            lambda: G.build_dim_customers(self.customers, self.demographics, self.locations),
        )

    @property
    def dim_products(self) -> DataFrame:
        return self._get("dim_products", lambda: G.build_dim_products(self.products, self.categories))

    @property
    def fact_sales(self) -> DataFrame:
        return self._get(
            "fact_sales",
            lambda: G.build_fact_sales(self.sales, self.dim_products, self.dim_customers),
        )


# ---------------------------------------------------------------------------
# silver tables
# ---------------------------------------------------------------------------


def jobs_warehouse(spark: SparkSession) -> W.Warehouse:
    """The warehouse that single jobs share, in one folder under the session's shared scratch root."""
    return W.Warehouse(spark, f"{shared_root(spark)}/strata/jobs", S.DEFAULT_AS_OF, S.DEFAULT_LOAD_TIME)


def stored_silver(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """Replace a silver table of the jobs' warehouse with ``df`` and return the stored table."""
    return jobs_warehouse(spark).replace_table("silver", name, enforce_text_limits(df, SILVER[name], name))


def silver_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned CRM customers: one record per id (earliest creation), names trimmed, codes decoded."""
    return stored_silver(spark, "crm_cust_info", Layers(spark, source_dir).customers)


def silver_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned product versions: key split, cost defaulted, line decoded, end dates derived."""
    return stored_silver(spark, "crm_prd_info", Layers(spark, source_dir).products)


def silver_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned sales lines: integer dates parsed, amount and price repaired from the raw values."""
    return stored_silver(spark, "crm_sales_details", Layers(spark, source_dir).sales)


def silver_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned ERP demographics: ids aligned with CRM numbers, future birth dates blanked, gender decoded."""
    return stored_silver(spark, "erp_cust_az12", Layers(spark, source_dir).demographics)


def silver_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned ERP locations: id hyphens removed, country codes named, load time stamped."""
    return stored_silver(spark, "erp_loc_a101", Layers(spark, source_dir).locations)


def silver_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """ERP product categories, copied unchanged."""
    return stored_silver(spark, "erp_px_cat_g1v2", Layers(spark, source_dir).categories)


def current_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The current version of every raw product key (no end date)."""
    return S.current_products(Layers(spark, source_dir).products)


def business_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned sales lines under the business column names."""
    return S.business_names(Layers(spark, source_dir).sales)


# ---------------------------------------------------------------------------
# single cleansing rules
# ---------------------------------------------------------------------------


def drop_null_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw CRM customers that carry an id."""
    return S.drop_null_keys(Layers(spark, source_dir).raw("crm_cust_info"))


def trim_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw customer names with outer spaces removed."""
    return S.trim_names(Layers(spark, source_dir).raw("crm_cust_info"))


def decode_marital_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw marital-status codes next to their labels."""
    return S.marital_status_labels(Layers(spark, source_dir).raw("crm_cust_info"))


def decode_crm_gender(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw CRM gender codes next to their labels."""
    return S.crm_gender_labels(Layers(spark, source_dir).raw("crm_cust_info"))


def decode_product_line(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw product-line codes next to their labels."""
    return S.product_line_labels(Layers(spark, source_dir).raw("crm_prd_info"))


def decode_erp_gender(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw ERP gender values next to their labels."""
    return S.erp_gender_labels(Layers(spark, source_dir).raw("erp_cust_az12"))


def normalize_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw country values next to the cleaned country names."""
    return S.country_names(Layers(spark, source_dir).raw("erp_loc_a101"))


def derive_category_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw product keys next to their category ids."""
    return S.category_ids(Layers(spark, source_dir).raw("crm_prd_info"))


def derive_product_number(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw product keys next to the product numbers sales use."""
    return S.product_numbers(Layers(spark, source_dir).raw("crm_prd_info"))


def default_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw product costs next to the cost with NULL replaced by 0."""
    return S.default_costs(Layers(spark, source_dir).raw("crm_prd_info"))


def truncate_to_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw product start timestamps next to their dates."""
    return S.start_dates(Layers(spark, source_dir).raw("crm_prd_info"))


def parse_int_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw integer order, ship and due dates next to the parsed dates."""
    return S.parsed_sales_dates(Layers(spark, source_dir).raw("crm_sales_details"))


def repair_sales_amount(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw sales measures next to the repaired amount."""
    return S.repaired_amounts(Layers(spark, source_dir).raw("crm_sales_details"))


def repair_price(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw sales measures next to the repaired unit price."""
    return S.repaired_prices(Layers(spark, source_dir).raw("crm_sales_details"))


def strip_id_prefix(spark: SparkSession, source_dir: str) -> DataFrame:
    """ERP demographic ids next to the customer numbers they stand for."""
    return S.demographic_customer_numbers(Layers(spark, source_dir).raw("erp_cust_az12"))


def strip_id_separators(spark: SparkSession, source_dir: str) -> DataFrame:
    """ERP location ids next to the customer numbers they stand for."""
    return S.location_customer_numbers(Layers(spark, source_dir).raw("erp_loc_a101"))


def null_future_birthdates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw birth dates next to the checked birth dates."""
    return S.checked_birthdates(Layers(spark, source_dir).raw("erp_cust_az12"))


def dedup_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The kept raw record per customer id (earliest creation date)."""
    return S.dedup_customers(Layers(spark, source_dir).raw("crm_cust_info"))


def product_end_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product versions with the end date derived from the next version of the raw key."""
    return S.product_end_dates(Layers(spark, source_dir).raw("crm_prd_info"))


# ---------------------------------------------------------------------------
# joins, keys and the star schema
# ---------------------------------------------------------------------------


def join_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned customers with their matching ERP demographics rows."""
    w = Layers(spark, source_dir)
    return G.join_demographics(w.customers, w.demographics)


def join_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned customers with the country of their matching ERP location rows."""
    w = Layers(spark, source_dir)
    return G.join_location(w.customers, w.locations)


def join_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned product versions with their matching category rows."""
    w = Layers(spark, source_dir)
    return G.join_category(w.products, w.categories)


def resolve_gender(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer gender from CRM, falling back to ERP."""
    w = Layers(spark, source_dir)
    return G.resolve_gender(w.customers, w.demographics)


def customer_surrogate_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dense keys 1..N of the cleaned customers, by customer id."""
    return G.customer_surrogate_key(Layers(spark, source_dir).customers)


def product_surrogate_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dense keys 1..N of the current product versions, by start date and product number."""
    return G.product_surrogate_key(Layers(spark, source_dir).products)


def dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer dimension of the star schema."""
    return Layers(spark, source_dir).dim_customers


def dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The product dimension of the star schema."""
    return Layers(spark, source_dir).dim_products


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sales fact of the star schema."""
    return Layers(spark, source_dir).fact_sales


def lookup_product_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each sales line with the product key of its current product version."""
    w = Layers(spark, source_dir)
    return G.lookup_product_key(w.sales, w.dim_products)


def lookup_customer_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each sales line with its customer key."""
    w = Layers(spark, source_dir)
    return G.lookup_customer_key(w.sales, w.dim_customers)


# ---------------------------------------------------------------------------
# data-quality checks
# ---------------------------------------------------------------------------


def check_customer_pk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned customer ids that are NULL or repeated (empty on a correct build)."""
    return C.check_customer_pk(Layers(spark, source_dir).customers)


def check_raw_customer_pk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw customer ids that are NULL or repeated, before cleaning."""
    return C.check_customer_pk(Layers(spark, source_dir).raw("crm_cust_info"))


def check_name_spaces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned first names with outer spaces (empty on a correct build)."""
    return C.check_name_spaces(Layers(spark, source_dir).customers)


def check_raw_name_spaces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw first names with outer spaces."""
    return C.check_name_spaces(Layers(spark, source_dir).raw("crm_cust_info"))


def profile_gender_marital(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct gender and marital-status pairs of cleaned customers."""
    return C.profile_gender_marital(Layers(spark, source_dir).customers)


def check_product_pk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product version ids that are NULL or repeated."""
    return C.check_product_pk(Layers(spark, source_dir).products)


def check_product_name_spaces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product names with outer spaces."""
    return C.check_product_name_spaces(Layers(spark, source_dir).products)


def check_product_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product versions with a negative or missing cost."""
    return C.check_product_cost(Layers(spark, source_dir).products)


def profile_product_line(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct product-line labels."""
    return C.profile_product_line(Layers(spark, source_dir).products)


def check_product_date_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product versions that end before they start."""
    return C.check_product_date_order(Layers(spark, source_dir).products)


def check_raw_order_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw order dates outside 19000101..20500101 (0 shown as NULL)."""
    return C.check_raw_order_dates(Layers(spark, source_dir).raw("crm_sales_details"))


def check_sales_date_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales lines whose order date differs from the ship date (the check as originally written)."""
    return C.check_sales_date_order(Layers(spark, source_dir).sales)


def check_sales_date_order_intended(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales lines ordered after shipping or after the due date."""
    return C.check_sales_date_order_intended(Layers(spark, source_dir).sales)


def check_sales_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw measure triples that are missing, non-positive or whose amount differs from the quantity.

    This is the check as originally written (price left out).
    """
    return C.check_sales_consistency(Layers(spark, source_dir).raw("crm_sales_details"))


def check_sales_consistency_intended(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned measure triples that are missing, non-positive or inconsistent."""
    return C.check_sales_consistency_intended(Layers(spark, source_dir).sales)


def check_birthdate_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct implausible birth dates (before 1924 or after the as-of date)."""
    return C.check_birthdate_range(Layers(spark, source_dir).demographics)


def profile_erp_gender(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct cleaned ERP gender labels."""
    return C.profile_erp_gender(Layers(spark, source_dir).demographics)


def profile_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct cleaned countries, sorted."""
    return C.profile_country(Layers(spark, source_dir).locations)


def check_category_spaces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category rows with outer spaces in their text."""
    return C.check_category_spaces(Layers(spark, source_dir).categories)


def profile_maintenance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct maintenance flags."""
    return C.profile_maintenance(Layers(spark, source_dir).categories)


def check_customer_key_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer keys that occur more than once in the dimension."""
    return C.check_customer_key_unique(Layers(spark, source_dir).dim_customers)


def check_product_key_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product keys that occur more than once in the dimension."""
    return C.check_product_key_unique(Layers(spark, source_dir).dim_products)


def check_fact_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows without a matching customer or product."""
    w = Layers(spark, source_dir)
    return C.check_fact_orphans(w.fact_sales, w.dim_customers, w.dim_products)


def duplicate_sales_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw sales lines delivered more than once, with their copy counts."""
    return C.duplicate_sales_lines(Layers(spark, source_dir).raw("crm_sales_details"))


def sales_repair_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many raw sales lines each cleaning rule changed."""
    return C.sales_repair_audit(Layers(spark, source_dir).raw("crm_sales_details"))


def unknown_sales_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product numbers and customer ids in sales that the cleaned tables do not know."""
    w = Layers(spark, source_dir)
    return C.unknown_sales_keys(w.sales, w.products, w.customers)


def repeated_lookup_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated keys in the tables that the star schema searches, and the rows that they add."""
    w = Layers(spark, source_dir)
    return C.repeated_lookup_keys(w.customers, w.demographics, w.locations, w.products, w.categories, w.sales, w.dim_products, w.dim_customers)


# ---------------------------------------------------------------------------
# reports
# ---------------------------------------------------------------------------


def customer_behavior(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, sales, units and first/last order date per customer."""
    w = Layers(spark, source_dir)
    return A.customer_behavior(w.fact_sales, w.dim_customers)


def product_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales, units, margin and rank in category per current product."""
    w = Layers(spark, source_dir)
    return A.product_performance(w.fact_sales, w.dim_products)


def sales_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sales with change on the previous month and a running total."""
    return A.sales_trends(Layers(spark, source_dir).fact_sales)


def as_of_product_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each sales line matched to the product version valid on its order date."""
    w = Layers(spark, source_dir)
    return A.as_of_product_version(w.sales, w.products)


def customer_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active customers per first-purchase month and months since."""
    return A.customer_cohorts(Layers(spark, source_dir).sales)


def sales_by_country_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sales and buying customers per country."""
    w = Layers(spark, source_dir)
    return A.sales_by_country_month(w.fact_sales, w.dim_customers)


def category_sales_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales and units by category and subcategory with subtotals and a total."""
    w = Layers(spark, source_dir)
    return A.category_sales_rollup(w.fact_sales, w.dim_products)


def customer_match_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """How well CRM customer numbers line up with the ERP tables."""
    w = Layers(spark, source_dir)
    return A.customer_match_rates(w.customers, w.demographics, w.locations)


def top_customers_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three best customers by sales in each country, ties included."""
    w = Layers(spark, source_dir)
    return A.top_customers_by_country(A.customer_behavior(w.fact_sales, w.dim_customers), w.dim_customers)


def approx_distinct_customers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct buying customers per month."""
    return A.approx_distinct_customers_by_month(Layers(spark, source_dir).sales)


def approx_sales_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of line amounts per category."""
    w = Layers(spark, source_dir)
    return A.approx_sales_quantiles(w.fact_sales, w.dim_products)


def order_fulfilment_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shipping lead times per order month."""
    return A.order_fulfilment_times(Layers(spark, source_dir).sales)


def product_version_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Versions, categories, start dates and cost change per product number."""
    return A.product_version_history(Layers(spark, source_dir).products)


def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recency/frequency/monetary segments of the cleaned customers."""
    w = Layers(spark, source_dir)
    return A.customer_segments(w.sales, w.customers, w.locations)


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of products in the same order, with their lift."""
    return B.products_bought_together(Layers(spark, source_dir).sales)


def sales_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sales forecasts per category for 2024, next to the actual sales, and for 2025."""
    w = Layers(spark, source_dir)
    return forecast.sales_forecast(w.fact_sales, w.dim_products)


def customer_value_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast sales of every customer for 2024, next to the actual sales, and for 2025."""
    w = Layers(spark, source_dir)
    return forecast.customer_value_forecast(w.customers, w.sales)


def sales_change_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly sales changes per category, split by customers won, lost and kept."""
    w = Layers(spark, source_dir)
    return drivers.sales_change_drivers(w.fact_sales, w.dim_customers, w.dim_products)


def product_offers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five products for each customer to buy next, as of two dates."""
    w = Layers(spark, source_dir)
    return offers.product_offers(w.customers, w.sales, S.current_products(w.products))


# ---------------------------------------------------------------------------
# stored layers
# ---------------------------------------------------------------------------


def source_feeds(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The six raw feeds of a source folder, read with their declared schemas."""
    return {name: read_parquet_feed(spark, source_dir, name) for name in FEEDS}


def new_warehouse(spark: SparkSession) -> W.Warehouse:
    """An empty warehouse in a fresh folder under the session's shared scratch root."""
    return W.Warehouse(spark, new_workspace(spark, "warehouse"), S.DEFAULT_AS_OF, S.DEFAULT_LOAD_TIME)


def load_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the six feeds into the typed bronze tables, replacing their content; row counts."""
    return jobs_warehouse(spark).load_bronze(source_feeds(spark, source_dir))


def typed_bronze_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Create both layers with their declared columns, load bronze, and list its types and text limits."""
    wh = jobs_warehouse(spark)
    wh.create_silver()
    wh.load_bronze(source_feeds(spark, source_dir))
    return wh.layer_columns()


def load_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load bronze, then rebuild the six silver tables; row counts."""
    wh = jobs_warehouse(spark)
    wh.load_bronze(source_feeds(spark, source_dir))
    return wh.load_silver()


def publish_gold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load bronze and silver, then publish the star schema; row counts."""
    wh = jobs_warehouse(spark)
    wh.load_bronze(source_feeds(spark, source_dir))
    wh.load_silver()
    return wh.publish_gold()


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load all layers, then count the violations of every check."""
    wh = jobs_warehouse(spark)
    wh.load_bronze(source_feeds(spark, source_dir))
    wh.load_silver()
    wh.publish_gold()
    return wh.quality_report()


def refresh_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole refresh, bronze to quality report."""
    return jobs_warehouse(spark).refresh(source_feeds(spark, source_dir))


def load_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load bronze and silver as of now; the run's rows of the load log."""
    return W.Warehouse(spark, jobs_warehouse(spark).root).load_with_history(source_feeds(spark, source_dir))


def published_warehouse(spark: SparkSession, source_dir: str) -> W.Warehouse:
    """The jobs' warehouse with all layers loaded from the source folder."""
    wh = jobs_warehouse(spark)
    wh.load_bronze(source_feeds(spark, source_dir))
    wh.load_silver()
    wh.publish_gold()
    return wh


def refresh_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load all layers, then store the three reports from the published star schema."""
    return published_warehouse(spark, source_dir).refresh_reports()


def data_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load all layers, then profile every column of the silver tables and the star schema."""
    return published_warehouse(spark, source_dir).data_catalog()


def load_timestamp(spark: SparkSession, source_dir: str) -> DataFrame:
    """ERP locations stamped with the run's load time (as the silver location build does)."""
    raw = read_parquet_feed(spark, source_dir, "erp_loc_a101")
    return raw.select("cid", "cntry", S.load_stamp(S.DEFAULT_LOAD_TIME).alias("dwh_create_date"))


def full_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the raw sales table twice over; the stored table holds it exactly once."""
    wh = jobs_warehouse(spark)
    sales = read_parquet_feed(spark, source_dir, "crm_sales_details")
    wh.replace_table("bronze", "crm_sales_details", sales)
    return wh.replace_table("bronze", "crm_sales_details", sales)


# ---------------------------------------------------------------------------
# customer extracts
# ---------------------------------------------------------------------------


def parse_customer_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse the extract lines; rejected lines go to quarantine, accepted ones to bronze."""
    wh = new_warehouse(spark)
    wh.load_bronze(source_feeds(spark, source_dir), names=("crm_cust_info",))
    return wh.ingest_customer_extract(read_table(spark, source_dir, "feed_lines"))


def upsert_customers_from_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply the extract to the stored silver customers (twice: the second changes nothing)."""
    wh = new_warehouse(spark)
    wh.silver.write(Layers(spark, source_dir).customers, "crm_cust_info")
    lines = read_table(spark, source_dir, "feed_lines")
    wh.apply_customer_extract(lines)
    return wh.apply_customer_extract(lines)


def customer_changes_from_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """New, replaced and unchanged customers per delivery file."""
    return changes_by_file(Layers(spark, source_dir).customers, read_table(spark, source_dir, "delivery_lines"))
