"""Every job with a SQL statement of its result matches DuckDB on the sample tables.

The SQL (DuckDB dialect) sits next to each job's code; here it runs over the same
Parquet tables, registered as views under their table names.
"""

import pytest

from oracle import assert_same, data_dir
from strata import jobs
from strata.plans import checks, customers, drivers, gold, reports, silver, warehouse

SQL = {
    "silver_customers": silver.SILVER_CUSTOMERS_SQL,
    "silver_products": silver.SILVER_PRODUCTS_SQL,
    "silver_sales": silver.SILVER_SALES_SQL,
    "silver_demographics": silver.SILVER_DEMOGRAPHICS_SQL,
    "silver_locations": silver.SILVER_LOCATIONS_SQL,
    "silver_categories": silver.SILVER_CATEGORIES_SQL,
    "current_products": silver.CURRENT_PRODUCTS_SQL,
    "business_names": silver.BUSINESS_NAMES_SQL,
    "drop_null_keys": silver.DROP_NULL_KEYS_SQL,
    "trim_names": silver.TRIM_NAMES_SQL,
    "decode_marital_status": silver.MARITAL_STATUS_LABELS_SQL,
    "decode_crm_gender": silver.CRM_GENDER_LABELS_SQL,
    "decode_product_line": silver.PRODUCT_LINE_LABELS_SQL,
    "decode_erp_gender": silver.ERP_GENDER_LABELS_SQL,
    "normalize_country": silver.COUNTRY_NAMES_SQL,
    "derive_category_id": silver.CATEGORY_IDS_SQL,
    "derive_product_number": silver.PRODUCT_NUMBERS_SQL,
    "default_cost": silver.DEFAULT_COSTS_SQL,
    "truncate_to_date": silver.START_DATES_SQL,
    "parse_int_dates": silver.PARSED_SALES_DATES_SQL,
    "repair_sales_amount": silver.REPAIRED_AMOUNTS_SQL,
    "repair_price": silver.REPAIRED_PRICES_SQL,
    "strip_id_prefix": silver.DEMOGRAPHIC_CUSTOMER_NUMBERS_SQL,
    "strip_id_separators": silver.LOCATION_CUSTOMER_NUMBERS_SQL,
    "null_future_birthdates": silver.CHECKED_BIRTHDATES_SQL,
    "dedup_customers": silver.DEDUP_CUSTOMERS_SQL,
    "product_end_dates": silver.PRODUCT_END_DATES_SQL,
    "join_demographics": gold.JOIN_DEMOGRAPHICS_SQL,
    "join_location": gold.JOIN_LOCATION_SQL,
    "join_category": gold.JOIN_CATEGORY_SQL,
    "resolve_gender": gold.RESOLVE_GENDER_SQL,
    "customer_surrogate_key": gold.CUSTOMER_SURROGATE_KEY_SQL,
    "product_surrogate_key": gold.PRODUCT_SURROGATE_KEY_SQL,
    "dim_customers": gold.DIM_CUSTOMERS_SQL,
    "dim_products": gold.DIM_PRODUCTS_SQL,
    "fact_sales": gold.FACT_SALES_SQL,
    "lookup_product_key": gold.LOOKUP_PRODUCT_KEY_SQL,
    "lookup_customer_key": gold.LOOKUP_CUSTOMER_KEY_SQL,
    "parse_customer_extract": customers.PARSE_CUSTOMER_EXTRACT_SQL,
    "upsert_customers_from_extract": customers.UPSERT_CUSTOMERS_FROM_EXTRACT_SQL,
    "load_bronze": warehouse.LOAD_BRONZE_SQL,
    "typed_bronze_tables": warehouse.TYPED_BRONZE_TABLES_SQL,
    "load_silver": warehouse.LOAD_SILVER_SQL,
    "publish_gold": warehouse.PUBLISH_GOLD_SQL,
    "quality_report": warehouse.QUALITY_REPORT_SQL,
    "refresh_warehouse": warehouse.QUALITY_REPORT_SQL,
    "full_refresh": warehouse.FULL_REFRESH_SQL,
    "load_timestamp": silver.LOAD_TIMESTAMP_SQL,
    "refresh_reports": warehouse.REFRESH_REPORTS_SQL,
    "sales_change_drivers": drivers.SALES_CHANGE_DRIVERS_SQL,
}
for _module in (checks, reports):
    for _name in dir(_module):
        if _name.endswith("_SQL") and not _name.startswith("_") and hasattr(jobs, _name[:-4].lower()):
            SQL[_name[:-4].lower()] = getattr(_module, _name)

ORDERED = {"check_sales_consistency", "check_sales_consistency_intended", "profile_country"}
# the stored-layer jobs are slower; they run on the smallest sample only
STORED = {"load_bronze", "typed_bronze_tables", "load_silver", "publish_gold", "quality_report", "refresh_warehouse", "refresh_reports"}


@pytest.mark.parametrize("name", sorted(SQL))
def test_sample(spark, name):
    folder = data_dir("sf0.001")
    assert_same(getattr(jobs, name)(spark, folder), SQL[name], folder, ordered=name in ORDERED)


@pytest.mark.parametrize("name", sorted(set(SQL) - STORED))
def test_odd_rows(spark, name):
    folder = data_dir("odd")
    assert_same(getattr(jobs, name)(spark, folder), SQL[name], folder, ordered=name in ORDERED)
