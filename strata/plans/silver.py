"""Silver layer: the six cleaned tables, and the single cleansing rules as queries.

Each build is one ``select`` over its bronze table, so every rule reads the raw
values (never another rule's output) and the whole table is cleaned in one pass:

* customers - drop missing ids, keep one record per id, trim names, decode codes
  (the only build that shuffles: one aggregation on the customer id);
* products - split the raw key, default the cost, decode the line, derive end dates
  from the next version of the same raw key (a window, or a spread-out plan when one
  key holds very many versions);
* sales - parse integer dates, repair amount and price (no shuffle);
* demographics, locations, categories - projections (no shuffle).

Every query below carries SQL stating what it returns (DuckDB dialect, over tables
registered under their feed names); tests compare the DataFrame result with it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import cleansing as R
from strata.operators.dedup import keep_one
from strata.operators.versions import with_end_dates

# Cut-off for "future" dates and the load time stamped on locations, unless given.
DEFAULT_AS_OF = dt.date(2025, 1, 1)
DEFAULT_LOAD_TIME = dt.datetime(2025, 1, 1, 0, 0, 0)

CUSTOMER_COLUMNS = [
    "cst_id", "cst_key", "cst_firstname", "cst_lastname",
    "cst_marital_status", "cst_gndr", "cst_create_date",
]
# Ranking of customer records: earliest creation first, the other columns break ties.
CUSTOMER_RANKING = ["cst_create_date", "cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr"]
# Order of versions of one raw product key: start, then id, then the other raw columns.
PRODUCT_VERSION_TIE_BREAK = ["prd_id", "prd_nm", "prd_cost", "prd_line", "prd_end_dt"]


# ---------------------------------------------------------------------------
# whole tables
# ---------------------------------------------------------------------------


def dedup_customers(raw: DataFrame, keep: str = "first") -> DataFrame:
    """One raw record per non-NULL ``cst_id``: the earliest ``cst_create_date``.

    A NULL date counts as earliest; the remaining columns break ties. ``keep="last"``
    keeps the latest record instead.
    """
    return keep_one(raw.where(F.col("cst_id").isNotNull()), ["cst_id"], CUSTOMER_RANKING, keep=keep)


def clean_customers(raw: DataFrame, keep: str = "first") -> DataFrame:
    """Silver customers: one record per id, names trimmed, codes decoded."""
    kept = dedup_customers(raw, keep)
    return kept.select(
        "cst_id",
        "cst_key",
        R.trim_spaces("cst_firstname").alias("cst_firstname"),
        R.trim_spaces("cst_lastname").alias("cst_lastname"),
        R.decode_marital_status("cst_marital_status").alias("cst_marital_status"),
        R.decode_crm_gender("cst_gndr").alias("cst_gndr"),
        "cst_create_date",
    )


def clean_products(raw: DataFrame) -> DataFrame:
    """Silver product versions: key split, cost defaulted, line decoded, end dates derived."""
    ended = with_end_dates(raw, "prd_key", "prd_start_dt", PRODUCT_VERSION_TIE_BREAK, "_end_date")
    return ended.select(
        "prd_id",
        R.category_id("prd_key").alias("cat_id"),
        R.product_number("prd_key").alias("prd_key"),
        "prd_nm",
        R.default_zero("prd_cost").alias("prd_cost"),
        R.decode_product_line("prd_line").alias("prd_line"),
        R.date_part("prd_start_dt").alias("prd_start_dt"),
        F.col("_end_date").alias("prd_end_dt"),
    )


def clean_sales(raw: DataFrame, strict_dates: bool = False, fill_null_price: bool = False) -> DataFrame:
    """Silver sales lines: dates parsed, amount and price repaired from the raw values."""
    return raw.select(
        "sls_ord_num",
        "sls_prd_key",
        "sls_cust_id",
        R.parse_int_date("sls_order_dt", strict_dates).alias("sls_order_dt"),
        R.parse_int_date("sls_ship_dt", strict_dates).alias("sls_ship_dt"),
        R.parse_int_date("sls_due_dt", strict_dates).alias("sls_due_dt"),
        R.repair_sales_amount("sls_sales", "sls_quantity", "sls_price").alias("sls_sales"),
        "sls_quantity",
        R.repair_price("sls_sales", "sls_quantity", "sls_price", fill_null_price).alias("sls_price"),
    )


def clean_demographics(raw: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Silver demographics: ids aligned, future birth dates blanked, gender decoded."""
    return raw.select(
        R.strip_prefix("cid").alias("cid"),
        R.null_after("bdate", as_of).alias("bdate"),
        R.decode_erp_gender("gen").alias("gen"),
    )


def load_stamp(load_time: dt.datetime) -> F.Column:
    """The load time of a run as a timestamp without time zone, the same for every row.

    Built from its text, so the session's time zone cannot shift it.
    """
    return F.lit(load_time.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def clean_locations(raw: DataFrame, load_time: dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Silver locations: id hyphens removed, countries named, load time stamped."""
    return raw.select(
        R.strip_separators("cid").alias("cid"),
        R.normalize_country("cntry").alias("cntry"),
        load_stamp(load_time).alias("dwh_create_date"),
    )


def copy_categories(raw: DataFrame) -> DataFrame:
    """Silver categories: the four columns unchanged."""
    return raw.select("id", "cat", "subcat", "maintenance")


def current_products(silver_products: DataFrame) -> DataFrame:
    """Product versions without an end date: the latest version of each raw key."""
    return silver_products.where(F.col("prd_end_dt").isNull())


def business_names(silver_sales: DataFrame) -> DataFrame:
    """Silver sales under the warehouse's business column names."""
    return silver_sales.select(
        F.col("sls_ord_num").alias("order_number"),
        F.col("sls_prd_key").alias("product_number"),
        F.col("sls_cust_id").alias("customer_id"),
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
    )


# ---------------------------------------------------------------------------
# single rules, shown next to their input
# ---------------------------------------------------------------------------


def drop_null_keys(raw_customers: DataFrame) -> DataFrame:
    """Raw customers with an id; every other row unchanged."""
    return raw_customers.where(F.col("cst_id").isNotNull())


def trim_names(raw_customers: DataFrame) -> DataFrame:
    """Raw customers with outer spaces removed from first and last name (the key is not trimmed)."""
    return raw_customers.select(
        "cst_id", "cst_key",
        R.trim_spaces("cst_firstname").alias("cst_firstname"),
        R.trim_spaces("cst_lastname").alias("cst_lastname"),
    )


def marital_status_labels(raw_customers: DataFrame) -> DataFrame:
    """Raw marital-status codes next to their labels."""
    return raw_customers.select(
        "cst_id", "cst_marital_status", R.decode_marital_status("cst_marital_status").alias("marital_status")
    )


def crm_gender_labels(raw_customers: DataFrame) -> DataFrame:
    """Raw CRM gender codes next to their labels."""
    return raw_customers.select("cst_id", "cst_gndr", R.decode_crm_gender("cst_gndr").alias("gender"))


def product_line_labels(raw_products: DataFrame) -> DataFrame:
    """Raw product-line codes next to their labels."""
    return raw_products.select("prd_id", "prd_line", R.decode_product_line("prd_line").alias("product_line"))


def erp_gender_labels(raw_demographics: DataFrame) -> DataFrame:
    """Raw ERP gender values next to their labels."""
    return raw_demographics.select("cid", "gen", R.decode_erp_gender("gen").alias("gender"))


def country_names(raw_locations: DataFrame) -> DataFrame:
    """Raw country values next to the normalised names."""
    return raw_locations.select("cid", "cntry", R.normalize_country("cntry").alias("country"))


def category_ids(raw_products: DataFrame) -> DataFrame:
    """Raw product keys next to their category ids."""
    return raw_products.select("prd_id", "prd_key", R.category_id("prd_key").alias("cat_id"))


def product_numbers(raw_products: DataFrame) -> DataFrame:
    """Raw product keys next to their product numbers."""
    return raw_products.select("prd_id", "prd_key", R.product_number("prd_key").alias("product_number"))


def default_costs(raw_products: DataFrame) -> DataFrame:
    """Raw costs next to the cost with NULL replaced by 0."""
    return raw_products.select("prd_id", "prd_cost", R.default_zero("prd_cost").alias("cost"))


def start_dates(raw_products: DataFrame) -> DataFrame:
    """Raw start timestamps next to their calendar dates."""
    return raw_products.select("prd_id", "prd_start_dt", R.date_part("prd_start_dt").alias("start_date"))


def parsed_sales_dates(raw_sales: DataFrame, strict: bool = False) -> DataFrame:
    """Raw integer dates next to the parsed dates (NULL when invalid)."""
    return raw_sales.select(
        "sls_ord_num", "sls_order_dt", "sls_ship_dt", "sls_due_dt",
        R.parse_int_date("sls_order_dt", strict).alias("order_date"),
        R.parse_int_date("sls_ship_dt", strict).alias("ship_date"),
        R.parse_int_date("sls_due_dt", strict).alias("due_date"),
    )


def repaired_amounts(raw_sales: DataFrame) -> DataFrame:
    """Raw measures next to the repaired sales amount."""
    return raw_sales.select(
        "sls_ord_num", "sls_sales", "sls_quantity", "sls_price",
        R.repair_sales_amount("sls_sales", "sls_quantity", "sls_price").alias("sales_amount"),
    )


def repaired_prices(raw_sales: DataFrame, fill_null_price: bool = False) -> DataFrame:
    """Raw measures next to the repaired unit price."""
    return raw_sales.select(
        "sls_ord_num", "sls_sales", "sls_quantity", "sls_price",
        R.repair_price("sls_sales", "sls_quantity", "sls_price", fill_null_price).alias("price"),
    )


def demographic_customer_numbers(raw_demographics: DataFrame) -> DataFrame:
    """ERP demographic ids next to the customer numbers they stand for."""
    return raw_demographics.select("cid", R.strip_prefix("cid").alias("customer_number"))


def location_customer_numbers(raw_locations: DataFrame) -> DataFrame:
    """ERP location ids next to the customer numbers they stand for."""
    return raw_locations.select("cid", R.strip_separators("cid").alias("customer_number"))


def checked_birthdates(raw_demographics: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Raw birth dates next to the birth dates with future ones blanked."""
    return raw_demographics.select("cid", "bdate", R.null_after("bdate", as_of).alias("birthdate"))


def product_end_dates(raw_products: DataFrame) -> DataFrame:
    """Product versions with their start date and derived end date."""
    ended = with_end_dates(raw_products, "prd_key", "prd_start_dt", PRODUCT_VERSION_TIE_BREAK, "end_date")
    return ended.select("prd_id", "prd_key", R.date_part("prd_start_dt").alias("start_date"), "end_date")


# ---------------------------------------------------------------------------
# SQL statements of the results (DuckDB)
# ---------------------------------------------------------------------------


def _decode_sql(c: str, labels: dict[str, str]) -> str:
    whens = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in labels.items())
    return f"CASE upper(trim({c}, ' ')) {whens} ELSE '{R.UNKNOWN}' END"


def _int_date_sql(c: str) -> str:
    return (
        f"CASE WHEN length(CAST({c} AS VARCHAR)) = 8 "
        f"THEN CAST(try_strptime(CAST({c} AS VARCHAR), '%Y%m%d') AS DATE) END"
    )


_MARITAL_SQL = _decode_sql("cst_marital_status", R.MARITAL_STATUS_LABELS)
_CRM_GENDER_SQL = _decode_sql("cst_gndr", R.CRM_GENDER_LABELS)
_PRODUCT_LINE_SQL = _decode_sql("prd_line", R.PRODUCT_LINE_LABELS)
_ERP_GENDER_SQL = (
    "CASE WHEN upper(trim(gen, ' ')) IN ('F', 'FEMALE') THEN 'Female' "
    "WHEN upper(trim(gen, ' ')) IN ('M', 'MALE') THEN 'Male' ELSE 'n/a' END"
)
_COUNTRY_SQL = (
    "CASE WHEN cntry IS NULL OR trim(cntry, ' ') = '' THEN 'n/a' "
    "WHEN trim(cntry, ' ') = 'DE' THEN 'Germany' "
    "WHEN trim(cntry, ' ') IN ('US', 'USA') THEN 'United States' "
    "ELSE trim(cntry, ' ') END"
)
_AMOUNT_SQL = (
    "CASE WHEN sls_sales IS NULL OR sls_sales <= 0 OR sls_sales != sls_quantity * abs(sls_price) "
    "THEN sls_quantity * abs(sls_price) ELSE sls_sales END"
)
_PRICE_SQL = (
    "CAST(CASE WHEN sls_quantity IS NULL OR sls_price <= 0 "
    "THEN trunc(sls_sales / nullif(sls_quantity, 0)) ELSE sls_price END AS INTEGER)"
)
_END_DATE_SQL = (
    "CAST(lead(prd_start_dt) OVER (PARTITION BY prd_key ORDER BY prd_start_dt NULLS FIRST, "
    "prd_id NULLS FIRST, prd_nm NULLS FIRST, prd_cost NULLS FIRST, prd_line NULLS FIRST, "
    "prd_end_dt NULLS FIRST) AS DATE) - 1"
)
_DEDUP_SQL = (
    "SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY cst_id ORDER BY "
    "cst_create_date NULLS FIRST, cst_key NULLS FIRST, cst_firstname NULLS FIRST, "
    "cst_lastname NULLS FIRST, cst_marital_status NULLS FIRST, cst_gndr NULLS FIRST) AS rn "
    "FROM crm_cust_info WHERE cst_id IS NOT NULL) WHERE rn = 1"
)

DEDUP_CUSTOMERS_SQL = _DEDUP_SQL

SILVER_CUSTOMERS_SQL = f"""
SELECT cst_id, cst_key, trim(cst_firstname, ' ') AS cst_firstname,
       trim(cst_lastname, ' ') AS cst_lastname,
       {_MARITAL_SQL} AS cst_marital_status, {_CRM_GENDER_SQL} AS cst_gndr, cst_create_date
FROM ({_DEDUP_SQL})
"""

SILVER_PRODUCTS_SQL = f"""
SELECT prd_id, replace(substring(prd_key, 1, 5), '-', '_') AS cat_id,
       substring(prd_key, 7) AS prd_key, prd_nm, coalesce(prd_cost, 0) AS prd_cost,
       {_PRODUCT_LINE_SQL} AS prd_line, CAST(prd_start_dt AS DATE) AS prd_start_dt,
       {_END_DATE_SQL} AS prd_end_dt
FROM crm_prd_info
"""

SILVER_SALES_SQL = f"""
SELECT sls_ord_num, sls_prd_key, sls_cust_id,
       {_int_date_sql('sls_order_dt')} AS sls_order_dt,
       {_int_date_sql('sls_ship_dt')} AS sls_ship_dt,
       {_int_date_sql('sls_due_dt')} AS sls_due_dt,
       {_AMOUNT_SQL} AS sls_sales, sls_quantity, {_PRICE_SQL} AS sls_price
FROM crm_sales_details
"""

SILVER_DEMOGRAPHICS_SQL = f"""
SELECT CASE WHEN starts_with(cid, 'NAS') THEN substring(cid, 4) ELSE cid END AS cid,
       CASE WHEN bdate <= DATE '{DEFAULT_AS_OF.isoformat()}' THEN bdate END AS bdate,
       {_ERP_GENDER_SQL} AS gen
FROM erp_cust_az12
"""

SILVER_LOCATIONS_SQL = f"""
SELECT replace(cid, '-', '') AS cid, {_COUNTRY_SQL} AS cntry,
       TIMESTAMP '{DEFAULT_LOAD_TIME.isoformat(sep=' ')}' AS dwh_create_date
FROM erp_loc_a101
"""

SILVER_CATEGORIES_SQL = "SELECT id, cat, subcat, maintenance FROM erp_px_cat_g1v2"

CURRENT_PRODUCTS_SQL = f"SELECT * FROM ({SILVER_PRODUCTS_SQL}) WHERE prd_end_dt IS NULL"

BUSINESS_NAMES_SQL = f"""
SELECT sls_ord_num AS order_number, sls_prd_key AS product_number, sls_cust_id AS customer_id,
       sls_order_dt AS order_date, sls_ship_dt AS shipping_date, sls_due_dt AS due_date,
       sls_sales AS sales_amount, sls_quantity AS quantity, sls_price AS price
FROM ({SILVER_SALES_SQL})
"""

DROP_NULL_KEYS_SQL = "SELECT * FROM crm_cust_info WHERE cst_id IS NOT NULL"

TRIM_NAMES_SQL = (
    "SELECT cst_id, cst_key, trim(cst_firstname, ' ') AS cst_firstname, "
    "trim(cst_lastname, ' ') AS cst_lastname FROM crm_cust_info"
)
MARITAL_STATUS_LABELS_SQL = f"SELECT cst_id, cst_marital_status, {_MARITAL_SQL} AS marital_status FROM crm_cust_info"
CRM_GENDER_LABELS_SQL = f"SELECT cst_id, cst_gndr, {_CRM_GENDER_SQL} AS gender FROM crm_cust_info"
PRODUCT_LINE_LABELS_SQL = f"SELECT prd_id, prd_line, {_PRODUCT_LINE_SQL} AS product_line FROM crm_prd_info"
ERP_GENDER_LABELS_SQL = f"SELECT cid, gen, {_ERP_GENDER_SQL} AS gender FROM erp_cust_az12"
COUNTRY_NAMES_SQL = f"SELECT cid, cntry, {_COUNTRY_SQL} AS country FROM erp_loc_a101"
CATEGORY_IDS_SQL = "SELECT prd_id, prd_key, replace(substring(prd_key, 1, 5), '-', '_') AS cat_id FROM crm_prd_info"
PRODUCT_NUMBERS_SQL = "SELECT prd_id, prd_key, substring(prd_key, 7) AS product_number FROM crm_prd_info"
DEFAULT_COSTS_SQL = "SELECT prd_id, prd_cost, coalesce(prd_cost, 0) AS cost FROM crm_prd_info"
START_DATES_SQL = "SELECT prd_id, prd_start_dt, CAST(prd_start_dt AS DATE) AS start_date FROM crm_prd_info"
PARSED_SALES_DATES_SQL = f"""
SELECT sls_ord_num, sls_order_dt, sls_ship_dt, sls_due_dt,
       {_int_date_sql('sls_order_dt')} AS order_date, {_int_date_sql('sls_ship_dt')} AS ship_date,
       {_int_date_sql('sls_due_dt')} AS due_date
FROM crm_sales_details
"""
REPAIRED_AMOUNTS_SQL = (
    f"SELECT sls_ord_num, sls_sales, sls_quantity, sls_price, {_AMOUNT_SQL} AS sales_amount FROM crm_sales_details"
)
REPAIRED_PRICES_SQL = (
    f"SELECT sls_ord_num, sls_sales, sls_quantity, sls_price, {_PRICE_SQL} AS price FROM crm_sales_details"
)
DEMOGRAPHIC_CUSTOMER_NUMBERS_SQL = (
    "SELECT cid, CASE WHEN starts_with(cid, 'NAS') THEN substring(cid, 4) ELSE cid END AS customer_number "
    "FROM erp_cust_az12"
)
LOCATION_CUSTOMER_NUMBERS_SQL = "SELECT cid, replace(cid, '-', '') AS customer_number FROM erp_loc_a101"
CHECKED_BIRTHDATES_SQL = (
    f"SELECT cid, bdate, CASE WHEN bdate <= DATE '{DEFAULT_AS_OF.isoformat()}' THEN bdate END AS birthdate "
    "FROM erp_cust_az12"
)
PRODUCT_END_DATES_SQL = (
    f"SELECT prd_id, prd_key, CAST(prd_start_dt AS DATE) AS start_date, {_END_DATE_SQL} AS end_date "
    "FROM crm_prd_info"
)

LOAD_TIMESTAMP_SQL = (
    f"SELECT cid, cntry, TIMESTAMP '{DEFAULT_LOAD_TIME.isoformat(sep=' ')}' AS dwh_create_date FROM erp_loc_a101"
)
