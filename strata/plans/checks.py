"""Data-quality checks of the warehouse.

Each check is a function over one or more layer tables that returns the violating rows
(or, for a profile, the distinct values present). Key checks are grouped counts,
spacing checks compare a value with its trimmed self, and referential checks join the
fact to the key sets of the dimensions. The checks are plain filters and aggregations:
they push down to the scan and aggregate map-side before any shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import cleansing as R
from strata.operators.joins import DEFAULT_BROADCAST_LIMIT, lookup
from strata.operators.quality import (
    distinct_count,
    duplicate_keys,
    missing_match,
    outside,
    profile,
    untrimmed_any,
    untrimmed_rows,
)
from strata.plans import gold as G
from strata.plans import silver as S

# Raw integer order dates outside this range are reported.
RAW_ORDER_DATE_RANGE = (19000101, 20500101)
# Birth dates before this day are implausible.
EARLIEST_BIRTHDATE = dt.date(1924, 1, 1)

SALES_COLUMNS = [
    "sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_ship_dt",
    "sls_due_dt", "sls_sales", "sls_quantity", "sls_price",
]
_TRIPLE = ["sls_sales", "sls_quantity", "sls_price"]


# ---------------------------------------------------------------------------
# customers
# ---------------------------------------------------------------------------


def check_customer_pk(customers: DataFrame) -> DataFrame:
    """Customer ids that are NULL or occur more than once."""
    return duplicate_keys(customers, "cst_id", "row_count")


def check_name_spaces(customers: DataFrame) -> DataFrame:
    """First names with a leading or trailing space."""
    return untrimmed_rows(customers, ["cst_firstname"]).select("cst_firstname")


def profile_gender_marital(customers: DataFrame) -> DataFrame:
    return profile(customers, ["cst_gndr", "cst_marital_status"])


# ---------------------------------------------------------------------------
# products
# ---------------------------------------------------------------------------


def check_product_pk(products: DataFrame) -> DataFrame:
    return duplicate_keys(products, "prd_id", "row_count")


def check_product_name_spaces(products: DataFrame) -> DataFrame:
    return untrimmed_rows(products, ["prd_nm"]).select("prd_nm")


def bad_cost() -> F.Column:
    return (F.col("prd_cost") < 0) | F.col("prd_cost").isNull()


# Predicates of the row checks. A NULL result counts as "no violation" both in a filter
# and in count_if, and a plain comparison still reaches the Parquet scan as a pushed filter.


def ends_before_start() -> F.Column:
    return F.col("prd_start_dt") > F.col("prd_end_dt")


def check_product_cost(products: DataFrame) -> DataFrame:
    """Negative or missing costs; zero passes."""
    return products.where(bad_cost()).select("prd_cost")


def profile_product_line(products: DataFrame) -> DataFrame:
    return profile(products, ["prd_line"])


def check_product_date_order(products: DataFrame) -> DataFrame:
    """Versions that start after they end."""
    return products.where(ends_before_start())


# ---------------------------------------------------------------------------
# sales
# ---------------------------------------------------------------------------


def raw_order_date_outside() -> F.Column:
    return outside(F.col("sls_order_dt"), *RAW_ORDER_DATE_RANGE)


def check_raw_order_dates(raw_sales: DataFrame) -> DataFrame:
    """Raw integer order dates outside the plausible range; 0 is shown as NULL."""
    c = F.col("sls_order_dt")
    return raw_sales.where(raw_order_date_outside()).select(F.nullif(c, F.lit(0)).alias("sls_order_dt"))


def check_sales_date_order(sales: DataFrame) -> DataFrame:
    """As the source check is written: lines whose order date differs from the ship date."""
    return sales.where(F.col("sls_order_dt") != F.col("sls_ship_dt"))


def ordered_late() -> F.Column:
    """Ordered after shipping or after the due date (a NULL date decides nothing)."""
    # each date is named once, since a filter repeats the rule that makes it
    return F.coalesce(F.col("sls_order_dt") > F.least("sls_ship_dt", "sls_due_dt"), F.lit(False))


def check_sales_date_order_intended(sales: DataFrame) -> DataFrame:
    """Lines ordered after they were shipped or after they were due."""
    return sales.where(ordered_late())


def _bad_triple(mismatch) -> F.Column:
    s, q, p = (F.col(c) for c in _TRIPLE)
    missing = s.isNull() | q.isNull() | p.isNull()
    non_positive = (s <= 0) | (q <= 0) | (p <= 0)
    return F.coalesce(missing | non_positive | mismatch, F.lit(False))


def inconsistent_triple() -> F.Column:
    """Missing or non-positive amount, quantity or price, or amount != quantity * price."""
    return _bad_triple(F.col("sls_sales").cast("bigint") != F.col("sls_quantity").cast("bigint") * F.col("sls_price"))


def _sorted_triples(df: DataFrame) -> DataFrame:
    return profile(df, _TRIPLE, sort=True)


def check_sales_consistency(raw_sales: DataFrame) -> DataFrame:
    """As the source check is written: the amount is compared with the quantity only."""
    bad = _bad_triple(F.col("sls_sales") != F.col("sls_quantity"))
    return _sorted_triples(raw_sales.where(bad))


def check_sales_consistency_intended(sales: DataFrame) -> DataFrame:
    """Cleaned triples that are missing, non-positive, or where amount != quantity * price."""
    return _sorted_triples(sales.where(inconsistent_triple()))


def silver_sales_violations(sales: DataFrame) -> DataFrame:
    """Row counts of both silver sales checks from a single scan of the table.

    One row: ``check_sales_date_order_intended`` (lines) and
    ``check_sales_consistency_intended`` (distinct triples, NULL counting as a value).
    """
    triple = F.when(inconsistent_triple(), F.struct(*[F.col(c) for c in _TRIPLE]))
    return sales.agg(
        F.count_if(ordered_late()).alias("check_sales_date_order_intended"),
        F.count_distinct(triple).alias("check_sales_consistency_intended"),
    )


def duplicate_sales_lines(raw_sales: DataFrame) -> DataFrame:
    """Raw lines delivered more than once, identical in every column."""
    # nearly all lines differ: dealt out first, they are counted in small partitions and not a whole file at a time
    return (
        raw_sales.repartition(*SALES_COLUMNS)
        .groupBy(*SALES_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def sales_repair_audit(raw_sales: DataFrame) -> DataFrame:
    """How many raw lines each cleaning rule changed, in one pass over the raw lines."""
    amount = R.repair_sales_amount("sls_sales", "sls_quantity", "sls_price")
    price = R.repair_price("sls_sales", "sls_quantity", "sls_price")

    def invalid(c: str) -> F.Column:
        return F.count_if(F.col(c).isNotNull() & R.parse_int_date(c).isNull())

    return raw_sales.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(~F.col("sls_sales").eqNullSafe(amount)).alias("amount_changed"),
        F.count_if(~F.col("sls_price").eqNullSafe(price)).alias("price_changed"),
        invalid("sls_order_dt").alias("order_date_invalid"),
        invalid("sls_ship_dt").alias("ship_date_invalid"),
        invalid("sls_due_dt").alias("due_date_invalid"),
    )


def unknown_sales_keys(
    sales: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    broadcast_limit=DEFAULT_BROADCAST_LIMIT,
) -> DataFrame:
    """Product numbers and customer ids of sales that the cleaned tables do not know.

    Sales are first reduced to one row per key value (line count, first and last order
    date), so the anti-joins only see distinct keys.
    """

    def per_key(key: str) -> DataFrame:
        return sales.groupBy(F.col(key).alias("_k")).agg(
            F.count(F.lit(1)).alias("lines"),
            F.min("sls_order_dt").alias("first_order_date"),
            F.max("sls_order_dt").alias("last_order_date"),
        )

    known_products = S.current_products(products).select(F.col("prd_key").alias("_known")).distinct()
    known_customers = customers.select(F.col("cst_id").alias("_known")).distinct()
    parts = []
    for kind, key, known in (("product", "sls_prd_key", known_products), ("customer", "sls_cust_id", known_customers)):
        unknown = lookup(per_key(key), known, "_k", "_known", how="left_anti", broadcast_limit=broadcast_limit)
        parts.append(
            unknown.select(
                F.lit(kind).alias("kind"),
                F.col("_k").cast("string").alias("value"),
                "lines", "first_order_date", "last_order_date",
            )
        )
    return parts[0].unionByName(parts[1])


# ---------------------------------------------------------------------------
# ERP tables
# ---------------------------------------------------------------------------


def implausible_birthdate(as_of: dt.date) -> F.Column:
    return outside(F.col("bdate"), F.lit(EARLIEST_BIRTHDATE), F.lit(as_of))


def check_birthdate_range(demographics: DataFrame, as_of: dt.date = S.DEFAULT_AS_OF) -> DataFrame:
    return profile(demographics.where(implausible_birthdate(as_of)), ["bdate"])


def profile_erp_gender(demographics: DataFrame) -> DataFrame:
    return profile(demographics, ["gen"])


def profile_country(locations: DataFrame) -> DataFrame:
    return profile(locations, ["cntry"], sort=True)


CATEGORY_TEXT = ["cat", "subcat", "maintenance"]


def check_category_spaces(categories: DataFrame) -> DataFrame:
    return untrimmed_rows(categories, CATEGORY_TEXT).select("id", "cat", "subcat", "maintenance")


def profile_maintenance(categories: DataFrame) -> DataFrame:
    return profile(categories, ["maintenance"])


# ---------------------------------------------------------------------------
# gold
# ---------------------------------------------------------------------------


def check_customer_key_unique(dim_customers: DataFrame) -> DataFrame:
    return duplicate_keys(dim_customers, "customer_key", "duplicate_count", include_null=False)


def check_product_key_unique(dim_products: DataFrame) -> DataFrame:
    return duplicate_keys(dim_products, "product_key", "duplicate_count", include_null=False)


def check_fact_orphans(fact: DataFrame, dim_customers: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Fact rows whose customer or product key matches no dimension row (NULL never matches)."""
    flagged = missing_match(fact, "customer_key", dim_customers, "customer_key", "customer_missing")
    flagged = missing_match(flagged, "product_key", dim_products, "product_key", "product_missing")
    return flagged.where(F.col("customer_missing") | F.col("product_missing")).select(
        "order_number", "order_date", "sales_amount", "customer_missing", "product_missing"
    )


# ---------------------------------------------------------------------------
# violation counts, one aggregation per table
# ---------------------------------------------------------------------------


def _count(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(name))


def violation_counts(
    customers: DataFrame,
    products: DataFrame,
    raw_sales: DataFrame,
    sales: DataFrame,
    demographics: DataFrame,
    locations: DataFrame,
    categories: DataFrame,
    dim_customers: DataFrame,
    dim_products: DataFrame,
    fact: DataFrame,
    as_of: dt.date = S.DEFAULT_AS_OF,
) -> list[DataFrame]:
    """One-row DataFrames whose columns are check names and row counts of those checks.

    Row rules and profiles of one table share one aggregation (``count_if`` and distinct
    counts); key checks group by their key; the orphan check joins. Each count equals the
    row count of the check of the same name.
    """
    return [
        customers.agg(
            F.count_if(untrimmed_any(["cst_firstname"])).alias("check_name_spaces"),
            distinct_count(["cst_gndr", "cst_marital_status"]).alias("profile_gender_marital"),
        ),
        _count(check_customer_pk(customers), "check_customer_pk"),
        products.agg(
            F.count_if(untrimmed_any(["prd_nm"])).alias("check_product_name_spaces"),
            F.count_if(bad_cost()).alias("check_product_cost"),
            distinct_count(["prd_line"]).alias("profile_product_line"),
            F.count_if(ends_before_start()).alias("check_product_date_order"),
        ),
        _count(check_product_pk(products), "check_product_pk"),
        raw_sales.agg(F.count_if(raw_order_date_outside()).alias("check_raw_order_dates")),
        silver_sales_violations(sales),
        demographics.agg(
            distinct_count(["bdate"], implausible_birthdate(as_of)).alias("check_birthdate_range"),
            distinct_count(["gen"]).alias("profile_erp_gender"),
        ),
        locations.agg(distinct_count(["cntry"]).alias("profile_country")),
        categories.agg(
            F.count_if(untrimmed_any(CATEGORY_TEXT)).alias("check_category_spaces"),
            distinct_count(["maintenance"]).alias("profile_maintenance"),
        ),
        _count(check_customer_key_unique(dim_customers), "check_customer_key_unique"),
        _count(check_product_key_unique(dim_products), "check_product_key_unique"),
        _count(check_fact_orphans(fact, dim_customers, dim_products), "check_fact_orphans"),
    ]


def repeated_lookup_keys(
    customers: DataFrame, demographics: DataFrame, locations: DataFrame, products: DataFrame, categories: DataFrame,
    sales: DataFrame, dim_products: DataFrame, dim_customers: DataFrame,
) -> DataFrame:
    """Keys that occur more than once where the star schema looks them up, and the rows that this adds.

    Both sides are counted per key, so the multiplied rows never come into being.
    """
    current = products.where(F.col("prd_end_dt").isNull())
    searches = [
        ("demographics", customers, "cst_key", demographics, "cid"),
        ("location", customers, "cst_key", locations, "cid"),
        ("category", current, "cat_id", categories, "id"),
        ("product", sales, "sls_prd_key", dim_products, "product_number"),
        ("customer", sales, "sls_cust_id", dim_customers, "customer_id"),
    ]
    found = None
    for name, asking, key, searched, column in searches:
        repeated = searched.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("key")).agg(F.count(F.lit(1)).alias("matches")).where("matches > 1")
        asked = asking.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("key")).agg(F.count(F.lit(1)).alias("rows"))
        rows = F.coalesce("rows", F.lit(0))
        part = repeated.join(asked, "key", "left").select(
            F.lit(name).alias("lookup"), F.col("key").cast("string").alias("key_value"), "matches",
            rows.alias("referring_rows"), (rows * (F.col("matches") - 1)).alias("extra_rows"),
        )
        found = part if found is None else found.unionByName(part)
    return found


# ---------------------------------------------------------------------------
# SQL statements of the results (DuckDB)
# ---------------------------------------------------------------------------

_W = f"WITH {G.GOLD_CTES}"
_LO, _HI = RAW_ORDER_DATE_RANGE
_SALES_COLS_SQL = ", ".join(SALES_COLUMNS)


def _untrimmed_sql(c: str) -> str:
    return f"coalesce({c} != trim({c}, ' '), false)"


def _bad_triple_sql(mismatch: str) -> str:
    return (
        "(sls_sales IS NULL OR sls_quantity IS NULL OR sls_price IS NULL "
        f"OR sls_sales <= 0 OR sls_quantity <= 0 OR sls_price <= 0 OR coalesce({mismatch}, false))"
    )


CHECK_CUSTOMER_PK_SQL = (
    f"{_W} SELECT cst_id, count(*) AS row_count FROM sc GROUP BY cst_id HAVING count(*) > 1 OR cst_id IS NULL"
)
CHECK_RAW_CUSTOMER_PK_SQL = (
    "SELECT cst_id, count(*) AS row_count FROM crm_cust_info GROUP BY cst_id HAVING count(*) > 1 OR cst_id IS NULL"
)
CHECK_NAME_SPACES_SQL = f"{_W} SELECT cst_firstname FROM sc WHERE {_untrimmed_sql('cst_firstname')}"
CHECK_RAW_NAME_SPACES_SQL = f"SELECT cst_firstname FROM crm_cust_info WHERE {_untrimmed_sql('cst_firstname')}"
PROFILE_GENDER_MARITAL_SQL = f"{_W} SELECT DISTINCT cst_gndr, cst_marital_status FROM sc"
CHECK_PRODUCT_PK_SQL = (
    f"{_W} SELECT prd_id, count(*) AS row_count FROM sp GROUP BY prd_id HAVING count(*) > 1 OR prd_id IS NULL"
)
CHECK_PRODUCT_NAME_SPACES_SQL = f"{_W} SELECT prd_nm FROM sp WHERE {_untrimmed_sql('prd_nm')}"
CHECK_PRODUCT_COST_SQL = f"{_W} SELECT prd_cost FROM sp WHERE prd_cost < 0 OR prd_cost IS NULL"
PROFILE_PRODUCT_LINE_SQL = f"{_W} SELECT DISTINCT prd_line FROM sp"
CHECK_PRODUCT_DATE_ORDER_SQL = f"{_W} SELECT * FROM sp WHERE prd_start_dt > prd_end_dt"
CHECK_RAW_ORDER_DATES_SQL = (
    "SELECT nullif(sls_order_dt, 0) AS sls_order_dt FROM crm_sales_details "
    f"WHERE NOT (sls_order_dt BETWEEN {_LO} AND {_HI})"
)
CHECK_SALES_DATE_ORDER_SQL = f"{_W} SELECT * FROM ss WHERE sls_order_dt != sls_ship_dt"
CHECK_SALES_DATE_ORDER_INTENDED_SQL = (
    f"{_W} SELECT * FROM ss WHERE coalesce(sls_order_dt > sls_ship_dt, false) "
    "OR coalesce(sls_order_dt > sls_due_dt, false)"
)
_TRIPLE_ORDER_SQL = "ORDER BY sls_sales NULLS FIRST, sls_quantity NULLS FIRST, sls_price NULLS FIRST"
CHECK_SALES_CONSISTENCY_SQL = (
    "SELECT DISTINCT sls_sales, sls_quantity, sls_price FROM crm_sales_details "
    f"WHERE {_bad_triple_sql('sls_sales != sls_quantity')} {_TRIPLE_ORDER_SQL}"
)
CHECK_SALES_CONSISTENCY_INTENDED_SQL = (
    f"{_W} SELECT DISTINCT sls_sales, sls_quantity, sls_price FROM ss "
    f"WHERE {_bad_triple_sql('CAST(sls_sales AS BIGINT) != CAST(sls_quantity AS BIGINT) * sls_price')} "
    f"{_TRIPLE_ORDER_SQL}"
)
CHECK_BIRTHDATE_RANGE_SQL = (
    f"{_W} SELECT DISTINCT bdate FROM sd WHERE bdate < DATE '{EARLIEST_BIRTHDATE.isoformat()}' "
    f"OR bdate > DATE '{S.DEFAULT_AS_OF.isoformat()}'"
)
PROFILE_ERP_GENDER_SQL = f"{_W} SELECT DISTINCT gen FROM sd"
PROFILE_COUNTRY_SQL = f"{_W} SELECT DISTINCT cntry FROM sl ORDER BY cntry NULLS FIRST"
CHECK_CATEGORY_SPACES_SQL = (
    f"{_W} SELECT id, cat, subcat, maintenance FROM sg WHERE {_untrimmed_sql('cat')} "
    f"OR {_untrimmed_sql('subcat')} OR {_untrimmed_sql('maintenance')}"
)
PROFILE_MAINTENANCE_SQL = f"{_W} SELECT DISTINCT maintenance FROM sg"
CHECK_CUSTOMER_KEY_UNIQUE_SQL = (
    f"{_W} SELECT customer_key, count(*) AS duplicate_count FROM dc GROUP BY customer_key HAVING count(*) > 1"
)
CHECK_PRODUCT_KEY_UNIQUE_SQL = (
    f"{_W} SELECT product_key, count(*) AS duplicate_count FROM dp GROUP BY product_key HAVING count(*) > 1"
)
CHECK_FACT_ORPHANS_SQL = f"""{_W}
SELECT * FROM (
  SELECT order_number, order_date, sales_amount,
         NOT coalesce(customer_key IN (SELECT customer_key FROM dc), false) AS customer_missing,
         NOT coalesce(product_key IN (SELECT product_key FROM dp), false) AS product_missing
  FROM fs)
WHERE customer_missing OR product_missing
"""
DUPLICATE_SALES_LINES_SQL = (
    f"SELECT {_SALES_COLS_SQL}, count(*) AS copies FROM crm_sales_details "
    f"GROUP BY {_SALES_COLS_SQL} HAVING count(*) > 1"
)
SALES_REPAIR_AUDIT_SQL = f"""{_W}
SELECT count(*) AS lines,
       count(*) FILTER (WHERE r.sls_sales IS DISTINCT FROM ({S._AMOUNT_SQL.replace('sls_', 'r.sls_')})) AS amount_changed,
       count(*) FILTER (WHERE r.sls_price IS DISTINCT FROM ({S._PRICE_SQL.replace('sls_', 'r.sls_')})) AS price_changed,
       count(*) FILTER (WHERE r.sls_order_dt IS NOT NULL AND ({S._int_date_sql('r.sls_order_dt')}) IS NULL) AS order_date_invalid,
       count(*) FILTER (WHERE r.sls_ship_dt IS NOT NULL AND ({S._int_date_sql('r.sls_ship_dt')}) IS NULL) AS ship_date_invalid,
       count(*) FILTER (WHERE r.sls_due_dt IS NOT NULL AND ({S._int_date_sql('r.sls_due_dt')}) IS NULL) AS due_date_invalid
FROM crm_sales_details r
"""
UNKNOWN_SALES_KEYS_SQL = f"""{_W}
SELECT 'product' AS kind, sls_prd_key AS value, count(*) AS lines,
       min(sls_order_dt) AS first_order_date, max(sls_order_dt) AS last_order_date
FROM ss WHERE NOT EXISTS (SELECT 1 FROM sp WHERE sp.prd_end_dt IS NULL AND sp.prd_key = ss.sls_prd_key)
GROUP BY sls_prd_key
UNION ALL
SELECT 'customer' AS kind, CAST(sls_cust_id AS VARCHAR) AS value, count(*) AS lines,
       min(sls_order_dt) AS first_order_date, max(sls_order_dt) AS last_order_date
FROM ss WHERE NOT EXISTS (SELECT 1 FROM sc WHERE sc.cst_id = ss.sls_cust_id)
GROUP BY sls_cust_id
"""

_LOOKUPS = [
    ("demographics", "sc", "cst_key", "sd", "cid"), ("location", "sc", "cst_key", "sl", "cid"),
    ("category", "(SELECT * FROM sp WHERE prd_end_dt IS NULL)", "cat_id", "sg", "id"),
    ("product", "ss", "sls_prd_key", "dp", "product_number"), ("customer", "ss", "sls_cust_id", "dc", "customer_id"),
]
REPEATED_LOOKUP_KEYS_SQL = f"WITH {G.GOLD_CTES}" + " UNION ALL ".join(
    f"""SELECT '{name}' AS lookup, k::VARCHAR AS key_value, matches, referring_rows, referring_rows * (matches - 1) AS extra_rows
FROM (SELECT k, matches, (SELECT count(*) FROM {asking} WHERE {key} = k) AS referring_rows
      FROM (SELECT {column} AS k, count(*) AS matches FROM {searched} WHERE {column} IS NOT NULL GROUP BY 1 HAVING count(*) > 1))"""
    for name, asking, key, searched, column in _LOOKUPS
)
