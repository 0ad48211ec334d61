"""Gold layer: the customer and product dimensions and the sales fact (a star schema).

* ``dim_customers`` - silver customers with ERP birth date, gender and country, keyed
  1..N by customer id;
* ``dim_products`` - current product versions with ERP categories, keyed 1..N by start
  date and product number;
* ``fact_sales`` - one row per silver sales line with both surrogate keys.

Every join is a left equi-join on one column: repeated lookup keys multiply rows, a
missing match keeps the row with NULLs. Lookup tables are broadcast only below a
measured size (:func:`strata.operators.joins.lookup`); surrogate keys come from
:func:`strata.operators.keys.dense_keys`, which never funnels the table into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.cleansing import first_known
from strata.operators.joins import DEFAULT_BROADCAST_LIMIT, lookup
from strata.operators.keys import dense_keys
from strata.plans import silver as S

# Key order of the customer dimension: customer id, then every other column so the
# numbering is repeatable when ERP rows repeat a customer.
DIM_CUSTOMER_ORDER = [
    "customer_id", "customer_number", "first_name", "last_name", "country",
    "marital_status", "gender", "birthdate", "create_date",
]
# Key order of the product dimension: start date and product number, then the rest.
DIM_PRODUCT_ORDER = [
    "start_date", "product_number", "product_id", "category_id", "product_name",
    "cost", "product_line", "category", "subcategory", "maintenance",
]
CUSTOMER_KEY_ORDER = ["cst_id"]
PRODUCT_KEY_ORDER = ["prd_start_dt", "prd_key", "prd_id", "cat_id", "prd_nm", "prd_cost", "prd_line"]


def join_demographics(customers: DataFrame, demographics: DataFrame, broadcast_limit=DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """Customers with every ERP demographics row whose ``cid`` equals ``cst_key``."""
    d = demographics.select(F.col("cid").alias("_cid"), "bdate", "gen")
    joined = lookup(customers.select("cst_id", "cst_key"), d, "cst_key", "_cid", broadcast_limit=broadcast_limit)
    return joined.select("cst_id", "cst_key", F.col("_cid").alias("cid"), "bdate", "gen")


def join_location(customers: DataFrame, locations: DataFrame, broadcast_limit=DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """Customers with the country of every ERP location row whose ``cid`` equals ``cst_key``."""
    loc = locations.select(F.col("cid").alias("_cid"), F.col("cntry").alias("country"))
    joined = lookup(customers.select("cst_id", "cst_key"), loc, "cst_key", "_cid", broadcast_limit=broadcast_limit)
    return joined.select("cst_id", "cst_key", "country")


def join_category(products: DataFrame, categories: DataFrame, broadcast_limit=DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """Product versions with every category row whose ``id`` equals ``cat_id``."""
    cats = categories.select(
        F.col("id").alias("_id"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"),
        "maintenance",
    )
    joined = lookup(products.select("prd_id", "cat_id", "prd_key"), cats, "cat_id", "_id", broadcast_limit=broadcast_limit)
    return joined.select("prd_id", "cat_id", "prd_key", "category", "subcategory", "maintenance")


def resolve_gender(customers: DataFrame, demographics: DataFrame, broadcast_limit=DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """CRM gender unless unknown, then the matched ERP gender, then ``n/a``."""
    d = demographics.select(F.col("cid").alias("_cid"), F.col("gen").alias("erp_gender"))
    c = customers.select("cst_id", "cst_key", F.col("cst_gndr").alias("crm_gender"))
    joined = lookup(c, d, "cst_key", "_cid", broadcast_limit=broadcast_limit)
    return joined.select(
        "cst_id", "crm_gender", "erp_gender",
        first_known("crm_gender", "erp_gender").alias("gender"),
    )


def customer_surrogate_key(customers: DataFrame) -> DataFrame:
    """Customer ids numbered 1..N in ascending order."""
    return dense_keys(customers.select("cst_id"), CUSTOMER_KEY_ORDER, "customer_key").select("cst_id", "customer_key")


def product_surrogate_key(products: DataFrame) -> DataFrame:
    """Current product versions numbered 1..N by start date, product number and the rest."""
    current = S.current_products(products)
    keyed = dense_keys(current.select(*PRODUCT_KEY_ORDER), PRODUCT_KEY_ORDER, "product_key")
    return keyed.select("prd_id", "prd_key", "prd_start_dt", "product_key")


def build_dim_customers(
    customers: DataFrame,
    demographics: DataFrame,
    locations: DataFrame,
    broadcast_limit=DEFAULT_BROADCAST_LIMIT,
) -> DataFrame:
    d = demographics.select(F.col("cid").alias("_d_cid"), F.col("bdate").alias("_bdate"), F.col("gen").alias("_gen"))
    loc = locations.select(F.col("cid").alias("_l_cid"), F.col("cntry").alias("_cntry"))
    joined = lookup(customers, d, "cst_key", "_d_cid", broadcast_limit=broadcast_limit)
    joined = lookup(joined, loc, "cst_key", "_l_cid", broadcast_limit=broadcast_limit)
    rows = joined.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("_cntry").alias("country"),
        F.col("cst_marital_status").alias("marital_status"),
        first_known("cst_gndr", "_gen").alias("gender"),
        F.col("_bdate").alias("birthdate"),
        F.col("cst_create_date").alias("create_date"),
    )
    return dense_keys(rows, DIM_CUSTOMER_ORDER, "customer_key")


def build_dim_products(products: DataFrame, categories: DataFrame, broadcast_limit=DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    cats = categories.select(
        F.col("id").alias("_id"),
        F.col("cat").alias("_cat"),
        F.col("subcat").alias("_subcat"),
        F.col("maintenance").alias("_maintenance"),
    )
    joined = lookup(S.current_products(products), cats, "cat_id", "_id", broadcast_limit=broadcast_limit)
    rows = joined.select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("_cat").alias("category"),
        F.col("_subcat").alias("subcategory"),
        F.col("_maintenance").alias("maintenance"),
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"),
    )
    return dense_keys(rows, DIM_PRODUCT_ORDER, "product_key")


def lookup_product_key(sales: DataFrame, dim_products: DataFrame, broadcast_limit=DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """Each sales line with the current product version's key, whatever the order date."""
    p = dim_products.select(F.col("product_number").alias("_pn"), "product_id", "product_key")
    joined = lookup(sales.select("sls_ord_num", "sls_prd_key"), p, "sls_prd_key", "_pn", broadcast_limit=broadcast_limit)
    return joined.select("sls_ord_num", "sls_prd_key", "product_id", "product_key")


def lookup_customer_key(sales: DataFrame, dim_customers: DataFrame, broadcast_limit=DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """Each sales line with its customer's key by customer id."""
    c = dim_customers.select(F.col("customer_id").alias("_cid"), "customer_key")
    joined = lookup(sales.select("sls_ord_num", "sls_cust_id"), c, "sls_cust_id", "_cid", broadcast_limit=broadcast_limit)
    return joined.select("sls_ord_num", "sls_cust_id", "customer_key")


def build_fact_sales(
    sales: DataFrame,
    dim_products: DataFrame,
    dim_customers: DataFrame,
    broadcast_limit=DEFAULT_BROADCAST_LIMIT,
) -> DataFrame:
    p = dim_products.select(F.col("product_number").alias("_pn"), "product_key")
    c = dim_customers.select(F.col("customer_id").alias("_cid"), "customer_key")
    joined = lookup(sales, p, "sls_prd_key", "_pn", broadcast_limit=broadcast_limit)
    joined = lookup(joined, c, "sls_cust_id", "_cid", broadcast_limit=broadcast_limit)
    return joined.select(
        F.col("sls_ord_num").alias("order_number"),
        "product_key",
        "customer_key",
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
    )


# ---------------------------------------------------------------------------
# SQL statements of the results (DuckDB)
# ---------------------------------------------------------------------------


def _nulls_first(cols: list[str]) -> str:
    return ", ".join(f"{c} NULLS FIRST" for c in cols)


_SILVER_CTES = f"""
sc AS ({S.SILVER_CUSTOMERS_SQL}),
sd AS ({S.SILVER_DEMOGRAPHICS_SQL}),
sl AS ({S.SILVER_LOCATIONS_SQL}),
sp AS ({S.SILVER_PRODUCTS_SQL}),
sg AS ({S.SILVER_CATEGORIES_SQL}),
ss AS ({S.SILVER_SALES_SQL})
"""

_DIM_CUSTOMERS_BODY = f"""
SELECT row_number() OVER (ORDER BY {_nulls_first(DIM_CUSTOMER_ORDER)}) AS customer_key, *
FROM (SELECT sc.cst_id AS customer_id, sc.cst_key AS customer_number, sc.cst_firstname AS first_name,
             sc.cst_lastname AS last_name, sl.cntry AS country, sc.cst_marital_status AS marital_status,
             coalesce(nullif(sc.cst_gndr, 'n/a'), sd.gen, 'n/a') AS gender, sd.bdate AS birthdate,
             sc.cst_create_date AS create_date
      FROM sc LEFT JOIN sd ON sc.cst_key = sd.cid LEFT JOIN sl ON sc.cst_key = sl.cid)
"""

_DIM_PRODUCTS_BODY = f"""
SELECT row_number() OVER (ORDER BY {_nulls_first(DIM_PRODUCT_ORDER)}) AS product_key, *
FROM (SELECT sp.prd_id AS product_id, sp.prd_key AS product_number, sp.prd_nm AS product_name,
             sp.cat_id AS category_id, sg.cat AS category, sg.subcat AS subcategory,
             sg.maintenance AS maintenance, sp.prd_cost AS cost, sp.prd_line AS product_line,
             sp.prd_start_dt AS start_date
      FROM sp LEFT JOIN sg ON sp.cat_id = sg.id WHERE sp.prd_end_dt IS NULL)
"""

GOLD_CTES = f"""{_SILVER_CTES},
dc AS ({_DIM_CUSTOMERS_BODY}),
dp AS ({_DIM_PRODUCTS_BODY}),
fs AS (SELECT ss.sls_ord_num AS order_number, dp.product_key, dc.customer_key,
              ss.sls_order_dt AS order_date, ss.sls_ship_dt AS shipping_date, ss.sls_due_dt AS due_date,
              ss.sls_sales AS sales_amount, ss.sls_quantity AS quantity, ss.sls_price AS price
       FROM ss LEFT JOIN dp ON ss.sls_prd_key = dp.product_number
               LEFT JOIN dc ON ss.sls_cust_id = dc.customer_id)
"""

DIM_CUSTOMERS_SQL = f"WITH {GOLD_CTES} SELECT * FROM dc"
DIM_PRODUCTS_SQL = f"WITH {GOLD_CTES} SELECT * FROM dp"
FACT_SALES_SQL = f"WITH {GOLD_CTES} SELECT * FROM fs"

JOIN_DEMOGRAPHICS_SQL = (
    f"WITH {_SILVER_CTES} SELECT sc.cst_id, sc.cst_key, sd.cid, sd.bdate, sd.gen "
    "FROM sc LEFT JOIN sd ON sc.cst_key = sd.cid"
)
JOIN_LOCATION_SQL = (
    f"WITH {_SILVER_CTES} SELECT sc.cst_id, sc.cst_key, sl.cntry AS country "
    "FROM sc LEFT JOIN sl ON sc.cst_key = sl.cid"
)
JOIN_CATEGORY_SQL = (
    f"WITH {_SILVER_CTES} SELECT sp.prd_id, sp.cat_id, sp.prd_key, sg.cat AS category, "
    "sg.subcat AS subcategory, sg.maintenance FROM sp LEFT JOIN sg ON sp.cat_id = sg.id"
)
RESOLVE_GENDER_SQL = (
    f"WITH {_SILVER_CTES} SELECT sc.cst_id, sc.cst_gndr AS crm_gender, sd.gen AS erp_gender, "
    "coalesce(nullif(sc.cst_gndr, 'n/a'), sd.gen, 'n/a') AS gender "
    "FROM sc LEFT JOIN sd ON sc.cst_key = sd.cid"
)
CUSTOMER_SURROGATE_KEY_SQL = (
    f"WITH {_SILVER_CTES} SELECT cst_id, row_number() OVER (ORDER BY cst_id NULLS FIRST) AS customer_key FROM sc"
)
PRODUCT_SURROGATE_KEY_SQL = (
    f"WITH {_SILVER_CTES} SELECT prd_id, prd_key, prd_start_dt, "
    f"row_number() OVER (ORDER BY {_nulls_first(PRODUCT_KEY_ORDER)}) AS product_key "
    "FROM sp WHERE prd_end_dt IS NULL"
)
LOOKUP_PRODUCT_KEY_SQL = (
    f"WITH {GOLD_CTES} SELECT ss.sls_ord_num, ss.sls_prd_key, dp.product_id, dp.product_key "
    "FROM ss LEFT JOIN dp ON ss.sls_prd_key = dp.product_number"
)
LOOKUP_CUSTOMER_KEY_SQL = (
    f"WITH {GOLD_CTES} SELECT ss.sls_ord_num, ss.sls_cust_id, dc.customer_key "
    "FROM ss LEFT JOIN dc ON ss.sls_cust_id = dc.customer_id"
)
