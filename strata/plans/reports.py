"""Reports over the star schema and the silver tables.

The fact is always reduced before it meets a dimension: each report first aggregates
sales lines by the dimension key it needs (a partial aggregation that combines on
the map side), so the join and the final grouping see one row per key instead of one
row per sales line. Windows run either on such small aggregates (months) or with a
rank filter that Spark applies per partition before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.cleansing import month_start
from strata.operators.joins import DEFAULT_BROADCAST_LIMIT, fits_broadcast, lookup
from strata.operators.sequence import largest_group, with_rank
from strata.operators.versions import match_version
from strata.plans import gold as G
from strata.plans import silver as S

# Relative standard deviation of the distinct-count sketch (HyperLogLog++).
DISTINCT_SKETCH_RSD = 0.01
# Accuracy parameter of the quantile sketch: rank error at most lines / accuracy.
QUANTILE_ACCURACY = 10_000
SALES_QUANTILES = (0.5, 0.9, 0.99)
TOP_CUSTOMERS_PER_COUNTRY = 3


def _sum_long(c: str) -> Column:
    return F.sum(F.col(c).cast("bigint"))


def customer_behavior(fact: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Orders, sales, units and first/last order date per customer dimension row."""
    per_key = fact.where(F.col("customer_key").isNotNull()).groupBy(F.col("customer_key").alias("_ck")).agg(
        F.count_distinct("order_number").alias("_orders"),
        _sum_long("sales_amount").alias("_sales"),
        _sum_long("quantity").alias("_quantity"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    dims = dim_customers.select("customer_key", "customer_id", "customer_number")
    # both sides are customer-sized and the right one is computed: the planner decides
    joined = lookup(dims, per_key, "customer_key", "_ck", broadcast_limit=None)
    return joined.select(
        "customer_key",
        "customer_id",
        "customer_number",
        F.coalesce(F.col("_orders"), F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce(F.col("_sales"), F.lit(0)).cast("bigint").alias("total_sales"),
        F.coalesce(F.col("_quantity"), F.lit(0)).cast("bigint").alias("total_quantity"),
        "first_order_date",
        "last_order_date",
    )


def product_performance(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Sales, units, margin at current cost and rank by sales within the category."""
    per_key = fact.where(F.col("product_key").isNotNull()).groupBy(F.col("product_key").alias("_pk")).agg(
        _sum_long("sales_amount").alias("_sales"),
        _sum_long("quantity").alias("_quantity"),
    )
    dims = dim_products.select("product_key", "product_number", "category", "cost")
    joined = lookup(dims, per_key, "product_key", "_pk", broadcast_limit=None)
    totals = joined.select(
        "product_key",
        "product_number",
        "category",
        F.coalesce(F.col("_sales"), F.lit(0)).cast("bigint").alias("total_sales"),
        F.coalesce(F.col("_quantity"), F.lit(0)).cast("bigint").alias("total_quantity"),
        "cost",
    )
    # one row per dimension row: the dimension tells the largest category
    ranked = with_rank(totals, ["category"], ["total_sales"], "sales_rank", descending=True,
                       largest=largest_group(dim_products, ["category"]))
    return ranked.select(
        "product_key",
        "product_number",
        "category",
        "total_sales",
        "total_quantity",
        (F.col("total_sales") - F.col("total_quantity") * F.col("cost")).cast("bigint").alias("margin"),
        "sales_rank",
    )


def sales_trends(fact: DataFrame) -> DataFrame:
    """Monthly sales, change on the previous month with sales, and running total.

    The window runs over the monthly aggregate: one row per calendar month.
    """
    monthly = (
        fact.where(F.col("order_date").isNotNull())
        .groupBy(month_start("order_date").alias("month"))
        .agg(
            _sum_long("sales_amount").alias("total_sales"),
            _sum_long("quantity").alias("total_quantity"),
            F.count_distinct("order_number").alias("orders"),
        )
    )
    by_month = Window.orderBy("month")
    return monthly.select(
        "month",
        "total_sales",
        "total_quantity",
        F.col("orders").cast("bigint").alias("orders"),
        (F.col("total_sales") - F.lag("total_sales").over(by_month)).alias("change_from_previous"),
        F.sum("total_sales").over(by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("running_total"),
    )


def as_of_product_version(sales: DataFrame, products: DataFrame, broadcast_limit=DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """Each sales line matched to the product version valid on its order date."""
    lines = sales.select("sls_ord_num", "sls_prd_key", "sls_order_dt")
    versions = products.select(
        F.col("prd_key").alias("_vkey"), "prd_id", "prd_cost",
        F.col("prd_start_dt").alias("_from"), F.col("prd_end_dt").alias("_to"),
    )
    if broadcast_limit is not None and fits_broadcast(versions, broadcast_limit):
        versions = F.broadcast(versions)
    matched = match_version(lines, versions, "sls_prd_key", "sls_order_dt", "_vkey", "_from", "_to")
    return matched.select("sls_ord_num", "sls_prd_key", "sls_order_dt", "prd_id", "prd_cost")


def _month_index(d: Column) -> Column:
    return F.year(d) * 12 + F.month(d)


def customer_cohorts(sales: DataFrame) -> DataFrame:
    """Active customers per first-purchase month and months since that month.

    Lines are first reduced to distinct (customer, month) pairs, so each customer
    contributes at most one row per month to the later steps.
    """
    active = (
        sales.where(F.col("sls_cust_id").isNotNull() & F.col("sls_order_dt").isNotNull())
        .select("sls_cust_id", month_start("sls_order_dt").alias("month"))
        .distinct()
    )
    cohort = Window.partitionBy("sls_cust_id")
    tagged = active.withColumn("cohort_month", F.min("month").over(cohort))
    return (
        tagged.groupBy(
            "cohort_month",
            (_month_index(F.col("month")) - _month_index(F.col("cohort_month"))).cast("int").alias("months_since"),
        )
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )


def sales_by_country_month(fact: DataFrame, dim_customers: DataFrame, broadcast_limit=DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """Monthly sales and buying customers per customer country."""
    per_key = (
        fact.where(F.col("order_date").isNotNull())
        .groupBy(F.col("customer_key").alias("_ck"), month_start("order_date").alias("month"))
        .agg(_sum_long("sales_amount").alias("_sales"))
    )
    dims = dim_customers.select(F.col("customer_key").alias("_dk"), "customer_id", "country")
    joined = lookup(per_key, dims, "_ck", "_dk", broadcast_limit=broadcast_limit)
    return joined.groupBy("country", "month").agg(
        F.sum("_sales").alias("total_sales"),
        F.count_distinct("customer_id").cast("bigint").alias("customers"),
    )


def category_sales_rollup(fact: DataFrame, dim_products: DataFrame, broadcast_limit=DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """Sales and units by category and subcategory, with category subtotals and a total."""
    per_key = fact.groupBy(F.col("product_key").alias("_pk")).agg(
        _sum_long("sales_amount").alias("_sales"),
        _sum_long("quantity").alias("_quantity"),
    )
    dims = dim_products.select(F.col("product_key").alias("_dk"), "category", "subcategory")
    joined = lookup(per_key, dims, "_pk", "_dk", broadcast_limit=broadcast_limit)
    rolled = joined.rollup("category", "subcategory").agg(
        F.sum("_sales").alias("total_sales"),
        F.sum("_quantity").alias("total_quantity"),
        F.grouping_id().alias("_level"),
    )
    level = (
        F.when(F.col("_level") == 0, "subcategory").when(F.col("_level") == 1, "category").otherwise("total")
    )
    return rolled.select(level.alias("level"), "category", "subcategory", "total_sales", "total_quantity")


def customer_match_rates(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """How well CRM customer numbers line up with ERP demographics and locations."""

    def key_set(df: DataFrame, key: str, flag: str) -> DataFrame:
        return df.select(F.col(key).alias(flag + "_k")).where(F.col(flag + "_k").isNotNull()).distinct().withColumn(flag, F.lit(True))

    d = key_set(demographics, "cid", "_d")
    loc = key_set(locations, "cid", "_l")
    c = customers.select("cst_key")
    flags = lookup(lookup(c, d, "cst_key", "_d_k"), loc, "cst_key", "_l_k")
    has_d, has_l = F.col("_d").isNotNull(), F.col("_l").isNotNull()
    customer_side = flags.agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(has_d).alias("with_demographics"),
        F.count_if(has_l).alias("with_location"),
        F.count_if(has_d & has_l).alias("with_both"),
    )
    known = key_set(customers, "cst_key", "_c")

    def unmatched(df: DataFrame, name: str) -> DataFrame:
        rows = lookup(df, known, "cid", "_c_k", how="left_anti")
        return rows.agg(F.count(F.lit(1)).alias(name))

    metrics = (
        customer_side.select(F.posexplode(F.array(*[F.col(c) for c in customer_side.columns])).alias("_i", "_v"))
        .unionByName(unmatched(demographics, "v").select(F.lit(4).alias("_i"), F.col("v").alias("_v")))
        .unionByName(unmatched(locations, "v").select(F.lit(5).alias("_i"), F.col("v").alias("_v")))
    )
    names = [*customer_side.columns, "demographics_unmatched", "locations_unmatched"]
    return metrics.agg(
        *[F.max(F.when(F.col("_i") == i, F.col("_v"))).cast("bigint").alias(n) for i, n in enumerate(names)]
    )


def top_customers_by_country(
    behavior: DataFrame,
    dim_customers: DataFrame,
    top: int = TOP_CUSTOMERS_PER_COUNTRY,
    broadcast_limit=DEFAULT_BROADCAST_LIMIT,
) -> DataFrame:
    """The customers with the highest sales in each country, ties included.

    The rank filter lets Spark keep only the leading rows of each country in every
    partition before the shuffle, so a populous country never lands whole in one task.
    """
    countries = dim_customers.select(F.col("customer_key").alias("_dk"), "country")
    joined = lookup(behavior.select("customer_key", "customer_id", "total_sales"), countries, "customer_key", "_dk",
                    broadcast_limit=broadcast_limit)
    per_customer = (
        joined.groupBy("country", "customer_id")
        .agg(F.max("total_sales").alias("total_sales"))
        .where(F.col("total_sales") != 0)
    )
    ranking = Window.partitionBy("country").orderBy(F.col("total_sales").desc())
    ranked = per_customer.withColumn("sales_rank", F.rank().over(ranking))
    return ranked.where(F.col("sales_rank") <= top).select(
        "country", "customer_id", "total_sales", F.col("sales_rank").cast("int").alias("sales_rank")
    )


def approx_distinct_customers_by_month(sales: DataFrame, rsd: float = DISTINCT_SKETCH_RSD) -> DataFrame:
    """Estimated distinct buying customers per month, from a mergeable sketch."""
    return (
        sales.where(F.col("sls_order_dt").isNotNull() & F.col("sls_cust_id").isNotNull())
        .groupBy(month_start("sls_order_dt").alias("month"))
        .agg(F.approx_count_distinct("sls_cust_id", rsd).cast("double").alias("approx_customers"))
    )


def approx_sales_quantiles(
    fact: DataFrame,
    dim_products: DataFrame,
    accuracy: int = QUANTILE_ACCURACY,
    broadcast_limit=DEFAULT_BROADCAST_LIMIT,
) -> DataFrame:
    """Estimated median, 90th and 99th percentile of line amounts per category."""
    lines = fact.where(F.col("sales_amount").isNotNull()).select("product_key", "sales_amount")
    dims = dim_products.select(F.col("product_key").alias("_dk"), "category")
    joined = lookup(lines, dims, "product_key", "_dk", broadcast_limit=broadcast_limit)
    q = F.percentile_approx("sales_amount", list(SALES_QUANTILES), accuracy)
    agg = joined.groupBy("category").agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"))
    return agg.select(
        "category",
        "lines",
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"),
        F.col("_q")[2].cast("int").alias("p99"),
    )


def order_fulfilment_times(sales: DataFrame) -> DataFrame:
    """Shipping lead times per order month, to monitor delivery performance.

    Over cleaned lines with an order date: ``lines``; ``shipped_lines`` with a ship date;
    ``avg_days_to_ship`` and ``max_days_to_ship`` from order to shipping over those;
    ``late_lines`` shipped after their due date; ``shipped_before_order`` with a ship
    date before the order date. One aggregation grouped by month.
    """
    o, sh, due = F.col("sls_order_dt"), F.col("sls_ship_dt"), F.col("sls_due_dt")
    days = F.datediff(sh, o)
    return (
        sales.where(o.isNotNull())
        .groupBy(month_start(o).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count(sh).alias("shipped_lines"),
            F.avg(days).alias("avg_days_to_ship"),
            F.max(days).alias("max_days_to_ship"),
            F.count_if(sh > due).alias("late_lines"),
            F.count_if(sh < o).alias("shipped_before_order"),
        )
    )


def product_version_history(products: DataFrame) -> DataFrame:
    """Per product number: versions, categories, first and latest start, cost change.

    Over cleaned product versions grouped by product number (a number listed under two
    category codes counts once): ``versions``; ``categories`` (distinct category ids);
    ``first_start_date`` and ``latest_start_date``; ``first_cost`` and ``latest_cost``,
    the costs of the first and last version in order of start date, version id and
    cost (NULLs first). One aggregation: the first and last versions are struct minima
    and maxima, so no window is needed.
    """
    ranked = F.struct("prd_start_dt", "prd_id", "prd_cost")
    agg = products.groupBy("prd_key").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_distinct("cat_id").alias("categories"),
        F.min("prd_start_dt").alias("first_start_date"),
        F.max("prd_start_dt").alias("latest_start_date"),
        F.min(ranked).alias("_first"),
        F.max(ranked).alias("_last"),
    )
    return agg.select(
        F.col("prd_key").alias("product_number"),
        "versions",
        "categories",
        "first_start_date",
        "latest_start_date",
        F.col("_first.prd_cost").alias("first_cost"),
        F.col("_last.prd_cost").alias("latest_cost"),
    )


# Segments from recency and frequency scores (1 = weakest quartile, 4 = strongest).
SEGMENT_RULES = (
    ("champions", "r_score >= 4 AND f_score >= 4"),
    ("loyal", "r_score >= 3 AND f_score >= 3"),
    ("big_spenders", "m_score >= 4"),
    ("recent", "r_score >= 3"),
    ("at_risk", "f_score >= 3"),
    ("hibernating", "TRUE"),
)
NO_PURCHASE_SEGMENT = "no_purchases"


def _quartile_score(c: Column, cuts: list[float], higher_is_better: bool = True) -> Column:
    score = F.lit(1)
    for cut in cuts:
        score = score + F.when(c > cut if higher_is_better else c < cut, 1).otherwise(0)
    return score


def customer_segments(
    sales: DataFrame,
    customers: DataFrame,
    locations: DataFrame,
    as_of: dt.date = S.DEFAULT_AS_OF,
    broadcast_limit=DEFAULT_BROADCAST_LIMIT,
) -> DataFrame:
    """Recency/frequency/monetary segments per cleaned customer.

    Each customer with purchases gets quartile scores for recency (days since the last
    order up to ``as_of``), frequency (distinct orders) and monetary value (total
    sales); the quartile cuts come from approximate quantiles (three numbers per
    measure), and equal cuts count each, so the top score stays in reach. Every purchase
    counts, also one with no date or a date after ``as_of``; a customer with only such
    purchases has the lowest recency score. Customers without purchases form their own
    segment.
    """
    per_customer = sales.groupBy(F.col("sls_cust_id").alias("_cid")).agg(
        F.count_distinct("sls_ord_num").cast("bigint").alias("orders"),
        F.coalesce(_sum_long("sls_sales"), F.lit(0)).alias("total_sales"),
        F.max(F.when(F.col("sls_order_dt") <= F.lit(as_of), F.col("sls_order_dt"))).alias("last_order_date"),
    )
    country = (
        locations.groupBy(F.col("cid").alias("_lcid")).agg(F.min("cntry").alias("country"))
    )
    base = lookup(customers.select("cst_id", "cst_key"), country, "cst_key", "_lcid", broadcast_limit=broadcast_limit)
    joined = lookup(base, per_customer, "cst_id", "_cid", broadcast_limit=None)
    measured = joined.select(
        F.col("cst_id").alias("customer_id"),
        "country",
        F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce(F.col("total_sales"), F.lit(0)).cast("bigint").alias("total_sales"),
        "last_order_date",
        F.datediff(F.lit(as_of), F.col("last_order_date")).alias("recency_days"),
    )
    buyers = measured.where(F.col("orders") > 0)
    cuts = buyers.approxQuantile(["recency_days", "orders", "total_sales"], [0.25, 0.5, 0.75], 0.001)
    r_cuts, f_cuts, m_cuts = (c or [] for c in cuts)
    scored = measured.select(
        "*",
        _quartile_score(F.col("recency_days"), r_cuts[::-1], higher_is_better=False).alias("r_score"),
        _quartile_score(F.col("orders"), f_cuts).alias("f_score"),
        _quartile_score(F.col("total_sales"), m_cuts).alias("m_score"),
    )
    segment = F.when(F.col("orders") == 0, F.lit(NO_PURCHASE_SEGMENT))
    for name, rule in SEGMENT_RULES:
        segment = segment.when(F.expr(rule), F.lit(name))
    has_orders = F.col("orders") > 0
    return scored.select(
        "customer_id", "country", "orders", "total_sales", "last_order_date", "recency_days",
        F.when(has_orders, F.col("r_score")).cast("int").alias("r_score"),
        F.when(has_orders, F.col("f_score")).cast("int").alias("f_score"),
        F.when(has_orders, F.col("m_score")).cast("int").alias("m_score"),
        segment.alias("segment"),
    )


# ---------------------------------------------------------------------------
# SQL statements of the results (DuckDB)
# ---------------------------------------------------------------------------

_W = f"WITH {G.GOLD_CTES}"

CUSTOMER_BEHAVIOR_SQL = f"""{_W},
a AS (SELECT customer_key, count(DISTINCT order_number) AS orders, sum(sales_amount) AS s,
             sum(quantity) AS q, min(order_date) AS f, max(order_date) AS l
      FROM fs WHERE customer_key IS NOT NULL GROUP BY customer_key)
SELECT dc.customer_key, dc.customer_id, dc.customer_number, CAST(coalesce(a.orders, 0) AS BIGINT) AS orders,
       CAST(coalesce(a.s, 0) AS BIGINT) AS total_sales, CAST(coalesce(a.q, 0) AS BIGINT) AS total_quantity,
       a.f AS first_order_date, a.l AS last_order_date
FROM dc LEFT JOIN a ON dc.customer_key = a.customer_key
"""

PRODUCT_PERFORMANCE_SQL = f"""{_W},
a AS (SELECT product_key, sum(sales_amount) AS s, sum(quantity) AS q FROM fs
      WHERE product_key IS NOT NULL GROUP BY product_key),
t AS (SELECT dp.product_key, dp.product_number, dp.category, CAST(coalesce(a.s, 0) AS BIGINT) AS total_sales,
             CAST(coalesce(a.q, 0) AS BIGINT) AS total_quantity, dp.cost
      FROM dp LEFT JOIN a ON dp.product_key = a.product_key)
SELECT product_key, product_number, category, total_sales, total_quantity,
       CAST(total_sales - total_quantity * cost AS BIGINT) AS margin,
       CAST(rank() OVER (PARTITION BY category ORDER BY total_sales DESC) AS INTEGER) AS sales_rank
FROM t
"""

SALES_TRENDS_SQL = f"""{_W},
m AS (SELECT date_trunc('month', order_date)::DATE AS month, CAST(sum(sales_amount) AS BIGINT) AS total_sales,
             CAST(sum(quantity) AS BIGINT) AS total_quantity, count(DISTINCT order_number) AS orders
      FROM fs WHERE order_date IS NOT NULL GROUP BY 1)
SELECT month, total_sales, total_quantity, CAST(orders AS BIGINT) AS orders,
       total_sales - lag(total_sales) OVER (ORDER BY month) AS change_from_previous,
       CAST(sum(total_sales) OVER (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
         AS running_total
FROM m
"""

AS_OF_PRODUCT_VERSION_SQL = f"""{_W}
SELECT ss.sls_ord_num, ss.sls_prd_key, ss.sls_order_dt, sp.prd_id, sp.prd_cost
FROM ss LEFT JOIN sp ON sp.prd_key = ss.sls_prd_key AND sp.prd_start_dt <= ss.sls_order_dt
                    AND (sp.prd_end_dt IS NULL OR sp.prd_end_dt >= ss.sls_order_dt)
"""

CUSTOMER_COHORTS_SQL = f"""{_W},
a AS (SELECT DISTINCT sls_cust_id, date_trunc('month', sls_order_dt)::DATE AS month FROM ss
      WHERE sls_cust_id IS NOT NULL AND sls_order_dt IS NOT NULL),
c AS (SELECT *, min(month) OVER (PARTITION BY sls_cust_id) AS cohort_month FROM a)
SELECT cohort_month,
       CAST((year(month) * 12 + month(month)) - (year(cohort_month) * 12 + month(cohort_month)) AS INTEGER)
         AS months_since,
       count(*) AS active_customers
FROM c GROUP BY 1, 2
"""

SALES_BY_COUNTRY_MONTH_SQL = f"""{_W}
SELECT dc.country, date_trunc('month', fs.order_date)::DATE AS month,
       CAST(sum(fs.sales_amount) AS BIGINT) AS total_sales, count(DISTINCT dc.customer_id) AS customers
FROM fs LEFT JOIN dc ON fs.customer_key = dc.customer_key
WHERE fs.order_date IS NOT NULL
GROUP BY 1, 2
"""

CATEGORY_SALES_ROLLUP_SQL = f"""{_W}
SELECT CASE grouping(dp.category, dp.subcategory) WHEN 0 THEN 'subcategory' WHEN 1 THEN 'category'
            ELSE 'total' END AS level,
       dp.category, dp.subcategory, CAST(sum(fs.sales_amount) AS BIGINT) AS total_sales,
       CAST(sum(fs.quantity) AS BIGINT) AS total_quantity
FROM fs LEFT JOIN dp ON fs.product_key = dp.product_key
GROUP BY ROLLUP (dp.category, dp.subcategory)
"""

CUSTOMER_MATCH_RATES_SQL = f"""{_W},
f AS (SELECT sc.cst_key,
             EXISTS (SELECT 1 FROM sd WHERE sd.cid = sc.cst_key) AS d,
             EXISTS (SELECT 1 FROM sl WHERE sl.cid = sc.cst_key) AS l
      FROM sc)
SELECT count(*) AS customers, count(*) FILTER (WHERE d) AS with_demographics,
       count(*) FILTER (WHERE l) AS with_location, count(*) FILTER (WHERE d AND l) AS with_both,
       (SELECT count(*) FROM sd WHERE NOT EXISTS (SELECT 1 FROM sc WHERE sc.cst_key = sd.cid))
         AS demographics_unmatched,
       (SELECT count(*) FROM sl WHERE NOT EXISTS (SELECT 1 FROM sc WHERE sc.cst_key = sl.cid))
         AS locations_unmatched
FROM f
"""

TOP_CUSTOMERS_BY_COUNTRY_SQL = f"""{_W},
a AS (SELECT customer_key, sum(sales_amount) AS s FROM fs WHERE customer_key IS NOT NULL GROUP BY 1),
b AS (SELECT dc.country, dc.customer_id, max(CAST(coalesce(a.s, 0) AS BIGINT)) AS total_sales
      FROM dc LEFT JOIN a ON dc.customer_key = a.customer_key GROUP BY 1, 2),
r AS (SELECT *, rank() OVER (PARTITION BY country ORDER BY total_sales DESC) AS sales_rank
      FROM b WHERE total_sales != 0)
SELECT country, customer_id, total_sales, CAST(sales_rank AS INTEGER) AS sales_rank FROM r
WHERE sales_rank <= {TOP_CUSTOMERS_PER_COUNTRY}
"""

ORDER_FULFILMENT_TIMES_SQL = f"""{_W}
SELECT date_trunc('month', sls_order_dt)::DATE AS month, count(*) AS lines, count(sls_ship_dt) AS shipped_lines,
       avg(sls_ship_dt - sls_order_dt) AS avg_days_to_ship, max(sls_ship_dt - sls_order_dt) AS max_days_to_ship,
       count(*) FILTER (WHERE sls_ship_dt > sls_due_dt) AS late_lines,
       count(*) FILTER (WHERE sls_ship_dt < sls_order_dt) AS shipped_before_order
FROM ss WHERE sls_order_dt IS NOT NULL GROUP BY 1
"""

PRODUCT_VERSION_HISTORY_SQL = f"""{_W},
r AS (SELECT *, row_number() OVER (PARTITION BY prd_key ORDER BY prd_start_dt NULLS FIRST, prd_id NULLS FIRST,
                                   prd_cost NULLS FIRST) AS a,
                row_number() OVER (PARTITION BY prd_key ORDER BY prd_start_dt DESC NULLS LAST, prd_id DESC NULLS LAST,
                                   prd_cost DESC NULLS LAST) AS z
      FROM sp)
SELECT prd_key AS product_number, count(*) AS versions, count(DISTINCT cat_id) AS categories,
       min(prd_start_dt) AS first_start_date, max(prd_start_dt) AS latest_start_date,
       max(CASE WHEN a = 1 THEN prd_cost END) AS first_cost, max(CASE WHEN z = 1 THEN prd_cost END) AS latest_cost
FROM r GROUP BY prd_key
"""
