"""Why a category's yearly sales changed, by what its customers did.

Every customer's sum of a year counts twice: for that year, and as the previous sum of the year after.
One aggregation then sees both sums of a customer side by side, without joining years.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.joins import lookup
from strata.plans import gold as G


def sales_change_drivers(fact: DataFrame, dim_customers: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Per category and year with sales lines: the change on the year before, split by customers.

    ``won`` are sales to customers who bought nothing in the category the year before, ``lost`` those
    missing from customers who bought nothing this year, and the rest comes from customers of both
    years. Lines without a known customer form one customer, those without a category one category.
    """
    lines = fact.where("order_date IS NOT NULL").select("product_key", "customer_key", F.year("order_date").alias("year"), "sales_amount")
    # few lines share all three keys: dealt out first, they are summed in small partitions and not a whole file at a time
    keys = ["product_key", "customer_key", "year"]
    sums = lines.repartition(*keys).groupBy(*keys).agg(F.coalesce(F.sum(F.col("sales_amount").cast("bigint")), F.lit(0)).alias("sales"))
    sums = lookup(sums, dim_products.select(F.col("product_key").alias("_pk"), "category"), "product_key", "_pk")
    sums = lookup(sums, dim_customers.select(F.col("customer_key").alias("_ck"), "customer_id"), "customer_key", "_ck")
    in_year = F.struct("year", F.col("sales").alias("now"), F.lit(None).cast("bigint").alias("before"))
    year_after = F.struct((F.col("year") + 1).alias("year"), F.lit(None).cast("bigint").alias("now"), F.col("sales").alias("before"))
    both = sums.select("category", "customer_id", F.explode(F.array(in_year, year_after)).alias("s")).select("category", "customer_id", "s.*")
    # a sum stays NULL where the customer has no line
    customers = both.groupBy("category", "year", "customer_id").agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
    change = F.col("now") - F.col("before")

    def total(value: F.Column) -> F.Column:
        return F.coalesce(F.sum(value), F.lit(0))

    drivers = customers.groupBy("category", "year").agg(
        total(F.col("before")).alias("previous_sales"),
        total(F.col("now")).alias("sales"),
        total(F.when(F.col("before").isNull(), F.col("now"))).alias("won"),
        total(F.when(F.col("now").isNull(), -F.col("before"))).alias("lost"),
        total(F.when(change > 0, change)).alias("bought_more"),
        total(F.when(change < 0, change)).alias("bought_less"),
        F.count("now").alias("_buyers"),
    )
    return drivers.where("_buyers > 0").drop("_buyers")


SALES_CHANGE_DRIVERS_SQL = f"""
WITH {G.GOLD_CTES},
s AS (SELECT category, customer_id, CAST(year(order_date) AS INTEGER) AS y, CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS sales
      FROM fs LEFT JOIN dp USING (product_key) LEFT JOIN dc USING (customer_key) WHERE order_date IS NOT NULL GROUP BY ALL),
pairs AS (SELECT CASE WHEN n.y IS NULL THEN p.category ELSE n.category END AS category, coalesce(n.y, p.y + 1) AS year, n.sales AS now, p.sales AS before
          FROM s n FULL JOIN s p ON n.category IS NOT DISTINCT FROM p.category AND n.customer_id IS NOT DISTINCT FROM p.customer_id AND n.y = p.y + 1)
SELECT category, year, CAST(coalesce(sum(before), 0) AS BIGINT) AS previous_sales, CAST(coalesce(sum(now), 0) AS BIGINT) AS sales,
       CAST(coalesce(sum(now) FILTER (before IS NULL), 0) AS BIGINT) AS won, CAST(coalesce(-sum(before) FILTER (now IS NULL), 0) AS BIGINT) AS lost,
       CAST(coalesce(sum(now - before) FILTER (now > before), 0) AS BIGINT) AS bought_more,
       CAST(coalesce(sum(now - before) FILTER (now < before), 0) AS BIGINT) AS bought_less
FROM pairs GROUP BY category, year HAVING count(now) > 0
"""
