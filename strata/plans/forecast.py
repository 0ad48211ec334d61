"""Monthly sales forecasts per product category.

A category's forecast is its yearly level times the month's share of a year. The level is a mean of
past years in which recent ones weigh more. The share lies between the category's own and that of
all categories together: it leans to its own as far as its months differ from the common ones by
more than they vary from year to year. Few noisy years then don't pass for a season.

Sales are first summed by product and month and then by category, so the model works on one row
per category and month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from strata.functions.cleansing import month_start
from strata.operators.joins import lookup
from strata.sources.storage import stored_copy

FIRST_DAY, LAST_DAY = dt.date(2019, 1, 1), dt.date(2024, 12, 31)
#: The weight of a year relative to the one after it.
YEAR_WEIGHT = 0.8


def category_months(fact: DataFrame, dim_products: DataFrame, first: dt.date = FIRST_DAY, last: dt.date = LAST_DAY) -> DataFrame:
    """Sales of every category in every month from ``first`` to ``last``, 0 where there are none."""
    lines = fact.where(F.col("order_date").between(first, last))
    by_product = lines.groupBy("product_key", month_start("order_date").alias("month")).agg(F.sum(F.col("sales_amount").cast("bigint")).alias("sales"))
    products = dim_products.select(F.col("product_key").alias("_pk"), "category")
    sold = lookup(by_product, products, "product_key", "_pk").groupBy("category", "month").agg(F.sum("sales").alias("sales"))
    sold = stored_copy(sold, "category-months")  # read several times below and by forecasts
    months = F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("interval 1 month"))).alias("month")
    blank = sold.select("category").distinct().select("category", months, F.lit(0).cast("bigint").alias("sales"))
    return sold.unionByName(blank).groupBy("category", "month").agg(F.coalesce(F.sum("sales"), F.lit(0)).alias("sales"))


def sales_forecast(fact: DataFrame, dim_products: DataFrame, first: dt.date = FIRST_DAY, last: dt.date = LAST_DAY) -> DataFrame:
    """Forecasts for the year of ``last``, as a test on known sales, and for the year after it.

    Each forecast is learned only from the years before its own. Products without a category, and
    lines without a product, form a category of their own (NULL).
    """
    months = category_months(fact, dim_products, first, last)
    known = months.select("category", F.year("month").alias("year"), F.month("month").alias("m"), F.col("sales").cast("double").alias("sales"))
    # each target year with all rows of the years before it
    past = known.withColumn("target", F.explode(F.array(F.lit(last.year), F.lit(last.year + 1)))).where("year < target")
    in_year, in_month, own = W.partitionBy("target", "category", "year"), W.partitionBy("target", "category", "m"), W.partitionBy("target", "category")
    common_month, common = W.partitionBy("target", "m"), W.partitionBy("target")
    past = past.withColumns({
        "total": F.sum("sales").over(in_year),
        "weight": F.pow(F.lit(YEAR_WEIGHT), F.col("target") - F.col("year")),
        "common": F.coalesce(F.try_divide(F.sum("sales").over(common_month), F.sum("sales").over(common)), F.lit(1 / 12)),
    }).withColumn("share", F.try_divide("sales", "total"))
    past = past.withColumns({
        "level": F.sum(F.col("total") * F.col("weight")).over(own) / F.sum("weight").over(own),
        "own": F.avg("share").over(in_month),
        "noise": F.var_samp("share").over(in_month) / F.count("share").over(in_month),
    })
    past = past.withColumn("trust", F.greatest(F.lit(0.0), 1 - F.try_divide(F.avg("noise").over(own), F.avg(F.pow(F.col("own") - F.col("common"), 2)).over(own))))
    share = F.col("common") + F.coalesce("trust", F.lit(0.0)) * (F.coalesce("own", "common") - F.col("common"))
    forecast = past.groupBy("category", F.make_date("target", "m", F.lit(1)).alias("month")).agg(F.max(F.col("level") * share).alias("forecast_sales"))
    actual = months.where(F.year("month") == last.year).select("category", "month", F.col("sales").alias("actual_sales"))
    both = forecast.unionByName(actual, allowMissingColumns=True).groupBy("category", "month")
    return both.agg(F.max("actual_sales").alias("actual_sales"), F.max("forecast_sales").alias("forecast_sales"))


def customer_value_forecast(customers: DataFrame, sales: DataFrame, last_year: int = LAST_DAY.year, years: int = 5) -> DataFrame:
    """What each customer will buy for in ``last_year``, as a test on known sales, and in the year after it.

    A forecast is the mean of the customer's ``years`` years before it, in which recent ones weigh
    more and years without sales count as 0. Customers keep their habits for longer than one year
    shows, so this errs less than repeating the last year. Sales without a date or customer are left out.
    """
    year = F.year("sls_order_dt")
    known = sales.where(F.col("sls_cust_id").isNotNull() & year.between(last_year - years, last_year))
    sums = [F.sum(F.when(year == y, F.col("sls_sales").cast("bigint"))).alias(f"y{y}") for y in range(last_year - years, last_year + 1)]
    by_customer = known.groupBy(F.col("sls_cust_id").alias("_customer")).agg(*sums)
    # both sides hold a row per customer: measuring one for a broadcast would compute it twice
    rows = lookup(customers.select(F.col("cst_id").alias("customer_id")), by_customer, "customer_id", "_customer", broadcast_limit=None)
    bought = {y: F.coalesce(F.col(f"y{y}"), F.lit(0)) for y in range(last_year - years, last_year + 1)}

    def forecast(target: int) -> F.Column:
        weights = {y: YEAR_WEIGHT ** (target - y) for y in range(target - years, target)}
        return F.greatest(F.lit(0.0), sum(bought[y] * w for y, w in weights.items()) / sum(weights.values()))

    test = F.struct(F.lit(last_year).alias("year"), bought[last_year].alias("actual_sales"), forecast(last_year).alias("forecast_sales"))
    coming = F.struct(F.lit(last_year + 1).alias("year"), F.lit(None).cast("bigint").alias("actual_sales"), forecast(last_year + 1).alias("forecast_sales"))
    return rows.select("customer_id", F.explode(F.array(test, coming)).alias("f")).select("customer_id", "f.*")
