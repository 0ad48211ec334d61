"""Plans that must read or hold large tables only as far as they need, on rows made up for the tests."""

import datetime as dt

from strata.plans.checks import duplicate_sales_lines
from strata.plans.drivers import sales_change_drivers
from strata.plans.forecast import sales_forecast
from strata.sources.schemas import BRONZE, read_schema

FACT = "product_key long, customer_key long, order_date date, sales_amount int"


def _plan(df, which: str) -> str:
    return getattr(df._jdf.queryExecution(), which)().toString()


def test_repeated_lines_are_counted_after_dealing_them_out(spark):
    lines = [("SO1", "p", 1, 20240105, 20240106, None, 1, 1, 1)] * 2 + [("SO2", "p", 1, 20240105, 20240106, None, 1, 1, 1)]
    found = duplicate_sales_lines(spark.createDataFrame(lines, read_schema(BRONZE["crm_sales_details"])))
    assert [(r.sls_ord_num, r.copies) for r in found.collect()] == [("SO1", 2)]
    plan = _plan(found, "executedPlan").split("== Initial Plan ==")[-1]
    assert plan.rindex("HashAggregate") < plan.index("hashpartitioning")


def test_yearly_sums_are_made_after_dealing_lines_out(spark):
    fact = spark.createDataFrame([(1, 1, dt.date(2023, 1, 1), 5), (1, 1, dt.date(2024, 1, 1), 7)], FACT)
    customers = spark.createDataFrame([(1, 10)], "customer_key long, customer_id long")
    drivers = sales_change_drivers(fact, customers, spark.createDataFrame([(1, "A")], "product_key long, category string"))
    plan = _plan(drivers, "executedPlan").split("== Initial Plan ==")[-1]
    assert plan.rindex("HashAggregate") < plan.index("hashpartitioning(product_key")
    assert {r.year: (r.previous_sales, r.sales, r.bought_more) for r in drivers.collect()} == {2023: (0, 5, 0), 2024: (5, 7, 2)}


def test_forecasts_read_the_sales_once(spark):
    fact = spark.createDataFrame([(1, 1, dt.date(y, 3, 1), 100) for y in range(2019, 2025)], FACT)
    forecast = sales_forecast(fact, spark.createDataFrame([(1, "A")], "product_key long, category string"))
    assert "sales_amount" not in _plan(forecast, "optimizedPlan")
    assert forecast.where("actual_sales > 0").count() == 1
