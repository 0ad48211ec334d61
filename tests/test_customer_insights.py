"""Offers, customer forecasts and the search for doubles on small rows made up for the tests."""

import datetime as dt

import pytest
from strata.plans.doubles import duplicate_customers
from strata.plans.forecast import customer_value_forecast

SALES = "sls_cust_id long, sls_prd_key string, sls_order_dt date, sls_sales int"


def test_doubles_despite_slips(spark):
    born, other = dt.date(1980, 5, 1), dt.date(1980, 5, 2)
    people = [
        (1, "Maria", "Keller", born), (2, "keller", " MARIA ", born), (3, "Maria", "Kller", born), (4, "aMria", "Keller", born),
        (5, "Maria", "Keller", other), (6, "Marta", "Kelter", born), (7, None, "Keller", born), (8, "Maria", "Keller", None),
        (9, "Al", "Keller", born), (10, "Ed", "Keller", born), (-11, "Maria", "Keller", other),
    ]
    rows = duplicate_customers(spark.createDataFrame(people, "customer_id long, first_name string, last_name string, birth_date date")).collect()
    assert sorted((r.customer_a, r.customer_b) for r in rows) == [(-11, 5), (1, 2), (1, 3), (1, 4), (2, 3), (2, 4)]
    score = {(r.customer_a, r.customer_b): r.score for r in rows}
    assert score[-11, 5] == 1 > score[1, 2] > score[1, 3] > score[2, 3] > 0


def test_customer_forecasts_ignore_later_years(spark):
    lines = [(1, "p", dt.date(y, 3, 1), 100) for y in range(2019, 2024)] + [(1, "p", dt.date(2024, 3, 1), 900), (2, "p", dt.date(2024, 1, 1), None), (3, "p", None, 5)]
    customers = spark.createDataFrame([(1,), (2,), (3,)], "cst_id long")
    got = {(r.customer_id, r.year): (r.actual_sales, r.forecast_sales) for r in customer_value_forecast(customers, spark.createDataFrame(lines, SALES)).collect()}
    assert len(got) == 6 and got[1, 2024] == (900, pytest.approx(100)) and got[1, 2025][0] is None and got[1, 2025][1] > 250
    assert got[2, 2024] == got[3, 2024] == (0, 0.0) and got[2, 2025] == (None, 0.0)
