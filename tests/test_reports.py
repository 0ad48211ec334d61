"""Reports without a fixed SQL result, checked against brute force on the samples."""

import datetime as dt
import collections

import pytest

from oracle import data_dir, duckdb_rows
from strata import jobs
from strata.plans import reports
from strata.plans import gold, silver


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_approx_distinct_customers_within_five_percent(spark, scale):
    folder = data_dir(scale)
    got = {r.month: r.approx_customers for r in jobs.approx_distinct_customers_by_month(spark, folder).collect()}
    _, exact = duckdb_rows(
        f"SELECT date_trunc('month', sls_order_dt)::DATE, count(DISTINCT sls_cust_id) FROM ({silver.SILVER_SALES_SQL}) "
        "WHERE sls_order_dt IS NOT NULL AND sls_cust_id IS NOT NULL GROUP BY 1",
        folder,
    )
    assert set(got) == {m for m, _ in exact}
    for month, n in exact:
        assert abs(got[month] - n) <= 0.05 * n


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_approx_quantiles_rank_within_one_percent(spark, scale):
    folder = data_dir(scale)
    got = {r.category: r for r in jobs.approx_sales_quantiles(spark, folder).collect()}
    _, rows = duckdb_rows(
        f"WITH {gold.GOLD_CTES} SELECT dp.category, fs.sales_amount FROM fs "
        "LEFT JOIN dp ON fs.product_key = dp.product_key WHERE fs.sales_amount IS NOT NULL",
        folder,
    )
    groups = collections.defaultdict(list)
    for category, amount in rows:
        groups[category].append(amount)
    assert set(got) == set(groups)
    for category, amounts in groups.items():
        amounts.sort()
        n = len(amounts)
        row = got[category]
        assert row.lines == n
        for q, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = [i + 1 for i, a in enumerate(amounts) if a == value]
            assert ranks, f"{value} does not occur in {category}"
            assert min(abs(r - q * n) for r in ranks) <= max(0.01 * n, 1)


def test_customer_segments_cover_every_customer(spark):
    folder = data_dir("sf0.001")
    seg = jobs.customer_segments(spark, folder)
    rows = seg.collect()
    customers = jobs.silver_customers(spark, folder).count()
    assert len(rows) == customers == len({r.customer_id for r in rows})
    names = {"champions", "loyal", "big_spenders", "recent", "at_risk", "hibernating", "no_purchases"}
    assert {r.segment for r in rows} <= names
    for r in rows:
        assert (r.orders == 0) == (r.segment == "no_purchases")
        if r.orders:
            assert 1 <= r.r_score <= 4 and 1 <= r.f_score <= 4 and 1 <= r.m_score <= 4


def test_segments_count_every_purchase_and_keep_top_scores(spark):
    """Made-up sales: most customers have one order; one bought without a date, one after the as-of date."""
    day = dt.date
    sales = [("O1", i, day(2024, 1, i), 10) for i in range(1, 9)]
    sales += [("O2", 9, day(2024, 12, 1), 500), ("O3", 9, day(2024, 12, 20), 500), ("O4", 10, None, 10), ("O5", 11, day(2030, 1, 1), 10)]
    frame = spark.createDataFrame(sales, "sls_ord_num string, sls_cust_id long, sls_order_dt date, sls_sales int")
    customers = spark.createDataFrame([(i, f"C{i}") for i in range(1, 13)], "cst_id long, cst_key string")
    places = spark.createDataFrame([("C1", "Norway")], "cid string, cntry string")
    got = {r.customer_id: r for r in reports.customer_segments(frame, customers, places, day(2025, 1, 1)).collect()}
    assert (got[9].r_score, got[9].f_score, got[9].m_score, got[9].segment) == (4, 4, 4, "champions")
    assert got[10].orders == got[11].orders == 1 and got[10].segment == got[11].segment == "hibernating"
    assert got[12].segment == "no_purchases" and got[1].country == "Norway"
