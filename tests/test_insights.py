"""Baskets, forecasts, change counts, the catalog and the load log against plain calculations."""

import datetime as dt
import itertools
from collections import Counter

import pytest
from pyspark.sql import functions as F

from oracle import data_dir
from strata import jobs
from strata.plans import customers as C
from strata.plans import silver as S
from strata.plans.catalog import column_profiles
from strata.plans.forecast import category_months, sales_forecast
from strata.plans.warehouse import HISTORY_TABLE, Warehouse
from strata.sources.extract import parse_extract_lines
from strata.sources.storage import new_workspace


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_forecasts_beat_last_years_values(spark, scale):
    layers = jobs.Layers(spark, data_dir(scale))
    fact, products = layers.fact_sales, layers.dim_products
    rows = sales_forecast(fact, products).collect()
    sales = {(r.category, r.month): r.sales for r in category_months(fact, products).collect()}
    assert len(rows) == 24 * len({c for c, _ in sales}) and all(r.forecast_sales is not None for r in rows)
    tested = [r for r in rows if r.month.year == 2024]
    assert all(r.actual_sales == sales[r.category, r.month] for r in tested) and all(r.actual_sales is None for r in rows if r.month.year == 2025)
    error = sum(abs(r.forecast_sales - r.actual_sales) for r in tested)
    assert error <= sum(abs(sales[r.category, r.month.replace(year=2023)] - r.actual_sales) for r in tested)


def test_forecasts_follow_seasons_and_ignore_later_rows(spark):
    months = [dt.date(y, m, 3) for y in range(2019, 2025) for m in range(1, 13)]
    # made-up sales: skis sell in winter, tents all year, and one product has no category
    amount = lambda p, d: {1: 900 if d.month in (1, 2, 12) else 100, 2: 500, 3: 50}[p]
    lines = [(p, d, amount(p, d)) for p in (1, 2, 3) for d in months]
    fact = spark.createDataFrame(lines, "product_key long, order_date date, sales_amount int")
    products = spark.createDataFrame([(1, "skis"), (2, "tents"), (3, None)], "product_key long, category string")
    got = {(r.category, r.month): r.forecast_sales for r in sales_forecast(fact, products).collect()}
    assert all(got[c, dt.date(y, m, 1)] == pytest.approx(amount(p, dt.date(y, m, 1))) for p, c in ((1, "skis"), (2, "tents"), (3, None)) for y in (2024, 2025) for m in range(1, 13))
    later = fact.withColumn("sales_amount", F.when(F.year("order_date") == 2024, 7).otherwise(F.col("sales_amount")))
    changed = {(r.category, r.month): r.forecast_sales for r in sales_forecast(later, products).collect()}
    assert all(changed[k] == pytest.approx(v) for k, v in got.items() if k[1].year == 2024)
    assert changed["tents", dt.date(2025, 5, 1)] < 450


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_changes_equal_files_applied_one_by_one(spark, scale):
    folder = data_dir(scale)
    lines = spark.read.parquet(f"{folder}/delivery_lines.parquet")
    customers = jobs.Layers(spark, folder).customers
    delivered = C.cleanse_extract_rows(C.accepted_rows(parse_extract_lines(lines))).collect()
    table = {r.cst_id: (r[1:], None) for r in customers.collect()}
    want = []
    for file in sorted(r.file for r in lines.select("file").distinct().collect()):
        before = dict(table)
        ids = {r.cst_id for r in delivered if r._src_file == file}
        for r in (r for r in delivered if r._src_file == file):
            rank = (r.cst_create_date or dt.date.min, r._src_file, r._src_line)
            if r.cst_id not in table or table[r.cst_id][1] is None or table[r.cst_id][1] < rank:
                table[r.cst_id] = (r[1:7], rank)
        new = {i for i in ids if i not in before}
        replaced = {i for i in ids - new if before[i][0] != table[i][0]}
        want.append((file, len(new), len(replaced), len(ids) - len(new) - len(replaced), len(table)))
    assert _rows(C.changes_by_file(customers, lines)) == want
    assert len(want) > 1 and sum(r[1] for r in want) and sum(r[2] for r in want) and sum(r[3] for r in want)


def test_column_profiles(spark):
    rows = [(1, "b", dt.datetime(2024, 1, 2, 3, 4, 5, 678), None), (None, "", None, None), (10, "B", None, None), (9, "b", None, None)]
    table = spark.createDataFrame(rows, "k int, `a.b` string, t timestamp_ntz, nothing date")
    got = [tuple(r) for r in column_profiles(table, "gold", "made up").collect()]
    assert got == [
        ("gold", "made up", "k", 1, "int", 4, 1, 3.0, "1", "10"),
        ("gold", "made up", "a.b", 2, "string", 4, 0, 3.0, "", "b"),
        ("gold", "made up", "t", 3, "timestamp_ntz", 4, 3, 1.0, "2024-01-02 03:04:05", "2024-01-02 03:04:05"),
        ("gold", "made up", "nothing", 4, "date", 4, 4, 0.0, None, None),
    ]


def test_load_log_grows_with_each_run(spark, sample_dir):
    root, feeds = new_workspace(spark, "test-history"), jobs.source_feeds(spark, sample_dir)
    runs = []
    for _ in range(2):
        start = dt.datetime.now(dt.UTC).replace(tzinfo=None)
        wh = Warehouse(spark, root)
        runs.append(wh.load_with_history(feeds).collect())
        stamps = wh.silver_table("erp_loc_a101").select("dwh_create_date").distinct().collect()
        assert {r.run_time for r in runs[-1]} == {s[0] for s in stamps} and start <= stamps[0][0] <= dt.datetime.now(dt.UTC).replace(tzinfo=None)
        assert len(runs[-1]) == 12 and all(r.seconds >= 0 and r.row_count == wh.bronze.read(r.table_name).count() for r in runs[-1] if r.layer == "bronze")
    assert runs[0][0].run_time < runs[1][0].run_time
    assert _rows(wh.reports.read(HISTORY_TABLE)) == sorted((tuple(r) for run in runs for r in run), key=str)


def test_catalog_covers_nine_tables(spark, odd_dir):
    got = jobs.data_catalog(spark, odd_dir).collect()
    assert len(got) == 64 == spark.table("data_catalog").count()
    customers = S.clean_customers(spark.read.parquet(f"{odd_dir}/crm_cust_info.parquet"))
    ids = next(r for r in got if (r.layer, r.table_name, r.column_name) == ("silver", "crm_cust_info", "cst_id"))
    n = customers.count()
    assert (ids.row_count, ids.null_count) == (n, 0) and abs(ids.distinct_values - n) <= 0.05 * n
