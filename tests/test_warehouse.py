"""Stored layers: safe replacement, declared schemas, restartable refresh."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from oracle import data_dir
from strata import jobs
from strata.plans.customers import QUARANTINE_TABLE
from strata.plans.warehouse import Warehouse
from strata.sources.feeds import read_csv_feed
from strata.sources.storage import TableStore, new_workspace, stored_copy


def _feeds(spark, folder):
    return jobs.source_feeds(spark, folder)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_full_refresh_replaces_and_failed_write_keeps_previous(spark):
    store = TableStore(spark, new_workspace(spark, "test-store"))
    first = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b")], "k INT, v STRING")
    store.write(first, "t")
    store.write(first, "t")
    assert _rows(store.read("t")) == _rows(first)
    failing = first.select("k", F.when(F.col("k") == 2, F.raise_error(F.lit("boom"))).otherwise(F.col("v")).alias("v"))
    with pytest.raises(Exception):
        store.write(failing, "t")
    assert _rows(store.read("t")) == _rows(first)


def test_stored_and_added_rows_are_compressed_alike(spark):
    store = TableStore(spark, new_workspace(spark, "test-compression"))
    rows = spark.range(1000).selectExpr("id", "concat('SO', id) AS v")
    store.write(rows, "t")
    store.append(rows, "t")
    files = [*store.read("t").inputFiles(), *stored_copy(rows, "test-copy").inputFiles()]
    groups = [pq.read_metadata(f.removeprefix("file://")).row_group(0) for f in files]
    assert {g.column(i).compression for g in groups for i in range(2)} == {"ZSTD"}
    assert store.read("t").count() == 2000


def test_bronze_load_rejects_text_over_declared_length(spark):
    wh = Warehouse(spark, new_workspace(spark, "test-bronze"))
    feeds = _feeds(spark, data_dir("sf0.001"))
    wh.load_bronze(feeds)
    before = wh.bronze.read("crm_cust_info").count()
    # a made-up 51-character first name, one over the declared limit
    long_name = feeds["crm_cust_info"].limit(1).withColumn("cst_firstname", F.lit("x" * 51))
    bad = dict(feeds, crm_cust_info=feeds["crm_cust_info"].unionByName(long_name))
    with pytest.raises(Exception, match="longer than 50"):
        wh.load_bronze(bad)
    assert wh.bronze.read("crm_cust_info").count() == before
    # 50 characters, counted as Unicode characters, still fit
    ok = feeds["crm_cust_info"].limit(1).withColumn("cst_firstname", F.lit("é" * 50))
    wh.load_bronze(dict(feeds, crm_cust_info=ok), names=("crm_cust_info",))
    assert wh.bronze.read("crm_cust_info").count() == 1


def test_other_sessions_query_the_newest_gold_tables_by_name(spark):
    wh = Warehouse(spark, new_workspace(spark, "test-views"))
    first = spark.createDataFrame([(1, "a")], "k INT, v STRING")
    for table in (first, first.withColumn("w", F.lit(2))):
        wh.gold.publish({"dim_customers": table, "fact_sales": table})
        wh.register_views()
        for name in ("dim_customers", "fact_sales"):
            assert _rows(spark.newSession().table(name)) == _rows(table)


def test_layer_columns_report_declared_schema(spark):
    df = jobs.typed_bronze_tables(spark, data_dir("sf0.001"))
    rows = {(r.table_name, r.column_name): r for r in df.collect()}
    assert len(rows) == 32
    assert rows[("crm_cust_info", "cst_id")].data_type == "bigint"
    assert rows[("crm_cust_info", "cst_key")].max_length == 50
    assert rows[("crm_prd_info", "prd_start_dt")].data_type == "timestamp_ntz"
    assert rows[("crm_sales_details", "sls_price")].ordinal == 9


def _write_text(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", newline="") as f:
        f.write(text)
    return path


def test_csv_feed_keeps_quotes_and_spaces(spark):
    folder = tempfile.mkdtemp(prefix="strata-csv-")
    # made-up location lines with CRLF endings, an empty field, padding and quotes
    path = _write_text(folder, "loc.csv", 'cid,cntry\r\nCU-1,\r\nCU-2, a \r\nCU-3,"q"\r\n')
    got = [tuple(r) for r in read_csv_feed(spark, path, "erp_loc_a101").collect()]
    assert got == [("CU-1", None), ("CU-2", " a "), ("CU-3", '"q"')]


def test_csv_feed_fails_on_text_in_number_column(spark):
    folder = tempfile.mkdtemp(prefix="strata-csv-")
    # a made-up demographics file whose date column holds text
    path = _write_text(folder, "cust.csv", "cid,bdate,gen\nCU1,notadate,M\n")
    wh = Warehouse(spark, new_workspace(spark, "test-csv"))
    with pytest.raises(Exception):
        wh.load_bronze({"erp_cust_az12": read_csv_feed(spark, path, "erp_cust_az12")}, names=("erp_cust_az12",))
    assert wh.bronze.current_path("erp_cust_az12") is None


def test_header_only_csv_gives_empty_table(spark):
    folder = tempfile.mkdtemp(prefix="strata-csv-")
    path = _write_text(folder, "cat.csv", "id,cat,subcat,maintenance\n")
    wh = Warehouse(spark, new_workspace(spark, "test-csv"))
    counts = wh.load_bronze({"erp_px_cat_g1v2": read_csv_feed(spark, path, "erp_px_cat_g1v2")}, names=("erp_px_cat_g1v2",))
    assert counts.collect()[0].row_count == 0
    assert wh.bronze.read("erp_px_cat_g1v2").columns == ["id", "cat", "subcat", "maintenance"]


def test_refresh_resumes_after_failure_and_reruns_change_nothing(spark, monkeypatch):
    feeds = _feeds(spark, data_dir("sf0.001"))
    uninterrupted = Warehouse(spark, new_workspace(spark, "test-once")).refresh(feeds)
    expected = _rows(uninterrupted)

    wh = Warehouse(spark, new_workspace(spark, "test-restart"))
    original = Warehouse.publish_gold
    calls = {"n": 0}

    def stop_once(self):
        calls["n"] += 1
        if calls["n"] == 1:
            raise RuntimeError("stopped during the gold step")
        return original(self)

    monkeypatch.setattr(Warehouse, "publish_gold", stop_once)
    with pytest.raises(RuntimeError):
        wh.refresh(feeds, run_id="r1")
    # silver is complete and readable, gold was never published
    assert wh.silver.read("crm_sales_details").count() == 7037
    assert wh.gold.published() == {}
    assert _rows(wh.refresh(feeds, run_id="r1")) == expected
    assert calls["n"] == 2
    # the same run again is a no-op; a new run rebuilds the same content
    assert _rows(wh.refresh(feeds, run_id="r1")) == expected
    assert _rows(wh.refresh(feeds, run_id="r2")) == expected
    assert wh.gold_table("fact_sales").count() == spark.sql("SELECT count(*) FROM fact_sales").collect()[0][0]


def test_published_keys_agree(spark):
    wh = Warehouse(spark, new_workspace(spark, "test-gold"))
    wh.load_bronze(_feeds(spark, data_dir("sf0.001")))
    wh.load_silver()
    wh.publish_gold()
    fact, dim_c = wh.gold_table("fact_sales"), wh.gold_table("dim_customers")
    keys = {r[0] for r in dim_c.select("customer_key").collect()}
    fact_keys = {r[0] for r in fact.select("customer_key").where("customer_key IS NOT NULL").distinct().collect()}
    assert fact_keys <= keys
    assert sorted(keys) == list(range(1, len(keys) + 1))


def test_csv_delivery_round_trip_loads_the_same_bronze(spark):
    from strata.sources.feeds import CSV_FEED_FILES, read_csv_feeds, write_csv_feed

    folder = new_workspace(spark, "test-delivery")
    feeds = _feeds(spark, data_dir("odd"))
    for name, rel in CSV_FEED_FILES.items():
        write_csv_feed(feeds[name], f"{folder}/{rel}")
    via_csv = Warehouse(spark, new_workspace(spark, "test-csv-bronze"))
    via_parquet = Warehouse(spark, new_workspace(spark, "test-parquet-bronze"))
    assert _rows(via_csv.load_bronze(read_csv_feeds(spark, folder))) == _rows(via_parquet.load_bronze(feeds))
    for name in CSV_FEED_FILES:
        # an empty text field means NULL in the delivery format
        expected = via_parquet.bronze.read(name)
        expected = expected.select(
            *[F.when(F.col(c) != "", F.col(c)).alias(c) if t == "string" else F.col(c) for c, t in expected.dtypes]
        )
        assert _rows(via_csv.bronze.read(name)) == _rows(expected), name


def test_silver_load_stops_at_failing_table(spark, monkeypatch):
    from strata.plans import silver

    wh = Warehouse(spark, new_workspace(spark, "test-silver-stop"))
    wh.load_bronze(_feeds(spark, data_dir("sf0.001")))
    wh.load_silver()
    before = {name: wh.silver.current_path(name) for name in wh.silver_builds()}
    original = silver.clean_sales

    def failing(raw, *args, **kwargs):
        cleaned = original(raw, *args, **kwargs)
        return cleaned.withColumn("sls_sales", F.raise_error(F.lit("sales build failed")).cast("int"))

    monkeypatch.setattr(silver, "clean_sales", failing)
    with pytest.raises(Exception, match="sales build failed"):
        wh.load_silver()
    after = {name: wh.silver.current_path(name) for name in wh.silver_builds()}
    assert after["crm_cust_info"] != before["crm_cust_info"]
    assert after["crm_prd_info"] != before["crm_prd_info"]
    for name in ("crm_sales_details", "erp_cust_az12", "erp_loc_a101", "erp_px_cat_g1v2"):
        assert after[name] == before[name]
    assert wh.silver.read("crm_sales_details").count() == 7037


def test_gold_is_repeatable_and_fact_rows_follow_lookup_matches(spark):
    import collections

    wh = Warehouse(spark, new_workspace(spark, "test-invariants"))
    wh.load_bronze(_feeds(spark, data_dir("sf0.001")))
    wh.load_silver()
    wh.publish_gold()
    first = {name: _rows(wh.gold_table(name)) for name in ("dim_customers", "dim_products", "fact_sales")}
    wh.publish_gold()
    second = {name: _rows(wh.gold_table(name)) for name in ("dim_customers", "dim_products", "fact_sales")}
    assert first == second

    products = collections.Counter(r.product_number for r in wh.gold_table("dim_products").collect())
    customers = collections.Counter(r.customer_id for r in wh.gold_table("dim_customers").collect())
    sales = wh.silver.read("crm_sales_details").select("sls_prd_key", "sls_cust_id", "sls_sales").collect()
    expected_rows = sum(max(products.get(s.sls_prd_key, 0), 1) * max(customers.get(s.sls_cust_id, 0), 1) for s in sales)
    expected_total = sum(
        (s.sls_sales or 0) * max(products.get(s.sls_prd_key, 0), 1) * max(customers.get(s.sls_cust_id, 0), 1)
        for s in sales
    )
    fact = wh.gold_table("fact_sales")
    assert fact.count() == expected_rows
    assert fact.agg(F.sum("sales_amount")).collect()[0][0] == expected_total


def test_command_line_runs_a_job(spark):
    import strata.__main__ as cli

    out = new_workspace(spark, "test-cli")
    assert cli.main(["job", "sales_trends", data_dir("sf0.001"), out]) == 0
    assert _rows(spark.read.parquet(out)) == _rows(jobs.sales_trends(spark, data_dir("sf0.001")))


def test_every_refresh_without_a_run_id_loads_its_feeds(spark, sample_dir):
    feeds = jobs.source_feeds(spark, sample_dir)
    wh = Warehouse(spark, new_workspace(spark, "test-again"))
    wh.refresh(feeds)
    fewer = feeds | {"crm_sales_details": feeds["crm_sales_details"].limit(10)}
    wh.refresh(fewer)
    assert wh.bronze.read("crm_sales_details").count() == 10
    assert wh.gold_table("fact_sales").count() == 10


def test_extracts_load_once_and_keep_all_rejects(spark, sample_dir):
    wh = Warehouse(spark, new_workspace(spark, "test-extracts"))
    wh.load_bronze(jobs.source_feeds(spark, sample_dir), names=("crm_cust_info",))
    before = wh.bronze.read("crm_cust_info").count()

    def delivery(file, *lines):  # made-up extract lines
        return spark.createDataFrame([(file, i, x) for i, x in enumerate(["header", *lines], 1)], "file string, line_no long, line string")

    a = delivery("a.csv", "900001,CU1,Ann,Example,S,F,2025-01-02", "x,CU2,Bo,Example,S,F,2025-01-02")
    for lines in (a, delivery("b.csv", "12\r,CU3,Cy,Example,S,F,2025-01-02"), a):
        wh.ingest_customer_extract(lines)
    assert wh.bronze.read("crm_cust_info").count() == before + 1
    assert {r.file for r in wh.bronze.read(QUARANTINE_TABLE).collect()} == {"a.csv", "b.csv"}


def test_silver_jobs_replace_their_table(spark, sample_dir, odd_dir):
    for folder in (odd_dir, sample_dir):
        jobs.silver_locations(spark, folder)
    stored = jobs.jobs_warehouse(spark).silver.read("erp_loc_a101")
    assert stored.count() == jobs.source_feeds(spark, sample_dir)["erp_loc_a101"].count()


def test_erasure_reads_the_requests_once(spark):
    warehouse = Warehouse(spark, new_workspace(spark, "test-erasure"))
    feeds = _feeds(spark, data_dir("sf0.001"))
    warehouse.load_bronze(feeds)
    warehouse.load_silver()
    warehouse.publish_gold()
    asked = [r[0] for r in feeds["crm_cust_info"].where("cst_id IS NOT NULL").select("cst_id").distinct().orderBy("cst_id").limit(3).collect()]
    read = spark.sparkContext.accumulator(0)

    def counted(rows):
        for row in rows:
            read.add(1)
            yield row

    requested = spark.createDataFrame(spark.sparkContext.parallelize([(i,) for i in asked], 1).mapPartitions(counted), "id long")
    warehouse.erase_customers(requested)
    assert read.value == 3
    assert warehouse.silver_table("crm_cust_info").where(F.col("cst_id").isin(asked)).isEmpty()
    assert warehouse.silver_table("crm_sales_details").where(F.col("sls_cust_id").isin(asked)).isEmpty()
