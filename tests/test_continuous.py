"""A warehouse fed by streams equals one loaded at once, also after a stop in the middle."""

import time

from pyspark.sql import functions as F

from strata import jobs
from strata.plans import customers as C
from strata.plans import gold as G
from strata.plans import silver as S
from strata.plans.warehouse import Warehouse
from strata.sources.extract import parse_extract_lines, quarantine_rows
from strata.sources.storage import TableStore, new_workspace
from strata.streaming.continuous import run_continuous_load, start_continuous_load


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_stop_and_restart_give_the_batch_result(spark, odd_dir):
    work = new_workspace(spark, "test-continuous")
    feeds = jobs.source_feeds(spark, odd_dir)
    lines = spark.read.parquet(f"{odd_dir}/delivery_lines.parquet")
    feeds["crm_sales_details"].repartition(6).write.parquet(f"{work}/sales")
    lines.repartition(3).write.parquet(f"{work}/deliveries")

    wh = Warehouse(spark, f"{work}/warehouse", S.DEFAULT_AS_OF, S.DEFAULT_LOAD_TIME)
    wh.load_bronze(feeds | {"crm_sales_details": feeds["crm_sales_details"].limit(0)})
    wh.load_silver()
    streams = start_continuous_load(
        spark, wh, f"{work}/sales", f"{work}/deliveries", f"{work}/checkpoint", publish_every=1, max_files_per_trigger=1, available_now=False
    )
    end = time.time() + 120
    while not wh.gold.published() and time.time() < end:
        time.sleep(0.05)
    for stream in streams:
        stream.stop()
    part = wh.gold_table("fact_sales").count()

    again = Warehouse(spark, f"{work}/warehouse", S.DEFAULT_AS_OF, S.DEFAULT_LOAD_TIME)
    run_continuous_load(spark, again, f"{work}/sales", f"{work}/deliveries", f"{work}/checkpoint", publish_every=3, max_files_per_trigger=2)
    silver = S.clean_sales(feeds["crm_sales_details"])
    assert _rows(again.silver_table("crm_sales_details")) == _rows(silver)
    customers = C.apply_extract(S.clean_customers(feeds["crm_cust_info"]), lines)
    assert _rows(again.silver_table("crm_cust_info")) == _rows(customers)
    rejected = quarantine_rows(parse_extract_lines(lines)).select("file", "line_no").distinct()
    assert again.quarantine().count() == rejected.count() > 0

    dim_c = G.build_dim_customers(customers, again.silver_table("erp_cust_az12"), again.silver_table("erp_loc_a101"))
    dim_p = G.build_dim_products(again.silver_table("crm_prd_info"), again.silver_table("erp_px_cat_g1v2"))
    fact = G.build_fact_sales(silver, dim_p, dim_c)
    assert part < fact.count()
    for name, want in (("dim_customers", dim_c), ("dim_products", dim_p), ("fact_sales", fact)):
        assert _rows(again.gold_table(name)) == _rows(want) == _rows(spark.table(name))


def test_views_change_together_and_prune_their_columns(spark):
    wh = Warehouse(spark, new_workspace(spark, "test-one-publication"))
    for n in (3, 5):
        table = spark.range(n).select("id", F.lit(n).alias("n"))
        wh.gold.publish({"dim_customers": table, "fact_sales": table})
        wh.register_views()
        both = spark.sql("SELECT d.n, f.n AS m FROM dim_customers d JOIN fact_sales f USING (id)")
        assert {tuple(r) for r in both.collect()} == {(n, n)}
    plan = spark.sql("SELECT n FROM fact_sales")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and "ReadSchema: struct<n:int>" in plan


def test_parts_are_added_once_and_go_with_a_new_version(spark):
    store = TableStore(spark, new_workspace(spark, "test-parts"))
    rows = spark.range(3).withColumn("extra", F.lit("x"))
    store.write(spark.range(2), "t")
    assert store.append(rows, "t", "a") and not store.append(rows, "t", "a") and store.append(rows, "t", "b")
    assert store.read("t").columns == ["id"] and store.read("t").count() == 8
    store.write(spark.range(1), "t")
    assert store.read("t").count() == 1 and store.append(rows, "t", "a")
    # only versions that the same object wrote are ever removed
    TableStore(spark, store.root).remove_replaced("t", keep=0)
    assert len(store.committed_versions("t")) == 2
    store.remove_replaced("t", keep=1)
    assert len(store.committed_versions("t")) == 1 and store.read("t").count() == 4
