"""Physical plans of the jobs: what Spark is asked to do, not only what comes out."""

import pytest

from oracle import data_dir
from strata import jobs

LAZY_JOBS = [
    "silver_customers", "silver_products", "silver_sales", "silver_demographics", "silver_locations",
    "dim_customers", "dim_products", "fact_sales", "as_of_product_version", "customer_behavior",
    "product_performance", "sales_trends", "customer_cohorts", "sales_by_country_month",
    "category_sales_rollup", "customer_match_rates", "top_customers_by_country", "check_fact_orphans",
    "unknown_sales_keys", "duplicate_sales_lines", "sales_repair_audit", "approx_sales_quantiles",
    "approx_distinct_customers_by_month", "check_sales_consistency_intended",
]


def plan_text(df, capsys, mode: str = "formatted") -> str:
    capsys.readouterr()
    df.explain(mode)
    return capsys.readouterr().out


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_python_and_no_pairwise_joins(spark, capsys, name):
    plan = plan_text(getattr(jobs, name)(spark, data_dir("sf0.001")), capsys)
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, f"{name} plans {node}"


def test_sales_cleaning_is_one_stage(spark, capsys):
    plan = plan_text(jobs.Layers(spark, data_dir("sf0.001")).sales, capsys)
    assert "Exchange" not in plan and "Window" not in plan


def test_customer_dedup_aggregates_partially(spark, capsys):
    plan = plan_text(jobs.Layers(spark, data_dir("sf0.001")).customers, capsys)
    assert "Window" not in plan
    assert plan.count("Aggregate (") >= 2  # partial (map side) and final
    assert "PushedFilters: [IsNotNull(cst_id)]" in plan


def test_dense_keys_never_use_a_single_partition(spark, capsys):
    for name in ("dim_customers", "dim_products", "customer_surrogate_key"):
        plan = plan_text(getattr(jobs, name)(spark, data_dir("sf0.001")), capsys)
        assert "SinglePartition" not in plan, name


def test_filters_reach_the_scan(spark, capsys):
    plan = plan_text(jobs.check_raw_order_dates(spark, data_dir("sf0.001")), capsys)
    assert "PushedFilters: [Or(LessThan(sls_order_dt,19000101),GreaterThan(sls_order_dt,20500101))]" in plan
    assert "ReadSchema: struct<sls_order_dt:int>" in plan


def test_top_customers_limit_before_shuffle(spark, capsys):
    plan = plan_text(jobs.top_customers_by_country(spark, data_dir("sf0.001")), capsys)
    assert "WindowGroupLimit" in plan


def test_fact_shuffles_without_broadcast(spark, capsys):
    from strata.plans import gold

    w = jobs.Layers(spark, data_dir("sf0.001"))
    fact = gold.build_fact_sales(w.sales, w.dim_products, w.dim_customers, broadcast_limit=None)
    plan = plan_text(fact, capsys)
    assert "SortMergeJoin" in plan and "BroadcastExchange HashedRelationBroadcastMode(List(input[0, string" not in plan
    small = plan_text(gold.build_fact_sales(w.sales, w.dim_products, w.dim_customers), capsys)
    assert small.count("BroadcastHashJoin") >= 2


def test_hot_lookup_key_is_split_when_not_broadcast(spark, capsys):
    from pyspark.sql import functions as F

    from strata.operators.joins import lookup

    settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    previous = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        # half of the rows carry one key, far beyond the busiest product of the sales lines
        left = spark.range(0, 60000).select(
            F.when(F.col("id") % 2 == 0, F.lit(7)).otherwise(F.col("id") % 1000).alias("k"), "id"
        )
        right = spark.range(0, 1000).select(F.col("id").alias("rk"), (F.col("id") * 10).alias("v"))
        joined = lookup(left, right, "k", "rk", broadcast_limit=None)
        assert len(joined.collect()) == 60000
        plan = plan_text(joined, capsys, "simple")
        assert "isFinalPlan=true" in plan and "SortMergeJoin(skew=true)" in plan
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_null_lookup_keys_spread_over_partitions(spark):
    from pyspark.sql import functions as F

    from strata.operators.joins import lookup

    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    previous = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        # a third of the rows have no key, like sales lines without a known customer
        left = spark.range(0, 30000).select(
            F.when(F.col("id") % 3 == 0, F.lit(None)).otherwise(F.col("id") % 100).alias("k"), "id"
        )
        right = spark.range(0, 100).select(F.col("id").alias("rk"), (F.col("id") * 10).alias("v"))
        joined = lookup(left, right, "k", "rk", broadcast_limit=None)
        assert joined.where("v IS NULL").count() == 10000 and joined.count() == 30000
        sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
        assert max(sizes) < 10000
        assert lookup(left, right, "k", "rk", how="left_anti", broadcast_limit=None).count() == 10000
    finally:
        for k, v in previous.items():
            spark.conf.set(k, v) if v is not None else spark.conf.unset(k)
