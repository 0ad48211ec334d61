"""Streaming sales loads.

Sales lines land as Parquet files in a folder; Structured Streaming picks up new files
and applies the same cleaning as the batch silver build (:func:`strata.plans.silver.clean_sales`).

* :func:`start_sales_cleaning` appends cleaned lines to the silver sales table of a
  warehouse. Each batch is one part of the table, named after the stream and the batch, so
  every line appears exactly once, also when the query is stopped mid-batch and restarted
  from its checkpoint.
* :func:`start_monthly_sales` keeps monthly totals in streaming state. There is no
  watermark, so a line for a month long past still updates its month; the state holds
  one row per calendar month. After each batch the full totals are written as a new
  version of a table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.functions.cleansing import month_start
from strata.plans import silver as S
from strata.plans.warehouse import Warehouse
from strata.sources.schemas import BRONZE, read_schema
from strata.sources.storage import TableStore, stream_name

MONTHLY_SALES_TABLE = "monthly_sales"


def sales_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw sales lines from the Parquet files arriving in ``landing_dir``."""
    reader = spark.readStream.schema(read_schema(BRONZE["crm_sales_details"]))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def _with_trigger(writer, available_now: bool, processing_time: str | None):
    if processing_time is not None:
        return writer.trigger(processingTime=processing_time)
    if available_now:
        return writer.trigger(availableNow=True)
    return writer


def start_sales_cleaning(
    spark: SparkSession,
    landing_dir: str,
    warehouse: Warehouse,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    after_batch: Callable[[], None] | None = None,
) -> StreamingQuery:
    """Clean arriving sales lines and append them to the warehouse's silver sales."""
    name = stream_name(spark, checkpoint_dir)

    def add(batch: DataFrame, batch_id: int) -> None:
        warehouse.append_sales(batch, f"{name}-{batch_id}")
        if after_batch:
            after_batch()

    lines = sales_stream(spark, landing_dir, max_files_per_trigger)
    writer = lines.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint_dir)
    return _with_trigger(writer, available_now, processing_time).start()


def run_sales_cleaning(spark: SparkSession, landing_dir: str, warehouse: Warehouse, checkpoint_dir: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every file now in the landing folder, then return the silver sales table."""
    query = start_sales_cleaning(spark, landing_dir, warehouse, checkpoint_dir, max_files_per_trigger)
    query.awaitTermination()
    return warehouse.silver_table("crm_sales_details")


def monthly_totals(cleaned: DataFrame) -> DataFrame:
    """Lines, sales and units per order month (lines without an order date left out)."""
    return (
        cleaned.where(F.col("sls_order_dt").isNotNull())
        .groupBy(month_start("sls_order_dt").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum(F.col("sls_sales").cast("bigint")).alias("total_sales"),
            F.sum(F.col("sls_quantity").cast("bigint")).alias("total_quantity"),
        )
    )


def start_monthly_sales(
    spark: SparkSession,
    landing_dir: str,
    store: TableStore,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep monthly sales totals up to date; each batch replaces the totals table."""
    totals = monthly_totals(S.clean_sales(sales_stream(spark, landing_dir, max_files_per_trigger)))

    def publish(batch: DataFrame, batch_id: int) -> None:
        store.write(batch.coalesce(1), MONTHLY_SALES_TABLE)

    writer = (
        totals.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint_dir)
    )
    return _with_trigger(writer, available_now, processing_time).start()


def run_monthly_sales(spark: SparkSession, landing_dir: str, store: TableStore, checkpoint_dir: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    query = start_monthly_sales(spark, landing_dir, store, checkpoint_dir, max_files_per_trigger)
    query.awaitTermination()
    return store.read(MONTHLY_SALES_TABLE)


MONTHLY_SALES_SQL = f"""
SELECT date_trunc('month', sls_order_dt)::DATE AS month, count(*) AS lines,
       CAST(sum(sls_sales) AS BIGINT) AS total_sales, CAST(sum(sls_quantity) AS BIGINT) AS total_quantity
FROM ({S.SILVER_SALES_SQL})
WHERE sls_order_dt IS NOT NULL
GROUP BY 1
"""
