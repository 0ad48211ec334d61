"""Applying customer extract files as they arrive.

Extract lines (``file``, ``line_no``, ``line``) land as Parquet files; each micro-batch
is parsed, its rejected lines are added to the quarantine table and its accepted rows
are upserted into the stored silver customers. The upsert keeps, per id, the maximum
over an ordering (see :mod:`strata.plans.customers`), so the table after all files does
not depend on how the files were batched, and a batch re-run after a failure changes
nothing. The stream's checkpoint records which files were applied.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from strata.plans.warehouse import Warehouse
from strata.sources.storage import stream_name

EXTRACT_LINE_SCHEMA = "file STRING, line_no BIGINT, line STRING"


def extract_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = 1) -> DataFrame:
    reader = spark.readStream.schema(EXTRACT_LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def start_customer_extract(
    spark: SparkSession,
    landing_dir: str,
    warehouse: Warehouse,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = 1,
    available_now: bool = True,
    after_batch: Callable[[], None] | None = None,
) -> StreamingQuery:
    """Apply extract files from ``landing_dir`` to the warehouse's silver customers."""

    name = stream_name(spark, checkpoint_dir)

    def apply(batch: DataFrame, batch_id: int) -> None:
        warehouse.apply_customer_extract(batch, f"{name}-{batch_id}")
        if after_batch:
            after_batch()

    writer = extract_stream(spark, landing_dir, max_files_per_trigger).writeStream.foreachBatch(apply).option(
        "checkpointLocation", checkpoint_dir
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_customer_extract(spark: SparkSession, landing_dir: str, warehouse: Warehouse, checkpoint_dir: str,
                         max_files_per_trigger: int | None = 1) -> DataFrame:
    """Apply every extract file now in the landing folder; return the customer table."""
    start_customer_extract(spark, landing_dir, warehouse, checkpoint_dir, max_files_per_trigger).awaitTermination()
    return warehouse.silver_table("crm_cust_info")
