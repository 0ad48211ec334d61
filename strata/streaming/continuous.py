"""A warehouse that stays current while sales lines and customer deliveries arrive.

Two streams feed one warehouse: sales lines are cleaned and appended to the silver sales, and
customer deliveries are upserted into the silver customers. After every few batches, of either
stream, the star schema is built anew from the silver tables and published as a whole. A sales line
whose customer arrives later therefore gets that customer with the next publication.

Both streams record their progress in checkpoints and store each batch once, so the result does not
depend on how the input was cut into batches, or on stops and restarts.
"""

from __future__ import annotations

import threading

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from strata.plans.warehouse import Warehouse
from strata.streaming.extract import start_customer_extract
from strata.streaming.sales import start_sales_cleaning


class Publisher:
    """Publishes the star schema after every ``every`` batches, one build at a time."""

    def __init__(self, warehouse: Warehouse, every: int):
        self.warehouse, self.every = warehouse, every
        self.waiting = 0
        self.lock = threading.Lock()

    def batch_arrived(self) -> None:
        with self.lock:
            self.waiting += 1
            if self.waiting >= self.every:
                self.warehouse.publish_gold()
                self.waiting = 0


def start_continuous_load(
    spark: SparkSession, warehouse: Warehouse, sales_dir: str, deliveries_dir: str, checkpoint_dir: str,
    publish_every: int = 10, max_files_per_trigger: int | None = None, available_now: bool = True,
) -> list[StreamingQuery]:
    """Start both streams into a warehouse whose other silver tables are loaded.

    A publication rebuilds the star schema, so choose ``publish_every`` by how long that may take
    and how current the published tables must be.
    """
    publisher = Publisher(warehouse, publish_every)
    shared = {"max_files_per_trigger": max_files_per_trigger, "available_now": available_now, "after_batch": publisher.batch_arrived}
    return [
        start_sales_cleaning(spark, sales_dir, warehouse, f"{checkpoint_dir}/sales", **shared),
        start_customer_extract(spark, deliveries_dir, warehouse, f"{checkpoint_dir}/deliveries", **shared),
    ]


def run_continuous_load(
    spark: SparkSession, warehouse: Warehouse, sales_dir: str, deliveries_dir: str, checkpoint_dir: str,
    publish_every: int = 10, max_files_per_trigger: int | None = None,
) -> None:
    """Load everything that has arrived, publish on the way, and publish the final state."""
    streams = start_continuous_load(spark, warehouse, sales_dir, deliveries_dir, checkpoint_dir, publish_every, max_files_per_trigger)
    for stream in streams:
        stream.awaitTermination()
    warehouse.publish_gold()
