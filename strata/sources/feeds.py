"""Reading the six source feeds with their declared schemas.

Feeds arrive either as Parquet tables (``<folder>/<feed>.parquet``) or as
comma-separated files with a header line. Both readers bind columns to the declared
schema; the CSV reader keeps quotes and spaces as data (no quoting convention),
turns empty fields into NULL and fails on the first row that does not fit. Spark only
parses the columns a query reads, so the loads validate a feed by writing all of its
columns (see :mod:`strata.plans.warehouse`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.sources.schemas import BRONZE, read_schema


def feed_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_parquet_feed(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A Parquet feed read with its declared schema."""
    return spark.read.schema(read_schema(BRONZE[name])).parquet(feed_path(source_dir, name))


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Any table of the source folder, with the schema stored in its files."""
    return spark.read.parquet(feed_path(source_dir, name))


# Where each feed lies in a delivery folder of comma-separated files.
CSV_FEED_FILES = {
    "crm_cust_info": "source_crm/cust_info.csv",
    "crm_prd_info": "source_crm/prd_info.csv",
    "crm_sales_details": "source_crm/sales_details.csv",
    "erp_cust_az12": "source_erp/cust_az12.csv",
    "erp_loc_a101": "source_erp/loc_a101.csv",
    "erp_px_cat_g1v2": "source_erp/px_cat_g1v2.csv",
}


def read_csv_feeds(spark: SparkSession, delivery_dir: str) -> dict[str, DataFrame]:
    """The six feeds of a delivery folder of comma-separated files."""
    base = delivery_dir.rstrip("/")
    return {name: read_csv_feed(spark, f"{base}/{rel}", name) for name, rel in CSV_FEED_FILES.items()}


def write_csv_feed(df: DataFrame, path: str) -> None:
    """Write a feed in the delivery format: header, no quoting, spaces kept, NULL as empty."""
    (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("quote", "")
        .option("escape", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("dateFormat", "yyyy-MM-dd")
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
        .csv(path)
    )


def read_csv_feed(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A comma-separated feed with one header line, bound to columns by position."""
    return (
        spark.read.schema(read_schema(BRONZE[name]))
        .option("header", True)
        .option("quote", "")  # no quoting convention: quotes are data
        .option("escape", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("mode", "FAILFAST")
        .option("enforceSchema", True)
        .option("dateFormat", "yyyy-MM-dd")
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
        .csv(path)
    )
