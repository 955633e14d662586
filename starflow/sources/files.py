"""Batch scans of Parquet datasets, and tables that a job keeps between its steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starflow.session import bounded_tasks, scoped_conf, scratch_dir

ORDERS = "shop_orders"
CUSTOMERS = "shop_customers"
PRODUCTS = "shop_products"
REGIONS = "shop_regions"


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or folder with the schema stored in its footers."""
    return spark.read.parquet(path)


def read_dataset(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the dataset ``name`` stored as ``<folder>/<name>.parquet``."""
    return scan_parquet(spark, f"{folder.rstrip('/')}/{name}.parquet")


def written_once(df: DataFrame) -> DataFrame:
    """``df`` stored under the shared checkpoint folder and read back: its plan runs once however
    often the result is used, and joins see its real size."""
    path = scratch_dir(df.sparkSession, "rows")
    with scoped_conf(df.sparkSession, bounded_tasks(df.sparkSession)):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
