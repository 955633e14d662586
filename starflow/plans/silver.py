"""Silver transforms: row-level cleaning of the bronze datasets.

Each transform is a narrow projection (no shuffle) that keeps every input row and passes
unknown columns through, so it can run on a batch snapshot or on a micro-batch of a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starflow.functions.cleaning import email_domain, full_name, parse_timestamp_text, year_of

RESCUE_COLUMN = "_rescued_data"


def clean_orders(bronze: DataFrame) -> DataFrame:
    """Drop the rescue column, parse ``order_date`` text to a UTC instant (NULL when it does not
    parse) and add the calendar ``year`` of that instant."""
    return (bronze.drop(RESCUE_COLUMN)
            .withColumn("order_date", parse_timestamp_text("order_date"))
            .withColumn("year", year_of("order_date")))


def clean_customers(bronze: DataFrame) -> DataFrame:
    """Add ``domains`` (second piece of the email split on '@') and ``full_name``; drop the name
    parts and the rescue column."""
    return (bronze.drop(RESCUE_COLUMN)
            .withColumn("domains", email_domain("email"))
            .withColumn("full_name", full_name("first_name", "last_name"))
            .drop("first_name", "last_name"))


def clean_products(bronze: DataFrame, discount_function: str = "discount_func") -> DataFrame:
    """Drop the rescue column and add ``discounted_price`` through the catalog SQL function
    ``discount_function`` (which must be registered; see ``register_discount_func``)."""
    return (bronze.drop(RESCUE_COLUMN)
            .withColumn("discounted_price", F.expr(f"{discount_function}(price)")))


def clean_regions(bronze: DataFrame) -> DataFrame:
    """Copy of the regions table without its rescue column."""
    return bronze.drop(RESCUE_COLUMN)
