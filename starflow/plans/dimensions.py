"""Dimension loads: the type-1 customer dimension and the type-2 product dimension.

Customer dimension (type 1): one row per customer with a dense surrogate key
``DimCustomerKey`` and audit times. The load mode is inferred from the target: with no complete
version on disk the load is initial and numbers customers 1..N in id order; otherwise it is
incremental: known customers keep their key and ``create_date`` and get the new attributes and
``update_date``; customers new to the load get keys after the largest stored key, in id order;
customers absent from the load stay untouched. Keys never move, and reloading the same input
with the same ``as_of`` changes nothing. A full refresh is a separate, explicit call.

Product dimension (type 2): the history of each product, from the quality-gated stage rows.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starflow.operators.arrival import latest_per_key
from starflow.operators.history import scd2_history
from starflow.operators.ordinals import global_positions
from starflow.operators.quality import PRODUCT_RULES, expect_all_or_drop
from starflow.plans.silver import RESCUE_COLUMN, clean_customers
from starflow.sources import catalog
from starflow.sources.files import written_once

CUSTOMER_KEY = "DimCustomerKey"
PRODUCT_KEY = "DimProductKey"
PRODUCT_TRACKED = ("product_name", "category", "brand", "price", "discounted_price")

# Columns of the dimension that say how a row came in, not what is known of the customer.
CUSTOMER_BOOKKEEPING = {"customer_id", CUSTOMER_KEY, "create_date", "update_date", "source_file", "landed_at"}


def timestamp_literal(value: datetime | str | Column) -> Column:
    """A TIMESTAMP literal; naive datetimes and zone-less text are read as UTC."""
    if isinstance(value, Column):
        return value
    if isinstance(value, datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=timezone.utc)
        return F.lit(value).cast("timestamp")
    return F.lit(value).cast("timestamp")


def current_customers(bronze_customers: DataFrame) -> DataFrame:
    """Latest arrival of every non-NULL customer id, cleaned as in silver.

    Ties between arrivals are broken on the landed values, so the choice is made before the
    row-level silver cleaning (which drops the name parts) and does not depend on it.
    """
    landed = bronze_customers.drop(RESCUE_COLUMN)
    return clean_customers(latest_per_key(landed, "customer_id", drop_null_keys=True))


def number_by_key(df: DataFrame, key: str, name: str, start: int = 0) -> DataFrame:
    """``df`` (unique, non-NULL ``key``) with ``name`` = start + position of ``key`` ascending."""
    positioned = global_positions(df, [F.col(key).asc()], "_sf_pos")
    return positioned.withColumn(name, F.col("_sf_pos") + F.lit(start + 1).cast("long")).drop("_sf_pos")


def initial_customer_dimension(current: DataFrame, as_of: datetime | str | Column) -> DataFrame:
    """Dimension built from scratch: keys 1..N in id order, both audit times ``as_of``."""
    t = timestamp_literal(as_of)
    return (number_by_key(current, "customer_id", CUSTOMER_KEY)
            .withColumns({"create_date": t, "update_date": t}))


def lookup_existing(current: DataFrame, existing: DataFrame) -> DataFrame:
    """Every customer of the load or the dimension as (customer_id, now, stored): the values of the load
    and the dimension's row, either of them NULL where there is none."""
    loaded = current.select("customer_id", F.struct(*current.columns).alias("now"))
    return loaded.join(existing.select("customer_id", F.struct(*existing.columns).alias("stored")), "customer_id", "full_outer")


def split_new_existing(looked_up: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(new customers, customers of the dimension) of a lookup, split on whether a stored row was found."""
    return looked_up.where(F.col("stored").isNull()).select("now.*"), looked_up.where(F.col("stored").isNotNull())


def incremental_customer_dimension(current: DataFrame, existing: DataFrame,
                                   as_of: datetime | str | Column) -> DataFrame:
    """The existing dimension after a type-1 load of ``current`` (one row per customer). Columns
    that only ``current`` has are added at the end.

    The lookup is stored, so the load's rows are computed once and the dimension is read once.
    """
    t = timestamp_literal(as_of)
    new, known = split_new_existing(written_once(lookup_existing(current, existing)))
    loaded = F.col("now").isNotNull()

    def value(column: str) -> Column:
        stored = F.col(f"stored.{column}") if column in existing.columns else F.lit(None)
        if column == "update_date":
            return F.when(loaded, t).otherwise(stored)
        return F.when(loaded, F.col(f"now.{column}")).otherwise(stored) if column in current.columns else (
            stored if column in (CUSTOMER_KEY, "create_date") else F.when(~loaded, stored))

    columns = [*existing.columns, *[c for c in current.columns if c not in existing.columns]]
    kept = known.select(*[value(c).alias(c) for c in columns])
    start = known.agg(F.coalesce(F.max(f"stored.{CUSTOMER_KEY}"), F.lit(0))).first()[0]
    new_rows = number_by_key(new, "customer_id", CUSTOMER_KEY, start=start).withColumns({"create_date": t, "update_date": t})
    return kept.unionByName(new_rows, allowMissingColumns=True)


def load_dim_customers(bronze_customers: DataFrame, root: str, as_of: datetime | str | None = None,
                       name: str = "gold.DimCustomers", full_refresh: bool = False) -> str:
    """Load the customer dimension stored under ``root`` and registered as ``name``.

    Initial when no complete version exists (or when ``full_refresh`` is asked for), otherwise
    incremental. ``as_of`` is the load time written to the audit columns; it defaults to the
    current time, read once so that every row of the load carries the same value. Returns the
    path of the published version.
    """
    spark = bronze_customers.sparkSession
    as_of = as_of if as_of is not None else datetime.now(timezone.utc)
    current = current_customers(bronze_customers)
    existing_path = None if full_refresh else catalog.latest_version(spark, root)
    if existing_path is None:
        dim = initial_customer_dimension(current, as_of)
    else:
        dim = incremental_customer_dimension(current, spark.read.parquet(existing_path), as_of)
    return catalog.publish(dim, name, root)


def customer_changes(before: DataFrame | None, after: DataFrame, loaded_at: datetime | str) -> DataFrame:
    """Customers that a load inserted or gave other values: (loaded_at, customer_id, key, change).

    ``before`` and ``after`` are the dimension around the load. Only business values count, NULL
    equal to NULL; a column that ``before`` lacks counts as NULL there.
    """
    def values(dim: DataFrame) -> Column:
        return F.struct(*[(F.col(f.name) if f.name in dim.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                          for f in after.schema.fields if f.name not in CUSTOMER_BOOKKEEPING])

    new = after.select("customer_id", CUSTOMER_KEY, values(after).alias("_sf_new"))
    if before is None:
        changed = new.withColumn("change", F.lit("inserted"))
    else:
        old = before.select("customer_id", values(before).alias("_sf_old"))
        changed = new.join(old, "customer_id", "left").withColumn(
            "change", F.when(F.col("_sf_old").isNull(), "inserted")
            .when(~F.col("_sf_old").eqNullSafe(F.col("_sf_new")), "updated")).where("change IS NOT NULL")
    return changed.select(timestamp_literal(loaded_at).alias("loaded_at"), "customer_id", CUSTOMER_KEY, "change")


def product_stage(silver_products: DataFrame, rules: dict[str, str] = PRODUCT_RULES) -> DataFrame:
    """Product rows that pass every quality rule, unchanged."""
    return expect_all_or_drop(silver_products, rules)


def product_history(stage: DataFrame) -> DataFrame:
    """Type-2 history of the stage rows keyed by product_id and sequenced by updated_at."""
    return scd2_history(stage, "product_id", "updated_at", PRODUCT_TRACKED)


def current_products(history: DataFrame) -> DataFrame:
    """Ids of products that have a current version, as the product key of the fact."""
    return history.where(F.col("is_current")).select(F.col("product_id").alias(PRODUCT_KEY))
