"""Order fact: current orders with natural ids replaced by dimension keys, merged by order id.

Key resolution is two left equi-joins, so orders whose customer or product is unknown survive
with a NULL key, and only current product versions take part, so product history never
multiplies orders. Spark chooses the join strategy at run time: a dimension measured as small
is broadcast, a large one is sort-merge joined with skewed keys (the hot customer account,
NULL ids) split by adaptive execution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starflow.operators.arrival import ARRIVAL_COLUMNS, latest_per_key, latest_where_few_repeat
from starflow.operators.merge import merge_into
from starflow.plans.dimensions import CUSTOMER_KEY, PRODUCT_KEY, current_products
from starflow.plans.silver import RESCUE_COLUMN, clean_orders
from starflow.sources.files import written_once

FACT_KEY = "order_id"
NATURAL_IDS = ("customer_id", "product_id")
PENDING_COLUMNS = (FACT_KEY, *ARRIVAL_COLUMNS, *NATURAL_IDS)
#: Whether a pending order waits for its customer and for its product.
NEEDS = ("needs_customer", "needs_product")
WAITS = " OR ".join(NEEDS)


def current_orders(bronze_orders: DataFrame) -> DataFrame:
    """Latest arrival per order id (see ``latest_per_key``), cleaned as in silver.

    Ties between arrivals are broken on the landed values (``order_date`` as text), so the
    choice is made before the row-level silver cleaning.
    """
    return clean_orders(latest_where_few_repeat(bronze_orders.drop(RESCUE_COLUMN), FACT_KEY))


def resolve_keys(orders: DataFrame, dim_customers: DataFrame, product_history: DataFrame | None, keep_ids: bool = False) -> DataFrame:
    """Swap customer_id/product_id for DimCustomerKey/DimProductKey (NULL when unresolved), or add the
    keys if ``keep_ids``. Without a product dimension no product is known yet."""
    customers = dim_customers.select(F.col("customer_id").alias("_sf_cid"), F.col(CUSTOMER_KEY))
    if product_history is None:
        products = orders.select(F.col("product_id").alias(PRODUCT_KEY)).limit(0)
    else:
        products = current_products(product_history)
    fact = (orders
            .join(customers, orders["customer_id"] == customers["_sf_cid"], "left")
            .join(products, orders["product_id"] == products[PRODUCT_KEY], "left"))
    keep = [c for c in orders.columns if c != RESCUE_COLUMN and (keep_ids or c not in NATURAL_IDS)]
    return fact.select(*keep, CUSTOMER_KEY, PRODUCT_KEY)


def build_fact(bronze_orders: DataFrame, dim_customers: DataFrame, product_history: DataFrame | None) -> DataFrame:
    """The fact rows for the current orders among the landed ``bronze_orders``."""
    return resolve_keys(current_orders(bronze_orders), dim_customers, product_history)


def load_fact_orders(bronze_orders: DataFrame, dim_customers: DataFrame, product_history: DataFrame | None,
                     root: str, name: str = "gold.FactOrders", keys: list[str] | None = None) -> str:
    """Create the fact on the first load, upsert it afterwards (by order id unless ``keys``
    says otherwise; NULL keys match NULL-safely). Duplicate source keys fail the load."""
    fact = build_fact(bronze_orders, dim_customers, product_history)
    return merge_into(fact, name, root, keys or [FACT_KEY])


def pending_orders(resolved: DataFrame, waits_only: bool = True) -> DataFrame:
    """The orders among ``resolved`` (with their natural ids) whose customer or product may still arrive,
    and which of them each one needs. Without ``waits_only`` all orders, also those that need nothing."""
    needs = [(F.col(key).isNull() & F.col(c).isNotNull()).alias(need) for need, c, key in zip(NEEDS, NATURAL_IDS, (CUSTOMER_KEY, PRODUCT_KEY))]
    orders = resolved.select(*PENDING_COLUMNS, *needs)
    return orders.where(WAITS) if waits_only else orders


def stored_pending(pending: DataFrame) -> DataFrame:
    """A stored table of pending orders. One from before it said what an order needs counts as needing both."""
    return pending.select(*PENDING_COLUMNS, *[F.col(n) if n in pending.columns else F.lit(True).alias(n) for n in NEEDS])


def still_pending(orders: DataFrame, pending: DataFrame) -> DataFrame:
    """``pending`` brought up to date with newly resolved ``orders``; the latest arrival of an order counts."""
    new = pending_orders(orders, waits_only=False)
    complete = new.where(f"NOT ({WAITS})").join(pending.select(FACT_KEY), FACT_KEY, "left_semi")
    return latest_per_key(new.where(WAITS).unionByName(pending).unionByName(complete), FACT_KEY).where(WAITS)


def found_keys(pending: DataFrame, dim_customers: DataFrame, product_history: DataFrame | None) -> DataFrame:
    """The keys that have become known for ``pending`` orders: (order_id, arrival, DimCustomerKey, DimProductKey)."""
    asked = pending.where(WAITS if product_history is not None else NEEDS[0])
    asked = asked.withColumns({c: F.when(F.col(need), F.col(c)) for need, c in zip(NEEDS, NATURAL_IDS)}).drop(*NEEDS)
    resolved = resolve_keys(asked, dim_customers, product_history)
    return written_once(resolved.where(F.col(CUSTOMER_KEY).isNotNull() | F.col(PRODUCT_KEY).isNotNull()))


def fill_pending_keys(fact: DataFrame, pending: DataFrame, found: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(the fact with the ``found`` keys filled in, orders that go on waiting).

    A pending order whose fact row has been replaced by a later arrival changes nothing.
    """
    keys = found.select(FACT_KEY, *ARRIVAL_COLUMNS, F.col(CUSTOMER_KEY).alias("_sf_c"), F.col(PRODUCT_KEY).alias("_sf_p"))
    by = [FACT_KEY, *ARRIVAL_COLUMNS]
    filled = fact.join(keys, by, "left").withColumns({CUSTOMER_KEY: F.coalesce(CUSTOMER_KEY, "_sf_c"), PRODUCT_KEY: F.coalesce(PRODUCT_KEY, "_sf_p")})
    waiting = pending.join(found, by, "left").withColumns(
        {need: F.col(need) & F.col(key).isNull() for need, key in zip(NEEDS, (CUSTOMER_KEY, PRODUCT_KEY))})
    return filled.select(*fact.columns), waiting.where(WAITS).select(*pending.columns)
