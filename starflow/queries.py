"""Ready-to-run jobs over a folder of landed shop tables.

Every function takes a session and a folder holding ``shop_orders.parquet``,
``shop_customers.parquet``, ``shop_products.parquet`` and ``shop_regions.parquet`` and returns
a DataFrame. The tables are read as the bronze layer (every landed row, as it arrived); jobs
that write tables do so in a fresh warehouse folder under the session's checkpoint folder and
return what they wrote, read back by name or location.

Loads that replay the arrival of data (two loads, before and after a cut) see, at each load,
the rows whose ``landed_at`` is before that load's time, the way a load running at that time
would have seen them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starflow.functions.catalog_functions import register_discount_func, register_upper_func
from starflow.operators.arrival import latest_per_key
from starflow.operators.merge import merge_into
from starflow.operators.ordinals import dense_keys
from starflow.operators.quality import PRODUCT_RULES, rule_failures
from starflow.plans import dimensions, facts, reports, silver
from starflow.plans.warehouse import Warehouse
from starflow.session import ensure_utc, scratch_dir
from starflow.sources import catalog
from starflow.sources.files import CUSTOMERS, ORDERS, PRODUCTS, REGIONS, read_dataset, written_once

# Arrival cut between the first and the second replayed load, and the load times used.
FIRST_LOAD_CUT = "2025-01-01 00:00:00"
SECOND_LOAD_AS_OF = "2026-01-12 00:00:00"
REFRESH_AS_OF = "2026-02-01 00:00:00"
PRODUCTS_AS_OF = "2025-01-01 00:00:00"
# The three most common email providers in the shop's customer base.
PROVIDER_DOMAINS = ["mailnest.example", "postly.example", "webpost.test"]


def _read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    ensure_utc(spark)
    return read_dataset(spark, folder, name)


def _landed_before(df: DataFrame, cut: str) -> DataFrame:
    return df.where(F.col("landed_at") < F.lit(cut).cast("timestamp"))


def _landed_from(df: DataFrame, cut: str) -> DataFrame:
    return df.where(F.col("landed_at") >= F.lit(cut).cast("timestamp"))


def _warehouse(spark: SparkSession) -> Warehouse:
    catalog.ensure_layers(spark)
    return Warehouse(scratch_dir(spark, "warehouse"))


def _silver_products(spark: SparkSession, folder: str) -> DataFrame:
    catalog.ensure_layers(spark)
    return silver.clean_products(_read(spark, folder, PRODUCTS), register_discount_func(spark, "bronze"))


def _history(spark: SparkSession, folder: str) -> DataFrame:
    return dimensions.product_history(dimensions.product_stage(_silver_products(spark, folder)))


def _current_orders(spark: SparkSession, folder: str) -> DataFrame:
    return facts.current_orders(_read(spark, folder, ORDERS))


# --- silver ------------------------------------------------------------------------------

def silver_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Clean every landed order row into the silver orders snapshot and read it by name."""
    wh = _warehouse(spark)
    wh.publish_silver_orders(_read(spark, folder, ORDERS))
    return spark.table("silver.orders_silver")


def silver_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Silver customers snapshot (email domain and full name added), read by name."""
    wh = _warehouse(spark)
    wh.publish_silver_customers(_read(spark, folder, CUSTOMERS))
    return spark.table("silver.customers_silver")


def silver_products(spark: SparkSession, folder: str) -> DataFrame:
    """Silver products snapshot with the catalog discount function applied, read by name."""
    wh = _warehouse(spark)
    wh.publish_silver_products(_read(spark, folder, PRODUCTS))
    return spark.table("silver.products_silver")


def silver_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the bronze regions table (read by name) to silver and read it back by location."""
    wh = _warehouse(spark)
    wh.ingest_regions(_read(spark, folder, REGIONS))
    path = wh.publish_silver_regions()
    return spark.read.parquet(path)


def ingest_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Land the pre-existing regions table in bronze (twice, idempotently) and read it by name."""
    wh = _warehouse(spark)
    regions = _read(spark, folder, REGIONS)
    wh.ingest_regions(regions)
    wh.ingest_regions(regions)
    return spark.table("bronze.regions")


def register_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write regions to a silver location, register it twice by name, read it case-insensitively."""
    wh = _warehouse(spark)
    catalog.ensure_layers(spark)
    path = catalog.write_version(silver.clean_regions(_read(spark, folder, REGIONS)),
                                 wh.table_root("silver", "regions"))
    if spark.catalog.tableExists("silver.regions_silver"):
        spark.sql("DROP TABLE silver.regions_silver")
    catalog.register_table(spark, "silver.regions_silver", path)
    catalog.register_table(spark, "silver.regions_silver", path)
    return spark.table("Silver.Regions_Silver")


def temp_view_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Expose silver products (before the discount) as the session view ``products``."""
    products = _read(spark, folder, PRODUCTS).drop(silver.RESCUE_COLUMN)
    catalog.create_temp_view(products, "products")
    return spark.sql("SELECT * FROM products")


def python_udf_upper(spark: SparkSession, folder: str) -> DataFrame:
    """Upper-case brands through the registered ``upper_func``."""
    register_upper_func(spark)
    products = _read(spark, folder, PRODUCTS).drop(silver.RESCUE_COLUMN)
    return products.select("product_id", "brand", F.expr("upper_func(brand)").alias("brand_upper"))


# --- customer reports ----------------------------------------------------------------------

def customers_by_domain(spark: SparkSession, folder: str) -> DataFrame:
    """Customer rows with a known id per email domain, largest first, counted before de-duplication
    so every version and copy counts (the NULL domain is its own group)."""
    return reports.customers_by_domain(silver.clean_customers(_read(spark, folder, CUSTOMERS)))


def approx_distinct_customers_by_domain(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct customers per email domain (HyperLogLog++, about 1% error), for dashboards
    that cannot afford an exact distinct count at scale."""
    return reports.approx_distinct_customers_by_domain(silver.clean_customers(_read(spark, folder, CUSTOMERS)))


def filter_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Silver customers of the three main email providers, each row tagged with its provider; the
    comparison is exact, so case or space variants of a domain do not match."""
    return reports.filter_domains(silver.clean_customers(_read(spark, folder, CUSTOMERS)), PROVIDER_DOMAINS)


def customer_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every attribute change of every customer between consecutive distinct versions, in arrival
    order, with old and new values as text."""
    return reports.customer_change_log(_read(spark, folder, CUSTOMERS))


# --- keys and merges -----------------------------------------------------------------------

def surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct customer ids numbered 1..N in ascending order."""
    return dense_keys(_read(spark, folder, CUSTOMERS), "customer_id", "surrogate_key")


def surrogate_keys_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Ids of the first load keep 1..N1; ids first seen later get N1+1.. in id order."""
    customers = _read(spark, folder, CUSTOMERS)
    stored = dense_keys(_landed_before(customers, FIRST_LOAD_CUT), "customer_id", "surrogate_key")
    n1 = stored.agg(F.coalesce(F.max("surrogate_key"), F.lit(0)).alias("n")).collect()[0]["n"]
    later = _landed_from(customers, FIRST_LOAD_CUT).select("customer_id").where(F.col("customer_id").isNotNull())
    new_ids = later.join(stored.select("customer_id"), "customer_id", "left_anti")
    new = dense_keys(new_ids, "customer_id", "surrogate_key", start=int(n1))
    return (stored.withColumn("is_new", F.lit(False))
            .unionByName(new.withColumn("is_new", F.lit(True))))


def dedup_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """One row per order id: the latest arrival."""
    return latest_per_key(_read(spark, folder, ORDERS), "order_id")


def merge_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the customers landed after the cut into those landed before, by customer id."""
    wh = _warehouse(spark)
    customers = _read(spark, folder, CUSTOMERS).where(F.col("customer_id").isNotNull())
    root = wh.table_root("gold", "customers_merged")
    merge_into(latest_per_key(_landed_before(customers, FIRST_LOAD_CUT), "customer_id"),
               "gold.customers_merged", root, ["customer_id"])
    merge_into(latest_per_key(_landed_from(customers, FIRST_LOAD_CUT), "customer_id"),
               "gold.customers_merged", root, ["customer_id"])
    return spark.read.parquet(catalog.latest_version(spark, root))


def merge_composite_key(spark: SparkSession, folder: str) -> DataFrame:
    """Merge orders on (order_id, customer_id, product_id) with NULL-safe matching, twice."""
    wh = _warehouse(spark)
    orders = _read(spark, folder, ORDERS)
    root = wh.table_root("gold", "orders_by_triple")
    keys = ["order_id", "customer_id", "product_id"]
    merge_into(latest_per_key(_landed_before(orders, FIRST_LOAD_CUT), "order_id"),
               "gold.orders_by_triple", root, keys)
    source = written_once(latest_per_key(_landed_from(orders, FIRST_LOAD_CUT), "order_id"))
    merge_into(source, "gold.orders_by_triple", root, keys)
    merge_into(source, "gold.orders_by_triple", root, keys)
    return spark.read.parquet(catalog.latest_version(spark, root))


# --- customer dimension --------------------------------------------------------------------

def dim_customers_initial(spark: SparkSession, folder: str) -> DataFrame:
    """Initial load of the customer dimension: latest version per customer, keys 1..N in id order,
    audit times set to the load time; written as gold.DimCustomers."""
    wh = _warehouse(spark)
    wh.load_dim_customers(_read(spark, folder, CUSTOMERS), SECOND_LOAD_AS_OF)
    return spark.table("gold.DimCustomers")


def preview_limit(spark: SparkSession, folder: str) -> DataFrame:
    """The first two rows of a freshly loaded customer dimension by surrogate key, the quick look
    an operator takes after a load."""
    dim_customers_initial(spark, folder)
    return reports.preview(spark.table("gold.DimCustomers"), [F.col("DimCustomerKey")], 2)


def _two_customer_loads(spark: SparkSession, folder: str, wh: Warehouse) -> None:
    customers = _read(spark, folder, CUSTOMERS)
    wh.load_dim_customers(_landed_before(customers, FIRST_LOAD_CUT), FIRST_LOAD_CUT)
    wh.load_dim_customers(customers, SECOND_LOAD_AS_OF)


def dim_customers_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Customer dimension after a first load (rows landed before the cut) and a second load (all
    rows): known customers keep key and create_date, new ones get keys after the largest."""
    wh = _warehouse(spark)
    _two_customer_loads(spark, folder, wh)
    return spark.table("gold.DimCustomers")


def customer_dimension_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Customers that each of two loads inserted or overwrote with other values, by load time."""
    wh, customers = _warehouse(spark), _read(spark, folder, CUSTOMERS)
    wh.load_audited_customers(_landed_before(customers, FIRST_LOAD_CUT), FIRST_LOAD_CUT)
    wh.load_audited_customers(customers, SECOND_LOAD_AS_OF)
    return spark.table("gold.DimCustomers_changes")


def dim_customers_full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Two loads, then an explicit full refresh that renumbers keys and rebuilds the fact."""
    wh = _warehouse(spark)
    _two_customer_loads(spark, folder, wh)
    wh.full_refresh(_read(spark, folder, CUSTOMERS), _read(spark, folder, ORDERS),
                    _silver_products(spark, folder), REFRESH_AS_OF)
    return spark.table("gold.DimCustomers")


# --- product dimension ---------------------------------------------------------------------

def dim_products_stage(spark: SparkSession, folder: str) -> DataFrame:
    """Silver products read as a stream through the two quality rules into the stage table."""
    wh = _warehouse(spark)
    wh.publish_silver_products(_read(spark, folder, PRODUCTS))
    wh.stage_products_stream()
    return spark.table("gold.DimProducts_stage")


def quality_rule_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows failing each product quality rule, and rows failing any (those the stage drops)."""
    return rule_failures(_read(spark, folder, PRODUCTS), PRODUCT_RULES)


def dim_products_history(spark: SparkSession, folder: str) -> DataFrame:
    """Type-2 product dimension (one row per version, half-open validity) rebuilt from the
    quality-gated stage and published as gold.DimProducts."""
    wh = _warehouse(spark)
    wh.load_dim_products(dimensions.product_stage(_silver_products(spark, folder)))
    return spark.table("gold.DimProducts")


def products_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Each product as it was at the first-load cut, from the product history."""
    return reports.products_as_of(_history(spark, folder), PRODUCTS_AS_OF)


def product_price_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Every price change between consecutive versions of each product."""
    return reports.product_price_changes(_history(spark, folder))


def product_dimension_current(spark: SparkSession, folder: str) -> DataFrame:
    """The current version of every product, the lookup reports join to."""
    return reports.current_product_versions(_history(spark, folder))


# --- fact ----------------------------------------------------------------------------------

def _initial_star(spark: SparkSession, folder: str) -> Warehouse:
    wh = _warehouse(spark)
    wh.load_dim_customers(_read(spark, folder, CUSTOMERS), SECOND_LOAD_AS_OF)
    wh.load_dim_products(dimensions.product_stage(_silver_products(spark, folder)))
    wh.load_fact_orders(_read(spark, folder, ORDERS))
    return wh


def fact_orders_initial(spark: SparkSession, folder: str) -> DataFrame:
    """Initial order fact: current orders with customer and product keys resolved against the
    dimensions, written as gold.FactOrders keyed by order id."""
    _initial_star(spark, folder)
    return spark.table("gold.FactOrders")


def fact_orders_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Order fact after two loads (before the cut, then everything): corrected orders replaced by
    order id, keys of customers that arrived late filled in."""
    wh = _warehouse(spark)
    orders, customers = _read(spark, folder, ORDERS), _read(spark, folder, CUSTOMERS)
    products = _silver_products(spark, folder)
    for as_of, cut in ((FIRST_LOAD_CUT, FIRST_LOAD_CUT), (SECOND_LOAD_AS_OF, None)):
        see = (lambda df: _landed_before(df, cut)) if cut else (lambda df: df)
        wh.load_dim_customers(see(customers), as_of)
        wh.load_dim_products(dimensions.product_stage(see(products)))
        wh.load_fact_orders(see(orders))
    return spark.table("gold.FactOrders")


def fact_orders_point_in_time(spark: SparkSession, folder: str) -> DataFrame:
    """Each current order with the product version that was valid when it was placed."""
    return reports.orders_point_in_time(_current_orders(spark, folder), _history(spark, folder))


def orphan_fact_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Fact orders whose customer or product key could not be resolved, with the natural ids."""
    _initial_star(spark, folder)
    return reports.orphan_fact_orders(_current_orders(spark, folder), spark.table("gold.FactOrders"))


def fact_integrity_check(spark: SparkSession, folder: str) -> DataFrame:
    """One-row check that key resolution kept every current order and its amount."""
    _initial_star(spark, folder)
    return reports.fact_integrity_check(_current_orders(spark, folder), spark.table("gold.FactOrders"))


def revenue_by_year_domain(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and revenue by year and customer email domain over the star schema."""
    _initial_star(spark, folder)
    return reports.revenue_by_year_domain(spark.table("gold.FactOrders"), spark.table("gold.DimCustomers"))


def revenue_by_brand_year(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and revenue per year and brand of the product's current version."""
    _initial_star(spark, folder)
    return reports.revenue_by_brand_year(spark.table("gold.FactOrders"), spark.table("gold.DimProducts"))


def revenue_by_region_year(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and revenue per year and customer home region, with the region name."""
    _initial_star(spark, folder)
    return reports.revenue_by_region_year(spark.table("gold.FactOrders"), spark.table("gold.DimCustomers"),
                                          _read(spark, folder, REGIONS))


# --- order reports -------------------------------------------------------------------------

def monthly_revenue_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Current orders, units and revenue per calendar month and sales channel."""
    return reports.monthly_revenue_by_channel(_current_orders(spark, folder))


def revenue_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Each order month's orders and revenue as known at the end of every month in which rows landed."""
    return reports.revenue_restatements(_read(spark, folder, ORDERS))


def source_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Missing, different and new values of every source column per landing month, for all datasets."""
    parts = [reports.source_drift(_read(spark, folder, table)).select(F.lit(name).alias("dataset"), "*")
             for name, table in (("orders", ORDERS), ("customers", CUSTOMERS), ("products", PRODUCTS))]
    return written_once(parts[0].unionByName(parts[1]).unionByName(parts[2]))


def customer_order_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer: current orders, revenue, first and last order, distinct products."""
    return reports.customer_order_summary(_current_orders(spark, folder))


def order_amount_quantiles_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Exact count and approximate median, 90th and 99th percentile of order amounts per year."""
    return reports.order_amount_quantiles(_current_orders(spark, folder))


def top_orders_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """The ten largest current orders of each year, every order tied at the cut included."""
    return reports.top_orders_per_year(_current_orders(spark, folder))


def top_customers_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """The hundred customers with the highest revenue, ties at the cut included."""
    return reports.top_customers_by_revenue(_current_orders(spark, folder))


def fact_orders_by_status(spark: SparkSession, folder: str) -> DataFrame:
    """Current orders, units and revenue per year and order status (refunds, cancellations)."""
    return reports.revenue_by_year_status(_current_orders(spark, folder))


def customer_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Active customers, orders and revenue per (month of first order, order month)."""
    return reports.customer_cohorts(_current_orders(spark, folder))


def duplicate_order_report(spark: SparkSession, folder: str) -> DataFrame:
    """Order ids delivered more than once, with deliveries and distinct versions."""
    return reports.duplicate_order_report(_read(spark, folder, ORDERS))


def late_arrivals_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing day: rows landed, rows landed more than two days after the order, largest lag."""
    return reports.late_arrivals_report(silver.clean_orders(_read(spark, folder, ORDERS)))


def landing_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing file of each dataset: arrival time, rows, distinct and NULL natural keys."""
    return reports.landing_file_audit({
        "orders": (_read(spark, folder, ORDERS), "order_id"),
        "customers": (_read(spark, folder, CUSTOMERS), "customer_id"),
        "products": (_read(spark, folder, PRODUCTS), "product_id"),
    })


def order_validation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Failing rows per validation check; rows failing a row check go to a quarantine table."""
    wh = _warehouse(spark)
    return wh.validate_orders(_read(spark, folder, ORDERS), _read(spark, folder, CUSTOMERS),
                              _read(spark, folder, PRODUCTS))


def order_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """The order rows the validation job quarantines, with the checks each one failed."""
    wh = _warehouse(spark)
    wh.validate_orders(_read(spark, folder, ORDERS), _read(spark, folder, CUSTOMERS),
                       _read(spark, folder, PRODUCTS))
    quarantined = wh.current("gold", "order_quarantine")
    return quarantined.withColumn("failed_checks", F.array_join("failed_checks", ","))


def _silver_orders(spark: SparkSession, folder: str) -> DataFrame:
    return silver.clean_orders(_read(spark, folder, ORDERS))


def orders_dense_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Silver order rows with the dense rank of their amount within the year (``flag``)."""
    return reports.orders_rankings(_silver_orders(spark, folder), ("flag",))


def orders_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Silver order rows with the rank of their amount within the year (``rank_flag``)."""
    return reports.orders_rankings(_silver_orders(spark, folder), ("rank_flag",))


def orders_row_number(spark: SparkSession, folder: str) -> DataFrame:
    """Silver order rows numbered by amount within the year, ties broken deterministically."""
    return reports.orders_rankings(_silver_orders(spark, folder), ("row_flag",))


def orders_rankings(spark: SparkSession, folder: str) -> DataFrame:
    """Silver order rows with dense rank, rank and row number of their amount within the year."""
    return reports.orders_rankings(_silver_orders(spark, folder))
