"""The retail warehouse: bronze, silver and gold tables under one root folder.

``Warehouse(root)`` names where every table lives and which catalog name it is published
under, and composes the silver, dimension and fact plans into loads:

* bronze: ``bronze.orders``, ``bronze.customers``, ``bronze.products`` (appended by the ingestion
  streams, see ``starflow.streaming.ingest``) and ``bronze.regions`` (a copied reference table);
* silver: ``silver.orders_silver``, ``silver.customers_silver``, ``silver.products_silver``,
  ``silver.regions_silver``, replaced on every run;
* gold: ``gold.DimCustomers`` (type 1), ``gold.DimProducts`` (type 2, from the quality-gated
  ``gold.DimProducts_stage``) and ``gold.FactOrders``.

Every replaced or merged table is published as a new complete version (see
``starflow.sources.catalog``), so the warehouse can be reopened from its root alone.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starflow import fs
from starflow.functions.catalog_functions import register_discount_func
from starflow.functions.cleaning import parse_timestamp_text
from starflow.operators.merge import merge_into
from starflow.operators.quality import PRODUCT_RULES, expect_all_or_drop, observe_rule_failures
from starflow.operators.reconcile import reconcile
from starflow.plans import dimensions, erasure, facts, loads, reports, silver
from starflow.session import ensure_utc
from starflow.sources import catalog, landing
from starflow.streaming.ingest import MAX_FILES_PER_BATCH, compact, ingest, read_bronze

DATASETS = ("orders", "customers", "products")
TABLES = {
    ("bronze", "regions"): "bronze.regions",
    ("silver", "orders"): "silver.orders_silver",
    ("silver", "customers"): "silver.customers_silver",
    ("silver", "products"): "silver.products_silver",
    ("silver", "regions"): "silver.regions_silver",
    ("gold", "DimCustomers"): "gold.DimCustomers",
    ("gold", "DimProducts_stage"): "gold.DimProducts_stage",
    ("gold", "DimProducts"): "gold.DimProducts",
    ("gold", "FactOrders"): "gold.FactOrders",
    ("gold", "DimCustomers_changes"): "gold.DimCustomers_changes",
    ("gold", "pending_orders"): "gold.pending_orders",
    ("gold", "order_quarantine"): "gold.order_quarantine",
}


@dataclass
class Warehouse:
    """Locations and catalog names of the warehouse tables under ``root``."""

    root: str
    session: SparkSession | None = field(default=None, repr=False)
    quality_metrics: dict[str, int] = field(default_factory=dict, repr=False)

    @property
    def spark(self) -> SparkSession:
        return self.session or SparkSession.active()

    def table_root(self, layer: str, name: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}/{name}"

    def landing(self, dataset: str) -> str:
        return f"{self.root.rstrip('/')}/landing/{dataset}"

    def checkpoint(self, layer: str, dataset: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}/_checkpoints{self._era()}/{dataset}{self._erasures(layer, dataset)}"

    def _era(self) -> str:
        """Part of the paths of streams and what they append to, which start anew at every rollback."""
        number = loads.last_rollback(self.spark, self.root)
        return f"-{number:06d}" if number else ""

    def _erasures(self, layer: str, dataset: str) -> str:
        """The same for silver customers, which also start anew when personal data are erased."""
        number = erasure.last_erasure(self) if (layer, dataset) == ("silver", "customers") else 0
        return f"-erased-{number:06d}" if number else ""

    def name(self, layer: str, table: str) -> str:
        return TABLES.get((layer, table), f"{layer}.{table}")

    def publish(self, df: DataFrame, layer: str, table: str) -> str:
        catalog.ensure_layers(df.sparkSession)
        return catalog.publish(df, self.name(layer, table), self.table_root(layer, table))

    def current(self, layer: str, table: str) -> DataFrame | None:
        """The newest complete version of a table (and point its name at it)."""
        spark = self.spark
        catalog.ensure_layers(spark)
        path = catalog.attach(spark, self.name(layer, table), self.table_root(layer, table))
        return spark.read.parquet(path) if path else None

    def reopen(self) -> None:
        """Point every table name at its newest complete version, e.g. in a new session. A rollback or
        an erasure that was stopped midway is finished first."""
        loads.finish_rollback(self)
        erasure.finish_erasure(self)
        self.point_names()

    def point_names(self) -> None:
        for (layer, table) in TABLES:
            self.current(layer, table)
        for dataset in DATASETS:
            sink = self.silver_sink(dataset)
            if fs.exists(self.spark, f"{sink}/_spark_metadata"):
                landed = landing.load_schema(self.spark, self.schema_dir(dataset))
                rows = self.silver_transform(dataset)(self.spark.createDataFrame([], landing.with_rescue(landed)))
                catalog.point_table(self.spark, self.name("silver", dataset), sink, schema=rows.schema)

    def silver_sink(self, dataset: str) -> str:
        return f"{self.table_root('silver', dataset)}/appended{self._era()}{self._erasures('silver', dataset)}"

    # --- bronze and silver ------------------------------------------------------------------

    def bronze_root(self, dataset: str) -> str:
        return self.table_root("bronze", dataset)

    def schema_dir(self, dataset: str) -> str:
        return f"{self.checkpoint('bronze', dataset)}/schema"

    def ingest(self, landing_root: str, datasets: tuple[str, ...] = DATASETS,
               max_files_per_trigger: int | None = None) -> None:
        """Ingest the new landing files of each dataset (``<landing_root>/<dataset>``)."""
        for dataset in datasets:
            ingest(self.spark, f"{landing_root.rstrip('/')}/{dataset}", self.bronze_root(dataset),
                   self.checkpoint("bronze", dataset), max_files_per_trigger or MAX_FILES_PER_BATCH)

    def ingestion_audit(self, landed: dict[str, DataFrame]) -> DataFrame:
        """Compare bronze with the rows that landed, per dataset and ``source_file``: row counts, landed
        rows that bronze lacks and bronze rows that never landed."""
        parts = []
        for dataset, rows in landed.items():
            found = reconcile(rows, self.bronze(dataset), ["source_file"], rows.columns)
            parts.append(found.select(F.lit(dataset).alias("dataset"), "source_file", F.col("expected_rows").alias("landed_rows"),
                                      F.col("actual_rows").alias("bronze_rows"), "missing_rows", "surplus_rows"))
        return reduce(DataFrame.unionByName, parts)

    def bronze(self, dataset: str) -> DataFrame:
        """Every ingested row of a dataset, in its remembered (widened) schema."""
        return read_bronze(self.spark, self.bronze_root(dataset), self.schema_dir(dataset))

    def ingest_regions(self, regions: DataFrame) -> str:
        """Copy the regions reference table to bronze, replacing earlier copies."""
        return self.publish(regions, "bronze", "regions")

    def publish_silver_orders(self, bronze_orders: DataFrame) -> str:
        return self.publish(silver.clean_orders(bronze_orders), "silver", "orders")

    def silver_transform(self, dataset: str) -> Callable[[DataFrame], DataFrame]:
        """The row-level cleaning between a dataset's bronze and silver tables."""
        if dataset == "products":
            catalog.ensure_layers(self.spark)
            return partial(silver.clean_products, discount_function=register_discount_func(self.spark, "bronze"))
        return {"orders": silver.clean_orders, "customers": silver.clean_customers}[dataset]

    def append_silver(self, dataset: str) -> None:
        """Clean the bronze rows of ``dataset`` that arrived since the last run and append them to
        its silver table (a checkpointed stream into a Parquet sink). The table equals a full
        rebuild from bronze, while each run only touches the new rows."""
        from starflow.streaming.incremental import append_transformed, bronze_stream

        stream = bronze_stream(self.spark, self.bronze_root(dataset), self.schema_dir(dataset))
        append_transformed(stream, self.silver_transform(dataset), self.silver_sink(dataset),
                           self.checkpoint("silver", dataset), self.name("silver", dataset))

    def publish_silver_customers(self, bronze_customers: DataFrame) -> str:
        return self.publish(silver.clean_customers(bronze_customers), "silver", "customers")

    def publish_silver_products(self, bronze_products: DataFrame) -> str:
        """Silver products with ``discounted_price`` from the catalog function
        ``bronze.discount_func`` (created or replaced first)."""
        spark = bronze_products.sparkSession
        catalog.ensure_layers(spark)
        function = register_discount_func(spark, "bronze")
        return self.publish(silver.clean_products(bronze_products, function), "silver", "products")

    def publish_silver_regions(self) -> str:
        """Silver copy of ``bronze.regions`` (read by name) without the rescue column."""
        spark = self.spark
        self.current("bronze", "regions")
        return self.publish(silver.clean_regions(spark.table(self.name("bronze", "regions"))),
                            "silver", "regions")

    # --- gold --------------------------------------------------------------------------------

    def load_dim_customers(self, bronze_customers: DataFrame, as_of: datetime | str,
                           full_refresh: bool = False) -> str:
        catalog.ensure_layers(bronze_customers.sparkSession)
        path = dimensions.load_dim_customers(bronze_customers, self.table_root("gold", "DimCustomers"),
                                             as_of, self.name("gold", "DimCustomers"), full_refresh)
        return path

    def load_audited_customers(self, bronze_customers: DataFrame, as_of: datetime | str) -> None:
        """Load the customer dimension and add what the load inserted or overwrote to the table
        ``DimCustomers_changes``. Earlier loads stay in it; repeating a load adds nothing. A stop
        between the two writes leaves that load's changes out of the table."""
        before = self.current("gold", "DimCustomers")
        self.load_dim_customers(bronze_customers, as_of)
        changes = dimensions.customer_changes(before, self.current("gold", "DimCustomers"), as_of)
        merge_into(changes, self.name("gold", "DimCustomers_changes"), self.table_root("gold", "DimCustomers_changes"),
                   ["loaded_at", "customer_id"])

    def load_dim_products(self, stage: DataFrame) -> str:
        """Publish the stage rows and rebuild the product history from them; the history table is
        declared (created empty) first, so its name resolves before the first rows land."""
        self.publish(stage, "gold", "DimProducts_stage")
        staged = self.current("gold", "DimProducts_stage")
        history = dimensions.product_history(staged)
        catalog.declare(self.spark, self.name("gold", "DimProducts"), self.table_root("gold", "DimProducts"),
                        history.schema)
        return self.publish(history, "gold", "DimProducts")

    def gate_and_load_products(self, silver_products: DataFrame) -> dict[str, int]:
        """Quality-gate silver products into the stage, rebuild the product history, and return
        how many rows each rule rejected (observed while the stage is written, no extra pass)."""
        observed, observation = observe_rule_failures(silver_products, PRODUCT_RULES, "product_rules")
        self.load_dim_products(expect_all_or_drop(observed, PRODUCT_RULES))
        return {key: int(value) for key, value in observation.get.items()}

    def stage_products_stream(self) -> dict[str, int]:
        """Stream ``silver.products_silver`` through the quality gate into the stage table
        (``gold.DimProducts_stage``) and return the rows each rule rejected in this run."""
        from starflow.streaming.incremental import stage_products

        spark = self.spark
        self.current("silver", "products")
        return stage_products(spark, self.name("silver", "products"),
                              f"{self.table_root('gold', 'DimProducts_stage')}/stream",
                              self.checkpoint("gold", "DimProducts_stage"),
                              self.name("gold", "DimProducts_stage"))

    def load_fact_orders(self, bronze_orders: DataFrame, keys: list[str] | None = None) -> str:
        """Resolve keys of the current orders against the current dimensions and merge."""
        catalog.ensure_layers(bronze_orders.sparkSession)
        dim_c = self.current("gold", "DimCustomers")
        dim_p = self.current("gold", "DimProducts")
        return facts.load_fact_orders(bronze_orders, dim_c, dim_p, self.table_root("gold", "FactOrders"),
                                      self.name("gold", "FactOrders"), keys)

    def maintain_fact_orders(self, max_files_per_trigger: int | None = None) -> None:
        """Bring the fact up to date incrementally: stream the bronze order rows that arrived since
        the last run into it (a stored row is replaced only by a later arrival), then fill keys of
        orders whose customer or product was unknown and has arrived since. Those orders wait in
        ``gold.pending_orders``, so bronze isn't searched for them. The first run creates the fact from
        all bronze rows."""
        from starflow.streaming.incremental import maintain_fact_orders

        spark = self.spark
        catalog.ensure_layers(spark)
        dim_c = self.current("gold", "DimCustomers")
        dim_p = self.current("gold", "DimProducts")
        fact_root, pending_root = self.table_root("gold", "FactOrders"), self.table_root("gold", "pending_orders")
        if self.current("gold", "FactOrders") is not None and self.current("gold", "pending_orders") is None:
            orders = facts.current_orders(self.bronze("orders"))  # a fact from before there was such a table
            self.publish(facts.pending_orders(facts.resolve_keys(orders, dim_c.limit(0), None, keep_ids=True)), "gold", "pending_orders")
        grown = maintain_fact_orders(spark, self.bronze_root("orders"), self.schema_dir("orders"), dim_c, dim_p, fact_root,
                                     self.checkpoint("gold", "FactOrders"), self.name("gold", "FactOrders"), max_files_per_trigger, pending_root)
        fact, pending = self.current("gold", "FactOrders"), self.current("gold", "pending_orders")
        if grown or fact is None or pending is None or pending.isEmpty():
            return  # with new rows, the stored ones got their keys too
        pending = facts.stored_pending(pending)
        found = facts.found_keys(pending, dim_c, dim_p)
        if not found.isEmpty():
            filled, waiting = facts.fill_pending_keys(fact, pending, found)
            self.publish(filled, "gold", "FactOrders")
            self.publish(waiting, "gold", "pending_orders")

    def full_refresh(self, bronze_customers: DataFrame, bronze_orders: DataFrame,
                     silver_products: DataFrame, as_of: datetime | str) -> None:
        """Rebuild the customer dimension from scratch (new keys, audit times ``as_of``), the
        product history, and then the fact with the new keys (replacing, not merging)."""
        self.load_dim_customers(bronze_customers, as_of, full_refresh=True)
        self.load_dim_products(dimensions.product_stage(silver_products))
        fact = facts.build_fact(bronze_orders, self.current("gold", "DimCustomers"),
                                self.current("gold", "DimProducts"))
        self.publish(fact, "gold", "FactOrders")

    # --- whole loads -------------------------------------------------------------------------

    def load(self, landing_root: str, regions_path: str, as_of: datetime | str) -> None:
        """One warehouse run: ingest new landing files and the regions table, append the new rows
        of each dataset to silver (regions is copied whole), load both dimensions, and bring the
        fact up to date from the order rows that arrived since the last run. Initial or incremental mode follows from what the root already holds,
        so a rerun after a stop resumes from disk."""
        spark = self.spark
        catalog.ensure_layers(spark)
        self.reopen()
        self.ingest(landing_root)
        self.ingest_regions(spark.read.parquet(regions_path))
        for dataset in DATASETS:
            self.append_silver(dataset)
        self.publish_silver_regions()
        self.load_dim_customers(self.bronze("customers"), as_of)
        self.quality_metrics = self.gate_and_load_products(spark.table(self.name("silver", "products")))
        self.maintain_fact_orders()
        loads.record(self)

    def roll_back(self, load: int) -> None:
        """Return every table and the streams' progress to their state after the load of this number, the
        first being 1 (see ``starflow.plans.loads``)."""
        loads.roll_back(self, load)

    def erase_customers(self, requests: DataFrame) -> list[str]:
        """Erase the personal data of the customers in ``requests``; returns the replaced folders, which
        the caller removes (see ``starflow.plans.erasure``)."""
        return erasure.erase_customers(self, requests)

    def compact_bronze(self, dataset: str) -> None:
        """Merge the small files of a dataset's bronze batches for batch readers."""
        compact(self.spark, self.bronze_root(dataset), self.schema_dir(dataset))

    def load_sales(self, landing_root: str, as_of: datetime | str) -> None:
        """A warehouse run without products and regions: customers and orders only."""
        catalog.ensure_layers(self.spark)
        self.reopen()
        self.ingest(landing_root, ("customers", "orders"))
        for dataset in ("customers", "orders"):
            self.append_silver(dataset)
        self.load_dim_customers(self.bronze("customers"), as_of)
        self.maintain_fact_orders()
        loads.record(self)

    # --- checks ------------------------------------------------------------------------------

    def validate_orders(self, orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
        """Count order rows failing each check and write the failing rows to quarantine.

        The per-check counts are observed while the quarantine table is written, so the orders
        are flagged and scanned once; only the repeated-row count needs its own aggregate.
        """
        spark = orders.sparkSession
        flags = reports.order_validation_flags(orders, customers, products, parse_timestamp_text("order_date"))
        observation = Observation("order_checks")
        observed = flags.observe(observation, *[F.count_if(c).alias(c) for c in reports.ROW_CHECKS])
        self.publish(reports.quarantine_rows(observed), "gold", "order_quarantine")
        counts = observation.get
        rows = [(name, int(counts[name])) for name in reports.ROW_CHECKS]
        rows.append(("repeated_row", reports.repeated_rows(orders)))
        return spark.createDataFrame(rows, "check_name string, failing_rows long")


def load_warehouse(spark: SparkSession, landing_root: str, root: str, regions_path: str,
                   as_of: datetime | str) -> Warehouse:
    """Load the landing files under ``landing_root`` into the star schema under ``root``."""
    ensure_utc(spark)
    warehouse = Warehouse(root, spark)
    warehouse.load(landing_root, regions_path, as_of)
    return warehouse
