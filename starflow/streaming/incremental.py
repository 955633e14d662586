"""Incremental jobs driven by Structured Streaming.

Every job reads its input as a file stream with a checkpoint, so each run processes only what
arrived since the previous run and a stopped run resumes where it stopped. Runs use
``trigger(availableNow=True)``: drain what is available, then stop. Stateful maintenance
(product history, order fact) happens in ``foreachBatch``: each micro-batch recomputes what it
touched from durable tables and publishes a new table version, so a retried micro-batch
produces the same result and no streaming state store is needed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starflow.operators.arrival import ARRIVAL_COLUMNS
from starflow.operators.multiset import expand_counts
from starflow.operators.quality import PRODUCT_RULES, expect_all_or_drop, observe_rule_failures
from starflow.plans import dimensions, facts
from starflow.session import bounded_tasks, scoped_conf
from starflow.sources import catalog, landing
from starflow.sources.files import written_once
from starflow.streaming.ingest import ANY_AGE, partial_folders, read_bronze


def file_stream(spark: SparkSession, path: str, schema: StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet rows appended under ``path`` (any depth) since the last run of the consumer."""
    reader = spark.readStream.schema(schema).options(recursiveFileLookup="true", maxFileAge=ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def bronze_stream(spark: SparkSession, bronze: str, schema_dir: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """New bronze rows, in the remembered schema plus ``_rescued_data``. Rows in folders that a
    stopped run left unfinished are passed over; the retried batch brings them once."""
    schema = landing.load_schema(spark, schema_dir)
    if schema is None:
        raise FileNotFoundError(f"nothing has been ingested into {bronze}")
    rows = file_stream(spark, bronze, landing.with_rescue(schema), max_files_per_trigger)
    partial = partial_folders(spark, bronze)
    if partial:
        rows = rows.where(~F.regexp_extract("_metadata.file_path", r"/(batch-[^/]+)/[^/]*$", 1).isin(partial))
    return rows


def run_available(stream: DataFrame, checkpoint: str, sink_path: str | None = None,
                  batch_function: Callable[[DataFrame, int], None] | None = None):
    """Run ``stream`` until the available input is drained; append to a Parquet sink at
    ``sink_path`` or hand every micro-batch to ``batch_function``. Returns the finished query."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    with scoped_conf(stream.sparkSession, bounded_tasks(stream.sparkSession)):
        if batch_function is not None:
            query = writer.foreachBatch(batch_function).start()
        else:
            query = writer.format("parquet").option("path", sink_path).outputMode("append").start()
        query.awaitTermination()
    return query


def append_transformed(stream: DataFrame, transform: Callable[[DataFrame], DataFrame], sink_path: str,
                       checkpoint: str, name: str | None = None):
    """Append ``transform(stream)`` to the Parquet table at ``sink_path`` and register it; columns
    that are new since the last run are added to the registered table."""
    rows = transform(stream)
    query = run_available(rows, checkpoint, sink_path=sink_path)
    if name:
        spark = stream.sparkSession
        catalog.ensure_layers(spark)
        catalog.point_table(spark, name, sink_path, schema=rows.schema)
    return query


# --- redelivery-tolerant table consumer ----------------------------------------------------

def keep_table_rows(spark: SparkSession, table: str, kept_root: str, checkpoint: str) -> DataFrame:
    """Consume the table ``table`` as a stream although its writer overwrites it.

    Every overwrite delivers the whole table again. The consumer keeps, per distinct row, the
    largest multiplicity it has been delivered in one micro-batch, so redelivered rows are not
    kept twice while rows the table itself repeats keep their multiplicity. The kept multiset is
    stored as (row, count) in versioned tables under ``kept_root`` and returned expanded.
    """
    stream = spark.readStream.option("maxFileAge", ANY_AGE).table(table)
    columns = stream.columns

    def merge(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy(*columns).agg(F.count(F.lit(1)).alias("_sf_count"))
        current = catalog.latest_version(spark, kept_root)
        if current is not None:
            stored = spark.read.parquet(current)
            counts = (stored.unionByName(counts).groupBy(*columns)
                      .agg(F.max("_sf_count").alias("_sf_count")))
        catalog.write_version(counts, kept_root)

    run_available(stream, checkpoint, batch_function=merge)
    kept = catalog.latest_version(spark, kept_root)
    if kept is None:
        return spark.table(table).limit(0)
    return expand_counts(spark.read.parquet(kept), "_sf_count").select(*columns)


# --- product stage and history -------------------------------------------------------------

def stage_products(spark: SparkSession, silver_table: str, stage_path: str, checkpoint: str,
                   name: str = "gold.DimProducts_stage",
                   rules: dict[str, str] = PRODUCT_RULES) -> dict[str, int]:
    """Stream silver products through the quality gate into the stage table.

    Returns the rows failing each rule in this run, taken from the query's observed metrics.
    """
    stream = spark.readStream.option("maxFileAge", ANY_AGE).table(silver_table)
    observed, metric = observe_rule_failures(stream, rules, "product_rules")
    query = append_transformed(observed, lambda df: expect_all_or_drop(df, rules), stage_path, checkpoint, name)
    totals: dict[str, int] = {}
    for progress in query.recentProgress:
        metrics = (progress.observedMetrics or {}).get(metric)
        if metrics:
            for key, value in metrics.asDict().items():
                totals[key] = totals.get(key, 0) + int(value or 0)
    return totals


def maintain_product_history(spark: SparkSession, stage_path: str, stage_schema: StructType, dim_root: str,
                             checkpoint: str, name: str = "gold.DimProducts",
                             max_files_per_trigger: int | None = None,
                             view_name: str = "DimProducts_view") -> None:
    """Keep the type-2 product dimension current from the stage table read as a stream.

    Each micro-batch recomputes the history of the products it touches from all stage rows of
    those products (not from the dimension: a late version can make an earlier dropped no-op
    significant again) and replaces their rows in a new dimension version. The first batch
    creates the dimension. The stage stream is exposed as the session view ``view_name``, an
    unmaterialised pass-through that the change application reads from.
    """
    file_stream(spark, stage_path, stage_schema, max_files_per_trigger).createOrReplaceTempView(view_name)
    stream = spark.table(view_name)
    empty_history = dimensions.product_history(spark.createDataFrame([], stage_schema))
    catalog.ensure_layers(spark)
    catalog.declare(spark, name, dim_root, empty_history.schema)

    def apply(batch: DataFrame, batch_id: int) -> None:
        touched = batch.select("product_id").where(F.col("product_id").isNotNull()).distinct()
        stage = spark.read.schema(stage_schema).parquet(stage_path)
        rows = stage.join(touched, "product_id", "left_semi")
        recomputed = dimensions.product_history(rows)
        dim = spark.read.parquet(catalog.latest_version(spark, dim_root))
        kept = dim.join(touched, "product_id", "left_anti")
        catalog.publish(kept.unionByName(recomputed), name, dim_root)

    run_available(stream, checkpoint, batch_function=apply)


# --- order fact ----------------------------------------------------------------------------

#: Ids of orders that are sent to every task at most; beyond that, both sides of a merge are moved.
MAX_BROADCAST_ORDERS = 2_000_000


def _tied_orders(new: DataFrame, stored: DataFrame) -> DataFrame | None:
    """Ids of orders that tie with their stored row (same file, other values), or None. Only stored rows
    of files that ``new`` holds too are compared."""
    same_files = written_once(stored.join(new.select(*ARRIVAL_COLUMNS).distinct(), [*ARRIVAL_COLUMNS], "left_semi"))
    if same_files.isEmpty():
        return None
    values = [c for c in stored.columns if c in new.columns and c not in (facts.FACT_KEY, *ARRIVAL_COLUMNS, dimensions.CUSTOMER_KEY, dimensions.PRODUCT_KEY)]
    n, s = new.alias("n"), same_files.alias("s")
    same_arrival = [F.col(f"n.{c}") == F.col(f"s.{c}") for c in (facts.FACT_KEY, *ARRIVAL_COLUMNS)]
    differs = ~F.struct(*[F.col(f"n.`{c}`") for c in values]).eqNullSafe(F.struct(*[F.col(f"s.`{c}`") for c in values]))
    tied = written_once(n.join(s, same_arrival).where(differs).select(F.col("n.order_id").alias("order_id")))
    return None if tied.isEmpty() else tied


def _later_rows(stored: DataFrame, new: DataFrame) -> DataFrame:
    """One row per order of either side: the ``new`` one unless the stored one arrived later. Both sides
    are moved once. Columns are the stored ones, then those that only ``new`` has."""
    s, n = (side.select("order_id", F.struct(*side.columns).alias(name)) for side, name in ((stored, "s"), (new, "n")))
    both = s.join(n, s["order_id"].eqNullSafe(n["order_id"]), "full_outer").select("s", "n")
    arrived = [F.struct(*[F.col(f"{side}.{c}") for c in ARRIVAL_COLUMNS]) for side in "ns"]
    takes_new = F.col("s").isNull() | (F.col("n").isNotNull() & (F.col("s.order_id").isNull() | (arrived[0] >= arrived[1])))
    sides = {"n": new.columns, "s": stored.columns}

    def value(c: str) -> Column:
        new_value, old_value = (F.col(f"{side}.`{c}`") if c in columns else F.lit(None) for side, columns in sides.items())
        return F.when(takes_new, new_value).otherwise(old_value).alias(c)

    return both.select(*[value(c) for c in [*stored.columns, *[c for c in new.columns if c not in stored.columns]]])


def _merged_fact(stored: DataFrame, new: DataFrame) -> DataFrame:
    """``_later_rows`` where few orders are on both sides, as when landing files mostly bring new orders: just
    ids are moved to find these orders, and all other rows stay where they are."""
    ids = stored.select(F.col("order_id").alias("_sf_id"))
    shared = written_once(new.select("order_id").join(ids, F.col("order_id").eqNullSafe(F.col("_sf_id")), "left_semi"))
    if shared.count() > MAX_BROADCAST_ORDERS:
        return _later_rows(stored, new)

    def part(rows: DataFrame, how: str) -> DataFrame:
        known = F.broadcast(shared.select(F.col("order_id").alias("_sf_id")))
        return rows.join(known, F.col("order_id").eqNullSafe(F.col("_sf_id")), how)

    rows = part(stored, "left_anti").unionByName(_later_rows(part(stored, "left_semi"), part(new, "left_semi")), allowMissingColumns=True)
    return rows.unionByName(part(new, "left_anti"), allowMissingColumns=True)


def maintain_fact_orders(spark: SparkSession, bronze: str, schema_dir: str, dim_customers: DataFrame,
                         product_history: DataFrame | None, fact_root: str, checkpoint: str,
                         name: str = "gold.FactOrders", max_files_per_trigger: int | None = None,
                         pending_root: str | None = None) -> bool:
    """Keep the order fact current from the bronze orders stream, upserting by order id. Returns whether
    there were new rows.

    A micro-batch reduces its rows to the latest arrival per order, resolves keys against the
    dimensions, and replaces a stored fact row only when the batch row arrived later
    (``landed_at``, then ``source_file``, then the other columns). Replaying a file or retrying a
    batch therefore changes nothing. Orders with an unknown customer or product are added to the table
    under ``pending_root``, if given, and keys of earlier ones that have become known are filled in the same write.
    """
    batches = []
    stream = bronze_stream(spark, bronze, schema_dir, max_files_per_trigger)

    def resolve(landed: DataFrame) -> DataFrame:
        return facts.resolve_keys(facts.current_orders(landed), dim_customers, product_history, keep_ids=True)

    def apply(batch: DataFrame, batch_id: int) -> None:
        batches.append(batch_id)
        new = written_once(resolve(batch))
        current = catalog.latest_version(spark, fact_root)
        stored = spark.read.parquet(current) if current else None
        tied = _tied_orders(new, stored) if stored is not None else None
        if tied is not None:  # built again from all their landed rows: the fact lacks the landed values that decide a tie
            again = written_once(resolve(read_bronze(spark, bronze, schema_dir).join(tied, "order_id", "left_semi")))
            new = new.join(tied, "order_id", "left_anti").unionByName(again, allowMissingColumns=True)
        pending = found = None
        if pending_root:
            before = catalog.latest_version(spark, pending_root)
            earlier = facts.stored_pending(spark.read.parquet(before)) if before else None
            if tied is not None and before:
                earlier = earlier.join(tied, "order_id", "left_anti")
            path = catalog.write_version(facts.still_pending(new, earlier) if before else facts.pending_orders(new), pending_root)
            if before:  # all keys of the new rows were just looked up
                pending = facts.stored_pending(spark.read.parquet(path))
                found = facts.found_keys(pending, dim_customers, product_history)
        new = new.drop(*facts.NATURAL_IDS)
        fact = new if stored is None else _merged_fact(stored, new)
        if found is None or found.isEmpty():
            catalog.publish(fact, name, fact_root)
            return
        filled, waiting = facts.fill_pending_keys(fact, pending, found)
        catalog.publish(filled, name, fact_root)
        catalog.write_version(waiting, pending_root)

    run_available(stream, checkpoint, batch_function=apply)
    return bool(batches)
