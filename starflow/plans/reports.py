"""Reports over the silver tables and the star schema.

Every report is declared with DataFrame operations, so Catalyst prunes columns down to the
Parquet scan and aggregates partially before each shuffle. Reports over the fact aggregate it
to (year, dimension key) first and join the much smaller result to the dimension, so the hot
customer account and unresolved (NULL) keys are collapsed on the map side instead of skewing a
join.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starflow.functions.cleaning import month_start, parse_timestamp_text
from starflow.operators.arrival import latest_per_key
from starflow.operators.history import as_of as history_as_of
from starflow.operators.history import attribute_changes, value_changes
from starflow.operators.ordinals import add_value_ranks, row_numbers
from starflow.plans.dimensions import CUSTOMER_KEY, PRODUCT_KEY, timestamp_literal
from starflow.session import bounded_tasks, scoped_conf
from starflow.sources.files import written_once

RANK_COLUMNS = ["order_id", "source_file", "landed_at", "year", "total_amount"]


# --- star-schema revenue -------------------------------------------------------------------

def _fact_by_key(fact: DataFrame, key: str) -> DataFrame:
    return (fact.groupBy("year", key)
            .agg(F.count(F.lit(1)).alias("_sf_orders"), F.sum("total_amount").alias("_sf_revenue")))


def _regroup(pre: DataFrame, keys: list[str]) -> DataFrame:
    return (pre.groupBy(*keys)
            .agg(F.sum("_sf_orders").alias("orders"), F.sum("_sf_revenue").alias("revenue")))


def revenue_by_year_domain(fact: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Orders and revenue per (year, customer email domain); unresolved customers and NULL
    domains share the NULL group."""
    pre = _fact_by_key(fact, CUSTOMER_KEY)
    dim = dim_customers.select(CUSTOMER_KEY, "domains")
    joined = pre.join(dim, CUSTOMER_KEY, "left")
    return _regroup(joined, ["year", "domains"]).select("year", "domains", "orders", "revenue")


def revenue_by_brand_year(fact: DataFrame, product_history: DataFrame) -> DataFrame:
    """Orders and revenue per (year, brand of the product's current version)."""
    pre = _fact_by_key(fact, PRODUCT_KEY)
    current = (product_history.where(F.col("is_current"))
               .select(F.col("product_id").alias(PRODUCT_KEY), "brand"))
    joined = pre.join(current, PRODUCT_KEY, "left")
    return _regroup(joined, ["year", "brand"]).select("year", "brand", "orders", "revenue")


def revenue_by_region_year(fact: DataFrame, dim_customers: DataFrame, regions: DataFrame) -> DataFrame:
    """Orders and revenue per (year, customer home region), with the region's name."""
    pre = _fact_by_key(fact, CUSTOMER_KEY)
    dim = dim_customers.select(CUSTOMER_KEY, "region_id")
    by_region = _regroup(pre.join(dim, CUSTOMER_KEY, "left"), ["year", "region_id"])
    names = regions.select("region_id", "region_name")
    return (by_region.join(names, "region_id", "left")
            .select("year", "region_id", "region_name", "orders", "revenue"))


# --- current-order reports ----------------------------------------------------------------

def monthly_revenue_by_channel(current: DataFrame) -> DataFrame:
    """Orders, units and revenue per (calendar month of the order, channel)."""
    return (current.withColumn("month", month_start("order_date"))
            .groupBy("month", "channel")
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("quantity").cast("long").alias("units"),
                 F.sum("total_amount").alias("revenue")))


def revenue_restatements(landed: DataFrame) -> DataFrame:
    """Orders and revenue of each order month as they were known at the end of every month in which
    rows landed: (order_month, known_month, orders, revenue), where at least one order was known.

    ``landed`` holds every landed order row. The last row of an order in a month adds its amount from that
    month on and takes back the one it replaces, so the work grows with the rows, not with rows times
    months. Sums are exact to ten decimal places.
    """
    columns = ["order_id", "source_file", "landed_at", *[c for c in landed.columns if c not in ("order_id", "source_file", "landed_at")]]
    monthly = latest_per_key(landed.select(*columns, month_start("landed_at").alias("known_month")), ["order_id", "known_month"])
    state = F.struct(month_start(parse_timestamp_text("order_date")).alias("order_month"),
                     F.col("total_amount").try_cast("decimal(28,10)").alias("amount"))
    states = monthly.select("order_id", "known_month", state.alias("now")).withColumn(
        "before", F.lag("now").over(Window.partitionBy("order_id").orderBy("known_month")))
    changed = states.where(~F.col("now").eqNullSafe(F.col("before")))
    steps = F.filter(F.array(F.struct("now", F.lit(1).alias("sign")), F.struct(F.col("before").alias("now"), F.lit(-1).alias("sign"))),
                     lambda step: step["now"].isNotNull())
    deltas = changed.select("known_month", F.explode(steps).alias("s")).groupBy(F.col("s.now.order_month").alias("order_month"), "known_month").agg(
        F.sum("s.sign").alias("orders"), F.sum(F.col("s.now.amount") * F.col("s.sign")).cast("decimal(38,10)").alias("amount"),
        F.sum(F.when(F.col("s.now.amount").isNotNull(), F.col("s.sign"))).alias("amounts"))
    deltas = written_once(deltas)
    months = [r[0] for r in landed.select(month_start("landed_at").alias("m")).distinct().orderBy("m").collect()]
    if not months:
        return deltas.select("order_month", "known_month", "orders", F.col("amount").cast("double").alias("revenue"))
    every = F.explode(F.array(*[F.lit(m) for m in months])).alias("known_month")
    grid = deltas.select("order_month").distinct().select("order_month", every)
    known = Window.partitionBy("order_month").orderBy("known_month")
    totals = grid.unionByName(deltas, allowMissingColumns=True).groupBy("order_month", "known_month").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("orders", "amount", "amounts")])
    totals = totals.select("order_month", "known_month", *[F.sum(c).over(known).alias(c) for c in ("orders", "amount", "amounts")])
    return totals.where("orders > 0").select("order_month", "known_month", "orders",
                                             F.when(F.col("amounts") > 0, F.col("amount").cast("double")).alias("revenue"))


def source_drift(landed: DataFrame, bookkeeping: tuple[str, ...] = ("source_file", "landed_at")) -> DataFrame:
    """How each source column changed from one landing month to the next: (landing_month, column_name,
    rows, null_rows, distinct_values, new_values), a new value being one that no earlier month had.

    Values are compared exactly. Equal values of a month are counted before the shuffle, so common values
    and NULLs cost no more than rare ones.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("value"))
                      for c in landed.columns if c not in bookkeeping])
    values = (landed.select(month_start("landed_at").alias("landing_month"), F.explode(pairs).alias("v"))
              .groupBy("v.column_name", "v.value", "landing_month").agg(F.count("*").alias("n")))
    first = F.min("landing_month").over(Window.partitionBy("column_name", "value")) == F.col("landing_month")
    present = F.col("value").isNotNull()
    return (values.withColumn("first", first).groupBy("landing_month", "column_name")
            .agg(F.sum("n").alias("rows"), F.coalesce(F.sum(F.when(~present, F.col("n"))), F.lit(0)).alias("null_rows"),
                 F.count_if(present).alias("distinct_values"), F.count_if(present & F.col("first")).alias("new_values")))


def customer_order_summary(current: DataFrame) -> DataFrame:
    """Per customer: orders, revenue, first and last order time, distinct products."""
    return (current.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("revenue"),
                 F.min("order_date").alias("first_order"), F.max("order_date").alias("last_order"),
                 F.countDistinct("product_id").alias("distinct_products")))


def order_amount_quantiles(current: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact count and approximate 50th/90th/99th percentile of order amounts per year.

    ``percentile_approx`` keeps a mergeable sketch per group, so the per-year work is split
    across tasks; its rank error is at most ``1/accuracy`` of the group size.
    """
    q = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], accuracy)
    return (current.where(F.col("year").isNotNull() & F.col("total_amount").isNotNull())
            .groupBy("year")
            .agg(F.count(F.lit(1)).alias("amounts"), q.alias("_sf_q"))
            .select("year", "amounts", F.col("_sf_q")[0].alias("p50"), F.col("_sf_q")[1].alias("p90"),
                    F.col("_sf_q")[2].alias("p99")))


def top_orders_per_year(current: DataFrame, k: int = 10) -> DataFrame:
    """Orders ranked at most ``k`` by amount within their year, ties at the cut kept.

    For ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000 by default) every task
    passes on its own top ``k`` only; a larger one brings a year's orders together.
    """
    amount_rank = F.rank().over(Window.partitionBy("year").orderBy(F.col("total_amount").desc()))
    return (current.where(F.col("year").isNotNull() & F.col("total_amount").isNotNull())
            .select("year", "order_id", "total_amount", amount_rank.alias("amount_rank"))
            .where(F.col("amount_rank") <= k))


def top_customers_by_revenue(current: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` customers with the highest revenue (rounded to cents), ties at the cut kept.

    As in ``top_orders_per_year``, every task passes on its own top ``k`` for ``k`` up to 1,000.
    """
    per_customer = (current.where(F.col("customer_id").isNotNull())
                    .groupBy("customer_id")
                    .agg(F.count(F.lit(1)).alias("orders"),
                         F.round(F.sum("total_amount"), 2).alias("revenue"))
                    .where(F.col("revenue").isNotNull()))
    revenue_rank = F.rank().over(Window.orderBy(F.col("revenue").desc()))
    return (per_customer.select("customer_id", "orders", "revenue", revenue_rank.alias("revenue_rank"))
            .where(F.col("revenue_rank") <= k))


def customer_cohorts(current: DataFrame) -> DataFrame:
    """Activity per (cohort month = month of a customer's first order, order month)."""
    monthly = (current.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
               .withColumn("order_month", month_start("order_date"))
               .groupBy("customer_id", "order_month")
               .agg(F.count(F.lit(1)).alias("_sf_orders"), F.sum("total_amount").alias("_sf_revenue")))
    first = monthly.groupBy("customer_id").agg(F.min("order_month").alias("cohort_month"))
    return (monthly.join(first, "customer_id")
            .groupBy("cohort_month", "order_month")
            .agg(F.count(F.lit(1)).alias("active_customers"), F.sum("_sf_orders").alias("orders"),
                 F.sum("_sf_revenue").alias("revenue")))


# --- landing and raw-row reports ----------------------------------------------------------

def duplicate_order_report(orders: DataFrame) -> DataFrame:
    """Order ids delivered more than once, with deliveries, distinct versions (ignoring the
    arrival columns) and first/last arrival."""
    content = [c for c in orders.columns if c not in ("order_id", "source_file", "landed_at")]
    return (orders.groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("deliveries"),
                 F.countDistinct(F.struct(*content)).alias("distinct_versions"),
                 F.min("landed_at").alias("first_landed"), F.max("landed_at").alias("last_landed"))
            .where(F.col("deliveries") > 1))


def late_arrivals_report(silver_orders: DataFrame, late_hours: float = 48.0) -> DataFrame:
    """Per landing day: rows landed, rows landed more than ``late_hours`` after the order, and
    the largest lag in hours."""
    lag = (F.unix_micros("landed_at") - F.unix_micros("order_date")) / F.lit(3_600_000_000.0)
    return (silver_orders.withColumn("_sf_lag", lag)
            .groupBy(F.to_date("landed_at").alias("landing_date"))
            .agg(F.count(F.lit(1)).alias("landed_rows"),
                 F.count_if(F.col("_sf_lag") > late_hours).alias("late_rows"),
                 F.max("_sf_lag").alias("max_lag_hours")))


def landing_file_audit(datasets: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Per (dataset, landing file): arrival time, rows, distinct and NULL natural keys.

    ``datasets`` maps a dataset name to (rows, natural key column).
    """
    parts = [df.select(F.lit(name).alias("dataset"), "source_file", "landed_at",
                       F.col(key).cast("string").alias("_sf_key"))
             for name, (df, key) in datasets.items()]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return (rows.groupBy("dataset", "source_file")
            .agg(F.min("landed_at").alias("landed_at"), F.count(F.lit(1)).alias("rows"),
                 F.countDistinct("_sf_key").alias("distinct_keys"),
                 F.count_if(F.col("_sf_key").isNull()).alias("null_keys")))


def customers_by_domain(silver_customers: DataFrame) -> DataFrame:
    """Customer rows with a non-NULL id per email domain, largest first (before dedup)."""
    return (silver_customers.groupBy("domains")
            .agg(F.count("customer_id").alias("total_customers"))
            .orderBy(F.desc("total_customers")))


def approx_distinct_customers_by_domain(silver_customers: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customer ids per email domain."""
    return (silver_customers.groupBy("domains")
            .agg(F.approx_count_distinct("customer_id", rsd).alias("approx_customers")))


def filter_domains(silver_customers: DataFrame, domains: list[str]) -> DataFrame:
    """Rows whose domain equals one of ``domains`` exactly, tagged with it in ``filter_domain``.

    One pass with an IN filter (pushed to the scan as far as Catalyst can) replaces one filter
    per domain; the tag is the matched value itself.
    """
    return (silver_customers.where(F.col("domains").isin(domains))
            .select(F.col("domains").alias("filter_domain"), *silver_customers.columns))


# --- checks --------------------------------------------------------------------------------

def order_validation_flags(orders: DataFrame, customers: DataFrame, products: DataFrame,
                           parse: Column) -> DataFrame:
    """Orders with one boolean column per validation check (except repeats)."""
    known_c = customers.select(F.col("customer_id").alias("_sf_kc")).where(F.col("_sf_kc").isNotNull()).distinct()
    known_p = products.select(F.col("product_id").alias("_sf_kp")).where(F.col("_sf_kp").isNotNull()).distinct()
    joined = (orders.join(known_c, orders["customer_id"] == known_c["_sf_kc"], "left")
              .join(known_p, orders["product_id"] == known_p["_sf_kp"], "left"))
    return joined.select(
        *orders.columns,
        F.col("order_date").isNull().alias("date_null"),
        (F.col("order_date").isNotNull() & parse.isNull()).alias("date_unparsed"),
        F.col("customer_id").isNull().alias("customer_null"),
        F.col("product_id").isNull().alias("product_null"),
        (F.col("customer_id").isNotNull() & F.col("_sf_kc").isNull()).alias("customer_unknown"),
        (F.col("product_id").isNotNull() & F.col("_sf_kp").isNull()).alias("product_unknown"),
        F.col("total_amount").isNull().alias("amount_null"))


ROW_CHECKS = ["date_null", "date_unparsed", "customer_null", "product_null", "customer_unknown",
              "product_unknown", "amount_null"]


def repeated_rows(orders: DataFrame) -> int:
    """Rows that equal an earlier row in every column: row count minus distinct row count."""
    with scoped_conf(orders.sparkSession, bounded_tasks(orders.sparkSession)):
        total = (orders.groupBy(*orders.columns).agg(F.count(F.lit(1)).alias("_sf_n"))
                 .agg(F.coalesce(F.sum(F.col("_sf_n") - 1), F.lit(0)).alias("r")).collect()[0]["r"])
    return int(total)


def quarantine_rows(flags: DataFrame) -> DataFrame:
    """Rows failing at least one row check, with the names of the failed checks."""
    failed = F.filter(F.array(*[F.when(F.col(c), F.lit(c)) for c in ROW_CHECKS]), lambda x: x.isNotNull())
    return (flags.withColumn("failed_checks", failed)
            .where(F.size("failed_checks") > 0)
            .drop(*ROW_CHECKS))


def fact_integrity_check(current: DataFrame, fact: DataFrame) -> DataFrame:
    """Counts and amount totals of current orders vs. fact rows, and unresolved keys."""
    tagged = (current.select(F.lit(True).alias("_sf_cur"), "total_amount",
                             F.lit(None).cast("long").alias(CUSTOMER_KEY),
                             F.lit(None).cast("long").alias(PRODUCT_KEY))
              .unionByName(fact.select(F.lit(False).alias("_sf_cur"), "total_amount",
                                       CUSTOMER_KEY, PRODUCT_KEY)))
    cur, fct = F.col("_sf_cur"), ~F.col("_sf_cur")
    totals = tagged.agg(
        F.count_if(cur).alias("current_orders"), F.count_if(fct).alias("fact_rows"),
        F.sum(F.when(cur, F.col("total_amount"))).alias("current_amount"),
        F.sum(F.when(fct, F.col("total_amount"))).alias("fact_amount"),
        F.count_if(fct & F.col(CUSTOMER_KEY).isNull()).alias("null_customer_keys"),
        F.count_if(fct & F.col(PRODUCT_KEY).isNull()).alias("null_product_keys"))
    amounts_equal = (F.col("current_amount").isNull() & F.col("fact_amount").isNull()) | (
        F.abs(F.col("current_amount") - F.col("fact_amount"))
        <= F.lit(1e-9) * F.greatest(F.abs("current_amount"), F.abs("fact_amount")))
    return totals.select("current_orders", "fact_rows", "current_amount", "fact_amount",
                         "null_customer_keys", "null_product_keys",
                         F.coalesce((F.col("current_orders") == F.col("fact_rows")) & amounts_equal,
                                    F.lit(False)).alias("passed"))


def orphan_fact_orders(current: DataFrame, fact: DataFrame) -> DataFrame:
    """Fact orders with an unresolved key, with the natural ids that failed."""
    orphans = fact.where(F.col(CUSTOMER_KEY).isNull() | F.col(PRODUCT_KEY).isNull())
    missing = (F.when(F.col(CUSTOMER_KEY).isNull() & F.col(PRODUCT_KEY).isNull(), "both")
               .when(F.col(CUSTOMER_KEY).isNull(), "customer").otherwise("product"))
    ids = current.select("order_id", "customer_id", "product_id")
    return (orphans.select("order_id", missing.alias("missing"), CUSTOMER_KEY, PRODUCT_KEY)
            .join(ids, "order_id", "left")
            .select("order_id", "customer_id", "product_id", "missing"))


# --- product history reports --------------------------------------------------------------

def products_as_of(history: DataFrame, moment: datetime | str) -> DataFrame:
    """Each product as it was at ``moment``."""
    return (history_as_of(history, timestamp_literal(moment))
            .select("product_id", "product_name", "category", "brand", "price", "discounted_price",
                    "valid_from"))


def current_product_versions(history: DataFrame) -> DataFrame:
    """The current version of every product (the open interval of its history)."""
    return (history.where(F.col("is_current"))
            .select("product_id", "product_name", "category", "brand", "price", "discounted_price",
                    "valid_from"))


def revenue_by_year_status(current: DataFrame) -> DataFrame:
    """Orders, units and revenue per (year, order status) over current orders."""
    return (current.groupBy("year", "order_status")
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("quantity").cast("long").alias("units"),
                 F.sum("total_amount").alias("revenue")))


def product_price_changes(history: DataFrame) -> DataFrame:
    """Every price change between consecutive versions of a product."""
    return value_changes(history, "product_id", "valid_from", "price")


def orders_point_in_time(current: DataFrame, history: DataFrame) -> DataFrame:
    """Each current order with the product version valid when it was placed (or NULLs).

    An equi-join on product_id with the validity interval as a join condition; intervals do
    not overlap, so an order matches at most one version and is never multiplied.
    """
    h = history.select(F.col("product_id").alias("_sf_pid"), F.col("valid_from").alias("version_from"),
                       "valid_to", F.col("price").alias("price_at_order"),
                       F.col("brand").alias("brand_at_order"))
    o = current.select("order_id", "product_id", "order_date")
    cond = ((o["product_id"] == h["_sf_pid"]) & (h["version_from"] <= o["order_date"])
            & (h["valid_to"].isNull() | (o["order_date"] < h["valid_to"])))
    return (o.join(h, cond, "left")
            .select("order_id", "product_id", "order_date", "version_from", "price_at_order",
                    "brand_at_order"))


# --- customer change log ------------------------------------------------------------------

CUSTOMER_TRACKED = ["email", "first_name", "last_name", "segment", "region_id", "loyalty_tier"]


def customer_change_log(customers: DataFrame) -> DataFrame:
    """Each attribute change of each customer between consecutive distinct versions."""
    rows = customers.where(F.col("customer_id").isNotNull())
    rest = [c for c in rows.columns if c not in ("customer_id", "landed_at", "source_file")]
    order = [F.col("landed_at").asc(), F.col("source_file").asc(),
             *[F.col(c).asc_nulls_first() for c in rest]]
    return attribute_changes(rows, "customer_id", order, CUSTOMER_TRACKED, "landed_at")


# --- rankings ------------------------------------------------------------------------------

def orders_rankings(silver_orders: DataFrame, kinds: tuple[str, ...] = ("flag", "rank_flag", "row_flag"),
                    columns: list[str] | None = None) -> DataFrame:
    """Dense rank (``flag``), rank (``rank_flag``) and row number (``row_flag``) of
    total_amount within each year, largest first, NULL amounts last; the row number breaks ties
    by order_id, landed_at, source_file. NULL years form one partition."""
    df = silver_orders.select(*(columns or RANK_COLUMNS))
    if "flag" in kinds or "rank_flag" in kinds:
        df = add_value_ranks(df, ["year"], "total_amount",
                             rank_name="rank_flag" if "rank_flag" in kinds else None,
                             dense_name="flag" if "flag" in kinds else None)
    if "row_flag" in kinds:
        order = [F.col("total_amount").desc_nulls_last(), F.col("order_id").asc(),
                 F.col("landed_at").asc(), F.col("source_file").asc()]
        df = row_numbers(df, ["year"], order, "row_flag")
    wanted = [c for c in ("flag", "rank_flag", "row_flag") if c in kinds]
    return df.select(*(columns or RANK_COLUMNS), *wanted)


def preview(df: DataFrame, order_by: list[Column], n: int = 2) -> DataFrame:
    """The first ``n`` rows in a stated order: a sorted limit, so the preview is reproducible
    (a bare ``limit`` returns arbitrary rows). Plans as a distributed take-ordered."""
    return df.orderBy(*order_by).limit(n)
