"""Plan shape: no single-partition exchange for keys and rankings, no Python in the main jobs,
column pruning and filter pushdown reach the Parquet scan."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import folder
from starflow import queries as q
from starflow.operators.ordinals import global_prefix_sums
from starflow.plans import dimensions, reports, silver
from starflow.sources.files import read_dataset, written_once


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_prefix_sums_use_range_partitioning_not_one_partition(spark):
    orders = read_dataset(spark, folder("sf0.001"), "shop_orders")
    ranged = (orders.select("order_id", "total_amount")
              .repartitionByRange(4, F.col("total_amount").desc()))
    assert "rangepartitioning" in plan_of(ranged).lower()
    out = global_prefix_sums(orders.select("order_id"), [F.col("order_id")], {"pos": F.lit(1)}, 4)
    assert "SinglePartition" not in plan_of(out)
    rankings = reports.orders_rankings(silver.clean_orders(orders))
    assert "SinglePartition" not in plan_of(rankings)


def test_reports_stay_in_the_jvm(spark):
    path = folder("sf0.001")
    for job in (q.monthly_revenue_by_channel, q.customer_order_summary, q.dedup_by_key,
                q.order_validation_report, q.customer_cohorts, q.fact_orders_point_in_time):
        plan = plan_of(job(spark, path))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, job.__name__


def test_scan_reads_only_needed_columns(spark):
    orders = read_dataset(spark, folder("sf0.001"), "shop_orders")
    report = reports.late_arrivals_report(silver.clean_orders(orders))
    plan = plan_of(report)
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "landed_at" in scan and "order_date" in scan and "customer_id" not in scan


def test_filters_reach_the_scan(spark):
    customers = silver.clean_customers(read_dataset(spark, folder("sf0.001"), "shop_customers"))
    plan = plan_of(customers.where(F.col("segment") == "consumer").select("customer_id"))
    assert "PushedFilters: [IsNotNull(segment), EqualTo(segment,consumer)]" in plan


def test_dimension_load_reads_the_dimension_once(spark, tmp_path, monkeypatch):
    current = spark.createDataFrame([(1, "new"), (3, "c")], "customer_id long, segment string")
    stored = str(tmp_path / "dimension")
    spark.sql("""SELECT 1L AS customer_id, 'old' AS segment, 1L AS DimCustomerKey, DATE'2024-01-01' + INTERVAL 0 DAY AS create_date,
                 DATE'2024-01-01' + INTERVAL 0 DAY AS update_date UNION ALL SELECT 2L, 'b', 2L, NULL, NULL""").withColumns(
        {c: F.col(c).cast("timestamp") for c in ("create_date", "update_date")}).write.parquet(stored)
    plans = []
    monkeypatch.setattr(dimensions, "written_once", lambda df: plans.append(plan_of(df)) or written_once(df))
    loaded = dimensions.incremental_customer_dimension(current, spark.read.parquet(stored), "2024-02-01")
    assert plans[0].count("FileScan parquet") == 1 and stored not in plan_of(loaded)
    assert sorted((r.customer_id, r.segment, r.DimCustomerKey) for r in loaded.collect()) == [(1, "new", 1), (2, "b", 2), (3, "c", 3)]


def test_merge_runs_in_a_session_without_tables(spark, tmp_path):
    spark.sql("""SELECT 1L AS order_id, 2L AS customer_id, 3L AS product_id, 'f' AS source_file, TIMESTAMP'2024-05-01' AS landed_at
                 UNION ALL SELECT 4L, NULL, 3L, 'g', TIMESTAMP'2025-05-01'""").write.parquet(str(tmp_path / "shop_orders.parquet"))
    spark.sql("DROP SCHEMA IF EXISTS gold CASCADE")
    assert sorted(r.order_id for r in q.merge_composite_key(spark, str(tmp_path)).collect()) == [1, 4]
