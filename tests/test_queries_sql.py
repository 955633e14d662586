"""Every job with reference SQL returns exactly what the SQL computes from the landed tables."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, duck, folder
from starflow import queries as q
from starflow import query_sql as sql
from starflow.operators.history import SequenceConflictError

CASES = {
    "silver_orders": (q.silver_orders, sql.SILVER_ORDERS_SQL),
    "silver_customers": (q.silver_customers, sql.SILVER_CUSTOMERS_SQL),
    "silver_products": (q.silver_products, sql.SILVER_PRODUCTS_SQL),
    "silver_regions": (q.silver_regions, sql.REGIONS_WITHOUT_RESCUE_SQL),
    "register_table": (q.register_table, sql.REGIONS_WITHOUT_RESCUE_SQL),
    "ingest_regions": (q.ingest_regions, sql.BRONZE_REGIONS_SQL),
    "temp_view_sql": (q.temp_view_sql, sql.PRODUCTS_VIEW_SQL),
    "customers_by_domain": (q.customers_by_domain, sql.CUSTOMERS_BY_DOMAIN_SQL),
    "filter_domains": (q.filter_domains, sql.PROVIDER_CUSTOMERS_SQL),
    "dedup_by_key": (q.dedup_by_key, sql.LATEST_ORDER_PER_ID_SQL),
    "surrogate_keys": (q.surrogate_keys, sql.CUSTOMER_SURROGATE_KEYS_SQL),
    "surrogate_keys_incremental": (q.surrogate_keys_incremental, sql.INCREMENTAL_SURROGATE_KEYS_SQL),
    "dim_customers_initial": (q.dim_customers_initial, sql.INITIAL_CUSTOMER_DIMENSION_SQL),
    "customer_dimension_changes": (q.customer_dimension_changes, sql.CUSTOMER_DIMENSION_CHANGES_SQL),
    "dim_customers_incremental": (q.dim_customers_incremental, sql.INCREMENTAL_CUSTOMER_DIMENSION_SQL),
    "dim_customers_full_refresh": (q.dim_customers_full_refresh, sql.REFRESHED_CUSTOMER_DIMENSION_SQL),
    "merge_upsert": (q.merge_upsert, sql.LATEST_CUSTOMER_PER_ID_SQL),
    "merge_composite_key": (q.merge_composite_key, sql.ORDERS_MERGED_BY_TRIPLE_SQL),
    "customer_change_log": (q.customer_change_log, sql.CUSTOMER_CHANGE_LOG_SQL),
    "dim_products_stage": (q.dim_products_stage, sql.PRODUCT_STAGE_SQL),
    "quality_rule_counts": (q.quality_rule_counts, sql.QUALITY_RULE_COUNTS_SQL),
    "dim_products_history": (q.dim_products_history, sql.PRODUCT_HISTORY_SQL),
    "products_as_of": (q.products_as_of, sql.PRODUCTS_AS_OF_SQL),
    "product_price_changes": (q.product_price_changes, sql.PRODUCT_PRICE_CHANGES_SQL),
    "fact_orders_initial": (q.fact_orders_initial, sql.FACT_ORDERS_INITIAL_SQL),
    "fact_orders_incremental": (q.fact_orders_incremental, sql.FACT_ORDERS_INCREMENTAL_SQL),
    "orphan_fact_orders": (q.orphan_fact_orders, sql.ORPHAN_FACT_ORDERS_SQL),
    "fact_integrity_check": (q.fact_integrity_check, sql.FACT_INTEGRITY_SQL),
    "revenue_by_year_domain": (q.revenue_by_year_domain, sql.REVENUE_BY_YEAR_DOMAIN_SQL),
    "revenue_by_brand_year": (q.revenue_by_brand_year, sql.REVENUE_BY_BRAND_YEAR_SQL),
    "revenue_by_region_year": (q.revenue_by_region_year, sql.REVENUE_BY_REGION_YEAR_SQL),
    "monthly_revenue_by_channel": (q.monthly_revenue_by_channel, sql.MONTHLY_REVENUE_BY_CHANNEL_SQL),
    "revenue_restatements": (q.revenue_restatements, sql.REVENUE_RESTATEMENTS_SQL),
    "source_drift_report": (q.source_drift_report, sql.SOURCE_DRIFT_SQL),
    "customer_order_summary": (q.customer_order_summary, sql.CUSTOMER_ORDER_SUMMARY_SQL),
    "duplicate_order_report": (q.duplicate_order_report, sql.DUPLICATE_ORDER_REPORT_SQL),
    "late_arrivals_report": (q.late_arrivals_report, sql.LATE_ARRIVALS_REPORT_SQL),
    "top_orders_per_year": (q.top_orders_per_year, sql.TOP_ORDERS_PER_YEAR_SQL),
    "top_customers_by_revenue": (q.top_customers_by_revenue, sql.TOP_CUSTOMERS_BY_REVENUE_SQL),
    "landing_file_audit": (q.landing_file_audit, sql.LANDING_FILE_AUDIT_SQL),
    "customer_cohorts": (q.customer_cohorts, sql.CUSTOMER_COHORTS_SQL),
    "order_validation_report": (q.order_validation_report, sql.ORDER_VALIDATION_REPORT_SQL),
    "orders_dense_rank": (q.orders_dense_rank, sql.ORDERS_DENSE_RANK_SQL),
    "orders_rank": (q.orders_rank, sql.ORDERS_RANK_SQL),
    "orders_row_number": (q.orders_row_number, sql.ORDERS_ROW_NUMBER_SQL),
    "orders_rankings": (q.orders_rankings, sql.ORDERS_RANKINGS_SQL),
    "fact_orders_point_in_time": (q.fact_orders_point_in_time, sql.ORDERS_POINT_IN_TIME_SQL),
    "product_dimension_current": (q.product_dimension_current, sql.CURRENT_PRODUCT_VERSIONS_SQL),
    "fact_orders_by_status": (q.fact_orders_by_status, sql.REVENUE_BY_YEAR_STATUS_SQL),
    "order_quarantine": (q.order_quarantine, sql.QUARANTINED_ORDERS_SQL),
    "preview_limit": (q.preview_limit, sql.CUSTOMER_DIMENSION_PREVIEW_SQL),
}

# Jobs that build the product history, which refuses two different versions of one product
# with the same sequence value; the odd tables hold such a pair.
NEEDS_HISTORY = {"dim_products_history", "products_as_of", "product_price_changes", "fact_orders_initial",
                 "fact_orders_incremental", "orphan_fact_orders", "fact_integrity_check",
                 "revenue_by_year_domain", "revenue_by_brand_year", "revenue_by_region_year",
                 "fact_orders_point_in_time", "dim_customers_full_refresh", "product_dimension_current"}


@pytest.mark.parametrize("data", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, data):
    job, statement = CASES[name]
    path = folder(data)
    if data == "odd" and name in NEEDS_HISTORY:
        with pytest.raises(SequenceConflictError):
            job(spark, path).collect()
        return
    actual = job(spark, path).toPandas()
    expected = duck(path).execute(statement).df()
    assert_same_rows(actual, expected)
