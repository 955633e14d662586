"""Reference SQL for the jobs in ``starflow.queries``, for DuckDB over the shop tables.

Each constant states in one SQL statement what the job of the same name returns, computed
directly from the landed tables (views ``shop_orders``, ``shop_customers``, ``shop_products``,
``shop_regions``), with no warehouse state. The test suite runs both and compares results.
The DuckDB session must use the UTC time zone.
"""

from __future__ import annotations

# Arrival order of rows sharing a key: latest first (NULL lowest among equal arrivals).
_ORDERS_LATEST_FIRST = (
    "landed_at DESC, source_file DESC, customer_id DESC NULLS LAST, product_id DESC NULLS LAST, "
    "order_date DESC NULLS LAST, total_amount DESC NULLS LAST, quantity DESC NULLS LAST, "
    "order_status DESC NULLS LAST, channel DESC NULLS LAST, coupon_code DESC NULLS LAST")
_CUSTOMERS_LATEST_FIRST = (
    "landed_at DESC, source_file DESC, email DESC NULLS LAST, first_name DESC NULLS LAST, "
    "last_name DESC NULLS LAST, segment DESC NULLS LAST, region_id DESC NULLS LAST, "
    "loyalty_tier DESC NULLS LAST")

# Order-date text accepted as a date/time (after trimming).
_DATE_TEXT = r"'\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?)?'"
_PARSED = (f"CASE WHEN regexp_full_match(trim(order_date), {_DATE_TEXT}) "
           f"THEN TRY_CAST(trim(order_date) AS TIMESTAMPTZ) END")

CUT = "TIMESTAMPTZ '2025-01-01 00:00:00+00'"
AS_OF_SECOND = "TIMESTAMPTZ '2026-01-12 00:00:00+00'"

SILVER_ORDERS_CTE = f"""silver_orders AS (
  SELECT order_id, customer_id, product_id, {_PARSED} AS order_date, total_amount, quantity,
         order_status, channel, coupon_code, source_file, landed_at,
         CAST(year({_PARSED}) AS INTEGER) AS year
  FROM shop_orders)"""

CURRENT_ORDERS_CTE = f"""current_raw AS (
  SELECT * FROM shop_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY {_ORDERS_LATEST_FIRST}) = 1),
current_orders AS (
  SELECT order_id, customer_id, product_id, {_PARSED} AS order_date, total_amount, quantity,
         order_status, channel, coupon_code, source_file, landed_at,
         CAST(year({_PARSED}) AS INTEGER) AS year
  FROM current_raw)"""

SILVER_CUSTOMERS_CTE = """silver_customers AS (
  SELECT customer_id, email, segment, region_id, loyalty_tier, source_file, landed_at,
         string_split(email, '@')[2] AS domains, first_name || ' ' || last_name AS full_name
  FROM shop_customers)"""

LATEST_CUSTOMERS_CTE = f"""latest_customers AS (
  SELECT customer_id, email, segment, region_id, loyalty_tier, source_file, landed_at,
         string_split(email, '@')[2] AS domains, first_name || ' ' || last_name AS full_name
  FROM shop_customers WHERE customer_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY {_CUSTOMERS_LATEST_FIRST}) = 1)"""

STAGE_CTE = """stage AS (
  SELECT *, price * 0.90 AS discounted_price FROM shop_products
  WHERE product_id IS NOT NULL AND product_name IS NOT NULL)"""

HISTORY_CTE = """versions AS (
  SELECT DISTINCT product_id, updated_at, product_name, category, brand, price, discounted_price
  FROM stage),
marked AS (
  SELECT *, row_number() OVER w AS n,
         lag(product_name) OVER w AS p_name, lag(category) OVER w AS p_category,
         lag(brand) OVER w AS p_brand, lag(price) OVER w AS p_price,
         lag(discounted_price) OVER w AS p_discounted
  FROM versions WINDOW w AS (PARTITION BY product_id ORDER BY updated_at)),
kept AS (
  SELECT * FROM marked
  WHERE n = 1 OR NOT (product_name IS NOT DISTINCT FROM p_name AND category IS NOT DISTINCT FROM p_category
                      AND brand IS NOT DISTINCT FROM p_brand AND price IS NOT DISTINCT FROM p_price
                      AND discounted_price IS NOT DISTINCT FROM p_discounted)),
history AS (
  SELECT product_id, product_name, category, brand, price, discounted_price, updated_at AS valid_from,
         lead(updated_at) OVER (PARTITION BY product_id ORDER BY updated_at) AS valid_to
  FROM kept)"""

FACT_INITIAL_CTE = f"""{CURRENT_ORDERS_CTE},
{STAGE_CTE},
customer_keys AS (
  SELECT customer_id, row_number() OVER (ORDER BY customer_id) AS DimCustomerKey
  FROM (SELECT DISTINCT customer_id FROM shop_customers WHERE customer_id IS NOT NULL)),
fact AS (
  SELECT o.order_id, o.order_date, o.total_amount, o.quantity, o.order_status, o.channel,
         o.coupon_code, o.source_file, o.landed_at, o.year, k.DimCustomerKey,
         CASE WHEN o.product_id IN (SELECT product_id FROM stage) THEN o.product_id END AS DimProductKey
  FROM current_orders o LEFT JOIN customer_keys k ON o.customer_id = k.customer_id)"""

SILVER_ORDERS_SQL = f"WITH {SILVER_ORDERS_CTE} SELECT * FROM silver_orders"

SILVER_CUSTOMERS_SQL = f"WITH {SILVER_CUSTOMERS_CTE} SELECT * FROM silver_customers"

SILVER_PRODUCTS_SQL = "SELECT *, price * 0.90 AS discounted_price FROM shop_products"

REGIONS_WITHOUT_RESCUE_SQL = "SELECT region_id, region_name, country_code FROM shop_regions"

BRONZE_REGIONS_SQL = "SELECT * FROM shop_regions"

PRODUCTS_VIEW_SQL = "SELECT * FROM shop_products"

CUSTOMERS_BY_DOMAIN_SQL = f"""WITH {SILVER_CUSTOMERS_CTE}
SELECT domains, count(customer_id) AS total_customers FROM silver_customers GROUP BY domains"""

PROVIDER_CUSTOMERS_SQL = f"""WITH {SILVER_CUSTOMERS_CTE}
SELECT domains AS filter_domain, * FROM silver_customers
WHERE domains IN ('mailnest.example', 'postly.example', 'webpost.test')"""

LATEST_ORDER_PER_ID_SQL = f"""SELECT * FROM shop_orders
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY {_ORDERS_LATEST_FIRST}) = 1"""

CUSTOMER_SURROGATE_KEYS_SQL = """SELECT customer_id, row_number() OVER (ORDER BY customer_id) AS surrogate_key
FROM (SELECT DISTINCT customer_id FROM shop_customers WHERE customer_id IS NOT NULL)"""

INCREMENTAL_SURROGATE_KEYS_SQL = f"""WITH stored AS (
  SELECT DISTINCT customer_id FROM shop_customers WHERE customer_id IS NOT NULL AND landed_at < {CUT}),
fresh AS (
  SELECT DISTINCT customer_id FROM shop_customers
  WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM stored))
SELECT customer_id, row_number() OVER (ORDER BY customer_id) AS surrogate_key, false AS is_new FROM stored
UNION ALL
SELECT customer_id, (SELECT count(*) FROM stored) + row_number() OVER (ORDER BY customer_id), true FROM fresh"""

INITIAL_CUSTOMER_DIMENSION_SQL = f"""WITH {LATEST_CUSTOMERS_CTE}
SELECT *, row_number() OVER (ORDER BY customer_id) AS DimCustomerKey,
       {AS_OF_SECOND} AS create_date, {AS_OF_SECOND} AS update_date
FROM latest_customers"""

REFRESHED_CUSTOMER_DIMENSION_SQL = f"""WITH {LATEST_CUSTOMERS_CTE}
SELECT *, row_number() OVER (ORDER BY customer_id) AS DimCustomerKey,
       TIMESTAMPTZ '2026-02-01 00:00:00+00' AS create_date, TIMESTAMPTZ '2026-02-01 00:00:00+00' AS update_date
FROM latest_customers"""

INCREMENTAL_CUSTOMER_DIMENSION_SQL = f"""WITH {LATEST_CUSTOMERS_CTE},
first_load AS (
  SELECT DISTINCT customer_id FROM shop_customers WHERE customer_id IS NOT NULL AND landed_at < {CUT}),
keys AS (
  SELECT customer_id, row_number() OVER (ORDER BY customer_id) AS DimCustomerKey, {CUT} AS create_date
  FROM first_load
  UNION ALL
  SELECT customer_id, (SELECT count(*) FROM first_load) + row_number() OVER (ORDER BY customer_id),
         {AS_OF_SECOND}
  FROM latest_customers WHERE customer_id NOT IN (SELECT customer_id FROM first_load))
SELECT c.*, k.DimCustomerKey, k.create_date, {AS_OF_SECOND} AS update_date
FROM latest_customers c JOIN keys k USING (customer_id)"""

CUSTOMER_DIMENSION_CHANGES_SQL = f"""WITH dimension AS ({INCREMENTAL_CUSTOMER_DIMENSION_SQL}),
early AS (
  SELECT customer_id, email, segment, region_id, loyalty_tier, string_split(email, '@')[2] AS domains,
         first_name || ' ' || last_name AS full_name
  FROM shop_customers WHERE customer_id IS NOT NULL AND landed_at < {CUT}
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY {_CUSTOMERS_LATEST_FIRST}) = 1)
SELECT create_date AS loaded_at, customer_id, DimCustomerKey, 'inserted' AS change FROM dimension
UNION ALL
SELECT {AS_OF_SECOND}, d.customer_id, d.DimCustomerKey, 'updated'
FROM dimension d JOIN early e USING (customer_id)
WHERE d.email IS DISTINCT FROM e.email OR d.segment IS DISTINCT FROM e.segment
   OR d.region_id IS DISTINCT FROM e.region_id OR d.loyalty_tier IS DISTINCT FROM e.loyalty_tier
   OR d.domains IS DISTINCT FROM e.domains OR d.full_name IS DISTINCT FROM e.full_name"""

LATEST_CUSTOMER_PER_ID_SQL = f"""SELECT * FROM shop_customers WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY {_CUSTOMERS_LATEST_FIRST}) = 1"""

ORDERS_MERGED_BY_TRIPLE_SQL = f"""WITH target AS (
  SELECT * FROM shop_orders WHERE landed_at < {CUT}
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY {_ORDERS_LATEST_FIRST}) = 1),
source AS (
  SELECT * FROM shop_orders WHERE landed_at >= {CUT}
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY {_ORDERS_LATEST_FIRST}) = 1)
SELECT * FROM source
UNION ALL
SELECT t.* FROM target t
WHERE NOT EXISTS (SELECT 1 FROM source s WHERE s.order_id = t.order_id
                  AND s.customer_id IS NOT DISTINCT FROM t.customer_id
                  AND s.product_id IS NOT DISTINCT FROM t.product_id)"""

CUSTOMER_CHANGE_LOG_SQL = """WITH ordered AS (
  SELECT customer_id, landed_at,
         email, first_name, last_name, segment, CAST(region_id AS VARCHAR) AS region_id, loyalty_tier,
         row_number() OVER w AS n,
         lag(email) OVER w AS p_email, lag(first_name) OVER w AS p_first_name,
         lag(last_name) OVER w AS p_last_name, lag(segment) OVER w AS p_segment,
         lag(CAST(region_id AS VARCHAR)) OVER w AS p_region_id, lag(loyalty_tier) OVER w AS p_loyalty_tier
  FROM shop_customers WHERE customer_id IS NOT NULL
  WINDOW w AS (PARTITION BY customer_id ORDER BY landed_at, source_file, email NULLS FIRST,
               first_name NULLS FIRST, last_name NULLS FIRST, segment NULLS FIRST,
               region_id NULLS FIRST, loyalty_tier NULLS FIRST))
SELECT customer_id, landed_at AS changed_at, 'email' AS column_name, p_email AS old_value, email AS new_value
FROM ordered WHERE n > 1 AND email IS DISTINCT FROM p_email
UNION ALL SELECT customer_id, landed_at, 'first_name', p_first_name, first_name
FROM ordered WHERE n > 1 AND first_name IS DISTINCT FROM p_first_name
UNION ALL SELECT customer_id, landed_at, 'last_name', p_last_name, last_name
FROM ordered WHERE n > 1 AND last_name IS DISTINCT FROM p_last_name
UNION ALL SELECT customer_id, landed_at, 'segment', p_segment, segment
FROM ordered WHERE n > 1 AND segment IS DISTINCT FROM p_segment
UNION ALL SELECT customer_id, landed_at, 'region_id', p_region_id, region_id
FROM ordered WHERE n > 1 AND region_id IS DISTINCT FROM p_region_id
UNION ALL SELECT customer_id, landed_at, 'loyalty_tier', p_loyalty_tier, loyalty_tier
FROM ordered WHERE n > 1 AND loyalty_tier IS DISTINCT FROM p_loyalty_tier"""

PRODUCT_STAGE_SQL = f"WITH {STAGE_CTE} SELECT * FROM stage"

QUALITY_RULE_COUNTS_SQL = """SELECT 'rule1' AS rule_name, count(*) FILTER (WHERE product_id IS NULL) AS failed_rows,
       count(*) AS checked_rows FROM shop_products
UNION ALL SELECT 'rule2', count(*) FILTER (WHERE product_name IS NULL), count(*) FROM shop_products
UNION ALL SELECT 'any', count(*) FILTER (WHERE product_id IS NULL OR product_name IS NULL), count(*)
FROM shop_products"""

PRODUCT_HISTORY_SQL = f"""WITH {STAGE_CTE}, {HISTORY_CTE}
SELECT *, valid_to IS NULL AS is_current FROM history"""

PRODUCTS_AS_OF_SQL = f"""WITH {STAGE_CTE}, {HISTORY_CTE}
SELECT product_id, product_name, category, brand, price, discounted_price, valid_from FROM history
WHERE valid_from <= {CUT} AND (valid_to > {CUT} OR valid_to IS NULL)"""

PRODUCT_PRICE_CHANGES_SQL = f"""WITH {STAGE_CTE}, {HISTORY_CTE},
walked AS (
  SELECT product_id, valid_from, price, lag(price) OVER w AS old_price, row_number() OVER w AS n
  FROM history WINDOW w AS (PARTITION BY product_id ORDER BY valid_from))
SELECT product_id, valid_from AS changed_at, old_price, price AS new_price FROM walked
WHERE n > 1 AND price IS DISTINCT FROM old_price"""

FACT_ORDERS_INITIAL_SQL = f"WITH {FACT_INITIAL_CTE} SELECT * FROM fact"

FACT_ORDERS_INCREMENTAL_SQL = f"""WITH {CURRENT_ORDERS_CTE},
{STAGE_CTE},
first_load AS (
  SELECT DISTINCT customer_id FROM shop_customers WHERE customer_id IS NOT NULL AND landed_at < {CUT}),
customer_keys AS (
  SELECT customer_id, row_number() OVER (ORDER BY customer_id) AS DimCustomerKey FROM first_load
  UNION ALL
  SELECT customer_id, (SELECT count(*) FROM first_load) + row_number() OVER (ORDER BY customer_id)
  FROM (SELECT DISTINCT customer_id FROM shop_customers
        WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM first_load)))
SELECT o.order_id, o.order_date, o.total_amount, o.quantity, o.order_status, o.channel,
       o.coupon_code, o.source_file, o.landed_at, o.year, k.DimCustomerKey,
       CASE WHEN o.product_id IN (SELECT product_id FROM stage) THEN o.product_id END AS DimProductKey
FROM current_orders o LEFT JOIN customer_keys k ON o.customer_id = k.customer_id"""

ORPHAN_FACT_ORDERS_SQL = f"""WITH {FACT_INITIAL_CTE}
SELECT f.order_id, o.customer_id, o.product_id,
       CASE WHEN f.DimCustomerKey IS NULL AND f.DimProductKey IS NULL THEN 'both'
            WHEN f.DimCustomerKey IS NULL THEN 'customer' ELSE 'product' END AS missing
FROM fact f JOIN current_orders o USING (order_id)
WHERE f.DimCustomerKey IS NULL OR f.DimProductKey IS NULL"""

FACT_INTEGRITY_SQL = f"""WITH {FACT_INITIAL_CTE}
SELECT (SELECT count(*) FROM current_orders) AS current_orders, (SELECT count(*) FROM fact) AS fact_rows,
       (SELECT sum(total_amount) FROM current_orders) AS current_amount,
       (SELECT sum(total_amount) FROM fact) AS fact_amount,
       (SELECT count(*) FROM fact WHERE DimCustomerKey IS NULL) AS null_customer_keys,
       (SELECT count(*) FROM fact WHERE DimProductKey IS NULL) AS null_product_keys,
       true AS passed"""

REVENUE_BY_YEAR_DOMAIN_SQL = f"""WITH {FACT_INITIAL_CTE}, {LATEST_CUSTOMERS_CTE},
dim AS (SELECT c.domains, k.DimCustomerKey FROM latest_customers c JOIN customer_keys k USING (customer_id))
SELECT f.year, d.domains, count(*) AS orders, sum(f.total_amount) AS revenue
FROM fact f LEFT JOIN dim d ON f.DimCustomerKey = d.DimCustomerKey GROUP BY ALL"""

REVENUE_BY_BRAND_YEAR_SQL = f"""WITH {FACT_INITIAL_CTE}, {HISTORY_CTE}
SELECT f.year, h.brand, count(*) AS orders, sum(f.total_amount) AS revenue
FROM fact f LEFT JOIN (SELECT * FROM history WHERE valid_to IS NULL) h ON f.DimProductKey = h.product_id
GROUP BY ALL"""

REVENUE_BY_REGION_YEAR_SQL = f"""WITH {FACT_INITIAL_CTE}, {LATEST_CUSTOMERS_CTE},
dim AS (SELECT c.region_id, k.DimCustomerKey FROM latest_customers c JOIN customer_keys k USING (customer_id))
SELECT f.year, d.region_id, r.region_name, count(*) AS orders, sum(f.total_amount) AS revenue
FROM fact f LEFT JOIN dim d ON f.DimCustomerKey = d.DimCustomerKey
LEFT JOIN shop_regions r ON d.region_id = r.region_id GROUP BY ALL"""

MONTHLY_REVENUE_BY_CHANNEL_SQL = f"""WITH {CURRENT_ORDERS_CTE}
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, channel, count(*) AS orders,
       CAST(sum(quantity) AS BIGINT) AS units, sum(total_amount) AS revenue
FROM current_orders GROUP BY ALL"""

CUSTOMER_ORDER_SUMMARY_SQL = f"""WITH {CURRENT_ORDERS_CTE}
SELECT customer_id, count(*) AS orders, sum(total_amount) AS revenue, min(order_date) AS first_order,
       max(order_date) AS last_order, count(DISTINCT product_id) AS distinct_products
FROM current_orders WHERE customer_id IS NOT NULL GROUP BY customer_id"""

DUPLICATE_ORDER_REPORT_SQL = """SELECT order_id, count(*) AS deliveries,
       count(DISTINCT (customer_id, product_id, order_date, total_amount, quantity, order_status, channel,
                       coupon_code)) AS distinct_versions,
       min(landed_at) AS first_landed, max(landed_at) AS last_landed
FROM shop_orders GROUP BY order_id HAVING count(*) > 1"""

LATE_ARRIVALS_REPORT_SQL = f"""WITH {SILVER_ORDERS_CTE},
lagged AS (SELECT landed_at, (epoch_us(landed_at) - epoch_us(order_date)) / 3600000000.0 AS lag FROM silver_orders)
SELECT CAST(landed_at AS DATE) AS landing_date, count(*) AS landed_rows,
       count(*) FILTER (WHERE lag > 48) AS late_rows, max(lag) AS max_lag_hours
FROM lagged GROUP BY ALL"""

TOP_ORDERS_PER_YEAR_SQL = f"""WITH {CURRENT_ORDERS_CTE},
ranked AS (SELECT year, order_id, total_amount,
                  rank() OVER (PARTITION BY year ORDER BY total_amount DESC) AS amount_rank
           FROM current_orders WHERE year IS NOT NULL AND total_amount IS NOT NULL)
SELECT * FROM ranked WHERE amount_rank <= 10"""

TOP_CUSTOMERS_BY_REVENUE_SQL = f"""WITH {CURRENT_ORDERS_CTE},
per_customer AS (SELECT customer_id, count(*) AS orders, round(sum(total_amount), 2) AS revenue
                 FROM current_orders WHERE customer_id IS NOT NULL GROUP BY customer_id),
ranked AS (SELECT *, rank() OVER (ORDER BY revenue DESC) AS revenue_rank FROM per_customer
           WHERE revenue IS NOT NULL)
SELECT * FROM ranked WHERE revenue_rank <= 100"""

LANDING_FILE_AUDIT_SQL = """SELECT 'orders' AS dataset, source_file, min(landed_at) AS landed_at, count(*) AS rows,
       count(DISTINCT order_id) AS distinct_keys, count(*) FILTER (WHERE order_id IS NULL) AS null_keys
FROM shop_orders GROUP BY source_file
UNION ALL
SELECT 'customers', source_file, min(landed_at), count(*), count(DISTINCT customer_id),
       count(*) FILTER (WHERE customer_id IS NULL) FROM shop_customers GROUP BY source_file
UNION ALL
SELECT 'products', source_file, min(landed_at), count(*), count(DISTINCT product_id),
       count(*) FILTER (WHERE product_id IS NULL) FROM shop_products GROUP BY source_file"""

CUSTOMER_COHORTS_SQL = f"""WITH {CURRENT_ORDERS_CTE},
dated AS (SELECT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS order_month, total_amount
          FROM current_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
cohorts AS (SELECT customer_id, min(order_month) AS cohort_month FROM dated GROUP BY customer_id)
SELECT c.cohort_month, d.order_month, count(DISTINCT d.customer_id) AS active_customers,
       count(*) AS orders, sum(d.total_amount) AS revenue
FROM dated d JOIN cohorts c USING (customer_id) GROUP BY ALL"""

ORDER_VALIDATION_REPORT_SQL = f"""WITH flagged AS (
  SELECT order_date IS NULL AS date_null,
         order_date IS NOT NULL AND ({_PARSED}) IS NULL AS date_unparsed,
         customer_id IS NULL AS customer_null, product_id IS NULL AS product_null,
         customer_id IS NOT NULL AND customer_id NOT IN
           (SELECT customer_id FROM shop_customers WHERE customer_id IS NOT NULL) AS customer_unknown,
         product_id IS NOT NULL AND product_id NOT IN
           (SELECT product_id FROM shop_products WHERE product_id IS NOT NULL) AS product_unknown,
         total_amount IS NULL AS amount_null
  FROM shop_orders)
SELECT 'date_null' AS check_name, count(*) FILTER (WHERE date_null) AS failing_rows FROM flagged
UNION ALL SELECT 'date_unparsed', count(*) FILTER (WHERE date_unparsed) FROM flagged
UNION ALL SELECT 'customer_null', count(*) FILTER (WHERE customer_null) FROM flagged
UNION ALL SELECT 'product_null', count(*) FILTER (WHERE product_null) FROM flagged
UNION ALL SELECT 'customer_unknown', count(*) FILTER (WHERE customer_unknown) FROM flagged
UNION ALL SELECT 'product_unknown', count(*) FILTER (WHERE product_unknown) FROM flagged
UNION ALL SELECT 'amount_null', count(*) FILTER (WHERE amount_null) FROM flagged
UNION ALL SELECT 'repeated_row', (SELECT count(*) FROM shop_orders) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders))"""

_RANKED = f"""WITH {SILVER_ORDERS_CTE}
SELECT order_id, source_file, landed_at, year, total_amount,
       dense_rank() OVER (PARTITION BY year ORDER BY total_amount DESC NULLS LAST) AS flag,
       rank() OVER (PARTITION BY year ORDER BY total_amount DESC NULLS LAST) AS rank_flag,
       row_number() OVER (PARTITION BY year ORDER BY total_amount DESC NULLS LAST, order_id, landed_at,
                          source_file) AS row_flag
FROM silver_orders"""

ORDERS_DENSE_RANK_SQL = f"SELECT order_id, source_file, landed_at, year, total_amount, flag FROM ({_RANKED})"
ORDERS_RANK_SQL = f"SELECT order_id, source_file, landed_at, year, total_amount, rank_flag FROM ({_RANKED})"
ORDERS_ROW_NUMBER_SQL = f"SELECT order_id, source_file, landed_at, year, total_amount, row_flag FROM ({_RANKED})"
ORDERS_RANKINGS_SQL = _RANKED

ORDERS_POINT_IN_TIME_SQL = f"""WITH {CURRENT_ORDERS_CTE}, {STAGE_CTE}, {HISTORY_CTE}
SELECT o.order_id, o.product_id, o.order_date, h.valid_from AS version_from, h.price AS price_at_order,
       h.brand AS brand_at_order
FROM current_orders o LEFT JOIN history h
  ON o.product_id = h.product_id AND h.valid_from <= o.order_date
 AND (h.valid_to IS NULL OR o.order_date < h.valid_to)"""

CURRENT_PRODUCT_VERSIONS_SQL = f"""WITH {STAGE_CTE}, {HISTORY_CTE}
SELECT product_id, product_name, category, brand, price, discounted_price, valid_from FROM history
WHERE valid_to IS NULL"""

REVENUE_BY_YEAR_STATUS_SQL = f"""WITH {CURRENT_ORDERS_CTE}
SELECT year, order_status, count(*) AS orders, CAST(sum(quantity) AS BIGINT) AS units,
       sum(total_amount) AS revenue
FROM current_orders GROUP BY ALL"""

QUARANTINED_ORDERS_SQL = f"""WITH flagged AS (
  SELECT *, list_filter([
      CASE WHEN order_date IS NULL THEN 'date_null' END,
      CASE WHEN order_date IS NOT NULL AND ({_PARSED}) IS NULL THEN 'date_unparsed' END,
      CASE WHEN customer_id IS NULL THEN 'customer_null' END,
      CASE WHEN product_id IS NULL THEN 'product_null' END,
      CASE WHEN customer_id IS NOT NULL AND customer_id NOT IN
        (SELECT customer_id FROM shop_customers WHERE customer_id IS NOT NULL) THEN 'customer_unknown' END,
      CASE WHEN product_id IS NOT NULL AND product_id NOT IN
        (SELECT product_id FROM shop_products WHERE product_id IS NOT NULL) THEN 'product_unknown' END,
      CASE WHEN total_amount IS NULL THEN 'amount_null' END], lambda x: x IS NOT NULL) AS failed_checks
  FROM shop_orders)
SELECT order_id, customer_id, product_id, order_date, total_amount, quantity, order_status, channel,
       coupon_code, source_file, landed_at, array_to_string(failed_checks, ',') AS failed_checks
FROM flagged WHERE len(failed_checks) > 0"""

CUSTOMER_DIMENSION_PREVIEW_SQL = f"""WITH {LATEST_CUSTOMERS_CTE}
SELECT *, row_number() OVER (ORDER BY customer_id) AS DimCustomerKey,
       {AS_OF_SECOND} AS create_date, {AS_OF_SECOND} AS update_date
FROM latest_customers ORDER BY customer_id LIMIT 2"""

REVENUE_RESTATEMENTS_SQL = f"""WITH months AS (SELECT DISTINCT CAST(date_trunc('month', landed_at) AS DATE) AS known_month FROM shop_orders),
known AS (
  SELECT m.known_month, o.* FROM months m JOIN shop_orders o ON CAST(date_trunc('month', o.landed_at) AS DATE) <= m.known_month
  QUALIFY row_number() OVER (PARTITION BY m.known_month, order_id ORDER BY {_ORDERS_LATEST_FIRST}) = 1)
SELECT CAST(date_trunc('month', {_PARSED}) AS DATE) AS order_month, known_month, count(*) AS orders, sum(total_amount) AS revenue
FROM known GROUP BY 1, 2"""

_SOURCE_COLUMNS = {
    "orders": "order_id customer_id product_id order_date total_amount quantity order_status channel coupon_code",
    "customers": "customer_id email first_name last_name segment region_id loyalty_tier",
    "products": "product_id product_name category brand price updated_at"}

SOURCE_DRIFT_SQL = " UNION ALL ".join(f"""SELECT '{dataset}' AS dataset, month AS landing_month, '{column}' AS column_name, count(*) AS rows,
       count(*) FILTER (v IS NULL) AS null_rows, count(DISTINCT v) AS distinct_values, count(DISTINCT v) FILTER (first = month) AS new_values
FROM (SELECT *, min(month) OVER (PARTITION BY v) AS first
      FROM (SELECT {column} AS v, CAST(date_trunc('month', landed_at) AS DATE) AS month FROM shop_{dataset}))
GROUP BY month""" for dataset, columns in _SOURCE_COLUMNS.items() for column in columns.split())
