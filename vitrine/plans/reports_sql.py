"""DuckDB statements for the sales, operations, quality and earlier-normalization reports."""

from vitrine.plans.behaviour_sql import SESSIONS_CTE
from vitrine.plans.silver_sql import (LATEST_PRODUCTS, LATEST_USERS, SILVER_DISTRIBUTION_CENTERS_CTE,
                                      SILVER_INVENTORY_ITEMS_CTE, SILVER_ORDER_ITEMS_CTE, products_cte,
                                      users_cte)
from vitrine.plans.sql_parts import AS_OF, NOT_SALES, asc, ratio, title_case, utc, utc_date
from vitrine.plans.star_sql import LATEST_ORDERS_CTE

SALES_CTE = f"""{SILVER_ORDER_ITEMS_CTE}, {products_cte('silver_products', LATEST_PRODUCTS)},
{users_cte('silver_users', LATEST_USERS)},
sales AS (
  SELECT * FROM silver_order_items
  WHERE coalesce(order_status NOT IN {NOT_SALES}, true) AND NOT was_returned)"""

TOP_PRODUCTS_SQL = f"""WITH {SALES_CTE},
per AS (
  SELECT s.product_id, p.product_name, count(*) AS units, sum(s.item_sale_price) AS revenue,
    sum(s.item_sale_price - p.unit_cost) AS margin
  FROM sales s LEFT JOIN silver_products p ON p.product_id = s.product_id
  GROUP BY s.product_id, p.product_name)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, product_id ASC NULLS FIRST) AS INTEGER) AS rank,
  product_id, product_name, units, revenue, margin
FROM per ORDER BY rank LIMIT 10"""

TOP_PRODUCTS_BY_CATEGORY_SQL = f"""WITH {SALES_CTE},
per AS (
  SELECT p.product_category, s.product_id, p.product_name, count(*) AS units,
    sum(s.item_sale_price) AS revenue, sum(s.item_sale_price - p.unit_cost) AS margin
  FROM sales s LEFT JOIN silver_products p ON p.product_id = s.product_id
  GROUP BY 1, 2, 3),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY product_category
    ORDER BY revenue DESC NULLS LAST, product_id ASC NULLS FIRST) AS INTEGER) AS rank FROM per)
SELECT product_category, rank, product_id, product_name, units, revenue, margin
FROM ranked WHERE rank <= 3"""

BUYER_PROFILES_SQL = f"""WITH {SALES_CTE},
per AS (
  SELECT p.product_category, u.age_group, u.gender, count(DISTINCT s.user_id) AS buyers,
    count(*) AS units, sum(s.item_sale_price) AS revenue
  FROM sales s LEFT JOIN silver_products p ON p.product_id = s.product_id
  LEFT JOIN silver_users u ON u.user_id = s.user_id GROUP BY 1, 2, 3)
SELECT *, {ratio('revenue', 'sum(revenue) OVER (PARTITION BY product_category)')} AS share_of_category_revenue
FROM per"""

PRICE_BAND = ("CASE WHEN p.retail_price IS NULL THEN 'unknown' WHEN p.retail_price < 25 THEN 'under 25' "
              "WHEN p.retail_price < 50 THEN '25-49.99' WHEN p.retail_price < 100 THEN '50-99.99' "
              "ELSE '100 and over' END")

SALES_BY_ATTRIBUTE_SQL = f"""WITH {SALES_CTE},
rows_ AS (
  SELECT s.item_sale_price, s.item_sale_price - p.unit_cost AS m, p.product_category, p.brand_name,
    p.department, {PRICE_BAND} AS price_band
  FROM sales s LEFT JOIN silver_products p ON p.product_id = s.product_id)
{' UNION ALL '.join(f"SELECT '{a}' AS attribute, CAST({a} AS VARCHAR) AS value, count(*) AS units, sum(item_sale_price) AS revenue, sum(m) AS margin FROM rows_ GROUP BY {a}" for a in ('product_category', 'brand_name', 'department', 'price_band'))}"""

CUSTOMER_VALUE_SQL = f"""WITH {SALES_CTE},
per AS (
  SELECT user_id, count(DISTINCT order_id) AS orders, count(*) AS units, sum(item_sale_price) AS revenue,
    min(order_created_at) AS first_purchase_at, max(order_created_at) AS last_purchase_at
  FROM sales GROUP BY user_id)
SELECT per.user_id, orders, units, revenue, first_purchase_at, last_purchase_at,
  orders > 1 AS is_repeat_buyer, u.age_group, u.gender
FROM per LEFT JOIN silver_users u ON u.user_id = per.user_id"""

RETURNS_BY_CATEGORY_SQL = f"""WITH {SALES_CTE},
rows_ AS (
  SELECT i.*, p.product_category, p.department FROM silver_order_items i
  LEFT JOIN silver_products p ON p.product_id = i.product_id
  WHERE coalesce(i.order_status <> 'Cancelled', true))
SELECT product_category, department, count(*) AS items,
  count(*) FILTER (WHERE was_returned) AS returned_items,
  {ratio('count(*) FILTER (WHERE was_returned)', 'count(*)')} AS return_rate,
  sum(CASE WHEN was_returned THEN item_sale_price END) AS returned_revenue
FROM rows_ GROUP BY 1, 2"""

CONVERSION_BY_LOCATION_SQL = f"""WITH {SESSIONS_CTE}, {SALES_CTE},
visits AS (SELECT state, count(*) AS sessions, count(*) FILTER (WHERE is_converted) AS converted_sessions
           FROM sessions GROUP BY state),
sold AS (SELECT u.state, count(*) AS items_sold, sum(s.item_sale_price) AS revenue
         FROM sales s LEFT JOIN silver_users u ON u.user_id = s.user_id GROUP BY u.state)
SELECT coalesce(v.state, s.state) AS state, CAST(coalesce(v.sessions, 0) AS BIGINT) AS sessions,
  CAST(coalesce(v.converted_sessions, 0) AS BIGINT) AS converted_sessions,
  {ratio('v.converted_sessions', 'v.sessions')} AS conversion_rate,
  CAST(coalesce(s.items_sold, 0) AS BIGINT) AS items_sold,
  coalesce(s.revenue, CAST(0 AS DECIMAL(38,9))) AS revenue
FROM visits v FULL OUTER JOIN sold s ON v.state IS NOT DISTINCT FROM s.state"""

DAILY_KPIS_SQL = f"""WITH {SESSIONS_CTE}, {SALES_CTE}, {LATEST_ORDERS_CTE},
parts AS (
  SELECT {utc_date('started_at')} AS day, 1 AS sessions, CAST(is_converted AS INTEGER) AS converted_sessions,
    0 AS events, 0 AS orders, 0 AS items_sold, CAST(NULL AS DECIMAL(38,9)) AS revenue FROM fact_sessions
  UNION ALL SELECT {utc_date('created_at')}, 0, 0, 1, 0, 0, NULL FROM silver_events
  UNION ALL SELECT {utc_date('created_at')}, 0, 0, 0, 1, 0, NULL FROM latest_orders
  UNION ALL SELECT {utc_date('order_created_at')}, 0, 0, 0, 0, 1, item_sale_price FROM sales)
SELECT day, CAST(sum(sessions) AS BIGINT) AS sessions, CAST(sum(converted_sessions) AS BIGINT) AS converted_sessions,
  CAST(sum(events) AS BIGINT) AS events, CAST(sum(orders) AS BIGINT) AS orders,
  CAST(sum(items_sold) AS BIGINT) AS items_sold, coalesce(sum(revenue), CAST(0 AS DECIMAL(38,9))) AS revenue
FROM parts GROUP BY day
HAVING sum(sessions) > 0 OR sum(events) > 0 OR sum(orders) > 0 OR sum(items_sold) > 0"""

SIGNUP_COHORT_RETENTION_SQL = f"""WITH {SALES_CTE},
acc AS (
  SELECT user_id, CAST(date_trunc('month', {utc_date('signup_timestamp')}) AS DATE) AS cohort_month,
    year({utc('signup_timestamp')}) * 12 + month({utc('signup_timestamp')}) AS signup_idx
  FROM silver_users WHERE signup_timestamp IS NOT NULL),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM acc GROUP BY 1),
active AS (
  SELECT a.cohort_month,
    CAST(year({utc('s.order_created_at')}) * 12 + month({utc('s.order_created_at')}) - a.signup_idx AS INTEGER)
      AS months_since_signup,
    count(DISTINCT s.user_id) AS active_buyers
  FROM sales s JOIN acc a ON a.user_id = s.user_id GROUP BY 1, 2)
SELECT a.cohort_month, a.months_since_signup, z.cohort_size, a.active_buyers,
  {ratio('a.active_buyers', 'z.cohort_size')} AS retention_rate
FROM active a JOIN sizes z USING (cohort_month)"""

INVENTORY_AGING_SQL = f"""WITH {SILVER_INVENTORY_ITEMS_CTE}
SELECT dist_center_id, product_category, count(*) AS units_in_stock,
  avg((epoch_us({AS_OF}) - epoch_us(created_at)) / 86400e6) AS mean_age_days,
  max((epoch_us({AS_OF}) - epoch_us(created_at)) / 86400e6) AS max_age_days,
  sum(unit_cost) AS stock_value
FROM silver_inventory_items WHERE sold_at IS NULL GROUP BY 1, 2"""

STOCK_TURNOVER_SQL = f"""WITH {SILVER_INVENTORY_ITEMS_CTE}
SELECT dist_center_id, product_category, count(*) AS units_sold,
  avg((epoch_us(sold_at) - epoch_us(created_at)) / 86400e6) AS mean_days_to_sell,
  max((epoch_us(sold_at) - epoch_us(created_at)) / 86400e6) AS max_days_to_sell,
  sum(CASE WHEN is_price_valid THEN retail_price END) AS sold_list_value
FROM silver_inventory_items WHERE sold_at IS NOT NULL GROUP BY 1, 2"""

CENTER_SALES_SQL = f"""WITH {SILVER_INVENTORY_ITEMS_CTE}, {SILVER_DISTRIBUTION_CENTERS_CTE},
per AS (
  SELECT dist_center_id, count(*) FILTER (WHERE sold_at IS NOT NULL) AS units_sold,
    count(*) FILTER (WHERE sold_at IS NULL) AS units_in_stock, count(*) AS n,
    sum(CASE WHEN sold_at IS NOT NULL AND is_price_valid THEN retail_price END) AS sold_list_value
  FROM silver_inventory_items GROUP BY 1)
SELECT per.dist_center_id, c.clean_center_name, c.state_code, units_sold, units_in_stock,
  {ratio('units_sold', 'n')} AS sell_through, sold_list_value
FROM per LEFT JOIN silver_distribution_centers c ON c.dist_center_id = per.dist_center_id"""

FULFILLMENT_KPIS_SQL = f"""WITH {LATEST_ORDERS_CTE},
h AS (SELECT *, {title_case('status')} AS st FROM latest_orders WHERE created_at IS NOT NULL)
SELECT CAST(date_trunc('month', {utc_date('created_at')}) AS DATE) AS month, count(*) AS orders,
  {', '.join(f"count(*) FILTER (WHERE st = '{s}') AS {s.lower()}" for s in ('Processing', 'Shipped', 'Complete', 'Cancelled', 'Returned'))},
  avg((epoch_us(shipped_at) - epoch_us(created_at)) / 3600e6) AS mean_hours_to_ship,
  avg((epoch_us(delivered_at) - epoch_us(created_at)) / 3600e6) AS mean_hours_to_deliver,
  {ratio('count(returned_at)', 'count(delivered_at)')} AS return_rate
FROM h GROUP BY 1"""

ORDER_RECONCILIATION_SQL = f"""WITH {LATEST_ORDERS_CTE}, {SILVER_ORDER_ITEMS_CTE},
hdr AS (SELECT order_id, user_id, {title_case('status')} AS st, num_of_item FROM latest_orders),
per AS (
  SELECT i.order_id, count(*) AS found_items, sum(i.item_sale_price) AS item_value,
    count(*) FILTER (WHERE h.order_id IS NOT NULL AND i.user_id <> h.user_id) AS buyer_mismatch_items,
    count(*) FILTER (WHERE h.order_id IS NOT NULL AND i.order_status IS DISTINCT FROM h.st) AS status_mismatch_items
  FROM silver_order_items i LEFT JOIN hdr h ON h.order_id = i.order_id GROUP BY i.order_id)
SELECT coalesce(p.order_id, h.order_id) AS order_id, h.num_of_item AS declared_items,
  CAST(coalesce(p.found_items, 0) AS BIGINT) AS found_items, p.item_value,
  CAST(coalesce(p.buyer_mismatch_items, 0) AS BIGINT) AS buyer_mismatch_items,
  CAST(coalesce(p.status_mismatch_items, 0) AS BIGINT) AS status_mismatch_items,
  h.order_id IS NOT NULL AS has_header,
  h.order_id IS NOT NULL AND coalesce(h.num_of_item = coalesce(p.found_items, 0), false)
    AND coalesce(p.buyer_mismatch_items, 0) = 0 AND coalesce(p.status_mismatch_items, 0) = 0 AS is_consistent
FROM per p FULL OUTER JOIN hdr h ON h.order_id = p.order_id"""

NATURAL_KEYS = {
    "web_events": ("id", "created_at"), "shoppers": ("id", "ingestion_date"),
    "catalog_products": ("id", "ingestion_date"), "shop_orders": ("order_id",),
    "order_lines": ("id",), "stock_units": ("id",), "fulfillment_centers": ("id",),
}


def _duplicates(table: str, keys: tuple[str, ...]) -> str:
    k = ", ".join(keys)
    return f"""SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS row_count,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS distinct_rows,
  (SELECT count(*) FROM (SELECT DISTINCT {k} FROM {table})) AS distinct_keys,
  (SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT {k} FROM {table})) AS surplus_rows,
  (SELECT count(*) FROM (SELECT {k} FROM (SELECT DISTINCT * FROM {table}) GROUP BY {k} HAVING count(*) > 1)) AS conflicting_keys"""


DUPLICATE_REPORT_SQL = "\nUNION ALL\n".join(_duplicates(t, k) for t, k in NATURAL_KEYS.items())

RELATIONS = (
    ("order_lines", "order_id", "shop_orders", "order_id"),
    ("order_lines", "user_id", "shoppers", "id"),
    ("order_lines", "product_id", "catalog_products", "id"),
    ("order_lines", "inventory_item_id", "stock_units", "id"),
    ("shop_orders", "user_id", "shoppers", "id"),
    ("stock_units", "product_id", "catalog_products", "id"),
    ("catalog_products", "distribution_center_id", "fulfillment_centers", "id"),
    ("web_events", "user_id", "shoppers", "id"),
)


def _orphans(child: str, ccol: str, parent: str, pcol: str) -> str:
    ref = f"try_cast(round({ccol}) AS BIGINT)" if (child, ccol) == ("web_events", "user_id") else ccol
    return f"""SELECT '{child}.{ccol}->{parent}.{pcol}' AS relation, count(*) AS checked_rows,
  count(*) FILTER (WHERE v NOT IN (SELECT {pcol} FROM {parent} WHERE {pcol} IS NOT NULL)) AS orphan_rows,
  count(DISTINCT v) FILTER (WHERE v NOT IN (SELECT {pcol} FROM {parent} WHERE {pcol} IS NOT NULL)) AS orphan_values
FROM (SELECT {ref} AS v FROM {child}) WHERE v IS NOT NULL"""


ORPHAN_REFERENCES_SQL = "\nUNION ALL\n".join(_orphans(*r) for r in RELATIONS)

LATE_ARRIVAL_REPORT_SQL = f"""
WITH lagged AS (
  SELECT CAST(ingestion_date - {utc_date('created_at')} AS BIGINT) AS lag_days, id, created_at
  FROM web_events WHERE created_at IS NOT NULL)
SELECT lag_days, count(*) AS row_count, count(DISTINCT (coalesce(id, -9223372036854775808), created_at)) AS distinct_events,
  {ratio('count(*)', 'sum(count(*)) OVER ()')} AS share
FROM lagged GROUP BY lag_days"""

NORMALIZE_EVENTS_SQL = f"""
SELECT id, coalesce(try_cast(round(user_id) AS BIGINT), 0) AS user_id, sequence_number, session_id,
  created_at, ip_address, coalesce(city, 'Unknown') AS city, state, postal_code,
  lower(trim(browser)) AS browser, lower(trim(traffic_source)) AS traffic_source, lower(trim(uri)) AS uri,
  lower(trim(event_type)) AS event_type, ingestion_date, {utc_date('created_at')} AS event_date,
  CAST(hour(timezone('UTC', created_at)) AS INTEGER) AS event_hour,
  CAST(coalesce(contains(lower(trim(browser)), 'mobile'), false) AS INTEGER) AS is_mobile
FROM web_events"""

NORMALIZE_USERS_SQL = f"""
SELECT * REPLACE (coalesce(city, 'Unknown') AS city), first_name || ' ' || last_name AS full_name,
  {utc_date('created_at')} AS created_date
FROM shoppers"""

NORMALIZE_INVENTORY_SQL = """
SELECT * REPLACE (lower(trim(product_category)) AS product_category,
  coalesce(nullif(trim(product_name), ''), 'Unknown Product') AS product_name,
  coalesce(nullif(trim(product_brand), ''), 'Unknown Brand') AS product_brand,
  lower(trim(product_department)) AS product_department, lower(trim(product_sku)) AS product_sku)
FROM stock_units"""

VALIDATE_ORDERS_SQL = f"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY order_id, created_at ORDER BY
    {asc('user_id', 'status', 'gender', 'returned_at', 'shipped_at', 'delivered_at', 'num_of_item')}) AS rn
  FROM shop_orders),
f AS (
  SELECT order_id, created_at,
    coalesce(order_id > 0, false) AS valid_order_id, coalesce(user_id > 0, false) AS valid_user_id,
    coalesce(created_at <= {AS_OF}, false) AS valid_created_at,
    coalesce(status IN ('Processing', 'Shipped', 'Complete', 'Cancelled', 'Returned'), false) AS known_status,
    coalesce(gender IN ('F', 'M'), false) AS known_gender,
    coalesce(num_of_item >= 0, false) AS valid_item_count,
    coalesce(shipped_at IS NULL OR (created_at IS NOT NULL AND shipped_at >= created_at), false) AS valid_shipped,
    coalesce(delivered_at IS NULL OR shipped_at IS NULL OR delivered_at >= shipped_at, false) AS valid_delivered,
    coalesce(returned_at IS NULL OR delivered_at IS NULL OR returned_at >= delivered_at, false) AS valid_returned
  FROM ranked WHERE rn = 1)
SELECT *, valid_order_id AND valid_user_id AND valid_created_at AND known_status AND known_gender
  AND valid_item_count AND valid_shipped AND valid_delivered AND valid_returned AS passes_all
FROM f"""
