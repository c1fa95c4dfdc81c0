"""DuckDB statements for the silver tables (see ``vitrine.plans.silver``)."""

from vitrine.plans.sql_parts import AS_OF, asc, title_case, utc

EVENT_TEXT = ("ip_address", "city", "state", "postal_code", "browser", "traffic_source", "uri")

SILVER_EVENTS_CTE = f"""
ev_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id, created_at ORDER BY
    {asc('user_id', 'sequence_number', 'session_id', 'ip_address', 'city', 'state', 'postal_code',
         'browser', 'traffic_source', 'uri', 'event_type', 'ingestion_date')}) AS rn
  FROM web_events),
silver_events AS (
  SELECT id, coalesce(try_cast(round(user_id) AS BIGINT), 0) AS user_id, sequence_number,
    coalesce(session_id, 'UNKNOWN') AS session_id, created_at,
    {', '.join(f"coalesce({c}, 'UNKNOWN') AS {c}" for c in EVENT_TEXT)},
    event_type, true AS is_valid_id, true AS is_valid_created_at, true AS is_known_event_type
  FROM ev_ranked
  WHERE rn = 1 AND id > 0 AND created_at <= {AS_OF}
    AND event_type IN ('page_view', 'add_to_cart', 'purchase', 'login', 'signup', 'checkout'))"""

SILVER_EVENTS_SQL = f"WITH {SILVER_EVENTS_CTE} SELECT * FROM silver_events"

SILVER_EVENT_REJECTS_SQL = f"""
WITH ev_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id, created_at ORDER BY
    {asc('user_id', 'sequence_number', 'session_id', 'ip_address', 'city', 'state', 'postal_code',
         'browser', 'traffic_source', 'uri', 'event_type', 'ingestion_date')}) AS rn,
    coalesce(id > 0, false) AS is_valid_id,
    coalesce(created_at <= {AS_OF}, false) AS is_valid_created_at,
    coalesce(event_type IN ('page_view', 'add_to_cart', 'purchase', 'login', 'signup', 'checkout'),
             false) AS is_known_event_type
  FROM web_events)
SELECT id, user_id, sequence_number, session_id, created_at, ip_address, city, state, postal_code,
  browser, traffic_source, uri, event_type, ingestion_date, rn > 1 AS is_duplicate,
  is_valid_id, is_valid_created_at, is_known_event_type
FROM ev_ranked
WHERE rn > 1 OR NOT (is_valid_id AND is_valid_created_at AND is_known_event_type)"""

QUALITY_RULE_COUNTS_SQL = f"""
WITH ev_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id, created_at ORDER BY
    {asc('user_id', 'sequence_number', 'session_id', 'ip_address', 'city', 'state', 'postal_code',
         'browser', 'traffic_source', 'uri', 'event_type', 'ingestion_date')}) AS rn
  FROM web_events),
chosen AS (SELECT * FROM ev_ranked WHERE rn = 1)
SELECT 'valid_id' AS rule, count(*) AS checked, count(*) FILTER (WHERE NOT coalesce(id > 0, false)) AS failed FROM chosen
UNION ALL
SELECT 'valid_created_at', count(*), count(*) FILTER (WHERE NOT coalesce(created_at <= {AS_OF}, false)) FROM chosen
UNION ALL
SELECT 'known_event_type', count(*), count(*) FILTER (WHERE NOT coalesce(event_type IN
  ('page_view', 'add_to_cart', 'purchase', 'login', 'signup', 'checkout'), false)) FROM chosen
UNION ALL
SELECT 'duplicate', count(*), count(*) FILTER (WHERE rn > 1) FROM ev_ranked"""

SILVER_ORDER_ITEMS_CTE = f"""
oi_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY created_at DESC NULLS LAST,
    {asc('order_id', 'user_id', 'product_id', 'inventory_item_id', 'status', 'shipped_at',
         'delivered_at', 'returned_at', 'sale_price')}) AS rn
  FROM order_lines),
silver_order_items AS (
  SELECT id AS order_item_id, order_id, user_id, product_id, inventory_item_id,
    CAST(sale_price AS DECIMAL(38,9)) AS item_sale_price, {title_case('status')} AS order_status,
    created_at AS order_created_at, shipped_at, delivered_at, returned_at,
    coalesce(status = 'Complete', false) AS is_fully_completed,
    returned_at IS NOT NULL AS was_returned
  FROM oi_ranked WHERE rn = 1)"""

SILVER_ORDER_ITEMS_SQL = f"WITH {SILVER_ORDER_ITEMS_CTE} SELECT * FROM silver_order_items"

SILVER_ORDERS_SQL = f"""
SELECT order_id, user_id, status, gender,
  {', '.join(f"strftime({utc(c)}, '%Y-%m-%d %H:%M:%S') AS {c}"
             for c in ('created_at', 'returned_at', 'shipped_at', 'delivered_at'))},
  num_of_item
FROM shop_orders"""


def products_cte(name: str, where: str, keep_day: bool = False) -> str:
    day = ", ingestion_date" if keep_day else ""
    return f"""
{name}_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id{day} ORDER BY
    {asc('cost', 'category', 'name', 'brand', 'retail_price', 'department', 'sku',
         'distribution_center_id', 'ingestion_date')}) AS rn
  FROM catalog_products WHERE {where}),
{name} AS (
  SELECT id AS product_id, sku, coalesce(name, 'Unnamed Product') AS product_name,
    coalesce(brand, 'Unknown Brand') AS brand_name, coalesce(category, 'General') AS product_category,
    department, cost AS unit_cost, retail_price, distribution_center_id AS dist_center_id,
    retail_price > cost AS is_profitable,
    CAST(round(retail_price - cost, 2) AS DECIMAL(38,2)) AS absolute_markup,
    {AS_OF} AS ingestion_ts{day}
  FROM {name}_ranked WHERE rn = 1)"""


LATEST_PRODUCTS = "ingestion_date = (SELECT max(ingestion_date) FROM catalog_products)"
SILVER_PRODUCTS_CTE = products_cte("silver_products", LATEST_PRODUCTS)
SILVER_PRODUCTS_SQL = f"WITH {SILVER_PRODUCTS_CTE} SELECT * FROM silver_products"


def users_cte(name: str, where: str, keep_day: bool = False) -> str:
    day = ", ingestion_date" if keep_day else ""
    return f"""
{name}_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id{day} ORDER BY created_at DESC NULLS LAST,
    {asc('first_name', 'last_name', 'email', 'age', 'gender', 'state', 'street_address',
         'postal_code', 'city', 'country', 'latitude', 'longitude', 'traffic_source',
         'ingestion_date')}) AS rn
  FROM shoppers WHERE {where}),
{name} AS (
  SELECT id AS user_id, first_name || ' ' || last_name AS full_name, lower(email) AS email_address,
    age,
    CASE WHEN age < 18 THEN 'Under 18' WHEN age BETWEEN 18 AND 34 THEN '18-34'
         WHEN age BETWEEN 35 AND 54 THEN '35-54' ELSE '55+' END AS age_group,
    coalesce(gender, 'Not Specified') AS gender, coalesce(city, 'Unknown City') AS city,
    coalesce(state, 'Unknown State') AS state, country, coalesce(postal_code, 'N/A') AS zip_code,
    traffic_source, created_at AS signup_timestamp, {AS_OF} AS ingestion_ts,
    regexp_matches(email, '@.+\\..+') AS is_valid_email_format{day}
  FROM {name}_ranked WHERE rn = 1)"""


LATEST_USERS = "ingestion_date = (SELECT max(ingestion_date) FROM shoppers)"
SILVER_USERS_CTE = users_cte("silver_users", LATEST_USERS)
SILVER_USERS_SQL = f"WITH {SILVER_USERS_CTE} SELECT * FROM silver_users"

SILVER_INVENTORY_ITEMS_CTE = f"""
inv_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY created_at DESC NULLS LAST,
    {asc('product_id', 'sold_at', 'cost', 'product_category', 'product_name', 'product_brand',
         'product_retail_price', 'product_department', 'product_sku',
         'product_distribution_center_id')}) AS rn
  FROM stock_units),
silver_inventory_items AS (
  SELECT id AS inventory_item_id, product_id, CAST(cost AS DECIMAL(38,9)) AS unit_cost,
    CAST(product_retail_price AS DECIMAL(38,9)) AS retail_price,
    coalesce(product_name, 'Unknown Product') AS product_name,
    coalesce(product_brand, 'Generic') AS product_brand,
    coalesce(product_category, 'Uncategorized') AS product_category,
    sold_at, created_at, product_department AS department, product_sku AS sku,
    product_distribution_center_id AS dist_center_id,
    coalesce(product_retail_price > 0, false) AS is_price_valid
  FROM inv_ranked WHERE rn = 1)"""

SILVER_INVENTORY_ITEMS_SQL = f"WITH {SILVER_INVENTORY_ITEMS_CTE} SELECT * FROM silver_inventory_items"

SILVER_DISTRIBUTION_CENTERS_CTE = f"""
dc_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY {asc('name', 'latitude', 'longitude')}) AS rn
  FROM fulfillment_centers),
silver_distribution_centers AS (
  SELECT id AS dist_center_id, name AS center_name, trim(right(name, 2)) AS state_code,
    latitude, longitude, coalesce(name, 'Unknown Location') AS clean_center_name
  FROM dc_ranked WHERE rn = 1)"""

SILVER_DISTRIBUTION_CENTERS_SQL = (f"WITH {SILVER_DISTRIBUTION_CENTERS_CTE} "
                                   "SELECT * FROM silver_distribution_centers")
