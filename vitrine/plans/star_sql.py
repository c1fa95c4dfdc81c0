"""DuckDB statements for the dimensions, type 2 histories, facts and merges."""

from vitrine.plans.silver_sql import (LATEST_USERS, SILVER_EVENTS_CTE, SILVER_ORDER_ITEMS_CTE,
                                      products_cte, users_cte)
from vitrine.plans.sql_parts import AS_OF, asc, date_sk, key, place, time_sk, title_case, utc_date, whole_seconds

DIM_BROWSER_SQL = f"""WITH {SILVER_EVENTS_CTE}
SELECT {key('browser')} AS browser_key, browser AS browser_name FROM (SELECT DISTINCT browser FROM silver_events)"""

DIM_EVENT_TYPE_SQL = f"""WITH {SILVER_EVENTS_CTE}
SELECT {key('event_type')} AS event_type_key, event_type FROM (SELECT DISTINCT event_type FROM silver_events)"""

DIM_PAGE_SQL = f"""WITH {SILVER_EVENTS_CTE}
SELECT {key('uri')} AS page_key, uri AS page_url, {AS_OF} AS created_at FROM (SELECT DISTINCT uri FROM silver_events)"""

DIM_LOCATION_SQL = f"""WITH {SILVER_EVENTS_CTE}, {users_cte('su', LATEST_USERS)},
acc AS (
  SELECT {place('city')} AS c, {place('state')} AS s, {place('postal_code')} AS p, id, country,
    latitude, longitude FROM su_ranked WHERE rn = 1),
firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY c, s, p ORDER BY id) AS k FROM acc) WHERE k = 1),
places AS (
  SELECT {place('city')} AS c, {place('state')} AS s, {place('postal_code')} AS p FROM silver_events
  UNION SELECT c, s, p FROM acc)
SELECT {key('pl.c', 'pl.s', 'pl.p')} AS location_key, pl.c AS city, pl.s AS state, pl.p AS postal_code,
  f.country, f.latitude, f.longitude
FROM places pl LEFT JOIN firsts f ON f.c = pl.c AND f.s = pl.s AND f.p = pl.p"""

DIM_ORDER_STATUS_SQL = f"""WITH {SILVER_ORDER_ITEMS_CTE},
st AS (SELECT {title_case('status')} AS order_status FROM shop_orders
       UNION SELECT {title_case('order_status')} FROM silver_order_items)
SELECT {key('order_status')} AS order_status_key, order_status FROM st WHERE order_status IS NOT NULL"""

DIM_TRAFFIC_SOURCE_SQL = f"""WITH {SILVER_EVENTS_CTE}, {users_cte('silver_users', LATEST_USERS)},
src AS (SELECT traffic_source FROM silver_events UNION SELECT traffic_source FROM silver_users)
SELECT {key('traffic_source')} AS traffic_source_key, traffic_source FROM src WHERE traffic_source IS NOT NULL"""

USER_TRACKED = ("gender", "age", "city", "state", "country", "traffic_source")
PRODUCT_TRACKED = ("sku", "product_name", "brand_name", "product_category", "department",
                   "unit_cost", "retail_price", "dist_center_id", "is_profitable",
                   "absolute_markup")


def history_cte(name: str, source: str, entity: str, tracked: tuple[str, ...], key_name: str) -> str:
    lags = ", ".join(f"lag({c}) OVER w AS prev_{c}" for c in tracked)
    changed = " OR ".join(f"{c} IS DISTINCT FROM prev_{c}" for c in tracked)
    cols = ", ".join(tracked)
    return f"""
{name}_prior AS (
  SELECT {entity}, {cols}, ingestion_date, lag(ingestion_date) OVER w AS prev_day, {lags}
  FROM {source} WINDOW w AS (PARTITION BY {entity} ORDER BY ingestion_date)),
{name}_opened AS (
  SELECT {entity}, {cols},
    CASE WHEN prev_day IS NULL THEN DATE '1900-01-01' ELSE ingestion_date END AS effective_from,
    ingestion_date
  FROM {name}_prior WHERE prev_day IS NULL OR {changed}),
{name} AS (
  SELECT {key(entity, 'effective_from')} AS {key_name}, {entity}, {cols}, effective_from,
    lead(ingestion_date) OVER (PARTITION BY {entity} ORDER BY ingestion_date) AS effective_to
  FROM {name}_opened)"""


DIM_USERS_CTE = (users_cte("user_snap", "true", keep_day=True) + ","
                 + history_cte("dim_users", "user_snap", "user_id", USER_TRACKED, "user_key"))
DIM_USERS_SQL = f"WITH {DIM_USERS_CTE} SELECT *, effective_to IS NULL AS is_current FROM dim_users"
DIM_USERS_INCREMENTAL_SQL = DIM_USERS_SQL

DIM_PRODUCTS_CTE = (products_cte("product_snap", "true", keep_day=True) + ","
                    + history_cte("dim_products", "product_snap", "product_id", PRODUCT_TRACKED,
                                  "product_key"))
DIM_PRODUCTS_SQL = f"WITH {DIM_PRODUCTS_CTE} SELECT *, effective_to IS NULL AS is_current FROM dim_products"


def _in_range(dim: str, entity_expr: str, day: str) -> str:
    return (f"{dim}.{entity_expr.split('.')[-1]} = {entity_expr} AND {day} >= {dim}.effective_from "
            f"AND ({dim}.effective_to IS NULL OR {day} < {dim}.effective_to)")


PRODUCT_PATH_ID = ("CASE WHEN regexp_full_match(e.uri, '/product/[0-9]+') THEN "
                   "try_cast(regexp_extract(e.uri, '^/product/([0-9]+)\\z', 1) AS BIGINT) END")

FACT_EVENTS_SQL = f"""WITH {SILVER_EVENTS_CTE}, {DIM_USERS_CTE}
SELECT e.id AS event_id, e.created_at, {date_sk('e.created_at')} AS date_sk, {time_sk('e.created_at')} AS time_sk,
  e.user_id, d.user_key, e.session_id, {key('e.event_type')} AS event_type_key,
  {key('e.traffic_source')} AS traffic_source_key, {key('e.uri')} AS page_key,
  {key('e.browser')} AS browser_key,
  {key(place('e.city'), place('e.state'), place('e.postal_code'))} AS location_key,
  {PRODUCT_PATH_ID} AS product_id
FROM silver_events e LEFT JOIN dim_users d
  ON e.user_id <> 0 AND {_in_range('d', 'e.user_id', utc_date('e.created_at'))}"""

FACT_ORDER_ITEMS_SQL = f"""WITH {SILVER_ORDER_ITEMS_CTE}, {users_cte('silver_users', LATEST_USERS)},
{DIM_USERS_CTE}, {DIM_PRODUCTS_CTE}
SELECT i.order_item_id, i.order_id, i.user_id, i.product_id,
  {date_sk('i.order_created_at')} AS date_sk, {time_sk('i.order_created_at')} AS time_sk,
  du.user_key, dp.product_key,
  CASE WHEN i.order_status IS NULL THEN NULL ELSE {key('i.order_status')} END AS order_status_key,
  CASE WHEN u.user_id IS NULL THEN NULL ELSE {key(place('u.city'), place('u.state'), place('u.zip_code'))} END AS location_key,
  i.item_sale_price AS sale_price, dp.unit_cost, i.item_sale_price - dp.unit_cost AS margin, i.was_returned
FROM silver_order_items i
LEFT JOIN silver_users u ON u.user_id = i.user_id
LEFT JOIN dim_users du ON {_in_range('du', 'i.user_id', utc_date('i.order_created_at'))}
LEFT JOIN dim_products dp ON {_in_range('dp', 'i.product_id', utc_date('i.order_created_at'))}"""

LATEST_ORDERS_CTE = f"""
orders_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY created_at DESC NULLS LAST,
    {asc('user_id', 'status', 'gender', 'returned_at', 'shipped_at', 'delivered_at', 'num_of_item')}) AS rn
  FROM shop_orders),
latest_orders AS (SELECT * EXCLUDE (rn) FROM orders_ranked WHERE rn = 1)"""

FACT_ORDERS_SQL = f"""WITH {LATEST_ORDERS_CTE}, {SILVER_ORDER_ITEMS_CTE}, {DIM_USERS_CTE},
counts AS (SELECT order_id, count(*) AS n FROM silver_order_items GROUP BY order_id)
SELECT o.order_id, o.user_id, d.user_key,
  CASE WHEN o.status IS NULL THEN NULL ELSE {key(title_case('o.status'))} END AS order_status_key,
  {date_sk('o.created_at')} AS created_date_sk, {date_sk('o.shipped_at')} AS shipped_date_sk,
  {date_sk('o.delivered_at')} AS delivered_date_sk, {date_sk('o.returned_at')} AS returned_date_sk,
  o.num_of_item, CAST(coalesce(c.n, 0) AS BIGINT) AS item_count,
  {whole_seconds('o.created_at', 'o.shipped_at')} AS seconds_to_ship,
  {whole_seconds('o.created_at', 'o.delivered_at')} AS seconds_to_deliver,
  {whole_seconds('o.created_at', 'o.returned_at')} AS seconds_to_return
FROM latest_orders o LEFT JOIN counts c ON c.order_id = o.order_id
LEFT JOIN dim_users d ON {_in_range('d', 'o.user_id', utc_date('o.created_at'))}"""


def _merge_sql(cte, name: str, entity: str) -> str:
    return f"""WITH {cte('target', "ingestion_date = (SELECT max(ingestion_date) FROM {t} WHERE ingestion_date < (SELECT max(ingestion_date) FROM {t}))".format(t=name))},
{cte('changes', f"ingestion_date = (SELECT max(ingestion_date) FROM {name})")}
SELECT * FROM changes UNION ALL
SELECT * FROM target WHERE {entity} NOT IN (SELECT {entity} FROM changes WHERE {entity} IS NOT NULL)
  AND ({entity} IS NOT NULL OR NOT EXISTS (SELECT 1 FROM changes WHERE {entity} IS NULL))"""


MERGE_UPSERT_USERS_SQL = _merge_sql(users_cte, "shoppers", "user_id")
MERGE_UPSERT_PRODUCTS_SQL = _merge_sql(products_cte, "catalog_products", "product_id")

READ_DAY_SNAPSHOT_SQL = "SELECT * FROM shoppers WHERE ingestion_date = DATE '2024-07-01'"
EXPORT_EVENTS_PARQUET_SQL = f"WITH {SILVER_EVENTS_CTE} SELECT * FROM silver_events"
WRITE_EVENTS_PARTITIONED_SQL = (f"WITH {SILVER_EVENTS_CTE} SELECT *, {utc_date('created_at')} AS event_date "
                                "FROM silver_events")

DIM_DATE_SQL = f"""WITH {SILVER_EVENTS_CTE}, {LATEST_ORDERS_CTE}, {SILVER_ORDER_ITEMS_CTE},
times AS (
  SELECT created_at AS t FROM silver_events
  UNION ALL SELECT unnest([created_at, shipped_at, delivered_at, returned_at]) FROM latest_orders
  UNION ALL SELECT order_created_at FROM silver_order_items),
days AS (
  SELECT CAST(unnest(generate_series(min({utc_date('t')}), max({utc_date('t')}), INTERVAL 1 DAY)) AS DATE) AS d
  FROM times)
SELECT year(d) * 10000 + month(d) * 100 + day(d) AS date_sk, d AS full_date, year(d) AS year, month(d) AS month,
  monthname(d) AS month_name, day(d) AS day_of_month, dayofweek(d) + 1 AS day_of_week, dayname(d) AS day_name,
  quarter(d) AS quarter, CAST(strftime(d, '%U') AS BIGINT) AS week_of_year, dayofweek(d) IN (0, 6) AS is_weekend,
  CAST(NULL AS VARCHAR) AS holiday_name
FROM days"""
