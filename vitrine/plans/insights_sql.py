"""DuckDB statements for snapshot changes, landing alerts, baskets, price changes and session revenue."""

from vitrine.plans.behaviour_sql import SESSIONS_CTE
from vitrine.plans.reports_sql import SALES_CTE
from vitrine.plans.sql_parts import AS_OF, ratio, utc_date
from vitrine.schemas import LANDED


def _changes(entity: str) -> str:
    values = [c for c in LANDED[entity].fieldNames() if c != "ingestion_date"]
    differing = ", ".join(f"CASE WHEN n.{c} IS DISTINCT FROM o.{c} THEN '{c}' END" for c in values)
    return f"""
SELECT '{entity}' AS entity, coalesce(n.ingestion_date, o.next_day) AS snapshot_date, coalesce(n.id, o.id) AS id,
  CASE WHEN o.id IS NULL THEN 'insert' WHEN n.id IS NULL THEN 'delete' ELSE 'update' END AS change,
  CASE WHEN o.id IS NULL OR n.id IS NULL THEN [] ELSE list_filter([{differing}], lambda c: c IS NOT NULL) END AS changed_columns
FROM (SELECT DISTINCT * FROM {entity}) n FULL JOIN (
  SELECT s.*, d.next_day FROM (SELECT DISTINCT * FROM {entity}) s JOIN (
    SELECT ingestion_date, lead(ingestion_date) OVER (ORDER BY ingestion_date) AS next_day
    FROM (SELECT DISTINCT ingestion_date FROM {entity})) d USING (ingestion_date)) o
  ON n.id = o.id AND n.ingestion_date = o.next_day
WHERE o.id IS NULL OR (n.id IS NULL AND o.next_day IS NOT NULL)
  OR (n.id IS NOT NULL AND ({' OR '.join(f'n.{c} IS DISTINCT FROM o.{c}' for c in values)}))"""


SNAPSHOT_CHANGES_SQL = f"{_changes('shoppers')} UNION ALL {_changes('catalog_products')}"

_EVENT_COLUMNS = [c for c in LANDED["web_events"].fieldNames() if c != "ingestion_date"]
_SHARES = {f"null:{c}": f"count(*) FILTER (WHERE {c} IS NULL)" for c in _EVENT_COLUMNS} | {
    "invalid": f"""count(*) FILTER (WHERE NOT (coalesce(id > 0, false) AND coalesce(created_at <= {AS_OF}, false)
      AND coalesce(event_type IN ('page_view', 'add_to_cart', 'purchase', 'login', 'signup', 'checkout'), false)))""",
    "repeated": "count(*) - count(DISTINCT web_events)"}

MONITOR_LANDINGS_SQL = f"""
WITH per_day AS (
  {' UNION ALL '.join(f"SELECT ingestion_date AS d, '{name}' AS metric, {sql} AS hits, count(*) AS n FROM web_events GROUP BY 1"
                      for name, sql in (_SHARES | {'rows': 'count(*)'}).items())}),
days AS (SELECT CAST(unnest(generate_series(min(ingestion_date), max(ingestion_date), INTERVAL 1 DAY)) AS DATE) AS day FROM web_events),
grid AS (
  SELECT days.day, m.metric, coalesce(p.hits, 0) AS hits, coalesce(p.n, 0) AS n
  FROM days CROSS JOIN (SELECT DISTINCT metric FROM per_day) m LEFT JOIN per_day p ON p.d = days.day AND p.metric = m.metric),
weeks AS (
  SELECT *, sum(hits) OVER w AS week_hits, sum(n) OVER w AS week_n, row_number() OVER (PARTITION BY metric ORDER BY day) > 7 AS late
  FROM grid WINDOW w AS (PARTITION BY metric ORDER BY day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING))
SELECT day, metric, CASE WHEN metric = 'rows' THEN CAST(n AS DOUBLE) ELSE hits / n END AS value,
  CASE WHEN late AND week_n > 0 THEN CASE WHEN metric = 'rows' THEN week_n / 7 ELSE week_hits / week_n END END AS baseline,
  late AND week_n > 0 AND CASE WHEN metric = 'rows' THEN 14 * n < week_n ELSE hits * week_n > 2 * week_hits * n END AS alert
FROM weeks WHERE metric = 'rows' OR n > 0"""

BOUGHT_TOGETHER_SQL = f"""WITH {SALES_CTE},
bought AS (SELECT DISTINCT order_id, product_id FROM sales),
single AS (SELECT product_id, count(*) AS orders FROM bought GROUP BY 1),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together
  FROM bought a JOIN bought b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2),
total AS (SELECT count(DISTINCT order_id) AS n FROM bought)
SELECT product_a, product_b, orders_together, a.orders AS orders_a, b.orders AS orders_b, orders_together / n AS support,
  orders_together / a.orders AS confidence_a_to_b, orders_together / b.orders AS confidence_b_to_a,
  CAST(orders_together AS DOUBLE) * n / (a.orders * b.orders) AS lift
FROM pairs JOIN single a ON a.product_id = product_a JOIN single b ON b.product_id = product_b CROSS JOIN total"""

PRICE_CHANGE_EFFECT_SQL = f"""WITH {SALES_CTE},
days AS (
  SELECT d, coalesce(lead(d) OVER (ORDER BY d), DATE '2025-01-01') AS next_day
  FROM (SELECT DISTINCT ingestion_date AS d FROM catalog_products)),
prices AS (
  SELECT id, ingestion_date AS d, retail_price, lag(retail_price) OVER w AS old_price, lag(ingestion_date) OVER w AS old_d
  FROM (SELECT DISTINCT id, ingestion_date, retail_price FROM catalog_products) WINDOW w AS (PARTITION BY id ORDER BY ingestion_date)),
changes AS (SELECT * FROM prices JOIN days USING (d) WHERE retail_price <> old_price),
counted AS (
  SELECT c.id, c.d, old_d, next_day, old_price, retail_price,
    count(*) FILTER (WHERE day >= old_d AND day < c.d) AS units_before, count(*) FILTER (WHERE day >= c.d AND day < next_day) AS units_after,
    coalesce(sum(item_sale_price) FILTER (WHERE day >= old_d AND day < c.d), 0) AS revenue_before,
    coalesce(sum(item_sale_price) FILTER (WHERE day >= c.d AND day < next_day), 0) AS revenue_after
  FROM changes c LEFT JOIN (SELECT *, {utc_date('order_created_at')} AS day FROM sales) s ON s.product_id = c.id GROUP BY ALL)
SELECT id AS product_id, d AS change_date, old_price, retail_price AS new_price, d - old_d AS days_before, next_day - d AS days_after,
  units_before, units_after, revenue_before, revenue_after,
  CASE WHEN units_before > 0 THEN (units_after / (next_day - d)) / (units_before / (d - old_d)) END AS demand_ratio
FROM counted"""

SESSION_REVENUE_SQL = f"""WITH {SESSIONS_CTE}, {SALES_CTE},
links AS (
  SELECT order_id, session_id, row_number() OVER (PARTITION BY order_id ORDER BY ingestion_date DESC, session_id) AS rn
  FROM purchase_links WHERE session_id IS NOT NULL),
sold AS (
  SELECT coalesce(v.traffic_source, '(no session)') AS traffic_source, count(DISTINCT s.order_id) AS orders, count(*) AS units,
    coalesce(sum(item_sale_price), 0) AS revenue
  FROM sales s LEFT JOIN links l ON l.order_id = s.order_id AND rn = 1 LEFT JOIN sessions v ON v.session_id = l.session_id GROUP BY 1),
visits AS (SELECT traffic_source, count(*) AS sessions FROM sessions GROUP BY 1)
SELECT traffic_source, coalesce(sessions, 0) AS sessions, coalesce(orders, 0) AS orders, coalesce(units, 0) AS units,
  coalesce(revenue, 0) AS revenue, {ratio('coalesce(revenue, 0)', 'coalesce(sessions, 0)')} AS revenue_per_session
FROM visits FULL JOIN sold USING (traffic_source)"""
