"""DuckDB statements for the session fact and behaviour reports."""

from vitrine.plans.silver_sql import SILVER_EVENTS_CTE
from vitrine.plans.sql_parts import date_sk, key, place, ratio, time_sk, utc, utc_date, whole_seconds

ORDER = "sequence_number, created_at, id"

SESSIONS_CTE = f"""{SILVER_EVENTS_CTE},
sess_ev AS (
  SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY {ORDER}) AS step,
    first_value(CASE WHEN user_id <> 0 THEN user_id END IGNORE NULLS) OVER (
      PARTITION BY session_id ORDER BY {ORDER}
      ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS first_user
  FROM silver_events WHERE session_id <> 'UNKNOWN'),
sessions AS (
  SELECT session_id, coalesce(max(first_user), 0) AS user_id, min(created_at) AS started_at,
    max(created_at) AS ended_at, count(*) AS event_count,
    bool_or(event_type = 'purchase') AS is_converted,
    min(CASE WHEN event_type = 'purchase' THEN step END) AS first_purchase_step,
    max(CASE WHEN step = 1 THEN traffic_source END) AS traffic_source,
    max(CASE WHEN step = 1 THEN browser END) AS browser,
    max(CASE WHEN step = 1 THEN city END) AS city,
    max(CASE WHEN step = 1 THEN state END) AS state,
    max(CASE WHEN step = 1 THEN postal_code END) AS postal_code,
    max(CASE WHEN step = 1 THEN created_at END) AS first_event_at
  FROM sess_ev GROUP BY session_id),
fact_sessions AS (
  SELECT session_id, user_id, started_at, ended_at,
    {whole_seconds('started_at', 'ended_at')} AS duration_seconds, event_count,
    event_count = 1 AS is_bounce, is_converted, traffic_source, browser, city, state, postal_code,
    {date_sk('started_at')} AS date_sk, {time_sk('started_at')} AS time_sk,
    {key('traffic_source')} AS traffic_source_key, {key('browser')} AS browser_key,
    {key(place('city'), place('state'), place('postal_code'))} AS location_key
  FROM sessions)"""

FACT_SESSIONS_SQL = f"WITH {SESSIONS_CTE} SELECT * FROM fact_sessions"

CONVERSION_BY_SOURCE_SQL = f"""WITH {SESSIONS_CTE}
SELECT traffic_source, count(*) AS sessions, count(*) FILTER (WHERE is_converted) AS converted_sessions,
  {ratio('count(*) FILTER (WHERE is_converted)', 'count(*)')} AS conversion_rate
FROM sessions GROUP BY traffic_source"""

EVENT_FREQUENCY_SQL = f"""WITH {SILVER_EVENTS_CTE}
SELECT event_type, count(*) AS event_count,
  {ratio('count(*)', 'sum(count(*)) OVER ()')} AS share,
  count(DISTINCT CASE WHEN session_id <> 'UNKNOWN' THEN session_id END) AS sessions,
  count(DISTINCT CASE WHEN user_id <> 0 THEN user_id END) AS users
FROM silver_events GROUP BY event_type"""

ACTIONS_BY_SOURCE_SQL = f"""WITH {SILVER_EVENTS_CTE}
SELECT traffic_source, event_type, count(*) AS event_count,
  {ratio('count(*)', 'sum(count(*)) OVER (PARTITION BY traffic_source)')} AS share_in_source
FROM silver_events GROUP BY traffic_source, event_type"""

SESSION_FLOWS_SQL = f"""WITH {SESSIONS_CTE},
paths AS (
  SELECT session_id, list(event_type ORDER BY step) FILTER (WHERE step <= 5) AS path,
    bool_or(event_type = 'purchase') AS is_converted
  FROM sess_ev GROUP BY session_id)
SELECT path, count(*) AS sessions, count(*) FILTER (WHERE is_converted) AS converted_sessions,
  {ratio('count(*)', 'sum(count(*)) OVER ()')} AS share
FROM paths GROUP BY path"""

PURCHASE_SIGNALS_SQL = f"""WITH {SESSIONS_CTE},
signals AS (
  SELECT DISTINCT e.session_id, e.event_type, s.is_converted
  FROM sess_ev e JOIN sessions s USING (session_id)
  WHERE e.event_type <> 'purchase' AND (s.first_purchase_step IS NULL OR e.step < s.first_purchase_step)),
types AS (SELECT DISTINCT event_type FROM sess_ev WHERE event_type <> 'purchase'),
totals AS (SELECT count(*) AS n, count(*) FILTER (WHERE is_converted) AS c FROM sessions),
per AS (
  SELECT t.event_type, count(g.session_id) AS sessions_with,
    count(g.session_id) FILTER (WHERE g.is_converted) AS converted_with
  FROM types t LEFT JOIN signals g USING (event_type) GROUP BY t.event_type)
SELECT event_type, sessions_with, converted_with,
  {ratio('converted_with', 'sessions_with')} AS rate_with,
  CAST(n - sessions_with AS BIGINT) AS sessions_without,
  CAST(c - converted_with AS BIGINT) AS converted_without,
  {ratio('c - converted_with', 'n - sessions_with')} AS rate_without,
  {ratio(ratio('converted_with', 'sessions_with'), ratio('c - converted_with', 'n - sessions_with'))} AS lift
FROM per, totals"""

PURCHASE_SEQUENCES_SQL = f"""WITH {SESSIONS_CTE},
prefix AS (
  SELECT e.session_id, e.step, e.event_type,
    lead(e.event_type, 1) OVER (PARTITION BY e.session_id ORDER BY e.step) AS e2,
    lead(e.event_type, 2) OVER (PARTITION BY e.session_id ORDER BY e.step) AS e3
  FROM sess_ev e JOIN sessions s USING (session_id)
  WHERE s.first_purchase_step IS NULL OR e.step < s.first_purchase_step),
grams AS (SELECT DISTINCT session_id, [event_type, e2, e3] AS ngram FROM prefix WHERE e3 IS NOT NULL),
overall AS (SELECT {ratio('count(*) FILTER (WHERE is_converted)', 'count(*)')} AS rate FROM sessions)
SELECT ngram, count(*) AS sessions, count(*) FILTER (WHERE s.is_converted) AS converted_sessions,
  {ratio('count(*) FILTER (WHERE s.is_converted)', 'count(*)')} AS conversion_rate,
  {ratio(ratio('count(*) FILTER (WHERE s.is_converted)', 'count(*)'), 'max(o.rate)')} AS lift
FROM grams g JOIN sessions s USING (session_id), overall o GROUP BY ngram"""

FUNNEL_SQL = f"""WITH {SESSIONS_CTE},
r1 AS (SELECT session_id, min(step) AS at FROM sess_ev WHERE event_type = 'page_view' GROUP BY session_id),
r2 AS (SELECT e.session_id, min(e.step) AS at FROM sess_ev e JOIN r1 USING (session_id)
       WHERE e.event_type = 'add_to_cart' AND e.step > r1.at GROUP BY e.session_id),
r3 AS (SELECT e.session_id, min(e.step) AS at FROM sess_ev e JOIN r2 USING (session_id)
       WHERE e.event_type = 'checkout' AND e.step > r2.at GROUP BY e.session_id),
r4 AS (SELECT e.session_id, min(e.step) AS at FROM sess_ev e JOIN r3 USING (session_id)
       WHERE e.event_type = 'purchase' AND e.step > r3.at GROUP BY e.session_id),
steps AS (SELECT * FROM (VALUES (1, 'page_view'), (2, 'add_to_cart'), (3, 'checkout'), (4, 'purchase')) t(step_number, step)),
counts AS (
  SELECT 1 AS step_number, count(*) AS sessions FROM r1 UNION ALL
  SELECT 2, count(*) FROM r2 UNION ALL SELECT 3, count(*) FROM r3 UNION ALL SELECT 4, count(*) FROM r4),
joined AS (SELECT CAST(s.step_number AS INTEGER) AS step_number, s.step, CAST(c.sessions AS BIGINT) AS sessions
           FROM steps s JOIN counts c USING (step_number))
SELECT step_number, step, sessions,
  {ratio('sessions', 'coalesce(lag(sessions) OVER (ORDER BY step_number), sessions)')} AS rate_from_previous,
  {ratio('sessions', 'first_value(sessions) OVER (ORDER BY step_number)')} AS rate_from_start
FROM joined"""

SESSION_ENGAGEMENT_SQL = f"""WITH {SESSIONS_CTE}
SELECT {utc_date('started_at')} AS session_date, traffic_source, count(*) AS sessions,
  {ratio('count(*) FILTER (WHERE is_bounce)', 'count(*)')} AS bounce_rate,
  avg(event_count) AS mean_events, avg(duration_seconds) AS mean_duration_seconds,
  {ratio('count(*) FILTER (WHERE is_converted)', 'count(*)')} AS conversion_rate
FROM fact_sessions GROUP BY 1, 2"""

BROWSER_ENGAGEMENT_SQL = f"""WITH {SESSIONS_CTE}
SELECT browser, count(*) AS sessions, {ratio('count(*)', 'sum(count(*)) OVER ()')} AS share_of_sessions,
  {ratio('count(*) FILTER (WHERE is_bounce)', 'count(*)')} AS bounce_rate,
  {ratio('count(*) FILTER (WHERE is_converted)', 'count(*)')} AS conversion_rate,
  avg(event_count) AS mean_events, contains(lower(browser), 'mobile') AS is_mobile
FROM fact_sessions GROUP BY browser"""

PAGE_TRANSITIONS_SQL = f"""WITH {SESSIONS_CTE},
pairs AS (
  SELECT session_id, uri AS from_uri, lead(uri) OVER (PARTITION BY session_id ORDER BY step) AS to_uri
  FROM sess_ev)
SELECT from_uri, to_uri, count(*) AS transitions,
  {ratio('count(*)', 'sum(count(*)) OVER (PARTITION BY from_uri)')} AS share_of_from,
  count(DISTINCT session_id) AS sessions
FROM pairs WHERE to_uri IS NOT NULL GROUP BY from_uri, to_uri"""

HOURLY_TRAFFIC_SQL = f"""WITH {SESSIONS_CTE},
hours AS (SELECT CAST(range AS INTEGER) AS hour FROM range(24)),
ev AS (
  SELECT CAST(hour({utc('created_at')}) AS INTEGER) AS hour, count(*) AS events,
    count(DISTINCT CASE WHEN user_id <> 0 THEN user_id END) AS users,
    count(*) FILTER (WHERE event_type = 'purchase') AS purchases
  FROM silver_events GROUP BY 1),
st AS (SELECT CAST(hour({utc('started_at')}) AS INTEGER) AS hour, count(*) AS sessions_started
       FROM fact_sessions GROUP BY 1)
SELECT h.hour, CAST(coalesce(ev.events, 0) AS BIGINT) AS events,
  CAST(coalesce(st.sessions_started, 0) AS BIGINT) AS sessions_started,
  CAST(coalesce(ev.users, 0) AS BIGINT) AS users, CAST(coalesce(ev.purchases, 0) AS BIGINT) AS purchases
FROM hours h LEFT JOIN ev USING (hour) LEFT JOIN st USING (hour)"""

NEXT_EVENT_PROBABILITIES_SQL = f"""WITH {SESSIONS_CTE},
pairs AS (
  SELECT event_type, coalesce(lead(event_type) OVER (PARTITION BY session_id ORDER BY step), 'end')
    AS next_event_type
  FROM sess_ev)
SELECT event_type, next_event_type, count(*) AS transitions,
  {ratio('count(*)', 'sum(count(*)) OVER (PARTITION BY event_type)')} AS probability
FROM pairs GROUP BY event_type, next_event_type"""

CART_ABANDONMENT_SQL = f"""WITH {SESSIONS_CTE},
per AS (
  SELECT session_id, min(CASE WHEN event_type = 'add_to_cart' THEN step END) AS cart,
    max(CASE WHEN event_type = 'purchase' THEN step END) AS buy,
    max(CASE WHEN event_type = 'checkout' THEN step END) AS co
  FROM sess_ev GROUP BY session_id),
carts AS (
  SELECT {utc_date('s.first_event_at')} AS session_date, s.traffic_source,
    NOT coalesce(p.buy > p.cart, false) AS abandoned, coalesce(p.co > p.cart, false) AS checked_out
  FROM per p JOIN sessions s USING (session_id) WHERE p.cart IS NOT NULL)
SELECT session_date, traffic_source, count(*) AS cart_sessions,
  count(*) FILTER (WHERE abandoned) AS abandoned_sessions,
  count(*) FILTER (WHERE abandoned AND checked_out) AS abandoned_after_checkout,
  {ratio('count(*) FILTER (WHERE abandoned)', 'count(*)')} AS abandonment_rate
FROM carts GROUP BY 1, 2"""

PRODUCT_VIEW_CONVERSION_SQL = f"""WITH {SESSIONS_CTE},
views AS (
  SELECT session_id, try_cast(regexp_extract(uri, '^/product/([0-9]+)\\z', 1) AS BIGINT) AS product_id,
    count(*) AS n, min(step) AS first_view
  FROM sess_ev WHERE event_type = 'page_view' AND regexp_full_match(uri, '/product/[0-9]+')
  GROUP BY 1, 2),
buys AS (SELECT session_id, max(step) AS last_buy FROM sess_ev WHERE event_type = 'purchase' GROUP BY 1)
SELECT product_id, CAST(sum(n) AS BIGINT) AS view_events, count(*) AS view_sessions,
  count(*) FILTER (WHERE coalesce(b.last_buy > v.first_view, false)) AS buying_sessions,
  {ratio('count(*) FILTER (WHERE coalesce(b.last_buy > v.first_view, false))', 'count(*)')} AS view_to_purchase_rate
FROM views v LEFT JOIN buys b USING (session_id) GROUP BY product_id"""

PURCHASE_ATTRIBUTION_SQL = f"""WITH {SESSIONS_CTE},
known AS (SELECT * FROM sessions WHERE user_id <> 0),
firsts AS (
  SELECT user_id, traffic_source AS first_source FROM (
    SELECT user_id, traffic_source,
      row_number() OVER (PARTITION BY user_id ORDER BY started_at, session_id) AS rn FROM known)
  WHERE rn = 1),
credits AS (
  SELECT f.first_source AS traffic_source, 1 AS first_touch, 0 AS last_touch
  FROM known k JOIN firsts f USING (user_id) WHERE k.is_converted
  UNION ALL
  SELECT k.traffic_source, 0, 1 FROM known k WHERE k.is_converted)
SELECT traffic_source, CAST(sum(first_touch) AS BIGINT) AS first_touch_purchases,
  CAST(sum(last_touch) AS BIGINT) AS last_touch_purchases
FROM credits GROUP BY traffic_source"""
