"""Jobs paired with the DuckDB statements that state their results."""

from vitrine import jobs
from vitrine.plans import behaviour_sql as b
from vitrine.plans import insights_sql as i
from vitrine.plans import reports_sql as r
from vitrine.plans import silver_sql
from vitrine.plans import star_sql as g

CASES = {
    "silver_events": (jobs.silver_events, silver_sql.SILVER_EVENTS_SQL),
    "silver_event_rejects": (jobs.silver_event_rejects, silver_sql.SILVER_EVENT_REJECTS_SQL),
    "quality_rule_counts": (jobs.quality_rule_counts, silver_sql.QUALITY_RULE_COUNTS_SQL),
    "silver_order_items": (jobs.silver_order_items, silver_sql.SILVER_ORDER_ITEMS_SQL),
    "silver_orders": (jobs.silver_orders, silver_sql.SILVER_ORDERS_SQL),
    "silver_products": (jobs.silver_products, silver_sql.SILVER_PRODUCTS_SQL),
    "silver_users": (jobs.silver_users, silver_sql.SILVER_USERS_SQL),
    "silver_inventory_items": (jobs.silver_inventory_items, silver_sql.SILVER_INVENTORY_ITEMS_SQL),
    "silver_distribution_centers": (jobs.silver_distribution_centers,
                                    silver_sql.SILVER_DISTRIBUTION_CENTERS_SQL),
    "fact_sessions": (jobs.fact_sessions, b.FACT_SESSIONS_SQL),
    "conversion_by_source": (jobs.conversion_by_source, b.CONVERSION_BY_SOURCE_SQL),
    "event_frequency": (jobs.event_frequency, b.EVENT_FREQUENCY_SQL),
    "actions_by_source": (jobs.actions_by_source, b.ACTIONS_BY_SOURCE_SQL),
    "session_flows": (jobs.session_flows, b.SESSION_FLOWS_SQL),
    "purchase_signals": (jobs.purchase_signals, b.PURCHASE_SIGNALS_SQL),
    "purchase_sequences": (jobs.purchase_sequences, b.PURCHASE_SEQUENCES_SQL),
    "funnel": (jobs.funnel, b.FUNNEL_SQL),
    "session_engagement": (jobs.session_engagement, b.SESSION_ENGAGEMENT_SQL),
    "browser_engagement": (jobs.browser_engagement, b.BROWSER_ENGAGEMENT_SQL),
    "page_transitions": (jobs.page_transitions, b.PAGE_TRANSITIONS_SQL),
    "hourly_traffic": (jobs.hourly_traffic, b.HOURLY_TRAFFIC_SQL),
    "next_event_probabilities": (jobs.next_event_probabilities, b.NEXT_EVENT_PROBABILITIES_SQL),
    "cart_abandonment": (jobs.cart_abandonment, b.CART_ABANDONMENT_SQL),
    "product_view_conversion": (jobs.product_view_conversion, b.PRODUCT_VIEW_CONVERSION_SQL),
    "purchase_attribution": (jobs.purchase_attribution, b.PURCHASE_ATTRIBUTION_SQL),
    "dim_date": (jobs.dim_date, g.DIM_DATE_SQL),
    "dim_browser": (jobs.dim_browser, g.DIM_BROWSER_SQL),
    "dim_event_type": (jobs.dim_event_type, g.DIM_EVENT_TYPE_SQL),
    "dim_page": (jobs.dim_page, g.DIM_PAGE_SQL),
    "dim_location": (jobs.dim_location, g.DIM_LOCATION_SQL),
    "dim_order_status": (jobs.dim_order_status, g.DIM_ORDER_STATUS_SQL),
    "dim_traffic_source": (jobs.dim_traffic_source, g.DIM_TRAFFIC_SOURCE_SQL),
    "dim_users": (jobs.dim_users, g.DIM_USERS_SQL),
    "dim_products": (jobs.dim_products, g.DIM_PRODUCTS_SQL),
    "dim_users_incremental": (jobs.dim_users_incremental, g.DIM_USERS_INCREMENTAL_SQL),
    "fact_events": (jobs.fact_events, g.FACT_EVENTS_SQL),
    "fact_order_items": (jobs.fact_order_items, g.FACT_ORDER_ITEMS_SQL),
    "fact_orders": (jobs.fact_orders, g.FACT_ORDERS_SQL),
    "merge_upsert_users": (jobs.merge_upsert_users, g.MERGE_UPSERT_USERS_SQL),
    "merge_upsert_products": (jobs.merge_upsert_products, g.MERGE_UPSERT_PRODUCTS_SQL),
    "read_day_snapshot": (jobs.read_day_snapshot, g.READ_DAY_SNAPSHOT_SQL),
    "export_events_parquet": (jobs.export_events_parquet, g.EXPORT_EVENTS_PARQUET_SQL),
    "write_events_partitioned": (jobs.write_events_partitioned, g.WRITE_EVENTS_PARTITIONED_SQL),
    "top_products": (jobs.top_products, r.TOP_PRODUCTS_SQL),
    "top_products_by_category": (jobs.top_products_by_category, r.TOP_PRODUCTS_BY_CATEGORY_SQL),
    "buyer_profiles": (jobs.buyer_profiles, r.BUYER_PROFILES_SQL),
    "sales_by_attribute": (jobs.sales_by_attribute, r.SALES_BY_ATTRIBUTE_SQL),
    "customer_value": (jobs.customer_value, r.CUSTOMER_VALUE_SQL),
    "returns_by_category": (jobs.returns_by_category, r.RETURNS_BY_CATEGORY_SQL),
    "signup_cohort_retention": (jobs.signup_cohort_retention, r.SIGNUP_COHORT_RETENTION_SQL),
    "conversion_by_location": (jobs.conversion_by_location, r.CONVERSION_BY_LOCATION_SQL),
    "daily_kpis": (jobs.daily_kpis, r.DAILY_KPIS_SQL),
    "inventory_aging": (jobs.inventory_aging, r.INVENTORY_AGING_SQL),
    "center_sales": (jobs.center_sales, r.CENTER_SALES_SQL),
    "stock_turnover": (jobs.stock_turnover, r.STOCK_TURNOVER_SQL),
    "fulfillment_kpis": (jobs.fulfillment_kpis, r.FULFILLMENT_KPIS_SQL),
    "order_reconciliation": (jobs.order_reconciliation, r.ORDER_RECONCILIATION_SQL),
    "duplicate_report": (jobs.duplicate_report, r.DUPLICATE_REPORT_SQL),
    "orphan_references": (jobs.orphan_references, r.ORPHAN_REFERENCES_SQL),
    "late_arrival_report": (jobs.late_arrival_report, r.LATE_ARRIVAL_REPORT_SQL),
    "normalize_events": (jobs.normalize_events, r.NORMALIZE_EVENTS_SQL),
    "normalize_users": (jobs.normalize_users, r.NORMALIZE_USERS_SQL),
    "normalize_inventory": (jobs.normalize_inventory, r.NORMALIZE_INVENTORY_SQL),
    "snapshot_changes": (jobs.snapshot_changes, i.SNAPSHOT_CHANGES_SQL),
    "monitor_landings": (jobs.monitor_landings, i.MONITOR_LANDINGS_SQL),
    "bought_together": (jobs.bought_together, i.BOUGHT_TOGETHER_SQL),
    "price_change_effect": (jobs.price_change_effect, i.PRICE_CHANGE_EFFECT_SQL),
    "session_revenue": (jobs.session_revenue, i.SESSION_REVENUE_SQL),
    "validate_orders": (jobs.validate_orders, r.VALIDATE_ORDERS_SQL),
}
