"""Declared schemas of the landed (bronze) tables.

Declaring them keeps code-like text such as postal code ``02134`` as text and
stops a column of many ``F`` values from being read as a boolean.
"""

from __future__ import annotations

from pyspark.sql.types import (BooleanType, DataType, DateType, DecimalType, DoubleType,
                               LongType, StringType, StructField, StructType, TimestampType)

MONEY = "decimal(38,9)"
_TYPES: dict[str, DataType] = {
    "bigint": LongType(), "double": DoubleType(), "string": StringType(),
    "timestamp": TimestampType(), "date": DateType(), "boolean": BooleanType(),
    MONEY: DecimalType(38, 9),
}


def columns(spec: str) -> StructType:
    """A nullable schema from ``name type, name type, ...`` using the types above."""
    fields = []
    for item in spec.split(", "):
        name, type_name = item.split(" ", 1)
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)

WEB_EVENTS = columns(
    "id bigint, user_id double, sequence_number bigint, session_id string, "
    "created_at timestamp, ip_address string, city string, state string, postal_code string, "
    "browser string, traffic_source string, uri string, event_type string, ingestion_date date")

SHOPPERS = columns(
    "id bigint, first_name string, last_name string, email string, age bigint, gender string, "
    "state string, street_address string, postal_code string, city string, country string, "
    "latitude double, longitude double, traffic_source string, created_at timestamp, "
    "ingestion_date date")

CATALOG_PRODUCTS = columns(
    f"id bigint, cost {MONEY}, category string, name string, brand string, retail_price {MONEY}, "
    "department string, sku string, distribution_center_id bigint, ingestion_date date")

SHOP_ORDERS = columns(
    "order_id bigint, user_id bigint, status string, gender string, created_at timestamp, "
    "returned_at timestamp, shipped_at timestamp, delivered_at timestamp, num_of_item bigint")

ORDER_LINES = columns(
    "id bigint, order_id bigint, user_id bigint, product_id bigint, inventory_item_id bigint, "
    "status string, created_at timestamp, shipped_at timestamp, delivered_at timestamp, "
    f"returned_at timestamp, sale_price {MONEY}")

STOCK_UNITS = columns(
    "id bigint, product_id bigint, created_at timestamp, sold_at timestamp, "
    f"cost {MONEY}, product_category string, product_name string, product_brand string, "
    f"product_retail_price {MONEY}, product_department string, product_sku string, "
    "product_distribution_center_id bigint")

FULFILLMENT_CENTERS = columns(
    "id bigint, name string, latitude double, longitude double")

PURCHASE_LINKS = columns("order_id bigint, event_id bigint, session_id string, ingestion_date date")

LANDED = {
    "web_events": WEB_EVENTS,
    "shoppers": SHOPPERS,
    "catalog_products": CATALOG_PRODUCTS,
    "shop_orders": SHOP_ORDERS,
    "order_lines": ORDER_LINES,
    "stock_units": STOCK_UNITS,
    "fulfillment_centers": FULFILLMENT_CENTERS,
    "purchase_links": PURCHASE_LINKS,
}


def declared(spec: list[tuple[str, str, bool, str]]) -> StructType:
    """A gold schema: (name, type, required, description) per column."""
    return StructType([StructField(n, _TYPES[t], not required, {"comment": d})
                       for n, t, required, d in spec])


GOLD = {
    "dim_date": declared([
        ("date_sk", "bigint", True, "Day as yyyymmdd"), ("full_date", "date", True, "Calendar day"),
        ("year", "bigint", True, "Year"), ("month", "bigint", True, "Month 1-12"),
        ("month_name", "string", True, "Month name"), ("day_of_month", "bigint", True, "Day 1-31"),
        ("day_of_week", "bigint", True, "Day of week, Sunday is 1"),
        ("day_name", "string", True, "Day name"), ("quarter", "bigint", True, "Quarter 1-4"),
        ("week_of_year", "bigint", True, "Week 0-53, weeks start on Sunday"),
        ("is_weekend", "boolean", True, "Saturday or Sunday"),
        ("holiday_name", "string", False, "Holiday, if any")]),
    "dim_time": declared([
        ("time_sk", "bigint", True, "Second of day as hhmmss"), ("full_time", "string", True, "HH:mm:ss"),
        ("hour", "bigint", True, "Hour 0-23"), ("minute", "bigint", True, "Minute 0-59"),
        ("second", "bigint", True, "Second 0-59"), ("ampm", "string", True, "AM or PM"),
        ("time_bucket", "string", False, "Night, Morning, Afternoon or Evening")]),
    "dim_browser": declared([("browser_key", "string", True, "Hash key"),
                             ("browser_name", "string", False, "Browser as seen")]),
    "dim_event_type": declared([("event_type_key", "string", True, "Hash key"),
                                ("event_type", "string", False, "Event type")]),
    "dim_location": declared([
        ("location_key", "string", True, "Hash key of city, state, postal code"),
        ("city", "string", False, "City"), ("state", "string", False, "State"),
        ("postal_code", "string", False, "Postal code"), ("country", "string", False, "Country"),
        ("latitude", "double", False, "Latitude"), ("longitude", "double", False, "Longitude")]),
    "dim_page": declared([("page_key", "string", False, "Hash key"),
                          ("page_url", "string", False, "Page path"),
                          ("created_at", "timestamp", False, "Build time")]),
    "dim_users": declared([
        ("user_key", "string", True, "Hash key of account and version start"),
        ("user_id", "bigint", False, "Account id"), ("gender", "string", False, "Gender"),
        ("age", "bigint", False, "Age"), ("city", "string", False, "City"),
        ("state", "string", False, "State"), ("country", "string", False, "Country"),
        ("traffic_source", "string", False, "Acquisition source"),
        ("effective_from", "date", False, "First day of the version"),
        ("effective_to", "date", False, "Day after the version ends; NULL while current"),
        ("is_current", "boolean", False, "Version is current")]),
}
