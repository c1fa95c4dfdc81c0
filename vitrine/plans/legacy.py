"""Earlier normalizations and the order-header validation, kept for comparison runs."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions import flag, whole_number
from vitrine.operators.dedupe import any_per_key
from vitrine.operators.validation import with_flags
from vitrine.plans.silver import as_of_column

# Order statuses and genders the header validation accepts, compared exactly.
KNOWN_STATUSES = ("Processing", "Shipped", "Complete", "Cancelled", "Returned")
KNOWN_GENDERS = ("F", "M")


def _trim_lower(c: str) -> Column:
    return F.lower(F.trim(F.col(c)))


def normalize_events(events: DataFrame) -> DataFrame:
    """Trim and lower-case text fields, default user and city, add date, hour and mobile flag."""
    browser = _trim_lower("browser")
    return events.select(
        "id",
        F.coalesce(whole_number("user_id"), F.lit(0).cast("bigint")).alias("user_id"),
        "sequence_number", "session_id", "created_at", "ip_address",
        F.coalesce("city", F.lit("Unknown")).alias("city"),
        "state", "postal_code",
        browser.alias("browser"),
        _trim_lower("traffic_source").alias("traffic_source"),
        _trim_lower("uri").alias("uri"),
        _trim_lower("event_type").alias("event_type"),
        "ingestion_date",
        F.to_date("created_at").alias("event_date"),
        F.hour("created_at").cast("int").alias("event_hour"),
        flag(browser.contains("mobile")).cast("int").alias("is_mobile"))


def normalize_users(users: DataFrame) -> DataFrame:
    """All account columns, city defaulted, plus full name and signup date."""
    cols = [F.coalesce("city", F.lit("Unknown")).alias("city") if c == "city" else F.col(c)
            for c in users.columns]
    return users.select(*cols,
                        F.concat("first_name", F.lit(" "), "last_name").alias("full_name"),
                        F.to_date("created_at").alias("created_date"))


def normalize_inventory(units: DataFrame) -> DataFrame:
    """Trim and lower-case category, department and SKU; blank names and brands get defaults."""
    def blank_default(c: str, default: str) -> Column:
        return F.coalesce(F.nullif(F.trim(F.col(c)), F.lit("")), F.lit(default))

    replaced = {
        "product_category": _trim_lower("product_category"),
        "product_department": _trim_lower("product_department"),
        "product_sku": _trim_lower("product_sku"),
        "product_name": blank_default("product_name", "Unknown Product"),
        "product_brand": blank_default("product_brand", "Unknown Brand"),
    }
    return units.select(*[replaced[c].alias(c) if c in replaced else F.col(c)
                          for c in units.columns])


ORDER_FLAGS = ("valid_order_id", "valid_user_id", "valid_created_at", "known_status",
               "known_gender", "valid_item_count", "valid_shipped", "valid_delivered",
               "valid_returned")


def validate_orders(orders: DataFrame, as_of: dt.datetime | str | None = None,
                    statuses: Sequence[str] = KNOWN_STATUSES,
                    genders: Sequence[str] = KNOWN_GENDERS) -> DataFrame:
    """One row per (order_id, created_at) with nine rule flags and ``passes_all``."""
    chosen = any_per_key(orders, ["order_id", "created_at"])
    c = F.col
    rules = {
        "valid_order_id": flag(c("order_id") > 0),
        "valid_user_id": flag(c("user_id") > 0),
        "valid_created_at": flag(c("created_at") <= as_of_column(as_of)),
        "known_status": flag(c("status").isin(*statuses)),
        "known_gender": flag(c("gender").isin(*genders)),
        "valid_item_count": flag(c("num_of_item") >= 0),
        "valid_shipped": flag(c("shipped_at").isNull()
                              | (c("created_at").isNotNull() & (c("shipped_at") >= c("created_at")))),
        "valid_delivered": flag(c("delivered_at").isNull() | c("shipped_at").isNull()
                                | (c("delivered_at") >= c("shipped_at"))),
        "valid_returned": flag(c("returned_at").isNull() | c("delivered_at").isNull()
                               | (c("returned_at") >= c("delivered_at"))),
    }
    return with_flags(chosen, rules).select("order_id", "created_at", *ORDER_FLAGS, "passes_all")
