"""Gold facts: events, sessions, order items and orders.

One-part dimension keys are computed from the values (the keys are
deterministic hashes), so only the type 2 dimensions are joined, each as an
equi-join on the business key with the validity range as a residual
condition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions import surrogate_key, title_case
from vitrine.operators.dedupe import latest_per_key
from vitrine.operators.lookup import lookup_version
from vitrine.plans.behaviour import PRODUCT_PATH
from vitrine.plans.sessions import date_sk, location_key, time_sk, whole_seconds_between


def product_from_path(uri: Column) -> Column:
    """The product id of a path exactly ``/product/<digits>``, else NULL."""
    return F.when(uri.rlike(PRODUCT_PATH),
                  F.regexp_extract(uri, PRODUCT_PATH, 1).try_cast("bigint"))


def _nullable_key(value: Column) -> Column:
    return F.when(value.isNotNull(), surrogate_key(value))


def fact_events(clean: DataFrame, users: DataFrame) -> DataFrame:
    """One row per cleaned event, keyed to its dimensions; the row count is kept."""
    return event_keys(versioned_events(clean, users))


def versioned_events(clean: DataFrame, users: DataFrame) -> DataFrame:
    """What the event fact is made from: events with ``user_from``, the start of their account version."""
    staged = clean.select(
        F.col("id").alias("event_id"), "created_at", "user_id", "session_id",
        "event_type", "traffic_source", "uri", "browser", "city", "state", "postal_code")
    return lookup_version(staged, users.withColumn("user_from", F.col("effective_from")), "user_id",
                          F.to_date("created_at"), ["user_from"], skip=F.col("user_id") == 0)


def event_keys(versioned: DataFrame, *keep: str) -> DataFrame:
    """The event fact's columns, and ``keep``; its hashed keys take more room than the values they come from."""
    return versioned.select(
        "event_id", "created_at",
        date_sk("created_at").alias("date_sk"), time_sk("created_at").alias("time_sk"), "user_id",
        F.when(F.col("user_from").isNotNull(), surrogate_key("user_id", "user_from")).alias("user_key"), "session_id",
        surrogate_key("event_type").alias("event_type_key"),
        surrogate_key("traffic_source").alias("traffic_source_key"),
        surrogate_key("uri").alias("page_key"),
        surrogate_key("browser").alias("browser_key"),
        location_key("city", "state", "postal_code").alias("location_key"),
        product_from_path(F.col("uri")).alias("product_id"), *keep)


def _money_diff(a: Column, b: Column) -> Column:
    return (a.cast("decimal(37,9)") - b.cast("decimal(37,9)")).cast("decimal(38,9)")


def fact_order_items(items: DataFrame, users: DataFrame, products: DataFrame,
                     clean_users: DataFrame) -> DataFrame:
    """One row per order item with price, cost, margin and the buyer's location."""
    buyers = clean_users.select(
        F.col("user_id").alias("__buyer"),
        location_key("city", "state", "zip_code").alias("location_key"))
    with_place = items.join(buyers, items["user_id"] == buyers["__buyer"], "left").drop("__buyer")
    day = F.to_date("order_created_at")
    with_user = lookup_version(with_place, users, "user_id", day, ["user_key"])
    with_product = lookup_version(with_user, products, "product_id", day,
                                  ["product_key", "unit_cost"])
    return with_product.select(
        "order_item_id", "order_id", "user_id", "product_id",
        date_sk("order_created_at").alias("date_sk"), time_sk("order_created_at").alias("time_sk"),
        "user_key", "product_key",
        _nullable_key(F.col("order_status")).alias("order_status_key"),
        "location_key",
        F.col("item_sale_price").alias("sale_price"),
        "unit_cost",
        _money_diff(F.col("item_sale_price"), F.col("unit_cost")).alias("margin"),
        "was_returned")


def latest_orders(orders: DataFrame) -> DataFrame:
    """One header per order: latest created_at (NULL last), then the tie-break."""
    return latest_per_key(orders, ["order_id"], "created_at")


def fact_orders(orders: DataFrame, users: DataFrame, clean_items: DataFrame) -> DataFrame:
    """One row per order with role-playing dates, item count and fulfillment seconds."""
    headers = latest_orders(orders)
    counts = clean_items.groupBy(F.col("order_id").alias("__order")).agg(
        F.count(F.lit(1)).alias("__items"))
    counted = headers.join(counts, headers["order_id"] == counts["__order"], "left")
    keyed = lookup_version(counted, users, "user_id", F.to_date("created_at"), ["user_key"])
    created = F.col("created_at")
    return keyed.select(
        "order_id", "user_id", "user_key",
        _nullable_key(title_case("status")).alias("order_status_key"),
        date_sk("created_at").alias("created_date_sk"),
        date_sk("shipped_at").alias("shipped_date_sk"),
        date_sk("delivered_at").alias("delivered_date_sk"),
        date_sk("returned_at").alias("returned_date_sk"),
        "num_of_item",
        F.coalesce("__items", F.lit(0)).cast("bigint").alias("item_count"),
        whole_seconds_between(created, F.col("shipped_at")).alias("seconds_to_ship"),
        whole_seconds_between(created, F.col("delivered_at")).alias("seconds_to_deliver"),
        whole_seconds_between(created, F.col("returned_at")).alias("seconds_to_return"))
