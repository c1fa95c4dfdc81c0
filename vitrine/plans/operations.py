"""Stock, fulfillment and order reconciliation reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions import title_case
from vitrine.plans.behaviour import ratio
from vitrine.plans.facts import latest_orders
from vitrine.plans.silver import as_of_column

ORDER_STATUSES = ("Processing", "Shipped", "Complete", "Cancelled", "Returned")


def inventory_aging(units: DataFrame, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Unsold units per center and category with their mean and oldest age in days."""
    age = (F.unix_micros(as_of_column(as_of)) - F.unix_micros("created_at")) / F.lit(86_400e6)
    return (units.filter(F.col("sold_at").isNull())
            .groupBy("dist_center_id", "product_category")
            .agg(F.count(F.lit(1)).alias("units_in_stock"),
                 F.avg(age).alias("mean_age_days"),
                 F.max(age).alias("max_age_days"),
                 F.sum("unit_cost").alias("stock_value")))


def stock_turnover(units: DataFrame) -> DataFrame:
    """Per center and category: sold units, mean and longest days from stock to sale.

    Days are fractional; units with no creation time count in ``units_sold``
    only. Revenue at list price sums valid prices of sold units.
    """
    days = (F.unix_micros("sold_at") - F.unix_micros("created_at")) / F.lit(86_400e6)
    return (units.filter(F.col("sold_at").isNotNull())
            .groupBy("dist_center_id", "product_category")
            .agg(F.count(F.lit(1)).alias("units_sold"),
                 F.avg(days).alias("mean_days_to_sell"),
                 F.max(days).alias("max_days_to_sell"),
                 F.sum(F.when(F.col("is_price_valid"), F.col("retail_price")))
                 .alias("sold_list_value")))


def center_sales(units: DataFrame, centers: DataFrame) -> DataFrame:
    """Per center: units sold and in stock, sell-through and sold value at list price.

    Units are aggregated per center first; only the per-center rows meet the
    (small, fixed) center table.
    """
    per = units.groupBy("dist_center_id").agg(
        F.count_if(F.col("sold_at").isNotNull()).alias("units_sold"),
        F.count_if(F.col("sold_at").isNull()).alias("units_in_stock"),
        F.count(F.lit(1)).alias("__units"),
        F.sum(F.when(F.col("sold_at").isNotNull() & F.col("is_price_valid"),
                     F.col("retail_price"))).alias("sold_list_value"))
    names = centers.select(F.col("dist_center_id").alias("__cid"), "clean_center_name",
                           "state_code")
    joined = per.join(names, per["dist_center_id"] == names["__cid"], "left")
    return joined.select("dist_center_id", "clean_center_name", "state_code", "units_sold",
                         "units_in_stock", ratio("units_sold", "__units").alias("sell_through"),
                         "sold_list_value")


def _hours_after_creation(end: str):
    return (F.unix_micros(end) - F.unix_micros("created_at")) / F.lit(3_600e6)


def fulfillment_kpis(orders: DataFrame) -> DataFrame:
    """Per UTC month: orders by status, mean hours to ship and deliver, return rate."""
    headers = latest_orders(orders).filter(F.col("created_at").isNotNull()).withColumn(
        "status", title_case("status"))
    return (headers.groupBy(F.trunc(F.to_date("created_at"), "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 *[F.count_if(F.col("status") == s).alias(s.lower()) for s in ORDER_STATUSES],
                 F.avg(_hours_after_creation("shipped_at")).alias("mean_hours_to_ship"),
                 F.avg(_hours_after_creation("delivered_at")).alias("mean_hours_to_deliver"),
                 F.count_if(F.col("returned_at").isNotNull()).alias("__returned"),
                 F.count_if(F.col("delivered_at").isNotNull()).alias("__delivered"))
            .withColumn("return_rate", ratio("__returned", "__delivered"))
            .drop("__returned", "__delivered"))


def order_reconciliation(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Headers against their items: declared vs found counts, buyer and status agreement."""
    headers = latest_orders(orders).select(
        F.col("order_id").alias("__hid"), F.col("user_id").alias("__h_user"),
        title_case("status").alias("__h_status"), F.col("num_of_item").alias("declared_items"))
    item_side = items.join(headers.select("__hid", "__h_user", "__h_status"),
                           items["order_id"] == F.col("__hid"), "left")
    per = item_side.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("found_items"),
        F.sum("item_sale_price").alias("item_value"),
        F.count_if(F.col("__hid").isNotNull() & (F.col("user_id") != F.col("__h_user")))
        .alias("buyer_mismatch_items"),
        F.count_if(F.col("__hid").isNotNull()
                   & ~F.col("order_status").eqNullSafe(F.col("__h_status")))
        .alias("status_mismatch_items"))
    both = per.join(headers, per["order_id"] == headers["__hid"], "full")
    found = F.coalesce("found_items", F.lit(0)).cast("bigint")
    buyer = F.coalesce("buyer_mismatch_items", F.lit(0)).cast("bigint")
    status = F.coalesce("status_mismatch_items", F.lit(0)).cast("bigint")
    has_header = F.col("__hid").isNotNull()
    return both.select(
        F.coalesce("order_id", "__hid").alias("order_id"), "declared_items",
        found.alias("found_items"), "item_value",
        buyer.alias("buyer_mismatch_items"), status.alias("status_mismatch_items"),
        has_header.alias("has_header"),
        (has_header & F.coalesce(F.col("declared_items") == found, F.lit(False))
         & (buyer == 0) & (status == 0)).alias("is_consistent"))
