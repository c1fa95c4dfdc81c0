"""Gold dimensions of the star schema.

Keys are deterministic hashes (``surrogate_key``), so facts can compute the
key of a one-part dimension from the value itself instead of joining.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions import surrogate_key, title_case
from vitrine.operators.dedupe import any_per_key, latest_per_key
from vitrine.operators.history import scd2
from vitrine.plans import silver
from vitrine.plans.sessions import normalized_place

USER_TRACKED = ("gender", "age", "city", "state", "country", "traffic_source")
PRODUCT_TRACKED = ("sku", "product_name", "brand_name", "product_category", "department",
                   "unit_cost", "retail_price", "dist_center_id", "is_profitable",
                   "absolute_markup")
TIME_BUCKETS = (("Night", 0), ("Morning", 6), ("Afternoon", 12), ("Evening", 18))


def dim_date(spark: SparkSession, start: dt.date, end: dt.date,
             holidays: DataFrame | None = None) -> DataFrame:
    """One row per day from ``start`` to ``end``; Sunday is day 1 and weeks start on Sunday.

    ``holidays`` is an optional (full_date, holiday_name) table.
    """
    days = (end - start).days + 1
    d = spark.range(max(days, 0)).select(F.date_add(F.lit(start), F.col("id").cast("int"))
                                          .alias("full_date"))
    out = d.select(
        (F.year("full_date") * 10000 + F.month("full_date") * 100 + F.dayofmonth("full_date"))
        .cast("bigint").alias("date_sk"),
        "full_date",
        F.year("full_date").cast("bigint").alias("year"),
        F.month("full_date").cast("bigint").alias("month"),
        F.date_format("full_date", "MMMM").alias("month_name"),
        F.dayofmonth("full_date").cast("bigint").alias("day_of_month"),
        F.dayofweek("full_date").cast("bigint").alias("day_of_week"),
        F.date_format("full_date", "EEEE").alias("day_name"),
        F.quarter("full_date").cast("bigint").alias("quarter"),
        ((F.dayofyear("full_date") + 7 - F.dayofweek("full_date")) / 7).cast("bigint")
        .alias("week_of_year"),
        F.dayofweek("full_date").isin(1, 7).alias("is_weekend"))
    if holidays is None:
        return out.withColumn("holiday_name", F.lit(None).cast("string"))
    names = holidays.groupBy("full_date").agg(F.min("holiday_name").alias("holiday_name"))
    return out.join(names, "full_date", "left").select(*out.columns, "holiday_name")


def dim_time(spark: SparkSession) -> DataFrame:
    """One row per second of the day, with AM/PM and a four-part day bucket."""
    s = spark.range(86400).select(
        (F.col("id") / 3600).cast("bigint").alias("hour"),
        ((F.col("id") % 3600) / 60).cast("bigint").alias("minute"),
        (F.col("id") % 60).alias("second"))
    bucket = None
    for name, first_hour in reversed(TIME_BUCKETS):
        cond = F.col("hour") >= first_hour
        bucket = F.when(cond, F.lit(name)) if bucket is None else bucket.when(cond, F.lit(name))
    return s.select(
        (F.col("hour") * 10000 + F.col("minute") * 100 + F.col("second")).alias("time_sk"),
        F.format_string("%02d:%02d:%02d", "hour", "minute", "second").alias("full_time"),
        "hour", "minute", "second",
        F.when(F.col("hour") < 12, "AM").otherwise("PM").alias("ampm"),
        bucket.alias("time_bucket"))


def _one_part(values: DataFrame, value: str, key_name: str, name: str | None = None) -> DataFrame:
    name = name or value
    distinct = values.select(F.col(value).alias(name)).distinct()
    return distinct.select(surrogate_key(name).alias(key_name), name)


def dim_browser(clean: DataFrame) -> DataFrame:
    return _one_part(clean, "browser", "browser_key", "browser_name")


def dim_event_type(clean: DataFrame) -> DataFrame:
    return _one_part(clean, "event_type", "event_type_key")


def dim_page(clean: DataFrame, as_of: dt.datetime | str | None = None) -> DataFrame:
    return (_one_part(clean, "uri", "page_key", "page_url")
            .withColumn("created_at", silver.as_of_column(as_of)))


def dim_order_status(orders: DataFrame, clean_items: DataFrame) -> DataFrame:
    statuses = (orders.select(title_case("status").alias("order_status"))
                .unionByName(clean_items.select(title_case("order_status").alias("order_status")))
                .filter(F.col("order_status").isNotNull()))
    return _one_part(statuses, "order_status", "order_status_key")


def dim_traffic_source(clean: DataFrame, clean_users: DataFrame) -> DataFrame:
    sources = (clean.select("traffic_source").unionByName(clean_users.select("traffic_source"))
               .filter(F.col("traffic_source").isNotNull()))
    return _one_part(sources, "traffic_source", "traffic_source_key")


def dim_location(clean: DataFrame, chosen_accounts: DataFrame) -> DataFrame:
    """Visitor and account locations keyed on normalized (city, state, postal code).

    Country and coordinates come from the lowest account id at the place. One
    aggregation over the union: ``min`` of an (id, attributes) struct, which
    is combined map-side.
    """
    place = [normalized_place(c).alias(c) for c in ("city", "state", "postal_code")]
    attrs = F.struct(F.col("id"), F.col("country"), F.col("latitude"), F.col("longitude"))
    visits = clean.select(*place, F.lit(None).cast(
        chosen_accounts.select(attrs.alias("a")).schema["a"].dataType).alias("__a"))
    homes = chosen_accounts.select(*place, attrs.alias("__a"))
    rolled = visits.unionByName(homes).groupBy("city", "state", "postal_code").agg(
        F.min("__a").alias("__a"))
    return rolled.select(
        surrogate_key("city", "state", "postal_code").alias("location_key"),
        "city", "state", "postal_code",
        F.col("__a.country").alias("country"),
        F.col("__a.latitude").alias("latitude"),
        F.col("__a.longitude").alias("longitude"))


def clean_user_snapshots(shoppers: DataFrame, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Every account snapshot cleaned as the silver account table, plus its ingestion_date."""
    chosen = latest_per_key(shoppers, ["id", "ingestion_date"], "created_at")
    return silver.clean_accounts(chosen, as_of, keep=("ingestion_date",))


def clean_product_snapshots(catalog: DataFrame,
                            as_of: dt.datetime | str | None = None) -> DataFrame:
    """Every catalog snapshot cleaned as the silver product table, plus its ingestion_date."""
    chosen = any_per_key(catalog, ["id", "ingestion_date"])
    return silver.clean_products(chosen, as_of, keep=("ingestion_date",))


def dim_users(shoppers: DataFrame, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Type 2 account history over every snapshot."""
    return scd2(clean_user_snapshots(shoppers, as_of), "user_id", USER_TRACKED,
                "ingestion_date", "user_key")


def dim_products(catalog: DataFrame, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Type 2 product history over every catalog snapshot."""
    return scd2(clean_product_snapshots(catalog, as_of), "product_id", PRODUCT_TRACKED,
                "ingestion_date", "product_key")
