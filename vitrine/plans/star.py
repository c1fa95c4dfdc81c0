"""Build and write the whole star schema from the silver tables.

The silver inputs are written once and read back, so every dimension and
fact reads stored tables instead of recomputing the cleaning; each gold table
is then written as a new version, which replaces the previous one only once
it is committed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.plans import dimensions, facts, sessions, silver
from vitrine.sources.landed import latest_snapshot
from vitrine.schemas import GOLD
from vitrine.sources.tables import TableStore, create_table

GOLD_TABLES = ("dim_date", "dim_time", "dim_browser", "dim_event_type", "dim_location",
               "dim_page", "dim_users", "dim_products", "dim_order_status",
               "dim_traffic_source", "fact_events", "fact_sessions", "fact_order_items",
               "fact_orders")


def calendar_span(*dated: tuple[DataFrame, list[str]]) -> tuple[dt.date, dt.date]:
    """First and last UTC day over the timestamp columns of each table; two scalars per table."""
    lows, highs = [], []
    for df, cols in dated:
        times = F.array(*cols)
        lo, hi = df.agg(F.to_date(F.min(F.array_min(times))), F.to_date(F.max(F.array_max(times)))).first()
        if lo is not None:
            lows.append(lo)
            highs.append(hi)
    if not lows:
        raise ValueError("no dated rows to span a calendar")
    return min(lows), max(highs)


ORDER_TIMES = ["created_at", "shipped_at", "delivered_at", "returned_at"]


def fact_span(clean_events: DataFrame, orders: DataFrame, clean_items: DataFrame) -> tuple[dt.date, dt.date]:
    """First and last UTC day that a date key of any fact can name."""
    return calendar_span((clean_events, ["created_at"]), (facts.latest_orders(orders), ORDER_TIMES),
                         (clean_items, ["order_created_at"]))


def build_gold_star(spark: SparkSession, read_landed: Callable[[str], DataFrame],
                    store: TableStore, as_of, database: str | None = None) -> DataFrame:
    """Write the ten dimensions and four facts; returns table_name and row_count.

    Each table is declared with its schema if it is new, and then replaced. With
    ``database``, a view ``<database>.<table>`` names its current version.
    """
    web_events, shoppers = read_landed("web_events"), read_landed("shoppers")
    catalog, orders = read_landed("catalog_products"), read_landed("shop_orders")
    staged = {
        "stage_events": silver.silver_events_by_time(web_events, as_of),
        "stage_order_items": silver.silver_order_items(read_landed("order_lines")),
        "stage_users": silver.silver_users(latest_snapshot(shoppers), as_of),
        "stage_accounts": silver.choose_accounts(latest_snapshot(shoppers)),
        "stage_dim_users": dimensions.dim_users(shoppers, as_of),
        "stage_dim_products": dimensions.dim_products(catalog, as_of),
    }
    for name, df in staged.items():
        store.replace(name, df)
    clean, items = store.read("stage_events"), store.read("stage_order_items")
    users_clean, accounts = store.read("stage_users"), store.read("stage_accounts")
    user_hist, product_hist = store.read("stage_dim_users"), store.read("stage_dim_products")
    start, end = fact_span(clean, orders, items)
    gold = {
        "dim_date": dimensions.dim_date(spark, start, end),
        "dim_time": dimensions.dim_time(spark),
        "dim_browser": dimensions.dim_browser(clean),
        "dim_event_type": dimensions.dim_event_type(clean),
        "dim_location": dimensions.dim_location(clean, accounts),
        "dim_page": dimensions.dim_page(clean, as_of),
        "dim_users": user_hist,
        "dim_products": product_hist,
        "dim_order_status": dimensions.dim_order_status(orders, items),
        "dim_traffic_source": dimensions.dim_traffic_source(clean, users_clean),
        "fact_events": facts.fact_events(clean, user_hist),
        "fact_sessions": sessions.fact_sessions(clean),
        "fact_order_items": facts.fact_order_items(items, user_hist, product_hist, users_clean),
        "fact_orders": facts.fact_orders(orders, user_hist, items),
    }
    for name, schema in GOLD.items():
        create_table(store, name, schema)
    counts = []
    for name in GOLD_TABLES:
        written = store.replace(name, gold[name])
        counts.append((name, spark.read.parquet(written).count()))
        if database:
            store.publish(name, f"{database}.{name}")
    return spark.createDataFrame(counts, "table_name string, row_count bigint")
