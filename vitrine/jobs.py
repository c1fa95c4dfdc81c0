"""Jobs: each reads the landed tables under a root folder and returns one report.

Every job takes ``(spark, root)``, where ``root`` holds one Parquet table per
landed entity (``web_events.parquet``, ``shoppers.parquet``, ...). Jobs that
clean or report use the 2024 year-end close, ``YEAR_END``, as the cleaning
time so that reruns give the same answer; call the plan functions directly to
use another time.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators.history import extend_scd2, merge_upsert
from vitrine.operators.staging import materialize
from vitrine.plans import (approximate, baskets, behaviour, dimensions, facts, graph, increment,
                           legacy, models, monitoring, operations, quality, refresh, sales,
                           sessions, silver, snapshots, star)
from vitrine.runtime import use_utc, work_dir
from vitrine.sources.landed import latest_snapshot, read_landed, snapshot, snapshot_days
from vitrine.sources.landing import read_landed_day
from vitrine.sources.tables import TableStore
from vitrine.sources.writers import (export_parquet, read_export, read_partitioned,
                                     write_partitioned)

YEAR_END = "2025-01-01 00:00:00"
YEAR_END_DAY = dt.date(2025, 1, 1)


def _root_tag(root: str) -> str:
    """A stable folder name for job tables built from the landed data under ``root``."""
    return hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]


def _landed(spark: SparkSession, root: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_landed(spark, root, name)


# ---------------------------------------------------------------- silver inputs

def clean_events(spark: SparkSession, root: str) -> DataFrame:
    return silver.silver_events(_landed(spark, root, "web_events"), YEAR_END)


def clean_session_events(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned events with what sessions need, stored once for jobs that read them several times."""
    clean = clean_events(spark, root)
    return materialize(clean.select("session_id", "user_id", "event_type", *sessions.SESSION_ORDER,
                                    *[c for c in sessions.FIRST_EVENT_ATTRS if c not in sessions.SESSION_ORDER]))


def clean_order_items(spark: SparkSession, root: str) -> DataFrame:
    return silver.silver_order_items(_landed(spark, root, "order_lines"))


def clean_products(spark: SparkSession, root: str) -> DataFrame:
    return silver.silver_products(latest_snapshot(_landed(spark, root, "catalog_products")),
                                  YEAR_END)


def clean_users(spark: SparkSession, root: str) -> DataFrame:
    return silver.silver_users(latest_snapshot(_landed(spark, root, "shoppers")), YEAR_END)


def session_fact(spark: SparkSession, root: str) -> DataFrame:
    return sessions.fact_sessions(clean_events(spark, root))


# ---------------------------------------------------------------- silver tables

def silver_events(spark: SparkSession, root: str) -> DataFrame:
    return clean_events(spark, root)


def silver_event_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Write every landed event row the cleaned table drops to a quarantine table."""
    rejects = silver.silver_event_rejects(_landed(spark, root, "web_events"), YEAR_END)
    store = TableStore(spark, work_dir(spark, "silver_event_rejects", fresh=True))
    store.replace("event_quarantine", rejects)
    return store.read("event_quarantine")


def sample_events(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """A quick look: any ``n`` cleaned events (the limit is the point of this job)."""
    return clean_events(spark, root).limit(n)


def silver_order_items(spark: SparkSession, root: str) -> DataFrame:
    return clean_order_items(spark, root)


def silver_orders(spark: SparkSession, root: str) -> DataFrame:
    return silver.silver_orders(_landed(spark, root, "shop_orders"))


def silver_products(spark: SparkSession, root: str) -> DataFrame:
    return clean_products(spark, root)


def silver_users(spark: SparkSession, root: str) -> DataFrame:
    return clean_users(spark, root)


def silver_inventory_items(spark: SparkSession, root: str) -> DataFrame:
    return silver.silver_inventory_items(_landed(spark, root, "stock_units"))


def silver_distribution_centers(spark: SparkSession, root: str) -> DataFrame:
    return silver.silver_distribution_centers(_landed(spark, root, "fulfillment_centers"))


def quality_rule_counts(spark: SparkSession, root: str) -> DataFrame:
    return silver.event_quality_counts(_landed(spark, root, "web_events"), YEAR_END)


# ---------------------------------------------------------------- behaviour

def fact_sessions(spark: SparkSession, root: str) -> DataFrame:
    return session_fact(spark, root)


def conversion_by_source(spark: SparkSession, root: str) -> DataFrame:
    rolled = sessions.session_rollup(clean_events(spark, root))
    return behaviour.conversion_by_source(rolled)


def event_frequency(spark: SparkSession, root: str) -> DataFrame:
    return behaviour.event_frequency(clean_events(spark, root))


def actions_by_source(spark: SparkSession, root: str) -> DataFrame:
    return behaviour.actions_by_source(clean_events(spark, root))


def session_flows(spark: SparkSession, root: str) -> DataFrame:
    return behaviour.session_flows(clean_events(spark, root), max_steps=5)


def purchase_signals(spark: SparkSession, root: str) -> DataFrame:
    return behaviour.purchase_signals(clean_events(spark, root))


def purchase_sequences(spark: SparkSession, root: str) -> DataFrame:
    return behaviour.purchase_sequences(clean_events(spark, root), n=3)


def funnel(spark: SparkSession, root: str) -> DataFrame:
    return behaviour.funnel(clean_events(spark, root))


def session_engagement(spark: SparkSession, root: str) -> DataFrame:
    return behaviour.session_engagement(session_fact(spark, root))


def browser_engagement(spark: SparkSession, root: str) -> DataFrame:
    return behaviour.browser_engagement(session_fact(spark, root))


def page_transitions(spark: SparkSession, root: str) -> DataFrame:
    return behaviour.page_transitions(clean_events(spark, root))


def hourly_traffic(spark: SparkSession, root: str) -> DataFrame:
    clean = clean_session_events(spark, root)
    return behaviour.hourly_traffic(clean, sessions.session_rollup(clean))


def next_event_probabilities(spark: SparkSession, root: str) -> DataFrame:
    return behaviour.next_event_probabilities(clean_events(spark, root))


def cart_abandonment(spark: SparkSession, root: str) -> DataFrame:
    return behaviour.cart_abandonment(clean_events(spark, root))


def product_view_conversion(spark: SparkSession, root: str) -> DataFrame:
    return behaviour.product_view_conversion(clean_events(spark, root))


def purchase_attribution(spark: SparkSession, root: str) -> DataFrame:
    return behaviour.purchase_attribution(clean_events(spark, root))


# ---------------------------------------------------------------- dimensions

def clean_inventory(spark: SparkSession, root: str) -> DataFrame:
    return silver.silver_inventory_items(_landed(spark, root, "stock_units"))


def clean_centers(spark: SparkSession, root: str) -> DataFrame:
    return silver.silver_distribution_centers(_landed(spark, root, "fulfillment_centers"))


def user_history(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.dim_users(_landed(spark, root, "shoppers"), YEAR_END)


def product_history(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.dim_products(_landed(spark, root, "catalog_products"), YEAR_END)


def latest_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Accounts of the newest snapshot, one row per id, before cleaning."""
    return silver.choose_accounts(latest_snapshot(_landed(spark, root, "shoppers")))


def dim_browser(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.dim_browser(clean_events(spark, root))


def dim_event_type(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.dim_event_type(clean_events(spark, root))


def dim_page(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.dim_page(clean_events(spark, root), YEAR_END)


def dim_location(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.dim_location(clean_events(spark, root), latest_accounts(spark, root))


def dim_order_status(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.dim_order_status(_landed(spark, root, "shop_orders"),
                                       clean_order_items(spark, root))


def dim_traffic_source(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.dim_traffic_source(clean_events(spark, root), clean_users(spark, root))


def dim_users(spark: SparkSession, root: str) -> DataFrame:
    return user_history(spark, root)


def dim_products(spark: SparkSession, root: str) -> DataFrame:
    return product_history(spark, root)


def dim_users_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Build the account history without the newest snapshot, store it, then extend
    the stored history with that snapshot and store the result."""
    shoppers = _landed(spark, root, "shoppers")
    days = snapshot_days(shoppers)
    if len(days) < 2:
        raise ValueError("extending a history needs at least two account snapshots")
    older = shoppers.filter(shoppers["ingestion_date"] < days[-1])
    store = TableStore(spark, work_dir(spark, "dim_users_incremental", fresh=True))
    store.replace("dim_users", dimensions.dim_users(older, YEAR_END))
    newest = silver.silver_users(snapshot(shoppers, days[-1]), YEAR_END)
    extended = extend_scd2(store.read("dim_users"), newest, "user_id",
                           dimensions.USER_TRACKED, days[-1], "user_key")
    store.replace("dim_users", extended)
    return store.read("dim_users")


# ---------------------------------------------------------------- facts

def fact_events(spark: SparkSession, root: str) -> DataFrame:
    return facts.fact_events(clean_events(spark, root), user_history(spark, root))


def fact_order_items(spark: SparkSession, root: str) -> DataFrame:
    return facts.fact_order_items(clean_order_items(spark, root), user_history(spark, root),
                                  product_history(spark, root), clean_users(spark, root))


def fact_orders(spark: SparkSession, root: str) -> DataFrame:
    return facts.fact_orders(_landed(spark, root, "shop_orders"), user_history(spark, root),
                             clean_order_items(spark, root))


# ---------------------------------------------------------------- merges

def _merge_latest(spark: SparkSession, root: str, table: str, job: str, clean, key: str) -> DataFrame:
    landed = _landed(spark, root, table)
    days = snapshot_days(landed)
    if len(days) < 2:
        raise ValueError(f"merging needs at least two {table} snapshots")
    store = TableStore(spark, work_dir(spark, job, fresh=True))
    store.replace("target", clean(snapshot(landed, days[-2]), YEAR_END))
    changes = clean(snapshot(landed, days[-1]), YEAR_END)
    store.replace("target", merge_upsert(store.read("target"), changes, [key]))
    return store.read("target")


def merge_upsert_users(spark: SparkSession, root: str) -> DataFrame:
    """Apply the newest account snapshot to the table cleaned from the one before."""
    return _merge_latest(spark, root, "shoppers", "merge_upsert_users", silver.silver_users,
                         "user_id")


def merge_upsert_products(spark: SparkSession, root: str) -> DataFrame:
    """Apply the newest catalog snapshot to the table cleaned from the one before."""
    return _merge_latest(spark, root, "catalog_products", "merge_upsert_products",
                         silver.silver_products, "product_id")


# ---------------------------------------------------------------- sales

def top_products(spark: SparkSession, root: str) -> DataFrame:
    return sales.top_products(clean_order_items(spark, root), clean_products(spark, root), k=10)


def top_products_by_category(spark: SparkSession, root: str) -> DataFrame:
    return sales.top_products_by_category(clean_order_items(spark, root),
                                          clean_products(spark, root), k=3)


def buyer_profiles(spark: SparkSession, root: str) -> DataFrame:
    return sales.buyer_profiles(clean_order_items(spark, root), clean_users(spark, root),
                                clean_products(spark, root))


def sales_by_attribute(spark: SparkSession, root: str) -> DataFrame:
    return sales.sales_by_attribute(clean_order_items(spark, root), clean_products(spark, root))


def customer_value(spark: SparkSession, root: str) -> DataFrame:
    return sales.customer_value(clean_order_items(spark, root), clean_users(spark, root))


def signup_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return sales.signup_cohort_retention(clean_order_items(spark, root), clean_users(spark, root))


def returns_by_category(spark: SparkSession, root: str) -> DataFrame:
    return sales.returns_by_category(clean_order_items(spark, root), clean_products(spark, root))


def conversion_by_location(spark: SparkSession, root: str) -> DataFrame:
    return sales.conversion_by_location(clean_events(spark, root),
                                        clean_order_items(spark, root), clean_users(spark, root))


def daily_kpis(spark: SparkSession, root: str) -> DataFrame:
    clean = clean_session_events(spark, root)
    return sales.daily_kpis(sessions.session_rollup(clean), clean,
                            facts.latest_orders(_landed(spark, root, "shop_orders")),
                            clean_order_items(spark, root))


def price_change_effect(spark: SparkSession, root: str) -> DataFrame:
    return sales.price_change_effect(clean_order_items(spark, root), _landed(spark, root, "catalog_products"),
                                     YEAR_END_DAY - dt.timedelta(days=1))


def session_revenue(spark: SparkSession, root: str) -> DataFrame:
    visits = materialize(session_fact(spark, root).select("session_id", "traffic_source"))
    return sales.session_revenue(visits, _landed(spark, root, "purchase_links"), clean_order_items(spark, root))


def bought_together(spark: SparkSession, root: str) -> DataFrame:
    return baskets.bought_together(clean_order_items(spark, root))


def product_recommendations(spark: SparkSession, root: str, target: str | None = None,
                            until: dt.date = dt.date(2024, 10, 1)) -> DataFrame:
    """Ten new products for every buyer, learned from sales before ``until``; the model is stored in ``target``."""
    sold = sales.sales_rows(clean_order_items(spark, root)).filter(F.col("order_created_at") < F.lit(until))
    bought = materialize(sold.select("user_id", "product_id").distinct())
    folder = target or f"{work_dir(spark, 'models', fresh=True)}/product_recommendations"
    baskets.train_recommendations(bought, folder)
    return baskets.recommend(bought, folder)


# ---------------------------------------------------------------- operations

def inventory_aging(spark: SparkSession, root: str) -> DataFrame:
    return operations.inventory_aging(clean_inventory(spark, root), YEAR_END)


def stock_turnover(spark: SparkSession, root: str) -> DataFrame:
    return operations.stock_turnover(clean_inventory(spark, root))


def center_sales(spark: SparkSession, root: str) -> DataFrame:
    return operations.center_sales(clean_inventory(spark, root), clean_centers(spark, root))


def fulfillment_kpis(spark: SparkSession, root: str) -> DataFrame:
    return operations.fulfillment_kpis(_landed(spark, root, "shop_orders"))


def order_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return operations.order_reconciliation(_landed(spark, root, "shop_orders"),
                                           clean_order_items(spark, root))


# ---------------------------------------------------------------- quality

def duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    reports = [quality.duplicate_report(name, _landed(spark, root, name), keys)
               for name, keys in quality.NATURAL_KEYS.items()]
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def orphan_references(spark: SparkSession, root: str) -> DataFrame:
    names = {t for rel in quality.RELATIONS for t in (rel[0], rel[2])}
    return quality.orphan_references({n: _landed(spark, root, n) for n in names})


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.late_arrival_report(_landed(spark, root, "web_events"))


def monitor_landings(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.monitor_landings(_landed(spark, root, "web_events"), YEAR_END)


def snapshot_changes(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Store what each account and catalog snapshot changed, with the new rows, and list the changes."""
    store = TableStore(spark, target or work_dir(spark, "snapshot_changes", fresh=True))
    listed = []
    for entity in ("shoppers", "catalog_products"):
        store.replace(f"{entity}_changes", snapshots.snapshot_changes(_landed(spark, root, entity)))
        listed.append(store.read(f"{entity}_changes").select(
            F.lit(entity).alias("entity"), "snapshot_date", "id", "change", "changed_columns"))
    return listed[0].unionByName(listed[1])


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    """The calendar: every day from the first to the last that a fact refers to."""
    start, end = star.fact_span(clean_events(spark, root), _landed(spark, root, "shop_orders"),
                                clean_order_items(spark, root))
    return dimensions.dim_date(spark, start, end)


# Columns declared NOT NULL in the gold dimension schemas.
GOLD_NOT_NULL = {
    "dim_date": ("date_sk", "full_date", "year", "month", "month_name", "day_of_month",
                 "day_of_week", "day_name", "quarter", "week_of_year", "is_weekend"),
    "dim_time": ("time_sk", "full_time", "hour", "minute", "second", "ampm"),
    "dim_browser": ("browser_key",),
    "dim_event_type": ("event_type_key",),
    "dim_location": ("location_key",),
    "dim_page": (),
    "dim_users": ("user_key",),
}


def gold_dimensions(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    clean = materialize(clean_events(spark, root).select(
        "created_at", "browser", "event_type", "traffic_source", "uri", "city", "state", "postal_code"))
    span = star.fact_span(clean, _landed(spark, root, "shop_orders"), clean_order_items(spark, root))
    return {
        "dim_date": dimensions.dim_date(spark, *span),
        "dim_time": dimensions.dim_time(spark),
        "dim_browser": dimensions.dim_browser(clean),
        "dim_event_type": dimensions.dim_event_type(clean),
        "dim_location": dimensions.dim_location(clean, latest_accounts(spark, root)),
        "dim_page": dimensions.dim_page(clean, YEAR_END),
        "dim_users": user_history(spark, root),
        "dim_products": product_history(spark, root),
        "dim_order_status": dimensions.dim_order_status(_landed(spark, root, "shop_orders"),
                                                        clean_order_items(spark, root)),
        "dim_traffic_source": dimensions.dim_traffic_source(clean, clean_users(spark, root)),
    }


def check_gold_constraints(spark: SparkSession, root: str) -> DataFrame:
    dims = gold_dimensions(spark, root)
    checks = [quality.check_constraints(name, dims[name], cols)
              for name, cols in GOLD_NOT_NULL.items()]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


# ---------------------------------------------------------------- earlier normalizations

def normalize_events(spark: SparkSession, root: str) -> DataFrame:
    return legacy.normalize_events(_landed(spark, root, "web_events"))


def normalize_users(spark: SparkSession, root: str) -> DataFrame:
    return legacy.normalize_users(_landed(spark, root, "shoppers"))


def normalize_inventory(spark: SparkSession, root: str) -> DataFrame:
    return legacy.normalize_inventory(_landed(spark, root, "stock_units"))


def validate_orders(spark: SparkSession, root: str) -> DataFrame:
    """Flag every deduplicated order header; failing ones go to a quarantine table."""
    flagged = legacy.validate_orders(_landed(spark, root, "shop_orders"), YEAR_END)
    store = TableStore(spark, work_dir(spark, "validate_orders", fresh=True))
    store.replace("validated_orders", flagged)
    checked = store.read("validated_orders")
    store.replace("order_quarantine", checked.filter(~checked["passes_all"]))
    return checked


# ---------------------------------------------------------------- approximate

def approx_daily_visitors(spark: SparkSession, root: str) -> DataFrame:
    return approximate.approx_daily_visitors(clean_events(spark, root))


def approx_session_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approximate.approx_session_duration_quantiles(session_fact(spark, root))


def approx_top_pages(spark: SparkSession, root: str) -> DataFrame:
    return approximate.approx_top_pages(clean_events(spark, root))


def approx_distinct_buyers_by_category(spark: SparkSession, root: str) -> DataFrame:
    return approximate.approx_distinct_buyers_by_category(clean_order_items(spark, root),
                                                          clean_products(spark, root))


# ---------------------------------------------------------------- orchestration

def refresh_silver(spark: SparkSession, root: str, target: str | None = None,
                   run_date: dt.date = YEAR_END_DAY, as_of: str = YEAR_END,
                   database: str | None = None) -> DataFrame:
    """Refresh the five daily silver tables in the folder ``target`` for ``run_date``.

    Without a ``target`` they go to the session's work folder, where only this
    session finds them. With ``database``, views in it name the current tables.
    """
    store = TableStore(spark, target or work_dir(spark, f"silver/{_root_tag(root)}"))
    return refresh.refresh_silver(spark, lambda name: _landed(spark, root, name), store,
                                  run_date, as_of, database=database)


def build_gold_star(spark: SparkSession, root: str, target: str | None = None,
                    as_of: str = YEAR_END, database: str | None = None) -> DataFrame:
    """Write the fourteen gold tables to ``target``; ``target`` and ``database`` as in ``refresh_silver``."""
    store = TableStore(spark, target or work_dir(spark, f"gold/{_root_tag(root)}"))
    return star.build_gold_star(spark, lambda name: _landed(spark, root, name), store, as_of, database)


def load_gold_increment(spark: SparkSession, root: str, target: str | None = None,
                        load_date: dt.date = dt.date(2024, 12, 1)) -> DataFrame:
    """Merge the rows landed since ``load_date`` into the fact tables in ``target``; counts what changed.

    A ``target`` without tables gets those of all earlier rows first. Orders and
    their items carry no landing day, so their creation time counts.
    """
    folder = target or work_dir(spark, "gold_increment", fresh=True)
    gold = increment.GoldFacts(spark, folder, YEAR_END, materialize(user_history(spark, root)),
                               materialize(product_history(spark, root)), materialize(clean_users(spark, root)))
    tables = [(_landed(spark, root, name), F.col(day)) for name, day in (
        ("web_events", "ingestion_date"), ("shop_orders", "created_at"), ("order_lines", "created_at"))]
    if not gold.store.exists("fact_orders"):
        gold.load(*[df.filter(day < F.lit(load_date)) for df, day in tables])
    return gold.load(*[df.filter(day >= F.lit(load_date)) for df, day in tables])


# ---------------------------------------------------------------- reads and writes

def read_day_snapshot(spark: SparkSession, root: str, entity: str = "shoppers",
                      day: str = "2024-07-01") -> DataFrame:
    """Replay one landed day of one entity (by default the mid-year account snapshot)."""
    return read_landed_day(_landed(spark, root, entity), entity, day)


def export_events_parquet(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Export the cleaned events as Snappy Parquet below ``target`` and read the export back."""
    folder = f"{target or work_dir(spark, 'exports') + '/' + _root_tag(root)}/events"
    export_parquet(clean_events(spark, root), folder, compression="snappy")
    return read_export(spark, folder)


def write_events_partitioned(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the cleaned events below ``target`` by event date, clustered by session, and read them back."""
    folder = f"{target or work_dir(spark, 'partitioned') + '/' + _root_tag(root)}/events"
    dated = clean_events(spark, root).withColumn("event_date", F.to_date("created_at"))
    write_partitioned(dated, folder, "event_date", ["session_id"],
                      ["sequence_number", "created_at", "id"])
    back = read_partitioned(spark, folder, "event_date")
    return back.select(*dated.columns)


# ---------------------------------------------------------------- graph and models

def page_rank_navigation(spark: SparkSession, root: str) -> DataFrame:
    return graph.page_rank(clean_events(spark, root))


def purchase_propensity(spark: SparkSession, root: str) -> DataFrame:
    path = f"{work_dir(spark, 'models', fresh=True)}/purchase_propensity"
    return models.purchase_propensity(clean_session_events(spark, root), path)


def return_risk(spark: SparkSession, root: str) -> DataFrame:
    path = f"{work_dir(spark, 'models', fresh=True)}/return_risk"
    return models.return_risk(clean_order_items(spark, root), clean_products(spark, root),
                              clean_users(spark, root), path)


def customer_segments(spark: SparkSession, root: str) -> DataFrame:
    path = f"{work_dir(spark, 'models', fresh=True)}/customer_segments"
    return models.customer_segments(clean_order_items(spark, root), YEAR_END, path)
