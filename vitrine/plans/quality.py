"""Data-quality reports over the landed tables and the gold dimensions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions import whole_number
from vitrine.plans.behaviour import ratio

# Natural keys of the landed tables.
NATURAL_KEYS = {
    "web_events": ("id", "created_at"),
    "shoppers": ("id", "ingestion_date"),
    "catalog_products": ("id", "ingestion_date"),
    "shop_orders": ("order_id",),
    "order_lines": ("id",),
    "stock_units": ("id",),
    "fulfillment_centers": ("id",),
}

# Relations between landed tables: (child table, child column, parent table, parent column).
RELATIONS = (
    ("order_lines", "order_id", "shop_orders", "order_id"),
    ("order_lines", "user_id", "shoppers", "id"),
    ("order_lines", "product_id", "catalog_products", "id"),
    ("order_lines", "inventory_item_id", "stock_units", "id"),
    ("shop_orders", "user_id", "shoppers", "id"),
    ("stock_units", "product_id", "catalog_products", "id"),
    ("catalog_products", "distribution_center_id", "fulfillment_centers", "id"),
    ("web_events", "user_id", "shoppers", "id"),
)


def duplicate_report(name: str, df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows, distinct rows, distinct keys, surplus rows and conflicting keys of one table.

    One aggregation per key (distinct rows folded into it map-side), then one
    over the keys; NULL keys group together.
    """
    distinct_rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__copies"))
    per_key = distinct_rows.groupBy(*keys).agg(
        F.sum("__copies").alias("__rows"), F.count(F.lit(1)).alias("__variants"))
    return per_key.agg(
        F.sum("__rows").cast("bigint").alias("row_count"),
        F.sum("__variants").cast("bigint").alias("distinct_rows"),
        F.count(F.lit(1)).alias("distinct_keys"),
        F.count_if(F.col("__variants") > 1).alias("conflicting_keys"),
    ).select(F.lit(name).alias("table_name"), "row_count", "distinct_rows", "distinct_keys",
             (F.col("row_count") - F.col("distinct_keys")).alias("surplus_rows"),
             "conflicting_keys")


def _reference(table: str, col: str) -> Column:
    return whole_number(col) if (table, col) == ("web_events", "user_id") else F.col(col)


def orphan_references(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per child-to-parent relation: checked rows, orphan rows and distinct orphan values.

    Children are first collapsed to (value, rows) so each relation joins one
    row per distinct value with the distinct parent ids.
    """
    reports = []
    for child, ccol, parent, pcol in RELATIONS:
        values = (tables[child].select(_reference(child, ccol).alias("__v"))
                  .filter(F.col("__v").isNotNull())
                  .groupBy("__v").agg(F.count(F.lit(1)).alias("__n")))
        parents = tables[parent].select(F.col(pcol).alias("__p")).distinct()
        marked = values.join(parents, values["__v"] == parents["__p"], "left")
        reports.append(marked.agg(
            F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("checked_rows"),
            F.coalesce(F.sum(F.when(F.col("__p").isNull(), F.col("__n"))), F.lit(0))
            .cast("bigint").alias("orphan_rows"),
            F.count_if(F.col("__p").isNull()).alias("orphan_values"),
        ).select(F.lit(f"{child}.{ccol}->{parent}.{pcol}").alias("relation"), "checked_rows",
                 "orphan_rows", "orphan_values"))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def late_arrival_report(events: DataFrame) -> DataFrame:
    """Rows and distinct events per landing lag in days (landing day minus event day)."""
    lagged = events.filter(F.col("created_at").isNotNull()).select(
        F.datediff("ingestion_date", F.to_date("created_at")).cast("bigint").alias("lag_days"),
        "id", "created_at")
    per_event = lagged.groupBy("lag_days", "id", "created_at").agg(
        F.count(F.lit(1)).alias("__n"))
    per = per_event.groupBy("lag_days").agg(
        F.sum("__n").cast("bigint").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_events"))
    total = per.agg(F.sum("row_count")).scalar()
    return per.withColumn("share", ratio(F.col("row_count"), total))


def check_constraints(name: str, df: DataFrame, not_null: Sequence[str]) -> DataFrame:
    """Violations of the first column as a primary key and of NOT NULL columns.

    ``unique:<first column>`` counts rows whose key value repeats plus rows
    whose key is NULL; ``not_null:<column>`` counts NULL rows.
    """
    key = df.columns[0]
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
    unique = per_key.agg(
        F.coalesce(F.sum(F.when(F.col(key).isNull() | (F.col("__n") > 1), F.col("__n"))),
                   F.lit(0)).cast("bigint").alias("violations")
    ).select(F.lit(name).alias("table_name"), F.lit(f"unique:{key}").alias("rule"),
             "violations")
    if not not_null:
        return unique
    nulls = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in not_null])
    stacked = nulls.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("table_name"), F.lit(f"not_null:{c}").alias("rule"),
                 F.col(c).cast("bigint").alias("violations")) for c in not_null])))
    return unique.unionByName(stacked)
