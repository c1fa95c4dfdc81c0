"""Sales reports over cleaned order items, products and accounts.

Sales rows are order items that are neither cancelled nor returned. Money
sums stay exact decimals. Joins to products and accounts are plain equi-joins:
Spark broadcasts a side only when its measured size is under the broadcast
threshold, and adaptive execution splits hot keys (one product is in about
one line in twenty-five) when it does not.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.plans.behaviour import ratio
from vitrine.plans.sessions import session_rollup

NOT_SALES = ("Cancelled", "Returned")
PRICE_BANDS = (("under 25", 25), ("25-49.99", 50), ("50-99.99", 100))
PRICE_TOP_BAND = "100 and over"


def zero_money() -> Column:
    return F.lit(0).cast("decimal(38,9)")


def sales_rows(items: DataFrame) -> DataFrame:
    """Items sold and kept: status not Cancelled or Returned, and no return recorded."""
    status_ok = F.coalesce(~F.col("order_status").isin(*NOT_SALES), F.lit(True))
    return items.filter(status_ok & ~F.col("was_returned"))


def not_cancelled(items: DataFrame) -> DataFrame:
    return items.filter(F.coalesce(F.col("order_status") != "Cancelled", F.lit(True)))


def with_products(rows: DataFrame, products: DataFrame, cols: tuple[str, ...]) -> DataFrame:
    side = products.select(F.col("product_id").alias("__pid"), *cols)
    return rows.join(side, rows["product_id"] == side["__pid"], "left").drop("__pid")


def with_buyers(rows: DataFrame, users: DataFrame, cols: tuple[str, ...]) -> DataFrame:
    side = users.select(F.col("user_id").alias("__uid"), *cols)
    return rows.join(side, rows["user_id"] == side["__uid"], "left").drop("__uid")


def item_margin(price: Column, cost: Column) -> Column:
    return (price.cast("decimal(37,9)") - cost.cast("decimal(37,9)")).cast("decimal(38,9)")


def _product_totals(rows: DataFrame, by: tuple[str, ...]) -> DataFrame:
    return rows.groupBy(*by).agg(
        F.count(F.lit(1)).alias("units"),
        F.sum("item_sale_price").alias("revenue"),
        F.sum(item_margin(F.col("item_sale_price"), F.col("unit_cost"))).alias("margin"))


def _revenue_rank() -> list[Column]:
    return [F.col("revenue").desc_nulls_last(), F.col("product_id").asc_nulls_first()]


def top_products(items: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The top ``k`` products by revenue (ties by product id), with units and margin.

    The global top-k is a take-ordered: each partition keeps its own best k,
    so only k rows per partition reach the final merge.
    """
    rows = with_products(sales_rows(items), products, ("unit_cost", "product_name"))
    totals = _product_totals(rows, ("product_id", "product_name"))
    best = totals.orderBy(*_revenue_rank()).limit(k)
    return best.select(
        F.row_number().over(Window.orderBy(*_revenue_rank())).cast("int").alias("rank"),
        "product_id", "product_name", "units", "revenue", "margin")


def top_products_by_category(items: DataFrame, products: DataFrame, k: int = 3) -> DataFrame:
    """The top ``k`` products by revenue within each product category."""
    rows = with_products(sales_rows(items), products,
                         ("unit_cost", "product_name", "product_category"))
    totals = _product_totals(rows, ("product_category", "product_id", "product_name"))
    w = Window.partitionBy("product_category").orderBy(*_revenue_rank())
    ranked = totals.withColumn("rank", F.row_number().over(w).cast("int")).filter(
        F.col("rank") <= k)
    return ranked.select("product_category", "rank", "product_id", "product_name", "units",
                         "revenue", "margin")


def buyer_profiles(items: DataFrame, users: DataFrame, products: DataFrame) -> DataFrame:
    """Buyers, units and revenue per product category, age band and gender."""
    rows = with_buyers(with_products(sales_rows(items), products, ("product_category",)),
                       users, ("age_group", "gender"))
    per = rows.groupBy("product_category", "age_group", "gender").agg(
        F.count_distinct("user_id").alias("buyers"),
        F.count(F.lit(1)).alias("units"),
        F.sum("item_sale_price").alias("revenue"))
    in_category = Window.partitionBy("product_category")
    return per.withColumn("share_of_category_revenue",
                          ratio(F.col("revenue"), F.sum("revenue").over(in_category)))


def price_band(price: Column) -> Column:
    expr = F.when(price.isNull(), F.lit("unknown"))
    for label, upper in PRICE_BANDS:
        expr = expr.when(price < upper, F.lit(label))
    return expr.otherwise(F.lit(PRICE_TOP_BAND))


SALES_ATTRIBUTES = ("product_category", "brand_name", "department", "price_band")


def sales_by_attribute(items: DataFrame, products: DataFrame) -> DataFrame:
    """Units, revenue and margin per value of category, brand, department and price band.

    Each sales row is expanded into one (attribute, value) row per attribute
    and aggregated once; every attribute's rows add up to the same totals.
    """
    rows = with_products(sales_rows(items), products,
                         ("unit_cost", "product_category", "brand_name", "department",
                          "retail_price"))
    rows = rows.withColumn("price_band", price_band(F.col("retail_price")))
    pairs = rows.select(
        "item_sale_price", "unit_cost",
        F.inline(F.array(*[F.struct(F.lit(a).alias("attribute"),
                                    F.col(a).cast("string").alias("value"))
                           for a in SALES_ATTRIBUTES])))
    return pairs.groupBy("attribute", "value").agg(
        F.count(F.lit(1)).alias("units"),
        F.sum("item_sale_price").alias("revenue"),
        F.sum(item_margin(F.col("item_sale_price"), F.col("unit_cost"))).alias("margin"))


def customer_value(items: DataFrame, users: DataFrame) -> DataFrame:
    """Per buyer: orders, units, revenue, first and last purchase, with age band and gender."""
    per = sales_rows(items).groupBy("user_id").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("units"),
        F.sum("item_sale_price").alias("revenue"),
        F.min("order_created_at").alias("first_purchase_at"),
        F.max("order_created_at").alias("last_purchase_at"))
    return with_buyers(per, users, ("age_group", "gender")).select(
        "user_id", "orders", "units", "revenue", "first_purchase_at", "last_purchase_at",
        (F.col("orders") > 1).alias("is_repeat_buyer"), "age_group", "gender")


def returns_by_category(items: DataFrame, products: DataFrame) -> DataFrame:
    """Return rates of ordered (not cancelled) items per product category and department."""
    rows = with_products(not_cancelled(items), products, ("product_category", "department"))
    return (rows.groupBy("product_category", "department")
            .agg(F.count(F.lit(1)).alias("items"),
                 F.count_if("was_returned").alias("returned_items"),
                 F.sum(F.when(F.col("was_returned"), F.col("item_sale_price")))
                 .alias("returned_revenue"))
            .select("product_category", "department", "items", "returned_items",
                    ratio("returned_items", "items").alias("return_rate"), "returned_revenue"))


def conversion_by_location(clean: DataFrame, items: DataFrame, users: DataFrame) -> DataFrame:
    """Sessions and conversion by the first event's state, with sales by the buyer's state."""
    visits = (session_rollup(clean).groupBy("state")
              .agg(F.count(F.lit(1)).alias("sessions"),
                   F.count_if("is_converted").alias("converted_sessions")))
    sold = (with_buyers(sales_rows(items), users, ("state",))
            .groupBy(F.col("state").alias("__state"))
            .agg(F.count(F.lit(1)).alias("items_sold"),
                 F.sum("item_sale_price").alias("revenue")))
    both = visits.join(sold, visits["state"].eqNullSafe(sold["__state"]), "full")
    return both.select(
        F.coalesce("state", "__state").alias("state"),
        F.coalesce("sessions", F.lit(0)).cast("bigint").alias("sessions"),
        F.coalesce("converted_sessions", F.lit(0)).cast("bigint").alias("converted_sessions"),
        ratio("converted_sessions", "sessions").alias("conversion_rate"),
        F.coalesce("items_sold", F.lit(0)).cast("bigint").alias("items_sold"),
        F.coalesce("revenue", zero_money()).alias("revenue"))


def daily_kpis(fact: DataFrame, clean: DataFrame, headers: DataFrame,
               items: DataFrame) -> DataFrame:
    """Per UTC day: sessions, conversions, events, orders, items sold and revenue.

    The four daily rollups are unioned and summed instead of chained full
    joins, so each source is aggregated once and the days need no matching.
    """
    zero = F.lit(0).cast("bigint")

    def measures(day: Column, **values: Column) -> list[Column]:
        names = ("sessions", "converted_sessions", "events", "orders", "items_sold")
        return [day.alias("day"), *[values.get(n, zero).cast("bigint").alias(n) for n in names],
                values.get("revenue", F.lit(None).cast("decimal(38,9)")).alias("revenue")]

    one = F.lit(1)
    parts = [
        fact.select(*measures(F.to_date("started_at"), sessions=one,
                              converted_sessions=F.col("is_converted").cast("int"))),
        clean.select(*measures(F.to_date("created_at"), events=one)),
        headers.select(*measures(F.to_date("created_at"), orders=one)),
        sales_rows(items).select(*measures(F.to_date("order_created_at"), items_sold=one,
                                           revenue=F.col("item_sale_price"))),
    ]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    per = union.groupBy("day").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in
          ("sessions", "converted_sessions", "events", "orders", "items_sold")],
        F.coalesce(F.sum("revenue"), zero_money()).alias("revenue"))
    return per.filter((F.col("sessions") > 0) | (F.col("events") > 0) | (F.col("orders") > 0)
                      | (F.col("items_sold") > 0))


def _month_index(ts: Column) -> Column:
    return F.year(ts) * 12 + F.month(ts)


def signup_cohort_retention(items: DataFrame, users: DataFrame) -> DataFrame:
    """Per signup-month cohort and months since signup: cohort size, active buyers, rate.

    A buyer is active in a month when they have a sales row ordered that UTC
    month; buyers without an account row have no cohort and are left out.
    Only (cohort, offset) pairs with an active buyer are returned.
    """
    accounts = users.filter(F.col("signup_timestamp").isNotNull()).select(
        "user_id", F.trunc(F.to_date("signup_timestamp"), "month").alias("cohort_month"),
        _month_index(F.col("signup_timestamp")).alias("__signup"))
    sizes = accounts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (sales_rows(items).select("user_id", _month_index(F.col("order_created_at"))
                                       .alias("__bought"))
              .join(accounts, "user_id")
              .select("cohort_month", (F.col("__bought") - F.col("__signup")).cast("int")
                      .alias("months_since_signup"), "user_id")
              .distinct()
              .groupBy("cohort_month", "months_since_signup")
              .agg(F.count(F.lit(1)).alias("active_buyers")))
    return (active.join(sizes, "cohort_month")
            .select("cohort_month", "months_since_signup", "cohort_size", "active_buyers",
                    ratio("active_buyers", "cohort_size").alias("retention_rate")))


def price_change_effect(items: DataFrame, catalog: DataFrame, last_day: dt.date) -> DataFrame:
    """Units and revenue of each product before and after its catalog price changed.

    A price holds from its snapshot to the day before the next one, the last until
    ``last_day``. Sales are summed up by product and snapshot period first, so that a
    change joins a few sums instead of single sales.
    """
    price = catalog.select("id", "ingestion_date", F.col("retail_price").cast("decimal(38,9)").alias("price")).distinct()
    by_day = Window.orderBy("since")
    periods = catalog.select(F.col("ingestion_date").alias("since")).distinct().withColumn(
        "until", F.coalesce(F.lead("since").over(by_day), F.date_add(F.lit(last_day), 1)))
    of_product = Window.partitionBy("id").orderBy("ingestion_date")
    changes = (price.withColumns({"old_price": F.lag("price").over(of_product), "before": F.lag("ingestion_date").over(of_product)})
               .filter("price != old_price").join(F.broadcast(periods), F.col("ingestion_date") == F.col("since"))
               .select(F.col("id").alias("product_id"), F.col("since").alias("change_date"), "old_price",
                       F.col("price").alias("new_price"), "before", "until"))
    sold = sales_rows(items).groupBy("product_id", F.to_date("order_created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("units"), F.sum("item_sale_price").alias("revenue"))
    sums = sold.join(F.broadcast(periods), (F.col("day") >= F.col("since")) & (F.col("day") < F.col("until"))).groupBy(
        F.col("product_id").alias("sold_id"), "since").agg(F.sum("units").alias("units"), F.sum("revenue").alias("revenue"))
    near = (F.col("product_id") == F.col("sold_id")) & F.col("since").between(F.col("before"), F.col("change_date"))
    after = F.col("since") == F.col("change_date")
    earlier = F.col("since") < F.col("change_date")
    keys = ("product_id", "change_date", "old_price", "new_price", "before", "until")
    found = changes.join(sums, near, "left").groupBy(*keys).agg(
        *[F.coalesce(F.sum(F.when(when, F.col(c))), F.lit(0)).cast(kind).alias(f"{c}_{name}")
          for c, kind in (("units", "bigint"), ("revenue", "decimal(38,9)")) for name, when in (("before", earlier), ("after", after))])
    counted = found.withColumns({"days_before": F.datediff("change_date", "before").cast("bigint"),
                                 "days_after": F.datediff("until", "change_date").cast("bigint")})
    rate = lambda side: F.col(f"units_{side}") / F.col(f"days_{side}")
    return counted.select(*keys[:4], "days_before", "days_after", "units_before", "units_after", "revenue_before", "revenue_after",
                          F.when(F.col("units_before") > 0, rate("after") / rate("before")).alias("demand_ratio"))


NO_SESSION = "(no session)"


def session_revenue(sessions: DataFrame, links: DataFrame, items: DataFrame) -> DataFrame:
    """Orders, units and revenue by the traffic source of the session that an order came from.

    ``sessions`` has ``session_id`` and ``traffic_source`` and is read twice. Of an
    order's links the latest landing counts. Orders without a known session are
    kept under ``(no session)``, so that units and revenue add up to all sales.
    """
    latest = F.min(F.struct((-F.unix_date("ingestion_date")).alias("age"), "session_id"))
    linked = links.filter("session_id is not null").groupBy(F.col("order_id").alias("linked_id")).agg(latest.alias("link")).select(
        "linked_id", "link.session_id")
    orders = sales_rows(items).groupBy("order_id").agg(F.count(F.lit(1)).alias("units"), F.sum("item_sale_price").alias("revenue"))
    sold = (orders.join(linked, F.col("order_id") == F.col("linked_id"), "left").join(sessions, "session_id", "left")
            .groupBy(F.coalesce("traffic_source", F.lit(NO_SESSION)).alias("traffic_source"))
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("units").alias("units"), F.sum("revenue").alias("revenue")))
    visits = sessions.groupBy("traffic_source").agg(F.count(F.lit(1)).alias("sessions"))
    count = lambda c: F.coalesce(c, F.lit(0).cast("bigint")).alias(c)
    return visits.join(sold, "traffic_source", "full").select(
        "traffic_source", count("sessions"), count("orders"), count("units"), F.coalesce("revenue", zero_money()).cast("decimal(38,9)").alias("revenue")
    ).withColumn("revenue_per_session", ratio(F.col("revenue"), F.col("sessions")))
