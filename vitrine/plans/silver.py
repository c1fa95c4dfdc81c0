"""Silver tables: one cleaned table per landed entity.

Each function takes the landed rows as a DataFrame and returns the cleaned
rows; the deduplication windows are the only shuffles.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions import (band, flag, last_chars_trimmed, safe_decimal, safe_long, title_case,
                               whole_number)
from vitrine.operators.dedupe import any_per_key, first_per_key, latest_per_key, tie_break
from vitrine.operators.validation import fill_defaults

# Event types accepted by the cleaned event table, compared exactly.
EVENT_TYPES = ("page_view", "add_to_cart", "purchase", "login", "signup", "checkout")
# Event text columns whose NULLs become 'UNKNOWN'.
EVENT_TEXT_DEFAULTS = ("session_id", "ip_address", "city", "state", "postal_code", "browser",
                       "traffic_source", "uri")
UNKNOWN = "UNKNOWN"
EVENT_KEY = ("id", "created_at")
EVENT_FLAGS = ("is_valid_id", "is_valid_created_at", "is_known_event_type")
# From this share of the rows on, copies of one id are reduced before they meet in one task.
FREQUENT = 0.01


def as_of_column(as_of: dt.datetime | str | None) -> Column:
    """The cleaning time: a fixed instant for repeatable runs, else now."""
    if as_of is None:
        return F.current_timestamp()
    if isinstance(as_of, str):
        return F.to_timestamp(F.lit(as_of))
    return F.lit(as_of)


# ---------------------------------------------------------------- events

def event_rule_flags(as_of: dt.datetime | str | None,
                     event_types: tuple[str, ...] = EVENT_TYPES) -> dict[str, Column]:
    """The three validity rules of an event row, each two-valued."""
    return {
        "is_valid_id": flag(F.col("id") > 0),
        "is_valid_created_at": flag(F.col("created_at") <= as_of_column(as_of)),
        "is_known_event_type": flag(F.col("event_type").isin(*event_types)),
    }


def event_order(raw: DataFrame) -> list[Column]:
    """Within an (id, created_at) group: the other columns ascending, NULLs first,
    then the earliest landing day."""
    return [*tie_break(raw, [*EVENT_KEY, "ingestion_date"]),
            F.col("ingestion_date").asc_nulls_first()]


def chosen_events(raw: DataFrame) -> DataFrame:
    """One landed row per (id, created_at), NULLs grouped together."""
    return first_per_key(raw, list(EVENT_KEY), event_order(raw))


def chosen_by_time(valid: DataFrame) -> DataFrame:
    """``chosen_events`` for rows with an id and a time, each task with a range of time.

    Rows move once, and can then be stored by day where they are. Ids that may
    fill much of the table are the exception: their copies are chosen beforehand.
    """
    found = valid.freqItems(["id"], FREQUENT).first()[0]
    often = F.col("id").isin(found)
    rows = valid.filter(~often).unionByName(chosen_events(valid.filter(often)))
    return first_per_key(rows.repartitionByRange("created_at", "id"), ["created_at", "id"], event_order(rows))


def silver_events(raw: DataFrame, as_of: dt.datetime | str | None = None,
                  event_types: tuple[str, ...] = EVENT_TYPES) -> DataFrame:
    """Deduplicate, default and validate landed web events.

    Deduplication runs first and validation judges the chosen row only, so a
    group whose chosen row is invalid is dropped even if another copy would
    pass. The id and time rules only read the group key, so Catalyst pushes
    them below the window into the Parquet scan.
    """
    return clean_chosen_events(chosen_events(with_valid_keys(raw, as_of)), event_types)


def silver_events_by_time(raw: DataFrame, as_of: dt.datetime | str | None = None) -> DataFrame:
    """``silver_events`` to be stored: near in time, rows are much alike, which makes them small to move and to keep."""
    return clean_chosen_events(chosen_by_time(with_valid_keys(raw, as_of)))


def with_valid_keys(raw: DataFrame, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Landed events whose id and time can be those of a cleaned one."""
    return raw.filter((F.col("id") > 0) & (F.col("created_at") <= as_of_column(as_of)))


def clean_chosen_events(chosen: DataFrame, event_types: tuple[str, ...] = EVENT_TYPES) -> DataFrame:
    """Default and validate chosen rows with valid keys."""
    kept = chosen.filter(F.col("event_type").isin(*event_types))
    shaped = kept.select(
        "id",
        F.coalesce(whole_number("user_id"), F.lit(0).cast("bigint")).alias("user_id"),
        "sequence_number", "session_id", "created_at", *EVENT_TEXT_DEFAULTS[1:], "event_type",
        *[F.lit(True).alias(c) for c in EVENT_FLAGS],
    )
    return fill_defaults(shaped, {c: UNKNOWN for c in EVENT_TEXT_DEFAULTS})


def silver_event_rejects(raw: DataFrame, as_of: dt.datetime | str | None = None,
                         event_types: tuple[str, ...] = EVENT_TYPES) -> DataFrame:
    """Every landed event row the cleaned table does not keep, with the reasons.

    Non-chosen copies are flagged ``is_duplicate``; a chosen row that fails a
    rule is kept here with ``is_duplicate`` false. Together with
    ``silver_events`` this accounts for every landed row. The copies are the
    landed rows minus one occurrence of each chosen row (``exceptAll``), an
    aggregation over all columns that collapses identical copies map-side, so
    a group of copies holding a large share of all rows is never sorted in
    one task.
    """
    rules = event_rule_flags(as_of, event_types)
    chosen = chosen_events(raw)
    passes = F.col("is_valid_id") & F.col("is_valid_created_at") & F.col("is_known_event_type")
    dropped = (chosen.withColumns(rules).filter(~passes)
               .withColumn("is_duplicate", F.lit(False)))
    copies = (raw.exceptAll(chosen).withColumns(rules)
              .withColumn("is_duplicate", F.lit(True)))
    return (dropped.unionByName(copies)
            .select(*raw.columns, "is_duplicate", *EVENT_FLAGS))


def event_quality_counts(raw: DataFrame, as_of: dt.datetime | str | None = None,
                         event_types: tuple[str, ...] = EVENT_TYPES) -> DataFrame:
    """Per rule, groups checked and failed; plus landed rows removed as duplicates.

    Groups are collapsed with a map-side-combined aggregation (copies and the
    chosen row's event type), so repeated rows never travel whole.
    """
    others = [c for c in raw.columns if c not in (*EVENT_KEY, "ingestion_date")]
    order = F.struct(*[F.col(c) for c in others], F.col("ingestion_date"))
    groups = raw.groupBy(*EVENT_KEY).agg(
        F.count(F.lit(1)).alias("copies"),
        F.min_by("event_type", order).alias("event_type"))
    rules = event_rule_flags(as_of, event_types)
    totals = groups.agg(
        F.count(F.lit(1)).alias("groups"),
        F.sum("copies").alias("rows"),
        F.count_if(~rules["is_valid_id"]).alias("bad_id"),
        F.count_if(~rules["is_valid_created_at"]).alias("bad_created_at"),
        F.count_if(~rules["is_known_event_type"]).alias("bad_type"))
    def rule(name: str, checked: Column, failed: Column) -> Column:
        return F.struct(F.lit(name).alias("rule"), checked.cast("bigint").alias("checked"),
                        failed.cast("bigint").alias("failed"))

    return totals.select(F.inline(F.array(
        rule("valid_id", F.col("groups"), F.col("bad_id")),
        rule("valid_created_at", F.col("groups"), F.col("bad_created_at")),
        rule("known_event_type", F.col("groups"), F.col("bad_type")),
        rule("duplicate", F.col("rows"), F.col("rows") - F.col("groups")),
    )))


# ---------------------------------------------------------------- order items

def silver_order_items(raw: DataFrame) -> DataFrame:
    """The newest version of each order item, with price, status and flags."""
    latest = latest_per_key(raw, ["id"], "created_at")
    return latest.select(
        F.col("id").alias("order_item_id"), "order_id", "user_id", "product_id",
        "inventory_item_id",
        F.col("sale_price").cast("decimal(38,9)").alias("item_sale_price"),
        title_case("status").alias("order_status"),
        F.col("created_at").alias("order_created_at"),
        "shipped_at", "delivered_at", "returned_at",
        flag(F.col("status") == F.lit("Complete")).alias("is_fully_completed"),
        F.col("returned_at").isNotNull().alias("was_returned"),
    )


# ---------------------------------------------------------------- orders

ORDER_TIMES = ("created_at", "returned_at", "shipped_at", "delivered_at")
WHOLE_SECONDS = "yyyy-MM-dd HH:mm:ss"


def silver_orders(raw: DataFrame) -> DataFrame:
    """Order headers passed through, the four times as whole-second UTC text.

    No deduplication or filter: a narrow projection with no shuffle.
    """
    return raw.select(
        "order_id", "user_id", "status", "gender",
        *[F.date_format(c, WHOLE_SECONDS).alias(c) for c in ORDER_TIMES],
        "num_of_item")


# ---------------------------------------------------------------- products

PRODUCT_DEFAULTS = {"name": "Unnamed Product", "brand": "Unknown Brand", "category": "General"}


def markup(price: Column, cost: Column) -> Column:
    """price - cost rounded to cents, halves away from zero.

    The operands are narrowed to decimal(37,9) so the difference keeps nine
    decimals; at decimal(38,9) Spark would round to eight first and round
    1.004999999 up twice.
    """
    diff = price.cast("decimal(37,9)") - cost.cast("decimal(37,9)")
    return F.round(diff, 2).cast("decimal(38,2)")


def silver_products(snapshot_rows: DataFrame, as_of: dt.datetime | str | None = None) -> DataFrame:
    """One cleaned row per product of one catalog snapshot."""
    return clean_products(any_per_key(snapshot_rows, ["id"]), as_of)


def clean_products(chosen: DataFrame, as_of: dt.datetime | str | None = None,
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """The silver product columns of already-chosen rows, plus ``keep``.

    Cost and price may be text; what is no number becomes NULL.
    """
    cost, price = safe_decimal("cost"), safe_decimal("retail_price")
    return chosen.select(
        F.col("id").alias("product_id"), "sku",
        F.coalesce("name", F.lit(PRODUCT_DEFAULTS["name"])).alias("product_name"),
        F.coalesce("brand", F.lit(PRODUCT_DEFAULTS["brand"])).alias("brand_name"),
        F.coalesce("category", F.lit(PRODUCT_DEFAULTS["category"])).alias("product_category"),
        "department",
        cost.alias("unit_cost"), price.alias("retail_price"),
        safe_long("distribution_center_id").alias("dist_center_id"),
        (price > cost).alias("is_profitable"), markup(price, cost).alias("absolute_markup"),
        as_of_column(as_of).alias("ingestion_ts"),
        *keep,
    )


# ---------------------------------------------------------------- users

USER_DEFAULTS = {"gender": "Not Specified", "city": "Unknown City", "state": "Unknown State",
                 "postal_code": "N/A"}
EMAIL_SHAPE = r"@.+\..+"


def age_group(age: Column) -> Column:
    """Under 18, 18-34, 35-54, else 55+; a NULL age lands in 55+."""
    return band(age, [(age < 18, "Under 18"), (age.between(18, 34), "18-34"),
                      (age.between(35, 54), "35-54")], "55+")


def choose_accounts(snapshot_rows: DataFrame) -> DataFrame:
    """One row per account id: latest signup time first (NULL last), then the tie-break."""
    return latest_per_key(snapshot_rows, ["id"], "created_at")


def clean_accounts(chosen: DataFrame, as_of: dt.datetime | str | None = None,
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """The silver account columns of already-chosen rows, plus ``keep``."""
    return chosen.select(
        F.col("id").alias("user_id"),
        F.concat("first_name", F.lit(" "), "last_name").alias("full_name"),
        F.lower("email").alias("email_address"),
        "age",
        age_group(F.col("age")).alias("age_group"),
        F.coalesce("gender", F.lit(USER_DEFAULTS["gender"])).alias("gender"),
        F.coalesce("city", F.lit(USER_DEFAULTS["city"])).alias("city"),
        F.coalesce("state", F.lit(USER_DEFAULTS["state"])).alias("state"),
        "country",
        F.coalesce("postal_code", F.lit(USER_DEFAULTS["postal_code"])).alias("zip_code"),
        "traffic_source",
        F.col("created_at").alias("signup_timestamp"),
        as_of_column(as_of).alias("ingestion_ts"),
        F.col("email").rlike(EMAIL_SHAPE).alias("is_valid_email_format"),
        *keep,
    )


def silver_users(snapshot_rows: DataFrame, as_of: dt.datetime | str | None = None) -> DataFrame:
    """One cleaned row per account of one snapshot; no row is dropped."""
    return clean_accounts(choose_accounts(snapshot_rows), as_of)


# ---------------------------------------------------------------- inventory

INVENTORY_DEFAULTS = {"product_name": "Unknown Product", "product_brand": "Generic",
                      "product_category": "Uncategorized"}


def silver_inventory_items(raw: DataFrame) -> DataFrame:
    """The newest record of each stock unit, renamed and defaulted; nothing dropped."""
    latest = latest_per_key(raw, ["id"], "created_at")
    return latest.select(
        F.col("id").alias("inventory_item_id"), "product_id",
        F.col("cost").cast("decimal(38,9)").alias("unit_cost"),
        F.col("product_retail_price").cast("decimal(38,9)").alias("retail_price"),
        *[F.coalesce(c, F.lit(d)).alias(c) for c, d in INVENTORY_DEFAULTS.items()],
        "sold_at", "created_at",
        F.col("product_department").alias("department"),
        F.col("product_sku").alias("sku"),
        F.col("product_distribution_center_id").alias("dist_center_id"),
        flag(F.col("product_retail_price") > 0).alias("is_price_valid"),
    )


# ---------------------------------------------------------------- centers

def silver_distribution_centers(raw: DataFrame) -> DataFrame:
    """One row per center, with the state code cut from the end of its name."""
    one = any_per_key(raw, ["id"])
    return one.select(
        F.col("id").alias("dist_center_id"),
        F.col("name").alias("center_name"),
        last_chars_trimmed("name", 2).alias("state_code"),
        "latitude", "longitude",
        F.coalesce("name", F.lit("Unknown Location")).alias("clean_center_name"),
    )
