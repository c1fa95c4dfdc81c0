"""Sessions built from the cleaned event table.

Events of a session are ordered by (sequence_number, created_at, id). Every
per-session measure here is an aggregate over a struct of that order, so a
session is collapsed map-side before the shuffle and one long crawler session
never has to fit in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions import surrogate_key
from vitrine.operators.ordering import DEFAULT_CHUNK, number_within
from vitrine.plans.silver import UNKNOWN

SESSION_ORDER = ("sequence_number", "created_at", "id")
LOCATION_PLACEHOLDERS = ("UNKNOWN", "Unknown City", "Unknown State", "N/A")


def order_key(*extra: str) -> Column:
    """The in-session order as a comparable struct, carrying ``extra`` columns."""
    carried = [c for c in extra if c not in SESSION_ORDER]
    return F.struct(*[F.col(c) for c in SESSION_ORDER], *[F.col(c) for c in carried])


def session_events(clean: DataFrame) -> DataFrame:
    """Cleaned events that belong to a known session."""
    return clean.filter(F.col("session_id") != F.lit(UNKNOWN))


def numbered_session_events(clean: DataFrame, cols: tuple[str, ...] = (),
                            chunk_size: int = DEFAULT_CHUNK) -> DataFrame:
    """Session events (``session_id``, ``cols``) with ``step``, their 1-based position."""
    keep = ["session_id", *SESSION_ORDER, *[c for c in cols if c not in SESSION_ORDER]]
    return number_within(session_events(clean).select(*keep), "session_id", SESSION_ORDER,
                         F.floor(F.col("sequence_number") / F.lit(chunk_size)))


def normalized_place(c: Column | str) -> Column:
    """NULL and the placeholder texts of both sources become 'UNKNOWN'."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.isNull() | col.isin(*LOCATION_PLACEHOLDERS), F.lit(UNKNOWN)).otherwise(col)


def location_key(city: Column | str, state: Column | str, postal: Column | str) -> Column:
    return surrogate_key(normalized_place(city), normalized_place(state), normalized_place(postal))


def date_sk(ts: Column | str) -> Column:
    """yyyymmdd of a UTC time as a number."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return (F.year(col) * 10000 + F.month(col) * 100 + F.dayofmonth(col)).cast("bigint")


def time_sk(ts: Column | str) -> Column:
    """hhmmss of a UTC time as a number."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return (F.hour(col) * 10000 + F.minute(col) * 100 + F.second(col)).cast("bigint")


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``, fractions cut toward zero."""
    micros = F.unix_micros(end) - F.unix_micros(start)
    return (F.when(micros >= 0, F.floor(micros / 1_000_000))
            .otherwise(F.ceil(micros / 1_000_000))).cast("bigint")


FIRST_EVENT_ATTRS = ("traffic_source", "browser", "city", "state", "postal_code", "created_at")


def session_rollup(clean: DataFrame) -> DataFrame:
    """One row per session with its timing, depth, conversion and opening attributes.

    Columns: session_id, user_id (first non-zero in order, else 0), started_at,
    ended_at, duration_seconds, event_count, is_bounce, is_converted,
    first_purchase (order struct or NULL), the first event's traffic_source,
    browser, city, state, postal_code, and first_event_at.
    """
    events = session_events(clean)
    first = F.min(order_key(*FIRST_EVENT_ATTRS))
    first_user = F.min(F.when(F.col("user_id") != 0, order_key("user_id")))
    rolled = events.groupBy("session_id").agg(
        F.min("created_at").alias("started_at"),
        F.max("created_at").alias("ended_at"),
        F.count(F.lit(1)).alias("event_count"),
        F.min(F.when(F.col("event_type") == "purchase", order_key())).alias("first_purchase"),
        first.alias("__first"),
        first_user.alias("__user"),
    )
    return rolled.select(
        "session_id",
        F.coalesce(F.col("__user.user_id"), F.lit(0).cast("bigint")).alias("user_id"),
        "started_at", "ended_at",
        whole_seconds_between(F.col("started_at"), F.col("ended_at")).alias("duration_seconds"),
        "event_count",
        (F.col("event_count") == 1).alias("is_bounce"),
        F.col("first_purchase").isNotNull().alias("is_converted"),
        "first_purchase",
        *[F.col(f"__first.{c}").alias(c) for c in FIRST_EVENT_ATTRS[:-1]],
        F.col("__first.created_at").alias("first_event_at"),
    )


FACT_SESSION_COLUMNS = ("session_id", "user_id", "started_at", "ended_at", "duration_seconds",
                        "event_count", "is_bounce", "is_converted", "traffic_source", "browser",
                        "city", "state", "postal_code")


def fact_sessions(clean: DataFrame) -> DataFrame:
    """The session fact: one row per visit, keyed to its first event's attributes."""
    rolled = session_rollup(clean)
    return rolled.select(
        *FACT_SESSION_COLUMNS,
        date_sk("started_at").alias("date_sk"),
        time_sk("started_at").alias("time_sk"),
        surrogate_key("traffic_source").alias("traffic_source_key"),
        surrogate_key("browser").alias("browser_key"),
        location_key("city", "state", "postal_code").alias("location_key"),
    )
