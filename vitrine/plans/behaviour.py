"""Visitor behaviour reports over cleaned events and sessions.

Shared rules: session 'UNKNOWN' is left out of session measures and user 0
out of user counts; a ratio with a zero denominator is NULL. Totals that a
share divides by are scalar subqueries, so no report pulls rows into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.operators.ordering import with_successors
from vitrine.operators.staging import materialize
from vitrine.plans.sessions import (SESSION_ORDER, numbered_session_events, order_key,
                                    session_events, session_rollup)

PRODUCT_PATH = r"^/product/([0-9]+)\z"


def ratio(num: Column | str, den: Column | str) -> Column:
    """num / den as a double; NULL when den is 0 or NULL."""
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    return F.try_divide(n.cast("double"), d.cast("double"))


def _total(df: DataFrame, col: str) -> Column:
    return df.agg(F.sum(col)).scalar()


# ---------------------------------------------------------------- sessions

def conversion_by_source(sessions: DataFrame) -> DataFrame:
    """Sessions, converted sessions and conversion rate per opening traffic source."""
    return (sessions.groupBy("traffic_source")
            .agg(F.count(F.lit(1)).alias("sessions"),
                 F.count_if("is_converted").alias("converted_sessions"))
            .withColumn("conversion_rate", ratio("converted_sessions", "sessions")))


def session_engagement(fact: DataFrame) -> DataFrame:
    """Per UTC start day and traffic source: visits, bounce, depth, duration, conversion."""
    return (fact.groupBy(F.to_date("started_at").alias("session_date"), "traffic_source")
            .agg(F.count(F.lit(1)).alias("sessions"),
                 F.count_if("is_bounce").alias("__bounced"),
                 F.avg("event_count").alias("mean_events"),
                 F.avg("duration_seconds").alias("mean_duration_seconds"),
                 F.count_if("is_converted").alias("__converted"))
            .select("session_date", "traffic_source", "sessions",
                    ratio("__bounced", "sessions").alias("bounce_rate"),
                    "mean_events", "mean_duration_seconds",
                    ratio("__converted", "sessions").alias("conversion_rate")))


def browser_engagement(fact: DataFrame) -> DataFrame:
    """Per session browser: share of sessions, bounce, conversion, depth, mobile flag."""
    per = (fact.groupBy("browser")
           .agg(F.count(F.lit(1)).alias("sessions"),
                F.count_if("is_bounce").alias("__bounced"),
                F.count_if("is_converted").alias("__converted"),
                F.avg("event_count").alias("mean_events")))
    total = _total(per, "sessions")
    return per.select(
        "browser", "sessions",
        ratio(F.col("sessions"), total).alias("share_of_sessions"),
        ratio("__bounced", "sessions").alias("bounce_rate"),
        ratio("__converted", "sessions").alias("conversion_rate"),
        "mean_events",
        F.lower("browser").contains("mobile").alias("is_mobile"))


# ---------------------------------------------------------------- event mix

def event_frequency(clean: DataFrame) -> DataFrame:
    """Count and share of each event type, with distinct sessions and users."""
    per = (clean.groupBy("event_type")
           .agg(F.count(F.lit(1)).alias("event_count"),
                F.count_distinct(F.when(F.col("session_id") != "UNKNOWN", F.col("session_id")))
                .alias("sessions"),
                F.count_distinct(F.when(F.col("user_id") != 0, F.col("user_id"))).alias("users")))
    total = _total(per, "event_count")
    return per.select("event_type", "event_count",
                      ratio(F.col("event_count"), total).alias("share"), "sessions", "users")


def actions_by_source(clean: DataFrame) -> DataFrame:
    """Event-type mix within each event's own traffic source."""
    per = clean.groupBy("traffic_source", "event_type").agg(
        F.count(F.lit(1)).alias("event_count"))
    in_source = Window.partitionBy("traffic_source")
    return per.withColumn("share_in_source",
                          ratio(F.col("event_count"), F.sum("event_count").over(in_source)))


def hourly_traffic(clean: DataFrame, fact: DataFrame) -> DataFrame:
    """Per UTC hour of day (all 24): events, sessions started, active users, purchases."""
    spark = clean.sparkSession
    hours = spark.range(24).select(F.col("id").cast("int").alias("hour"))
    events = clean.groupBy(F.hour("created_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct(F.when(F.col("user_id") != 0, F.col("user_id"))).alias("users"),
        F.count_if(F.col("event_type") == "purchase").alias("purchases"))
    started = fact.groupBy(F.hour("started_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("sessions_started"))
    return (hours.join(events, "hour", "left").join(started, "hour", "left")
            .select("hour",
                    *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                      for c in ("events", "sessions_started", "users", "purchases")]))


# ---------------------------------------------------------------- paths

def session_flows(clean: DataFrame, max_steps: int = 5) -> DataFrame:
    """Sessions per path of their first ``max_steps`` event types.

    ``row_number() <= max_steps`` is planned as a partial window-group limit,
    so each map task forwards at most ``max_steps`` rows per session.
    """
    events = materialize(session_events(clean).select(
        "session_id", "sequence_number", "created_at", "id", "event_type"))
    w = Window.partitionBy("session_id").orderBy(*[F.col(c) for c in
                                                   ("sequence_number", "created_at", "id")])
    opening = (events.withColumn("__rn", F.row_number().over(w))
               .filter(F.col("__rn") <= max_steps)
               .groupBy("session_id")
               .agg(F.array_sort(F.collect_list(F.struct("__rn", "event_type"))).alias("__p"))
               .select("session_id", F.transform("__p", lambda x: x["event_type"]).alias("path")))
    flags = events.groupBy("session_id").agg(
        F.max(F.col("event_type") == "purchase").alias("is_converted"))
    per = (opening.join(flags, "session_id")
           .groupBy("path").agg(F.count(F.lit(1)).alias("sessions"),
                                F.count_if("is_converted").alias("converted_sessions")))
    total = _total(per, "sessions")
    return per.withColumn("share", ratio(F.col("sessions"), total))


def _first_by_type(clean: DataFrame) -> DataFrame:
    """Per (session, event type) the order key of its first occurrence."""
    return materialize(session_events(clean).groupBy("session_id", "event_type").agg(
        F.min(order_key()).alias("first_at")))


def purchase_signals(clean: DataFrame) -> DataFrame:
    """Conversion of sessions with and without each event type before the first purchase.

    A type is a signal of a session when its first occurrence precedes the
    session's first purchase (or the session never buys). Working from the
    per-(session, type) first occurrences keeps the join to at most one row
    per session and type.
    """
    firsts = _first_by_type(clean)
    purchase = firsts.filter(F.col("event_type") == "purchase").select(
        "session_id", F.col("first_at").alias("purchase_at"))
    others = firsts.filter(F.col("event_type") != "purchase")
    marked = others.join(purchase, "session_id", "left")
    signals = (marked.filter(F.col("purchase_at").isNull() | (F.col("first_at") < F.col("purchase_at")))
               .groupBy("event_type")
               .agg(F.count(F.lit(1)).alias("sessions_with"),
                    F.count_if(F.col("purchase_at").isNotNull()).alias("converted_with")))
    types = others.select("event_type").distinct()
    sessions = firsts.select("session_id").distinct()
    all_sessions = sessions.agg(F.count(F.lit(1))).scalar()
    all_converted = purchase.agg(F.count(F.lit(1))).scalar()
    with_counts = types.join(signals, "event_type", "left").select(
        "event_type",
        F.coalesce("sessions_with", F.lit(0)).cast("bigint").alias("sessions_with"),
        F.coalesce("converted_with", F.lit(0)).cast("bigint").alias("converted_with"))
    return with_counts.select(
        "event_type", "sessions_with", "converted_with",
        ratio("converted_with", "sessions_with").alias("rate_with"),
        (all_sessions - F.col("sessions_with")).cast("bigint").alias("sessions_without"),
        (all_converted - F.col("converted_with")).cast("bigint").alias("converted_without"),
    ).withColumn("rate_without", ratio("converted_without", "sessions_without")) \
     .withColumn("lift", ratio("rate_with", "rate_without"))


def _prefix_events(clean: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Numbered session events before the session's first purchase, and the step of that purchase per session."""
    numbered = materialize(numbered_session_events(clean, ("event_type",)).select(
        "session_id", "step", "event_type"))
    first_buy = materialize(numbered.groupBy("session_id").agg(
        F.min(F.when(F.col("event_type") == "purchase", F.col("step"))).alias("__buy")))
    return (numbered.join(first_buy, "session_id")
            .filter(F.col("__buy").isNull() | (F.col("step") < F.col("__buy")))
            .drop("__buy")), first_buy


def purchase_sequences(clean: DataFrame, n: int = 3) -> DataFrame:
    """Per n-gram of pre-purchase event types: sessions, conversion and lift."""
    if n < 1:
        raise ValueError("n must be at least 1")
    before, first_buy = _prefix_events(clean)
    prefix = materialize(before.select("session_id", "step", "event_type"))
    ahead = with_successors(prefix, "session_id", ["event_type"], range(1, n))
    parts = ["event_type", *[f"next{k}_event_type" for k in range(1, n)]]
    complete = ahead
    for p in parts[1:]:
        complete = complete.filter(F.col(p).isNotNull())
    grams = complete.select("session_id", F.array(*parts).alias("ngram")).distinct()
    rolled = first_buy.select("session_id", F.col("__buy").isNotNull().alias("is_converted"))
    per = (grams.join(rolled, "session_id")
           .groupBy("ngram").agg(F.count(F.lit(1)).alias("sessions"),
                                 F.count_if("is_converted").alias("converted_sessions")))
    overall = rolled.agg(ratio(F.count_if("is_converted"), F.count(F.lit(1)))).scalar()
    return (per.withColumn("conversion_rate", ratio("converted_sessions", "sessions"))
            .withColumn("lift", F.try_divide(F.col("conversion_rate"), overall)))


FUNNEL_STEPS = ("page_view", "add_to_cart", "checkout", "purchase")


def funnel(clean: DataFrame, steps: Sequence[str] = FUNNEL_STEPS) -> DataFrame:
    """Sessions reaching each step strictly after reaching the previous one.

    Step k is reached at the first event of its type after the event that
    reached step k-1; each step is one join of that type's events with the
    previous step's per-session position, then a per-session minimum.
    """
    events = materialize(session_events(clean).filter(F.col("event_type").isin(*steps))
                         .select("session_id", "event_type", order_key().alias("at")))
    reached: list[DataFrame] = []
    prev = None
    for i, step in enumerate(steps, start=1):
        typed = events.filter(F.col("event_type") == step)
        if prev is not None:
            typed = (typed.join(prev.withColumnRenamed("at", "__prev"), "session_id")
                     .filter(F.col("at") > F.col("__prev")))
        prev = typed.groupBy("session_id").agg(F.min("at").alias("at"))
        reached.append(prev.select(F.lit(i).alias("step_number"), "session_id"))
    union = reached[0]
    for r in reached[1:]:
        union = union.unionByName(r)
    counts = union.groupBy("step_number").agg(F.count(F.lit(1)).alias("sessions"))
    spark = clean.sparkSession
    names = spark.createDataFrame(list(enumerate(steps, start=1)), "step_number int, step string")
    by_step = names.join(counts, "step_number", "left").select(
        F.col("step_number").cast("int"), "step",
        F.coalesce("sessions", F.lit(0)).cast("bigint").alias("sessions"))
    ordered = Window.orderBy("step_number")
    return by_step.select(
        "step_number", "step", "sessions",
        ratio(F.col("sessions"), F.coalesce(F.lag("sessions").over(ordered), F.col("sessions")))
        .alias("rate_from_previous"),
        ratio(F.col("sessions"), F.first("sessions").over(
            ordered.rowsBetween(Window.unboundedPreceding, 0))).alias("rate_from_start"))


def cart_abandonment(clean: DataFrame) -> DataFrame:
    """Per opening day and source: cart sessions, abandoned ones, and those past checkout."""
    events = session_events(clean)
    per = events.groupBy("session_id").agg(
        F.min(order_key("created_at", "traffic_source")).alias("__first"),
        F.min(F.when(F.col("event_type") == "add_to_cart", order_key())).alias("__cart"),
        F.max(F.when(F.col("event_type") == "purchase", order_key())).alias("__buy"),
        F.max(F.when(F.col("event_type") == "checkout", order_key())).alias("__checkout"))
    carts = per.filter(F.col("__cart").isNotNull()).select(
        F.to_date("__first.created_at").alias("session_date"),
        F.col("__first.traffic_source").alias("traffic_source"),
        (~F.coalesce(F.col("__buy") > F.col("__cart"), F.lit(False))).alias("abandoned"),
        F.coalesce(F.col("__checkout") > F.col("__cart"), F.lit(False)).alias("checked_out"))
    return (carts.groupBy("session_date", "traffic_source")
            .agg(F.count(F.lit(1)).alias("cart_sessions"),
                 F.count_if("abandoned").alias("abandoned_sessions"),
                 F.count_if(F.col("abandoned") & F.col("checked_out"))
                 .alias("abandoned_after_checkout"))
            .withColumn("abandonment_rate", ratio("abandoned_sessions", "cart_sessions")))


def product_view_conversion(clean: DataFrame) -> DataFrame:
    """Per viewed product: view events, viewing sessions, and those buying after the first view."""
    events = materialize(session_events(clean)
                         .filter(F.col("event_type").isin("page_view", "purchase"))
                         .select("session_id", "event_type", "uri", *SESSION_ORDER))
    views = (events.filter((F.col("event_type") == "page_view") & F.col("uri").rlike(PRODUCT_PATH))
             .withColumn("product_id", F.regexp_extract("uri", PRODUCT_PATH, 1).try_cast("bigint"))
             .groupBy("session_id", "product_id")
             .agg(F.count(F.lit(1)).alias("views"), F.min(order_key()).alias("__first_view")))
    last_buy = events.filter(F.col("event_type") == "purchase").groupBy("session_id").agg(
        F.max(order_key()).alias("__last_buy"))
    return (views.join(last_buy, "session_id", "left")
            .groupBy("product_id")
            .agg(F.sum("views").cast("bigint").alias("view_events"),
                 F.count(F.lit(1)).alias("view_sessions"),
                 F.count_if(F.coalesce(F.col("__last_buy") > F.col("__first_view"), F.lit(False)))
                 .alias("buying_sessions"))
            .withColumn("view_to_purchase_rate", ratio("buying_sessions", "view_sessions")))


def purchase_attribution(clean: DataFrame) -> DataFrame:
    """Converted sessions of known users credited to first-touch and last-touch sources."""
    known = materialize(session_rollup(clean).filter(F.col("user_id") != 0)
                        .select("session_id", "user_id", "started_at", "traffic_source",
                                "is_converted"))
    first_touch = known.groupBy("user_id").agg(
        F.min(F.struct("started_at", "session_id", "traffic_source")).alias("__first"))
    converted = known.filter("is_converted").join(first_touch, "user_id")
    credits = converted.select(
        F.inline(F.array(
            F.struct(F.col("__first.traffic_source").alias("traffic_source"),
                     F.lit(1).alias("first"), F.lit(0).alias("last")),
            F.struct(F.col("traffic_source").alias("traffic_source"),
                     F.lit(0).alias("first"), F.lit(1).alias("last")))))
    return credits.groupBy("traffic_source").agg(
        F.sum("first").cast("bigint").alias("first_touch_purchases"),
        F.sum("last").cast("bigint").alias("last_touch_purchases"))


# ---------------------------------------------------------------- transitions

def transitions(clean: DataFrame, col: str) -> DataFrame:
    """Consecutive pairs of session events: session_id, ``col`` and ``next1_<col>``."""
    numbered = materialize(numbered_session_events(clean, (col,)).select("session_id", "step", col))
    return with_successors(numbered, "session_id", [col], [1])


def page_transitions(clean: DataFrame) -> DataFrame:
    """Moves from one page to the next within sessions, with sessions and share of exits."""
    pairs = (transitions(clean, "uri").filter(F.col("next1_uri").isNotNull())
             .select(F.col("uri").alias("from_uri"), F.col("next1_uri").alias("to_uri"),
                     "session_id"))
    per_session = pairs.groupBy("from_uri", "to_uri", "session_id").agg(
        F.count(F.lit(1)).alias("n"))
    per = per_session.groupBy("from_uri", "to_uri").agg(
        F.sum("n").cast("bigint").alias("transitions"), F.count(F.lit(1)).alias("sessions"))
    leaving = Window.partitionBy("from_uri")
    return per.select("from_uri", "to_uri", "transitions",
                      ratio(F.col("transitions"), F.sum("transitions").over(leaving))
                      .alias("share_of_from"),
                      "sessions")


def next_event_probabilities(clean: DataFrame) -> DataFrame:
    """First-order transition probabilities between event types; a session's last event goes to 'end'."""
    pairs = transitions(clean, "event_type").select(
        "event_type", F.coalesce("next1_event_type", F.lit("end")).alias("next_event_type"))
    per = pairs.groupBy("event_type", "next_event_type").agg(
        F.count(F.lit(1)).alias("transitions"))
    leaving = Window.partitionBy("event_type")
    return per.withColumn("probability",
                          ratio(F.col("transitions"), F.sum("transitions").over(leaving)))
