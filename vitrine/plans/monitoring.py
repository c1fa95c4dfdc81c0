"""Watching landings: measures of every day against those of the week before."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.plans.silver import event_rule_flags

WEEK = 7


def monitor_landings(events: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """One row per calendar day and metric of the landed events, with ``alert`` where it departs from the week before.

    ``rows`` counts landed rows and alerts below half its mean. The others are
    shares of the day's rows and alert above twice the share of the week:
    ``null:<column>``, ``invalid`` (breaks a cleaning rule) and ``repeated``
    (equal to another row in all columns). Equal rows are counted where they lie
    before they are shuffled; everything after that has one row per day and metric.
    """
    day = "ingestion_date"
    valid = list(event_rule_flags(as_of).values())
    kinds = {f"null:{c}": F.col(c).isNull() for c in events.columns if c != day} | {
        "invalid": ~(valid[0] & valid[1] & valid[2])}
    distinct = events.groupBy(*events.columns).agg(F.count(F.lit(1)).alias("__n"))
    hits = [F.sum(F.when(hit, F.col("__n")).otherwise(0)).alias(name) for name, hit in kinds.items()]
    days = distinct.groupBy(day).agg(F.sum("__n").alias("rows"), F.sum(F.col("__n") - 1).alias("repeated"), *hits)
    span = days.agg(F.min(day).alias("first"), F.max(day).alias("last")).filter("first is not null")
    calendar = span.select(F.explode(F.sequence("first", "last")).alias("day"), "first")
    found = calendar.join(days, F.col("day") == F.col(day), "left").withColumn("rows", F.coalesce("rows", F.lit(0)))
    metrics = F.array(*[F.struct(F.lit(name).alias("metric"), F.coalesce(F.col(f"`{name}`"), F.lit(0)).alias("hits"))
                        for name in ("rows", *kinds, "repeated")])
    week = (Window.partitionBy("metric").orderBy(F.unix_date("day")).rangeBetween(-WEEK, -1))
    measured = found.select("day", "first", "rows", F.inline(metrics)).withColumns({
        "week_hits": F.sum("hits").over(week), "week_rows": F.sum("rows").over(week)})
    whole = F.col("metric") == "rows"
    known = (F.datediff("day", "first") >= WEEK) & (F.col("week_rows") > 0)
    exact = lambda c: F.col(c).cast("decimal(19,0)")
    alert = F.when(whole, exact("rows") * 2 * WEEK < exact("week_rows")).otherwise(
        exact("hits") * exact("week_rows") > exact("week_hits") * exact("rows") * 2)
    return measured.filter(whole | (F.col("rows") > 0)).select(
        "day", "metric", F.when(whole, F.col("rows").cast("double")).otherwise(F.col("hits") / F.col("rows")).alias("value"),
        F.when(known, F.when(whole, F.col("week_rows") / WEEK).otherwise(F.col("week_hits") / F.col("week_rows"))).alias("baseline"),
        (known & alert).alias("alert"))
