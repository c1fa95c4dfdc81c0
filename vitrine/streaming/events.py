"""Cleaned events, and tables that follow from them, kept current from a stream of landings.

A stream can only append what it has seen, but a later copy of an event may
overrule the row that an earlier one gave, or remove it, however late it lands.
So every micro-batch is merged into the event log, which passes on the events
that really changed, and the tables below recompute just the hours and sessions
of those. Merging the same rows again changes nothing: after a stop, the batch
that was under way is simply merged once more. No streaming state is kept, so
none grows or expires.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.plans.event_log import EventLog
from vitrine.plans.revisions import revise_sessions
from vitrine.plans.sessions import fact_sessions
from vitrine.plans.silver import UNKNOWN
from vitrine.schemas import WEB_EVENTS
from vitrine.sources.days import DayTable, days_of
from vitrine.sources.files import NO_AGE_LIMIT

SESSION_METRICS = ("session_id string, started_at timestamp, ended_at timestamp, duration_seconds bigint, "
                   "event_count bigint, is_bounce boolean, is_converted boolean")
HOURLY_COUNTS = "window_start timestamp, event_type string, events bigint, sessions bigint"


def event_log(spark: SparkSession, tables: str, as_of: dt.datetime | str) -> EventLog:
    """The log of chosen events below ``tables``; its ``read`` gives the cleaned event table."""
    return EventLog(spark, f"{tables}/chosen_events", as_of)


def session_table(spark: SparkSession, tables: str) -> DayTable:
    """Start, end, depth and conversion of every session."""
    return DayTable(spark, f"{tables}/session_metrics", SESSION_METRICS, "started_at")


def hourly_table(spark: SparkSession, tables: str) -> DayTable:
    """Events and sessions per UTC hour and event type."""
    return DayTable(spark, f"{tables}/event_counts_hourly", HOURLY_COUNTS, "window_start")


def hourly_counts(clean: DataFrame) -> DataFrame:
    """Events, and distinct sessions other than 'UNKNOWN', per UTC hour and event type."""
    return clean.groupBy(F.date_trunc("hour", "created_at").alias("window_start"), "event_type").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct(F.when(F.col("session_id") != UNKNOWN, F.col("session_id"))).alias("sessions"))


def update_sessions(log: EventLog, changes: DataFrame, tables: str) -> None:
    """Recompute the sessions of changed events."""
    revise_sessions(log, changes, session_table(changes.sparkSession, tables), fact_sessions)


def update_hourly(log: EventLog, changes: DataFrame, tables: str) -> None:
    """Recompute the days of changed events, which hold all their hours."""
    days = days_of(changes, "created_at")
    hourly_table(changes.sparkSession, tables).replace(hourly_counts(log.clean(days, changes)), days)


Update = Callable[[EventLog, DataFrame, str], None]


def run_event_tables(spark: SparkSession, source: str, tables: str, checkpoint: str, as_of: dt.datetime | str,
                     updates: tuple[Update, ...] = (), files_per_batch: int = 64) -> None:
    """Merge every landing below ``source`` that is new to ``checkpoint`` into the tables, then stop.

    ``updates`` name the tables besides the event log. Landings may come in any order.
    """
    def merge(batch: DataFrame, _batch_id: int) -> None:
        log = event_log(spark, tables, as_of)
        changes = log.changes(batch)
        if changes.isEmpty():
            return
        for update in updates:
            update(log, changes, tables)
        log.commit(changes)

    landings = (spark.readStream.schema(WEB_EVENTS).option("maxFilesPerTrigger", files_per_batch)
                .option("maxFileAge", NO_AGE_LIMIT).parquet(source))
    (landings.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())
