"""The chosen copy of every landed event, revised as further copies land.

Cleaning keeps one copy of an event by an order over all its columns, so a later
landing can overrule an earlier one or take the event out of the cleaned table.
This log keeps the chosen landed rows by event day. A load finds the events for
which it brings a better copy and passes only those on; equal copies and rows
loaded before change nothing, so any load can be repeated.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators.staging import few, found_keys, materialize
from vitrine.plans.silver import EVENT_KEY, chosen_by_time, clean_chosen_events, with_valid_keys
from vitrine.schemas import WEB_EVENTS
from vitrine.sources.days import DayTable, days_of

COLUMNS = tuple(WEB_EVENTS.fieldNames())
CHOICE = tuple(c for c in COLUMNS if c not in (*EVENT_KEY, "ingestion_date"))


class EventLog:
    """Chosen landed events in ``folder``; ids and times are judged as of ``as_of``."""

    def __init__(self, spark: SparkSession, folder: str, as_of: dt.datetime | str) -> None:
        schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in WEB_EVENTS)
        self.table, self.as_of = DayTable(spark, folder, schema, "created_at"), as_of

    def changes(self, landed: DataFrame) -> DataFrame:
        """Events for which ``landed`` has a better copy than the log: the copy, and the old one as ``before``.

        Computed once and stored in ranges of time; the log itself doesn't change until ``commit``.
        """
        valid = with_valid_keys(landed.select(*COLUMNS), self.as_of)
        stored = self.table.read(days_of(valid, "created_at"))
        known = found_keys(stored, valid.select(*EVENT_KEY))
        stored = few(materialize(stored.join(known, list(EVENT_KEY), "left_semi").select(
            *[F.col(c).alias(f"__{c}") for c in EVENT_KEY], F.struct(*CHOICE).alias("before"))))
        same = [F.col(c) == F.col(f"__{c}") for c in EVENT_KEY]
        better = F.col("before").isNull() | (F.struct(*CHOICE) < F.col("before"))
        return materialize(chosen_by_time(valid).join(stored, same[0] & same[1], "left").filter(better)
                           .select(*COLUMNS, "before"))

    def clean(self, days: Collection[dt.date], changes: DataFrame, sessions: DataFrame | None = None) -> DataFrame:
        """The cleaned events of some days, with ``changes`` applied; of the stored ones only those of ``sessions``, if given."""
        return clean_chosen_events(self._changed(days, changes, sessions))

    def _changed(self, days: Collection[dt.date], changes: DataFrame, sessions: DataFrame | None = None) -> DataFrame:
        replaced = few(changes.filter("before is not null").select(*EVENT_KEY))
        kept = self.table.read(days).join(replaced, list(EVENT_KEY), "left_anti")
        if sessions is not None:
            kept = kept.join(sessions, "session_id", "left_semi")
        return kept.select(*COLUMNS).unionByName(changes.select(*COLUMNS))

    def commit(self, changes: DataFrame) -> None:
        """Store ``changes``. Update what depends on them first: a load that stops before this is found anew.

        Only days with a better copy of a stored event are written anew; others just get their new events.
        """
        days = days_of(changes.filter("before is not null"), "created_at")
        rewritten = F.to_date("created_at").isin(*days) if days else F.lit(False)
        self.table.replace(self._changed(days, changes.filter(rewritten)), days)
        self.table.add(changes.filter(~rewritten))

    def read(self) -> DataFrame:
        """The cleaned event table."""
        return clean_chosen_events(self.table.read())
