"""Which sessions a set of changed events touches, and their rows computed anew."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.operators.staging import found_keys, materialize
from vitrine.plans.silver import UNKNOWN
from vitrine.sources.days import DayTable, days_of
from vitrine.plans.event_log import EventLog


def revise_sessions(log: EventLog, changes: DataFrame, table: DayTable,
                    build: Callable[[DataFrame], DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Update the rows of ``table`` whose sessions have changed events; returns their old and new rows.

    ``table`` holds a row per session with ``session_id``, ``started_at`` and
    ``ended_at``, and ``build`` makes such rows from cleaned events. Only a session
    with a row has events in the log; they lie between its first and last day. A
    session that lost its last event loses its row.
    """
    touched = (changes.select(F.explode(F.array("session_id", "before.session_id")).alias("session_id"))
               .filter(F.col("session_id") != UNKNOWN).distinct())
    known = found_keys(table.read(), touched)
    old = materialize(table.read().join(known, "session_id", "left_semi").select(*table.columns))
    spans = old.select(F.explode(F.sequence(F.to_date("started_at"), F.to_date("ended_at"))).alias("day"))
    new = materialize(build(log.clean(days_of(spans, "day"), changes, known)).select(*table.columns))
    table.merge(new, known, days_of(old, "started_at") | days_of(new, "started_at"))
    return old, new
