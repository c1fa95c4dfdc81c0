"""Incremental loads and type 2 history as DataFrame transforms.

Plain Parquet tables have no MERGE, so each function returns the next state
of the table; the caller writes it as a new version (see
``vitrine.sources.tables``), which also keeps the previous state readable.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions import surrogate_key

OPEN_START = dt.date(1900, 1, 1)


def merge_upsert(target: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``changes`` replace or add to ``target`` by key; nothing is deleted.

    ``changes`` must hold one row per key. Applying the same changes twice
    gives the same table.
    """
    kept = target.join(changes.select(*keys), list(keys), "left_anti")
    return changes.unionByName(kept.select(*changes.columns))


def _differs(a: Column, b: Column) -> Column:
    return ~a.eqNullSafe(b)


def _any(conds: list[Column]) -> Column:
    return reduce(lambda x, y: x | y, conds)


def scd2(snapshots: DataFrame, key: str, tracked: Sequence[str], day: str, key_name: str,
         first_from: dt.date = OPEN_START) -> DataFrame:
    """Type 2 history from cleaned snapshots holding one row per (key, day).

    A version opens on an entity's first snapshot and whenever a tracked value
    differs, NULL-safely, from the entity's previous snapshot. Ranges are
    ``[effective_from, effective_to)``; the first starts at ``first_from`` and
    the last is open (NULL). Absence from a snapshot closes nothing. The
    window holds one row per snapshot of one entity, so its size is bounded
    by the number of snapshots, not by the data.
    """
    by_day = Window.partitionBy(key).orderBy(day)
    prior = snapshots.select(
        key, *tracked, day,
        F.lag(day).over(by_day).alias("__prev_day"),
        *[F.lag(c).over(by_day).alias(f"__prev_{c}") for c in tracked])
    opened = prior.filter(F.col("__prev_day").isNull()
                          | _any([_differs(F.col(c), F.col(f"__prev_{c}")) for c in tracked]))
    versions = opened.select(
        key, *tracked,
        F.when(F.col("__prev_day").isNull(), F.lit(first_from)).otherwise(F.col(day))
        .alias("effective_from"),
        F.lead(day).over(by_day).alias("effective_to"))
    return _finish(versions, key, tracked, key_name)


def _finish(versions: DataFrame, key: str, tracked: Sequence[str], key_name: str) -> DataFrame:
    return versions.select(
        surrogate_key(F.col(key), F.col("effective_from").cast("string")).alias(key_name),
        key, *tracked,
        F.col("effective_from").cast("date").alias("effective_from"),
        F.col("effective_to").cast("date").alias("effective_to"),
        F.col("effective_to").isNull().alias("is_current"))


def extend_scd2(history: DataFrame, snapshot: DataFrame, key: str, tracked: Sequence[str],
                day: dt.date, key_name: str, first_from: dt.date = OPEN_START) -> DataFrame:
    """Apply one newer cleaned snapshot (one row per key) to a type 2 history.

    Entities whose tracked values differ from their current version get that
    version closed at ``day`` and a new one from ``day``; new entities open at
    ``first_from``; entities absent from the snapshot stay as they are. Only
    current versions join the snapshot, and the result equals a rebuild from
    all snapshots. Applying the same snapshot twice changes nothing.
    """
    current = history.filter("is_current").select(
        key, F.col("effective_from").alias("__cur_from"),
        *[F.col(c).alias(f"__cur_{c}") for c in tracked])
    joined = snapshot.select(key, *tracked).join(current, key, "left")
    changed = joined.filter(F.col("__cur_from").isNull()
                            | _any([_differs(F.col(c), F.col(f"__cur_{c}")) for c in tracked]))
    opened = changed.select(
        key, *tracked,
        F.when(F.col("__cur_from").isNull(), F.lit(first_from)).otherwise(F.lit(day))
        .alias("effective_from"),
        F.lit(None).cast("date").alias("effective_to"))
    closing = changed.filter(F.col("__cur_from").isNotNull()).select(
        key, F.col("__cur_from").alias("effective_from"), F.lit(True).alias("__close"))
    closed = (history.join(closing, [key, "effective_from"], "left")
              .withColumn("effective_to", F.when(F.col("__close"), F.lit(day).cast("date"))
                          .otherwise(F.col("effective_to")))
              .select(key, *tracked, "effective_from", "effective_to"))
    return _finish(closed.unionByName(opened), key, tracked, key_name)
