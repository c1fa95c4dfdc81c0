"""Changes between successive full snapshots of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

INSERT, UPDATE, DELETE = "insert", "update", "delete"


def snapshot_changes(snapshots: DataFrame, key: str = "id", day: str = "ingestion_date") -> DataFrame:
    """What each snapshot changed against the one before it.

    Returns ``snapshot_date``, ``<key>``, ``change``, ``changed_columns`` and
    ``row``, the new row, null for a delete. Rows with the same key and day are
    copies. A key that is back after a deletion is an insert. Each row is compared
    with its neighbours in time, so one shuffle by key finds all three kinds.
    """
    values = [c for c in snapshots.columns if c != day]
    rows = snapshots.dropDuplicates([key, day])
    by_day = Window.orderBy(day)
    days = snapshots.select(day).distinct().select(
        F.col(day).alias("__day"), F.lag(day).over(by_day).alias("__earlier"), F.lead(day).over(by_day).alias("__later"))
    by_key = Window.partitionBy(key).orderBy(day)
    whole = F.struct(*values)
    seen = rows.select(day, key, whole.alias("row"), F.lag(day).over(by_key).alias("__last"), F.lag(whole).over(by_key).alias("old"),
                       F.lead(day).over(by_key).alias("__next")).join(F.broadcast(days), F.col(day) == F.col("__day"))
    differing = F.array_compact(F.array(*[F.when(~F.col(f"row.{c}").eqNullSafe(F.col(f"old.{c}")), c) for c in values]))
    known = F.col("__last").eqNullSafe(F.col("__earlier")) & F.col("__last").isNotNull()
    none = F.array().cast("array<string>")
    arrived = F.struct(F.col(day).alias("snapshot_date"), F.when(known, UPDATE).otherwise(INSERT).alias("change"),
                       F.when(known, differing).otherwise(none).alias("changed_columns"), F.col("row"))
    left = F.struct(F.col("__later").alias("snapshot_date"), F.lit(DELETE).alias("change"), none.alias("changed_columns"),
                    F.when(F.lit(False), F.col("row")).alias("row"))
    gone = F.col("__later").isNotNull() & ~F.col("__next").eqNullSafe(F.col("__later"))
    changed = ~known | (F.size(differing) > 0)
    return (seen.select(key, F.explode(F.array_compact(F.array(F.when(changed, arrived), F.when(gone, left)))).alias("c"))
            .select("c.snapshot_date", key, "c.change", "c.changed_columns", "c.row"))


def replay(changes: DataFrame, key: str = "id") -> DataFrame:
    """The latest snapshot, made by applying all changes in date order."""
    last = changes.groupBy(key).agg(F.max_by(F.struct("change", "row"), "snapshot_date").alias("last"))
    return last.filter(F.col("last.change") != DELETE).select("last.row.*")
